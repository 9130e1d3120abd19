"""Detect anomalous user-days that may indicate abuse or broken integrations.

Each user-day has four measures: request volume, and the divergence of its hour, action and error
distributions from the user's other days. Each measure becomes a leave-one-out z-score, so an
outlier cannot mask itself by shifting its own baseline. Baselines of users with little history are
shrunk towards the population, which prevents false positives caused by a few low-activity days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.functions.times import HOUR, time_slot, utc_date
from loglake.operators.cleaning import clean_timestamped_logs
from loglake.operators.ordering import with_prefix_sums
from loglake.operators.skew import lookup_join
from loglake.session import frees_scratch, materialize

MEASURES = ["volume", "hours", "actions", "errors"]

_PARTS_OF_DAY = 6
# Weight of the population prior in each user's baseline, in requests and days.
_PRIOR_REQUESTS = 20
_PRIOR_DAYS = 5
# Lower bound on the day-to-day standard deviation of each measure.
_MIN_SPREAD = 0.25
# Flag ``quiet_date`` below this fraction of typical traffic, and ``short_history`` below this many
# other days.
_QUIET_DATE_SHARE = 0.1
_SHORT_HISTORY_DAYS = 3
# A user is regular if at least this fraction of their active days is followed by an active day.
_REGULAR_SHARE = 0.8


@frees_scratch
def unusual_user_days(logs: DataFrame) -> DataFrame:
    """Rank all rows of :func:`score_user_days`, with the most anomalous at ``position`` 1."""
    scored_df = materialize(score_user_days(logs))
    order_by = [F.desc("score"), "user_id", "event_day"]
    ranked_df = with_prefix_sums(scored_df, [], order_by, {"ahead": F.lit(1)})
    return ranked_df.select((F.col("ahead") + 1).alias("position"), *scored_df.columns)


def score_user_days(logs: DataFrame) -> DataFrame:
    """Compute an anomaly score for each user and day.

    ``score`` combines the four z-scores and ``reason`` names the largest. Volume is two-sided, and
    the first day of a regular user's inactivity is scored with zero requests.
    ``short_history`` flags days whose baseline comes mostly from the population. ``quiet_date``
    flags dates with low traffic across all users, e.g. due to an outage or an incorrect clock.
    """
    requests = clean_timestamped_logs(logs).withColumn(
        "event_day", utc_date("timestamp")
    )
    indicators = _category_indicators()
    action_counts = _count_by_action(requests, indicators)
    user_days = _with_inactive_days(
        materialize(_aggregate_user_days(action_counts, indicators))
    )

    columns = [name for categories in indicators.values() for name in categories]
    totals = user_days.agg(
        *[F.sum(name).alias(name) for name in ["requests", *columns]]
    ).first()
    smoothed_total = (totals.requests or 0) + 2
    priors = {name: ((totals[name] or 0) + 1) / smoothed_total for name in columns}
    measures_df = materialize(_compute_daily_measures(user_days, indicators, priors))
    scored_df = _with_z_scores(measures_df)

    deviations = {name: F.greatest(F.col(f"{name}_z"), F.lit(0.0)) for name in MEASURES}
    deviations["volume"] = F.abs("volume_z")
    max_deviation = F.greatest(
        *[
            F.struct(z.alias("size"), F.lit(name).alias("name"))
            for name, z in deviations.items()
        ]
    )
    return scored_df.select(
        "user_id",
        "event_day",
        F.sqrt(sum(z**2 for z in deviations.values())).alias("score"),
        max_deviation["name"].alias("reason"),
        "requests",
        "usual_requests",
        "error_rate",
        "usual_error_rate",
        *[f"{name}_z" for name in MEASURES],
        (F.col("other_days") < _SHORT_HISTORY_DAYS).alias("short_history"),
        "quiet_date",
    )


def _category_indicators() -> dict[str, dict[str, Column]]:
    """Return a boolean indicator per category for each measure with a fixed set of categories."""
    bucket = F.pmod(time_slot("timestamp", 24 // _PARTS_OF_DAY * HOUR), _PARTS_OF_DAY)
    return {
        "hours": {f"part_{index}": bucket == index for index in range(_PARTS_OF_DAY)},
        "errors": {"failed": F.col("is_error"), "succeeded": ~F.col("is_error")},
    }


def _count_by_action(
    requests: DataFrame, indicators: dict[str, dict[str, Column]]
) -> DataFrame:
    counts = [
        F.count_if(cond).alias(name)
        for group in indicators.values()
        for name, cond in group.items()
    ]
    grouped = requests.groupBy(
        "user_id", "event_day", F.xxhash64("action").alias("action_id")
    )
    landed_at = F.max("landed_at").alias("landed_at")
    return materialize(grouped.agg(F.count("*").alias("requests"), landed_at, *counts))


def _aggregate_user_days(
    action_counts: DataFrame, indicators: dict[str, dict[str, Column]]
) -> DataFrame:
    """Aggregate counts per user-day, with the actions' log-likelihood ratio against baseline."""
    requests = F.col("requests")
    total = action_counts.select(F.sum(requests)).first()[0] or 1
    priors = action_counts.groupBy("action_id").agg(
        (F.sum(requests) / total).alias("share")
    )

    def sum_per_user(*keys: str) -> Column:
        return F.sum(requests).over(Window.partitionBy("user_id", *keys))

    baseline_count = (
        sum_per_user("action_id") - requests + F.col("share") * _PRIOR_REQUESTS
    )
    count_columns = [
        "requests",
        *[name for group in indicators.values() for name in group],
    ]
    user_days = (
        lookup_join(action_counts, materialize(priors), ["action_id"])
        .withColumn("novelty", requests * F.log(requests / baseline_count))
        .groupBy("user_id", "event_day")
        .agg(
            F.max("landed_at").alias("landed_at"),
            *[F.sum(name).alias(name) for name in ["novelty", *count_columns]],
        )
    )
    normalizer = requests * F.log(
        requests / (sum_per_user() - requests + _PRIOR_REQUESTS)
    )
    return user_days.withColumn("action_evidence", F.col("novelty") - normalizer)


def _with_inactive_days(user_days: DataFrame) -> DataFrame:
    """Add each day a regular user goes inactive, once its logs have landed; flag quiet dates."""
    by_user = Window.partitionBy("user_id")
    next_day = F.date_add("event_day", 1)
    is_active_next_day = (
        F.lead("event_day").over(by_user.orderBy("event_day")).eqNullSafe(next_day)
    )
    inactive_days = (
        user_days.withColumn("goes_on", is_active_next_day)
        .withColumn("regularity", F.avg(F.col("goes_on").cast("int")).over(by_user))
        .where(~F.col("goes_on") & (F.col("regularity") >= _REGULAR_SHARE))
        .select("user_id", next_day.alias("event_day"))
    )
    traffic = materialize(
        user_days.groupBy("event_day").agg(
            F.sum("requests").cast("double").alias("rows"),
            F.max("landed_at").alias("last_arrival"),
        )
    )
    baseline = (
        traffic.select(F.sum(F.col("rows") ** 1.5) / F.sum(F.sqrt("rows"))).first()[0]
        or 0
    )
    is_busy = F.coalesce(F.col("rows") >= _QUIET_DATE_SHARE * baseline, F.lit(False))
    watermark = F.greatest(
        F.when(is_busy, F.col("event_day")), utc_date("last_arrival") - 1
    )
    inactive_days = inactive_days.where(
        F.col("event_day") <= traffic.select(F.max(watermark)).scalar()
    )
    all_days = user_days.unionByName(inactive_days, allowMissingColumns=True).fillna(0)
    return lookup_join(all_days, traffic, ["event_day"], "left").withColumn(
        "quiet_date", ~is_busy
    )


def _sum_over_other_days(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("user_id")) - value


def _compute_daily_measures(
    user_days: DataFrame,
    indicators: dict[str, dict[str, Column]],
    priors: dict[str, float],
) -> DataFrame:
    requests = F.col("requests")
    baselines = {
        f"usual_{name}": (_sum_over_other_days(F.col(name)) + prior * _PRIOR_REQUESTS)
        / (_sum_over_other_days(requests) + _PRIOR_REQUESTS)
        for name, prior in priors.items()
    }

    def llr_term(name: str) -> Column:
        observed = F.col(name)
        expected = requests * F.col(f"usual_{name}")
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    def root_llr(*terms: Column) -> Column:
        """Return the square root of the day's log-likelihood ratio statistic (G-test)."""
        return F.sqrt(F.greatest(2 * sum(terms), F.lit(0.0)))

    error_rate = F.try_divide("failed", requests)
    error_sign = F.coalesce(F.signum(error_rate - F.col("usual_failed")), F.lit(0.0))
    other_days = _sum_over_other_days(F.lit(1))
    return user_days.withColumns(
        {
            **baselines,
            "other_days": other_days,
            "other_requests": _sum_over_other_days(requests),
        }
    ).select(
        "user_id",
        "event_day",
        "other_days",
        "quiet_date",
        "requests",
        F.try_divide("other_requests", "other_days").alias("usual_requests"),
        error_rate.alias("error_rate"),
        F.col("usual_failed").alias("usual_error_rate"),
        F.log1p(requests).alias("volume"),
        root_llr(*map(llr_term, indicators["hours"])).alias("hours"),
        root_llr(F.col("action_evidence")).alias("actions"),
        (error_sign * root_llr(*map(llr_term, indicators["errors"]))).alias("errors"),
    )


def _with_z_scores(measures_df: DataFrame) -> DataFrame:
    """Add z-scores against each user's leave-one-out baseline, shrunk towards the population.

    Shrinkage depends on the ratio of within-user to between-user variance. With no other days the
    baseline is the population's; with many it approaches the user's own.
    """
    by_user = measures_df.unpivot(["user_id"], MEASURES, "name", "value").groupBy(
        "name", "user_id"
    )
    user_stats = by_user.agg(
        F.avg("value").alias("mean"), F.variance("value").alias("variance")
    )
    var_aggs = [F.avg("variance").alias("within"), F.variance("mean").alias("between")]
    population = (
        user_stats.groupBy("name")
        .agg(F.avg("mean").alias("mean"), *var_aggs)
        .fillna(0.0)
    )
    population_stats = {name: stats for name, *stats in population.collect()}
    other_days = F.col("other_days")

    def z_score(name: str) -> Column:
        prior_mean, *variances = population_stats.get(name, (0.0, 0.0, 0.0))
        within_var, between_var = (
            max(variance, _MIN_SPREAD**2) for variance in variances
        )
        value = F.col(name)
        total = _sum_over_other_days(F.col(name))
        effective_days = other_days + within_var / between_var
        mean = (total + prior_mean * within_var / between_var) / effective_days
        sum_sq = _sum_over_other_days(value**2) - F.zeroifnull(
            F.try_divide(total**2, other_days)
        )
        dof = F.greatest(other_days - 1, F.lit(0)) + _PRIOR_DAYS
        variance = F.greatest(
            (sum_sq + within_var * _PRIOR_DAYS) / dof, F.lit(_MIN_SPREAD**2)
        )
        # Inflate the variance to account for uncertainty in a mean estimated from few days.
        return (value - mean) / F.sqrt(variance * (1 + 1 / effective_days))

    return measures_df.withColumns({f"{name}_z": z_score(name) for name in MEASURES})
