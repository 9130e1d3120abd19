"""Error rates, incidents, anomalies and recovery times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglake.functions.status import is_server_error
from loglake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    slot_start,
    time_slot,
    utc_date,
)
from loglake.operators.aggregates import most_frequent
from loglake.operators.cleaning import clean_logs, clean_timestamped_logs
from loglake.operators.ordering import with_previous_value
from loglake.session import materialize


def hourly_error_rate(logs: DataFrame) -> DataFrame:
    """Compute request counts, error rates and affected users by hour and action."""
    error_count = F.count_if("is_error")
    return (
        clean_timestamped_logs(logs)
        .groupBy(slot_start("timestamp", HOUR).alias("hour_start"), "action")
        .agg(
            F.count("*").alias("requests"),
            error_count.alias("errors"),
            F.count_if(is_server_error()).alias("server_errors"),
            F.count_if(F.isnull("status_code")).alias("unknown_status"),
            (error_count / F.count("*")).alias("error_rate"),
            F.count_distinct(F.when(F.col("is_error"), F.col("user_id"))).alias(
                "affected_users"
            ),
        )
    )


def status_action_rollup(logs: DataFrame) -> DataFrame:
    """Count requests, errors and users by action and status, with subtotals and a grand total.

    ``breakdown`` distinguishes subtotal rows from groups with a null action or status.
    """
    cleaned = clean_logs(logs)
    breakdown = F.lit(["action_status", "action", "status", "total"])[
        F.grouping_id().cast("int")
    ]
    # Pre-aggregate by user, since the cube expands each input row into four grouping sets.
    user_counts = cleaned.groupBy(
        "action", "status_code", "is_error", "user_id"
    ).count()
    return (
        user_counts.cube("action", "status_code")
        .agg(
            breakdown.alias("breakdown"),
            F.sum("count").alias("requests"),
            F.sum(F.when(F.col("is_error"), F.col("count")).otherwise(0)).alias(
                "errors"
            ),
            F.count_distinct("user_id").alias("users"),
        )
        .select("breakdown", "action", "status_code", "requests", "errors", "users")
        .withColumn(
            "request_share", F.col("requests") / cleaned.select(F.count("*")).scalar()
        )
    )


def top_failing_actions(logs: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's ``top_n`` actions by error count, with their most frequent error code."""
    error_code = F.col("error_code")
    count = F.col("count")
    action_stats = materialize(
        clean_timestamped_logs(logs)
        .where(F.col("action").isNotNull())
        .groupBy(
            utc_date("timestamp").alias("event_day"),
            "action",
            F.when(F.col("is_error"), F.col("status_code")).alias("error_code"),
        )
        .count()
        .groupBy("event_day", "action")
        .agg(
            F.sum(F.when(error_code.isNotNull(), count)).alias("errors"),
            F.sum(count).alias("requests"),
            most_frequent(error_code, count).alias("top_status"),
        )
        .where(F.col("errors") > 0)
    )
    daily_totals = action_stats.groupBy("event_day").agg(
        F.sum("errors").alias("day_errors")
    )
    # Spark applies the window group limit before the shuffle, so no task receives a full day.
    rank_window = Window.partitionBy("event_day").orderBy(F.desc("errors"), "action")
    ranked = action_stats.withColumn("position", F.row_number().over(rank_window))
    share = (F.col("errors") / F.col("day_errors")).alias("share_of_errors")
    return (
        ranked.where(F.col("position") <= top_n)
        .join(daily_totals, "event_day")
        .select(
            "event_day", "position", "action", "errors", "requests", "top_status", share
        )
    )


def server_error_incidents(
    logs: DataFrame,
    slot_seconds: int = 15 * MINUTE,
    min_errors: int = 3,
    min_rate: float = 0.2,
) -> DataFrame:
    """Detect outages: consecutive time slots that reach the server error count and rate limits."""
    requests = clean_timestamped_logs(logs).withColumn(
        "slot", time_slot("timestamp", slot_seconds)
    )
    error_count = F.col("server_errors")
    outage_slots = (
        requests.groupBy("slot")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_server_error()).alias("server_errors"),
        )
        .where(
            (error_count >= min_errors) & (error_count / F.col("requests") >= min_rate)
        )
        .withColumn("start", F.timestamp_seconds(F.col("slot") * slot_seconds))
    )
    # The session window and broadcast have one row per outage slot, bounded by the time range.
    incidents = materialize(
        outage_slots.groupBy(F.session_window("start", f"{slot_seconds} seconds"))
        .agg(
            F.sum("requests").alias("requests"),
            F.sum(error_count).alias("server_errors"),
        )
        .select("session_window.*", "requests", "server_errors")
        .withColumnsRenamed({"start": "incident_start", "end": "incident_end"})
    )
    start, end = (
        time_slot(bound, slot_seconds) for bound in ("incident_start", "incident_end")
    )
    slot = F.explode(F.sequence(start, end - 1)).alias("slot")
    incident_slots = incidents.select("incident_start", slot)
    affected_users = (
        requests.where(is_server_error())
        .join(F.broadcast(incident_slots), "slot")
        .groupBy("incident_start")
        .agg(F.count_distinct("user_id").alias("affected_users"))
    )
    return incidents.join(affected_users, "incident_start")


def error_rate_anomalies(
    logs: DataFrame,
    baseline_hours: int = 168,
    min_baseline_hours: int = 24,
    min_requests: int = 5,
    min_z_score: float = 3,
) -> DataFrame:
    """Detect spikes in each action's hourly error rate by z-score against a trailing baseline.

    Hours without requests are excluded from the baseline rather than treated as a rate of zero.
    """
    rate = F.col("error_rate")
    hourly_rates = (
        clean_timestamped_logs(logs)
        .where(F.col("action").isNotNull())
        .groupBy("action", slot_start("timestamp", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("requests"),
            (F.count_if("is_error") / F.count("*")).alias("error_rate"),
        )
        .withColumn("hour", time_slot("hour_start", HOUR))
    )
    baseline = (
        Window.partitionBy("action").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    mean = F.avg(rate).over(baseline)
    has_min_history = F.count(rate).over(baseline) >= min_baseline_hours
    has_variance = F.min(rate).over(baseline) < F.max(rate).over(baseline)
    z_score = F.when(
        has_min_history & has_variance,
        F.try_divide(rate - mean, F.stddev(rate).over(baseline)),
    )
    return (
        hourly_rates.withColumns({"baseline_rate": mean, "z_score": z_score})
        .where((F.col("requests") >= min_requests) & (F.col("z_score") > min_z_score))
        .drop("hour")
    )


def error_recovery_times(
    logs: DataFrame, max_recovery_seconds: int = HOUR
) -> DataFrame:
    """Match each failure to the next success for the same user and action within the time limit."""
    keys = ["user_id", "action"]
    failed = F.col("is_error")
    attempts = (
        clean_timestamped_logs(logs)
        .where(F.col("action").isNotNull() & F.col("status_code").isNotNull())
        .withColumn("backwards", -F.unix_micros("timestamp"))
    )
    tie_aggregates = [
        F.max("timestamp").alias("timestamp"),
        F.max(F.when(failed, F.col("status_code"))).alias("status_code"),
        F.bool_or(~failed).alias("succeeded"),
    ]
    # In descending time order, "previous" holds the timestamp of the next success.
    success_time = F.when(F.col("succeeded"), F.col("timestamp"))
    recovery_micros = micros_between("timestamp", "previous")
    is_recovered = recovery_micros <= max_recovery_seconds * MICROS_PER_SECOND
    return (
        with_previous_value(
            attempts, keys, ["backwards"], success_time, merged=tie_aggregates
        )
        .where(F.col("status_code").isNotNull())
        .select(
            *keys,
            F.col("timestamp").alias("failed_at"),
            "status_code",
            F.when(is_recovered, F.col("previous")).alias("recovered_at"),
            F.when(is_recovered, recovery_micros / MICROS_PER_SECOND).alias(
                "recovery_seconds"
            ),
        )
    )
