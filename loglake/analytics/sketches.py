"""Approximate aggregations that use bounded-size sketches to avoid shuffling every user or row."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions.times import seconds_between, utc_date
from loglake.lake import Lake
from loglake.operators.cleaning import clean_logs, clean_timestamped_logs
from loglake.session import materialize
from loglake.sources.tables import Change, Table

# 2^14 registers: at most 16 kB per day, with a standard error of 0.8%.
_HLL_BITS = 14
_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
# Number of per-task sketches in each partial merge. The final merge runs in a single task.
_MERGE_FAN_IN = 256


def daily_user_sketches(lake: Lake) -> Table:
    """Return the table of exact request counts and HyperLogLog user sketches per day."""
    return lake.table(
        "daily_user_sketches", "event_day date, requests bigint, users binary"
    )


def store_user_sketches(logs: DataFrame, lake: Lake) -> DataFrame:
    """Build and upsert a user sketch for each day in ``logs``, which must contain complete days.

    Returns the sketches for all stored days.
    """
    spark = logs.sparkSession
    table = daily_user_sketches(lake)
    # Hash the IDs first, because the sketch ignores empty strings.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_BITS)
    by_day = clean_timestamped_logs(logs).groupBy(
        utc_date("timestamp").alias("event_day")
    )
    sketches = materialize(
        by_day.agg(F.count("*").alias("requests"), user_sketch.alias("users"))
    )
    with Change(spark, table) as change:
        change.upsert(table, sketches, ["event_day"])
    return table.read(spark)


def approx_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, week and month by merging the daily sketches."""
    day = F.col("event_day")
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot(
            ["requests", "users"], list(period_starts), "period_kind", "period_start"
        )
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("requests").alias("requests"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_estimate"),
        )
    )


def approx_lag_quantiles(logs: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate p50, p95 and p99 of the request-to-landing lag in seconds, by landing date."""
    lag = seconds_between("timestamp", "landed_at")
    estimates = F.percentile_approx(
        lag, list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        logs.where(F.col("timestamp").isNotNull())
        .groupBy(utc_date("landed_at").alias("landed_day"))
        .agg(
            F.count("*").alias("row_count"),
            *[estimates[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def approx_heavy_users(
    logs: DataFrame, min_share: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Find heavy hitters: users with at least ``min_share`` of all requests or of all errors.

    Builds a frequent-items sketch per measure in a single pass. Counts are accurate to within
    ``tolerance`` of the total, so users up to ``2 * tolerance`` below ``min_share`` may also appear.
    """
    # A sketch that tracks k items has an error below 3 / k of its total count.
    max_tracked = math.ceil(3 / tolerance)
    max_candidates = min(max_tracked, math.ceil(2 / (min_share - tolerance)))
    all_measures = F.lit(["requests", "errors"])
    requests_only = F.lit(["requests"])
    measures = F.when(F.col("is_error"), all_measures).otherwise(requests_only)
    sketches = (
        clean_logs(logs)
        .withColumn("group", F.floor(F.spark_partition_id() / _MERGE_FAN_IN))
        .select("user_id", "group", F.explode(measures).alias("measure"))
        .groupBy("measure", "group")
        .agg(
            F.expr(f"approx_top_k_accumulate(user_id, {max_tracked})").alias("sketch"),
            F.count("*").alias("total_rows"),
        )
        .groupBy("measure")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("total_rows").alias("total_rows"),
        )
    )
    top_k = F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_candidates})"))
    users = sketches.select(
        "measure", top_k.alias("user_id", "rows_estimate"), "total_rows"
    )
    return users.where(
        F.col("rows_estimate") >= (min_share - tolerance) * F.col("total_rows")
    )
