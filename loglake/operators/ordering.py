"""Ordered window operations that avoid sorting a hot key in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.functions.times import MICROS_PER_SECOND, micros_between, time_slot
from loglake.operators.joins import join_null_safe
from loglake.operators.skew import split_hot_keys
from loglake.session import materialize


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    merged: Sequence[Column] = (),
) -> DataFrame:
    """Add ``previous``: the last non-null ``value`` among preceding rows with the same key.

    Rows are first grouped by ``keys`` and ``order_by``, applying the aggregates in ``merged``;
    other columns are dropped. Key values must be non-null, but ``keys`` may be empty.
    """

    def merge_duplicates(subset_df: DataFrame) -> DataFrame:
        if merged:
            return subset_df.groupBy(*keys, *order_by).agg(*merged)
        return subset_df.select(*keys, *order_by).distinct()

    if not keys:
        return _with_previous_by_range(merge_duplicates(df), keys, order_by, value)
    regular_df, hot_df = split_hot_keys(df, keys)
    result_df = merge_duplicates(regular_df).withColumn(
        "previous", _previous_non_null(value, keys, order_by)
    )
    return (
        result_df
        if hot_df is None
        else result_df.union(
            _with_previous_by_range(merge_duplicates(hot_df), keys, order_by, value)
        )
    )


def _previous_non_null(
    value: Column, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_previous_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Compute ``previous`` within range partitions, then carry values across their boundaries.

    A key can span many partitions even if all its rows share one timestamp.
    """
    partitioned_df = _partition_by_range(df, [*keys, *order_by])
    last_value = F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by)))
    carryover_df = (
        partitioned_df.groupBy(*keys, "slice")
        .agg(last_value.alias("last"))
        .select(
            *keys,
            "slice",
            _previous_non_null(F.col("last"), keys, ["slice"]).alias("handed_over")
        )
        .where(F.col("handed_over").isNotNull())
    )
    return (
        partitioned_df.withColumn(
            "inside", _previous_non_null(value, [*keys, "slice"], order_by)
        )
        # At most one row per partition: only its first key can continue from earlier partitions.
        .join(F.broadcast(carryover_df), [*keys, "slice"], "left").select(
            *df.columns, F.coalesce("inside", "handed_over").alias("previous")
        )
    )


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Range boundaries come from a random sample; materialize so every pass sees the same ones.
    return materialize(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in ``values``, holding its exclusive prefix sum per key.

    Summing ones gives a zero-based rank. ``order_by`` must be unique within a key. Key values may
    be null and ``keys`` may be empty. Each task sorts one range partition, regardless of key size.
    """

    def sum_preceding(
        value: Column, partition_by: Sequence[str], sort_columns: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*sort_columns)
        return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    partitioned_df = _partition_by_range(df, [*keys, *order_by])
    partition_sums_df = partitioned_df.groupBy(*keys, "slice").agg(
        *[F.sum(values[name]).alias(name) for name in values]
    )
    offsets = F.struct(
        *[sum_preceding(F.col(name), keys, ["slice"]).alias(name) for name in values]
    )
    has_previous_partition = sum_preceding(F.lit(1), keys, ["slice"]).isNotNull()
    carryover_df = partition_sums_df.select(
        *keys, "slice", F.when(has_previous_partition, offsets).alias("handed_over")
    )
    # At most one row per partition: only its first key can continue from earlier partitions.
    carryover_df = F.broadcast(carryover_df.where(F.col("handed_over").isNotNull()))
    prefix_sums = {
        name: F.coalesce(sum_preceding(value, [*keys, "slice"], order_by), F.lit(0))
        + F.coalesce(F.col("handed_over")[name], F.lit(0))
        for name, value in values.items()
    }
    joined_df = join_null_safe(partitioned_df, carryover_df, [*keys, "slice"], "left")
    return joined_df.withColumns(prefix_sums).drop("slice", "handed_over")


def gap_time_bucket(timestamp: Column | str, gap_seconds: int) -> Column:
    """Return a time bucket too short to contain a gap, so its rows aggregate to one interval."""
    return time_slot(timestamp, gap_seconds).alias("slot")


def with_run_start(
    intervals_df: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Sessionize each key's intervals (``first_at`` to ``last_at``) into runs; add ``run_start``.

    A gap longer than ``gap_seconds`` ends a run. Intervals may overlap. Pre-aggregate hot keys to
    one interval per :func:`gap_time_bucket`, so the time range bounds their count at any volume.
    """
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = (
        micros_between(max_previous_end, "first_at") <= gap_seconds * MICROS_PER_SECOND
    )
    run_starts_df = intervals_df.withColumn(
        "run_start", F.when(continues_run, None).otherwise(F.col("first_at"))
    )
    return run_starts_df.withColumn("run_start", F.max("run_start").over(window))
