"""Aggregates that Spark lacks, or only implements by collecting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.operators.joins import filter_by_keys

_BAND_BITS = 16


def most_frequent(value: Column, count: Column) -> Column:
    """Return the non-null mode of pre-aggregated counts, breaking ties by the smallest value.

    Return null if no non-null value has a positive count.
    """
    sort_key = F.struct((-count).alias("rank"), value.alias("value"))
    return F.min(F.when(value.isNotNull() & (count > 0), sort_key))["value"]


def lower_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per key, taking the lower middle value for even counts.

    ``histogram`` has a ``count`` for each key and integer ``value_col``. Values are bucketed into
    bands of 65,536, and only the band that contains the median is sorted.
    Neither step grows with the number of rows per key.
    """
    counts = histogram.withColumn("band", F.shiftright(value_col, _BAND_BITS))

    def filter_to_rank(
        df: DataFrame, partition_by: Sequence[str], order_by: str
    ) -> DataFrame:
        offset = F.sum("count").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - F.col("count")
        relative_ranks = df.withColumn("rank", F.col("rank") - offset)
        return relative_ranks.where(F.col("rank").between(1, F.col("count")))

    bands = counts.groupBy(*keys, "band").agg(F.sum("count").alias("count"))
    median_rank = F.shiftright(F.sum("count").over(Window.partitionBy(*keys)) + 1, 1)
    median_band = filter_to_rank(
        bands.withColumn("rank", median_rank), keys, "band"
    ).drop("count")
    median = filter_to_rank(
        counts.join(median_band, [*keys, "band"]), [*keys, "band"], value_col
    )
    return median.select(*keys, F.col(value_col).alias(output_col))


def merge_counts(
    existing_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return updated totals for the keys in ``new_df``, whose non-key columns must be counts."""
    matched_df = filter_by_keys(
        existing_df.select(*new_df.columns), new_df.select(*keys), "left_semi"
    )
    totals = [
        F.sum(column).alias(column) for column in new_df.columns if column not in keys
    ]
    return matched_df.union(new_df).groupBy(*keys).agg(*totals)
