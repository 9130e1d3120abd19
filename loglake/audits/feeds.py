"""Delivery gap and arrival lag audits per feed. Feed names are derived from file names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions.keys import feed_name, file_name, key_stamp
from loglake.functions.times import DAY, seconds_between
from loglake.operators.aggregates import lower_median
from loglake.operators.joins import join_key_aggregates
from loglake.operators.ordering import with_previous_value
from loglake.session import materialize


def feed_delivery_gaps(listings: DataFrame, factor: float = 3) -> DataFrame:
    """Find gaps between a feed's file timestamps that exceed ``factor`` times its median gap."""
    file_names = listings.select(file_name("object_key").alias("name")).distinct()
    timestamps = file_names.select(
        feed_name("name").alias("feed"), key_stamp("name").alias("stamp")
    )
    deliveries = materialize(timestamps).where(
        (F.col("feed") != "") & F.col("stamp").isNotNull()
    )
    gaps = materialize(
        with_previous_value(deliveries, ["feed"], ["stamp"], F.col("stamp"))
        .where(F.col("previous").isNotNull())
        .select(
            "feed",
            F.col("previous").alias("gap_start"),
            F.col("stamp").alias("gap_end"),
        )
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )
    histogram = gaps.groupBy("feed", "gap_seconds").count()
    median_gaps = lower_median(histogram, ["feed"], "gap_seconds", "usual_seconds")
    exceeds_threshold = F.col("gap_seconds") > factor * F.col("usual_seconds")
    return join_key_aggregates(gaps, median_gaps, ["feed"]).where(exceeds_threshold)


def arrival_lag_by_feed(
    logs: DataFrame, late_threshold_seconds: int = DAY
) -> DataFrame:
    """Compute each feed's arrival lag and its counts of null-timestamp, future-dated and late rows.

    The median is exact. The median and maximum exclude negative lags, which indicate clock skew.
    """
    lag, count = F.col("lag"), F.col("count")
    histogram = materialize(
        logs.groupBy(
            feed_name("source_key").alias("feed"),
            seconds_between("timestamp", "landed_at").alias("lag"),
        ).count()
    )
    totals = histogram.groupBy("feed").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(lag.isNull(), count).otherwise(0)).alias("untimed_rows"),
        F.sum(F.when(lag < 0, count).otherwise(0)).alias("future_rows"),
        F.sum(F.when(lag > late_threshold_seconds, count).otherwise(0)).alias(
            "late_rows"
        ),
        F.max(F.when(lag >= 0, lag)).alias("max_lag_seconds"),
    )
    medians = lower_median(
        histogram.where(lag >= 0), ["feed"], "lag", "median_lag_seconds"
    )
    report = totals.join(medians, "feed", "left")
    return report.select(*totals.columns[:-1], "median_lag_seconds", "max_lag_seconds")
