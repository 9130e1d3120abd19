"""A summary table of requests and errors by day and action, updated incrementally from new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.status import is_error
from loglake.functions.times import utc_date
from loglake.lake import Lake
from loglake.operators.aggregates import merge_counts
from loglake.operators.cleaning import normalize_action
from loglake.operators.joins import join_null_safe
from loglake.plans.loading import with_delivery_columns
from loglake.schema import DELIVERY_COLUMNS, DELIVERY_SCHEMA
from loglake.session import frees_scratch, is_empty, materialize
from loglake.sources.csv_logs import list_batch_input, read_manifest_logs
from loglake.sources.tables import Change, Table

_KEY_COLUMNS = ["event_day", "action"]


def daily_summary_table(lake: Lake) -> Table:
    """Return the table of request and error counts for rows with a ``user_id``.

    A null day or action forms its own group.
    """
    schema = "event_day date, action string, requests bigint, errors bigint"
    return lake.table("daily_summary", schema, sort_by="event_day")


def _summarized_files_table(lake: Lake) -> Table:
    return lake.table(
        "daily_summary_files",
        DELIVERY_SCHEMA,
        journal=daily_summary_table(lake).journal,
    )


def refresh_daily_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    """Refresh the summary, reading only batch input files that have not been aggregated yet.

    Late-arriving rows update earlier days. Returns the summary with this run's ``added_requests``.
    """
    input_files = with_delivery_columns(list_batch_input(spark, lake))
    new_files = input_files.join(
        _summarized_files_table(lake).read(spark), DELIVERY_COLUMNS, "left_anti"
    )
    increments = add_to_daily_summary(
        read_manifest_logs(lake, materialize(new_files)), lake
    )
    increments = increments.select(
        *_KEY_COLUMNS, F.col("requests").alias("added_requests")
    )
    summary = join_null_safe(
        daily_summary_table(lake).read(spark), increments, _KEY_COLUMNS, "left"
    )
    return summary.fillna(0, "added_requests")


@frees_scratch
def add_to_daily_summary(logs: DataFrame, lake: Lake) -> DataFrame:
    """Merge log rows into the summary, counting each delivery once, and return the increments."""
    spark = logs.sparkSession
    summary = daily_summary_table(lake)
    summarized_files = _summarized_files_table(lake)
    has_user_id = F.col("user_id").isNotNull()
    counts_per_file = (
        normalize_action(logs)
        .withColumn("event_day", utc_date("timestamp"))
        .groupBy(*DELIVERY_COLUMNS, *_KEY_COLUMNS)
        .agg(
            F.count_if(has_user_id).alias("requests"),
            F.count_if(has_user_id & is_error()).alias("errors"),
        )
    )
    with Change(spark, summary) as change:
        new_counts = materialize(
            counts_per_file.join(
                summarized_files.read(spark), DELIVERY_COLUMNS, "left_anti"
            )
        )
        increments = materialize(
            new_counts.where(F.col("requests") > 0)
            .groupBy(*_KEY_COLUMNS)
            .agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
        )
        if not is_empty(new_counts):
            totals = merge_counts(summary.read(spark), increments, _KEY_COLUMNS)
            change.replace_keys(summary, increments.select(*_KEY_COLUMNS), totals)
            change.append(
                summarized_files, new_counts.select(*DELIVERY_COLUMNS).distinct()
            )
    return increments
