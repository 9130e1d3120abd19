"""Data quality audits for raw log rows, before any cleaning."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions.times import utc_date
from loglake.operators.aggregates import most_frequent
from loglake.operators.cleaning import drop_anonymous, normalize_action
from loglake.operators.skew import with_group_aggregates
from loglake.schema import LOG_COLUMNS
from loglake.session import materialize, sql_settings

# A profiling task holds every distinct value of its rows in memory, up to five per row.
PROFILED_ROWS_PER_TASK = 500_000


def conflicting_log_ids(logs: DataFrame) -> DataFrame:
    """Find duplicate log ids and classify how their rows differ.

    ``kind`` is ``repeat`` (identical, ignoring the action's case), ``status_changed`` (only the
    status differs) or ``id_clash`` (unrelated records share the id).
    """
    logs_with_id = normalize_action(logs).where(F.col("log_id").isNotNull())
    with_counts = with_group_aggregates(
        logs_with_id, ["log_id"], {"copies": F.count("*")}
    )
    request = F.struct("timestamp", "user_id", "action")
    version_count = F.count_distinct(F.struct(request, "status_code"))
    kind = (
        F.when(version_count == 1, "repeat")
        .when(F.count_distinct(request) == 1, "status_changed")
        .otherwise("id_clash")
    )
    # Most ids are unique, so filter to duplicates before the expensive distinct counts.
    return (
        with_counts.where(F.col("copies") > 1)
        .groupBy("log_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_key").alias("files"),
            version_count.alias("versions"),
            kind.alias("kind"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def profile_log_columns(logs: DataFrame) -> DataFrame:
    """Count nulls, exact distinct values and placeholders per log column and landing date.

    A placeholder is a blank string or the literal "null": a missing value that null checks miss.
    The task count scales with the row count to bound each task's memory.
    """
    min_tasks = math.ceil(logs.count() / PROFILED_ROWS_PER_TASK)
    num_tasks = max(min_tasks, logs.sparkSession.sparkContext.defaultParallelism)
    # Spark would size partitions by compressed bytes, a poor proxy for the number of values.
    settings = {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with sql_settings(logs.sparkSession, settings):
        return materialize(_compute_column_stats(logs))


def _compute_column_stats(logs: DataFrame) -> DataFrame:
    profile_columns = {
        "timestamp": F.unix_micros("timestamp").cast("string"),
        "status_code": F.col("status_code").cast("string"),
        "landed_day": utc_date("landed_at"),
    }
    value, count = F.col("value"), F.col("count")
    null_count = F.sum(F.when(value.isNull(), count).otherwise(0))
    is_placeholder = F.lower(F.trim(value)).isin("", "null")
    return (
        logs.withColumns(profile_columns)
        .unpivot("landed_day", LOG_COLUMNS, "column_name", "value")
        .groupBy("landed_day", "column_name", "value")
        .count()
        .groupBy("landed_day", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            null_count.alias("null_count"),
            (null_count / F.sum(count)).alias("null_share"),
            F.count(value).alias("distinct_count"),
            F.sum(F.when(is_placeholder, count).otherwise(0)).alias(
                "placeholder_count"
            ),
        )
    )


def action_spelling_variants(logs: DataFrame) -> DataFrame:
    """Summarize case variants per normalized action and flag padded forms of other actions."""
    spelling = F.col("spelling")
    action = F.col("action")
    count = F.col("count")
    action_stats = materialize(
        drop_anonymous(logs)
        .where(action.isNotNull())
        .groupBy(action.alias("spelling"))
        .count()
        .withColumn("action", F.lower(spelling))
        .groupBy("action")
        .agg(
            F.sum(count).alias("row_count"),
            F.count("*").alias("spellings"),
            most_frequent(spelling, count).alias("top_spelling"),
            F.sum(F.when(spelling != action, count).otherwise(0)).alias("changed_rows"),
        )
    )
    known_actions = action_stats.select(action.alias("padded_form_of"))
    joined = action_stats.join(
        known_actions, F.trim(action) == F.col("padded_form_of"), "left"
    )
    return joined.withColumn("padded_form_of", F.nullif("padded_form_of", action))
