"""A table of each user's latest request and running totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.lake import Lake
from loglake.operators.cleaning import clean_timestamped_logs
from loglake.session import frees_scratch, materialize
from loglake.sources.tables import Change, Table
from loglake.streaming.runner import drain


def user_state_table(lake: Lake) -> Table:
    """Return the per-user table, sorted by ``last_seen`` to avoid rewriting inactive users."""
    schema = (
        "user_id string, requests bigint, errors bigint, last_seen timestamp, "
        "last_action string, last_status int, last_error_at timestamp"
    )
    return lake.table("user_state", schema, sort_by="last_seen")


def summarize_users(logs: DataFrame) -> DataFrame:
    """Return each user's totals and latest request from a batch or stream of delivered rows.

    Counts and maxima are independent of arrival order, so a late row adds to the totals but never
    overwrites a newer one. They also allow map-side aggregation, which reduces skew from hot keys.
    """
    request = F.struct("timestamp", "landed_at", "status_code", "action")
    latest = F.max(request)
    return (
        clean_timestamped_logs(logs)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("requests"),
            F.count_if("is_error").alias("errors"),
            latest["timestamp"].alias("last_seen"),
            latest["action"].alias("last_action"),
            latest["status_code"].alias("last_status"),
            F.max(F.when(F.col("is_error"), F.col("timestamp"))).alias("last_error_at"),
        )
    )


def stream_user_state(logs: DataFrame, lake: Lake) -> DataFrame:
    """Update the user state from a stream of delivered rows and return the table.

    Spark's state store holds one row per user and emits those that changed. The rows contain
    cumulative totals, so replaying a batch after a failure does not double-count.
    """
    table = user_state_table(lake)

    @frees_scratch
    def upsert(changed_users: DataFrame, batch_id: int) -> None:
        with Change(changed_users.sparkSession, table) as change:
            change.upsert(table, materialize(changed_users), ["user_id"])

    drain(
        summarize_users(logs),
        lake.checkpoint(table.journal),
        upsert,
        output_mode="update",
    )
    return table.read(logs.sparkSession)
