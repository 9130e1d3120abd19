"""Alerts for bursts of failed logins on a single account.

A watermarked session window would finalize a burst and drop late failures. Instead, each burst is
stored as a time span with a count, so a late row can still extend it or merge it with the next.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions.times import MINUTE, seconds_between
from loglake.lake import Lake
from loglake.operators.cleaning import clean_timestamped_logs
from loglake.operators.ordering import gap_time_bucket, with_run_start
from loglake.session import frees_scratch, materialize
from loglake.sources.tables import Change, Table
from loglake.streaming.dedupe import dedupe_against_state, dedupe_state_table
from loglake.streaming.runner import drain

# HTTP status codes that indicate a failed login.
AUTH_FAILURE_STATUSES = (401, 403)

_FAILED_LOGIN_COLUMNS = ["user_id", "timestamp", "log_id"]
_KEY_COLUMNS = ["user_id", "burst_start"]


def login_bursts_table(lake: Lake) -> Table:
    """Return the table of bursts of any size. Alerts are in the ``is_alert=true`` partition."""
    schema = (
        "user_id string, burst_start timestamp, burst_end timestamp, "
        "refusals bigint, is_alert boolean"
    )
    return lake.table("login_bursts", schema, "is_alert", "burst_start")


def stream_failed_logins(
    logs: DataFrame, lake: Lake, pause_seconds: int = 5 * MINUTE, min_refusals: int = 5
) -> DataFrame:
    """Update the failed-login bursts from a log stream and return all alerts.

    A burst ends when the gap to the account's next failure exceeds ``pause_seconds``. Redelivered
    failures are counted only once.
    """
    table = login_bursts_table(lake)
    state_table = dedupe_state_table(lake, table, _FAILED_LOGIN_COLUMNS)
    is_alert = F.col("refusals") >= min_refusals

    @frees_scratch
    def update_bursts(batch: DataFrame, batch_id: int) -> None:
        with Change(batch.sparkSession, table) as change:
            spans = _aggregate_failure_spans(
                dedupe_against_state(batch, state_table, change), pause_seconds
            )
            candidates = _find_candidate_bursts(
                table.read(batch.sparkSession), spans, pause_seconds
            )
            sessionized = with_run_start(
                spans.unionByName(candidates), ["user_id"], pause_seconds
            )
            sessionized = materialize(sessionized)
            updated_bursts = _changed_bursts(sessionized).withColumn(
                "is_alert", is_alert
            )
            change.replace_keys(table, _merged_burst_keys(sessionized), updated_bursts)

    is_failure = (F.col("action") == "login") & F.col("status_code").isin(
        *AUTH_FAILURE_STATUSES
    )
    failed_logins = (
        clean_timestamped_logs(logs).where(is_failure).select(*_FAILED_LOGIN_COLUMNS)
    )
    drain(failed_logins, lake.checkpoint(table.journal), update_bursts)
    return table.read(logs.sparkSession).where("is_alert").drop("is_alert")


def _aggregate_failure_spans(failed_logins: DataFrame, pause_seconds: int) -> DataFrame:
    return (
        failed_logins.groupBy("user_id", gap_time_bucket("timestamp", pause_seconds))
        .agg(
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            F.count("*").alias("refusals"),
            F.lit(True).alias("is_new"),
        )
        .drop("slot")
    )


def _find_candidate_bursts(
    bursts: DataFrame, spans: DataFrame, pause_seconds: int
) -> DataFrame:
    """Return the existing bursts that may merge with the new spans, in the span schema."""
    time_bounds = spans.groupBy("user_id").agg(
        F.min("first_at").alias("earliest"), F.max("last_at").alias("latest")
    )
    return (
        bursts.join(time_bounds, "user_id")
        .where(seconds_between("burst_end", "earliest") <= pause_seconds)
        .where(seconds_between("latest", "burst_start") <= pause_seconds)
        .select(
            "user_id",
            F.col("burst_start").alias("first_at"),
            F.col("burst_end").alias("last_at"),
            "refusals",
            F.lit(False).alias("is_new"),
        )
    )


def _changed_bursts(sessionized: DataFrame) -> DataFrame:
    return (
        sessionized.groupBy("user_id", F.col("run_start").alias("burst_start"))
        .agg(
            F.max("last_at").alias("burst_end"),
            F.sum("refusals").alias("refusals"),
            F.bool_or("is_new").alias("changed"),
        )
        .where("changed")
        .drop("changed")
    )


def _merged_burst_keys(sessionized: DataFrame) -> DataFrame:
    """Return the keys of existing bursts that were merged into a changed burst."""
    existing_spans = sessionized.where(~F.col("is_new"))
    new_spans = sessionized.where("is_new")
    merged_spans = existing_spans.join(new_spans, ["user_id", "run_start"], "left_semi")
    return merged_spans.select("user_id", "first_at").toDF(*_KEY_COLUMNS)
