"""Streaming error rate over sliding event-time windows.

Lateness is measured against each row's own arrival time rather than a watermark. A watermark
would make the result depend on micro-batch boundaries and would silently drop late rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions.status import is_error
from loglake.functions.times import DAY, MICROS_PER_SECOND, MINUTE, micros_between
from loglake.lake import Lake
from loglake.operators.aggregates import merge_counts
from loglake.operators.cleaning import drop_anonymous
from loglake.schema import DELIVERED_LOG_SCHEMA
from loglake.session import frees_scratch, materialize
from loglake.sources.tables import Change, Table
from loglake.streaming.runner import drain

_KEY_COLUMNS = ["window_start", "window_end"]


def error_windows_table(lake: Lake) -> Table:
    """Return the table of request and error counts per window, including the latest windows."""
    schema = (
        "window_start timestamp, window_end timestamp, "
        "requests bigint, errors bigint, error_rate double"
    )
    return lake.table("error_windows", schema, sort_by="window_start")


def unwindowed_rows_table(lake: Lake) -> Table:
    """Return the table of rows excluded for a null or future timestamp, or for late arrival."""
    return lake.table(
        "untimely_rows", DELIVERED_LOG_SCHEMA, journal=error_windows_table(lake).journal
    )


def stream_error_windows(
    logs: DataFrame,
    lake: Lake,
    window_seconds: int = 10 * MINUTE,
    slide_seconds: int = 5 * MINUTE,
    max_delay_seconds: int = DAY,
) -> DataFrame:
    """Update the window counts from a stream of delivered rows and return the table."""
    table = error_windows_table(lake)
    delay = micros_between("timestamp", "landed_at")
    is_on_time = F.coalesce(
        delay.between(0, max_delay_seconds * MICROS_PER_SECOND), F.lit(False)
    )
    window = F.window(
        "timestamp", f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )

    @frees_scratch
    def update_counts(batch: DataFrame, batch_id: int) -> None:
        change_name = f"{lake.stream_id(table.journal)}-batch-{batch_id}"
        with Change(batch.sparkSession, table, change_name) as change:
            if change.already_applied:
                return
            batch_counts = materialize(
                batch.where(is_on_time)
                .groupBy(window)
                .agg(
                    F.count("*").alias("requests"),
                    F.count_if(is_error()).alias("errors"),
                )
                .select("window.*", "requests", "errors")
                .withColumnsRenamed({"start": "window_start", "end": "window_end"})
            )
            totals = merge_counts(
                table.read(batch.sparkSession), batch_counts, _KEY_COLUMNS
            )
            totals = totals.withColumn(
                "error_rate", F.col("errors") / F.col("requests")
            )
            change.replace_keys(table, batch_counts.select(*_KEY_COLUMNS), totals)
            change.append(unwindowed_rows_table(lake), batch.where(~is_on_time))

    drain(drop_anonymous(logs), lake.checkpoint(table.journal), update_counts)
    return table.read(logs.sparkSession)
