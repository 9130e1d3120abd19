"""Row-level cleaning rules. They need no shuffle and work on batch and streaming DataFrames."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglake.functions.status import ERROR_THRESHOLD, is_error
from loglake.schema import CLEAN_COLUMNS, LOG_COLUMNS

PREVIEW_ROWS = 20


def normalize_action(logs: DataFrame, column: str = "action") -> DataFrame:
    """Lowercase the action column, preserving whitespace and nulls."""
    return logs.withColumn(column, F.lower(column))


def flag_errors(
    logs: DataFrame, column: str = "status_code", threshold: int = ERROR_THRESHOLD
) -> DataFrame:
    """Add a non-null ``is_error`` flag, which is false when the status is null."""
    return logs.withColumn("is_error", is_error(column, threshold))


def drop_anonymous(logs: DataFrame, column: str = "user_id") -> DataFrame:
    """Drop rows with a null user id. Blank ids and the literal string ``NULL`` are kept."""
    return logs.where(F.col(column).isNotNull())


def clean_logs(logs: DataFrame) -> DataFrame:
    """Apply all three cleaning rules. This is idempotent, and other columns pass through."""
    return (
        logs.transform(drop_anonymous)
        .transform(normalize_action)
        .transform(flag_errors)
    )


def clean_timestamped_logs(logs: DataFrame) -> DataFrame:
    """Clean the logs and drop rows with a null timestamp."""
    return clean_logs(logs).where(F.col("timestamp").isNotNull())


def preview_logs(logs: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the earliest cleaned rows, numbered from 1, as a deterministic preview of a load."""
    columns = ["timestamp", *[name for name in LOG_COLUMNS if name != "timestamp"]]
    order_by = [F.col(name).asc_nulls_last() for name in columns]
    earliest_df = clean_logs(logs).select(*CLEAN_COLUMNS).orderBy(*order_by).limit(rows)
    return earliest_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )
