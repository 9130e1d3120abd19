"""CSV header checks. The batch job reads by position, so schema drift silently misaligns columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.functions.csv_text import (
    expected_header_names,
    header_names,
    parse_log_fields,
    split_fields,
)
from loglake.schema import LOG_COLUMNS
from loglake.sources.objects import Objects


def header_verdict(header: Column) -> Column:
    """Return ``empty``, ``ok``, ``reordered``, ``no_header`` (no known columns) or ``changed``."""
    actual = _parse_header_names(header)
    expected = expected_header_names()
    return (
        F.when(header.isNull(), "empty")
        .when(actual == expected, "ok")
        .when(F.sort_array(actual) == F.sort_array(expected), "reordered")
        .when(~F.arrays_overlap(actual, expected), "no_header")
        .otherwise("changed")
    )


def _parse_header_names(header: Column) -> Column:
    return F.coalesce(header_names(F.split(header, ",")), F.array())


def validate_csv_headers(objects: Objects) -> DataFrame:
    """Return each file's :func:`header_verdict`, column count and missing columns.

    Case, surrounding whitespace and quoting of column names are ignored.
    """
    header = F.col("header")
    missing_columns = F.array_except(
        expected_header_names(), _parse_header_names(header)
    )
    return objects.headers().select(
        "object_key",
        header_verdict(header).alias("verdict"),
        F.size(_parse_header_names(header)).alias("column_count"),
        F.array_join(missing_columns, ",").alias("missing_columns"),
    )


def scan_logs_by_header(objects: Objects) -> DataFrame:
    """Read files into the log schema by column name instead of position, adding ``source_key``.

    Unknown columns are ignored and missing ones are null. A file with no known column names is
    treated as headerless and read by position, including its first line.
    """
    is_headerless = F.array_max("layout") == 0
    lines = objects.lines(header_positions).where(~F.col("is_header") | is_headerless)
    return parse_with_layout(
        lines.withColumn("layout", F.when(~is_headerless, F.col("layout")))
    )


def parse_with_layout(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into the log columns using the field positions in its ``layout``.

    Positions are 1-based, and 0 marks a missing column. A null layout means the default order.
    """
    layout = F.col("layout")
    line = F.col("line")
    num_columns = len(LOG_COLUMNS)
    needs_reorder = layout != F.sequence(F.lit(1), F.lit(num_columns))
    selected_fields = [
        F.get("fields", layout[index] - 1) for index in range(num_columns)
    ]
    reordered = F.array_join(F.array(*selected_fields), ",", null_replacement="")
    lines = lines.withColumn("fields", F.when(needs_reorder, split_fields(line)))
    return lines.select(
        parse_log_fields(F.when(needs_reorder, reordered).otherwise(line)), "source_key"
    )


def header_positions(header: Column) -> Column:
    """Return each log column's first position in the header (1-based), or 0 if it is missing."""
    names = header_names(split_fields(header))
    return F.transform(
        expected_header_names(), lambda name: F.array_position(names, name).cast("int")
    )
