"""Readers for raw CSV data lines, meaning all non-blank lines after a file's header."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.functions.csv_text import is_blank
from loglake.operators.joins import join_key_aggregates
from loglake.session import materialize, empty_dataframe
from loglake.sources.csv_logs import ZONE_OPTIONS
from loglake.sources.scans import (
    load_by_keys,
    scan_files,
    scanned_key,
    select_source_keys,
)
from loglake.sources.storage import Folder

# With a Unicode noncharacter as the delimiter and quoting disabled, the CSV reader returns whole
# lines and still skips each file's header without a shuffle.
_LINE_READ_OPTIONS = {"header": "true", "sep": "\uffff", "quote": ""}


def read_data_lines(root: Folder, files: DataFrame) -> DataFrame:
    """Read the data lines of a manifest's files as ``source_key`` and ``line``."""
    spark = files.sparkSession

    def scan(keys: Sequence[str]) -> DataFrame:
        if not keys:
            return empty_dataframe(spark, "source_key string, line string")
        reader = spark.read.schema("line string").options(
            **ZONE_OPTIONS, **_LINE_READ_OPTIONS
        )
        lines = load_by_keys(reader.format("csv"), root, keys)
        return lines.select(scanned_key(root).alias("source_key"), "line")

    return scan_files(scan, select_source_keys(files))


def find_data_lines(
    root: Folder, files: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Return the data lines matching ``predicate``, with their physical line number in ``line_no``.

    Large files are read in blocks across tasks. A single pass keeps the matching lines and each
    block's line count. Line numbers are then derived from a running total of those counts per file.
    """
    spark = files.sparkSession

    def scan(keys: Sequence[str]) -> DataFrame:
        lines = load_by_keys(
            spark.read.format("text").options(**ZONE_OPTIONS), root, keys
        )
        return lines.select(
            scanned_key(root).alias("source_key"),
            F.col("_metadata.file_block_start").alias("block"),
            # IDs are consecutive within a block because a single task reads it sequentially.
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        )

    line, row_id = F.col("line"), F.col("place")
    matched_line = F.when(~is_blank(line) & predicate(line), F.struct(row_id, line))
    line_stats = materialize(
        scan_files(scan, select_source_keys(files))
        .groupBy("source_key", "block", matched_line.alias("found"))
        .agg(
            F.count("*").alias("lines"),
            F.min(row_id).alias("first_place"),
            F.min(F.when(~is_blank(line), row_id)).alias("first_text"),
        )
    )
    matches = line_stats.dropna(subset="found").select("source_key", "block", "found.*")
    return (
        join_key_aggregates(
            matches, _block_offsets(line_stats), ["source_key", "block"]
        )
        .withColumn("line_no", row_id + F.col("offset"))
        .where(F.col("line_no") > F.col("header_no"))
        .select("source_key", "line_no", "line")
    )


def _block_offsets(line_stats: DataFrame) -> DataFrame:
    """Compute each block's offset from row ID to line number, and its file's header line number."""
    blocks = line_stats.groupBy("source_key", "block").agg(
        F.sum("lines").alias("lines"),
        F.min("first_place").alias("first_place"),
        F.min("first_text").alias("first_text"),
    )
    file_window = Window.partitionBy("source_key")
    lines_before = F.sum("lines").over(file_window.orderBy("block")) - F.col("lines")
    blocks = blocks.withColumn("offset", lines_before + 1 - F.col("first_place"))
    header_no = F.min(F.col("first_text") + F.col("offset")).over(file_window)
    return blocks.select("source_key", "block", "offset", header_no.alias("header_no"))
