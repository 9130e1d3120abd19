"""Batch and streaming readers that parse CSV log files into typed rows.

Columns are mapped by position to a fixed schema, with no schema inference. Blank lines and each
file's header (its first non-blank line) are skipped. Malformed lines are kept, with nulls for
missing or unparseable fields. Spark splits large files across tasks.
"""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.csv_text import (
    CSV_OPTIONS,
    TEXT_SCHEMA,
    parse_lines,
    cast_log_fields,
    value_error_reason,
)
from loglake.functions.keys import file_name, is_batch_input, is_csv_in, is_visible_csv
from loglake.functions.times import truncate_to_second
from loglake.lake import Lake
from loglake.operators.skew import lookup_join
from loglake.schema import DELIVERED_LOG_SCHEMA, LOG_COLUMNS
from loglake.session import file_name_encoding, is_empty, empty_dataframe
from loglake.sources.manifests import list_files
from loglake.sources.scans import (
    is_direct_child,
    has_underscore_segment,
    load_by_keys,
    scan_files,
    scanned_key,
    select_source_keys,
)
from loglake.sources.small_files import fetch_data_lines, estimate_fetch_tasks
from loglake.sources.storage import Folder

# Read each zone as a directory, because a glob would cost one lookup per file. Recursive lookup
# also disables partition discovery for subdirectories such as dt=2024-01-15.
ZONE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "[!_.]*.csv"}
_READ_OPTIONS = {**ZONE_OPTIONS, **CSV_OPTIONS, "header": "true"}
_READABLE_NAME_PATTERN = r"(?s)^[^_.].*\.csv\z"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILES_PER_PAGE = 20_000


class NoInputFilesError(FileNotFoundError):
    """Raised when a job that overwrites a table finds no input files. The table is unchanged."""

    def __init__(self, zone_uri: str):
        super().__init__(f"No file matches {zone_uri}/*.csv")


def list_zone(spark: SparkSession, lake: Lake, zone: str) -> DataFrame:
    """Recursively list a zone's ``.csv`` files, including hidden and empty ones."""
    return list_files(spark, lake.root, zone).where(is_csv_in("object_key", zone))


def list_visible_files(spark: SparkSession, lake: Lake, zone: str) -> DataFrame:
    """Recursively list a zone's non-hidden CSV files, the input to incremental jobs."""
    return list_files(spark, lake.root, zone).where(is_visible_csv("object_key", zone))


def list_batch_input(spark: SparkSession, lake: Lake) -> DataFrame:
    """List the landing zone's top-level, non-hidden CSV files, the input to the batch job."""
    files = list_files(spark, lake.root, lake.landing, nested=False)
    return files.where(is_batch_input("object_key", lake.landing))


def list_landing_files(spark: SparkSession, lake: Lake) -> DataFrame:
    """List the landing zone's CSV files with their size and arrival time, truncated to seconds."""
    files = list_zone(spark, lake, lake.landing)
    return files.withColumn("last_modified", truncate_to_second("last_modified"))


def scan_logs_csv(spark: SparkSession, lake: Lake, **options: str) -> DataFrame:
    """Read the landing zone's top-level CSV files into a DataFrame of the five log columns.

    ``options`` are passed to Spark's CSV reader. For example, ``enforceSchema="false"`` rejects
    files with an unexpected header. Raises :class:`NoInputFilesError` if no file matches.
    """
    if lake.root.exists(lake.landing):
        rows = _scan_zone(spark, lake, lake.landing, nested=False, **options)
        if not (is_empty(rows) and is_empty(list_batch_input(spark, lake))):
            return rows.withColumns(cast_log_fields())
    raise NoInputFilesError(lake.root.uri(lake.landing))


def read_zone(
    spark: SparkSession, lake: Lake, zone: str, nested: bool, **options: str
) -> DataFrame:
    """Read a zone's visible CSV files, with ``source_key`` and ``landed_at`` on every row."""
    if not lake.root.exists(zone):
        return empty_dataframe(spark, DELIVERED_LOG_SCHEMA)
    return _select_delivered_logs(
        _scan_zone(spark, lake, zone, nested, **options), lake.root
    )


def read_manifest_logs(
    lake: Lake, files: DataFrame, *extra_cols: str, strict: bool = False
) -> DataFrame:
    """Read a manifest's files like :func:`read_zone`, adding ``extra_cols`` from the manifest.

    ``strict`` drops malformed lines. When there are many small files, executors fetch them
    directly, so their names are never collected to the driver.
    """
    spark, root = files.sparkSession, lake.root
    if fetch_tasks := estimate_fetch_tasks(files):
        readable_files = files.where(
            file_name("object_key").rlike(_READABLE_NAME_PATTERN)
        )
        manifest = select_source_keys(
            readable_files, *dict.fromkeys(["size_bytes", "last_modified", *extra_cols])
        )
        return _with_manifest_landed_at(
            parse_lines(fetch_data_lines(root, manifest, fetch_tasks), strict),
            *extra_cols,
        )

    def scan(keys: Sequence[str]) -> DataFrame:
        if not keys:
            return empty_dataframe(spark, DELIVERED_LOG_SCHEMA)
        reader = spark.read.format("csv").schema(TEXT_SCHEMA).options(**_READ_OPTIONS)
        rows = load_by_keys(
            reader.option("mode", "DROPMALFORMED") if strict else reader, root, keys
        )
        return _select_delivered_logs(
            rows.where(value_error_reason().isNull()) if strict else rows, root
        )

    manifest = select_source_keys(files, "last_modified", *extra_cols)
    return _with_manifest_landed_at(scan_files(scan, manifest), *extra_cols)


def read_batch_input(lake: Lake, files: DataFrame, **options: str) -> DataFrame:
    """Read the files from :func:`list_batch_input`, passing ``options`` to Spark's CSV reader."""
    if not options and estimate_fetch_tasks(files):
        return read_manifest_logs(lake, files)
    logs = read_zone(files.sparkSession, lake, lake.landing, nested=False, **options)
    return filter_by_manifest(logs, files)


def filter_by_manifest(logs: DataFrame, files: DataFrame) -> DataFrame:
    """Filter batch or streaming logs to a manifest's files, as in :func:`read_manifest_logs`."""
    return _with_manifest_landed_at(
        lookup_join(logs, select_source_keys(files, "last_modified"), ["source_key"])
    )


def _with_manifest_landed_at(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Set ``landed_at`` from the manifest, since it identifies a delivery and Spark rounds it."""
    is_unchanged = truncate_to_second("landed_at") == truncate_to_second(
        "last_modified"
    )
    changed_error = F.raise_error(
        F.concat("source_key", F.lit(" changed since its listing; run again."))
    )
    landed_at = F.when(is_unchanged, F.col("last_modified")).otherwise(changed_error)
    return rows.select(
        *LOG_COLUMNS, "source_key", landed_at.alias("landed_at"), *extra_cols
    )


def stream_landing(
    spark: SparkSession,
    lake: Lake,
    max_bytes_per_batch: int,
    fetch_tasks: int | None = None,
) -> DataFrame:
    """Stream files arriving in the landing zone, with the same columns as :func:`read_zone`.

    For many small files, pass the result of ``estimate_fetch_tasks`` as ``fetch_tasks``. The rows
    and checkpoint are the same in both modes, so the setting can change between runs.
    """
    source = (
        spark.readStream.format("binaryFile" if fetch_tasks else "csv")
        .schema(_FILE_SCHEMA if fetch_tasks else TEXT_SCHEMA)
        .options(**_READ_OPTIONS, **lake.root.spark_options)
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        # Another job may load and archive a failed batch's files before the batch is retried.
        .option("ignoreMissingFiles", True)
        .load(lake.root.read_path(lake.landing))
    )
    visible_source = _filter_visible_files(source, lake.root, lake.landing, nested=True)
    if not fetch_tasks:
        return _select_delivered_logs(visible_source, lake.root)
    files = visible_source.select(scanned_key(lake.root), "length").toDF(
        "source_key", "size_bytes"
    )
    lines = fetch_data_lines(lake.root, files, fetch_tasks, skip_missing=True)
    return parse_lines(lines).select(*DELIVERED_LOG_SCHEMA.names)


def stream_manifest_logs(
    lake: Lake,
    files: DataFrame,
    stream_name: str,
    max_bytes_per_batch: int,
    fetch_tasks: int,
) -> DataFrame:
    """Stream a manifest of many small, visible files, with rows as in :func:`read_manifest_logs`.

    The manifest is written as pages (Parquet files) next to the named stream's checkpoint. The
    stream lists and tracks only the pages, and executors fetch the files they reference. A file is
    never split across micro-batches. On average, a batch holds at most ``max_bytes_per_batch``, or
    a single file.
    """
    root = lake.root
    listings_prefix = lake.listings(stream_name)
    manifest_prefix = f"{listings_prefix}{uuid.uuid4().hex}/"
    manifest = select_source_keys(files, "size_bytes", "last_modified")
    num_files, total_bytes = manifest.select(
        F.count("*"), F.zeroifnull(F.sum("size_bytes"))
    ).first()
    num_batches = min(math.ceil(total_bytes / max_bytes_per_batch), num_files) or 1
    pages_per_batch = math.ceil(num_files / num_batches / _FILES_PER_PAGE) or 1
    pages = manifest.repartition(num_batches * pages_per_batch)
    pages.write.options(**root.spark_options).parquet(root.uri(manifest_prefix))

    manifest_stream = (
        files.sparkSession.readStream.schema(manifest.schema)
        .options(
            **root.spark_options,
            recursiveFileLookup=True,
            maxFilesPerTrigger=pages_per_batch,
        )
        .parquet(root.read_path(listings_prefix))
        # Skip older manifests to avoid duplicates: an interrupted run's pending files are relisted.
        .where(is_direct_child(root, manifest_prefix))
    )
    lines = fetch_data_lines(root, manifest_stream, fetch_tasks, skip_missing=True)
    return _with_manifest_landed_at(parse_lines(lines))


def _scan_zone(
    spark: SparkSession, lake: Lake, zone: str, nested: bool, **options: str
) -> DataFrame:
    _validate_filename_encoding(spark, lake, zone)
    options = {**_READ_OPTIONS, **lake.root.spark_options, **options}
    reader = spark.read.schema(TEXT_SCHEMA).options(**options)
    return _filter_visible_files(
        reader.csv(lake.root.read_path(zone)), lake.root, zone, nested
    )


def _validate_filename_encoding(spark: SparkSession, lake: Lake, zone: str) -> None:
    """Raise if a non-UTF-8 locale would make the JVM silently skip non-ASCII local file names."""
    if lake.root.scheme == "file" and file_name_encoding(spark) != "UTF-8":
        is_non_ascii = F.octet_length("object_key") > F.length("object_key")
        if (
            non_ascii_file := list_visible_files(spark, lake, zone)
            .where(is_non_ascii)
            .first()
        ):
            raise OSError(
                f"Spark cannot see {non_ascii_file.object_key}; start it with LC_ALL=C.UTF-8."
            )


def _filter_visible_files(
    scan: DataFrame, root: Folder, zone: str, nested: bool
) -> DataFrame:
    if nested:
        # Spark already skips hidden directories, except those named like _key=value.
        return scan.where(~has_underscore_segment(root, zone))
    return scan.where(is_direct_child(root, zone))


def _select_delivered_logs(scan: DataFrame, root: Folder) -> DataFrame:
    return scan.select(
        *[column.alias(name) for name, column in cast_log_fields().items()],
        scanned_key(root).alias("source_key"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
