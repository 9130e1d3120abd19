"""Move processed files from the landing zone to the archive, on the executors.

A source file leaves the landing zone only once the archive has a complete copy, and every move is
idempotent. No file is deleted or overwritten. If the archive key already exists, the redundant file
goes to ``archive/superseded/``: the older copy, or the source file if the two are identical.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.keys import archive_key
from loglake.lake import SUPERSEDED_PREFIX, Lake
from loglake.session import frees_scratch, is_empty, materialize
from loglake.sources.csv_logs import list_zone
from loglake.sources.manifests import map_files
from loglake.sources.storage import Folder


class IncompleteArchiveError(OSError):
    """Some files could not be moved; all others were. ``failures`` lists them with their errors."""

    def __init__(self, failures_df: DataFrame):
        key, error = failures_df.first()
        super().__init__(
            f"{failures_df.count()} file(s) not archived, such as {key}: {error}"
        )
        self.failures = failures_df


def archive_files(spark: SparkSession, lake: Lake) -> DataFrame:
    """Move every CSV file in the landing zone to the archive and return a per-file report.

    ``outcome`` shows whether the archived copy was missing (``moved``), identical
    (``already_copied``) or different (``replaced``). See :func:`inspect_archived` for other columns.
    """
    files_df = materialize(
        compare_with_archive(list_zone(spark, lake, lake.landing), lake)
    )
    move_to_archive(files_df, lake)
    outcome = (
        F.when(F.col("archive_holds") == "same", "already_copied")
        .when(F.col("archive_holds") == "other", "replaced")
        .otherwise("moved")
    )
    report_df = files_df.select("object_key", "archive_key", outcome.alias("outcome"))
    return inspect_archived(report_df, lake)


def with_archive_key(files: DataFrame, lake: Lake) -> DataFrame:
    """Add each landing file's ``archive_key``."""
    return files.withColumn(
        "archive_key", archive_key("object_key", lake.landing, lake.archive)
    )


def compare_with_archive(files: DataFrame, lake: Lake) -> DataFrame:
    """Add ``archive_key`` and the content comparison ``archive_holds``: nothing, same or other."""
    root = lake.root

    def compare_file(file: dict) -> dict:
        return {
            "archive_holds": _compare_archived_copy(
                root, file["object_key"], file["archive_key"]
            )
        }

    return map_files(
        with_archive_key(files, lake), root, compare_file, "archive_holds string"
    )


@frees_scratch
def move_to_archive(files: DataFrame, lake: Lake) -> None:
    """Archive the files in a manifest; raise :class:`IncompleteArchiveError` if any move fails.

    Files modified since they were listed are skipped, because their new rows are not loaded yet.
    """
    root = lake.root

    def move_file(file: dict) -> dict | None:
        source_key = file["object_key"]
        target_key = file["archive_key"]
        listed_version = file["size_bytes"], file["modified_micros"]
        try:
            source_stat = root.stat(source_key)
            if (
                source_stat
                and (source_stat.size_bytes, source_stat.modified_micros)
                != listed_version
            ):
                return None
            archive_state = (
                _compare_archived_copy(root, source_key, target_key)
                if source_stat
                else "nothing"
            )
            superseded_key = f"{SUPERSEDED_PREFIX}{uuid.uuid4().hex}/{target_key}"
            if archive_state == "other":
                root.move(target_key, superseded_key)
            root.move(
                source_key, superseded_key if archive_state == "same" else target_key
            )
        except OSError as error:
            return {"error": str(error)}
        return None

    manifest_df = with_archive_key(files, lake).select(
        "object_key",
        "archive_key",
        "size_bytes",
        F.unix_micros("last_modified").alias("modified_micros"),
    )
    results_df = map_files(manifest_df, root, move_file, "error string")
    failures_df = materialize(
        results_df.dropna(subset="error").select("object_key", "error")
    )
    if not is_empty(failures_df):
        raise IncompleteArchiveError(failures_df)


def inspect_archived(files: DataFrame, lake: Lake) -> DataFrame:
    """Add ``size_bytes`` and ``sha256`` of each file's archived copy, and ``in_landing``.

    Checksums require reading every byte, so the result is evaluated lazily.
    """
    root = lake.root

    def inspect_file(file: dict) -> dict:
        archive_stat = root.stat(file["archive_key"])
        metadata = {"in_landing": root.exists(file["object_key"])}
        if archive_stat and not archive_stat.is_folder:
            metadata.update(
                size_bytes=archive_stat.size_bytes,
                sha256=root.sha256(archive_stat.object_key),
            )
        return metadata

    schema = "size_bytes bigint, sha256 string, in_landing boolean"
    return map_files(with_archive_key(files, lake), root, inspect_file, schema)


def _compare_archived_copy(root: Folder, source_key: str, target_key: str) -> str:
    target_stat = root.stat(target_key)
    if target_stat is None or target_stat.is_folder:
        return "nothing"
    source_stat = root.stat(source_key)
    if source_stat is None:
        return "same"
    is_identical = source_stat.size_bytes == target_stat.size_bytes and root.sha256(
        source_key
    ) == root.sha256(target_key)
    return "same" if is_identical else "other"
