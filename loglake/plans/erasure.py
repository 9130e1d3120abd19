"""Erase user data from every table and file in a lake, so no load or replay can restore it.

Spark finds the files that reference the users. One task then rewrites each file under the same
key, streaming its contents and atomically replacing the old version. Other jobs retain the files
they replace; this one must leave no copy.
"""

import hashlib
from collections.abc import Iterator, Sequence
from io import BytesIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.lake import SUPERSEDED_PREFIX, TABLE_PREFIX, Lake
from loglake.session import frees_scratch, materialize, empty_dataframe
from loglake.sources.manifests import list_files, map_files
from loglake.sources.scans import load_by_keys, scan_files, scanned_key
from loglake.sources.storage import WORK_PREFIX, Folder
from loglake.sources.tables import (
    RETIRED_PREFIX,
    STAGING_PREFIX,
    recover_pending_change,
)

# Files have been loaded with these two columns swapped, so an id can be in either.
_ID_COLUMNS = ("user_id", "action")
_SEARCH_SCHEMA = "user_id string, action string, source_key string"


@frees_scratch
def erase_users(spark: SparkSession, lake: Lake, user_ids: Sequence[str]) -> DataFrame:
    """Remove the users' rows from all tables and retired files, and their lines from all files.

    Matching ignores case, double quotes and surrounding spaces. A line and its terminator are
    removed if any comma-separated field matches; all other bytes are preserved. Do not run other
    jobs concurrently. Stream checkpoints are not rewritten, so restart ``stream_user_state`` with
    a fresh checkpoint afterwards.

    Returns the number of lines ``removed`` from each file, with its ``zone`` (``landing`` or
    ``archive``) and new ``sha256``, and the number of rows removed from the ``processed`` table
    per source file.
    """
    normalized_ids = frozenset(map(_normalize_value, user_ids))
    if "" in normalized_ids:
        raise ValueError("A blank user id would match every empty field.")
    recover_pending_change(spark, lake.processed)
    key = F.col("object_key")
    files_df = list_files(spark, lake.root)
    is_table_file = key.rlike(f"^({TABLE_PREFIX}|{RETIRED_PREFIX}|{STAGING_PREFIX})")
    is_data_file = (
        is_table_file & key.endswith(".parquet") & ~key.contains("/_temporary/")
    )
    line_report_df = _erase_lines(
        files_df.where(~is_table_file & ~key.startswith(WORK_PREFIX)),
        lake,
        normalized_ids,
    )
    row_report_df = _erase_rows(files_df.where(is_data_file), lake, normalized_ids)
    return line_report_df.unionByName(row_report_df, allowMissingColumns=True)


def _normalize_value(value: str) -> str:
    return value.replace('"', "").strip(" ").lower()


def _erase_lines(
    files_df: DataFrame, lake: Lake, normalized_ids: frozenset[str]
) -> DataFrame:
    root = lake.root

    def should_keep_line(line: bytes) -> bool:
        fields = line.rstrip(b"\r\n").decode(errors="replace").split(",")
        return normalized_ids.isdisjoint(map(_normalize_value, fields))

    def summarize_erasure(file: dict) -> dict:
        key = file["object_key"]
        digest = hashlib.sha256()
        removed_count = 0
        for line in root.lines(key):
            if should_keep_line(line):
                digest.update(line)
            else:
                removed_count += 1
        return {"removed": removed_count, "sha256": digest.hexdigest()}

    def rewrite_file(file: dict) -> None:
        root.write(
            file["object_key"], filter(should_keep_line, root.lines(file["object_key"]))
        )

    # Count in a separate pass first, so a retried rewrite cannot corrupt the report.
    counts_df = map_files(
        files_df, root, summarize_erasure, "removed bigint, sha256 string"
    )
    affected_df = materialize(counts_df.where(F.col("removed") > 0))
    map_files(affected_df, root, rewrite_file, "done boolean").write.format(
        "noop"
    ).mode("append").save()
    key = F.col("object_key")
    in_archive = key.startswith(lake.archive) | key.startswith(SUPERSEDED_PREFIX)
    zone = F.when(in_archive, "archive").otherwise("landing").alias("zone")
    return affected_df.select(zone, key.alias("location"), "removed", "sha256")


def _erase_rows(
    files_df: DataFrame, lake: Lake, normalized_ids: frozenset[str]
) -> DataFrame:
    spark, root = files_df.sparkSession, lake.root

    def read_parquet_files(keys: Sequence[str]) -> DataFrame:
        if not keys:
            return empty_dataframe(spark, f"{_SEARCH_SCHEMA}, object_key string")
        reader = spark.read.format("parquet").schema(_SEARCH_SCHEMA)
        return load_by_keys(reader, root, keys).withColumn(
            "object_key", scanned_key(root)
        )

    def matches_user_id(column: str) -> Column:
        return F.lower(F.trim(F.translate(column, '"', ""))).isin(*normalized_ids)

    def rewrite_file(file: dict) -> None:
        root.write(
            file["object_key"],
            _filter_parquet_file(root, file["object_key"], normalized_ids),
        )

    rows_df = scan_files(read_parquet_files, files_df.select("object_key"))
    matched_df = rows_df.where(F.greatest(*map(matches_user_id, _ID_COLUMNS)))
    counts_df = materialize(matched_df.groupBy("object_key", "source_key").count())
    affected_df = files_df.join(counts_df, "object_key", "left_semi")
    map_files(affected_df, root, rewrite_file, "done boolean").write.format(
        "noop"
    ).mode("append").save()
    return (
        counts_df.where(F.col("object_key").startswith(f"{lake.processed.key}/"))
        .groupBy(
            F.lit("processed").alias("zone"), F.col("source_key").alias("location")
        )
        .agg(F.sum("count").alias("removed"))
    )


def _filter_parquet_file(
    root: Folder, key: str, normalized_ids: frozenset[str]
) -> Iterator[bytes]:
    """Yield the bytes of a Parquet file with the users' rows removed, one batch at a time."""
    filesystem, path = root.locate(key)
    buffer = BytesIO()

    def drain_buffer() -> bytes:
        chunk = buffer.getvalue()
        buffer.seek(0)
        buffer.truncate()
        return chunk

    with pq.ParquetFile(
        path, filesystem=filesystem, coerce_int96_timestamp_unit="us"
    ) as source:
        id_columns = [name for name in _ID_COLUMNS if name in source.schema_arrow.names]
        uses_int96 = any(column.physical_type == "INT96" for column in source.schema)
        options = {"use_deprecated_int96_timestamps": uses_int96}
        with pq.ParquetWriter(buffer, source.schema_arrow, **options) as writer:
            for batch in source.iter_batches():
                id_values = zip(*[batch[name].to_pylist() for name in id_columns])
                keep_mask = [
                    normalized_ids.isdisjoint(map(_normalize_value, filter(None, row)))
                    for row in id_values
                ]
                writer.write_batch(batch.filter(pa.array(keep_mask)))
                yield drain_buffer()
    yield drain_buffer()
