"""Build and process manifests (DataFrames with one row per file) on the executors.

Spark's built-in file sources skip empty files and names that start with ``_`` or a dot. The lake
must track those too, so these functions list the storage directly.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatchcase
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loglake.session import materialize
from loglake.sources.storage import ListingEntry, Folder

_ENTRY_SCHEMA = (
    "object_key string, size_bytes bigint, modified_micros bigint, is_folder boolean"
)
_ENTRIES_PER_BATCH = 10_000
# Remote storage requests are I/O-bound, so each task runs several concurrently.
_MAX_CONCURRENT_REQUESTS = 8


def list_files(
    spark: SparkSession,
    root: Folder,
    prefix: str = "",
    nested: bool = True,
    skip: Sequence[str] = (),
) -> DataFrame:
    """List ``object_key``, ``size_bytes`` and ``last_modified`` for all files under a prefix.

    No file is opened, and a missing directory returns no rows. ``skip`` lists prefixes to exclude.
    """

    def top_level() -> Iterator[ListingEntry]:
        for entry in root.entries(prefix):
            if not entry.is_folder or (nested and f"{entry.object_key}/" not in skip):
                yield entry

    return _list_distributed(
        spark, top_level, partial(root.walk, skip=skip) if nested else None
    )


def glob_files(spark: SparkSession, pattern: str) -> tuple[Folder, DataFrame]:
    """Expand a glob, returning the directory before its first wildcard and a manifest of matches.

    As in a shell, matching is case-sensitive, wildcards match neither slashes nor leading dots,
    and directories can match too. A subdirectory that cannot be listed is returned in place of its
    files, so an unreachable host is reported without blocking the others.
    """
    parts = pattern.split("/")
    wildcard_indices = [
        index for index, part in enumerate(parts) if re.search(r"[*?\[]", part)
    ]
    split_index = wildcard_indices[0] if wildcard_indices else len(parts) - 1
    root = Folder("/".join([*parts[:split_index], ""]) or ".")
    segments = [part for part in parts[split_index:] if part]

    def iter_matches(folder: str, depth: int) -> Iterator[ListingEntry]:
        segment = segments[depth]
        is_last = depth == len(segments) - 1
        for entry in root.entries(folder):
            name = entry.object_key.rpartition("/")[2]
            is_visible = segment.startswith(".") or not name.startswith(".")
            if (
                is_visible
                and fnmatchcase(name, segment)
                and (is_last or entry.is_folder)
            ):
                yield entry

    def descend(folder: str, depth: int = 1) -> Iterator[ListingEntry]:
        try:
            entries = list(iter_matches(folder, depth))
        except OSError:
            yield ListingEntry(folder, None, None, is_folder=True)
            return
        for entry in entries:
            if depth == len(segments) - 1:
                yield entry
            else:
                yield from descend(entry.object_key, depth + 1)

    return root, _list_distributed(
        spark, lambda: iter_matches("", 0), descend if len(segments) > 1 else None
    )


def _list_distributed(
    spark: SparkSession,
    top_level: Callable[[], Iterator[ListingEntry]],
    descend: Callable[[str], Iterator[ListingEntry]] | None,
) -> DataFrame:
    """List the top-level directory in one task, then list its subdirectories in parallel."""
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def to_batches(entries: Iterator[ListingEntry]) -> Iterator[pa.RecordBatch]:
        while page := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*page)], schema=arrow_schema
            )

    def expand_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[ListingEntry]:
        for batch in batches:
            for entry in map(ListingEntry, *batch.to_pydict().values()):
                yield from descend(entry.object_key) if entry.is_folder else [entry]

    def list_top_level(
        seed_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _ in seed_batches:
            yield from to_batches(top_level())

    entries = spark.range(1, numPartitions=1).mapInArrow(list_top_level, schema)
    if descend:
        entries = _repartition_by_key(entries).mapInArrow(
            lambda batches: to_batches(expand_folders(batches)), schema
        )
    last_modified = F.timestamp_micros("modified_micros").alias("last_modified")
    # Materialize to snapshot the listing and give Spark accurate size statistics.
    return materialize(entries.select("object_key", "size_bytes", last_modified))


def _repartition_by_key(files: DataFrame) -> DataFrame:
    """Repartition across all cores, since the rows are small but each is expensive to process.

    Hash partitioning on the key (the first column) keeps partition assignment stable if a lost
    listing task is retried and finds more files.
    """
    return files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, files.columns[0]
    )


def _repartition_by_size(files: DataFrame, size: str) -> DataFrame:
    """Assign files to partitions round-robin, largest first, to roughly balance bytes per task."""
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    partition_id = F.pmod(
        F.monotonically_increasing_id() + F.hash(F.spark_partition_id()), num_partitions
    )
    sorted_files = files.sortWithinPartitions(F.desc(size), files.columns[0])
    return (
        sorted_files.withColumn("task", partition_id.cast("int"))
        .repartitionById(num_partitions, "task")
        .drop("task")
    )


def map_files(
    files: DataFrame,
    root: Folder,
    func: Callable[[dict], dict | None],
    result_ddl: str,
    size: str = "size_bytes",
) -> DataFrame:
    """Apply ``func`` on the executors to each row of a manifest of files under ``root``.

    ``func`` returns values for the new columns declared in ``result_ddl``; omitted columns are
    null. If the manifest has the column named by ``size``, it is used to balance the partitions.
    ``func`` must be idempotent, because Spark retries a task when its executor is lost.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                result or {} for result in for_each(root, func, batch.to_pylist())
            ]
            result_batch = pa.RecordBatch.from_pylist(results, schema=arrow_schema)
            names = batch.schema.names + result_batch.schema.names
            yield pa.record_batch(batch.columns + result_batch.columns, names=names)

    partitioned_files = (
        _repartition_by_size(files, size)
        if size in files.columns
        else _repartition_by_key(files)
    )
    return partitioned_files.mapInArrow(
        process_batches, StructType([*files.schema, *result_schema])
    )


def for_each(root: Folder, func: Callable, items: Sequence) -> list:
    """Apply a storage operation to a bounded number of items, concurrently for remote storage."""
    if root.scheme == "file":
        return [func(item) for item in items]
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(func, items))


def with_sha256(files: DataFrame, root: Folder) -> DataFrame:
    """Add ``sha256``, the hex digest of each file's contents, or null if the file is unreadable."""

    def compute_digest(file: dict) -> dict | None:
        try:
            return {"sha256": root.sha256(file["object_key"])}
        except OSError:
            return None

    return map_files(files, root, compute_digest, "sha256 string")
