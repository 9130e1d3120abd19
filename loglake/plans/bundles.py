"""Compact small archived files into compressed bundles, and restore them.

A bundle is one Parquet file. Each archived file is stored as consecutive rows holding one
size-limited chunk each, so neither bundling nor restoring loads a whole file into memory.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.times import truncate_to_second, utc_date
from loglake.lake import Lake
from loglake.operators.ordering import with_prefix_sums
from loglake.plans.maintenance import TARGET_FILE_BYTES
from loglake.session import frees_scratch, materialize
from loglake.sources.manifests import list_files
from loglake.sources.storage import Folder
from loglake.sources.tables import Change, Table, as_partitioned

_VERSION_COLUMNS = ["object_key", "last_modified", "size_bytes"]
_BYTES_PER_BATCH = 8 << 20


def bundles_table(lake: Lake) -> Table:
    """Return the table of bundled file chunks, with one partition and one file per bundle."""
    schema = (
        "object_key string, last_modified timestamp, size_bytes bigint, "
        "piece bigint, content binary, bundle string"
    )
    return lake.table("archive_bundles", schema, partition_by="bundle")


@frees_scratch
def bundle_archive(
    spark: SparkSession, lake: Lake, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Bundle every archived file that is not yet bundled, and return all bundled files.

    A bundle holds whole files from one UTC day, about ``target_bytes`` before compression. Files
    are identified by key, size and modification time to the second. The archive is not modified.
    """
    table, root = bundles_table(lake), lake.root

    def read_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_indices, chunk_indices, contents in _iter_chunk_batches(
                root, batch["object_key"].to_pylist()
            ):
                chunk_batch = batch.take(list(file_indices)).append_column(
                    "piece", pa.array(chunk_indices)
                )
                yield chunk_batch.append_column(
                    "content", pa.array(contents, pa.binary())
                )

    files_df = list_files(spark, root, lake.archive)
    files_df = files_df.withColumn("last_modified", truncate_to_second("last_modified"))
    with Change(spark, table) as change:
        unbundled_df = files_df.join(table.read(spark), _VERSION_COLUMNS, "left_anti")
        plan_df = materialize(_plan_bundles(unbundled_df, target_bytes))
        if num_tasks := plan_df.select("task").distinct().count():
            partitioned_df = plan_df.repartitionById(num_tasks, "task").select(
                *_VERSION_COLUMNS, "bundle"
            )
            schema = f"{partitioned_df.schema.toDDL()}, piece long, content binary"
            change.append(
                table, partitioned_df.mapInArrow(read_chunks, schema), as_partitioned
            )
    return _list_bundled_files(table.read(spark))


@frees_scratch
def restore_bundles(spark: SparkSession, lake: Lake, folder: Folder) -> DataFrame:
    """Restore the latest bundled version of each file under ``folder``, using only the bundles.

    Returns the restored files with the ``size_bytes`` and ``sha256`` of the written data.
    """

    def restore_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for key, file_chunks in groupby(chunks, itemgetter(0)):
            folder.write(key, map(itemgetter(1), file_chunks))
            result_columns = [key], [folder.stat(key).size_bytes], [folder.sha256(key)]
            yield pa.record_batch(
                list(result_columns), names=["object_key", "size_bytes", "sha256"]
            )

    chunks_df = bundles_table(lake).read(spark)
    latest_df = materialize(
        _list_bundled_files(chunks_df)
        .groupBy("object_key")
        .agg(F.max(F.struct("last_modified", "bundle_day", "bundle")).alias("newest"))
        .select("object_key", "newest.*")
    )
    restored_df = (
        chunks_df.join(latest_df, ["object_key", "bundle"], "left_semi")
        .repartition("object_key", "bundle")
        .sortWithinPartitions("object_key", "piece")
        .select("object_key", "content")
        .mapInArrow(
            restore_files, "object_key string, size_bytes bigint, sha256 string"
        )
    )
    return latest_df.join(restored_df, "object_key")


def _list_bundled_files(chunks_df: DataFrame) -> DataFrame:
    bundle_day = utc_date("last_modified").alias("bundle_day")
    return chunks_df.where(F.col("piece") == 0).select(
        *_VERSION_COLUMNS, bundle_day, "bundle"
    )


def _plan_bundles(files_df: DataFrame, target_bytes: int) -> DataFrame:
    """Assign each file to a ``bundle``, and each bundle to its own writer ``task``."""
    dated_df = files_df.withColumn("day", utc_date("last_modified"))
    offsets_df = with_prefix_sums(
        dated_df, ["day"], ["object_key"], {"before": F.col("size_bytes")}
    )
    binned_df = materialize(
        offsets_df.withColumn("bin", F.floor(F.col("before") / target_bytes))
    )
    bins_df = binned_df.select("day", "bin").distinct()
    tasks_df = with_prefix_sums(bins_df, [], bins_df.columns, {"task": F.lit(1)})
    bundle_name = F.concat_ws("-", "day", F.lit(uuid.uuid4().hex[:8]), "bin")
    plan_df = binned_df.join(tasks_df, bins_df.columns)
    return plan_df.select(
        *_VERSION_COLUMNS, bundle_name.alias("bundle"), F.col("task").cast("int")
    )


def _iter_chunk_batches(root: Folder, keys: list[str]) -> Iterator[tuple]:
    """Yield size-limited batches of three columns: file index in ``keys``, chunk index, bytes."""
    batch, batch_bytes = [], 0
    for file_index, key in enumerate(keys):
        chunks = root.read(key)
        for chunk_index, chunk in enumerate(chain([next(chunks, b"")], chunks)):
            batch.append((file_index, chunk_index, chunk))
            batch_bytes += len(chunk)
            if batch_bytes >= _BYTES_PER_BATCH:
                yield tuple(zip(*batch))
                batch, batch_bytes = [], 0
    if batch:
        yield tuple(zip(*batch))
