"""Replicate a lake to a secondary storage location."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.lake import Lake
from loglake.session import frees_scratch, materialize
from loglake.sources.manifests import list_files, map_files
from loglake.sources.storage import WORK_PREFIX
from loglake.sources.tables import RETIRED_PREFIX


class MirrorMismatchError(RuntimeError):
    """The mirrored table differs from the source, e.g. after a concurrent write. Retry the sync."""


@frees_scratch
def mirror_lake(spark: SparkSession, lake: Lake, mirror: Lake) -> DataFrame:
    """Sync all of a lake's files and tables to a mirror without modifying the lake.

    Only missing and changed files are copied; files of equal size are compared by checksum. Once
    all copies complete, keys no longer in the lake are moved under the mirror's retired prefix.

    Returns each key outside the processed and loads tables, with its ``outcome`` (``copied``,
    ``replaced``, ``unchanged`` or ``removed``) and its ``size_bytes`` and ``sha256`` in the mirror.
    """
    source, target = lake.root, mirror.root
    longer_uri, shorter_uri = sorted(
        (f"{source.uri()}/", f"{target.uri()}/"), key=len, reverse=True
    )
    if longer_uri.startswith(shorter_uri):
        raise ValueError("A lake and its mirror must not contain each other.")
    retired_prefix = f"{RETIRED_PREFIX}mirror-{uuid.uuid4().hex}/"

    def sync_file(file: dict) -> dict:
        key = file["object_key"]
        target_size = file["held_bytes"]
        same_size = target_size == file["size_bytes"]
        if same_size and (digest := target.sha256(key)) == source.sha256(key):
            return {"outcome": "unchanged", "sha256": digest}
        target.write(key, source.read(key))
        outcome = "copied" if target_size is None else "replaced"
        return {"outcome": outcome, "sha256": target.sha256(key)}

    def retire_file(file: dict) -> dict:
        target.move(file["object_key"], retired_prefix + file["object_key"])
        return {"outcome": "removed"}

    source_files = list_files(spark, source, skip=[WORK_PREFIX]).drop("last_modified")
    target_files = list_files(spark, target, skip=[WORK_PREFIX]).drop("last_modified")
    joined_files = source_files.join(
        target_files.toDF("object_key", "held_bytes"), "object_key", "left"
    )
    synced = materialize(
        map_files(joined_files, target, sync_file, "outcome string, sha256 string")
    )
    stale_files = target_files.select("object_key").join(
        source_files, "object_key", "left_anti"
    )
    removed = materialize(map_files(stale_files, target, retire_file, "outcome string"))
    if _compute_table_checksum(spark, lake) != _compute_table_checksum(spark, mirror):
        raise MirrorMismatchError(
            f"The processed table of {mirror} differs from that of {lake}."
        )
    report = synced.unionByName(removed, allowMissingColumns=True)
    for table in (lake.processed, lake.loads):
        report = report.where(~F.col("object_key").startswith(f"{table.key}/"))
    return report.select("object_key", "outcome", "size_bytes", "sha256")


def _compute_table_checksum(spark: SparkSession, lake: Lake) -> tuple:
    """Return the processed table's row count and an order-independent sum of its row hashes."""
    hash_sum = F.sum(F.xxhash64("*").cast("decimal(38, 0)"))
    return tuple(lake.processed.read(spark).select(F.count("*"), hash_sum).first())
