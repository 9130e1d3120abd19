"""Upload log files from the hosts to the landing zone under timestamped keys.

The copy runs on the executors, so the source files must be accessible to them. Sources are never
modified, nothing in the lake is overwritten, and one failed file does not block the others.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.keys import landing_key
from loglake.lake import TABLE_PREFIX, Lake
from loglake.operators.naming import plan_landing_keys
from loglake.operators.skew import with_group_aggregates
from loglake.session import frees_scratch, is_empty, materialize
from loglake.sources.manifests import glob_files, list_files, map_files, with_sha256
from loglake.sources.storage import WORK_PREFIX, Folder
from loglake.sources.tables import Change

_DIGESTS_SCHEMA = (
    "object_key string, size_bytes bigint, last_modified timestamp, sha256 string"
)


@frees_scratch
def land_files(
    spark: SparkSession, source_pattern: str, lake: Lake, stamp: datetime | None = None
) -> DataFrame:
    """Copy files matching a glob pattern to the landing zone and return a per-file report.

    ``source_path`` is relative to the directory before the pattern's first wildcard. ``status`` is
    ``landed``, ``failed``, or ``collision`` if several files map to the key or it is already in
    use. ``size_bytes`` and ``sha256`` are read back from the copy. ``stamp`` defaults to the
    current UTC time.
    """
    source_root, matched_files = glob_files(spark, source_pattern)
    return _copy_to_landing(
        _to_source_manifest(matched_files),
        source_root,
        lake,
        stamp or datetime.now(timezone.utc),
    )


@frees_scratch
def land_unseen_files(
    spark: SparkSession, source_pattern: str, lake: Lake, stamp: datetime | None = None
) -> DataFrame:
    """Like :func:`land_files`, but skip files whose content is already in the lake.

    Adds two statuses: ``known``, with the smallest key that has the same content in ``known_key``,
    and ``duplicate`` for all but the smallest path among identical source files.
    """
    stamp = stamp or datetime.now(timezone.utc)
    source_root, matched_files = glob_files(spark, source_pattern)
    sources = materialize(with_sha256(matched_files, source_root))

    existing_digests = _lake_digests(
        lake, sizes=sources.select("size_bytes").distinct()
    )
    # Union the source files with the existing lake files. Only source rows have a source_path.
    all_files = _to_source_manifest(sources).unionByName(
        existing_digests.select("sha256", "object_key"), allowMissingColumns=True
    )
    aggregates = {"known_key": F.min("object_key"), "first_path": F.min("source_path")}
    status = (
        F.when(F.col("sha256").isNull(), "failed")
        .when(F.col("known_key").isNotNull(), "known")
        .when(F.col("source_path") != F.col("first_path"), "duplicate")
    )
    classified = materialize(
        with_group_aggregates(all_files, ["sha256"], aggregates)
        .where(F.col("source_path").isNotNull())
        .select(
            "source_path",
            landing_key("source_path", stamp, lake.landing).alias("target_key"),
            status.alias("status"),
            "known_key",
            "source_bytes",
        )
    )

    is_new = F.col("status").isNull()
    copied = _copy_to_landing(
        classified.where(is_new).select("source_path", "source_bytes"),
        source_root,
        lake,
        stamp,
    )
    copied = copied.select("source_path", "target_key", "status")
    return (
        classified.where(~is_new)
        .drop("source_bytes")
        .unionByName(copied, allowMissingColumns=True)
    )


def _to_source_manifest(files: DataFrame) -> DataFrame:
    column_mapping = {"object_key": "source_path", "size_bytes": "source_bytes"}
    return files.drop("last_modified").withColumnsRenamed(column_mapping)


def _lake_digests(lake: Lake, sizes: DataFrame) -> DataFrame:
    """Return the SHA-256 digests of lake files with the given sizes.

    Digests are cached in a table, so each file version is hashed once rather than on every upload.
    """
    spark = sizes.sparkSession
    table = lake.table("file_digests", _DIGESTS_SCHEMA)
    version_columns = ["object_key", "size_bytes", "last_modified"]
    all_files = list_files(spark, lake.root, skip=(TABLE_PREFIX, WORK_PREFIX))
    files = materialize(all_files.join(sizes, "size_bytes", "left_semi"))
    with Change(spark, table) as change:
        unhashed_files = files.join(table.read(spark), version_columns, "left_anti")
        if not is_empty(unhashed_files):
            change.append(
                table, with_sha256(unhashed_files, lake.root).dropna(subset="sha256")
            )
    return table.read(spark).join(files, version_columns, "left_semi")


def _copy_to_landing(
    sources: DataFrame, source_root: Folder, lake: Lake, stamp: datetime
) -> DataFrame:
    root = lake.root
    landing = lake.landing
    archive = lake.archive

    def copy_file(file: dict) -> dict:
        source = file["source_path"]
        target = file["target_key"]
        if file["files_with_key"] > 1:
            return {
                "status": "collision",
                "error": f"{file['files_with_key']} files want this key",
            }
        try:
            source_stat = source_root.stat(source)
            if source_stat is None or source_stat.is_folder:
                return {
                    "status": "failed",
                    "error": "the source is not a readable file",
                }
            if root.exists(archive + target[len(landing) :]):
                return {
                    "status": "collision",
                    "error": "the archive has a file of this name",
                }
            if not root.exists(target):
                root.write(target, source_root.read(source))
            elif root.sha256(target) != source_root.sha256(source):
                return {
                    "status": "collision",
                    "error": "another file waits under this key",
                }
            size = root.stat(target).size_bytes
            return {
                "status": "landed",
                "size_bytes": size,
                "sha256": root.sha256(target),
            }
        except OSError as error:
            return {"status": "failed", "error": str(error)}

    plan = plan_landing_keys(sources, stamp, landing)
    result_schema = "status string, size_bytes bigint, sha256 string, error string"
    copied = map_files(plan, root, copy_file, result_schema, size="source_bytes")
    return materialize(copied.drop("files_with_key", "source_bytes"))
