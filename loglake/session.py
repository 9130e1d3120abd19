"""Utilities for the caller's Spark session: shared scratch space and scoped SQL settings."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglake.sources.storage import FILE_OPTIONS, Folder

_LOG = logging.getLogger(__name__)

# DataFrames materialized by the innermost running job, paired with their scratch directories.
_MATERIALIZED: ContextVar[list[tuple[DataFrame, Folder]]] = ContextVar("materialized")


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Name a new folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None or Folder(configured_dir).path not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loglake-"))
    return Folder(f"{sc.getCheckpointDir()}/loglake-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch space and read it back, truncating its lineage.

    The result survives executor loss, and later actions cannot repeat the side effects of upstream
    tasks. Spark also gets accurate size statistics, so the result is broadcast only if it is small.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark)
    # Optimize skewed joins even if that requires an extra shuffle.
    with sql_settings(spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}):
        df.write.options(**FILE_OPTIONS).parquet(folder.uri())
    materialized = (
        spark.read.options(**FILE_OPTIONS).schema(df.schema).parquet(folder.read_path())
    )
    _MATERIALIZED.get([]).append((materialized, folder))
    return materialized


def frees_scratch(job: Callable) -> Callable:
    """Decorate a job to delete its materialized intermediate results after it succeeds.

    If the job returns a DataFrame, it is materialized first and is the only result retained.
    """

    @wraps(job)
    def wrapper(*args, **kwargs):
        parent_scope = _MATERIALIZED.get([])
        job_scope = []
        token = _MATERIALIZED.set(job_scope)
        try:
            result = job(*args, **kwargs)
            if isinstance(result, DataFrame) and not any(
                result is df for df, _ in job_scope
            ):
                result = materialize(result)
        finally:
            _MATERIALIZED.reset(token)
        for df, folder in job_scope:
            if df is result:
                parent_scope.append((df, folder))
            else:
                _delete_scratch_folder(folder)
        return result

    return wrapper


def _delete_scratch_folder(folder: Folder) -> None:
    try:
        filesystem, path = folder.locate("")
        filesystem.delete_dir(path)
    except (OSError, ValueError) as error:
        _LOG.warning("Could not free the scratch folder %s: %s", folder.uri(), error)


def is_empty(df: DataFrame) -> bool:
    """Like ``DataFrame.isEmpty``, but stops at the first row instead of starting every task."""
    return not df.select(F.lit(True)).take(1)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).limit(0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for a full shuffle."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)


@lru_cache(maxsize=1)
def file_name_encoding(spark: SparkSession) -> str:
    """Return the encoding that the session's JVM uses for local file names."""
    reflect_args = ("java.lang.System", "getProperty", "sun.jnu.encoding")
    return (
        spark.range(1, numPartitions=1)
        .select(F.reflect(*map(F.lit, reflect_args)))
        .first()[0]
    )


@contextmanager
def sql_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override SQL settings for the duration of a ``with`` block.

    The overrides are visible to other threads sharing the session, so use only settings that
    cannot change a result or fail a running query.
    """
    previous_values = {}
    for name, value in settings.items():
        # Don't restore a setting that already has this value; another thread's block may own it.
        if (current := spark.conf.get(name, None)) != str(value):
            previous_values[name] = current
            spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
