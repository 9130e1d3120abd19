"""Helpers for scanning files and mapping rows to their source files.

Spark reports file paths URL-encoded. Path filters prune files before they are opened, but are
also evaluated for every row, so the filters here compare encoded paths without decoding them.
"""

import re
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from loglake.session import sql_settings
from loglake.sources.storage import Folder

# Maximum number of file paths passed to a single reader.
MAX_NAMED_FILES = 100_000

_PATH_COLUMN = "_metadata.file_path"
_ENCODED_IN_PATHS = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')


def scanned_key(root: Folder) -> Column:
    """Return the object key of each row's source file."""
    encoded_key = _encoded_relative_path(root, "")
    decoded_key = F.url_decode(F.replace(encoded_key, F.lit("+"), F.lit("%2B")))
    return F.when(F.col(_PATH_COLUMN).contains("%"), decoded_key).otherwise(encoded_key)


def is_direct_child(root: Folder, prefix: str) -> Column:
    """Check whether a row's source file is directly under ``prefix``, not in a subdirectory."""
    return F.endswith(
        _PATH_COLUMN, F.concat(F.lit(_encode_path(root, prefix)), "_metadata.file_name")
    )


def has_underscore_segment(root: Folder, prefix: str) -> Column:
    """Check whether any segment of a row's source path after ``prefix`` starts with ``_``."""
    relative_path = F.concat(F.lit("/"), _encoded_relative_path(root, prefix))
    return F.col(_PATH_COLUMN).contains("/_") & relative_path.contains("/_")


def _encode_path(root: Folder, prefix: str) -> str:
    path = _ENCODED_IN_PATHS.sub(lambda match: quote(match[0]), f"{root.path}/{prefix}")
    return root.authority + path


def _encoded_relative_path(root: Folder, prefix: str) -> Column:
    base_path = _encode_path(root, prefix)
    return F.substr(_PATH_COLUMN, F.instr(_PATH_COLUMN, base_path) + len(base_path))


def scan_files(
    scan: Callable[[Sequence[str]], DataFrame], files: DataFrame
) -> DataFrame:
    """Read only the files listed in the first column of ``files``, each exactly once.

    ``scan`` reads a list of keys and returns each row's file key in a column of the same name. Any
    other columns of ``files`` are added with a broadcast join to avoid shuffling the rows. Files
    are batched by ``MAX_NAMED_FILES`` to limit how much is collected and broadcast at a time.
    """
    key_col = F.col(files.columns[0])
    batch_scans = []
    remaining_files = files
    while True:
        batch = remaining_files.orderBy(key_col).limit(MAX_NAMED_FILES).toArrow()
        keys = batch.column(0).to_pylist()
        with limit_listing_parallelism(files.sparkSession):
            rows = scan(keys)
        if len(files.columns) > 1:
            file_metadata = files.sparkSession.createDataFrame(batch, files.schema)
            rows = rows.join(F.broadcast(file_metadata), files.columns[0])
        batch_scans.append(rows)
        if len(keys) < MAX_NAMED_FILES:
            return reduce(lambda acc, df: acc.union(df), batch_scans)
        remaining_files = files.where(key_col > keys[-1])


def load_by_keys(
    reader: DataFrameReader, root: Folder, keys: Sequence[str]
) -> DataFrame:
    """Load files by literal path, without interpreting special characters as glob patterns.

    No partition columns are inferred.
    """
    # Disable globbing, as Spark's file stream source does. Even an escaped glob triggers a directory
    # listing and cannot contain a colon. Without recursive lookup, rows would be duplicated.
    literal_path_options = {"__globPaths__": "false", "recursiveFileLookup": "true"}
    return reader.options(**{**root.spark_options, **literal_path_options}).load(
        [*map(root.uri, keys)]
    )


def select_source_keys(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Select a manifest's ``object_key`` as ``source_key``, along with ``extra_cols``."""
    return files.select(F.col("object_key").alias("source_key"), *extra_cols)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Spark's file listing to one task per core instead of one per file."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return sql_settings(spark, {setting: spark.sparkContext.defaultParallelism})
