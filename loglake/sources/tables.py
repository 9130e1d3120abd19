"""Atomic, crash-safe writes to tables stored as plain Parquet directories.

A change first writes its new files to a staging directory, then commits by writing a small journal
record of which files replace which. Files are moved only after the commit, and moves are
idempotent: if the job fails, readers already see the new state and the next change finishes them.

Replaced files are retained under ``_work/retired/``; this module never deletes data. Tables that
share a journal support one writer at a time: a change that conflicts with another is rejected.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglake.operators.joins import filter_by_keys
from loglake.session import (
    is_empty,
    empty_dataframe,
    get_shuffle_partitions,
    sql_settings,
)
from loglake.sources.manifests import for_each, list_files, map_files
from loglake.sources.scans import scan_files, scanned_key
from loglake.sources.storage import WORK_PREFIX, Folder

# Column added by Table.read_with_files that holds each row's source file key.
FILE_COLUMN = "table_file"
# Move up to this many files from the driver; larger moves justify a Spark job.
MAX_DIRECT_MOVES = 500
STAGING_PREFIX = f"{WORK_PREFIX}staging/"
RETIRED_PREFIX = f"{WORK_PREFIX}retired/"

_FORMAT_OPTIONS = {
    "parquet": {},
    # By default, Spark truncates timestamps to milliseconds and omits null fields.
    "json": {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "ignoreNullFields": "false",
    },
}


class ConcurrentModificationError(RuntimeError):
    """Another job modified the table concurrently. Nothing was committed, so a retry is safe."""


@dataclass(frozen=True)
class Table:
    """A directory of data files with an explicit schema, readable even when empty or missing."""

    root: Folder
    key: str
    schema: StructType
    journal: str
    partition_by: str | None = None
    sort_by: str | None = None
    format: str = "parquet"

    @property
    def options(self) -> dict[str, str]:
        """Spark reader and writer options for the table's files."""
        return {**self.root.spark_options, **_FORMAT_OPTIONS[self.format]}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the latest commit."""
        if _read_pending_steps(self.root, self.journal):
            return self.read_with_files(spark).drop(FILE_COLUMN)
        return self._scan(spark, self.key, with_files=False)

    def read_with_files(self, spark: SparkSession) -> DataFrame:
        """Like :meth:`read`, but include each row's source file key."""
        rows = self._scan(spark, self.key)
        for step in _read_pending_steps(self.root, self.journal):
            if step.table == self.key:
                rows = self._as_if_finished(rows, step)
        return rows

    def read_files(self, files: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Read only the files listed in ``FILE_COLUMN``, adding their ``passthrough_columns``."""
        scan = partial(self._scan, files.sparkSession, self.key)
        return scan_files(scan, files.select(FILE_COLUMN, *passthrough_columns))

    def version(self) -> bytes | None:
        """Return a version token that changes with every commit to a table in this journal."""
        return self.root.read_note(_latest_key(self.journal))

    def _scan(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] | None = None,
        with_files: bool = True,
    ) -> DataFrame:
        if keys is None:
            keys = [folder] if self.root.exists(folder) else []
        if keys:
            reader = (
                spark.read.format(self.format)
                .schema(self.schema)
                .options(**self.options)
            )
            reader = reader.option("basePath", self.root.uri(folder))
            rows = reader.load([*map(self.root.read_path, keys)])
            file = scanned_key(self.root)
        else:
            rows = empty_dataframe(spark, self.schema)
            file = F.lit("")
        # Omit the column here: if it were dropped later, Spark would still produce all file metadata.
        return rows.select(
            *self.schema.names, *([file.alias(FILE_COLUMN)] if with_files else [])
        )

    def _as_if_finished(self, rows: DataFrame, step: "_Step") -> DataFrame:
        spark = rows.sparkSession
        final_key = F.concat(
            F.lit(self.key), F.substr(FILE_COLUMN, F.lit(len(step.staged) + 1))
        )
        staged = self._scan(spark, step.staged).withColumn(FILE_COLUMN, final_key)
        if step.replaces == "all" and not self.root.exists(step.cleared):
            return staged
        excluded = staged.select(FILE_COLUMN).distinct()
        if step.replaces == "listed":
            excluded = excluded.union(_read_step_manifest(spark, self.root, step))
        return (
            rows.join(excluded, FILE_COLUMN, "left_anti")
            .select(*staged.columns)
            .union(staged)
        )


@dataclass(frozen=True)
class _Step:
    """A write to one table within a change. ``replaces`` is "nothing", "listed" or "all"."""

    table: str
    attempt: str
    replaces: str

    @property
    def staged(self) -> str:
        return f"{STAGING_PREFIX}{self.attempt}/{self.table}/rows"

    @property
    def listed(self) -> str:
        return f"{STAGING_PREFIX}{self.attempt}/{self.table}/replaced_files"

    @property
    def cleared(self) -> str:
        return f"{STAGING_PREFIX}{self.attempt}/{self.table}/cleared"

    @property
    def retired(self) -> str:
        return f"{RETIRED_PREFIX}{self.attempt}/{self.table}"


Layout = Callable[[Table, DataFrame], DataFrame]


def in_ranges(table: Table, rows: DataFrame) -> DataFrame:
    """Range-partition rows by the table's partition and sort columns, salted to handle skew.

    Clustering lets a later change to a few days touch only a few files. Sampling the range
    boundaries requires an extra pass over ``rows``.
    """
    sort_columns = [column for column in (table.partition_by, table.sort_by) if column]
    if not sort_columns:
        return in_one_pass(table, rows)
    return rows.withColumn("salt", F.spark_partition_id()).repartitionByRange(
        *sort_columns, "salt"
    )


def in_one_pass(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance each table partition across up to half the shuffle partitions, without sampling.

    This suits newly parsed files, which are expensive to read twice and cover a short time range.
    """
    if not table.partition_by:
        return rows.hint("rebalance")
    salt = F.spark_partition_id() % max(
        get_shuffle_partitions(rows.sparkSession) // 2, 1
    )
    return rows.withColumn("salt", salt).hint("rebalance", table.partition_by, "salt")


def as_partitioned(table: Table, rows: DataFrame) -> DataFrame:
    """Preserve the existing partitioning."""
    return rows


class Change:
    """A context manager for an atomic transaction on the tables of one journal.

    Read the tables inside the block, and write to each at most once. A change with a ``name``
    is applied only once; retries can check ``already_applied`` to skip their work.
    """

    def __init__(self, spark: SparkSession, table: Table, name: str | None = None):
        self._spark = spark
        self._root = table.root
        self._journal = table.journal
        self._attempt = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
        self._name = name or self._attempt
        self._steps: list[_Step] = []
        self.version: bytes | None = None
        self.already_applied = False

    def __enter__(self) -> "Change":
        self.version = self._root.read_note(_latest_key(self._journal))
        _apply_pending_change(self._spark, self._root, self._journal)
        self.already_applied = self._root.exists(
            _applied_key(self._journal, self._name)
        )
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None and self._steps and not self.already_applied:
            if not self._claim():
                raise ConcurrentModificationError(
                    f"Another job changed {self._journal} while this one ran."
                )
            record = {
                "name": self._name,
                "steps": [asdict(step) for step in self._steps],
            }
            self._root.write(_pending_key(self._journal), [json.dumps(record).encode()])
            # Bump the version to reject jobs started since the claim, which missed this commit.
            self.version = f"{self._attempt} decided".encode()
            self._root.write_note(_latest_key(self._journal), self.version)
            _apply_pending_change(self._spark, self._root, self._journal)

    def _claim(self) -> bool:
        """Try to claim the commit. At most one change per base version wins, in any interleaving.

        This is Lamport's splitter, which needs only plain reads and writes of two marker files.
        """
        root, token = self._root, self._attempt.encode()
        version_key = _latest_key(self._journal)
        claim_key = f"{_latest_key(self._journal)}.claim"
        root.write_note(claim_key, token)
        if (
            root.exists(_pending_key(self._journal))
            or root.read_note(version_key) != self.version
        ):
            return False
        root.write_note(version_key, token)
        return root.read_note(claim_key) == token

    def append(
        self, table: Table, rows: DataFrame, layout: Layout = in_one_pass
    ) -> None:
        """Append rows to the table."""
        self._stage(table, rows, "nothing", layout)

    def overwrite(
        self, table: Table, rows: DataFrame, layout: Layout = in_ranges
    ) -> None:
        """Overwrite the entire table, including partitions not present in ``rows``."""
        self._stage(table, rows, "all", layout)

    def clear(self, table: Table) -> None:
        """Truncate the table if it exists."""
        if self._root.exists(table.key):
            self.overwrite(table, empty_dataframe(self._spark, table.schema))

    def replace_where(
        self, table: Table, condition: Column, rows: DataFrame | None
    ) -> None:
        """Delete the rows matching ``condition`` and insert ``rows``, if provided."""
        keep = ~F.coalesce(condition, F.lit(False))
        self._rewrite(
            table, lambda df: df.where(condition), lambda df: df.where(keep), rows
        )

    def replace_keys(self, table: Table, keys: DataFrame, rows: DataFrame) -> None:
        """Delete the rows matching ``keys`` on all of its columns and insert ``rows``."""
        self._rewrite(
            table,
            lambda df: filter_by_keys(df, keys, "left_semi"),
            lambda df: filter_by_keys(df, keys, "left_anti"),
            rows,
        )

    def upsert(self, table: Table, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``rows`` on the ``key`` columns. ``rows`` is evaluated more than once."""
        self.replace_keys(table, rows.select(*key), rows)

    def replace_files(self, table: Table, files: DataFrame, rows: DataFrame) -> None:
        """Replace the files listed in ``FILE_COLUMN`` with ``rows``, without repartitioning."""
        self._save_list(table, files)
        self._stage(table, rows, "listed", as_partitioned)

    def rewrite_files(
        self,
        table: Table,
        files: DataFrame,
        keep_filter: Callable[[DataFrame], DataFrame],
        rows: DataFrame | None,
        regroup: bool = True,
    ) -> None:
        """Rewrite the files in ``FILE_COLUMN`` through ``keep_filter`` and insert any ``rows``.

        If ``regroup`` is False, only ``rows`` are shuffled; retained rows keep their partitioning.
        """
        if self._root.exists(table.key) and not is_empty(
            files := self._save_list(table, files)
        ):
            output_rows = keep_filter(table.read_files(files)).drop(FILE_COLUMN)
            if rows is not None:
                new_rows = rows if regroup else in_ranges(table, rows)
                output_rows = output_rows.unionByName(
                    new_rows, allowMissingColumns=True
                )
            self._stage(
                table, output_rows, "listed", in_ranges if regroup else as_partitioned
            )
        elif rows is not None:
            self.append(table, rows, in_ranges)

    def staged(self, table: Table) -> DataFrame:
        """Return the rows this change has staged for a table, readable until the block exits."""
        folder = _Step(table.key, self._attempt, "nothing").staged
        return table._scan(self._spark, folder, with_files=False)

    def _rewrite(
        self,
        table: Table,
        delete_filter: Callable[[DataFrame], DataFrame],
        keep_filter: Callable[[DataFrame], DataFrame],
        rows: DataFrame | None,
    ) -> None:
        """Rewrite only the files that contain rows to delete."""
        files = (
            delete_filter(table.read_with_files(self._spark))
            .select(FILE_COLUMN)
            .distinct()
        )
        self.rewrite_files(table, files, keep_filter, rows)

    def _save_list(self, table: Table, files: DataFrame) -> DataFrame:
        step = _Step(table.key, self._attempt, "listed")
        writer = files.select(FILE_COLUMN).write.options(**self._root.spark_options)
        writer.parquet(self._root.uri(step.listed))
        return _read_step_manifest(self._spark, self._root, step)

    def _stage(
        self, table: Table, rows: DataFrame, replace_mode: str, layout: Layout
    ) -> None:
        if table.journal != self._journal:
            raise ValueError(
                f"{table.key} does not belong to the journal {self._journal}."
            )
        step = _Step(table.key, self._attempt, replace_mode)
        columns = [name for name in table.schema.names if name in rows.columns]
        rows = layout(table, rows.select(*columns)).select(*columns)
        # The default timestamp type has no statistics, which prevents data skipping on time filters.
        settings = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
        sort_columns = [
            column for column in (table.partition_by, table.sort_by) if column
        ]
        writer = (
            rows.sortWithinPartitions(*sort_columns) if sort_columns else rows
        ).write
        with sql_settings(rows.sparkSession, settings):
            writer.options(**table.options).save(
                self._root.uri(step.staged),
                table.format,
                partitionBy=table.partition_by,
            )
        self._steps.append(step)


def recover_pending_change(spark: SparkSession, table: Table) -> None:
    """Finish the file moves of a committed but interrupted change, if there is one."""
    _apply_pending_change(spark, table.root, table.journal)


def _pending_key(journal: str) -> str:
    return f"{WORK_PREFIX}journal/{journal}/pending.json"


def _latest_key(journal: str) -> str:
    return f"{WORK_PREFIX}journal/{journal}/latest"


def _applied_key(journal: str, name: str) -> str:
    return f"{WORK_PREFIX}journal/{journal}/applied/{name}.json"


def _read_pending_record(root: Folder, journal: str) -> dict | None:
    content = root.read_note(_pending_key(journal))
    return json.loads(content) if content else None


def _read_pending_steps(root: Folder, journal: str) -> list[_Step]:
    record = _read_pending_record(root, journal)
    return [_Step(**step) for step in record["steps"]] if record else []


def _read_step_manifest(spark: SparkSession, root: Folder, step: _Step) -> DataFrame:
    reader = spark.read.schema(f"{FILE_COLUMN} string").options(**root.spark_options)
    return reader.parquet(root.read_path(step.listed))


def _apply_pending_change(spark: SparkSession, root: Folder, journal: str) -> None:
    record = _read_pending_record(root, journal)
    if record is None:
        return
    for step in (_Step(**step) for step in record["steps"]):
        if step.replaces == "listed":
            _move_files(
                root, _read_step_manifest(spark, root, step), step.table, step.retired
            )
        elif step.replaces == "all" and not root.exists(step.cleared):
            _move_folder(spark, root, step.table, step.retired)
            # Mark the table as cleared so a retry does not retire the new files moved in next.
            root.write(step.cleared, [])
        _move_folder(spark, root, step.staged, step.table)
    root.move(_pending_key(journal), _applied_key(journal, record["name"]))


def _move_folder(spark: SparkSession, root: Folder, source: str, target: str) -> None:
    if not root.exists(source):
        return
    if root.renames_folders and not root.exists(target):
        root.move(source, target)
        return
    keys = [
        entry.object_key for entry in islice(root.walk(source), MAX_DIRECT_MOVES + 1)
    ]
    if len(keys) > MAX_DIRECT_MOVES:
        files = list_files(spark, root, source).select(
            F.col("object_key").alias(FILE_COLUMN)
        )
        _move_files(root, files, source, target)
    else:
        for_each(root, lambda key: _move_file(root, key, source, target), keys)


def _move_files(root: Folder, files: DataFrame, source: str, target: str) -> None:
    def move(file: dict) -> None:
        _move_file(root, file[FILE_COLUMN], source, target)

    map_files(files, root, move, "moved boolean").write.format("noop").mode(
        "append"
    ).save()


def _move_file(root: Folder, key: str, source: str, target: str) -> None:
    destination = target + key[len(source) :]
    # Data files have unique names, but Spark's _SUCCESS marker does not. Only one marker is needed.
    if not (key.endswith("/_SUCCESS") and root.exists(destination)):
        root.move(key, destination)
