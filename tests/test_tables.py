from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loglake.session import sql_settings
from loglake.sources import tables
from loglake.sources.tables import (
    FILE_COLUMN,
    Change,
    ConcurrentModificationError,
    recover_pending_change,
)
from tests.support import (
    SimulatedCrash,
    timestamp_at,
    row_multiset,
    read_files,
    make_df,
    rows_by_key,
)

SCHEMA = "id int, part int"
OLD_ROWS = [(1, 1), (2, 1), (3, 2), (4, None)]
NEW_ROWS = [(2, 2), (5, 3), (6, None)]
CHANGES = {
    "append": (lambda change, table, df: change.append(table, df), OLD_ROWS + NEW_ROWS),
    "overwrite": (lambda change, table, df: change.overwrite(table, df), NEW_ROWS),
    "upsert": (
        lambda change, table, df: change.upsert(table, df, ["id"]),
        [(1, 1), (3, 2), (4, None), *NEW_ROWS],
    ),
}


@pytest.fixture
def table(spark, lake):
    table = lake.table("numbers", SCHEMA, partition_by="part")
    with Change(spark, table) as change:
        change.append(table, make_df(spark, OLD_ROWS, SCHEMA))
    return table


def read_as_plain_parquet(spark, table) -> Counter:
    return row_multiset(
        spark.read.schema(SCHEMA).parquet(table.root.read_path(table.key))
    )


def test_missing_table_reads_as_empty_with_schema(spark, lake):
    table = lake.table("numbers", SCHEMA, partition_by="part")
    assert table.read(spark).dtypes == [("id", "int"), ("part", "int")]
    assert table.read(spark).count() == 0


@pytest.mark.parametrize("renames_folders", [True, False], ids=["disk", "object store"])
@pytest.mark.parametrize("kind", CHANGES)
def test_change_is_atomic_on_crash_at_any_move(
    spark, lake, monkeypatch, kind, renames_folders
):
    apply_change, expected = CHANGES[kind]
    root, original_move = lake.root, lake.root.move
    root.renames_folders = renames_folders

    def try_commit(table, moves_before_crash: int | None) -> bool:
        def move_or_crash(source, target):
            nonlocal moves_before_crash
            if moves_before_crash == 0:
                raise SimulatedCrash
            moves_before_crash -= 1
            original_move(source, target)

        with monkeypatch.context() as patch:
            if moves_before_crash is not None:
                patch.setattr(tables, "_move_files", move_listed_here)
                patch.setattr(root, "move", move_or_crash)
            try:
                with Change(spark, table, name="once") as change:
                    if not change.already_applied:
                        apply_change(change, table, make_df(spark, NEW_ROWS, SCHEMA))
            except SimulatedCrash:
                return False
        return True

    finished, allowed_moves = False, 0
    while not finished:
        table = lake.table(f"numbers{allowed_moves}", SCHEMA, partition_by="part")
        with Change(spark, table) as change:
            change.append(table, make_df(spark, OLD_ROWS, SCHEMA))
        finished = try_commit(table, allowed_moves)
        assert row_multiset(table.read(spark)) == Counter(
            expected if allowed_moves else OLD_ROWS
        )
        try_commit(table, None)
        assert read_as_plain_parquet(spark, table) == Counter(expected)
        allowed_moves += 1
    assert allowed_moves > 3


def move_listed_here(root, files, source, target):
    """Move files on the driver so a crash can be injected between any two moves."""
    for (key,) in files.collect():
        root.move(key, target + key[len(source) :])


def test_crash_between_copy_and_delete_does_not_duplicate_rows(
    spark, table, monkeypatch
):
    def copy_first_file_and_crash(spark, root, source, target):
        key = next(
            e.object_key for e in root.walk(source) if e.object_key.endswith(".parquet")
        )
        root.write(target + key[len(source) :], root.read(key))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(tables, "_move_folder", copy_first_file_and_crash)
        with Change(spark, table) as change:
            change.append(table, make_df(spark, NEW_ROWS, SCHEMA))
    assert row_multiset(table.read(spark)) == Counter(OLD_ROWS + NEW_ROWS)
    recover_pending_change(spark, table)
    assert read_as_plain_parquet(spark, table) == Counter(OLD_ROWS + NEW_ROWS)


def test_executors_move_files_above_direct_move_limit(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_DIRECT_MOVES", 1)
    with Change(spark, table) as change:
        change.append(table, make_df(spark, NEW_ROWS, SCHEMA))
    assert read_as_plain_parquet(spark, table) == Counter(OLD_ROWS + NEW_ROWS)


def test_tables_sharing_a_journal_commit_atomically(spark, lake, table):
    other_table = lake.table("companion", SCHEMA, journal=table.journal)
    df = make_df(spark, NEW_ROWS, SCHEMA)
    with pytest.raises(Exception, match="broken row"), Change(spark, table) as change:
        change.overwrite(table, df)
        change.append(
            other_table, df.withColumn("id", F.raise_error("broken row").cast("int"))
        )
    assert row_multiset(table.read(spark)) == Counter(OLD_ROWS)
    with pytest.raises(ValueError), Change(spark, table) as change:
        change.append(lake.table("stranger", SCHEMA), df)


def test_stale_change_is_rejected_after_concurrent_commit(spark, table):
    with pytest.raises(ConcurrentModificationError), Change(
        spark, table
    ) as stale_change:
        stale_change.overwrite(table, table.read(spark))
        with Change(spark, table) as concurrent_change:
            concurrent_change.append(table, make_df(spark, NEW_ROWS, SCHEMA))
    assert read_as_plain_parquet(spark, table) == Counter(OLD_ROWS + NEW_ROWS)


def test_replace_where_rewrites_only_affected_files_and_retains_originals(
    spark, lake, table
):
    before = rows_by_key(table.read_with_files(spark), "id", FILE_COLUMN)
    original_content = read_files(lake.root.path)[before[1]]
    with Change(spark, table) as change:
        change.replace_where(table, (F.col("id") == 2) | (F.col("part") > 5), None)
    after = rows_by_key(table.read_with_files(spark), "id", FILE_COLUMN)
    assert {key: after[key] == before[key] for key in after} == {
        1: False,
        3: True,
        4: True,
    }
    assert list(read_files(lake.root.path, "_work/retired").values()) == [
        original_content
    ]


def write_and_count_rows_per_file(spark, table, df, layout, partitions) -> dict:
    small_file_conf = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    }
    with sql_settings(spark, small_file_conf), Change(spark, table) as change:
        change.overwrite(table, df, layout)
    return row_multiset(table.read_with_files(spark), "part", FILE_COLUMN)


@pytest.mark.parametrize("partitions", [16, 2001])
@pytest.mark.parametrize("layout", [tables.in_ranges, tables.in_one_pass])
def test_skewed_partition_is_split_evenly_across_write_tasks(
    spark, lake, layout, partitions
):
    table = lake.table(
        "skewed", "id bigint, part int", partition_by="part", sort_by="id"
    )
    partition_col = F.when(F.col("id") < 10, 1).otherwise(0).alias("part")
    df = spark.range(200_000, numPartitions=8).select(
        F.xxhash64("id").alias("id"), partition_col
    )
    rows_per_file = write_and_count_rows_per_file(spark, table, df, layout, partitions)
    files_per_partition = Counter(partition for partition, _ in rows_per_file)
    assert files_per_partition[0] >= 4 and files_per_partition[1] == 1
    assert max(rows_per_file.values()) <= 200_000 / 4


def test_range_layout_clusters_each_day_into_few_files(spark, lake):
    table = lake.table(
        "history", "time timestamp, part int", partition_by="part", sort_by="time"
    )
    time_col = F.timestamp_seconds(F.pmod(F.xxhash64("id"), 40 * 86_400)).alias("time")
    df = spark.range(200_000, numPartitions=8).select(time_col, F.lit(0).alias("part"))
    before = write_and_count_rows_per_file(
        spark, table, df, tables.in_ranges, partitions=16
    )
    with Change(spark, table) as change:
        change.replace_where(table, F.unix_seconds("time") < 86_400, None)
    after = row_multiset(table.read_with_files(spark), "part", FILE_COLUMN)
    assert len(before) >= 5 and len(before.keys() - after.keys()) == 1


@pytest.mark.parametrize("notes_written", [0, 1, 2])
def test_only_one_of_two_concurrent_commits_succeeds(
    spark, table, monkeypatch, notes_written
):
    changes = [Change(spark, table).__enter__() for _ in range(2)]
    for change in changes:
        change.append(table, make_df(spark, NEW_ROWS, SCHEMA))
    original_write_note = table.root.write_note
    written_keys = []
    rejected_changes = []

    def commit(change):
        try:
            change.__exit__(None, None, None)
        except ConcurrentModificationError:
            rejected_changes.append(change)

    def write_note_with_concurrent_commit(key, content):
        written_keys.append(key)
        if len(written_keys) == notes_written + 1:
            commit(changes[1])
        original_write_note(key, content)

    monkeypatch.setattr(table.root, "write_note", write_note_with_concurrent_commit)
    commit(changes[0])
    assert len(rejected_changes) == 1
    assert read_as_plain_parquet(spark, table) == Counter(OLD_ROWS + NEW_ROWS)


def test_timestamps_are_stored_with_statistics(spark, lake):
    table = lake.table("times", "time timestamp", sort_by="time")
    with Change(spark, table) as change:
        change.append(
            table,
            make_df(spark, [(timestamp_at(days=1),), (timestamp_at(),)], table.schema),
        )
    (key,) = row_multiset(table.read_with_files(spark), FILE_COLUMN)
    statistics = (
        pq.read_metadata(f"{lake.root.path}/{key}").row_group(0).column(0).statistics
    )
    assert (statistics.min, statistics.max) == (timestamp_at(), timestamp_at(days=1))


@pytest.mark.parametrize("partition_by", ["part", None])
def test_read_files_reads_each_listed_file_once(spark, lake, partition_by):
    table = lake.table("numbers", SCHEMA, partition_by)
    for rows in (OLD_ROWS, NEW_ROWS):
        with Change(spark, table) as change:
            change.append(table, make_df(spark, rows, SCHEMA))
    files = table.read_with_files(spark).select(FILE_COLUMN).distinct()
    assert row_multiset(table.read_files(files).drop(FILE_COLUMN)) == Counter(
        OLD_ROWS + NEW_ROWS
    )
