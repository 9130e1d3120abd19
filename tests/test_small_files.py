"""Test that the small-file reader matches Spark's CSV reader without its per-file overhead."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from loglake import Lake
from loglake.plans import batch, replay
from loglake.plans.loading import IncrementalLoader
from loglake.sources import csv_logs, small_files
from loglake.sources.csv_logs import (
    list_visible_files,
    read_manifest_logs,
    read_zone,
    stream_landing,
)
from loglake.streaming.ingest import ingest_new_files
from loglake.streaming.runner import drain
from tests.awkward import FILE_NAMES
from tests.support import (
    HEADER,
    timestamp_at,
    row_multiset,
    make_csv,
    read_files,
    write_files,
    stop,
)

# Synthetic test data: fragments that combine into a variety of malformed lines.
BYTE_FRAGMENTS = [
    b"\na,2024-01-01 10:00:00,ann,VIEW,200\n",
    b"\xff",
    b"\xe2\x82",
    b"\x00",
    b"\\",
    b"#",
]
BYTE_FRAGMENTS += [
    text.encode() for text in [*",,,,\n\n\r \té😀\ufeff\uffff\u2028", "\r\n", "404"]
]
BYTE_FRAGMENTS += [
    b"bob",
    b',"x,y",',
    b',"",',
    b'\n"say ""hi""",',
    b',"200"\n',
    "\ufffe1".encode(),
]


@pytest.fixture
def few_are_many(monkeypatch):
    monkeypatch.setattr(small_files, "MANY_FILES", 1)


def write_malformed_files(lake, zone: str = "raw/logs") -> None:
    rng = random.Random(0)
    contents = {
        name: b"".join(rng.choices(BYTE_FRAGMENTS, k=1500)) for name in FILE_NAMES
    }
    contents |= {
        "empty.csv": "",
        "header.csv": HEADER,
        "long.csv": make_csv("x" * 10_000, "y"),
    }
    contents["late_header.csv"] = "\ufeff" + " \r\n" * 2000 + make_csv("z")
    write_files(
        f"{lake.root.path}/{zone}",
        contents,
        modified=timestamp_at(microseconds=123_456),
    )


def write_many_files(lake, zone: str = "raw/logs") -> Counter:
    ids = [str(number) for number in range(1200)]
    write_files(lake.root.path, {f"{zone}/{name}.csv": make_csv(name) for name in ids})
    return Counter(ids)


@pytest.mark.parametrize("strict", [False, True])
def test_small_file_reader_matches_csv_reader(spark, lake, monkeypatch, strict):
    write_malformed_files(lake)
    manifest_df = list_visible_files(spark, lake, lake.landing)
    expected = row_multiset(
        read_manifest_logs(lake, manifest_df, "size_bytes", strict=strict)
    )
    monkeypatch.setattr(small_files, "MANY_FILES", 1)
    for block_bytes in (7, 1 << 20):
        monkeypatch.setattr(small_files, "BLOCK_BYTES", block_bytes)
        actual = row_multiset(
            read_manifest_logs(lake, manifest_df, "size_bytes", strict=strict)
        )
        assert (actual - expected, expected - actual) == ({}, {})


def test_small_file_reader_fails_on_modified_or_missing_file(spark, lake, few_are_many):
    write_files(
        lake.root.path, {"raw/logs/a.csv": make_csv("a")}, modified=timestamp_at()
    )
    manifest_df = list_visible_files(spark, lake, lake.landing)
    write_files(
        lake.root.path,
        {"raw/logs/a.csv": make_csv("b")},
        modified=timestamp_at(seconds=5),
    )
    with pytest.raises(Exception, match="changed since its listing"):
        read_manifest_logs(lake, manifest_df).collect()
    lake.root.move("raw/logs/a.csv", "archive/logs/a.csv")
    with pytest.raises(Exception, match="FileNotFoundError"):
        read_manifest_logs(lake, manifest_df).collect()


def test_batch_run_does_not_collect_small_file_names_to_driver(
    spark, lake, monkeypatch
):
    ids = write_many_files(lake)
    monkeypatch.setattr(csv_logs, "scan_files", stop)
    assert row_multiset(batch.orchestrate_landing_run(spark, lake), "rows_written") == {
        1: len(ids)
    }
    assert row_multiset(lake.processed.read(spark), "log_id") == ids
    assert read_files(lake.root.path, "raw") == {}


def test_small_file_stream_matches_csv_reader(spark, lake):
    write_malformed_files(lake)
    streamed_rows = Counter()
    stream_df = stream_landing(spark, lake, max_bytes_per_batch=10**6, fetch_tasks=3)
    drain(
        stream_df,
        lake.checkpoint("test"),
        lambda batch_df, _: streamed_rows.update(row_multiset(batch_df)),
    )
    assert streamed_rows == row_multiset(
        read_zone(spark, lake, lake.landing, nested=True)
    )


def test_restarted_ingest_processes_backlog_with_one_task_per_core(
    spark, tmp_path, monkeypatch
):
    lake = Lake(tmp_path)
    write_files(
        lake.root.path,
        {f"raw/logs/{name}.csv": make_csv(name) for name in ("early", "gone")},
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(IncrementalLoader, "append_from", stop)
        ingest_new_files(spark, lake)
    lake.root.move("raw/logs/gone.csv", "elsewhere/gone.csv")
    ids, batch_stats = write_many_files(lake), []

    def spy_append(loader, logs_df, original_append=IncrementalLoader.append_from):
        batch_stats.append((logs_df.count(), logs_df.rdd.getNumPartitions()))
        original_append(loader, logs_df)

    monkeypatch.setattr(IncrementalLoader, "append_from", spy_append)
    ingest_new_files(spark, lake)
    assert row_multiset(lake.processed.read(spark), "log_id") == ids + Counter(
        ["early"]
    )
    assert read_files(lake.root.path, "raw") == {}
    num_cores = spark.sparkContext.defaultParallelism
    assert batch_stats == [(1, num_cores), (len(ids), num_cores)]


def test_each_ingest_run_parses_small_files_with_one_task_per_core(
    spark, tmp_path, monkeypatch
):
    lake = Lake(tmp_path)
    ids = Counter()
    partition_counts = []

    def spy_append(loader, logs_df, original_append=IncrementalLoader.append_from):
        partition_counts.append(logs_df.rdd.getNumPartitions())
        original_append(loader, logs_df)

    monkeypatch.setattr(IncrementalLoader, "append_from", spy_append)
    for folder in ("raw/logs", "raw/logs/later"):
        ids += write_many_files(lake, folder)
        assert set(row_multiset(ingest_new_files(spark, lake), "rows_written")) == {1}
    assert row_multiset(lake.processed.read(spark), "log_id") == ids
    assert partition_counts == [spark.sparkContext.defaultParallelism] * 2


def test_backfill_reads_archive_with_small_file_reader(spark, lake, monkeypatch):
    ids = write_many_files(lake, "archive/logs/nested")
    excluded_files = {
        "_hidden.csv": make_csv("hidden"),
        "later.csv": make_csv("later", day=2),
    }
    write_files(f"{lake.root.path}/archive/logs", excluded_files)
    monkeypatch.setattr(replay, "read_zone", stop)
    result_df = replay.backfill_event_days(
        spark, lake, date(2024, 1, 1), date(2024, 1, 2)
    )
    assert row_multiset(result_df, "log_id") == ids
    expected_source_keys = Counter(f"raw/logs/nested/{name}.csv" for name in ids)
    assert (
        row_multiset(lake.processed.read(spark), "source_key") == expected_source_keys
    )
