"""Check that a large small-file backlog is streamed from its listing and loaded exactly once."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from loglake import Lake
from loglake.operators.cleaning import clean_logs
from loglake.plans.loading import IncrementalLoader
from loglake.sources import csv_logs, small_files
from loglake.streaming import ingest
from loglake.streaming.ingest import ingest_new_files
from tests.support import (
    SimulatedCrash,
    timestamp_at,
    row_multiset,
    make_csv,
    read_files,
    write_files,
    stop,
)
from tests.test_ingest_and_recovery import (
    write_landing_files,
    assert_loaded_once_and_archived,
)
from tests.test_small_files import write_malformed_files


@pytest.fixture
def two_are_a_backlog(monkeypatch):
    monkeypatch.setattr(small_files, "MANY_FILES", 2)
    monkeypatch.setattr(ingest, "MAX_TRACKED_FILES", 1)
    monkeypatch.setattr(csv_logs, "_FILES_PER_PAGE", 2)


def test_checkpoint_does_not_track_individual_backlog_files(spark, tmp_path):
    lake = Lake(tmp_path)
    names = [str(i) for i in range(6000)]
    write_landing_files(lake, *names)
    assert row_multiset(ingest_new_files(spark, lake), "rows_written") == {
        1: len(names)
    }
    assert_loaded_once_and_archived(spark, lake, *names)
    checkpoint_files = read_files(lake.root.path, "_work/streams")
    entry_count = sum(
        content.count(b'"path"')
        for key, content in checkpoint_files.items()
        if "/sources/" in key
    )
    assert entry_count == 1


def test_backlog_ingest_matches_csv_reader(spark, lake, two_are_a_backlog):
    write_malformed_files(lake)
    expected_df = clean_logs(
        csv_logs.read_zone(spark, lake, lake.landing, nested=True)
    ).drop("landed_at")
    expected = row_multiset(expected_df)
    ingest_new_files(spark, lake)
    assert row_multiset(lake.processed.read(spark), *expected_df.columns) == expected


@pytest.mark.parametrize("step", [(ingest, "drain"), (IncrementalLoader, "append")])
def test_backlog_restart_picks_up_file_changes_since_crash(
    spark, lake, monkeypatch, two_are_a_backlog, step
):
    write_landing_files(lake, "a", "gone")
    write_files(
        lake.root.path,
        {"raw/logs/b.csv": make_csv("withdrawn")},
        modified=timestamp_at(),
    )
    with monkeypatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException)
    ):
        patch.setattr(*step, stop)
        ingest_new_files(spark, lake)
    assert read_files(lake.root.path, "archive") == {}

    lake.root.move("raw/logs/gone.csv", "elsewhere/gone.csv")
    write_landing_files(lake, *"bcde")
    ingest_new_files(spark, lake)
    assert_loaded_once_and_archived(spark, lake, *"abcde")


def test_backlog_resumes_after_last_written_batch(
    spark, lake, monkeypatch, two_are_a_backlog
):
    batch_sizes = []

    def append_then_crash_once(loader, logs_df, append=IncrementalLoader.append):
        batch_sizes.append(logs_df.count())
        append(loader, logs_df)
        if len(batch_sizes) == 1:
            stop()

    write_landing_files(lake, *"abcdefghijkl")
    monkeypatch.setattr(IncrementalLoader, "append", append_then_crash_once)
    with pytest.raises(StreamingQueryException):
        ingest_new_files(spark, lake, max_bytes_per_batch=6 * len(make_csv("a")))
    assert 0 < lake.processed.read(spark).count() < 12
    ingest_new_files(spark, lake)
    assert sum(batch_sizes) == 12
    assert_loaded_once_and_archived(spark, lake, *"abcdefghijkl")


def test_loaded_backlog_is_archived_without_reloading(
    spark, lake, monkeypatch, two_are_a_backlog
):
    write_landing_files(lake, "a", "b")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ingest, "move_to_archive", stop)
        ingest_new_files(spark, lake)
    files_before = read_files(lake.root.path, "_work")
    ingest_new_files(spark, lake)
    assert read_files(lake.root.path, "_work") == files_before
    assert_loaded_once_and_archived(spark, lake, "a", "b")


def test_file_arriving_during_backlog_ingest_is_deferred_to_next_run(
    spark, lake, monkeypatch, two_are_a_backlog
):
    def land_file_then_drain(*arguments, drain=ingest.drain):
        write_landing_files(lake, "late")
        drain(*arguments)

    write_landing_files(lake, "a", "b")
    with monkeypatch.context() as patch:
        patch.setattr(ingest, "drain", land_file_then_drain)
        ingest_new_files(spark, lake)
    assert set(read_files(lake.root.path, "raw/logs")) == {"late.csv"}
    ingest_new_files(spark, lake)
    assert_loaded_once_and_archived(spark, lake, "a", "b", "late")
