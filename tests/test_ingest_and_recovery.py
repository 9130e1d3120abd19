from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from loglake.operators.cleaning import clean_logs
from loglake.plans import batch
from loglake.plans.loading import IncrementalLoader, import_external_logs
from loglake.plans.quarantine import quarantine_malformed_rows
from loglake.plans.recovery import plan_recovery, recover_lake_state
from loglake.sources import tables
from loglake.sources.csv_logs import list_visible_files
from loglake.streaming import ingest
from loglake.streaming.ingest import ingest_new_files
from tests.support import (
    HEADER,
    SimulatedCrash,
    timestamp_at,
    row_multiset,
    make_csv,
    read_files,
    rows_by_key,
    make_log,
    make_logs_df,
    write_files,
    stop,
)


def write_landing_files(lake, *names: str, **kwargs) -> None:
    write_files(
        lake.root.path,
        {f"raw/logs/{name}.csv": make_csv(name) for name in names},
        **kwargs,
    )


def assert_loaded_once_and_archived(spark, lake, *names: str) -> None:
    processed_df = spark.read.parquet(lake.root.read_path(lake.processed.key))
    assert row_multiset(processed_df, "log_id") == Counter(names)
    assert set(read_files(lake.root.path, "archive/logs")) == {
        f"{name}.csv" for name in names
    }
    assert read_files(lake.root.path, "raw") == {}


def test_ingest_preserves_history_and_is_noop_without_new_files(spark, lake):
    assert ingest_new_files(spark, lake).count() == 0
    assert read_files(lake.root.path) == {}
    write_landing_files(lake, "a", "dt=1/b")
    ingest_new_files(spark, lake)
    write_landing_files(lake, "c", "d", "e")
    ingest_new_files(spark, lake, max_bytes_per_batch=1)

    files_before = read_files(lake.root.path)
    assert ingest_new_files(spark, lake).count() == 0
    assert read_files(lake.root.path) == files_before
    assert_loaded_once_and_archived(spark, lake, "a", "dt=1/b", "c", "d", "e")


def test_ingest_archives_files_without_valid_rows_and_skips_hidden_files(spark, lake):
    pending_files = {"a.csv": make_csv("1", "2"), "b.csv": HEADER, "c.csv": ""}
    pending_files["anonymous.csv"] = make_csv("3", user="")
    write_files(
        f"{lake.root.path}/raw/logs", {**pending_files, "_staging/e.csv": make_csv("4")}
    )
    rows_written = rows_by_key(
        ingest_new_files(spark, lake), "object_key", "rows_written"
    )
    assert rows_written == {
        f"raw/logs/{name}": 2 if name == "a.csv" else 0 for name in pending_files
    }
    assert set(read_files(lake.root.path, "raw/logs")) == {"_staging/e.csv"}


def test_ingest_loads_reused_filenames_and_late_arriving_files(spark, lake):
    write_landing_files(lake, "a", modified=timestamp_at(days=100))
    ingest_new_files(spark, lake)
    write_files(
        lake.root.path,
        {"raw/logs/a.csv": make_csv("again")},
        modified=timestamp_at(days=101),
    )
    write_landing_files(lake, "old", modified=timestamp_at())
    ingest_new_files(spark, lake)
    assert row_multiset(lake.processed.read(spark), "log_id") == {
        "a": 1,
        "again": 1,
        "old": 1,
    }
    assert read_files(lake.root.path, "raw") == {}


@pytest.mark.parametrize("step", ["drain", "move_to_archive"])
def test_file_arriving_mid_run_is_not_archived_until_next_run(
    spark, lake, monkeypatch, step
):
    original_step = getattr(ingest, step)

    def land_file_then_run_step(*arguments):
        write_landing_files(lake, "late")
        original_step(*arguments)

    write_landing_files(lake, "a")
    with monkeypatch.context() as patch:
        patch.setattr(ingest, step, land_file_then_run_step)
        ingest_new_files(spark, lake)
    assert set(read_files(lake.root.path, "raw/logs")) == {"late.csv"}
    ingest_new_files(spark, lake)
    assert_loaded_once_and_archived(spark, lake, "a", "late")


def test_concurrent_jobs_do_not_load_a_file_twice(spark, lake, monkeypatch):
    def drain_after_concurrent_load(*arguments, drain=ingest.drain):
        IncrementalLoader(
            list_visible_files(spark, lake, lake.landing), lake
        ).append_rest()
        drain(*arguments)

    write_landing_files(lake, "a")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="already loaded"
    ):
        patch.setattr(ingest, "drain", drain_after_concurrent_load)
        ingest_new_files(spark, lake)
    ingest_new_files(spark, lake)
    assert_loaded_once_and_archived(spark, lake, "a")


def append_then_stop(*arguments, append=IncrementalLoader.append_from):
    append(*arguments)
    stop()


CRASH_POINTS = {
    "before the write": (IncrementalLoader, "append_from", stop),
    "before the new files are in place": (tables, "_move_folder", stop),
    "before the stream notes its progress": (
        IncrementalLoader,
        "append_from",
        append_then_stop,
    ),
    "before archiving": (ingest, "move_to_archive", stop),
}


@pytest.mark.parametrize("restart", [ingest_new_files, recover_lake_state])
@pytest.mark.parametrize("when", CRASH_POINTS)
def test_restart_after_crash_loads_files_exactly_once(
    spark, lake, monkeypatch, when, restart
):
    write_landing_files(lake, "a", "b")
    with monkeypatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException)
    ):
        patch.setattr(*CRASH_POINTS[when])
        ingest_new_files(spark, lake)
    assert read_files(lake.root.path, "archive") == {}

    write_files(lake.root.path, {"archive/logs/a.csv": make_csv("a")})
    restart(spark, lake)
    assert_loaded_once_and_archived(spark, lake, "a", "b")
    write_landing_files(lake, "c")
    ingest_new_files(spark, lake)
    assert_loaded_once_and_archived(spark, lake, "a", "b", "c")


def test_recovery_completes_batch_run_that_crashed_before_archiving(
    spark, lake, monkeypatch
):
    write_landing_files(lake, "a")
    monkeypatch.setattr(batch, "move_to_archive", stop)
    with pytest.raises(SimulatedCrash):
        batch.orchestrate_landing_run(spark, lake)
    assert row_multiset(recover_lake_state(spark, lake), "remedy") == {"archive": 1}
    assert_loaded_once_and_archived(spark, lake, "a")


def test_recovery_applies_only_the_required_action_per_file(spark, lake):
    write_landing_files(
        lake,
        "new",
        "resent",
        "loaded",
        "anonymous",
        "copied",
        "clash",
        modified=timestamp_at(hours=1),
    )
    write_files(
        lake.root.path,
        {"archive/logs/copied.csv": make_csv("copied"), "archive/logs/clash.csv": ""},
    )
    existing_rows = [
        make_log(source_key="raw/logs/resent.csv", landed_at=timestamp_at()),
        make_log(source_key="raw/logs/loaded.csv"),
        make_log(source_key="raw/logs/anonymous.csv", user_id=None),
        make_log(source_key="raw/logs/copied.csv"),
    ]
    import_external_logs(make_logs_df(spark, existing_rows), lake)

    files_before = read_files(lake.root.path)
    planned_actions = rows_by_key(plan_recovery(spark, lake), "object_key", "remedy")
    assert read_files(lake.root.path) == files_before

    report = recover_lake_state(spark, lake)
    assert rows_by_key(report, "object_key", "remedy") == planned_actions
    assert rows_by_key(report, "object_key", "remedy", "rows_added", "in_landing") == {
        "raw/logs/new.csv": ("load", 1, False),
        "raw/logs/resent.csv": ("load", 1, False),
        "raw/logs/loaded.csv": ("archive", 0, False),
        "raw/logs/anonymous.csv": ("archive", 0, False),
        "raw/logs/copied.csv": ("delete", 0, False),
        "raw/logs/clash.csv": ("conflict", 0, True),
    }
    assert row_multiset(recover_lake_state(spark, lake), "remedy") == {"conflict": 1}
    assert row_multiset(lake.processed.read(spark), "log_id") == {
        "id": 3,
        "new": 1,
        "resent": 1,
    }


@pytest.mark.parametrize("then", [recover_lake_state, ingest_new_files])
@pytest.mark.parametrize("first", [batch.process_logs, quarantine_malformed_rows])
def test_files_loaded_by_overwrite_job_are_not_reloaded(spark, lake, first, then):
    write_landing_files(lake, "a", "b")
    first(spark, lake)
    then(spark, lake)
    assert_loaded_once_and_archived(spark, lake, "a", "b")


def test_recovery_uses_lineage_of_externally_written_table(spark, lake):
    write_landing_files(lake, "a", "b", modified=timestamp_at(microseconds=123_456))
    external_df = clean_logs(
        make_logs_df(
            spark, [make_log(log_id="a", landed_at=timestamp_at(microseconds=123_456))]
        )
    )
    external_df.write.partitionBy("status_code").parquet(
        lake.root.uri(lake.processed.key)
    )
    report = rows_by_key(
        recover_lake_state(spark, lake), "object_key", "remedy", "rows_added"
    )
    assert report == {"raw/logs/a.csv": ("archive", 0), "raw/logs/b.csv": ("load", 1)}
    assert_loaded_once_and_archived(spark, lake, "a", "b")


@pytest.mark.parametrize(("delay", "ids"), [(0.8, ["b"]), (0.0, ["b", "c"])])
def test_ingest_loads_filename_reused_within_one_second(spark, lake, delay, ids):
    write_landing_files(lake, "a", modified=timestamp_at(seconds=0.1))
    ingest_new_files(spark, lake)
    write_files(
        lake.root.path,
        {"raw/logs/a.csv": make_csv(*ids)},
        modified=timestamp_at(seconds=0.1 + delay),
    )
    assert row_multiset(ingest_new_files(spark, lake), "rows_written") == {len(ids): 1}
    assert row_multiset(lake.processed.read(spark), "log_id") == Counter(["a", *ids])


def test_batch_run_resumes_after_crash_during_archiving(spark, lake, monkeypatch):
    def archive_one_then_crash(files, lake):
        lake.root.move("raw/logs/a.csv", "archive/logs/a.csv")
        stop()

    write_landing_files(lake, "a", "b")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(batch, "move_to_archive", archive_one_then_crash)
        batch.orchestrate_landing_run(spark, lake)
    write_landing_files(lake, "c")
    batch.orchestrate_landing_run(spark, lake)
    assert_loaded_once_and_archived(spark, lake, "a", "b", "c")

    write_landing_files(lake, "next")
    batch.orchestrate_landing_run(spark, lake)
    assert row_multiset(lake.processed.read(spark), "log_id") == {"next": 1}
