import hashlib
from datetime import date

import pytest
from pyspark.sql import functions as F

from loglake.operators.cleaning import clean_logs
from loglake.plans.batch import orchestrate_landing_run, process_logs, write_partitioned
from loglake.plans.loading import import_external_logs
from loglake.plans.maintenance import (
    compact_processed_table,
    compact_table,
    expire_old_logs,
    reclaimable_space,
)
from loglake.plans.quarantine import quarantine_malformed_rows
from loglake.plans.recovery import plan_recovery
from loglake.plans.replay import (
    backfill_event_days,
    reload_archived_files,
    replay_archive,
    unrestorable_deliveries,
)
from loglake.plans.summary import add_to_daily_summary, refresh_daily_summary
from loglake.plans.upsert import merge_logs, rows_without_id_table, upsert_logs
from loglake.schema import CLEAN_COLUMNS
from loglake.session import sql_settings
from loglake.sources.csv_logs import NoInputFilesError
from loglake.sources.tables import Change
from tests.support import (
    HEADER,
    timestamp_at,
    row_multiset,
    make_csv,
    read_files,
    make_df,
    rows_by_key,
    make_log,
    make_logs_df,
    write_files,
)


def read_data_files(lake, table) -> dict[str, bytes]:
    table_files = read_files(lake.root.path, table.key)
    return {
        name: content
        for name, content in table_files.items()
        if name.endswith(".parquet")
    }


def test_replay_restores_overwritten_history(spark, lake):
    for name in ("a", "b"):
        write_files(lake.root.path, {f"raw/logs/{name}.csv": make_csv(name)})
        orchestrate_landing_run(spark, lake)
    archive_before = read_files(lake.root.path, "archive")
    for _ in range(2):
        source_keys = rows_by_key(replay_archive(spark, lake), "log_id", "source_key")
        assert source_keys == {"a": "raw/logs/a.csv", "b": "raw/logs/b.csv"}
    assert read_files(lake.root.path, "archive") == archive_before


def test_replay_of_empty_archive_fails_and_preserves_table(spark, lake):
    import_external_logs(make_logs_df(spark, [make_log()]), lake)
    with pytest.raises(NoInputFilesError):
        replay_archive(spark, lake)
    assert lake.processed.read(spark).count() == 1


def test_backfill_overwrites_only_requested_date_range(spark, lake):
    event_times = {
        "before": timestamp_at(days=1, microseconds=-1),
        "inside": timestamp_at(days=1),
        "after": timestamp_at(days=2),
    }
    existing_rows = [
        make_log(log_id=log_id, timestamp=event_time)
        for log_id, event_time in {**event_times, "untimed": None}.items()
    ]
    import_external_logs(make_logs_df(spark, existing_rows), lake)
    archived_files = {
        "a.csv": make_csv("new", "new", day=2),
        "x/b.csv": make_csv("outside", day=3),
    }
    write_files(f"{lake.root.path}/archive/logs", archived_files)
    for _ in range(2):
        result_df = backfill_event_days(spark, lake, date(2024, 1, 2), date(2024, 1, 3))
        assert row_multiset(result_df, "log_id") == {
            "before": 1,
            "after": 1,
            "untimed": 1,
            "new": 2,
        }
    with pytest.raises(ValueError):
        backfill_event_days(spark, lake, date(2024, 1, 3), date(2024, 1, 2))


def test_reload_affects_only_files_restorable_from_archive(spark, lake):
    load_days_by_file = {"twice": [1, 1], "fine": [1], "gone": [1], "reused": [1, 2]}
    existing_rows = [
        make_log(
            log_id=f"stored {name}",
            source_key=f"raw/logs/{name}.csv",
            landed_at=timestamp_at(days=day),
        )
        for name, days in load_days_by_file.items()
        for day in days
    ]
    import_external_logs(make_logs_df(spark, existing_rows), lake)
    archived_names = ["twice", "fine", "reused", "unread"]
    write_files(
        lake.root.path,
        {f"archive/logs/{name}.csv": make_csv(name) for name in archived_names},
        timestamp_at(days=5),
    )
    reload_keys = [
        (f"archive/logs/{name}.csv",) for name in ("twice", "gone", "reused", "unread")
    ]

    for _ in range(2):
        reload_archived_files(make_df(spark, reload_keys, "object_key string"), lake)
        assert row_multiset(lake.processed.read(spark), "log_id", "landed_at") == {
            ("twice", timestamp_at(days=1)): 1,
            ("unread", timestamp_at(days=5)): 1,
            ("stored fine", timestamp_at(days=1)): 1,
            ("stored gone", timestamp_at(days=1)): 1,
            ("stored reused", timestamp_at(days=1)): 1,
            ("stored reused", timestamp_at(days=2)): 1,
        }
        assert row_multiset(lake.loads.read(spark), "rows_written") == {1: 6}


def test_reload_rejects_table_without_lineage(spark, lake):
    write_files(lake.root.path, {"raw/logs/a.csv": make_csv("a")})
    manifest_df = orchestrate_landing_run(spark, lake).select(
        F.col("archive_key").alias("object_key")
    )
    write_partitioned(lake.processed.read(spark).select(*CLEAN_COLUMNS), lake)
    with pytest.raises(ValueError):
        reload_archived_files(manifest_df, lake)


def test_upsert_updates_rows_and_is_idempotent(spark, lake):
    existing_rows = [
        make_log(log_id=log_id, status_code=500)
        for log_id in ("corrected", "resent", "untouched")
    ]
    merge_logs(
        make_logs_df(
            spark,
            [*existing_rows, make_log(log_id="newer", landed_at=timestamp_at(days=9))],
        ),
        lake,
    )
    statuses = {"corrected": 200, "resent": 500, "newer": 404, "fresh": 201, "": 200}
    lines = [
        f"{log_id},2024-01-01,ann,VIEW,{status}" for log_id, status in statuses.items()
    ]
    write_files(
        lake.root.path,
        {"raw/logs/a.csv": "\n".join([HEADER, *lines, *lines])},
        timestamp_at(days=1),
    )

    result_df = upsert_logs(spark, lake)
    assert rows_by_key(
        result_df, "log_id", "status_code", "is_error", "landed_at", "change_kind"
    ) == {
        "corrected": (200, False, timestamp_at(days=1), "updated"),
        "resent": (500, True, timestamp_at(days=1), "unchanged"),
        "untouched": (500, True, timestamp_at(hours=1), "unchanged"),
        "newer": (200, False, timestamp_at(days=9), "unchanged"),
        "fresh": (201, False, timestamp_at(days=1), "inserted"),
    }
    files_before = read_data_files(lake, lake.processed)
    assert row_multiset(upsert_logs(spark, lake), "change_kind") == {"unchanged": 5}
    assert read_data_files(lake, lake.processed) == files_before
    assert rows_without_id_table(lake).read(spark).count() == 2
    assert row_multiset(plan_recovery(spark, lake), "remedy") == {"archive": 1}


def test_compaction_merges_files_and_preserves_rows(spark, lake):
    for run in range(3):
        rows = [
            make_log(status_code=status, landed_at=timestamp_at(days=run))
            for status in (200, 200, None)
        ]
        import_external_logs(
            make_logs_df(spark, rows + [make_log(status_code=404)] * (run == 0)), lake
        )
    rows = row_multiset(lake.processed.read(spark))
    loads = row_multiset(lake.loads.read(spark))
    report_df = compact_processed_table(spark, lake)
    assert rows_by_key(
        report_df, "status_code", "row_count", "files_before", "files_after"
    ) == {
        200: (6, 3, 1),
        None: (3, 3, 1),
        404: (1, 1, 1),
    }
    assert (
        row_multiset(lake.processed.read(spark)),
        row_multiset(lake.loads.read(spark)),
    ) == (rows, loads)
    assert len(read_data_files(lake, lake.loads)) == 1


def test_compaction_approximates_target_size_and_skips_large_files(spark, lake):
    table = lake.table("noise", "id bigint")
    hashed_id = F.xxhash64("id").alias("id")
    with Change(spark, table) as change:
        change.append(table, spark.range(-10_000, 0).select(hashed_id))
    large_files = read_data_files(lake, table)
    small_files_df = spark.range(20_000, numPartitions=20).select(hashed_id)
    small_files_df.write.mode("append").parquet(lake.root.uri(table.key))
    rows_before = row_multiset(table.read(spark))

    compact_table(spark, table, target_bytes=42_000)
    files_after = read_data_files(lake, table)
    assert large_files.items() <= files_after.items()
    compacted_sizes = [
        len(content) for name, content in files_after.items() if name not in large_files
    ]
    assert len(compacted_sizes) == 4 and all(
        32_000 < size < 50_000 for size in compacted_sizes
    )
    assert row_multiset(table.read(spark)) == rows_before


def test_expiry_falls_back_to_arrival_time(spark, lake):
    rows = [
        make_log(
            log_id="old", timestamp=timestamp_at(microseconds=-1), status_code=404
        ),
        make_log(log_id="on the cutoff", timestamp=timestamp_at()),
        make_log(
            log_id="landed early", timestamp=None, landed_at=timestamp_at(days=-1)
        ),
        make_log(log_id="landed late", timestamp=None, status_code=None),
    ]
    import_external_logs(make_logs_df(spark, rows), lake)
    report_df = expire_old_logs(spark, lake, date(2024, 1, 1))
    assert rows_by_key(
        report_df, "status_code", "rows_deleted", "rows_kept", "oldest_kept"
    ) == {
        404: (1, 0, None),
        200: (1, 1, timestamp_at()),
        None: (0, 1, timestamp_at(hours=1)),
    }
    assert set(
        row_multiset(expire_old_logs(spark, lake, date(2024, 1, 1)), "rows_deleted")
    ) == {0}
    assert set(row_multiset(lake.processed.read(spark), "log_id")) == {
        "on the cutoff",
        "landed late",
    }


def test_daily_summary_counts_each_delivery_once(spark, lake):
    history_df = make_logs_df(
        spark, [make_log(), make_log(timestamp=None, action=None)]
    )
    add_to_daily_summary(history_df, lake)
    add_to_daily_summary(history_df, lake)
    landing_files = {
        "a.csv": make_csv("counted before"),
        "b.csv": make_csv("late", status=500) + "x,,bob",
    }
    write_files(
        f"{lake.root.path}/raw/logs", landing_files, modified=timestamp_at(hours=1)
    )
    for rows_added in (1, 0):
        assert row_multiset(refresh_daily_summary(spark, lake)) == {
            (date(2024, 1, 1), "view", 2, 1, rows_added): 1,
            (None, None, 2, 0, rows_added): 1,
        }


def test_replay_and_backfill_warn_about_files_missing_from_archive(spark, lake, caplog):
    loads = [("reused", 1), ("reused", 2), ("gone", 1), ("fine", 1)]
    existing_rows = [
        make_log(source_key=f"raw/logs/{name}.csv", landed_at=timestamp_at(days=day))
        for name, day in loads
    ]
    import_external_logs(make_logs_df(spark, existing_rows), lake)
    backfill_event_days(spark, lake, date(2024, 1, 2), date(2024, 1, 3))
    assert "no archive" in caplog.text and "lacks 4 loaded file(s)" in caplog.text

    write_files(
        f"{lake.root.path}/archive/logs",
        {"reused.csv": make_csv("a"), "fine.csv": make_csv("b")},
    )
    assert set(row_multiset(unrestorable_deliveries(spark, lake))) == {
        ("raw/logs/reused.csv", timestamp_at(days=1), 1, "name_reused"),
        ("raw/logs/gone.csv", timestamp_at(days=1), 1, "not_archived"),
    }
    replay_archive(spark, lake)
    assert "lacks 2 loaded file(s) with 2 row(s)" in caplog.text


def test_small_upsert_rewrites_one_file_and_preserves_exact_arrival_time(spark, lake):
    generated_columns = {
        "log_id": F.md5(F.col("n").cast("string")),
        "timestamp": F.timestamp_seconds("n"),
    }
    logs_df = make_logs_df(spark, [make_log()]).withColumn(
        "n", F.expr("explode(sequence(0, 40000))")
    )
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_partitioned(clean_logs(logs_df.withColumns(generated_columns)), lake)
    files_before = read_data_files(lake, lake.processed)
    landed_at = timestamp_at(days=1, microseconds=123_456)
    write_files(
        lake.root.path,
        {"raw/logs/a.csv": make_csv(hashlib.md5(b"7").hexdigest())},
        landed_at,
    )

    changed_df = upsert_logs(spark, lake).where("change_kind != 'unchanged'")
    assert row_multiset(changed_df, "landed_at", "change_kind") == {
        (landed_at, "updated"): 1
    }
    (replaced_file,) = (
        files_before.keys() - read_data_files(lake, lake.processed).keys()
    )
    assert len(files_before) == 8
    reclaimable_by_folder = rows_by_key(
        reclaimable_space(spark, lake), "folder", "files", "size_bytes"
    )
    assert reclaimable_by_folder["_work/retired/"] == (
        1,
        len(files_before[replaced_file]),
    )


def write_without_lineage(spark, lake):
    cleaned_df = clean_logs(make_logs_df(spark, [make_log(timestamp=None)]))
    write_partitioned(cleaned_df.select(*CLEAN_COLUMNS), lake)


@pytest.mark.parametrize(
    "writer",
    [
        process_logs,
        orchestrate_landing_run,
        quarantine_malformed_rows,
        write_without_lineage,
    ],
)
def test_null_timestamp_rows_expire_regardless_of_writer(spark, lake, writer):
    write_files(
        lake.root.path,
        {"raw/logs/a.csv": f"{HEADER}\nuntimed,,ann,view,200"},
        timestamp_at(),
    )
    writer(spark, lake)
    report_df = expire_old_logs(spark, lake, date(9000, 1, 1))
    assert row_multiset(report_df, "rows_deleted", "rows_kept") == {(1, 0): 1}
