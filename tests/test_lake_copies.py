"""Tests for lake-wide jobs: erasure, mirroring, bundling and export."""

import json
from datetime import date

import pytest

from loglake import Lake
from loglake.operators.cleaning import clean_logs
from loglake.plans.batch import write_partitioned
from loglake.plans.bundles import bundle_archive, bundles_table, restore_bundles
from loglake.plans.documents import export_user_documents, user_documents_table
from loglake.plans.erasure import erase_users
from loglake.plans.mirror import mirror_lake
from loglake.sources import tables
from loglake.sources.storage import Folder
from tests.support import (
    SimulatedCrash,
    timestamp_at,
    row_multiset,
    read_files,
    rows_by_key,
    make_log,
    make_logs_df,
    write_files,
    stop,
)


def write_processed_logs(spark, lake, rows) -> None:
    write_partitioned(clean_logs(make_logs_df(spark, rows)), lake)


def test_erasure_removes_all_user_records_and_preserves_other_data(spark, lake):
    rows = [
        make_log(timestamp=timestamp_at(microseconds=1)),
        make_log(user_id=' "EVE"'),
        make_log(action="Eve"),
    ]
    for _ in range(2):
        write_processed_logs(
            spark,
            lake,
            [
                *rows,
                make_log(user_id="eve", status_code=None),
                make_log(user_id="steve"),
            ],
        )
    unaffected_filter = "user_id IN ('ann', 'steve') AND action = 'view'"
    unaffected_rows = row_multiset(lake.processed.read(spark).where(unaffected_filter))
    # Synthetic data with mixed line endings and an invalid UTF-8 byte.
    raw_files = {
        "raw/logs/a.csv": b"eve\r1, Eve ,x\r\n2,st\xffeve\r\n\n3,x",
        "archive/logs/_b": b'"eve"',
    }
    write_files(
        lake.root.path, {**raw_files, "tmp/c.txt": "eve said"}, modified=timestamp_at()
    )

    assert rows_by_key(
        erase_users(spark, lake, ["Eve"]), "zone", "location", "removed"
    ) == {
        "landing": ("raw/logs/a.csv", 2),
        "archive": ("archive/logs/_b", 1),
        "processed": ("raw/logs/a.csv", 3),
    }
    assert [read_files(lake.root.path)[key] for key in raw_files] == [
        b"2,st\xffeve\r\n\n3,x",
        b"",
    ]
    assert (
        lake.root.stat("tmp/c.txt").modified_micros == timestamp_at().timestamp() * 1e6
    )
    assert row_multiset(lake.processed.read(spark)) == unaffected_rows
    reader = spark.read.schema("user_id string, action string").option(
        "recursiveFileLookup", True
    )
    retired_df = reader.parquet(lake.root.read_path("_work/retired")).dropna()
    assert row_multiset(retired_df, "user_id", "action") == {
        ("ann", "view"): 1,
        ("steve", "view"): 1,
    }
    assert erase_users(spark, lake, ["eve"]).count() == 0
    with pytest.raises(ValueError):
        erase_users(spark, lake, [" "])


def test_mirror_syncs_only_changed_files(spark, lake, tmp_path):
    mirror = Lake(tmp_path / "mirror")
    write_processed_logs(spark, lake, [make_log()])
    write_processed_logs(spark, mirror, [make_log(log_id="outdated")])
    write_files(lake.root.path, {"raw/_new": "", "raw/same": "a", "raw/changed": "b"})
    write_files(
        mirror.root.path, {"raw/gone": "x", "raw/same": "a", "raw/changed": "c"}
    )
    files_before = read_files(lake.root.path)

    assert rows_by_key(
        mirror_lake(spark, lake, mirror), "object_key", "outcome", "size_bytes"
    ) == {
        "raw/_new": ("copied", 0),
        "raw/same": ("unchanged", 1),
        "raw/changed": ("replaced", 1),
        "raw/gone": ("removed", None),
    }
    assert read_files(lake.root.path) == files_before
    assert read_files(mirror.root.path, "raw") == read_files(lake.root.path, "raw")
    assert row_multiset(mirror.processed.read(spark)) == row_multiset(
        lake.processed.read(spark)
    )
    assert row_multiset(mirror_lake(spark, lake, mirror), "outcome") == {"unchanged": 3}
    with pytest.raises(ValueError):
        mirror_lake(spark, lake, Lake(f"{lake.root.path}/inside"))


def test_bundles_round_trip_after_crash_and_rerun(spark, lake, tmp_path, monkeypatch):
    day1_files = {
        f"archive/logs/{number}.csv": b"\xef\xbb\xbfsame\r\n" for number in range(4)
    }
    day2_files = {
        "archive/logs/x/.empty": b"",
        "archive/logs/y": bytes(range(256)) * 40_000,
    }
    write_files(lake.root.path, day1_files, modified=timestamp_at(days=1, seconds=-0.5))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(tables, "_move_folder", stop)
        bundle_archive(spark, lake, target_bytes=18)
    write_files(lake.root.path, day2_files, modified=timestamp_at(days=1))
    for _ in range(2):
        files_per_bundle = row_multiset(
            bundle_archive(spark, lake, target_bytes=18), "bundle_day", "bundle"
        )
        assert sorted(day.day for day, _ in files_per_bundle) == [1, 1, 2] and set(
            files_per_bundle.values()
        ) == {2}
    assert len(bundles_table(lake).read(spark).inputFiles()) == 3

    lake.root.move("archive", "elsewhere")
    restored_df = restore_bundles(spark, lake, Folder(tmp_path / "restored"))
    assert read_files(tmp_path / "restored") == {**day1_files, **day2_files}
    assert row_multiset(restored_df, "last_modified") == {
        timestamp_at(days=1, seconds=-1): 4,
        timestamp_at(days=1): 2,
    }


def test_export_paginates_each_day_in_order_including_hot_users(spark, lake):
    hot_user_rows = [
        make_log(user_id="hot", timestamp=timestamp_at(microseconds=7919 * n % 1500))
        for n in range(3000)
    ]
    write_processed_logs(
        spark,
        lake,
        [
            *hot_user_rows,
            make_log(log_id=None),
            make_log(log_id=""),
            make_log(timestamp=None, action=" É"),
        ],
    )
    export_user_documents(spark, lake, page_rows=1000)
    documents = export_user_documents(spark, lake, page_rows=7).toArrow().to_pylist()
    pages = {
        (d["user_id"], d["event_day"], d["page_no"]): d["requests"] for d in documents
    }

    assert len(documents) == len(pages) == 429 + 2
    timestamps = [
        r["timestamp"] for n in range(1, 430) for r in pages["hot", date(2024, 1, 1), n]
    ]
    assert timestamps == sorted(row["timestamp"] for row in hot_user_rows)
    assert [request["log_id"] for request in pages["ann", date(2024, 1, 1), 1]] == [
        "",
        None,
    ]
    lines = b"".join(
        read_files(lake.root.path, user_documents_table(lake).key).values()
    ).splitlines()
    (undated_requests,) = [
        d["requests"] for d in map(json.loads, lines) if d["event_day"] is None
    ]
    assert (
        undated_requests == pages["ann", None, 1]
        and undated_requests[0]["action"] == " é"
    )
