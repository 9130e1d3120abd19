from datetime import datetime
from hashlib import sha256

import pytest
from pyspark import TaskContext

from loglake import Lake
from loglake.plans.archiving import (
    IncompleteArchiveError,
    archive_files,
    move_to_archive,
)
from loglake.plans.landing import land_files, land_unseen_files
from loglake.sources import manifests
from loglake.sources.csv_logs import list_zone
from loglake.sources.storage import Folder
from tests.support import row_multiset, read_files, rows_by_key, write_files

STAMP = datetime(2024, 2, 1, 3, 4, 5)
LATER = datetime(2024, 2, 2)
BINARY_CONTENT = bytes(range(256)) * 9000


@pytest.fixture
def hosts(tmp_path):
    return tmp_path / "hosts"


def test_landing_copies_bytes_and_continues_after_failures(spark, hosts, lake):
    source_files = {
        "h1/data/bulk é.v2.csv": BINARY_CONTENT,
        "h1/data/empty.csv": b"",
        "h1/data/same.csv": b"one",
        "h2/data/same.csv": b"two",
        "h2/data/unreadable.csv/inside": b"",
        "h2/data/.hidden.csv": b"",
    }
    write_files(hosts, source_files)
    report = land_files(spark, f"{hosts}/*/data/*.csv", lake, STAMP)

    assert rows_by_key(report, "source_path", "status", "size_bytes", "sha256") == {
        "h1/data/bulk é.v2.csv": (
            "landed",
            len(BINARY_CONTENT),
            sha256(BINARY_CONTENT).hexdigest(),
        ),
        "h1/data/empty.csv": ("landed", 0, sha256(b"").hexdigest()),
        "h1/data/same.csv": ("collision", None, None),
        "h2/data/same.csv": ("collision", None, None),
        "h2/data/unreadable.csv": ("failed", None, None),
    }
    assert report.where("(error IS NULL) != (status = 'landed')").count() == 0
    assert read_files(lake.root.path) == {
        "raw/logs/bulk é.v2_20240201_030405.csv": BINARY_CONTENT,
        "raw/logs/empty_20240201_030405.csv": b"",
    }
    assert read_files(hosts) == source_files


def test_landing_copies_files_with_compression_extension_verbatim(spark, hosts, lake):
    write_files(hosts, {"a.gz": b"not gzip"})
    land_files(spark, f"{hosts}/*", lake, STAMP)
    assert read_files(lake.root.path) == {"raw/logs/a_20240201_030405.gz": b"not gzip"}


def test_landing_is_noop_when_glob_matches_nothing(spark, hosts, lake):
    assert land_files(spark, f"{hosts}/*.csv", lake).count() == 0
    assert read_files(lake.root.path) == {}


def test_landing_is_idempotent_and_never_overwrites(spark, hosts, lake):
    write_files(hosts, {"kept.csv": "1", "changed.csv": "2", "archived.csv": "3"})
    write_files(lake.root.path, {"archive/logs/archived_20240201_030405.csv": "3"})
    first_report = land_files(spark, f"{hosts}/*.csv", lake, STAMP)
    files_before = read_files(lake.root.path)
    write_files(hosts, {"changed.csv": "4"})

    rerun_report = land_files(spark, f"{hosts}/*.csv", lake, STAMP)
    assert rows_by_key(rerun_report, "source_path", "status") == {
        "kept.csv": "landed",
        "changed.csv": "collision",
        "archived.csv": "collision",
    }
    assert row_multiset(first_report, "status") == {"landed": 2, "collision": 1}
    assert read_files(lake.root.path) == files_before


def test_land_unseen_files_deduplicates_by_content(spark, hosts, lake):
    write_files(lake.root.path, {"raw/logs/z.csv": "old", "archive/logs/y.csv": "old"})
    write_files(hosts, {"1/a.csv": "old", "2/a.csv": "new", "2/b.csv": "new"})
    write_files(hosts, {"1/c.csv": "x", "2/c.csv": "y"})
    report = land_unseen_files(spark, f"{hosts}/*/*.csv", lake, STAMP)
    assert rows_by_key(report, "source_path", "status", "known_key") == {
        "1/a.csv": ("known", "archive/logs/y.csv"),
        "2/a.csv": ("landed", None),
        "2/b.csv": ("duplicate", None),
        "1/c.csv": ("collision", None),
        "2/c.csv": ("collision", None),
    }
    rerun_report = land_unseen_files(spark, f"{hosts}/*/*.csv", lake, LATER)
    assert row_multiset(rerun_report, "status") == {"known": 3, "collision": 2}


def test_landing_ignores_stale_digest_of_modified_lake_file(spark, hosts, lake):
    write_files(hosts, {"a.csv": "one"})
    write_files(lake.root.path, {"raw/logs/z.csv": "one"})
    assert row_multiset(
        land_unseen_files(spark, f"{hosts}/*", lake, STAMP), "status"
    ) == {"known": 1}
    write_files(lake.root.path, {"raw/logs/z.csv": "two"})
    assert row_multiset(
        land_unseen_files(spark, f"{hosts}/*", lake, STAMP), "status"
    ) == {"landed": 1}


def test_archiving_moves_all_csv_files_without_data_loss(spark, lake):
    files_to_archive = {
        "new.csv": BINARY_CONTENT,
        "raw/logs/_e.csv": b"",
        "same.csv": b"s",
        "other.csv": b"new",
    }
    unaffected_files = {"raw/logs/notes.json": b"{}", "archive/logs/earlier.csv": b"e"}
    write_files(f"{lake.root.path}/raw/logs", files_to_archive)
    write_files(lake.root.path, unaffected_files)
    write_files(
        lake.root.path, {"archive/logs/same.csv": "s", "archive/logs/other.csv": "old"}
    )

    report = archive_files(spark, lake)
    assert rows_by_key(
        report, "archive_key", "outcome", "size_bytes", "in_landing"
    ) == {
        "archive/logs/new.csv": ("moved", len(BINARY_CONTENT), False),
        "archive/logs/raw/logs/_e.csv": ("moved", 0, False),
        "archive/logs/same.csv": ("already_copied", 1, False),
        "archive/logs/other.csv": ("replaced", 3, False),
    }
    superseded_files = read_files(lake.root.path, "archive/superseded")
    assert sorted(superseded_files.values()) == [b"old", b"s"]
    expected_files = {
        **unaffected_files,
        **{
            f"archive/logs/{name}": content
            for name, content in files_to_archive.items()
        },
        **{
            f"archive/superseded/{name}": content
            for name, content in superseded_files.items()
        },
    }
    assert read_files(lake.root.path) == expected_files
    assert archive_files(spark, lake).count() == 0
    assert read_files(lake.root.path) == expected_files


def test_archiving_is_idempotent_and_skips_files_modified_after_listing(spark, lake):
    write_files(lake.root.path, {"raw/logs/a.csv": "a", "raw/logs/b.csv": "b"})
    listing = list_zone(spark, lake, lake.landing)
    write_files(lake.root.path, {"raw/logs/b.csv": "B"})
    move_to_archive(listing, lake)
    move_to_archive(listing, lake)
    assert read_files(lake.root.path) == {
        "archive/logs/a.csv": b"a",
        "raw/logs/b.csv": b"B",
    }


def test_archiving_completes_other_moves_before_raising(spark, lake):
    write_files(
        lake.root.path,
        {"raw/logs/a.csv": "a", "raw/logs/b.csv": "b", "archive/logs/a.csv/x": ""},
    )
    with pytest.raises(IncompleteArchiveError) as exc_info:
        archive_files(spark, lake)
    assert row_multiset(exc_info.value.failures, "object_key") == {"raw/logs/a.csv": 1}
    assert read_files(lake.root.path, "raw/logs") == {"a.csv": b"a"}


def test_task_retries_are_idempotent(spark, hosts, lake, monkeypatch):
    def fail_on_first_attempt(root, func, items):
        results = [func(item) for item in items]
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return results

    monkeypatch.setattr(manifests, "for_each", fail_on_first_attempt)
    write_files(hosts, {f"{number}.csv": str(number) for number in range(5)})
    assert row_multiset(land_files(spark, f"{hosts}/*", lake, STAMP), "status") == {
        "landed": 5
    }
    assert row_multiset(archive_files(spark, lake), "outcome", "in_landing") == {
        ("moved", False): 5
    }
    assert read_files(lake.root.path) == {
        f"archive/logs/{number}_20240201_030405.csv": str(number).encode()
        for number in range(5)
    }


def test_landing_reports_unreachable_host_and_continues(
    spark, hosts, lake, monkeypatch
):
    class FlakyFolder(Folder):
        def entries(self, key=""):
            if key == "down":
                raise OSError("stale mount")
            return super().entries(key)

    monkeypatch.setattr(manifests, "Folder", FlakyFolder)
    write_files(hosts, {"up/a.csv": "a", "down/b.csv": "b"})
    report = land_files(spark, f"{hosts}/*/*.csv", lake, STAMP)
    assert rows_by_key(report, "source_path", "status") == {
        "up/a.csv": "landed",
        "down": "failed",
    }


def test_zone_paths_are_configurable(spark, hosts, tmp_path):
    lake = Lake(tmp_path / "lake", landing="in", archive="done/csv")
    write_files(hosts, {"a.csv": "a"})
    land_files(spark, f"{hosts}/*", lake, STAMP)
    archive_files(spark, lake)
    assert read_files(lake.root.path) == {"done/csv/a_20240201_030405.csv": b"a"}
