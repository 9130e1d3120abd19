import glob
import random
import threading
from collections import Counter
from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from loglake import Lake
from loglake.audits import files, headers
from loglake.functions.keys import is_csv_in
from loglake.session import frees_scratch, materialize, new_scratch_folder, sql_settings
from loglake.sources import csv_logs, scans
from loglake.sources.csv_logs import (
    NoInputFilesError,
    list_landing_files,
    list_visible_files,
    read_manifest_logs,
    read_zone,
    scan_logs_csv,
)
from loglake.sources.manifests import for_each, glob_files
from loglake.sources.objects import ExportedObjects, StoredObjects
from loglake.sources.storage import Folder
from tests.awkward import FILE_NAMES, generate_dirty_csv
from tests.support import (
    HEADER,
    timestamp_at,
    row_multiset,
    make_csv,
    read_files,
    make_df,
    rows_by_key,
    write_files,
    stop,
)

# Synthetic test data: each line covers a different kind of malformed input.
MALFORMED_LINES = {
    "a,2024-01-01 10:00:00,u,LOGIN,200": (
        "a",
        timestamp_at(hours=10),
        "u",
        "LOGIN",
        200,
    ),
    "b,2024-01-01T07:00:00.5-03:00,u,x,+7": (
        "b",
        timestamp_at(hours=10, seconds=0.5),
        "u",
        "x",
        7,
    ),
    'c,2024-01-01,"",,"404"': ("c", timestamp_at(), None, None, 404),
    'd,bad, ,"A,B",200.0': ("d", None, " ", "A,B", None),
    "e,2024-02-30 10:00:00,NULL,x, 404": ("e", None, "NULL", "x", None),
    ",1704103200,u,x,2147483648": (None, None, "u", "x", None),
    "g,01/02/2024 10:00:00,u": ("g", None, "u", None, None),
    'h,,u,"C:\\dir\\",201,extra': ("h", None, "u", "C:\\dir\\", 201),
    HEADER: ("log_id", None, "user_id", "action", None),
}


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_malformed_lines_are_kept_with_null_fields(spark, lake, line_end):
    text = line_end.join(
        ["", " ", "any first line", *MALFORMED_LINES, "\t", *MALFORMED_LINES]
    )
    write_files(lake.root.path, {"raw/logs/a.csv": text})
    assert row_multiset(scan_logs_csv(spark, lake)) == Counter(
        [*MALFORMED_LINES.values()] * 2
    )


def test_columns_map_by_position_unless_header_validation_is_enabled(spark, lake):
    reordered_csv = "log_id,timestamp,action,user_id,status_code\n1,,buy,ann"
    write_files(lake.root.path, {"raw/logs/a.csv": reordered_csv})
    assert row_multiset(scan_logs_csv(spark, lake), "user_id", "action") == {
        ("buy", "ann"): 1
    }
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_logs_csv(spark, lake, enforceSchema="false").collect()


def test_scans_read_visible_csv_files_and_preserve_source_keys(spark, lake):
    write_files(
        lake.root.path, {f"raw/logs/{name}": make_csv(name) for name in FILE_NAMES}
    )
    visible_names = {
        name for name in FILE_NAMES if name.endswith(".csv") and name[0] not in "_."
    }
    assert set(row_multiset(scan_logs_csv(spark, lake), "log_id")) == {
        n for n in visible_names if "/" not in n
    }
    nested_df = read_zone(spark, lake, lake.landing, nested=True)
    assert rows_by_key(nested_df, "log_id", "source_key") == {
        name: f"raw/logs/{name}" for name in visible_names
    }


@pytest.mark.parametrize("most_named", [2, 1000])
def test_scan_reads_only_listed_files_regardless_of_manifest_size(
    spark, lake, monkeypatch, most_named
):
    monkeypatch.setattr(scans, "MAX_NAMED_FILES", most_named)
    write_files(
        lake.root.path, {f"raw/logs/{name}": make_csv(name) for name in FILE_NAMES}
    )
    manifest_df = list_visible_files(spark, lake, lake.landing).where(
        ~F.col("object_key").contains("plain")
    )
    logs_df = read_manifest_logs(lake, manifest_df)
    assert row_multiset(logs_df, "source_key") == row_multiset(
        manifest_df, "object_key"
    )
    assert len(logs_df.inputFiles()) == manifest_df.count()


def test_read_fails_on_file_modified_after_listing(spark, lake):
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


def test_large_file_is_split_across_partitions_and_skips_only_header(spark, lake):
    ids = [str(number) for number in range(3000)]
    write_files(lake.root.path, {"raw/logs/bulk.csv": make_csv(*ids)})
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        logs_df = scan_logs_csv(spark, lake).withColumn("task", F.spark_partition_id())
        partition_by_log_id = rows_by_key(logs_df, "log_id", "task")
    assert (
        set(partition_by_log_id) == set(ids)
        and len(set(partition_by_log_id.values())) > 5
    )


def test_scan_fails_without_input_files_but_accepts_empty_file(spark, lake):
    with pytest.raises(NoInputFilesError):
        scan_logs_csv(spark, lake)
    write_files(
        lake.root.path,
        {"raw/logs/sub/a.csv": make_csv("a"), "raw/logs/_b.csv": make_csv("b")},
    )
    with pytest.raises(NoInputFilesError):
        scan_logs_csv(spark, lake)
    write_files(lake.root.path, {"raw/logs/empty.csv": ""})
    assert scan_logs_csv(spark, lake).count() == 0


def test_scan_fails_on_file_names_unsupported_by_jvm_encoding(spark, lake, monkeypatch):
    monkeypatch.setattr(csv_logs, "file_name_encoding", lambda spark: "ANSI_X3.4-1968")
    write_files(lake.root.path, {"raw/logs/plain.csv": make_csv("a")})
    assert scan_logs_csv(spark, lake).count() == 1
    write_files(lake.root.path, {"raw/logs/relatório.csv": make_csv("b")})
    with pytest.raises(OSError, match="UTF-8"):
        scan_logs_csv(spark, lake)


def test_landing_listing_includes_all_csv_files(spark, lake):
    assert list_landing_files(spark, lake).count() == 0
    names = [
        *FILE_NAMES,
        *(f"many/{number % 7}/{number}.csv" for number in range(1200)),
    ]
    contents = {
        f"raw/logs/{name}": "é" * (index % 3) for index, name in enumerate(names)
    }
    write_files(
        lake.root.path,
        {**contents, "raw/logs_old/a.csv": ""},
        modified=timestamp_at(seconds=1.75),
    )
    assert rows_by_key(
        list_landing_files(spark, lake), "object_key", "size_bytes", "last_modified"
    ) == {
        key: (len(text.encode()), timestamp_at(seconds=1))
        for key, text in contents.items()
        if key.endswith(".csv")
    }


@pytest.mark.parametrize(
    "pattern",
    [
        "*/data/*.csv",
        "*",
        "h?/*/[a-b]*",
        ".*/data/.*",
        "*/*/*/*",
        "missing/*.csv",
        "h1/data/a.csv",
    ],
)
def test_glob_files_matches_stdlib_glob(spark, tmp_path, pattern):
    names = ["a.csv", "b.CSV", ".c.csv", "_d.csv", "old/e.csv", "folder.csv/f"]
    write_files(
        tmp_path,
        {f"{host}/data/{name}": "" for host in ("h1", "h2", ".h3") for name in names},
    )
    root, manifest_df = glob_files(spark, f"{tmp_path}/{pattern}")
    paths = Counter(
        f"{root.path}/{key}"
        for key in row_multiset(manifest_df, "object_key").elements()
    )
    assert paths == Counter(glob.glob(f"{tmp_path}/{pattern}"))


@pytest.mark.parametrize(
    "audit",
    [
        headers.validate_csv_headers,
        headers.scan_logs_by_header,
        files.file_row_accounting,
        files.unread_landing_objects,
        lambda objects: objects.digests(),
    ],
)
def test_audit_results_match_for_stored_and_exported_objects(spark, lake, audit):
    rng = random.Random(1)
    contents = {f"raw/logs/{name}": generate_dirty_csv(rng) for name in FILE_NAMES}
    long_line = f"\r\nid,,ann,{'😀' * 70_000},200\n"
    contents["raw/logs/bulk.csv"] = long_line.join(
        [make_csv(*map(str, range(4000)))] * 2
    )
    write_files(lake.root.path, contents, modified=timestamp_at())
    rows = [(key, timestamp_at(), text) for key, text in contents.items()]
    export_df = make_df(
        spark, rows, "object_key string, last_modified timestamp, content string"
    )
    stored = StoredObjects.below(spark, lake.root, lake.landing)
    exported = ExportedObjects(export_df)
    is_csv = is_csv_in("object_key")
    assert row_multiset(audit(stored.where(is_csv))) == row_multiset(
        audit(exported.where(is_csv))
    )


@pytest.mark.parametrize(
    ("location", "uri"),
    [
        ("/data//lake/", "file:///data/lake/a b"),
        ("file:/data/lake", "file:///data/lake/a b"),
        ("s3a://bucket", "s3a://bucket/a b"),
        ("hdfs://name:8020/lake/", "hdfs://name:8020/lake/a b"),
    ],
)
def test_locations_resolve_to_full_uris(location, uri):
    assert Folder(location).uri("a b") == uri


def test_remote_storage_requests_run_concurrently_and_preserve_order():
    all_started = threading.Barrier(3, timeout=10)

    def send_request(number):
        all_started.wait()
        return -number

    assert for_each(Folder("s3a://bucket"), send_request, [1, 2, 3]) == [-1, -2, -3]


def test_invalid_locations_are_rejected(tmp_path):
    with pytest.raises(ValueError):
        Folder("")
    with pytest.raises(ValueError):
        Folder(tmp_path).exists("a/../../outside")
    with pytest.raises(ValueError):
        Lake(tmp_path, landing="logs", archive="logs/done")


def test_failed_write_leaves_no_partial_file(tmp_path):
    def failing_source():
        yield b"half"
        raise OSError("the source went away")

    with pytest.raises(OSError):
        Folder(tmp_path).write("a.csv", failing_source())
    assert read_files(tmp_path) == {}


def test_intermediate_results_are_stored_in_checkpoint_dir(spark):
    assert new_scratch_folder(spark).path != new_scratch_folder(spark).path
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    materialized_paths = materialize(spark.range(3)).inputFiles()
    assert materialized_paths and all(
        Folder(checkpoint_dir).path in path for path in materialized_paths
    )


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://host", "local-cluster[2,1,1024]"]
)
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_job_cleans_up_only_its_own_intermediate_results(spark):
    scratch_files = {}

    def materialize_and_track(name, df):
        df = materialize(df)
        scratch_files[name] = Folder(df.inputFiles()[0])
        return df

    @frees_scratch
    def run_job(input_df):
        return materialize_and_track("step", input_df.where("id > 0")).where("id < 2")

    assert row_multiset(
        run_job(materialize_and_track("input", spark.range(3))), "id"
    ) == {1: 1}
    assert [name for name, file in scratch_files.items() if file.exists("")] == [
        "input"
    ]


def test_storage_settings_configure_both_spark_and_pyarrow():
    # These are dummy credentials, and no request is sent.
    settings = {
        "fs.s3a.access.key": "id",
        "fs.s3a.secret.key": "secret",
        "fs.s3a.endpoint.region": "sa-east-1",
    }
    root = Lake("s3a://bucket/lake", settings=settings).root
    filesystem, path = root.locate("a.csv")
    assert path == "bucket/lake/a.csv"
    assert filesystem == fs.S3FileSystem(
        access_key="id", secret_key="secret", region="sa-east-1"
    )
    assert settings.items() <= root.spark_options.items()


def test_object_store_uploads_to_final_key_without_rename(tmp_path, monkeypatch):
    def failing_source():
        yield b"half"
        raise OSError("the source went away")

    (tmp_path / "bucket/_work/uploads").mkdir(parents=True)
    object_store = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    root = Folder("s3a://bucket", filesystem=object_store)
    monkeypatch.setattr(root, "move", stop)
    root.write("a.csv", [b"whole"])
    for key in ("a.csv", "b.csv"):
        with pytest.raises(OSError):
            root.write(key, failing_source())
    assert read_files(tmp_path) == {"bucket/a.csv": b"whole"}
