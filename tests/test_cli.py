import pytest

from loglake.cli import main
from tests.support import (
    row_multiset,
    make_csv,
    read_files,
    make_log,
    make_logs_df,
    write_files,
)


def test_runs_jobs_in_sequence(spark, lake, tmp_path, capsys):
    write_files(
        tmp_path,
        {"hosts/a.csv": make_csv("kept", day=5), "hosts/b.csv": make_csv("expired")},
    )
    commands = [
        [
            "land-files",
            "--source-pattern",
            f"{tmp_path}/hosts/*.csv",
            "--stamp",
            "2024-02-01",
        ],
        ["audit", "validate-csv-headers"],
        ["audit", "unread-landing-objects"],
        ["audit", "duplicate-deliveries"],
        ["audit", "file-row-accounting"],
        ["ingest-new-files"],
        ["expire-old-logs", "--cutoff", "2024-01-02"],
        [
            "read-status-partitions",
            "--statuses",
            "200",
            "299",
            "--output",
            f"{tmp_path}/out",
        ],
    ]
    for command in commands:
        assert main([*command, "--lake", lake.root.uri()]) == 0
    assert "archive/logs/a_20240201_000000.csv" in capsys.readouterr().out
    assert row_multiset(spark.read.parquet(f"{tmp_path}/out"), "log_id") == {"kept": 1}


def test_stream_and_report_commands_print_results(spark, lake, tmp_path, capsys):
    make_logs_df(spark, [make_log(user_id="zoe")]).write.parquet(
        f"{tmp_path}/app_logs.parquet"
    )
    input_args = ["--logs", f"{tmp_path}/app_logs.parquet"]
    assert main(["stream-user-state", *input_args, "--lake", lake.root.uri()]) == 0
    assert main(["report", "user-sessions", "--data-dir", str(tmp_path)]) == 0
    assert capsys.readouterr().out.count("zoe") == 2


def test_failed_job_exits_with_1_and_noop_job_with_0(spark, lake, caplog):
    assert main(["process-logs", "--lake", lake.root.uri()]) == 1
    assert "No file matches" in caplog.text
    assert main(["orchestrate-landing-run", "--lake", lake.root.uri()]) == 0
    assert read_files(lake.root.path) == {}


def test_lake_argument_is_required(capsys):
    with pytest.raises(SystemExit):
        main(["process-logs"])
    assert "--lake" in capsys.readouterr().err
