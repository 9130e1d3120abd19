"""Command-line interface for schedulers. Runs one job per call and exits with 1 on failure."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loglake.analytics import reports as analytics
from loglake.audits import live
from loglake.audits import reports as audits
from loglake.lake import Lake
from loglake.models import reports as models
from loglake.operators import reports as operators
from loglake.plans import (
    archiving,
    batch,
    bundles,
    documents,
    erasure,
    landing,
    maintenance,
    mirror,
    partitions,
    quarantine,
    recovery,
    replay,
    summary,
    upsert,
)
from loglake.sources import csv_logs
from loglake.sources.storage import Folder
from loglake.streaming import dedupe, error_windows, failed_logins, ingest, user_state
from loglake.streaming.runner import stream_logs

logger = logging.getLogger(__name__)

_LAKE_JOBS = [
    landing.land_files,
    landing.land_unseen_files,
    csv_logs.list_landing_files,
    csv_logs.scan_logs_csv,
    batch.process_logs,
    quarantine.quarantine_malformed_rows,
    archiving.archive_files,
    batch.orchestrate_landing_run,
    batch.land_process_archive,
    ingest.ingest_new_files,
    recovery.plan_recovery,
    recovery.recover_lake_state,
    replay.replay_archive,
    replay.backfill_event_days,
    replay.unrestorable_deliveries,
    upsert.upsert_logs,
    maintenance.compact_processed_table,
    maintenance.expire_old_logs,
    maintenance.reclaimable_space,
    erasure.erase_users,
    mirror.mirror_lake,
    bundles.bundle_archive,
    bundles.restore_bundles,
    documents.export_user_documents,
    summary.refresh_daily_summary,
    partitions.describe_partitions,
    partitions.read_status_partitions,
]
_STREAM_JOBS = [
    error_windows.stream_error_windows,
    dedupe.stream_dedupe_logs,
    user_state.stream_user_state,
    failed_logins.stream_failed_logins,
]

# Job parameters with these names become CLI options, required unless they have a default.
_OPTIONS = {
    "lake": {"type": Lake, "metavar": "URI", "help": "the root of the lake"},
    "mirror": {"type": Lake, "metavar": "URI", "help": "the root of the lake's copy"},
    "folder": {
        "type": Folder,
        "metavar": "URI",
        "help": "where to put the restored files",
    },
    "user_ids": {"nargs": "+", "metavar": "ID", "help": "the users to erase"},
    "page_rows": {"type": int, "help": "the most requests in one document"},
    "data_dir": {"metavar": "URI", "help": "the folder of an exported lake"},
    "logs": {
        "metavar": "URI",
        "help": "the folder in which Parquet files of log rows arrive",
    },
    "source_pattern": {"metavar": "GLOB", "help": "the files to upload"},
    "stamp": {"type": datetime.fromisoformat, "help": "the time to put in the names"},
    "start": {"type": datetime.fromisoformat, "help": "the first instant of the range"},
    "end": {
        "type": datetime.fromisoformat,
        "help": "the first instant after the range",
    },
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "the instant that parts old from new",
    },
    "statuses": {"type": int, "nargs": 2, "metavar": ("LEAST", "GREATEST")},
    "target_bytes": {"type": int, "help": "the file size to aim for"},
    "max_bytes_per_batch": {"type": int, "help": "how much input one batch may take"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, then show or save its result."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    arguments = vars(_build_parser().parse_args(argv))
    job = arguments.pop("job")
    output = arguments.pop("output")
    spark = SparkSession.builder.appName(f"loglake {job.__name__}").getOrCreate()
    try:
        result = _run_job(job, spark, arguments)
        if output:
            result.write.parquet(output)
        elif job is not batch.process_logs:
            result.show(truncate=60)
    except Exception:
        logger.exception("%s failed.", job.__name__)
        return 1
    return 0


def _run_job(job: Callable, spark: SparkSession, arguments: dict) -> DataFrame:
    if job in _STREAM_JOBS:
        return job(stream_logs(spark, arguments.pop("logs")), **arguments)
    result = job(spark, **arguments)
    return result.uploads if isinstance(result, batch.FlowResult) else result


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loglake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in [*_LAKE_JOBS, *_STREAM_JOBS]:
        _add_job_subcommand(subparsers, job)
    groups = {
        "audit": ("Check a live lake without changing it.", [live]),
        "report": (
            "Report on an exported lake.",
            [operators, audits, analytics, models],
        ),
    }
    for name, (help_text, modules) in groups.items():
        group_parser = subparsers.add_parser(name, help=help_text)
        group_subparsers = group_parser.add_subparsers(required=True, metavar="NAME")
        for module in modules:
            for _, job in inspect.getmembers(module, inspect.isfunction):
                if job.__module__ == module.__name__ and not job.__name__.startswith(
                    "_"
                ):
                    _add_job_subcommand(group_subparsers, job)
    return parser


def _add_job_subcommand(subparsers, job: Callable) -> None:
    description = re.sub(r":\w+:`|`", "", inspect.getdoc(job))
    name = job.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(job=job)
    for parameter in inspect.signature(job).parameters.values():
        if parameter.name in _OPTIONS:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[parameter.name],
            )
    parser.add_argument(
        "--output", metavar="URI", help="save the result as Parquet, here"
    )
