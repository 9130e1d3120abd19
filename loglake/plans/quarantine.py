"""A strict batch load that quarantines malformed lines instead of filling them with nulls."""

from pyspark.sql import DataFrame, SparkSession

from loglake.functions.csv_text import is_well_formed, line_error_reason
from loglake.lake import Lake
from loglake.plans.loading import overwrite_from_files
from loglake.session import frees_scratch, is_empty, empty_dataframe
from loglake.sources.csv_logs import list_batch_input, read_manifest_logs
from loglake.sources.lines import find_data_lines
from loglake.sources.tables import Change, Table


def quarantine_table(lake: Lake) -> Table:
    """Return the table of lines rejected by the last strict load.

    Line numbers are 1-based and count every line in the file.
    """
    schema = "source_key string, line_no bigint, raw_line string, reason string"
    return lake.table("quarantine", schema, journal=lake.processed.journal)


def quarantine_malformed_rows(spark: SparkSession, lake: Lake) -> DataFrame:
    """Overwrite the processed table from well-formed lines and return the quarantined lines.

    A line is rejected with the first matching reason: ``field_count``, ``bad_timestamp``,
    ``bad_status`` or ``missing_log_id``. Any other field may be empty. If there are no input
    files, no tables are modified.
    """
    files = list_batch_input(spark, lake)
    if is_empty(files):
        return empty_dataframe(spark, quarantine_table(lake).schema)

    _load_strictly(files, lake)
    return quarantine_table(lake).read(spark)


@frees_scratch
def _load_strictly(files: DataFrame, lake: Lake) -> None:
    rejected = find_data_lines(lake.root, files, lambda line: ~is_well_formed(line))
    rejected = rejected.withColumn(
        "reason", line_error_reason("line")
    ).withColumnRenamed("line", "raw_line")
    with Change(files.sparkSession, lake.processed) as change:
        change.overwrite(quarantine_table(lake), rejected)
        overwrite_from_files(
            change, lake, read_manifest_logs(lake, files, strict=True), files
        )
