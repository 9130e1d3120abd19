"""Export the processed logs as JSON documents for the document store behind an API."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.functions.times import utc_date
from loglake.lake import Lake
from loglake.operators.ordering import with_prefix_sums
from loglake.operators.skew import split_hot_keys
from loglake.session import frees_scratch
from loglake.sources.tables import Change, Table, as_partitioned

PAGE_ROWS = 100

_GROUP_COLUMNS = ["user_id", "event_day"]
_SORT_COLUMNS = ["timestamp", "log_id", "action", "status_code"]
_REQUEST_COLUMNS = ["log_id", "timestamp", "action", "status_code", "is_error"]


def user_documents_table(lake: Lake) -> Table:
    """Return the export table, stored as JSON Lines."""
    schema = (
        "user_id string, event_day date, page_no int, requests array<struct<log_id: string, "
        "timestamp: timestamp, action: string, status_code: int, is_error: boolean>>"
    )
    return replace(lake.table("user_documents", schema), format="json")


def export_user_documents(
    spark: SparkSession, lake: Lake, page_rows: int = PAGE_ROWS
) -> DataFrame:
    """Apply :func:`page_requests` to the processed table, overwrite the export and read it back."""
    table = user_documents_table(lake)

    @frees_scratch
    def write_documents() -> None:
        with Change(spark, table) as change:
            pages_df = page_requests(lake.processed.read(spark), page_rows)
            change.overwrite(table, pages_df, as_partitioned)

    write_documents()
    return table.read(spark)


def page_requests(cleaned_df: DataFrame, page_rows: int = PAGE_ROWS) -> DataFrame:
    """Paginate ``requests`` per user and UTC day, with page numbers starting at 1.

    Requests are sorted by timestamp, log id, action and status, nulls last. Null timestamps form
    their own group. No task sorts a hot user's entire day, and no array exceeds the page size.
    """
    order_by = [F.asc_nulls_last(name) for name in _SORT_COLUMNS]
    requests_df = cleaned_df.select(
        "user_id", utc_date("timestamp").alias("event_day"), *_REQUEST_COLUMNS
    )
    regular_df, hot_df = split_hot_keys(requests_df, _GROUP_COLUMNS)
    row_index = (
        F.row_number().over(Window.partitionBy(*_GROUP_COLUMNS).orderBy(*order_by)) - 1
    )
    pages_df = _aggregate_pages(regular_df.withColumn("place", row_index), page_rows)
    if hot_df is None:
        return pages_df
    request_counts_df = hot_df.groupBy(*requests_df.columns).count()
    offsets_df = with_prefix_sums(
        request_counts_df, _GROUP_COLUMNS, order_by, {"before": F.col("count")}
    )
    hot_row_index = F.explode(
        F.sequence("before", F.col("before") + F.col("count") - 1)
    )
    return pages_df.union(
        _aggregate_pages(offsets_df.withColumn("place", hot_row_index), page_rows)
    )


def _aggregate_pages(indexed_df: DataFrame, page_rows: int) -> DataFrame:
    page_no = (F.floor(F.col("place") / page_rows) + 1).cast("int").alias("page_no")
    entries = F.sort_array(
        F.collect_list(F.struct("place", F.struct(*_REQUEST_COLUMNS).alias("request")))
    )
    return indexed_df.groupBy(*_GROUP_COLUMNS, page_no).agg(
        entries["request"].alias("requests")
    )
