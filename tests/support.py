"""Helpers for building small test inputs and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loglake.schema import DELIVERED_LOG_SCHEMA

HEADER = "log_id,timestamp,user_id,action,status_code"
START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from Monday, 2024-01-01 00:00 UTC."""
    return START + timedelta(**offset)


def make_df(
    spark: SparkSession, records: Iterable[tuple | dict], schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def make_log(**values) -> dict:
    """Build a delivered log record, overriding the defaults with the given values."""
    defaults = {
        "log_id": "id",
        "timestamp": START,
        "user_id": "ann",
        "action": "view",
        "status_code": 200,
        "source_key": "raw/logs/a.csv",
        "landed_at": timestamp_at(hours=1),
    }
    return {**defaults, **values}


def make_logs_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return make_df(spark, records, DELIVERED_LOG_SCHEMA)


def make_csv(*log_ids: str, status: int = 200, user: str = "ann", day: int = 1) -> str:
    """Return CSV text with a header and one record per log ID."""
    lines = [
        f"{log_id},2024-01-{day:02} 10:00:00,{user},VIEW,{status}" for log_id in log_ids
    ]
    return "\n".join([HEADER, *lines, ""])


def write_files(
    folder: str | Path,
    files: Mapping[str, str | bytes],
    modified: datetime | None = None,
):
    for key, content in files.items():
        path = Path(folder, key)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
        if modified:
            os.utime(path, ns=(round(modified.timestamp() * 1e6) * 1000,) * 2)


def read_files(folder: str | Path, prefix: str = "") -> dict[str, bytes]:
    """Return the contents of all files under a prefix, keyed by path relative to it."""
    base = Path(folder, prefix)
    paths = (path for path in base.rglob("*") if path.is_file())
    return {str(path.relative_to(base)): path.read_bytes() for path in paths}


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, or of scalars if one column is specified."""
    rows = to_tuples(df.select(*columns) if columns else df)
    return Counter(row[0] if len(columns) == 1 else row for row in rows)


def assert_rows(result_df: DataFrame, *expected: tuple) -> None:
    assert row_multiset(result_df) == Counter(expected), row_multiset(result_df)


def rows_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its values in the given columns, asserting that keys are unique."""
    rows = to_tuples(df.select(key, *columns))
    result = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(result) == len(rows), f"{key} repeats"
    return result


def read_logs_pandas(data_dir: str | Path) -> pd.DataFrame:
    """Read exported logs for brute-force checks, lowercasing actions and flagging errors."""
    logs_pdf = pd.read_parquet(Path(data_dir, "app_logs.parquet"))
    return logs_pdf.assign(
        action=logs_pdf.action.str.lower(), is_error=logs_pdf.status_code >= 400
    )


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB against the Parquet datasets in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'America/St_Johns'")
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert schema and rows match the SQL result, ignoring row order and rounding error in doubles."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_indices = [
        index for index, field in enumerate(table.schema) if field.type != pa.float64()
    ]
    return sorted(
        to_tuples(table),
        key=lambda row: [(row[i] is None, row[i]) for i in sort_indices],
    )


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().partition("== Initial Plan ==")[0]


class SimulatedCrash(Exception):
    """Raised to simulate a crash in tests."""


def stop(*arguments, **named) -> None:
    raise SimulatedCrash
