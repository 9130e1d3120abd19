"""Recover values from lines that are malformed in a known, unambiguous way."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.functions.csv_text import parse_log_fields, split_fields, unquote
from loglake.schema import LOG_COLUMNS

_DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_EPOCH_SECONDS_PATTERN = r"^[0-9]{10}\z"
_LENIENT_STATUS_PATTERN = r"^ *([1-5][0-9]{2})(?:\.0+)? *\z"


def salvage_malformed_rows(
    lines_df: DataFrame, line_column: str = "raw_line"
) -> DataFrame:
    """Return typed rows for lines with a recoverable value that standard parsing would lose.

    ``lines_df`` can be the quarantine table, for example; its other columns are kept. ``repairs``
    lists the recovered columns: a day-first or epoch-seconds ``timestamp``, a ``status_code`` with
    padding or decimals, or an ``action`` whose unquoted commas shifted the status to the right.
    """
    fields = F.col("fields")
    status = _parse_lenient_status(F.get(fields, 4))
    last_field_status = _parse_lenient_status(F.try_element_at(fields, F.lit(-1)))
    is_shifted = (F.size(fields) > 5) & status.isNull() & last_field_status.isNotNull()
    full_action = F.array_join(F.slice(fields, 4, F.size(fields) - 4), ",")
    is_status_missing = F.col("status_code").isNull()
    recovered_values = {
        "timestamp": F.when(
            F.col("timestamp").isNull(), _parse_lenient_timestamp(F.get(fields, 1))
        ),
        "action": F.when(is_status_missing & is_shifted, full_action),
        "status_code": F.when(is_status_missing & is_shifted, last_field_status).when(
            is_status_missing, status
        ),
    }
    repairs = F.concat_ws(
        ",",
        *[F.when(value.isNotNull(), name) for name, value in recovered_values.items()]
    )
    repaired_columns = {
        name: F.coalesce(value, name) for name, value in recovered_values.items()
    }
    return (
        lines_df.select("*", split_fields(line_column).alias("fields"))
        .select("*", parse_log_fields(line_column))
        .withColumns({"repairs": repairs, **repaired_columns})
        .where(F.col("repairs") != "")
        .select(*lines_df.columns, *LOG_COLUMNS, "repairs")
    )


def _parse_lenient_timestamp(field: Column) -> Column:
    text = unquote(field)
    day_first = F.try_to_timestamp(
        F.concat(text, F.lit("Z")), F.lit("dd/MM/yyyy HH:mm:ssX")
    )
    epoch = F.timestamp_seconds(text.try_cast("long"))
    return F.when(text.rlike(_DAY_FIRST_PATTERN), day_first).when(
        text.rlike(_EPOCH_SECONDS_PATTERN), epoch
    )


def _parse_lenient_status(field: Column) -> Column:
    digits = F.regexp_extract(unquote(field), _LENIENT_STATUS_PATTERN, 1)
    return F.nullif(digits, F.lit("")).cast("int")
