"""Column expressions for parsing and validating single lines of a CSV log file.

Spark's CSV parser only splits a line into string fields. :func:`cast_log_fields` casts them,
so a line parses to the same row whether it comes from a file, a stream or a column.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.schema import LOG_COLUMNS

# Quotes are escaped by doubling, so backslashes are literal.
CSV_OPTIONS = {"mode": "PERMISSIVE", "escape": '"'}
TEXT_SCHEMA = ", ".join(f"{name} string" for name in LOG_COLUMNS)

# The only accepted formats. A plain Spark cast would also parse "86400" as a year.
_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?\z"
)
_STATUS_PATTERN = r"^[+-]?\d+\z"
# Any character that the CSV reader does not treat as whitespace.
_VISIBLE_CHAR_PATTERN = r"[^\x00-\x20]"
# A field and its trailing comma. Quotes escape commas only when they open the field.
_FIELD_PATTERN = r'((?:"[^"]*+")*+[^,]*+),'
# Unlike the CSV reader, from_csv ends a line at U+FFFF and may drop a leading U+FEFF.
_ESCAPE_MARKER = "\ufffe"
_ESCAPE_SEQUENCES = {
    _ESCAPE_MARKER: f"{_ESCAPE_MARKER}0",
    "\uffff": f"{_ESCAPE_MARKER}1",
    "\ufeff": f"{_ESCAPE_MARKER}2",
}


def is_blank(line: Column | str) -> Column:
    """True for blank lines, which the CSV reader skips."""
    return ~F.rlike(line, F.lit(_VISIBLE_CHAR_PATTERN))


def cast_log_fields(get_field: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """Cast the five string fields to typed log columns by name; unparsable values become null.

    A timestamp is ``yyyy-MM-dd``, then optionally a space or ``T``, ``HH:mm:ss``, up to six
    decimals, and ``Z`` or an offset; defaults are midnight and UTC. A status is a 32-bit integer.
    """
    time = get_field("timestamp")
    status = get_field("status_code")
    has_zone = time.endswith("Z") | F.substring(time, -len("+00:00"), 1).isin("+", "-")
    is_date = F.length(time) == len("yyyy-MM-dd")
    suffix = F.when(is_date, "T00:00:00Z").when(has_zone, "").otherwise("Z")
    return {
        **{name: get_field(name) for name in LOG_COLUMNS},
        "timestamp": F.when(
            time.rlike(_TIMESTAMP_PATTERN), F.concat(time, suffix).try_cast("timestamp")
        ),
        "status_code": F.when(status.rlike(_STATUS_PATTERN), status.try_cast("int")),
    }


def value_error_reason(get_field: Callable[[str], Column] = F.col) -> Column:
    """Return the first error of ``bad_timestamp``, ``bad_status``, ``missing_log_id``, or null."""
    typed = cast_log_fields(get_field)
    return (
        F.when(
            get_field("timestamp").isNotNull() & typed["timestamp"].isNull(),
            "bad_timestamp",
        )
        .when(
            get_field("status_code").isNotNull() & typed["status_code"].isNull(),
            "bad_status",
        )
        .when(get_field("log_id").isNull(), "missing_log_id")
    )


def parse_log_fields(line: Column | str) -> Column:
    """Parse a line into the five typed log columns.

    Uses a generator so the line is parsed once, however many downstream filters use the columns.
    """

    def cast_row(row: Column) -> Column:
        return F.struct(
            *[
                value.alias(name)
                for name, value in cast_log_fields(row.getField).items()
            ]
        )

    return F.inline(
        F.transform(F.array(F.from_csv(line, TEXT_SCHEMA, CSV_OPTIONS)), cast_row)
    )


def parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Replace the ``line`` column with the five typed log columns, matching the CSV reader.

    ``strict`` drops malformed lines.
    """

    def unescape_field(name: str) -> Column:
        field = F.col(name)
        for character, escape_sequence in reversed(_ESCAPE_SEQUENCES.items()):
            field = F.replace(field, F.lit(escape_sequence), F.lit(character))
        return F.when(F.col(name).contains(_ESCAPE_MARKER), field).otherwise(
            F.col(name)
        )

    line = F.col("line")
    for character, escape_sequence in _ESCAPE_SEQUENCES.items():
        line = F.replace(line, F.lit(character), F.lit(escape_sequence))
    if strict:
        lines = lines.where(is_well_formed(line))
    fields = F.inline(F.array(F.from_csv(line, TEXT_SCHEMA, CSV_OPTIONS)))
    unescaped = {name: unescape_field(name) for name in ("log_id", "user_id", "action")}
    return (
        lines.select("*", fields)
        .drop("line")
        .withColumns({**cast_log_fields(), **unescaped})
    )


def line_error_reason(line: Column | str) -> Column:
    """Return :func:`value_error_reason` for a five-field line, otherwise ``field_count``."""

    def get_reason(row: Column) -> Column:
        return F.when(
            row["damaged"].isNull(), value_error_reason(row.getField)
        ).otherwise("field_count")

    options = {**CSV_OPTIONS, "columnNameOfCorruptRecord": "damaged"}
    parsed = F.from_csv(line, f"{TEXT_SCHEMA}, damaged string", options)
    return F.transform(F.array(parsed), get_reason)[0]


def is_well_formed(line: Column | str) -> Column:
    """True for a line with exactly five fields, a log id and no unparsable values."""
    return line_error_reason(line).isNull()


def split_fields(line: Column | str) -> Column:
    """Split a line into any number of raw fields, preserving quotes."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a :func:`split_fields` field; return null if it is empty."""
    return F.nullif(F.regexp_replace(field, r'(?s)^"(.*)"\z', "$1"), F.lit(""))


def header_names(fields: Column) -> Column:
    """Normalize header fields by removing quotes, trimming spaces and lowercasing."""
    return F.transform(fields, lambda name: F.lower(F.trim(F.translate(name, '"', ""))))


def expected_header_names() -> Column:
    """Return the column names of a valid header, in order."""
    return F.lit(LOG_COLUMNS)
