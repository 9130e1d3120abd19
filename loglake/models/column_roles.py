"""Infer the column mapping of log files with missing or renamed headers.

Each value yields three features (the ``trait`` column): its character pattern, its pattern with
its length, and its normalized text. Well-formed logs provide a feature distribution, or profile,
for each log column. File columns are compared with these profiles using the Bhattacharyya
coefficient, which is 1 for identical distributions and 0 for disjoint ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.audits.headers import header_positions, header_verdict, parse_with_layout
from loglake.functions.csv_text import header_names, split_fields, unquote
from loglake.operators.skew import lookup_join
from loglake.schema import LOG_COLUMNS
from loglake.session import materialize
from loglake.sources.objects import Objects

# Map all timestamps to one placeholder so their features do not depend on the format.
_PLACEHOLDER_TIMESTAMP = "1970-01-01"
_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OR_NUMBER_PATTERN = r'^"?([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]+"?$)'


def learn_column_profiles(logs: DataFrame) -> DataFrame:
    """Compute the ``count`` and ``share`` of each ``trait`` per ``role`` from typed log rows."""
    string_columns = {
        "timestamp": F.when(F.col("timestamp").isNotNull(), _PLACEHOLDER_TIMESTAMP),
        "status_code": F.col("status_code").cast("string"),
    }
    values = (
        logs.withColumns(string_columns)
        .unpivot([], LOG_COLUMNS, "role", "value")
        .dropna()
    )
    counts = _count_value_features(values, ["role"])
    totals = logs.agg(*[F.count(name).alias(name) for name in LOG_COLUMNS])
    totals = totals.unpivot([], LOG_COLUMNS, "role", "values")
    profiles = counts.join(F.broadcast(totals), "role").select(
        "role", "trait", "count", (F.col("count") / F.col("values")).alias("share")
    )
    return materialize(profiles)


def infer_column_roles(
    objects: Objects, profiles: DataFrame, min_similarity: float = 0.15
) -> DataFrame:
    """Return one row per column of each file whose header is missing or has unknown names.

    ``role`` is the matching log column, or null if unmatched. A known header name takes precedence.
    Otherwise the column and role must be mutual best matches, so no role is assigned twice.
    """
    cells = _cells(objects.where_header(_needs_inference))
    keys = ["object_key", "position"]
    is_value = F.col("value").isNotNull()
    column_stats = cells.groupBy(*keys).agg(
        F.max("verdict").alias("verdict"),
        F.max("name").alias("header_name"),
        F.count("value").alias("values"),
    )
    overlaps = (
        lookup_join(
            _count_value_features(cells.where(is_value), keys),
            profiles.drop("count"),
            ["trait"],
        )
        .groupBy(*keys, "role")
        .agg(F.sum(F.sqrt(F.col("count") * F.col("share"))).alias("overlap"))
    )
    # A role with unique values, such as the log id, can match on fewer features. Estimate how many
    # from the proportion of features seen more than once (Good-Turing coverage).
    repeated_share = F.sum(F.when(F.col("count") > 1, F.col("share")))
    coverage = profiles.groupBy("role").agg(
        F.greatest(repeated_share, F.lit(1.0)).alias("reach")
    )
    similarity = F.least(
        F.col("overlap") / F.sqrt("values") / F.col("reach"), F.lit(1.0)
    )
    candidates = (
        column_stats.withColumn("role", F.explode(F.lit(LOG_COLUMNS)))
        .join(overlaps, [*keys, "role"], "left")
        .join(F.broadcast(coverage), "role", "left")
        .withColumn(
            "similarity", F.when(F.col("overlap").isNull(), 0.0).otherwise(similarity)
        )
    )
    return _assign_roles(candidates, min_similarity)


def scan_logs_by_content(objects: Objects, profiles: DataFrame) -> DataFrame:
    """Parse files into the log schema by header, falling back to inferred column roles.

    Parsing by header alone drops renamed columns and assumes the column order of headerless files.
    """
    role, position = F.col("role"), F.col("position")
    positions = [
        F.max(F.when(role == name, position).otherwise(0)) for name in LOG_COLUMNS
    ]
    inferred_layouts = materialize(
        infer_column_roles(objects, profiles)
        .groupBy(F.col("object_key").alias("source_key"))
        .agg(F.array(*positions).alias("inferred"))
    )
    starts_with_data = (F.array_max("layout") == 0) & _is_data_row(split_fields("line"))
    lines = objects.lines(header_positions).where(
        ~F.col("is_header") | starts_with_data
    )
    lines = lookup_join(lines, inferred_layouts, ["source_key"], "left")
    return parse_with_layout(
        lines.withColumn("layout", F.coalesce("inferred", "layout"))
    )


def _is_data_row(fields: Column) -> Column:
    """Check for a timestamp or number, which distinguishes a data row from an unknown header."""
    return F.exists(fields, lambda field: field.rlike(_TIME_OR_NUMBER_PATTERN))


def _needs_inference(header: Column) -> Column:
    return header_verdict(header).isin("no_header", "changed")


def _cells(objects: Objects) -> DataFrame:
    """Explode lines into one row per field, holding either a header ``name`` or a ``value``."""
    lines = objects.lines(header_verdict).withColumn("fields", split_fields("line"))
    has_names = (F.col("layout") == "changed") | ~_is_data_row(F.col("fields"))
    fields = F.when(F.col("is_names"), header_names(F.col("fields"))).otherwise(
        F.col("fields")
    )
    return materialize(
        lines.withColumn("is_names", F.col("is_header") & has_names)
        .select(
            "source_key",
            "layout",
            "is_names",
            F.posexplode(fields).alias("index", "field"),
        )
        .select(
            F.col("source_key").alias("object_key"),
            F.col("layout").alias("verdict"),
            (F.col("index") + 1).alias("position"),
            F.when(F.col("is_names"), F.col("field")).alias("name"),
            F.when(~F.col("is_names"), unquote(F.col("field"))).alias("value"),
        )
    )


def _count_value_features(values: DataFrame, keys: list[str]) -> DataFrame:
    value = F.col("value")
    text = F.when(value.rlike(_TIME_PATTERN), _PLACEHOLDER_TIMESTAMP).otherwise(
        F.lower(F.trim(value))
    )
    # Collapse letter runs to "a", digit runs to "9", and mixed runs such as hashes to "x".
    pattern = F.regexp_replace(F.regexp_replace("text", r"\p{L}+", "a"), r"[0-9]+", "9")
    pattern = F.regexp_replace(pattern, r"[a9]{3,}", "x")
    features = F.array(
        F.concat(F.lit("shape:"), "shape"),
        F.concat(
            F.lit("length:"), F.length("text").cast("string"), F.lit(":"), "shape"
        ),
        F.concat(F.lit("text:"), "text"),
    )
    return (
        values.groupBy(*keys, text.alias("text"))
        .count()
        .withColumn("shape", pattern)
        .select(*keys, F.explode(features).alias("trait"), "count")
        .groupBy(*keys, "trait")
        .agg(F.sum("count").alias("count"))
    )


def _assign_roles(candidates: DataFrame, min_similarity: float) -> DataFrame:
    name_matches = F.col("header_name").eqNullSafe(F.col("role"))
    order_by = [name_matches.desc(), F.desc("similarity"), "position", "role"]

    def is_best_match(key: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy("object_key", key).orderBy(*order_by)
            )
            == 1
        )

    is_accepted = F.col("best_for_role") & (
        name_matches | (F.col("similarity") >= min_similarity)
    )
    return (
        candidates.withColumn("best_for_role", is_best_match("role"))
        .withColumn("best_for_column", is_best_match("position"))
        .where("best_for_column")
        .select(
            "object_key",
            "verdict",
            "position",
            "header_name",
            F.when(is_accepted, F.col("role")).alias("role"),
            F.when(is_accepted, F.col("similarity")).alias("similarity"),
            F.col("values").alias("values_seen"),
        )
    )
