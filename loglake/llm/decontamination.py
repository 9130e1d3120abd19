"""Find benchmark items in documents, even with other numbers, names and units filled in.

"Ann buys 3 kg of rice" and "Bob buys twelve pounds of rice" have the same template,
``<name> BUYS <number> <unit> OF RICE``. Windows of templates are joined by their hashes, and a
match counts if its slots are refilled consistently. All of it is built from Spark's own functions.
"""

import warnings
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.llm.columns import (
    left_join_as_struct,
    let,
    index_range,
    unique_column_name,
)
from loglake.llm.screening import join_sparse_matches, keep_known_hashes
from loglake.operators.skew import lookup_join
from loglake.session import frees_scratch, materialize

NUMBER, UNIT, NAME = SLOTS = ("<number>", "<unit>", "<name>")

# Scripts without spaces, in which each letter is a token: Thai to Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u109F\u1780-\u17FF\u3005-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
_WORD_PATTERN = rf"[a-z[\p{{L}}&&[^{_UNSPACED_SCRIPT_RANGES}]]][a-z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]*+"
_TOKEN_PATTERN = _WORD_PATTERN + r"|\p{L}\p{M}*+|[0-9]++(?:[.,/:][0-9]++)*+|[%$€£¥]"

# English words for numbers and units, and words that often start a sentence but are never names.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""
_UNIT_SYMBOLS = (
    "% $ € £ ¥ mm cm m km ft mg g kg lb lbs oz ml l mph feet foot inch inches percent"
)
_UNIT_NOUNS = """
    cent dollar euro pound ounce gram kilogram ton centimeter meter metre kilometer kilometre yard
    mile liter litre cup gallon second minute hour day week month year degree
"""
_SENTENCE_OPENERS = """
    after an and as at before but by calculate each every find for from given he her his how if in
    it let of on she so suppose that the then there they this to we what when where which who why
    with you
"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_plain_words: int = 4,
    min_consistency: float = 0.8,
    min_coverage: float = 0.8,
    sufficient_tokens: int = 13,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and match details, given a benchmark of ``item_id`` and ``text``.

    Each window spans ``window`` tokens, or the whole item if it is shorter. Windows with fewer than
    ``min_plain_words`` non-slot tokens are too generic as templates and are matched on their
    literal values. An item that has such windows, but enough non-slot tokens overall, is also
    matched on its full template. Items with fewer than ``min_plain_words`` tokens would match by
    chance, so they are skipped with a warning. Case and punctuation only affect name detection,
    and each item is also matched in lower case. In scripts without spaces, each letter is a token.

    Matched windows at the same offset form a passage. Its consistency is 1 if original values and
    replacements map one-to-one, and decreases with each conflict. Passages below
    ``min_consistency`` are treated as a different question and discarded. An item matches if the
    remaining passages cover ``sufficient_tokens`` tokens or the fraction ``min_coverage`` of the
    item, whichever is smaller.

    ``n_items`` counts the matched items. ``item_id``, ``coverage``, ``slot_consistency`` and the
    ``changed_slots`` count describe the item with the highest coverage; ties go to the lowest id.

    Null and empty texts never match, on either side. The result depends only on the text, and
    duplicate rows are preserved. Result columns overwrite input columns of the same name.
    """
    contaminated_df = _find_contaminated_texts(
        documents.select(F.col(text_column).alias("text")),
        benchmark,
        window,
        max(min_plain_words, 1),
        min_consistency,
        lambda length: F.least(F.lit(sufficient_tokens), min_coverage * length),
    )
    match_column = unique_column_name(documents, "finding")
    match_struct = F.col(match_column)
    detail_columns = ["item_id", "coverage", "slot_consistency", "changed_slots"]
    return (
        left_join_as_struct(
            documents, F.md5(text_column), contaminated_df, match_column
        )
        .withColumns(
            {
                "contaminated": match_struct.isNotNull(),
                "n_items": F.zeroifnull(match_struct["n_items"]),
            }
        )
        .withColumns({column: match_struct[column] for column in detail_columns})
        .drop(match_column)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    packed_df = documents.select(
        F.struct("*").alias("row"), F.col(text_column).alias("text")
    )
    flagged_df = find_contamination(packed_df, benchmark, **options)
    return flagged_df.where(~F.col("contaminated")).select("row.*")


def build_template(text: Column | str) -> Column:
    """Tokenize and uppercase a text, replacing each number, unit and name with a typed slot."""
    return _with_template(text, lambda template, values: template)


def _with_template(
    text: Column | str, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to a text's template and its uppercased token values."""
    numbers = _NUMBER_WORDS.upper().split()
    openers = _SENTENCE_OPENERS.upper().split()
    nouns = _UNIT_NOUNS.upper().split()
    units = [*_UNIT_SYMBOLS.upper().split(), *nouns, *[f"{noun}S" for noun in nouns]]

    def to_template_token(token: Column, value: Column) -> Column:
        is_mixed_case = (token != F.lower(token)) & (token != value)
        return (
            F.when(value.between("0", ":") | value.isin(numbers), NUMBER)
            .when(value.isin(units), UNIT)
            .when(is_mixed_case & ~value.isin(openers), NAME)
            .otherwise(value)
        )

    def apply_to_tokens(tokens: Column) -> Column:
        upper_tokens = F.transform(tokens, lambda token: F.upper(token))
        return let(
            upper_tokens,
            lambda v: let(
                F.zip_with(tokens, v, to_template_token), lambda t: func(t, v)
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), apply_to_tokens)


def _window_hashes(widths: Sequence[int]) -> Column:
    """Hash the template windows of ``text`` into a flat array, ordered by position, then width."""

    def hash_windows(template: Column, values: Column) -> Column:
        def hash_windows_at(start: Column) -> Column:
            return F.array(
                *[F.xxhash64(F.slice(template, start + 1, width)) for width in widths]
            )

        return F.flatten(
            F.transform(
                index_range(F.size(template) - min(widths) + 1), hash_windows_at
            )
        )

    return _with_template("text", hash_windows)


def _make_span(start: Column, width: Column) -> Column:
    return F.struct(start.alias("start"), width.alias("width"))


def _count_plain_words(template: Column | str) -> Column:
    return F.size(F.filter(template, lambda token: ~token.isin(*SLOTS)))


def _explode_windows(spans: Column, min_plain_words: int) -> Column:
    """Emit one row per span of ``text``, with its join ``key``, start, template and values."""

    def build_windows(full_template: Column, all_values: Column) -> Column:
        def build_window(span: Column) -> Column:
            template = F.slice(full_template, span["start"] + 1, span["width"])
            values = F.slice(all_values, span["start"] + 1, span["width"])
            key_tokens = F.when(
                _count_plain_words(template) >= min_plain_words, template
            ).otherwise(values)
            return F.struct(
                F.xxhash64(key_tokens).alias("key"),
                span["start"].alias("start"),
                template.alias("shapes"),
                values.alias("values"),
            )

        return F.transform(spans, build_window)

    return F.inline(_with_template("text", build_windows))


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, min_plain_words: int
) -> DataFrame:
    """Build each item's windows, plus its full template if that is specific but a window is not.

    Texts are prefiltered on ``hash``. For a full template, this is the hash of the window with the
    most non-slot tokens, which starts at token offset ``shift``.
    """
    case_variants = F.explode(F.array("text", F.lower("text"))).alias("text")
    item = F.struct(
        "item_id", F.md5("text"), F.size(build_template("text")).alias("length")
    )
    length = F.col("item.length")
    width = F.least(length, F.lit(window))
    spans = F.transform(
        index_range(length - width + 1), lambda start: _make_span(start, width)
    )
    spans = F.array_append(spans, _make_span(F.lit(0), length))

    plain_word_counts = F.transform(
        index_range(F.size("shapes") - width + 1),
        lambda start: _count_plain_words(F.slice("shapes", start + 1, width)),
    )
    has_generic_window = F.array_min("plain") < min_plain_words
    needs_full_template = has_generic_window & (
        _count_plain_words("shapes") >= min_plain_words
    )
    return (
        benchmark.select(item.alias("item"), "text")
        .where(length >= min_plain_words)
        .select("item", case_variants)
        .select("item", _explode_windows(spans, min_plain_words))
        .withColumn("plain", plain_word_counts)
        .where((F.size("shapes") == width) | needs_full_template)
        .withColumn(
            "shift", F.array_position("plain", F.array_max("plain")).cast("int") - 1
        )
        .withColumn("hash", F.xxhash64(F.slice("shapes", F.col("shift") + 1, width)))
        .drop("plain")
        .distinct()
        .withColumnsRenamed({"start": "item_start", "values": "originals"})
    )


def _warn_of_short_items(benchmark: DataFrame, min_tokens: int) -> None:
    short_items_df = benchmark.where(
        (F.trim("text") != "") & (F.size(build_template("text")) < min_tokens)
    )
    count, example = short_items_df.select(F.count("*"), F.min("item_id")).first()
    if count:
        warnings.warn(
            f"{count} benchmark row(s), such as item {example}, have fewer than {min_tokens} "
            "tokens and are not sought."
        )


@frees_scratch
def _find_contaminated_texts(
    texts: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_plain_words: int,
    min_consistency: float,
    needed_tokens: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per contaminated text, keyed by ``digest``."""
    _warn_of_short_items(benchmark, min_plain_words)
    benchmark_windows_df = materialize(
        _build_benchmark_windows(benchmark, window, min_plain_words)
    )
    probes_df = materialize(
        benchmark_windows_df.select(
            "hash", "shift", F.size("shapes").alias("width")
        ).distinct()
    )
    widths = probes_df.select(F.collect_set(F.least("width", F.lit(window)))).first()[
        0
    ] or [window]
    hashes_df = materialize(probes_df.select("hash").distinct())

    # Prefilter all texts on hashes alone. Only hits are compared in full, once per distinct text.
    texts = texts.withColumn("digest", F.md5("text"))
    start = F.floor(F.col("index") / len(widths)).cast("int") - F.col("shift")
    windows_df = texts.select(
        "digest", F.posexplode(_window_hashes(widths)).alias("index", "hash")
    )
    hits_df = materialize(
        lookup_join(keep_known_hashes(windows_df, hashes_df), probes_df, ["hash"])
        .where(start >= 0)
        .groupBy("digest")
        .agg(F.collect_set(_make_span(start, F.col("width"))).alias("spans"))
    )
    candidates_df = join_sparse_matches(texts, hits_df, "digest").distinct()
    hit_windows_df = candidates_df.select(
        "digest", _explode_windows(F.col("spans"), min_plain_words)
    ).drop("shapes")
    matches_df = lookup_join(hit_windows_df, benchmark_windows_df, ["key"])

    covered_token_count = F.size(F.array_distinct(F.flatten(F.collect_set("places"))))
    matched_items_df = (
        _aggregate_matched_passages(matches_df)
        .where(F.col("slot_consistency") >= min_consistency)
        .groupBy("digest", "item")
        .agg(
            covered_token_count.alias("covered"),
            F.min("slot_consistency").alias("slot_consistency"),
            F.max("changed_slots").alias("changed_slots"),
        )
        .where(F.col("covered") >= needed_tokens(F.col("item.length")))
        .withColumn("coverage", F.col("covered") / F.col("item.length"))
    )
    detail_columns = ["item.item_id", "coverage", "slot_consistency", "changed_slots"]
    return (
        matched_items_df.groupBy("digest")
        .agg(
            F.count_distinct(F.struct("item.item_id")).alias("n_items"),
            F.min(F.struct((-F.col("coverage")).alias("rank"), *detail_columns)).alias(
                "best"
            ),
        )
        .select("digest", "n_items", "best.*")
    )


def _aggregate_matched_passages(matches: DataFrame) -> DataFrame:
    """Aggregate matched tokens by text, item and offset; group size is bounded by item length."""
    tokens = F.transform(
        "shapes",
        lambda template_token, index: F.struct(
            (F.col("item_start") + index).alias("place"),
            template_token.isin(*SLOTS).alias("is_slot"),
            F.struct(
                F.col("originals")[index].alias("original"),
                F.col("values")[index].alias("value"),
            ).alias("filling"),
        ),
    )
    offset = (F.col("start") - F.col("item_start")).alias("offset")
    substitutions = F.array_distinct(
        F.filter("tokens", lambda token: token["is_slot"])["filling"]
    )
    distinct_counts = [
        F.size(F.array_distinct(substitutions[field]))
        for field in ("original", "value")
    ]
    consistency = F.coalesce(
        F.try_divide(F.least(*distinct_counts), F.size(substitutions)), F.lit(1.0)
    )
    changed_slot_count = F.size(
        F.filter(substitutions, lambda slot: slot["original"] != slot["value"])
    )
    return (
        matches.select("digest", "item", offset, F.explode(tokens).alias("token"))
        .groupBy("digest", "item", "offset")
        .agg(F.collect_set("token").alias("tokens"))
        .select(
            "digest",
            "item",
            F.col("tokens.place").alias("places"),
            consistency.alias("slot_consistency"),
            changed_slot_count.alias("changed_slots"),
        )
    )
