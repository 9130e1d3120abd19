"""Rule-based quality filtering using a ledger of text metrics and rule failure bitmasks.

:func:`build_ledger` is the only step that reads the texts. Persist its output to apply any policy
version or measure a rule's impact without scanning them again. Only built-in Spark functions are
used.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.llm.columns import WORD_PATTERN, let, index_range, split_words

REPEAT_WINDOW = 3

_SYMBOL_PATTERN = r"[#*$%&|<>]"


class Rule(NamedTuple):
    """A quality rule, where ``fails`` is a SQL predicate over the text metrics.

    Never reuse a ``bit``, because persisted ledgers depend on it.
    """

    bit: int
    name: str
    fails: str


class Policy(NamedTuple):
    """Rejects documents that fail any ``fatal`` rule or more than ``tolerance`` ``minor`` rules."""

    version: str
    fatal: Sequence[str]
    minor: Sequence[str] = ()
    tolerance: int = 0


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > n_words"),
    Rule(3, "duplicate_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(4, "odd_word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule(5, "shouting", "2 * n_capitals > word_chars"),
    Rule(6, "digits", "100 * n_digits > 30 * word_chars"),
    Rule(7, "bullet_lines", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(8, "unfinished_lines", "100 * n_finished_lines < 12 * n_lines"),
    Rule(9, "too_long", "n_words > 100000"),
)

BASE_POLICY = Policy("1-base", fatal=("too_short", "repeated_words"))
STANDARD_POLICY = Policy(
    "2-standard",
    fatal=(*BASE_POLICY.fatal, "symbols", "shouting"),
    minor=(
        "duplicate_lines",
        "odd_word_length",
        "digits",
        "bullet_lines",
        "unfinished_lines",
    ),
    tolerance=1,
)
STRICT_POLICY = Policy("3-strict", fatal=tuple(rule.name for rule in RULES))


def build_ledger(
    documents: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Replace the text column with its metrics and ``failure_bits``, a bitmask of failed rules.

    Words are delimited by ASCII whitespace, and lines without a word are ignored.

    - ``n_words`` and ``word_chars``: the word count and the total code points in those words.
    - ``n_symbols`` (``#*$%&|<>``), ``n_capitals`` and ``n_digits``: character counts.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``n_lines``, ``n_dup_lines`` (duplicates of an earlier line), ``n_bullet_lines`` and
      ``n_finished_lines`` (ending in terminal punctuation): line counts.

    A null text is treated as empty, so all its metrics are zero. Each row is processed
    independently on its full text, without a shuffle, so duplicate rows are preserved. Other
    columns pass through unless an output column has the same name.
    """
    if len({rule.bit for rule in rules if 0 <= rule.bit < 63}) < len(rules):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62.")
    text = F.coalesce(text_column, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = let(
        split_words(text),
        lambda words: let(
            lines, lambda text_lines: _compute_text_metrics(text, words, text_lines)
        ),
    )
    # The explode stops Spark from recomputing the metrics in downstream filters and projections.
    ledger = documents.withColumn(text_column, F.explode(F.array(metrics)))
    metric_names = ledger.select(text_column).schema[0].dataType.names
    ledger = ledger.withColumns(
        {name: F.col(text_column)[name] for name in metric_names}
    )
    bits = F.lit(0).cast("long")
    for rule in rules:
        bits = bits.bitwiseOR(
            F.when(F.expr(rule.fails), 1 << rule.bit).otherwise(0).cast("long")
        )
    return ledger.drop(text_column).withColumn("failure_bits", bits)


def _compute_text_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def count_matching_chars(pattern: str) -> Column:
        return F.length(
            F.concat_ws("", F.regexp_extract_all(text, F.lit(f"{pattern}+"), 0))
        )

    def has_terminal_punctuation(line: Column) -> Column:
        return F.substring(F.rtrim(line, F.lit(" \t\r")), -1, 1).isin(*'.!?"”»。！？')

    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matching_chars(_SYMBOL_PATTERN),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_capitals": count_matching_chars(r"\p{Lu}"),
        "n_digits": count_matching_chars("[0-9]"),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦]\s"),
        "n_finished_lines": F.size(F.filter(lines, has_terminal_punctuation)),
    }
    return F.struct(
        *[value.cast("long").alias(name) for name, value in metrics.items()]
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent, which keeps the cost at O(n log n) for long texts.
    """

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *[words[start + offset] for offset in range(REPEAT_WINDOW)]
        )
        return F.struct(ngram.alias("words"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def get_word_positions(index: Column) -> Column:
            start = ngrams[index]["start"]
            return F.sequence(start, start + (REPEAT_WINDOW - 1))

        duplicate_indices = F.filter(
            index_range(F.size(ngrams) - 1),
            lambda i: ngrams[i]["words"] == ngrams[i + 1]["words"],
        )
        positions = F.transform(
            duplicate_indices,
            lambda i: F.concat(get_word_positions(i), get_word_positions(i + 1)),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    starts = index_range(F.size(words) - (REPEAT_WINDOW - 1))
    return let(F.sort_array(F.transform(starts, build_ngram)), count_covered_words)


def rule_mask(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """Return the bitmask for the named rules."""
    bit_by_name = {rule.name: rule.bit for rule in rules}
    if unknown := set(names) - set(bit_by_name):
        raise ValueError(f"There are no rules named {sorted(unknown)}.")
    return sum(1 << bit_by_name[name] for name in set(names))


def passes_policy(
    policy: Policy, rules: Sequence[Rule] = RULES, bits: Column | None = None
) -> Column:
    """Return whether ``bits`` (the ``failure_bits`` column by default) satisfies the policy."""
    bits = F.col("failure_bits") if bits is None else bits
    minor_failures = F.bit_count(bits.bitwiseAND(rule_mask(policy.minor, rules)))
    fatal_failures = bits.bitwiseAND(rule_mask(policy.fatal, rules))
    return (fatal_failures == 0) & (minor_failures <= policy.tolerance)


def rule_names(bits: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Return the comma-separated names of the rules whose bits are set."""
    return F.concat_ws(
        ",", *[F.when(F.getbit(bits, F.lit(r.bit)) == 1, r.name) for r in rules]
    )


def apply_policy(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version applied, and all ``failed_rules`` by name."""
    return ledger.withColumns(
        {
            "kept": passes_policy(policy, rules),
            "policy": F.lit(policy.version),
            "failed_rules": rule_names(F.col("failure_bits"), rules),
        }
    )


def _count_failure_patterns(ledger: DataFrame) -> DataFrame:
    """Count documents and words per failure bitmask; the rule count bounds the output size."""
    totals = [F.count("*").alias("documents"), F.sum("n_words").alias("words")]
    return ledger.groupBy("failure_bits").agg(*totals)


def ablate_rules(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Report each rule's failure count and the documents and words recovered by disabling it.

    ``implies`` lists the other rules failed by all documents that fail this ``rule``, and
    ``overlaps`` lists those failed by at least one of them. An empty ledger returns no rows.
    """
    rule_structs = F.array(
        *[
            F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).alias("mask"))
            for r in rules
        ]
    )
    bits = F.col("failure_bits")
    mask = F.col("mask").cast("long")
    fails_rule = bits.bitwiseAND(mask) != 0
    other_failures = bits.bitwiseAND(F.bitwise_not(mask))
    is_recovered = passes_policy(policy, rules, other_failures) & ~passes_policy(
        policy, rules
    )
    return (
        _count_failure_patterns(ledger)
        .select("*", F.inline(rule_structs))
        .groupBy("rule")
        .agg(
            F.sum(fails_rule.cast("int") * F.col("documents")).alias("failed"),
            F.sum(is_recovered.cast("int") * F.col("documents")).alias(
                "documents_regained"
            ),
            F.sum(is_recovered.cast("int") * F.col("words")).alias("words_regained"),
            rule_names(F.bit_and(F.when(fails_rule, other_failures)), rules).alias(
                "implies"
            ),
            rule_names(F.bit_or(F.when(fails_rule, other_failures)), rules).alias(
                "overlaps"
            ),
        )
    )


def compare_policies(
    ledger: DataFrame,
    old_policy: Policy,
    new_policy: Policy,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Count ``documents`` and ``words``, grouped by ``kept_before`` and ``kept_after``."""
    kept_flags = [
        passes_policy(old_policy, rules).alias("kept_before"),
        passes_policy(new_policy, rules).alias("kept_after"),
    ]
    totals = [F.sum(name).alias(name) for name in ("documents", "words")]
    return _count_failure_patterns(ledger).groupBy(*kept_flags).agg(*totals)
