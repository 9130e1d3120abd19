"""Run the operators with default settings on a corpus directory of ``<table>.parquet`` datasets.

``documents``
    ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
``labels``
    ``doc_id`` and ``toxic`` (0 or 1), for a subset of the documents.
``benchmark``
    ``item_id`` and ``text`` of the test items that must be excluded from training.
``pages``
    ``page_id`` and ``url`` of crawled pages.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm import mixing, quality_rules, secret_scan
from loglake.llm.decontamination import find_contamination
from loglake.llm.language_id import identify_languages, train_language_model
from loglake.llm.near_duplicates import near_duplicate_groups
from loglake.llm.quality_classifier import score_quality, train_quality_model
from loglake.llm.toxicity import score_toxicity, train_toxicity_model
from loglake.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from loglake.sources.datasets import read_dataset

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = {"share": 1.5, "max_copies": 2}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL."""
    pages = read_dataset(spark, data_dir, "pages").select("page_id", "url")
    result_columns = ["rule", "verdict", "strict_hits", "soft_hits", "soft_weight"]
    return classify_urls(pages, URL_RULES).select(
        "page_id",
        "host",
        "path",
        *result_columns,
        F.array_join("terms", ",").alias("terms"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained only on heuristic labels."""
    texts = _read_texts(spark, data_dir)
    return score_quality(texts, train_quality_model(texts)).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    benchmark = read_dataset(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).drop("text")


def rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and rule failures under the base and standard policies."""
    evaluated = quality_rules.apply_policy(
        quality_rules.build_ledger(_read_texts(spark, data_dir))
    )
    evaluated = evaluated.withColumn(
        "base_failed", ~quality_rules.passes_policy(quality_rules.BASE_POLICY)
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_columns = ["doc_id", *count_columns, "base_failed", "kept"]
    return evaluated.select(
        *leading_columns,
        *[name for name in evaluated.columns if name not in leading_columns],
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of one document in five."""
    texts = _read_texts(spark, data_dir)
    held_out = _in_fold(0, folds=5)
    model = train_toxicity_model(
        texts, read_dataset(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(texts, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        F.to_json("evidence").alias("evidence"),
    )


def language_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One document in four is held out from training."""
    documents = read_dataset(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    return identify_languages(
        documents, train_language_model(documents.where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
        "familiarity",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the minimum id in its group of exact and near duplicates."""
    return near_duplicate_groups(_read_texts(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's contribution to a data mix 1.5 times the size of the corpus."""
    documents = read_dataset(spark, data_dir, "documents")
    weights = mixing.assign_round_robin_weights(documents, SOURCE_WEIGHTS)
    return mixing.plan_mix(documents, weights, **MIX_SETTINGS).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "chance", "source"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the known-pattern matches.

    Spans cover the full match, so an assignment's span runs from its name to the end of its value.
    """
    texts = _read_texts(spark, data_dir)
    model = secret_scan.train_secret_model(secret_scan.derive_samples(texts))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_sortable_struct(span: Column) -> Column:
        rank = F.array_position(F.lit(list(secret_scan.SECRET_KINDS)), span["kind"])
        formatted = F.concat_ws(":", span["kind"], span["match_start"], span["end"])
        return F.struct(
            span["match_start"], rank.alias("rank"), formatted.alias("written")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_struct))["written"], ","
        )

    pattern_kinds = ("assign", "access", "hex")
    return secret_scan.find_secrets(texts, model).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold
