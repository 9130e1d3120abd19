"""Score toxicity with a k-nearest-neighbours vote, and report the neighbours as evidence.

Texts are compared by the exact cosine similarity of their TF-IDF vectors. A few insults barely
affect the vector of a long text, so the vocabulary is restricted to the words and prefixes that
discriminate toxic from clean examples, following Yang and Pedersen's "A Comparative Study on
Feature Selection in Text Categorization" (1997).
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.llm.batches import map_text_batches, list_array, iter_chunk_slices
from loglake.llm.block_max import BlockMaxIndex
from loglake.llm.columns import text_or_empty
from loglake.llm.learning import balanced_sample, sigmoid
from loglake.llm.near_duplicates import near_duplicate_groups
from loglake.llm.texts import Bags, Spans, Texts
from loglake.session import frees_scratch, materialize

_STEM_LENGTHS = (3, 4, 5, 7)
# Critical value of the G statistic at p = 0.0001, with one degree of freedom.
_G_TEST_CRITICAL_VALUE = 15.14
_FILTER_SIZE = 1 << 18
_MAX_PENDING_TERMS = 1 << 21
_VECTOR_SCHEMA = "terms array<long>, weights array<double>, length double"
_PREDICTION_SCHEMA = (
    "score double, predicted int, "
    "evidence array<struct<example_id: long, toxic: int, cosine: double>>"
)


class ToxicityModel(NamedTuple):
    """A k-NN model. ``terms`` holds sorted hashes; ``calibration`` maps vote features to a logit."""

    terms: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: np.ndarray


@frees_scratch
def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_lift: float = 16.0,
    neighbours: int = 15,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Index at most ``max_examples`` labelled documents on all their discriminative terms.

    A term must be ``min_lift`` times as frequent in toxic examples as in clean ones, and the
    difference must be statistically significant. ``labels`` maps a subset of integer ids to 0 or 1;
    other values are ignored. If an id has several texts, the minimum is used, and texts are
    deduplicated per label. Near duplicates are all indexed, but count once per group and label in
    feature selection and calibration. IDF is computed over all ``documents``. Votes are calibrated
    on leave-one-out predictions, reweighted to the true proportion of toxic labels.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    labelled = labels.select(
        F.col(id_column).cast("long"), F.col(label_column).cast("int")
    )
    labelled = labelled.toDF("item", "label").where(F.col("label").isin(0, 1))
    sample = balanced_sample(labelled, max_examples).withColumnRenamed("item", "id")
    examples = materialize(
        texts.join(F.broadcast(sample), "id")
        .groupBy("id", "label", "weight")
        .agg(F.min("text").alias("text"))
        .groupBy("text", "label", "weight")
        .agg(F.min("id").alias("id"), F.xxhash64("text", "label").alias("tiebreak"))
    )
    examples = materialize(_with_sample_weights(examples))
    terms = _select_toxic_terms(examples, min_lift)
    idf = _compute_idf(texts, terms)

    def vectorize(strings: list[str]) -> dict:
        bags, weights, norms = _vectors(strings, terms, idf)
        return {
            "terms": list_array(bags.keys, bags.bounds),
            "weights": list_array(weights, bags.bounds),
            "length": norms,
        }

    vectors = map_text_batches(examples, ["text"], _VECTOR_SCHEMA, vectorize)
    # Sort examples by their highest-weighted term to keep the block-max bounds tight.
    top_term = F.array_max(F.arrays_zip("weights", "terms"))
    vectors = vectors.withColumns(
        {"main": top_term["terms"], "peak": -top_term["weights"]}
    )
    sort_keys = [(name, "ascending") for name in ("main", "peak", "tiebreak")]
    table = vectors.drop("text").toArrow().sort_by(sort_keys)
    term_lists, weight_lists = (
        table[name].combine_chunks() for name in ("terms", "weights")
    )
    example_indices = term_lists.value_parent_indices().to_numpy()
    entries = term_lists.flatten().to_numpy(), weight_lists.flatten().to_numpy()
    index = BlockMaxIndex(example_indices, *entries, n_terms=len(terms))
    is_toxic = table["label"].to_numpy()

    features = np.zeros((len(table), 3))
    for i, norm in enumerate(table["length"].to_numpy()):
        query = term_lists[i].values.to_numpy(), weight_lists[i].values.to_numpy()
        nearest, cosines = index.nearest(*query, neighbours + 1)
        non_self = np.flatnonzero(nearest != i)[:neighbours]
        features[i] = _knn_vote_features(
            is_toxic[nearest[non_self]], cosines[non_self], norm
        )
    sample_weights = table["weight"].to_numpy() * table["share"].to_numpy()
    calibration = _fit_logistic(features, is_toxic, sample_weights)
    ids = table["id"].to_numpy()
    return ToxicityModel(terms, idf, index, ids, is_toxic, neighbours, calibration)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (a probability), ``predicted`` (1 if the score is at least 0.5) and ``evidence``.

    The evidence lists the nearest examples by descending similarity, with ties broken by index
    order. A text with no vocabulary terms, including a null or empty one, has no evidence and is
    scored at the toxic base rate of such examples; a model with no examples returns a low score.
    Each row is scored in full and independently, without a shuffle, so duplicate rows are
    preserved. Input columns that share a name with an output column are overwritten.
    """

    def score_batch(strings: list[str]) -> dict:
        bags, weights, norms = _vectors(strings, model.terms, model.idf)
        features, evidence = [], []
        for i, norm in enumerate(norms):
            text_slice = bags.of(i)
            nearest, cosines = model.index.nearest(
                bags.keys[text_slice], weights[text_slice], model.neighbours
            )
            columns = model.example_ids[nearest], model.labels[nearest], cosines
            features.append(_knn_vote_features(model.labels[nearest], cosines, norm))
            evidence.append(list(zip(*[column.tolist() for column in columns])))
        score = sigmoid(np.array(features) @ model.calibration).round(12)
        return {
            "score": score,
            "predicted": (score >= 0.5).astype(np.int32),
            "evidence": evidence,
        }

    return map_text_batches(documents, [text_column], _PREDICTION_SCHEMA, score_batch)


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Add a ``share`` weight that sums to 1 per near-duplicate group and label."""
    groups = materialize(near_duplicate_groups(examples, id_column="id").distinct())
    grouped = examples.join(F.broadcast(groups), "id")
    group_weights = grouped.groupBy("group_id", "label").agg(
        (1 / F.count("*")).alias("share")
    )
    weighted = grouped.join(F.broadcast(group_weights), ["group_id", "label"])
    return weighted.select(*examples.columns, "share")


def _term_bags(strings: list[str], vocabulary: np.ndarray | None = None) -> Bags:
    """Count words and stems per text: all keyed by hash, or only ``vocabulary`` terms keyed by index."""
    texts = Texts.folded(strings)
    words = texts.words()
    parts = [words]
    for length in _STEM_LENGTHS:
        longer_words = np.flatnonzero(words.ends - words.starts > length)
        starts = words.starts[longer_words]
        parts.append(Spans(starts, starts + length, words.owners[longer_words]))
    spans = Spans(*map(np.concatenate, zip(*parts)))
    keys = (texts.hashes(spans) >> 12).astype(np.int64)
    if vocabulary is None:
        return texts.tally(spans.owners, keys)
    prefilter = np.zeros(_FILTER_SIZE, bool)
    prefilter[vocabulary % _FILTER_SIZE] = True
    candidates = np.flatnonzero(prefilter[keys & (_FILTER_SIZE - 1)])
    term_indices = np.searchsorted(vocabulary[:-1], keys[candidates])
    is_match = vocabulary[term_indices] == keys[candidates]
    return texts.tally(spans.owners[candidates[is_match]], term_indices[is_match])


def _vectors(
    strings: list[str], terms: np.ndarray, idf: np.ndarray
) -> tuple[Bags, np.ndarray, np.ndarray]:
    """Return term bags, L2-normalized TF-IDF weights (sublinear TF) and the original norms."""
    bags = _term_bags(strings, terms)
    weights = (1 + np.log(bags.counts)) * idf[bags.keys]
    norms = np.sqrt(np.bincount(bags.owners, weights**2, minlength=len(strings)))
    return bags, weights / norms[bags.owners], norms


def _document_frequencies(
    texts: DataFrame, vocabulary: np.ndarray | None = None
) -> DataFrame:
    """Compute each term's document frequency in toxic and clean texts, weighted by ``share``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def aggregate(pending: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            entries, weights = map(np.concatenate, zip(*pending))
            packed, inverse = np.unique(entries, return_inverse=True)
            counts = np.bincount(inverse, weights).astype(float)
            toxic = counts * (packed & 1)
            return pa.record_batch(
                {"term": packed >> 1, "toxic": toxic, "clean": counts - toxic}
            )

        pending, n_pending = [], 0
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                bags = _term_bags(batch["text"][chunk].to_pylist(), vocabulary)
                labels, weights = (
                    batch[name][chunk].to_numpy() for name in ("label", "share")
                )
                pending.append(
                    (bags.keys << 1 | labels[bags.owners], weights[bags.owners])
                )
                n_pending += len(bags.keys)
                if n_pending > _MAX_PENDING_TERMS:
                    yield aggregate(pending)
                    pending, n_pending = [], 0
        if pending:
            yield aggregate(pending)

    schema = "term long, toxic double, clean double"
    partial_counts = texts.select("text", "label", "share").mapInArrow(
        count_partition, schema
    )
    return partial_counts.groupBy("term").agg(
        _rounded_sum("toxic"), _rounded_sum("clean")
    )


def _rounded_sum(column: str) -> Column:
    """Sum a column and round it so floating-point summation order cannot affect comparisons."""
    return F.round(F.sum(column), 8).alias(column)


def _compute_idf(texts: DataFrame, terms: np.ndarray) -> np.ndarray:
    unweighted = texts.withColumns({"label": F.lit(0), "share": F.lit(1.0)})
    counts = _document_frequencies(unweighted, terms).toArrow()
    frequencies = np.zeros(len(terms))
    frequencies[counts["term"].to_numpy()] = counts["clean"].to_numpy()
    return 1 + np.log((1 + texts.count()) / (1 + frequencies))


def _select_toxic_terms(examples: DataFrame, min_lift: float) -> np.ndarray:
    """Select all terms that are significantly more frequent in toxic examples, using the G-test."""
    class_sizes = dict(examples.groupBy("label").agg(_rounded_sum("share")).collect())
    n_toxic = class_sizes.get(1, 0)
    n_clean = class_sizes.get(0, 0)

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / (positives + negatives))).otherwise(0)
            for n in (positives, negatives)
        )

    toxic, clean = F.col("toxic"), F.col("clean")
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    g_statistic = 2 * (
        split_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    # Correct for multiple comparisons: more examples mean more terms that could pass by chance.
    threshold = max(_G_TEST_CRITICAL_VALUE, 2 * math.log(1 + n_toxic + n_clean))
    is_discriminative = (toxic * n_clean > min_lift * (clean + 0.5) * n_toxic) & (
        g_statistic >= threshold
    )
    terms = (
        _document_frequencies(examples)
        .where(is_discriminative)
        .select("term")
        .toArrow()
    )
    return np.sort(terms["term"].to_numpy())


def _knn_vote_features(
    labels: np.ndarray, cosines: np.ndarray, norm: float
) -> tuple[float, float, float]:
    """Return the similarity-weighted toxic and clean vote shares, plus an intercept term.

    A pseudocount of 1 keeps a few distant neighbours from producing a confident score. Cosine
    similarity cannot distinguish one occurrence of a toxic term from many, so the toxic share also
    grows with the ``norm`` of the text's vector.
    """
    weights = cosines**2
    toxic = float(weights @ labels)
    total = float(weights.sum())
    return math.log1p(norm) * toxic / (total + 1), (total - toxic) / (total + 1), 1.0


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling, regularized for small samples towards a prior that follows the k-NN vote."""
    prior = np.array([2.5, -2.0, -3.0])
    l2_penalty = 0.1
    # A fixed bound on the Hessian guarantees that every step improves the fit (Böhning, 1992).
    inv_hessian_bound = np.linalg.inv(
        features.T * weights @ features / 4 + l2_penalty * np.eye(3)
    )
    coefficients = prior.copy()
    for _ in range(2_000):
        errors = weights * (sigmoid(features @ coefficients) - labels)
        coefficients -= inv_hessian_bound @ (
            errors @ features + l2_penalty * (coefficients - prior)
        )
    return coefficients
