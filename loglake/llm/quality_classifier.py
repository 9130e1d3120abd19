"""Train a text quality classifier with weak supervision instead of manual labels.

Overlapping heuristics vote or abstain on each document. Expectation-maximisation estimates their
accuracies from their agreement (Dawid and Skene, 1979). The posterior labels are then used to train
a linear classifier on hashed tokens, which can also score texts on which all heuristics abstain.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.llm.batches import map_text_batches, iter_chunk_slices
from loglake.llm.columns import text_or_empty
from loglake.llm.learning import balanced_sample, collect_sample, sigmoid
from loglake.llm.texts import (
    DIGIT,
    SPACE,
    STOP,
    SYMBOL,
    UPPER,
    Bags,
    Texts,
    ngrams,
    mix64,
)
from loglake.session import frees_scratch

BAD, GOOD, ABSTAIN = range(3)

# Vote pattern counts are collected to the driver, and there can be 3 ** labellers patterns.
MAX_LABELLERS = 12

_FEATURE_HASH_BITS = 18
_EM_ITERATIONS = 100
_GRADIENT_DESCENT_ITERATIONS = 120
_TEXT_METRICS_SCHEMA = (
    "tokens double, characters double, letters double, capitals double, symbols double, "
    "stops double, word_ends double, distinct_pairs double, top_token double, stutters double"
)


class Labeller(NamedTuple):
    """A labelling function defined by SQL predicates over :func:`compute_text_metrics` columns.

    ``bad`` takes precedence over ``good``. The labeller abstains on texts with fewer than
    ``min_tokens`` tokens, where ratios are unreliable.
    """

    name: str
    bad: str
    good: str
    min_tokens: int = 10

    def vote(self) -> Column:
        vote = F.when(F.col("tokens") < self.min_tokens, ABSTAIN)
        return (
            vote.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


LABELLERS = (
    Labeller("letters", "letters <= 0.88 * characters", "letters > 0.92 * characters"),
    Labeller("symbols", "symbols > 0.1 * tokens", "symbols < 0.01 * tokens"),
    Labeller("capitals", "capitals > 0.3 * letters", "capitals < 0.1 * letters"),
    Labeller(
        "sentences", "stops NOT BETWEEN 0.01 * tokens AND 0.6 * tokens", "stops > 2"
    ),
    Labeller("word_ends", "word_ends <= 0.55 * tokens", "word_ends > 0.7 * tokens"),
    Labeller(
        "variety", "distinct_pairs < 0.5 * tokens", "distinct_pairs > 0.8 * tokens"
    ),
    Labeller("top_token", "top_token > 2 + 0.2 * tokens", "top_token < 0.12 * tokens"),
    Labeller("stutters", "stutters > 0.2 * tokens", "stutters < 0.05 * tokens"),
)


class LabelModel(NamedTuple):
    """A Dawid-Skene model, where ``confusion[labeller, label, vote]`` is P(vote | true label)."""

    good_share: float
    confusion: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its row of votes."""
        log_likelihood_ratios = np.log(self.confusion[:, GOOD] / self.confusion[:, BAD])
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + log_likelihood_ratios[np.arange(len(log_likelihood_ratios)), votes].sum(
                axis=1
            )
        )

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.confusion[:, :, :ABSTAIN] * [
            [1 - self.good_share],
            [self.good_share],
        ]
        return joint.trace(axis1=1, axis2=2) / joint.sum(axis=(1, 2))


class QualityModel(NamedTuple):
    """The label model and the classifier's hashed feature weights, with the bias stored last."""

    label_model: LabelModel
    weights: np.ndarray


def compute_text_metrics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the text metric columns used by the labellers.

    ``tokens`` counts whitespace-delimited tokens. ``characters`` counts non-whitespace characters,
    including ``letters``, ``capitals``, ``symbols`` and ``stops`` (sentence-ending punctuation).
    ``word_ends`` counts tokens that end in a letter or digit, ``distinct_pairs`` counts distinct
    bigrams, ``top_token`` is the highest token frequency, and ``stutters`` counts tokens that
    repeat two positions later.
    """

    def compute_batch_metrics(strings: list[str]) -> dict:
        texts = Texts(strings)
        tokens = texts.runs(texts.kinds != SPACE)
        hashes = texts.hashes(tokens)
        bags = texts.tally(tokens.owners, hashes)
        max_token_counts = np.zeros(texts.size, np.int64)
        np.maximum.at(max_token_counts, bags.owners, bags.counts)

        def count_tokens(selector: np.ndarray | slice) -> np.ndarray:
            return np.bincount(tokens.owners[selector], minlength=texts.size)

        return {
            "tokens": count_tokens(slice(None)),
            "characters": texts.count(texts.kinds != SPACE),
            "letters": texts.count(texts.kinds > DIGIT),
            "capitals": texts.count(texts.kinds == UPPER),
            "symbols": texts.count(texts.kinds == SYMBOL),
            "stops": texts.count(texts.kinds == STOP),
            "word_ends": count_tokens(texts.kinds[tokens.ends - 1] >= DIGIT),
            "distinct_pairs": np.diff(
                texts.tally(*ngrams(tokens.owners, hashes, 2)).bounds
            ),
            "top_token": max_token_counts,
            "stutters": count_tokens(_repeated_token_mask(tokens.owners, hashes, 2)),
        }

    return map_text_batches(
        documents, [text_column], _TEXT_METRICS_SCHEMA, compute_batch_metrics
    )


def _repeated_token_mask(
    text_indices: np.ndarray, hashes: np.ndarray, distance: int
) -> np.ndarray:
    """Return a mask of tokens that repeat exactly ``distance`` positions later in the same text."""
    is_repeated = np.zeros(len(hashes), bool)
    current = slice(None, -distance)
    shifted = slice(distance, None)
    is_repeated[current] = (hashes[current] == hashes[shifted]) & (
        text_indices[current] == text_indices[shifted]
    )
    return is_repeated


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Estimate labeller accuracies from vote pattern counts using expectation-maximisation.

    Documents with at least two bad votes are initialised as bad to break the class symmetry.
    """
    one_hot_votes = patterns[:, :, None] == np.arange(3)
    p_good = ((patterns == BAD).sum(axis=1) < 2).astype(float)
    for _ in range(_EM_ITERATIONS):
        class_counts = np.stack([counts * (1 - p_good), counts * p_good])
        vote_counts = np.einsum("tp,plv->ltv", class_counts, one_hot_votes) + 1
        good_prior = (class_counts[GOOD].sum() + 1) / (counts.sum() + 2)
        model = LabelModel(
            float(good_prior), vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        p_good = model.posterior(patterns)
    return model


@frees_scratch
def train_quality_model(
    documents: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_examples: int = 10_000,
    max_chars: int = 12_000_000,
    text_column: str = "text",
) -> QualityModel:
    """Fit the label model on the votes for all documents, then train the classifier on a sample.

    The sample is limited to ``max_examples`` distinct texts and ``max_chars`` characters in total.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"There must be from 1 to {MAX_LABELLERS} labellers.")

    def apply_labellers(texts: DataFrame) -> DataFrame:
        votes = F.array(*[labeller.vote() for labeller in labellers])
        return compute_text_metrics(texts, "item").withColumn("votes", votes)

    def to_vote_matrix(rows: list[list[int]]) -> np.ndarray:
        return np.array(rows, np.int64).reshape(-1, len(labellers))

    texts = documents.select(
        text_or_empty(text_column).alias("item"), F.lit(0).alias("label")
    )
    patterns = sorted(apply_labellers(texts).groupBy("votes").count().collect())
    counts = np.array([count for _, count in patterns])
    label_model = fit_label_model(
        to_vote_matrix([votes for votes, _ in patterns]), counts
    )

    sample = collect_sample(
        apply_labellers(balanced_sample(texts, max_examples, max_chars))
    )
    feature_chunks = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for chunk in iter_chunk_slices(sample["item"]):
        bags, values = _extract_features(sample["item"][chunk].to_pylist())
        feature_chunks.append((bags.owners + chunk.start, bags.keys, values))
    posterior = label_model.posterior(to_vote_matrix(sample["votes"].to_pylist()))
    return QualityModel(
        label_model, _fit_scorer(*map(np.concatenate, zip(*feature_chunks)), posterior)
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability that the text is good) and ``kept`` (``score >= threshold``).

    Null and whitespace-only texts score 0. Each row is scored independently on its full text,
    without a shuffle, so duplicate rows are preserved. Output columns overwrite input columns of
    the same name.
    """

    def score_batch(strings: list[str]) -> dict:
        bags, values = _extract_features(strings)
        dot_products = np.bincount(
            bags.owners, values * model.weights[bags.keys], minlength=len(strings)
        )
        score = sigmoid(dot_products + model.weights[-1]) * (np.diff(bags.bounds) > 0)
        return {"score": score, "kept": score >= threshold}

    return map_text_batches(
        documents, [text_column], "score double, kept boolean", score_batch
    )


def _extract_features(strings: list[str]) -> tuple[Bags, np.ndarray]:
    """Hash tokens, token shapes and shape bigrams into L2-normalised feature vectors.

    A shape encodes the classes of a token's first and last characters, and whether the token
    repeats one or two positions later.
    """
    texts = Texts(strings)
    tokens = texts.runs(texts.kinds != SPACE)
    hashes = texts.hashes(tokens)
    shapes = (
        texts.kinds[tokens.starts].astype(np.uint64) << 8 | texts.kinds[tokens.ends - 1]
    )
    for distance in (1, 2):
        shapes = shapes << 1 | _repeated_token_mask(tokens.owners, hashes, distance)
    shapes = mix64(shapes)
    feature_groups = [
        (tokens.owners, hashes),
        (tokens.owners, shapes),
        ngrams(tokens.owners, shapes, 2),
    ]
    text_indices, feature_hashes = map(np.concatenate, zip(*feature_groups))
    bags = texts.tally(text_indices, feature_hashes >> (64 - _FEATURE_HASH_BITS))
    return bags, np.sqrt(bags.counts / np.bincount(text_indices)[bags.owners])


def _fit_scorer(
    text_indices: np.ndarray,
    feature_indices: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression on soft labels using gradient descent with Nesterov momentum."""
    weights = prev_weights = np.zeros((1 << _FEATURE_HASH_BITS) + 1)
    for step in range(_GRADIENT_DESCENT_ITERATIONS):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        logits = (
            np.bincount(
                text_indices,
                values * lookahead[feature_indices],
                minlength=len(targets),
            )
            + lookahead[-1]
        )
        errors = (sigmoid(logits) - targets) / max(len(targets), 1)
        gradient = np.bincount(
            feature_indices,
            values * errors[text_indices],
            minlength=1 << _FEATURE_HASH_BITS,
        )
        # Unit-norm features plus a bias bound the curvature by 1/2, so a step size of 2 is stable.
        prev_weights = weights
        weights = lookahead - 2 * np.append(gradient, errors.sum())
    return weights
