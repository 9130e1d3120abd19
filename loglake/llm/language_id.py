"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It is
trained by stochastic gradient descent on a bounded sample, and scores texts without truncation.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.llm.batches import map_text_batches, iter_chunk_slices
from loglake.llm.columns import text_or_empty
from loglake.llm.learning import balanced_sample, collect_sample
from loglake.llm.texts import LOWER, MARK, Texts
from loglake.session import frees_scratch

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 18
_TRIGRAM_BUCKET_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_CHARS = 1 << 17
_EXCERPTS_PER_STEP = 32
_EXCERPT_CHARS = (8, 400)
_CALIBRATION_STRIDE = 5
# Assumed mislabelling probability, so that a few wrong labels cannot flatten all scores.
_LABEL_NOISE_RATE = 1e-3
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, familiarity double, rejected boolean"
)


class LanguageModel(NamedTuple):
    """Classifier whose logits are the mean of a text's subword ``embeddings`` times ``output``.

    For ``n`` subwords, the logits are scaled by ``sharpness * n / (n + doubt)``. ``familiar`` is a
    boolean mask of the character trigram hash buckets seen in training.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    familiar: np.ndarray
    sharpness: float = 1.0
    doubt: float = 1.0
    # Low enough to accept a text split evenly between two known languages.
    min_score: float = 0.4
    min_familiarity: float = 0.0


class _EvaluationResult(NamedTuple):
    """Model outputs and ground-truth labels for a set of texts."""

    logits: np.ndarray
    subwords: np.ndarray
    familiarity: np.ndarray
    labels: np.ndarray


@frees_scratch
def train_language_model(
    documents: DataFrame,
    max_examples: int = 20_000,
    max_chars: int = 8_000_000,
    dimensions: int = 16,
    steps_per_language: int = 250,
    learning_rate: float = 2.0,
    precision: float = 0.99,
    false_rejections: float = 0.002,
    seed: int = 0,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train on a balanced sample of at most ``max_examples`` texts and ``max_chars`` characters.

    Rows with no language or no letters are ignored, and duplicates count once. Every fifth text per
    language is held out to calibrate the length-dependent softmax temperature and to select the
    lowest score threshold that achieves ``precision``. Because labels can be noisy, the threshold
    is capped so that it rejects at most the fraction ``false_rejections`` of correct predictions.
    """
    text = text_or_empty(text_column)
    labelled_df = documents.select(
        F.when(text.rlike(r"\p{L}"), text).alias("item"),
        F.col(language_column).cast("string").alias("label"),
    )
    sample = collect_sample(balanced_sample(labelled_df, max_examples, max_chars, seed))
    languages = sorted(sample["label"].unique().to_pylist())
    train_texts = [[] for _ in languages]
    holdout_texts = [[] for _ in languages]
    for text, language in zip(sample["item"].to_pylist(), sample["label"].to_pylist()):
        language_index = languages.index(language)
        seen_count = (
            len(train_texts[language_index]) + len(holdout_texts[language_index]) + 1
        )
        (train_texts if seen_count % _CALIBRATION_STRIDE else holdout_texts)[
            language_index
        ].append(text)

    rng = np.random.default_rng(seed)
    steps = steps_per_language * len(languages)
    embeddings, output = _train_sgd(train_texts, dimensions, steps, learning_rate, rng)
    if len(languages) < dimensions:
        # Fold the output layer into the embeddings: equivalent, but narrower and faster to score.
        embeddings = embeddings @ output
        output = np.eye(len(languages), dtype=np.float32)
    model = LanguageModel(
        languages, embeddings, output, _collect_known_trigrams(train_texts)
    )
    if not languages:
        return model
    calibration_texts = [
        holdout or train for holdout, train in zip(holdout_texts, train_texts)
    ]
    labels = np.repeat(
        np.arange(len(calibration_texts)), [len(texts) for texts in calibration_texts]
    )
    full_text_eval = _evaluate_model(
        model, [text for texts in calibration_texts for text in texts], labels
    )
    excerpt_eval = _evaluate_model(
        model, *_sample_excerpts(calibration_texts, len(labels), rng)
    )
    model = _fit_temperature(
        model,
        _EvaluationResult(*map(np.concatenate, zip(full_text_eval, excerpt_eval))),
    )
    return model._replace(
        min_score=max(
            _select_score_threshold(model, full_text_eval, precision, false_rejections),
            model.min_score,
        ),
        # Use half the 5th percentile of excerpt familiarity to leave a margin for names and jargon.
        min_familiarity=float(np.quantile([*excerpt_eval.familiarity, 1.0], 0.05)) / 2,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score`` and a ``rejected`` flag.

    A text is rejected if its score or its ``familiarity`` is below the model's threshold.
    Familiarity is the fraction of its character trigrams seen in training, which catches unseen
    scripts. Null texts and texts without letters are labelled ``und``, scored 0 and rejected, as is
    every text if the model has no languages. Ties are broken by language name.

    Each row is scored independently and in full, without a shuffle, so duplicate rows are
    preserved. Result columns overwrite input columns of the same name.
    """
    class_names = np.array([*model.languages, UNDETERMINED], object)

    def predict(texts: list[str]) -> dict:
        logits, subword_counts, familiarity = _score_texts(model, texts)
        probs = (
            _softmax(_apply_temperature(model, logits, subword_counts))
            * (subword_counts > 0)[:, None]
        )
        score = probs.max(axis=1, initial=0.0)
        predicted_indices = np.column_stack([probs, score == 0]).argmax(axis=1)
        rejected = (score < model.min_score) | (familiarity < model.min_familiarity)
        return {
            "lang_pred": class_names[predicted_indices],
            "score": score,
            "familiarity": familiarity,
            "rejected": rejected,
        }

    return map_text_batches(documents, [text_column], _PREDICTION_SCHEMA, predict)


def _hash_subwords(texts: Texts) -> np.ndarray:
    """Hash character n-grams: row ``n - 1`` holds the hash at each position, or 0 if there is none.

    A subword lies within one word, and may include the boundary before or after it.
    """
    size = len(texts.codes)
    is_letter = np.pad(texts.kinds >= MARK, (0, _MAX_SUBWORD_LENGTH))
    codes = np.pad(texts.codes, (0, _MAX_SUBWORD_LENGTH)) * is_letter + np.uint32(1)
    hashes = np.empty((_MAX_SUBWORD_LENGTH, size), np.uint32)
    running_hash = np.zeros(size, np.uint32)
    for offset in range(_MAX_SUBWORD_LENGTH):
        running_hash = (
            (running_hash ^ (running_hash >> 15)) + codes[offset : offset + size]
        ) * _HASH_MULTIPLIER
        if offset < 2:
            in_word = is_letter[:size] | is_letter[offset : offset + size]
        else:
            in_word &= is_letter[offset - 1 : offset - 1 + size]
        np.multiply(running_hash, in_word, out=hashes[offset])
    return hashes


def _to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to buckets. Bucket 0 means no subword; it is never trained or marked as seen."""
    return (hashes >> (32 - bits)).astype(np.intp)


def _trigram_buckets(hashes: np.ndarray) -> np.ndarray:
    return _to_buckets(hashes[2], _TRIGRAM_BUCKET_BITS)


def _collect_known_trigrams(texts_by_language: list[list[str]]) -> np.ndarray:
    is_known = np.zeros(1 << _TRIGRAM_BUCKET_BITS, bool)
    for texts in texts_by_language:
        for chunk in iter_chunk_slices(pa.array(texts)):
            is_known[_trigram_buckets(_hash_subwords(Texts.folded(texts[chunk])))] = (
                True
            )
    is_known[0] = False
    return is_known


def _score_texts(
    model: LanguageModel, strings: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's logits, subword count and familiarity, processing long texts in chunks."""
    totals = _accumulate_features(model, [text[:_CHUNK_CHARS] for text in strings])
    for total, text in zip(totals, strings):
        for start in range(_CHUNK_CHARS, len(text), _CHUNK_CHARS):
            total += _accumulate_features(model, [text[start : start + _CHUNK_CHARS]])[
                0
            ]
    (letter_counts, subword_counts, trigram_counts, known_counts), embedding_sums = (
        totals[:, :4].T,
        totals[:, 4:],
    )
    logits = embedding_sums / np.maximum(subword_counts, 1)[:, None] @ model.output
    return (
        logits,
        subword_counts * (letter_counts > 0),
        known_counts / np.maximum(trigram_counts, 1),
    )


def _accumulate_features(model: LanguageModel, strings: list[str]) -> np.ndarray:
    """Return per-text letter, subword, trigram and known-trigram counts, then summed embeddings."""
    texts = Texts.folded(strings)
    hashes = _hash_subwords(texts)
    vectors = np.zeros((len(texts.codes), model.embeddings.shape[1]), np.float32)
    for row in hashes:
        vectors += model.embeddings.take(_to_buckets(row, _BUCKET_BITS), axis=0)
    subword_counts = (hashes > 0).sum(axis=0, dtype=np.uint8)
    trigrams = _trigram_buckets(hashes)
    count_features = [
        texts.kinds >= LOWER,
        subword_counts,
        trigrams > 0,
        model.familiar[trigrams],
    ]
    embedding_sums = np.add.reduceat(vectors, texts.bounds[:-1], dtype=np.float64)
    return np.column_stack([*map(texts.count, count_features), embedding_sums])


def _apply_temperature(
    model: LanguageModel, logits: np.ndarray, subword_counts: np.ndarray
) -> np.ndarray:
    return (
        logits
        * (model.sharpness * subword_counts / (subword_counts + model.doubt))[:, None]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sample_excerpts(
    texts_by_language: list[list[str]], count: int, rng: np.random.Generator
) -> tuple[list[str], np.ndarray]:
    """Sample excerpts of random length and position, so the model also learns short inputs."""
    labels = rng.integers(len(texts_by_language), size=count)
    lengths = np.exp(rng.uniform(*np.log(_EXCERPT_CHARS), count)).astype(int)
    excerpts = []
    for label, length, (text_fraction, start_fraction) in zip(
        labels, lengths, rng.random((count, 2))
    ):
        text = texts_by_language[label][
            int(text_fraction * len(texts_by_language[label]))
        ]
        start = int(start_fraction * max(len(text) - length + 1, 1))
        excerpts.append(text[start : start + length])
    return excerpts, labels


def _train_sgd(
    texts_by_language: list[list[str]],
    dimensions: int,
    steps: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with mini-batch SGD, decaying the learning rate linearly to zero."""
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    output = rng.normal(
        0, dimensions**-0.5, (dimensions, len(texts_by_language))
    ).astype(np.float32)
    for step in range(steps):
        excerpts, labels = _sample_excerpts(texts_by_language, _EXCERPTS_PER_STEP, rng)
        texts = Texts.folded(excerpts)
        buckets = _to_buckets(_hash_subwords(texts), _BUCKET_BITS)
        text_ids = np.repeat(np.arange(texts.size), np.diff(texts.bounds))[
            np.nonzero(buckets)[1]
        ]
        active_buckets, columns = np.unique(buckets[buckets > 0], return_inverse=True)
        frequencies = np.bincount(
            text_ids * len(active_buckets) + columns,
            minlength=texts.size * len(active_buckets),
        )
        frequencies = frequencies.reshape(texts.size, len(active_buckets)).astype(
            np.float32
        )
        frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)

        hidden = frequencies @ embeddings[active_buckets]
        error = _softmax(hidden @ output)
        error[np.arange(texts.size), labels] -= 1
        decayed_rate = learning_rate * (1 - step / steps)
        embeddings[active_buckets] -= frequencies.T @ (decayed_rate * error @ output.T)
        output -= decayed_rate * hidden.T @ error / texts.size
    return embeddings, output


def _evaluate_model(
    model: LanguageModel, texts: list[str], labels: np.ndarray
) -> _EvaluationResult:
    chunk_results = [
        _score_texts(model, texts[chunk])
        for chunk in iter_chunk_slices(pa.array(texts))
    ]
    evaluation = _EvaluationResult(*map(np.concatenate, zip(*chunk_results)), labels)
    return _EvaluationResult(
        *[column[evaluation.subwords > 0] for column in evaluation]
    )


def _fit_temperature(
    model: LanguageModel, evaluation: _EvaluationResult
) -> LanguageModel:
    def compute_log_loss(candidate: LanguageModel) -> float:
        probs = _softmax(
            _apply_temperature(candidate, evaluation.logits, evaluation.subwords)
        )
        return -np.log(
            probs[np.arange(len(probs)), evaluation.labels] + _LABEL_NOISE_RATE
        ).sum()

    grid = [(2 ** (a / 2), 2.0**b) for a in range(-4, 9) for b in range(10)]
    return min(
        (model._replace(sharpness=a, doubt=b) for a, b in grid), key=compute_log_loss
    )


def _select_score_threshold(
    model: LanguageModel,
    evaluation: _EvaluationResult,
    precision: float,
    false_rejections: float,
) -> float:
    """Raise the threshold until ``precision`` is met or ``false_rejections`` would be exceeded."""
    probs = _softmax(_apply_temperature(model, evaluation.logits, evaluation.subwords))
    outcomes = sorted(zip(probs.max(axis=1), probs.argmax(axis=1) == evaluation.labels))
    total_correct = sum(is_correct for _, is_correct in outcomes)
    threshold = 0.0
    n_correct = total_correct
    n_accepted = len(outcomes)
    for score, is_correct in outcomes:
        if (
            n_correct >= precision * n_accepted
            or n_correct - is_correct < (1 - false_rejections) * total_correct
        ):
            break
        threshold = float(score)
        n_correct = n_correct - is_correct
        n_accepted = n_accepted - 1
    return threshold
