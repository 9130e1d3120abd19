"""Detect credentials using known patterns and character-level randomness.

Two character-level Markov models are trained on labelled samples, one on random strings and one on
ordinary identifiers. A long token is flagged as a secret if it is much more likely under the first.
"""

import random
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.llm.batches import map_text_batches, iter_chunk_slices
from loglake.llm.columns import text_or_empty, unique_column_name
from loglake.llm.learning import balanced_sample, collect_sample
from loglake.session import frees_scratch, materialize

SECRET_KINDS = ("assign", "access", "hex", "random")

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
_SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
_MIN_RANDOM_CHARS = 16
_CANDIDATE_PATTERN = re.compile(rf"[A-Za-z0-9+/_-]{{{_MIN_RANDOM_CHARS},}}={{0,2}}")
_SEPARATOR_PATTERN = re.compile(r"[+/_-]")
_PLAIN_WORD_PATTERN = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z][a-z]{1,31}(?![A-Za-z0-9+/_-])"
)

# Alphabets commonly used to encode keys.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)
# Common words in variable, function and file names.
_CODE_WORDS = """
    abstract access account adapter address application array async auth background base buffer
    build button cache callback change check child class client column config connection content
    context controller convert count create current customer data debug default delete display
    document download element error event exception factory field file filter format function
    get global handler header helper image import index initialize input instance item java json
    key layout length library list listener load local manager max message method model module
    name network number object option output package parse path payload process product project
    property provider public query queue read request response result retry schema search server
    service session set size source start status stream string system table test thread timeout
    type update user utils validate value version view window worker wrapper write
""".split()

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_BOUNDARY_STATE = len(_ALPHABET)
_NUM_STATES = _BOUNDARY_STATE + 1
_BYTE_TO_STATE = np.array(
    [_ALPHABET.find(chr(byte)) % _NUM_STATES for byte in range(256)]
)
_PRIOR_COUNT = 30.0
_CALIBRATION_STRIDE = 5
_SAMPLES_PER_DOCUMENT = 24
_SPANS_SCHEMA = "secrets array<struct<kind: string, start: int, end: int, log_ratio: double, match_start: int>>"


class SecretModel(NamedTuple):
    """Log-likelihood ratios (random vs. ordinary, in nats) per character, given the previous two."""

    log_ratios: np.ndarray
    threshold: float


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    log_ratio: float
    match_start: int


@frees_scratch
def derive_samples(
    documents: DataFrame,
    max_documents: int = 4_000,
    seed: int = 0,
    text_column: str = "text",
) -> DataFrame:
    """Generate labelled samples (``value``, ``is_secret``) from an unlabelled corpus.

    Negative samples come from up to ``max_documents`` texts: the longest words of each, plus
    identifiers built from its words in common naming styles. This keeps the corpus's own languages
    from being scored as random. Positive samples are random keys generated from common alphabets.
    """

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["item"]):
                texts = batch["item"][chunk].to_pylist()
                values, labels = zip(
                    *[pair for text in texts for pair in _generate_samples(text, seed)]
                )
                yield pa.record_batch({"value": values, "is_secret": labels})

    texts = documents.select(
        text_or_empty(text_column).alias("item"), F.lit(0).alias("label")
    )
    sample = balanced_sample(texts, max_documents, seed=seed).select("item")
    return materialize(
        sample.mapInArrow(generate_batches, "value string, is_secret boolean")
    )


def _generate_samples(text: str, seed: int) -> Iterator[tuple[str, bool]]:
    rng = random.Random(f"{seed}{text}")
    words = sorted(
        {word.lower() for word in _PLAIN_WORD_PATTERN.findall(text)},
        key=lambda w: (-len(w), w),
    )
    for word in words[:_SAMPLES_PER_DOCUMENT]:
        yield rng.choice([word, word.title(), word.upper()]), False
    for _ in range(_SAMPLES_PER_DOCUMENT):
        parts = rng.choices(
            rng.choice([words or _CODE_WORDS, _CODE_WORDS]), k=rng.randint(2, 5)
        )
        if rng.random() < 0.3:
            number = rng.choice([rng.randrange(100), rng.randrange(1990, 2040)])
            parts.insert(rng.randint(1, len(parts)), str(number))
        case_fn = rng.choice([str.lower, str.title, str.upper])
        separator = rng.choice(["", "", *"_-/"])
        yield separator.join(map(case_fn, parts)), False
        yield "".join(
            rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(16, 64))
        ), True


@frees_scratch
def train_secret_model(
    samples: DataFrame,
    max_samples: int = 60_000,
    max_chars: int = 4_000_000,
    false_alarms: float = 0.001,
    min_log_ratio: float = 8.0,
) -> SecretModel:
    """Fit both Markov chains on at most ``max_samples`` rows of ``value`` and ``is_secret``.

    Total sample length is capped at ``max_chars``. Nulls and duplicates are dropped. Every fifth
    negative sample is held out, and the threshold is raised from ``min_log_ratio`` until the false
    positive rate on those is ``false_alarms``. If either class is missing, the model flags nothing.
    """
    labelled = samples.select(
        F.make_valid_utf8("value").alias("item"),
        F.col("is_secret").cast("boolean").alias("label"),
    )
    sample = collect_sample(balanced_sample(labelled, max_samples, max_chars))
    positives, negatives = [], []
    for value, is_secret in zip(
        sample["item"].to_pylist(), sample["label"].to_pylist()
    ):
        (positives if is_secret else negatives).append(value)
    if not positives or not negatives:
        return SecretModel(np.zeros(_NUM_STATES**3, np.float32), threshold=float("inf"))
    holdout_slice = slice(_CALIBRATION_STRIDE - 1, None, _CALIBRATION_STRIDE)
    held_out = negatives[holdout_slice]
    del negatives[holdout_slice]
    model = SecretModel(
        (_fit_markov_chain(positives) - _fit_markov_chain(negatives)).astype(
            np.float32
        ),
        min_log_ratio,
    )
    cutoff = np.quantile(
        log_likelihood_ratios(model, held_out or negatives), 1 - false_alarms
    )
    return model._replace(threshold=max(min_log_ratio, float(cutoff)))


def _transitions(values: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the value index and flat transition-table index of each in-alphabet character."""
    joined = "".join(f"  {value}" for value in values).encode("ascii", "replace")
    states = _BYTE_TO_STATE[np.frombuffer(joined, np.uint8)]
    value_indices = np.repeat(
        np.arange(len(values)), [len(value) + 2 for value in values]
    )
    trigram_ids = (states[:-2] * _NUM_STATES + states[1:-1]) * _NUM_STATES + states[2:]
    in_alphabet = states[2:] != _BOUNDARY_STATE
    return value_indices[2:][in_alphabet], trigram_ids[in_alphabet]


def _fit_markov_chain(values: list[str]) -> np.ndarray:
    """Return a second-order chain's log probabilities, interpolating each order with the one below."""
    counts = np.bincount(_transitions(values)[1], minlength=_NUM_STATES**3).reshape(
        (_NUM_STATES,) * 3
    )
    probs = np.full(_NUM_STATES, 1 / _NUM_STATES)
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        total = ngram_counts.sum(axis=-1, keepdims=True)
        # Reserve a fixed weight for the lower order to bound the penalty for one unusual character.
        probs = (
            0.9 * (ngram_counts + _PRIOR_COUNT * probs) / (total + _PRIOR_COUNT)
            + 0.1 * probs
        )
    return np.log(probs).ravel()


def log_likelihood_ratios(model: SecretModel, values: list[str]) -> np.ndarray:
    """Score each value. A positive score means it is more likely under the random-string model."""
    value_indices, trigram_ids = _transitions(values)
    return np.bincount(
        value_indices, model.log_ratios[trigram_ids], minlength=len(values)
    )


def _find_random_spans(
    model: SecretModel, token: str
) -> Iterator[tuple[int, int, float]]:
    """Yield (start, end, log ratio) for runs of whole segments that exceed the threshold on their own.

    The search is greedy: take the highest-scoring span, then repeat on either side of it.
    """
    separator_offsets = [match.start() for match in _SEPARATOR_PATTERN.finditer(token)]
    if not separator_offsets:
        return
    unpadded = token.rstrip("=")
    starts = np.array([-1, *separator_offsets]) + 1
    ends = np.array([*separator_offsets, len(unpadded)])
    prefix_sums = np.append(
        0.0, np.cumsum(model.log_ratios[_transitions([unpadded])[1]], dtype=float)
    )
    # Only a span's first two characters score differently in isolation than within the token.
    head_scores = log_likelihood_ratios(
        model, [unpadded[start : start + 2] for start in starts]
    )
    start_scores = head_scores - prefix_sums.take(starts + 2, mode="clip")
    max_start_idx = np.searchsorted(starts, ends - _MIN_RANDOM_CHARS, side="right") - 1

    pending = [(0, len(starts))]
    while pending:
        low, high = pending.pop()
        end_indices = low + np.flatnonzero(max_start_idx[low:high] >= low)
        best_start_scores = np.maximum.accumulate(start_scores[low:high])
        ratios = (
            best_start_scores[max_start_idx[end_indices] - low]
            + prefix_sums[ends[end_indices]]
        )
        if ratios.max(initial=-np.inf) > model.threshold:
            last = end_indices[ratios.argmax()]
            first = low + start_scores[low : max_start_idx[last] + 1].argmax()
            end = (
                separator_offsets[last] if last < len(separator_offsets) else len(token)
            )
            yield int(starts[first]), end, float(ratios.max())
            pending += [(low, first), (last + 1, high)]


def _scan_text(model: SecretModel, text: str) -> list[Secret]:
    spans = [
        (kind, *match.span(pattern.groups), match.start())
        for kind, (pattern, min_length) in _SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    pattern_spans = {(start, end) for _, start, end, _ in spans}
    tokens = (
        match
        for match in _CANDIDATE_PATTERN.finditer(text)
        if match.span() not in pattern_spans
    )
    spans += [("random", *token.span(), token.start()) for token in tokens]
    if not spans:
        return []
    ratios = log_likelihood_ratios(
        model, [text[start:end] for _, start, end, _ in spans]
    ).tolist()
    secrets = []
    for (kind, start, end, match_start), ratio in zip(spans, ratios):
        if kind != "random" or ratio > model.threshold:
            secrets.append(Secret(kind, start, end, ratio, match_start))
            continue
        for sub_start, sub_end, sub_ratio in _find_random_spans(model, text[start:end]):
            if (start + sub_start, start + sub_end) not in pattern_spans:
                secrets.append(
                    Secret(
                        kind,
                        start + sub_start,
                        start + sub_end,
                        sub_ratio,
                        start + sub_start,
                    )
                )
    return sorted(
        secrets, key=lambda secret: (secret.start, SECRET_KINDS.index(secret.kind))
    )


def find_secrets(
    documents: DataFrame, model: SecretModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column of spans with ``kind``, ``start``, ``end`` and ``log_ratio``.

    ``assign`` is a value of 16 or more...
    """

    def scan_batch(texts: list[str]) -> dict:
        return {"secrets": [_scan_text(model, text) for text in texts]}

    return map_text_batches(documents, [text_column], _SPANS_SCHEMA, scan_batch)


def redact_secrets(
    documents: DataFrame,
    model: SecretModel,
    mask: str = "[SECRET]",
    text_column: str = "text",
) -> DataFrame:
    """Replace each span detected by :func:`find_secrets` with ``mask``, merging overlapping spans.

    All rows are kept. Other characters, other columns and null texts are unchanged.
    """

    def redact(text: str) -> str | None:
        parts, cursor = [], 0
        for secret in _scan_text(model, text):
            if secret.start >= cursor:
                parts += [text[cursor : secret.start], mask]
            cursor = max(cursor, secret.end)
        return "".join([*parts, text[cursor:]]) if parts else None

    # Only modified texts are serialized back from the Python worker.
    redacted_column = unique_column_name(documents, "redacted")
    scanned = map_text_batches(
        documents,
        [text_column],
        f"{redacted_column} string",
        lambda t: {redacted_column: list(map(redact, t))},
    )
    return scanned.withColumn(
        text_column, F.coalesce(redacted_column, text_column)
    ).drop(redacted_column)
