"""Vectorized word tokenization, n-gram extraction and hashing for a batch of texts."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Character classes. DIGIT and above are word characters; LOWER and above are letters.
SPACE, SYMBOL, PAUSE, STOP, DIGIT, MARK, LOWER, UPPER, IDEOGRAPH = range(9)

_TEXT_INDEX_BITS = 10
_KEY_BITS = 64 - _TEXT_INDEX_BITS
MAX_TEXTS = 1 << _TEXT_INDEX_BITS

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER_INVERSE = np.uint64(pow(int(ODD_MULTIPLIER), -1, 1 << 64))


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] == "L":
        is_ideograph = "\u3040" <= character <= "\u9fff" or character >= "\U00020000"
        return (
            IDEOGRAPH if is_ideograph else UPPER if category in ("Lu", "Lt") else LOWER
        )
    if character.isspace():
        return SPACE
    if character in ".!?。！？।؟":
        return STOP
    if character in ",;:'\"()-–—‘’“”«»¿¡，、،":
        return PAUSE
    return {"M": MARK, "N": DIGIT}.get(category[0], SYMBOL)


# Unicode has no letters or digits beyond its first four planes.
_CHAR_CLASSES = np.array(
    [_classify_char(chr(code)) for code in range(4 << 16)], np.uint8
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to distribute 64-bit values uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class Spans(NamedTuple):
    """Character spans in reading order. ``owners`` holds the index of each span's text."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray


class Bags(NamedTuple):
    """Sorted distinct keys and counts per text; text ``i`` occupies ``bounds[i]:bounds[i + 1]``."""

    owners: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def of(self, text_index: int) -> slice:
        return slice(self.bounds[text_index], self.bounds[text_index + 1])


class Texts:
    """Texts concatenated into one code point array, with a newline before and after each."""

    def __init__(self, texts: Sequence[str]):
        joined = "".join(f"\n{text}\n" for text in texts)
        self.size = len(texts)
        self.codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self.kinds = _CHAR_CLASSES.take(self.codes, mode="clip")
        self.bounds = np.cumsum([0, *(len(text) + 2 for text in texts)])

    @classmethod
    def folded(cls, texts: Sequence[str]) -> "Texts":
        """Build a batch of case-folded texts."""
        return cls([text.casefold() for text in texts])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int64)

    def runs(self, mask: np.ndarray, alone: np.ndarray | None = None) -> Spans:
        """Return the maximal runs in ``mask``. Characters also in ``alone`` form runs of length 1."""
        mergeable = mask if alone is None else mask & ~alone
        is_boundary = ~(mergeable[1:] & mergeable[:-1])
        starts = np.flatnonzero(mask[1:] & is_boundary) + 1
        ends = np.flatnonzero(mask[:-1] & is_boundary) + 1
        runs_per_text = np.diff(np.searchsorted(starts, self.bounds))
        return Spans(starts, ends, np.repeat(np.arange(self.size), runs_per_text))

    def words(self) -> Spans:
        """Tokenize into alphanumeric runs. In scripts without spaces, each character is a word."""
        return self.runs(self.kinds >= DIGIT, alone=self.kinds == IDEOGRAPH)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a position-independent 64-bit hash of each span's characters."""
        powers = np.cumprod(np.full(len(self.codes), ODD_MULTIPLIER))
        inverses = np.cumprod(np.full(len(self.codes), _MULTIPLIER_INVERSE))
        prefix_sums = np.cumsum(self.codes * powers)
        return mix64(
            (prefix_sums[spans.ends - 1] - prefix_sums[spans.starts - 1])
            * inverses[spans.starts]
        )

    def tally(self, text_indices: np.ndarray, keys: np.ndarray) -> Bags:
        """Count keys per text, truncated to their low 54 bits. Supports up to ``MAX_TEXTS`` texts."""
        key_mask = np.uint64((1 << _KEY_BITS) - 1)
        packed = (text_indices.astype(np.uint64) << _KEY_BITS) | (
            keys.astype(np.uint64) & key_mask
        )
        packed, counts = np.unique(packed, return_counts=True)
        text_indices = (packed >> _KEY_BITS).astype(np.int64)
        bounds = np.searchsorted(text_indices, np.arange(self.size + 1))
        return Bags(text_indices, (packed & key_mask).astype(np.int64), counts, bounds)


def ngrams(
    text_indices: np.ndarray, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's text index and hash. A text shorter than ``width`` yields one partial n-gram."""
    padded_indices = np.concatenate([text_indices, np.full(width, -1)])
    padded_hashes = np.concatenate([hashes, np.zeros(width, np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for offset in range(width):
        shifted = slice(offset, offset + len(hashes))
        same_text = padded_indices[shifted] == text_indices
        combined = combined * ODD_MULTIPLIER + padded_hashes[shifted] * same_text
    keep_mask = same_text | (np.diff(text_indices, prepend=-1) != 0)
    return text_indices[keep_mask], mix64(combined[keep_mask])
