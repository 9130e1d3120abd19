"""Weighted shingling, probability Jaccard similarity, and ProbMinHash signatures to estimate it.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity" (2020), and Moulton and Jiang, "Maximally Consistent Sampling" (2018).
"""

from collections.abc import Sequence

import numpy as np

from loglake.llm.texts import ODD_MULTIPLIER, Bags, Texts, ngrams, concat_ranges, mix64


def shingle_bags(strings: Sequence[str], shingle_words: int) -> Bags:
    """Count each text's shingles of ``shingle_words`` words, ignoring case and punctuation."""
    texts = Texts.folded(strings)
    words = texts.words()
    return texts.tally(*ngrams(words.owners, texts.hashes(words), shingle_words))


def shingle_weights(counts: np.ndarray) -> np.ndarray:
    """Apply sublinear term frequency scaling so that a repeated line cannot dominate a text."""
    return 1 + np.log(counts)


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Compute a ProbMinHash signature of length ``n_slots`` for each text.

    Each key is a Poisson process with its weight as the rate. Arrivals are assigned to random
    slots, and each slot keeps the key that arrives first. Two signatures match at a slot with
    probability equal to the texts' similarity. A key is pruned once its arrival time reaches the
    largest slot minimum for its text, since it can no longer update any slot. In a long text, most
    keys are pruned after one arrival.
    """
    n_texts = len(bags.bounds) - 1
    min_times = np.full(n_texts * n_slots, np.inf)
    signatures = np.zeros(n_texts * n_slots, np.uint64)
    text_indices = bags.owners
    keys = bags.keys.astype(np.uint64)
    rates = shingle_weights(bags.counts)
    total_draws = np.zeros(len(keys), np.int64)
    elapsed_ticks = np.zeros(len(keys), np.int64)
    while len(keys):
        # Draw several arrivals per key when few keys remain, so all texts finish in a few passes.
        n_draws = np.maximum(2 * n_slots // np.bincount(text_indices)[text_indices], 1)
        key_indices = np.repeat(np.arange(len(keys)), n_draws)
        last_indices = np.cumsum(n_draws) - 1
        random_bits = mix64(
            keys[key_indices]
            + concat_ranges(total_draws + 1, n_draws).astype(np.uint64) * ODD_MULTIPLIER
        )
        # Integer ticks sum exactly, so results do not depend on the other texts in the batch.
        intervals = (
            -np.log(((random_bits >> 20) + 0.5) / 2.0**44) * 2.0**32
        ).astype(np.int64)
        prefix_sums = np.cumsum(intervals)
        ticks = (
            prefix_sums
            + (elapsed_ticks - (prefix_sums - intervals)[last_indices + 1 - n_draws])[
                key_indices
            ]
        )
        arrival_times = ticks / rates[key_indices]
        slots = text_indices[key_indices] * n_slots + (
            (random_bits & 0xFFFFF) * n_slots >> 20
        ).astype(np.int64)

        np.minimum.at(min_times, slots, arrival_times)
        is_earliest = arrival_times == min_times[slots]
        signatures[slots[is_earliest]] = keys[key_indices[is_earliest]]

        is_active = (
            arrival_times[last_indices]
            < min_times.reshape(n_texts, n_slots).max(axis=1)[text_indices]
        )
        text_indices = text_indices[is_active]
        keys = keys[is_active]
        rates = rates[is_active]
        total_draws = (total_draws + n_draws)[is_active]
        elapsed_ticks = ticks[last_indices[is_active]]
    return signatures.reshape(n_texts, n_slots)


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each signature band to an LSH bucket key, seeded per band to keep buckets separate."""
    banded = signatures.reshape(len(signatures), bands, -1)
    keys = np.arange(bands, dtype=np.uint64) * ODD_MULTIPLIER
    for slot in range(banded.shape[2]):
        keys = mix64(keys + banded[:, :, slot])
    return keys.view(np.int64)


def probability_jaccard(
    left_keys: np.ndarray,
    left_weights: np.ndarray,
    right_keys: np.ndarray,
    right_weights: np.ndarray,
) -> float:
    """Compute the exact probability Jaccard similarity in O(n log n) time.

    This is the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over shared keys ``i``. With uniform
    weights, it reduces to the Jaccard similarity of the two sets.
    """
    _, left_indices, right_indices = np.intersect1d(
        left_keys, right_keys, assume_unique=True, return_indices=True
    )
    ratio_order = np.argsort(
        left_weights[left_indices] / right_weights[right_indices], kind="stable"
    )
    x = left_weights[left_indices[ratio_order]]
    y = right_weights[right_indices[ratio_order]]
    # In this order, the maximum is y_j / y_i for j <= i and x_j / x_i for j > i.
    x_suffix_sums = left_weights.sum() - np.cumsum(x)
    y_prefix_sums = right_weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y)))
