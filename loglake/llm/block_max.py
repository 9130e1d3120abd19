"""Exact top-k search by inner product over sparse, non-negative vectors.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

import numpy as np

from loglake.llm.texts import concat_ranges

# Scores that are equal to this many decimal places are treated as ties.
_DECIMALS = 12


class BlockMaxIndex:
    """An inverted index with posting lists split into aligned blocks, each with its max weight.

    Maxima are stored only for blocks that contain the term, so size is linear in the postings.
    """

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 64,
    ):
        """Index the postings: vector ``vector_ids[i]`` has ``weights[i]`` for ``terms[i]``."""
        order = np.lexsort((vector_ids, terms))
        self._vectors = vector_ids[order]
        self._weights = weights[order]
        self._n_blocks = int(vector_ids.max(initial=0)) // block_size + 1
        cells = terms[order] * self._n_blocks + self._vectors // block_size
        self._cells, starts = np.unique(cells, return_index=True)
        self._starts = np.append(starts, len(cells))
        self._maxima = np.maximum.reduceat(self._weights, starts)
        self._first_cells = np.searchsorted(
            self._cells, np.arange(n_terms + 1) * self._n_blocks
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of the top ``k`` vectors sharing a query term; lower ids win ties.

        Blocks are scored in growing batches, in descending order of their score upper bound.
        A block whose upper bound is below the current k-th score is pruned.
        """
        ids, scores = np.empty(0, np.int64), np.empty(0)
        if not len(terms):
            return ids, scores
        lengths = self._first_cells[terms + 1] - self._first_cells[terms]
        cell_indices = concat_ranges(self._first_cells[terms], lengths)
        cell_bounds = self._maxima[cell_indices] * weights.repeat(lengths)
        upper_bounds = np.bincount(
            self._cells[cell_indices] % self._n_blocks, cell_bounds
        )
        blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        batch_size = 2
        while len(blocks):
            batch_ids, batch_scores = self._score(terms, weights, blocks[:batch_size])
            ids = np.concatenate([ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            blocks = blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(ids) == k:
                blocks = blocks[upper_bounds[blocks] >= scores[-1] - 10.0**-_DECIMALS]
        return ids, scores

    def _score(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cells = (terms[:, None] * self._n_blocks + blocks).ravel()
        starts, ends = self._starts[np.searchsorted(self._cells, [cells, cells + 1])]
        lengths = ends - starts
        postings = concat_ranges(starts, lengths)
        products = self._weights[postings] * weights.repeat(len(blocks)).repeat(lengths)
        vector_ids, inverse = np.unique(self._vectors[postings], return_inverse=True)
        return vector_ids, np.bincount(inverse, products).round(_DECIMALS)
