"""Exact nearest-neighbour search over sparse, non-negative vectors with a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from pitchlake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``i``'s sorted ``terms`` and their ``values`` start at ``offsets[i]``."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        lengths = np.diff(self.offsets)[rows]
        entries = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.terms[entries], self.values[entries]
        )

    def filled(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the index, terms and values of each non-empty row."""
        for row in np.flatnonzero(np.diff(self.offsets)).tolist():
            entries = slice(self.offsets[row], self.offsets[row + 1])
            yield row, self.terms[entries], self.values[entries]


class BlockMaxIndex:
    """Posting lists split into segments every ``block_size`` rows, with each segment's maximum."""

    def __init__(self, vectors: SparseRows, block_size: int = 64):
        order = vectors.terms.argsort(kind="stable")
        self._rows = offsets_to_row_indices(vectors.offsets)[order]
        self._values = vectors.values[order]
        self._stretches = find_run_offsets(
            vectors.terms[order], self._rows // block_size
        )
        starts = self._stretches[:-1]
        self._terms, self._blocks = (
            vectors.terms[order[starts]],
            self._rows[starts] // block_size,
        )
        self._maxima = np.maximum.reduceat(self._values, starts)

    def nearest(
        self, terms: np.ndarray, values: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the ``k`` rows with the largest positive dot products.

        Ties are broken by lowest row index. Blocks are scored in descending order of their upper
        bound, stopping once no remaining block can improve the results.
        """
        starts = self._terms.searchsorted(terms)
        lengths = self._terms.searchsorted(terms, "right") - starts
        segments = concat_ranges(starts, lengths)
        weights = values.repeat(lengths)
        blocks = self._blocks[segments]
        upper_bounds = np.bincount(blocks, weights * self._maxima[segments])
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 2
        while len(pending):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending[:batch_size]] = True
            batch_scores = self._score(
                segments[in_batch[blocks]], weights[in_batch[blocks]]
            )
            batch_rows = np.flatnonzero(batch_scores)
            rows = np.append(rows, batch_rows)
            scores = np.append(scores, batch_scores[batch_rows])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(rows) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return rows, scores

    def _score(self, segments: np.ndarray, weights: np.ndarray) -> np.ndarray:
        starts = self._stretches[segments]
        lengths = self._stretches[segments + 1] - starts
        postings = concat_ranges(starts, lengths)
        return np.bincount(
            self._rows[postings], weights.repeat(lengths) * self._values[postings]
        )
