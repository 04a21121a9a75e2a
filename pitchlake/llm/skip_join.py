"""Exact in-memory Jaccard self-join over the sets in a single task.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(2017). *Index-level skipping* splits each inverted list into blocks by set size, sorted by token
position, so a probe stops scanning a block at the first entry that fails the position filter.
*Answer-level skipping* derives a set's overlaps from those of a highly similar set, by looking up
only the tokens in their symmetric difference.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from pitchlake.llm.arrays import concat_ranges, offsets_to_row_indices, find_run_offsets


@dataclass(frozen=True)
class Threshold:
    """A minimum Jaccard similarity and its filter bounds, in exact integer arithmetic."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Create a threshold from a similarity in (0, 1]."""
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum size another set needs to meet the threshold (length filter)."""
        return -(-self.numerator * sizes // self.denominator)

    def overlap(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of tokens that two sets of these sizes must share."""
        return -(
            -self.numerator
            * (sizes + other_sizes)
            // (self.numerator + self.denominator)
        )

    def probe_prefix(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length guaranteed to overlap every similar set."""
        return sizes - self.smallest_partner(sizes) + 1

    def index_prefix(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length guaranteed to overlap every similar set at least as large."""
        return sizes - self.overlap(sizes, sizes) + 1


@dataclass(frozen=True)
class TokenSets:
    """Sets whose tokens are sorted by one global ordering.

    Tokens unique to a single set sort first and may be omitted; they still count towards ``sizes``.
    """

    sizes: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the set that each token belongs to."""
        return offsets_to_row_indices(self.offsets)

    def positions(self) -> np.ndarray:
        """Return each token's position in its set, counting omitted tokens."""
        n_stored = np.diff(self.offsets)
        return concat_ranges(self.sizes - n_stored, n_stored)


def find_similar_sets(
    sets: TokenSets, threshold: Threshold
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each set's index, the indices of similar earlier sets, and their overlaps.

    ``sets`` must be sorted by ascending size. Sets with no candidates are skipped.
    """
    overlap_cache = _OverlapCache(sets)
    index = _SkipIndex(overlap_cache.sets, threshold)
    for probe in range(1, len(sets.sizes)):
        hits = index.hits(probe)
        candidates = np.flatnonzero(hits)
        if len(candidates):
            overlaps = overlap_cache.overlaps(probe, hits)[candidates]
            is_similar = overlaps >= threshold.overlap(
                sets.sizes[probe], sets.sizes[candidates]
            )
            yield probe, candidates[is_similar], overlaps[is_similar]


class _SkipIndex:
    """Inverted index over set prefixes, split into blocks by set size and sorted by position."""

    def __init__(self, sets: TokenSets, threshold: Threshold):
        self.sets = sets
        self.threshold = threshold
        self.positions = sets.positions()
        self.radix = sets.sizes[-1] + 1
        set_indices = sets.owners()
        entries = np.flatnonzero(
            self.positions < threshold.index_prefix(sets.sizes)[set_indices]
        )
        block_keys = (
            sets.tokens[entries] * self.radix + sets.sizes[set_indices[entries]]
        )
        order = np.lexsort((self.positions[entries], block_keys))
        entries = entries[order]
        block_keys = block_keys[order]
        self.block_offsets = find_run_offsets(block_keys)
        self.block_keys = block_keys[self.block_offsets[:-1]]
        self.entry_keys = (
            offsets_to_row_indices(self.block_offsets) * self.radix
            + self.positions[entries]
        )
        self.owners = set_indices[entries]

    def hits(self, probe: int) -> np.ndarray:
        """Count the prefix tokens shared with each earlier set that pass the position filter."""
        size, (start, end) = (
            self.sets.sizes[probe],
            self.sets.offsets[probe : probe + 2],
        )
        min_size = self.threshold.smallest_partner(size)
        prefix = slice(start, max(end - min_size + 1, start))
        token_keys = self.sets.tokens[prefix] * self.radix
        first_blocks = self.block_keys.searchsorted(token_keys + min_size)
        block_counts = (
            self.block_keys.searchsorted(token_keys + size, "right") - first_blocks
        )
        blocks = concat_ranges(first_blocks, block_counts)

        candidate_sizes = self.block_keys[blocks] % self.radix
        min_overlaps = self.threshold.overlap(size, candidate_sizes)
        starts = self.block_offsets[blocks]
        stops = self.entry_keys.searchsorted(
            blocks * self.radix + candidate_sizes - min_overlaps, "right"
        )
        can_match = size - self.positions[prefix].repeat(block_counts) >= min_overlaps
        entries = concat_ranges(starts, (stops - starts) * can_match)
        return np.bincount(self.owners[entries], minlength=probe)[:probe]


class _OverlapCache:
    """Cache of each probed set's overlaps with all sets, used to compute later ones incrementally."""

    def __init__(self, sets: TokenSets):
        order = sets.tokens.argsort()
        self.list_offsets = find_run_offsets(sets.tokens[order])
        self.holders = sets.owners()[order]
        dense_token_ids = np.empty(len(order), np.int64)
        dense_token_ids[order] = offsets_to_row_indices(self.list_offsets)
        self.sets = TokenSets(sets.sizes, dense_token_ids, sets.offsets)
        self.known: dict[int, np.ndarray] = {}
        self.is_known = np.zeros(len(sets.sizes), bool)

    def overlaps(self, probe: int, hits: np.ndarray) -> np.ndarray:
        """Compute and cache the overlap of ``probe`` with every set.

        Starts from the cached set with the most ``hits`` if that takes fewer lookups.
        """
        probe_tokens = self._tokens(probe)
        reference = (hits * self.is_known[:probe]).argmax()
        base_overlaps = 0
        added = probe_tokens
        removed = probe_tokens[:0]
        if self.is_known[reference]:
            probe_only = np.setdiff1d(
                probe_tokens, self._tokens(reference), assume_unique=True
            )
            reference_only = np.setdiff1d(
                self._tokens(reference), probe_tokens, assume_unique=True
            )
            if len(probe_only) + len(reference_only) < len(probe_tokens):
                base_overlaps = self.known[reference]
                added = probe_only
                removed = reference_only
        self.known[probe] = (
            base_overlaps + self._holding(added) - self._holding(removed)
        )
        self.is_known[probe] = True
        return self.known[probe]

    def _tokens(self, set_index: int) -> np.ndarray:
        return self.sets.tokens[
            self.sets.offsets[set_index] : self.sets.offsets[set_index + 1]
        ]

    def _holding(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each set contains."""
        starts = self.list_offsets[tokens]
        entries = concat_ranges(starts, self.list_offsets[tokens + 1] - starts)
        return np.bincount(self.holders[entries], minlength=len(self.is_known))
