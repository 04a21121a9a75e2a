"""Suffix array construction by induced sorting (SA-IS), and permuted LCP arrays.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting"
(2009), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pitchlake.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets

_PENDING = -1
_MAX_BATCH_SIZE = 2**15


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte array's suffixes in lexicographic order."""
    symbols = np.zeros(len(text) + 1, np.int32)
    symbols[:-1] = text
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:] if len(text) else np.empty(0, np.int32)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a string terminated by a unique zero sentinel."""
    buckets = _Buckets(symbols)
    lms_positions = buckets.leftmost_smaller
    lms_indices = np.full(len(symbols), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    order = lms_indices.take(buckets.induce(lms_positions))
    order = order[order >= 0]
    ranks = _name_substrings(symbols, lms_positions, order)
    if ranks[order[-1]] + 1 < len(lms_positions):
        order = _sort_suffixes(ranks)
    return buckets.induce(lms_positions[order])


def _name_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the leftmost S-type (LMS) substrings, given their sorted ``order``."""
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    lengths = lengths[same_length]
    left = concat_ranges(starts[same_length], lengths)
    right = left + (starts[same_length + 1] - starts[same_length]).repeat(lengths)
    mismatches = symbols.take(left) != symbols.take(right)
    is_new = np.ones(len(lms_positions), bool)
    is_new[same_length + 1] = np.logical_or.reduceat(
        mismatches, lengths_to_offsets(lengths)[:-1]
    )
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


class _Buckets:
    """Suffix types and bucket boundaries for induced sorting.

    A suffix is L-type if it is larger than its successor and S-type if it is smaller. Suffixes are
    bucketed by first symbol, type and leading run length. Splitting by run length lets a whole run
    be induced at once, so long runs need no extra steps.
    """

    def __init__(self, symbols: np.ndarray):
        run_offsets = find_run_offsets(symbols)
        lengths = np.diff(run_offsets)
        run_symbols = symbols[run_offsets[:-1]]
        is_s_type = np.append(run_symbols[:-1] < run_symbols[1:], True)
        self.leftmost_smaller = run_offsets[1:-1][is_s_type[1:] & ~is_s_type[:-1]]

        max_lengths = np.zeros(run_symbols.max() + 1, np.int64)
        np.maximum.at(max_lengths, run_symbols, lengths)
        first_bucket = lengths_to_offsets(2 * max_lengths)
        # Longer runs sort later among L-type suffixes and earlier among S-type suffixes.
        range_starts = np.where(
            is_s_type,
            first_bucket[run_symbols + 1] - lengths,
            1 - first_bucket[run_symbols] - lengths,
        )
        self.bucket_of = np.abs(concat_ranges(range_starts, lengths)).astype(
            np.min_scalar_type(first_bucket[-1])
        )
        sizes = np.bincount(self.bucket_of, minlength=first_bucket[-1])
        self.offsets = lengths_to_offsets(sizes)
        is_s_bucket = np.tile([False, True], len(max_lengths)).repeat(
            max_lengths.repeat(2)
        )
        self.holds_smaller = is_s_bucket.repeat(sizes)

        self.larger_before, self.smaller_before = np.zeros(
            (2, len(symbols) + 1), np.int32
        )
        self.larger_before[run_offsets[1:]] = lengths * ~is_s_type
        self.smaller_before[run_offsets[1:]] = lengths * is_s_type

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the LMS ones: L-type forward, S-type backward."""
        # Position 0 has no predecessor, so it is a safe placeholder for slots the first pass skips.
        slots = np.where(self.holds_smaller, np.int32(0), np.int32(_PENDING))
        self._append(slots, lms_positions, self.offsets[:-1].copy())
        self._sweep(slots, self.larger_before, self.offsets[:-1].copy())
        slots[1:][self.holds_smaller[1:]] = _PENDING
        reversed_slots = slots[::-1].copy()
        self._sweep(reversed_slots, self.smaller_before, len(slots) - self.offsets[1:])
        return reversed_slots[::-1]

    def _sweep(
        self, slots: np.ndarray, prev_run_lengths: np.ndarray, cursors: np.ndarray
    ) -> None:
        """Run one induction pass over the slots, in batches that stop at the first pending slot."""
        position, batch_size = 0, 1
        while position < len(slots):
            batch = slots[position : position + batch_size]
            min_index = batch.argmin()
            if batch[min_index] == _PENDING:
                batch = batch[:min_index]
            position = position + len(batch)
            batch_size = min(4 * len(batch) + 1024, _MAX_BATCH_SIZE)
            lengths = prev_run_lengths.take(batch)
            self._append(slots, concat_ranges(batch - lengths, lengths), cursors)

    def _append(
        self, slots: np.ndarray, suffixes: np.ndarray, cursors: np.ndarray
    ) -> None:
        """Write each suffix to the next free slot of its bucket, preserving input order."""
        if not len(suffixes):
            return
        buckets = self.bucket_of.take(suffixes)
        order = buckets.argsort(kind="stable")
        buckets = buckets.take(order)
        run_offsets = find_run_offsets(buckets)
        unique_buckets = buckets.take(run_offsets[:-1])
        counts = run_offsets[1:] - run_offsets[:-1]
        next_free = cursors.take(unique_buckets)
        slots.put(concat_ranges(next_free, counts), suffixes.take(order))
        cursors.put(unique_buckets, next_free + counts)


def permuted_lcp(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in the suffix array, in text order.

    Only irreducible values, where the bytes preceding the two suffixes differ, need a comparison.
    Every other value is one less than the value at the previous text position.
    """
    size = len(text)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array)[:-1]
    is_irreducible = (np.roll(text, 1) != text[predecessors - 1]) | (predecessors == 0)
    is_irreducible[:1] = True
    starts = np.flatnonzero(is_irreducible)
    match_ends = np.zeros(size, np.int64)
    match_ends[starts] = starts + _common_prefix_lengths(
        text, starts, predecessors[starts]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing chunks that double in size."""
    limits = len(text) - np.maximum(left, right)
    padded = np.pad(text, (0, len(text) + 16))
    lengths = np.zeros(len(left), np.int64)
    active, width = np.arange(len(left)), 8
    while len(active):
        chunks = sliding_window_view(padded, width)
        n_matched = lengths[active]
        mismatches = (
            chunks[left[active] + n_matched] != chunks[right[active] + n_matched]
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] = n_matched + np.where(
            has_mismatch, mismatches.argmax(axis=1), width
        )
        active = active[~has_mismatch & (n_matched + width < limits[active])]
        width *= 2
    return np.minimum(lengths, limits)
