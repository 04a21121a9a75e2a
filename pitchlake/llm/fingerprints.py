"""Similarity digests built from a text's statistically improbable features.

Based on Roussev, "Data Fingerprinting with Similarity Digests" (2010). Each 64-byte window is
ranked by how rare its entropy is. A window that outranks its neighbours often enough is selected as
a *feature*. Features are inserted into a sequence of small Bloom filters, and two digests are
compared by the overlap of their set bits.

In a title or a single sentence, one edit changes every such window. Short texts therefore use
features from narrower windows, selected in the same way.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from pitchlake.llm.arrays import (
    to_binary_column,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    mask_outside_intervals,
    concat_ranges,
    find_run_offsets,
    rolling_min,
)
from pitchlake.llm.words import slice_by_bytes, text_bytes

FEATURE_BYTES = 64
ENTROPY_CLASSES = 1001
FILTER_BYTES = 256

# Maps each window width to the text size limit (in bytes, exclusive) for using that width.
_WIDTHS = {FEATURE_BYTES: np.inf, 16: 256, 4: 64}
_MIN_WIN_SHARE = 0.25
_FEATURES_PER_FILTER = 160
_BITS_PER_FEATURE = 5
_FILTER_BITS = 8 * FILTER_BYTES
_SLICE_SIZE = 2**17
_POSITION_BITS = 20

# Fixed-point change in a window's sum of count * log2(count) when a byte's count increases by one.
_COUNTS = np.arange(FEATURE_BYTES + 1)
_ENTROPY_DELTAS = np.diff(
    np.rint(2**16 * _COUNTS * np.log2(np.maximum(_COUNTS, 1)))
).astype(np.int64)


def compute_entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank the entropy classes by their corpus-wide window count; rank 0 is the rarest.

    Digests are only comparable if they were built with the same ranks, so store the ranks with
    them. Ties are broken by higher entropy, which also defines the ranks for an empty table. Every
    row is counted, texts that are null or under eight bytes have no windows, and only ``text`` is
    read.
    """

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(ENTROPY_CLASSES + 1, np.int64)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                for width, _, data, offsets in _group_by_width(
                    batch["text"][row_slice]
                ):
                    classes = compute_entropy_classes(data, offsets, width)
                    totals += np.bincount(classes, minlength=len(totals))
        yield pa.record_batch(
            {"entropy": np.arange(ENTROPY_CLASSES), "windows": totals[:-1]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_windows, "entropy bigint, windows bigint"
    )
    window_counts = dict(partial_counts.groupBy("entropy").sum("windows").collect())
    rarest_first = sorted(
        range(ENTROPY_CLASSES),
        key=lambda entropy: (window_counts.get(entropy, 0), -entropy),
    )
    return np.argsort(rarest_first)


def fingerprint(text: Column | str, ranks: np.ndarray) -> Column:
    """Compute the digest of a full text: 256 bytes per 160 features, or about 3% of a long text.

    The digest depends only on the text and ``ranks``, so equal texts have equal digests. Ties
    between equally rare windows go to the leftmost. A text too short or too uniform to have a
    feature is hashed as a single feature; null is treated as empty.
    """

    def digest_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_digests(texts[row_slice], ranks)
                for row_slice in slice_by_bytes(texts)
            ]
        )

    return arrow_udf(digest_batch, "binary")(text)


def digest_similarity(digest: Column | str, other: Column | str) -> Column:
    """Score the smaller digest's containment in the larger, from 0 to 1; 0 if either is null."""

    def compare_batch(digests: pa.Array, other_digests: pa.Array) -> pa.Array:
        return pa.array(
            map(_compare_digests, text_bytes(digests), text_bytes(other_digests)),
            pa.float64(),
        )

    return arrow_udf(compare_batch, "double")(digest, other)


def _group_by_width(
    texts: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each window width with the row indices, flat bytes and offsets of the texts using it.

    A text must fit two non-overlapping windows; otherwise its features would be largely redundant.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for width, size_limit in _WIDTHS.items():
        rows = np.flatnonzero((sizes >= 2 * width) & (sizes < size_limit))
        yield width, rows, *flatten_bytes(texts.take(rows))


def compute_entropy_classes(
    data: np.ndarray, offsets: np.ndarray, width: int = FEATURE_BYTES
) -> np.ndarray:
    """Compute each window's entropy, quantized so that six bits maps to 1000.

    Positions where no window fits get the sentinel value ``ENTROPY_CLASSES``.
    """
    classes = np.empty(len(data), np.uint16)
    for start in range(0, len(data) - width + 1, _SLICE_SIZE):
        slice_classes = _rolling_entropy(
            data[start : start + _SLICE_SIZE + width - 1], width
        )
        classes[start : start + len(slice_classes)] = slice_classes
    ends = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    classes[mask_outside_intervals(offsets[:-1], ends, len(data))] = ENTROPY_CLASSES
    return classes


def _rolling_entropy(data: np.ndarray, width: int) -> np.ndarray:
    """Compute rolling entropy from the counts of the bytes entering and leaving the window."""
    counts_before, counts_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, width):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        counts_before[distance:] += is_equal
        counts_after[:-distance] += is_equal
    deltas = _ENTROPY_DELTAS.take(counts_before)
    deltas[width:] -= _ENTROPY_DELTAS.take(counts_after[:-width])
    information = _ENTROPY_DELTAS[:width].sum() - deltas.cumsum()[width - 1 :]
    return (
        information
        * (FEATURE_BYTES // width * (ENTROPY_CLASSES - 1))
        // _ENTROPY_DELTAS.sum()
    )


def select_feature_starts(
    classes: np.ndarray, ranks: np.ndarray, width: int = FEATURE_BYTES
) -> np.ndarray:
    """Return the start positions of the windows selected as features.

    A window's popularity is the number of times it is the rarest of ``width`` consecutive windows.
    It is selected if that reaches ``_MIN_WIN_SHARE * width``.
    """
    padding = width - 1
    rank_keys = np.append(ranks, ENTROPY_CLASSES).astype(np.uint32) << _POSITION_BITS
    padded = np.pad(classes, padding, constant_values=ENTROPY_CLASSES)
    popularity = np.zeros(len(padded), np.uint8)
    for start in range(0, len(padded) - padding, _SLICE_SIZE):
        window_keys = rank_keys.take(padded[start : start + _SLICE_SIZE + padding])
        window_keys |= np.arange(len(window_keys), dtype=np.uint32)
        min_keys = rolling_min(window_keys, width)
        run_offsets = find_run_offsets(min_keys)
        popularity[start:][min_keys[run_offsets[:-1]] % 2**_POSITION_BITS] += np.diff(
            run_offsets
        ).astype(np.uint8)
    return (
        np.flatnonzero(
            (popularity >= _MIN_WIN_SHARE * width) & (padded < ENTROPY_CLASSES)
        )
        - padding
    )


def _compute_digests(texts: pa.Array, ranks: np.ndarray) -> pa.Array:
    rows, hashes = _extract_features(texts, ranks)
    feature_counts = np.bincount(rows, minlength=len(texts))
    filter_offsets = lengths_to_offsets(-(-feature_counts // _FEATURES_PER_FILTER))
    filter_indices = (
        concat_ranges(filter_offsets[:-1] * _FEATURES_PER_FILTER, feature_counts)
        // _FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], _FILTER_BITS), bool)
    for _ in range(_BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, _FILTER_BITS)
        bits[filter_indices, bit_indices] = True
    return to_binary_column(np.packbits(bits), filter_offsets * FILTER_BYTES)


def _extract_features(
    texts: pa.Array, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each text's distinct features, by width, then position."""
    features_by_width = []
    for width, group_rows, data, offsets in _group_by_width(texts):
        starts = select_feature_starts(
            compute_entropy_classes(data, offsets, width), ranks, width
        )
        rows = group_rows[offsets.searchsorted(starts, "right") - 1]
        features_by_width.append((rows, _hash_windows(data, starts, width)))
    rows, hashes = map(np.concatenate, zip(*features_by_width, strict=True))
    unique_indices = np.unique(hashes ^ mix64(rows), return_index=True)[1]
    unique_indices = unique_indices[np.lexsort((unique_indices, rows[unique_indices]))]
    rows = rows[unique_indices]
    hashes = hashes[unique_indices]

    featureless_rows = np.flatnonzero(np.bincount(rows, minlength=len(texts)) == 0)
    text_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text_bytes(texts.take(featureless_rows))),
        np.uint64,
    )
    insert_at = rows.searchsorted(featureless_rows)
    return np.insert(rows, insert_at, featureless_rows), np.insert(
        hashes, insert_at, text_hashes
    )


def _hash_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    windows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    hashes = np.full(len(starts), width << 32, np.uint64)
    for limb in windows.view(f"<u{min(width, 8)}").T:
        hashes = mix64(hashes + limb)
    return hashes


def _compare_digests(digest: bytes, other: bytes) -> float:
    """Average the best match score of each filter in the smaller digest, weighted by set bits."""
    if not digest or not other:
        return 0.0
    by_popcount = sorted(
        [digest, other], key=lambda data: (int.from_bytes(data).bit_count(), data)
    )
    smaller, larger = (
        np.frombuffer(data, ("<u8", FILTER_BYTES // 8)) for data in by_popcount
    )
    # An insertion can split one filter's features across two adjacent filters, so add their unions.
    larger = np.concatenate([larger, larger[1:] | larger[:-1]])
    popcounts = _count_set_bits(smaller).tolist()
    other_popcounts = _count_set_bits(larger)
    weighted_scores = (
        popcount
        * _overlap_score(
            _count_set_bits(bloom_filter & larger), popcount, other_popcounts
        ).max(initial=0)
        for bloom_filter, popcount in zip(smaller, popcounts, strict=True)
    )
    return sum(weighted_scores) / max(sum(popcounts), 1)


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=float)


def _overlap_score(
    overlap: np.ndarray, popcount: float, other_popcounts: np.ndarray
) -> np.ndarray:
    """Return the bit overlap above a chance cutoff, as a fraction of the maximum possible excess.

    The cutoff is the expected random overlap plus three standard deviations.
    """
    max_overlap = np.minimum(popcount, other_popcounts)
    fill_ratio = other_popcounts / _FILTER_BITS
    stddev = np.sqrt(
        popcount * (1 - popcount / _FILTER_BITS) * fill_ratio * (1 - fill_ratio)
    )
    cutoff = np.minimum(popcount * fill_ratio + 3 * stddev, max_overlap - 0.5)
    return (overlap - cutoff) / (max_overlap - cutoff)
