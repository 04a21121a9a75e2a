"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is a byte string of the minimum match length. Identical windows must be co-located in
one shard without shuffling every window individually:

1. A window's *anchor* is its minimizer: the minimum hash of its shorter substrings, shared with
   adjacent windows and all of its duplicates. Windows whose anchor occurs once are unique and are
   not shuffled.
2. Each repeated anchor gets a partition key (``home``), the id of one document page containing it.
   Adjacent windows usually share a partition key, so they are shuffled as one text segment.
3. To handle skew, windows with a hot anchor are rekeyed by their full hash, which separates
   distinct strings. Copies of a hot window are salted across several shards, and each shard's first
   occurrences are merged at the next level.
4. Each shard builds a suffix array over its segments and compares bytes. Hashes are only used for
   partitioning, so a collision adds work but cannot change the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, pmod, when, xxhash64

from pitchlake.llm.arrays import (
    SPANS_TYPE,
    to_binary_column,
    to_contiguous,
    flatten_bytes,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    offsets_after_removal,
    mask_outside_intervals,
    concat_ranges,
    find_run_offsets,
    to_span_column,
    find_true_runs,
    rolling_hashes,
    rolling_min,
    window_starts,
)
from pitchlake.llm.blocks import (
    MIN_BLOCK_BYTES,
    NO_DOC_ID,
    Block,
    DocumentBlocks,
    Repeats,
)
from pitchlake.llm.shards import rebatch_by_key
from pitchlake.llm.suffix_array import permuted_lcp, build_suffix_array

_PAGE_BYTES = 4096
_SLICE_WINDOWS = 2**16
_WINDOWS_PER_BATCH = 2**22
_RUNS_PER_BATCH = 2**18
_SHARD_BYTES = 2**20

# A segment covers ``windows`` consecutive windows. Null content marks them as confirmed duplicates.
_SEGMENT_SCHEMA = "doc_id bigint, start bigint, windows bigint, home bigint, salts bigint, content binary"
_RESULT_SCHEMA = (
    f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
)


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 100,
    whole_characters: bool = False,
    hot_count: int = 256,
    block_bytes: int = MIN_BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that has an earlier occurrence.

    An earlier occurrence starts in a document with a smaller id, or at a lower offset in the same
    document. Matches are detected on the original UTF-8 input, may overlap, and never cross
    document boundaries. With ``whole_characters``, spans are expanded to character boundaries so
    the output is valid UTF-8. ``hot_count`` is the target number of copies of a substring per
    shard; it does not affect the result.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` (byte offsets, end exclusive) and the ``kept`` bytes.

    Null texts are treated as empty, texts shorter than ``min_bytes`` are preserved, and long texts
    are never truncated. Rows with a null id are dropped, and rows that share an id are deduplicated
    to the one with the maximum text. Other columns are ignored, and an empty input returns no rows.
    """
    if min_bytes < 1 or hot_count < 2:
        raise ValueError("min_bytes must be positive and hot_count at least 2")
    blocks = DocumentBlocks(docs, block_bytes)
    segments_df = _build_candidate_segments(blocks, min_bytes, hot_count)
    for level in range(math.ceil(math.log(max(blocks.text_bytes, 2), hot_count))):
        row_hash = xxhash64("doc_id", "start", lit(level))
        salted_key = xxhash64("home", "salts", pmod(row_hash, col("salts")))
        segments_df = (
            segments_df.withColumn(
                "shard", when(isnull("content"), row_hash).otherwise(salted_key)
            )
            .repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(
                partial(_search_shards, width=min_bytes, fan_in=hot_count),
                _SEGMENT_SCHEMA,
            )
        )
    duplicates_df = segments_df.withColumn("block", blocks.number_of("doc_id")).drop(
        "home", "salts"
    )
    remove_duplicates = partial(
        _remove_repeats, width=min_bytes, whole_characters=whole_characters
    )
    return blocks.apply(remove_duplicates, _RESULT_SCHEMA, duplicates_df)


def _build_candidate_segments(
    blocks: DocumentBlocks, width: int, hot_count: int
) -> DataFrame:
    """Return the text segments that may contain duplicate windows, with their partition keys."""
    prefilter, counter = blocks.sieve, blocks.census

    def emit_anchors(block: Block) -> pa.Table:
        text = _BlockText(block, width)
        return pa.concat_tables(
            prefilter.report(block, runs.keys) for runs in text.runs()
        )

    def emit_candidate_pages(block: Block, anchor_counts: pa.Table) -> pa.Table:
        text = _BlockText(block, width)
        repeats = prefilter.read(anchor_counts)
        tables = []
        for runs in text.runs():
            counts = repeats.count(runs.keys)
            candidates = runs[counts > 1] + text.single_windows(
                runs[counts > hot_count]
            )
            tables.append(
                counter.report(block, candidates.keys, text.pages(candidates.starts))
            )
        return pa.concat_tables(tables)

    def build_segments(block: Block, key_stats: pa.Table) -> pa.Table:
        text = _BlockText(block, width)
        repeats = counter.read(key_stats)
        segments = []
        for runs in text.runs():
            is_hot = repeats.count(runs.keys) > hot_count
            runs = runs[~is_hot] + text.single_windows(runs[is_hot])
            segments.append(
                text.segments(runs[runs.starts.argsort()], repeats, hot_count)
            )
        return pa.concat_tables(segments)

    key_stats_df = blocks.take(
        counter, emit_candidate_pages, blocks.take(prefilter, emit_anchors)
    )
    return blocks.apply(build_segments, _SEGMENT_SCHEMA, key_stats_df)


@dataclass(frozen=True)
class _Runs:
    """Runs of consecutive windows that share a key."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "_Runs":
        return _Runs(self.starts[index], self.windows[index], self.keys[index])

    def __add__(self, other: "_Runs") -> "_Runs":
        return _Runs(
            np.append(self.starts, other.starts),
            np.append(self.windows, other.windows),
            np.append(self.keys, other.keys),
        )


class _BlockText:
    """The concatenated bytes of a block's documents."""

    def __init__(self, block: Block, width: int):
        self.doc_ids, self.width = block.doc_ids, width
        self.data, self.offsets = flatten_bytes(block.texts)
        self.window_ends = np.maximum(self.offsets[1:] - width + 1, self.offsets[:-1])

    def runs(self) -> Iterator[_Runs]:
        """Yield all windows as anchor runs, in bounded batches regardless of document length."""
        batch = self._anchor_runs(0)
        for start in range(_SLICE_WINDOWS, len(self.data), _SLICE_WINDOWS):
            if start % _WINDOWS_PER_BATCH == 0 or len(batch.keys) > _RUNS_PER_BATCH:
                yield batch
                batch = self._anchor_runs(start)
            else:
                batch += self._anchor_runs(start)
        yield batch

    def _anchor_runs(self, start: int) -> _Runs:
        anchor_bytes = math.ceil(0.4 * self.width)
        hashes_per_window = self.width - anchor_bytes + 1
        chunk = self.data[start : start + _SLICE_WINDOWS + self.width - 1]
        hashes = rolling_hashes(chunk, anchor_bytes)
        anchors = rolling_min(hashes, hashes_per_window)
        # Also split a run where its anchor recurs, so that no run contains two identical windows.
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (
            anchors[1:] == hashes[hashes_per_window:]
        )
        for limits in (self.offsets, self.window_ends):
            low, high = limits.searchsorted([start, start + len(anchors)])
            is_boundary[limits[low:high] - start] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = _Runs(
            boundaries[:-1] + start,
            np.diff(boundaries),
            mix64(anchors[boundaries[:-1]]),
        )
        return runs[runs.starts < self.window_ends[self._rows(runs.starts)]]

    def single_windows(self, runs: _Runs) -> _Runs:
        """Explode runs into individual windows, each keyed by the hash of its full content."""
        starts, ends = merge_intervals(
            runs.starts, runs.starts + runs.windows, self.offsets
        )
        data, offsets = _gather_window_bytes(
            self.data, starts, ends - starts, self.width
        )
        keys = rolling_hashes(data, self.width)[window_starts(offsets, self.width)]
        return _Runs(
            concat_ranges(starts, ends - starts),
            np.ones(len(keys), np.int64),
            mix64(keys),
        )

    def pages(self, positions: np.ndarray) -> np.ndarray:
        """Return the page id of each position. Pages of the same document sort together."""
        rows = self._rows(positions)
        first_pages = (mix64(self.doc_ids) >> 2).astype(np.int64)
        return first_pages[rows] + (positions - self.offsets[rows]) // _PAGE_BYTES

    def segments(self, runs: _Runs, repeats: Repeats, hot_count: int) -> pa.Table:
        """Merge adjacent runs with the same partition key and salt count into segments.

        ``runs`` must be sorted by start offset. Runs whose key is not repeated are dropped.
        """
        partition_keys = repeats.least_holder(runs.keys)
        runs = runs[partition_keys != NO_DOC_ID]
        partition_keys = partition_keys[partition_keys != NO_DOC_ID]
        shards_needed = np.ceil(repeats.count(runs.keys) / hot_count)
        salt_counts = 2 ** np.ceil(np.log2(shards_needed)).astype(np.int64)
        rows = self._rows(runs.starts)
        window_offsets = lengths_to_offsets(runs.windows)
        boundaries = find_run_offsets(
            rows, partition_keys, salt_counts, runs.starts - window_offsets[:-1]
        )
        first_runs = boundaries[:-1]
        window_counts = np.diff(window_offsets[boundaries])
        starts = runs.starts[first_runs]
        rows = rows[first_runs]
        return pa.table(
            {
                "doc_id": self.doc_ids[rows],
                "start": starts - self.offsets[rows],
                "windows": window_counts,
                "home": partition_keys[first_runs],
                "salts": salt_counts[first_runs],
                "content": to_binary_column(
                    *_gather_window_bytes(self.data, starts, window_counts, self.width)
                ),
            }
        )

    def _rows(self, positions: np.ndarray) -> np.ndarray:
        return self.offsets.searchsorted(positions, "right") - 1


def _gather_window_bytes(
    data: np.ndarray, starts: np.ndarray, window_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes covered by each run of windows, and their offsets."""
    ends = starts + window_counts + width - 1
    parts = map(data.data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.frombuffer(b"".join(parts), np.uint8), lengths_to_offsets(ends - starts)


def _search_shards(
    batches: Iterator[pa.RecordBatch], width: int, fan_in: int
) -> Iterator[pa.RecordBatch]:
    for shard in rebatch_by_key(batches, "shard", "content", _SHARD_BYTES):
        for table in _search_segments(shard.drop_columns("shard"), width, fan_in):
            yield from table.to_batches()


def _search_segments(segments: pa.Table, width: int, fan_in: int) -> Iterator[pa.Table]:
    """Yield confirmed duplicates, then the salted first occurrences to merge at the next level."""
    yield segments.filter(segments["content"].is_null())
    segments = segments.drop_null().sort_by(
        [("doc_id", "ascending"), ("start", "ascending")]
    )
    # Deduplicate identical segments first, since they would only add redundant suffixes to sort.
    content_codes = (
        to_contiguous(segments["content"]).dictionary_encode().indices.to_numpy()
    )
    is_first = np.diff(np.maximum.accumulate(content_codes), prepend=-1) > 0
    yield _segments_to_repeats(segments.filter(~is_first))
    segments = segments.filter(is_first)

    data, offsets = flatten_bytes(segments["content"])
    is_window = mask_outside_intervals(offsets[1:] - width + 1, offsets[1:], len(data))
    is_duplicate = _flag_duplicate_windows(data, is_window, width)
    yield _segments_to_repeats(_extract_subsegments(segments, offsets, is_duplicate)[0])

    is_salted = (segments["salts"].to_numpy() > 1).repeat(np.diff(offsets))
    candidates, starts = _extract_subsegments(
        segments, offsets, is_window & is_salted & ~is_duplicate
    )
    content = to_binary_column(
        *_gather_window_bytes(data, starts, candidates["windows"].to_numpy(), width)
    )
    yield _with_columns(
        candidates, salts=-(-candidates["salts"].to_numpy() // fan_in), content=content
    )


def _flag_duplicate_windows(
    data: np.ndarray, is_window: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the windows that duplicate a window at a lower offset."""
    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum(permuted_lcp(data, suffix_array)[suffix_array] < width)
    starts = suffix_array[is_window[suffix_array]]
    group_ids = group_ids[is_window[suffix_array]]
    is_duplicate = is_window.copy()
    is_duplicate[np.minimum.reduceat(starts, find_run_offsets(group_ids)[:-1])] = False
    return is_duplicate


def _extract_subsegments(
    segments: pa.Table, offsets: np.ndarray, mask: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Return each run of windows selected by ``mask`` as a segment, and its offset in the shard."""
    # Insert False before each segment so that runs cannot cross segment boundaries.
    starts, ends = find_true_runs(np.insert(mask, offsets[:-1], False))
    rows = (offsets + np.arange(len(offsets))).searchsorted(starts) - 1
    subsegments = segments.drop_columns("content").take(rows)
    positions = starts - rows - 1
    new_starts = subsegments["start"].to_numpy() + positions - offsets[rows]
    return (
        _with_columns(subsegments, start=new_starts, windows=ends - starts),
        positions,
    )


def _segments_to_repeats(segments: pa.Table) -> pa.Table:
    return _with_columns(segments, content=pa.nulls(len(segments), pa.binary()))


def _with_columns(table: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns, strict=True)) | columns)


def _remove_repeats(
    block: Block, repeats: pa.Table, width: int, whole_characters: bool
) -> pa.Table:
    data, offsets = flatten_bytes(block.texts)
    rows = pc.index_in(repeats["doc_id"], pa.array(block.doc_ids)).to_numpy()
    starts = offsets[rows] + repeats["start"].to_numpy()
    ends = starts + repeats["windows"].to_numpy() + width - 1
    if whole_characters:
        is_continuation = np.append(data >> 6 == 0b10, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    starts, ends = merge_intervals(starts, ends, offsets)
    kept_offsets = offsets_after_removal(starts, ends, offsets)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(offsets - kept_offsets),
            "spans": to_span_column(starts, ends, offsets),
            "kept": to_binary_column(
                data[mask_outside_intervals(starts, ends, len(data))], kept_offsets
            ),
        }
    )
