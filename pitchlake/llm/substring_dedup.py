"""Cross-document deduplication of word n-grams, keeping the earliest document's copy."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitchlake.llm.arrays import (
    SPANS_TYPE,
    list_column,
    merge_intervals,
    offsets_after_removal,
    mask_outside_intervals,
    to_span_column,
    rolling_hashes,
    window_starts,
)
from pitchlake.llm.blocks import Block, DocumentBlocks
from pitchlake.llm.words import split_words

_RESULT_SCHEMA = (
    f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, kept string"
)


def remove_repeated_windows(
    docs: DataFrame, width: int = 13, block_bytes: int | None = None
) -> DataFrame:
    """Remove every window of ``width`` words that also occurs in a document with a smaller id.

    Windows are identified by their 64-bit Karp-Rabin hash. The first pass counts all hashes, and
    the second finds the minimum document id for each repeated hash. Matching windows in later
    documents are then merged into maximal intervals. Duplicates are detected on the original input.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans``
    (word offsets, end exclusive) and the ``kept`` words joined by single spaces.

    Words are split on ASCII whitespace, and a null or empty text has no words. Texts shorter than
    a window and repeats within a single document are preserved. Long texts are never truncated.
    Rows with a null id are dropped, and rows that share an id are deduplicated to the one with the
    maximum text. Other columns are ignored, and an empty input returns no rows.
    """
    if width < 1:
        raise ValueError("width must be positive")
    blocks = DocumentBlocks(docs, block_bytes)
    prefilter = blocks.sieve
    counter = replace(blocks.census, spare_first=True)

    def emit_all_hashes(block: Block) -> pa.Table:
        return prefilter.report(block, _Windows(block, width).hashes)

    def emit_repeated_hashes(block: Block, hash_counts: pa.Table) -> pa.Table:
        windows = _Windows(block, width)
        is_repeated = prefilter.read(hash_counts).count(windows.hashes) > 1
        return counter.report(
            block, windows.hashes[is_repeated], windows.doc_ids[is_repeated]
        )

    def remove_duplicates(block: Block, hash_stats: pa.Table) -> pa.Table:
        windows = _Windows(block, width)
        is_duplicate = (
            counter.read(hash_stats).least_holder(windows.hashes) < windows.doc_ids
        )
        return pa.table({"doc_id": block.doc_ids, **windows.without(is_duplicate)})

    counts_df = blocks.take(prefilter, emit_all_hashes)
    return blocks.apply(
        remove_duplicates,
        _RESULT_SCHEMA,
        blocks.take(counter, emit_repeated_hashes, counts_df),
    )


class _Windows:
    """The start offset, hash and document id of every word window in a block."""

    def __init__(self, block: Block, width: int):
        self.width = width
        self.words = split_words(block.texts)
        self.starts = window_starts(self.words.offsets, width)
        self.hashes = rolling_hashes(self.words.hashes(), width)[self.starts]
        self.doc_ids = block.doc_ids.repeat(
            np.diff(self.starts.searchsorted(self.words.offsets))
        )

    def without(self, remove_mask: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
        """Return the result columns after removing the windows flagged in ``remove_mask``."""
        words = self.words
        starts = self.starts[remove_mask]
        starts, ends = merge_intervals(starts, starts + self.width, words.offsets)
        kept_words = words.vocabulary.take(
            words.codes[mask_outside_intervals(starts, ends, len(words.codes))]
        )
        kept_offsets = offsets_after_removal(starts, ends, words.offsets)
        return {
            "n_words": np.diff(words.offsets),
            "n_removed": np.diff(words.offsets - kept_offsets),
            "spans": to_span_column(starts, ends, words.offsets),
            "kept": pc.binary_join(
                list_column(kept_words.cast(pa.string()), kept_offsets), " "
            ),
        }
