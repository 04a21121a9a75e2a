"""Detection of documents that contain benchmark items, even with their sentences reordered.

A *seed* is the hash of a word n-gram of the minimum match length. A bounded-size Bloom filter of
the items' seeds selects the excerpts of each document that could be part of a match. The excerpts
are joined to the items by seed, and each candidate pair is scored with greedy string tiling.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lit,
    make_valid_utf8,
    posexplode,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from pitchlake.llm.arrays import (
    list_column,
    merge_intervals,
    concat_ranges,
    offsets_to_row_indices,
    rolling_hashes,
    rolling_min,
    window_starts,
)
from pitchlake.llm.tiling import greedy_string_tiling
from pitchlake.llm.words import split_normalized_words, slice_by_bytes
from pitchlake.operators.joins import (
    broadcast_if_small,
    join_summary,
    force_sort_merge_join,
)
from pitchlake.operators.staging import (
    checkpoint,
    materialize,
    spread,
    temporary_stages,
)

_FILTER_BITS_PER_SEED = 512
_MAX_FILTER_BITS = 2**27
_PROBE_SHIFTS = (0, 32)

_EXCERPT_SCHEMA = (
    "id bigint, positions array<bigint>, words array<bigint>, seeds array<bigint>"
)
_TILE_ARROW_TYPE = pa.struct(
    {"item_start": pa.int64(), "doc_start": pa.int64(), "length": pa.int64()}
)
_TILES_TYPE = "array<struct<item_start: bigint, doc_start: bigint, length: bigint>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Flag documents that cover at least ``min_coverage`` of a ``benchmark`` item (item_id, text).

    Coverage is the fraction of the item's words that lie in tiles: non-overlapping runs of at least
    ``min_match`` words that it shares with the document, in any order. Words are case-insensitive
    runs of letters and digits.

    Returns one row per document with ``doc_id``, ``contaminated`` and the number of matched items,
    ``n_items``. ``item_id``, ``coverage`` and ``tiles`` (measured in words) describe the item with
    the highest coverage, with ties broken by smallest id. For a clean document they are null, 0 and
    null.

    Texts that are null or shorter than ``min_match`` match nothing, and long texts are never
    truncated. Items are deduplicated by text, with or without an id. Documents with a null id are
    dropped, and for duplicate ids the most contaminated row is reported. Other columns are ignored.
    An empty benchmark leaves all documents clean, and an empty corpus returns no rows.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    docs = docs.select(col("doc_id").cast("bigint"), "text").dropna(subset="doc_id")
    distinct_items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    with temporary_stages():
        items = materialize(
            _build_excerpts(distinct_items, "item_id", min_match).withColumn(
                "item", xxhash64("id", "words")
            )
        )
        excerpts = materialize(
            _build_excerpts(docs, "doc_id", min_match, _build_seed_filter(items))
        )
        candidate_seeds = materialize(
            _select_candidate_seeds(items, min_match, min_coverage)
        )
        candidate_pairs = (
            excerpts.select("id", explode(array_distinct("seeds")).alias("seed"))
            .join(broadcast_if_small(candidate_seeds), "seed")
            .select("id", "item")
            .distinct()
        )
        patterns = items.selectExpr("item", "id AS item_id", "words AS pattern")
        scored_pairs = (
            spread(
                join_summary(
                    excerpts.drop("seeds"),
                    force_sort_merge_join(candidate_pairs),
                    ["id"],
                )
            )
            .join(broadcast_if_small(patterns), "item")
            .mapInArrow(
                partial(_tile_batches, min_match=min_match),
                f"doc_id bigint, item bigint, item_id bigint, coverage double, tiles {_TILES_TYPE}",
            )
        )
        best_match = F.min(
            struct((-col("coverage")).alias("order"), "item_id", "coverage", "tiles")
        )
        contaminated_docs = checkpoint(
            scored_pairs.filter(col("coverage") >= min_coverage)
            .groupBy("doc_id")
            .agg(count_distinct("item").alias("n_items"), best_match.alias("best"))
        )
    return (
        docs.select("doc_id")
        .distinct()
        .join(force_sort_merge_join(contaminated_docs), "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("best").alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            coalesce("best.coverage", lit(0.0)).alias("coverage"),
            "best.tiles",
        )
    )


def _build_excerpts(
    df: DataFrame, id_column: str, width: int, seed_filter: np.ndarray | None = None
) -> DataFrame:
    """Extract each text's seeds that pass the filter, and the words that they cover.

    Texts with no such seeds are dropped.
    """

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                yield _extract_batch_excerpts(batch[row_slice], width, seed_filter)

    texts = df.select(col(id_column).cast("bigint"), make_valid_utf8("text"))
    return texts.toDF("id", "text").mapInArrow(extract_excerpts, _EXCERPT_SCHEMA)


def _extract_batch_excerpts(
    batch: pa.RecordBatch, width: int, seed_filter: np.ndarray | None
) -> pa.RecordBatch:
    words = split_normalized_words(batch["text"])
    hashes = words.hashes()
    starts = window_starts(words.offsets, width)
    seeds = rolling_hashes(hashes, width)[starts].view(np.int64)
    for shift in () if seed_filter is None else _PROBE_SHIFTS:
        bit_indices = (seeds >> shift) & (64 * len(seed_filter) - 1)
        is_set = (seed_filter[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
        starts, seeds = starts[is_set], seeds[is_set]
    span_starts, span_ends = merge_intervals(starts, starts + width, words.offsets)
    word_indices = concat_ranges(span_starts, span_ends - span_starts)
    offsets = word_indices.searchsorted(words.offsets)
    excerpts = {
        "id": batch["id"],
        "positions": list_column(
            word_indices - words.offsets[offsets_to_row_indices(offsets)], offsets
        ),
        "words": list_column(hashes[word_indices].view(np.int64), offsets),
        "seeds": list_column(seeds, starts.searchsorted(words.offsets)),
    }
    return pa.record_batch(excerpts).filter(np.diff(offsets) > 0)


def _build_seed_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the items' seeds, capped at 16 MB.

    Beyond the cap, a larger benchmark only lets more false positives into the join.
    """
    seeds = items.select(explode("seeds").alias("seed"))
    num_bits = min(
        _FILTER_BITS_PER_SEED << seeds.count().bit_length(), _MAX_FILTER_BITS
    )
    probes = (
        shiftright("seed", shift).bitwiseAND(num_bits - 1) for shift in _PROBE_SHIFTS
    )
    nonzero_cells = (
        seeds.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("cell"))
        .agg(bit_or(expr("shiftleft(1L, CAST(bit & 63 AS INT))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitset


def _select_candidate_seeds(
    items: DataFrame, width: int, min_coverage: float
) -> DataFrame:
    """Select seeds per item such that any document reaching ``min_coverage`` has at least one.

    The most frequent seeds, such as a question's boilerplate prefix, are pruned as long as they
    cannot reach the coverage threshold together. Each would otherwise pair every document that
    contains it with every item that contains it.
    """

    def prune_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            selected_seeds = []
            for seeds_by_frequency in batch["seeds"]:
                _, positions, seeds = (
                    field.to_numpy() for field in seeds_by_frequency.values.flatten()
                )
                ranks = np.pad(
                    positions.argsort(), width - 1, constant_values=len(seeds)
                )
                min_covering_ranks = np.sort(rolling_min(ranks, width))
                required_words = math.ceil(
                    min_coverage * len(min_covering_ranks) - 1e-9
                )
                selected_seeds.append(
                    np.unique(seeds[min_covering_ranks[max(required_words, 1) - 1] :])
                )
            yield batch.set_column(
                1, "seeds", pa.array(selected_seeds, pa.list_(pa.int64()))
            )

    seeds = items.select("item", posexplode("seeds").alias("position", "seed"))
    seed_rarity = seeds.groupBy("seed").agg((-count("*")).alias("rarity"))
    return (
        join_summary(seeds, force_sort_merge_join(seed_rarity), ["seed"])
        .groupBy("item")
        .agg(
            sort_array(collect_list(struct("rarity", "position", "seed"))).alias(
                "seeds"
            )
        )
        .mapInArrow(prune_seeds, "item bigint, seeds array<bigint>")
        .select("item", explode("seeds").alias("seed"))
    )


def _tile_batches(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coverages, tilings = [], []
        for row in zip(
            batch["pattern"], batch["words"], batch["positions"], strict=True
        ):
            pattern, words, positions = (cell.values.to_numpy() for cell in row)
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            text = np.insert(words.astype(object), gaps, None)
            positions = np.insert(positions, gaps, 0)
            tiles = sorted(
                greedy_string_tiling(pattern.tolist(), text.tolist(), min_match)
            )
            coverages.append(sum(tile.length for tile in tiles) / len(pattern))
            tilings.append(
                [
                    (item_start, positions[text_start], length)
                    for item_start, text_start, length in tiles
                ]
            )
        yield pa.record_batch(
            {
                "doc_id": batch["id"],
                "item": batch["item"],
                "item_id": batch["item_id"],
                "coverage": pa.array(coverages, pa.float64()),
                "tiles": pa.array(tilings, pa.list_(_TILE_ARROW_TYPE)),
            }
        )
