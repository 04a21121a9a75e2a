"""Exact Jaccard similarity between documents, based on word shingles.

Candidates are found by prefix filtering: with shingles sorted by ascending corpus frequency, two
similar sets must share a prefix shingle, which prunes most documents. Each prefix shingle maps to
a *bucket* (the ``home`` column), keyed by the smallest id of a document that has the shingle in its
index prefix. Sets are only compared within their buckets, using :mod:`pitchlake.llm.skip_join`.
Buckets too large for one task are split into cells.

Text is split on ASCII whitespace and A to Z are lowercased. A text with fewer words than the
shingle width yields one shingle; a null or blank text yields none and matches nothing. Texts are
never truncated. Shingles and whole sets are represented by 64-bit hashes. The similarity threshold
is inclusive. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the
greatest text. Other columns are ignored, and empty input returns no rows.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_min,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from pitchlake.llm.arrays import (
    to_binary_column,
    flatten_bytes,
    list_column,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_offsets,
    rolling_hashes,
    window_starts,
)
from pitchlake.llm.blocks import NO_DOC_ID, Block, DocumentBlocks, Repeats
from pitchlake.llm.shards import rebatch_by_key
from pitchlake.llm.skip_join import TokenSets, Threshold, find_similar_sets
from pitchlake.llm.words import split_words
from pitchlake.operators.components import connected_components
from pitchlake.operators.joins import join_summary, force_sort_merge_join
from pitchlake.operators.staging import checkpoint, materialize, temporary_stages

SETS_PER_CELL = 512

_SHINGLES_PER_SET = 1024
_NUM_PIVOTS = 4
_READ_BYTES = 4 * 2**20
_SHINGLE_SET_SCHEMA = "doc_id bigint, n_shingles bigint, copy_of bigint, homes array<bigint>, shingles binary"


def group_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.75,
    cell_sets: int = SETS_PER_CELL,
    block_bytes: int | None = None,
) -> DataFrame:
    """Group documents into connected components of pairs with at least the given ``similarity``.

    Returns one row per document with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id in its component. See the module docstring for null, empty, long and duplicate rows.
    ``cell_sets`` limits how many sets are joined at once and does not affect the result.

    The first pass joins each set within one of its buckets. The second pass revisits a bucket only
    for the sets outside its largest component, so runtime is linear in the size of a large cluster
    of near-duplicates.
    """
    threshold = Threshold.of(similarity)
    find_edges = partial(
        _join_cells,
        threshold=threshold,
        work=_find_cell_roots,
        columns=["doc_id", "root"],
    )
    with temporary_stages():
        sets = materialize(
            _build_shingle_sets(DocumentBlocks(docs, block_bytes), width, threshold)
        )
        candidates = sets.filter(size("homes") > 0)
        initial_edges = materialize(
            find_edges(_build_initial_cells(candidates, cell_sets))
        )
        members = materialize(_find_disconnected_buckets(candidates, initial_edges))
        edges = initial_edges.union(
            find_edges(_build_paired_cells(candidates, members, cell_sets))
        )
        roots = connected_components(edges).toDF("copy_of", "root")
        return checkpoint(
            join_summary(sets, roots, ["copy_of"], "left").select(
                "doc_id",
                "n_shingles",
                coalesce("root", "copy_of").alias("component_id"),
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.75,
    cell_sets: int = SETS_PER_CELL,
    block_bytes: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Find all pairs of distinct shingle sets with at least the given ``similarity``.

    Each set is represented by its canonical document, the one with the smallest id. The first
    DataFrame holds the pairs, as ``doc_id`` < ``other_id`` with their ``overlap`` in shingles. The
    second maps every ``doc_id`` to its ``n_shingles`` and its canonical document, ``copy_of``.
    See the module docstring for null, empty, long and duplicate rows.

    A cluster of n near-duplicates yields about n * n / 2 pairs; to deduplicate, use
    :func:`group_near_duplicates` instead.
    """
    threshold = Threshold.of(similarity)
    sets = materialize(
        _build_shingle_sets(DocumentBlocks(docs, block_bytes), width, threshold)
    )
    candidates = sets.filter(size("homes") > 0)
    cells = _build_paired_cells(
        candidates,
        _explode_buckets(candidates).withColumn("stray", lit(True)),
        cell_sets,
    )
    pairs = _join_cells(
        cells, threshold, _find_cell_pairs, ["doc_id", "other_id", "overlap"]
    )
    return pairs.distinct(), sets.select("doc_id", "n_shingles", "copy_of")


def _build_shingle_sets(
    blocks: DocumentBlocks, width: int, threshold: Threshold
) -> DataFrame:
    """Compute each document's set size, canonical document and buckets.

    Shared shingles are only stored for canonical documents that have at least one bucket.
    """
    if width < 1:
        raise ValueError("width must be positive")
    shingle_counter = blocks.sieve
    prefix_counter = blocks.census

    def emit_shingles(block: Block) -> pa.Table:
        return shingle_counter.report(block, _hash_shingles(block.texts, width).tokens)

    def emit_prefixes(block: Block, block_stats: pa.Table) -> pa.Table:
        full_sets = _hash_shingles(block.texts, width)
        sets = _sort_shared_shingles(
            full_sets, shingle_counter.read(block_stats), threshold
        )
        set_indices = sets.owners()
        positions = sets.positions()
        in_probe_prefix = positions < threshold.probe_prefix(sets.sizes)[set_indices]
        in_index_prefix = positions < threshold.index_prefix(sets.sizes)[set_indices]
        indexed_doc_ids = np.where(
            in_index_prefix, block.doc_ids[set_indices], NO_DOC_ID
        )[in_probe_prefix]
        keys = np.append(sets.tokens[in_probe_prefix], _hash_sets(full_sets))
        return prefix_counter.report(
            block, keys, np.append(indexed_doc_ids, block.doc_ids)
        )

    def build_set_table(block: Block, block_stats: pa.Table) -> pa.Table:
        full_sets = _hash_shingles(block.texts, width)
        key_stats = prefix_counter.read(block_stats)
        copy_of = np.minimum(
            key_stats.least_holder(_hash_sets(full_sets)), block.doc_ids
        )
        copy_of = np.where(full_sets.sizes > 0, copy_of, block.doc_ids)
        sets = _sort_shared_shingles(
            full_sets, shingle_counter.read(block_stats), threshold
        )
        buckets, bucket_offsets = _assign_prefix_buckets(
            sets, copy_of == block.doc_ids, key_stats, threshold
        )
        has_bucket = np.diff(bucket_offsets) > 0
        offsets = lengths_to_offsets(np.diff(sets.offsets) * has_bucket)
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_shingles": sets.sizes,
                "copy_of": copy_of,
                "homes": list_column(buckets, bucket_offsets),
                "shingles": to_binary_column(
                    sets.tokens[has_bucket[sets.owners()]], offsets
                ),
            }
        )

    counts = blocks.take(shingle_counter, emit_shingles)
    return blocks.apply(
        build_set_table,
        _SHINGLE_SET_SCHEMA,
        counts.union(blocks.take(prefix_counter, emit_prefixes, counts)),
    )


def _hash_shingles(texts: pa.Array, width: int) -> TokenSets:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    padding = np.maximum(width - lengths, 0) * (lengths > 0)
    word_hashes = np.insert(words.hashes(), words.offsets[1:].repeat(padding), 0)
    hashes = rolling_hashes(word_hashes, width)[
        window_starts(lengths_to_offsets(lengths + padding), width)
    ]
    offsets = lengths_to_offsets(np.maximum(lengths + padding - width + 1, 0))
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_indices = find_run_offsets(hashes, offsets_to_row_indices(offsets))[:-1]
    offsets = distinct_indices.searchsorted(offsets)
    return TokenSets(np.diff(offsets), hashes[distinct_indices], offsets)


def _hash_sets(sets: TokenSets) -> np.ndarray:
    """Return an order-independent hash of each set."""
    prefix_sums = np.append(np.uint64(0), mix64(sets.tokens).cumsum())
    return np.diff(prefix_sums[sets.offsets])


def _sort_shared_shingles(
    sets: TokenSets, shingle_stats: Repeats, threshold: Threshold
) -> TokenSets:
    """Keep shared shingles, rarest first. Sets with too few to meet the threshold keep none."""
    counts = shingle_stats.count(sets.tokens)
    shared = np.flatnonzero(counts > 1)
    n_shared = np.diff(shared.searchsorted(sets.offsets))
    can_match = n_shared >= threshold.smallest_partner(sets.sizes)
    shared = shared[can_match.repeat(n_shared)]
    offsets = lengths_to_offsets(n_shared * can_match)
    order = np.argsort(
        offsets_to_row_indices(offsets) << 32 | counts[shared], kind="stable"
    )
    return TokenSets(sets.sizes, sets.tokens[shared[order]], offsets)


def _assign_prefix_buckets(
    sets: TokenSets, is_canonical: np.ndarray, key_stats: Repeats, threshold: Threshold
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct buckets of each canonical set's probe prefix, as values and offsets."""
    set_indices = sets.owners()
    in_probe_prefix = (
        sets.positions()
        < (threshold.probe_prefix(sets.sizes) * is_canonical)[set_indices]
    )
    buckets = key_stats.least_holder(sets.tokens[in_probe_prefix])
    set_indices = set_indices[in_probe_prefix][buckets != NO_DOC_ID]
    buckets = buckets[buckets != NO_DOC_ID]
    order = np.lexsort((buckets, set_indices))
    distinct_indices = order[find_run_offsets(set_indices[order], buckets[order])[:-1]]
    return buckets[distinct_indices], set_indices[distinct_indices].searchsorted(
        np.arange(len(sets.offsets))
    )


def _count_chunks(cell_sets: int, condition: Column) -> Column:
    """Build an aggregate for the number of chunks needed by the sets matching ``condition``.

    Large sets are weighted by size, so one can count as several.
    """
    weight = greatest(col("n_shingles") / _SHINGLES_PER_SET, lit(1))
    return least(ceil(F.sum(when(condition, weight)) / cell_sets), count_if(condition))


def _assign_chunk(n_chunks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_chunks)


def _build_initial_cells(sets: DataFrame, cell_sets: int) -> DataFrame:
    """Assign each set to one chunk of its lowest-id bucket.

    A few pivot sets are replicated to every chunk of the bucket to connect the chunks.
    """
    sets = sets.withColumn("home", array_min("homes"))
    strata = (
        _assign_chunk(lit(_NUM_PIVOTS)) == stratum for stratum in range(_NUM_PIVOTS)
    )
    bucket_stats = sets.groupBy("home").agg(
        _count_chunks(cell_sets, lit(True)).alias("chunks"),
        array(*(F.min(when(in_stratum, col("doc_id"))) for in_stratum in strata)).alias(
            "pivots"
        ),
        count("*").alias("members"),
    )
    is_pivot = array_contains(array_compact("pivots"), col("doc_id"))
    all_chunks = sequence(lit(0), col("chunks") - 1)
    chunk_ids = when(is_pivot, all_chunks).otherwise(
        array(_assign_chunk(col("chunks")))
    )
    sets_with_stats = join_summary(sets, bucket_stats.filter("members > 1"), ["home"])
    return sets_with_stats.withColumn("pivot", is_pivot).withColumn(
        "part", explode(chunk_ids)
    )


def _explode_buckets(sets: DataFrame) -> DataFrame:
    return sets.drop("shingles").withColumn("home", explode("homes"))


def _find_disconnected_buckets(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the members of buckets that still span several components.

    ``stray`` flags the members outside their bucket's largest component.
    """
    roots = edges.groupBy("doc_id").agg(F.min("root").alias("root"))
    labelled = sets.join(roots, "doc_id", "left").withColumn(
        "root", coalesce("root", "doc_id")
    )
    members = _explode_buckets(labelled)
    largest_components = (
        members.groupBy("home", "root")
        .count()
        .groupBy("home")
        .agg(
            F.max(struct("count", "root"))["root"].alias("core"),
            count("*").alias("pieces"),
        )
    )
    return join_summary(
        members,
        force_sort_merge_join(largest_components.filter("pieces > 1")),
        ["home"],
    ).select(
        "home", "doc_id", "n_shingles", (col("root") != col("core")).alias("stray")
    )


def _build_paired_cells(
    sets: DataFrame, members: DataFrame, cell_sets: int
) -> DataFrame:
    """Build a grid of cells per bucket, crossing ``stray`` chunks with chunks of all members."""
    grids = members.groupBy("home").agg(
        _count_chunks(cell_sets, col("stray")).alias("rows"),
        _count_chunks(cell_sets, lit(True)).alias("columns"),
    )
    n_rows, n_cols = col("rows"), col("columns")
    column_cells = sequence(_assign_chunk(n_cols), n_rows * n_cols - 1, n_cols)
    row_cells = sequence(
        _assign_chunk(n_rows) * n_cols, (_assign_chunk(n_rows) + 1) * n_cols - 1
    )
    cell_indices = when(col("stray"), array_union(column_cells, row_cells)).otherwise(
        column_cells
    )
    assignments = join_summary(members, force_sort_merge_join(grids), ["home"]).select(
        "home", explode(cell_indices).alias("part"), "doc_id", lit(False).alias("pivot")
    )
    return sets.select("doc_id", "n_shingles", "shingles").join(
        force_sort_merge_join(assignments), "doc_id"
    )


def _join_cells(
    cells: DataFrame,
    threshold: Threshold,
    work: Callable[..., np.ndarray],
    columns: list[str],
) -> DataFrame:
    """Apply ``work`` to each cell's sets, in ascending size, to produce rows of ``columns``."""
    sort_cols = ["cell", "n_shingles", "doc_id"]

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "cell", "shingles", _READ_BYTES):
            cell_ids, sizes, doc_ids, is_pivot = (
                table[name].to_numpy() for name in [*sort_cols, "pivot"]
            )
            data, offsets = flatten_bytes(table["shingles"])
            tokens = data.view(np.uint64)
            offsets = offsets // 8
            results = []
            for start, end in pairwise(find_run_offsets(cell_ids).tolist()):
                set_offsets = offsets[start : end + 1]
                sets = TokenSets(
                    sizes[start:end],
                    tokens[set_offsets[0] : set_offsets[-1]],
                    set_offsets - set_offsets[0],
                )
                results.append(
                    work(sets, doc_ids[start:end], is_pivot[start:end], threshold)
                )
            yield pa.record_batch(list(np.concatenate(results).T), columns)

    return (
        cells.withColumn("cell", xxhash64("home", "part"))
        .select(*sort_cols, "pivot", "shingles")
        .repartition("cell")
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(join_partition, ", ".join(f"{name} bigint" for name in columns))
    )


def _find_cell_roots(
    sets: TokenSets, doc_ids: np.ndarray, is_pivot: np.ndarray, threshold: Threshold
) -> np.ndarray:
    """Return an edge from each non-root set to the root of its component within the cell.

    The root is the component's smallest pivot id, or its smallest id if it has no pivot.
    """
    root_order = np.lexsort((doc_ids, ~is_pivot))
    labels = root_order.argsort()
    for probe, matches, _ in find_similar_sets(sets, threshold):
        merge_mask = np.zeros(len(labels), bool)
        merge_mask[labels[matches]] = merge_mask[labels[probe]] = True
        labels[merge_mask[labels]] = merge_mask.argmax()
    roots = doc_ids[root_order[labels]]
    return np.column_stack([doc_ids, roots])[doc_ids != roots]


def _find_cell_pairs(
    sets: TokenSets, doc_ids: np.ndarray, _: np.ndarray, threshold: Threshold
) -> np.ndarray:
    pairs = [np.empty((0, 3), np.int64)]
    for probe, matches, overlaps in find_similar_sets(sets, threshold):
        pair_ids = doc_ids[probe], doc_ids[matches]
        pairs.append(
            np.column_stack([np.minimum(*pair_ids), np.maximum(*pair_ids), overlaps])
        )
    return np.concatenate(pairs)
