"""Corpus-wide counts of hashed keys, for operators that have many more keys than documents.

One row per word n-gram would be several times the size of the text. Instead, documents are
partitioned into blocks of a few megabytes. Each block pre-aggregates its keys and emits one packed
row of partial counts per hash bucket; each bucket merges these and returns totals only for the keys
that occur more than once. However frequent a key is, it has one entry per row of partial counts.

Block and bucket assignments depend only on hashes of the data, so task retries are deterministic.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from pitchlake.llm.arrays import (
    to_binary_column,
    to_contiguous,
    flatten_bytes,
    find_run_offsets,
)

MIN_BLOCK_BYTES = 2 * 2**20
MAX_BLOCK_BYTES = 32 * 2**20
NO_DOC_ID = np.iinfo(np.int64).max

_BLOCKS_PER_BUCKET = 3
_PARTIAL_COUNTS_SCHEMA = "tally string, bucket bigint, block bigint, codes binary, counts binary, holders binary"


@dataclass(frozen=True)
class Block:
    """The documents of one block, sorted by id."""

    number: int
    doc_ids: np.ndarray
    texts: pa.Array

    @classmethod
    def of(cls, rows: pa.Table) -> "Block":
        """Build a block, deduplicating rows by id and keeping the text that sorts last."""
        order = pc.sort_indices(
            rows, [("doc_id", "ascending"), ("text", "descending")]
        ).to_numpy()
        doc_ids = rows["doc_id"].to_numpy()
        unique_indices = order[find_run_offsets(doc_ids[order])[:-1]]
        return cls(
            rows["block"][0].as_py(),
            doc_ids[unique_indices],
            to_contiguous(rows["text"].take(unique_indices)),
        )


@dataclass(frozen=True)
class KeyCounter:
    """A distributed counter for uniformly distributed 64-bit keys.

    The approximate counter (``sieve``) shuffles only a key's bucket and low 32 bits. It overcounts
    fewer than 1% of keys and never undercounts, so it is a cheap prefilter for keys that occur
    once. The exact counter (``census``) shuffles full keys with an owner id (``holders``), and also
    finds each key's minimum owner id. With ``spare_first``, a key is omitted from the results for
    its minimum owner, unless it occurs more than once in that owner's block.
    """

    name: str
    buckets: int
    code_type: type
    spare_first: bool = False

    def report(
        self, block: Block, keys: np.ndarray, owners: np.ndarray | None = None
    ) -> pa.Table:
        """Pre-aggregate a block's keys into one row of partial counts per bucket."""
        keys = self.identify(keys)
        order = None if owners is None else keys.argsort()
        keys = np.sort(keys) if order is None else keys[order]
        run_offsets = find_run_offsets(keys)
        keys = keys[run_offsets[:-1]]
        min_owners = (
            None
            if order is None
            else np.minimum.reduceat(owners[order], run_offsets[:-1])
        )
        buckets = self._bucket(keys) if self.code_type is np.uint64 else keys >> 32
        offsets = find_run_offsets(buckets)
        blocks = np.full(len(offsets) - 1, block.number)
        return self._parcels(
            buckets[offsets[:-1]],
            blocks,
            offsets,
            keys,
            np.diff(run_offsets),
            min_owners,
        )

    def reply(self, partial_counts: pa.Table) -> pa.Table:
        """Merge one bucket's partial counts and return totals for each block's duplicate keys."""
        codes, counts, owners, offsets = self._unpack(partial_counts)
        order = codes.argsort()
        run_offsets = find_run_offsets(codes[order])
        key_indices = np.empty(len(codes), np.int32)
        key_indices[order] = np.repeat(
            np.arange(len(run_offsets) - 1, dtype=np.int32), np.diff(run_offsets)
        )
        totals = np.add.reduceat(counts[order], run_offsets[:-1], dtype=np.int64)
        should_emit = (totals > 1)[key_indices]
        min_owners = (
            np.minimum.reduceat(owners[order], run_offsets[:-1])[key_indices]
            if len(owners)
            else None
        )
        if self.spare_first:
            should_emit &= (owners > min_owners) | (counts > 1)
        duplicates = np.flatnonzero(should_emit)
        key_indices = key_indices[duplicates]
        offsets = duplicates.searchsorted(offsets)
        min_owners = None if min_owners is None else min_owners[duplicates]
        buckets = partial_counts["bucket"].to_numpy()
        blocks = partial_counts["block"].to_numpy()
        global_counts = self._parcels(
            buckets, blocks, offsets, codes[duplicates], totals[key_indices], min_owners
        )
        return global_counts.filter(np.diff(offsets) > 0)

    def read(self, global_counts: pa.Table) -> "Repeats":
        """Decode this counter's global counts for one block into a duplicate-key lookup."""
        global_counts = global_counts.filter(
            pc.equal(global_counts["tally"], self.name)
        )
        keys, counts, owners, offsets = self._unpack(global_counts)
        if self.code_type is not np.uint64:
            buckets = global_counts["bucket"].to_numpy().astype(np.uint64)
            keys = np.repeat(buckets << 32, np.diff(offsets)) | keys
        return Repeats(
            self, pa.array(keys), np.append(counts, 1), np.append(owners, NO_DOC_ID)
        )

    def identify(self, keys: np.ndarray) -> np.ndarray:
        """Reduce each key to the precision that this counter distinguishes."""
        if self.code_type is np.uint64:
            return keys
        return (self._bucket(keys) << 32) | (keys & 0xFFFFFFFF)

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 32) * self.buckets >> 32

    def _parcels(
        self,
        buckets: np.ndarray,
        blocks: np.ndarray,
        offsets: np.ndarray,
        keys: np.ndarray,
        counts: np.ndarray,
        owners: np.ndarray | None,
    ) -> pa.Table:
        counts = np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)
        null_owners = pa.nulls(len(buckets), pa.binary())
        return pa.table(
            {
                "tally": pa.repeat(self.name, len(buckets)),
                "bucket": buckets.astype(np.int64),
                "block": blocks,
                "codes": to_binary_column(keys.astype(self.code_type), offsets),
                "counts": to_binary_column(counts, offsets),
                "holders": (
                    null_owners if owners is None else to_binary_column(owners, offsets)
                ),
            }
        )

    def _unpack(self, packed_counts: pa.Table) -> tuple[np.ndarray, ...]:
        codes = flatten_bytes(packed_counts["codes"])[0].view(self.code_type)
        owners = flatten_bytes(packed_counts["holders"])[0].view(np.int64)
        counts, byte_offsets = flatten_bytes(packed_counts["counts"])
        return codes, counts.view(np.uint32), owners, byte_offsets // 4


@dataclass(frozen=True)
class Repeats:
    """Lookup of a block's duplicate keys.

    The last entries of ``counts`` and ``holders`` are the defaults for keys that occur once.
    """

    tally: KeyCounter
    keys: pa.Array
    counts: np.ndarray
    holders: np.ndarray

    def count(self, keys: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count of each key."""
        return self.counts[self._find(keys)]

    def least_holder(self, keys: np.ndarray) -> np.ndarray:
        """Return the minimum owner id of each duplicate key, or ``NO_DOC_ID`` for other keys."""
        return self.holders[self._find(keys)]

    def _find(self, keys: np.ndarray) -> np.ndarray:
        return (
            pc.index_in(pa.array(self.tally.identify(keys)), self.keys)
            .fill_null(-1)
            .to_numpy()
        )


class DocumentBlocks:
    """Documents hash-partitioned by id into blocks of about ``block_bytes``.

    Rows with a null id are dropped. All passes within one query plan reuse a single shuffle of the
    text. Task memory scales with the block size, or the longest document if that is larger.

    There is one row of partial counts per block and bucket, so each row holds fewer keys as the
    corpus grows. The default block size therefore scales with the square root of the corpus size,
    from 2 MB (up to 64 GB of text) to 32 MB (at 16 TB). That keeps about 30 word n-grams per row.
    """

    def __init__(self, docs: DataFrame, block_bytes: int | None = None):
        docs = docs.select(col("doc_id").cast("bigint"), "text").dropna(subset="doc_id")
        self.text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        target_bytes = math.isqrt(64 * self.text_bytes)
        block_bytes = block_bytes or min(
            max(target_bytes, MIN_BLOCK_BYTES), MAX_BLOCK_BYTES
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(math.ceil(self.text_bytes / block_bytes), parallelism)
        num_buckets = math.ceil(self.count / _BLOCKS_PER_BUCKET)
        self.sieve = KeyCounter("sieve", num_buckets, np.uint32)
        self.census = KeyCounter("census", num_buckets, np.uint64)
        self._rows = docs.withColumn("block", self.number_of("doc_id")).repartition(
            "block"
        )

    def number_of(self, id_column: str) -> Column:
        """Return the block number for each document id in ``id_column``."""
        return pmod(xxhash64(id_column), lit(self.count))

    def apply(
        self,
        work: Callable[..., pa.Table],
        schema: str,
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``work(block)`` on each block.

        If ``side_input`` is given, cogroup it on its ``block`` column and run
        ``work(block, side_rows)`` instead.
        """
        blocks = self._rows.select("*").groupBy("block")
        if side_input is None:
            return blocks.applyInArrow(lambda rows: work(Block.of(rows)), schema)
        cogrouped = blocks.cogroup(side_input.select("*").groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, side_rows: work(Block.of(rows), side_rows), schema
        )

    def take(
        self,
        counter: KeyCounter,
        count_block: Callable[..., pa.Table],
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Merge the partial counts from ``count_block`` into global counts of duplicate keys."""
        partial_counts = self.apply(count_block, _PARTIAL_COUNTS_SCHEMA, side_input)
        return partial_counts.groupBy("bucket").applyInArrow(
            lambda rows: counter.reply(rows), _PARTIAL_COUNTS_SCHEMA
        )
