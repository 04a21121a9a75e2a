"""Pack tokenized documents into fixed-length training sequences.

Uses the online Sum-of-Squares bin packing algorithm of Csirik, Johnson, Kenyon, Orlin, Shor and
Weber, "On the Sum-of-Squares Algorithm for Bin Packing" (2006).
"""

from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import count, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, make_valid_utf8, substring

from pitchlake.llm.arrays import list_column, lengths_to_offsets
from pitchlake.llm.tokenizing import TOKEN_TYPE, Encoder
from pitchlake.llm.words import slice_by_bytes

PACKING_ORDER = ("doc_id", "text")

_ID_BYTES = TOKEN_TYPE.itemsize
_ENCODE_BYTES = 4 * 2**20
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary,"
    f" pieces array<struct<{', '.join(f'{name}: bigint' for name in _PIECE_FIELDS)}>>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = 1024,
    end_id: int = 0,
    max_open: int = 4096,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the token ids into sequences.

    A document fills as many whole sequences as it can, and its remainder is placed as one piece.
    Partitions are packed independently, so there is no shuffle. At the end of a partition, or once
    ``max_open`` sequences are open, the emptiest are split to fill the fullest, so only a
    partition's last sequence can be short. That sequence is zero-padded to ``length``, unless its
    length is already a power of two.

    The output depends on row order within each partition. To make task retries deterministic, pass
    a stored table, or sort shuffled rows by ``PACKING_ORDER`` within partitions.

    Returns one row per sequence with ``sequence_id``, ``n_tokens`` (excluding padding), ``ids`` as
    little-endian 32-bit integers, and ``pieces``; see :func:`explode_sequence_pieces`.

    A null or empty text yields only ``end_id``, and texts are never truncated. Every row is packed,
    including those with a null or duplicate id. Placement ties go to the fullest sequence. Other
    columns are ignored, and empty input returns no sequences.
    """
    if length < 1 or max_open < 2:
        raise ValueError("length must be positive and max_open at least 2")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    pack_partition = partial(
        _pack_batches,
        definition=definition,
        length=length,
        end_id=end_id,
        max_open=max_open,
    )
    input_df = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    return input_df.mapInArrow(pack_partition, _SEQUENCE_SCHEMA)


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per document piece.

    A piece covers ``length`` tokens from position ``start`` of document ``doc_id``, which has
    ``doc_tokens`` tokens in total. It is stored at ``offset`` in sequence ``sequence_id``, and
    ``ids`` holds that slice of the sequence.
    """
    pieces = sequences.select(inline("pieces"), "sequence_id", "ids")
    start_byte = col("offset") * _ID_BYTES + 1
    n_bytes = col("length") * _ID_BYTES
    return pieces.withColumn(
        "ids", substring("ids", start_byte.cast("int"), n_bytes.cast("int"))
    )


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, end: int) -> "Piece":
        """Return the slice of this piece from token ``start`` to ``end`` (exclusive)."""
        ids = self.ids[start * _ID_BYTES : end * _ID_BYTES]
        return Piece(
            self.doc_id, self.start + start, len(ids) // _ID_BYTES, self.doc_tokens, ids
        )


class SumOfSquaresPacker:
    """Online bin packer that minimizes the sum of squared open-sequence counts per fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece no longer than ``capacity``, and yield its sequence if it becomes full."""
        level = self.best_level(piece.length)
        sequence = self._windows[level].pop() if level else []
        self.levels[level] -= level > 0
        sequence.append(piece)
        yield from self._store(sequence, level + piece.length)

    def best_level(self, size: int) -> int:
        """Return the best fill level at which to add ``size`` tokens; 0 opens a new sequence."""
        max_level = self.capacity - size
        if not max_level:
            return 0
        open_counts = self.levels[: max_level + 1]
        cost_deltas = 2 * (self.levels[size:] - open_counts + 1)
        # Empty and full sequences are excluded from the sum of squares.
        cost_deltas[0] -= 1
        cost_deltas[max_level] -= 1
        cost_deltas[1:][open_counts[1:] == 0] = np.iinfo(np.int64).max
        return max_level - int(cost_deltas[::-1].argmin())

    def consolidate(self) -> Iterator[list[Piece]]:
        """Fill the fullest sequences from the emptiest and yield them. At most one stays open."""
        pending, donor_pieces = deque(self.release()), []
        while pending or donor_pieces:
            sequence = pending.pop() if pending else []
            level = sum(piece.length for piece in sequence)
            while level < self.capacity and (donor_pieces or pending):
                donor_pieces = donor_pieces or pending.popleft()
                piece, free_space = donor_pieces.pop(), self.capacity - level
                if piece.length > free_space:
                    donor_pieces.append(piece.part(free_space, piece.length))
                sequence.append(piece.part(0, free_space))
                level += sequence[-1].length
            yield from self._store(sequence, level)

    def release(self) -> list[list[Piece]]:
        """Remove and return all open sequences, in ascending order of fill level."""
        sequences = [sequence for level in self._windows for sequence in level]
        self._windows = [[] for _ in self._windows]
        self.levels[:] = 0
        return sequences

    def _store(self, sequence: list[Piece], level: int) -> Iterator[list[Piece]]:
        if level == self.capacity:
            yield sequence
        else:
            self._windows[level].append(sequence)
            self.levels[level] += 1


def _pack_batches(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    length: int,
    end_id: int,
    max_open: int,
) -> Iterator[pa.RecordBatch]:
    packer = SumOfSquaresPacker(length)
    sequence_ids = count(TaskContext.get().partitionId() << 32)
    for documents in _tokenize_batches(batches, definition, end_id):
        full_sequences = []
        for document in documents:
            for start in range(0, document.length, length):
                full_sequences += packer.place(document.part(start, start + length))
            if packer.levels.sum() >= max_open:
                full_sequences += packer.consolidate()
        yield _build_sequence_batch(full_sequences, sequence_ids, length)
    yield _build_sequence_batch(
        [*packer.consolidate(), *packer.release()], sequence_ids, length
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[list[Piece]]:
    """Tokenize a few megabytes of text at a time, yielding lists with one piece per document."""
    encoder = None
    end_token = np.array([end_id], TOKEN_TYPE).tobytes()
    for batch in batches:
        encoder = encoder or Encoder(definition)
        for row_slice in slice_by_bytes(batch["text"], _ENCODE_BYTES):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            doc_ids = batch["doc_id"][row_slice].to_pylist()
            yield [
                Piece(
                    doc_id,
                    0,
                    len(token_ids) + 1,
                    len(token_ids) + 1,
                    token_ids.tobytes() + end_token,
                )
                for doc_id, token_ids in zip(
                    doc_ids, np.split(ids, offsets[1:-1]), strict=True
                )
            ]


def _build_sequence_batch(
    sequences: list[list[Piece]], sequence_ids: Iterator[int], length: int
) -> pa.RecordBatch:
    pieces = [piece for sequence in sequences for piece in sequence]
    piece_offsets = lengths_to_offsets(np.fromiter(map(len, sequences), np.int64))
    fields = {
        name: pa.array([getattr(piece, name) for piece in pieces], pa.int64())
        for name in _PIECE_FIELDS[:-1]
    }
    token_offsets = lengths_to_offsets(fields["length"].to_numpy())
    sequence_offsets = token_offsets[piece_offsets]
    fields["offset"] = token_offsets[:-1] - sequence_offsets[:-1].repeat(
        np.diff(piece_offsets)
    )
    unpadded = (b"".join(piece.ids for piece in sequence) for sequence in sequences)
    padded = [
        ids if len(ids).bit_count() == 1 else ids.ljust(length * _ID_BYTES, b"\0")
        for ids in unpadded
    ]
    piece_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.record_batch(
        {
            "sequence_id": pa.array(islice(sequence_ids, len(sequences)), pa.int64()),
            "n_tokens": np.diff(sequence_offsets),
            "ids": pa.array(padded, pa.binary()),
            "pieces": list_column(piece_structs, piece_offsets),
        }
    )
