"""Exact round-trip tests for tokenization and sequence packing."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitchlake.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_documents,
    explode_sequence_pieces,
)
from pitchlake.llm.queries import default_tokenizer_path, packed_pieces
from pitchlake.llm.tokenizing import Encoder
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import get_physical_plan, rows

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "\u2003",
    "\x85",
    "\x1c",
    "'s",
    "a",
    "7",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "x" * 300]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = (
        Path(default_tokenizer_path())
        .with_name(request.param)
        .read_text(encoding="utf-8")
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        )
    )
)
def test_batch_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@given(st.lists(st.integers(1, 10), max_size=60))
def test_placement_minimizes_sum_of_squares(sizes):
    packer, level_counts = SumOfSquaresPacker(10), Counter()

    def simulate_placement(level: int, size: int) -> Counter:
        return level_counts + Counter([level + size]) - Counter([level, 10])

    for size in sizes:
        candidates = [level for level in [0, *level_counts] if level + size <= 10]
        costs = {
            level: sum(n * n for n in simulate_placement(level, size).values())
            for level in candidates
        }
        best_level = min(sorted(candidates, reverse=True), key=costs.get)
        assert packer.best_level(size) == best_level
        full_sequences = list(packer.place(Piece(0, 0, size, size, bytes(4 * size))))
        assert len(full_sequences) == (best_level + size == 10)
        level_counts = simulate_placement(best_level, size)


@pytest.mark.parametrize("max_open", [4096, 3])
def test_packed_documents_round_trip(spark, max_open):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    texts = [
        None,
        "",
        generate_text(rng, 20_000),
        *(generate_text(rng, rng.randrange(90)) for _ in range(300)),
    ]
    docs = documents(spark, enumerate(texts)).coalesce(1)
    sequences = pack_documents(
        docs, default_tokenizer_path(), 100, end_id=7, max_open=max_open
    )
    assert "Exchange" not in get_physical_plan(sequences)

    restored = defaultdict(list)
    sequence_positions = defaultdict(list)
    for doc_id, start, length, total, offset, sequence_id, ids in rows(
        explode_sequence_pieces(sequences)
    ):
        assert start == len(restored[doc_id, total])
        restored[doc_id, total] += np.frombuffer(ids, "<u4").tolist()
        sequence_positions[sequence_id] += range(offset, offset + length)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert restored == {(doc_id, len(ids)): ids for doc_id, ids in enumerate(expected)}
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in sequence_positions.values()
    )
    assert set(sorted(map(len, sequence_positions.values()))[1:]) == {100}


@pytest.mark.parametrize(("empty_documents", "stored_ids"), [(3, 1024), (4, 4)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, empty_documents, stored_ids
):
    docs = documents(spark, [(None, None)] * empty_documents).coalesce(1)
    packed = rows(pack_documents(docs, default_tokenizer_path()), "n_tokens", "ids")
    assert packed == [(empty_documents, bytes(4 * stored_ids))]


def test_packing_handles_edge_case_rows_and_empty_table(spark):
    pieces = explode_sequence_pieces(
        pack_documents(documents(spark, EDGE_CASE_ROWS), default_tokenizer_path())
    )
    packed = rows(pieces.filter("start = 0"), "doc_id")
    assert Counter(packed) == Counter(row[:1] for row in EDGE_CASE_ROWS)
    assert rows(pack_documents(documents(spark, []), default_tokenizer_path())) == []


def test_shuffled_documents_are_packed_in_id_order(spark, tmp_path):
    doc_ids = random.Random(0).sample(range(200), 200)
    source = pa.table({"doc_id": doc_ids, "text": ["a"] * 200})
    pq.write_table(source, tmp_path / "documents.parquet")
    packed = rows(
        packed_pieces(spark, str(tmp_path)), "sequence_id", "offset", "doc_id"
    )
    assert len(packed) == 200 and packed == sorted(
        packed, key=lambda row: (row[0], row[2])
    )
