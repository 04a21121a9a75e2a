"""Tests for greedy string tiling and benchmark contamination detection."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.llm.decontamination import find_contamination
from pitchlake.llm.tiling import greedy_string_tiling
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import rows, table

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_greedy_tiling(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern, text, tiles = [*pattern, None], [*text, None], []

    def match_length(pattern_pos: int, text_pos: int) -> int:
        pairs = enumerate(zip(pattern[pattern_pos:], text[text_pos:], strict=False))
        return next(
            offset for offset, (left, right) in pairs if left is None or left != right
        )

    while True:
        starts = [(i, j) for i in range(len(pattern)) for j in range(len(text))]
        pattern_pos, text_pos = max(starts, key=lambda start: match_length(*start))
        if (length := match_length(pattern_pos, text_pos)) < min_match:
            return tiles
        tiles.append((pattern_pos, text_pos, length))
        pattern[pattern_pos : pattern_pos + length] = text[
            text_pos : text_pos + length
        ] = [None] * length


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 1), max_size=24),
    st.lists(st.sampled_from([0, 0, 0, 1, 1, None]), max_size=30),
    st.integers(1, 5),
)
def test_tiling_matches_reference_implementation(pattern, text, min_match):
    assert greedy_string_tiling(pattern, text, min_match) == reference_greedy_tiling(
        pattern, text, min_match
    )


def test_detects_reordered_passages_and_ignores_fragments(spark):
    item = "one two three four five. six seven eight nine. ten eleven twelve thirteen fourteen x y"
    records = [
        (1, "Ten eleven twelve thirteen fourteen? So: ONE two three, four five"),
        (2, "one two three four five and again one two three four five"),
        (3, f"{generate_text(random.Random(0), 100_000)} {item}"),
        (4, "one two three four then six seven eight nine"),
        (4, None),
    ]
    benchmark = table(
        spark,
        BENCHMARK_SCHEMA,
        [(7, item), (8, item), (9, None), (10, ""), (11, "Solo")],
    )
    result = find_contamination(documents(spark, records + EDGE_CASE_ROWS), benchmark)
    actual = {row[0]: row[1:] for row in rows(result)}
    assert actual.pop(1) == (True, 1, 7, 10 / 16, ((0, 6, 5), (9, 0, 5)))
    assert actual.pop(3) == (True, 1, 7, 1.0, ((0, 100_000, 16),))
    assert actual.pop(4)[:4] == (True, 1, 7, 0.5)
    assert set(actual) == {
        2,
        *(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None),
    }
    assert set(actual.values()) == {(False, 0, None, 0.0, None)}


def test_matches_brute_force_pairwise_tiling(spark):
    rng = random.Random(3)
    prefix = generate_text(rng, 7)
    items = [f"{prefix} {generate_text(rng, rng.randrange(1, 20))}" for _ in range(15)]

    def sample_fragment() -> str:
        words = rng.choice(items).split()[rng.choice([0, 0, 3, 8]) :]
        return " ".join(words[: rng.randrange(3, 14)])

    texts = [
        " ".join(f"{sample_fragment()} {generate_text(rng, 3)}" for _ in range(3))
        for _ in range(80)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        tilings = [
            (item.split(), greedy_string_tiling(*hash_words(item, text), 4))
            for item in items
        ]
        coverages = [
            sum(tile.length for tile in tiles) / len(words) for words, tiles in tilings
        ]
        matched_coverages = [coverage for coverage in coverages if coverage >= 0.5]
        expected.append(
            (doc_id, len(matched_coverages), max(matched_coverages, default=0.0))
        )
    benchmark = table(
        spark, BENCHMARK_SCHEMA, [(None, items[0]), *enumerate(items[1:])]
    )
    result = find_contamination(documents(spark, enumerate(texts)), benchmark)
    assert rows(result, "doc_id", "n_items", "coverage") == expected


def hash_words(*texts: str) -> list[list[int]]:
    return [[hash(word) for word in re.findall(r"\w+", text)] for text in texts]


def test_empty_tables(spark):
    records = [(1, "one two three four five")]
    empty_benchmark_result = find_contamination(
        documents(spark, records), table(spark, BENCHMARK_SCHEMA)
    )
    assert rows(empty_benchmark_result, "doc_id", "contaminated") == [(1, False)]
    assert (
        rows(
            find_contamination(
                documents(spark, []), table(spark, BENCHMARK_SCHEMA, records)
            )
        )
        == []
    )
