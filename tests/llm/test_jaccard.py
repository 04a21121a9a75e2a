"""Tests for the shingle similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.llm.arrays import lengths_to_offsets
from pitchlake.llm.jaccard import group_near_duplicates, find_similar_pairs
from pitchlake.llm.skip_join import TokenSets, Threshold, find_similar_sets
from tests.llm.corpora import (
    documents,
    edited,
    max_text_per_id,
    generate_text,
    generate_rows_with_duplicates,
)
from tests.support import rows


def build_shingle_sets(records: list[tuple]) -> dict[int, frozenset]:
    words_by_id = {
        doc_id: text.encode().lower().split()
        for doc_id, text in max_text_per_id(records).items()
    }
    return {
        doc_id: frozenset(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )
        for doc_id, words in words_by_id.items()
    }


def brute_force_similar_pairs(
    sets: dict[int, frozenset], similarity: float
) -> list[tuple]:
    threshold = Fraction(str(similarity))
    return [
        (left, right, len(sets[left] & sets[right]))
        for left, right in combinations(sets, 2)
        if sets[left]
        and len(sets[left] & sets[right]) >= threshold * len(sets[left] | sets[right])
    ]


def make_similarity_chain_rows(seed: int) -> list[tuple]:
    """Generate rows with duplicates, plus a chain in which only neighbouring texts are similar."""
    rng = random.Random(seed)
    chain = [generate_text(rng, 100)]
    for _ in range(30):
        chain.append(edited(rng, chain[-1], 2))
    rng.shuffle(chain)
    return [*generate_rows_with_duplicates(seed), *enumerate(chain, start=1000)]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.sampled_from([0.3, 0.5, 0.75, 1.0]),
)
def test_skip_join_matches_brute_force(input_sets, similarity):
    input_sets = sorted(input_sets, key=len)
    sizes = np.array([len(tokens) for tokens in input_sets])
    sets = TokenSets(
        sizes,
        np.concatenate([sorted(tokens) for tokens in input_sets]),
        lengths_to_offsets(sizes),
    )
    actual = [
        (match_id, probe_id, overlap)
        for probe_id, match_ids, overlaps in find_similar_sets(
            sets, Threshold.of(similarity)
        )
        for match_id, overlap in zip(match_ids, overlaps, strict=True)
    ]
    assert sorted(actual) == brute_force_similar_pairs(
        dict(enumerate(input_sets)), similarity
    )


@pytest.mark.parametrize("cell_sets", [512, 5])
def test_groups_match_brute_force(spark, cell_sets):
    records = make_similarity_chain_rows(cell_sets)
    sets = build_shingle_sets(records)
    roots = {doc_id: doc_id for doc_id in sets}
    for left, right, _ in brute_force_similar_pairs(sets, 0.75):
        min_root, max_root = sorted([roots[left], roots[right]])
        roots = {
            doc_id: min_root if root == max_root else root
            for doc_id, root in roots.items()
        }
    result = group_near_duplicates(documents(spark, records), cell_sets=cell_sets)
    assert rows(result) == [
        (doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sets
    ]


def test_pairs_match_brute_force_with_inclusive_threshold(spark):
    rows_at_threshold = [(2000, "a b c d e f g"), (2001, "a b c d e f g h")]
    records = [*make_similarity_chain_rows(1), *rows_at_threshold]
    sets = build_shingle_sets(records)
    canonical_ids = {}
    expected_membership = [
        (key, len(shingles), canonical_ids.setdefault(shingles or key, key))
        for key, shingles in sets.items()
    ]
    pairs, membership = find_similar_pairs(documents(spark, records), cell_sets=8)
    actual = rows(pairs)
    assert rows(membership) == expected_membership
    assert actual == brute_force_similar_pairs(
        {key: sets[key] for key in canonical_ids.values()}, 0.75
    )
    assert (2000, 2001, 3) in actual


def test_empty_table(spark):
    assert rows(group_near_duplicates(documents(spark, []))) == []
