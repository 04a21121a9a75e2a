"""Tests for the quality, language and toxicity classifiers on held-out texts."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.llm.arrays import lengths_to_offsets
from pitchlake.llm.block_max import BlockMaxIndex, SparseRows
from pitchlake.llm.language import LanguageModel, fit_language_model
from pitchlake.llm.quality import fit_quality_model
from pitchlake.llm.toxicity import fit_toxicity_model
from pitchlake.llm.training import Calibration, sample_texts
from tests.llm.corpora import EDGE_CASE_ROWS, documents, edited, generate_text
from tests.support import rows, table

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
EDGE_CASE_LABELS = [
    (9001, 1, 1),
    (9002, 0, 0),
    (9004, None, None),
    (9005, 7, 7),
    (None, 1, 1),
]

# Synthetic placeholders for insults.
TOXIC_WORDS = ["grubnose", "snarfwit", "blorthead"]


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    records = [(n, f"text {n % 300:03d}") for n in range(600)] + [
        (600, "x" * 5000),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, records)
    labels = table(
        spark, "doc_id bigint, kind string", [(n, "ab"[n % 2]) for n in range(601)]
    )
    sample = rows(sample_texts(docs, labels, 20, 1000), "label", "weight", "text")
    assert [row[:2] for row in sample] == [("a", 151 / 20)] * 20 + [
        ("b", 150 / 20)
    ] * 20
    assert len({text for *_, text in sample}) == 40
    smaller_sample = rows(sample_texts(docs.repartition(3), labels, 20, 160), "text")
    assert len(smaller_sample) == 20 and set(smaller_sample) < {
        row[2:] for row in sample
    }


def test_calibration_recovers_a_logistic_curve():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 1))
    labels = rng.random(20_000) < 1 / (1 + np.exp(1 - 2 * features[:, 0]))
    calibration = Calibration.fit(features, labels, np.ones(20_000))
    assert (calibration.slopes[0], calibration.intercept) == pytest.approx(
        (2, -1), abs=0.1
    )


def test_quality_model_separates_high_and_low_quality_text(spark):
    rng = random.Random(0)

    def make_text(is_good: bool, num_words: int) -> str:
        return (
            generate_text(rng, num_words)
            if is_good
            else generate_text(rng, num_words).upper().replace(" ", "!! $$ ")
        )

    records = [
        (n, make_text(n % 4 > 0, 150 if n < 198 else 40_000)) for n in range(201)
    ] + EDGE_CASE_ROWS
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % 4 > 0)) for n in range(120)] * 2 + EDGE_CASE_LABELS,
    )
    docs = documents(spark, records)
    scored_rows = rows(
        docs.select("doc_id", fit_quality_model(docs, labels).score("text"))
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(records) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert all((scores[n] >= 0.5) == (n % 4 > 0) for n in range(120, 201))
    assert scores[9001] == scores[9002]


def test_classifiers_fall_back_to_base_rate(spark):
    docs = documents(spark, [(1, "one text"), (2, "another")])
    empty_docs = documents(spark, [])
    single_class_labels = table(spark, LABELS_SCHEMA, [(1, 1, 0), (2, 1, 0)])
    predictions = docs.select(
        fit_quality_model(docs, single_class_labels).score("text"),
        fit_quality_model(empty_docs, table(spark, LABELS_SCHEMA))
        .score("text")
        .alias("untrained"),
        fit_toxicity_model(docs, single_class_labels)
        .assess("text")["score"]
        .alias("toxic"),
        fit_toxicity_model(empty_docs, table(spark, LABELS_SCHEMA)).assess("text")[
            "score"
        ],
        fit_language_model(empty_docs).identify("text")["best_guess"],
    )
    assert (
        rows(predictions)
        == [pytest.approx((0.75, 0.5, 0.25, 0.5, "und"), abs=0.01)] * 2
    )
    assert rows(predictions.limit(0)) == []


def test_language_model_identifies_languages(spark):
    rng = random.Random(0)
    syllables = {
        "aa": "ka lo mi ren tu",
        "bb": "sch ung ei ch keit",
        "cc": "ци на ов ский же",
    }
    langs = sorted(syllables)
    train_rows = [
        (n, generate_text(rng, 100, syllables[langs[n % 3]]), langs[n % 3])
        for n in range(60)
    ]
    model = fit_language_model(documents(spark, train_rows * 2 + EDGE_CASE_ROWS))
    test_rows = [
        (n, generate_text(rng, 12 + n**3, syllables[langs[n % 3]]).upper())
        for n in range(30)
    ]
    non_alpha_rows = [(30, None), (31, ""), (32, "12 + 3 = 15 🙂")]
    docs = documents(spark, test_rows + non_alpha_rows)
    predictions = dict(rows(docs.select("doc_id", model.identify("text"))))
    assert all(
        predictions[n][:2] == (langs[n % 3],) * 2 and 0.5 < predictions[n][2] <= 1
        for n in range(30)
    )
    assert {predictions[n] for n, _ in non_alpha_rows} == {("und", "und", 0.0, 0.0)}


def test_language_tie_returns_undetermined(spark):
    model = LanguageModel(
        {"bb": b"the very same sample", "aa": b"the very same sample"}
    )
    prediction = documents(spark, [(1, "the very same text")]).select(
        model.identify("text")
    )
    assert rows(prediction) == [(("und", "aa", 0.5, 0.0),)]


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(0, 80), st.integers(1, 12), st.integers(1, 9))
def test_block_max_search_matches_brute_force(seed, num_rows, top_k, block_size):
    rng = np.random.default_rng(seed)
    query, *examples = (
        rng.integers(0, 4, (num_rows + 1, 8))
        * (rng.random((num_rows + 1, 8)) < 0.4)
        * 1.0
    )
    dense = np.reshape(examples, (num_rows, 8))
    vectors = SparseRows(
        lengths_to_offsets((dense > 0).sum(axis=1)),
        dense.nonzero()[1],
        dense[dense > 0],
    )
    index = BlockMaxIndex(vectors, block_size)
    nearest, dot_products = index.nearest(
        np.flatnonzero(query), query[query > 0], top_k
    )
    ranked = sorted(
        (-product, row) for row, product in enumerate(dense @ query) if product
    )
    assert list(zip(-dot_products, nearest, strict=True)) == ranked[:top_k]


def test_toxicity_model_detects_toxic_words_in_benign_text(spark):
    rng = random.Random(0)

    def make_text(is_toxic: bool, num_words: int) -> str:
        return " ".join(
            [generate_text(rng, num_words), *rng.sample(TOXIC_WORDS, 2 * is_toxic)]
        )

    records = [
        (n, make_text(n % 5 == 0, 80 if n < 299 else 40_000)) for n in range(301)
    ]
    near_duplicates = [
        (n, edited(rng, records[0][1], 1) + " grubnose") for n in range(400, 412)
    ]
    labels = [(n, 1, int(n % 5 == 0)) for n in range(200)] + [
        (n, 1, 1) for n, _ in near_duplicates
    ]
    docs = documents(spark, records + near_duplicates + EDGE_CASE_ROWS)
    model = fit_toxicity_model(
        docs, table(spark, LABELS_SCHEMA, labels + EDGE_CASE_LABELS), neighbours=5
    )
    predictions = dict(rows(docs.select("doc_id", model.assess("text"))))
    assert all((predictions[n][0] >= 0.3) == (n % 5 == 0) for n in range(200, 301))
    _, terms, evidence = predictions[300]
    assert all(term.rstrip("*") in " ".join(TOXIC_WORDS) for term in terms)
    assert len(evidence) == 5 and all(
        is_toxic and 0 < cosine < 1.001 for _, is_toxic, cosine in evidence
    )
    assert predictions[9001] == predictions[9002] == (pytest.approx(0, abs=0.1), (), ())
