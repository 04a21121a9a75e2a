"""Tests for the LLM queries on the sample tables."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from pitchlake.llm import queries
from tests.support import as_rows, assert_same_rows, rows, run_sql


@pytest.mark.parametrize(
    "name", ["near_duplicates", "repeated_words", "archived_pages"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(data_dir, queries.sql_definition(name), ["documents", "pages"])
    result = getattr(queries, name)(spark, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(rows(result), as_rows(expected))


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_recall_and_calibration(spark, large_data_dir, query, label):
    held_out_df = query(spark, large_data_dir).filter("held_out")
    eval_df = held_out_df.join(queries.load(spark, large_data_dir, "labels"), "doc_id")
    y_true, y_pred, scores = np.array(rows(eval_df, label, "predicted", "score")).T
    assert np.mean(y_pred == y_true) >= 0.95
    assert min(np.mean(y_pred[y_true == value] == value) for value in (0, 1)) >= 0.9
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.02)
    assert np.mean((scores - y_true) ** 2) < y_true.var() / 5


def test_held_out_language_accuracy(spark, large_data_dir):
    held_out_df = queries.languages(spark, large_data_dir).filter("held_out")
    eval_df = held_out_df.join(
        queries.load(spark, large_data_dir, "documents"), "doc_id"
    )
    assert eval_df.agg(avg(expr("int(lang_pred = lang)"))).first()[0] >= 0.95
