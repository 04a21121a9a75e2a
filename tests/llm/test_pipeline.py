"""Per-stage and end-to-end tests for the corpus pipeline."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from pitchlake.llm.queries import default_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, edited, generate_text
from tests.support import rows, table


def write_tables(spark, input_dir, labels=(), items=()) -> str:
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", items).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_applies_all_stages_and_preserves_abandoned_run(spark, tmp_path):
    rng = random.Random(0)
    texts = {n: generate_text(rng, 200) for n in range(100)}
    low_quality_ids = range(0, 100, 5)
    texts |= {n: texts[n].upper().replace(" ", "!! $$ ") for n in low_quality_ids}
    passage = generate_text(rng, 60)
    item = generate_text(rng, 12)
    unique_text = texts[87]
    texts |= {82: texts[81], 83: edited(rng, texts[81], 2), 91: f"{texts[91]} {item}"}
    texts |= {86: f"{texts[86]}({passage})", 87: f"{unique_text}[{passage}]"}
    docs = documents(spark, texts.items()).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    write_tables(
        spark,
        tmp_path,
        [(n, int(n not in low_quality_ids)) for n in range(80)],
        [(1, item)],
    )
    docs.limit(1).write.parquet(abandoned_path := f"{tmp_path}/out/run-1/quality")

    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    assert spark.read.parquet(abandoned_path).count() == 1
    expected_ids = set(texts)
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [low_quality_ids, [82, 83], [], [91]], strict=False
    ):
        stage_df = spark.read.parquet(f"{tmp_path}/out/run-2/{name}")
        expected_ids -= set(dropped_ids)
        assert stage_df.dtypes == docs.dtypes
        assert rows(stage_df, "doc_id") == [(n,) for n in sorted(expected_ids)]
    assert rows(stage_df.filter("doc_id = 87"), "text", "n_chars") == [
        (f"{unique_text}[]", len(unique_text) + 2)
    ]
    assert rows(pieces.filter("start = 0"), "doc_id") == [
        (n,) for n in sorted(expected_ids)
    ]
    token_bytes = b"".join(
        ids for _, ids in rows(pieces.filter("doc_id = 87"), "start", "ids")
    )
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    assert (
        tokenizer.decode(np.frombuffer(token_bytes, "<u4")[:-1].tolist())
        == f"{unique_text}[]"
    )


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("quality", [None]),
        ("near_duplicates", [None, 9005, 9007, 9008, 9008]),
        ("repeated_passages", [None]),
        ("decontamination", [None]),
        ("packing", []),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_tables(spark, tmp_path, name, gone):
    stage = dict(corpus_pipeline.STAGES)[name]
    input_dir = write_tables(spark, tmp_path)
    records = [*EDGE_CASE_ROWS, (1, generate_text(random.Random(0), 50_000))]
    docs = documents(spark, records).withColumns(
        dict.fromkeys(["doc", "cut", "row"], lit(1))
    )
    result = stage(spark, docs, input_dir)
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert result.dtypes == docs.dtypes
    actual_ids = [doc_id for (doc_id,) in rows(result, "doc_id")]
    assert sorted(map(str, actual_ids + gone)) == sorted(
        str(doc_id) for doc_id, _ in records
    )
    assert rows(stage(spark, docs.limit(0), input_dir)) == []
