"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All but the last preserve their input columns, regardless of
name, and drop rows with a null ``doc_id``. Every stage processes texts of any length without
truncation, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    length,
    max_by,
    struct,
    substring,
    when,
)

from pitchlake.llm.decontamination import find_contamination
from pitchlake.llm.jaccard import group_near_duplicates
from pitchlake.llm.packing import PACKING_ORDER, pack_documents, explode_sequence_pieces
from pitchlake.llm.quality import fit_quality_model
from pitchlake.llm.queries import (
    QUALITY_THRESHOLD,
    default_tokenizer_path,
    in_fold,
    load,
)
from pitchlake.llm.suffix_dedup import remove_repeated_strings
from pitchlake.operators.joins import broadcast_if_small, force_sort_merge_join
from pitchlake.operators.staging import checkpoint, ensure_min_partitions
from pitchlake.session import get_session, new_scratch_path
from pitchlake.sources.storage import list_matching_names


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier scores below the quality threshold.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. If
    there are no labels, all documents pass. The evaluation fold is held out from training.
    """
    model = fit_quality_model(
        docs, load(spark, sf_dir, "labels").filter(~in_fold(1, 3))
    )
    return docs.filter(isnotnull("doc_id") & (model.score("text") >= QUALITY_THRESHOLD))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ``doc_id`` in each group.

    Null and blank texts never match other documents and are kept. Rows that share an id are
    deduplicated to a single row with the lexicographically greatest text.
    """
    groups = group_near_duplicates(docs)
    if groups.count() < docs.filter(isnotnull("doc_id")).count():
        rows = docs.groupBy("doc_id").agg(
            max_by(struct("*"), struct("text")).alias("row")
        )
        docs = rows.select("row.*")
    return _exclude_docs(docs, groups.filter("doc_id != component_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 100 bytes or more, and recompute ``n_chars``.

    Removal respects character boundaries, and documents left with no text are dropped. Null and
    empty texts pass through unchanged. Rows that share an id all receive the deduplicated version
    of their lexicographically greatest text.
    """
    deduplicated = remove_repeated_strings(docs, whole_characters=True).alias("cut")
    # The operator returns the text, so this side of the join only tracks whether it was null.
    metadata = force_sort_merge_join(
        docs.withColumn("text", substring("text", 1, 0))
    ).alias("doc")
    text = when(col("cut.n_bytes") > 0, col("cut.kept").cast("string"))
    text = text.otherwise(col("doc.text"))
    columns = {name: col(f"doc.`{name.replace('`', '``')}`") for name in docs.columns}
    columns["text"] = text
    if "n_chars" in columns:
        new_length = when(col("cut.n_removed") > 0, length(text))
        columns["n_chars"] = new_length.otherwise(columns["n_chars"])
    return (
        metadata.join(deduplicated, col("doc.doc_id") == col("cut.doc_id"))
        .filter("cut.n_bytes = 0 OR cut.n_removed < cut.n_bytes")
        .select(*(column.alias(name) for name, column in columns.items()))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order.

    Null and empty texts are kept. If any row is contaminated, all rows with its id are dropped.
    """
    matches = find_contamination(
        ensure_min_partitions(docs), load(spark, sf_dir, "benchmark")
    )
    return _exclude_docs(docs, matches.filter("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack rows into 1,024-token sequences; return one row per piece with its position and ``ids``.

    Null or empty text becomes a single end-of-text token. Duplicate rows are each packed.
    """
    return explode_sequence_pieces(
        pack_documents(
            ensure_min_partitions(docs, PACKING_ORDER), default_tokenizer_path()
        )
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result to ``<output_dir>/run-<n>/<stage>``.

    Runs are numbered from 1, so a rerun never conflicts with or overwrites earlier output.
    """
    run_dir = _next_run_dir(spark, output_dir or new_scratch_path(spark, "corpus"))
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{run_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs


def _next_run_dir(spark: SparkSession, root: str) -> str:
    run_ids = (
        name.removeprefix("run-")
        for name in list_matching_names(spark, f"{root}/run-*")
    )
    return f"{root}/run-{max(map(int, filter(str.isdecimal, run_ids)), default=0) + 1}"


def _exclude_docs(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    doc_ids = broadcast_if_small(checkpoint(excluded.select("doc_id"))).alias("dropped")
    valid_docs = docs.filter(isnotnull("doc_id")).alias("doc")
    return valid_docs.join(
        doc_ids, col("doc.doc_id") == col("dropped.doc_id"), "left_anti"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for the stages' results")
    arguments = parser.parse_args()
    run(get_session(), arguments.tables, arguments.output)
