"""Queries that run the operators with default settings on a directory of corpus tables.

Each query is a function of ``(spark, data_dir)``. The classifiers exclude one fold of the documents
from training and flag it as ``held_out``, so accuracy can be evaluated from the output.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from pitchlake.llm.decontamination import find_contamination
from pitchlake.llm.jaccard import group_near_duplicates
from pitchlake.llm.language import fit_language_model
from pitchlake.llm.packing import PACKING_ORDER, pack_documents, explode_sequence_pieces
from pitchlake.llm.quality import fit_quality_model
from pitchlake.llm.substring_dedup import remove_repeated_windows
from pitchlake.llm.suffix_dedup import remove_repeated_strings
from pitchlake.llm.toxicity import fit_toxicity_model
from pitchlake.llm.warc import index_records, read_archive, write_archive
from pitchlake.operators.staging import ensure_min_partitions
from pitchlake.session import new_scratch_path

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` belongs to ``fold``, based on the CRC-32 of the id as a string."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sql_definition(query_name: str) -> str:
    """Return the equivalent DuckDB SQL for a query."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text(encoding="utf-8")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least half of a benchmark item, and where."""
    docs = ensure_min_partitions(load(spark, data_dir, "documents"))
    return find_contamination(docs, load(spark, data_dir, "benchmark"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    docs = ensure_min_partitions(load(spark, data_dir, "documents"), PACKING_ORDER)
    pieces = explode_sequence_pieces(
        pack_documents(docs, tokenizer or default_tokenizer_path())
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_quality_model(docs, load(spark, data_dir, "labels").filter(~held_out))
    return (
        ensure_min_partitions(docs)
        .select(
            "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
        )
        .withColumn("predicted", (col("score") >= QUALITY_THRESHOLD).cast("int"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic, with supporting terms and examples."""
    docs = ensure_min_partitions(load(spark, data_dir, "documents"))
    held_out = in_fold(2, 4)
    model = fit_toxicity_model(docs, load(spark, data_dir, "labels").filter(~held_out))
    return docs.select("doc_id", model.assess("text").alias("verdict")).select(
        "doc_id",
        held_out.alias("held_out"),
        "verdict.score",
        (col("verdict.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "verdict.terms",
        "verdict.evidence",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group (Jaccard >= 0.75 on five-word shingles)."""
    return group_near_duplicates(load(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-margin predictions as ``rejected``."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    prediction = fit_language_model(docs.filter(~held_out)).identify("text")
    return (
        ensure_min_partitions(docs)
        .select("doc_id", prediction.alias("verdict"))
        .select(
            "doc_id",
            held_out.alias("held_out"),
            col("verdict.best_guess").alias("lang_pred"),
            "verdict.score",
            "verdict.margin",
            (col("verdict.language") != col("verdict.best_guess")).alias("rejected"),
        )
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier, and summarize the result per document."""
    return remove_repeated_strings(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams found in earlier documents, and summarize the result per document."""
    return remove_repeated_windows(load(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive in ``out``, read it back, and return its record index."""
    out = out or new_scratch_path(spark, "archive")
    write_archive(load(spark, data_dir, "pages"), out)
    return index_records(read_archive(spark, out))
