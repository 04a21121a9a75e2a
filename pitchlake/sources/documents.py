"""Reader for feed payloads saved as JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_validate_utf8, xxhash64


def read_documents(
    spark: SparkSession, path: str, feed: str, season: str | None = None
) -> DataFrame:
    """Read a file or directory as ``feed_documents``, with one row per file.

    The file's modification time is used as ``fetched_at``. The body is left unparsed so that
    downstream jobs can report malformed documents.
    """
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            xxhash64("path", "modificationTime").alias("fetch_id"),
            lit(feed).alias("feed"),
            lit(season).cast("string").alias("season"),
            col("modificationTime").alias("fetched_at"),
            try_validate_utf8(col("content").cast("string")).alias("body"),
        )
    )
