"""Discovery of files on the vendor's server that have not been fetched yet."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    datediff,
    isnotnull,
    lit,
    regexp_extract,
    struct,
    translate,
)

from pitchlake.functions.times import parse_date
from pitchlake.session import parallelism
from pitchlake.sources.tables import Table

_SERVER_PREFIX = "/v3/"
_DAY_FOLDER_PATTERN = rf"\A{_SERVER_PREFIX}([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/CSV\z"

MANIFEST_SCHEMA = {
    "file_key": "string",
    "first_listed_at": "timestamp",
    "size_bytes": "bigint",
    "folder_date": "date",
}


def find_unlanded_files(listings: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Return one row per ``file_key`` listed in a daily folder but absent from ``landed_files``.

    Only keys are compared, so a file that changes on the server is not fetched again.
    """
    return (
        _with_file_keys(listings)
        .groupBy("file_key")
        .agg(
            F.min("folder_date").alias("folder_date"),
            F.min("listed_at").alias("first_listed_at"),
            F.max("size_bytes").alias("size_bytes"),
            count("*").alias("listings"),
        )
        .join(landed_files, "file_key", "left_anti")
    )


def find_changed_files(listings: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Return landed files that the vendor has since replaced, detected by a change in listed size."""
    timestamped_size = struct("listed_at", "size_bytes")
    return (
        _with_file_keys(listings.filter(isnotnull("size_bytes")))
        .groupBy("file_key")
        .agg(
            F.min(timestamped_size)["size_bytes"].alias("first_size_bytes"),
            F.max(timestamped_size)["size_bytes"].alias("last_size_bytes"),
            F.max("listed_at").alias("last_listed_at"),
        )
        .filter(col("first_size_bytes") != col("last_size_bytes"))
        .join(landed_files.select("file_key", "arrived_at"), "file_key")
        .filter(col("last_listed_at") > col("arrived_at"))
    )


def find_files_to_land(
    listings: DataFrame, landed_files: DataFrame, run_date: date, days_ago: int = 1
) -> DataFrame:
    """Return the daily run's unlanded files, from the folder ``days_ago`` days before ``run_date``."""
    folder = f"{_SERVER_PREFIX}{run_date - timedelta(days=days_ago):%Y/%m/%d}/CSV"
    return find_unlanded_files(listings.filter(col("folder") == folder), landed_files)


def find_files_to_backfill(
    listings: DataFrame, landed_files: DataFrame, run_date: date
) -> DataFrame:
    """Return the unlanded files for all dates before ``run_date``, with a ``days_ago`` column."""
    return (
        find_unlanded_files(listings, landed_files)
        .withColumn("days_ago", datediff(lit(run_date), "folder_date"))
        .filter(col("days_ago") > 0)
    )


def write_manifests(files: DataFrame, manifest_dir: str) -> None:
    """Append files to the fetcher's manifests, one per ``folder_date``, skipping existing keys."""
    spark = files.sparkSession
    partitioned_files = files.repartitionByRange(parallelism(spark), "file_key")
    Table(spark, manifest_dir, MANIFEST_SCHEMA, ["folder_date"]).append_new(
        partitioned_files, ["file_key"]
    )


def _with_file_keys(listings: DataFrame) -> DataFrame:
    """Keep listings from daily folders with a valid date, and add ``folder_date`` and ``file_key``."""
    date_path = regexp_extract("folder", _DAY_FOLDER_PATTERN, 1)
    return (
        listings.withColumn("folder_date", parse_date(translate(date_path, "/", "-")))
        .filter(isnotnull("folder_date"))
        .withColumn("file_key", concat(date_path, lit("/CSV/"), "file_name"))
    )
