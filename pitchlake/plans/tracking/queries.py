"""Queries for the landing zone and tracking file ingestion."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pitchlake.operators.ordering import split_into_chunks
from pitchlake.operators.staging import (
    checkpoint,
    run_concurrently,
    materialize,
    ensure_min_partitions,
)
from pitchlake.plans.defaults import AS_OF
from pitchlake.schemas import ARRIVALS, GAME_KEY
from pitchlake.session import new_scratch_path
from pitchlake.sources.tables import load_table, load_tables
from pitchlake.sources.warehouse import (
    PITCH_PARTITION_SCHEMA,
    WAREHOUSE_TABLES,
    Warehouse,
)
from pitchlake.streaming.tracking import FolderStream, TrackingStream
from pitchlake.tracking import records, vendor
from pitchlake.tracking.layouts import PITCH_FILE, POSITIONING_FILE
from pitchlake.tracking.names import (
    arrival_order,
    classify_files,
    resolve_siblings_as_of_arrival,
)
from pitchlake.views import with_stored_id

_RUN_DATE = AS_OF.date()


def land_vendor_files(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_date: date = _RUN_DATE,
    days_ago: int = 1,
) -> DataFrame:
    """Write and return the manifest of one day's pending vendor files (yesterday by default)."""
    listings, landed = load_tables(spark, data_dir, "vendor_files", "tracking_files")
    files = checkpoint(vendor.find_files_to_land(listings, landed, run_date, days_ago))
    vendor.write_manifests(files, out or new_scratch_path(spark, "manifests"))
    return files.select("file_key", "first_listed_at", "size_bytes")


def backfill_vendor_files(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_date: date = _RUN_DATE,
) -> DataFrame:
    """Write and return the manifests of all earlier days' vendor files that never landed."""
    listings, landed = load_tables(spark, data_dir, "vendor_files", "tracking_files")
    files = checkpoint(vendor.find_files_to_backfill(listings, landed, run_date))
    vendor.write_manifests(files, out or new_scratch_path(spark, "manifests"))
    return files.select(
        "file_key", "folder_date", "days_ago", "first_listed_at", "listings"
    )


def changed_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that changed on the vendor's server. Landing runs do not detect these."""
    return vendor.find_changed_files(
        *load_tables(spark, data_dir, "vendor_files", "tracking_files")
    )


def classify_tracking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the file kind, date, ballpark, game number and verified flag from each file name."""
    return _load_tracking_files(spark, data_dir).select(
        "file_key",
        "file_kind",
        "name_date",
        "ballpark_name",
        "daily_game_number",
        "verified",
    )


def read_positioning_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records of all positioning files into typed columns, mapped by header name."""
    return records.read_records(
        _load_files_for_parsing(spark, data_dir), POSITIONING_FILE
    )


def quarantine_tracking_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine rejected records with their raw values, and return the rejection reasons."""
    warehouse = _open_warehouse(spark, out)
    quarantine = warehouse.table("refused_records", records.REJECTED_RECORDS_SCHEMA)
    quarantine.replace(
        records.filter_rejected_records(
            records.parse_records(_load_files_for_parsing(spark, data_dir))
        )
    )
    return quarantine.read().drop("headers", "cells")


def _open_warehouse(spark: SparkSession, out: str | None) -> Warehouse:
    return Warehouse(spark, out or new_scratch_path(spark, "warehouse"))


def _load_tracking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_files(load_table(spark, data_dir, "tracking_files"))


def _load_files_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_files(
        ensure_min_partitions(load_table(spark, data_dir, "tracking_files"))
    )


def _seed_warehouse(warehouse: Warehouse, data_dir: str) -> None:
    """Seed the warehouse from the input tables if it has no pitch partitions yet."""
    if not warehouse.pitches.partitions():
        warehouse.store(*load_tables(warehouse.spark, data_dir, *WAREHOUSE_TABLES))


def _split_into_arrival_batches(
    files: DataFrame, num_batches: int
) -> Iterator[DataFrame]:
    """Yield equal-sized batches in arrival order. Only the keys are sorted, not file contents."""
    bounds = F.min(arrival_order()).alias("first"), F.max(arrival_order()).alias("last")
    in_bounds = arrival_order().between(col("first"), col("last"))
    for batch_keys in split_into_chunks(
        files.select(*ARRIVALS), ["arrived_at", "file_key"], num_batches
    ):
        yield files.join(broadcast(batch_keys.agg(*bounds)), in_bounds, "left_semi")
