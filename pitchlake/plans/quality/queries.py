"""Data quality audits and repairs for the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from pitchlake.operators.staging import materialize
from pitchlake.quality import audits, duplicates, identities, readings, repairs
from pitchlake.session import new_scratch_path
from pitchlake.sources.storage import is_same_location
from pitchlake.sources.tables import load_table, load_tables, save_table
from pitchlake.sources.warehouse import WAREHOUSE_TABLES, Warehouse


def audit_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored values outside the domains accepted by the search endpoints."""
    return audits.count_domain_violations(_load_warehouse_tables(spark, data_dir))


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys in the warehouse tables."""
    return audits.dangling_ids(_load_warehouse_tables(spark, data_dir))


def audit_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate natural keys in each warehouse table."""
    return audits.repeated_keys(_load_warehouse_tables(spark, data_dir))


def game_tracking_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing pitch numbers, radar readings and fielder positions per game."""
    return readings.compute_tracking_coverage(
        *load_tables(spark, data_dir, "games", "pitches")
    )


def flag_speed_misreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pitches whose speed is an outlier for the pitcher and pitch type."""
    return readings.find_speed_outliers(load_table(spark, data_dir, "pitches"))


def audit_count_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pitches whose count is inconsistent with the previous pitch's count and call."""
    return readings.find_count_mismatches(load_table(spark, data_dir, "pitches"))


def deduplicate_pitches(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write deduplicated pitches, quarantine the other rows, and return a per-key report."""
    result = duplicates.deduplicate_pitches(load_table(spark, data_dir, "pitches"))
    result.write(_resolve_repair_dir(spark, data_dir, out))
    return result.report


def write_pitches_by_month(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write pitches partitioned by game month, and summarize each written partition."""
    warehouse = Warehouse(spark, out or new_scratch_path(spark, "warehouse"))
    warehouse.store_pitches(*load_tables(spark, data_dir, "pitches", "games"))
    return (
        warehouse.pitches.read()
        .groupBy("game_month")
        .agg(
            count("*").alias("pitch_rows"),
            count_distinct("game_id").alias("game_count"),
            F.min("pitch_date").alias("first_pitch_date"),
            F.max("pitch_date").alias("last_pitch_date"),
        )
    )


def link_traded_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the records of each player who appears on multiple teams into a single career."""
    return identities.find_traded_players(
        *load_tables(spark, data_dir, "players", "pitches")
    )


def merge_misspelt_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each player to a surviving ID by fuzzy matching names within a team."""
    return identities.group_misspelt_players(load_table(spark, data_dir, "players"))


def apply_player_merges(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write players and pitches with misspelt players merged, and return the merge mapping."""
    output_dir = _resolve_repair_dir(spark, data_dir, out)
    players, pitches = load_tables(spark, data_dir, "players", "pitches")
    id_mapping = materialize(identities.group_misspelt_players(players))
    merged_ids = id_mapping.filter("player_id != surviving_id")
    save_table(identities.remap_player_ids(pitches, id_mapping), output_dir, "pitches")
    save_table(
        players.join(merged_ids, "player_id", "left_anti"), output_dir, "players"
    )
    surviving_names = players.selectExpr(
        "player_id AS surviving_id", "player_name AS surviving_name"
    )
    report = players.join(merged_ids, "player_id").join(surviving_names, "surviving_id")
    return report.select("player_id", "player_name", "surviving_id", "surviving_name")


def merge_repeated_keys(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the warehouse with duplicate natural keys merged, and return a per-row report."""
    return repairs.merge_repeated_keys(
        _load_warehouse_tables(spark, data_dir),
        _resolve_repair_dir(spark, data_dir, out),
    )


def _resolve_repair_dir(spark: SparkSession, data_dir: str, out: str | None) -> str:
    """Return the output directory for repaired tables, refusing to overwrite the source tables."""
    if out and is_same_location(spark, out, data_dir):
        raise ValueError("the repaired tables need a folder of their own")
    return out or new_scratch_path(spark, "repaired")


def _load_warehouse_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: load_table(spark, data_dir, name) for name in WAREHOUSE_TABLES}
