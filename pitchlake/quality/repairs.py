"""Repair of duplicate natural keys written to the warehouse by concurrent loads."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    pmod,
)

from pitchlake.operators.joins import broadcast_if_small, join_summary
from pitchlake.operators.lookups import lookup_each
from pitchlake.operators.staging import checkpoint
from pitchlake.quality.audits import FOREIGN_KEYS, ID_COLUMNS
from pitchlake.schemas import NATURAL_KEYS
from pitchlake.sources.tables import save_table

_IS_MERGED_DUPLICATE = "stored_id != surviving_id"

# Affected games are tracked by hash bucket, so the list can be broadcast for any number of games.
_GAME_BUCKETS = 2**20


def merge_repeated_keys(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Deduplicate teams, ballparks, games and players, and write all five tables to ``folder``.

    For each natural key, the row with the smallest id survives with its own values, except that a
    game is verified if any of its duplicates was. Foreign keys are remapped; null or dangling ones
    are left unchanged. No pitch is dropped. Removed duplicates are written to ``merged_<table>``.
    Returns each input row's ``surviving_id``, ``group_size`` and ``reference_count``, the number
    of foreign key values that reference it in the repaired tables.
    """
    groups = {
        name: _group_duplicates(name, tables[name]) for name in ("teams", "ballparks")
    }
    for name in ("games", "players"):
        groups[name] = _group_duplicates(
            name, _remap_foreign_keys(name, tables[name], groups)
        )

    repaired = {}
    for name, table in tables.items():
        if name in groups:
            id_mapping = groups[name].withColumn(ID_COLUMNS[name], col("stored_id"))
            table = table.join(id_mapping, ID_COLUMNS[name])
            duplicates = table.filter(_IS_MERGED_DUPLICATE).drop(
                "stored_id", "group_size"
            )
            save_table(duplicates, folder, f"merged_{name}")
            if name == "games":
                verified = table.groupBy("surviving_id").agg(
                    F.max("verified").alias("verified")
                )
                table = join_summary(table.drop("verified"), verified, ["surviving_id"])
            table = table.filter(f"NOT {_IS_MERGED_DUPLICATE}").select(
                *tables[name].columns
            )
        if name == "pitches":
            affected, unaffected = _split_affected_pitches(table, groups)
            table = unaffected.unionByName(_remap_foreign_keys(name, affected, groups))
        else:
            table = _remap_foreign_keys(name, table, groups)
        repaired[name] = save_table(table, folder, name)

    labelled_groups = (
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in groups.items()
    )
    id_mapping = reduce(DataFrame.union, labelled_groups)
    reference_counts = checkpoint(_count_references(repaired))
    if repaired["pitches"].count() != tables["pitches"].count():
        raise RuntimeError(f"the pitches in {folder} are not as many as were given")
    surviving_ids = id_mapping.filter(f"NOT {_IS_MERGED_DUPLICATE}")
    if _count_dangling_references(
        reference_counts, surviving_ids
    ) > _count_dangling_references(_count_references(tables), id_mapping):
        raise RuntimeError(f"the repair has left references in {folder} dangling")
    return id_mapping.join(
        reference_counts, ["table_name", "stored_id"], "left"
    ).fillna(0, "reference_count")


def _group_duplicates(name: str, table: DataFrame) -> DataFrame:
    """Return each row's ``surviving_id`` and ``group_size``. Keys containing a null never match."""
    key_columns = NATURAL_KEYS[name]
    id_column = ID_COLUMNS[name]
    key_groups = (
        table.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(F.min(id_column), count("*"))
    )
    return checkpoint(
        join_summary(
            table,
            key_groups.toDF(*key_columns, "smallest", "size"),
            key_columns,
            "left",
        ).selectExpr(
            f"{id_column} AS stored_id",
            f"coalesce(smallest, {id_column}) AS surviving_id",
            "coalesce(size, 1) AS group_size",
        )
    )


def _split_affected_pitches(
    pitches: DataFrame, groups: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split pitches by game bucket into those that may reference a merged duplicate and the rest.

    Remapping foreign keys shuffles full-width rows, so the unaffected pitches skip it.
    """
    bucket = pmod(F.hash("game_id"), lit(_GAME_BUCKETS))
    ids = explode(array(*FOREIGN_KEYS["pitches"]))
    references = pitches.select(
        bucket.alias("_bucket"), ids.alias("stored_id")
    ).distinct()
    duplicate_ids = (
        groups["games"]
        .union(groups["players"])
        .filter(_IS_MERGED_DUPLICATE)
        .select("stored_id")
    )
    stale_references = references.join(
        broadcast_if_small(duplicate_ids), "stored_id", "left_semi"
    )
    buckets = broadcast(checkpoint(stale_references.select("_bucket").distinct()))
    in_bucket = bucket == col("_bucket")
    return pitches.join(buckets, in_bucket, "left_semi"), pitches.join(
        buckets, in_bucket, "left_anti"
    )


def _remap_foreign_keys(
    name: str, table: DataFrame, groups: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace each foreign key that references a merged duplicate with its surviving id."""
    for target in dict.fromkeys(FOREIGN_KEYS[name].values()):
        columns = [
            column for column, parent in FOREIGN_KEYS[name].items() if parent == target
        ]
        id_mapping = (
            groups[target]
            .filter(_IS_MERGED_DUPLICATE)
            .select("stored_id", "surviving_id")
        )
        if len(columns) == 1:
            id_mapping = id_mapping.selectExpr(
                f"stored_id AS {columns[0]}", "array(surviving_id) AS moved"
            )
            joined = join_summary(
                table, broadcast_if_small(id_mapping), columns, "left"
            )
        else:
            joined = lookup_each(table, columns, id_mapping, "moved")
        table = joined.withColumns(
            {
                column: coalesce(get("moved", i), column)
                for i, column in enumerate(columns)
            }
        ).drop("moved")
    return table


def _count_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the foreign key references to each id of each table."""

    def unpivot_foreign_keys(name: str) -> DataFrame:
        pairs = ", ".join(
            f"'{target}', {column}" for column, target in FOREIGN_KEYS[name].items()
        )
        return tables[name].selectExpr(f"stack({len(FOREIGN_KEYS[name])}, {pairs})")

    references = reduce(DataFrame.union, map(unpivot_foreign_keys, FOREIGN_KEYS)).toDF(
        "table_name", "stored_id"
    )
    return (
        references.dropna()
        .groupBy(*references.columns)
        .agg(count("*").alias("reference_count"))
    )


def _count_dangling_references(
    reference_counts: DataFrame, existing_ids: DataFrame
) -> int:
    dangling = reference_counts.join(
        existing_ids, ["table_name", "stored_id"], "left_anti"
    )
    return dangling.agg(F.sum("reference_count")).first()[0] or 0
