"""Read-only data quality audits. Each takes a mapping of warehouse table names to DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from pitchlake.domains import COLUMN_DOMAINS, Domain
from pitchlake.functions.columns import all_present
from pitchlake.schemas import NATURAL_KEYS, ROLE_COLUMNS

# Maps each table's foreign key columns to the tables they reference.
FOREIGN_KEYS = {
    "pitches": {"game_id": "games", **dict.fromkeys(ROLE_COLUMNS.values(), "players")},
    "games": {
        "home_team_id": "teams",
        "visiting_team_id": "teams",
        "ballpark_id": "ballparks",
    },
    "players": {"team_id": "teams"},
    "teams": {"home_ballpark_id": "ballparks"},
    "ballparks": {"home_team_id": "teams"},
}

ID_COLUMNS = {
    "games": "game_id",
    "players": "player_id",
    "teams": "team_id",
    "ballparks": "ballpark_id",
}


def count_domain_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``checked`` values, ``violations`` and distinct ``bad_values`` per constrained column.

    Nulls are not violations. Each table is scanned once.
    """

    def build_violation_stats(column: str, domain: Domain) -> Column:
        invalid_value = when(~domain.contains(col(column)), col(column))
        return struct(
            lit(column).alias("column_name"),
            count(column).alias("checked"),
            count(invalid_value).alias("violations"),
            count_distinct(invalid_value).alias("bad_values"),
        )

    return _union(
        tables[name]
        .agg(
            array(*(build_violation_stats(*rule) for rule in rules.items())).alias(
                "findings"
            )
        )
        .select(lit(name).alias("table_name"), inline("findings"))
        for name, rules in COLUMN_DOMAINS.items()
    )


def dangling_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the null and dangling references for each foreign key.

    Ids are aggregated before the lookup, so each one enters the join only once per column.
    """
    # A zero-weight placeholder row keeps the foreign keys of empty tables in the report.
    placeholder_row = tables["pitches"].sparkSession.range(1).selectExpr("0 AS weight")
    reference_counts = _union(
        tables[name]
        .selectExpr(*targets, "1 AS weight")
        .unionByName(placeholder_row, allowMissingColumns=True)
        .unpivot("weight", list(targets), "column_name", "id")
        .groupBy("column_name", "id")
        .agg(F.sum("weight").alias("rows"))
        .withColumns({"table_name": lit(name), "target": col("column_name")})
        .replace(targets, subset=["target"])
        for name, targets in FOREIGN_KEYS.items()
    )
    existing_ids = _union(
        tables[name].selectExpr(
            f"'{name}' AS target", f"{column} AS id", "true AS known"
        )
        for name, column in ID_COLUMNS.items()
    )
    is_dangling = isnotnull("id") & isnull("known")
    return (
        reference_counts.join(existing_ids, ["target", "id"], "left")
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            _sum_where(isnull("id"), col("rows")).alias("null_rows"),
            _sum_where(is_dangling, col("rows")).alias("dangling_rows"),
            count_if(is_dangling).alias("dangling_ids"),
        )
    )


def repeated_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the duplicate natural keys and resulting surplus rows in each table."""

    def audit_table(name: str, key_columns: list[str]) -> DataFrame:
        has_complete_key = all_present(*key_columns)
        row_count = col("count")
        key_counts = tables[name].groupBy(*key_columns).count()
        return key_counts.select(
            lit(name).alias("table_name"),
            _sum_where(~has_complete_key, row_count).alias("unkeyed_rows"),
            count_if(has_complete_key).alias("distinct_keys"),
            count_if(has_complete_key & (row_count > 1)).alias("repeated_keys"),
            _sum_where(has_complete_key, row_count - 1).alias("surplus_rows"),
        )

    return _union(
        audit_table(name, key_columns) for name, key_columns in NATURAL_KEYS.items()
    )


def _sum_where(condition: Column, value: Column) -> Column:
    return coalesce(F.sum(when(condition, value)), lit(0))


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
