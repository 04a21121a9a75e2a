"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchlake.schemas import TABLES, to_ddl


def table(
    spark: SparkSession, schema: str, records: Iterable[Mapping | tuple] = ()
) -> DataFrame:
    """Create a DataFrame from an input table name or DDL schema. Omitted columns are null."""
    return spark.createDataFrame(*_build_arrow_table(schema, records))


def write_input_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write the given input tables to ``folder`` as Parquet and return its path."""
    for name, records in tables.items():
        pq.write_table(_build_arrow_table(name, records)[0], folder / f"{name}.parquet")
    return str(folder)


def _build_arrow_table(
    schema: str, records: Iterable[Mapping | tuple]
) -> tuple[pa.Table, StructType]:
    struct = StructType.fromDDL(to_ddl(TABLES[schema]) if schema in TABLES else schema)
    row_dicts = [
        r if isinstance(r, Mapping) else dict(zip_longest(struct.names, r))
        for r in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def as_rows(arrow_table: pa.Table) -> list[tuple]:
    """Convert an Arrow table's rows and nested values to tuples, with timestamps in UTC."""

    def normalize(value: object) -> object:
        if isinstance(value, dict):
            value = list(value.values())
        if isinstance(value, list):
            return tuple(map(normalize, value))
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return [normalize(record) for record in arrow_table.to_pylist()]


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    collected = as_rows((frame.select(*columns) if columns else frame).toArrow())
    return sorted(collected, key=_sort_key)


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple):
        return (1, [_sort_key(item) for item in value])
    return (0, 0) if value is None else (1, value)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float error."""

    def sort_key(row: tuple) -> tuple:
        non_floats = tuple(None if isinstance(value, float) else value for value in row)
        return _sort_key((non_floats, row))

    def is_close(left: object, right: object) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            if both_floats
            else left == right
        )

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = all(
            is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"\nfound    {actual_row}\nexpected {expected_row}"


def run_sql(data_dir: str, statement: str, tables: Iterable[str] = TABLES) -> pa.Table:
    """Run DuckDB SQL over a folder of input tables."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan as text (the final AQE plan after an action on ``frame``)."""
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def task_counts(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list, populated on exit with the task count of each stage started in the block."""
    sc = spark.sparkContext

    def probe_stage_id() -> int:
        return sc.parallelize([0], 1).map(lambda _: TaskContext.get().stageId()).first()

    counts, start_stage_id = [], probe_stage_id()
    yield counts
    stages = map(
        sc.statusTracker().getStageInfo, range(start_stage_id + 1, probe_stage_id())
    )
    counts += [stage.numTasks for stage in stages if stage]
