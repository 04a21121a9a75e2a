"""Tests for tables, file access by key, the landing zone, the warehouse and the database import."""

import os
from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from pitchlake import session
from pitchlake.operators.joins import keep_last, upsert
from pitchlake.operators.staging import materialize, temporary_stages
from pitchlake.schemas import TABLES
from pitchlake.sources.layers import LayeredTable
from pitchlake.sources.tables import Table, load_table, save_table
from pitchlake.sources.warehouse import Warehouse
from tests.support import at, write_input_tables, rows, table

NOTES_COLUMN_TYPES = {"k": "int", "v": "string", "part": "string"}


def notes(spark, *records):
    return table(spark, "k int, v string, part string", records)


@pytest.mark.parametrize("name", TABLES)
def test_declared_columns_match_sample_table_schemas(data_dir, name):
    assert list(TABLES[name]) == pq.read_schema(f"{data_dir}/{name}.parquet").names


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    path_a = session.new_scratch_path(spark, "job")
    path_b = session.new_scratch_path(spark, "job")
    assert path_a != path_b
    assert path_a.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    target = Table(spark, str(tmp_path / "t"), NOTES_COLUMN_TYPES, ["part"])
    assert rows(target.read()) == []
    target.replace(notes(spark, (1, "a", "01"), (2, "b", "02"), (3, "c", "02")))
    unaffected_files = set((tmp_path / "t" / "part=01").iterdir())

    target.merge(notes(spark, (2, None, "02")), partial(upsert, keys=["k"]))

    assert rows(target.read()) == [(1, "a", "01"), (2, None, "02"), (3, "c", "02")]
    assert set((tmp_path / "t" / "part=01").iterdir()) == unaffected_files


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    target = Table(spark, str(tmp_path / "t"), NOTES_COLUMN_TYPES)
    target.replace(notes(spark, (1, "a"), (2, "b")))
    failing_expr = when(col("k") == 2, raise_error("disk trouble")).otherwise("changed")
    with pytest.raises(Exception, match="disk trouble"):
        target.replace(target.read().withColumn("v", failing_expr))
    assert rows(target.read(), "k", "v") == [(1, "a"), (2, "b")]


def test_read_raises_after_interrupted_swap(spark, tmp_path):
    staging_dir = tmp_path / "t" / ".spark-staging-1"
    notes(spark, (1, "a", "01")).write.partitionBy("part").parquet(str(staging_dir))
    with pytest.raises(RuntimeError, match="partly swapped"):
        Table(spark, str(tmp_path / "t"), NOTES_COLUMN_TYPES, ["part"]).read()


def test_append_new_skips_existing_keys(spark, tmp_path):
    target = Table(spark, str(tmp_path / "t"), NOTES_COLUMN_TYPES)
    target.append_new(notes(spark, (None, "a"), (1, "a")), ["k"])
    target.append_new(notes(spark, (None, "b"), (2, "b")), ["k"])
    assert rows(target.read(), "k", "v") == [(None, "a"), (1, "a"), (2, "b")]


def test_pitches_are_partitioned_by_game_month(spark, tmp_path):
    game_dates = {"may": date(2024, 5, 31), "june": date(2024, 6, 1)}
    games_df = table(
        spark,
        "games",
        [{"game_id": name, "game_date": day} for name, day in game_dates.items()],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    first_batch = [("may", 1, date(2024, 6, 1)), ("june", 1), ("lost", 1), (None, 1)]
    warehouse.store_pitches(table(spark, "pitches", first_batch), games_df)
    warehouse.store_pitches(table(spark, "pitches", [("june", 2)]), games_df)

    assert rows(warehouse.pitches.read(), "game_month", "game_id", "pitch_number") == [
        ("2024-05", "may", 1),
        ("2024-06", "june", 2),
        ("unknown", None, 1),
        ("unknown", "lost", 1),
    ]
    assert load_table(spark, str(tmp_path), "pitches").columns == list(
        TABLES["pitches"]
    )


def test_replace_with_empty_dataframe_truncates_table(spark, tmp_path):
    target = Table(spark, str(tmp_path / "t"), NOTES_COLUMN_TYPES)
    target.replace(notes(spark, (1, "a")))
    target.replace(target.read().filter("k = 2"))
    assert rows(target.read()) == []


def test_save_table_overwrites_only_its_own_output(spark, tmp_path):
    tables_dir = write_input_tables(tmp_path, teams=[{"team_id": "theirs"}])
    with pytest.raises(FileExistsError):
        save_table(table(spark, "teams"), tables_dir, "teams")
    assert rows(load_table(spark, tables_dir, "teams"), "team_id") == [("theirs",)]

    with pytest.raises(Exception, match="cut short"):
        save_table(
            spark.range(1).selectExpr("int(raise_error('cut short')) AS id"),
            tables_dir,
            "own",
        )
    for row_count in (2, 1):
        assert (
            save_table(spark.range(row_count), tables_dir, "own").count() == row_count
        )


def test_small_updates_do_not_rewrite_deep_layers(spark, tmp_path):
    deduplicate = partial(keep_last, keys=["k"], order_by=["v"])
    target = LayeredTable(
        spark, str(tmp_path), NOTES_COLUMN_TYPES, deduplicate, top_rows=2
    )
    target.add(notes(spark, *((k, "0") for k in range(100))))
    deep_layer_files = set(tmp_path.glob("layer=2/*"))
    for k in (0, 1, 2, 2):
        target.add(notes(spark, (k, "1")))

    assert deep_layer_files and set(tmp_path.glob("layer=2/*")) == deep_layer_files
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
    assert rows(target.read(), "k", "v") == [
        (k, "1" if k < 3 else "0") for k in range(100)
    ]


def test_temporary_stages_are_removed(spark):
    with temporary_stages():
        staged_file = Path(
            materialize(notes(spark, (1, "a"))).inputFiles()[0].removeprefix("file://")
        )
        assert staged_file.exists()
    assert not staged_file.parent.exists()
