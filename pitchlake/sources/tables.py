"""Parquet tables with declared schemas."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitchlake.operators.joins import upsert, null_safe_anti_join
from pitchlake.operators.staging import checkpoint, collect_distinct_values
from pitchlake.schemas import TABLES, Schema, to_ddl
from pitchlake.sources.storage import (
    claim_output_path,
    list_matching_names,
    path_exists,
)

# Unpartitioned tables use one synthetic partition so dynamic partition overwrite also applies.
_SNAPSHOT_PARTITION_COLUMN = "edition"
_SNAPSHOT_PARTITION_VALUE = "current"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read warehouse table ``<data_dir>/<name>``, falling back to ``<data_dir>/<name>.parquet``."""
    path = f"{data_dir}/{name}"
    if not path_exists(spark, path):
        path += ".parquet"
    df = spark.read.schema(to_ddl(TABLES[name])).parquet(path)
    return df.drop(*df.columns[len(TABLES[name]) :])


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables in the given order."""
    return [load_table(spark, data_dir, name) for name in names]


def save_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Overwrite ``<data_dir>/<name>.parquet`` and return a DataFrame backed by the new files.

    Refuses to overwrite a table that was created by other means.
    """
    path = claim_output_path(df.sparkSession, f"{data_dir}/{name}.parquet")
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], to_ddl(schema)).limit(0)


@dataclass(frozen=True)
class Table:
    """A Parquet table that supports a single writer at a time.

    Updates use Spark's dynamic partition overwrite, which replaces partition directories only
    after the whole write succeeds. An update can therefore read the data it replaces, and a failed
    write leaves the table unchanged. A DataFrame from :meth:`read` is stale after an update.
    Partition values are months, dates or numbers, which need no escaping in a path.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has not been written yet."""
        return self._read_folders([self.path])

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given partitions without listing others. Pass nested partitions as tuples."""
        return self._read_folders(map(self._folder_of, values))

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the top-level partitions whose values appear in ``df``."""
        return self.read_partitions(collect_distinct_values(df, self.partition_by[0]))

    def partitions(self) -> list[str]:
        """List the values of the existing top-level partitions."""
        dir_names = list_matching_names(self.spark, self._folder_of("*"))
        return [name.partition("=")[2] for name in dir_names]

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        if self.partition_by:
            self._write(df, "overwrite")
            return
        data_file_glob = f"{self._folder_of(_SNAPSHOT_PARTITION_VALUE)}/part-*"
        previous_files = list_matching_names(self.spark, data_file_glob)
        self._write(df, "overwrite")
        # Dynamic overwrite with an empty DataFrame is a no-op that leaves the old files in place.
        if previous_files and previous_files == list_matching_names(
            self.spark, data_file_glob
        ):
            self.clear(_SNAPSHOT_PARTITION_VALUE)

    def clear(self, partition: object) -> None:
        """Truncate a leaf partition if it exists."""
        if path_exists(self.spark, partition_path := self._folder_of(partition)):
            empty_df = create_empty_df(self.spark, self.schema).drop(*self.partition_by)
            empty_df.write.parquet(partition_path, mode="overwrite")

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions present in ``df`` with ``merge_fn(existing, df)``.

        No files are modified if ``df`` is empty.
        """
        df = checkpoint(df)
        if self.partition_by:
            merged = merge_fn(self.read_partitions_of(df), df)
            self.replace(merged.hint("rebalance", *self.partition_by))
        elif not df.isEmpty():
            self.replace(merge_fn(self.read(), df).hint("rebalance"))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys``. Each key must always map to the same partition."""
        self.merge(df, lambda existing, updates: upsert(existing, updates, keys))

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table, making reruns idempotent."""
        self._write(null_safe_anti_join(df, self.read(), keys), "append")

    def _folder_of(self, partition: object) -> str:
        values = partition if isinstance(partition, tuple) else [partition]
        levels = zip(
            self.partition_by or [_SNAPSHOT_PARTITION_COLUMN], values, strict=False
        )
        return "/".join([self.path, *(f"{column}={value}" for column, value in levels)])

    def _read_folders(self, paths: Iterable[str]) -> DataFrame:
        # A commit deletes each partition before renaming its replacement. A job reading in between
        # would see an empty partition, and writing based on that would permanently lose the data.
        if list_matching_names(self.spark, f"{self.path}/.spark-staging-*/_SUCCESS"):
            raise RuntimeError(
                f"{self.path} is partly swapped: unless its writer is still running, move the"
                " partitions of its .spark-staging folder into place and remove that folder"
            )
        existing_paths = [path for path in paths if path_exists(self.spark, path)]
        if not existing_paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return reader.parquet(*existing_paths).drop(_SNAPSHOT_PARTITION_COLUMN)

    def _write(self, df: DataFrame, mode: str) -> None:
        columns = [f"`{name}`" for name in self.schema]
        if not self.partition_by:
            columns.append(
                f"'{_SNAPSHOT_PARTITION_VALUE}' AS {_SNAPSHOT_PARTITION_COLUMN}"
            )
        (
            df.selectExpr(*columns)
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by or [_SNAPSHOT_PARTITION_COLUMN])
            .parquet(self.path)
        )
