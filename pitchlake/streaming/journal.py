"""Persistent log of the facts a stream has processed, used to recompute results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from pitchlake.functions.times import month_label
from pitchlake.operators.staging import checkpoint, collect_distinct_values
from pitchlake.schemas import Schema
from pitchlake.sources.layers import LayeredTable


class Journal:
    """A fact table with a ``day`` column, using a few directories per month at any batch count.

    Facts are deduplicated per batch, so recording a batch is idempotent. Results recomputed from
    the journal are therefore replay-safe and exact for late-arriving rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        table_schema = {**schema, "day": "date", "batch": "bigint", "month": "string"}
        self._table = LayeredTable(
            spark, path, table_schema, partition_by=["month"], sort_by=["day"]
        )

    def record(self, facts: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's facts and return them checkpointed for reuse."""
        facts = checkpoint(facts.withColumn("month", month_label("day")))
        self._table.add(facts.withColumn("batch", lit(batch_id)))
        return facts

    def read_days_of(self, facts: DataFrame) -> DataFrame:
        """Read the facts from all batches for the days present in ``facts``."""
        days = [day.isoformat() for day in collect_distinct_values(facts, "day")]
        return self._table.read_partitions({day[:7] for day in days}, _day_filter(days))


def _day_filter(days: list[str]) -> Column:
    literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"day IN ({literals})") if days else lit(False)
