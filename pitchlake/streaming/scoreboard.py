"""Streaming job that updates the scores table from fetched scoreboard documents."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.league.scoreboard import Scoreboard
from pitchlake.schemas import FEED_DOCUMENTS
from pitchlake.streaming.job import StreamJob


class ScoreboardStream(StreamJob):
    """Upserts each batch of documents. Late-arriving data never overwrites a newer game state."""

    schema = FEED_DOCUMENTS

    def __init__(self, spark: SparkSession, input_dir: str, folder: str):
        super().__init__(spark, input_dir, f"{folder}/scoreboard_progress")
        self.scoreboard = Scoreboard(spark, folder)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.scoreboard.update(batch)

    def read(self) -> DataFrame:
        """Return the latest state of each game."""
        return self.scoreboard.read()
