"""Streaming job that maintains hourly counts of token verdicts from the request log."""

from pyspark.sql import DataFrame

from pitchlake.functions.times import month_label, utc_date
from pitchlake.schemas import TOKEN_REQUESTS
from pitchlake.security.tokens import hourly_verdicts, token_verdicts
from pitchlake.sources.tables import Table
from pitchlake.streaming.job import StreamJob
from pitchlake.streaming.journal import Journal

_VERDICTS_SCHEMA = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "reason": "string",
    "status": "int",
}

_HOURLY_VERDICTS_SCHEMA = {
    "hour_start": "timestamp",
    "reason": "string",
    "status": "int",
    "requests": "bigint",
    "month": "string",
}


class TokenVerdictStream(StreamJob):
    """Validates tokens against a static sessions table and counts requests per hour and verdict.

    Duplicate log lines share a timestamp, so recomputing the affected days counts each request
    once, even when its duplicates arrive in different batches. Tokens are never persisted.
    """

    schema = TOKEN_REQUESTS

    def __init__(self, sessions: DataFrame, key: bytes, input_dir: str, folder: str):
        super().__init__(
            sessions.sparkSession, input_dir, f"{folder}/token_verdicts_progress"
        )
        self._sessions = sessions
        self._key = key
        self._journal = Journal(
            self.spark, f"{folder}/token_verdicts", _VERDICTS_SCHEMA
        )
        self._hourly = Table(
            self.spark, f"{folder}/hourly_verdicts", _HOURLY_VERDICTS_SCHEMA, ["month"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        verdicts = token_verdicts(batch, self._sessions, self._key)
        facts = self._journal.record(
            verdicts.withColumn("day", utc_date("requested_at")), batch_id
        )
        hourly_counts = hourly_verdicts(self._journal.read_days_of(facts))
        month = month_label(utc_date("hour_start"))
        self._hourly.upsert(
            hourly_counts.withColumn("month", month), ["hour_start", "reason"]
        )

    def read(self) -> DataFrame:
        """Return the hourly verdict counts."""
        return self._hourly.read().drop("month")
