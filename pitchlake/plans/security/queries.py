"""Token validation queries. If ``key`` is not given, it is read from the environment."""

import os

from pyspark.sql import DataFrame, SparkSession

from pitchlake.security import tokens
from pitchlake.session import new_scratch_path
from pitchlake.sources.tables import load_tables
from pitchlake.streaming.tokens import TokenVerdictStream

TOKEN_KEY_ENV_VAR = "PITCHLAKE_TOKEN_KEY"

_TABLES = ("token_requests", "user_sessions")


def audit_tokens(
    spark: SparkSession, data_dir: str, key: bytes | None = None
) -> DataFrame:
    """Return the validation result for each logged token request."""
    results = tokens.token_verdicts(*load_tables(spark, data_dir, *_TABLES), _key(key))
    return results.select("request_id", "status", "reason", "sid")


def audit_expired_sessions(
    spark: SparkSession, data_dir: str, key: bytes | None = None
) -> DataFrame:
    """Find sessions whose tokens were accepted after expiry, which validation does not check."""
    requests, sessions = load_tables(spark, data_dir, *_TABLES)
    return tokens.summarize_expired_session_usage(
        tokens.token_verdicts(requests, sessions, _key(key))
    )


def stream_token_denials(
    spark: SparkSession, data_dir: str, out: str | None = None, key: bytes | None = None
) -> DataFrame:
    """Replay token requests as a stream, with restarts, and return hourly counts per result."""
    requests, sessions = load_tables(spark, data_dir, *_TABLES)
    # The input directory contains the logged tokens, so keep it separate from the output.
    input_dir = new_scratch_path(spark, "token-inbox")
    output_dir = out or new_scratch_path(spark, "verdicts")
    job = TokenVerdictStream(sessions, _key(key), input_dir, output_dir)
    job.replay(requests, "requested_at")
    return job.read()


def _key(explicit_key: bytes | None) -> bytes:
    key = explicit_key or os.fsencode(os.environ.get(TOKEN_KEY_ENV_VAR, ""))
    if not key:
        raise ValueError(f"pass the token key, or set {TOKEN_KEY_ENV_VAR}")
    return key
