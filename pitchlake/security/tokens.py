"""Recompute the result of each logged token validation from the token and the stored session."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    map_from_arrays,
    replace,
    try_aes_decrypt,
    try_validate_utf8,
    try_variant_get,
    unhex,
    when,
)

from pitchlake.functions.columns import evaluate_once
from pitchlake.functions.json_values import (
    allow_duplicate_json_keys,
    is_absent_or_null,
    json_equal,
    json_string,
    parse_object,
)
from pitchlake.functions.text import full_match
from pitchlake.functions.times import utc_hour

# HTTP status code for each verdict reason.
HTTP_STATUS_BY_REASON = {
    "missing_field": 400,
    "undecodable": 500,
    "no_session": 403,
    "no_user": 500,
    "wrong_user": 403,
    "wrong_widget": 403,
    "ok": 200,
}

_KEY_BYTES = 32
_TOKEN_PATTERN = "[0-9a-fA-F]{32}:(?:[0-9a-fA-F]{32})++"
_CLAIMS_SCHEMA = "struct<userId: variant, publicWidgetId: variant, sessionId: variant>"


def decrypt_tokens(requests: DataFrame, key: bytes) -> DataFrame:
    """Add each ``token``'s decrypted ``claims``, or null if it doesn't decrypt to a JSON object.

    Tokens are ``hex(iv):hex(ciphertext)``, encrypted with AES-256-CBC. The key is passed as a
    scalar subquery, because a literal would be exposed in query plans and event logs.
    """
    if len(key) != _KEY_BYTES:
        raise ValueError(f"the token key must be {_KEY_BYTES} bytes long")
    key_subquery = requests.sparkSession.createDataFrame(
        pa.table({"key": [key]})
    ).scalar()
    encrypted = when(
        full_match("token", _TOKEN_PATTERN), unhex(replace("token", lit(":")))
    )
    decrypted = try_aes_decrypt(encrypted, key_subquery, lit("CBC"), lit("PKCS")).cast(
        "string"
    )
    return (
        requests.withColumn("plain_text", try_validate_utf8(decrypted))
        .withColumn("claims", evaluate_once(parse_object("plain_text", _CLAIMS_SCHEMA)))
        .drop("plain_text")
    )


def token_verdicts(requests: DataFrame, sessions: DataFrame, key: bytes) -> DataFrame:
    """Return one row per request with its ``status``, ``reason`` and session ID (``sid``).

    The reason is the first in ``HTTP_STATUS_BY_REASON`` that applies. Claims are compared as typed
    JSON values. The session's ``expires_at`` is included but not enforced. Tokens and claims are
    excluded from the result.
    """
    allow_duplicate_json_keys(requests.sparkSession)
    has_required_fields = coalesce(
        (col("token") != "") & (col("public_widget_id") != ""), lit(False)
    )
    decrypted_requests = (
        decrypt_tokens(requests.distinct(), key)
        .withColumn("complete", has_required_fields)
        .withColumn(
            "claimed_sid",
            when(has_required_fields, json_string(col("claims.sessionId"))),
        )
    )
    parsed_sessions = sessions.withColumn(
        "session", parse_object("sess", "struct<user: variant>")
    )
    return (
        decrypted_requests.join(
            parsed_sessions, col("claimed_sid") == col("sid"), "left"
        )
        .withColumn("reason", _verdict_reason())
        .withColumn("status", _http_status())
        .select("request_id", "requested_at", "status", "reason", "sid", "expires_at")
    )


def hourly_verdicts(verdicts: DataFrame) -> DataFrame:
    """Count distinct ``requests`` per hour and reason."""
    return verdicts.groupBy(
        utc_hour("requested_at").alias("hour_start"), "reason", "status"
    ).agg(count_distinct("request_id").alias("requests"))


def summarize_expired_session_usage(verdicts: DataFrame) -> DataFrame:
    """Count ``requests`` accepted after each session expired, with first and last timestamps."""
    return (
        verdicts.filter(
            (col("reason") == "ok") & (col("requested_at") > col("expires_at"))
        )
        .groupBy("sid", "expires_at")
        .agg(
            count("*").alias("requests"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )


def _verdict_reason() -> Column:
    session_user = col("session.user")
    session_user_id = try_variant_get(session_user, "$.user_id", "variant")
    claimed_widget_id = json_string(col("claims.publicWidgetId"))
    return (
        when(~col("complete"), "missing_field")
        .when(isnull("claims"), "undecodable")
        .when(isnull("sid"), "no_session")
        .when(is_absent_or_null(session_user), "no_user")
        .when(~json_equal(session_user_id, col("claims.userId")), "wrong_user")
        .when(~claimed_widget_id.eqNullSafe(col("public_widget_id")), "wrong_widget")
        .otherwise("ok")
    )


def _http_status() -> Column:
    return map_from_arrays(
        lit(list(HTTP_STATUS_BY_REASON)), lit(list(HTTP_STATUS_BY_REASON.values()))
    )[col("reason")]
