"""Tests for token validation. All keys, tokens and sessions are synthetic."""

import json
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import aes_encrypt, lit

from pitchlake.plans.security import queries
from pitchlake.security.tokens import (
    HTTP_STATUS_BY_REASON,
    token_verdicts,
    summarize_expired_session_usage,
)
from pitchlake.streaming.tokens import TokenVerdictStream
from tests.support import at, rows, table

KEY = b"made-up-key-for-the-token-tests!"
NOON = at("2024-06-01T12:00")

# {"userId":1,"publicWidgetId":"w","sessionId":"number"} encrypted by another implementation.
EXTERNAL_TOKEN = (
    "000102030405060708090a0b0c0d0e0f:"
    "38ace54ee8c920bed25a777938422599dd93c6261cb5d5f1d209eb4f58d2d0b5"
    "0cb7b6d34cfc14c585dd108008f69e931bbde87f5d59b07ffa21bf2d274798fb"
)

SESSIONS = {
    "number": '{"user": {"user_id": 1}}',
    "text": '{"user": {"user_id": "1"}}',
    "null id": '{"user": {"user_id": null}}',
    "no id": '{"user": {}}',
    "null user": '{"user": null}',
    "cut": '{"user": {"user_id": 1}',
    "empty": None,
    "7": '{"user": {"user_id": 1}}',
}


def seal(spark, payloads, key=KEY):
    """Encrypt each payload (raw bytes, or claims that override the defaults) into a token."""
    defaults = {"publicWidgetId": "w", "sessionId": "number"}
    plaintexts = [
        p if isinstance(p, bytes) else json.dumps(defaults | p).encode()
        for p in payloads
    ]
    ciphertext = F.hex(aes_encrypt("plain", lit(key), lit("CBC")))
    encrypted_rows = rows(
        table(spark, "n int, plain binary", enumerate(plaintexts)).select(
            "n", ciphertext
        )
    )
    return [f"{hex_text[:32]}:{hex_text[32:]}" for _, hex_text in encrypted_rows]


def verdicts(spark, requests):
    log_df = table(
        spark,
        "token_requests",
        [(n, NOON, *request) for n, request in enumerate(requests)] * 2,
    )
    return token_verdicts(log_df, table(spark, "user_sessions", SESSIONS.items()), KEY)


def test_claims_are_compared_as_typed_json(spark):
    cases = [
        ({"userId": 1}, "ok", "number"),
        ({"userId": "1"}, "wrong_user", "number"),
        ({"userId": "1", "sessionId": "text"}, "ok", "text"),
        ({"sessionId": "no id"}, "ok", "no id"),
        ({"sessionId": "null id"}, "wrong_user", "null id"),
        ({"userId": None, "sessionId": "null id"}, "ok", "null id"),
        ({"userId": 2, "publicWidgetId": "x"}, "wrong_user", "number"),
        ({"userId": 1, "publicWidgetId": "W"}, "wrong_widget", "number"),
        ({"userId": 1, "publicWidgetId": None}, "wrong_widget", "number"),
        ({"userId": 1, "sessionId": 7}, "no_session", None),
        ({"sessionId": "gone"}, "no_session", None),
        *(
            ({"sessionId": sid}, "no_user", sid)
            for sid in ("null user", "cut", "empty")
        ),
        *(
            (plaintext, "undecodable", None)
            for plaintext in (b"[]", b"{} x", b'{"a": "\xff"}')
        ),
    ]
    tokens = seal(spark, [payload for payload, _, _ in cases])
    actual = rows(verdicts(spark, [(token, "w") for token in tokens]))
    assert [row[2:5] for row in actual] == [
        (HTTP_STATUS_BY_REASON[reason], reason, sid) for _, reason, sid in cases
    ]


def test_malformed_requests(spark):
    (wrong_key_token,) = seal(spark, [{"userId": 1}], KEY[::-1])
    invalid_tokens = [
        EXTERNAL_TOKEN[:-2],
        EXTERNAL_TOKEN[:-32],
        EXTERNAL_TOKEN.replace(":", ""),
        "z:z",
        wrong_key_token,
    ]
    cases = {
        (EXTERNAL_TOKEN, "w"): "ok",
        **dict.fromkeys(
            [(EXTERNAL_TOKEN, ""), ("z", None), ("", "w"), (None, "w")], "missing_field"
        ),
        **{(token, "w"): "undecodable" for token in invalid_tokens},
    }
    actual = rows(verdicts(spark, cases))
    assert [row[3] for row in actual] == list(cases.values())
    assert [row[4] for row in actual if row[4]] == ["number"]


def test_key_is_validated_and_not_exposed_in_query_plans(spark):
    result_df = verdicts(spark, [(EXTERNAL_TOKEN, "w")])
    result_df.collect()
    plans = result_df._jdf.queryExecution().toString().lower()
    assert KEY.decode() not in plans
    assert KEY.hex() not in plans
    with pytest.raises(ValueError, match="32 bytes"):
        token_verdicts(
            table(spark, "token_requests"), table(spark, "user_sessions"), b"short"
        )


def test_only_accepted_requests_after_expiry_are_reported(spark):
    hours = [NOON + timedelta(hours=n) for n in range(4)]
    requests = [
        (n, hour, EXTERNAL_TOKEN, "w" if n < 3 else "x") for n, hour in enumerate(hours)
    ]
    sessions_df = table(spark, "user_sessions", [("number", SESSIONS["number"], NOON)])
    verdicts_df = token_verdicts(
        table(spark, "token_requests", requests), sessions_df, KEY
    )
    assert rows(summarize_expired_session_usage(verdicts_df)) == [
        ("number", NOON, 2, hours[1], hours[2])
    ]


def test_stream_deduplicates_requests_across_batches(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    hour = timedelta(hours=1)
    requests = [(n, NOON + n * hour / 2, EXTERNAL_TOKEN, "w") for n in range(3)]
    for batch in (requests[1:], requests[:2]):
        table(spark, "token_requests", batch).write.mode("append").parquet(input_dir)
        sessions_df = table(spark, "user_sessions", SESSIONS.items())
        job = TokenVerdictStream(sessions_df, KEY, input_dir, str(tmp_path / "out"))
        job.catch_up()
    job.apply(table(spark, "token_requests", requests[:2]), 1)

    assert rows(job.read()) == [(NOON, "ok", 200, 2), (NOON + hour, "ok", 200, 1)]


def test_sample_log_covers_all_verdicts_and_stream_counts_match_batch_audit(
    spark, data_dir
):
    audit_counts = Counter(rows(queries.audit_tokens(spark, data_dir), "reason"))
    stream_counts_df = (
        queries.stream_token_denials(spark, data_dir).groupBy("reason").sum("requests")
    )

    assert {reason for (reason,) in audit_counts} == set(HTTP_STATUS_BY_REASON)
    assert {
        (reason,): count for reason, count in rows(stream_counts_df)
    } == audit_counts
