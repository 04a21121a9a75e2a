"""Tests for column expressions."""

import uuid
from datetime import date

import pytest
from pyspark.sql.functions import col, like, lit

from pitchlake.functions import json_values, numbers, text, times
from pitchlake.functions.ids import derive_id, fingerprint
from tests.support import as_rows, at, rows, table


def check(spark, data_type, function, cases):
    """Assert that ``function`` maps each key in ``cases`` to its expected value."""
    input_df = table(spark, f"n int, value {data_type}", enumerate(cases))
    result_df = input_df.select("n", function(col("value")).alias("result"))
    assert (
        dict(zip(cases, (result for _, result in rows(result_df)), strict=True))
        == cases
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-6-01",
        "2024-06",
        "2024-06-01\n",
        " 2024-06-01",
        "0000-01-01",
    ]
    cases = {
        "2024-02-29": date(2024, 2, 29),
        None: None,
        **dict.fromkeys(invalid_dates),
    }
    check(spark, "string", times.parse_date, cases)


def test_dates_hours_and_timestamps_use_utc(spark):
    day_end = at("2024-03-10T23:59:59.999999")
    pre_epoch = at("1969-12-31T00:00:00.000001")
    check(
        spark,
        "timestamp",
        times.utc_date,
        {day_end: date(2024, 3, 10), pre_epoch: date(1969, 12, 31)},
    )
    check(
        spark,
        "timestamp",
        times.utc_hour,
        {day_end: at("2024-03-10T23"), pre_epoch: at("1969-12-31")},
    )
    check(spark, "timestamp", times.iso_instant, {day_end: "2024-03-10T23:59:59.999Z"})


def test_finite_replaces_nan_and_infinities_with_null(spark):
    cases = {
        1.5: 1.5,
        float("nan"): None,
        float("inf"): None,
        float("-inf"): None,
        None: None,
    }
    check(spark, "double", numbers.finite, cases)


def test_ceil_div_is_exact_beyond_double_precision(spark):
    cases = {0: 0, 1: 1, 20: 1, 21: 2, 20 * 2**55 + 1: 2**55 + 1}
    check(spark, "bigint", lambda value: numbers.ceil_div(value, 20), cases)


@pytest.mark.parametrize(
    ("pattern", "cases"),
    [
        ("a_c", {"abc": True, "ABC": False, "a\nc": True, "a😀c": True, "ac": False}),
        (r"100\%", {"100%": True, "1000": False}),
        (r"Jr\.", {"Jr.": True, "Jr\\.": False}),
        ("end\\", {"end\\": True, "end": False}),
        (r"a\\%", {"a\\b": True, "a%": False}),
    ],
)
def test_like_patterns_handle_wildcards_and_escapes(spark, pattern, cases):
    check(
        spark,
        "string",
        lambda value: like(value, text.to_like_pattern(lit(pattern))),
        cases,
    )


def test_literal_runs_are_unescaped(spark):
    check(spark, "string", text.literal_runs, {r"%ab_c\%d%": ("ab", "c%d"), "%_%": ()})


def test_name_key_normalizes_only_case_and_spaces(spark):
    check(spark, "string", text.name_key, {"  ÉLAN,   Jo ": "élan, jo", "a\tb": "a\tb"})


def test_parse_object_requires_a_single_well_formed_object(spark):
    # The malformed documents are synthetic test data.
    invalid_documents = [
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":',
        "{'a':1}",
        '{"a":NaN}',
        "[{}]",
        "null",
        '""',
        "",
    ]
    invalid_documents += ['{},"seal":0}', '{"b":[1,]}', None]
    cases = {' {"a": [1]}\n': True, "{}": True, '{"a":1,"a":2}': True}
    check(
        spark,
        "string",
        lambda value: json_values.parse_object(value, "struct<a: variant>").isNotNull(),
        cases | dict.fromkeys(invalid_documents, False),
    )


def test_json_equality_is_type_aware(spark):
    def compare_fields(value):
        fields = json_values.parse_object(value, "struct<a: variant, b: variant>")
        return json_values.json_equal(fields["a"], fields["b"])

    equal = ['{"a":1,"b":1.0}', '{"a":100,"b":1e2}', '{"a":null,"b":null}', "{}"]
    equal += ['{"a":{"x":1,"y":2},"b":{"y":2,"x":1}}', r'{"a":"A","b":"A"}']
    unequal = ['{"a":1,"b":"1"}', '{"a":null}', '{"a":1,"b":true}']
    unequal += ['{"a":9007199254740992,"b":9007199254740993}']
    check(
        spark,
        "string",
        compare_fields,
        dict.fromkeys(equal, True) | dict.fromkeys(unequal, False),
    )


def test_derived_ids_are_distinct_and_valid_uuids(spark):
    keys = table(
        spark, "a string, b string", [("x", None), (None, "x"), ("", "x"), ("x", "")]
    )
    result_df = keys.select(
        derive_id("one", "a", "b"), derive_id("two", "a", "b"), fingerprint("a", "b")
    )
    first_ids, second_ids, fingerprints = zip(
        *as_rows(result_df.toDF("one", "two", "print").toArrow()), strict=True
    )

    assert len({*first_ids, *second_ids, *fingerprints}) == 12
    assert all(
        uuid.UUID(value).version == 4 and str(uuid.UUID(value)) == value
        for value in first_ids
    )
