"""Strict JSON parsing, with variants to preserve the JSON type of each field."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    is_variant_null,
    lit,
    schema_of_variant,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)

from pitchlake.functions.columns import ColumnOrName, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure any session to keep the last value of a duplicate JSON key, as browsers do.

    Spark has no per-call option for this, and by default rejects the entire document.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: ColumnOrName, data_type: str) -> Column:
    """Parse a single well-formed JSON object as a struct or map of variants; otherwise return null.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped
    in an envelope whose final checksum field is only reached if nothing follows the object.
    """
    checksum = xxhash64(text)
    envelope = concat(
        lit('{"content":'), text, lit(',"seal":'), checksum.cast("string"), lit("}")
    )
    return let(
        from_json(
            envelope,
            f"content {data_type}, seal bigint, fault string",
            _STRICT_JSON_OPTIONS,
        ),
        lambda parsed: when(
            (parsed["seal"] == checksum) & parsed["fault"].isNull(), parsed["content"]
        ),
    )


def json_cast(value: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type``, with null wherever it does not match the schema."""
    return try_variant_get(value, "$", data_type)


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, else null. Numbers are not coerced."""
    return when(schema_of_variant(value) == "STRING", json_cast(value, "string"))


def is_absent_or_null(value: Column) -> Column:
    """Return whether a field is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def json_equal(left: Column, right: Column) -> Column:
    """Compare two variants as JSON values. A missing value equals only another missing value."""

    def canonicalize(value: Column) -> Column:
        # Numbers with an exponent are parsed as doubles; all others are already exact.
        as_decimal = json_cast(value, "decimal(38, 18)").cast("variant")
        return to_json(
            coalesce(when(schema_of_variant(value) == "DOUBLE", as_decimal), value)
        )

    return canonicalize(left).eqNullSafe(canonicalize(right))
