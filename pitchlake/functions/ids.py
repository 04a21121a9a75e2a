"""Deterministic identifiers that are stable across retries and reruns."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, md5, regexp_replace, sha2, struct, to_json, unhex

from pitchlake.functions.columns import ColumnOrName, as_column


def _encode_as_json(*values: ColumnOrName) -> Column:
    fields = (as_column(value).alias(str(index)) for index, value in enumerate(values))
    return to_json(struct(*fields))


def fingerprint(*values: ColumnOrName) -> Column:
    """Return a 128-bit hash of the values, to shuffle and sort in place of a long key."""
    return unhex(md5(_encode_as_json(*values)))


def derive_id(namespace: str, *key_columns: ColumnOrName) -> Column:
    """Derive a surrogate key from a natural key, in the UUIDv4 format that searches accept."""
    digest = sha2(_encode_as_json(lit(namespace), *key_columns), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-4$3-8$4-$5"
    )
