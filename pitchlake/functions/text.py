"""String helpers for regex matching, search patterns, null placeholders and player names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
    when,
)

from pitchlake.functions.columns import ColumnOrName, as_column

_NAN_SPELLINGS = [a + b + c for a in "nN" for b in "aA" for c in "nN"]


def full_match(text: ColumnOrName, regex: str) -> Column:
    """Return whether all of ``text`` matches. Unlike ``$``, this allows no trailing newline."""
    return as_column(text).rlike(rf"\A(?:{regex})\z")


def null_if_blank(text: ColumnOrName) -> Column:
    """Replace the files' missing-value markers, '' and case-insensitive 'nan', with null."""
    text = as_column(text)
    return when(~text.isin("", *_NAN_SPELLINGS), text)


def null_if_undefined(text: ColumnOrName) -> Column:
    """Replace the untagged-field markers, 'Undefined' and case-insensitive 'nan', with null."""
    text = as_column(text)
    return when(~text.isin("Undefined", *_NAN_SPELLINGS), text)


def to_like_pattern(pattern: Column) -> Column:
    """Convert a user's search pattern to a valid ``LIKE`` pattern.

    In a search pattern, a backslash escapes any character and a trailing backslash is literal.
    Spark only allows escaping ``%``, ``_`` and backslash. Consecutive ``%`` wildcards are collapsed
    into one, since each would multiply the matching time.
    """
    return regexp_replace(pattern, r"(?s)(\\[%_\\])|\\(.)|(\\)\z|%(?=%)", "$1$2$3$3")


def literal_runs(pattern: Column) -> Column:
    """Extract the unescaped literal substrings between the wildcards of a ``LIKE`` pattern."""
    literals = regexp_extract_all(pattern, lit(r"(?s)(?:\\.|[^%_\\])++"), 0)
    return transform(
        literals, lambda literal: regexp_replace(literal, r"(?s)\\(.)", "$1")
    )


def name_key(name: ColumnOrName) -> Column:
    """Normalize a name for matching: lowercase, trim and collapse spaces, preserving accents."""
    return regexp_replace(trim(lower(name)), " {2,}", " ")
