"""Match many searches against a table using an inverted index instead of a cross join.

A row's index terms are its exact values and the n-grams of its pattern-filtered columns. A search's
query terms are its exact values and the n-grams of the literal text in its patterns. A matching row
contains every query term, so each search is joined to rows on its rarest term, and only those
candidates are evaluated against its filters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    concat,
    explode,
    flatten,
    greatest,
    lit,
    min_by,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from pitchlake.functions.columns import all_of
from pitchlake.functions.text import literal_runs
from pitchlake.operators.joins import join_many_to_many, join_summary
from pitchlake.operators.staging import checkpoint
from pitchlake.search.endpoints import Filter, MatchType

_NGRAM_LENGTHS = [1, 2, 4, 8]


def match_searches(
    df: DataFrame, searches: DataFrame, filters: Sequence[Filter]
) -> DataFrame:
    """Join each search to the rows that pass all its filters, returning columns from both sides.

    ``searches`` must have a unique ``search_id`` and an ``operands`` struct holding each filter's
    :meth:`Filter.operand`, or null if the search doesn't use that filter.
    """
    query_terms = searches.select(
        "search_id", _explode_terms([_query_terms(spec) for spec in filters])
    )
    indexed_rows = df.select(
        "*", _explode_terms([_index_terms(spec) for spec in filters])
    )
    frequencies = (
        indexed_rows.groupBy("term").count().join(query_terms, "term", "left_semi")
    )
    searches_with_rarest_term = checkpoint(
        join_summary(query_terms, frequencies, ["term"], "left")
        .groupBy("search_id")
        .agg(min_by("term", struct("count", "term")).alias("term"))
        .join(searches, "search_id")
    )
    return (
        join_many_to_many(indexed_rows, searches_with_rarest_term, "term")
        .filter(passes_filters(filters))
        .drop("term", "operands")
    )


def passes_filters(filters: Sequence[Filter]) -> Column:
    """Build a predicate requiring every filter with a non-null value in ``operands`` to match."""
    operands = col("operands")
    return all_of(
        operands[spec.name].isNull() | spec.holds(operands[spec.name])
        for spec in filters
    )


def _explode_terms(terms: Sequence[Column]) -> Column:
    """Emit one row per distinct term, plus the catch-all term 0 for searches with no others."""
    return explode(array_distinct(concat(array(lit(0)), *terms))).alias("term")


def _stretches(spec: Filter, text: Column, length: Column) -> Column:
    starts = sequence(lit(1), greatest(F.length(text) - length + 1, lit(1)))
    return transform(
        starts, lambda start: xxhash64(lit(spec.name), substr(text, start, length))
    )


def _index_terms(spec: Filter) -> Column:
    if spec.match is MatchType.EQUAL:
        return array(xxhash64(lit(spec.name), spec.subject))
    lengths = lit(_NGRAM_LENGTHS)
    return flatten(
        transform(lengths, lambda length: _stretches(spec, spec.subject, length))
    )


def _query_terms(spec: Filter) -> Column:
    def hash_longest_ngrams(literal: Column) -> Column:
        valid_lengths = F.filter(
            lit(_NGRAM_LENGTHS), lambda length: length <= F.length(literal)
        )
        return _stretches(spec, literal, array_max(valid_lengths))

    operand = col("operands")[spec.name]
    if spec.match is MatchType.EQUAL:
        terms = array(xxhash64(lit(spec.name), operand))
    else:
        terms = flatten(transform(literal_runs(operand), hash_longest_ngrams))
    return when(operand.isNotNull(), terms).otherwise(array())
