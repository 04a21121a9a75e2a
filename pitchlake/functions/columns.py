"""Helpers for composing column expressions."""

import json
import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    isnotnull,
    lit,
    transform,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def all_present(*values: ColumnOrName) -> Column:
    """Return whether all values are non-null."""
    return all_of(isnotnull(value) for value in values)


def array_literal(values: Iterable[str | int], element_type: str) -> Column:
    """Build an array literal that is typed even when empty and uses one plan node at any length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside array lambdas, so an expensive expression
    referenced in a lambda would otherwise be recomputed for each element.
    """
    return transform(array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream filters read it instead of recomputing it.

    Predicate pushdown inlines a plain column's expression into every filter that references it, so
    a parser would run once per reference. Filters on a generator's output are never pushed down.
    """
    return explode(array(value))
