"""Numeric helpers for finiteness checks and integer division."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

from pitchlake.functions.columns import ColumnOrName, all_of, as_column


def is_finite(*values: ColumnOrName) -> Column:
    """Return whether no value is null, NaN or infinite. Spark sorts NaN above infinity."""
    return all_of(F.abs(value) < math.inf for value in values)


def finite(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding up."""
    return call_function("div", dividend + divisor - 1, lit(divisor))
