"""Statistics and value tests that the built-in aggregates do not provide directly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, the non-breaking space included.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def is_finite(x: Column) -> Column:
    """True for a number that is neither NaN nor infinite; null for null."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate: sum(value * weight) / sum(weight) over rows where both are present.

    Null when no row has both, or when those weights sum to zero. NaN and infinite values
    carry through as in arithmetic.
    """
    both = value.isNotNull() & weight.isNotNull()
    return F.try_divide(
        F.sum(F.when(both, value * weight)),
        F.sum(F.when(both, weight)),
    )


def canonical_symbol(symbol: Column) -> Column:
    """Symbol with surrounding Unicode white space removed, then upper-cased."""
    return F.upper(F.regexp_replace(symbol, _EDGE_SPACE, ""))
