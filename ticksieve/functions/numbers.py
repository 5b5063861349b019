"""Numeric column expressions for prices, sizes and counts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, rint, when


def is_finite(value: Column) -> Column:
    """Return whether a double is finite. Spark orders NaN above infinity, so NaN is excluded too."""
    return F.abs(value) < math.inf


def round_to_cents(dollars: Column) -> Column:
    """Round a double's shortest decimal representation to cents, with ties away from zero.

    ``round`` does this via a string conversion, which costs more than reading the row. Binary
    rounding gives the same result unless the amount is very large or close to half a cent, so it
    is used as the fast path for all other amounts.
    """
    cents = dollars * 100
    use_fast_path = (F.abs(cents - rint(cents)) < 0.499) & (F.abs(cents) < 1e12)
    # Tiny negative amounts round to -0.0; adding zero normalizes that to 0.0.
    return when(use_fast_path, rint(cents) / 100 + 0.0).otherwise(F.round(dollars, 2))


def widen_to_decimal(value: Column) -> Column:
    """Cast a 64-bit integer to decimal so that adding or subtracting two values can't overflow."""
    return value.cast("decimal(20, 0)")


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))


def format_shortest_decimal(value: Column) -> Column:
    """Format a double with the fewest digits that round-trip; Java's default can add an extra one."""
    candidates = (format_string(f"%.{precision}e", value) for precision in (14, 15, 16))
    return coalesce(
        *(
            when(candidate.cast("double") == value, candidate)
            for candidate in candidates
        )
    )
