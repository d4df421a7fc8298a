"""Null- and NaN-aware helpers that behave the same with ANSI mode on or off."""

from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinities. Uses plain comparisons for predicate pushdown."""
    value = as_column(value)
    return value.isNotNull() & (value > -INFINITY) & (value < INFINITY)


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def all_not_null(*col_names: str) -> Column:
    """Return true if none of the given columns is null."""
    return reduce(and_, (F.col(name).isNotNull() for name in col_names))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def row_mean(*col_names: str) -> Column:
    """Return the unweighted row-wise mean of the given columns, without rounding or clipping."""
    return reduce(add, map(F.col, col_names)) / len(col_names)


def exact_sum(value: Column | str) -> Column:
    """Sum a long column as a decimal, exactly for up to four trillion rows.

    Per-row decimal addition is slow, so the high, middle and low bits are summed separately.
    """
    value, base = as_column(value), 2**21
    high, middle, low = (
        F.sum(part).cast("decimal(19, 0)")
        for part in (
            F.shiftright(value, 42),
            F.shiftright(value, 21).bitwiseAND(base - 1),
            value.bitwiseAND(base - 1),
        )
    )
    return (high * base + middle) * base + low


def deterministic_uniform(*keys: Column) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1), independent of row order and task retries."""
    digest = F.md5(F.concat_ws(":", *(key.cast("string") for key in keys)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / 2**32
