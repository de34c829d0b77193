"""Numeric parsing, clipping and rounding. Missing values are always null, never NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from apothecast.functions import as_column

_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"


def is_finite(column: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite."""
    return F.abs(column) < math.inf


def parse_number(column: Column | str) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``NaN``, ``inf`` and ``12d``."""
    text = as_column(column).cast("string")
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & is_finite(number), number)


def parse_integer(column: Column | str) -> Column:
    """Parse an optionally signed string of digits as an integer, or return null."""
    text = as_column(column)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def floor_at_zero(column: Column | str) -> Column:
    """Clip negative values to 0, preserving nulls."""
    value = as_column(column)
    return F.when(value < 0, 0.0).otherwise(value)


def clip_to_bound(column: Column | str, bound: Column | str) -> Column:
    """Clip values to the range between 0 and ``bound``, which may be negative; null if either input is null."""
    zero = F.lit(0.0)
    clipped = F.least(F.greatest(column, F.least(bound, zero)), F.greatest(bound, zero))
    return F.when(F.isnotnull(column) & F.isnotnull(bound), clipped)


def round_half_even(
    column: Column | str, decimals: int = 0, tie_tolerance: float = 1e-9
) -> Column:
    """Round half to even (banker's rounding).

    A value within ``tie_tolerance`` of a tie, in units of the last digit, is treated as a tie. Otherwise the
    floating-point summation order across partitions could change a reported value. With a tolerance of 0 the result
    matches ``numpy.round``.
    """
    scale = 10.0**decimals
    scaled = as_column(column) * scale
    nearest_half = F.rint(scaled * 2) / 2
    snapped = F.when(
        F.abs(scaled - nearest_half) < tie_tolerance, nearest_half
    ).otherwise(scaled)
    return F.rint(snapped) / scale + 0.0
