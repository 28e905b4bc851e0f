"""Exact rounding and duration arithmetic.

Three rounding rules are in use: reports round exact decimal means half away
from zero; the anomaly detector rounds scaled values half to even; stored
durations round half away from zero from exact microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hundredths(amount: Column) -> Column:
    """A decimal(10,2) amount as an exact integer number of hundredths."""
    return (amount * 100).cast("decimal(38,0)")


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer quotient of non-negative decimals or integers, as decimal(38,0)."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def mean_half_up(sum_hundredths: Column, n: Column, scale_type: str = "decimal(14,2)") -> Column:
    """Exact mean of amounts, rounded once, half away from zero, to 2 places.

    ``sum_hundredths`` is the exact sum in hundredths and ``n`` the count.
    The result is NULL when ``n`` is 0 or NULL. Integer division avoids the
    double rounding of ``round(avg(x), 2)``.
    """
    s = sum_hundredths.cast("decimal(38,0)")
    two_n = n.cast("decimal(38,0)") * 2
    q = floor_div(F.abs(s) * 2 + n.cast("decimal(38,0)"), two_n)
    signed = F.when(s < 0, -q).otherwise(q)
    return F.when(n > 0, (signed.cast("decimal(38,0)") / 100).cast(scale_type))


def mean_of_decimal(amount: Column, scale_type: str = "decimal(14,2)") -> Column:
    """Aggregate: exact mean of a decimal(10,2) column, rounded half away from zero."""
    return mean_half_up(F.sum(hundredths(amount)), F.count(amount), scale_type)


def divide_half_up(numerator_hundredths: Column, denominator: Column,
                   scale_type: str = "decimal(20,2)") -> Column:
    """numerator / denominator rounded half away from zero to 2 places (numerator in hundredths)."""
    return mean_half_up(numerator_hundredths, denominator, scale_type)


def round_half_even_2(x: Column) -> Column:
    """Round a double to 2 places, ties to even, by scaling to hundredths."""
    return F.rint(x * 100) / 100


def duration_micros(start: Column, end: Column) -> Column:
    """Wall-clock microseconds from ``start`` to ``end``; NULL without an end."""
    return F.timestamp_diff("MICROSECOND", start, end)


def duration_hours(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` rounded half away from zero to 2 places.

    Computed from exact microseconds: hundredths of an hour are 36,000,000
    microseconds. Negative durations are kept.
    """
    micros = duration_micros(start, end).cast("decimal(38,0)")
    unit = 36_000_000  # microseconds in a hundredth of an hour
    q = floor_div(F.abs(micros) * 2 + F.lit(unit), F.lit(2 * unit))
    signed = F.when(micros < 0, -q).otherwise(q)
    return (signed.cast("decimal(38,0)") / 100).cast("decimal(10,2)")
