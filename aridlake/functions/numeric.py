"""Exact decimal arithmetic on one- and two-decimal measures.

Measures arrive as binary doubles with one decimal. They are turned into
integer hundredths (exact), summed as longs, and divided once with integer
rounding, so a mean rounded half away from zero never suffers the double
rounding of ``round(avg(decimal), 1)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(col: Column) -> Column:
    """NaN compares greater than every number in Spark; read it as missing."""
    return F.when(~F.isnan(col), col)


def in_range_or_null(col: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Keep ``col`` when inside [lo, hi], else NULL (NULL stays NULL)."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (col >= lo)
    if hi is not None:
        cond = cond & (col <= hi)
    return F.when(cond, col)


def to_decimal(col: Column, precision: int, scale: int = 2) -> Column:
    """Cast to ``decimal(precision, scale)``; a value that does not fit becomes NULL.

    A double is converted through its shortest decimal representation, so
    ``17.3`` becomes exactly ``17.30``.
    """
    return col.try_cast(T.DecimalType(precision, scale))


def hundredths(col: Column) -> Column:
    """Exact integer hundredths of a one- or two-decimal measure (long)."""
    return (to_decimal(col, 20, 2) * 100).cast("long")


def idiv(a: Column, b: Column) -> Column:
    """Integral division of longs (SQL ``div``), truncating toward zero."""
    return F.call_function("div", a, b)


def round_ratio(numer: Column, denom: Column) -> Column:
    """``numer / denom`` for longs, denom > 0, rounded half away from zero to a long.

    ``floor((2|n| + d) / (2d))`` with the sign restored; NULL when denom is 0.
    """
    mag = idiv(F.abs(numer) * 2 + denom, denom * 2)
    return F.when(denom > 0, F.when(numer < 0, -mag).otherwise(mag))


def units_to_decimal(units: Column, scale: int, precision: int) -> Column:
    """Integer units of ``10**-scale`` as an exact ``decimal(precision, scale)``."""
    return (units.cast(T.DecimalType(38, 0)) / F.lit(10 ** scale)).cast(
        T.DecimalType(precision, scale))


def mean_rounded(sum_units: Column, count: Column, unit_scale: int, out_scale: int,
                 precision: int) -> Column:
    """Exact mean of values given in integer units of ``10**-unit_scale``.

    ``sum_units`` is the sum of the values in those units and ``count`` the
    number of values. The mean is rounded half away from zero to
    ``out_scale`` decimals and returned as ``decimal(precision, out_scale)``;
    NULL when ``count`` is 0.
    """
    shift = unit_scale - out_scale
    if shift < 0:
        raise ValueError("out_scale cannot exceed unit_scale")
    units = round_ratio(sum_units, count.cast("long") * F.lit(10 ** shift).cast("long"))
    return units_to_decimal(units, out_scale, precision)


def exact_mean_agg(col_hundredths: Column, out_scale: int = 1, precision: int = 8) -> Column:
    """Aggregate: exact mean of non-NULL hundredths, rounded half away from zero."""
    return mean_rounded(F.sum(col_hundredths), F.count(col_hundredths), 2, out_scale, precision)


def clamp(col: Column, lo=None, hi=None) -> Column:
    """NULL-preserving clamp; ``least``/``greatest`` alone would turn NULL into a bound."""
    out = col
    if lo is not None:
        out = F.greatest(out, F.lit(lo))
    if hi is not None:
        out = F.least(out, F.lit(hi))
    return F.when(col.isNotNull(), out)


def round_half_away(col: Column, scale: int, precision: int) -> Column:
    """Round a decimal (or a double via its shortest decimal form) half away from zero."""
    return F.round(to_decimal(col, 38, 10), scale).cast(T.DecimalType(precision, scale))
