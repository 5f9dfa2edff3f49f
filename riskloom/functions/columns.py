"""Small column helpers: NaN handling, guarded arithmetic, clamping, rounding.

All of them are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; NULL stands for missing everywhere downstream."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_missing(c: str | Column) -> Column:
    """True for NULL or NaN."""
    c = col_(c)
    return c.isNull() | F.isnan(c)


def is_present(c: str | Column) -> Column:
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c)


def is_infinite(c: str | Column) -> Column:
    c = col_(c)
    return c.isin(float("inf"), float("-inf"))


def is_finite(c: str | Column) -> Column:
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c) & ~is_infinite(c)


def ratio_or(num: str | Column, den: str | Column, default) -> Column:
    """``num / den``, or ``default`` (a value or NULL) when ``den`` is 0 or NULL."""
    num, den = col_(num), col_(den)
    fallback = F.lit(default).cast("double")
    return F.when(den.isNull() | (den == 0), fallback).otherwise(num.cast("double") / den)


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (``greatest``/``least`` would skip it)."""
    c = col_(c)
    return F.when(c > hi, F.lit(float(hi))).when(c < lo, F.lit(float(lo))).otherwise(c)


def round_half_away(c: str | Column, places: int) -> Column:
    """Round half away from zero at ``places`` decimals; NULL stays NULL.

    Spark's ``round`` on a double already rounds half up (away from zero) on the
    decimal value, so it is used directly.
    """
    return F.round(col_(c), places)
