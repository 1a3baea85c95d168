"""Cleaning expressions for feature columns.

Spark orders NaN above every number, so ``NaN > 1`` is true and a plain
``least``/``greatest`` clamp turns NaN into the upper bound. Every helper here
guards NaN explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = -1.0


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NaN and NULL pass through unchanged."""
    c = col_of(c)
    return (F.when(F.isnan(c), c)
            .when(c < F.lit(lo), F.lit(lo))
            .when(c > F.lit(hi), F.lit(hi))
            .otherwise(c))


def fill_missing(c, value: float = MISSING) -> Column:
    """NULL becomes ``value``; NaN stays NaN."""
    return F.coalesce(col_of(c), F.lit(value))


def is_finite(c) -> Column:
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def replace_non_finite(c, value: float = MISSING) -> Column:
    """NaN and plus or minus infinity become ``value``."""
    c = col_of(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(value)).otherwise(c)


def greater_than(c, bound: float) -> Column:
    """``c > bound`` where NaN and NULL fail."""
    c = col_of(c)
    return F.coalesce(~F.isnan(c) & (c > F.lit(bound)), F.lit(False))


def less_than(c, bound: float) -> Column:
    """``c < bound`` where NaN and NULL fail."""
    c = col_of(c)
    return F.coalesce(~F.isnan(c) & (c < F.lit(bound)), F.lit(False))


def arrival_speed(flag, speed) -> Column:
    """Plunger speed when the arrival flag is exactly 'Y', otherwise 0 (also for a NULL flag)."""
    return F.when(col_of(flag) == F.lit("Y"), col_of(speed)).otherwise(F.lit(0.0))
