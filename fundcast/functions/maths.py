"""Numeric helpers that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def sigmoid(c) -> Column:
    x = _col(c)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def round_half_even(c, digits: int) -> Column:
    """Round half to even at ``digits`` places on the scaled double.

    ``bround(x, n)`` rounds the exact decimal value of the double, so
    ``bround(1.015, 2)`` is 1.02; scaling first gives 1.01 like NumPy.
    """
    scale = float(10 ** digits)
    return F.bround(_col(c) * F.lit(scale), 0) / F.lit(scale)


def safe_div(num, den) -> Column:
    """Quotient, null when the divisor is zero or null."""
    return F.try_divide(_col(num), _col(den))
