"""Exact money arithmetic and half-to-even rounding as column expressions.

Amounts are stored as doubles with two decimals.  Converting them to whole
cents (a long) makes sums independent of partitioning and lets averages and
percentages be rounded exactly, halves to even, as Python and NumPy do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column | str) -> Column:
    """Two-decimal amount as whole cents (null stays null)."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.round(c * 100).cast("long")


def round_half_even_ratio(num: Column, den: Column) -> Column:
    """``num / den`` rounded to an integer, halves to even, in exact integer arithmetic.

    Both arguments are integral columns; a zero or null denominator gives null.
    """
    sign = F.when(den < 0, F.lit(-1)).otherwise(F.lit(1)).cast("decimal(38,0)")
    n = num.cast("decimal(38,0)") * sign
    d = den.cast("decimal(38,0)") * sign
    r = F.pmod(n, d)
    q = ((n - r) / d).cast("decimal(38,0)")
    twice = r * 2
    rounded = F.when(twice > d, q + 1).when(twice < d, q).otherwise(q + F.pmod(q, F.lit(2)))
    return F.when(den.isNull() | (den == 0), F.lit(None)).otherwise(rounded).cast("long")


def round_even(x: Column, digits: int = 0) -> Column:
    """Half-to-even rounding of a double, as ``numpy.round``: ``rint(x * 10^d) / 10^d``."""
    scale = 10.0**digits
    return F.rint(x * F.lit(scale)) / F.lit(scale)
