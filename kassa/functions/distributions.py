"""Distribution functions for p-values, applied to already aggregated rows.

Spark has no error function, incomplete beta or gamma function, so the last
step of each test runs as a small pandas UDF over one row per group.  The
numerics are textbook: the regularized incomplete beta function by Lentz's
continued fraction, ``erfc`` for the normal tail, and the exact null
distribution of Mann-Whitney U as Gaussian binomial coefficients.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_EPS = 1e-16
_TINY = 1e-300


def _beta_cf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 100000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_cf(a, b, x) / a
    return 1.0 - front * _beta_cf(b, a, 1.0 - x) / b


def student_two_sided(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return math.nan
    if math.isinf(t):
        return 0.0
    return min(1.0, betainc(df / 2.0, 0.5, df / (df + t * t)))


def normal_two_sided(z: float) -> float:
    """P(|Z| >= z) for a standard normal, capped at 1."""
    if z is None or math.isnan(z):
        return math.nan
    return min(1.0, math.erfc(z / math.sqrt(2.0)))


def mann_whitney_exact_two_sided(n1: int, n2: int, u1: float) -> float:
    """Exact two-sided p of U without ties: twice the lower tail at min(U1, U2), capped at 1.

    The tails are equal, and the lower one's counts are small exact numbers.

    The counts of U are the coefficients of the Gaussian binomial
    ``[n1 + n2 choose m]_q`` with ``m = min(n1, n2)``, built by multiplying
    by ``1 - q^(N+i)`` and dividing by ``1 - q^i`` for ``i = 1..m``.
    """
    m, big = min(n1, n2), max(n1, n2)
    size = m * big + 1
    poly = np.zeros(size)
    poly[0] = 1.0
    for i in range(1, m + 1):
        shift = big + i
        if shift < size:
            poly[shift:] -= poly[: size - shift].copy()
        for r in range(i):
            poly[r::i] = np.cumsum(poly[r::i])
    poly = np.maximum(poly, 0.0)
    total = poly.sum()
    u = min(u1, n1 * n2 - u1)
    lower = poly[: int(math.floor(u + 1e-9)) + 1].sum() / total
    return min(1.0, 2.0 * lower)


@pandas_udf(DoubleType())
def student_p(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(
        [student_two_sided(a, b) if pd.notna(a) and pd.notna(b) else None for a, b in zip(t, df)], dtype="float64"
    )


@pandas_udf(DoubleType())
def normal_p(z: pd.Series) -> pd.Series:
    return pd.Series([normal_two_sided(a) if pd.notna(a) else None for a in z], dtype="float64")


@pandas_udf(DoubleType())
def mann_whitney_p(n1: pd.Series, n2: pd.Series, u1: pd.Series, z: pd.Series, exact: pd.Series) -> pd.Series:
    """Exact p where ``exact`` is set, else the normal tail at ``z``."""
    out = []
    for a, b, u, zz, e in zip(n1, n2, u1, z, exact):
        if pd.isna(u):
            out.append(None)
        elif bool(e):
            out.append(mann_whitney_exact_two_sided(int(a), int(b), float(u)))
        else:
            out.append(normal_two_sided(zz) if pd.notna(zz) else None)
    return pd.Series(out, dtype="float64")


def student_p_value(t: Column, df: Column) -> Column:
    return student_p(t, df.cast("double"))
