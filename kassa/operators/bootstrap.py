"""Redrawing with replacement in one pass: each unit gets a Poisson weight per redraw, seeded by a hash.

A unit drawn with replacement from many occurs about Poisson(1) times.  So the
units need not be gathered or sampled: weighted sums of every redraw are plain
aggregates, and the same units always get the same weights.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REDRAWS = 1000
# Chances of at most 0, 1, 2 ... draws of one unit.
AT_MOST = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(11)))


def _draws(uniform: Column) -> Column:
    """Poisson(1) number for a uniform draw from 0 to 1."""
    number = F.when(uniform < AT_MOST[0], 0)
    for k, chance in enumerate(AT_MOST[1:], 1):
        number = number.when(uniform < chance, k)
    return number.otherwise(len(AT_MOST))


def redrawn_sums(units: DataFrame, unit: list[str], by: list[str], sums: list[str], redraws: int = REDRAWS, seed: int = 1) -> DataFrame:
    """Sums of ``sums`` per ``by`` in every redraw of the units (``redraw`` from 0); ``unit`` names a unit's columns."""
    uniform = F.pmod(F.xxhash64("_unit", "redraw"), F.lit(1 << 40)) / float(1 << 40)
    drawn = (
        units.select(*by, *sums, F.xxhash64(*unit, F.lit(seed)).alias("_unit"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(redraws - 1))).alias("redraw"))
        .withColumn("_uniform", uniform)
        .withColumn("_times", _draws(F.col("_uniform")))
        .where("_times > 0")
    )
    return drawn.groupBy(*by, "redraw").agg(*[F.sum(F.col(c) * F.col("_times")).alias(c) for c in sums])
