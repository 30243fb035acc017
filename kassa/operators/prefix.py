"""Running sums in a global order without a single-partition window.

An ``orderBy`` window with no partition key runs in one task.  Here the rows
are dealt into ordered buckets by a range partitioning on the full sort key,
and written once to the shared folder with their bucket's number.  The totals
of the buckets (one small row each) are accumulated into offsets, and the
window runs inside each bucket only.  The sort key breaks every tie, so even a
value shared by a third of the rows spreads over many buckets.

There are as many buckets as the session has shuffle partitions; adaptive
execution merges them while they are small, down to one for a small input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.session import run_dir

_BUCKET = "_bucket"


def running_sums(
    df: DataFrame,
    order: list[Column],
    sums: dict[str, str],
    partition_by: list[str] | None = None,
    buckets: int | None = None,
    totals: dict[str, str] | None = None,
) -> DataFrame:
    """Adds, for each ``out: col`` of ``sums``, the inclusive running sum of ``col``.

    ``order`` must order the rows totally (its last columns break ties) and
    hold no nulls.  With ``partition_by`` the sums restart for each group; the
    group columns lead the sort key, so a large group still spans buckets.
    ``buckets`` fixes the number of buckets instead of leaving it to the session.
    Each ``out: running`` of ``totals`` adds the final value of a running sum.
    """
    groups = list(partition_by or [])
    path = run_dir(df.sparkSession, "running-sums")
    key = [F.col(g) for g in groups] + list(order)
    dealt = df.repartitionByRange(*([buckets] if buckets else []), *key)
    dealt.withColumn(_BUCKET, F.spark_partition_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)

    earlier = Window.partitionBy(*groups).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(*groups, _BUCKET)
        .agg(*[F.sum(c).alias(f"_total_{o}") for o, c in sums.items()])
        .select(
            *groups,
            _BUCKET,
            *[F.coalesce(F.sum(f"_total_{o}").over(earlier), F.lit(0)).alias(f"_offset_{o}") for o in sums],
            *[F.sum(f"_total_{o}").over(Window.partitionBy(*groups)).alias(f"_all_{out}") for out, o in (totals or {}).items()],
        )
    )
    so_far = Window.partitionBy(*groups, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = rows.select("*", *[F.sum(c).over(so_far).alias(f"_within_{o}") for o, c in sums.items()])
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in (*groups, _BUCKET)]
    return within.alias("a").join(offsets.alias("b"), same).select(
        *[F.col(f"a.`{c}`") for c in df.columns],
        *[(F.col(f"a._within_{o}") + F.col(f"b._offset_{o}")).alias(o) for o in sums],
        *[F.col(f"b._all_{out}").alias(out) for out in totals or {}],
    )
