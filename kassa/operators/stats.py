"""Statistical aggregates as Spark plans: moments, rank sums, correlations, exact quantiles, histograms.

Every operator reduces the data to one row per group inside Spark (with
map-side partial aggregation); only those rows reach the pandas UDFs that
turn statistics into p-values.  Rank statistics work on value counts: the
rows are first reduced to one row per (group, value), the counts are
accumulated in value order with a bucketed running sum, and mid-ranks follow
from the running count, so no group's values are ever collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.distributions import mann_whitney_p, student_p_value
from kassa.operators.prefix import running_sums

ARMS = ("control", "test")


def _safe_sqrt(c: Column) -> Column:
    return F.when(c >= 0, F.sqrt(c))


def arm_moments(df: DataFrame, value: str, arm: str, by: list[str] | None = None, arms=ARMS) -> DataFrame:
    """Per group: size, mean and sample variance of each arm, in one pass."""
    by = list(by or [])
    a, b = arms
    v = F.col(value)
    agg = [
        F.count(F.when(F.col(arm) == a, v)).alias("n1"),
        F.count(F.when(F.col(arm) == b, v)).alias("n2"),
        F.avg(F.when(F.col(arm) == a, v)).alias("m1"),
        F.avg(F.when(F.col(arm) == b, v)).alias("m2"),
        F.var_samp(F.when(F.col(arm) == a, v)).alias("v1"),
        F.var_samp(F.when(F.col(arm) == b, v)).alias("v2"),
    ]
    return df.groupBy(*by).agg(*agg) if by else df.agg(*agg)


def pooled_t(moments: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Adds the pooled-variance Student statistic, degrees of freedom, p-value and verdict."""
    n1, n2 = F.col("n1"), F.col("n2")
    dfree = n1 + n2 - 2
    sp2 = F.try_divide((n1 - 1) * F.col("v1") + (n2 - 1) * F.col("v2"), dfree.cast("double"))
    ok = (n1 >= 2) & (n2 >= 2) & (sp2 > 0)
    t = F.when(ok, (F.col("m1") - F.col("m2")) / F.sqrt(sp2 * (1.0 / n1 + 1.0 / n2)))
    out = moments.withColumn("t_stat", t).withColumn("df", dfree.cast("long"))
    out = out.withColumn("t_pvalue", F.when(F.col("t_stat").isNotNull(), student_p_value(F.col("t_stat"), F.col("df"))))
    return out.withColumn("t_significant", F.when(F.col("t_pvalue").isNotNull(), F.col("t_pvalue") < alpha))


def value_counts(df: DataFrame, value: str, arm: str, by: list[str] | None = None, arms=ARMS) -> DataFrame:
    """One row per (group, value): how many rows of each arm hold it."""
    by = list(by or [])
    a, b = arms
    return (
        df.filter(F.col(arm).isin(a, b) & F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count_if(F.col(arm) == a).alias("c1"), F.count_if(F.col(arm) == b).alias("c2"))
        .withColumn("k", F.col("c1") + F.col("c2"))
    )


def with_mid_ranks(counts: DataFrame, value: str, count: str, by: list[str] | None = None) -> DataFrame:
    """Adds ``mid_rank``: the mean 1-based position of the tied rows holding each value, within its group."""
    by = list(by or [])
    run = running_sums(counts, [F.col(value)], {"_run": count}, partition_by=by)
    return run.withColumn("mid_rank", F.col("_run") - (F.col(count) - 1) / 2.0).drop("_run")


def mann_whitney(df: DataFrame, value: str, arm: str, by: list[str] | None = None, alpha: float = 0.05, arms=ARMS) -> DataFrame:
    """U of the first arm, z, two-sided p (exact for small tie-free samples) and verdict, per group."""
    by = list(by or [])
    ranked = with_mid_ranks(value_counts(df, value, arm, by, arms), value, "k", by)
    k = F.col("k").cast("double")
    agg = [
        F.coalesce(F.sum("c1"), F.lit(0)).alias("n1"),
        F.coalesce(F.sum("c2"), F.lit(0)).alias("n2"),
        F.sum(F.col("c1") * F.col("mid_rank")).alias("r1"),
        F.sum(k * k * k - k).alias("ties"),
        F.max("k").alias("max_k"),
    ]
    s = ranked.groupBy(*by).agg(*agg) if by else ranked.agg(*agg)
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1 + n2
    u1 = F.col("r1") - n1 * (n1 + 1) / 2
    var = n1 * n2 / 12.0 * (n + 1 - F.try_divide(F.col("ties"), n * (n - 1)))
    sigma = _safe_sqrt(var)
    ok = (F.col("n1") > 0) & (F.col("n2") > 0) & (sigma > 0)
    s = s.withColumn("u1", F.when(ok, u1)).withColumn("z", F.when(ok, (F.abs(u1 - n1 * n2 / 2) - 0.5) / sigma))
    exact = (F.col("max_k") <= 1) & (F.least("n1", "n2") <= 8)
    s = s.withColumn(
        "u_pvalue", mann_whitney_p(F.col("n1"), F.col("n2"), F.col("u1"), F.col("z"), F.coalesce(exact, F.lit(False)))
    )
    return s.withColumn("u_significant", F.when(F.col("u_pvalue").isNotNull(), F.col("u_pvalue") < alpha))


def correlation_p(r: Column, n: Column) -> Column:
    """Two-sided p of a correlation coefficient via Student's t with n - 2 degrees of freedom."""
    df = n - 2
    t = r * F.sqrt(F.try_divide(df.cast("double"), 1 - r * r))
    return F.when(F.abs(r) >= 1, F.lit(0.0)).otherwise(student_p_value(t, df))


def _pearson_from_sums(n, sx, sy, sxx, syy, sxy) -> Column:
    cov = sxy - sx * sy / n
    vx = sxx - sx * sx / n
    vy = syy - sy * sy / n
    return F.when((n >= 3) & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))


def _varies(*columns: str) -> Column:
    """Whether no column is constant; rounding can give a constant one a variance."""
    tests = [F.min(c) < F.max(c) for c in columns]
    return reduce(lambda a, b: a & b, tests)


def _within_one(r: Column) -> Column:
    """A correlation without rounding beyond -1 and 1; null stays null, which ``greatest`` would skip."""
    return F.when(r.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """n, r and p of two columns over rows where both are present."""
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    s = rows.agg(
        F.count("*").alias("n"),
        F.covar_samp(F.col(x).cast("double"), F.col(y).cast("double")).alias("cov"),
        F.stddev_samp(F.col(x).cast("double")).alias("sx"),
        F.stddev_samp(F.col(y).cast("double")).alias("sy"),
        _varies(x, y).alias("varies"),
    )
    r = F.when((F.col("n") >= 3) & F.col("varies"), F.col("cov") / (F.col("sx") * F.col("sy")))
    s = s.select("n", _within_one(r).alias("r"))
    return s.withColumn("p_value", F.when(F.col("r").isNotNull(), correlation_p(F.col("r"), F.col("n"))))


def spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """n, rho and p: Pearson correlation of mid-ranks, computed from (x, y) pair counts."""
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    pairs = rows.groupBy(x, y).agg(F.count("*").alias("c"))
    rx = with_mid_ranks(pairs.groupBy(x).agg(F.sum("c").alias("cx")), x, "cx").select(x, F.col("mid_rank").alias("rx"))
    ry = with_mid_ranks(pairs.groupBy(y).agg(F.sum("c").alias("cy")), y, "cy").select(y, F.col("mid_rank").alias("ry"))
    ranked = pairs.join(rx, x).join(ry, y)
    c = F.col("c").cast("double")
    s = ranked.agg(
        F.sum("c").alias("n"),
        F.sum(c * F.col("rx")).alias("sx"),
        F.sum(c * F.col("ry")).alias("sy"),
        F.sum(c * F.col("rx") * F.col("rx")).alias("sxx"),
        F.sum(c * F.col("ry") * F.col("ry")).alias("syy"),
        F.sum(c * F.col("rx") * F.col("ry")).alias("sxy"),
        _varies(x, y).alias("varies"),
    )
    n = F.col("n").cast("double")
    rho = _pearson_from_sums(n, F.col("sx"), F.col("sy"), F.col("sxx"), F.col("syy"), F.col("sxy"))
    rho = F.when(F.col("varies"), _within_one(rho))
    s = s.select(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), rho.alias("rho"))
    return s.withColumn("p_value", F.when(F.col("rho").isNotNull(), correlation_p(F.col("rho"), F.col("n"))))


def exact_quantiles(df: DataFrame, value: str, levels: list[float], by: list[str] | None = None) -> DataFrame:
    """Quantiles with linear interpolation at position p * (n - 1), one row per (group, level)."""
    by = list(by or [])
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("_c"))
    return quantiles_from_counts(counts, value, "_c", levels, by)


def quantiles_from_counts(counts: DataFrame, value: str, count: str, levels: list[float], by: list[str]) -> DataFrame:
    """The same from one row per (group, value) with its ``count``.

    The counts are accumulated in value order, so each value covers a range of
    positions; one aggregate picks the two values around every level's
    position.  No group's values are held in one place.
    """
    picks = [F.struct(F.lit(float(p)).alias("level"), F.lit(i).alias("_li"), _picked(value, count, p).alias("value")) for i, p in enumerate(levels)]
    listed = _placed(counts, value, count, by).groupBy(*by).agg(F.array(*picks).alias("_picks"))
    return listed.select(*by, F.inline("_picks")).filter(F.col("value").isNotNull())


def _placed(counts: DataFrame, value: str, count: str, by: list[str]) -> DataFrame:
    """Counts with the last position of each value, ``_to``, and the size of its group, ``_n``."""
    return running_sums(counts, [F.col(value)], {"_to": count}, partition_by=by, totals={"_n": "_to"})


def _picked(value: str, count: str, level: float) -> Column:
    """Aggregate over ``_placed`` rows: the value at a level, interpolated between its neighbours."""
    at = F.lit(float(level)) * (F.col("_n") - 1)
    low, high = (
        F.max(F.when((edge >= F.col("_to") - F.col(count)) & (edge < F.col("_to")), F.col(value).cast("double")))
        for edge in (F.floor(at), F.ceil(at))
    )
    part = F.max(at - F.floor(at))
    return F.when(part == 0, low).otherwise(low + (high - low) * part)


def bin_width_rule(n: Column, value_range: Column, iqr: Column) -> Column:
    """Automatic bin width: min(max(Freedman-Diaconis, range / (2 sqrt n)), Sturges)."""
    nd = n.cast("double")
    fd = 2.0 * iqr / F.pow(nd, 1.0 / 3.0)
    sqrt_rule = value_range / (2.0 * F.sqrt(nd))
    sturges = value_range / (F.log2(nd) + 1.0)
    return F.least(F.greatest(fd, sqrt_rule), sturges)


def histogram(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Equal-width bins per group by the automatic width rule, empty bins listed; last bin closed.

    Rows are reduced to counts per (group, value) first; edges come from each
    group's minimum, maximum and quartiles.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("_c"))
    return histogram_from_counts(counts, value, "_c", by)


def with_group(rows: DataFrame, groups: DataFrame, by: list[str], how: str = "inner") -> DataFrame:
    """Rows with the other columns of their group, where a null key is a group like any other."""
    groups = groups.withColumnsRenamed({b: f"_of_{b}" for b in by})
    same = [F.col(b).eqNullSafe(F.col(f"_of_{b}")) for b in by]
    return rows.join(groups, same, how).drop(*[f"_of_{b}" for b in by])


def histogram_from_counts(counts: DataFrame, value: str, count: str, by: list[str]) -> DataFrame:
    """The same from one row per (group, value) with its ``count``; groups may be null."""
    v = F.col(value).cast("double")
    placed = _placed(counts, value, count, by)
    stats = placed.groupBy(*by).agg(
        F.max("_n").alias("_size"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
        (_picked(value, count, 0.75) - _picked(value, count, 0.25)).alias("_iqr"),
    )
    rng = F.col("_max") - F.col("_min")
    h = bin_width_rule(F.col("_size"), rng, F.col("_iqr"))
    k = F.when(rng == 0, F.lit(1)).otherwise(F.greatest(F.lit(1), F.ceil(rng / h))).cast("int")
    stats = stats.withColumn("_k", k).withColumn("_w", rng / F.col("_k"))

    def lo(b: Column) -> Column:
        return F.col("_min") + (b - 1) * F.col("_w")

    raw = F.floor((v - F.col("_min")) / F.col("_w")).cast("int") + 1
    first = F.when(F.col("_w") == 0, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.col("_k")))
    assigned = with_group(placed, stats, by).withColumn("_b0", first)
    fix = (
        F.when((F.col("_b0") > 1) & (v < lo(F.col("_b0"))), F.col("_b0") - 1)
        .when((F.col("_b0") < F.col("_k")) & (v >= lo(F.col("_b0") + 1)), F.col("_b0") + 1)
        .otherwise(F.col("_b0"))
    )
    filled = assigned.groupBy(*by, fix.alias("bin")).agg(F.sum(count).alias("count"))
    bins = stats.select(*by, "_min", "_max", "_k", "_w", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("bin"))
    hi = F.when(F.col("bin") == F.col("_k"), F.col("_max")).otherwise(F.col("_min") + F.col("bin") * F.col("_w"))
    return with_group(bins, filled, [*by, "bin"], "left").select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        lo(F.col("bin")).alias("lo"),
        hi.alias("hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )
