"""Promotion-test jobs against reference SQL, and the statistics against brute force on built samples."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from kassa.functions.distributions import mann_whitney_exact_two_sided, normal_two_sided, student_two_sided
from kassa.operators import stats
from kassa.plans import abtest
from kassa.plans.sql import load

JOBS = [
    ("clean_ab_payments", abtest.clean_ab_payments_job),
    ("arm_summary", abtest.arm_summary_job),
    ("distribution_summary", abtest.distribution_summary_job),
    ("t_test", abtest.t_test_job),
    ("mann_whitney", abtest.mann_whitney_job),
    ("pearson_tenure", abtest.pearson_tenure_job),
    ("spearman_tenure", abtest.spearman_tenure_job),
    ("payment_histogram", abtest.payment_histogram_job),
    ("outlet_payment_histograms", abtest.outlet_payment_histograms_job),
    ("tenure_histogram", abtest.tenure_histogram_job),
    ("tenure_counts", abtest.tenure_counts_job),
    ("mean_check_by_tenure", abtest.mean_check_by_tenure_job),
    ("null_profile", abtest.null_profile_job),
    ("describe_numeric", abtest.describe_numeric_job),
    ("non_null_by_arm", abtest.non_null_by_arm_job),
]


def _brute_u(a, b):
    pooled = sorted(a + b)
    ranks = {}
    for v in set(pooled):
        pos = [i + 1 for i, x in enumerate(pooled) if x == v]
        ranks[v] = sum(pos) / len(pos)
    r1 = sum(ranks[v] for v in a)
    return r1 - len(a) * (len(a) + 1) / 2


def test_stratified_tests_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    # Outlet 1: big arms with ties; outlet 2: a small tie-free arm (exact p); outlet 3: one arm only.
    for _ in range(60):
        rows.append((1, "control", float(rng.randint(1, 20))))
        rows.append((1, "test", float(rng.randint(3, 22))))
    for i in range(12):
        rows.append((2, "control", 10.0 + i * 1.5))
    for i in range(5):
        rows.append((2, "test", 11.25 + i * 2.0))
    rows += [(3, "test", 5.0), (3, "test", 6.0), (3, "Test", 7.0)]
    df = spark.createDataFrame(rows, "id_point long, id_group string, sum_pay double")
    got = {r.id_point: r for r in abtest.stratified_tests(df).collect()}
    for point in (1, 2):
        a = [v for p, g, v in rows if p == point and g == "control"]
        b = [v for p, g, v in rows if p == point and g == "test"]
        n1, n2 = len(a), len(b)
        m1, m2 = sum(a) / n1, sum(b) / n2
        v1 = sum((x - m1) ** 2 for x in a) / (n1 - 1)
        v2 = sum((x - m2) ** 2 for x in b) / (n2 - 1)
        sp2 = ((n1 - 1) * v1 + (n2 - 1) * v2) / (n1 + n2 - 2)
        t = (m1 - m2) / math.sqrt(sp2 * (1 / n1 + 1 / n2))
        assert got[point].t_stat == pytest.approx(t, rel=1e-9)
        assert got[point].t_pvalue == pytest.approx(student_two_sided(t, n1 + n2 - 2), rel=1e-9)
        u1 = _brute_u(a, b)
        assert got[point].u1 == pytest.approx(u1)
        assert got[point].u1 + _brute_u(b, a) == pytest.approx(n1 * n2)
    # Exact p of outlet 2 by enumerating every assignment of ranks.
    a = [v for p, g, v in rows if p == 2 and g == "control"]
    n1, n2 = 12, 5
    u = got[2].u1
    us = [sum(c) + n1 - n1 * (n1 + 1) / 2 for c in itertools.combinations(range(n1 + n2), n1)]
    um = max(u, n1 * n2 - u)
    assert got[2].u_pvalue == pytest.approx(min(1.0, 2 * sum(x >= um for x in us) / len(us)))
    assert got[3].t_stat is None and got[3].u1 is None and got[3].n_control == 0


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.integers(0, 50, 400), np.full(300, 7)]).astype(float)
    df = spark.createDataFrame([(int(i % 3), float(v)) for i, v in enumerate(vals)], "g int, v double")
    levels = [0.0, 0.1, 0.25, 0.5, 0.9, 0.995, 1.0]
    got = {(r.g, r._li): r.value for r in stats.exact_quantiles(df, "v", levels, ["g"]).collect()}
    for g in range(3):
        sub = vals[np.arange(len(vals)) % 3 == g]
        for i, p in enumerate(levels):
            assert got[(g, i)] == pytest.approx(float(np.quantile(sub, p)))


def test_approx_quantiles_rank_bound(spark, sf001):
    clean = abtest.clean_ab_payments_job(spark, sf001)
    values = {}
    for r in clean.select("id_group", "sum_pay").collect():
        values.setdefault(r.id_group, []).append(r.sum_pay)
    for r in abtest.payment_quantiles_approx(clean).collect():
        xs = sorted(values[r.id_group])
        n = len(xs)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r.value]
        assert ranks and min(abs(k - r.level * n) for k in ranks) <= 0.001 * n + 1


def test_p_value_functions():
    assert normal_two_sided(1.959963984540054) == pytest.approx(0.05, rel=1e-9)
    assert student_two_sided(2.3060041350333704, 8) == pytest.approx(0.05, rel=1e-8)
    assert mann_whitney_exact_two_sided(3, 4, 0) == pytest.approx(2 / 35)
    # One arm far smaller than the other: the tail is 1 of all choices of 8 places.
    assert mann_whitney_exact_two_sided(8, 3000, 0) == pytest.approx(2 / math.comb(3008, 8), rel=1e-9)


def test_constant_columns_have_no_correlation(spark):
    rows = spark.range(200_003).select((F.col("id") % 977).cast("double").alias("x"), F.lit(0.1).alias("y"))
    for result in (stats.pearson(rows, "x", "y").first(), stats.spearman(rows, "x", "y").first()):
        assert tuple(result) == (200_003, None, None)


def test_rank_test_without_rows_has_sizes(spark):
    empty = spark.createDataFrame([], "v double, arm string")
    result = stats.mann_whitney(empty, "v", "arm").first()
    assert (result.n1, result.n2, result.u1, result.u_pvalue) == (0, 0, None, None)
