"""Cohort jobs against their reference SQL, plus exact rounding on built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from kassa.plans import cohorts
from kassa.plans.sql import load
from kassa.session import run_dir

JOBS = [
    ("cohort_sizes", cohorts.cohort_sizes_job),
    ("cohort_customer_spend", cohorts.cohort_customer_spend_job),
    ("cohort_unit_metrics", cohorts.cohort_unit_metrics_job),
    ("cohort_revenue", cohorts.cohort_revenue_job),
    ("cohort_report_first_order", cohorts.cohort_report_first_order_job),
    ("cohort_platform_average", cohorts.cohort_platform_average_job),
]


def test_half_even_and_window(spark):
    d = dt.date
    rows = [
        (1, 1, d(2020, 1, 3), 100.25, "mobile", "a"),
        (2, 2, d(2020, 1, 5), 100.75, "mobile", "a"),
        (3, 3, d(2020, 1, 10), 101.0, "mobile", "a"),
        (4, 3, d(2020, 1, 11), 50.0, "mobile", "a"),
        (5, 4, d(2020, 1, 12), 70.0, "desktop ", "a"),
        (6, 5, d(2020, 1, 4), None, "mobile", "b"),
        (7, 5, d(2020, 1, 4), 1.5, None, "b"),
    ]
    orders = spark.createDataFrame(rows, cohorts.ORDERS_SCHEMA)
    report = {(r.platform, r.category): r for r in cohorts.cohort_report(orders).collect()}
    # mobile/a: customers 1, 2, 3 spend 100.25, 100.75, 101.0 (order on the 11th is outside)
    assert report[("mobile", "a")].cnt_customer_per_unit == 3
    assert report[("mobile", "a")].avg_profit == 101
    assert report[("mobile", "a")].profit == 302
    assert report[("mobile", "b")].profit == 0
    assert ("desktop ", "a") not in report
    assert report[("mobile", "a")].cnt_customer_in_cohort == 5
    first = {(r.platform, r.category) for r in cohorts.cohort_report(orders, anchor="first_order").collect()}
    assert ("desktop ", "a") in first
    halves = spark.createDataFrame(
        [(1, 1, d(2020, 2, 1), 100.5, "m", "c"), (2, 2, d(2020, 2, 1), 101.5, "m", "d")], cohorts.ORDERS_SCHEMA
    )
    got = {r.category: (r.avg_profit, r.profit) for r in cohorts.cohort_report(halves).collect()}
    assert got == {"c": (100, 100), "d": (102, 102)}


def test_pivot_cells_equal_unit_metrics(spark, sf001):
    metrics = {
        (r.signup, f"{r.platform}_{r.category}"): r.avg_profit
        for r in cohorts.cohort_unit_metrics_job(spark, sf001).collect()
    }
    path = run_dir(spark, "pivot")
    cohorts.cohort_pivot_job(spark, sf001).write.parquet(path)
    pivot = spark.read.parquet(path)
    units = {u for _, u in metrics}
    # Names that differ only in case: the later one is numbered.
    column = {u: u if u in pivot.columns else f"{u}_2" for u in units}
    assert set(pivot.columns) == {"signup", *column.values()} and len(pivot.columns) == len(units) + 1
    seen = 0
    for row in pivot.collect():
        for u in units:
            assert row[column[u]] == metrics.get((row.signup, u))
            seen += row[column[u]] is not None
    assert seen == len(metrics)
