"""Outlet jobs against reference SQL, and overlapping address periods on built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from kassa.plans import outlets
from kassa.plans.sql import load
from tests.compare import assert_same

JOBS = [
    ("outlet_counts", outlets.outlet_counts_job),
    ("outlet_share", outlets.outlet_share_job),
    ("period_dynamics", outlets.period_dynamics_job),
    ("transactions_by_address", outlets.transactions_by_address_job),
    ("sales_forecast", outlets.sales_forecast_job),
    ("outlet_month_matrix", outlets.outlet_month_matrix_job),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_matches_reference_sql(spark, sf001, name, job):
    assert_same(job(spark, sf001), load(name), sf001)


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_odd_tables(spark, data_root, name, job):
    odd = str(data_root / "odd")
    assert_same(job(spark, odd), load(name), odd)


def test_nested_overlap_returns_to_outer_period(spark):
    d = dt.date
    history = spark.createDataFrame(
        [
            (1, "A ", d(2020, 1, 1), None),
            (1, "B", d(2020, 3, 1), d(2020, 4, 1)),
            (1, "B", d(2020, 3, 1), d(2020, 4, 1)),
            (2, "C", d(2020, 6, 1), None),
        ],
        "outlet_id long, address string, valid_from date, valid_to date",
    )
    t = dt.datetime
    tx = spark.createDataFrame(
        [
            (1, 1, t(2020, 2, 1), 1.0),
            (2, 1, t(2020, 3, 15), 2.0),
            (3, 1, t(2020, 5, 1), 4.0),
            (4, 2, t(2020, 5, 1), 8.0),
        ],
        "tx_id long, outlet_id long, ts timestamp_ntz, amount double",
    )
    got = {(r.outlet_id, r.address): (r.transactions, r.amount) for r in outlets.transactions_by_address(tx, history).collect()}
    assert got == {(1, "A"): (2, 5.0), (1, "B"): (1, 2.0), (2, None): (1, 8.0)}
