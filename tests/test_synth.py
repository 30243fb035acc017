"""Synthetic orders: reproducible, partition-independent, ids dense, activity follows the age bands."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kassa.operators.prefix import running_sums
from kassa.plans import synth
from kassa.session import run_dir


def test_orders_are_reproducible_and_follow_bands(spark):
    customers = synth.gen_customers(spark, n_days=60, per_day=20, seed=7).select("customer_id", "signup_date")
    products = synth.gen_products(spark, 50, ["a", "b", "c", "d"], seed=7)
    end = dt.date(2020, 3, 31)
    one = synth.gen_orders(customers, products, end, seed=3)
    two = synth.gen_orders(customers.repartition(7), products.repartition(3), end, seed=3)
    a, b = sorted(map(tuple, one.collect())), sorted(map(tuple, two.collect()))
    assert a == b
    ids = [r[0] for r in a]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    assert all(50 <= r[3] <= 5000 and r[4] in ("mobile", "desktop") and r[5] in "abcd" for r in a)
    # Share of active customer-days per age band is near its probability.
    days = one.select("customer_id", "order_date").distinct().join(customers, "customer_id")
    age = F.datediff("order_date", "signup_date")
    young = days.filter(age < 7).count()
    exposure = customers.count() * 7
    assert young / exposure == pytest.approx(0.5, abs=0.05)
    per_day = one.groupBy("customer_id", "order_date").count().agg(F.avg("count")).first()[0]
    assert per_day == pytest.approx(1 * .35 + 2 * .25 + 3 * .2 + 4 * .15 + 5 * .05, abs=0.15)


def test_orders_are_never_broadcast(spark, monkeypatch):
    customers = synth.gen_customers(spark, n_days=30, per_day=5, seed=7).select("customer_id", "signup_date")
    folder = run_dir(spark, "customers")
    customers.write.parquet(folder)
    products = synth.gen_products(spark, 50, ["a", "b"], seed=7)
    numbered, found = [], []
    monkeypatch.setattr(synth, "running_sums", lambda df, *rest: numbered.append(df) or running_sums(df, *rest))
    for limit in (50, 49):
        monkeypatch.setattr(synth, "BROADCAST_PRODUCTS", limit, raising=False)
        orders = synth.gen_orders(spark.read.parquet(folder), products, dt.date(2020, 6, 30), seed=3)
        found.append(sorted(map(tuple, orders.collect())))
        joins = [line for line in numbered[-1]._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [_pix" in line]
        assert joins and all(("BuildRight" if limit == 50 else "SortMergeJoin") in line for line in joins)
    assert found[0] and found[0] == found[1]


def test_seeded_job_reads_tables(spark, sf0001):
    df = synth.synth_orders_job(spark, sf0001)
    assert df.columns == ["order_id", "customer_id", "order_date", "order_amount", "platform", "category"]
    assert df.count() > 0
