"""Return of new customers against reference SQL; reach against exact distinct counts."""

from __future__ import annotations

import datetime as dt

import pytest

from kassa.plans import loyalty, waybills
from kassa.plans.sql import load
from kassa.session import read_table
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, job", [("retention_survival", loyalty.retention_survival_job), ("waybill_near_matches", waybills.waybill_near_matches_job)])
def test_matches_reference_sql(spark, data_root, name, job, folder):
    root = str(data_root / folder)
    assert_same(job(spark, root), load(name), root)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_reach_is_within_its_error(spark, data_root, folder):
    root = str(data_root / folder)
    active = {}
    for r in read_table(spark, root, "shop_orders").select("customer_id", "order_date", "platform").distinct().collect():
        for platform in {None, r.platform}:
            active.setdefault(platform, {}).setdefault(r.order_date, set()).add(r.customer_id)
    first, last = min(active[None]), max(active[None])
    rows = loyalty.customer_reach_job(spark, root).collect()
    assert len(rows) == len({(r.day, r.platform) for r in rows}) == len(active) * ((last - first).days + 1)
    for r in rows:
        for n in loyalty.PERIODS:
            exact = len(set().union(*(active[r.platform].get(r.day - dt.timedelta(days=d), ()) for d in range(n))))
            assert abs(r[f"customers_{n}d"] - exact) <= max(1 if exact else 0, 0.05 * exact), (r, n, exact)
