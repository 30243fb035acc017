"""Level shifts and purchase sequences against plain enumeration."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from kassa.plans import levels, sequences
from kassa.session import read_table

MONDAY = dt.datetime(2021, 1, 4, 12)


def cheapest(values, least, penalty):
    """The best division of all there are."""
    options = []
    for n in range(len(values) // least):
        for cuts in combinations(range(least, len(values) - least + 1), n):
            edges = [0, *cuts, len(values)]
            if all(b - a >= least for a, b in zip(edges, edges[1:])):
                options.append((sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + n * penalty, list(cuts)))
    return min(options)[1]


def test_levels_are_the_best_division():
    draw = np.random.default_rng(1)
    sizes = Counter()
    for _ in range(60):
        values = np.repeat(draw.normal(0, 3, 4), 4) + draw.normal(size=16)
        found = levels.level_starts(values, 3, 6.0)
        assert found == cheapest(values, 3, 6.0)
        sizes[len(found)] += 1
    assert len(sizes) > 2


def test_shifts_are_found_and_flat_outlets_have_none(spark):
    draw = np.random.default_rng(2)
    rows = []
    for week in range(60):
        for outlet, level in [(1, 100.0), (2, 100.0 if week < 25 else 160.0), (3, 0.0 if week < 40 else 80.0)]:
            if level:
                rows += [(outlet, MONDAY + dt.timedelta(weeks=week, days=d), level + float(draw.normal(0, 8))) for d in (0, 6)]
    # One large payment is no new level.
    rows += [(None, MONDAY, 5.0), (2, MONDAY, None), (1, MONDAY + dt.timedelta(weeks=30), 5000.0)]
    tx = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "tx_id long, outlet_id long, ts timestamp, amount double")
    found = {r.outlet_id: r for r in levels.outlet_level_shifts(tx).collect()}
    assert found.keys() == {2, 3}
    assert found[2].week == (MONDAY + dt.timedelta(weeks=25)).date() and found[2].weeks == 35
    assert found[3].week == (MONDAY + dt.timedelta(weeks=40)).date() and found[3].before == 0
    assert found[2].before == pytest.approx(200, abs=10) and found[2].after == pytest.approx(320, abs=10)
    assert levels.outlet_level_shifts(tx.limit(0)).count() == 0


def holds(customer, pattern):
    """Whether the days of a pattern are met in turn."""
    days = iter(customer)
    return all(any(set(step) <= day for day in days) for step in pattern)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_sequences(spark, data_root, folder):
    orders = read_table(spark, str(data_root / folder), "shop_orders")
    bought = {}
    for r in orders.where("customer_id is not null and category is not null").collect():
        bought.setdefault(r.customer_id, {}).setdefault(r.order_date, set()).add(r.category)
    customers = [[days[d] for d in sorted(days)] for days in bought.values()]
    names = sorted({c for customer in customers for day in customer for c in day})
    steps = [s for n in (1, 2) for s in combinations(names, n)]
    patterns = [(a, b) for a in steps for b in steps if len(a) + len(b) <= 3] + [((a,), (b,), (c,)) for a in names for b in names for c in names]
    count = {p: sum(holds(c, p) for c in customers) for p in [*patterns, *((s,) for s in steps)]}
    expected = {p: (count[p], count[p] / len(customers), count[p] / count[p[:-1]]) for p in patterns if count[p] * 20 >= len(customers)}
    got = {tuple(tuple(sorted(s)) for s in r.sequence): (r.customers, r.share, r.went_on) for r in sequences.purchase_sequences(orders).collect()}
    assert expected and got.keys() == expected.keys()
    assert all(got[p] == pytest.approx(expected[p]) for p in expected)
