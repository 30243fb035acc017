"""Open requests, payment gaps, frequent baskets and the promotion's effect against plain versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from kassa.operators import bootstrap
from kassa.plans import abtest, baskets, contacts
from kassa.plans.sql import load
from kassa.session import read_table


def counted(requests):
    """Backlog per day, by going through all moments in order."""
    change = Counter({})
    for made, called in requests:
        if called != made:
            change[made] += 1
            if called:
                change[called] -= 1
    moments = sorted({m for pair in requests for m in pair if m})
    day, last = moments[0].date(), moments[-1].date()
    rows, waiting = {}, 0
    while day <= last:
        peak, at = None, None
        for moment in sorted({dt.datetime.combine(day, dt.time()), *(m for m in moments if m.date() == day)}):
            waiting += change[moment]
            if peak is None or waiting > peak:
                peak, at = waiting, moment
        rows[day] = (sum(m.date() == day for m, _ in requests), sum(bool(c) and c.date() == day for _, c in requests), waiting, peak, at)
        day += dt.timedelta(days=1)
    return rows


def test_open_requests(spark, data_root):
    root = str(data_root / "odd")
    answers = [(r.request_ts, r.call_ts) for r in contacts.request_response_job(spark, root).collect()]
    assert {r[0]: tuple(r)[1:] for r in contacts.open_requests_peak_job(spark, root).collect()} == counted(answers)


def test_open_requests_at_one_moment(spark):
    at = lambda day, hour: dt.datetime(2021, 3, day, hour)
    answers = [(at(1, 0), at(1, 0)), (at(1, 5), at(4, 0)), (at(1, 5), at(1, 7)), (at(1, 7), None), (at(4, 3), None)]
    frame = spark.createDataFrame(answers, "request_ts timestamp_ntz, call_ts timestamp_ntz")
    assert {r[0]: tuple(r)[1:] for r in contacts.open_requests_peak(frame).collect()} == counted(answers)
    assert contacts.open_requests_peak(frame.where("false")).count() == 0


@pytest.mark.parametrize("least", ["0.005", "0.05"])
def test_frequent_baskets(spark, data_root, least):
    root = str(data_root / "odd")
    lines, products = read_table(spark, root, "retail_lines"), read_table(spark, root, "retail_products")
    names = {r.product_id: r.name for r in products.collect() if r.name is not None}
    receipts = defaultdict(set)
    for r in lines.select("order_id", "product_id").collect():
        if r.product_id in names:
            receipts[r.order_id].add(names[r.product_id])
    reached = lambda n: n * 1000 >= len(receipts) * int(float(least) * 1000)
    single = Counter(i for items in receipts.values() for i in items)
    expected, size = {}, 2
    while found := {s: n for s, n in Counter(c for i in receipts.values() for c in combinations(sorted(x for x in i if reached(single[x])), size)).items() if reached(n)}:
        expected |= found
        size += 1
    got = {tuple(r["items"]): r for r in baskets.frequent_baskets(lines, products, least).collect()}
    assert {s: r.baskets for s, r in got.items()} == expected
    for items, r in got.items():
        assert r.support == pytest.approx(r.baskets / len(receipts))
        assert r.lift == pytest.approx(r.support / math.prod(single[i] / len(receipts) for i in items))


def test_promotion_effect(spark, data_root):
    """The interval is that of the mean of clients' payments, where both arms have enough clients."""
    clean = abtest.clean_ab_payments_job(spark, str(data_root / "sf0.1")).where("id_group in ('control', 'test')")
    arms = defaultdict(lambda: defaultdict(list))
    for n, r in enumerate(clean.collect()):
        for point in (None, r.id_point):
            arms[point, r.id_group][f"alone {n}" if r.id_client is None else r.id_client].append(r.sum_pay)
    rows = {r.id_point: r for r in abtest.promo_effect_interval(clean).collect()}
    assert rows.keys() == {p for p, g in arms if (p, "control") in arms and (p, "test") in arms}
    for point, row in rows.items():
        control, test = (list(arms[point, g].values()) for g in ("control", "test"))
        assert (row.clients_control, row.clients_test) == (len(control), len(test))
        means = [sum(map(sum, a)) / sum(map(len, a)) for a in (control, test)]
        assert row.effect == pytest.approx(means[1] - means[0])
        if min(len(control), len(test)) < 2:
            assert row.lower is None and row.upper is None
        elif min(len(control), len(test)) >= 30:
            se = math.sqrt(sum(sum((sum(c) - len(c) * m) ** 2 for c in a) / sum(map(len, a)) ** 2 for a, m in zip((control, test), means)))
            assert abs(row.lower - row.effect + 1.96 * se) < 0.5 * se and abs(row.upper - row.effect - 1.96 * se) < 0.5 * se
    again = abtest.promo_effect_interval(clean.repartition(7, "sum_pay")).collect()
    assert {r.id_point: r for r in again} == rows


def test_poisson_weights(spark):
    units = spark.range(2000).selectExpr("id", "1 as n")
    totals = [r.n for r in bootstrap.redrawn_sums(units, ["id"], [], ["n"], 200).collect()]
    assert len(totals) == 200 and abs(sum(totals) / 200 - 2000) < 15
    assert 1400 < sum((t - 2000) ** 2 for t in totals) / 200 < 2700
