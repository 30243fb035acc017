"""Ledger ageing, retention, sample check and invoice amounts against reference SQL or brute force."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import mean, variance

import pytest

from kassa.plans import abtest
from kassa.plans.sql import load


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_check(spark, data_root, folder):
    root = str(data_root / folder)
    clients, tenures = defaultdict(lambda: (set(), set())), defaultdict(lambda: ([], []))
    for r in abtest.clean_ab_payments_job(spark, root).where("id_group in ('control', 'test')").collect():
        for point in (None, r.id_point):
            arm = r.id_group == "test"
            clients[point][arm].update({r.id_client} - {None})
            tenures[point][arm].extend([r.months_reg] if r.months_reg is not None else [])
    got = {r.id_point: r for r in abtest.ab_sample_check_job(spark, root).collect()}
    assert got.keys() == clients.keys()
    for point, (a, b) in clients.items():
        row, half = got[point], (len(a) + len(b)) / 2
        assert (row.clients_control, row.clients_test, row.clients_in_both) == (len(a), len(b), len(a & b))
        if half:
            chi2 = ((len(a) - half) ** 2 + (len(b) - half) ** 2) / half
            assert row.chi2 == pytest.approx(chi2) and row.p_value == pytest.approx(math.erfc(math.sqrt(chi2 / 2)))
        x, y = tenures[point]
        if min(len(x), len(y)) < 2 or not variance(x) + variance(y):
            assert row.tenure_diff is None
        else:
            assert row.tenure_diff == pytest.approx((mean(x) - mean(y)) / math.sqrt((variance(x) + variance(y)) / 2))
