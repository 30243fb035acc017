"""Retail jobs against their reference SQL, and the bucketed running sum against a plain window."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kassa.operators.prefix import running_sums
from kassa.plans import retail
from kassa.plans.sql import load

JOBS = [
    ("units_by_category", retail.units_by_category_job),
    ("units_by_subcategory", retail.units_by_subcategory_job),
    ("subcategory_box_stats", retail.subcategory_box_stats_job),
    ("average_check", retail.average_check_job),
    ("daily_average_check", retail.daily_average_check_job),
    ("promo_share", retail.promo_share_job),
    ("promo_share_by_category", retail.promo_share_by_category_job),
    ("category_margin", retail.category_margin_job),
    ("product_totals", retail.product_totals_job),
    ("top_products", retail.top_products_job),
    ("fill_product_names", retail.fill_product_names_job),
    ("abc_analysis", retail.abc_analysis_table_job),
]


@pytest.mark.parametrize("buckets", [None, 1, 3, 16])
def test_running_sums_match_window(spark, buckets):
    # A hot value shared by a third of the rows, plus groups.
    rows = [(i % 3, i if i % 3 else 7, f"n{i:04d}") for i in range(600)]
    df = spark.createDataFrame(rows, "g int, v long, name string")
    got = running_sums(df, [F.col("v") * -1, F.col("name")], {"run": "v"}, buckets=buckets)
    w = Window.orderBy(F.desc("v"), "name").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.sum("v").over(w))
    assert sorted(got.collect()) == sorted(want.collect())
    got_g = running_sums(df, [F.col("v"), F.col("name")], {"run": "v"}, partition_by=["g"], buckets=buckets)
    wg = Window.partitionBy("g").orderBy("v", "name").rowsBetween(Window.unboundedPreceding, 0)
    want_g = df.withColumn("run", F.sum("v").over(wg))
    assert sorted(got_g.collect()) == sorted(want_g.collect())


def test_retail_kpis_writes_six_tables(spark, sf0001):
    manifest = {r.table: r.rows for r in retail.retail_kpis_job(spark, sf0001).collect()}
    assert set(manifest) == {
        "units_by_category",
        "units_by_subcategory",
        "subcategory_box_stats",
        "average_check",
        "promo_share",
        "category_margin",
    }
    assert manifest["average_check"] == 1


def test_average_check_one_row_for_any_day(spark):
    rows = [
        # order 1: two lines, one repeated; order 2 has a null price and drops out.
        (1, "2022-01-13 10:00:00", 2, 1.25),
        (1, "2022-01-13 10:00:00", 2, 1.25),
        (1, "2022-01-13 10:05:00", 1, 0.10),
        (2, "2022-01-13 11:00:00", 1, None),
        (3, "2022-01-14 09:00:00", 3, 2.00),
    ]
    s = spark.createDataFrame(rows, "order_id int, accepted_at string, quantity int, price double").withColumn(
        "accepted_at", F.col("accepted_at").cast("timestamp_ntz")
    )
    got = retail.average_check(s, dt.date(2022, 1, 13)).collect()
    assert [tuple(r) for r in got] == [(dt.date(2022, 1, 13), 1, 5.1)]
    empty = retail.average_check(s, dt.date(2022, 2, 1)).collect()
    assert [tuple(r) for r in empty] == [(dt.date(2022, 2, 1), 0, None)]


def test_category_margin_by_hand(spark):
    rows = [("Сыры", 2, 10.0, 7.0), ("Сыры", 1, 5.0, 4.0), ("Хлеб", 1, 3.0, 3.5)]
    s = spark.createDataFrame(rows, "category string, quantity int, price double, cost_price double")
    got = {r.category: (r.margin_in_rub, r.margin_in_perc) for r in retail.category_margin(s).collect()}
    # 7 of 25 and -0.5 of 3.
    assert got == {"Сыры": (7.0, 28.0), "Хлеб": (-0.5, -16.67)}
