"""The document probably meant by a waybill, on small made-up tables."""

from __future__ import annotations

from kassa.plans.waybills import waybill_near_matches


def test_odd_rows_and_reads_of_the_lines(spark, tmp_path):
    # Made up for the test: a repeated line, missing and unreadable dates, a missing number and supplier.
    lines = [("1234", None, "05.01.2023"), ("1234", None, "05.01.2023"), ("777777", "x", None), (None, "x", "05.01.2023"), ("55", "x", "bad"), ("900", "x", "05.01.2023")]
    documents = [("1235", "01.01.23"), ("1235", "01.01.23"), ("1244", "04.01.23"), ("56", "02.01.23"), ("54", ""), ("900", "05.01.23")]
    spark.createDataFrame(lines, "waybill_no string, supplier string, waybill_date string").write.parquet(f"{tmp_path}/lines")
    register = spark.createDataFrame([(*d, "СчФктр") for d in documents], "doc_no string, doc_date string, doc_type string")
    found = waybill_near_matches(spark.read.parquet(f"{tmp_path}/lines"), register)
    assert sorted(map(tuple, found.collect())) == [("1234", 2, 2, "1244", 1, 1), ("55", 1, 2, "54", 1, None), ("777777", 1, 0, None, None, None)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [waybill_no") == 2
