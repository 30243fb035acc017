"""Waybills that no supplier document matches, and the document that was probably meant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.dates import normalize_short_date, parse_long_date
from kassa.operators.similar import similar_texts
from kassa.plans.reconcile import counted_register, waybill_key
from kassa.session import prepare, read_table


def waybill_near_matches(lines: DataFrame, register: DataFrame, most: int = 1) -> DataFrame:
    """For each waybill without a document, the document within ``most`` typing slips whose date is nearest.

    Numbers are compared once each, however many lines or register rows have
    them, and keep only the distinct days on which they occur.
    """
    waybills = (
        lines.select(waybill_key(F.col("waybill_no"), F.col("supplier")).alias("waybill_no"), parse_long_date("waybill_date").alias("day"))
        .where("waybill_no is not null")
        .groupBy("waybill_no")
        .agg(F.count("*").alias("lines"), F.collect_set("day").alias("sent"))
    )
    documents = (
        counted_register(register)
        .select("doc_no", parse_long_date(normalize_short_date("doc_date")).alias("day"))
        .groupBy("doc_no")
        .agg(F.collect_set("day").alias("issued"))
    )
    unmatched = waybills.join(documents, F.col("waybill_no") == F.col("doc_no"), "left_anti")
    pairs = similar_texts(unmatched.select("waybill_no"), documents.select("doc_no"), most).toDF("waybill_no", "doc_no", "distance")
    apart = F.array_min(F.transform("sent", lambda s: F.array_min(F.transform("issued", lambda i: F.abs(F.date_diff(s, i))))))
    best = F.min(F.when(F.col("doc_no").isNotNull(), F.struct("distance", apart.isNull().alias("undated"), apart.alias("days_apart"), "doc_no")))
    return (
        unmatched.join(pairs.join(documents, "doc_no"), "waybill_no", "left")
        .groupBy("waybill_no")
        .agg(F.first("lines").alias("lines"), F.count("doc_no").alias("candidates"), best.alias("best"))
        .select("waybill_no", "lines", "candidates", "best.doc_no", "best.distance", "best.days_apart")
    )


def waybill_near_matches_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return waybill_near_matches(read_table(spark, root, "pharmacy_lines"), read_table(spark, root, "doc_register"))
