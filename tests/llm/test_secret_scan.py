"""Candidates and the forest's verdict on made-up credentials."""

from __future__ import annotations

import hashlib

from pyspark.sql import Observation
from pyspark.sql import functions as F

from kassa.llm.secret_scan import CANDIDATE, secrets

LABELS = "doc_id long, start int, end int, is_secret int"


def fake(i: int) -> str:
    """A made-up key: the digest of a number."""
    return hashlib.sha256(str(i).encode()).hexdigest()[:32]


def test_false_findings_are_removed(spark, documents):
    kinds = [lambda i: f'set key = "{fake(i)}" now', lambda i: f"see commit {fake(i)} of today", lambda i: 'set key = "placeholder-example-value" now']
    rows = [(i, "some placeholder example value commit today words " * 2 + kinds[i % 3](i)) for i in range(240)]
    labels = [(i, m.start(), m.end(), int(i % 3 == 0)) for i, t in rows[:150] for m in CANDIDATE.finditer(t)]
    got = {r.doc_id for r in secrets(documents(*rows, (None, None), (999, "")), spark.createDataFrame(labels, LABELS)).collect()}
    assert got == {i for i in range(240) if i % 3 == 0}


def test_after_an_observed_query(spark, documents):
    """A session that has observed a query can still send the forest to its tasks."""
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 3
    test_false_findings_are_removed(spark, documents)


def test_without_both_kinds_of_labels(spark, documents):
    docs, text = documents((1, f"key {fake(1)}"), (1, f"key {fake(1)}"), (2, "plain")), f"key {fake(1)}"
    none = spark.createDataFrame([], LABELS)
    assert [(r.doc_id, r.start, r.end, r.score) for r in secrets(docs, none).collect()] == [(1, 4, len(text), 1.0)] * 2
    assert secrets(docs, spark.createDataFrame([(1, 4, len(text), 0)], LABELS)).count() == 0
    assert secrets(documents(), none).count() == 0
