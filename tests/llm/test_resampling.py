"""Importance resampling: held-out quality, and ratios and sample against a plain version."""

from __future__ import annotations

import math
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from kassa.llm.resampling import BUCKETS, PRIOR, resampled, resampled_to_good
from kassa.session import read_table


def test_held_out_quality(spark, data_root):
    for folder in ("sf0.01", "sf0.1"):
        root = str(data_root / folder)
        labels = read_table(spark, root, "labels")
        held_out = resampled_to_good(read_table(spark, root, "documents"), labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
        good = [r.kept for r in held_out if r.quality == 1]
        bad = [r.kept for r in held_out if r.quality == 0]
        assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.1 * len(bad)


def grams(text):
    tokens = re.findall(r"[a-zA-Z]+|[0-9]+|[^\sa-zA-Z0-9]+", text)
    kind = lambda t: "9" if t.isdigit() else t if not t.isalpha() else "U" if t.isupper() and len(t) > 1 else "T" if t[0].isupper() else "l"
    forms = ["=" if i and tokens[i - 1] == t else kind(t) for i, t in enumerate(tokens)]
    runs = [forms[i : i + 3] for i in range(max(1, len(forms) - 2))] if forms else []
    bucket = lambda words: crc32(" ".join(words).encode()) % BUCKETS
    return Counter(map(bucket, runs)), Counter(bucket([t.lower()]) for t in tokens)


def test_equals_a_plain_version(spark, documents):
    """Ratios by definition; of the documents, those with the largest ratio plus Gumbel draw."""
    texts = {i: " ".join(["Plain words.", "A good text, 12 times!", "no no NO", "Why 7?"][(i * k) % 4] for k in range(i % 5)) for i in range(60)}
    good = [i for i in texts if i % 3 == 0]
    sums = [[Counter(), Counter()] for _ in range(2)]
    for i, text in texts.items():
        for kind, found in enumerate(grams(text)):
            sums[0][kind].update(found)
            sums[1][kind].update(found if i in good else {})

    def log_ratio(kind, bucket, prior):
        raw, target = sums[0][kind], sums[1][kind]
        common = (raw[bucket] + 0.5) / (raw.total() + 0.5 * BUCKETS)
        return math.log((target[bucket] + 0.5 + prior * common) / (target.total() + 0.5 * BUCKETS + prior) / common)

    docs = documents(*texts.items())
    ratios = {i: sum(n * log_ratio(kind, b, prior) for kind, prior in ((0, 0), (1, PRIOR)) for b, n in grams(t)[kind].items()) for i, t in texts.items()}
    draws = dict(docs.select("doc_id", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 52))).collect())
    order = sorted(texts, key=lambda i: -(ratios[i] - math.log(-math.log((draws[i] + 0.5) / 2**52))))
    rows = resampled(docs, docs.where("doc_id % 3 = 0").select("doc_id"), 0.4).collect()
    assert {r.doc_id: r.log_ratio for r in rows} == pytest.approx(ratios)
    kept = {r.doc_id for r in rows if r.kept}
    assert kept == set(order[:24])
    # The draw decides between documents that are about as likely.
    assert kept != set(sorted(texts, key=lambda i: -ratios[i])[:24])


def test_odd_rows(documents, spark):
    docs = documents((1, None), (2, ""), (2, ""), (None, "Some words."), (3, "ha " * 500_000))
    no_target = spark.createDataFrame([], "doc_id long")
    assert [r.kept for r in resampled(docs, no_target, 1.0).collect()] == [True] * 5
    assert resampled(documents(), no_target, 0.5).count() == 0
    assert resampled(docs.withColumn("buckets", docs.lang), docs.select("doc_id"), 0.8).where("kept").count() == 4
    no_labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert resampled_to_good(docs, no_labels).where("kept").count() == 5
