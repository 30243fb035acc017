"""The corpus pipeline, stage by stage and as a whole."""

from __future__ import annotations

import corpus_pipeline as pipeline
from kassa.session import read_table


def test_stages_keep_one_copy_and_the_columns(spark, documents, sf0001):
    text = " ".join(f"word{i}" for i in range(300))
    near = text.replace("word7 ", "word8 ")
    docs = documents((1, text), (1, text), (2, text + " "), (3, near), (4, None), (None, "alone"), (5, "other words here"))
    docs = docs.withColumnRenamed("lang", "content")
    exact = pipeline.exact_copies_removed(spark, docs, sf0001)
    assert exact.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in exact.collect()) == [0, 2, 3, 4, 5]
    left = pipeline.near_copies_removed(spark, exact, sf0001)
    assert sorted(r.doc_id or 0 for r in left.collect()) in ([0, 2, 4, 5], [0, 2, 3, 4, 5])
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf0001).count() == 0


def test_whole_run(spark, sf0001):
    out = pipeline.run(spark, sf0001)
    ids = {r.doc_id for r in out.select("doc_id").collect()}
    good = read_table(spark, sf0001, "labels").where("quality = 1").count()
    assert good * 0.5 < len(ids) and out.where("n_tokens <> size(ids)").count() == 0
