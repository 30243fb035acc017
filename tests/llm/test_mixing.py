"""Source targets against step-by-step resharing, and the documents taken."""

from __future__ import annotations

import pytest

from kassa.llm.mixing import mixed, mixture, source_targets


def reshared(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, stopped = sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in stopped]
        left = total - sum(stopped.values())
        target = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = {s: most * sizes[s] for s in rest if target[s] > most * sizes[s]}
        if not above:
            return target | stopped
        stopped |= above


@pytest.mark.parametrize(
    "sizes",
    [{"a": 10, "b": 100, "c": 1000, None: 7}, {"a": 1, "b": 1, "c": 5000, "d": 3, "é": 900}, {"a": 5}, {"a": 0, "b": 0}, {"a": 0, "b": 9}],
)
def test_targets_match_step_by_step_resharing(spark, sizes):
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(reshared(sizes))


def test_documents_are_taken_near_the_target_and_alike_on_reruns(documents):
    docs = documents(*[(i, "w " * (i % 40), ("a", "b", "c", None)[i * i % 4]) for i in range(2000)])
    first = mixture(docs).collect()
    assert first == mixture(docs).collect() or sorted(map(str, first)) == sorted(map(str, mixture(docs).collect()))
    taken = {}
    for r in first:
        assert 0 <= r.copies <= 3
        taken.setdefault(r.row.source, [r.target, 0])[1] += r.size * r.copies
    for target, words in taken.values():
        assert words == pytest.approx(target, rel=0.02)


def test_the_mix_repeats_whole_rows(spark):
    rows = [(1, "one two", "a", 5, 6), (2, None, "b", None, 6), (3, "", None, 5, 6), (None, "x", "b", 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long, copies long")
    out = mixed(docs)
    assert out.columns == docs.columns
    assert {tuple(r) for r in out.collect()} <= set(rows)
    assert mixture(docs.limit(0)).count() == 0 and mixed(docs.limit(0)).count() == 0
    assert mixture(docs.where("doc_id = 3")).first().copies == 0
