"""Neighbours found against an exhaustive search."""

from __future__ import annotations

import numpy as np

from kassa.llm import nearest as ann
from kassa.session import read_table

SCHEMA = "vec_id long, embedding array<float>"


def exhaustive(rows: list[tuple[int, np.ndarray]], step: int, k: int = 5) -> dict[int, list[int]]:
    ids, x = np.array([i for i, _ in rows]), np.stack([v for _, v in rows]).astype(float)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    out = {}
    for i, v in zip(ids, x):
        if i % step == 0:
            score = np.round((x * v).sum(1), 12)
            out[int(i)] = [int(j) for j in ids[np.lexsort((ids, -score))] if j != i][:k]
    return out


def test_recall_on_embeddings(spark, data_root):
    root = str(data_root / "sf0.1")
    rows = [(r.vec_id, np.array(r.embedding)) for r in ann.usable(read_table(spark, root, "embeddings"), "vec_id", "embedding").selectExpr("id vec_id", "vector embedding").collect()]
    expected = exhaustive(rows, 50)
    got = {}
    for r in ann.nearest_job(spark, root).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got.keys() == expected.keys() and all(len(v) == 5 for v in got.values())
    assert np.mean([len({*got[q]} & {*expected[q]}) / 5 for q in expected]) >= 0.9


def test_ties_copies_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(ann, "CELL_ROWS", 7)
    same = [(i, [1.0, 2.0, 3.0]) for i in range(1, 40)]
    odd = [(100, None), (150, [0.0, 0.0, 0.0]), (200, [1.0, None, 1.0]), (250, [float("nan"), 1.0, 1.0]), (300, [float("inf"), 1.0, 1.0]), (350, [1.0]), (None, [1.0, 2.0, 3.0])]
    rows = spark.createDataFrame([*same, *odd, (0, [2.0, 4.0, 6.0]), (0, [2.0, 4.0, 6.0]), (50, [-1.0, 0.0, 0.5])], SCHEMA)
    got = {(r.query_id, r.rank): r.vec_id for r in ann.nearest(rows, "id % 50 = 0").collect()}
    assert {q for q, _ in got} == {0, 50}
    assert [got[0, i] for i in range(1, 6)] == [1, 2, 3, 4, 5]


def test_few_or_no_rows(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], SCHEMA)
    assert [tuple(r) for r in ann.nearest(two, "id % 50 = 0").collect()] == [(0, 1, 1, 0.0)]
    assert ann.nearest(two.limit(0), "id % 50 = 0").count() == 0


def test_isolated_vectors_and_small_groups_find_enough(spark, monkeypatch):
    monkeypatch.setattr(ann, "ROWS_PER_LIST", 4)
    lone = np.random.default_rng(1).normal(size=(300, 48))
    rows = [(i, v.tolist()) for i, v in enumerate(lone)] + [(1000 + i, lone[i % 300].tolist()) for i in range(0, 600, 50)]
    got = {}
    for r in ann.nearest(spark.createDataFrame(rows, SCHEMA), "id % 10 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got.keys() == {i for i, _ in rows if i % 10 == 0} and all(len(v) == 5 for v in got.values())
    assert all({*got[i][:2]} == {1000 + i, 1300 + i} for i in range(0, 300, 50))


def test_a_repeated_id_takes_one_place(spark):
    near = [(1, [1.0, 0.01])] * 10 + [(i, [1.0, i / 10]) for i in range(2, 8)]
    got = ann.nearest(spark.createDataFrame([(0, [1.0, 0.0]), *near], SCHEMA), "id = 0").orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 2, 3, 4, 5]


def test_crowded_lists_are_divided(spark, monkeypatch):
    """Few lists for many groups of vectors, and a third of the rows around one point."""
    for name, value in {"MOST_LISTS": 6, "CROWDED": 100, "ROWS_PER_LIST": 50, "CELL_ROWS": 300}.items():
        monkeypatch.setattr(ann, name, value)
    draw = np.random.default_rng(2)
    places = draw.normal(size=(60, 24))
    vectors = places[np.where(draw.random(3000) < 0.33, 0, draw.integers(0, 60, 3000))] + 0.5 * draw.normal(size=(3000, 24))
    rows = [*enumerate(vectors), *((3000 + i, vectors[0]) for i in range(300))]
    expected = exhaustive(rows, 20)
    got = {}
    for r in ann.nearest(spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id long, embedding array<double>"), "id % 20 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got.keys() == expected.keys() and all(len(v) == 5 for v in got.values())
    assert np.mean([len({*got[q]} & {*expected[q]}) / 5 for q in expected]) >= 0.9
