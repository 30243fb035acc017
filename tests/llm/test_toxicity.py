"""Toxicity: held-out accuracy, marginals against enumeration, and odd rows."""

from __future__ import annotations

from itertools import product

import numpy as np

from kassa.llm.crf import LENGTH, Chain, continuing, in_rows
from kassa.llm.toxicity import WORDS, ToxicityModel, toxicity, toxicity_job
from kassa.session import read_table


def test_marginals_match_enumeration():
    chain = Chain()
    chain.moves = np.array([[0.3, -1.0], [-0.5, 0.8]])
    own = np.array([0.4, -1.2, 2.0, 0.1, -0.3, 1.0, 0.0])
    sizes = np.array([4, 0, 3])
    matrix, at = in_rows(own, sizes)
    real = np.zeros(matrix.size, bool)
    real[at] = True
    found = chain.marginals(matrix, real.reshape(matrix.shape))[0].ravel()[at]
    for part, start in ((own[:4], 0), (own[4:], 4)):
        total = np.zeros(len(part) + 1)
        for labels in product((0, 1), repeat=len(part)):
            p = np.exp(np.dot(labels, part) + sum(chain.moves[a, b] for a, b in zip(labels, labels[1:])))
            total += p * np.array([*labels, 1])
        assert np.allclose(found[start : start + len(part)], total[:-1] / total[-1])


def test_long_texts_are_one_chain():
    chain = Chain()
    chain.moves = np.array([[1.5, -1.0], [-1.5, 2.0]])
    sizes = np.array([3 * LENGTH + 5, 0, 7, 2 * LENGTH, LENGTH])
    own = np.random.default_rng(2).normal(size=sizes.sum())
    matrix, at = in_rows(own, sizes)
    real = np.zeros(matrix.size, bool)
    real[at] = True
    found, pairs = chain.marginals(matrix, real.reshape(matrix.shape), continuing(sizes))
    whole = [chain.marginals(part[None], np.ones((1, len(part)), bool)) for part in np.split(own, np.cumsum(sizes)[:-1]) if len(part)]
    assert np.allclose(found.ravel()[at], np.concatenate([m[0] for m, _ in whole]))
    assert np.allclose(pairs, sum(p for _, p in whole))


def test_a_model_hears_across_rows():
    # Made-up insults stand for toxic words.
    texts = [f"plain words number {i} follow here " * 3 + ("you snarfle gronk " if i % 2 else "") for i in range(400)]
    model = ToxicityModel(texts, np.arange(400) % 2, np.ones(400))
    text = "plain " * (LENGTH - 1) + "snarfle gronk here"
    own = np.array([model.evidence[w] for w in WORDS.findall(text)])
    whole = model.chain.marginals(own[None], np.ones((1, len(own)), bool))[0][0]
    assert np.allclose(model.marginals([text])[0], whole)


def test_held_out_accuracy(spark, data_root):
    root = str(data_root / "sf0.1")
    rows = toxicity_job(spark, root).join(read_table(spark, root, "labels"), "doc_id").where("held_out").collect()
    right = sum(r.predicted for r in rows if r.toxic == 1)
    assert right >= 0.85 * sum(r.toxic == 1 for r in rows)
    assert sum(r.predicted for r in rows if r.toxic == 0) <= 0.01 * len(rows)


def test_passages_and_odd_rows(spark, documents):
    # Made-up insults stand for toxic words.
    texts = [f"plain words number {i} follow here " * 3 + ("you snarfle gronk " if i % 2 else "") for i in range(400)]
    model = ToxicityModel(texts, np.arange(400) % 2, np.ones(400))
    text = "İ plain words. You snarfle gronk here"
    got = {r.doc_id: r for r in toxicity(documents((1, text), (2, None), (3, ""), (4, "plain words " * 9000)), model).collect()}
    assert any("snarfle" in text[p.start : p.end] for p in got[1].passages)
    assert got[1].score > 0.7 > max(got[i].score for i in (2, 3, 4))
    assert toxicity(documents(), model).count() == 0


def test_without_labelled_texts(spark, documents):
    model = ToxicityModel([], np.zeros(0), np.zeros(0))
    assert toxicity(documents((1, "a b")), model).first().score <= 0.7
