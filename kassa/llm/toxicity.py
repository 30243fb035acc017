"""Toxic passages and document scores from a linear-chain conditional random field.

Labels exist for documents only.  Words are labelled from them first: a word of
a toxic document counts as toxic if it, or its beginning, is clearly commoner in
toxic documents than in others.  The field learns from these words in context,
so a word that merely resembles one in a clean text learns the opposite.  The
marginal probabilities of a text's words give its offending passages, and their
sum and share give the document's score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain as joined

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.bpe import Remembered
from kassa.llm.crf import FEATURES, continuing, features, in_rows, train
from kassa.session import read_table

WORDS = regex.compile(r"\p{L}+")
SAMPLE = 1500
TOXIC_FROM = 0.7


def _telling(docs: list[np.ndarray], listed: list[list[int]], toxic: np.ndarray) -> np.ndarray:
    """Features that are surely commoner in toxic documents than in others.

    ``docs`` are texts as word numbers, ``listed`` the features of each word.
    """
    held = np.zeros((2, FEATURES))
    for words, label in zip(docs, toxic):
        held[int(label), list({f for w in np.unique(words) for f in listed[w]})] += 1
    clean, bad = held + 0.5
    ratio = np.log(bad / (toxic.sum() + 1)) - np.log(clean / ((~toxic).sum() + 1))
    return ratio - np.sqrt(1 / bad + 1 / clean) > 1.5


class ToxicityModel:
    """Word weights, label chain, and the curve from marginals to a document score."""

    def __init__(self, texts: list[str], toxic: np.ndarray, weight: np.ndarray):
        """Fit to labelled texts; ``weight`` is how many documents each stands for.

        Three quarters of the texts train the field and the others the curve,
        which therefore sees marginals as they come out on unknown texts.
        """
        toxic = toxic.astype(bool)
        part = np.arange(len(texts)) % 4 < 3
        place: dict[str, int] = {}
        number = lambda t: np.array([place.setdefault(w, len(place)) for w in WORDS.findall(t.lower())], np.int32)
        learned = [number(t) for t, p in zip(texts, part) if p]
        listed = [features(w) for w in place]
        telling = _telling(learned, listed, toxic[part])
        marked = np.array([telling[fs].any() for fs in listed], bool)
        sizes = np.array([len(d) for d in learned], int)
        ids = np.concatenate(learned) if learned else np.zeros(0, np.int32)
        self.weights, self.chain = np.zeros(FEATURES + 1), None
        self.curve = np.zeros(3)
        if len(ids) and toxic.any():
            labels = marked[ids] & np.repeat(toxic[part], sizes)
            self.weights, self.chain = train(list(place), ids, labels, sizes)
        self.ready()
        rest = ~part if (~part).any() else part
        held_out = [t for t, p in zip(texts, rest) if p]
        self.curve = self._fit_curve(self._signs(*self.marginals(held_out)), toxic[rest], weight[rest])

    def __getstate__(self):
        return {k: v for k, v in vars(self).items() if k != "evidence"}

    def __setstate__(self, state):
        vars(self).update(state)
        self.ready()

    def ready(self) -> None:
        self.evidence = Remembered(lambda w: self.weights[features(w)].sum() + self.weights[-1])

    def marginals(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each word is toxic, for all texts end to end, and their word counts."""
        docs = [WORDS.findall(t.lower()) for t in texts]
        sizes = np.array([len(d) for d in docs], int)
        own = np.fromiter(map(self.evidence.__getitem__, joined.from_iterable(docs)), float, sizes.sum())
        if self.chain is None or not len(own):
            return np.zeros(len(own)), sizes
        matrix, at = in_rows(own, sizes)
        real = np.zeros(matrix.size, bool)
        real[at] = True
        return self.chain.marginals(matrix, real.reshape(matrix.shape), continuing(sizes))[0].ravel()[at], sizes

    @staticmethod
    def _signs(found: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Per text: one, and the number and share of toxic words on log scales.

        Squares keep the faint doubts about a long text's many words from adding up.
        """
        number = np.bincount(np.repeat(np.arange(len(sizes)), sizes), found**2, len(sizes))
        return np.stack([np.ones(len(sizes)), np.log(number + 0.02), np.log(number / np.maximum(sizes, 1) + 0.0005)], 1)

    @staticmethod
    def _fit_curve(signs: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Weighted logistic regression by Newton's method, held towards zero."""

        def loss(curve: np.ndarray) -> float:
            return weight @ np.logaddexp(0, np.where(toxic, -1, 1) * (signs @ curve)) + 0.025 * curve @ curve

        curve = np.zeros(signs.shape[1])
        for _ in range(50 if len(signs) else 0):
            p = 1 / (1 + np.exp(-np.clip(signs @ curve, -30, 30)))
            slope = signs.T @ (weight * (toxic - p)) - 0.05 * curve
            bend = (signs * (weight * p * (1 - p))[:, None]).T @ signs + 0.05 * np.eye(len(curve))
            step = np.linalg.solve(bend, slope)
            while loss(curve + step) > loss(curve) and abs(step).max() > 1e-9:
                step = step / 2
            curve = curve + step
        if (curve[1:] < 0).any() and signs[:, 1:].any():
            # More toxic words never make a text less toxic: go without a sign that says so.
            return ToxicityModel._fit_curve(signs * np.r_[True, curve[1:] > 0], toxic, weight)
        return curve

    def judge(self, texts: list[str]) -> tuple[np.ndarray, list[list[dict]]]:
        """A score from 0 to 1 and the toxic passages (character offsets) of every text."""
        found, sizes = self.marginals(texts)
        scores = 1 / (1 + np.exp(-np.clip(self._signs(found, sizes) @ self.curve, -30, 30)))
        passages: list[list[dict]] = [[] for _ in texts]
        ends = np.cumsum(sizes)
        for at in np.flatnonzero(np.bincount(np.repeat(np.arange(len(sizes)), sizes), found >= 0.5, len(sizes))):
            bad = found[ends[at] - sizes[at] : ends[at]] >= 0.5
            # Lower case can be longer than the text itself, so words are placed in the original.
            for word, is_bad, before in zip(WORDS.finditer(texts[at]), bad, np.r_[False, bad]):
                if is_bad and before:
                    passages[at][-1]["end"] = word.end()
                elif is_bad:
                    passages[at].append({"start": word.start(), "end": word.end()})
        return scores, passages


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> ToxicityModel:
    """Fit a model to labelled documents; ``labels`` has ``id_col`` and ``toxic`` (0 or 1).

    At most ``sample`` labels of each kind are used, picked by a hash of the id,
    with their whole texts.  That bounds what the driver receives; each text
    stands for as many labels as were left out.
    """
    known = labels.where("toxic in (0, 1)").select(id_col, "toxic").distinct()
    sizes = Counter(dict(known.groupBy("toxic").count().collect()))
    order = F.xxhash64(id_col)
    picked = known.where("toxic = 0").orderBy(order).limit(sample).unionByName(known.where("toxic = 1").orderBy(order).limit(sample))
    rows = (
        docs.select(id_col, F.col(text_col).alias("text"))
        .join(F.broadcast(picked), id_col)
        .where("text is not null")
        .select("text", "toxic", id_col)
        .toPandas()
        .sort_values(id_col, kind="stable")
    )
    rows = rows.sample(frac=1, random_state=1)
    weight = rows["toxic"].map({k: max(1.0, n / sample) for k, n in sizes.items()}).to_numpy(float)
    return ToxicityModel(rows["text"].tolist(), rows["toxic"].to_numpy(int), weight)


def toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``id_col``, ``score`` and ``passages`` (character offsets).

    A text without words has the score of an unsuspicious one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, passages array<struct<start:int,end:int>>")
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            parts = [shared.value.judge(batch[i : i + 500].tolist()) for i in range(0, len(batch), 500)]
            scores = np.concatenate([s for s, _ in parts]) if parts else np.zeros(0)
            yield pd.DataFrame({"score": scores, "passages": [p for _, ps in parts for p in ps]})

    judged = docs.select(F.col(id_col), judge(F.coalesce(F.col(text_col), F.lit(""))).alias("judged"))
    return judged.select(id_col, "judged.score", "judged.passages")


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model of two thirds of the labels; the others are held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn(docs, read_table(spark, root, "labels").where(~held_out))
    return toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
