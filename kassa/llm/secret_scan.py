"""Secrets in texts, with a random forest that removes false findings.

Any long run of key-like characters is a candidate.  What tells a secret from a
long word, a placeholder or a checksum is learned from labelled findings: its
length, how likely its letters follow one another in ordinary words, how much
of it dictionary words cover, where the text comes from, and the words beside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import pandas as pd
import regex
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.staging import staged
from kassa.session import run_dir

CANDIDATE = regex.compile(r"[A-Za-z0-9+/_=-]{16,}")
WORD = regex.compile(r"\w+")
DICTIONARY = 20_000
NEAR = 80
BUCKETS = 24
SAMPLE = 20_000


def dictionary(docs: DataFrame, text_col: str = "text", size: int = DICTIONARY) -> dict[str, int]:
    """The ``size`` commonest words of four to twelve letters in all texts, with their counts."""
    words = docs.select(F.explode(F.split(F.lower(text_col), "[^a-z]+")).alias("word")).where(F.length("word").between(4, 12))
    # Collecting the sorted words at once would send the driver ``size`` words from every partition.
    return dict(staged(words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size), "dictionary").collect())


class Clues:
    """Measures candidates against a dictionary."""

    def __init__(self, words: dict[str, int]):
        self.words = frozenset(words)
        pairs: dict[str, float] = {}
        starts: dict[str, float] = {}
        for word, n in words.items():
            for a, b in zip(word, word[1:]):
                pairs[a + b] = pairs.get(a + b, 0) + n
                starts[a] = starts.get(a, 0) + n
        self.follows = {p: math.log(n / starts[p[0]]) for p, n in pairs.items()}

    def covered(self, value: str) -> float:
        """Share of the characters that lie in dictionary words, longest words first."""
        at = inside = 0
        while at < len(value) - 3:
            length = next((n for n in range(12, 3, -1) if value[at : at + n] in self.words), 0)
            inside += length
            at += length or 1
        return inside / len(value)

    def of(self, text: str, start: int, end: int, path: str) -> list[float]:
        """The forest's features of one candidate."""
        value = text[start:end]
        low = value.lower()
        before = WORD.findall(text, max(0, start - NEAR), start)[-2:]
        after = WORD.findall(text, end, end + NEAR)[:1]
        near = [0.0] * (2 * BUCKETS)
        for k, word in [*((0, w) for w in before), *((BUCKETS, w) for w in after)]:
            near[k + crc32(word.lower().encode()) % BUCKETS] = 1.0
        return [
            float(len(value)),
            sum(self.follows.get(a + b, -9.0) for a, b in zip(low, low[1:])) / (len(low) - 1),
            self.covered(low),
            sum(c.isdigit() for c in value) / len(value),
            len(set(value)) / len(value),
            float(path.count("/")),
            float(crc32(path.encode()) % BUCKETS),
            float(text[start - 1 : start] in ("'", '"')),
            *near,
        ]


def candidates(docs: DataFrame, words: dict[str, int], id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every candidate in every text: ``id_col``, ``start`` and ``end`` in characters, ``clues``."""
    clues = docs.sparkSession.sparkContext.broadcast(Clues(words))

    @F.pandas_udf("array<struct<start:int,end:int,clues:array<double>>>")
    def find(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, paths in parts:
            yield pd.Series(
                [[{"start": m.start(), "end": m.end(), "clues": clues.value.of(t, m.start(), m.end(), p)} for m in CANDIDATE.finditer(t)] for t, p in zip(texts, paths)],
                dtype=object,
            )

    found = find(F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(path_col).cast("string"), F.lit("")))
    return docs.select(F.col(id_col), F.explode(found).alias("found")).select(id_col, "found.*")


def secrets(
    docs: DataFrame,
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
    least: float = 0.5,
    examples: DataFrame | None = None,
    sample: int = SAMPLE,
) -> DataFrame:
    """Candidates that the forest takes for secrets, in all texts.

    ``labelled`` has findings of these texts judged before: ``id_col``,
    ``start``, ``end`` and ``is_secret`` (0 or 1).  If they were found in other
    texts, those are ``examples``, with the same columns as ``docs``; examples
    are learned from and not searched.  At most ``sample`` findings of each kind,
    picked by a hash, train the forest; each stands for those left out.  Returns ``id_col``,
    ``start``, ``end`` and ``score``, the forest's share of votes.  With
    findings of one kind only there is nothing to tell apart: every candidate
    is returned with score 1 if they are secrets or there are none, and nothing
    if all of them are false.  Repeated rows are each searched.
    """
    words = dictionary(docs, text_col)
    found = candidates(docs, words, id_col, text_col, path_col)
    finding = [id_col, "start", "end"]
    judged = staged(labelled.where("is_secret in (0, 1)").select(*finding, "is_secret").dropDuplicates(finding), "findings")
    sizes = dict(judged.groupBy("is_secret").count().collect())
    some = [judged.where(F.col("is_secret") == k).orderBy(F.xxhash64(*finding)).limit(sample).withColumn("weight", F.lit(max(1.0, n / sample))) for k, n in sizes.items()]
    picked = staged(reduce(DataFrame.unionByName, some, judged.where("false").withColumn("weight", F.lit(1.0))), "picked-findings")
    # At most two samples of ids, so they can be broadcast.
    texts = (docs if examples is None else examples).join(F.broadcast(picked.select(id_col).distinct()), id_col, "left_semi")
    learned = candidates(texts, words, id_col, text_col, path_col).join(F.broadcast(picked), finding)
    known = learned.select(array_to_vector("clues").alias("features"), F.col("is_secret").cast("double").alias("label"), "weight")
    known = known.cache()
    try:
        kinds = {r.label for r in known.select("label").distinct().collect()}
        if len(kinds) < 2:
            return found.where(F.lit(kinds != {0.0})).select(id_col, "start", "end", F.lit(1.0).alias("score"))
        forest = RandomForestClassifier(weightCol="weight", numTrees=40, maxDepth=8, featureSubsetStrategy="onethird", seed=5).fit(known)
        # A model fresh from training refers to its session, which cannot be sent to tasks
        # once it has observed a query.  A stored model does not.
        path = run_dir(docs.sparkSession, "forest")
        forest.save(path)
        forest = RandomForestClassificationModel.load(path)
    finally:
        known.unpersist()
    scored = forest.transform(found.withColumn("features", array_to_vector("clues")))
    return scored.withColumn("score", vector_to_array("probability")[1]).where(F.col("score") >= least).select(id_col, "start", "end", "score")
