"""Quality by importance resampling: documents that read like a chosen target text.

Two generative models of hashed n-grams are counted, one of the target and one
of all raw text.  The ratio of a document's likelihoods is its importance, and
the documents are sampled without replacement by it: a Gumbel draw is added to
each log ratio and the largest sums are taken.

There are two kinds of n-grams.  Words tell what a text is about.  Runs of three
token forms (lower, title or upper case, digits, a repeat of the token before,
or the sign itself) tell prose from tables, shouting, strings of signs and loops
in any language.  A small target lacks most words of a large corpus, so its word
model starts from that of the raw text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.staging import staged
from kassa.operators.prefix import running_sums
from kassa.session import read_table

TOKENS = regex.compile(r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+")
BUCKETS = 10_000
SMOOTHING = 0.5
# Raw words that the target's word model starts from.
PRIOR = 1_000_000
# Most documents that the target's models are fitted to.
TARGET = 100_000


def form(token: str) -> str:
    """What kind of token it is; signs stand for themselves."""
    if token[0].isalpha():
        return "U" if token.isupper() and len(token) > 1 else "T" if token[0].isupper() else "l"
    return "9" if token[0].isnumeric() else token


def hashed_ngrams(text: str, order: int = 3) -> dict[int, int]:
    """Counts of a text's hashed n-grams: token forms in the first ``BUCKETS`` buckets, words in the others.

    A text with fewer tokens than ``order`` has one n-gram of forms.
    """
    tokens = TOKENS.findall(text)
    forms = ["=" if t == before else form(t) for t, before in zip(tokens, chain([None], tokens))]
    grams = Counter(zip(*(forms[i:] for i in range(order))) if len(forms) >= order else [tuple(forms)] if forms else [])
    counts: dict[int, int] = {}
    for bucket, n in chain(
        ((crc32(" ".join(gram).encode()) % BUCKETS, n) for gram, n in grams.items()),
        ((BUCKETS + crc32(word.encode()) % BUCKETS, n) for word, n in Counter(map(str.lower, tokens)).items()),
    ):
        counts[bucket] = counts.get(bucket, 0) + n
    return counts


def ngram_counts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and the n-gram counts of every row, as arrays ``buckets`` and ``counts``."""

    @F.pandas_udf("buckets array<int>, counts array<int>")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            # Arrays take a tenth of the memory of the dictionaries they come from.
            found = [np.array([[*c], [*c.values()]], np.int32) for c in map(hashed_ngrams, batch)]
            yield pd.DataFrame({"buckets": [c[0] for c in found], "counts": [c[1] for c in found]})

    return docs.select(F.col(id_col).alias("id"), count(F.coalesce(F.col(text_col), F.lit(""))).alias("ngrams")).select("id", "ngrams.*")


def total_counts(rows: DataFrame) -> np.ndarray:
    """All n-grams by bucket.  Spark adds them up; one number per bucket reaches the driver."""
    summed = rows.select(F.explode(F.arrays_zip("buckets", "counts")).alias("n")).groupBy("n.buckets").agg(F.sum("n.counts").alias("n"))
    counts = np.zeros(2 * BUCKETS)
    for bucket, n in summed.collect():
        counts[bucket] = n
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio of every bucket's probability in the target's models and in those of the raw text; 0 without a target."""
    ratios = np.zeros(2 * BUCKETS)
    for part, prior in ((slice(BUCKETS), 0), (slice(BUCKETS, None), PRIOR)):
        if target[part].any():
            common = (raw[part] + SMOOTHING) / (raw[part] + SMOOTHING).sum()
            wanted = target[part] + SMOOTHING + prior * common
            ratios[part] = np.log(wanted / wanted.sum()) - np.log(common)
    return ratios


def resampled(
    docs: DataFrame, target_ids: DataFrame, share: float, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, most_targets: int = TARGET
) -> DataFrame:
    """Sample a ``share`` of the documents, those that read like the ones named in ``target_ids`` (one column of ids).

    A Gumbel draw, made from the id, is added to each log ratio, and the largest
    sums are taken.  That draws without replacement by likelihood ratio: clear
    cases are certain, and chance decides between documents that are about as
    likely.  The same rows give the same sample.

    The target's models are fitted to at most ``most_targets`` of its documents,
    picked by a hash of their ids; the raw models cover all documents.

    Returns ``id_col``, ``log_ratio``, ``kept``.  Texts without tokens have ratio
    0, as have all texts without a target.  Repeated rows share ratio and draw.
    """
    rows = staged(ngram_counts(docs, id_col, text_col), "ngrams")
    wanted = target_ids.select(F.col(target_ids.columns[0]).alias("id")).distinct()
    # Bounded, so it can be broadcast, and the documents' n-grams stay where they are.
    fitted = F.broadcast(wanted.orderBy(F.xxhash64("id"), "id").limit(most_targets))
    weights = log_ratios(total_counts(rows.join(fitted, "id", "left_semi")), total_counts(rows))

    @F.pandas_udf("double")
    def ratio(buckets: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([float(weights[np.asarray(b, int)] @ np.asarray(c, float)) for b, c in zip(buckets, counts)], dtype="float64")

    uniform = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = rows.select("id", ratio("buckets", "counts").alias("log_ratio"), F.lit(1).alias("one"))
    scored = staged(scored.withColumn("drawn", F.col("log_ratio") - F.log(-F.log(uniform))), "ratios")
    size = round(share * scored.count())
    placed = running_sums(scored, [-F.col("drawn"), F.coalesce("id", F.lit(-1))], {"place": "one"})
    return placed.select(F.col("id").alias(id_col), "log_ratio", (F.col("place") <= size).alias("kept"))


def resampled_to_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Sample towards documents labelled as good (``quality`` 1), as large a share as they have of all labels."""
    share = labels.where("quality in (0, 1)").agg(F.avg("quality")).first()[0]
    return resampled(docs, labels.where("quality = 1").select("doc_id"), 1.0 if share is None else share)


def resampled_job(spark: SparkSession, root: str) -> DataFrame:
    """Sample all documents towards those labelled as good."""
    return resampled_to_good(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
