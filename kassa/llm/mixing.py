"""Mixing sources to target weights by repeating documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from kassa.llm.staging import staged
from kassa.session import read_table

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
DRAWS = 8


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Target size of every source: ``source``, ``source_size`` and ``target``.

    Sources in code-point order, null last, take the weights in turn and share
    the total size by weight.  A target stops at ``most`` times its source's
    size, and what is left over goes to the others by weight, until none is
    above.  That ends where every target is ``min(most * size, level * weight)``
    for one common level.  With sources ordered by the level at which they
    stop, the share left for a source and those after it rises up to the last
    source that stops and falls from there on, so the level is its maximum.

    ``sizes`` has one row per document; the windows see one row per source.
    """
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    per_source = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", turn)
        .withColumn("stop", F.col("source_size") * most)
    )
    later = W.orderBy((F.col("stop") / F.col("weight")).desc(), F.col("place").desc())
    everything = W.partitionBy()
    stopped_before = F.sum("stop").over(everything) - F.sum("stop").over(later)
    share = (F.sum("source_size").over(everything) - stopped_before) / F.sum("weight").over(later)
    return per_source.withColumn("share", share).select(
        "source",
        "source_size",
        F.least(F.col("stop").cast("double"), F.max("share").over(everything) * F.col("weight")).alias("target"),
    )


def _draw(seed) -> F.Column:
    """A number in [0, 1) fixed by the document's id and the seed."""
    return F.pmod(F.xxhash64("id", seed), F.lit(1 << 52)) / F.lit(float(1 << 52))


def mixture(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[int] = WEIGHTS,
    most: int = MOST_REPEATS,
) -> DataFrame:
    """How often the mix takes every document.

    A source's repetition rate is its target over its size.  Each document is
    taken ``floor(rate)`` times, and once more when its hash-seeded draw falls
    below the fraction.  Of a few seeds, each source uses the one whose draws
    bring it nearest to its target, as one long document can otherwise move a
    small source far away; every rerun picks the same.

    Returns ``row`` (the whole input row as a struct, so no column name can
    clash), ``size`` in words, ``source_size``, ``target`` and ``copies``.
    Documents without words have size 0; in a mix without any words nothing
    is repeated or taken.  Rows that repeat an id share its draw.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # Written tables have a known size, so Spark broadcasts them if they are small
    # and otherwise splits a hot source, rather than shuffle the texts by source.
    rates = source_targets(rows, weights, most).select(
        F.col("source").alias("of"), "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part")
    )
    rates = staged(rates, "rates")
    known = rows.join(rates, F.col("source").eqNullSafe(F.col("of")))
    miss = [
        F.struct(
            F.abs(F.sum(F.when(_draw(F.lit(s)) < F.col("part"), F.col("size")).otherwise(0)) - F.sum(F.col("size") * F.col("part"))).alias("off"),
            F.lit(s).alias("seed"),
        )
        for s in range(DRAWS)
    ]
    seeds = known.groupBy(F.col("source").alias("drawn")).agg(F.array_min(F.array(*miss))["seed"].alias("seed"))
    seeded = staged(rates.join(seeds, F.col("of").eqNullSafe(F.col("drawn"))).drop("drawn"), "rates")
    return rows.join(seeded, F.col("source").eqNullSafe(F.col("of"))).select(
        "row",
        "size",
        "source_size",
        "target",
        (F.col("whole") + (_draw(F.col("seed")) < F.col("part")).cast("long")).alias("copies"),
    )


def mixed(docs: DataFrame, **columns) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    taken = mixture(docs, **columns).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mixture_job(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return mixture(docs).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
