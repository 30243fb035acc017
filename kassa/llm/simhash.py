"""Near duplicates by 64-bit SimHash fingerprints that differ in a few bits.

Fingerprints that differ in at most three bits agree in at least five of their
eight bytes.  An inverted index by byte position finds the pairs: an entry
stands for three bytes at fixed positions, as lists of single bytes would hold
a 256th of all fingerprints each.  With four triples in either half of the
fingerprint, five shared bytes always share a triple.  The shared bytes of a
pair are then counted, pairs under the guaranteed minimum are dropped, and the
differing bits of the rest are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.components import components
from kassa.llm.staging import staged
from kassa.session import read_table

SHINGLE = 3
MOST_BITS = 3
TRIPLES = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """Signed 64-bit SimHash of the word shingles of a text.

    A-Z count as lower case and ASCII white space separates words.  A text
    with fewer words is one shingle; one without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes)).view(np.int64)[0])


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _entries(prints: DataFrame) -> DataFrame:
    """The byte-position index: every fingerprint under each of its triples of bytes."""
    masks = [_signed(sum(0xFF << 8 * p for p in t)) for t in TRIPLES]
    entries = F.array(*[F.struct(F.lit(i).alias("at"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(masks)])
    return prints.select("*", F.explode(entries).alias("entry")).select("*", "entry.*").drop("entry")


def _near(a: str, b: str, most_bits: int) -> Column:
    """Whether two fingerprints share the guaranteed number of bytes, and then differ in few bits."""
    differing = F.col(a).bitwiseXOR(F.col(b))
    shared = sum(F.when(differing.bitwiseAND(F.lit(_signed(0xFF << 8 * p))) == 0, 1).otherwise(0) for p in range(8))
    return (shared >= 8 - most_bits) & (F.bit_count(differing) <= most_bits)


def near_pairs(prints: DataFrame, most_bits: int = MOST_BITS, apart: str | None = None) -> DataFrame:
    """Pairs ``a``, ``b`` of ids whose fingerprints differ in at most ``most_bits`` (up to 3) bits.

    ``prints`` holds distinct fingerprints, each with an ``id``.  With ``apart``,
    only pairs that differ in that column are listed.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("three shared bytes are guaranteed for up to 3 differing bits")
    index = _entries(prints)
    same_entry = (F.col("a.at") == F.col("b.at")) & (F.col("a.bytes") == F.col("b.bytes")) & (F.col("a.id") < F.col("b.id"))
    if apart:
        same_entry &= F.col(f"a.{apart}") != F.col(f"b.{apart}")
    pairs = index.alias("a").join(index.alias("b"), same_entry & _near("a.fingerprint", "b.fingerprint", most_bits))
    return pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def near_components(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """The smallest id reachable over near fingerprints for every linked one: ``node``, ``component``.

    Among g fingerprints close together there are g² / 2 pairs.  So each is first
    linked to the smallest id of its index entry alone; of all pairs, only those
    between the components found so far are listed.
    """
    index = _entries(prints)
    first = index.groupBy("at", "bytes").agg(F.min(F.struct("id", "fingerprint")).alias("first"), F.count("id").alias("n")).where("n > 1")
    led = index.join(first, ["at", "bytes"]).where(F.col("id") > F.col("first.id")).where(_near("fingerprint", "first.fingerprint", most_bits))
    groups = staged(components(led.select(F.col("first.id").alias("a"), F.col("id").alias("b")), "a", "b"), "led-groups")
    marked = prints.join(groups, F.col("id") == F.col("node"), "left").select("id", "fingerprint", F.coalesce("component", "id").alias("leader"))
    marked = staged(marked, "led-fingerprints")
    leaders = marked.select("id", "leader")
    pairs = near_pairs(marked, most_bits, apart="leader")
    between = pairs.join(leaders.toDF("a", "x"), "a").join(leaders.toDF("b", "y"), "b")
    joined = staged(components(between, "x", "y"), "joined-groups")
    return leaders.join(joined, F.col("leader") == F.col("node"), "left").select(F.col("id").alias("node"), F.coalesce("component", "leader").alias("component"))


def near_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, most_bits: int = MOST_BITS
) -> DataFrame:
    """For every row, its ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is the smallest id reachable over links between near
    fingerprints.  Equal fingerprints are one node, named by their smallest
    id, so copies add no pairs.  Rows without an id get a fingerprint, and the
    component of the rows that share it, or null if none of those has an id.
    """

    @F.pandas_udf("long")
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    rows = staged(docs.select(F.col(id_col).alias("row_id"), prints(F.coalesce(F.col(text_col), F.lit(""))).alias("fingerprint")), "fingerprints")
    nodes = staged(rows.groupBy("fingerprint").agg(F.min("row_id").alias("id")), "nodes")
    reached = near_components(nodes.where("id is not null"), most_bits)
    named = nodes.join(reached, F.col("id") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return rows.join(named, "fingerprint").select(
        F.col("row_id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints and near-duplicate components of all documents."""
    return near_groups(read_table(spark, root, "documents"))
