"""Benchmark passages inside training documents, found by winnowing.

A document is contaminated where it repeats ten consecutive words of a test
item, or all words of a shorter item.  Comparing every such window of the
corpus would shuffle each word many times.  Winnowing keeps few numbers instead:
of the word groups inside every window only the lowest hash stays, as the
window's fingerprint.  Equal windows have equal fingerprints, so none is missed.
Where a document shares a fingerprint with a test item, the hit is extended to
the windows around it, and these are compared word by word.

Documents are read in pieces of ``PIECE`` words that overlap by a window, so a
very long text is many rows.  The test items' fingerprints are broadcast, at most
``MARKS`` at a time; a larger benchmark takes further rounds over the documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm.staging import staged
from kassa.session import read_table

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPAN = 10
PIECE = 4000
PLACES = (1 << 12) - 1
MARKS = 2_000_000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often a lambda inside reads it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Words of a text: ASCII digits and letters, the latter as lower case, and all other signs beyond ASCII."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def reach(size: int) -> int:
    """How many word groups a window of ``size`` words holds; a group has two thirds of its words."""
    return size // 3 + 1


def fingerprints(listed: Column, size: int) -> Column:
    """The lowest hash in every window of ``size`` words, each with its place in the last twelve bits."""
    group, n = size - reach(size) + 1, reach(size)

    def hashed(of: Column) -> Column:
        number = lambda i: F.xxhash64(F.slice(of, i, group)).bitwiseAND(F.lit(~PLACES)).bitwiseOR(i.cast("long"))
        return F.transform(F.sequence(F.lit(1), F.size(of) - group + 1), number)

    def lowest(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - n + 1), lambda i: F.array_min(F.slice(hashes, i, n)))

    found = _let(listed, lambda of: F.when(F.size(of) >= size, F.array_distinct(_let(hashed(of), lowest))))
    return F.coalesce(found, F.array().cast("array<bigint>"))


def _pieces(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents as pieces of words; ``key`` names a document by its id and text."""
    rows = docs.select(F.xxhash64(id_col, text_col).alias("key"), words(F.col(text_col)).alias("all"))
    last = F.floor(F.greatest(F.size("all") - 1, F.lit(0)) / PIECE).cast("int")
    return rows.select("key", "all", F.explode(F.sequence(F.lit(0), last)).alias("piece")).select(
        "key", "piece", F.slice("all", F.col("piece") * PIECE + 1, PIECE + SPAN - 1).alias("words")
    )


def _item_windows(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every window of the test items: ``item``, ``size`` and the words joined in ``window``."""
    rows = items.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    rows = rows.withColumn("size", F.least(F.size("words"), F.lit(SPAN)))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1))
    return rows.select("item", "size", "words", starts.alias("start")).select(
        "item", "size", F.array_join(F.slice("words", F.col("start"), F.col("size")), " ").alias("window")
    )


def _number(mark: str) -> Column:
    """A fingerprint's hash without its place."""
    return F.col(mark).bitwiseAND(F.lit(~PLACES))


def _around(pieces: DataFrame, wanted: DataFrame, sizes: list[int]) -> DataFrame:
    """The windows around every fingerprint that a document shares with ``wanted``, which is broadcast.

    So the words of a piece never leave their task.
    """
    kept = F.array(*[F.struct(F.lit(s).alias("size"), fingerprints(F.col("words"), s).alias("marks")) for s in sizes])
    shared = (
        pieces.select("key", "piece", "words", F.explode(kept).alias("kept"))
        .select("key", "piece", "words", "kept.size", F.explode("kept.marks").alias("found"))
        .withColumn("mark", _number("found"))
        .join(F.broadcast(wanted), ["size", "mark"], "left_semi")
        .withColumn("place", F.col("found").bitwiseAND(F.lit(PLACES)).cast("int"))
    )
    first = F.greatest(F.col("place") - F.floor(F.col("size") / 3).cast("int"), F.lit(1))
    return shared.select("key", "piece", "words", "size", F.explode(F.sequence(first, "place")).alias("at")).select(
        "key", (F.col("piece") * PIECE + F.col("at") - 1).alias("start"), F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("window")
    )


def _spans(hits: DataFrame) -> DataFrame:
    """Per document, the maximal stretches of words covered by its hits."""
    ordered = Window.partitionBy("key").orderBy("start", "end")
    before = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opened = hits.select("key", "start", "end", F.when(F.col("start") <= before, 0).otherwise(1).alias("opens"))
    numbered = opened.withColumn("span", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    spans = numbered.groupBy("key", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """What each document shares with test items.

    Returns a row per document: ``id_col``, ``n_words``, ``spans`` (stretches of
    shared words, as ``start`` and ``end`` counted from 0) and ``items`` (ids of
    the test items with a window in the document, as sorted strings).  Null and
    wordless texts share nothing.
    """
    windows = staged(_item_windows(items, item_id_col, item_text_col), "item-windows")
    sizes = [r["size"] for r in windows.select("size").distinct().collect()] or [SPAN]
    marked = [windows.where(F.col("size") == s).select("size", fingerprints(F.split("window", " "), s)[0].alias("mark")) for s in sizes]
    wanted = staged(reduce(DataFrame.unionByName, marked).select("size", _number("mark").alias("mark")).distinct(), "marks")
    rounds = max(1, -(-wanted.count() // MARKS))
    parts = [wanted.where(F.pmod(F.hash("mark"), F.lit(rounds)) == r) for r in range(rounds)] if rounds > 1 else [wanted]

    pieces = _pieces(docs, id_col, text_col)
    around = reduce(DataFrame.unionByName, [_around(pieces, part, sizes) for part in parts])
    found = around.join(windows.select("size", "window").distinct(), "window")
    hits = staged(found.select("key", "start", (F.col("start") + F.col("size")).alias("end"), "window").distinct(), "hits")

    named = hits.select("key", "window").distinct().join(windows.select("item", "window").distinct(), "window")
    named = named.groupBy("key").agg(F.array_sort(F.collect_set("item")).alias("items"))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), F.size(words(F.col(text_col))).cast("long").alias("n_words"))
    return (
        rows.join(_spans(hits.select("key", "start", "end")), "key", "left")
        .join(named, "key", "left")
        .select(
            F.col("id").alias(id_col),
            "n_words",
            F.coalesce("spans", F.expr("cast(array() as array<struct<start:int,end:int>>)")).alias("spans"),
            F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"),
        )
    )


def contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document occurs in the benchmark, with a digest of the items."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
