"""Removing passages that occur more than once anywhere in a corpus.

Every byte covered by a 400-byte window that also starts elsewhere is removed.
Sorting the suffixes of the whole corpus would give each byte a row.  As only
equality over 400 bytes counts, windows are put into buckets by a part that
equal windows share, and only buckets that hold different texts are refined:

1.  A window belongs to the bucket of its lowest-numbered 200-byte string.
    Neighbouring windows mostly share it, so a run of about a hundred windows
    is one row.  Runs that are equal as a whole are settled.
2.  Of runs that share the string but differ around it, one each is split into
    blocks of 16 windows, with buckets by the bytes that a block's windows share.
3.  What still differs is split into single windows.  Their bucket is that of
    their first 200 bytes, refined by the bucket identifier of the 200 bytes at
    the later offset.

A bucket is only ever counted, never gathered: each step is an aggregate that
combines rows before the shuffle, and a join that can split a hot bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.staging import staged
from kassa.llm.windows import Content, lowest_in_reach
from kassa.session import read_table

WINDOW = 400
PART = WINDOW // 2
BLOCK = 16
CHUNK = 1 << 20
RANGES = "core long, full long, key long, first int, n int, back int"


def _with_offset(number: np.ndarray, back: np.ndarray) -> np.ndarray:
    return number + back.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)


def runs(data: bytes, chunk: int = CHUNK) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one lowest string: ``core, full, first, n, back``.

    ``core`` is the string's number, ``full`` that of all bytes of the run,
    ``back`` the distance from the first window's start to the string.  Long
    texts are taken in chunks; a run cut there is settled in a later step.
    """
    for at in range(0, len(data) - WINDOW + 1, chunk):
        content = Content(data[at : at + chunk + WINDOW - 1])
        starts = np.arange(len(content.sums) - PART)
        strings = content.number(starts, starts + PART)
        lowest = lowest_in_reach(strings, WINDOW - PART + 1)
        first = np.flatnonzero(np.diff(lowest, prepend=-1))
        n, back = np.diff(first, append=len(lowest)), lowest[first] - first
        yield strings[lowest[first]], _with_offset(content.number(first, first + n - 1 + WINDOW), back), first + at, n, back


def blocks(data: bytes, first: int, n: int, back: int) -> tuple[np.ndarray, ...]:
    """The run split into blocks by distance to its lowest string; columns as in ``runs``."""
    content, at = Content(data), np.arange(n)
    block = (back - at) // BLOCK
    start = np.flatnonzero(np.diff(block, prepend=-1))
    size, shared = np.diff(start, append=n), back - block[start] * BLOCK
    full = _with_offset(content.number(start, start + size - 1 + WINDOW), back - start)
    return content.number(shared, shared - BLOCK + 1 + WINDOW), full, first + start, size, back - start


def windows(data: bytes, first: int, n: int, back: int) -> tuple[np.ndarray, ...]:
    """Every window of the block by the numbers of its two halves; columns as in ``runs``."""
    content, at = Content(data), np.arange(n)
    return content.number(at, at + PART), content.number(at + PART, at + WINDOW), first + at, np.ones(n, int), back - at


def _rows(found: list[tuple[int, tuple[np.ndarray, ...]]]) -> pa.RecordBatch:
    """A batch of ranges from pairs of a document's key and columns as in ``runs``."""
    if not found:
        found = [(0, (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, int),) * 3)]
    core, full, first, n, back = (np.concatenate(c) for c in zip(*(columns for _, columns in found)))
    key = np.repeat(np.array([k for k, _ in found], np.int64), [len(c[0]) for _, c in found])
    names = ["core", "full", "key", "first", "n", "back"]
    return pa.RecordBatch.from_arrays(
        [pa.array(c) for c in (core.view(np.int64), full.view(np.int64), key, *(c.astype(np.int32) for c in (first, n, back)))], names
    )


def _find_runs(chunk: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                keys, texts = part.column("key").to_pylist(), part.column("text").to_pylist()
                yield _rows([(k, r) for k, t in zip(keys, texts) for r in runs(t.encode(), chunk)])

    return find


def _split(how):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _rows([(r["key"], how(r["bytes"], r["first"], r["n"], r["back"])) for r in batch.to_pylist()])

    return split


def _zip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        packed = pa.array([pack(t.encode()) for t in batch.column("text").to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("id"), packed], ["key", "id", "packed"])


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the ranges listed for each document."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            out = []
            for row in batch.slice(start, 500).to_pylist():
                data = unpack(row["packed"])
                for r in row["ranges"]:
                    out.append({"key": row["key"], **r, "bytes": data[r["first"] : r["first"] + r["n"] - 1 + WINDOW]})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("key", pa.int64()), *((c, pa.int32()) for c in ("first", "n", "back")), ("bytes", pa.binary())]))


def spans(ranges: list[dict]) -> list[tuple[int, int]]:
    """Maximal covered stretches ``(start, end)`` of the windows in the ranges."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((r["first"], r["first"] + r["n"] - 1 + WINDOW) for r in ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's removed stretches and the bytes that are left."""
    unpack = zstandard.ZstdDecompressor().decompress
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            removed = [spans(r or []) for r in part.column("ranges").to_pylist()]
            kept = []
            for packed, cuts in zip(part.column("packed").to_pylist(), removed):
                data = unpack(packed)
                edges = [0, *(e for cut in cuts for e in cut), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            listed = pa.array([[{"start": a, "end": b} for a, b in cuts] for cuts in removed], span)
            yield pa.RecordBatch.from_arrays([part.column("id"), listed, pa.array(kept, pa.binary())], ["id", "removed", "kept"])


def _compared(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges that occur elsewhere as a whole, and one of each kind in buckets that hold several.

    Ranges whose bucket has no other row are unique and leave here.
    """
    buckets = ranges.groupBy("core").agg(F.count("core").alias("rows"), F.min("full").alias("low"), F.max("full").alias("high"))
    repeated = buckets.where("rows > 1").select("core", (F.col("low") < F.col("high")).alias("differs"))
    # Written first: Spark splits a hot bucket only where both sides of a join are plain rows.
    ranges = staged(ranges.join(staged(repeated, "repeated"), "core"), "ranges")
    one = [F.first(c).alias(c) for c in ("key", "first", "n", "back")]
    kinds = ranges.groupBy("core", "full", "differs").agg(F.count("core").alias("rows"), *one)
    shared = ranges.join(kinds.where("rows > 1").select("core", "full"), ["core", "full"], "left_semi")
    return shared.select("key", "first", "n"), kinds.where("differs").select("key", "first", "n", "back")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK) -> DataFrame:
    """Remove from every text what a 400-byte string that also starts elsewhere covers.

    Texts are judged as UTF-8 bytes as they are in the input; the same document
    counts as elsewhere, and so does a repeated row.  ``id_col`` holds whole
    numbers; rows without one are told apart by their text.  Returns
    ``id_col``, ``removed`` (stretches of bytes) and ``kept`` (the other bytes,
    which may begin or end inside a character).  Texts are read ``chunk`` bytes at
    a time; the result does not depend on it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    texts = texts.select(F.coalesce("id", F.xxhash64("text")).alias("key"), "id", "text")
    packed = texts.mapInArrow(_zip, "key long, id long, packed binary")

    whole, open_runs = _compared(staged(texts.select("key", "text").mapInArrow(_find_runs(chunk), RANGES), "runs"))

    wanted = open_runs.groupBy("key").agg(F.collect_list(F.struct("first", "n", "back")).alias("ranges"))
    schema = "key long, first int, n int, back int, bytes binary"
    around = packed.select("key", "packed").join(wanted, "key").mapInArrow(_fetch, schema)
    around = staged(around, "runs-around")
    parts, open_blocks = _compared(staged(around.mapInArrow(_split(blocks), RANGES), "blocks"))

    inside = (
        around.alias("r")
        .join(open_blocks.alias("b"), (F.col("r.key") == F.col("b.key")) & (F.col("r.first") + F.col("r.back") == F.col("b.first") + F.col("b.back")) & F.col("b.first").between(F.col("r.first"), F.col("r.first") + F.col("r.n") - 1))
        .select("b.*", F.expr(f"substring(r.bytes, b.first - r.first + 1, b.n - 1 + {WINDOW})").alias("bytes"))
    )
    single, _ = _compared(staged(inside.mapInArrow(_split(windows), RANGES), "windows"))

    found = whole.unionByName(parts).unionByName(single)
    listed = found.groupBy("key").agg(F.collect_list(F.struct("first", "n")).alias("ranges"))
    cut = packed.join(listed, "key", "left").mapInArrow(_cut, "id long, removed array<struct<start:int,end:int>>, kept binary")
    return cut.withColumnRenamed("id", id_col)


def without_repeats_job(spark: SparkSession, root: str) -> DataFrame:
    """What is removed from each document, with the digest of the rest."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(read_table(spark, root, "documents")).select(
        "doc_id",
        (F.length("kept") + size).alias("n_bytes"),
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
