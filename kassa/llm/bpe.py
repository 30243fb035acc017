"""Byte-pair encoding of whole texts with a published vocabulary, and decoding.

The vocabulary is a ``tokenizers`` JSON file whose words end in a marker
(``</w>``), whose text is put in lower case and whose white space is dropped.
The driver reads it once; executors get it as a broadcast of that fixed size.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.session import read_table

NEVER = 1 << 60
SHORT = 256
REMEMBERED = 400_000
# White space as the vocabularies' split patterns understand it (Unicode White_Space).
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+"


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def merged(text: str, bounds: list[int], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Split ``text`` into tokens, merging the lowest-ranked neighbours first, leftmost on ties.

    ``bounds`` holds the starts of the first symbols and the end of the text.
    A short word keeps the ranks of all neighbouring parts in one list: find
    the minimum, delete the boundary there, refresh the ranks on both sides.
    Long words, where that would take quadratic time, use a heap instead.
    """
    if len(bounds) > SHORT:
        return _merged_long(text, bounds, ranks)

    def rank(i: int) -> int:
        return ranks.get((text[bounds[i] : bounds[i + 1]], text[bounds[i + 1] : bounds[i + 2]]), NEVER)

    near = [rank(i) for i in range(len(bounds) - 2)]
    while near and (lowest := min(near)) < NEVER:
        i = near.index(lowest)
        del bounds[i + 1], near[i]
        if i < len(near):
            near[i] = rank(i)
        if i:
            near[i - 1] = rank(i - 1)
    return [text[a:b] for a, b in zip(bounds, bounds[1:])]


def _merged_long(text: str, bounds: list[int], ranks: dict[tuple[str, str], int]) -> list[str]:
    """The same tokens in n log n time: a heap of neighbours, outdated entries skipped."""
    n = len(bounds) - 1
    start, end = bounds[:-1], bounds[1:]
    before, after = list(range(-1, n - 1)), [*range(1, n), -1]

    def entry(i: int) -> tuple[int, int, int, int] | None:
        j = after[i]
        rank = ranks.get((text[start[i] : end[i]], text[start[j] : end[j]])) if j >= 0 else None
        return None if rank is None else (rank, i, end[i], end[j])

    heap = [e for i in range(n) if (e := entry(i))]
    heapify(heap)
    while heap:
        _, i, middle, last = heappop(heap)
        j = after[i]
        if end[i] != middle or j < 0 or end[j] != last:
            continue
        end[i], after[i], end[j] = last, after[j], -1
        if after[j] >= 0:
            before[after[j]] = i
        for k in (i, before[i]):
            if k >= 0 and (e := entry(k)):
                heappush(heap, e)
    return [text[a:b] for a, b in zip(start, end) if b >= 0]


class Remembered(dict):
    """Results by word, worked out on first use and forgotten all at once when too many."""

    def __init__(self, work: Callable, known: dict | None = None, most: int = REMEMBERED):
        super().__init__(known or {})
        self.work, self.known, self.most = work, known or {}, most

    def __missing__(self, word):
        if len(self) >= self.most + len(self.known):
            self.clear()
            self.update(self.known)
        value = self[word] = self.work(word)
        return value


class WordVocabulary:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.ids = spec["model"]["vocab"]
        self.ranks = {tuple(m): i for i, m in enumerate(spec["model"]["merges"])}
        self.end = spec["model"]["end_of_word_suffix"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.letters = byte_letters()
        self.ready()

    def __getstate__(self):
        return {k: v for k, v in vars(self).items() if k not in ("memory", "tokens", "pattern", "special")}

    def __setstate__(self, state):
        vars(self).update(state)
        self.ready()

    def ready(self) -> None:
        """What each process builds for itself rather than receiving it."""
        self.memory = Remembered(self.word_ids)
        self.tokens = {i: t for t, i in chain(self.ids.items(), self.added.items())}
        self.pattern = regex.compile(WORD)
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")

    def word_ids(self, word: str) -> tuple[int, ...]:
        letters = "".join([self.letters[b] for b in word.encode()])
        bounds = [*range(len(letters)), len(letters) + len(self.end)]
        return tuple([self.ids[t] for t in merged(letters + self.end, bounds, self.ranks)])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; special strings inside it become their own token."""
        ids: list[Iterable[int]] = []
        for k, piece in enumerate(self.special.split(text)):
            if k % 2:
                ids.append((self.added[piece],))
            elif piece:
                # Lower case letter by letter: a sigma at a word's end is like any other.
                plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                ids.extend(map(self.memory.__getitem__, self.pattern.findall(plain)))
        return np.fromiter(chain.from_iterable(ids), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens joined by blanks, as this vocabulary names no other decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


def encoded(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text and the text decoded from them: ``id_col``, ``ids``, ``decoded``.

    ``vocabulary`` is the path of the JSON file on the driver.  An empty or
    null text has no ids and decodes to the empty text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(WordVocabulary(vocabulary))
    id_type = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [words.encode(t) for t in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array([words.decode(i.tolist()) for i in ids], pa.string())],
                    ["id", "ids", "decoded"],
                )

    return rows.mapInArrow(encode, f"id {id_type}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def encoded_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    return encoded(docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_job(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode all documents; the vocabulary defaults to the one in ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoded_digests(read_table(spark, root, "documents"), path)
