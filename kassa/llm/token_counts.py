"""Token counts of whole texts for a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.bpe import SPACE, Remembered, byte_letters, merged
from kassa.session import read_table

# Contractions, then letters, digits or other signs with at most one blank before them, then white space.
PIECE = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
TOKEN_LIMIT = 1024


class TokenCounter:
    """Counts tokens; most pieces of text need no merging.

    While the vocabulary is read, the merges are run on each of its strings.
    Those that come out as one token are proven whole: a piece of text equal
    to one of them counts as one token, and only other pieces are merged.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.ranks = {tuple(m): i for i, m in enumerate(spec["model"]["merges"])}
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(self.letters)}
        whole = (t for t in spec["model"]["vocab"] if self.merged_count(t) == 1)
        texts = (bytes(byte_of[c] for c in t).decode("utf-8", "replace") for t in whole)
        self.whole = {t: 1 for t in texts if "\ufffd" not in t}
        self.ready()

    def __getstate__(self):
        return {k: v for k, v in vars(self).items() if k not in ("memory", "pattern", "cut")}

    def __setstate__(self, state):
        vars(self).update(state)
        self.ready()

    def ready(self) -> None:
        self.memory = Remembered(self.piece_count, self.whole)
        self.pattern = regex.compile(PIECE)
        self.cut = regex.compile("|".join(map(regex.escape, self.special)))

    def merged_count(self, letters: str) -> int:
        return len(merged(letters, list(range(len(letters) + 1)), self.ranks))

    def piece_count(self, piece: str) -> int:
        return self.merged_count("".join([self.letters[b] for b in piece.encode()]))

    def count(self, text: str) -> int:
        """Tokens of a text; each special string inside it is one."""
        parts = self.cut.split(text)
        return len(parts) - 1 + sum(sum(map(self.memory.__getitem__, self.pattern.findall(p))) for p in parts)


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document: ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file on the driver;
    executors get the counter as a broadcast of that fixed size.  An empty or
    null text has no tokens.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(vocabulary))

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(counter.value.count).astype("int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def token_counts_job(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents; the vocabulary defaults to the one in ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_table(spark, root, "documents"), path)
