"""From raw documents to token ids: filter, de-duplicate, mix and encode a corpus.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` has the columns of
the documents table and ``sf_dir`` is the folder of tables, and returns a
DataFrame.  All but the last return documents again.  ``run`` writes each
stage's result to the shared folder before the next one reads it.

A stage removes documents by their id.  A row without an id cannot be named
that way and stays.  The stages that remove copies also leave one row of those
that repeat both id and text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.bpe import encoded
from kassa.llm.exact_dedup import exact_groups
from kassa.llm.mixing import mixed
from kassa.llm.resampling import resampled_to_good
from kassa.llm.simhash import near_groups
from kassa.llm.staging import staged
from kassa.session import read_table


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    return docs.join(removed.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like those labelled as good."""
    return _without(docs, resampled_to_good(docs, read_table(spark, sf_dir, "labels")).where("not kept"))


def exact_copies_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_groups(docs).where("not kept")).dropDuplicates(["doc_id", "text"])


def near_copies_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by fingerprints at most three bits apart."""
    groups = near_groups(docs, shingle=3, most_bits=3)
    return _without(docs, groups.where("doc_id <> component_id")).dropDuplicates(["doc_id", "text"])


def sources_mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source nears its target size."""
    return mixed(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, with their number and the text they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoded(docs, vocabulary).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", exact_copies_removed),
    ("near dedup", near_copies_removed),
    ("source mixing", sources_mixed),
    ("encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus")
    return docs
