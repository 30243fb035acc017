"""Exact duplicates: documents whose texts are equal once white space is removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.staging import staged
from kassa.session import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SALTS = 16


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """For every row, the document that stays of its group of equal texts.

    Equal rows are combined three times: within each task (the map side of the
    first aggregate), per salt, and over all salts.  The text itself is a
    grouping key every time, so a digest collision never merges two texts, and
    no task receives more than one row per salt and text from each other task.
    The digest leads the keys to keep the comparison of long texts short.

    Of a group stays the row with the most code points, then the smallest id;
    a row without an id stays only in a group where no row has one.  Rows that
    repeat an id are judged alike.  Returns ``id_col``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (of the compared text).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = F.regexp_replace(text, WHITE_SPACE, "")
    rows = docs.select(F.col(id_col).alias("id"), F.length(text).alias("length"), content.alias("content")).select(
        "id", "length", "content", F.sha2("content", 256).alias("digest")
    )
    first = F.struct((-F.col("length")).alias("shorter"), F.col("id").isNull().alias("unnamed"), F.col("id").alias("id"))
    salted = (
        rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
        .groupBy("digest", "salt", "content")
        .agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("size"))
    )
    groups = (
        salted.groupBy("digest", "content")
        .agg(F.min("first").alias("first"), F.sum("size").alias("group_size"))
        .select("digest", F.col("first.id").alias("keep_id"), "group_size")
    )
    # Written first: Spark splits a hot digest only where both sides of a join are plain rows.
    return (
        rows.select("id", "digest")
        .join(staged(groups, "exact-groups"), "digest")
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def exact_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact-duplicate groups of all documents."""
    return exact_groups(read_table(spark, root, "documents"))
