"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Runtime options every job assumes: zone-less arithmetic in UTC, Python-dict
# payloads with repeated keys keep the last value, and legacy Java charsets so
# that windows-1251 files can be read and written.
RUNTIME_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Set the runtime options the jobs depend on and return the session."""
    for key, value in RUNTIME_OPTIONS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by driver and executors, taken from ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a private temporary
    folder.  On a cluster that would scatter files over the executors' disks,
    so an unset folder is an error there.
    """
    context = spark.sparkContext
    base = context.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base and context.getCheckpointDir():
        base = context.getCheckpointDir().rsplit("/", 1)[0]
    if not base:
        if not re.fullmatch(r"local(\[[^-]*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="kassa-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named path in the shared folder for one run; its writer creates it."""
    return f"{shared_dir(spark)}/kassa/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str):
    """Scan one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(root, name))


@contextmanager
def parquet_footer_aggregates(spark: SparkSession) -> Iterator[SparkSession]:
    """Within the block, Parquet scans answer MIN, MAX and COUNT from file footers.

    This turns on the V2 Parquet source's aggregate push-down, so such an
    aggregate reads one footer per file instead of the column's data.  The
    previous settings come back when the block ends.
    """
    v1 = spark.conf.get("spark.sql.sources.useV1SourceList")
    wanted = {
        "spark.sql.parquet.aggregatePushdown": "true",
        "spark.sql.sources.useV1SourceList": ",".join(s for s in v1.split(",") if s.strip() != "parquet"),
    }
    before = {k: spark.conf.get(k, None) for k in wanted}
    try:
        for k, v in wanted.items():
            spark.conf.set(k, v)
        yield spark
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
