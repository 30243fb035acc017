"""Study sessions of learners, kept up to date by a stream of landed pulls.

The pulls are taken up in two steps.  The first decodes them and notes each
attempt once per batch, with the pull that brought it.  The second keeps state
per learner and day: the noted attempts of that day.  So a learner with a third
of all attempts is spread over as many states as days, and a late record of any
age changes one day only.  Each batch writes the runs of the days it changed;
the sessions are read from the newest runs of each day, joined where they go on
over midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.plans.attempts import _flat, arrival_order, classify
from kassa.session import prepare
from kassa.streaming.attempts_stream import read_pulls

GAP_MINUTES = 30
RUNS = "user_id string, day date, run_start long, run_end long, attempts long, submits long, correct long"
# An attempt's moment and the pull it came with in microseconds; whether it is a submit (1) and a correct one (2).
ARRIVALS = "user_id string, day date, created long, pulled long, kind long, batch long"


def _micros(c: Column) -> Column:
    return F.unix_micros(c.cast("timestamp"))


def _first_arrivals(raw: DataFrame) -> DataFrame:
    """Each attempt of a batch of pulls once, as it arrived first."""
    submit = F.coalesce(F.col("attempt_type") == "submit", F.lit(False))
    kind = F.when(submit & (F.col("is_correct") == 1), 2).when(submit, 1).otherwise(0).cast("long")
    # The last part of the order numbers exact copies, which are alike here.
    order = [c.alias(f"order_{i}") for i, c in enumerate(arrival_order()[:-1])]
    first = F.min(F.struct(*order, _micros(F.col("pulled_at")).alias("pulled"), kind.alias("kind"))).alias("first")
    attempts = _flat(classify(raw)).where("created_at is not null").groupBy("user_id", "created_at").agg(first)
    return attempts.select("user_id", F.to_date("created_at").alias("day"), _micros(F.col("created_at")).alias("created"), "first.pulled", "first.kind")


def _day_runs(days: DataFrame, gap: int) -> DataFrame:
    """All runs of each learner's day from the attempts ``seen`` on it; of repeated ones the first arrival counts."""
    day = Window.partitionBy("user_id", "day")
    seen = days.select("user_id", "day", F.explode("seen").alias("a")).select("user_id", "day", "a.*")
    before = F.lag("created").over(day.orderBy("created", "pulled", "batch"))
    once = seen.withColumn("before", before).where("before is null or before < created")
    opens = F.when(F.col("created") - F.col("before") <= gap, 0).otherwise(1)
    return (
        once.withColumn("run", F.sum(opens).over(day.orderBy("created")))
        .groupBy("user_id", "day", "run")
        .agg(
            F.min("created").alias("run_start"),
            F.max("created").alias("run_end"),
            F.count("*").alias("attempts"),
            F.count_if(F.col("kind") > 0).alias("submits"),
            F.count_if(F.col("kind") > 1).alias("correct"),
        )
        .drop("run")
    )


def update_sessions(spark: SparkSession, folder: str, runs: str, checkpoint: str, gap_minutes: int = GAP_MINUTES, files_per_batch: int = 1) -> None:
    """Take up the pulls that landed in ``folder`` since the last call, then stop.

    ``checkpoint`` keeps progress, noted attempts and state; a batch that is
    repeated after a stop replaces its own files.  ``files_per_batch`` pulls are
    decoded at a time; what they brought changes the days in one batch.
    """
    prepare(spark)
    arrivals = f"{checkpoint}/arrivals"

    def follow(rows: DataFrame, mode: str, progress: str, write) -> None:
        stream = rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", f"{checkpoint}/{progress}")
        stream.trigger(availableNow=True).start().awaitTermination()

    follow(
        read_pulls(spark, folder, files_per_batch), "append", "pulls",
        lambda batch, number: _first_arrivals(batch).write.mode("overwrite").parquet(f"{arrivals}/batch={number}"),
    )
    # Makes the folder where no pull has landed yet.
    spark.createDataFrame([], ARRIVALS).write.mode("ignore").partitionBy("batch").parquet(arrivals)
    # Notes of any age count, also those left by a call that broke off long ago.
    noted = spark.readStream.schema(ARRIVALS).option("maxFileAge", "36500d").parquet(arrivals)
    follow(
        noted.groupBy("user_id", "day").agg(F.collect_list(F.struct("created", "pulled", "batch", "kind")).alias("seen")), "update", "days",
        lambda batch, number: _day_runs(batch, gap_minutes * 60_000_000).write.mode("overwrite").parquet(f"{runs}/batch={number}"),
    )


def sessions(spark: SparkSession, runs: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """All sessions so far: longest runs of a learner's attempts with at most ``gap_minutes`` between neighbours."""
    written = spark.read.schema(f"{RUNS}, batch long").parquet(runs)
    newest = written.groupBy("user_id", "day").agg(F.max("batch").alias("batch"))
    ordered = Window.partitionBy("user_id").orderBy("run_start")
    pause = F.col("run_start") - F.lag("run_end").over(ordered)
    rows = written.join(newest, ["user_id", "day", "batch"]).withColumn("opens", F.when(pause <= gap_minutes * 60_000_000, 0).otherwise(1))
    moment = lambda c: F.timestamp_micros(c).cast("timestamp_ntz")
    return (
        rows.withColumn("session", F.sum("opens").over(ordered))
        .groupBy("user_id", "session")
        .agg(
            moment(F.min("run_start")).alias("session_start"),
            moment(F.max("run_end")).alias("session_end"),
            *[F.sum(c).alias(c) for c in ("attempts", "submits", "correct")],
        )
        .drop("session")
    )
