"""Client requests and manager calls: response times, unanswered requests, contact rhythm.

Every contact row is a copy of one contact, so contacts are de-duplicated on
``contact_id`` first.  Per-client ordering (the first call at or after a
request, the previous request) is split by time bucket: the window runs
within (client, hour) partitions, and only one summary row per (client,
hour) travels to the per-client window that bridges buckets.  A client who
holds a third of all contacts is thereby spread over as many tasks as it has
busy hours, and the per-client window never holds more than one row per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.operators.prefix import running_sums
from kassa.operators.staged import written
from kassa.session import prepare, read_table

DAY_SECONDS = 86400


def contacts(raw: DataFrame) -> DataFrame:
    """Each contact once; repeats are exact copies, so other filters can come first."""
    return raw.dropDuplicates(["contact_id"])


def requests(c: DataFrame) -> DataFrame:
    return c.filter((F.col("kind") == "request") & F.col("client_id").isNotNull())


def calls(c: DataFrame) -> DataFrame:
    return c.filter(F.col("kind") == "call")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (zone-less timestamps)."""
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return F.floor(micros / 1_000_000).cast("long")


def _bucket(ts: str = "ts") -> Column:
    return F.date_trunc("hour", F.col(ts)).cast("timestamp_ntz")


def request_response(raw: DataFrame) -> DataFrame:
    """Each request with the same client's earliest call at or after it (ties by smaller id) and the delay."""
    c = contacts(raw)
    req = requests(c).select("contact_id", "client_id", "ts", F.lit(0).alias("k"))
    cal = calls(c).filter(F.col("client_id").isNotNull()).select("contact_id", "client_id", "ts", F.lit(1).alias("k"))
    ev = req.unionByName(cal).withColumn("bucket", _bucket())
    call_struct = F.when(F.col("k") == 1, F.struct(F.col("ts").alias("ts"), F.col("contact_id").alias("id")))
    # Newest first: a running minimum over rows at or after the current one, calls after requests at equal times.
    w_in = (
        Window.partitionBy("client_id", "bucket")
        .orderBy(F.desc("ts"), F.desc("k"), F.desc("contact_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inside = ev.withColumn("_in", F.min(call_struct).over(w_in)).filter(F.col("k") == 0)
    per_bucket = ev.groupBy("client_id", "bucket").agg(F.min(call_struct).alias("_first"))
    w_next = Window.partitionBy("client_id").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    later = per_bucket.select("client_id", "bucket", F.min("_first").over(w_next).alias("_later"))
    answer = F.coalesce(F.col("_in"), F.col("_later"))
    return inside.join(later, ["client_id", "bucket"]).select(
        F.col("contact_id").alias("request_id"),
        "client_id",
        F.col("ts").alias("request_ts"),
        answer["id"].alias("call_id"),
        answer["ts"].alias("call_ts"),
        seconds_between(F.col("ts"), answer["ts"]).alias("delay_seconds"),
    )


def unhandled_requests(rr: DataFrame, within_seconds: int = DAY_SECONDS) -> DataFrame:
    """Requests never called, or called later than ``within_seconds``."""
    return rr.filter(F.col("delay_seconds").isNull() | (F.col("delay_seconds") > within_seconds)).select(
        "request_id", "client_id", "request_ts", "delay_seconds"
    )


def clients_without_contact(raw: DataFrame) -> DataFrame:
    """Clients with requests and no call at any time."""
    per = contacts(requests(raw)).groupBy("client_id").agg(
        F.count("*").alias("requests"), F.min("ts").alias("first_request_ts"), F.max("ts").alias("last_request_ts")
    )
    called = calls(raw).filter(F.col("client_id").isNotNull()).select("client_id").distinct()
    return per.join(called, "client_id", "left_anti")


def contact_frequency(raw: DataFrame) -> DataFrame:
    """Requests and calls per client and month."""
    return (
        contacts(raw)
        .filter(F.col("client_id").isNotNull())
        .groupBy("client_id", F.trunc(F.col("ts"), "month").alias("month"))
        .agg(F.count_if(F.col("kind") == "request").alias("requests"), F.count_if(F.col("kind") == "call").alias("calls"))
    )


def request_intervals(raw: DataFrame) -> DataFrame:
    """Each request with the client's previous request (by time, then id) and the gap."""
    req = contacts(requests(raw)).select("contact_id", "client_id", "ts").withColumn("bucket", F.to_date("ts"))
    prev = F.struct(F.col("ts").alias("ts"), F.col("contact_id").alias("id"))
    w_in = Window.partitionBy("client_id", "bucket").orderBy("ts", "contact_id")
    inside = req.withColumn("_prev", F.lag(prev).over(w_in))
    last = req.groupBy("client_id", "bucket").agg(F.max(prev).alias("_last"))
    w_b = Window.partitionBy("client_id").orderBy("bucket")
    before = last.select("client_id", "bucket", F.lag("_last").over(w_b).alias("_before"))
    p = F.coalesce(F.col("_prev"), F.col("_before"))
    return inside.join(before, ["client_id", "bucket"]).select(
        F.col("contact_id").alias("request_id"),
        "client_id",
        F.col("ts").alias("request_ts"),
        p["id"].alias("previous_request_id"),
        p["ts"].alias("previous_ts"),
        seconds_between(p["ts"], F.col("ts")).alias("gap_seconds"),
    )


def open_requests_peak(rr: DataFrame) -> DataFrame:
    """Requests waiting for a call, per calendar day: new, answered, open at the end, and the most at once with when.

    A sweep over all moments at which something changes: the changes are added
    up in order of time, by buckets, and every day begins with a moment of its own.
    """
    open_ = F.when(F.col("call_ts") == F.col("request_ts"), 0).otherwise(1)
    made = F.struct(F.col("request_ts").alias("ts"), open_.alias("change"), F.lit(1).alias("opened"), F.lit(0).alias("answered"))
    called = F.when(F.col("call_ts").isNotNull(), F.struct(F.col("call_ts").alias("ts"), (-open_).alias("change"), F.lit(0).alias("opened"), F.lit(1).alias("answered")))
    counts = ["change", "opened", "answered"]
    events = rr.select(F.inline(F.array_compact(F.array(made, called))))
    moments = written(events.groupBy("ts").agg(*[F.sum(c).alias(c) for c in counts]), "request-moments")

    days = moments.agg(F.to_date(F.min("ts")).alias("first"), F.to_date(F.max("ts")).alias("last")).where("first is not null")
    midnights = days.select(F.explode(F.sequence("first", "last").cast("array<timestamp_ntz>")).alias("ts"), *[F.lit(0).cast("long").alias(c) for c in counts])
    moments = moments.unionByName(midnights).groupBy("ts").agg(*[F.sum(c).alias(c) for c in counts])
    swept = running_sums(moments, [F.col("ts")], {"open": "change"})
    most = F.min(F.struct((-F.col("open")).alias("fewer"), F.col("ts").alias("ts")))
    return (
        swept.groupBy(F.to_date("ts").alias("day"))
        .agg(F.sum("opened").alias("opened"), F.sum("answered").alias("answered"), F.max_by("open", "ts").alias("open_at_end"), most.alias("most"))
        .select("day", "opened", "answered", "open_at_end", (-F.col("most.fewer")).alias("peak_open"), F.col("most.ts").alias("peak_ts"))
    )


def manager_response_times(raw: DataFrame) -> DataFrame:
    """Per manager of the answering call: answered requests, mean delay, answers within a day."""
    rr = request_response(raw).filter(F.col("call_id").isNotNull())
    managers = calls(contacts(raw)).select(F.col("contact_id").alias("call_id"), "manager_id")
    return (
        rr.join(managers, "call_id")
        .groupBy("manager_id")
        .agg(
            F.count("*").alias("answered_requests"),
            F.avg("delay_seconds").alias("mean_delay_seconds"),
            F.count_if(F.col("delay_seconds") <= DAY_SECONDS).alias("within_24h"),
        )
    )


# Jobs -------------------------------------------------------------------------


def _raw(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "crm_contacts")


def request_response_job(spark: SparkSession, root: str) -> DataFrame:
    return request_response(_raw(spark, root))


def unhandled_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return unhandled_requests(request_response(_raw(spark, root)))


def clients_without_contact_job(spark: SparkSession, root: str) -> DataFrame:
    return clients_without_contact(_raw(spark, root))


def contact_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    return contact_frequency(_raw(spark, root))


def request_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    return request_intervals(_raw(spark, root))


def manager_response_times_job(spark: SparkSession, root: str) -> DataFrame:
    return manager_response_times(_raw(spark, root))


def open_requests_peak_job(spark: SparkSession, root: str) -> DataFrame:
    return open_requests_peak(request_response(_raw(spark, root)))
