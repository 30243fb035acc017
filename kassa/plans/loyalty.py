"""How soon new customers come back, and how many different ones a period reaches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.functions.dates import month_label
from kassa.session import prepare, read_table, run_dir

PERIODS = (1, 7, 30)
# 2^14 registers: about 0.8 % standard error, and exact for small numbers.
SKETCH_BITS = 14


def retention_survival(orders: DataFrame) -> DataFrame:
    """Share of each monthly cohort (``signup`` null: of all) still without a second purchase day, by days since the first.

    Customers who have not returned are followed until the table's last day and
    are at risk until then, so recent cohorts count for the days they were seen.
    """
    days = orders.select("customer_id", "order_date").distinct()
    ordered = Window.partitionBy("customer_id").orderBy("order_date")
    first = days.select("customer_id", F.col("order_date").alias("start"), F.lead("order_date").over(ordered).alias("next"), F.row_number().over(ordered).alias("nth"))
    last = orders.agg(F.max("order_date")).scalar()
    followed = (
        first.where("nth = 1")
        .groupBy(month_label("start").alias("signup"), F.date_diff(F.coalesce("next", last), F.col("start")).alias("day"))
        .agg(F.count("*").alias("leaving"), F.count("next").alias("returned"))
    )
    everyone = followed.groupBy(F.lit(None).cast("string").alias("signup"), "day").agg(F.sum("leaving").alias("leaving"), F.sum("returned").alias("returned"))
    # One row per cohort and day since the start.
    later = Window.partitionBy("signup").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = followed.unionByName(everyone).withColumn("at_risk", F.sum("leaving").over(later)).where("returned > 0")
    earlier = Window.partitionBy("signup").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    stayed_away = (F.col("at_risk") - F.col("returned")) / F.col("at_risk")
    return at_risk.select("signup", "day", "at_risk", "returned", F.product(stayed_away).over(earlier).alias("waiting_share"))


def store_reach(orders: DataFrame, path: str) -> None:
    """Write one mergeable summary of the customers of each day and platform."""
    summary = F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")
    orders.groupBy(F.col("order_date").alias("day"), "platform").agg(summary).write.parquet(path)


def customer_reach(stored: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Distinct customers in the periods up to every day, per platform and overall (``platform`` null).

    Only the stored summaries are read, so any period is answered without the
    orders.  Orders without a platform count overall.
    """
    overall = stored.groupBy("day").agg(F.hll_union_agg("customers").alias("customers")).select("day", F.lit(None).cast("string").alias("platform"), "customers")
    known = stored.where("platform is not null").select("day", "platform", "customers").unionByName(overall)
    bounds = stored.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    grid = known.select("platform").distinct().withColumn("bounds", bounds)
    grid = grid.select("platform", F.explode(F.sequence("bounds.first", "bounds.last")).alias("day"))
    same = (F.col("g.day") == F.col("k.day")) & F.col("g.platform").eqNullSafe(F.col("k.platform"))
    daily = grid.alias("g").join(known.alias("k"), same, "left").select("g.day", "g.platform", "customers")

    def reached(days: int) -> Column:
        window = Window.partitionBy("platform").orderBy("day").rowsBetween(1 - days, 0)
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers").over(window)), F.lit(0)).cast("long").alias(f"customers_{days}d")

    return daily.select("day", "platform", *[reached(n) for n in periods])


# Jobs -------------------------------------------------------------------------


def _orders(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "shop_orders")


def retention_survival_job(spark: SparkSession, root: str) -> DataFrame:
    return retention_survival(_orders(spark, root))


def customer_reach_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily summaries in the shared folder and answer the usual periods from them."""
    path = run_dir(spark, "customer-reach")
    store_reach(_orders(spark, root), path)
    return customer_reach(spark.read.parquet(path))
