"""Categories that customers buy one after another."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators.staged import written
from kassa.session import prepare, read_table


def purchase_sequences(orders: DataFrame, least: str = "0.05", longest: int = 3) -> DataFrame:
    """What at least the share ``least`` of all customers bought on two or more days in turn.

    A ``sequence`` lists the categories of each day, ``longest`` at most in all;
    other purchases may lie between.  ``customers`` made these purchases,
    ``share`` is their part of all customers, and ``went_on`` their part of those
    who made all but the last day's.  A customer's orders are reduced to the
    categories of each day before they are gathered.  ``least`` is text, so that
    the limit is exact.
    """
    share = Fraction(least)
    days = orders.where("customer_id is not null and category is not null").groupBy("customer_id", "order_date").agg(F.array_sort(F.collect_set("category")).alias("bought"))
    in_turn = F.array_sort(F.collect_list(F.struct("order_date", "bought")))
    customers = written(days.groupBy("customer_id").agg(in_turn.getField("bought").alias("sequence")).select("sequence"), "purchases")
    total = customers.count()
    # Just under the limit, as the product of share and total may be rounded up; the exact test follows.
    mined = PrefixSpan(minSupport=float(share) * (1 - 1e-9), maxPatternLength=longest).findFrequentSequentialPatterns(customers)
    found = written(mined.where(F.col("freq") * share.denominator >= total * share.numerator), "sequences")

    # Whoever made all purchases also made the first ones, so these are frequent, too.
    begun = found.select(F.col("sequence").alias("begun"), F.col("freq").alias("started"))
    several = found.where(F.size("sequence") > 1).withColumn("begun", F.slice("sequence", 1, F.size("sequence") - 1))
    return several.join(begun, "begun").select(
        "sequence", F.col("freq").alias("customers"), (F.col("freq") / F.lit(total)).alias("share"), (F.col("freq") / F.col("started")).alias("went_on")
    )


def purchase_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return purchase_sequences(read_table(spark, root, "shop_orders"))
