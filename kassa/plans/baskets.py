"""Products that are often bought together."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators.staged import written
from kassa.session import prepare, read_table


def frequent_baskets(lines: DataFrame, products: DataFrame, least: str = "0.005") -> DataFrame:
    """Every set of two or more product names in at least the share ``least`` of all receipts, with its lift.

    The sets are grown from conditional prefix trees, dealt out by product, so
    no task holds all receipts.  ``least`` is text, so that the limit is exact.
    """
    share = Fraction(least)
    names = products.where("name is not null").select("product_id", "name")
    receipts = written(lines.join(names, "product_id").groupBy("order_id").agg(F.collect_set("name").alias("items")).select("items"), "receipts")
    total = receipts.count()
    # Just under the limit, as the product of share and total may be rounded up; the exact test follows.
    model = FPGrowth(itemsCol="items", minSupport=float(share) * (1 - 1e-9)).fit(receipts)
    sets = written(model.freqItemsets.where(F.col("freq") * share.denominator >= total * share.numerator), "frequent-sets")

    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("name"), F.log(F.col("freq") / F.lit(total)).alias("share"))
    several = sets.where(F.size("items") > 1).select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets"))
    expected = several.select("items", "baskets", F.explode("items").alias("name")).join(single, "name").groupBy("items", "baskets").agg(F.sum("share").alias("share"))
    support = F.col("baskets") / F.lit(total)
    return expected.select("items", "baskets", support.alias("support"), (support / F.exp("share")).alias("lift"))


def frequent_baskets_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return frequent_baskets(read_table(spark, root, "retail_lines"), read_table(spark, root, "retail_products"))
