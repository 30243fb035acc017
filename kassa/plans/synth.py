"""Seeded synthetic orders: customers' activity decays with account age.

Every random draw is a hash of (seed, purpose, row key) turned into a
uniform number, so a table is the same whatever the partitioning and can be
regenerated exactly.  A customer-day is active with a probability that falls
with the account's age; an active day yields one to five orders, each with a
random product's category, a random platform and a uniform amount.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.numeric import round_even
from kassa.operators.prefix import running_sums
from kassa.session import prepare, read_table

# Activity probability by account age in days: (first day of the band, probability).
RETENTION_BANDS = [(0, 0.5), (7, 0.3), (21, 0.1), (42, 0.05)]
# Weights of one to five orders on an active day.
ORDER_COUNT_WEIGHTS = [0.35, 0.25, 0.2, 0.15, 0.05]
PLATFORMS = ["mobile", "desktop"]
REGIONS = ["Москва", "Тюмень", "Новосибирск", "Санкт-Петербург"]
AMOUNT_RANGE = (50.0, 5000.0)
PRICE_RANGE = (50.0, 2000.0)
# Largest catalogue that is sent whole to every executor.
BROADCAST_PRODUCTS = 100_000
_SCALE = float(2**53)


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform number in [0, 1) determined by the seed, the purpose and the row key."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *keys)
    return F.pmod(h, F.lit(2**53)).cast("double") / _SCALE


def retention_probability(age: Column) -> Column:
    """Probability that a customer is active on a day, by account age in days."""
    expr = F.lit(RETENTION_BANDS[0][1])
    for start, p in RETENTION_BANDS[1:]:
        expr = F.when(age >= start, F.lit(p)).otherwise(expr)
    return expr


def _order_count(u: Column) -> Column:
    expr, acc = None, 0.0
    for i, w in enumerate(ORDER_COUNT_WEIGHTS[:-1], start=1):
        acc += w
        expr = F.when(u < acc, F.lit(i)) if expr is None else expr.when(u < acc, F.lit(i))
    return expr.otherwise(F.lit(len(ORDER_COUNT_WEIGHTS)))


def gen_customers(spark: SparkSession, n_days: int, per_day: int, seed: int, start: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Ids from 1, ``per_day`` sign-ups a day from ``start``, each in one of the regions."""
    regions = F.array(*[F.lit(r) for r in REGIONS])
    return spark.range(1, n_days * per_day + 1).select(
        F.col("id").alias("customer_id"),
        F.date_add(F.lit(start), ((F.col("id") - 1) / per_day).cast("int")).alias("signup_date"),
        F.element_at(regions, (uniform(seed, "region", F.col("id")) * len(REGIONS)).cast("int") + 1).alias("region"),
    )


def gen_products(spark: SparkSession, n: int, categories: list[str], seed: int) -> DataFrame:
    """``n`` products, each in a random category, price uniform on the price range with two decimals."""
    cats = F.array(*[F.lit(c) for c in categories])
    lo, hi = PRICE_RANGE
    return spark.range(1, n + 1).select(
        F.col("id").alias("product_id"),
        F.element_at(cats, (uniform(seed, "category", F.col("id")) * len(categories)).cast("int") + 1).alias("category"),
        round_even(F.lit(lo) + uniform(seed, "price", F.col("id")) * (hi - lo), 2).alias("price"),
    )


def gen_orders(customers: DataFrame, products: DataFrame, end: dt.date, seed: int) -> DataFrame:
    """Orders from each customer's sign-up day to ``end`` inclusive, ids in (day, customer, order) order.

    ``customers`` has ``customer_id, signup_date``; ``products`` has
    ``product_id, category``.  Products get a dense index by a bucketed
    running count and are joined by it; the catalogue is broadcast only when
    its counted size allows, and the orders never are.
    """
    indexed = running_sums(products.select("product_id", "category").withColumn("_one", F.lit(1)), [F.col("product_id")], {"_ix": "_one"})
    n_products = indexed.agg(F.max("_ix")).first()[0] or 0
    catalogue = indexed.select((F.col("_ix") - 1).alias("_pix"), "category")
    days = customers.filter(F.col("signup_date") <= F.lit(end)).select(
        "customer_id", "signup_date", F.explode(F.sequence("signup_date", F.lit(end))).alias("order_date")
    )
    age = F.datediff("order_date", "signup_date")
    day_key = [F.col("customer_id"), F.col("order_date").cast("string")]
    active = days.filter(uniform(seed, "active", *day_key) < retention_probability(age))
    orders = active.select(
        "customer_id",
        "order_date",
        F.explode(F.sequence(F.lit(1), _order_count(uniform(seed, "count", *day_key)))).alias("k"),
    )
    key = [F.col("customer_id"), F.col("order_date").cast("string"), F.col("k")]
    lo, hi = AMOUNT_RANGE
    drawn = orders.select(
        "customer_id",
        "order_date",
        "k",
        (uniform(seed, "product", *key) * n_products).cast("long").alias("_pix"),
        F.element_at(F.array(*[F.lit(p) for p in PLATFORMS]), (uniform(seed, "platform", *key) * len(PLATFORMS)).cast("int") + 1).alias(
            "platform"
        ),
        round_even(F.lit(lo) + uniform(seed, "amount", *key) * (hi - lo), 2).alias("order_amount"),
    )
    # Without a hint, Spark takes the orders to be as small as the table of customers and broadcasts them.
    with_cat = drawn.join(catalogue.hint("broadcast" if n_products <= BROADCAST_PRODUCTS else "merge"), "_pix")
    numbered = running_sums(
        with_cat.withColumn("_one", F.lit(1)), [F.col("order_date"), F.col("customer_id"), F.col("k")], {"order_id": "_one"}
    )
    return numbered.select("order_id", "customer_id", "order_date", "order_amount", "platform", "category")


def synth_orders_job(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Synthetic orders for the shop's real customers and the grocery catalogue's products.

    Customers sign up on the day of their first real order; orders run to the
    last real order day.
    """
    prepare(spark)
    shop = read_table(spark, root, "shop_orders")
    customers = shop.groupBy("customer_id").agg(F.min("order_date").alias("signup_date"))
    end = shop.agg(F.max("order_date")).first()[0]
    products = read_table(spark, root, "retail_products").filter(F.col("category").isNotNull())
    return gen_orders(customers, products, end, seed)
