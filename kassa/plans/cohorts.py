"""Monthly first-order cohorts and their early spend.

A customer's cohort is the month of their first order.  Spend is counted in a
short window (ten days by default) either from the first day of the cohort
month or from the customer's own first order.  Amounts are summed as whole
cents, so totals, means and their half-to-even rounding are exact and do not
depend on partitioning.

The first-order table has one row per customer and is joined back to the
orders; a customer with very many orders is split by adaptive skew-join
handling, and per-customer spend is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.dates import month_label, month_start
from kassa.functions.numeric import cents, round_half_even_ratio
from kassa.session import prepare, read_table
from kassa.sources.delimited import read_delimited

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_amount", T.DoubleType()),
        T.StructField("platform", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

UNIT = ["signup", "platform", "category"]
REPORT_COLUMNS = [
    "signup",
    "cnt_customer_in_cohort",
    "platform",
    "category",
    "cnt_customer_per_unit",
    "avg_profit",
    "profit",
]


def first_orders(orders: DataFrame) -> DataFrame:
    """One row per customer: first order day, its month and the cohort label."""
    return (
        orders.groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order_date"))
        .withColumn("signup_month", month_start("first_order_date"))
        .withColumn("signup", month_label("first_order_date"))
    )


def cohort_sizes(orders: DataFrame) -> DataFrame:
    """Distinct customers per cohort month."""
    return first_orders(orders).groupBy("signup").agg(F.count("*").alias("cnt_customer_in_cohort"))


def _spend_cents(orders: DataFrame, days: int, anchor: str) -> DataFrame:
    if anchor not in ("month_start", "first_order"):
        raise ValueError("anchor must be 'month_start' or 'first_order'")
    anchor_col = "signup_month" if anchor == "month_start" else "first_order_date"
    kept = (
        orders.filter(F.col("platform").isNotNull() & F.col("category").isNotNull())
        .join(first_orders(orders), "customer_id")
        .filter(F.datediff("order_date", anchor_col) < days)
    )
    return kept.groupBy(*UNIT, "customer_id").agg(
        F.coalesce(F.sum(cents("order_amount")), F.lit(0)).alias("spend_cents")
    )


def cohort_customer_spend(orders: DataFrame, days: int = 10, anchor: str = "month_start") -> DataFrame:
    """Spend of each customer per cohort, platform and category inside the window."""
    return _spend_cents(orders, days, anchor).select(
        *UNIT, "customer_id", (F.col("spend_cents") / 100.0).alias("amount_per_customer")
    )


def _unit_totals(orders: DataFrame, days: int, anchor: str) -> DataFrame:
    return _spend_cents(orders, days, anchor).groupBy(*UNIT).agg(
        F.count("*").alias("cnt_customer_per_unit"), F.sum("spend_cents").alias("total_cents")
    )


def cohort_unit_metrics(orders: DataFrame, days: int = 10, anchor: str = "month_start") -> DataFrame:
    """Buyers and mean spend (rounded half to even) per cohort, platform and category."""
    t = _unit_totals(orders, days, anchor)
    return t.select(
        *UNIT,
        "cnt_customer_per_unit",
        round_half_even_ratio(F.col("total_cents"), F.col("cnt_customer_per_unit") * 100).alias("avg_profit"),
    )


def cohort_revenue(orders: DataFrame, days: int = 10, anchor: str = "month_start") -> DataFrame:
    """Total spend (rounded half to even) per cohort, platform and category, with the cohort size."""
    t = _unit_totals(orders, days, anchor)
    return t.join(F.broadcast(cohort_sizes(orders)), "signup").select(
        "signup",
        "cnt_customer_in_cohort",
        "platform",
        "category",
        round_half_even_ratio(F.col("total_cents"), F.lit(100)).alias("profit"),
    )


def cohort_report(orders: DataFrame, days: int = 10, anchor: str = "month_start") -> DataFrame:
    """Cohort size, buyers, rounded mean and total spend per cohort, platform and category.

    The size table has one row per calendar month, so broadcasting it is bounded.
    """
    t = _unit_totals(orders, days, anchor)
    return t.join(F.broadcast(cohort_sizes(orders)), "signup").select(
        "signup",
        "cnt_customer_in_cohort",
        "platform",
        "category",
        "cnt_customer_per_unit",
        round_half_even_ratio(F.col("total_cents"), F.col("cnt_customer_per_unit") * 100).alias("avg_profit"),
        round_half_even_ratio(F.col("total_cents"), F.lit(100)).alias("profit"),
    )


def cohort_pivot(orders: DataFrame, days: int = 10, anchor: str = "month_start") -> DataFrame:
    """Cohort rows by ``platform_category`` columns of rounded mean spend; empty cells null.

    The column set is the distinct (platform, category) pairs, a small bounded
    list.  Spark compares column names without case, so a name that is taken
    gets a number: ``Mobile_x`` and ``mobile_x_2``.
    """
    metrics = cohort_unit_metrics(orders, days, anchor)
    pairs = metrics.select("platform", "category").distinct().collect()
    taken = {"signup"}
    cells = []
    for platform, category in sorted(pairs, key=lambda p: tuple((v is not None, v or "") for v in p)):
        label = name = "_".join(v for v in (platform, category) if v is not None)
        number = 1
        while name.lower() in taken:
            number += 1
            name = f"{label}_{number}"
        taken.add(name.lower())
        own = F.col("platform").eqNullSafe(F.lit(platform)) & F.col("category").eqNullSafe(F.lit(category))
        cells.append(F.max(F.when(own, F.col("avg_profit"))).alias(name))
    grid = metrics.groupBy("signup")
    return (grid.agg(*cells) if cells else grid.agg(F.count("*")).select("signup")).orderBy("signup")


def cohort_platform_average(report: DataFrame) -> DataFrame:
    """Unweighted mean of the category mean spends, per cohort and platform."""
    return report.groupBy("signup", "cnt_customer_in_cohort", "platform").agg(
        F.avg(F.col("avg_profit").cast("double")).alias("avg_profit")
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers of each cohort who order again in each later month, and the revenue they bring.

    Every cohort lists all months up to the latest order, also those without one.
    A customer's window holds one row per month with an order.
    """
    number = F.year("order_date") * 12 + F.month("order_date")
    per_month = orders.groupBy("customer_id", number.alias("month")).agg(F.coalesce(F.sum(cents("order_amount")), F.lit(0)).alias("cents"))
    since = F.col("month") - F.min("month").over(Window.partitionBy("customer_id"))
    active = (
        per_month.withColumn("months_since", since)
        .groupBy((F.col("month") - F.col("months_since")).alias("first"), "months_since")
        .agg(F.count("*").alias("active_customers"), F.sum("cents").alias("cents"))
    )
    last = orders.agg(F.max(number)).scalar()
    grid = active.filter(F.col("months_since") == 0).select(
        "first", F.col("active_customers").alias("cnt_customer_in_cohort"), F.explode(F.sequence(F.lit(0), last - F.col("first"))).alias("months_since")
    )
    year = F.floor((F.col("first") - 1) / 12)
    return grid.join(active, ["first", "months_since"], "left").select(
        F.format_string("%04d-%02d", year, F.col("first") - year * 12).alias("signup"),
        F.col("months_since").cast("int").alias("months_since"),
        "cnt_customer_in_cohort",
        F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        (F.coalesce("active_customers", F.lit(0)) / F.col("cnt_customer_in_cohort")).alias("retention"),
        (F.coalesce("cents", F.lit(0)) / 100.0).alias("revenue"),
    )


# Jobs -------------------------------------------------------------------------


def read_orders_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """The orders export as CSV with its explicit schema."""
    return read_delimited(spark, path, ORDERS_SCHEMA, sep=sep)


def cohort_report_csv_job(spark: SparkSession, csv_path: str) -> DataFrame:
    """Cohort report from the orders CSV export."""
    return cohort_report(read_orders_csv(spark, csv_path))


def _orders(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "shop_orders")


def cohort_report_first_order_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_report(_orders(spark, root), anchor="first_order")


def cohort_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_sizes(_orders(spark, root))


def cohort_customer_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_customer_spend(_orders(spark, root))


def cohort_unit_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_unit_metrics(_orders(spark, root))


def cohort_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_revenue(_orders(spark, root))


def cohort_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_pivot(_orders(spark, root))


def cohort_platform_average_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_platform_average(cohort_report(_orders(spark, root)))


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return cohort_retention(read_table(spark, root, "shop_orders"))
