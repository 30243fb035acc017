"""Retail sales: units, average check, promotion share, margin and ABC classes.

Receipt lines are joined to the product catalogue on ``product_id``.  The
catalogue is a dimension, so the join broadcasts it when Spark's size
estimate allows and falls back to a shuffle join otherwise; adaptive
execution re-decides at runtime.  Money is summed as whole cents
(``price * quantity`` is exact in cents), so totals do not depend on
partitioning and two-decimal rounding is exact, halves to even.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.dates import day_range
from kassa.functions.numeric import cents, round_half_even_ratio
from kassa.operators.prefix import running_sums
from kassa.session import prepare, read_table, run_dir
from kassa.sources.workbooks import read_workbooks

DEFAULT_DAY = dt.date(2022, 1, 13)
DEFAULT_CATEGORY = "Сыры"


def sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with their product's category, subcategory and name; unmatched lines drop out."""
    return lines.join(products.select("product_id", "category", "subcategory", "name"), "product_id")


def _line_cents(price: str = "price") -> Column:
    """``price * quantity`` in cents; null when either is null."""
    return cents(price) * F.col("quantity")


def fill_product_names(products: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Missing names filled per subcategory; by default every subcategory fills with ``Unknown``."""
    if mapping is None:
        fill = F.when(F.col("subcategory").isNotNull(), F.lit("Unknown"))
    elif mapping:
        pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
        fill = F.try_element_at(F.create_map(*pairs), F.col("subcategory"))
    else:
        fill = F.lit(None).cast("string")
    return products.select("product_id", "category", "subcategory", F.coalesce("name", fill).alias("name"))


def units_by_category(s: DataFrame) -> DataFrame:
    """Units sold per non-null category."""
    return (
        s.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("count_unit"))
    )


def units_by_subcategory(s: DataFrame) -> DataFrame:
    """Units per category and subcategory, with the category total on each row."""
    per = (
        s.filter(F.col("category").isNotNull() & F.col("subcategory").isNotNull())
        .groupBy("category", "subcategory")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("count_unit"))
    )
    return per.withColumn("all_sum", F.sum("count_unit").over(Window.partitionBy("category")))


def box_stats(values: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Quartiles (linear interpolation), whiskers within 1.5 IQR and outlier counts per group."""
    q = values.groupBy(*by).agg(
        F.count(value).alias("n"),
        F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    )
    q = q.select(
        *by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    v = F.col(value).cast("double")
    inside = (v >= lo) & (v <= hi)
    return (
        values.join(q, by)
        .groupBy(*by, "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(inside, v)).alias("whisker_low"),
            F.max(F.when(inside, v)).alias("whisker_high"),
            F.count_if(~inside).alias("outliers"),
        )
    )


def subcategory_box_stats(s: DataFrame) -> DataFrame:
    """Box-plot figures of subcategory unit totals within each category."""
    return box_stats(units_by_subcategory(s), "count_unit", ["category"]).select(
        "category", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def _checks(s: DataFrame) -> DataFrame:
    """One row per (day, order) with its check in cents; orders with any null quantity or price drop out."""
    line = _line_cents()
    return (
        s.groupBy(F.to_date("accepted_at").alias("day"), "order_id")
        .agg(F.sum(line).alias("check_cents"), F.count_if(line.isNull()).alias("_bad"))
        .filter(F.col("_bad") == 0)
    )


def _mean_check(checks: DataFrame) -> DataFrame:
    return checks.groupBy("day").agg(
        F.count("*").alias("orders"),
        (round_half_even_ratio(F.sum("check_cents"), F.count("*")) / 100.0).alias("average_check"),
    )


def average_check(s: DataFrame, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Mean order value on ``day``, two decimals half to even; always one row."""
    on_day = s.filter(day_range("accepted_at", day, day + dt.timedelta(days=1)))
    # An ungrouped aggregate: one row even when the day has no order.
    return _checks(on_day).agg(
        F.lit(day).alias("day"),
        F.count("*").alias("orders"),
        (round_half_even_ratio(F.sum("check_cents"), F.count("*")) / 100.0).alias("average_check"),
    )


def daily_average_check(s: DataFrame) -> DataFrame:
    """Mean order value for every day with at least one joined line."""
    days = s.select(F.to_date("accepted_at").alias("day")).distinct()
    return days.join(_mean_check(_checks(s)), "day", "left").select(
        "day", F.coalesce("orders", F.lit(0)).alias("orders"), "average_check"
    )


def promo_flag() -> Column:
    """``stand`` when the paid price equals the regular one, both present; otherwise ``promo``."""
    same = F.col("regular_price").isNotNull() & F.col("price").isNotNull() & (F.col("regular_price") == F.col("price"))
    return F.when(same, F.lit("stand")).otherwise(F.lit("promo"))


def promo_share_by_category(s: DataFrame) -> DataFrame:
    """Units on and off promotion per category, and their percent of the category's units."""
    per = (
        s.filter(F.col("category").isNotNull())
        .groupBy("category", promo_flag().alias("is_promo"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("cnt"))
    )
    total = F.sum("cnt").over(Window.partitionBy("category"))
    return per.select(
        "category", "is_promo", "cnt", (round_half_even_ratio(F.col("cnt") * 1000, total) / 10.0).alias("percent")
    )


def promo_share(s: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Units on and off promotion in one category, with percentages."""
    return promo_share_by_category(s.filter(F.col("category") == category)).drop("category")


def category_margin(s: DataFrame) -> DataFrame:
    """Margin per category in money and as a percent of revenue (two decimals, half to even)."""
    margin = (cents("price") - cents("cost_price")) * F.col("quantity")
    t = (
        s.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.coalesce(F.sum(margin), F.lit(0)).alias("m"),
            F.coalesce(F.sum(_line_cents()), F.lit(0)).alias("r"),
        )
    )
    return t.select(
        "category",
        (F.col("m") / 100.0).alias("margin_in_rub"),
        (round_half_even_ratio(F.col("m") * 10_000, F.col("r")) / 100.0).alias("margin_in_perc"),
    )


def _product_cents(s: DataFrame) -> DataFrame:
    return (
        s.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("all_cnt"),
            F.coalesce(F.sum(_line_cents()), F.lit(0)).alias("sale_cents"),
        )
    )


def product_totals(s: DataFrame) -> DataFrame:
    """Units and revenue per product name; products sharing a name are one item."""
    return _product_cents(s).select("name", "all_cnt", (F.col("sale_cents") / 100.0).alias("all_sale"))


def top_products(s: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` names with most units, ties by name."""
    top = product_totals(s).orderBy(F.desc("all_cnt"), F.asc("name")).limit(k)
    w = Window.orderBy(F.desc("all_cnt"), F.asc("name"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "name", "all_cnt", "all_sale")


def threshold_class(running: Column, total: Column, cuts: tuple[int, int] = (80, 95), labels=("A", "B", "C")) -> Column:
    """``A`` while ``running <= cuts[0]% of total``, ``B`` up to ``cuts[1]%``, else ``C``; exact integers."""
    return (
        F.when(running * 100 <= total * cuts[0], F.lit(labels[0]))
        .when(running * 100 <= total * cuts[1], F.lit(labels[1]))
        .otherwise(F.lit(labels[2]))
    )


def _share(a: str, b: str) -> Column:
    return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))


def abc_analysis(s: DataFrame) -> DataFrame:
    """ABC classes of product names by units and by revenue, with shares and inclusive running shares."""
    items = _product_cents(s)
    totals = items.agg(F.struct(F.sum("all_cnt").alias("cnt"), F.sum("sale_cents").alias("cents"))).scalar()
    by_cnt = running_sums(items, [F.col("all_cnt") * -1, F.col("name")], {"run_cnt": "all_cnt"})
    both = running_sums(
        by_cnt, [F.col("sale_cents") * -1, F.col("name")], {"run_cents": "sale_cents"}
    )
    t = both.withColumn("tot_cnt", totals.getField("cnt")).withColumn("tot_cents", totals.getField("cents"))
    return t.select(
        "name",
        "all_cnt",
        (F.col("sale_cents") / 100.0).alias("all_sale"),
        _share("all_cnt", "tot_cnt").alias("per_cnt"),
        _share("sale_cents", "tot_cents").alias("per_sale"),
        _share("run_cnt", "tot_cnt").alias("cumsum_cnt"),
        _share("run_cents", "tot_cents").alias("cumsum_sale"),
        threshold_class(F.col("run_cnt"), F.col("tot_cnt")).alias("gr_cnt"),
        threshold_class(F.col("run_cents"), F.col("tot_cents")).alias("gr_sale"),
    ).withColumn("fin_group", F.concat_ws(" - ", "gr_cnt", "gr_sale"))


def retail_kpis(s: DataFrame, day: dt.date = DEFAULT_DAY, category: str = DEFAULT_CATEGORY) -> dict[str, DataFrame]:
    """The six dashboard tables, by name."""
    return {
        "units_by_category": units_by_category(s),
        "units_by_subcategory": units_by_subcategory(s),
        "subcategory_box_stats": subcategory_box_stats(s),
        "average_check": average_check(s, day),
        "promo_share": promo_share(s, category),
        "category_margin": category_margin(s),
    }


def write_tables(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Writes each table as Parquet under ``root/<name>`` and returns ``(table, path, rows)``."""
    spark = next(iter(tables.values())).sparkSession
    manifest = []
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        manifest.append((name, path))
    frames = [
        spark.read.parquet(p).agg(F.count("*").alias("rows")).select(F.lit(n).alias("table"), F.lit(p).alias("path"), "rows")
        for n, p in manifest
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Jobs -------------------------------------------------------------------------


def _sales(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return sales(read_table(spark, root, "retail_lines"), read_table(spark, root, "retail_products"))


def units_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return units_by_category(_sales(spark, root))


def units_by_subcategory_job(spark: SparkSession, root: str) -> DataFrame:
    return units_by_subcategory(_sales(spark, root))


def subcategory_box_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return subcategory_box_stats(_sales(spark, root))


def average_check_job(spark: SparkSession, root: str) -> DataFrame:
    return average_check(_sales(spark, root))


def daily_average_check_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_average_check(_sales(spark, root))


def promo_share_job(spark: SparkSession, root: str) -> DataFrame:
    return promo_share(_sales(spark, root))


def promo_share_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return promo_share_by_category(_sales(spark, root))


def category_margin_job(spark: SparkSession, root: str) -> DataFrame:
    return category_margin(_sales(spark, root))


def product_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return product_totals(_sales(spark, root))


def top_products_job(spark: SparkSession, root: str) -> DataFrame:
    return top_products(_sales(spark, root))


def fill_product_names_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return fill_product_names(read_table(spark, root, "retail_products"))


def abc_analysis_table_job(spark: SparkSession, root: str) -> DataFrame:
    return abc_analysis(_sales(spark, root))


def retail_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the six dashboard tables to a fresh folder under the shared folder; returns the manifest."""
    return write_tables(retail_kpis(_sales(spark, root)), run_dir(spark, "retail-kpis"))


# Workbook inputs ----------------------------------------------------------------

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)
LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("accepted_at", T.TimestampNTZType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("regular_price", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("cost_price", T.DoubleType()),
    ]
)


def read_sales_workbooks(spark: SparkSession, products_path: str, lines_path: str) -> DataFrame:
    """Sales from the catalogue and receipt-line workbooks (first sheet, header row)."""
    prepare(spark)
    products = read_workbooks(spark, products_path, PRODUCTS_SCHEMA)
    lines = read_workbooks(spark, lines_path, LINES_SCHEMA)
    return sales(lines, products)


def abc_analysis_workbooks_job(spark: SparkSession, products_path: str, lines_path: str) -> DataFrame:
    return abc_analysis(read_sales_workbooks(spark, products_path, lines_path))
