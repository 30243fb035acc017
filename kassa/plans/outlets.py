"""Card transactions at outlets: counts, shares, period dynamics, address history, trends, forecasts.

Repeated transaction rows are copies, so transactions are de-duplicated on
``tx_id`` once (a shuffle on an evenly spread key); every later aggregate
then uses map-side partial aggregation, which absorbs hot outlets.  Money is
summed as whole cents.  The outlet x month grids are dense by construction:
their size is outlets x months, never rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.functions.dates import day_range
from kassa.functions.numeric import cents
from kassa.session import prepare, read_table

PERIOD_START = dt.date(2019, 1, 1)
PERIOD_END = dt.date(2022, 1, 1)
HORIZON = 12


def transactions(raw: DataFrame) -> DataFrame:
    """Each transaction once."""
    return raw.dropDuplicates(["tx_id"])


def _money(c: Column) -> Column:
    return (F.coalesce(c, F.lit(0)) / 100.0).alias("amount")


def outlet_counts(tx: DataFrame) -> DataFrame:
    return tx.filter(F.col("outlet_id").isNotNull()).groupBy("outlet_id").agg(F.count("*").alias("transactions"))


def outlet_share(tx: DataFrame) -> DataFrame:
    counts = outlet_counts(tx)
    total = counts.agg(F.sum("transactions")).scalar()
    return counts.select(
        "outlet_id", "transactions", F.try_divide(F.col("transactions").cast("double"), total.cast("double")).alias("share")
    )


def period_dynamics(tx: DataFrame) -> DataFrame:
    """Counts and exact amounts by (year, quarter, month), with quarter, year and grand subtotals."""
    return (
        tx.select(
            F.year("ts").alias("year"),
            F.quarter("ts").alias("quarter"),
            F.month("ts").alias("month"),
            cents("amount").alias("_c"),
        )
        .rollup("year", "quarter", "month")
        .agg(F.count("*").alias("transactions"), F.sum("_c").alias("_cents"))
        .select("year", "quarter", "month", "transactions", _money(F.col("_cents")))
    )


def effective_addresses(history: DataFrame) -> DataFrame:
    """Address history as non-overlapping day ranges ``[start, end)`` per outlet (``end`` null: open).

    Repeats count once and addresses are trimmed.  Where periods overlap,
    the one with the latest ``valid_from`` (then the larger address) wins.
    The history is a small dimension, so all of this is cheap.
    """
    h = history.select("outlet_id", F.btrim("address", F.lit(" \t\n\r\f\v")).alias("address"), "valid_from", "valid_to").distinct()
    points = h.select("outlet_id", F.col("valid_from").alias("p")).unionByName(
        h.filter(F.col("valid_to").isNotNull()).select("outlet_id", F.col("valid_to").alias("p"))
    ).distinct()
    w = Window.partitionBy("outlet_id").orderBy("p")
    pieces = points.select("outlet_id", F.col("p").alias("start"), F.lead("p").over(w).alias("end"))
    covering = pieces.join(h, "outlet_id").filter(
        (F.col("valid_from") <= F.col("start")) & (F.col("valid_to").isNull() | (F.col("start") < F.col("valid_to")))
    )
    return covering.groupBy("outlet_id", "start", "end").agg(
        F.max_by("address", F.struct("valid_from", "address")).alias("address")
    )


def transactions_by_address(
    raw: DataFrame, history: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END
) -> DataFrame:
    """Transactions in ``[start, end)`` credited to the address each outlet had on that day.

    Repeats of a transaction are exact copies, so the period is cut out first.
    """
    t = (
        transactions(raw.filter(day_range("ts", start, end) & F.col("outlet_id").isNotNull()))
        .select("outlet_id", F.to_date("ts").alias("d"), cents("amount").alias("_c"))
        .alias("t")
    )
    a = effective_addresses(history).alias("a")
    cond = (
        (F.col("t.outlet_id") == F.col("a.outlet_id"))
        & (F.col("a.start") <= F.col("t.d"))
        & (F.col("a.end").isNull() | (F.col("t.d") < F.col("a.end")))
    )
    return (
        t.join(a, cond, "left")
        .groupBy(F.col("t.outlet_id").alias("outlet_id"), F.col("a.address").alias("address"))
        .agg(F.count("*").alias("transactions"), F.sum("_c").alias("_cents"))
        .select("outlet_id", "address", "transactions", _money(F.col("_cents")))
    )


def _month_span(tx: DataFrame) -> Column:
    """Scalar struct: first month ``m0`` of the table and the array ``months`` of its months, in order."""
    return tx.agg(
        F.struct(
            F.trunc(F.min("ts"), "month").alias("m0"),
            F.sequence(F.trunc(F.min("ts"), "month"), F.trunc(F.max("ts"), "month"), F.expr("interval 1 month")).alias("months"),
        )
    ).scalar()


def outlet_month_matrix(tx: DataFrame, history: DataFrame) -> DataFrame:
    """Every known outlet x every month of the data: transactions and amount, zeros where none."""
    outlets = (
        history.select("outlet_id")
        .unionByName(tx.filter(F.col("outlet_id").isNotNull()).select("outlet_id"))
        .distinct()
    )
    grid = outlets.select("outlet_id", F.explode(_month_span(tx).getField("months")).alias("month"))
    per = tx.filter(F.col("outlet_id").isNotNull()).groupBy("outlet_id", F.trunc("ts", "month").alias("month")).agg(
        F.count("*").alias("_n"), F.sum(cents("amount")).alias("_cents")
    )
    return grid.join(per, ["outlet_id", "month"], "left").select(
        "outlet_id", "month", F.coalesce("_n", F.lit(0)).alias("transactions"), _money(F.col("_cents"))
    )


def sales_forecast(tx: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Least-squares linear trend of dense monthly sales per outlet and overall, ``horizon`` months ahead."""
    span = _month_span(tx)
    monthly = tx.groupBy("outlet_id", F.trunc("ts", "month").alias("month")).agg(F.sum(cents("amount")).alias("_c"))
    per_outlet = monthly.filter(F.col("outlet_id").isNotNull())
    overall = monthly.groupBy("month").agg(F.sum("_c").alias("_c")).select(F.lit(None).cast("long").alias("outlet_id"), "month", "_c")
    series = per_outlet.unionByName(overall)
    keys = series.select("outlet_id").distinct()
    grid = keys.select("outlet_id", F.posexplode(span.getField("months")).alias("x", "month"))
    dense = grid.alias("g").join(
        series.alias("s"),
        F.col("g.outlet_id").eqNullSafe(F.col("s.outlet_id")) & (F.col("g.month") == F.col("s.month")),
        "left",
    ).select(F.col("g.outlet_id").alias("outlet_id"), "x", (F.coalesce(F.col("s._c"), F.lit(0)) / 100.0).alias("y"))
    fit = dense.groupBy("outlet_id").agg(
        F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("b"),
        F.avg("y").alias("_my"),
        F.avg("x").alias("_mx"),
    )
    n_months = F.size(span.getField("months"))
    ahead = fit.select("*", F.explode(F.sequence(n_months, n_months + horizon - 1)).alias("x"))
    return ahead.select(
        "outlet_id",
        F.add_months(span.getField("m0"), F.col("x")).alias("month"),
        (F.col("_my") + F.col("b") * (F.col("x") - F.col("_mx"))).alias("forecast"),
    )


# Jobs -------------------------------------------------------------------------


def _tx(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return transactions(read_table(spark, root, "outlet_tx"))


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "outlet_addresses")


def outlet_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return outlet_counts(_tx(spark, root))


def outlet_share_job(spark: SparkSession, root: str) -> DataFrame:
    return outlet_share(_tx(spark, root))


def period_dynamics_job(spark: SparkSession, root: str) -> DataFrame:
    return period_dynamics(_tx(spark, root))


def transactions_by_address_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return transactions_by_address(read_table(spark, root, "outlet_tx"), _history(spark, root))


def sales_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_forecast(_tx(spark, root))


def outlet_month_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return outlet_month_matrix(_tx(spark, root), _history(spark, root))
