"""Weeks in which an outlet's sales move to another level and stay there."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.numeric import cents
from kassa.operators.staged import written
from kassa.plans.outlets import transactions
from kassa.session import prepare, read_table


def level_starts(values: np.ndarray, least: int, penalty: float) -> list[int]:
    """Where new levels begin in the division with the lowest squared deviations from the levels' means.

    Every level lasts at least ``least`` values, and every further one costs ``penalty``.
    """
    n, values = len(values), values - values.mean()
    sums, squares = np.cumsum([0.0, *values]), np.cumsum([0.0, *values**2])
    cost, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = 0.0
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        inside = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + inside + penalty * (start > 0)
        begin[end] = total.argmin()
        cost[end] = total[begin[end]]
    starts = []
    while begin[n]:
        n = begin[n]
        starts.append(int(n))
    return starts[::-1]


def outlet_level_shifts(tx: DataFrame, least_weeks: int = 4, strictness: float = 4.0) -> DataFrame:
    """Each lasting change of an outlet's weekly sales: ``outlet_id``, ``week``, mean sales ``before`` and ``after``, and how many weeks the new level lasts.

    Weeks begin on Monday, and all outlets are followed over the same weeks, so
    an opening or closure is a change from or to zero.  Weeks are compared by
    their ranks within the outlet, so one large payment is no new level.  A change
    counts if it explains more than ``strictness`` times the log of the number of
    weeks, in units of the ranks' variance.  Transactions are summed per outlet
    and week first, so a task holds one row a week for an outlet.
    """
    week = F.to_date(F.date_trunc("week", "ts")).alias("week")
    amount = (F.coalesce(F.sum(cents("amount")), F.lit(0)) / 100.0).alias("sales")
    sales = written(tx.where("outlet_id is not null and ts is not null").groupBy("outlet_id", week).agg(amount), "weekly-sales")
    span = sales.agg(F.struct(F.min("week").alias("first"), F.max("week").alias("last"))).scalar()
    followed = sales.select("*", span.getField("first").alias("first"), span.getField("last").alias("last"))

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = rows["first"].iloc[0], rows["last"].iloc[0]
        values = np.zeros((last - first).days // 7 + 1)
        values[[(w - first).days // 7 for w in rows["week"]]] = rows["sales"]
        ranks = pd.Series(values).rank().to_numpy()
        edges = [0, *level_starts(ranks, least_weeks, strictness * ranks.var() * np.log(len(ranks))), len(ranks)]
        found = [
            (rows["outlet_id"].iloc[0], first + dt.timedelta(weeks=at), values[start:at].mean(), values[at:end].mean(), end - at)
            for start, at, end in zip(edges, edges[1:], edges[2:])
        ]
        return pd.DataFrame(found, columns=["outlet_id", "week", "before", "after", "weeks"])

    return followed.groupBy("outlet_id").applyInPandas(shifts, "outlet_id long, week date, before double, after double, weeks int")


def outlet_level_shifts_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return outlet_level_shifts(transactions(read_table(spark, root, "outlet_tx")))
