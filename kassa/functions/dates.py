"""Date and time expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def midnight(day: dt.date) -> Column:
    """Start of a day as a zone-less timestamp.

    It is written as text: a Python datetime would pass through the time zone
    of the driver's machine.
    """
    return F.lit(f"{day:%Y-%m-%d} 00:00:00").cast("timestamp_ntz")


def day_range(ts: str, start: dt.date, end: dt.date) -> Column:
    """Half-open ``[start, end)`` filter on a raw zone-less timestamp column, so Parquet can skip row groups."""
    return (F.col(ts) >= midnight(start)) & (F.col(ts) < midnight(end))


def year_range(ts: str, year: int) -> Column:
    """Half-open ``[Y-01-01, Y+1-01-01)`` filter on the raw column."""
    return day_range(ts, dt.date(year, 1, 1), dt.date(year + 1, 1, 1))


def month_start(d: Column | str) -> Column:
    """First day of the month."""
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(c, "month")


def month_label(d: Column | str) -> Column:
    """Month as ``yyyy-MM``."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, "yyyy-MM")


def normalize_short_date(text: Column | str) -> Column:
    """``d.M.yy`` text to ``dd.MM.yyyy``; years 00-68 are 20xx, 69-99 are 19xx.

    Anything that is not exactly one- or two-digit day and month, a two-digit
    year and dots, or that is not a real calendar date, gives null.
    """
    c = F.col(text) if isinstance(text, str) else text
    pattern = r"\A(\d{1,2})\.(\d{1,2})\.(\d{2})\z"
    yy = F.regexp_extract(c, pattern, 3)
    century = F.when(yy.cast("int") >= 69, F.lit("19")).otherwise(F.lit("20"))
    iso = F.concat_ws("-", F.concat(century, yy), F.regexp_extract(c, pattern, 2), F.regexp_extract(c, pattern, 1))
    parsed = F.try_to_date(iso, "yyyy-M-d")
    return F.when(c.rlike(pattern), F.date_format(parsed, "dd.MM.yyyy"))


def parse_long_date(text: Column | str) -> Column:
    """``dd.MM.yyyy`` text as a date; any other form gives null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"\A\d{2}\.\d{2}\.\d{4}\z"), F.try_to_date(c, "dd.MM.yyyy"))


def parse_attempt_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f]`` or ``yyyy-MM-ddTHH:mm:ss[.f]Z`` to a zone-less timestamp (clock time kept)."""
    c = F.col(text) if isinstance(text, str) else text
    plain = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"
    iso = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"
    normalized = F.when(c.rlike(plain), c).when(
        c.rlike(iso), F.regexp_replace(F.regexp_replace(c, "T", " "), "Z$", "")
    )
    return normalized.try_cast("timestamp_ntz")


def lookback_bounds(as_of: dt.date, days: int) -> tuple[str, str]:
    """UTC midnight of ``as_of`` and ``days`` before it, as text with microseconds."""
    end = dt.datetime.combine(as_of, dt.time())
    start = end - dt.timedelta(days=days)
    fmt = "%Y-%m-%d %H:%M:%S.%f"
    return start.strftime(fmt), end.strftime(fmt)
