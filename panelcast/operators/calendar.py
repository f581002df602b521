"""Public-holiday trading calendar used for news collection.

A day is a trading day when it is Monday to Friday and not a listed public holiday.
This is not an exchange calendar (an exchange also closes on days that are not public
holidays and opens on some that are); the holiday table is an input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trading_calendar(holidays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per date in [start, end] with ISO weekday, holiday and trading-day flags.

    The dates are generated from the two parameters; the holiday table (one row per
    holiday, bounded by the calendar) is broadcast to mark them.
    """
    spark = holidays.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(
        "calendar_date"))
    hol = holidays.select(F.col("holiday_date").alias("calendar_date"),
                          F.lit(True).alias("_hol")).distinct()
    d = days.join(F.broadcast(hol), "calendar_date", "left")
    weekday = (F.weekday("calendar_date") + 1).cast("int")
    is_holiday = F.coalesce(F.col("_hol"), F.lit(False))
    return d.select("calendar_date", weekday.alias("weekday"), is_holiday.alias("is_holiday"),
                    ((weekday <= 5) & ~is_holiday).alias("is_trading_day"))


def latest_trading_days(holidays: DataFrame, as_of: dt.date, days: int = 7) -> list[dt.date]:
    """The ``days`` latest trading days on or before ``as_of``, newest first.

    The result has exactly ``days`` dates, so it is returned to the driver and used as a
    literal filter (which reaches the scan of a date-partitioned news table).
    """
    span = days * 7 + 31
    cal = trading_calendar(holidays, as_of - dt.timedelta(days=span), as_of)
    rows = (cal.where("is_trading_day").orderBy(F.col("calendar_date").desc())
            .limit(days).collect())
    return [r.calendar_date for r in rows]
