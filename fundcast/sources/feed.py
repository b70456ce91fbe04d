"""The daily transfer-price and key-rate feed.

Values arrive as fractions (0.085 = 8.5%) on business days with gaps, with
the rouble written both ``RUB`` and ``RUR``.  Curves leave this module in
percent a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.functions.codes import normalise_currency, tenor_days_from_label
from fundcast.functions.dates import as_date, month_end

DEFAULT_SINCE = "2019-01-01"


def clean_feed(feed: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Feed rows with exact repeats counted once, a value, a known tenor label
    and a value date on or after ``since``; currency normalised."""
    df = feed.dropDuplicates()
    df = df.where(F.col("value").isNotNull() & ~F.isnan("value"))
    if since is not None:
        df = df.where(F.col("value_date") >= F.lit(as_date(since)))
    return (
        df.select(
            "rate_code",
            normalise_currency("currency").alias("currency"),
            tenor_days_from_label("tenor").alias("tenor_days"),
            "value_date",
            "value",
        ).where(F.col("tenor_days").isNotNull())
    )


def resample_monthly(daily: DataFrame, keys, date_col: str, value_col: str, how: str = "mean") -> DataFrame:
    """Daily values to month-end rows by mean or by the last value.

    ``last`` takes the value of the latest date of the month, the larger one
    when that date holds two.  ``days`` counts the distinct dates used.
    """
    if how not in ("mean", "last"):
        raise ValueError("how must be 'mean' or 'last'")
    if how == "mean":
        value = F.avg(value_col)
    else:
        value = F.max(F.struct(F.col(date_col), F.col(value_col)))[value_col]
    return (
        daily.groupBy(*keys, month_end(date_col).alias("report_dt"))
        .agg(value.alias("value"), F.count_distinct(date_col).alias("days"))
    )


def monthly_ftp_curve(feed: DataFrame, how: str = "mean", since=DEFAULT_SINCE) -> DataFrame:
    """Month-end curve per code, currency and tenor, in percent a year."""
    monthly = resample_monthly(
        clean_feed(feed, since), ["rate_code", "currency", "tenor_days"], "value_date", "value", how
    )
    return monthly.select(
        "rate_code",
        "currency",
        F.col("tenor_days").cast("int").alias("tenor_days"),
        "report_dt",
        (F.col("value") * 100.0).alias("value"),
        F.col("days").cast("long").alias("days"),
    )


def daily_curve(feed: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """One value per code, currency, tenor and day: the largest of that day."""
    return (
        clean_feed(feed, since)
        .groupBy("rate_code", "currency", "tenor_days", "value_date")
        .agg(F.max("value").alias("value"))
    )
