"""Transfer-price curve jobs: monthly curves, gap filling, changes and patches.

The feed is small and does not grow with the book, but every job here is
still written as grouped and windowed DataFrame work keyed by code,
currency and tenor, so a longer or wider feed only adds tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.functions.codes import TENOR_DAYS
from fundcast.functions.dates import as_date, month_from_index
from fundcast.operators.rates import extend_scenario as extend_history
from fundcast.operators.series import changes, fill_gaps
from fundcast.operators.series import freeze_from as freeze_series
from fundcast.operators.series import patch_curve as patch_series
from fundcast.plans.common import DEFAULT_ORIGIN, ftp_curve
from fundcast.sources.feed import daily_curve
from fundcast.sources.tables import read_table


def monthly_ftp_curve(spark: SparkSession, data_dir: str, how: str = "mean", since="2019-01-01") -> DataFrame:
    """Month-end transfer-price curve per code, currency and tenor, in percent.

    The daily feed (fractions, business days with gaps, the rouble under two
    codes) becomes one row per month that has a value: the mean of the
    month's values, or the value of its latest date (the larger on a tie).
    """
    from fundcast.sources.feed import monthly_ftp_curve as build

    return build(read_table(spark, data_dir, "ftp_feed"), how=how, since=since)


def realised_scenario(spark: SparkSession, data_dir: str, start="2023-07-31", end="2024-06-30",
                      currency: str = "RUB", code: str = "FTP_DEP", missing: float = 0.01) -> DataFrame:
    """Past monthly transfer prices used as a scenario.

    One row per month-end in [start, end] and deposit tenor; a month or
    tenor with no published value gets ``missing`` (0.01), so a backtest
    never meets a null rate.
    """
    start, end = as_date(start), as_date(end)
    curve = ftp_curve(spark, data_dir, "mean", code, currency).select(
        "report_dt", "tenor_days", F.col("value").alias("_v")
    )
    tenors = F.array(*[F.lit(t) for t in TENOR_DAYS])
    grid = spark.range(1).select(
        F.explode(F.sequence(F.lit(start.year * 12 + start.month - 1), F.lit(end.year * 12 + end.month - 1))).alias("_m")
    ).select(month_from_index("_m").alias("report_dt"), F.explode(tenors).alias("tenor_days"))
    return grid.join(curve, ["report_dt", "tenor_days"], "left").select(
        "report_dt",
        F.col("tenor_days").cast("int").alias("tenor_days"),
        F.coalesce(F.col("_v"), F.lit(missing)).alias("ftp"),
    )


def rate_changes(spark: SparkSession, data_dir: str, code: str = "FTP_DEP", offsets=(1, 3, 6, 12)) -> DataFrame:
    """Lagged differences and percent changes of the monthly curve.

    Rows are ordered by month within each currency and tenor; offsets count
    rows.  Rates models use these as inputs.
    """
    curve = ftp_curve(spark, data_dir, "mean", code).select("currency", "tenor_days", "report_dt", "value")
    out = changes(curve, ["currency", "tenor_days"], "report_dt", "value", offsets, kinds=("diff", "pct"))
    return out.select(
        "currency", "tenor_days", "report_dt", "value",
        *[f"diff_{k}" for k in offsets],
        *[c for c in (f"pct_{offsets[0]}", f"pct_{offsets[-1]}")],
    )


def fill_curve_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily feed on a full calendar, gaps filled forward, in percent.

    Each code, currency and tenor runs from its first to its last value
    date; a day without a value takes the latest earlier one and is marked
    ``filled``.
    """
    daily = daily_curve(read_table(spark, data_dir, "ftp_feed"), since=None)
    keys = ["rate_code", "currency", "tenor_days"]
    filled = fill_gaps(daily, keys, "value_date", ["value"], step="day", direction="both")
    return filled.select(
        *keys, "value_date", (F.col("value") * 100.0).alias("value"), "filled"
    )


def freeze_from(spark: SparkSession, data_dir: str, start="2024-01-31", cols=("value", "diff_1")) -> DataFrame:
    """Hold the curve and its monthly change at their values on the first
    month on or after ``start``: the flat-rate assumption used when lags
    reach into the forecast period."""
    rc = rate_changes(spark, data_dir).select("currency", "tenor_days", "report_dt", *cols)
    return freeze_series(rc, ["currency", "tenor_days"], "report_dt", list(cols), start)


# Default patches of the monthly curve: a shock month smoothed everywhere and
# one hand-set value.
DEFAULT_SHOCK_MONTHS = ("2022-03-31",)
DEFAULT_OVERRIDES = (("FTP_DEP", "RUB", 365, "2023-12-31", 12.0),)


def patch_curve(spark: SparkSession, data_dir: str, shock_months=DEFAULT_SHOCK_MONTHS,
                overrides=DEFAULT_OVERRIDES) -> DataFrame:
    """Smooth shock months of the monthly curve and apply single overrides."""
    curve = ftp_curve(spark, data_dir, "mean").select("rate_code", "currency", "tenor_days", "report_dt", "value")
    ov = spark.createDataFrame(
        [(c, cur, int(t), as_date(d), float(v)) for c, cur, t, d, v in overrides],
        "rate_code string, currency string, tenor_days int, report_dt date, override double",
    )
    return patch_series(curve, ["rate_code", "currency", "tenor_days"], shock_months, ov)


def extend_scenario(spark: SparkSession, data_dir: str, origin=DEFAULT_ORIGIN, horizon: int = 6,
                    currency: str = "RUB", code: str = "FTP_DEP") -> DataFrame:
    """Carry the monthly curve over a forecast horizon.

    Per tenor, every month-end from the tenor's first month to origin +
    horizon: the month's own value, else the latest earlier one, else 0.01;
    ``carried`` marks months without their own value.
    """
    curve = ftp_curve(spark, data_dir, "mean", code, currency).where(
        F.col("tenor_days").isin(*TENOR_DAYS)
    ).select("tenor_days", "report_dt", F.col("value").alias("ftp"))
    out = extend_history(curve, ["tenor_days"], origin, horizon, value_col="ftp")
    return out.select(F.col("tenor_days").cast("int").alias("tenor_days"), "report_dt", "ftp", "carried")


def asof_rate_lags(spark: SparkSession, data_dir: str, code: str = "FTP_DEP", offsets=(1, 3, 12)) -> DataFrame:
    """The monthly curve with, for each offset k, the value of the latest
    month at or before k months back (a backward as-of lag: a missing month
    takes the month before it, unlike a row lag)."""
    from fundcast.operators.joins import asof_lags

    curve = ftp_curve(spark, data_dir, "mean", code).select("currency", "tenor_days", "report_dt", "value")
    out = asof_lags(curve, ["currency", "tenor_days"], "report_dt", "value", offsets, unit="month")
    return out.select("currency", "tenor_days", "report_dt", "value", *[f"value_lag{k}" for k in offsets])
