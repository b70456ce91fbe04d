"""Deposit cohort snapshots: cleaning, the live portfolio and training history.

A cohort is the set of deposits sharing open and close month, size bucket,
term, rate bucket, option, segment, quality flag and currency.  The raw table
holds one row per book, cohort and month-end as exported; exports are
sometimes repeated and sometimes restated later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcast.functions.codes import nan_to_null, normalise_currency
from fundcast.functions.dates import as_date, month_index, parse_month

COHORT_KEY = ("book_id", "cohort_name")

_DOUBLE_COLUMNS = (
    "rate",
    "balance",
    "prev_balance",
    "principal",
    "prev_principal",
    "initial_balance",
    "change",
    "growth",
    "runoff",
    "runoff_rate",
    "accrued_interest",
    "remaining_interest",
    "renewal_count",
    "renewable_share",
    "close_day",
    "market_rate_1m",
    "market_rate_3m",
    "market_rate_6m",
    "market_rate_12m",
    "market_rate_24m",
    "market_rate",
    "share_unknown",
    "share_pensioner",
    "share_salary",
    "share_standard",
    "renewed_amount",
)


def ingest_cohort_snapshots(raw: DataFrame) -> DataFrame:
    """One clean row per book, cohort and month-end.

    * the latest load of a (book, cohort, month) wins, which also collapses
      exact repeats;
    * ``RUR`` is written ``RUB``;
    * NaN measures become null;
    * open and close months become month-end dates (``open_month``,
      ``close_month``); the raw text stays in ``open_month_text`` and
      ``close_month_text``.

    The window is keyed by (book, cohort, month), so each partition holds a
    handful of rows however large the table grows.
    """
    w = Window.partitionBy("book_id", "cohort_name", "report_dt").orderBy(F.col("loaded_at").desc())
    latest = raw.withColumn("_load_rank", F.row_number().over(w)).where(F.col("_load_rank") == 1)
    cols = []
    for name in raw.columns:
        if name in _DOUBLE_COLUMNS:
            cols.append(nan_to_null(F.col(name)).alias(name))
        elif name == "currency":
            cols.append(normalise_currency("currency").alias("currency"))
        elif name in ("open_month", "close_month"):
            cols.append(parse_month(name).alias(name))
            cols.append(F.col(name).alias(f"{name}_text"))
        else:
            cols.append(F.col(name))
    return latest.select(*cols)


# Close months beyond this one are placeholders for perpetual deposits.
CLOSE_MONTH_CAP = "2050-01-31"
# Names under which the stored snapshots hold the amounts of the exports.
STORED_NAMES = {"balance": "amount", "prev_balance": "prev_amount", "initial_balance": "initial_amount"}


def snapshot_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exported rows in the form they are stored in, and those that cannot be read.

    Months become month-end dates, perpetual deposits close in 2050-01,
    ``RUR`` is ``RUB`` and NaN is null; every other value stays.  A row whose
    open or close month is no month cannot be read.
    """
    readable = parse_month("open_month").isNotNull() & parse_month("close_month").isNotNull()
    cols = []
    for name, kind in raw.dtypes:
        value = F.col(name)
        if name == "open_month":
            value = parse_month(name)
        elif name == "close_month":
            value = F.least(parse_month(name), F.lit(CLOSE_MONTH_CAP).cast("date"))
        elif name == "currency":
            value = normalise_currency(name)
        elif kind in ("double", "float"):
            value = nan_to_null(value)
        cols.append(value.alias(STORED_NAMES.get(name, name)))
    return raw.where(readable).select(*cols), raw.where(~readable)


def latest_load(rows: DataFrame) -> DataFrame:
    """The row loaded last per book, cohort and month.

    Of different rows loaded at the same time a hash picks one, so the
    choice does not depend on the order in which they arrive.
    """
    w = Window.partitionBy(*COHORT_KEY, "report_dt").orderBy(
        F.col("loaded_at").desc_nulls_last(), F.xxhash64(*sorted(rows.columns))
    )
    return rows.withColumn("_load_rank", F.row_number().over(w)).where(F.col("_load_rank") == 1).drop("_load_rank")


def cohort_peaks(df: DataFrame, key=COHORT_KEY) -> DataFrame:
    """Add the cohort's peak balance and peak growth to every row.

    Peaks see only the rows they are given: on a single snapshot they are
    that month's values.
    """
    w = Window.partitionBy(*key)
    return df.withColumn("peak_balance", F.max("balance").over(w)).withColumn(
        "peak_growth", F.max("growth").over(w)
    )


def fill_period(df: DataFrame) -> DataFrame:
    """A null period becomes days(close - open) div 30 + 1, on first-of-month dates."""
    days = F.datediff(F.trunc("close_month", "month"), F.trunc("open_month", "month"))
    return df.withColumn(
        "period", F.coalesce(F.col("period"), (F.floor(days / 30) + 1).cast("int"))
    )


def select_live_portfolio(cohorts: DataFrame, origin, currency: str | None = "RUB") -> DataFrame:
    """Live cohorts at the month-end ``origin``.

    Rows of that month whose close month is after it, with positive balance,
    in one currency (all if ``currency`` is None).  Close months are capped at
    2050-01; a null period is derived from the open and close months and a
    null option becomes 0.  Peaks are taken over the selected rows.
    """
    origin = as_date(origin)
    df = cohorts.where(F.col("report_dt") == F.lit(origin))
    if currency is not None:
        df = df.where(F.col("currency") == F.lit(currency))
    df = df.where(month_index("close_month") > month_index("report_dt")).where(F.col("balance") > 0)
    df = df.withColumn("close_month", F.least(F.col("close_month"), F.lit(CLOSE_MONTH_CAP).cast("date")))
    df = cohort_peaks(df)
    df = fill_period(df)
    return df.withColumn("option_code", F.coalesce(F.col("option_code"), F.lit(0)))


def irregular_row(df: DataFrame) -> DataFrame:
    """Flag rows that make a cohort irregular (not modelled for run-off).

    Peak growth over 5, peak balance at most 100,000, a non-zero quality
    flag, a missing principal, or all of: under 33 days to the close
    month-end, growth below -5% and a 24-month market rate above the 3-month.
    """
    days_to_close = F.datediff(F.col("close_month"), F.col("report_dt"))
    cond = (
        (F.col("peak_growth") > 5)
        | (F.col("peak_balance") <= 100_000)
        | (F.col("quality_flag") != 0)
        | F.col("principal").isNull()
        | (
            (days_to_close < 33)
            & (F.col("growth") < -0.05)
            & (F.col("market_rate_24m") > F.col("market_rate_3m"))
        )
    )
    return df.withColumn("irregular_row", F.coalesce(cond, F.lit(False)))


def flag_irregular(df: DataFrame, key=COHORT_KEY) -> DataFrame:
    """Add ``irregular``: true on every row of a cohort with an irregular row."""
    w = Window.partitionBy(*key)
    return irregular_row(df).withColumn("irregular", F.max("irregular_row").over(w)).drop("irregular_row")


def cohort_training_history(cohorts: DataFrame, start=None, end=None) -> DataFrame:
    """Unmatured cohort rows in a report range, ready for run-off fitting.

    Keeps rows whose close month is after the report month and whose report
    date is in [start, end]; adds peaks over those rows; keeps quality flag 0;
    then drops cohorts that still hold an irregular row.
    """
    df = cohorts.where(month_index("close_month") > month_index("report_dt"))
    if start is not None:
        df = df.where(F.col("report_dt") >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(F.col("report_dt") <= F.lit(as_date(end)))
    df = cohort_peaks(df).where(F.col("quality_flag") == 0)
    df = flag_irregular(df)
    return df.where(~F.col("irregular")).drop("irregular")


def last_priced() -> F.Column:
    """Month in which a cohort's rate was last set: a renewed cohort's term
    before its close month, else the open month."""
    renewal = F.last_day(F.add_months("close_month", 1 - F.col("period")))
    renewed = (F.col("quality_flag") % 2 == 1) & (renewal <= F.col("report_dt"))
    return F.when(renewed, F.greatest(renewal, F.col("open_month"))).otherwise(F.col("open_month"))
