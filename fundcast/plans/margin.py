"""Interest-margin jobs: the daily transfer rate of the contract book, the
margin of deposit cohorts against the transfer price at origination, and
savings balances from versioned account data.

The contract job prices each contract once and keeps two rows of it, one
where it enters the book and one where it leaves; days are running sums.  The
monthly option spreads, bounded by months x options x tenors, are broadcast.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundcast.functions.codes import floor_tenor, normalise_currency
from fundcast.functions.dates import add_months_py, as_date
from fundcast.operators.aggregates import curve_coverage
from fundcast.operators.joins import match_tenor_band, monthly_balances
from fundcast.plans.common import cohorts, contracts, ftp_curve, observed_rate
from fundcast.plans.curves import fill_curve_gaps
from fundcast.plans.ledger import REPRICING_CLOSE_LIMIT
from fundcast.sources.cohorts import fill_period, last_priced
from fundcast.sources.tables import read_table

# Deposit insurance (points) and required reserve (%) used in margins.
INSURANCE_POINTS = 0.48
RESERVE_PERCENT = 4.5


def option_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly option spread in percent (exact repeats counted once)."""
    return read_table(spark, data_dir, "option_spreads").dropDuplicates(
        ["valid_month", "option_code", "tenor_days"]
    ).select(
        F.trunc("valid_month", "month").alias("spread_month"), "option_code", "tenor_days",
        (F.col("spread") * 100.0).alias("option_spread"),
    )


def daily_transfer_rate(spark: SparkSession, data_dir: str, start=None, end=None,
                        renewal_gap_days: int = 10) -> DataFrame:
    """Balance-weighted transfer rate less option spread of the live
    contract book, per day and currency.

    By default from the first opening to the last day of the feed.  Each
    contract is live from opening to its close (or planned close) date.  It
    is priced at its repricing date (close minus term for renewed contracts
    closing before 2030, else opening) at the feed tenor within 25 days of
    its term: the FTP_DEP rate of that day, filled forward, and the option
    spread of that month; a missing rate or spread counts 0.

    A contract adds to the book on its first day and leaves after its last,
    so it is two rows whatever its length, and days are running sums.
    """
    c = contracts(spark, data_dir)
    curve = fill_curve_gaps(spark, data_dir).where(F.col("rate_code") == "FTP_DEP").select(
        "currency", "tenor_days", F.col("value_date").alias("repriced_dt"), F.col("value").alias("ftp")
    )
    # one value each: the span of the tables
    start = as_date(start or c.agg(F.min("open_dt")).first()[0])
    end = as_date(end or read_table(spark, data_dir, "ftp_feed").agg(F.max("value_date")).first()[0])
    renewed = F.coalesce(F.datediff("last_renewal_dt", "open_dt") > renewal_gap_days, F.lit(False))
    repriced = F.when(
        renewed & (F.col("plan_close_dt") < F.lit(REPRICING_CLOSE_LIMIT).cast("date")),
        F.date_sub("plan_close_dt", F.col("term_days")),
    ).otherwise(F.col("open_dt"))
    c = match_tenor_band(c.withColumn("repriced_dt", repriced), "term_days")
    spreads = option_spreads(spark, data_dir)
    priced = c.join(curve, ["currency", "tenor_days", "repriced_dt"], "left").join(
        F.broadcast(spreads),
        (c["option_code"] == spreads["option_code"]) & (c["tenor_days"] == spreads["tenor_days"])
        & (F.trunc(c["repriced_dt"], "month") == spreads["spread_month"]),
        "left",
    )
    net = F.coalesce(F.col("ftp"), F.lit(0.0)) - F.coalesce(F.col("option_spread"), F.lit(0.0))
    last = F.least(F.coalesce(F.col("close_dt"), F.col("plan_close_dt")), F.lit(end))
    first = F.greatest(F.col("open_dt"), F.lit(start))

    def change(day, sign):
        return F.struct(
            day.alias("day"), (F.col("balance") * sign).alias("balance"),
            (F.col("balance") * net * sign).alias("weighted"), F.lit(sign).alias("contracts"),
        )

    changes = priced.where(first <= last).select(
        "currency", F.inline(F.array(change(first, 1), change(F.date_add(last, 1), -1)))
    ).groupBy("currency", "day").agg(*[F.sum(x).alias(x) for x in ("balance", "weighted", "contracts")])
    days = changes.groupBy("currency").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    until = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    book = days.join(changes, ["currency", "day"], "left").select(
        "currency", "day", *[F.sum(x).over(until).alias(x) for x in ("balance", "weighted", "contracts")]
    )
    return book.where(F.col("contracts") > 0).select(
        "day", "currency", "balance", F.try_divide("weighted", "balance").alias("transfer_rate"), "contracts"
    )


def deposit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly margin of the deposit cohorts against the price of funds when
    their rate was set.

    Each cohort takes its currency's FTP_DEP curve of the month it was last
    priced (capped at the curve's last month) at the largest tenor not longer
    than its term, and the option spread of that month (missing counts 0).
    margin = ftp x (1 - reserve/100) - insurance - option spread - cohort rate;
    income = balance x margin/100 x days in month / 365.  Balance without a
    transfer price is reported separately.
    """
    cell = ["report_dt", "currency", "segment_code", "option_code", "tenor_days"]
    curve = ftp_curve(spark, data_dir, "mean", "FTP_DEP").select(
        "currency", F.col("report_dt").alias("price_month"), "tenor_days", F.col("value").alias("ftp")
    )
    # one value: the curve's last month, where later prices are taken from
    curve_end = curve.agg(F.max("price_month")).first()[0]
    c = fill_period(cohorts(spark, data_dir)).withColumn("option_code", F.coalesce("option_code", F.lit(0))).withColumn(
        "tenor_days", F.coalesce(floor_tenor(F.col("period") - 1), F.lit(90))
    ).withColumn("spread_month", F.trunc(last_priced(), "month")).withColumn("price_month", F.least(last_priced(), F.lit(curve_end)))
    priced = c.join(F.broadcast(curve), ["currency", "price_month", "tenor_days"], "left").join(
        F.broadcast(option_spreads(spark, data_dir)), ["spread_month", "option_code", "tenor_days"], "left"
    )
    margin = (
        F.col("ftp") * (1 - RESERVE_PERCENT / 100.0) - INSURANCE_POINTS
        - F.coalesce(F.col("option_spread"), F.lit(0.0)) - F.col("rate")
    )
    income = F.col("balance") * margin / 100.0 * F.dayofmonth("report_dt") / 365.0
    rows = priced.withColumn("margin", margin).withColumn("income", income)
    out = rows.groupBy(*cell).agg(
        F.sum("balance").alias("balance"),
        F.try_divide(F.sum(F.col("balance") * F.col("margin")), F.sum(F.when(F.col("margin").isNotNull(), F.col("balance")))).alias("margin"),
        F.sum("income").alias("income"),
    )
    return out.join(curve_coverage(rows, by=cell), cell, "left")


def _versions_span(versions: DataFrame, start, end) -> tuple:
    """The given dates, by default from the first version to the month-end after the last change."""
    first, last = versions.agg(F.to_date(F.min("valid_from")), F.last_day(F.max("valid_from"))).first()
    return as_date(start or first), as_date(end or last)


def savings_minimum_balance(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per month and currency, the sum over savings accounts of each account's
    lowest day-end balance, by default over the whole span of the versions.
    A balance of 1 or less counts as 0.
    """
    versions = read_table(spark, data_dir, "balance_versions")
    months = monthly_balances(versions, *_versions_span(versions, start, end))
    return months.groupBy("report_dt", "currency").agg(F.sum("lowest").alias("min_balance"))


def account_margin(spark: SparkSession, data_dir: str, start=None, end=None, current_rate: float = 0.0) -> DataFrame:
    """Monthly margin per currency on current and savings accounts at the
    current transfer price.

    margin = ftp x (1 - reserve/100) - insurance - client rate.  Current
    accounts: month-end balances of the account extract, the one-month
    FTP_CUR rate and a client rate of ``current_rate``; income is simple,
    balance x margin/100 x days/365.  Savings accounts: the month's average
    daily balance from the balance versions, the three-month FTP_DEP rate,
    and the client rate implied by the month's savings interest postings;
    income compounds daily, balance x ((1 + margin/100)^(days/365) - 1).
    """
    from fundcast.plans.ledger import savings_interest_by_product

    month = ["report_dt", "currency"]
    days = F.dayofmonth(F.last_day("report_dt")).cast("double")
    reserve = 1 - RESERVE_PERCENT / 100.0
    ftp_cur = ftp_curve(spark, data_dir, "mean", "FTP_CUR").where(F.col("tenor_days") == 30).select(
        *month, F.col("value").alias("ftp")
    )
    funds = read_table(spark, data_dir, "account_funds").where(
        (F.upper(F.trim("product")) == "CURRENT")
        & (F.lit(start is None) | (F.col("report_dt") >= F.lit(start).cast("date")))
        & (F.lit(end is None) | (F.col("report_dt") <= F.lit(end).cast("date")))
    ).groupBy("report_dt", normalise_currency("currency").alias("currency")).agg(F.sum("balance").cast("double").alias("balance"))
    current = funds.join(F.broadcast(ftp_cur), month, "left").select(
        *month, F.lit("current_accounts").alias("product"), "balance", "ftp",
        F.lit(float(current_rate)).alias("client_rate"),
    )
    current = current.withColumn("margin", F.col("ftp") * reserve - INSURANCE_POINTS - F.col("client_rate")).withColumn(
        "income", F.col("balance") * F.col("margin") / 100.0 * days / 365.0
    )
    versions = read_table(spark, data_dir, "balance_versions")
    held = monthly_balances(versions, *_versions_span(versions, start, end)).groupBy(*month).agg(F.sum("mean").alias("balance"))
    paid = savings_interest_by_product(spark, data_dir).where(F.col("product") == "SAVINGS").groupBy(*month).agg(F.sum("interest").alias("paid"))
    ftp_dep = ftp_curve(spark, data_dir, "mean", "FTP_DEP").where(F.col("tenor_days") == 90).select(*month, F.col("value").alias("ftp"))
    savings = held.join(paid, month, "left").join(F.broadcast(ftp_dep), month, "left").select(
        *month, F.lit("savings").alias("product"), "balance", "ftp",
        # the paid interest as a yearly rate in percent of the average balance
        (F.try_divide(F.abs(F.col("paid")), F.col("balance")) * 365.0 / days * 100.0).alias("client_rate"),
    )
    savings = savings.withColumn("margin", F.col("ftp") * reserve - INSURANCE_POINTS - F.col("client_rate")).withColumn(
        "income", F.col("balance") * (F.pow(F.lit(1.0) + F.col("margin") / 100.0, days / 365.0) - 1.0)
    )
    return current.unionByName(savings)


# Response of the first savings product's share to the rate gap:
# share = base + scale x sigmoid(slope x gap).
PRODUCT_SHARE_BASE = 0.1
PRODUCT_SHARE_SCALE = 0.78
PRODUCT_SHARE_SLOPE = 3.73


def mean_savings_balance(versions: DataFrame, since, until) -> DataFrame:
    """Mean day-end savings balance per currency and month from ``since`` to
    ``until`` (month-ends): each version counts with the days of the month at
    whose end it was valid, so no account is spread over days."""
    day_after = F.to_date(F.col("valid_to") + F.expr("INTERVAL 1 SECOND"))
    first = F.greatest(F.to_date("valid_from"), F.trunc(F.lit(since), "month"))
    last = F.least(F.date_sub(day_after, 1), F.lit(until))
    spans = versions.where(~F.col("deleted")).select(
        normalise_currency("currency").alias("currency"), "balance", first.alias("_a"), last.alias("_b")
    ).where("_a <= _b")
    start = F.explode(F.sequence(F.trunc("_a", "month"), F.trunc("_b", "month"), F.expr("INTERVAL 1 MONTH")))
    end = F.last_day("_m")
    days = F.datediff(F.least("_b", end), F.greatest("_a", "_m")) + 1
    return spans.select("*", start.alias("_m")).groupBy("currency", end.alias("report_dt")).agg(
        F.sum(F.col("balance") * days / F.dayofmonth(end)).alias("total")
    )


def split_by_product(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Savings balance per scenario month split between two products.

    The total of a currency is flat at its mean daily savings balance of the
    ``n`` months to the scenario's origin; the first product's share is 0.1 +
    0.78 x sigmoid(3.73 x gap), gap = the scenario's savings rate less the best
    plain (option 0) mass deposit rate; the second product takes the rest.
    """
    from fundcast.functions.maths import sigmoid
    from fundcast.operators import rates as R
    from fundcast.operators.projection import origins_of
    from fundcast.plans.common import scenario_heads, scenario_params

    run = ["scenario_id", "currency"]
    heads = scenario_heads(spark, data_dir)
    origins = origins_of(heads)
    monthly = mean_savings_balance(read_table(spark, data_dir, "balance_versions"), add_months_py(min(origins), 1 - n), max(origins))
    used = F.explode(F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: F.last_day(F.add_months("report_dt", k)))).alias("origin_dt")
    level = monthly.select("currency", "total", used).groupBy("currency", "origin_dt").agg((F.sum("total") / n).alias("total"))
    long = scenario_params(spark, data_dir)
    deposit = R.rate_grid(long).where((F.col("segment") == "mass") & (F.col("option_code") == 0)).groupBy(
        *run, "report_dt").agg(F.max("rate").alias("deposit_rate"))
    savings = R.scenario_wide(long).select(*run, "report_dt", "savings_rate")
    gap = savings.join(deposit, [*run, "report_dt"], "left").withColumn("gap", F.col("savings_rate") - F.col("deposit_rate"))
    share = F.lit(PRODUCT_SHARE_BASE) + F.lit(PRODUCT_SHARE_SCALE) * sigmoid(F.lit(PRODUCT_SHARE_SLOPE) * F.col("gap"))
    out = gap.join(heads.select(*run, "origin_dt"), run).join(level, ["currency", "origin_dt"], "left").fillna(0.0, ["total"])
    return out.withColumn("share_1", share).select(
        *run, "report_dt", "gap",
        F.explode(F.array(
            F.struct(F.lit(1).alias("product_no"), F.col("share_1").alias("share")),
            F.struct(F.lit(2).alias("product_no"), (F.lit(1.0) - F.col("share_1")).alias("share")),
        )).alias("_p"), "total",
    ).select(*run, "report_dt", "gap", "_p.product_no", "_p.share", (F.col("total") * F.col("_p.share")).alias("balance"))


SAVINGS_CHANGE_POINTS = ("2023-07-31",)


def forecast_savings(spark: SparkSession, data_dir: str, origin="2024-06-30", horizon: int = 12, ridge: float = 1.0) -> DataFrame:
    """Savings balance forecast per currency and customer segment.

    Accounts take the segment of the customer their interest postings name
    (the latest live customer version; 0 when unknown).  The monthly
    average daily balance per segment is modelled on the log scale with a
    linear trend, hinges at the change points inside the history, a yearly
    wave (so the seasonality is multiplicative) and the gap between the own
    savings rate and the best competitor's, fitted by ridge regression on Gram
    sums; the forecast is exp of the fitted line over the horizon, with the
    gap last known at the origin.
    """
    import math

    from fundcast.functions.dates import month_index
    from fundcast.operators.regression import gram_sums, solve_groups

    origin = as_date(origin)
    ledger = read_table(spark, data_dir, "ledger_entries").where(F.col("customer_id").isNotNull())
    owner = ledger.groupBy("account_id").agg(F.min("customer_id").alias("customer_id"))
    parties = read_table(spark, data_dir, "party_versions").where(~F.col("deleted")).groupBy("customer_id").agg(
        F.max_by("segment_code", "valid_from").alias("segment_code")
    )
    segment = owner.join(parties, ["customer_id"], "left").select(
        "account_id", F.coalesce("segment_code", F.lit(0)).alias("segment_code")
    )
    versions = read_table(spark, data_dir, "balance_versions")
    first = versions.agg(F.min("valid_from")).first()[0]
    start = as_date(first) if first else origin
    series = ["currency", "segment_code"]
    hist = monthly_balances(versions, start, origin).join(segment, ["account_id"], "left").withColumn(
        "segment_code", F.coalesce("segment_code", F.lit(0))
    ).groupBy(*series, "report_dt").agg(F.sum("mean").alias("balance")).where(F.col("balance") > 0)
    gaps = observed_rate(spark, data_dir, "savings_rate").join(
        observed_rate(spark, data_dir, "competitor_rate"), ["report_dt", "currency"]
    ).select("report_dt", "currency", (F.col("savings_rate") - F.col("competitor_rate")).alias("rate_gap")).where(
        F.col("rate_gap").isNotNull() & (F.col("report_dt") <= F.lit(origin))
    )
    # a month without observed rates keeps those of the month before
    so_far = Window.partitionBy(*series).orderBy("report_dt")
    hist = hist.join(F.broadcast(gaps), ["report_dt", "currency"], "left").withColumn(
        "rate_gap", F.coalesce(F.last("rate_gap", ignorenulls=True).over(so_far), F.lit(0.0))
    )
    last_gap = gaps.groupBy("currency").agg(F.max_by("rate_gap", "report_dt").alias("rate_gap"))
    t0 = start.year * 12 + start.month - 1
    points = [as_date(p) for p in SAVINGS_CHANGE_POINTS if start < as_date(p) <= origin]

    def design(df):
        t = (month_index("report_dt") - t0).cast("double")
        out = df.withColumn("trend", t)
        for p in points:
            out = out.withColumn(f"hinge_{p:%Y_%m}", F.greatest(F.lit(0.0), t - float(p.year * 12 + p.month - 1 - t0)))
        angle = month_index("report_dt") * (2.0 * math.pi / 12.0)
        for k in (1, 2):
            out = out.withColumn(f"sin{k}", F.sin(angle * k)).withColumn(f"cos{k}", F.cos(angle * k))
        return out

    train = design(hist.withColumn("ln", F.log("balance")))
    inputs = [c for c in train.columns if c not in (*series, "report_dt", "balance", "ln")]
    names = ["intercept", *[f"b_{c}" for c in inputs]]
    coefs = solve_groups(gram_sums(train.withColumn("_w", F.lit(1.0)), series, "ln", inputs, "_w"),
                         series, len(names), names, ridge=ridge)
    future = coefs.select(*series, F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))).alias("months_ahead")).withColumn(
        "report_dt", F.last_day(F.add_months(F.lit(origin), F.col("months_ahead")))
    ).join(F.broadcast(last_gap), ["currency"], "left").fillna(0.0, ["rate_gap"])
    scored = design(future).join(F.broadcast(coefs), series)
    pred = F.col("intercept")
    for c in inputs:
        pred = pred + F.col(f"b_{c}") * F.col(c)
    return scored.select(*series, "report_dt", F.col("months_ahead").cast("int"), F.exp(pred).alias("forecast"))
