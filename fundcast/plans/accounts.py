"""Current-account jobs: the monthly panel, calendar and seasonal features,
future grids, level rebuilding and simple forecasts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundcast.functions.dates import add_months_py, as_date
from fundcast.operators.aggregates import calendar_features as calendar_flags
from fundcast.operators.growth import fit_growth, growth_sums, own_growth, past_moves, predict_growth
from fundcast.operators.joins import future_grid as grid_after
from fundcast.operators.joins import join_keys_null_safe
from fundcast.operators.series import log_growth, period_end_volumes as end_volumes
from fundcast.operators.series import rebuild_levels as rebuild
from fundcast.operators.series import seasonal_profile as seasonal
from fundcast.plans.common import DEFAULT_ORIGIN, panel
from fundcast.session import cut_lineage
from fundcast.sources.tables import read_table

PANEL_KEYS = ["salary_flag", "pensioner_flag", "segment_code"]

# Regimes flagged in monthly account models: a single shock month, a range of
# months and a lasting change.
DEFAULT_SINGLE_MONTHS = ("2022-03-31",)
DEFAULT_RANGES = (("2022-02-28", "2022-06-30"),)
DEFAULT_STEPS = ("2023-07-31",)


def calendar_features(spark: SparkSession, data_dir: str, single_months=DEFAULT_SINGLE_MONTHS,
                      ranges=DEFAULT_RANGES, steps=DEFAULT_STEPS) -> DataFrame:
    """Month number, December flag and regime flags for each report month."""
    dates = read_table(spark, data_dir, "account_funds").select("report_dt").distinct()
    return calendar_flags(dates, "report_dt", single_months, ranges, steps)


def future_grid(spark: SparkSession, data_dir: str, origin=DEFAULT_ORIGIN, horizon: int = 12) -> DataFrame:
    """Each panel series with each of the next ``horizon`` month-ends."""
    keys = panel(spark, data_dir).select(*PANEL_KEYS).distinct()
    out = grid_after(keys, origin, horizon)
    return out.select(*PANEL_KEYS, "report_dt", F.col("months_ahead").cast("int").alias("months_ahead"))


def rebuild_levels(spark: SparkSession, data_dir: str, origin=DEFAULT_ORIGIN, horizon: int = 12, window: int = 12) -> DataFrame:
    """Balance levels from predicted monthly log growth.

    The growth fed in is each series' mean log growth over its last
    ``window`` observed months up to the origin, held flat; levels compound
    it from the balance at the origin.
    """
    origin = as_date(origin)
    hist = panel(spark, data_dir).where(F.col("report_dt") <= F.lit(origin))
    grown = log_growth(hist, PANEL_KEYS, "report_dt", "balance")
    recent = Window.partitionBy(*PANEL_KEYS).orderBy(F.col("report_dt").desc())
    g = grown.withColumn("_rn", F.row_number().over(recent)).where(F.col("_rn") <= window).groupBy(*PANEL_KEYS).agg(
        F.avg("dln").alias("growth")
    )
    last = hist.where(F.col("report_dt") == F.lit(origin)).select(*PANEL_KEYS, F.col("balance").alias("level"))
    future = join_keys_null_safe(future_grid(spark, data_dir, origin, horizon), g, PANEL_KEYS, "left")
    out = rebuild(last, future, PANEL_KEYS, "report_dt", "level", "growth")
    return out.select(*PANEL_KEYS, "report_dt", "growth", "level")


def seasonal_profile(spark: SparkSession, data_dir: str, origin=DEFAULT_ORIGIN) -> DataFrame:
    """Classical additive seasonal effect per panel series and calendar month."""
    hist = panel(spark, data_dir).where(F.col("report_dt") <= F.lit(as_date(origin)))
    return seasonal(hist, PANEL_KEYS, "report_dt", "balance")


def period_end_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end volume per product from the monthly average balance."""
    funds = read_table(spark, data_dir, "account_funds")
    monthly = funds.groupBy(F.upper(F.trim("product")).alias("product"), "report_dt").agg(
        F.sum("balance").cast("double").alias("avg")
    )
    return end_volumes(monthly, ["product"], "report_dt", "avg").select("product", "report_dt", "avg", "end_volume")


def trailing_mean_forecast(spark: SparkSession, data_dir: str, origin=DEFAULT_ORIGIN, horizon: int = 12,
                           n: int = 3, product: str = "ESCROW") -> DataFrame:
    """Flat forecast of each series at the mean of its last ``n`` months, null
    for a series with no month up to the origin."""
    origin = as_date(origin)
    series = panel(spark, data_dir, product=product)
    hist = series.where(F.col("report_dt") <= F.lit(origin))
    recent = Window.partitionBy(*PANEL_KEYS).orderBy(F.col("report_dt").desc())
    level = hist.withColumn("_rn", F.row_number().over(recent)).where(F.col("_rn") <= n).groupBy(*PANEL_KEYS).agg(
        F.avg("balance").alias("forecast")
    )
    keys = series.select(*PANEL_KEYS).distinct()
    grid = grid_after(keys, origin, horizon)
    return join_keys_null_safe(grid, level, PANEL_KEYS, "left").select(*PANEL_KEYS, "report_dt", "forecast")


SERIES_KEYS = ["branch_code", "salary_flag", "pensioner_flag", "segment_code"]
# Rates that move account balances: deposit transfer prices and the key rate.
ACCOUNT_RATES = ("ftp_90d", "ftp_365d", "ftp_1095d", "key_rate")
# Correlation with growth below which an input of the account models is left out.
ACCOUNT_PENALTY = 0.04


def branch_panel(spark: SparkSession, data_dir: str, product: str = "CURRENT", currency: str = "RUB") -> DataFrame:
    """Monthly balance per branch and client-flag series."""
    from fundcast.functions.codes import normalise_currency

    funds = read_table(spark, data_dir, "account_funds").where(
        (F.upper(F.trim("product")) == product) & (normalise_currency("currency") == currency)
    )
    return funds.groupBy("report_dt", *SERIES_KEYS).agg(F.sum("balance").cast("double").alias("balance"))


def account_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed rouble rates per month, in percent."""
    from fundcast.plans.common import ftp_curve

    curve = ftp_curve(spark, data_dir, "mean", currency="RUB")
    name = F.when(F.col("rate_code") == "KEYRATE", F.lit("key_rate")).when(
        F.col("rate_code") == "FTP_DEP", F.concat(F.lit("ftp_"), F.col("tenor_days"), F.lit("d"))
    )
    return curve.groupBy("report_dt").agg(*[F.max(F.when(name == r, F.col("value"))).alias(r) for r in ACCOUNT_RATES])


def _month_levels(rates: DataFrame) -> DataFrame:
    """``levels`` per row: its rates, two yearly waves and the regime flags of its month."""
    from fundcast.functions.dates import month_index

    flagged = calendar_flags(rates, "report_dt", DEFAULT_SINGLE_MONTHS, DEFAULT_RANGES, DEFAULT_STEPS)
    flags = [F.col(c).cast("double") for c in flagged.columns if c.startswith(("m_", "r_", "s_"))]
    angle = month_index("report_dt") * (2.0 * math.pi / 12.0)
    waves = [wave(angle * k) for k in (1, 2) for wave in (F.sin, F.cos)]
    return flagged.withColumn("m", month_index("report_dt")).withColumn(
        "levels", F.array(*ACCOUNT_RATES, *waves, *flags)
    )


def forecast_accounts(rows: DataFrame, observed: DataFrame, assumed: DataFrame, run, alpha: float = ACCOUNT_PENALTY) -> DataFrame:
    """Account balances of every series under assumed rates.

    ``rows``: report_dt, the series keys and ``balance``.  ``observed``: rates
    by month.  ``assumed``: the ``run`` columns, origin_dt, report_dt and the
    rates of each month to forecast; a missing rate stays at the last one
    assumed, or else at that of the origin.

    For each origin and month ahead, one line for all series gives the log
    growth since the origin, from the series' own past growth and from the
    moves of rates, season and regimes.  It is fitted on the months up to the
    origin.  Series without a positive balance at the origin have no rows.
    """
    from fundcast.functions.dates import month_index

    ahead = (month_index("report_dt") - month_index("origin_dt")).cast("int")
    by_month = Window.partitionBy(*run, "origin_dt").orderBy("report_dt")
    future = cut_lineage(_month_levels(assumed.where(ahead >= 1).withColumns(
        {r: F.last(r, ignorenulls=True).over(by_month) for r in ACCOUNT_RATES}
    )).select(*run, "origin_dt", "report_dt", ahead.alias("h"), "levels"))
    # the dates that forecasts start from, and the longest of them
    spans = future.groupBy("origin_dt").agg(F.max("h").alias("h")).collect()
    panel_rows = own_growth(rows, SERIES_KEYS, "balance")
    months = past_moves(_month_levels(observed), ACCOUNT_RATES)
    sums = growth_sums(panel_rows, SERIES_KEYS, months, max((s.h for s in spans), default=1))
    models = fit_growth(sums, [s.origin_dt for s in spans], alpha)
    start = panel_rows.select(*SERIES_KEYS, "m", "ln", "own", F.col("balance").alias("origin_balance"))
    grown = predict_growth(start, months, models, future.select(*run, "origin_dt", "h", "levels"), [*run, "origin_dt"])
    return grown.select(
        *run, "origin_dt", *SERIES_KEYS, F.last_day(F.add_months("origin_dt", F.col("h"))).alias("report_dt"),
        F.col("h").alias("months_ahead"), "origin_balance", "growth", (F.col("origin_balance") * F.exp("growth")).alias("forecast"),
    )


def _months_after(spark: SparkSession, origins, horizon: int) -> DataFrame:
    days = spark.createDataFrame([(as_date(o),) for o in origins], "origin_dt date")
    return days.select("origin_dt", F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))).alias("h")).select(
        "origin_dt", F.last_day(F.add_months("origin_dt", F.col("h"))).alias("report_dt")
    )


def current_account_forecast(spark: SparkSession, data_dir: str, origin=DEFAULT_ORIGIN, horizon: int = 12,
                             alpha: float = ACCOUNT_PENALTY) -> DataFrame:
    """Current-account balance forecast per branch series, with rates staying
    as they are at the origin (see ``forecast_accounts``)."""
    flat = _months_after(spark, [origin], horizon).withColumns({r: F.lit(None).cast("double") for r in ACCOUNT_RATES})
    out = forecast_accounts(branch_panel(spark, data_dir), account_rates(spark, data_dir), flat, [], alpha)
    return out.drop("origin_dt")


def accounts_by_scenario(spark: SparkSession, data_dir: str, alpha: float = ACCOUNT_PENALTY) -> DataFrame:
    """Rouble current-account balances per branch series under every submitted
    scenario: its transfer prices and its key rate, from its own origin."""
    from fundcast.functions.codes import normalise_currency
    from fundcast.operators.rates import scenario_wide
    from fundcast.plans.common import scenario_heads, scenario_params

    key = ["scenario_id", "report_dt"]
    prices = scenario_wide(scenario_params(spark, data_dir)).where("currency = 'RUB'")
    key_rate = read_table(spark, data_dir, "market_rates").where(
        (F.col("rate_name") == "key_rate") & (normalise_currency("currency") == "RUB")
    ).groupBy(*key).agg(F.max("value").alias("key_rate"))
    heads = scenario_heads(spark, data_dir).where("currency = 'RUB'").select("scenario_id", "origin_dt")
    assumed = prices.join(heads, ["scenario_id"]).join(key_rate, key, "left").select(*key, "origin_dt", *ACCOUNT_RATES)
    return forecast_accounts(branch_panel(spark, data_dir), account_rates(spark, data_dir), assumed, ["scenario_id"], alpha)


BACKTEST_START = "2023-06-30"


def backtest_current_accounts(spark: SparkSession, data_dir: str, start=BACKTEST_START, steps: int = 5,
                              horizon: int = 12) -> DataFrame:
    """Current-account forecasts from past month-ends beside what followed.

    The models are fitted at ``start`` and each of the ``steps`` month-ends
    after it, on the months up to it, and forecast under the transfer prices
    and key rate that followed.  ``naive`` holds the balance of the origin;
    months without a balance give no row.
    """
    rows, rates = branch_panel(spark, data_dir), account_rates(spark, data_dir)
    actual = rows.select("report_dt", *SERIES_KEYS, F.col("balance").alias("truth")).where("truth IS NOT NULL")
    followed = _months_after(spark, [add_months_py(start, k) for k in range(steps + 1)], horizon).join(rates, ["report_dt"], "left")
    return join_keys_null_safe(forecast_accounts(rows, rates, followed, []), actual, ["report_dt", *SERIES_KEYS], "inner").select(
        F.col("origin_dt").alias("origin"), "report_dt", "months_ahead", *SERIES_KEYS,
        F.col("forecast").alias("predicted"), "truth", F.col("origin_balance").alias("naive"),
    )


# Trend change points of the total current-account balance, and the yearly
# Fourier order of its seasonality.
DEFAULT_CHANGE_POINTS = ("2022-03-31", "2023-07-31")
FOURIER_ORDER = 3


def forecast_current_total(spark: SparkSession, data_dir: str, origin=DEFAULT_ORIGIN, horizon: int = 12,
                           change_points=DEFAULT_CHANGE_POINTS, ridge: float = 1.0) -> DataFrame:
    """Total current-account balance forecast from an additive model.

    Inputs: a linear trend with hinges at the change points inside the
    training range, a yearly Fourier wave, the 90-day transfer price and
    the regime flags that start within the training range.  Fitted by ridge
    regression on Gram sums of the monthly history up to the origin; the
    transfer price is held at its last value over the horizon.
    """
    from fundcast.functions.dates import month_index
    from fundcast.operators.regression import gram_sums, solve_groups
    from fundcast.plans.common import ftp_curve

    origin = as_date(origin)
    total = panel(spark, data_dir).where(F.col("report_dt") <= F.lit(origin)).groupBy("report_dt").agg(
        F.sum("balance").alias("balance")
    )
    # the first month and the last transfer price: two values
    first = total.agg(F.min("report_dt")).first()[0]
    ftp = ftp_curve(spark, data_dir, "mean", "FTP_DEP", "RUB").where(
        (F.col("tenor_days") == 90) & (F.col("report_dt") <= F.lit(origin))
    ).select("report_dt", F.col("value").alias("ftp_90d"))
    last_ftp = ftp.orderBy(F.col("report_dt").desc()).select("ftp_90d").first()[0]
    points = [as_date(c) for c in change_points if first is not None and first < as_date(c) <= origin]
    single = [m for m in DEFAULT_SINGLE_MONTHS if first <= as_date(m) <= origin]
    ranges = [r for r in DEFAULT_RANGES if first <= as_date(r[0]) <= origin]
    steps = [m for m in DEFAULT_STEPS if first <= as_date(m) <= origin]
    t0 = first.year * 12 + first.month - 1

    def design(df):
        t = (month_index("report_dt") - t0).cast("double")
        out = df.withColumn("trend", t)
        for c in points:
            out = out.withColumn(f"hinge_{c:%Y_%m}", F.greatest(F.lit(0.0), t - float(c.year * 12 + c.month - 1 - t0)))
        angle = month_index("report_dt") * (2.0 * 3.141592653589793 / 12.0)
        for k in range(1, FOURIER_ORDER + 1):
            out = out.withColumn(f"sin{k}", F.sin(angle * k)).withColumn(f"cos{k}", F.cos(angle * k))
        return calendar_flags(out, "report_dt", single, ranges, steps).drop("month", "december")

    hist = design(total.join(ftp, ["report_dt"], "left").withColumn("ftp_90d", F.coalesce("ftp_90d", F.lit(last_ftp))))
    inputs = [c for c in hist.columns if c not in ("report_dt", "balance")]
    stats = gram_sums(hist.withColumn("_w", F.lit(1.0)).withColumn("_g", F.lit(0)), ["_g"], "balance", inputs, "_w")
    names = ["intercept", *[f"b_{c}" for c in inputs]]
    coefs = solve_groups(stats, ["_g"], len(names), names, ridge=ridge)
    future = spark.range(1, int(horizon) + 1).select(
        F.col("id").cast("int").alias("months_ahead"),
        F.last_day(F.add_months(F.lit(origin), F.col("id").cast("int"))).alias("report_dt"),
        F.lit(float(last_ftp)).alias("ftp_90d"),
    )
    scored = design(future).withColumn("_g", F.lit(0)).join(F.broadcast(coefs), ["_g"])
    pred = F.col("intercept")
    for c in inputs:
        pred = pred + F.col(f"b_{c}") * F.col(c)
    return scored.select("report_dt", "months_ahead", pred.alias("forecast"))


def split_by_segment(spark: SparkSession, data_dir: str, origin=DEFAULT_ORIGIN, horizon: int = 12, n: int = 3) -> DataFrame:
    """The total current-account forecast split by segment: priv and vip
    keep the mean of their last ``n`` monthly shares of the total, mass
    takes the remainder; a segment without history has share 0."""
    origin = as_date(origin)
    hist = panel(spark, data_dir).where(F.col("report_dt") <= F.lit(origin)).groupBy("report_dt", "segment_code").agg(
        F.sum("balance").alias("balance")
    )
    share = hist.withColumn("share", F.try_divide(F.col("balance"), F.sum("balance").over(Window.partitionBy("report_dt"))))
    recent = Window.partitionBy("segment_code").orderBy(F.col("report_dt").desc())
    kept = share.where(F.col("segment_code").isin(1, 2)).withColumn("_rn", F.row_number().over(recent)).where(
        F.col("_rn") <= n
    ).groupBy("segment_code").agg(F.avg("share").alias("share"))
    # the mass share is what priv and vip leave (a two-row aggregate)
    mass = kept.agg((F.lit(1.0) - F.coalesce(F.sum("share"), F.lit(0.0))).alias("share")).select(
        F.lit(0).alias("segment_code"), "share"
    )
    shares = kept.unionByName(mass)
    total = forecast_current_total(spark, data_dir, origin, horizon)
    per_segment = total.select("*", F.explode(F.array(*[F.lit(s) for s in (0, 1, 2)])).alias("segment_code"))
    return per_segment.join(F.broadcast(shares), ["segment_code"], "left").fillna(0.0, ["share"]).select(
        "report_dt", "months_ahead", F.col("segment_code").cast("int"), "share", (F.col("forecast") * F.col("share")).alias("forecast"))
