"""New-business jobs: clean inflow series, tenor and option structure, and
the allocation of segment inflow to cells."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundcast.functions.dates import as_date, shift_month_end
from fundcast.functions.maths import safe_div, sigmoid
from fundcast.operators.aggregates import tenor_mix as tenor_mix_of
from fundcast.operators.projection import origins_of
from fundcast.operators.rates import MERGED_SEGMENTS
from fundcast.operators.rates import allocate_inflow as allocate
from fundcast.operators.series import top_periods
from fundcast.operators.series import trailing_mean as trailing_mean_of
from fundcast.operators.shares import recursive_mean
from fundcast.plans.common import DEFAULT_ORIGIN, Scenarios, inflow_cells
from fundcast.session import cut_lineage

SERIES = ["book_id", "segment", "option_code"]


def inflow_tenor_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly inflow per book and cell with each tenor's share of its
    (month, book, segment, option) inflow."""
    return inflow_cells(spark, data_dir).select(
        "report_dt", "book_id", "segment", "option_code", "tenor_days", "inflow", "contracts", "rate", "share"
    )


# Minimum monthly inflow (summed over tenors) for a month to be used in
# tenor-share fits, per segment.  Other segments need more than 0.
THIN_MONTH_THRESHOLD = {"mass": 1e9, "priv": 3e8, "svip": 1.5e8, "bvip": 1.5e8}


def drop_thin_months(spark: SparkSession, data_dir: str, thresholds=None) -> DataFrame:
    """Keep the tenor rows of months whose inflow exceeds the segment's threshold."""
    thresholds = thresholds or THIN_MONTH_THRESHOLD
    m = F.create_map(*[x for k, v in thresholds.items() for x in (F.lit(k), F.lit(float(v)))])
    cells = inflow_cells(spark, data_dir)
    month_total = F.sum("inflow").over(Window.partitionBy("report_dt", *SERIES))
    limit = F.coalesce(F.try_element_at(m, F.col("segment")), F.lit(0.0))
    return cells.withColumn("_month_total", month_total).where(F.col("_month_total") > limit).select(
        "report_dt", "book_id", "segment", "option_code", "tenor_days", "inflow"
    )


def tenor_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's inflow per tenor band, rounded to 2 places."""
    return tenor_mix_of(inflow_cells(spark, data_dir), "inflow")


def _series_inflow(spark, data_dir):
    return inflow_cells(spark, data_dir).groupBy("report_dt", *SERIES).agg(F.sum("inflow").alias("inflow"))


def trailing_mean(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Mean inflow of the previous ``n`` months per series, on full windows."""
    out = trailing_mean_of(_series_inflow(spark, data_dir), SERIES, "report_dt", "inflow", n)
    return out.select("report_dt", *SERIES, "inflow", "mean_n")


def top_inflow_months(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` months with the largest inflow per segment (a top-k report)."""
    per_month = inflow_cells(spark, data_dir).groupBy("report_dt", "segment").agg(F.sum("inflow").alias("inflow"))
    out = top_periods(per_month, ["segment"], "inflow", k)
    return out.select("segment", F.col("rank_no").cast("int").alias("rank_no"), "report_dt", "inflow")


def allocate_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each segment's monthly inflow into cells.

    Segment totals are split by option share; svip and bvip are then added
    into vip; each option amount is split by tenor share, where vip's tenor
    shares are weighted over its two sub-segments.  Amounts of a month add
    up to its total.
    """
    cells = inflow_cells(spark, data_dir).groupBy("report_dt", "segment", "option_code", "tenor_days").agg(
        F.sum("inflow").alias("inflow")
    )
    merged = F.create_map(*[x for k, v in MERGED_SEGMENTS.items() for x in (F.lit(k), F.lit(v))])
    rate_segment = F.coalesce(F.try_element_at(merged, F.col("segment")), F.col("segment"))
    per_option = cells.groupBy("report_dt", "segment", "option_code").agg(F.sum("inflow").alias("opt_inflow"))
    totals = per_option.groupBy("report_dt", "segment").agg(F.sum("opt_inflow").alias("total"))
    option_amount = per_option.join(totals, ["report_dt", "segment"]).select(
        "report_dt",
        rate_segment.alias("segment"),
        "option_code",
        (F.col("total") * F.coalesce(safe_div(F.col("opt_inflow"), F.col("total")), F.lit(0.0))).alias("amount"),
    ).groupBy("report_dt", "segment", "option_code").agg(F.sum("amount").alias("amount"))
    merged_cells = cells.withColumn("segment", rate_segment).groupBy(
        "report_dt", "segment", "option_code", "tenor_days"
    ).agg(F.sum("inflow").alias("inflow"))
    opt_total = F.sum("inflow").over(Window.partitionBy("report_dt", "segment", "option_code"))
    tenor_share = merged_cells.withColumn("tenor_share", safe_div(F.col("inflow"), opt_total)).drop("inflow")
    return tenor_share.join(option_amount, ["report_dt", "segment", "option_code"]).select(
        "report_dt", "segment", "option_code", "tenor_days",
        (F.col("amount") * F.coalesce(F.col("tenor_share"), F.lit(0.0))).alias("inflow"),
    )


# Option shares of the bvip sub-segment are fixed: everything in option 3.
BVIP_OPTION_SHARES = (0.0, 0.0, 0.0, 1.0)


def option_share_history(spark: SparkSession, data_dir: str, segment: str, origin=DEFAULT_ORIGIN) -> DataFrame:
    """Monthly option share of a segment's inflow up to ``origin``; an option
    absent in a month where the segment has inflow has share 0."""
    origin = as_date(origin)
    cells = inflow_cells(spark, data_dir).where(
        (F.col("segment") == segment) & (F.col("report_dt") <= F.lit(origin))
    )
    per_option = cells.groupBy("report_dt", "option_code").agg(F.sum("inflow").alias("inflow"))
    months = per_option.groupBy("report_dt").agg(F.sum("inflow").alias("total"))
    grid = months.select("report_dt", "total", F.explode(F.array(*[F.lit(o) for o in range(4)])).alias("option_code"))
    return grid.join(per_option, ["report_dt", "option_code"], "left").select(
        "report_dt", "option_code", safe_div(F.coalesce(F.col("inflow"), F.lit(0.0)), F.col("total")).alias("share")
    )


def recursive_mean_shares(spark: SparkSession, data_dir: str, origin=DEFAULT_ORIGIN, horizon: int = 12, n: int = 3) -> DataFrame:
    """Option shares forecast for mass as the mean of the last three values,
    forecasts included; bvip shares are fixed."""
    origin = as_date(origin)
    hist = option_share_history(spark, data_dir, "mass", origin)
    mass = recursive_mean(hist, ["option_code"], "share", horizon, n).select(
        F.lit("mass").alias("segment"), "option_code", "months_ahead", "share"
    )
    bvip = mass.select("months_ahead").distinct().select(
        F.lit("bvip").alias("segment"),
        F.posexplode(F.array(*[F.lit(v) for v in BVIP_OPTION_SHARES])).alias("option_code", "share"),
        "months_ahead",
    ).select("segment", "option_code", "months_ahead", "share")
    both = mass.unionByName(bvip)
    return both.select(
        "segment",
        F.col("option_code").cast("int").alias("option_code"),
        shift_month_end(F.lit(origin), F.col("months_ahead")).alias("report_dt"),
        "share",
    )


# Multiplier of the highest offered rate in the tenor-share model, per
# segment and option (rows: mass, priv, vip; columns: options 0..3).
TENOR_RATE_MULTIPLIER = {
    "mass": (1.0304, 1.1, 1.05, 1.0042),
    "priv": (1.037, 1.1, 1.05, 1.0122),
    "vip": (1.0425, 1.1, 1.05, 1.0465),
}
TENORS = (90, 180, 365, 548, 730, 1095)
# Fills for a tenor with no offered rate or no share in a month.
MISSING_RATE = 0.01
MISSING_SHARE = 0.0001


def _multiplier() -> F.Column:
    m = F.create_map(*[
        x for seg, vals in TENOR_RATE_MULTIPLIER.items() for o, v in enumerate(vals)
        for x in (F.lit(f"{seg}|{o}"), F.lit(v))
    ])
    return F.try_element_at(m, F.concat_ws("|", F.col("segment"), F.col("option_code").cast("string")))


def _advantage(df: DataFrame, keys, weight: str) -> F.Column:
    """x = (M - sum of weight x rate) / (M - own rate), M = multiplier x the
    highest rate of the cell's tenors."""
    w = Window.partitionBy(*keys)
    top = _multiplier() * F.max("rate").over(w)
    blended = F.sum(F.col(weight) * F.col("rate")).over(w)
    return F.try_divide(top - blended, top - F.col("rate"))


def tenor_share_history(spark: SparkSession, data_dir: str, origin=DEFAULT_ORIGIN) -> DataFrame:
    """Monthly tenor shares and inflow-weighted rates per rate segment and
    option up to the origin, on all six tenors (gaps filled)."""
    seg = F.create_map(*[x for k, v in {"mass": "mass", "priv": "priv", "svip": "vip", "bvip": "vip"}.items() for x in (F.lit(k), F.lit(v))])
    cells = inflow_cells(spark, data_dir).where(F.col("report_dt") <= F.lit(as_date(origin))).withColumn(
        "segment", F.try_element_at(seg, F.col("segment"))
    ).where(F.col("segment").isNotNull())
    per = cells.groupBy("report_dt", "segment", "option_code", "tenor_days").agg(
        F.sum("inflow").alias("inflow"),
        safe_div(F.sum(F.when(F.col("rate").isNotNull(), F.col("inflow") * F.col("rate"))),
                 F.sum(F.when(F.col("rate").isNotNull(), F.col("inflow")))).alias("rate"),
    )
    months = per.select("report_dt", "segment", "option_code").distinct().select(
        "*", F.explode(F.array(*[F.lit(t) for t in TENORS])).alias("tenor_days")
    )
    full = months.join(per, ["report_dt", "segment", "option_code", "tenor_days"], "left")
    total = F.sum("inflow").over(Window.partitionBy("report_dt", "segment", "option_code"))
    return full.select(
        "report_dt", "segment", "option_code", "tenor_days",
        F.coalesce(safe_div(F.col("inflow"), total), F.lit(MISSING_SHARE)).alias("share"),
        F.coalesce(F.col("rate"), F.lit(MISSING_RATE)).alias("rate"),
    )


def _until_origins(df: DataFrame, origins) -> DataFrame:
    """Rows repeated for each origin (a handful of dates) not before their month."""
    until = F.filter(F.array(*[F.lit(as_date(o)) for o in origins]), lambda o: o >= F.col("report_dt"))
    return df.select(F.explode(until).alias("origin_dt"), "*")


def _tenor_lines(spark: SparkSession, data_dir: str, origins, n: int = 6) -> DataFrame:
    """Tenor-share slopes and weights per origin, segment, option and tenor."""
    hist = _until_origins(tenor_share_history(spark, data_dir, max(origins)), origins)
    series = ["origin_dt", "segment", "option_code", "tenor_days"]
    w = trailing_mean_of(hist, series, "report_dt", "share", n, out="w")
    x = w.withColumn("x", _advantage(w, ["origin_dt", "report_dt", "segment", "option_code"], "w"))
    slopes = x.where(F.col("x").isNotNull()).groupBy(*series).agg(
        safe_div(F.sum(F.col("x") * F.col("share")), F.sum(F.col("x") * F.col("x"))).alias("slope"),
        F.count(F.lit(1)).alias("rows"),
    )
    recent = Window.partitionBy(*series).orderBy(F.col("report_dt").desc())
    weights = hist.withColumn("_rn", F.row_number().over(recent)).where(F.col("_rn") <= n).groupBy(*series).agg(
        F.avg("share").alias("weight")
    )
    return slopes.join(weights, series, "left").select(
        *series, "slope", "weight", _multiplier().alias("multiplier"), F.col("rows").cast("long")
    )


def fit_tenor_shares(spark: SparkSession, data_dir: str, origin=DEFAULT_ORIGIN, n: int = 6) -> DataFrame:
    """Per segment, option and tenor, the slope of the tenor's share on its
    rate advantage over the cell's other tenors (a line through the origin),
    and the mean of its last ``n`` shares, which weights the advantage when
    the model is scored."""
    return _tenor_lines(spark, data_dir, [as_date(origin)], n).drop("origin_dt")


def _tenor_scores(spark: SparkSession, data_dir: str, scenarios: Scenarios) -> DataFrame:
    """Every offered rate with its predicted tenor share and recent weight."""
    lines = _tenor_lines(spark, data_dir, origins_of(scenarios.heads)).drop("rows", "multiplier")
    heads = scenarios.heads.select("scenario_id", "currency", "origin_dt")
    grid = scenarios.grid.join(heads, ["scenario_id", "currency"]).join(
        lines, ["origin_dt", "segment", "option_code", "tenor_days"], "left"
    ).withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    cell = ["scenario_id", "currency", "report_dt", "segment", "option_code"]
    raw = F.when(F.col("rate").isNull(), F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.coalesce(F.col("slope") * F.col("x"), F.lit(0.0)))
    )
    scored = grid.withColumn("x", _advantage(grid, cell, "weight")).withColumn("_raw", raw)
    total = F.sum("_raw").over(Window.partitionBy(*cell))
    return scored.select(
        *cell, "tenor_days", "rate", "weight",
        F.when(total > 0, F.col("_raw") / total).otherwise(F.lit(0.0)).alias("share"),
    )


def score_tenor_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted tenor shares of each scenario's offered rates.

    share = max(0, slope x advantage) with the slopes and weights known at
    the scenario's origin, 0 where the rate is missing, normalised over the
    cell's tenors; a cell whose tenors all score 0 keeps zeros.
    """
    return _tenor_scores(spark, data_dir, Scenarios.submitted(spark, data_dir)).drop("weight")


INFLOW_SEGMENTS = ("mass", "priv", "svip", "bvip")
# Rate segment whose offers each inflow segment takes.
RATE_SEGMENT = {"mass": "mass", "priv": "priv", "svip": "vip", "bvip": "vip"}
SEGMENT_CODE = {"mass": 0, "priv": 1, "svip": 2, "bvip": 2}
# What the amount of each segment's new deposits is explained by.
SEGMENT_INPUTS = {
    "mass": ("option_spread", "ftp_over_plain", "savings_gap", "blended_change", "best_change", "closures_rate", "december", "shock", "new_trend"),
    "priv": ("blended_over_plain", "ftp_over_plain", "savings_gap", "best_change", "closures_rate", "december", "shock"),
    "svip": ("blended_over_ftp", "savings_over_plain", "blended_change", "ftp_change", "closures_change", "closures_rate", "shock"),
    "bvip": ("savings_over_best", "savings_over_plain", "plain_change", "best_change", "closures_rate", "shock"),
}
INFLOW_INPUTS = tuple(dict.fromkeys(name for names in SEGMENT_INPUTS.values() for name in names))
# Months (year * 100 + month) in which depositors behaved unlike before or after, and the first month of a lasting change.
SHOCK_MONTHS = (202202, 202206)
NEW_TREND = 202212
# Months before a scenario that the changes of its first months reach back to.
CHANGE_SPAN = 6
# A negligible ridge (relative to the inputs' scale) so that an input that
# never varies in a segment's history does not void its fit.
INFLOW_RIDGE = 1e-9


INFLOW_BASE = ("blended", "best", "best_r0s0", "best_r1s1", "ftp_180d", "ftp_365d", "savings_rate", "closures")


def _map(d) -> F.Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def _bent(x: F.Column) -> F.Column:
    """``x`` where it is positive, its sigmoid below: how far savings pay less hardly matters."""
    return F.when(x < 0, sigmoid(x)).otherwise(x)


def _feature_columns(df: DataFrame, keys) -> DataFrame:
    """The inputs of the inflow models, from monthly rates and closures per series.

    Rates are in percent and closures in billions.  An input that a segment's
    model does not take is 0; so is a change with nothing before it.
    """
    w = Window.partitionBy(*keys).orderBy("report_dt")
    month = F.year("report_dt") * 100 + F.month("report_dt")
    savings, closures = F.col("_savings"), F.coalesce(F.col("closures"), F.lit(0.0)) / 1e9

    def change(rate: str, months: int = 1) -> F.Column:
        before = F.lag(rate, months).over(w)
        return F.coalesce(F.try_divide(F.col(rate) - before, before), F.lit(0.0))

    formulas = {
        "option_spread": F.coalesce(F.col("best_r1s1") - F.col("best_r0s0"), F.lit(0.0)),
        "ftp_over_plain": F.col("ftp_365d") - F.coalesce("best_r0s0", "blended"),
        "blended_over_plain": F.coalesce(F.col("blended") - F.col("best_r0s0"), F.lit(0.0)),
        "blended_over_ftp": F.col("blended") - F.col("ftp_365d"),
        "savings_gap": F.coalesce(_bent(savings - F.col("blended")), F.lit(0.0)),
        "savings_over_plain": F.coalesce(_bent(savings - F.coalesce("best_r0s0", "blended")), F.lit(0.0)),
        "savings_over_best": F.coalesce(savings - F.coalesce("best_r1s1", "best"), F.lit(0.0)),
        "blended_change": change("blended"),
        "plain_change": change("best_r0s0"),
        "best_change": change("best", CHANGE_SPAN),
        "ftp_change": change("ftp_180d"),
        "closures_change": F.coalesce(closures - F.lag(closures).over(w), F.lit(0.0)),
        "closures_rate": closures * F.col("best"),
        "december": (F.month("report_dt") == 12).cast("double"),
        "shock": month.between(*SHOCK_MONTHS).cast("double"),
        "new_trend": (month >= NEW_TREND).cast("double"),
    }
    takers = {name: [seg for seg, names in SEGMENT_INPUTS.items() if name in names] for name in formulas}
    return df.withColumn("_savings", F.last("savings_rate", ignorenulls=True).over(w)).withColumns({
        name: F.when(F.col("segment").isin(takers[name]), formula).otherwise(F.lit(0.0)) for name, formula in formulas.items()
    }).drop("_savings")


def inflow_features(spark: SparkSession, data_dir: str, origin=DEFAULT_ORIGIN) -> DataFrame:
    """Monthly inflow per segment with the inputs of its inflow model, up to
    the origin.

    They are made from the realised offered rates (blended, best, by option),
    transfer prices, the rate of savings accounts (the last one known where a
    month has none) and the balance maturing that month: spreads, changes,
    maturing balance times the best rate, and flags of December, of the months
    of shock and of the trend since.  ``SEGMENT_INPUTS`` names those of each
    segment; the others are 0."""
    from fundcast.plans.common import cohorts, ftp_curve, observed_rate
    from fundcast.functions.dates import month_index

    origin = as_date(origin)
    cells = inflow_cells(spark, data_dir).where(F.col("report_dt") <= F.lit(origin))
    with_rate = F.col("rate").isNotNull()
    per_seg = cells.groupBy("report_dt", "segment").agg(
        F.sum("inflow").alias("inflow"),
        safe_div(F.sum(F.when(with_rate, F.col("inflow") * F.col("rate"))), F.sum(F.when(with_rate, F.col("inflow")))).alias("blended"),
        F.max("rate").alias("best"),
        F.max(F.when(F.col("option_code") == 0, F.col("rate"))).alias("best_r0s0"),
        F.max(F.when(F.col("option_code") == 3, F.col("rate"))).alias("best_r1s1"),
    )
    ftp = ftp_curve(spark, data_dir, "mean", "FTP_DEP", "RUB").groupBy("report_dt").agg(
        *[F.max(F.when(F.col("tenor_days") == t, F.col("value"))).alias(f"ftp_{t}d") for t in (180, 365)]
    )
    # balance maturing in month t: last month's rows whose close month is t
    c = cohorts(spark, data_dir).where(F.col("currency") == "RUB")
    closures = c.where(month_index("close_month") == month_index("report_dt") + 1).groupBy(
        F.last_day(F.add_months("report_dt", 1)).alias("report_dt"), "segment_code"
    ).agg(F.sum("balance").alias("closures"))
    df = per_seg.withColumn("segment_code", F.try_element_at(_map(SEGMENT_CODE), F.col("segment"))).join(
        F.broadcast(ftp), ["report_dt"], "left"
    ).join(
        F.broadcast(observed_rate(spark, data_dir, "savings_rate").where("currency = 'RUB'").drop("currency")), ["report_dt"], "left"
    ).join(closures, ["report_dt", "segment_code"], "left")
    return _feature_columns(df, ["segment"]).select("report_dt", "segment", "inflow", *INFLOW_BASE, *INFLOW_INPUTS)


def _history_by_origin(spark: SparkSession, data_dir: str, origins) -> DataFrame:
    """Inflow-model rows up to each scenario origin, with the origin as a key."""
    hist = inflow_features(spark, data_dir, max(origins)).where(F.col("segment").isin(*INFLOW_SEGMENTS))
    return _until_origins(hist, origins)


def _scenario_inflow_inputs(spark: SparkSession, data_dir: str, history: DataFrame, scenarios: Scenarios) -> DataFrame:
    """Inflow-model inputs per scenario, currency, month and inflow segment.

    They come from the scenario's offered rates, its transfer prices and the
    balance that matures of the book at its origin.  Changes reach back into
    the last months of ``history``, whose rates are those of roubles; runs in
    other currencies start without a change.  The competitor rate
    is there for the response curve.  As inflow has no currency, the models
    are those of roubles, and ``currency_share`` scales their result: what
    the currency's cohorts opened in the year to the origin, to roubles.
    """
    from fundcast.functions.dates import month_index
    from fundcast.operators import rates as R
    from fundcast.plans.common import cohorts

    run = ["scenario_id", "currency"]
    heads, long, grid = scenarios.heads, scenarios.params, scenarios.grid
    cells = inflow_cells(spark, data_dir).groupBy("report_dt", "segment", "option_code", "tenor_days").agg(F.sum("inflow").alias("inflow"))
    blended = R.blend_rates(R.attach_shares(grid, heads, R.inflow_shares(cells))).where(F.col("level") == "option").select(
        *run, "report_dt", F.col("segment").alias("rate_segment"), F.col("rate").alias("blended")
    )
    best = grid.groupBy(*run, "report_dt", F.col("segment").alias("rate_segment")).agg(
        F.max("rate").alias("best"),
        F.max(F.when(F.col("option_code") == 0, F.col("rate"))).alias("best_r0s0"),
        F.max(F.when(F.col("option_code") == 3, F.col("rate"))).alias("best_r1s1"),
    )
    wide = R.scenario_wide(long).select(*run, "report_dt", "ftp_180d", "ftp_365d", "competitor_rate", "savings_rate")
    book = cohorts(spark, data_dir).where(F.col("balance") > 0)
    closures = book.where((F.col("currency") == "RUB") & (F.col("close_month") > F.col("report_dt"))).groupBy(
        F.col("report_dt").alias("origin_dt"), F.col("close_month").alias("report_dt"), "segment_code"
    ).agg(F.sum("balance").alias("closures"))
    anew = F.coalesce(F.col("renewal_count"), F.lit(0.0)) < 1
    opened = book.where((F.col("open_month") == F.last_day("report_dt")) & anew).groupBy("report_dt", "currency").agg(
        F.sum("balance").alias("opened")
    )
    near = (month_index("report_dt") <= month_index("origin_dt")) & (month_index("report_dt") > month_index("origin_dt") - 12)
    year = heads.select("origin_dt").distinct().join(opened, near).groupBy("origin_dt").agg(
        F.sum(F.when(F.col("currency") == "RUB", F.col("opened"))).alias("_rub"),
        *[F.sum(F.when(F.col("currency") == c, F.col("opened"))).alias(f"_{c}") for c in ("USD", "EUR")],
    )
    scale = F.when(F.col("currency") == "RUB", F.lit(1.0)).otherwise(F.coalesce(
        F.try_divide(F.when(F.col("currency") == "USD", F.col("_USD")).otherwise(F.col("_EUR")), F.col("_rub")), F.lit(0.0)
    ))
    segs = wide.join(heads.select(*run, "origin_dt"), run).select(
        "*", F.explode(F.array(*[F.lit(s) for s in INFLOW_SEGMENTS])).alias("segment")
    ).withColumn("rate_segment", F.try_element_at(_map(RATE_SEGMENT), F.col("segment"))).withColumn(
        "segment_code", F.try_element_at(_map(SEGMENT_CODE), F.col("segment"))
    )
    df = segs.join(blended, [*run, "report_dt", "rate_segment"], "left").join(
        best, [*run, "report_dt", "rate_segment"], "left"
    ).join(closures, ["origin_dt", "report_dt", "segment_code"], "left").join(
        year, ["origin_dt"], "left"
    ).withColumn("currency_share", scale)
    before = heads.where("currency = 'RUB'").select(*run, "origin_dt").join(history, ["origin_dt"]).where(
        month_index("report_dt") > month_index("origin_dt") - CHANGE_SPAN
    ).select(*run, "origin_dt", "report_dt", "segment", *INFLOW_BASE)
    w = Window.partitionBy(*run, "segment").orderBy("report_dt")
    # a month without offered rates keeps those of the month before
    kept = [c for c in INFLOW_BASE if c != "closures"] + ["competitor_rate"]
    months = df.unionByName(before, allowMissingColumns=True).withColumns({c: F.last(c, ignorenulls=True).over(w) for c in kept})
    return _feature_columns(months, [*run, "segment"]).where(F.col("report_dt") > F.col("origin_dt")).fillna(0.0, list(INFLOW_INPUTS))


def _inflow_tables(spark: SparkSession, data_dir: str, scenarios: Scenarios | None = None) -> tuple[DataFrame, DataFrame]:
    """Training rows per origin, and the inputs of every scenario month."""
    scenarios = scenarios or Scenarios.submitted(spark, data_dir)
    # a small table that every scenario reads again
    hist = cut_lineage(_history_by_origin(spark, data_dir, origins_of(scenarios.heads)))
    return hist, _scenario_inflow_inputs(spark, data_dir, hist, scenarios)


def forecast_inflow_ols(spark: SparkSession, data_dir: str, floors=None, tables=None) -> DataFrame:
    """Monthly new-business inflow per segment under every scenario.

    Per scenario origin and segment, ordinary least squares of inflow on the
    model inputs over the history up to the origin (one Gram aggregate);
    scored on each scenario's offered rates, rounded to 2 places, floored
    (``floors`` per segment, 0 by default) and scaled by the response to the
    competitor rate and to the run's currency.  ``tables`` spares several
    models preparing the same inputs.
    """
    from fundcast.operators.regression import gram_sums, solve_groups
    from fundcast.plans.scenarios import competitor_factor

    floors = floors or {}
    hist, inputs = tables or _inflow_tables(spark, data_dir)
    train = hist.dropna(subset=["inflow", *INFLOW_INPUTS])
    names = ["intercept", *[f"b_{c}" for c in INFLOW_INPUTS]]
    fit = ["origin_dt", "segment"]
    coefs = solve_groups(gram_sums(train.withColumn("_w", F.lit(1.0)), fit, "inflow", list(INFLOW_INPUTS), "_w"),
                         fit, len(names), names, ridge=INFLOW_RIDGE)
    scored = inputs.join(coefs, fit, "left")
    pred = F.col("intercept")
    for c in INFLOW_INPUTS:
        pred = pred + F.col(f"b_{c}") * F.col(c)
    floor = F.lit(0.0)
    if floors:
        floor = F.coalesce(F.try_element_at(_map({k: float(v) for k, v in floors.items()}), F.col("segment")), floor)
    base = F.when(pred.isNotNull(), F.greatest(floor, F.round(pred, 2)))
    factor = competitor_factor(F.col("rate_segment"), F.col("blended") - F.col("competitor_rate"))
    return scored.select(
        "scenario_id", "currency", "report_dt", "segment",
        pred.alias("inflow_ols"), base.alias("inflow_floored"), factor.alias("factor"),
        (base * F.coalesce(factor, F.lit(1.0)) * F.col("currency_share")).alias("inflow"),
    )


OPTION_RATE_COLUMNS = ("rate_o0", "rate_o1", "rate_o2", "rate_o3")
FOREST_INPUTS = ("option_code", *OPTION_RATE_COLUMNS, "spread", "d_o0", "d_o3", "december")
# Options priced below this rate get no share; shares smaller than this in
# training mean the option was not really offered.
MIN_PRICED_RATE = 0.1
NOT_OFFERED_SHARE = 1e-5


def _option_rate_features(df: DataFrame, keys) -> DataFrame:
    """Per month: the best rate of each option, the top-up spread, the
    monthly changes of the plain and full-option rates, and December."""
    wide = df.groupBy(*keys, "report_dt").agg(*[
        F.max(F.when(F.col("option_code") == o, F.col("rate"))).alias(f"rate_o{o}") for o in range(4)
    ])
    w = Window.partitionBy(*keys).orderBy("report_dt")
    return wide.withColumn("spread", F.col("rate_o3") - F.col("rate_o0")).withColumn(
        "d_o0", F.coalesce(F.col("rate_o0") - F.lag("rate_o0").over(w), F.lit(0.0))
    ).withColumn("d_o3", F.coalesce(F.col("rate_o3") - F.lag("rate_o3").over(w), F.lit(0.0))).withColumn(
        "december", (F.month("report_dt") == 12).cast("double")
    )


def _fit_forests(train: DataFrame, inputs, origins, trees: int, seed: int) -> dict:
    """A forest of option shares for each origin (a handful), on the months up to it."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    train = cut_lineage(_without_nulls(train.where(F.col("share").isNotNull()), inputs))
    known = {r[0] for r in train.select("origin_dt").distinct().collect()}
    forest = Pipeline(stages=[
        VectorAssembler(inputCols=list(inputs), outputCol="features"),
        RandomForestRegressor(labelCol="share", featuresCol="features", numTrees=trees, seed=seed),
    ])
    # A forest draws its rows by their place, which must not depend on the other origins.
    rows = train.coalesce(1).sortWithinPartitions("report_dt", "option_code")
    return {o: forest.fit(rows.where(F.col("origin_dt") == F.lit(o))) for o in origins if o in known}


def _without_nulls(df: DataFrame, inputs) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in inputs})


def _predict(forests: dict, df: DataFrame, inputs) -> DataFrame:
    """Rows with the ``prediction`` of their origin's forest."""
    df = _without_nulls(df, inputs)
    parts = [f.transform(df.where(F.col("origin_dt") == F.lit(o))) for o, f in forests.items()]
    return reduce(DataFrame.unionByName, parts)


def forest_option_shares(spark: SparkSession, data_dir: str, segment: str = "priv", trees: int = 100,
                         seed: int = 42, scenarios: Scenarios | None = None) -> DataFrame:
    """Option shares of a segment's inflow forecast under each scenario by a
    random forest (MLlib) on the option rates, the top-up spread, rate
    changes and December.

    Each scenario origin has a forest fitted on the months up to it, all
    options pooled (the option is an input).  In training, r0s1 and r1s0
    rates are zeroed where their share is under 1e-5.  Predictions are
    rounded to 4 places, options priced under 0.1 get 0, and the rest are
    normalised to sum to 1.
    """
    scenarios = scenarios or Scenarios.submitted(spark, data_dir)
    origins = origins_of(scenarios.heads)
    rates = inflow_cells(spark, data_dir).where((F.col("segment") == segment) & F.col("rate").isNotNull()).groupBy(
        "report_dt", "option_code"
    ).agg(F.max("rate").alias("rate"))
    feats = _option_rate_features(rates.withColumn("_k", F.lit(segment)), ["_k"]).drop("_k")
    train = option_share_history(spark, data_dir, segment, max(origins)).join(feats, ["report_dt"])
    for o in (1, 2):
        train = train.withColumn(
            f"rate_o{o}",
            F.when(F.max(F.when(F.col("option_code") == o, F.col("share"))).over(Window.partitionBy("report_dt")) < NOT_OFFERED_SHARE,
                   F.lit(0.0)).otherwise(F.col(f"rate_o{o}")),
        )
    forests = _fit_forests(_until_origins(train, origins), FOREST_INPUTS, origins, trees, seed)
    grid = scenarios.grid.where(F.col("segment") == RATE_SEGMENT[segment]).groupBy(
        "scenario_id", "currency", "report_dt", "option_code"
    ).agg(F.max("rate").alias("rate"))
    heads = scenarios.heads.select("scenario_id", "currency", "origin_dt")
    future = _option_rate_features(grid, ["scenario_id", "currency"]).join(heads, ["scenario_id", "currency"]).select(
        "*", F.explode(F.array(*[F.lit(o) for o in range(4)])).alias("option_code")
    )
    own_rate = F.get(F.array(*OPTION_RATE_COLUMNS), F.col("option_code").cast("int"))
    raw = F.when(own_rate < MIN_PRICED_RATE, F.lit(0.0)).otherwise(F.round(F.col("prediction"), 4))
    cell = Window.partitionBy("scenario_id", "currency", "report_dt")
    out = _predict(forests, future, FOREST_INPUTS).withColumn("_raw", raw).withColumn("_tot", F.sum("_raw").over(cell))
    return out.select(
        "scenario_id", "currency", "report_dt", F.lit(segment).alias("segment"),
        F.col("option_code").cast("int").alias("option_code"),
        F.when(F.col("_tot") > 0, F.col("_raw") / F.col("_tot")).otherwise(F.lit(0.0)).alias("share"),
    )


def forecast_inflow_arx(spark: SparkSession, data_dir: str, segment: str = "svip", floor: float = 0.0, tables=None) -> DataFrame:
    """svip inflow forecast with last month's adjusted inflow as an input.

    The least-squares model of each scenario origin adds the previous
    month's inflow to the inputs.  Forecasting feeds back the value after
    rounding, the floor and the competitor response: per scenario and
    currency the months are folded in order with ``aggregate`` over the
    sorted month array, inside the JVM.
    """
    from fundcast.operators.regression import gram_sums, solve_groups
    from fundcast.plans.scenarios import competitor_factor

    hist, feats = (t.where(F.col("segment") == segment) for t in tables or _inflow_tables(spark, data_dir))
    fit = ["origin_dt", "segment"]
    hist = hist.withColumn("lag_inflow", F.lag("inflow").over(Window.partitionBy(*fit).orderBy("report_dt")))
    inputs = [*INFLOW_INPUTS, "lag_inflow"]
    train = hist.dropna(subset=["inflow", *inputs])
    names = ["intercept", *[f"b_{c}" for c in inputs]]
    coefs = solve_groups(gram_sums(train.withColumn("_w", F.lit(1.0)), fit, "inflow", inputs, "_w"),
                         fit, len(names), names, ridge=INFLOW_RIDGE)
    last = hist.groupBy(*fit).agg(F.max_by("inflow", "report_dt").alias("start_inflow"))
    feats = feats.withColumn("factor", competitor_factor(F.col("rate_segment"), F.col("blended") - F.col("competitor_rate")))
    j = feats.join(coefs, fit).join(last, fit)
    base = F.col("intercept")
    for c in INFLOW_INPUTS:
        base = base + F.col(f"b_{c}") * F.coalesce(F.col(c), F.lit(0.0))
    months = j.groupBy("scenario_id", "currency", "segment", "currency_share").agg(
        F.sort_array(F.collect_list(F.struct("report_dt", base.alias("base"), F.coalesce("factor", F.lit(1.0)).alias("factor")))).alias("_m"),
        F.first("b_lag_inflow").alias("_c"), F.first("start_inflow").alias("_start"),
    )
    init = F.struct(F.col("_start").alias("prev"), F.array().cast(
        "array<struct<report_dt:date,pred:double,inflow:double>>").alias("out"))

    def fold(acc, m):
        pred = m["base"] + F.col("_c") * acc["prev"]
        adjusted = F.greatest(F.lit(float(floor)), F.round(pred, 2)) * m["factor"]
        row = F.struct(m["report_dt"].alias("report_dt"), pred.alias("pred"), adjusted.alias("inflow"))
        return F.struct(adjusted.alias("prev"), F.concat(acc["out"], F.array(row)).alias("out"))

    return months.select(
        "scenario_id", "currency", "segment", "currency_share", F.inline(F.aggregate("_m", init, fold)["out"])
    ).select(
        "scenario_id", "currency", "report_dt", "segment", F.col("pred").alias("inflow_arx"),
        (F.col("inflow") * F.col("currency_share")).alias("inflow"),
    )


RECURSIVE_INPUTS = ("option_code", "spread_topup", "spread_withdrawal", "rate_ratio", "lag1", "mean3", "lag3")


def _recursive_rate_inputs(df: DataFrame) -> DataFrame:
    """Two spreads and a rate ratio from the best rate of each option."""
    return df.withColumn("spread_topup", F.col("rate_o3") - F.col("rate_o0")).withColumn(
        "spread_withdrawal", F.col("rate_o1") - F.col("rate_o0")
    ).withColumn("rate_ratio", F.try_divide(F.col("rate_o2"), F.col("rate_o0")))


def _lag_at(k: int) -> F.Column:
    """The share ``k`` months back from the end of the ``lags`` array, 0 if
    the history is shorter."""
    return F.coalesce(F.try_element_at("lags", F.lit(-k)), F.lit(0.0))


def recursive_forest_shares(spark: SparkSession, data_dir: str, segment: str = "svip", trees: int = 50,
                            seed: int = 42, scenarios: Scenarios | None = None) -> DataFrame:
    """Option shares of svip inflow forecast month by month by a random
    forest (MLlib) on two rate spreads, a rate ratio and the option's own
    lagged shares (last month, the mean of the last three, three months
    back).  Each scenario origin has a forest fitted on the months up to it.
    A month's normalised predictions become the next month's lags, so all
    scenarios are stepped together, one small checkpointed table per month.
    """
    scenarios = scenarios or Scenarios.submitted(spark, data_dir)
    run = ["scenario_id", "currency"]
    origins = origins_of(scenarios.heads)
    best = [F.max(F.when(F.col("option_code") == o, F.col("rate"))).alias(f"rate_o{o}") for o in range(4)]
    wide = inflow_cells(spark, data_dir).where(F.col("segment") == segment).groupBy("report_dt").agg(*best)
    shares = option_share_history(spark, data_dir, segment, max(origins))
    w = Window.partitionBy("option_code").orderBy("report_dt")
    hist = shares.withColumn("lag1", F.lag("share", 1).over(w)).withColumn("lag3", F.lag("share", 3).over(w)).withColumn(
        "mean3", (F.lag("share", 1).over(w) + F.lag("share", 2).over(w) + F.lag("share", 3).over(w)) / 3.0
    )
    train = _until_origins(_recursive_rate_inputs(hist.join(wide, ["report_dt"], "left")), origins)
    forests = _fit_forests(train, RECURSIVE_INPUTS, origins, trees, seed)
    heads = scenarios.heads.select(*run, "origin_dt")
    grid = scenarios.grid.where(F.col("segment") == RATE_SEGMENT[segment]).groupBy(*run, "report_dt").agg(*best)
    ahead = F.months_between("report_dt", "origin_dt").cast("int")
    future = cut_lineage(_recursive_rate_inputs(grid).join(heads, run).withColumn("months_ahead", ahead).where("months_ahead >= 1"))
    # the last three observed shares of each option seed the scenarios of an origin
    recent = Window.partitionBy("origin_dt", "option_code").orderBy(F.col("report_dt").desc())
    seed_lags = _until_origins(shares, origins).withColumn("_rn", F.row_number().over(recent)).where("_rn <= 3").groupBy(
        "origin_dt", "option_code"
    ).agg(F.transform(
        F.sort_array(F.collect_list(F.struct("report_dt", F.coalesce("share", F.lit(0.0)).alias("s")))), lambda x: x["s"]
    ).alias("lags"))
    state = cut_lineage(future.select(*run, "origin_dt").distinct().join(seed_lags, ["origin_dt"]).drop("origin_dt"))
    outputs = []
    for h in range(1, int(future.agg(F.max("months_ahead")).first()[0] or 0) + 1):
        month = future.where(F.col("months_ahead") == h).join(state, run).withColumn("lag1", _lag_at(1)).withColumn(
            "lag3", _lag_at(3)
        ).withColumn("mean3", (_lag_at(1) + _lag_at(2) + _lag_at(3)) / 3.0)
        pred = _predict(forests, month, RECURSIVE_INPUTS).withColumn("_p", F.greatest(F.col("prediction"), F.lit(0.0)))
        total = F.sum("_p").over(Window.partitionBy(*run))
        step = cut_lineage(pred.select(
            *run, "report_dt", F.col("option_code").cast("int"), "lags",
            F.when(total > 0, F.col("_p") / total).otherwise(F.lit(0.25)).alias("share"),
        ))
        outputs.append(step.select(*run, "report_dt", F.lit(segment).alias("segment"), "option_code", "share"))
        state = step.select(*run, "option_code", F.concat("lags", F.array("share")).alias("lags"))
    return reduce(DataFrame.unionByName, outputs)


# Robust inflow fit: penalty weight C and insensitive band (in billions).
ROBUST_C = 5.0
ROBUST_EPSILON = 5.0


def forecast_inflow_robust(spark: SparkSession, data_dir: str, segment: str = "priv", c: float = ROBUST_C,
                           epsilon: float = ROBUST_EPSILON, tables=None) -> DataFrame:
    """priv inflow forecast from an epsilon-insensitive line on standardised inputs.

    The loss on inflow in billions is flat inside the band ``epsilon`` and
    linear outside it.  A fit sees one row per month up to its origin, so
    each is solved in one task.  Predictions are rounded, floored at 0 and
    scaled by the responses to the competitor rate and the run's currency.
    """
    from fundcast.operators.regression import insensitive_line
    from fundcast.plans.scenarios import competitor_factor

    inputs = list(INFLOW_INPUTS)
    hist, feats = (t.where(F.col("segment") == segment) for t in tables or _inflow_tables(spark, data_dir))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        x = rows[inputs].to_numpy(float)
        mean, spread = x.mean(0), x.std(0)
        spread[spread == 0] = 1.0
        line = insensitive_line((x - mean) / spread, rows["inflow"].to_numpy(float) / 1e9, c, epsilon)
        slopes = line[1:] / spread
        return pd.DataFrame([[rows["origin_dt"].iloc[0], line[0] - slopes @ mean, *slopes]])

    coefs = hist.dropna(subset=["inflow", *inputs]).select("origin_dt", "inflow", *inputs).groupBy("origin_dt").applyInPandas(
        fit, "origin_dt date, intercept double, " + ", ".join(f"b_{x} double" for x in inputs)
    )
    scored = feats.join(coefs, ["origin_dt"])
    pred = F.col("intercept")
    for x in inputs:
        pred = pred + F.col(f"b_{x}") * F.coalesce(F.col(x), F.lit(0.0))
    base = F.greatest(F.lit(0.0), F.round(pred * 1e9, 2))
    factor = competitor_factor(F.col("rate_segment"), F.col("blended") - F.col("competitor_rate"))
    return scored.select(
        "scenario_id", "currency", "report_dt", "segment", (pred * 1e9).alias("inflow_robust"), factor.alias("factor"),
        (base * F.coalesce(factor, F.lit(1.0)) * F.col("currency_share")).alias("inflow"),
    )


def _option_shares(spark: SparkSession, data_dir: str, scenarios: Scenarios) -> DataFrame:
    """Option shares of every inflow segment, each by its own model."""
    heads, origins = scenarios.heads, origins_of(scenarios.heads)
    horizon = heads.agg(F.max("horizon_months")).first()[0]
    hist = _until_origins(option_share_history(spark, data_dir, "mass", max(origins)), origins)
    mass = recursive_mean(hist, ["origin_dt", "option_code"], "share", horizon).select(
        "origin_dt", shift_month_end("origin_dt", F.col("months_ahead")).alias("report_dt"),
        F.lit("mass").alias("segment"), "option_code", "share",
    )
    months = mass.select("origin_dt", "report_dt").distinct()
    bvip = months.select("*", F.lit("bvip").alias("segment"), F.posexplode(F.array(*map(F.lit, BVIP_OPTION_SHARES))).alias("option_code", "share"))
    fixed = mass.unionByName(bvip).join(heads.select("scenario_id", "currency", "origin_dt"), ["origin_dt"]).drop("origin_dt")
    return fixed.unionByName(forest_option_shares(spark, data_dir, scenarios=scenarios)).unionByName(
        recursive_forest_shares(spark, data_dir, scenarios=scenarios)
    )


def new_business_forecast(spark: SparkSession, data_dir: str, scenarios: Scenarios | None = None) -> DataFrame:
    """Monthly deposit inflow per cell under every scenario, by default the submitted ones.

    Each inflow segment has its own model of the amount (least squares for
    mass and bvip, a robust line for priv, a fed-back one for svip) and of
    the option shares; svip and bvip are then added into vip and every
    option amount is divided by predicted tenor shares.  All models know only
    the months up to the scenario's origin.  Offered, competitor and savings
    rates move the amounts, offered rates the shares.  Where every option or
    tenor scores 0, recent or else equal shares are taken, so the cells of a
    segment always add up to its inflow.  Every scenario month has all 72
    cells, zeros included.
    """
    month = ["scenario_id", "currency", "report_dt"]
    scenarios = scenarios or Scenarios.submitted(spark, data_dir)
    history, inputs = _inflow_tables(spark, data_dir, scenarios)
    tables = history, cut_lineage(inputs)
    totals = forecast_inflow_ols(spark, data_dir, tables=tables).where(F.col("segment").isin("mass", "bvip")).select(*month, "segment", "inflow")
    for job in (forecast_inflow_robust, forecast_inflow_arx):
        totals = totals.unionByName(job(spark, data_dir, tables=tables).select(*month, "segment", "inflow"))
    options = totals.select(
        *month, "segment", F.coalesce("inflow", F.lit(0.0)).alias("total"), F.explode(F.array(*[F.lit(o) for o in range(4)])).alias("option_code")
    ).join(_option_shares(spark, data_dir, scenarios), [*month, "segment", "option_code"], "left")
    shares = _whole_shares(options, [*month, "segment"], ["share"], 4)
    tenors = _whole_shares(_tenor_scores(spark, data_dir, scenarios), [*month, "segment", "option_code"], ["share", "weight"], len(TENORS))
    cells = allocate(shares, tenors, month)
    return tenors.select(*month, "segment", "option_code", "tenor_days", "rate").join(
        cells, [*month, "segment", "option_code", "tenor_days"], "left"
    ).withColumn("inflow", F.coalesce("inflow", F.lit(0.0)))


def _whole_shares(df: DataFrame, keys, candidates, parts: int) -> DataFrame:
    """``share`` made to sum to 1 over ``keys``: the first of the candidate
    columns with a positive sum, else equal ``parts``."""
    w = Window.partitionBy(*keys)
    share = F.lit(1.0 / parts)
    for c in reversed(candidates):
        share = F.when(F.sum(c).over(w) > 0, F.coalesce(F.col(c), F.lit(0.0)) / F.sum(c).over(w)).otherwise(share)
    return df.withColumn("share", share)
