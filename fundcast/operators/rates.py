"""Rate scenarios: offered-rate grids, blends, best rates and what-if shocks.

Scenario parameters arrive as long rows (scenario, currency, param, month,
value).  A grid has one row per scenario, currency, month and cell (segment x
option x tenor = 72 cells); cells are generated from literal arrays inside
each scenario-month row, so building a grid needs no join and its size grows
only with scenarios x months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcast.functions.codes import TENOR_DAYS
from fundcast.functions.dates import as_date, month_index
from fundcast.functions.maths import safe_div
from fundcast.sources.scenarios import wide_drivers

SEGMENTS = ("mass", "priv", "vip")
SEGMENT_RANK = {"mass": 0, "priv": 1, "vip": 2}
OPTIONS = (0, 1, 2, 3)
DRIVER_PARAMS = (
    "reserve",
    "insurance",
    "competitor_rate",
    "savings_rate",
    "spread_priv",
    "spread_vip",
    "spread_r0s1",
    "spread_r1s0",
    "spread_r1s1",
    "target_balance",
)
SCN_KEYS = ("scenario_id", "currency", "report_dt")


def curve_params():
    return [f"ftp_{t}d" for t in TENOR_DAYS] + [f"margin_{t}d" for t in TENOR_DAYS]


def scenario_wide(long: DataFrame) -> DataFrame:
    """One row per scenario, currency and month with the curve and drivers."""
    return wide_drivers(long, curve_params() + list(DRIVER_PARAMS))


def scenario_curve(long: DataFrame) -> DataFrame:
    """Long curve: (scenario, currency, month, tenor_days, ftp, margin)."""
    wide = scenario_wide(long)
    cells = F.array(*[
        F.struct(F.lit(t).alias("tenor_days"), F.col(f"ftp_{t}d").alias("ftp"), F.col(f"margin_{t}d").alias("margin"))
        for t in TENOR_DAYS
    ])
    return wide.select(*SCN_KEYS, F.inline(cells))


def _segment_spread(seg):
    return (
        F.when(seg == "vip", F.lit(0.0))
        .when(seg == "priv", F.col("spread_priv") - F.col("spread_vip"))
        .otherwise(-F.col("spread_vip"))
    )


def _option_spread(opt):
    return (
        F.when(opt == 0, F.lit(0.0))
        .when(opt == 1, F.col("spread_r0s1"))
        .when(opt == 2, F.col("spread_r1s0"))
        .otherwise(F.col("spread_r1s1"))
    )


def rate_grid(long: DataFrame, floor: float = 0.0) -> DataFrame:
    """Offered client rate per scenario, currency, month and cell.

    rate = max(floor, ftp x (1 - reserve/100) - margin - insurance + segment
    spread + option spread).  Segment spreads are rebased on vip (mass =
    -vip, priv = priv - vip, vip = 0); option 0 has no spread.  Any null input
    gives a null rate (``greatest`` would otherwise hide it).
    """
    wide = scenario_wide(long)
    tenors = F.array(*[
        F.struct(F.lit(t).alias("tenor_days"), F.col(f"ftp_{t}d").alias("ftp"), F.col(f"margin_{t}d").alias("margin"))
        for t in TENOR_DAYS
    ])
    df = (
        wide.withColumn("segment", F.explode(F.array(*[F.lit(s) for s in SEGMENTS])))
        .withColumn("option_code", F.explode(F.array(*[F.lit(o) for o in OPTIONS])))
        .select("*", F.inline(tenors))
    )
    raw = (
        F.col("ftp") * (F.lit(1.0) - F.col("reserve") / 100.0)
        - F.col("margin")
        - F.col("insurance")
        + _segment_spread(F.col("segment"))
        + _option_spread(F.col("option_code"))
    )
    rate = F.when(raw.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(F.lit(float(floor)), raw))
    return df.select(
        *SCN_KEYS,
        "segment",
        F.col("option_code").cast("int").alias("option_code"),
        F.col("tenor_days").cast("int").alias("tenor_days"),
        rate.alias("rate"),
    )


def rate_grid_detailed(long: DataFrame, cell_terms: DataFrame, mode: str = "monthly",
                       reserve_on_option_spread: bool = False) -> DataFrame:
    """Offered rates from cell-level margins and spreads.

    ``cell_terms`` has (segment, option_code, tenor_days, margin,
    segment_spread, option_spread), keyed further by any of scenario_id,
    currency and report_dt that it carries.  Margins and spreads are
    subtracted from the reserve-adjusted ftp, and mass has no segment
    spread.  ``monthly``: r0s1 copies r0s0 and the floor is 0.  ``flat``:
    the first month's rates hold for every month, r0s1 is 0.01 and the floor
    is 0.01.
    """
    if mode not in ("monthly", "flat"):
        raise ValueError("mode must be 'monthly' or 'flat'")
    curve = scenario_curve(long).drop("margin")
    drivers = scenario_wide(long).select(*SCN_KEYS, "reserve", "insurance")
    base = curve.join(drivers, list(SCN_KEYS))
    join_keys = [c for c in SCN_KEYS if c in cell_terms.columns] + ["tenor_days"]
    df = base.join(cell_terms.withColumnRenamed("margin", "cell_margin"), join_keys)
    opt_spread = F.col("option_spread")
    if reserve_on_option_spread:
        opt_spread = opt_spread * (F.lit(1.0) - F.col("reserve") / 100.0)
    seg_spread = F.when(F.col("segment") == "mass", F.lit(0.0)).otherwise(F.col("segment_spread"))
    raw = (
        F.col("ftp") * (F.lit(1.0) - F.col("reserve") / 100.0)
        - F.col("cell_margin") - F.col("insurance") - seg_spread - opt_spread
    )
    floor = 0.0 if mode == "monthly" else 0.01
    rate = F.when(raw.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(F.lit(floor), raw))
    grid = df.select(*SCN_KEYS, "segment", "option_code", "tenor_days", rate.alias("rate"))
    if mode == "flat":
        cell = Window.partitionBy("scenario_id", "currency", "segment", "option_code", "tenor_days")
        first_rate = F.min_by("rate", "report_dt").over(cell)
        grid = grid.withColumn("rate", first_rate)
    w0 = Window.partitionBy(*SCN_KEYS, "segment", "tenor_days")
    r0s0 = F.max(F.when(F.col("option_code") == 0, F.col("rate"))).over(w0)
    if mode == "monthly":
        grid = grid.withColumn("rate", F.when(F.col("option_code") == 1, r0s0).otherwise(F.col("rate")))
    else:
        grid = grid.withColumn("rate", F.when(F.col("option_code") == 1, F.lit(0.01)).otherwise(F.col("rate")))
    return grid


def cell_terms_from_scenario(long: DataFrame) -> DataFrame:
    """Cell-level margins and spreads taken from a scenario's own parameters:
    the tenor's margin, the segment's spread (priv, vip) and the option's
    spread, per scenario, currency and month.  A scenario's spreads are
    added to the rate and cell terms are taken off it, so their sign turns."""
    wide = scenario_wide(long)
    cells = F.array(*[
        F.struct(F.lit(s).alias("segment"), F.lit(o).alias("option_code"))
        for s in SEGMENTS for o in OPTIONS
    ])
    tenors = F.array(*[F.struct(F.lit(t).alias("tenor_days"), F.col(f"margin_{t}d").alias("margin")) for t in TENOR_DAYS])
    df = wide.select("*", F.inline(cells)).select("*", F.inline(tenors))
    seg = F.when(F.col("segment") == "priv", F.col("spread_priv")).when(F.col("segment") == "vip", F.col("spread_vip")).otherwise(F.lit(0.0))
    return df.select(
        *SCN_KEYS, "segment", "option_code", "tenor_days", "margin",
        (-seg).alias("segment_spread"), (-_option_spread(F.col("option_code"))).alias("option_spread"),
    )


def extend_scenario(history: DataFrame, keys, origin, horizon: int, value_col: str = "ftp",
                    default: float = 0.01) -> DataFrame:
    """Extend a monthly history over a horizon.

    Per series: one row per month-end from its first month to origin +
    horizon; the value is the month's own, else the latest earlier one, else
    ``default``.  ``carried`` marks rows without an own value.
    """
    origin = as_date(origin)
    hist = history.where(F.col("report_dt") <= F.lit(origin))
    end = F.last_day(F.add_months(F.lit(origin), int(horizon)))
    starts = hist.groupBy(*keys).agg(F.min("report_dt").alias("_first"))
    months = starts.select(
        *keys,
        F.explode(F.sequence(month_index("_first"), month_index(end))).alias("_m"),
    )
    months = months.withColumn(
        "report_dt", F.last_day(F.make_date((F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"), F.lit(1)))
    ).drop("_m")
    own = hist.select(*keys, "report_dt", F.col(value_col).alias("_own"))
    w = Window.partitionBy(*keys).orderBy("report_dt").rowsBetween(Window.unboundedPreceding, 0)
    return (
        months.join(own, list(keys) + ["report_dt"], "left")
        .withColumn(value_col, F.coalesce(F.last("_own", ignorenulls=True).over(w), F.lit(default)))
        .withColumn("carried", F.col("_own").isNull())
        .drop("_own")
    )


def months_ahead(origins: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``months_ahead`` (1 = first forecast month) from scenario origins."""
    o = origins.select("scenario_id", "currency", "origin_dt")
    return df.join(o, ["scenario_id", "currency"]).withColumn(
        "months_ahead", (month_index("report_dt") - month_index("origin_dt")).cast("int")
    ).drop("origin_dt")


def rebase_to_curve(grid: DataFrame, old_curve: DataFrame, new_curve: DataFrame,
                    keys=("currency", "months_ahead"), default: float = 0.01) -> DataFrame:
    """Re-price rates by new ftp / old ftp of their month and tenor.

    Null rate, null curve values or a zero old value give ``default``.
    Rows without both curves are dropped (the shorter horizon wins).
    """
    k = list(keys) + ["tenor_days"]
    old = old_curve.select(*k, F.col("ftp").alias("_old"))
    new = new_curve.select(*k, F.col("ftp").alias("_new"))
    out = grid.join(old, k).join(new, k)
    ratio = safe_div(F.col("_new"), F.col("_old"))
    rate_new = F.coalesce(F.col("rate") * ratio, F.lit(default))
    return out.withColumn("rate_new", rate_new).drop("_old", "_new")


def shock_shift(seed: int, shock_no, segment, option_code, low: float = -2.0, high: float = 2.0):
    """A uniform draw on [low, high] that is a pure function of its inputs.

    xxhash64 of (seed, scenario number, segment, option) is portable across
    runs, partitionings and clusters; option 1 (r0s1) is not shocked.
    """
    h = F.xxhash64(F.lit(int(seed)), shock_no, segment, option_code)
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    shift = F.lit(low) + u * (high - low)
    return F.when(option_code == 1, F.lit(0.0)).otherwise(shift)


def shock_scenarios(grid: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """``n`` what-if scenarios: one drawn shift per (scenario number,
    segment, option) added to every tenor and month of the base grid, with no
    floor afterwards.  Each base row is repeated ``n`` times by a generator."""
    out = grid.select("*", F.explode(F.sequence(F.lit(1), F.lit(int(n)))).alias("shock_no"))
    shift = shock_shift(seed, F.col("shock_no"), F.col("segment"), F.col("option_code"))
    return out.withColumn("shift", shift).withColumn("rate", F.col("rate") + F.col("shift"))


def scenario_diff(base: DataFrame, other: DataFrame, keys=("currency", "param", "months_ahead")) -> DataFrame:
    """Other - base per parameter and month; keep the parameters that differ
    (both values present, non-zero difference) in every matched month."""
    k = list(keys)
    b = base.select(*k, F.col("value").alias("base"))
    o = other.select(*k, F.col("value").alias("other"))
    j = b.join(o, k).withColumn("diff", F.col("other") - F.col("base"))
    ok = F.coalesce(F.col("diff") != 0, F.lit(False))
    w = Window.partitionBy(*k[:-1])
    return j.withColumn("_all", F.min(ok.cast("int")).over(w)).where(F.col("_all") == 1).drop("_all")


# ---------------------------------------------------------------- blends

def inflow_shares(cells: DataFrame, segment_map=None) -> DataFrame:
    """Tenor shares, option shares and segment weights from inflow per cell.

    ``cells``: (report_dt, segment, option_code, tenor_days, inflow), summed
    over books.  ``segment_map`` renames inflow segments to rate segments and
    drops unmapped ones (by default vip borrows svip's shares).
    """
    segment_map = segment_map or {"mass": "mass", "priv": "priv", "svip": "vip"}
    m = F.create_map(*[x for k, v in segment_map.items() for x in (F.lit(k), F.lit(v))])
    c = cells.withColumn("segment", F.try_element_at(m, F.col("segment"))).where(F.col("segment").isNotNull())
    c = c.groupBy("report_dt", "segment", "option_code", "tenor_days").agg(F.sum("inflow").alias("inflow"))
    w_opt = Window.partitionBy("report_dt", "segment", "option_code")
    w_seg = Window.partitionBy("report_dt", "segment")
    opt_inflow = F.sum("inflow").over(w_opt)
    seg_inflow = F.sum("inflow").over(w_seg)
    return c.select(
        "report_dt",
        "segment",
        "option_code",
        "tenor_days",
        safe_div(F.col("inflow"), opt_inflow).alias("tenor_share"),
        safe_div(opt_inflow, seg_inflow).alias("option_share"),
        seg_inflow.alias("segment_weight"),
    )


def attach_shares(grid: DataFrame, origins: DataFrame, shares: DataFrame) -> DataFrame:
    """Join each grid row to the inflow shares of its scenario's origin month.

    Shares are bounded (months x 72 cells), so they are broadcast.  Missing
    shares count as 0.
    """
    o = origins.select("scenario_id", "currency", "origin_dt")
    s = shares.withColumnRenamed("report_dt", "origin_dt")
    g = grid.join(o, ["scenario_id", "currency"])
    j = g.join(F.broadcast(s), ["origin_dt", "segment", "option_code", "tenor_days"], "left")
    return j.withColumn("tenor_share", F.coalesce("tenor_share", F.lit(0.0))).withColumn(
        "option_share", F.coalesce("option_share", F.lit(0.0))
    ).withColumn("segment_weight", F.coalesce("segment_weight", F.lit(0.0)))


def blend_rates(with_shares: DataFrame) -> DataFrame:
    """Blend rates over tenors, then options, then segments.

    Levels: ``tenor`` (per segment and option: sum of tenor share x rate),
    ``option`` (per segment: sum of option share x tenor level) and ``total``
    (sum of segment weight x option level / sum of weights).
    """
    per_opt = with_shares.groupBy(*SCN_KEYS, "segment", "option_code").agg(
        F.sum(F.col("tenor_share") * F.col("rate")).alias("rate"),
        F.max("option_share").alias("option_share"),
        F.max("segment_weight").alias("segment_weight"),
    )
    per_seg = per_opt.groupBy(*SCN_KEYS, "segment").agg(
        F.sum(F.col("option_share") * F.col("rate")).alias("rate"),
        F.max("segment_weight").alias("segment_weight"),
    )
    total = per_seg.groupBy(*SCN_KEYS).agg(
        safe_div(F.sum(F.col("segment_weight") * F.col("rate")), F.sum("segment_weight")).alias("rate")
    )
    null_s = F.lit(None).cast("string")
    null_i = F.lit(None).cast("int")
    return (
        per_opt.select(*SCN_KEYS, F.lit("tenor").alias("level"), "segment", "option_code", "rate")
        .unionByName(per_seg.select(*SCN_KEYS, F.lit("option").alias("level"), "segment", null_i.alias("option_code"), "rate"))
        .unionByName(total.select(*SCN_KEYS, F.lit("total").alias("level"), null_s.alias("segment"), null_i.alias("option_code"), "rate"))
    )


def _segment_rank(c):
    return F.when(c == "mass", 0).when(c == "priv", 1).when(c == "vip", 2)


def best_rates(grid: DataFrame) -> DataFrame:
    """Highest rate per option, per segment and overall in one rollup pass.

    ``available`` (segment level only) also counts every lower segment's
    offers (mass < priv < vip): a running maximum over the segment order.
    """
    keys = list(SCN_KEYS)
    sets = [keys + ["segment", "option_code"], keys + ["segment"], keys]
    r = grid.groupingSets(sets, *keys, "segment", "option_code").agg(
        F.max("rate").alias("max_rate"),
        F.grouping("segment").alias("_gs"),
        F.grouping("option_code").alias("_go"),
    )
    level = F.when(F.col("_go") == 0, "option").when(F.col("_gs") == 0, "segment").otherwise("all")
    r = r.withColumn("level", level)
    w = Window.partitionBy(*SCN_KEYS, "level").orderBy(_segment_rank(F.col("segment"))).rowsBetween(
        Window.unboundedPreceding, 0
    )
    available = F.when(F.col("level") == "segment", F.max("max_rate").over(w))
    return r.withColumn("available", available).select(
        *SCN_KEYS, "level", "segment", "option_code", "max_rate", "available"
    )


def blend_ftp(curve: DataFrame, shares_by_scenario: DataFrame) -> DataFrame:
    """Sum over options and tenors of option share x tenor share x ftp, per segment.

    ``shares_by_scenario``: (scenario_id, currency, report_dt, segment,
    option_code, tenor_days, tenor_share, option_share) for every cell.
    """
    j = shares_by_scenario.join(curve.select(*SCN_KEYS, "tenor_days", "ftp"), list(SCN_KEYS) + ["tenor_days"], "left")
    return j.groupBy(*SCN_KEYS, "segment").agg(
        F.sum(F.col("option_share") * F.col("tenor_share") * F.col("ftp")).alias("ftp")
    )


def best_blended_rate(with_shares: DataFrame) -> DataFrame:
    """Per tenor the option-share-weighted mean rate, then the best tenor.

    w = option share x tenor share; tenors whose weights sum to 0 are
    skipped; the result is null if every tenor is skipped.
    """
    wgt = F.col("option_share") * F.col("tenor_share")
    per_tenor = with_shares.groupBy(*SCN_KEYS, "segment", "tenor_days").agg(
        F.sum(wgt * F.col("rate")).alias("_num"), F.sum(wgt).alias("_den")
    ).withColumn("_mean", F.when(F.col("_den") != 0, F.col("_num") / F.col("_den")))
    return per_tenor.groupBy(*SCN_KEYS, "segment").agg(F.max("_mean").alias("best"))


def savings_drivers(grid: DataFrame, drivers: DataFrame) -> DataFrame:
    """Savings-balance drivers per scenario, month and segment.

    deposit = best option-0 rate of the segment; short = best rate at 90 or
    180 days; long_best = best rate available to the segment (own and lower
    segments) at 365 days or more.  deposit_spread = (deposit - competitor) /
    competitor; savings_spread = (savings - short) / short.
    """
    per_seg = grid.groupBy(*SCN_KEYS, "segment").agg(
        F.max(F.when(F.col("option_code") == 0, F.col("rate"))).alias("deposit"),
        F.max(F.when(F.col("tenor_days").isin(90, 180), F.col("rate"))).alias("short"),
        F.max(F.when(F.col("tenor_days") >= 365, F.col("rate"))).alias("_long_own"),
    )
    w = Window.partitionBy(*SCN_KEYS).orderBy(_segment_rank(F.col("segment"))).rowsBetween(
        Window.unboundedPreceding, 0
    )
    per_seg = per_seg.withColumn("long_best", F.max("_long_own").over(w))
    d = drivers.select(*SCN_KEYS, "competitor_rate", "savings_rate")
    j = per_seg.join(d, list(SCN_KEYS), "left")
    return j.select(
        *SCN_KEYS,
        "segment",
        safe_div(F.col("deposit") - F.col("competitor_rate"), F.col("competitor_rate")).alias("deposit_spread"),
        safe_div(F.col("savings_rate") - F.col("short"), F.col("short")).alias("savings_spread"),
        "long_best",
    )


# Inflow sub-segments that are one rate segment.
MERGED_SEGMENTS = {"svip": "vip", "bvip": "vip"}


def allocate_inflow(option_shares: DataFrame, tenor_shares: DataFrame, keys) -> DataFrame:
    """Split segment inflow into cells.

    ``option_shares``: (keys..., segment, option_code, total, share), the
    segment's inflow beside each option's share of it; svip and bvip are added
    into vip.  ``tenor_shares``: (keys..., segment, option_code, tenor_days,
    share) on the merged segments.
    """
    m = F.create_map(*[x for k, v in MERGED_SEGMENTS.items() for x in (F.lit(k), F.lit(v))])
    cell = [*keys, "segment", "option_code"]
    amounts = option_shares.withColumn("segment", F.coalesce(F.try_element_at(m, F.col("segment")), F.col("segment"))).groupBy(
        *cell
    ).agg(F.sum(F.col("total") * F.col("share")).alias("amount"))
    return amounts.join(tenor_shares.select(*cell, "tenor_days", "share"), cell).select(
        *cell, "tenor_days", (F.col("amount") * F.col("share")).alias("inflow")
    )
