"""Rate-scenario jobs: parsing, offered-rate grids, blends, shocks and tiers.

Scenarios are a key column throughout, so a hundred scenarios are one job
with a hundred times the rows, not a hundred jobs.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.functions.dates import as_date
from fundcast.functions.maths import sigmoid
from fundcast.operators import rates as R
from fundcast.operators.shares import migrate_tiers as migrate
from fundcast.operators.shares import unpack_tier_shares
from fundcast.plans.common import (
    DEFAULT_ORIGIN,
    cohorts,
    inflow_cells,
    scenario_heads,
    scenario_params,
)
from fundcast.session import results_dir
from fundcast.sources.scenarios import ingest_scenarios as parse_scenarios
from fundcast.sources.scenarios import write_scenarios
from fundcast.sources.tables import read_table


def ingest_scenarios(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse submitted scenarios into long monthly parameter rows.

    The parameter table (partitioned by scenario) and the quarantine of
    unreadable payloads are written to ``out_dir`` (by default a new folder
    among the session's results), and the parameter table is read back from there, so
    every later job starts from the published table.
    """
    long, rejected = parse_scenarios(read_table(spark, data_dir, "scenario_inputs"))
    out = (out_dir or f"{results_dir(spark)}/scenarios-{uuid4()}").rstrip("/")
    write_scenarios(long, rejected, out)
    return spark.read.schema(long.schema).parquet(f"{out}/scenario_params").select(
        "scenario_id", "currency", "param", "report_dt", "value"
    )


def rate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offered client rate per scenario, currency, month and cell (72 cells)."""
    return R.rate_grid(scenario_params(spark, data_dir))


def rate_grid_detailed(spark: SparkSession, data_dir: str, mode: str = "monthly") -> DataFrame:
    """Offered rates with cell-level margins and spreads, monthly or flat."""
    long = scenario_params(spark, data_dir)
    return R.rate_grid_detailed(long, R.cell_terms_from_scenario(long), mode=mode)


def _grid_ahead(spark, data_dir, scenario_id=None):
    grid = rate_grid(spark, data_dir)
    if scenario_id is not None:
        grid = grid.where(F.col("scenario_id") == scenario_id)
    return R.months_ahead(scenario_heads(spark, data_dir), grid)


def rebase_to_curve(spark: SparkSession, data_dir: str, base: str = "SC0001", target: str = "SC0002") -> DataFrame:
    """Re-price one scenario's offered rates to another scenario's curve by
    the ratio of new to old ftp per month ahead and tenor."""
    heads = scenario_heads(spark, data_dir)
    curve = R.months_ahead(heads, R.scenario_curve(scenario_params(spark, data_dir)))
    old = curve.where(F.col("scenario_id") == base)
    new = curve.where(F.col("scenario_id") == target)
    grid = _grid_ahead(spark, data_dir, base)
    out = R.rebase_to_curve(grid, old, new)
    return out.select("currency", "months_ahead", "segment", "option_code", "tenor_days", "rate", "rate_new")


def shock_scenarios(spark: SparkSession, data_dir: str, base: str = "SC0001", n: int = 100, seed: int = 0) -> DataFrame:
    """``n`` what-if grids around a base scenario, one drawn shift per
    segment and option (r0s1 unshocked), reproducible from the seed."""
    grid = rate_grid(spark, data_dir).where(F.col("scenario_id") == base)
    out = R.shock_scenarios(grid, n, seed)
    return out.select(
        F.col("shock_no").cast("int").alias("shock_no"),
        "currency", "report_dt", "segment", "option_code", "tenor_days", "shift", "rate",
    )


def scenario_diff(spark: SparkSession, data_dir: str, base: str = "SC0001", other: str = "SC0004") -> DataFrame:
    """Parameters that differ between two scenarios in every matched month."""
    long = R.months_ahead(scenario_heads(spark, data_dir), scenario_params(spark, data_dir))
    out = R.scenario_diff(
        long.where(F.col("scenario_id") == base), long.where(F.col("scenario_id") == other)
    )
    return out.select("currency", "param", "months_ahead", "base", "other", "diff")


def _shares_on_grid(spark, data_dir, grid):
    cells = inflow_cells(spark, data_dir).groupBy("report_dt", "segment", "option_code", "tenor_days").agg(
        F.sum("inflow").alias("inflow")
    )
    shares = R.inflow_shares(cells)
    return R.attach_shares(grid, scenario_heads(spark, data_dir), shares)


def blend_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offered rates blended by the origin month's inflow structure: over
    tenors per segment and option, over options per segment, and in total."""
    grid = rate_grid(spark, data_dir)
    return R.blend_rates(_shares_on_grid(spark, data_dir, grid))


def best_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest offered rate per option, segment and overall, with the best
    rate available to each segment from its own and lower segments' offers."""
    return R.best_rates(rate_grid(spark, data_dir))


def blend_ftp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer price blended by option and tenor shares, per segment."""
    long = scenario_params(spark, data_dir)
    grid = R.rate_grid(long)
    with_shares = _shares_on_grid(spark, data_dir, grid).drop("rate")
    return R.blend_ftp(R.scenario_curve(long), with_shares)


def best_blended_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment, the best over tenors of the option-weighted mean rate."""
    grid = rate_grid(spark, data_dir)
    return R.best_blended_rate(_shares_on_grid(spark, data_dir, grid))


def savings_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposit-versus-competitor and savings-versus-short-deposit spreads."""
    long = scenario_params(spark, data_dir)
    return R.savings_drivers(R.rate_grid(long), R.scenario_wide(long))


# Rate step between neighbouring balance tiers, per segment, used to build
# tier rates from the one-year transfer price.
TIER_RATE_STEP = {0: 0.1, 1: 0.5, 2: 1.15}


def tier_shares(spark: SparkSession, data_dir: str, month=DEFAULT_ORIGIN) -> DataFrame:
    """Packed balance-tier shares of each segment at a month, as rows."""
    snap = cohorts(spark, data_dir).where(F.col("report_dt") == F.lit(as_date(month)))
    return unpack_tier_shares(snap).select("segment_code", "tier_no", "tier", "share")


def migrate_tiers(spark: SparkSession, data_dir: str, origin=DEFAULT_ORIGIN, steps=None) -> DataFrame:
    """Tier shares per scenario and month after upward migration.

    Tier rates per scenario month are the one-year ftp plus a per-segment
    step for each tier above the first; the gap between neighbouring tiers
    drives how much balance moves up.
    """
    steps = steps or TIER_RATE_STEP
    start = tier_shares(spark, data_dir, origin).select("segment_code", "tier_no", "share")
    wide = R.scenario_wide(scenario_params(spark, data_dir)).select("scenario_id", "currency", "report_dt", "ftp_365d")
    step_of = F.create_map(*[x for k, v in steps.items() for x in (F.lit(k), F.lit(float(v)))])
    tiers = start.select("segment_code", "tier_no").distinct()
    rates = _tier_rates(wide, tiers, step_of, list(steps))
    out = migrate(start, rates, ["scenario_id", "currency", "report_dt"])
    return out.select("scenario_id", "currency", "report_dt", "segment_code", F.col("tier_no").cast("int"), "share")


def _tier_rates(wide: DataFrame, tiers: DataFrame, step_of, segments) -> DataFrame:
    # each scenario month is repeated per segment by a generator, then meets
    # that segment's few tiers in a broadcast equi-join
    per_segment = wide.select("*", F.explode(F.array(*[F.lit(int(s)) for s in segments])).alias("segment_code"))
    return per_segment.join(F.broadcast(tiers), ["segment_code"]).withColumn(
        "rate", F.col("ftp_365d") + F.try_element_at(step_of, F.col("segment_code")) * (F.col("tier_no") - 1)
    )


# Response of inflow to the gap between the own blended rate and the
# competitor rate, per segment: (a, b, low) below x = 1 and (a, b, c, d) from
# x = 1 on.
COMPETITOR_RESPONSE = {
    "mass": ((3.0, 7.0, 0.3), (3.0, 7.0, 3.0, 0.52785)),
    "priv": ((2.0, 4.0, 0.2), (2.0, 4.0, 4.0, 1.126)),
    "vip": ((1.9, 3.0, 0.1), (1.5, 3.0, 5.0, 1.9175)),
}


def competitor_factor(segment, x, response=COMPETITOR_RESPONSE) -> F.Column:
    """Inflow multiplier for a rate gap ``x``: max(low, 2 sigma(g)) below 1,
    c sigma(g) - d from 1 on, with g = sign(x) ((x/a)^2 + (x/b)^4)."""
    def g(a, b):
        return F.signum(x) * (F.pow(x / a, 2) + F.pow(x / b, 4))

    out = F.lit(None).cast("double")
    for seg, ((a1, b1, low), (a2, b2, c, d)) in response.items():
        below = F.greatest(F.lit(low), F.lit(2.0) * sigmoid(g(a1, b1)))
        above = F.lit(c) * sigmoid(g(a2, b2)) - F.lit(d)
        out = F.when(segment == seg, F.when(x < 1, below).otherwise(above)).otherwise(out)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(out)


def competitor_adjust(spark: SparkSession, data_dir: str, origin=DEFAULT_ORIGIN) -> DataFrame:
    """Scale an inflow forecast by the response to the competitor rate.

    The inflow to scale is each segment's last observed monthly inflow at
    the origin (vip = svip + bvip), held for every scenario month; x is the
    segment's option-level blended rate less the scenario's competitor rate.
    """
    origin = as_date(origin)
    seg_map = F.create_map(*[x for k, v in {"mass": "mass", "priv": "priv", "svip": "vip", "bvip": "vip"}.items() for x in (F.lit(k), F.lit(v))])
    monthly = inflow_cells(spark, data_dir).where(F.col("report_dt") <= F.lit(origin)).withColumn(
        "segment", F.try_element_at(seg_map, F.col("segment"))
    ).where(F.col("segment").isNotNull()).groupBy("segment", "report_dt").agg(F.sum("inflow").alias("inflow"))
    last = monthly.groupBy("segment").agg(F.max_by("inflow", "report_dt").alias("inflow"))
    blended = blend_rates(spark, data_dir).where(F.col("level") == "option").select(
        "scenario_id", "currency", "report_dt", "segment", F.col("rate").alias("own_rate")
    )
    comp = R.scenario_wide(scenario_params(spark, data_dir)).select(
        "scenario_id", "currency", "report_dt", "competitor_rate"
    )
    j = blended.join(comp, ["scenario_id", "currency", "report_dt"], "left").join(F.broadcast(last), ["segment"], "left")
    x = F.col("own_rate") - F.col("competitor_rate")
    factor = competitor_factor(F.col("segment"), x)
    return j.select(
        "scenario_id", "currency", "report_dt", "segment",
        x.alias("x"), factor.alias("factor"), (F.col("inflow") * factor).alias("adjusted"),
    )

