"""Cohort roll-forward: this month's cohort table and small parameter tables
give next month's.

A *run* is one (scenario, currency) with its own origin and horizon; runs
are a key column, so any number of scenarios roll forward in the same Spark
jobs and the number of jobs depends on the number of months only.  Each
month is one table transform of the state:

* cohorts closing this month leave (``closed``) and the renewing part of
  those with one segment, option and term opens one renewed cohort of the
  same term at the offered rate;
* the other cohorts run off at their fitted piecewise rate and earn
  interest; renewed cohorts do not run off;
* new business opens a cohort per cell at the offered rate;
* a large outflow is partly recaptured into new business, and the first
  month's new business can be calibrated to a target balance.

What opens in a month is thus a few rows per run, however many cohorts it
comes from: runs that share a book differ in little but its old cohorts.

The month's rows are written to the reliable checkpoint folder before the
next month starts, so the plan never grows with the horizon and a lost
executor costs one month, not the run.  Every parameter table joined in a
step (rates, run-off lines, renewal ratios, the new-business plan) is
bounded by runs x months x cells and is broadcast; the cohort state itself
is never shuffled by the step.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcast.functions.codes import bucket_tenor, floor_tenor, tenor_days_to_months
from fundcast.functions.dates import add_months_py, month_index
from fundcast.operators import runoff as RO
from fundcast.session import cut_lineage
from fundcast.sources.cohorts import last_priced

RUN = ("scenario_id", "currency")
SEGMENT_NAME = {0: "mass", 1: "priv", 2: "vip"}
INFLOW_SEGMENT_CODE = {"mass": 0, "priv": 1, "svip": 2, "bvip": 2}
STATE = (
    "scenario_id", "currency", "origin_dt", "horizon_months", "cohort_id", "segment_code", "option_code",
    "size_bucket", "period", "open_month", "close_month", "rate", "balance", "principal", "renewal_count",
    "renewable_share", "irregular", "incentive_lag", "age", "kind",
)
FLOW_CELL = ("segment_code", "option_code", "tenor_days")
LOG = logging.getLogger(__name__)
# Outflow recapture: when a run's monthly run-off is below the limit, this
# share of it comes back as new business.  The limit suits a bank's whole book;
# pass one for smaller books.
RECAPTURE_LIMIT = -2e10
RECAPTURE_SHARE = 0.95
# Rate given to a renewal when the renewable share is negligible.
FALLBACK_RATE = 0.01


def _segment_name(code) -> F.Column:
    m = F.create_map(*[x for k, v in SEGMENT_NAME.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, code.cast("int"))


def _month_end(origin, m) -> F.Column:
    return F.last_day(F.add_months(origin, m))


def origins_of(runs: DataFrame) -> list:
    """Distinct origin dates of the runs (a handful of values)."""
    return sorted(r[0] for r in runs.select("origin_dt").distinct().collect())


def start_state(cohorts: DataFrame, runs: DataFrame) -> DataFrame:
    """Live cohorts at each run's origin, in the run's currency.

    ``cohorts``: clean cohort rows with run-off features (``incentive``) and
    the irregular flag at their own month.  ``runs``: (scenario_id,
    currency, origin_dt, horizon_months), a small table that is broadcast.
    """
    live = cohorts.where(
        (month_index("close_month") > month_index("report_dt")) & (F.col("balance") > 0)
    ).withColumn("close_month", F.least(F.col("close_month"), F.lit("2050-01-31").cast("date")))
    joined = live.join(
        F.broadcast(runs.select(*RUN, "origin_dt", "horizon_months")),
        (live["report_dt"] == F.col("origin_dt")) & (live["currency"] == runs["currency"]),
    ).drop(live["currency"])
    return joined.select(
        "scenario_id", "currency", "origin_dt", "horizon_months",
        F.concat_ws("|", "book_id", "cohort_name").alias("cohort_id"),
        "segment_code", F.coalesce("option_code", F.lit(0)).alias("option_code"), "size_bucket", "period",
        # the month whose transfer price pays for the cohort
        last_priced().alias("open_month"), "close_month", "rate", "balance",
        F.coalesce("principal", "balance").alias("principal"),
        F.coalesce("renewal_count", F.lit(0.0)).alias("renewal_count"),
        F.coalesce("renewable_share", F.lit(1.0)).alias("renewable_share"),
        F.coalesce("irregular", F.lit(False)).alias("irregular"),
        F.col("incentive").alias("incentive_lag"),
        "age", F.lit("old").alias("kind"),
    )


def origin_rows(state: DataFrame) -> DataFrame:
    """The origin month as flow rows: balances only."""
    return state.select(
        *RUN, "origin_dt", F.col("origin_dt").alias("report_dt"), F.lit(0).alias("months_ahead"),
        "segment_code", "option_code", bucket_tenor(F.col("period") - 1).alias("tenor_days"),
        "balance", *[F.lit(0.0).alias(c) for c in ("new", "renewal", "closed", "early_withdrawal", "operations", "interest")],
    )


def renewal_ratios(history: DataFrame, origins) -> DataFrame:
    """Share of maturing balance that renewed, per origin, segment and option,
    from the labelled last rows before each close month up to the origin."""
    rows = history.where(F.col("renewed_amount").isNotNull() & (F.col("balance") > 0)).select(
        "segment_code", F.coalesce("option_code", F.lit(0)).alias("option_code"), "renewed_amount", "balance",
        F.explode(F.filter(F.array(*[F.lit(o) for o in origins]), lambda o: o >= F.col("report_dt"))).alias("origin_dt"),
    )
    return rows.groupBy("origin_dt", "segment_code", "option_code").agg(
        F.least(F.greatest(F.try_divide(F.sum("renewed_amount"), F.sum("balance")), F.lit(0.0)), F.lit(1.0)).alias("renew_ratio")
    )


def size_mix(snapshots: DataFrame, origins, window: int = 6) -> DataFrame:
    """Share of each size bucket in what a segment and option opened in the
    ``window`` months before an origin; equal shares where that was nothing."""
    cell = ["origin_dt", "segment_code", "option_code"]
    opened = snapshots.where(F.col("report_dt").isin(*origins)).where(
        month_index("open_month") >= month_index("report_dt") - window
    ).groupBy(F.col("report_dt").alias("origin_dt"), "segment_code", "option_code", "size_bucket").agg(
        F.sum("initial_balance").alias("_b")
    )
    cells = snapshots.sparkSession.range(1).select(F.explode(F.array(*[F.lit(o) for o in origins])).alias("origin_dt"))
    for name, values in (("segment_code", SEGMENT_NAME), ("option_code", range(4)), ("size_bucket", range(1, 6))):
        cells = cells.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))
    amount = F.coalesce(F.col("_b"), F.lit(0.0))
    total = F.sum(amount).over(Window.partitionBy(*cell))
    return cells.join(opened, [*cell, "size_bucket"], "left").select(
        *cell, "size_bucket", F.when(total > 0, amount / total).otherwise(F.lit(0.2)).alias("size_share")
    )


def _opened_anew() -> F.Column:
    """Whether a cohort began with new money and not with a renewal."""
    return F.coalesce(F.col("renewal_count"), F.lit(0.0)) < 1


def reacting_plan(forecast: DataFrame, cells: DataFrame, snapshots: DataFrame, runs: DataFrame, origins,
                  months: int = 12) -> DataFrame:
    """New business per run, month, cell and size bucket from an inflow forecast.

    ``forecast``: (scenario_id, currency, report_dt, segment, option_code,
    tenor_days, inflow).  The book holds a part of the business that the
    inflow describes: the balance of rouble cohorts that opened anew over all
    inflow in the ``months`` months up to the origin.  Renewed cohorts are no
    new business; the roll-forward renews them itself.
    """
    def in_time(origin: str) -> F.Column:
        return month_index("report_dt").between(month_index(origin) - months + 1, month_index(origin))

    ends = F.explode(F.array(*[F.lit(o) for o in origins])).alias("origin_dt")
    inflow = cells.select("report_dt", "inflow", ends).where(in_time("origin_dt")).groupBy("origin_dt").agg(F.sum("inflow").alias("_inflow"))
    new = snapshots.where(_opened_anew()).where(
        (F.col("currency") == "RUB") & (F.col("balance") > 0) & (F.col("open_month") == F.last_day("report_dt"))
    )
    opened = new.select("report_dt", "balance", ends).where(in_time("origin_dt")).groupBy("origin_dt").agg(F.sum("balance").alias("_opened"))
    part = inflow.join(opened, ["origin_dt"]).select("origin_dt", F.try_divide("_opened", "_inflow").alias("_part"))
    code = F.create_map(*[x for k, v in SEGMENT_NAME.items() for x in (F.lit(v), F.lit(k))])
    return forecast.where(F.col("inflow") > 0).withColumn("segment_code", F.try_element_at(code, F.col("segment"))).join(
        runs.select(*RUN, "origin_dt"), list(RUN)
    ).join(part, ["origin_dt"]).join(size_mix(snapshots, origins), ["origin_dt", "segment_code", "option_code"]).select(
        *RUN, "report_dt", "segment_code", "option_code", "tenor_days", "size_bucket",
        (F.col("inflow") * F.col("_part") * F.col("size_share")).alias("amount"),
    ).where(F.col("amount") > 0)


def new_business_plan(cells: DataFrame, snapshots: DataFrame, origins, months: int = 3, window: int = 6) -> DataFrame:
    """Monthly new business per origin, currency, cell and size bucket.

    The level is what the book's own cohorts opened anew a month in each
    currency, over the ``months`` months up to the origin.  It is divided among cells
    as the inflow of those months was, and over size buckets by the shares
    of initial balance among cohorts opened in the ``window`` months before
    the origin, equal shares where there were none.
    """
    seg = F.create_map(*[x for k, v in INFLOW_SEGMENT_CODE.items() for x in (F.lit(k), F.lit(v))])
    c = cells.select(
        F.try_element_at(seg, F.col("segment")).alias("segment_code"), "option_code", "tenor_days", "inflow",
        F.explode(F.filter(
            F.array(*[F.lit(o) for o in origins]),
            lambda o: (F.col("report_dt") <= o) & (month_index("report_dt") > month_index(o) - months),
        )).alias("origin_dt"),
    ).where(F.col("segment_code").isNotNull())
    inflow = c.groupBy("origin_dt", "segment_code", "option_code", "tenor_days").agg(
        (F.sum("inflow") / float(months)).alias("inflow")
    )
    level = snapshots.where(_opened_anew()).where(F.col("report_dt").isin(*origins)).where(
        month_index("open_month") > month_index("report_dt") - months
    ).groupBy(F.col("report_dt").alias("origin_dt"), "currency").agg((F.sum("initial_balance") / float(months)).alias("_level"))
    total = inflow.groupBy("origin_dt").agg(F.sum("inflow").alias("_inflow"))
    mix = size_mix(snapshots, origins, window)
    return inflow.join(mix, ["origin_dt", "segment_code", "option_code"]).join(total, "origin_dt").join(level, "origin_dt").select(
        "origin_dt", "currency", "segment_code", "option_code", "tenor_days", "size_bucket",
        (F.col("_level") * F.try_divide("inflow", "_inflow") * F.col("size_share")).alias("amount"),
    ).where(F.col("amount") > 0)


def _flows(rows: DataFrame) -> DataFrame:
    z = F.lit(0.0)
    cur = F.col("kind") != "closing"
    return rows.groupBy(*RUN, "origin_dt", "report_dt", "months_ahead", *FLOW_CELL).agg(
        F.sum(F.when(cur, F.col("balance")).otherwise(z)).alias("balance"),
        F.sum(F.when(F.col("kind") == "new", F.col("balance")).otherwise(z)).alias("new"),
        F.sum(F.when(F.col("kind") == "renewed", F.col("balance")).otherwise(z)).alias("renewal"),
        F.sum(F.when(F.col("kind") == "closing", F.col("closed")).otherwise(z)).alias("closed"),
        F.sum(F.when(F.col("option_code") == 0, F.col("runoff")).otherwise(z)).alias("early_withdrawal"),
        F.sum(F.when(F.col("option_code") != 0, F.col("runoff")).otherwise(z)).alias("operations"),
        F.sum(F.coalesce(F.col("interest"), z)).alias("interest"),
    )


def priced_balances(rows: DataFrame) -> DataFrame:
    """Balance and client rate of a month's cohorts by the month and tenor of
    the transfer price that they were given."""
    held = rows.where((F.col("kind") != "closing") & (F.col("balance") > 0)).withColumn(
        "tenor_days", F.coalesce(floor_tenor(F.col("period") - 1), F.lit(90))
    )
    return held.groupBy(*RUN, "report_dt", F.last_day("open_month").alias("price_month"), "option_code", "tenor_days").agg(
        F.sum("balance").alias("balance"), F.sum(F.col("balance") * F.col("rate")).alias("rate_sum")
    )


def step(state: DataFrame, m: int, grid: DataFrame, params: DataFrame, ratios: DataFrame,
         plan: DataFrame, targets: DataFrame | None = None, recapture_limit: float = RECAPTURE_LIMIT) -> DataFrame:
    """All rows of forecast month ``m`` (1-based) for every run.

    ``grid``: (scenario_id, currency, report_dt, segment, option_code,
    tenor_days, rate).  ``params``: run-off lines keyed by origin, segment
    and option.  ``ratios``: renewal ratios.  ``plan``: new business per
    cell and size bucket, by origin and currency or by run and month.  ``targets``: optional (scenario_id,
    currency, target_balance) for the first month.  The result carries
    ``kind`` (old, renewed, new, closing) and the month's flow columns.
    """
    t = _month_end(F.col("origin_dt"), F.lit(m))
    s = state.where(F.col("horizon_months") >= m).withColumn("report_dt", t).withColumn(
        "months_ahead", F.lit(m)
    ).withColumn("segment", _segment_name(F.col("segment_code")))
    keys = [*RUN, "report_dt", "segment", "option_code"]
    market = grid.where(F.col("tenor_days") < 1095).groupBy(*keys).agg(
        F.max("rate").alias("market_best"), F.avg("rate").alias("market_mean")
    )
    rates = grid.select(*keys, "tenor_days", F.col("rate").alias("offered"))
    closing_now = month_index("close_month") == month_index("report_dt")

    # cohorts that mature this month: they leave, part of them renews
    mature = s.where(closing_now).join(F.broadcast(ratios), ["origin_dt", "segment_code", "option_code"], "left")
    renew_amt = F.col("balance") * F.coalesce(F.col("renew_ratio"), F.lit(0.0))
    mature = mature.withColumn("_renew", renew_amt)
    closing = mature.select(
        *STATE, "report_dt", "months_ahead", F.lit("closing").alias("_k"),
        (-(F.col("balance") - F.col("_renew"))).alias("closed"),
        F.lit(0.0).alias("runoff"), F.lit(0.0).alias("interest"),
    ).drop("kind").withColumnRenamed("_k", "kind")
    term = F.when(F.col("period").isNull() | (F.col("period") < 2), F.lit(12)).otherwise(F.col("period") - 1)
    terms = [*RUN, "origin_dt", "horizon_months", "report_dt", "months_ahead", "segment", "segment_code", "option_code"]
    renewed = mature.where(F.col("_renew") > 0).groupBy(
        *terms, term.alias("_term"), (F.col("renewable_share") > 0.01).alias("_offered")
    ).agg(F.sum("_renew").alias("balance")).withColumn(
        "tenor_days", F.coalesce(floor_tenor(F.col("_term")), F.lit(90))
    ).join(F.broadcast(rates), [*keys, "tenor_days"], "left").select(
        *RUN, "origin_dt", "horizon_months",
        F.concat_ws("|", F.lit("renewed"), "segment_code", "option_code", "_term", "_offered",
                    F.date_format("report_dt", "yyyy-MM")).alias("cohort_id"),
        "segment_code", "option_code", F.lit(None).cast("int").alias("size_bucket"), (F.col("_term") + 1).cast("int").alias("period"),
        F.col("report_dt").alias("open_month"), _month_end(F.col("report_dt"), F.col("_term")).alias("close_month"),
        F.when(F.col("_offered"), F.coalesce(F.col("offered"), F.lit(FALLBACK_RATE))).otherwise(F.lit(FALLBACK_RATE)).alias("rate"),
        "balance", F.col("balance").alias("principal"),
        F.lit(1.0).alias("renewal_count"), F.col("_offered").cast("double").alias("renewable_share"),
        F.lit(True).alias("irregular"), F.lit(None).cast("double").alias("incentive_lag"), F.lit(1).alias("age"),
        F.lit("renewed").alias("kind"), "report_dt", "months_ahead",
        F.lit(None).cast("double").alias("closed"), F.lit(0.0).alias("runoff"), F.lit(0.0).alias("interest"),
    )

    # the others age by a month: run-off, interest, new balance
    live = s.where(~closing_now).join(F.broadcast(market), keys, "left").withColumn(
        # as fitted: options with withdrawal compete with the blended rate
        "incentive",
        F.col("rate") - F.when(F.col("option_code").isin(1, 3), F.col("market_mean")).otherwise(F.col("market_best")),
    ).withColumn("age", F.col("age") + 1).withColumn(
        "months_left", (F.col("period") + 2 - F.col("age")).cast("double")
    ).withColumn("elapsed_share", RO.elapsed_share())
    scored = RO.score_runoff(live, params, group=("origin_dt", "segment_code", "option_code"))
    r = F.col("runoff_pred")
    runoff = F.col("principal") * r
    base = F.when(r < 0, F.col("balance") + runoff).otherwise(F.col("balance"))
    interest = base * F.col("rate") / 1200.0
    aged = scored.withColumn("runoff", runoff).withColumn("interest", interest).withColumn(
        "_nb", F.col("balance") + F.col("runoff") + F.col("interest")
    )
    # a cohort cannot run below zero: what it had left is its run-off
    aged = aged.withColumn("runoff", F.when(F.col("_nb") < 0, -(F.col("balance") + F.col("interest"))).otherwise(F.col("runoff")))
    aged = aged.select(
        *[c for c in STATE if c not in ("balance", "principal", "incentive_lag")],
        F.greatest(F.col("_nb"), F.lit(0.0)).alias("balance"),
        (F.col("principal") + F.col("runoff")).alias("principal"),
        F.col("incentive").alias("incentive_lag"),
        "report_dt", "months_ahead", F.lit(None).cast("double").alias("closed"), "runoff", "interest",
    )
    # the month's rows and the totals that new business depends on all read them
    aged = cut_lineage(aged)

    # new business: the plan at this month's offered rates
    known = [c for c in (*RUN, "origin_dt", "report_dt") if c in plan.columns]
    runs = s.select(*RUN, "origin_dt", "horizon_months", "report_dt", "months_ahead").distinct()
    # the step treats cohorts of every size alike
    plan = plan.groupBy(*[c for c in plan.columns if c not in ("size_bucket", "amount")]).agg(F.sum("amount").alias("amount"))
    new = runs.join(plan, known).withColumn("segment", _segment_name(F.col("segment_code"))).join(
        F.broadcast(rates), [*keys, "tenor_days"], "left"
    ).withColumn("_term", tenor_days_to_months(F.col("tenor_days"))).select(
        *RUN, "origin_dt", "horizon_months",
        F.concat_ws("|", F.lit("new"), "segment_code", "option_code", "tenor_days",
                    F.date_format("report_dt", "yyyy-MM")).alias("cohort_id"),
        "segment_code", "option_code", F.lit(None).cast("int").alias("size_bucket"), (F.col("_term") + 1).cast("int").alias("period"),
        F.col("report_dt").alias("open_month"), _month_end(F.col("report_dt"), F.col("_term")).alias("close_month"),
        F.coalesce(F.col("offered"), F.lit(FALLBACK_RATE)).alias("rate"),
        F.col("amount").alias("balance"), F.col("amount").alias("principal"),
        F.lit(0.0).alias("renewal_count"), F.lit(1.0).alias("renewable_share"), F.lit(False).alias("irregular"),
        F.lit(None).cast("double").alias("incentive_lag"), F.lit(1).alias("age"), F.lit("new").alias("kind"),
        "report_dt", "months_ahead", F.lit(None).cast("double").alias("closed"), F.lit(0.0).alias("runoff"),
        F.lit(0.0).alias("interest"),
    )
    new = _recapture(new, aged, recapture_limit)
    if targets is not None and m == 1:
        new = _calibrate(new, aged.unionByName(renewed), targets)
    return aged.unionByName(renewed).unionByName(new).unionByName(closing)


def _recapture(new: DataFrame, aged: DataFrame, limit: float) -> DataFrame:
    """Add back a share of a monthly outflow beyond ``limit`` to new business, in
    proportion to each new cohort's balance.  Balance changes, principal
    does not."""
    out = aged.groupBy(*RUN).agg(F.sum("runoff").alias("_out"))
    tot = new.groupBy(*RUN).agg(F.sum("balance").alias("_new"))
    extra = F.when(F.col("_out") < limit, -F.col("_out") * RECAPTURE_SHARE * F.try_divide(F.col("balance"), F.col("_new")))
    return new.join(F.broadcast(out), list(RUN), "left").join(F.broadcast(tot), list(RUN), "left").withColumn(
        "balance", F.col("balance") + F.coalesce(extra, F.lit(0.0))
    ).drop("_out", "_new")


def _calibrate(new: DataFrame, others: DataFrame, targets: DataFrame) -> DataFrame:
    """Scale the first month's new business so that the run's total balance
    meets its target: factor (target - total + new) / new.  Runs with no
    target, or no new business, are left unscaled."""
    rest = others.groupBy(*RUN).agg(F.sum("balance").alias("_rest"))
    tot = new.groupBy(*RUN).agg(F.sum("balance").alias("_new"))
    f = F.try_divide(F.col("target_balance") - F.col("_rest"), F.col("_new"))
    return new.join(F.broadcast(rest), list(RUN), "left").join(F.broadcast(tot), list(RUN), "left").join(
        F.broadcast(targets), list(RUN), "left"
    ).withColumn(
        "balance", F.when(f.isNotNull() & (f > 0), F.col("balance") * f).otherwise(F.col("balance"))
    ).drop("_rest", "_new", "target_balance")


def project_portfolio(state: DataFrame, grid: DataFrame, params: DataFrame, ratios: DataFrame, plan: DataFrame,
                      horizon: int, targets: DataFrame | None = None, recapture_limit: float = RECAPTURE_LIMIT,
                      summary: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Roll the state forward ``horizon`` months; flows per run, month and cell,
    or what ``summary`` makes of each forecast month's cohorts.

    One checkpoint per month: the month's rows are materialised in the
    reliable checkpoint folder, the month's flows are aggregated from them,
    and the next state is read from them.
    """
    state = cut_lineage(state.select(*STATE))
    # a month's rows are the union of four branches of the state; without a
    # bound their partition count would triple every month
    parts = max(state.rdd.getNumPartitions(), state.sparkSession.sparkContext.defaultParallelism)
    flows = [] if summary else [origin_rows(state).groupBy(*RUN, "origin_dt", "report_dt", "months_ahead", *FLOW_CELL).agg(
        *[F.sum(c).alias(c) for c in ("balance", "new", "renewal", "closed", "early_withdrawal", "operations", "interest")]
    )]
    origins = origins_of(state)
    for m in range(1, int(horizon) + 1):
        started = time.time()
        # only this month's rates and plan take part
        due = F.col("report_dt").isin([add_months_py(o, m) for o in origins])
        month_plan = plan.where(due) if "report_dt" in plan.columns else plan
        rows = cut_lineage(step(state, m, grid.where(due), params, ratios, month_plan, targets, recapture_limit).withColumn(
            "tenor_days", bucket_tenor(F.col("period") - 1)
        ).coalesce(parts))
        if LOG.isEnabledFor(logging.DEBUG):
            LOG.debug("month %d rows by kind: %s", m, sorted(tuple(r) for r in rows.groupBy("kind").count().collect()))
        LOG.info("projected month %d in %.1fs", m, time.time() - started)
        flows.append((summary or _flows)(rows))
        # next month every surviving cohort is simply on the book
        state = rows.where((F.col("kind") != "closing") & (F.col("balance") > 0)).withColumn(
            "kind", F.lit("old")
        ).select(*STATE)
    out = flows[0]
    for f in flows[1:]:
        out = out.unionByName(f)
    return out
