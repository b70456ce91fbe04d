"""Run-off models: cohort features, outlier trimming, the greedy threshold
regression, and scoring.

The threshold search fits, per segment and option, a regression of the
monthly run-off rate on the incentive, its lag and the elapsed share of the
term, and greedily adds up to two cuts on those columns or on months left.
The cuts form a grid: every region has its own intercept and slopes.

Each search round is one pass over the feature rows: every row is binned
by the candidate cuts of each column and Spark sums the Gram statistics per
(group, region, column, bin) with partial aggregation.  Running sums over
the bins then give both sides of every candidate cut, so the 49 x 4
candidates of a round cost one aggregate, not 196 refits.  Only the binned
sums (a few hundred rows per group) reach the NumPy solver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcast.functions.dates import month_index
from fundcast.session import cut_lineage
from fundcast.operators.regression import (
    centre,
    complete_rows,
    gram_columns,
    gram_sums,
    solve,
    unpack,
)

GROUP = ("segment_code", "option_code")
COHORT = ("book_id", "cohort_name")
REGRESSORS = ("incentive", "incentive_lag", "elapsed_share")
CUT_COLUMNS = ("incentive", "incentive_lag", "elapsed_share", "months_left")
# Candidate cuts: percentiles 2, 4, ..., 98 of each cut column.
CUT_PERCENTILES = tuple(p / 100.0 for p in range(2, 100, 2))
MARKET_TENORS = ("market_rate_1m", "market_rate_3m", "market_rate_6m", "market_rate_12m", "market_rate_24m")


def incentive(rate="rate") -> F.Column:
    """Cohort rate less the market rate it competes with: the blended market
    rate for options with withdrawal (1, 3), else the best of the 1..24-month
    rates."""
    best = F.greatest(*[F.col(c) for c in MARKET_TENORS])
    return F.when(F.col("option_code").isin(1, 3), F.col(rate) - F.col("market_rate")).otherwise(F.col(rate) - best)


def elapsed_share() -> F.Column:
    """Days from the first of the open month to the report date over the days
    between the firsts of the open and close months."""
    open_first = F.trunc("open_month", "month")
    close_first = F.trunc("close_month", "month")
    return F.try_divide(
        F.datediff("report_dt", open_first).cast("double"), F.datediff(close_first, open_first).cast("double")
    )


def cohort_features(cohorts: DataFrame, group=GROUP, cohort_key=COHORT) -> DataFrame:
    """Run-off features per cohort and month.

    incentive, its value on the cohort's row one month earlier
    (``incentive_lag``), months_left = period + 2 - age, elapsed_share, the
    curve slope (12-month less 3-month market rate, for terms over 6 months),
    the spread of the cohort rate to the 90th-percentile rate of its segment
    and option that month, and its share of that month's balance.

    The cohort window holds one cohort's months; the per-month percentile
    and total are small aggregates joined back by broadcast.
    """
    g = list(group)
    df = cohorts.withColumn("incentive", incentive()).withColumn(
        "months_left", (F.col("period") + 2 - F.col("age")).cast("int")
    ).withColumn("elapsed_share", elapsed_share()).withColumn(
        "curve_slope", F.when(F.col("period") > 6, F.col("market_rate_12m") - F.col("market_rate_3m"))
    )
    w = Window.partitionBy(*cohort_key).orderBy(month_index("report_dt")).rangeBetween(-1, -1)
    df = df.withColumn("incentive_lag", F.first("incentive").over(w))
    monthly = df.groupBy("report_dt", *g).agg(
        F.percentile_approx("rate", 0.9, 10000).alias("_p90"), F.sum("balance").alias("_month_balance")
    )
    return df.join(F.broadcast(monthly), ["report_dt", *g], "left").withColumn(
        "rate_spread_p90", F.col("rate") - F.col("_p90")
    ).withColumn("volume_share", F.try_divide(F.col("balance"), F.col("_month_balance"))).drop("_p90", "_month_balance")


def trim_outliers(features: DataFrame, group=GROUP, spreads=("incentive", "rate_spread_p90"),
                  min_contracts: int = 10, accuracy: int = 10000, cohort_key=COHORT) -> DataFrame:
    """Drop outlier rows, then cohorts that still hold an outlier.

    A row is an outlier if a spread is at or below its group's 1st or at or
    above its 99th percentile, or if its run-off rate is above 0 (options
    without top-up) or above 10 (options with top-up).  Rows with at most
    ``min_contracts`` contracts go first; cohorts with an outlier among the
    remaining rows are then dropped whole.  Percentiles are approximate
    (a mergeable sketch), so a hot group never has to sit in one task.
    """
    g = list(group)
    bounds = features.groupBy(*g).agg(*[
        F.percentile_approx(s, [0.01, 0.99], accuracy).alias(f"_q_{s}") for s in spreads
    ])
    j = features.join(F.broadcast(bounds), g, "left")
    cond = F.lit(False)
    for s in spreads:
        lo, hi = F.col(f"_q_{s}")[0], F.col(f"_q_{s}")[1]
        cond = cond | F.coalesce((F.col(s) <= lo) | (F.col(s) >= hi), F.lit(False))
    runoff_cap = F.when(F.col("option_code").isin(0, 1), F.lit(0.0)).otherwise(F.lit(10.0))
    cond = cond | F.coalesce(F.col("runoff_rate") > runoff_cap, F.lit(False))
    kept = j.where(F.col("contracts") > min_contracts).withColumn("_outlier", cond)
    dirty = F.max(F.col("_outlier").cast("int")).over(Window.partitionBy(*cohort_key))
    return kept.withColumn("_dirty", dirty).where(F.col("_dirty") == 0).drop(
        "_outlier", "_dirty", *[f"_q_{s}" for s in spreads]
    )


# ------------------------------------------------------------ threshold fit

def _region(state_cols: int) -> F.Column:
    """Region index of a row from the cuts chosen so far: bit i is set when
    the row is at or above cut i + 1."""
    region = F.lit(0)
    for i in range(1, state_cols + 1):
        col_name, value = F.col(f"cut{i}_col"), F.col(f"cut{i}_value")
        x = F.lit(None).cast("double")
        for c in CUT_COLUMNS:
            x = F.when(col_name == c, F.col(c).cast("double")).otherwise(x)
        above = F.coalesce(x >= value, F.lit(False)).cast("int")
        region = region + above * (1 << (i - 1))
    return region


def _at_or_below(column: str):
    """Predicate on a cut value: the cut is at or below the row's value."""
    return lambda cut: cut <= F.col(column)


def _best_cut_schema(group_types):
    return ", ".join(f"{c} {t}" for c, t in group_types) + ", cut_col string, cut_value double, r2 double, r2_before double"


def _search(pdf: pd.DataFrame, group, k: int, min_rows: int) -> pd.DataFrame:
    """Best single cut for one group from its binned Gram sums.

    For each column the bins are summed cumulatively, so the statistics of
    the rows below cut k are the running sum up to bin k - 1 and those above
    are the region total less that.  Sides with no rows add nothing; a side
    with rows that is rank deficient, or has fewer than ``min_rows`` rows,
    rules the candidate out.  Ties go to the earlier column, then the lower
    cut.
    """
    key = {c: pdf.iloc[0][c] for c in group}
    cuts = {c: list(pdf.iloc[0][f"cuts_{c}"]) for c in CUT_COLUMNS}
    cols = gram_columns(k)
    regions = sorted(pdf["region"].unique())
    first_col = pdf[pdf["cut_col"] == CUT_COLUMNS[0]]
    totals = {r: first_col.loc[first_col["region"] == r, cols].sum() for r in regions}
    g_all = sum(totals[r] for r in regions)
    sw = g_all["sw"]
    ybar = g_all["h_0"] / sw if sw else 0.0
    # total sum of squares of y about its weighted mean, over the whole group
    sst = g_all["yy"] - sw * ybar * ybar

    def side_sse(stats):
        if stats["n"] == 0:
            return 0.0
        if stats["n"] < min_rows:
            return None
        g, h, yy, _ = unpack(stats, k)
        return solve(g, h, yy)[1]

    sse_before = 0.0
    for r in regions:
        e = side_sse(totals[r])
        if e is None:
            sse_before = None
            break
        sse_before += e
    best = None
    for c in CUT_COLUMNS:
        sub = pdf[pdf["cut_col"] == c]
        ncut = len(cuts[c])
        # running sums per region over bins 0..ncut: below[k] = bins < k
        running = {}
        for r in regions:
            part = sub[sub["region"] == r].groupby("bin")[cols].sum().reindex(range(ncut + 1), fill_value=0.0)
            running[r] = part.cumsum()
        for ki in range(1, ncut + 1):
            sse_total = 0.0
            for r in regions:
                below = running[r].iloc[ki - 1]
                for side in (below, totals[r] - below):
                    e = side_sse(side)
                    if e is None:
                        sse_total = None
                        break
                    sse_total += e
                if sse_total is None:
                    break
            if sse_total is None:
                continue
            if best is None or sse_total < best[2] - 1e-12 * max(1.0, abs(best[2])):
                best = (c, float(cuts[c][ki - 1]), sse_total)
    rec = dict(key)
    if best is None or sst <= 0:
        rec.update(cut_col=None, cut_value=None, r2=None, r2_before=None)
    else:
        rec.update(
            cut_col=best[0], cut_value=best[1], r2=1.0 - best[2] / sst,
            r2_before=None if sse_before is None else 1.0 - sse_before / sst,
        )
    return pd.DataFrame([rec])


def fit_thresholds(features: DataFrame, group=GROUP, y: str = "runoff_rate", weight: str = "prev_principal",
                   max_cuts: int = 2, min_gain: float = 0.01, accuracy: int = 10000,
                   min_region_rows: int | None = None) -> DataFrame:
    """Greedy grid-of-cuts run-off regression per group.

    Returns one row per group and region: the chosen cuts (``cut1_*``,
    ``cut2_*``, null when not used), the region's intercept and slopes on
    the original scale, its row count, and the group's R² with and without
    the cuts.  A round whose R² gain is at most ``min_gain`` stops the
    search but keeps its cut.  A region needs ``min_region_rows`` rows
    (default: one more than the coefficients, so no region is an exact fit).
    """
    g = list(group)
    k = 1 + len(REGRESSORS)
    min_rows = k + 1 if min_region_rows is None else int(min_region_rows)
    rows = complete_rows(features, [y, *REGRESSORS, *CUT_COLUMNS], weight).select(
        *g, y, weight, *REGRESSORS, *[c for c in CUT_COLUMNS if c not in REGRESSORS]
    )
    # the rows are read by every search round: keep them (memory, then disk)
    rows = rows.withColumn("months_left", F.col("months_left").cast("double")).persist()
    cuts = rows.groupBy(*g).agg(*[
        F.array_sort(F.array_distinct(F.percentile_approx(c, list(CUT_PERCENTILES), accuracy).cast("array<double>"))).alias(f"cuts_{c}")
        for c in CUT_COLUMNS
    ])
    cuts = cut_lineage(cuts)
    # regressors and y are centred; the cut columns keep their raw values
    centred, means = centre(
        rows.select(*g, weight, *CUT_COLUMNS, *[F.col(c).alias(f"x_{c}") for c in REGRESSORS], F.col(y).alias("_y")),
        g, ["_y", *[f"x_{c}" for c in REGRESSORS]], weight,
    )
    means = cut_lineage(means)
    binned = centred.join(F.broadcast(cuts), g).select(
        *g, weight, "_y", *[f"x_{c}" for c in REGRESSORS], *CUT_COLUMNS,
        *[F.size(F.filter(f"cuts_{c}", _at_or_below(c))).alias(f"bin_{c}") for c in CUT_COLUMNS],
    ).cache()
    group_types = [(c, rows.schema[c].dataType.simpleString()) for c in g]
    state = cuts.select(*g)
    for i in range(1, max_cuts + 1):
        cur = binned.join(F.broadcast(state), g).withColumn("region", _region(i - 1))
        long = cur.select(
            *g, "region", weight, "_y", *[f"x_{c}" for c in REGRESSORS],
            F.explode(F.array(*[F.struct(F.lit(c).alias("cut_col"), F.col(f"bin_{c}").alias("bin")) for c in CUT_COLUMNS])).alias("_b"),
        ).select("*", "_b.cut_col", "_b.bin").drop("_b")
        sums = gram_sums(long, [*g, "region", "cut_col", "bin"], "_y", [f"x_{c}" for c in REGRESSORS], weight)
        with_cuts = sums.join(F.broadcast(cuts), g)
        chosen = with_cuts.groupBy(*g).applyInPandas(
            lambda pdf: _search(pdf, g, k, min_rows), _best_cut_schema(group_types)
        )
        if i == 1:
            state = chosen.select(
                *g, F.col("cut_col").alias("cut1_col"), F.col("cut_value").alias("cut1_value"),
                F.col("r2_before").alias("r2_base"), F.col("r2").alias("r2_1"),
            )
        else:
            go_on = (F.col("r2_1") - F.col("r2_base")) > min_gain
            state = state.join(chosen.select(*g, F.col("cut_col").alias("_c"), F.col("cut_value").alias("_v"), F.col("r2").alias("_r")), g, "left")
            state = state.withColumn(f"cut{i}_col", F.when(go_on, F.col("_c"))).withColumn(
                f"cut{i}_value", F.when(go_on, F.col("_v"))
            ).withColumn(f"r2_{i}", F.when(go_on, F.col("_r"))).drop("_c", "_v", "_r")
        state = cut_lineage(state)
    # the parameter table always carries two cut slots, null when unused
    slots = max(2, max_cuts)
    for i in range(2, slots + 1):
        if f"cut{i}_col" not in state.columns:
            state = state.withColumn(f"cut{i}_col", F.lit(None).cast("string")).withColumn(
                f"cut{i}_value", F.lit(None).cast("double")
            )
    final = binned.join(F.broadcast(state), g).withColumn("region", _region(max_cuts))
    sums = gram_sums(final, [*g, "region"], "_y", [f"x_{c}" for c in REGRESSORS], weight)
    names = ["a", *[f"b_{c}" for c in REGRESSORS]]
    schema = ", ".join(f"{c} {t}" for c, t in group_types) + ", region int, " + ", ".join(f"{n} double" for n in names) + ", rows long, sse double"

    def fit_region(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        gm, h, yy, n = unpack(row, k)
        beta, sse = solve(gm, h, yy)
        rec = {c: row[c] for c in g}
        rec["region"] = int(row["region"])
        for j, nm in enumerate(names):
            rec[nm] = None if beta is None else float(beta[j])
        rec["rows"] = n
        rec["sse"] = sse
        return pd.DataFrame([rec])

    coefs = sums.groupBy(*g, "region").applyInPandas(fit_region, schema)
    # back to the original scale: y = (a + mean y - b . mean x) + b x
    shift = F.col("m__y") - sum((F.col(f"b_{c}") * F.col(f"m_x_{c}") for c in REGRESSORS), F.lit(0.0))
    r2_cols = [F.col(f"r2_{i}") for i in range(max_cuts, 0, -1) if f"r2_{i}" in state.columns]
    out = coefs.join(F.broadcast(means), g).join(F.broadcast(state), g).select(
        *g, "region",
        *[F.col(f"cut{i}_col") for i in range(1, slots + 1)],
        *[F.col(f"cut{i}_value") for i in range(1, slots + 1)],
        (F.col("a") + shift).alias("intercept"),
        *[F.col(f"b_{c}").alias(f"b_{c}") for c in REGRESSORS],
        F.col("rows").cast("long").alias("rows"),
        F.col("r2_base").alias("r2_without_cuts"),
        F.coalesce(*r2_cols).alias("r2"),
    )
    out = cut_lineage(out)
    rows.unpersist()
    binned.unpersist()
    return out


def score_runoff(cohorts: DataFrame, params: DataFrame, group=GROUP, irregular_col: str = "irregular") -> DataFrame:
    """Predicted monthly run-off rate of each cohort row.

    The row's region comes from the group's cuts (lower <= x < upper); its
    line is applied with a missing incentive lag read as 0.  The rate is
    clipped at -1, and at 0 from above for options without top-up (0, 1).
    Irregular cohorts and groups with no fitted model get 0.  The parameter
    table has a few rows per group and is broadcast.
    """
    g = list(group)
    cuts = params.select(*g, "cut1_col", "cut1_value", "cut2_col", "cut2_value").distinct()
    lines = params.select(*g, "region", "intercept", *[f"b_{c}" for c in REGRESSORS])
    df = cohorts.withColumn("_lag0", F.coalesce(F.col("incentive_lag"), F.lit(0.0)))
    df = df.join(F.broadcast(cuts), g, "left").withColumn(
        "region", _region_scoring()
    ).join(F.broadcast(lines), [*g, "region"], "left")
    raw = (
        F.col("intercept") + F.col("b_incentive") * F.col("incentive")
        + F.col("b_incentive_lag") * F.col("_lag0") + F.col("b_elapsed_share") * F.col("elapsed_share")
    )
    # greatest() skips nulls, so a missing line must stay null explicitly
    clipped = F.when(raw.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(raw, F.lit(-1.0)))
    clipped = F.when(F.col("option_code").isin(0, 1), F.least(clipped, F.lit(0.0))).otherwise(clipped)
    irregular = F.coalesce(F.col(irregular_col), F.lit(False)) if irregular_col in cohorts.columns else F.lit(False)
    pred = F.when(irregular, F.lit(0.0)).otherwise(F.coalesce(clipped, F.lit(0.0)))
    return df.withColumn("runoff_pred", pred).drop(
        "_lag0", "cut1_col", "cut1_value", "cut2_col", "cut2_value", "intercept", *[f"b_{c}" for c in REGRESSORS]
    )


def _region_scoring() -> F.Column:
    region = F.lit(0)
    for i in (1, 2):
        x = F.lit(None).cast("double")
        for c in CUT_COLUMNS:
            src = F.coalesce(F.col("incentive_lag"), F.lit(0.0)) if c == "incentive_lag" else F.col(c)
            x = F.when(F.col(f"cut{i}_col") == c, src.cast("double")).otherwise(x)
        region = region + F.coalesce(x >= F.col(f"cut{i}_value"), F.lit(False)).cast("int") * (1 << (i - 1))
    return region
