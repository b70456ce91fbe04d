"""Time-series operators on long monthly (or daily) tables.

Every window is partitioned by the series keys and ordered by date, so the
work spreads over as many tasks as there are series and each partition holds
one series' history (a few hundred rows for monthly data).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundcast.functions.dates import as_date, month_index
from fundcast.functions.maths import safe_div


def _series_window(keys, order: str) -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def changes(df: DataFrame, keys, order: str, col: str, offsets, kinds=("diff",), fill_leading=None) -> DataFrame:
    """Row lags, differences and percent changes of ``col``.

    Adds ``diff_k`` = value - value k rows earlier and ``pct_k`` = diff_k /
    value k rows earlier (null on a zero divisor), for each offset k.
    ``fill_leading`` replaces the leading nulls (inflow models use 0).
    """
    w = _series_window(keys, order)
    out = df
    for k in offsets:
        prev = F.lag(col, k).over(w)
        if "lag" in kinds:
            out = out.withColumn(f"lag_{k}", prev)
        if "diff" in kinds:
            e = F.col(col) - prev
            out = out.withColumn(f"diff_{k}", e if fill_leading is None else F.coalesce(e, F.lit(fill_leading)))
        if "pct" in kinds:
            e = safe_div(F.col(col) - prev, prev)
            out = out.withColumn(f"pct_{k}", e if fill_leading is None else F.coalesce(e, F.lit(fill_leading)))
    return out


def log_growth(df: DataFrame, keys, order: str, col: str, spans=()) -> DataFrame:
    """ln x (null if x <= 0), its first difference ``dln``, and the cumulative
    log growth ``cum_k`` = ln x[t-1] - ln x[t-1-k] for each span k."""
    w = _series_window(keys, order)
    ln = F.when(F.col(col) > 0, F.log(F.col(col)))
    out = df.withColumn("ln", ln).withColumn("dln", F.col("ln") - F.lag("ln", 1).over(w))
    for k in spans:
        out = out.withColumn(f"cum_{k}", F.lag("ln", 1).over(w) - F.lag("ln", 1 + k).over(w))
    return out


def trailing_mean(df: DataFrame, keys, order: str, col: str, n: int, out: str = "mean_n") -> DataFrame:
    """Mean of the previous ``n`` rows (not the current one), only on full
    windows; rows before the first full window take the first full mean."""
    w = _series_window(keys, order)
    frame = w.rowsBetween(-n, -1)
    full = F.count(col).over(frame) == n
    mean = F.when(full, F.avg(col).over(frame))
    whole = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tmp = df.withColumn("_mean", mean)
    first_defined = F.first("_mean", ignorenulls=True).over(whole)
    seen = F.count("_mean").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return tmp.withColumn(out, F.when(seen == 0, first_defined).otherwise(F.col("_mean"))).drop("_mean")


def fill_gaps(df: DataFrame, keys, date_col: str, value_cols, step: str = "day", direction: str = "forward") -> DataFrame:
    """Put each series on a full calendar from its first to its last date and
    fill missing values forward, backward or both (forward first).

    ``filled`` is true on calendar rows that had no own row.  The calendar is
    generated per series with ``sequence`` (no join against a global
    calendar), so work grows with the series' length only.
    """
    if step == "day":
        interval = F.expr("INTERVAL 1 DAY")
    elif step == "month":
        interval = F.expr("INTERVAL 1 MONTH")
    else:
        raise ValueError("step must be 'day' or 'month'")
    bounds = df.groupBy(*keys).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    cal = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi", interval)).alias(date_col))
    if step == "month":
        cal = cal.withColumn(date_col, F.last_day(date_col))
    own = df.select(*keys, date_col, *value_cols).withColumn("_own", F.lit(True))
    joined = cal.join(own, list(keys) + [date_col], "left")
    w_fwd = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    w_bwd = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(0, Window.unboundedFollowing)
    out = joined
    for c in value_cols:
        if direction in ("forward", "both"):
            out = out.withColumn(c, F.last(c, ignorenulls=True).over(w_fwd))
        if direction in ("backward", "both"):
            out = out.withColumn(c, F.first(c, ignorenulls=True).over(w_bwd))
    return out.withColumn("filled", F.col("_own").isNull()).drop("_own")


def freeze_from(df: DataFrame, keys, date_col: str, cols, start) -> DataFrame:
    """From the first date on or after ``start``, hold ``cols`` at that date's
    values for every later row of the series; earlier rows keep theirs."""
    start = as_date(start)
    whole = Window.partitionBy(*keys)
    after = F.col(date_col) >= F.lit(start)
    d0 = F.min(F.when(after, F.col(date_col))).over(whole)
    out = df.withColumn("_d0", d0)
    for c in cols:
        frozen = F.max(F.when(F.col(date_col) == F.col("_d0"), F.col(c))).over(whole)
        out = out.withColumn(c, F.when(F.col(date_col) >= F.col("_d0"), frozen).otherwise(F.col(c)))
    return out.drop("_d0")


def rebuild_levels(last_level: DataFrame, growth: DataFrame, keys, date_col: str = "report_dt",
                   level_col: str = "level", growth_col: str = "growth") -> DataFrame:
    """exp(ln of the last observed level + running sum of predicted log growth).

    ``last_level`` has one row per series with ``level_col``; ``growth`` has
    future rows with ``growth_col``.  A non-positive or missing level gives
    null levels.
    """
    w = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    from fundcast.operators.joins import join_keys_null_safe

    base = last_level.select(*keys, F.when(F.col(level_col) > 0, F.log(level_col)).alias("_ln0"))
    return (
        join_keys_null_safe(growth, base, keys, "left")
        .withColumn("_cum", F.sum(growth_col).over(w))
        .withColumn("level", F.exp(F.col("_ln0") + F.col("_cum")))
        .drop("_ln0", "_cum")
    )


def seasonal_profile(df: DataFrame, keys, date_col: str, col: str, period: int = 12,
                     min_rows: int = 24, edge_points: int = 11) -> DataFrame:
    """Classical additive seasonal effect per series and calendar month.

    Trend is the centred 2 x ``period`` moving average (half weights at the
    ends), extended linearly at both ends by least squares on the
    ``edge_points`` nearest defined trend values.  The seasonal effect of a
    calendar month is the mean remainder of that month minus the mean of the
    monthly means.  Series shorter than ``min_rows`` give no rows.
    """
    half = period // 2
    w = Window.partitionBy(*keys).orderBy(date_col)
    whole = Window.partitionBy(*keys)
    x = F.col(col)
    terms = [F.lag(col, half).over(w) * 0.5, F.lead(col, half).over(w) * 0.5]
    for k in range(-(half - 1), half):
        terms.append(x if k == 0 else (F.lead(col, k).over(w) if k > 0 else F.lag(col, -k).over(w)))
    ma = terms[0]
    for t in terms[1:]:
        ma = ma + t
    ma = ma / float(period)
    rows = df.withColumn("_rn", F.row_number().over(w)).withColumn("_n", F.count("*").over(whole))
    rows = rows.where(F.col("_n") >= min_rows).withColumn("_ma", ma)
    first_def = half + 1
    last_def = F.col("_n") - half
    head = (F.col("_rn") >= first_def) & (F.col("_rn") < first_def + edge_points)
    tail = (F.col("_rn") <= last_def) & (F.col("_rn") > last_def - edge_points)
    rn = F.col("_rn").cast("double")
    rows = (
        rows.withColumn("_hs", F.regr_slope(F.when(head, F.col("_ma")), rn).over(whole))
        .withColumn("_hi", F.regr_intercept(F.when(head, F.col("_ma")), rn).over(whole))
        .withColumn("_ts", F.regr_slope(F.when(tail, F.col("_ma")), rn).over(whole))
        .withColumn("_ti", F.regr_intercept(F.when(tail, F.col("_ma")), rn).over(whole))
    )
    trend = (
        F.when(F.col("_rn") < first_def, F.col("_hi") + F.col("_hs") * rn)
        .when(F.col("_rn") > last_def, F.col("_ti") + F.col("_ts") * rn)
        .otherwise(F.col("_ma"))
    )
    rem = rows.withColumn("_rem", x - trend)
    monthly = rem.groupBy(*keys, F.month(date_col).alias("month")).agg(F.avg("_rem").alias("_m"))
    return monthly.select(
        *keys,
        F.col("month").cast("int").alias("month"),
        (F.col("_m") - F.avg("_m").over(Window.partitionBy(*keys))).alias("seasonal"),
    )


def period_end_volumes(df: DataFrame, keys, date_col: str, avg_col: str) -> DataFrame:
    """End value = average + half the change from the previous row; the first
    row borrows the second row's change, a single row keeps its average."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    prev = F.lag(avg_col, 1).over(w)
    nxt = F.lead(avg_col, 1).over(w)
    change = F.coalesce(F.col(avg_col) - prev, nxt - F.col(avg_col), F.lit(0.0))
    return df.withColumn("end_volume", F.col(avg_col) + change / 2.0)


def patch_curve(curve: DataFrame, keys, shock_months=(), overrides: DataFrame | None = None,
                date_col: str = "report_dt", value_col: str = "value") -> DataFrame:
    """Smooth shock months and apply single-date overrides.

    A shock month's value becomes (5 x itself + the next calendar month's
    unpatched value) / 6; with no next month it is unchanged.  ``overrides``
    (keys, date, ``override``) then replace values.  One row per input row.
    """
    w = Window.partitionBy(*keys).orderBy(month_index(date_col)).rangeBetween(1, 1)
    nxt = F.first(value_col).over(w)
    shock = F.col(date_col).isin([as_date(d) for d in shock_months]) if shock_months else F.lit(False)
    out = curve.withColumn(
        value_col,
        F.when(shock & nxt.isNotNull(), (F.col(value_col) * 5.0 + nxt) / 6.0).otherwise(F.col(value_col)),
    )
    if overrides is not None:
        out = out.join(F.broadcast(overrides), list(keys) + [date_col], "left").withColumn(
            value_col, F.coalesce(F.col("override"), F.col(value_col))
        ).drop("override")
    return out


def top_periods(df: DataFrame, keys, value_col: str, k: int, date_col: str = "report_dt") -> DataFrame:
    """The ``k`` rows with the largest value per series (ties to the later date)."""
    w = Window.partitionBy(*keys).orderBy(F.col(value_col).desc(), F.col(date_col).desc())
    return df.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= k)
