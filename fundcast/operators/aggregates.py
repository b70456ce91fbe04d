"""Aggregations: balance bridges, mixes, shares and coverage.

All of these map to Spark's partial (map-side) plus final aggregation, so a
hot key (most rows are mass segment in roubles) is pre-aggregated in every
task before the shuffle.  Where several measures come from one table they
are computed in one conditional aggregate over one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcast.functions.codes import TENOR_BAND, bucket_tenor
from fundcast.functions.dates import as_date, month_index, month_start
from fundcast.functions.maths import round_half_even, safe_div

CELL = ("segment_code", "option_code", "tenor_days")
BRIDGE_FLOWS = ("new", "renewal", "closed", "early_withdrawal", "operations", "interest")


def date_coverage(df: DataFrame, source: str, date_col: str = "report_dt", floor=None) -> DataFrame:
    """First and last date with data, the first raised to ``floor``; row count."""
    first = F.min(date_col)
    if floor is not None:
        first = F.greatest(first, F.lit(as_date(floor)))
    return df.agg(
        first.alias("first_dt"), F.max(date_col).alias("last_dt"), F.count(F.lit(1)).alias("rows")
    ).select(F.lit(source).alias("source"), "first_dt", "last_dt", "rows")


def weighted_rates(df: DataFrame, by, rates, weight: str) -> DataFrame:
    """Sum(weight x rate) / sum(weight); a row with a null rate stays in the
    denominator.  Null when the weights sum to zero."""
    aggs = [safe_div(F.sum(F.col(weight) * F.col(r)), F.sum(weight)).alias(r) for r in rates]
    return df.groupBy(*by).agg(*aggs, F.sum(weight).alias(weight))


def decode_cohorts(df: DataFrame) -> DataFrame:
    """Readable cohort attributes.

    Top-up = option in (2, 3); withdrawal = option in (1, 3); term = period
    - 1; reporting tenor by term (<=4 -> 90 ... else 1095); renewal count
    rounded half-even; run-off is "early_withdrawal" for option 0, else
    "operations".
    """
    return (
        df.withColumn("topup", F.col("option_code").isin(2, 3))
        .withColumn("withdrawal", F.col("option_code").isin(1, 3))
        .withColumn("term_months", (F.col("period") - 1).cast("int"))
        .withColumn("tenor_days", bucket_tenor(F.col("period") - 1))
        .withColumn("renewals", F.bround("renewal_count", 0))
        .withColumn(
            "runoff_kind", F.when(F.col("option_code") == 0, "early_withdrawal").otherwise("operations")
        )
    )


def interest_earned() -> F.Column:
    """What a cohort's balance grew by besides its run-off.  In its close
    month it earns nothing: what it held has matured."""
    matured = month_index("close_month").eqNullSafe(month_index("report_dt"))
    return F.when((F.col("prev_balance") > 0) & ~matured, F.col("balance") - F.col("prev_balance") - F.col("runoff"))


def balance_bridge(cohorts: DataFrame, last_month, by=CELL, renewing_col: str = "renewed_amount") -> DataFrame:
    """Per month and cell: balance and the flows that explain its change.

    * ``new``: balance of cohorts opened this month with renewal count < 1;
    * ``renewal``: the same with renewal count >= 1;
    * ``closed``: -(balance - renewing amount) of last month's rows whose
      close month is this month;
    * ``early_withdrawal`` / ``operations``: run-off of option 0 / others;
    * ``interest``: balance - previous balance - run-off where the previous
      balance is positive; a cohort in its close month earns none, as what
      it held is in ``closed``.

    ``last_month`` is the date of the last snapshot: what closes later is not
    yet a flow.  Missing flows are 0.  Each cohort row emits its own month's measures
    and, when it closes next month, a closing row dated next month, through
    one generator; so the table is scanned once and one conditional
    aggregate over one shuffle computes every measure.
    """
    opened = month_index("open_month") == month_index("report_dt")
    none = F.lit(None).cast("double")
    current = F.struct(
        F.col("report_dt").alias("report_dt"),
        F.col("balance").alias("_bal"),
        F.when(opened & (F.col("renewal_count") < 1), F.col("balance")).alias("_new"),
        F.when(opened & (F.col("renewal_count") >= 1), F.col("balance")).alias("_ren"),
        F.when(F.col("option_code") == 0, F.col("runoff")).alias("_ew"),
        F.when(F.col("option_code") != 0, F.col("runoff")).alias("_ops"),
        interest_earned().alias("_int"),
        none.alias("_closed"),
    )
    closing = F.when(
        (month_index("close_month") == month_index("report_dt") + 1) & (F.col("report_dt") < F.lit(last_month)),
        F.struct(
            F.last_day(F.add_months("report_dt", 1)).alias("report_dt"),
            none.alias("_bal"), none.alias("_new"), none.alias("_ren"), none.alias("_ew"), none.alias("_ops"),
            none.alias("_int"),
            (-(F.col("balance") - F.coalesce(F.col(renewing_col), F.lit(0.0)))).alias("_closed"),
        ),
    )
    both = cohorts.select(*by, F.inline(F.filter(F.array(current, closing), lambda r: r.isNotNull())))

    def z(c):
        return F.coalesce(F.sum(c), F.lit(0.0))

    return both.groupBy("report_dt", *by).agg(
        z("_bal").alias("balance"),
        z("_new").alias("new"),
        z("_ren").alias("renewal"),
        z("_closed").alias("closed"),
        z("_ew").alias("early_withdrawal"),
        z("_ops").alias("operations"),
        z("_int").alias("interest"),
    )


def with_opening_balance(bridge: DataFrame, by=CELL, origin=None) -> DataFrame:
    """Opening balance = the cell's balance exactly one month earlier (null if
    that month is absent); gain = new + closed + early withdrawal +
    operations + interest (renewal is not a term).  Drops the origin month
    when given."""
    w = Window.partitionBy(*by).orderBy(month_index("report_dt")).rangeBetween(-1, -1)
    out = bridge.withColumn("opening", F.first("balance").over(w)).withColumn(
        "gain",
        F.col("new") + F.col("closed") + F.col("early_withdrawal") + F.col("operations") + F.col("interest"),
    )
    if origin is not None:
        out = out.where(F.col("report_dt") != F.lit(as_date(origin)))
    return out


def reconcile(bridge: DataFrame, by=(), tol: float = 0.01) -> DataFrame:
    """First balance + running sum of later gains against the reported balance.

    Per month (and ``by``): ``expected`` = the first month's balance + the
    gains of the months after it; ``residual`` = balance - expected; ``ok`` =
    |residual| is at most the share ``tol`` of the balance.
    """
    monthly = bridge.groupBy(*by, "report_dt").agg(
        F.sum(F.coalesce("opening", F.lit(0.0))).alias("opening"),
        F.sum("gain").alias("gain"),
        F.sum("balance").alias("balance"),
    )
    w = Window.partitionBy(*by).orderBy("report_dt")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    expected = F.first("balance").over(w) + F.sum("gain").over(run) - F.first("gain").over(w)
    return (
        monthly.withColumn("expected", expected)
        .withColumn("residual", F.col("balance") - F.col("expected"))
        .withColumn("ok", F.abs("residual") <= tol * F.abs("balance"))
    )


def planned_closures(snapshot: DataFrame, start, end, segments=(0, 1, 2),
                     renewing_col: str = "renewed_amount") -> DataFrame:
    """Sum of (balance - renewing amount) by close month and segment over
    [start, end]; months or segments with nothing closing give 0."""
    start, end = as_date(start), as_date(end)
    agg = snapshot.groupBy(F.col("close_month").alias("report_dt"), "segment_code").agg(
        F.sum(F.col("balance") - F.coalesce(F.col(renewing_col), F.lit(0.0))).alias("closures")
    )
    spark = snapshot.sparkSession
    grid = spark.createDataFrame([(s,) for s in segments], "segment_code int").select(
        "segment_code",
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH"))).alias("report_dt"),
    ).withColumn("report_dt", F.last_day("report_dt"))
    return (
        grid.join(agg, ["report_dt", "segment_code"], "left")
        .select("report_dt", "segment_code", F.coalesce("closures", F.lit(0.0)).alias("closures"))
    )


def tenor_mix(df: DataFrame, measure: str = "inflow", bands=None, date_col: str = "report_dt") -> DataFrame:
    """Share of each month's measure per tenor band, rounded half-even to 2
    places, with the month's first and last day."""
    bands = bands or TENOR_BAND
    m = F.create_map(*[x for k, v in bands.items() for x in (F.lit(k), F.lit(v))])
    per_band = df.withColumn("band", F.try_element_at(m, F.col("tenor_days"))).where(
        F.col("band").isNotNull()
    ).groupBy(date_col, "band").agg(F.sum(measure).alias(measure))
    total = F.sum(measure).over(Window.partitionBy(date_col))
    return per_band.select(
        date_col,
        F.col("band").cast("int").alias("band"),
        measure,
        F.when(total != 0, round_half_even(F.col(measure) / total, 2)).alias("share"),
        month_start(date_col).alias("month_start"),
        F.col(date_col).alias("month_end"),
    )


def opening_size_mix(snapshot: DataFrame, month, window: int = 6, segments=(0, 1, 2),
                     options=(0, 1, 2, 3), buckets=(1, 2, 3, 4, 5)) -> DataFrame:
    """Per segment and option, each size bucket's share of initial balance
    among cohorts opened in or after ``month - window`` months.  A bucket with
    no cohort has share 0; a segment and option with no openings gives equal
    shares.  Always segments x options x buckets rows."""
    month = as_date(month)
    rows = snapshot.where(F.col("report_dt") == F.lit(month)).where(
        month_index("open_month") >= month_index(F.lit(month)) - window
    )
    agg = rows.groupBy("segment_code", "option_code", "size_bucket").agg(
        F.sum("initial_balance").alias("_b")
    )
    spark = snapshot.sparkSession
    grid = spark.createDataFrame(
        [(s, o, b) for s in segments for o in options for b in buckets],
        "segment_code int, option_code int, size_bucket int",
    )
    j = grid.join(agg, ["segment_code", "option_code", "size_bucket"], "left")
    tot = F.sum("_b").over(Window.partitionBy("segment_code", "option_code"))
    equal = 1.0 / len(buckets)
    share = F.when(F.coalesce(tot, F.lit(0.0)) == 0, F.lit(equal)).otherwise(
        F.coalesce(F.col("_b"), F.lit(0.0)) / tot
    )
    return j.select("segment_code", "option_code", "size_bucket", share.alias("share"))


def withdrawal_share(cohorts: DataFrame, by=("segment_code", "open_month", "close_month"), first_month=None) -> DataFrame:
    """|sum of run-off| over the group's balance exactly one month earlier.

    Null when that balance is 0 or absent.  Rows of ``first_month`` (the
    table's first month, which has no earlier month) are dropped.
    """
    g = cohorts.groupBy("report_dt", *by).agg(
        F.abs(F.sum("runoff")).alias("withdrawn"), F.sum("balance").alias("_bal")
    )
    w = Window.partitionBy(*by).orderBy(month_index("report_dt")).rangeBetween(-1, -1)
    out = g.withColumn("prior", F.first("_bal").over(w))
    if first_month is not None:
        out = out.where(F.col("report_dt") != F.lit(as_date(first_month)))
    return out.select(
        "report_dt", *by, "withdrawn", "prior",
        F.when(F.col("prior") != 0, F.col("withdrawn") / F.col("prior")).alias("share"),
    )


# Upper bounds (exclusive) of the months-left buckets of the maturity ladder;
# deposits with more months left fall in one last bucket.
LADDER_BOUNDS = (2, 4, 7, 10, 12, 13, 19, 25, 31, 37, 43, 61)


def maturity_ladder(cohorts: DataFrame, by=("report_dt",), bounds=LADDER_BOUNDS) -> DataFrame:
    """Balance by months left to the close month, in buckets with exclusive
    upper bounds; more than the last bound goes to an over-bound bucket."""
    left = month_index("close_month") - month_index("report_dt")
    bucket = F.lit(len(bounds) + 1)
    for i, b in reversed(list(enumerate(bounds, start=1))):
        bucket = F.when(left < b, F.lit(i)).otherwise(bucket)
    return cohorts.withColumn("ladder_bucket", bucket.cast("int")).groupBy(*by, "ladder_bucket").agg(
        F.sum("balance").alias("balance")
    )


def flow_totals(bridge: DataFrame, levels=("segment_code",), unit: float = 1e9, measures=None) -> DataFrame:
    """Flows by month, and by month x the levels, scaled to a unit, in one
    rollup pass (``grouping_level`` names the level, ``all`` for month totals)."""
    measures = measures or ["balance", *BRIDGE_FLOWS]
    r = bridge.rollup("report_dt", *levels).agg(
        *[(F.sum(m) / unit).alias(m) for m in measures], *[F.grouping(l).alias(f"_g_{l}") for l in levels]
    ).where(F.col("report_dt").isNotNull())
    grouped = sum((F.col(f"_g_{l}") for l in levels), F.lit(0))
    # keep the month totals (every level rolled up) and the full breakdown
    return r.where(grouped.isin(0, len(levels))).withColumn(
        "grouping_level", F.when(grouped == len(levels), "all").otherwise(",".join(levels))
    ).drop(*[f"_g_{l}" for l in levels])


def calendar_features(dates: DataFrame, date_col: str = "report_dt", single_months=(), ranges=(), steps=()) -> DataFrame:
    """Month number, December flag and 0/1 regime flags.

    ``single_months``: month-ends flagged alone (``m_YYYY_MM``); ``ranges``:
    inclusive (first, last) month-ends (``r_YYYY_MM_MM``); ``steps``: month-ends
    from which the flag stays on (``s_YYYY_MM``).
    """
    out = dates.withColumn("month", F.month(date_col).cast("int")).withColumn(
        "december", (F.month(date_col) == 12).cast("int")
    )
    idx = month_index(date_col)
    for m in single_months:
        d = as_date(m)
        out = out.withColumn(f"m_{d.year}_{d.month:02d}", (idx == d.year * 12 + d.month - 1).cast("int"))
    for lo, hi in ranges:
        a, b = as_date(lo), as_date(hi)
        ia, ib = a.year * 12 + a.month - 1, b.year * 12 + b.month - 1
        out = out.withColumn(f"r_{a.year}_{a.month:02d}_{b.month:02d}", idx.between(ia, ib).cast("int"))
    for s in steps:
        d = as_date(s)
        out = out.withColumn(f"s_{d.year}_{d.month:02d}", (idx >= d.year * 12 + d.month - 1).cast("int"))
    return out


def minimum_balance(daily: DataFrame, by=("report_dt",), account: str = "account_id", value: str = "day_balance") -> DataFrame:
    """Each account's lowest daily balance in the month, summed."""
    per_acc = daily.groupBy(*by, account).agg(F.min(value).alias("_min"))
    return per_acc.groupBy(*by).agg(F.sum("_min").alias("min_balance"))


def curve_coverage(priced: DataFrame, by=("open_month",), ftp_col: str = "ftp", weight: str = "balance") -> DataFrame:
    """Balance, share of balance and row count that found no transfer price."""
    missing = F.col(ftp_col).isNull()
    return priced.groupBy(*by).agg(
        F.sum(F.when(missing, F.col(weight)).otherwise(0.0)).alias("unpriced_balance"),
        safe_div(F.sum(F.when(missing, F.col(weight)).otherwise(0.0)), F.sum(weight)).alias("unpriced_share"),
        F.count_if(missing).alias("unpriced_rows"),
    )
