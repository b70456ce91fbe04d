"""Deposit-portfolio jobs on the cohort table: the monthly balance bridge,
closures, opening mixes, withdrawal shares, guards and scoring series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.functions.codes import floor_tenor, nan_to_null, normalise_currency
from fundcast.functions.dates import add_months_py, as_date, month_index
from fundcast.operators import aggregates as A
from fundcast.plans.common import (
    DEFAULT_ORIGIN,
    cohorts,
    contracts,
    ftp_curve,
    inflow_cells,
    live_portfolio,
    planned_totals,
    scenario_heads,
    scenario_params,
)
from fundcast.sources.cohorts import fill_period
from fundcast.sources.tables import read_table

BRIDGE_CELL = ("currency", "segment_code", "option_code", "tenor_days")


def decoded_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort rows with a filled period, option 0 for a missing option, and
    the readable attributes (tenor, top-up, withdrawal, run-off kind)."""
    c = fill_period(cohorts(spark, data_dir)).withColumn("option_code", F.coalesce("option_code", F.lit(0)))
    return A.decode_cohorts(c)


def last_snapshot(spark: SparkSession, data_dir: str):
    """Date of the last cohort snapshot, from the raw column alone."""
    return read_table(spark, data_dir, "deposit_cohorts").agg(F.max("report_dt")).first()[0]


def balance_bridge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the deposit book moved each month, by currency and cell.

    Per month and (currency, segment, option, tenor): the balance, the flows
    that explain its change (new, renewal, closed, early withdrawal,
    operations, interest), the opening balance of the month before and the
    gain (flows without renewal).  The closing rows are last month's rows
    moved one month on, so one conditional aggregate over one shuffle
    computes every measure.
    """
    bridge = A.balance_bridge(decoded_cohorts(spark, data_dir), last_snapshot(spark, data_dir), BRIDGE_CELL)
    out = A.with_opening_balance(bridge, BRIDGE_CELL)
    return out.select("report_dt", *BRIDGE_CELL, "balance", *A.BRIDGE_FLOWS, "opening", "gain")


def bridge_reconciliation(spark: SparkSession, data_dir: str, tol: float = 0.01) -> DataFrame:
    """First balance plus running gains against the reported balance, per
    currency and month; ``ok`` flags a residual within the share ``tol`` of the balance."""
    return A.reconcile(balance_bridge_report(spark, data_dir), by=("currency",), tol=tol)


def planned_closures(spark: SparkSession, data_dir: str, origin=DEFAULT_ORIGIN, start=None, end=None) -> DataFrame:
    """Balance maturing and not renewing, by close month and segment."""
    origin = as_date(origin)
    start = as_date(start) if start else add_months_py(origin, 1)
    end = as_date(end) if end else add_months_py(origin, 12)
    return A.planned_closures(live_portfolio(spark, data_dir, origin), start, end)


def opening_size_mix(spark: SparkSession, data_dir: str, month=DEFAULT_ORIGIN, window: int = 6) -> DataFrame:
    """Size-bucket shares of recently opened balance per segment and option."""
    return A.opening_size_mix(cohorts(spark, data_dir), month, window)


def withdrawal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early withdrawals of option-0 cohorts as a share of last month's balance."""
    c = cohorts(spark, data_dir)
    first_month = c.agg(F.min("report_dt")).first()[0]
    out = A.withdrawal_share(c.where(F.col("option_code") == 0), first_month=first_month)
    return out.select("report_dt", "segment_code", "open_month", "close_month", "withdrawn", "prior", "share")


def floor_tenor_rate(spark: SparkSession, data_dir: str, origin=DEFAULT_ORIGIN, currency: str = "RUB") -> DataFrame:
    """Market transfer price at the largest tenor not longer than each live
    cohort's term, at the origin month."""
    origin = as_date(origin)
    live = live_portfolio(spark, data_dir, origin, currency)
    term = (F.col("period") - 1).cast("int")
    priced = live.select("book_id", "cohort_name", term.alias("term_months")).withColumn(
        "tenor_days", F.coalesce(floor_tenor(F.col("term_months")), F.lit(90))
    )
    curve = ftp_curve(spark, data_dir, "mean", "FTP_DEP", currency).where(F.col("report_dt") == F.lit(origin)).select(
        "tenor_days", F.col("value").alias("ftp")
    )
    return priced.join(F.broadcast(curve), ["tenor_days"], "left").select(
        "book_id", "cohort_name", "term_months", F.col("tenor_days").cast("int").alias("tenor_days"), "ftp"
    )


def date_coverage(spark: SparkSession, data_dir: str, floor="2021-01-31") -> DataFrame:
    """First and last report month and row count of each modelling table."""
    parts = [
        A.date_coverage(read_table(spark, data_dir, name), name, "report_dt", floor)
        for name in ("deposit_cohorts", "new_business", "account_funds")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", "first_dt", "last_dt", F.col("rows").cast("long").alias("rows"))


def funding_gap(spark: SparkSession, data_dir: str, months: int = 3) -> DataFrame:
    """New deposits each book must attract next month to reach its planned total.

    needed = planned total - opening balance + the balance that matures in
    the month without renewing; ``usual`` is what the book opened a month over
    the ``months`` months before, and ``factor`` how many times that is needed.
    The plan set last counts.  A planned month whose opening month-end is in
    no snapshot is left out.
    """
    plan = planned_totals(spark, data_dir)
    coh = cohorts(spark, data_dir)
    live = coh.where((month_index("close_month") > month_index("report_dt")) & (F.col("balance") > 0))
    closing = month_index("close_month") == month_index("report_dt") + 1
    opened = (F.col("open_month") == F.last_day("report_dt")) & (F.coalesce("renewal_count", F.lit(0.0)) < 1)
    leaves = F.col("balance") - F.coalesce("renewed_amount", F.lit(0.0))
    monthly = live.groupBy("book_id", "currency", "report_dt").agg(
        F.sum("balance").alias("opening"),
        F.sum(F.when(closing, leaves)).alias("maturing"),
        F.sum(F.when(opened, F.col("balance"))).alias("opened"),
    )
    # a month counts for the plans of the months after it
    ahead = monthly.select("*", F.explode(F.sequence(F.lit(1), F.lit(int(months)))).alias("_k"))
    before = ahead.groupBy("book_id", "currency", F.last_day(F.add_months("report_dt", F.col("_k"))).alias("target_dt")).agg(
        F.sum(F.when(F.col("_k") == 1, F.col("opening"))).alias("opening"),
        F.sum(F.when(F.col("_k") == 1, F.col("maturing"))).alias("maturing"),
        (F.sum("opened") / float(months)).alias("usual"),
    )
    known = read_table(spark, data_dir, "deposit_cohorts").select(
        F.last_day(F.add_months("report_dt", 1)).alias("target_dt")
    ).distinct()
    rows = plan.join(known, ["target_dt"], "left_semi").join(before, ["book_id", "currency", "target_dt"], "left").fillna(
        0.0, ["opening", "maturing", "usual"]
    ).withColumn("needed", F.col("target") - F.col("opening") + F.col("maturing"))
    return rows.select(
        "book_id", "currency", "target_dt", "target", "opening", "maturing", "needed", "usual",
        F.when(F.col("usual") != 0, F.col("needed") / F.col("usual")).alias("factor"),
    )


# Balance without an option code that stops a forecast.
NO_OPTION_LIMIT = 3e9
# Days allowed between the last snapshot and the scenario origin.
START_GAP_DAYS = (0, 40)
NULL_CHECKED = ("rate", "balance", "period", "segment_code")


def input_violations(spark: SparkSession, data_dir: str, origin=DEFAULT_ORIGIN, currency: str = "RUB",
                     scenario_id: str = "SC0002") -> DataFrame:
    """Guard checks before a forecast, one row per failed check.

    ``rows`` counts what failed: snapshot dates in the origin's month, raw
    rows without an option, 1 per missing scenario month, 1 for the start
    gap, null cells per column of the snapshot as exported.
    """
    origin = as_date(origin)
    snap = cohorts(spark, data_dir).where(
        F.col("report_dt").between(F.trunc(F.lit(origin), "month"), F.last_day(F.lit(origin)))
        & (F.col("currency") == currency) & (F.col("balance") > 0)
        & (month_index("close_month") > month_index("report_dt"))
    )
    raw = read_table(spark, data_dir, "deposit_cohorts")

    checks = []
    dates = snap.agg(F.count_distinct("report_dt").alias("rows")).where(F.col("rows") > 1).select(
        F.lit("multiple_dates").alias("check_name"), F.lit(None).cast("string").alias("detail"), "rows"
    )
    checks.append(dates)
    no_opt = raw.where(
        (F.col("report_dt") == F.lit(origin)) & F.col("option_code").isNull()
    ).agg(F.sum(nan_to_null("balance")).alias("_b"), F.count(F.lit(1)).alias("rows")).where(F.col("_b") > NO_OPTION_LIMIT).select(
        F.lit("no_option").alias("check_name"), F.lit(None).cast("string").alias("detail"), "rows"
    )
    checks.append(no_opt)
    heads = scenario_heads(spark, data_dir).where(
        (F.col("scenario_id") == scenario_id) & (F.col("currency") == currency)
    )
    months = heads.select(
        F.explode(F.sequence(F.lit(1), F.col("horizon_months"))).alias("_h")
    ).select(F.last_day(F.add_months(F.lit(origin), F.col("_h"))).alias("report_dt"))
    have = scenario_params(spark, data_dir).where(
        (F.col("scenario_id") == scenario_id) & (F.col("currency") == currency)
        & (F.col("param") == "ftp_90d") & F.col("value").isNotNull()
    ).select("report_dt").distinct()
    missing = months.join(have, ["report_dt"], "left_anti").select(
        F.lit("missing_months").alias("check_name"),
        F.date_format("report_dt", "yyyy-MM-dd").alias("detail"),
        F.lit(1).cast("long").alias("rows"),
    )
    checks.append(missing)
    # one value: the last month-end up to the origin
    last = raw.where(F.col("report_dt") <= F.lit(origin)).agg(F.max("report_dt")).first()[0]
    lo, hi = START_GAP_DAYS
    if last is None or not lo <= (add_months_py(origin, 1) - last).days <= hi:
        checks.append(spark.createDataFrame([("start_gap", None, 1)], "check_name string, detail string, rows long"))
    nulls = snap.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in NULL_CHECKED])
    stacked = nulls.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("detail"), F.col(c).alias("rows")) for c in NULL_CHECKED
    ])).alias("_n")).select("_n.*").where(F.col("rows") > 0)
    checks.append(stacked.select(F.lit("null_input").alias("check_name"), "detail", F.col("rows").cast("long")))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def component_series(spark: SparkSession, data_dir: str, currency: str = "RUB", new_months: int = 12) -> DataFrame:
    """Monthly series that backtests score, per segment, as long rows.

    From cohorts: balance, run-off of cohorts opened before the last 12
    months (``runoff_old``) and of newer ones (``runoff_new``), and balances
    without and with top-up.  From inflow: inflow and the inflow-weighted
    mean tenor in months.
    """
    c = cohorts(spark, data_dir).where(F.col("currency") == currency)
    old = month_index("open_month") < month_index("report_dt") - new_months
    per_seg = c.groupBy("report_dt", "segment_code").agg(
        F.sum("balance").alias("balance"),
        F.sum(F.when(old, F.col("runoff"))).alias("runoff_old"),
        F.sum(F.when(~old, F.col("runoff"))).alias("runoff_new"),
        F.sum(F.when(F.col("option_code").isin(0, 1), F.col("balance"))).alias("no_topup"),
        F.sum(F.when(F.col("option_code").isin(2, 3), F.col("balance"))).alias("topup"),
    )
    seg_code = F.when(F.col("segment") == "mass", 0).when(F.col("segment") == "priv", 1).when(
        F.col("segment").isin("svip", "bvip"), 2
    )
    months_of = F.create_map(*[x for d, m in ((90, 3), (180, 6), (365, 12), (548, 18), (730, 24), (1095, 36)) for x in (F.lit(d), F.lit(m))])
    inflow = inflow_cells(spark, data_dir).withColumn("segment_code", seg_code).where(F.col("segment_code").isNotNull())
    per_in = inflow.groupBy("report_dt", "segment_code").agg(
        F.sum("inflow").alias("inflow"),
        F.try_divide(
            F.sum(F.col("inflow") * F.try_element_at(months_of, F.col("tenor_days"))), F.sum("inflow")
        ).alias("mean_tenor"),
    )
    a = per_seg.select("report_dt", F.col("segment_code").cast("int"), F.explode(F.array(*[
        F.struct(F.lit(n).alias("series"), F.col(n).cast("double").alias("value"))
        for n in ("balance", "runoff_old", "runoff_new", "no_topup", "topup")
    ])).alias("_s"))
    b = per_in.select("report_dt", F.col("segment_code").cast("int"), F.explode(F.array(*[
        F.struct(F.lit(n).alias("series"), F.col(n).cast("double").alias("value")) for n in ("inflow", "mean_tenor")
    ])).alias("_s"))
    return a.unionByName(b).select("report_dt", "segment_code", "_s.series", "_s.value")


# Funding-rate deductions applied to the transfer price when margin is
# computed from paid interest: deposit insurance (points) and the required
# reserve (taken here as points).
INSURANCE_POINTS = 0.48
RESERVE_POINTS = 4.5


def margin_from_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin earned on paid interest per month and cell.

    margin = interest x |funding rate / client rate - 1|, where the client
    rate is the balance-weighted cohort rate of the cell and the funding rate
    is the month's transfer price at the cell's tenor less insurance and
    reserve.  Null when the client rate is 0 or missing.
    """
    keys = ["report_dt", *BRIDGE_CELL]
    bridge = balance_bridge_report(spark, data_dir).select(*keys, "interest")
    client = A.weighted_rates(decoded_cohorts(spark, data_dir), keys, ["rate"], "balance").select(
        *keys, F.col("rate").alias("client_rate")
    )
    curve = ftp_curve(spark, data_dir, "mean", "FTP_DEP").select(
        "report_dt", "currency", "tenor_days",
        (F.col("value") - INSURANCE_POINTS - RESERVE_POINTS).alias("funding_rate"),
    )
    j = bridge.join(client, keys, "left").join(curve, ["report_dt", "currency", "tenor_days"], "left")
    ratio = F.when(F.col("client_rate") != 0, F.col("funding_rate") / F.col("client_rate"))
    return j.select(*keys, "interest", (F.col("interest") * F.abs(ratio - 1.0)).alias("margin"))


def maturity_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance per month and currency by months left to maturity, in buckets with
    exclusive upper bounds 2, 4, 7, 10, 12, 13, 19, 25, 31, 37, 43, 61 and a
    last bucket beyond five years."""
    return A.maturity_ladder(cohorts(spark, data_dir), by=("report_dt", "currency"))


def flow_totals(spark: SparkSession, data_dir: str, unit: float = 1e9) -> DataFrame:
    """Bridge flows by month and by month and segment, in billions, from one
    rollup over the bridge."""
    return A.flow_totals(balance_bridge_report(spark, data_dir), levels=("segment_code",), unit=unit)


def vintage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """By report month, open month and currency: balance, cohort rows, the
    balance-weighted transfer price of the open month, and each tenor's
    share of the vintage's balance."""
    c = decoded_cohorts(spark, data_dir)
    curve = ftp_curve(spark, data_dir, "mean", "FTP_DEP").select(
        F.col("report_dt").alias("open_month"), "currency", "tenor_days", F.col("value").alias("ftp")
    )
    priced = c.join(F.broadcast(curve), ["open_month", "currency", "tenor_days"], "left")
    per = priced.groupBy("report_dt", "open_month", "currency").agg(
        F.sum("balance").alias("balance"),
        F.count(F.lit(1)).alias("rows"),
        F.try_divide(F.sum(F.col("balance") * F.col("ftp")), F.sum(F.when(F.col("ftp").isNotNull(), F.col("balance")))).alias("ftp"),
        *[F.try_divide(F.sum(F.when(F.col("tenor_days") == t, F.col("balance"))), F.sum("balance")).alias(f"share_{t}d")
          for t in (90, 180, 365, 548, 730, 1095)],
    )
    return per


# Upper limits of a contract's balance for size buckets 1 to 4.
SIZE_LIMITS = (100_000, 400_000, 1_000_000, 2_000_000)


def cohorts_from_contracts(spark: SparkSession, data_dir: str, report_dt="2024-12-31") -> DataFrame:
    """The month-end cohorts that single deposit contracts add up to.

    Contracts live at ``report_dt`` form a cohort when they agree in book,
    start and close month, size, rounded rate, option, segment, currency and
    in whether they were renewed.  A contract counts as renewed when that
    happened more than 10 days after it was opened; it then starts anew.
    """
    at = F.lit(as_date(report_dt))
    live = contracts(spark, data_dir).where(
        (F.col("open_dt") <= at) & (F.col("close_dt").isNull() | (F.col("close_dt") > at))
        & (F.col("plan_close_dt") > F.last_day(at)) & (F.col("balance") > 0)
    )
    renewed = F.coalesce(F.datediff("last_renewal_dt", "open_dt") > 10, F.lit(False))
    start = F.when(renewed, F.col("last_renewal_dt")).otherwise(F.col("open_dt"))
    size = F.lit(1)
    for limit in SIZE_LIMITS:
        size = size + (F.col("balance") >= limit).cast("int")
    name = {
        "open_month": F.date_format(start, "yyyy-MM"), "close_month": F.date_format("plan_close_dt", "yyyy-MM"), "size_bucket": size,
        "period": (month_index("plan_close_dt") - month_index(start) + 1).cast("int"),
        "rate_bucket": F.least(F.greatest(F.ceil("rate"), F.lit(0)), F.lit(100)).cast("int"),
        "option_code": F.coalesce("option_code", F.lit(0)), "segment_code": F.col("segment_code"), "quality_flag": renewed.cast("int"),
        "currency": F.col("currency"),
    }
    return live.groupBy("book_id", *[c.alias(n) for n, c in name.items()]).agg(
        F.count("*").alias("contracts"), F.sum("balance").alias("amount"),
        (F.sum(F.col("rate") * F.col("balance")) / F.sum("balance")).alias("rate"), F.avg(F.dayofmonth("plan_close_dt")).alias("close_day"),
    ).select(at.alias("report_dt"), "book_id", F.concat_ws("_", *name).alias("cohort_name"), *name, "contracts", "amount", "rate", "close_day")


def portfolio_report(spark: SparkSession, data_dir: str, origin="2024-06-30", currency: str = "RUB") -> DataFrame:
    """Decoded cohort rows from the origin on, ordered by month, segment,
    top-up and withdrawal flags, then balance descending (cohort id breaks
    ties), as a report."""
    c = decoded_cohorts(spark, data_dir).where(
        (F.col("currency") == currency) & (F.col("report_dt") >= F.lit(as_date(origin)))
    )
    return c.select(
        "report_dt", "segment_code", "topup", "withdrawal", "book_id", "cohort_name", "option_code", "tenor_days",
        "term_months", "renewals", "runoff_kind", "rate", "balance",
    ).orderBy("report_dt", "segment_code", "topup", "withdrawal", F.col("balance").desc(), "book_id", "cohort_name")


def nest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per month and segment: the month, the segment and
    the list of its bridge rows (one per currency, option and tenor, in
    that order).  A document holds one month-segment's cells, a bounded
    list."""
    b = balance_bridge_report(spark, data_dir)
    cells = b.groupBy("report_dt", "segment_code").agg(
        F.sort_array(F.collect_list(F.struct(
            "currency", "option_code", "tenor_days", "balance", *A.BRIDGE_FLOWS
        ))).alias("cells")
    )
    return cells.select(
        "report_dt", "segment_code",
        F.to_json(F.struct(F.date_format("report_dt", "yyyy-MM-dd").alias("month"), "segment_code", "cells")).alias("document"),
    )


def bridge_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly bridge for tables without renewal labels, per currency
    and cell: closed = -(last month's maturing balance - this month's
    renewals in the cell); no interest term; the first month is dropped."""
    c = decoded_cohorts(spark, data_dir)
    cell = ["currency", "segment_code", "option_code", "tenor_days"]
    opened = month_index("open_month") == month_index("report_dt")
    none = F.lit(None).cast("double")
    current = F.struct(
        F.col("report_dt").alias("report_dt"), F.col("balance").alias("_bal"),
        F.when(opened & (F.col("renewal_count") < 1), F.col("balance")).alias("_new"),
        F.when(opened & (F.col("renewal_count") >= 1), F.col("balance")).alias("_ren"),
        F.when(F.col("option_code") == 0, F.col("runoff")).alias("_ew"),
        F.when(F.col("option_code") != 0, F.col("runoff")).alias("_ops"),
        none.alias("_mat"),
    )
    known = F.col("report_dt") < F.lit(last_snapshot(spark, data_dir))
    maturing = F.when(known & (month_index("close_month") == month_index("report_dt") + 1), F.struct(
        F.last_day(F.add_months("report_dt", 1)).alias("report_dt"), none.alias("_bal"), none.alias("_new"),
        none.alias("_ren"), none.alias("_ew"), none.alias("_ops"), F.col("balance").alias("_mat"),
    ))
    rows = c.select(*cell, F.inline(F.filter(F.array(current, maturing), lambda r: r.isNotNull())))

    def z(col):
        return F.coalesce(F.sum(col), F.lit(0.0))

    agg = rows.groupBy("report_dt", *cell).agg(
        z("_bal").alias("balance"), z("_new").alias("new"), z("_ren").alias("renewal"),
        (-(z("_mat") - z("_ren"))).alias("closed"), z("_ew").alias("early_withdrawal"), z("_ops").alias("operations"),
    )
    # one value: the table's first month, which has no previous month
    first = c.agg(F.min("report_dt")).first()[0]
    return agg.where(F.col("report_dt") != F.lit(first))


CLIENT_SHARES = ("share_unknown", "share_pensioner", "share_salary", "share_standard")


def cohort_mix(spark: SparkSession, data_dir: str, origin="2024-06-30", currency: str = "RUB") -> DataFrame:
    """Live cohorts at the origin with their segment's balance-tier shares
    (from the origin's packed strings, as a tier -> share map) and the four
    client-type shares, each the segment's maximum at the origin (missing
    is 0).  Both tables are per segment, so they are small and broadcast."""
    from fundcast.operators.shares import unpack_tier_shares

    origin = as_date(origin)
    snap = cohorts(spark, data_dir).where(F.col("report_dt") == F.lit(origin))
    tiers = unpack_tier_shares(snap).groupBy("segment_code").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("tier", "share")))).alias("tier_shares_map")
    )
    clients = snap.groupBy("segment_code").agg(*[F.coalesce(F.max(c), F.lit(0.0)).alias(c) for c in CLIENT_SHARES])
    live = live_portfolio(spark, data_dir, origin, currency).select(
        "book_id", "cohort_name", "report_dt", "segment_code", "option_code", "balance"
    )
    return live.join(F.broadcast(tiers), ["segment_code"], "left").join(F.broadcast(clients), ["segment_code"], "left").select(
        "book_id", "cohort_name", "report_dt", "segment_code", "option_code", "balance", "tier_shares_map",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in CLIENT_SHARES],
    )
