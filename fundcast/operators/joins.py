"""Join patterns: as-of lags, tenor lookups, point-in-time and grid joins.

Small tables with a fixed bound (tenor lists, segment and option tables,
patches) are broadcast explicitly.  Dimensions that grow with the data
(customer versions, balance versions) are joined without a hint: the
optimizer broadcasts them when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution splits
skewed keys (one pooled customer carries a large share of the ledger) when it
sort-merges them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcast.functions.codes import TENOR_DAYS, normalise_currency
from fundcast.functions.dates import as_date, month_index


def join_keys_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key.

    Series keys such as a client segment may be null for a whole series; a
    plain equi-join would drop that series' matches.  The right side's key
    columns are dropped from the result.
    """
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def asof_lags(df: DataFrame, keys, date_col: str, col: str, offsets, unit: str = "month") -> DataFrame:
    """Backward as-of self-join per series, written as range frames.

    For each offset k, ``{col}_lag{k}`` is the value on the latest row at or
    before date - k (months on the month index, or days), even if that value
    is null.  All lags share one ordering, so the plan has one exchange.
    """
    order = month_index(date_col) if unit == "month" else F.unix_date(F.col(date_col))
    out = df
    for k in offsets:
        w = Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -int(k))
        # the last row in the frame, whatever its value
        out = out.withColumn(f"{col}_lag{k}", F.last(col, ignorenulls=False).over(w))
    return out


def match_tenor_band(df: DataFrame, term_col: str = "term_days", tol: int = 25, tenors=TENOR_DAYS) -> DataFrame:
    """Tenor within ``tol`` days of the term; bands do not overlap, no match is null."""
    expr = F.lit(None).cast("int")
    for t in tenors:
        expr = F.when(F.abs(F.lit(t) - F.col(term_col)) < tol, F.lit(t)).otherwise(expr)
    return df.withColumn("tenor_days", expr.cast("int"))


def join_point_in_time(facts: DataFrame, dim: DataFrame, on: str, at: str,
                       valid_from: str = "valid_from", valid_to: str = "valid_to",
                       dim_cols=None) -> DataFrame:
    """Left interval join to the non-deleted version valid at ``at``.

    Both bounds are inclusive.  The dimension's deleted rows and unused
    columns are removed before the join, so the join reads only what it
    needs.  The equality key carries the join; the range is a residual.
    """
    d = dim
    if "deleted" in d.columns:
        d = d.where(~F.col("deleted"))
    keep = [c for c in (dim_cols or [c for c in d.columns if c not in (on, "deleted")])]
    d = d.select(F.col(on).alias("_dim_key"), *[F.col(c).alias(f"_dim_{c}") for c in set(keep) | {valid_from, valid_to}])
    cond = (
        (F.col(on) == F.col("_dim_key"))
        & (F.col(at) >= F.col(f"_dim_{valid_from}"))
        & (F.col(at) <= F.col(f"_dim_{valid_to}"))
    )
    joined = facts.join(d, cond, "left")
    out_cols = [F.col(c) for c in facts.columns] + [F.col(f"_dim_{c}").alias(c) for c in keep if c not in facts.columns]
    return joined.select(*out_cols)


def future_grid(series_keys: DataFrame, origin, horizon: int) -> DataFrame:
    """Every key row with each of the next ``horizon`` month-ends after ``origin``.

    A generator (``explode(sequence)``) per key row, not a join.
    """
    origin = as_date(origin)
    return series_keys.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))).alias("months_ahead")
    ).withColumn("report_dt", F.last_day(F.add_months(F.lit(origin), F.col("months_ahead"))))


def daily_balances(accounts: DataFrame, balances: DataFrame, start, end, min_balance: float = 1.0) -> DataFrame:
    """One row per account and day inside both its validity range and
    [start, end], with the balance version valid at the end of that day
    (balances over ``min_balance`` only), so a version that changes within a
    day gives one row.  Days come from ``explode(sequence)`` per account,
    not from a calendar nested-loop join."""
    start, end = as_date(start), as_date(end)
    lo = F.greatest(F.to_date("valid_from"), F.lit(start))
    # The last day whose end the range still covers.
    hi = F.least(F.date_sub(F.to_date(F.col("valid_to") + F.expr("INTERVAL 1 SECOND")), 1), F.lit(end))
    days = accounts.where(lo <= hi).select("*", F.explode(F.sequence(lo, hi)).alias("day"))
    bal = balances.where(~F.col("deleted") & (F.col("balance") > min_balance)).select(
        F.col("account_id").alias("_account"), F.col("valid_from").alias("b_from"), F.col("valid_to").alias("b_to"),
        F.col("balance").alias("day_balance"),
    )
    cond = (
        (F.col("account_id") == F.col("_account"))
        & (F.col("day") >= F.to_date("b_from"))
        & (F.col("day") < F.to_date(F.col("b_to") + F.expr("INTERVAL 1 SECOND")))
    )
    return days.join(bal, cond, "left").drop("_account", "b_from", "b_to")


def monthly_balances(versions: DataFrame, start, end, min_balance: float = 1.0) -> DataFrame:
    """Lowest and mean day-end balance of each account and month in [start, end].

    A version counts with the days of a month at whose end it was valid, so an
    account is never spread over days.  Days of the account on which it held no
    more than ``min_balance``, or had no version, count as 0.
    """
    start, end = as_date(start), as_date(end)
    # The last day whose end the version still covers.
    until = F.date_sub(F.to_date(F.col("valid_to") + F.expr("INTERVAL 1 SECOND")), 1)
    own = Window.partitionBy("account_id")
    spans = versions.where(~F.col("deleted")).select(
        "account_id", normalise_currency("currency").alias("currency"), "balance",
        F.greatest(F.to_date("valid_from"), F.lit(start)).alias("_a"), F.least(until, F.lit(end)).alias("_b"),
    ).where("_a <= _b").select("*", F.min("_a").over(own).alias("_lo"), F.max("_b").over(own).alias("_hi"))
    months = spans.select("*", F.explode(F.sequence(F.trunc("_a", "month"), F.trunc("_b", "month"), F.expr("INTERVAL 1 MONTH"))).alias("_m"))

    def days(first: str, last: str) -> F.Column:
        return F.datediff(F.least(last, F.last_day("_m")), F.greatest(first, "_m")) + 1

    held = F.col("balance") > min_balance
    return months.groupBy("account_id", "currency", F.last_day("_m").alias("report_dt")).agg(
        F.first(days("_lo", "_hi")).alias("days"),
        F.coalesce(F.sum(F.when(held, days("_a", "_b"))), F.lit(0)).alias("_held"),
        F.min(F.when(held, F.col("balance"))).alias("_low"),
        F.coalesce(F.sum(F.when(held, F.col("balance") * days("_a", "_b"))), F.lit(0.0)).alias("_sum"),
    ).select(
        "account_id", "currency", "report_dt", F.col("days").cast("int"),
        F.when(F.col("_held") < F.col("days"), F.lit(0.0)).otherwise(F.col("_low")).alias("lowest"),
        (F.col("_sum") / F.col("days")).alias("mean"),
    )


def missing_pairs(wanted: DataFrame, stored: DataFrame, keys) -> DataFrame:
    """Rows of ``wanted`` with no match in ``stored`` on ``keys``."""
    return wanted.join(stored.select(*keys).distinct(), list(keys), "left_anti")
