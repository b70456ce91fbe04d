"""Bridge, margin and forecast jobs against values worked out by hand.

The small books here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundcast.operators import aggregates as A
from fundcast.operators.joins import daily_balances
from fundcast.operators.rates import cell_terms_from_scenario, rate_grid_detailed
from fundcast.plans import margin
from fundcast.plans.common import contracts, scenario_params

JAN, FEB, MAR = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)
COHORTS = (
    "report_dt date, segment_code int, option_code int, tenor_days int, open_month date, close_month date, "
    "renewal_count double, balance double, prev_balance double, runoff double, renewed_amount double"
)


def test_bridge_of_a_small_book_reconciles(spark):
    rows = [
        # matures in March after one month of interest and a withdrawal
        (JAN, 0, 0, 90, JAN, MAR, 0.0, 100.0, None, 0.0, None),
        (FEB, 0, 0, 90, JAN, MAR, 0.0, 91.0, 100.0, -10.0, 0.0),
        (MAR, 0, 0, 90, JAN, MAR, 0.0, 0.0, 91.0, 0.0, None),
        # closes after the last snapshot
        (FEB, 0, 0, 90, FEB, dt.date(2024, 4, 30), 0.0, 50.0, None, 0.0, None),
        (MAR, 0, 0, 90, FEB, dt.date(2024, 4, 30), 0.0, 51.0, 50.0, 0.0, None),
    ]
    cell = ["segment_code", "option_code", "tenor_days"]
    bridge = A.with_opening_balance(A.balance_bridge(spark.createDataFrame(rows, COHORTS), MAR, cell), cell)
    found = {r["report_dt"]: r for r in bridge.collect()}
    assert set(found) == {JAN, FEB, MAR}
    assert found[MAR]["closed"] == -91.0 and found[MAR]["interest"] == 1.0
    checked = A.reconcile(bridge).collect()
    assert all(r["ok"] and r["residual"] == pytest.approx(0.0) for r in checked)


def test_a_version_that_changes_within_a_day_gives_one_row(spark):
    t = dt.datetime
    ranges = [(1, t(2024, 1, 1), t(2024, 1, 5, 23, 59, 59))]
    versions = [
        (1, t(2024, 1, 1), t(2024, 1, 3, 11, 0, 0), False, 10.0), (1, t(2024, 1, 3, 11, 0, 1), t(2024, 1, 5, 23, 59, 59), False, 20.0),
    ]
    accounts = spark.createDataFrame(ranges, "account_id long, valid_from timestamp, valid_to timestamp")
    held = spark.createDataFrame(versions, "account_id long, valid_from timestamp, valid_to timestamp, deleted boolean, balance double")
    found = daily_balances(accounts, held, "2024-01-01", "2024-01-31").orderBy("day").collect()
    assert [r["day_balance"] for r in found] == [10.0, 10.0, 20.0, 20.0, 20.0]


def test_daily_book_equals_a_count_of_each_day(spark, sf0001):
    found = margin.daily_transfer_rate(spark, sf0001, "2024-03-01", "2024-03-31")
    book = contracts(spark, sf0001).withColumn("last", F.coalesce("close_dt", "plan_close_dt"))
    days = spark.sql("SELECT explode(sequence(date'2024-03-01', date'2024-03-31')) AS day")
    wanted = days.join(book, F.col("day").between(F.col("open_dt"), F.col("last"))).groupBy("day", "currency").agg(
        F.count("*").alias("n"), F.sum("balance").alias("held")
    )
    both = found.join(wanted, ["day", "currency"], "full").collect()
    assert both and all(r["contracts"] == r["n"] and r["balance"] == pytest.approx(r["held"]) for r in both)


def test_options_cost_the_depositor_in_the_detailed_grid(spark, sf0001):
    long = scenario_params(spark, sf0001)
    grid = rate_grid_detailed(long, cell_terms_from_scenario(long))
    mean = {r["option_code"]: r["rate"] for r in grid.groupBy("option_code").agg(F.avg("rate").alias("rate")).collect()}
    assert mean[3] < mean[0]
