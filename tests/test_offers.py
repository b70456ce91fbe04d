"""The search for rate offers: its laws on a small data set, and a margin worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fundcast.operators import projection as P
from fundcast.plans.offers import interest_margin, rate_offer_search

JUN, JUL = dt.date(2024, 6, 30), dt.date(2024, 7, 31)


def test_margin_of_balances_with_their_own_prices(spark):
    rows = [("1", "RUB", JUL, JUN, 0, 90, 1200.0, 1200.0 * 10), ("1", "RUB", JUL, JUL, 3, 365, 600.0, 600.0 * 9), ("1", "RUB", JUL, JUN, 1, 730, 50.0, 500.0)]
    balances = spark.createDataFrame(
        rows, "scenario_id string, currency string, report_dt date, price_month date, option_code int, tenor_days int, balance double, rate_sum double")
    prices = spark.createDataFrame([("RUB", JUN, 90, 16.0), ("RUB", JUL, 365, 15.0)], "currency string, price_month date, tenor_days int, ftp double")
    spreads = spark.createDataFrame([(dt.date(2024, 7, 1), 3, 365, 0.5)], "spread_month date, option_code int, tenor_days int, option_spread double")
    terms = spark.createDataFrame([("RUB", JUL, 5.0, 0.4)], "currency string, report_dt date, reserve double, insurance double")
    found = interest_margin(balances, prices, spreads, terms).first()
    # 16 less 5% reserve, 0.4 insurance and the client's 10 leaves 4.8; 15 leaves 4.35; the last balance has no price.
    assert found["margin"] == pytest.approx(1200 * 4.8 / 1200 + 600 * 4.35 / 1200)
    assert found["balance"] == 1850.0


def test_cohorts_that_renew_together_become_one(spark):
    """Made-up book: three cohorts mature in July, two of them with the same term."""
    state = spark.createDataFrame(
        [("s", "RUB", JUN, 2, f"c{i}", 0, 0, i + 1, period, JUN, JUL, 12.0, balance, balance, 0.0, 1.0, False, 0.0, 5, "old")
         for i, (period, balance) in enumerate([(7, 100.0), (7, 300.0), (13, 50.0)])],
        "scenario_id string, currency string, origin_dt date, horizon_months int, cohort_id string, segment_code int, option_code int, size_bucket int, "
        "period int, open_month date, close_month date, rate double, balance double, principal double, renewal_count double, renewable_share double, "
        "irregular boolean, incentive_lag double, age int, kind string")
    grid = spark.createDataFrame([("s", "RUB", JUL, "mass", 0, t, r) for t, r in ((180, 11.0), (365, 10.0))],
                                 "scenario_id string, currency string, report_dt date, segment string, option_code int, tenor_days int, rate double")
    params = spark.createDataFrame([], "origin_dt date, segment_code int, option_code int, region int, cut1_col string, cut1_value double, cut2_col string, "
                                   "cut2_value double, intercept double, b_incentive double, b_incentive_lag double, b_elapsed_share double")
    ratios = spark.createDataFrame([(JUN, 0, 0, 0.5)], "origin_dt date, segment_code int, option_code int, renew_ratio double")
    plan = spark.createDataFrame([], "origin_dt date, currency string, segment_code int, option_code int, tenor_days int, size_bucket int, amount double")
    rows = P.step(state, 1, grid, params, ratios, plan).collect()
    renewed = sorted((r["period"], r["balance"], r["rate"], r["close_month"]) for r in rows if r["kind"] == "renewed")
    assert renewed == [(7, 200.0, 11.0, dt.date(2025, 1, 31)), (13, 25.0, 10.0, dt.date(2025, 7, 31))]
    assert sum(r["closed"] for r in rows if r["kind"] == "closing") == -225.0
