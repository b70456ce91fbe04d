"""Deposits by pricing tier: a split worked out by hand, and totals that must hold."""

from __future__ import annotations

import datetime as dt

import pytest
from fundcast.plans.tiers import deposits_by_tier, split_over_tiers

JUN, JUL = dt.date(2024, 6, 30), dt.date(2024, 7, 31)


def test_new_money_takes_the_shares_of_its_month(spark):
    run = "scenario_id string, currency string, "
    amounts = spark.createDataFrame(
        [("s", "RUB", JUL, 0, None, 100.0), ("s", "RUB", JUL, 0, JUL, 40.0), ("s", "RUB", JUL, 2, None, 7.0), ("s", "RUB", JUN, 1, None, 0.0)],
        run + "report_dt date, segment_code int, opened date, amount double")
    at_origin = spark.createDataFrame([("s", "RUB", 0, 1, 0.6), ("s", "RUB", 0, 2, 0.2)], run + "segment_code int, tier_no int, share double")
    migrated = spark.createDataFrame([("s", "RUB", JUL, 0, 1, 0.5), ("s", "RUB", JUL, 0, 2, 0.5)], run + "report_dt date, segment_code int, tier_no int, share double")
    found = {(r["report_dt"], r["segment_code"], r["tier_no"]): (r["amount"], r["share"]) for r in split_over_tiers(amounts, at_origin, migrated).collect()}
    assert found[JUL, 0, 1] == pytest.approx((75 + 20, 95 / 140)) and found[JUL, 0, 2] == pytest.approx((25 + 20, 45 / 140))
    assert found[JUL, 2, 0] == (7.0, 1.0) and found[JUN, 1, 0] == (0.0, None)
