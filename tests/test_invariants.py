"""Identities the jobs must keep on the odd-rows tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundcast.plans import inflow, ledger, portfolio
from fundcast.plans.common import cohorts
from fundcast.sources.tables import read_table


def test_bridge_keys_unique_and_opening_is_last_month(spark, odd_dir):
    b = portfolio.balance_bridge_report(spark, odd_dir)
    keys = ["report_dt", "currency", "segment_code", "option_code", "tenor_days"]
    assert b.groupBy(*keys).count().where("count > 1").count() == 0
    prev = b.select(*[F.col(k) for k in keys if k != "report_dt"],
                    F.last_day(F.add_months("report_dt", 1)).alias("report_dt"), F.col("balance").alias("prev"))
    j = b.join(prev, keys, "left").where(~F.col("opening").eqNullSafe(F.col("prev")))
    assert j.count() == 0


def test_tenor_shares_sum_to_one(spark, odd_dir):
    s = inflow.inflow_tenor_shares(spark, odd_dir).where(F.col("share").isNotNull())
    sums = s.groupBy("report_dt", "book_id", "segment", "option_code").agg(F.sum("share").alias("s")).collect()
    assert sums and all(r.s == pytest.approx(1.0) for r in sums)


def test_allocated_inflow_adds_up_to_the_month(spark, odd_dir):
    alloc = inflow.allocate_inflow(spark, odd_dir).groupBy("report_dt").agg(F.sum("inflow").alias("a"))
    total = inflow.inflow_tenor_shares(spark, odd_dir).groupBy("report_dt").agg(F.sum("inflow").alias("t"))
    rows = alloc.join(total, ["report_dt"], "full").collect()
    assert rows and all(r.a == pytest.approx(r.t, rel=1e-9, abs=1e-6) for r in rows)


def test_opening_size_mix_is_a_full_grid_of_shares(spark, odd_dir):
    mix = portfolio.opening_size_mix(spark, odd_dir)
    assert mix.count() == 60
    sums = mix.groupBy("segment_code", "option_code").agg(F.sum("share").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in sums)


def test_one_row_per_ledger_entry(spark, odd_dir):
    pit = ledger.point_in_time_segment(spark, odd_dir)
    entries = read_table(spark, odd_dir, "ledger_entries").select("entry_id").distinct().count()
    assert pit.count() == entries == pit.select("entry_id").distinct().count()


def test_interest_counts_each_live_entry_once(spark, odd_dir):
    out = ledger.savings_interest_by_product(spark, odd_dir).agg(F.sum("entries")).first()[0]
    live = read_table(spark, odd_dir, "ledger_entries").dropDuplicates(["entry_id"]).where(~F.col("deleted")).count()
    assert out == live


@pytest.mark.parametrize("job", [
    portfolio.maturity_ladder, portfolio.vintage_profile,
])
def test_every_currency_of_the_book_is_reported(spark, sf001, job):
    wanted = {r[0] for r in cohorts(spark, sf001).select("currency").distinct().collect()}
    assert len(wanted) > 1
    assert {r[0] for r in job(spark, sf001).select("currency").distinct().collect()} == wanted
