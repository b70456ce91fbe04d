"""Savings balances by interval against a count of every day, and rules for interest postings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundcast.operators.aggregates import minimum_balance
from fundcast.operators.joins import daily_balances, monthly_balances
from fundcast.plans import ledger, margin
from fundcast.sources.tables import read_table


def test_monthly_balances_equal_a_count_of_each_day(spark, sf0001):
    versions = read_table(spark, sf0001, "balance_versions")
    accounts = versions.where(~F.col("deleted")).groupBy("account_id").agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"))
    span = dt.date(2023, 2, 10), dt.date(2024, 3, 31)
    daily = daily_balances(accounts, versions, *span).select("account_id", F.last_day("day").alias("report_dt"), F.coalesce("day_balance", F.lit(0.0)).alias("b"))
    wanted = {(r[0], r[1]): tuple(r[2:]) for r in daily.groupBy("account_id", "report_dt").agg(F.min("b"), F.avg("b"), F.count("*")).collect()}
    found = {(r["account_id"], r["report_dt"]): (r["lowest"], r["mean"], r["days"]) for r in monthly_balances(versions, *span).collect()}
    assert len(found) > 100
    for key, values in wanted.items():
        # a month without any version has no row, and adds nothing
        assert found.get(key, (0.0, 0.0, values[2])) == pytest.approx(values)
    lowest = {r["report_dt"]: r["min_balance"] for r in minimum_balance(daily, value="b").collect()}
    totals = margin.savings_minimum_balance(spark, sf0001, *span).groupBy("report_dt").agg(F.sum("min_balance").alias("total")).collect()
    assert {r["report_dt"]: r["total"] for r in totals} == pytest.approx(lowest)


def test_savings_jobs_keep_currencies_apart(spark, sf0001):
    for job in (margin.savings_minimum_balance, margin.account_margin, margin.forecast_savings):
        found = job(spark, sf0001).toPandas()
        keys = [c for c in ("report_dt", "currency", "product", "segment_code") if c in found]
        assert found["currency"].nunique() > 1 and not found.duplicated(keys).any()
    assert (found["forecast"] > 0).all()


def test_other_rules_change_only_the_product(spark, sf0001):
    plain = ledger.classify_interest_entries(spark, sf0001)
    rules = [(7, "product_group", "", "any"), (2, "product_group", "dep", "term")]
    other = ledger.classify_interest_entries(spark, sf0001, rules)
    same = ["entry_id", "report_dt", "currency", "interest"]
    assert plain.select(same).exceptAll(other.select(same)).count() == 0
    found = {(r["product"], r["rule_no"]) for r in other.select("product", "rule_no").distinct().collect()}
    assert found <= {("any", 7), ("term", 2)} and ("any", 7) in found
    assert other.exceptAll(ledger.classify_interest_entries(spark, sf0001, rules[::-1])).count() == 0
