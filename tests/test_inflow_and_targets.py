"""Inflow under every scenario, planned totals, exports and late snapshots."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundcast.operators.projection import reacting_plan
from fundcast.operators.regression import gram_sums, insensitive_line, solve_groups
from fundcast.plans import accounts, inflow
from fundcast.plans.common import scenario_heads, scenario_params
from fundcast.plans.margin import mean_savings_balance
from fundcast.plans.scenarios import competitor_factor
from fundcast.sources.tables import conform_table


@pytest.mark.parametrize("job", [inflow.forecast_inflow_ols, inflow.forecast_inflow_arx, inflow.forecast_inflow_robust])
def test_inflow_forecasts_cover_every_scenario_month(spark, sf0001, job):
    rows = job(spark, sf0001).toPandas()
    months = scenario_params(spark, sf0001).select("scenario_id", "currency", "report_dt").distinct().count()
    assert len(rows) == months * rows["segment"].nunique()
    assert len(rows.groupby(["scenario_id", "currency"])) == scenario_heads(spark, sf0001).count()
    assert rows["inflow"].notna().all() and (rows["inflow"] >= 0).all()


def test_new_business_has_every_cell_and_keeps_segment_totals(spark, sf0001):
    month = ["scenario_id", "currency", "report_dt"]
    cells = inflow.new_business_forecast(spark, sf0001).toPandas()
    heads = scenario_heads(spark, sf0001).toPandas()
    assert len(cells) == 72 * heads["horizon_months"].sum() and not cells.duplicated([*month, "segment", "option_code", "tenor_days"]).any()
    assert cells["inflow"].notna().all() and (cells["inflow"] >= 0).all()
    mass = inflow.forecast_inflow_ols(spark, sf0001).where("segment = 'mass'").toPandas().set_index(month)["inflow"].sort_index()
    parts = cells[cells["segment"] == "mass"].groupby(month)["inflow"].sum().sort_index()
    assert np.allclose(parts, mass, rtol=1e-6, atol=1)


def test_inflow_never_gains_from_a_better_competitor(spark):
    gaps = spark.range(-100, 101).select((F.col("id") / 10).alias("x"))
    for segment in ("mass", "priv", "vip"):
        found = gaps.select("x", competitor_factor(F.lit(segment), F.col("x")).alias("f")).orderBy("x").toPandas()["f"]
        assert (found.diff().dropna() >= -1e-4).all()


def test_new_business_of_the_book_follows_the_forecast(spark):
    origin, month = date(2024, 6, 30), date(2024, 7, 31)
    runs = spark.createDataFrame([("low", "RUB", origin), ("high", "RUB", origin)], "scenario_id string, currency string, origin_dt date")
    rows = [(s, "RUB", month, "priv", 3, 365, x) for s, x in (("low", 100.0), ("high", 300.0))]
    forecast = spark.createDataFrame(rows, "scenario_id string, currency string, report_dt date, segment string, option_code int, tenor_days int, inflow double")
    cells = spark.createDataFrame([(origin, 1000.0), (date(2023, 6, 30), 9000.0)], "report_dt date, inflow double")
    book = spark.createDataFrame(
        [(origin, "RUB", 50.0, 50.0, origin, 1, 3, 2, 0.0), (origin, "RUB", 30.0, 30.0, origin, 1, 3, 2, 1.0)],
        "report_dt date, currency string, balance double, initial_balance double, open_month date, segment_code int, option_code int, size_bucket int, "
        "renewal_count double",
    )
    plan = reacting_plan(forecast, cells, book, runs, [origin]).toPandas()
    # the book opened 50 of the year's inflow of 1000, all of it in one size bucket; the other 30 were renewed
    assert dict(zip(plan["scenario_id"], plan["amount"])) == {"low": 5.0, "high": 15.0} and set(plan["size_bucket"]) == {2}


def test_mean_savings_balance_counts_day_ends(spark):
    versions = spark.sql("""SELECT * FROM VALUES
        ('RUR', 300.0D, false, timestamp'2024-06-11 09:00:00', timestamp'2024-06-20 11:59:59'),
        ('RUB', 600.0D, false, timestamp'2024-06-20 12:00:00', timestamp'5999-12-31 23:59:59'),
        ('RUB', 999.0D, true, timestamp'2024-06-01 00:00:00', timestamp'5999-12-31 23:59:59')
        AS t(currency, balance, deleted, valid_from, valid_to)""")
    found = {r["report_dt"]: r["total"] for r in mean_savings_balance(versions, date(2024, 5, 31), date(2024, 7, 31)).collect()}
    assert found == {date(2024, 6, 30): pytest.approx((9 * 300 + 11 * 600) / 30), date(2024, 7, 31): pytest.approx(600)}


def test_insensitive_line_recovers_a_plane_and_ignores_the_band():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 2))
    exact = 3 + x @ [2.0, -1.0]
    assert np.allclose(insensitive_line(x, exact, 1000.0, 0.0), [3, 2, -1], atol=0.02)
    noisy = exact + rng.uniform(-0.5, 0.5, 60)
    line = insensitive_line(x, noisy, 1000.0, 0.5)
    assert np.abs(noisy - line[0] - x @ line[1:]).max() < 0.51
    assert np.allclose(insensitive_line(x, rng.uniform(-0.5, 0.5, 60), 5.0, 1.5)[1:], 0, atol=1e-6)


def test_penalty_keeps_a_wave_beside_a_trend(spark):
    angle = F.col("t") * (np.pi / 6)
    rows = spark.range(60).select(F.col("id").cast("double").alias("t"), F.lit(1).alias("g"), F.lit(1.0).alias("w")).select(
        "*", F.sin(angle).alias("wave"), (1000 + 5 * F.col("t") + 10 * F.sin(angle)).alias("y")
    )
    names = ["intercept", "trend", "season"]
    found = solve_groups(gram_sums(rows, ["g"], "y", ["t", "wave"], "w"), ["g"], 3, names, ridge=1.0).first()
    assert found["season"] == pytest.approx(10, rel=0.1) and found["trend"] == pytest.approx(5, rel=0.1)


def test_account_backtest_compares_with_the_actual_month(spark, sf0001):
    rows = accounts.backtest_current_accounts(spark, sf0001, steps=0, horizon=2).toPandas()
    assert len(rows) and (rows["naive"] > 0).all()
    actual = accounts.branch_panel(spark, sf0001).agg(F.count("*")).first()[0]
    assert len(rows) <= actual and not rows.duplicated([*accounts.SERIES_KEYS, "report_dt"]).any()
    assert abs(rows["predicted"] / rows["truth"] - 1).median() < 0.2


def test_exported_names_and_types_are_restored(spark):
    export = spark.sql("""SELECT CAST(3 AS DECIMAL(20, 0)) AS `export."[N]"`, CAST(1.5 AS DECIMAL(9, 2)) AS `export."[AMOUNT]"`,
                          double('NaN') AS rate, 'x' AS other""")
    declared = "amount double, n bigint, rate double"
    once = conform_table(export, declared)
    assert once.dtypes == [("amount", "double"), ("n", "bigint"), ("rate", "double")]
    assert [tuple(r) for r in once.collect()] == [(1.5, 3, None)] == [tuple(r) for r in conform_table(once, declared).collect()]
    with pytest.raises(ValueError, match="missing"):
        conform_table(export, "missing int")
    with pytest.raises(ValueError, match="2 exported"):
        conform_table(export.withColumn("[RATE]", F.lit(1.0)), declared)
