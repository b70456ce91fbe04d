"""Rates, margins and the monthly step against values worked out by hand."""

from __future__ import annotations

import math
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from fundcast.operators import aggregates as A
from fundcast.operators import projection as P
from fundcast.operators import rates as R
from fundcast.operators.series import seasonal_profile
from fundcast.plans.margin import last_priced
from fundcast.sources.cohorts import cohort_peaks, flag_irregular

ORIGIN, MONTH = date(2024, 6, 30), date(2024, 7, 31)


@pytest.mark.parametrize("option, r, expected", [(0, -0.1, (-100_000, 9_000, 909_000)), (2, 0.1, (100_000, 10_000, 1_110_000))])
def test_a_cohort_ages_by_a_month(spark, option, r, expected):
    state = spark.sql(f"""SELECT 's' AS scenario_id, 'RUB' AS currency, date'{ORIGIN}' AS origin_dt, 1 AS horizon_months, 'c' AS cohort_id,
        0 AS segment_code, {option} AS option_code, 1 AS size_bucket, 13 AS period, date'{ORIGIN}' AS open_month, date'2025-06-30' AS close_month,
        12D AS rate, 1e6 AS balance, 1e6 AS principal, 0D AS renewal_count, 1D AS renewable_share, false AS irregular,
        0D AS incentive_lag, 1 AS age, 'old' AS kind""")
    grid = spark.sql(f"SELECT 's' AS scenario_id, 'RUB' AS currency, date'{MONTH}' AS report_dt, 'mass' AS segment, {option} AS option_code, 365 AS tenor_days, 12D AS rate")
    params = spark.createDataFrame(
        [(ORIGIN, 0, option, 0, None, None, None, None, r, 0.0, 0.0, 0.0)],
        "origin_dt date, segment_code int, option_code int, region int, cut1_col string, cut1_value double, cut2_col string, "
        "cut2_value double, intercept double, b_incentive double, b_incentive_lag double, b_elapsed_share double",
    )
    ratios = spark.createDataFrame([], "origin_dt date, segment_code int, option_code int, renew_ratio double")
    plan = spark.createDataFrame([(ORIGIN, "RUB", 0, 0, 365, 1, 7.0)], "origin_dt date, currency string, segment_code int, option_code int, tenor_days int, size_bucket int, amount double")
    rows = {x["kind"]: x for x in P.step(state, 1, grid, params, ratios, plan).collect()}
    assert (rows["old"]["runoff"], rows["old"]["interest"], rows["old"]["balance"]) == pytest.approx(expected)
    assert rows["new"]["balance"] == 7.0


def test_large_outflow_is_recaptured_and_targets_are_met(spark):
    run = "scenario_id string, currency string"
    new = spark.createDataFrame([("s", "RUB", 1e10), ("s", "RUB", 3e10)], run + ", balance double")
    for runoff, expected in ((-3e10, [1.7125e10, 5.1375e10]), (-2e10, [1e10, 3e10])):
        aged = spark.createDataFrame([("s", "RUB", runoff)], run + ", runoff double")
        assert sorted(r["balance"] for r in P._recapture(new, aged, P.RECAPTURE_LIMIT).collect()) == pytest.approx(expected)
    new = spark.createDataFrame([("s", "RUB", 200.0)], run + ", balance double")
    others = spark.createDataFrame([("s", "RUB", 800.0)], run + ", balance double")
    targets = spark.createDataFrame([("s", "RUB", 1100.0)], run + ", target_balance double")
    assert P._calibrate(new, others, targets).first()["balance"] == pytest.approx(300)


def test_blends_weigh_by_tenor_option_and_segment(spark):
    rows = [("mass", 0, 90, 8.0, 0.25, 0.5, 1.0), ("mass", 0, 180, 12.0, 0.75, 0.5, 1.0), ("mass", 3, 90, 6.0, 1.0, 0.5, 1.0),
            ("vip", 0, 90, 4.0, 1.0, 1.0, 3.0)]
    df = spark.createDataFrame(rows, "segment string, option_code int, tenor_days int, rate double, tenor_share double, option_share double, segment_weight double")
    df = df.select(F.lit("s").alias("scenario_id"), F.lit("RUB").alias("currency"), F.lit(MONTH).alias("report_dt"), "*")
    found = {(r["level"], r["segment"], r["option_code"]): r["rate"] for r in R.blend_rates(df).collect()}
    assert found == pytest.approx({
        ("tenor", "mass", 0): 11.0, ("tenor", "mass", 3): 6.0, ("tenor", "vip", 0): 4.0,
        ("option", "mass", None): 8.5, ("option", "vip", None): 4.0, ("total", None, None): (8.5 + 3 * 4) / 4,
    })
    # at 90 days (0.125 x 8 + 0.5 x 6) / 0.625 = 6.4, at 180 days 12
    assert {r["segment"]: r["best"] for r in R.best_blended_rate(df).collect()} == pytest.approx({"mass": 12.0, "vip": 4.0})


def test_scenarios_are_compared_and_repriced(spark):
    long = "currency string, param string, months_ahead int, value double"
    base = spark.createDataFrame([("RUB", "a", 1, 1.0), ("RUB", "a", 2, 2.0), ("RUB", "b", 1, 1.0), ("RUB", "b", 2, 5.0)], long)
    other = spark.createDataFrame([("RUB", "a", 1, 3.0), ("RUB", "a", 2, 1.0), ("RUB", "b", 1, 1.0), ("RUB", "b", 2, 6.0)], long)
    assert sorted((r["param"], r["diff"]) for r in R.scenario_diff(base, other).collect()) == [("a", -1.0), ("a", 2.0)]
    cell = "currency string, months_ahead int, tenor_days int, "
    grid = spark.createDataFrame([("RUB", 1, 90, 10.0), ("RUB", 1, 180, None), ("RUB", 2, 90, 10.0)], cell + "rate double")
    old, new = (spark.createDataFrame([("RUB", 1, 90, x), ("RUB", 1, 180, x)], cell + "ftp double") for x in (8.0, 12.0))
    assert {r["tenor_days"]: r["rate_new"] for r in R.rebase_to_curve(grid, old, new).collect()} == {90: 15.0, 180: 0.01}


def test_seasonal_profile_finds_the_wave_under_a_trend(spark):
    wave = F.sin(F.col("id") * (math.pi / 6))
    rows = spark.range(48).select(F.lit("x").alias("k"), F.last_day(F.add_months(F.lit("2020-01-31"), F.col("id").cast("int"))).alias("report_dt"),
                                  (100 + 2 * F.col("id") + 10 * wave).alias("v"))
    found = {r["month"]: r["seasonal"] for r in seasonal_profile(rows, ["k"], "report_dt", "v").collect()}
    assert found == pytest.approx({m: 10 * math.sin((m - 1) * math.pi / 6) for m in range(1, 13)}, abs=1e-6)
    assert seasonal_profile(rows.limit(23), ["k"], "report_dt", "v").count() == 0


def test_weighted_rates_flow_totals_and_coverage(spark):
    df = spark.createDataFrame([(MONTH, 0, 100.0, 5.0), (MONTH, 0, 300.0, 9.0), (MONTH, 1, 100.0, None)], "report_dt date, segment_code int, balance double, ftp double")
    assert A.weighted_rates(df, ["report_dt"], ["ftp"], "balance").first()["ftp"] == pytest.approx(3200 / 500)
    totals = A.flow_totals(df, unit=100.0, measures=["balance"]).collect()
    assert {(r["grouping_level"], r["segment_code"]): r["balance"] for r in totals} == {("all", None): 5.0, ("segment_code", 0): 4.0, ("segment_code", 1): 1.0}
    gap = A.curve_coverage(df, by=("report_dt",)).first()
    assert (gap["unpriced_balance"], gap["unpriced_share"], gap["unpriced_rows"]) == (100.0, 0.2, 1)


def test_irregular_rows_mark_their_cohort(spark):
    rows = [("a", 1, 2e5, 0.1, 0, 1.0), ("a", 2, 3e5, 0.1, 0, None), ("b", 1, 2e5, 0.1, 0, 1.0), ("c", 1, 1e5, 0.1, 0, 1.0), ("d", 1, 2e5, 6.0, 0, 1.0), ("e", 1, 2e5, 0.1, 3, 1.0)]
    df = spark.createDataFrame(rows, "cohort string, n int, balance double, growth double, quality_flag int, principal double").select(
        "*", F.lit(MONTH).alias("report_dt"), F.lit(date(2025, 7, 31)).alias("close_month"), F.lit(1.0).alias("market_rate_24m"), F.lit(2.0).alias("market_rate_3m")
    )
    peaks = cohort_peaks(df, ("cohort",))
    assert peaks.where("cohort = 'a' AND peak_balance = 3e5").count() == 2
    assert {r["cohort"] for r in flag_irregular(peaks, ("cohort",)).where("irregular").collect()} == {"a", "c", "d", "e"}


def test_renewed_cohorts_are_priced_at_their_renewal(spark):
    rows = [(0, date(2025, 1, 31)), (1, date(2025, 1, 31)), (1, date(2099, 12, 31))]
    df = spark.createDataFrame(rows, "quality_flag int, close_month date").select(
        "*", F.lit(date(2023, 1, 31)).alias("open_month"), F.lit(13).alias("period"), F.lit(MONTH).alias("report_dt"))
    assert [r[0] for r in df.select(last_priced()).collect()] == [date(2023, 1, 31), date(2024, 1, 31), date(2023, 1, 31)]
