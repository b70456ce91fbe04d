"""Operators on small tables built here, checked against known values and
brute-force computations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from fundcast.operators import rates as R
from fundcast.operators import runoff as RO
from fundcast.operators.regression import simple_wls
from fundcast.plans.scenarios import competitor_factor
from fundcast.sources.scenarios import ingest_scenarios


def test_competitor_factor_mass_examples(spark):
    df = spark.createDataFrame([(-1.0,), (1.0,), (2.0,), (None,)], "x double")
    got = [r[0] for r in df.select(competitor_factor(F.lit("mass"), F.col("x"))).collect()]
    assert got[:3] == pytest.approx([0.944294, 1.055709, 1.304858], abs=1e-6)
    assert got[3] is None


def _scenario_long(spark, values):
    rows = [("S", "RUB", p, dt.date(2024, 7, 31), v) for p, v in values.items()]
    return spark.createDataFrame(rows, "scenario_id string, currency string, param string, report_dt date, value double")


def test_rate_grid_example(spark):
    values = {f"ftp_{t}d": 12.3 for t in (90, 180, 365, 548, 730, 1095)}
    values.update({f"margin_{t}d": 0.1 for t in (90, 180, 365, 548, 730, 1095)})
    values.update(reserve=4.5, insurance=0.48, spread_priv=0.4, spread_vip=0.8, spread_r0s1=0.0,
                  spread_r1s0=0.0, spread_r1s1=-1.2)
    grid = R.rate_grid(_scenario_long(spark, values)).where(F.col("tenor_days") == 90)
    got = {(r.segment, r.option_code): r.rate for r in grid.collect()}
    assert len(got) == 12
    assert got[("vip", 0)] == pytest.approx(11.1665)
    assert got[("priv", 0)] == pytest.approx(10.7665)
    assert got[("mass", 0)] == pytest.approx(10.3665)
    assert got[("mass", 3)] == pytest.approx(9.1665)


def test_rate_grid_null_input_gives_null(spark):
    values = {f"ftp_{t}d": 5.0 for t in (90, 180, 365, 548, 730, 1095)}
    values.update({f"margin_{t}d": 0.1 for t in (90, 180, 365, 548, 730, 1095)})
    values.update(reserve=None, insurance=0.48, spread_priv=0.4, spread_vip=0.8, spread_r0s1=0.0,
                  spread_r1s0=0.0, spread_r1s1=0.0)
    grid = R.rate_grid(_scenario_long(spark, values))
    assert grid.where(F.col("rate").isNotNull()).count() == 0


def test_shock_scenarios_same_shift_across_tenors_and_seed(spark):
    values = {f"ftp_{t}d": 8.0 for t in (90, 180, 365, 548, 730, 1095)}
    values.update({f"margin_{t}d": 0.1 for t in (90, 180, 365, 548, 730, 1095)})
    values.update(reserve=4.5, insurance=0.48, spread_priv=0.4, spread_vip=0.8, spread_r0s1=0.1,
                  spread_r1s0=0.2, spread_r1s1=0.3)
    grid = R.rate_grid(_scenario_long(spark, values))
    a = R.shock_scenarios(grid, 5, seed=7)
    b = R.shock_scenarios(grid, 5, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    per = a.groupBy("shock_no", "segment", "option_code").agg(F.countDistinct("shift").alias("n"), F.max("shift").alias("s"))
    rows = per.collect()
    assert all(r.n == 1 for r in rows)
    assert all(-2.0 <= r.s <= 2.0 for r in rows)
    assert all(r.s == 0.0 for r in rows if r.option_code == 1)


def test_ingest_scenarios_layouts_nan_and_quarantine(spark):
    # payloads made up for the test, in each accepted shape and one broken one
    rows = [
        ("K", "RUB", dt.date(2024, 6, 30), 2, "keyed", '{"FTP_90d ": [1.5, NaN, 9.9]}'),
        ("L", "RUR", dt.date(2024, 6, 30), 3, "list", '[{"name": "reserve", "values": [4.5, 4.6]}]'),
        ("W", "USD", dt.date(2023, 12, 31), 1, "list", '"[{\\"name\\": \\"insurance\\", \\"values\\": [0.48]}]"'),
        ("X", "EUR", dt.date(2023, 12, 31), 1, "keyed", "{not json"),
    ]
    inputs = spark.createDataFrame(rows, "scenario_id string, currency string, origin_dt date, horizon_months int, layout string, payload string")
    long, rejected = ingest_scenarios(inputs)
    got = {(r.scenario_id, r.currency, r.param, r.report_dt): r.value for r in long.collect()}
    assert got == {
        ("K", "RUB", "ftp_90d", dt.date(2024, 7, 31)): 1.5,
        ("K", "RUB", "ftp_90d", dt.date(2024, 8, 31)): None,
        ("L", "RUB", "reserve", dt.date(2024, 7, 31)): 4.5,
        ("L", "RUB", "reserve", dt.date(2024, 8, 31)): 4.6,
        ("W", "USD", "insurance", dt.date(2024, 1, 31)): 0.48,
    }
    assert [r.scenario_id for r in rejected.collect()] == ["X"]


def test_simple_wls_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g in (0, 1):
        for _ in range(200):
            x = rng.normal()
            w = float(rng.uniform(0.1, 5.0))
            rows.append((g, float(1.5 + 2.0 * g + (0.7 - g) * x + rng.normal(scale=0.3)), float(x), w))
    # rows the fit must ignore: null y, null x, zero and null weight
    rows += [(0, None, 1.0, 1.0), (0, 1.0, None, 1.0), (0, 5.0, 5.0, 0.0), (1, 5.0, 5.0, None)]
    df = spark.createDataFrame(rows, "g int, y double, x double, w double")
    fit = {r.g: r for r in simple_wls(df, ["g"], "y", "x", "w").collect()}
    for g in (0, 1):
        sub = [(y, x, w) for gg, y, x, w in rows if gg == g and y is not None and x is not None and w]
        y = np.array([s[0] for s in sub])
        X = np.column_stack([np.ones(len(sub)), [s[1] for s in sub]])
        W = np.array([s[2] for s in sub])
        beta = np.linalg.solve(X.T @ (X * W[:, None]), X.T @ (W * y))
        assert fit[g].intercept == pytest.approx(beta[0], rel=1e-9)
        assert fit[g].slope == pytest.approx(beta[1], rel=1e-9)
        assert fit[g].rows == 200


def brute_force_cut(y, X, w, col, candidates) -> float:
    """The candidate with the least squared error when both sides are fitted anew."""
    def error(mask):
        root = np.sqrt(w[mask])
        beta = np.linalg.lstsq(X[mask] * root[:, None], y[mask] * root, rcond=None)[0]
        return (((y[mask] - X[mask] @ beta) * root) ** 2).sum()

    return min(candidates, key=lambda c: error(col < c) + error(col >= c))


def test_threshold_search_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(400):
        inc = float(rng.uniform(-3, 3))
        lag = float(inc + rng.normal(scale=0.5))
        el = float(rng.uniform(0, 1))
        ml = int(rng.integers(1, 36))
        # planted break: run-off jumps when the incentive falls below -1
        y = (-0.05 if inc < -1.0 else -0.005) + 0.002 * inc + float(rng.normal(scale=0.002))
        rows.append((0, 0, y, float(rng.uniform(1, 10)), inc, lag, el, ml))
    df = spark.createDataFrame(rows, "segment_code int, option_code int, runoff_rate double, prev_principal double, "
                                     "incentive double, incentive_lag double, elapsed_share double, months_left int")
    fitted = RO.fit_thresholds(df, max_cuts=1)
    params = fitted.collect()
    assert {p.cut1_col for p in params} == {"incentive"}
    cut = params[0].cut1_value
    assert -1.3 < cut < -0.7
    # the same candidates refitted one by one pick the same cut
    candidates = sorted(set(df.agg(F.percentile_approx("incentive", list(RO.CUT_PERCENTILES), 10000)).first()[0]))
    y = np.array([r[2] for r in rows])
    w = np.array([r[3] for r in rows])
    X = np.column_stack([np.ones(len(rows)), [r[4] for r in rows], [r[5] for r in rows], [r[6] for r in rows]])
    best_cut = brute_force_cut(y, X, w, X[:, 1], candidates)
    assert cut == pytest.approx(best_cut)
    # scoring puts each row in its side of the cut and clips at zero for option 0
    scored = RO.score_runoff(df.withColumn("irregular", F.lit(False)), fitted)
    assert scored.where(F.col("runoff_pred") > 0).count() == 0


def test_score_runoff_zero_for_irregular_and_unmodelled(spark):
    params = spark.createDataFrame(
        [(0, 0, 0, None, None, None, None, -0.01, 0.0, 0.0, 0.0)],
        "segment_code int, option_code int, region int, cut1_col string, cut1_value double, cut2_col string, "
        "cut2_value double, intercept double, b_incentive double, b_incentive_lag double, b_elapsed_share double",
    )
    rows = spark.createDataFrame(
        [(0, 0, 1.0, None, 0.5, 10, False), (0, 0, 1.0, 0.2, 0.5, 10, True), (1, 2, 1.0, 0.1, 0.5, 10, False)],
        "segment_code int, option_code int, incentive double, incentive_lag double, elapsed_share double, "
        "months_left int, irregular boolean",
    )
    got = [r.runoff_pred for r in RO.score_runoff(rows, params).orderBy("segment_code", "irregular").collect()]
    assert got == pytest.approx([-0.01, 0.0, 0.0])


def test_month_index_round_trip(spark):
    from fundcast.functions.dates import month_from_index, month_index, parse_month

    df = spark.createDataFrame([("2024-02",), (" 2023-12 ",), ("bad",), (None,)], "m string")
    out = df.select(parse_month("m").alias("d")).select("d", month_from_index(month_index("d")).alias("back")).collect()
    assert out[0].d == dt.date(2024, 2, 29) and out[0].back == dt.date(2024, 2, 29)
    assert out[1].d == dt.date(2023, 12, 31)
    assert out[2].d is None and out[3].d is None


def test_two_way_demeaning_matches_closed_form_on_a_balanced_panel(spark):
    from fundcast.operators.regression import absorb_two_way

    rng = np.random.default_rng(5)
    rows = [(0, f"c{u}", t, float(rng.normal() + u + 0.5 * t), 1.0) for u in range(4) for t in range(5)]
    df = spark.createDataFrame(rows, "g int, unit string, t int, v double, w double")
    got = {(r.unit, r.t): r.v for r in absorb_two_way(df, ["g"], ["unit"], ["t"], ["v"], "w", passes=3).collect()}
    v = np.array([[r[3] for r in rows if r[1] == f"c{u}"] for u in range(4)])
    want = v - v.mean(axis=1, keepdims=True) - v.mean(axis=0, keepdims=True) + 2 * v.mean()
    for u in range(4):
        for t in range(5):
            assert got[(f"c{u}", t)] == pytest.approx(want[u, t], abs=1e-9)
