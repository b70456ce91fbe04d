"""Account balances under assumed rates, on small made-up panels."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundcast.operators import growth as G
from fundcast.plans import accounts

MONTHS = [d.date() for d in pd.date_range("2020-01-31", periods=54, freq="ME")]


def month_number(day: date) -> int:
    return day.year * 12 + day.month - 1


def test_pooled_line_is_the_lasso_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    rate = rng.normal(size=54).cumsum()
    logs = {s: 5 + np.cumsum(rng.normal(scale=0.05, size=54)) - 0.1 * rate for s in "ab"}
    rows = [(s, d, float(np.exp(v))) for s, ln in logs.items() for d, v in zip(MONTHS, ln) if (s, d) != ("a", MONTHS[20])]
    panel = G.own_growth(spark.createDataFrame([*rows, ("empty", MONTHS[5], None)], "s string, report_dt date, v double"), ["s"], "v")
    levels = spark.createDataFrame([(month_number(d), float(r)) for d, r in zip(MONTHS, rate)], "m int, r double")
    months = G.past_moves(levels.withColumn("levels", F.array("r")), ["r"])
    model = G.fit_growth(G.growth_sums(panel, ["s"], months, 3), [MONTHS[40], MONTHS[2]], 0.1).where("h = 3").collect()
    assert [m.origin_dt for m in model] == [MONTHS[40]]

    known = {(s, month_number(d)): np.log(v) for s, d, v in rows}
    first, pairs = month_number(MONTHS[0]), []
    for (s, m), ln in known.items():
        wanted = [(s, m - k) for k in G.GROWTH_SPANS] + [(s, m + 3)]
        if m + 3 <= month_number(MONTHS[40]) and all(w in known for w in wanted):
            i = m - first
            pairs.append([known[s, m + 3] - ln, *[ln - known[w] for w in wanted[:-1]],
                          *[rate[i] - rate[i - k] for k in G.RATE_SPANS], rate[i + 3] - rate[i]])
    z = np.array(pairs)
    assert model[0].mean_growth == pytest.approx(z[:, 0].mean()) and np.allclose(model[0].low, z[:, 1:].min(0))
    slopes = np.array(model[0].slope) * z[:, 1:].std(0) / z[:, 0].std()
    z = (z - z.mean(0)) / z.std(0)
    left = z[:, 1:].T @ (z[:, 0] - z[:, 1:] @ slopes) / len(z)
    # what a lasso leaves: no input correlates by more than the penalty, those in use by exactly it
    assert (np.abs(left) <= 0.1 + 1e-4).all() and slopes[-1] < 0
    assert np.allclose(left[slopes != 0], 0.1 * np.sign(slopes[slopes != 0]), atol=1e-4)


@pytest.fixture(scope="module")
def bank(spark):
    """Two branches whose balances fall as the key rate rises, one of them without a segment."""
    key = 8 + 3 * np.sin(np.arange(54) / 5.0)
    rates = spark.createDataFrame([(d, 6.0, 7.0, 8.0, float(k)) for d, k in zip(MONTHS, key)],
                                  "report_dt date, ftp_90d double, ftp_365d double, ftp_1095d double, key_rate double")
    rows = [(d, b, 0, 1, s, float(size * np.exp(-0.05 * k))) for d, k in zip(MONTHS, key) for b, s, size in (("x", None, 100), ("y", 1, 900))]
    return rates, spark.createDataFrame(rows, "report_dt date, branch_code string, salary_flag int, pensioner_flag int, segment_code int, balance double")


def assumed(spark, key_rates: dict, origins):
    rows = [(run, o, MONTHS[MONTHS.index(o) + h], None, None, None, r) for run, r in key_rates.items() for o in origins for h in (1, 2, 3)]
    return spark.createDataFrame(rows, "run string, origin_dt date, report_dt date, ftp_90d double, ftp_365d double, ftp_1095d double, key_rate double")


def test_a_higher_key_rate_lowers_balances(spark, bank):
    rates, rows = bank
    origin = MONTHS[45]
    found = accounts.forecast_accounts(rows, rates, assumed(spark, {"low": 6.0, "high": 10.0, "flat": None}, [origin]), ["run"]).toPandas()
    assert len(found) == 3 * 3 * 2 and found["forecast"].notna().all()
    total = found[found["months_ahead"] == 3].groupby("run")["forecast"].sum()
    assert total["low"] > 1.02 * total["high"]


def test_forecasts_know_nothing_after_their_origin(spark, bank):
    rates, rows = bank
    early, late = MONTHS[40], MONTHS[46]
    order = ["origin_dt", "branch_code", "months_ahead"]

    def forecasts(balances, origins):
        out = accounts.forecast_accounts(balances, rates, assumed(spark, {"r": 9.0}, origins), ["run"]).toPandas()
        return out[out["origin_dt"] == early].sort_values(order)["forecast"].to_numpy()

    alone = forecasts(rows, [early])
    changed = rows.withColumn("balance", F.when(F.col("report_dt") > F.lit(early), F.col("balance") * 7).otherwise(F.col("balance")))
    assert len(alone) == 6 and np.allclose(alone, forecasts(changed, [early, late]), rtol=1e-9)
    assert forecasts(rows.where("balance < 0"), [early]).size == 0


def test_every_rouble_scenario_has_its_own_balances(spark, sf0001):
    found = accounts.accounts_by_scenario(spark, sf0001).toPandas()
    assert not found.duplicated(["scenario_id", *accounts.SERIES_KEYS, "report_dt"]).any()
    assert found["forecast"].gt(0).all() and found["scenario_id"].nunique() > 1
