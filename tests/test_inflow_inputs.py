"""Inputs of the inflow models by segment, and forecasts from past months."""

from __future__ import annotations

import math
import os
from datetime import date

import numpy as np
import pytest

from fundcast.plans import inflow


def test_each_segment_has_its_own_inputs(spark):
    months = [(date(2022, 11, 30), 6.0, 8.0, 5.0, 7.0, 8.0, 9.0, 4.0, 1e9), (date(2022, 12, 31), 9.0, 10.0, 8.0, 9.5, 10.0, 11.0, None, 3e9)]
    rows = [(seg, *m) for seg in inflow.INFLOW_SEGMENTS for m in months]
    names = "blended best best_r0s0 best_r1s1 ftp_180d ftp_365d savings_rate closures".split()
    table = spark.createDataFrame(rows, "segment string, report_dt date, " + ", ".join(f"{n} double" for n in names))
    found = {r.segment: r.asDict() for r in inflow._feature_columns(table, ["segment"]).where("report_dt = '2022-12-31'").collect()}
    bent = lambda x: 1 / (1 + math.exp(-x))
    expected = {
        "mass": {"option_spread": 1.5, "ftp_over_plain": 3.0, "savings_gap": bent(-5), "blended_change": 0.5, "closures_rate": 30.0,
                 "december": 1.0, "new_trend": 1.0},
        "priv": {"blended_over_plain": 1.0, "ftp_over_plain": 3.0, "savings_gap": bent(-5), "closures_rate": 30.0, "december": 1.0},
        "svip": {"blended_over_ftp": -2.0, "savings_over_plain": bent(-4), "blended_change": 0.5, "ftp_change": 0.25,
                 "closures_change": 2.0, "closures_rate": 30.0},
        "bvip": {"savings_over_best": -5.5, "savings_over_plain": bent(-4), "plain_change": 0.6, "closures_rate": 30.0},
    }
    for segment, inputs in expected.items():
        assert {k: found[segment][k] for k in inflow.INFLOW_INPUTS if found[segment][k]} == pytest.approx(inputs)
