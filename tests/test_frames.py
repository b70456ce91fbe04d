"""Table utilities on small built tables."""

from __future__ import annotations

import datetime as dt

from fundcast.operators.frames import append_future, select_cells, stack_products, time_split


def test_select_cells_and_or(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 2), (2, 3), (None, 0)], "segment_code int, option_code int")
    labels = {"option": {"__column__": "option_code", "no_topup": [0, 1], "topup": [2, 3]},
              "segment": {"__column__": "segment_code", "mass": [0], "vip": [2]}}
    got = sorted(tuple(r) for r in select_cells(df, {"option": ["no_topup"], "segment": ["mass", "vip"]}, labels).collect())
    assert got == [(0, 0), (0, 1)]


def test_time_split_by_cutoff_and_last_n(spark):
    rows = [("a", dt.date(2024, m, 1), float(m)) for m in range(1, 6)] + [("b", dt.date(2024, 1, 1), 9.0)]
    df = spark.createDataFrame(rows, "k string, report_dt date, v double")
    cut = {(r.k, r.report_dt): r.split for r in time_split(df, cutoff=dt.date(2024, 4, 1)).collect()}
    assert cut[("a", dt.date(2024, 3, 1))] == "train" and cut[("a", dt.date(2024, 4, 1))] == "test"
    last = {(r.k, r.report_dt): r.split for r in time_split(df, keys=["k"], last_n=2).collect()}
    assert [last[("a", dt.date(2024, m, 1))] for m in range(1, 6)] == ["train", "train", "train", "test", "test"]
    assert last[("b", dt.date(2024, 1, 1))] == "test"


def test_append_future_and_stack(spark):
    hist = spark.createDataFrame([(1, 10.0, "x")], "k int, v double, note string")
    fut = spark.createDataFrame([(2, 3.0)], "k int, extra double")
    both = append_future(hist, fut)
    assert both.columns == ["k", "v", "note"] and both.count() == 2
    shared = append_future(hist, fut, shared_only=True)
    assert shared.columns == ["k"]
    stacked = stack_products(deposits=hist, current=fut)
    assert set(stacked.columns) == {"k", "v", "note", "extra", "product"} and stacked.count() == 2
