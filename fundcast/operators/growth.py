"""Growth of many series forecast by pooled lines, one for each month ahead.

The log growth of a series from a month to the h-th month after it is fitted
on what the series did before and on how rates, season and regimes move in
between.  Rows are only summed: every task adds up the products of its rows by
months ahead and final month, and an origin's model is solved from the sums of
the months up to it.  Any number of origins so costs one pass over the rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundcast.functions.dates import month_index
from fundcast.operators.regression import lasso_gram

# Months back over which a series' own growth and the past moves of rates are taken.
GROWTH_SPANS = (1, 2, 3, 6, 12)
RATE_SPANS = (1, 3)


def own_growth(panel: DataFrame, keys, value: str) -> DataFrame:
    """``panel`` with its month number ``m``, the log ``ln`` of ``value`` (null
    unless positive) and ``own``, the log growth over each of the past spans."""
    logs = panel.withColumn("m", month_index("report_dt")).withColumn("ln", F.when(F.col(value) > 0, F.ln(value)))
    by_month = Window.partitionBy(*keys).orderBy("m")
    return logs.withColumn("own", F.array(*[F.col("ln") - F.first("ln").over(by_month.rangeBetween(-k, -k)) for k in GROWTH_SPANS]))


def past_moves(levels: DataFrame, rates) -> DataFrame:
    """Per month number ``m`` the ``levels`` array and ``past``, the change of each rate over the past spans."""
    # one row a month
    by_month = Window.partitionBy(F.lit(0)).orderBy("m")
    past = [F.col(r) - F.first(r).over(by_month.rangeBetween(-k, -k)) for r in rates for k in RATE_SPANS]
    return levels.select("m", "levels", F.array(*past).alias("past"))


def _moves(later: Column, now: Column) -> Column:
    return F.zip_with(later, now, lambda a, b: a - b)


def growth_sums(panel: DataFrame, keys, months: DataFrame, horizon: int) -> DataFrame:
    """Sums of products of (1, growth, inputs) by months ahead ``h`` and final
    month ``until``, with the smallest and largest value of each input.

    ``panel`` comes from ``own_growth`` and ``months`` from ``past_moves``.
    Pairs of months with anything missing are left out.
    """
    by_month = Window.partitionBy(*keys).orderBy("m")
    later = F.array(*[F.first("ln").over(by_month.rangeBetween(h, h)) for h in range(1, horizon + 1)])
    pairs = panel.withColumn("later", later).select("m", "ln", "own", F.posexplode("later").alias("h", "ln_later")).withColumn(
        "h", F.col("h") + 1
    )
    spans = months.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")).join(
        months.select(F.col("m").alias("until"), F.col("levels").alias("later")), F.col("until") == F.col("m") + F.col("h")
    ).select("m", "h", "until", F.concat("past", _moves(F.col("later"), F.col("levels"))).alias("outer"))
    # months x months ahead: a calendar, whatever the number of series
    rows = pairs.join(F.broadcast(spans), ["m", "h"]).select(
        "h", "until", F.concat(F.array(F.lit(1.0), F.col("ln_later") - F.col("ln")), "own", "outer").alias("row")
    ).where(~F.exists("row", lambda v: v.isNull() | F.isnan(v)))
    schema = "h int, until int, products array<double>, low array<double>, high array<double>"

    def merged(parts: dict) -> pd.DataFrame:
        return pd.DataFrame(
            [(h, until, products.ravel(), low, high) for (h, until), (products, low, high) in parts.items()],
            columns=["h", "until", "products", "low", "high"],
        )

    def add(parts: dict, key, products, low, high):
        if key in parts:
            before = parts[key]
            products, low, high = before[0] + products, np.minimum(before[1], low), np.maximum(before[2], high)
        parts[key] = products, low, high

    def within_task(batches):
        parts: dict = {}
        for batch in batches:
            for key, group in batch.groupby(["h", "until"])["row"]:
                x = np.vstack(group.to_numpy())
                add(parts, key, x.T @ x, x.min(0), x.max(0))
        yield merged(parts)

    def over_tasks(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        parts: dict = {}
        for row in group.itertuples():
            add(parts, key, row.products, row.low, row.high)
        return merged(parts)

    return rows.mapInPandas(within_task, schema).groupBy("h", "until").applyInPandas(over_tasks, schema)


def fit_growth(sums: DataFrame, origins, alpha: float) -> DataFrame:
    """A lasso per origin and month ahead, on the months up to the origin.

    Growth and inputs are standardised, so ``alpha`` is the correlation below
    which an input counts for nothing.  Returns origin_dt, h, the mean growth
    and, per input, ``slope``, ``mean``, ``low`` and ``high``.  An origin with
    no pair of months before it has no row.
    """
    ends = [(o, o.year * 12 + o.month - 1) for o in origins]

    def fit(key: tuple, months: pd.DataFrame) -> pd.DataFrame:
        out = []
        for origin, last in ends:
            known = months[months["until"] <= last]
            if known.empty:
                continue
            total = np.sum(np.vstack(known["products"].to_numpy()), axis=0)
            total = total.reshape(2 * [int(np.sqrt(len(total)))])
            mean = total[0] / total[0, 0]
            spread = total / total[0, 0] - np.outer(mean, mean)
            size = np.diag(spread).copy()
            varies = size > 1e-10 * (1e-6 + mean**2)
            size = np.sqrt(np.where(varies, size, 1.0))
            alike = spread / np.outer(size, size) * np.outer(varies, varies)
            weights = lasso_gram(alike[2:, 2:], alike[2:, 1], alpha, iters=3000, tol=1e-7)
            low, high = np.vstack(known["low"].to_numpy()).min(0), np.vstack(known["high"].to_numpy()).max(0)
            out.append((origin, key[0], mean[1], weights * size[1] / size[2:], mean[2:], low[2:], high[2:]))
        return pd.DataFrame(out, columns=["origin_dt", "h", "mean_growth", "slope", "mean", "low", "high"])

    arrays = ", ".join(f"{c} array<double>" for c in ("slope", "mean", "low", "high"))
    return sums.groupBy("h").applyInPandas(fit, f"origin_dt date, h int, mean_growth double, {arrays}")


def predict_growth(panel: DataFrame, months: DataFrame, models: DataFrame, future: DataFrame, run) -> DataFrame:
    """Growth of every series from its run's origin to each month of ``future``.

    ``future`` has the ``run`` columns, origin_dt, h and the ``levels`` assumed
    for that month; a level that is missing stays where it is at the origin.
    An input beyond all that the model has seen counts as the nearest value
    seen, an unknown one as its mean.
    """
    start = months.select(F.col("m").alias("_m0"), "past", F.col("levels").alias("now"))
    spans = future.join(start, month_index("origin_dt") == F.col("_m0"), "left").join(models, ["origin_dt", "h"]).select(
        *run, "h", "mean_growth", "slope", "mean", "low", "high", F.col("_m0").alias("m"),
        F.concat("past", F.transform(_moves(F.col("levels"), F.col("now")), lambda v: F.coalesce(v, F.lit(0.0)))).alias("outer"),
    )
    rows = panel.where("ln IS NOT NULL").join(F.broadcast(spans), ["m"])
    rows = rows.withColumn("x", F.concat("own", "outer"))
    inputs = F.arrays_zip("x", "slope", "mean", "low", "high")
    effect = F.aggregate(inputs, F.lit(0.0), lambda total, i: total + F.coalesce(
        i["slope"] * (F.when(i["x"].isNotNull(), F.least(F.greatest(i["x"], i["low"]), i["high"])) - i["mean"]), F.lit(0.0)))
    return rows.withColumn("growth", F.col("mean_growth") + effect).drop(
        "mean_growth", "slope", "mean", "low", "high", "outer", "own", "x", "m", "ln")
