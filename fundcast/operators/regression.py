"""Weighted least squares on Spark by sufficient statistics.

Fits never move rows to one place.  Spark sums the weighted cross-products
(the Gram matrix X'WX, X'Wy and y'Wy) per group with partial aggregation,
so a hot group is summed in every task before the shuffle, and only those
few numbers per group reach the solver.  Columns are centred on their group
means first (a separate small aggregate), which keeps the sums precise.
Small systems are solved with NumPy inside ``applyInPandas`` on the grouped
statistics table, which holds a handful of rows per group.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The NumPy solves run in Python tasks.  Their code (and the helpers of this
# package they call) is sent with each task by value, so executors need no
# installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])

# Relative tolerance below which a singular value counts as zero when the
# rank of a Gram matrix is checked.
RANK_TOL = 1e-10


def complete_rows(df: DataFrame, cols, weight: str) -> DataFrame:
    """Rows with every named column and the weight present and weight > 0."""
    cond = F.col(weight).isNotNull() & (F.col(weight) > 0)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(cond)


def centre(df: DataFrame, group, cols, weight: str) -> tuple[DataFrame, DataFrame]:
    """Subtract each group's weighted mean from ``cols``.

    Returns (centred rows, means) where means has ``m_<col>`` per group.  The
    means table has one row per group and is broadcast back to the rows.
    """
    w = F.col(weight)
    means = df.groupBy(*group).agg(
        *[(F.sum(w * F.col(c)) / F.sum(w)).alias(f"m_{c}") for c in cols]
    )
    centred = df.join(F.broadcast(means), list(group)).select(
        *[c for c in df.columns if c not in cols],
        *[(F.col(c) - F.col(f"m_{c}")).alias(c) for c in cols],
    )
    return centred, means


def gram_sums(df: DataFrame, by, y: str, xs, weight: str, intercept: bool = True) -> DataFrame:
    """Per ``by`` group: n, sum of weights and the entries of X'WX, X'Wy and y'Wy.

    Column ``g_i_j`` is sum(w x_i x_j) for i <= j and ``h_i`` is sum(w x_i y),
    where x_0 is the constant when ``intercept`` is set.
    """
    terms = ([F.lit(1.0)] if intercept else []) + [F.col(x) for x in xs]
    w = F.col(weight)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(w).alias("sw"), F.sum(w * F.col(y) * F.col(y)).alias("yy")]
    for i, a in enumerate(terms):
        aggs.append(F.sum(w * a * F.col(y)).alias(f"h_{i}"))
        for j in range(i, len(terms)):
            aggs.append(F.sum(w * a * terms[j]).alias(f"g_{i}_{j}"))
    return df.groupBy(*by).agg(*aggs)


def gram_columns(k: int) -> list[str]:
    out = ["n", "sw", "yy"]
    for i in range(k):
        out.append(f"h_{i}")
        for j in range(i, k):
            out.append(f"g_{i}_{j}")
    return out


def unpack(row, k: int):
    """(X'WX, X'Wy, y'Wy, n) from one row of ``gram_sums`` output."""
    g = np.zeros((k, k))
    h = np.zeros(k)
    for i in range(k):
        h[i] = row[f"h_{i}"]
        for j in range(i, k):
            g[i, j] = g[j, i] = row[f"g_{i}_{j}"]
    return g, h, float(row["yy"]), int(row["n"])


def solve(g: np.ndarray, h: np.ndarray, yy: float):
    """Coefficients and residual sum of squares, or (None, None) if X'WX is
    rank deficient."""
    if g.shape[0] == 0:
        return np.zeros(0), yy
    s = np.linalg.svd(g, compute_uv=False)
    if s.size == 0 or s[0] <= 0 or s[-1] <= RANK_TOL * s[0]:
        return None, None
    beta = np.linalg.solve(g, h)
    sse = yy - float(beta @ h)
    return beta, max(sse, 0.0)


def simple_wls(df: DataFrame, group, y: str, x: str, weight: str, min_rows: int = 3) -> DataFrame:
    """Weighted least-squares line y = a + b x per group, with weighted R².

    Two aggregates over the rows (weighted means, then centred sums); the
    closed form needs no solver.  Groups with fewer than ``min_rows`` rows or
    no spread in x get null coefficients.
    """
    rows = complete_rows(df, [y, x], weight)
    c, means = centre(rows, group, [y, x], weight)
    w = F.col(weight)
    sums = c.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(w * F.col(x) * F.col(x)).alias("sxx"),
        F.sum(w * F.col(x) * F.col(y)).alias("sxy"),
        F.sum(w * F.col(y) * F.col(y)).alias("syy"),
    ).join(means, list(group))
    ok = (F.col("rows") >= min_rows) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    intercept = F.col(f"m_{y}") - slope * F.col(f"m_{x}")
    sse = F.col("syy") - slope * F.col("sxy")
    r2 = F.when(ok & (F.col("syy") > 0), F.lit(1.0) - sse / F.col("syy"))
    return sums.select(
        *group, intercept.alias("intercept"), slope.alias("slope"), r2.alias("r2"),
        F.col("rows").cast("long").alias("rows"), "sxx", "sxy", "syy", f"m_{x}", f"m_{y}",
    )


def weighted_mean_over(col: str, weight: str, *keys) -> Column:
    """Weighted mean of ``col`` over a window of ``keys``."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys)
    return F.sum(F.col(weight) * F.col(col)).over(w) / F.sum(weight).over(w)


def solve_groups(stats: DataFrame, group, k: int, names, ridge: float = 0.0) -> DataFrame:
    """Solve each group's system from its ``gram_sums`` row with NumPy.

    ``ridge`` penalises the coefficients of standardised inputs, so it does not
    depend on their units; the constant, which comes first, is free.  An input
    that never varies gets no weight of its own.  Returns one row per group with a coefficient column per
    name, the residual sum of squares and ``ok`` (false when rank deficient).
    """
    group = list(group)
    out_fields = ", ".join([f"{c} {t}" for c, t in zip(group, [_spark_type(stats, c) for c in group])])
    coef_fields = ", ".join(f"{n} double" for n in names)
    schema = f"{out_fields}, {coef_fields}, sse double, ok boolean"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        g, h, yy, _ = unpack(row, k)
        if ridge and k > 1:
            spread = np.maximum(np.diag(g) - g[0] ** 2 / g[0, 0], 0.0)
            size = np.sqrt(np.diag(g))
            size[size == 0] = 1.0
            g = g + np.diag(ridge * spread / g[0, 0])
            beta = np.linalg.lstsq(g / np.outer(size, size), h / size, rcond=None)[0] / size
            sse = max(yy - float(beta @ h), 0.0)
        else:
            beta, sse = solve(g, h, yy)
        rec = {c: row[c] for c in group}
        for i, n in enumerate(names):
            rec[n] = float(beta[i]) if beta is not None else None
        rec["sse"] = sse
        rec["ok"] = beta is not None
        return pd.DataFrame([rec])

    return stats.groupBy(*group).applyInPandas(fit, schema)


def _spark_type(df: DataFrame, col: str) -> str:
    return df.schema[col].dataType.simpleString()


def lasso_gram(g: np.ndarray, c: np.ndarray, alpha: float, iters: int = 10000, tol: float = 1e-10) -> np.ndarray:
    """Lasso coefficients from the Gram form of centred data.

    Minimises (1/2n)|y - Xb|^2 + alpha |b|_1 given G = X'X/n and c = X'y/n,
    by cyclic coordinate descent.  A column with no variance keeps 0.
    """
    k = g.shape[0]
    b = np.zeros(k)
    for _ in range(iters):
        biggest = 0.0
        for j in range(k):
            if g[j, j] <= 0:
                continue
            rho = c[j] - g[j] @ b + g[j, j] * b[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / g[j, j]
            biggest = max(biggest, abs(new - b[j]))
            b[j] = new
        if biggest < tol:
            break
    return b


def insensitive_line(x: np.ndarray, y: np.ndarray, c: float, epsilon: float, sweeps: int = 2000) -> np.ndarray:
    """Intercept and slopes minimising |b|^2 / 2 + c sum(max(0, |y - fit| - epsilon)).

    Coordinate descent on the dual: every row has a multiplier within
    [-c, c], and the coefficients are the rows' sum by multiplier.
    """
    # the penalty meets only the intercept's distance from the median, and little of it
    constant, middle = 3.0, np.median(y)
    rows = np.column_stack([np.full(len(x), constant), x])
    norms = (rows**2).sum(1)
    multipliers, b = np.zeros(len(x)), np.zeros(rows.shape[1])
    for _ in range(sweeps):
        moved = 0.0
        for i, row in enumerate(rows):
            # the multiplier that fits this row, drawn towards 0 by the band
            exact = multipliers[i] + (y[i] - middle - row @ b) / norms[i]
            new = np.sign(exact) * min(max(abs(exact) - epsilon / norms[i], 0.0), c)
            b += (new - multipliers[i]) * row
            moved = max(moved, abs(new - multipliers[i]) * norms[i])
            multipliers[i] = new
        if moved < 1e-8:
            break
    b[0] = b[0] * constant + middle
    return b


def absorb_two_way(df: DataFrame, group, unit, time, cols, weight: str, passes: int = 20) -> DataFrame:
    """Remove unit and time fixed effects by alternating weighted demeaning.

    Each pass subtracts the weighted mean per unit (a window over one
    unit's rows) and then per (group, time) (an aggregate joined back),
    which converges to the two-way within transform; the group's grand
    weighted mean is added back at the end.  A pass joins the table to an
    aggregate of itself, so the table is checkpointed after every pass;
    otherwise the plan would double with each pass.
    """
    from pyspark.sql import Window

    from fundcast.session import cut_lineage

    group, unit, time, cols = list(group), list(unit), list(time), list(cols)
    w = F.col(weight)
    grand = df.groupBy(*group).agg(*[(F.sum(w * F.col(c)) / F.sum(w)).alias(f"_gm_{c}") for c in cols])
    out = df
    unit_w = Window.partitionBy(*unit)
    for _ in range(int(passes)):
        for c in cols:
            out = out.withColumn(c, F.col(c) - F.sum(w * F.col(c)).over(unit_w) / F.sum(w).over(unit_w))
        tm = out.groupBy(*group, *time).agg(*[(F.sum(w * F.col(c)) / F.sum(w)).alias(f"_tm_{c}") for c in cols])
        out = out.join(F.broadcast(tm), [*group, *time]).select(
            *[F.col(x) for x in out.columns if x not in cols], *[(F.col(c) - F.col(f"_tm_{c}")).alias(c) for c in cols]
        )
        out = cut_lineage(out)
    return out.join(F.broadcast(grand), group).select(
        *[F.col(x) for x in out.columns if x not in cols], *[(F.col(c) + F.col(f"_gm_{c}")).alias(c) for c in cols]
    )
