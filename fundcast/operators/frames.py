"""Small table utilities: selecting cells by labels, train/test splits,
appending future rows and stacking product tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def select_cells(df: DataFrame, selection: dict, labels: dict) -> DataFrame:
    """Rows matching every attribute of ``selection``.

    ``selection`` maps an attribute to the labels chosen for it; ``labels``
    maps each attribute's labels to the column values they stand for, e.g.
    {"option": {"no_topup": [0, 1]}} with the column named by the attribute
    key's entry ``labels[attr]["__column__"]`` or the attribute itself.
    Within an attribute the labels are OR-ed, across attributes AND-ed.
    """
    conds = []
    for attr, chosen in selection.items():
        table = labels.get(attr, {})
        column = table.get("__column__", attr)
        values = [v for label in chosen for v in table.get(label, [label])]
        conds.append(F.col(column).isin(*values))
    return df.where(reduce(lambda a, b: a & b, conds)) if conds else df


def time_split(df: DataFrame, date_col: str = "report_dt", cutoff=None, keys=None, last_n: int | None = None) -> DataFrame:
    """Label rows ``train`` or ``test``: before ``cutoff`` is train, from it
    on is test; or, with ``last_n``, the last n rows of each series (by
    ``keys``) are test."""
    if (cutoff is None) == (last_n is None):
        raise ValueError("give exactly one of cutoff and last_n")
    if cutoff is not None:
        return df.withColumn("split", F.when(F.col(date_col) < F.lit(cutoff), "train").otherwise("test"))
    w = Window.partitionBy(*(keys or [])).orderBy(F.col(date_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).withColumn(
        "split", F.when(F.col("_rn") <= last_n, "test").otherwise("train")
    ).drop("_rn")


def append_future(history: DataFrame, future: DataFrame, shared_only: bool = False) -> DataFrame:
    """History rows followed by future rows: on the history's columns (the
    future's missing ones null), or only on the columns both share."""
    if shared_only:
        cols = [c for c in history.columns if c in future.columns]
        return history.select(*cols).unionByName(future.select(*cols))
    extra = [c for c in future.columns if c not in history.columns]
    return history.unionByName(future.drop(*extra), allowMissingColumns=True)


def stack_products(**tables: DataFrame) -> DataFrame:
    """One long table of several products' rows, tagged by ``product``;
    columns a product lacks are null."""
    tagged = [df.withColumn("product", F.lit(name)) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
