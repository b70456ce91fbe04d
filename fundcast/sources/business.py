"""New business (monthly inflow by book and cell) and deposit contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcast.functions.codes import normalise_currency
from fundcast.functions.maths import safe_div

CELL = ("segment", "option_code", "tenor_days")


def inflow_tenor_shares(new_business: DataFrame) -> DataFrame:
    """Clean monthly inflow per book and cell with each tenor's share.

    Exact repeats count once and segment spellings merge (trimmed,
    lower-case); inflow and contracts are summed and the rate is the
    inflow-weighted rate of rows that have one (their mean where the inflow is 0).  ``share`` is the tenor's part
    of the (month, book, segment, option) inflow, null when that is 0.
    """
    df = new_business.dropDuplicates().withColumn("segment", F.lower(F.trim("segment")))
    with_rate = F.col("rate").isNotNull() & ~F.isnan("rate")
    cells = df.groupBy("report_dt", "book_id", "segment", "option_code", "tenor_days").agg(
        F.sum("inflow").alias("inflow"),
        F.sum("contracts").cast("long").alias("contracts"),
        F.coalesce(
            safe_div(
                F.sum(F.when(with_rate, F.col("inflow") * F.col("rate"))),
                F.sum(F.when(with_rate, F.col("inflow"))),
            ),
            F.avg(F.when(with_rate, F.col("rate"))),
        ).alias("rate"),
    )
    w = Window.partitionBy("report_dt", "book_id", "segment", "option_code")
    total = F.sum("inflow").over(w)
    return cells.withColumn("share", F.when(total != 0, F.col("inflow") / total))


def dedupe_contracts(contracts: DataFrame) -> DataFrame:
    """One row per contract (repeated rows are copies); ``RUR`` is ``RUB``."""
    return contracts.dropDuplicates(["contract_id"]).withColumn(
        "currency", normalise_currency("currency")
    )
