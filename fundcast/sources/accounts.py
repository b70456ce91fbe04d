"""Current-account extracts and versioned dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.functions.codes import normalise_currency

PANEL_KEYS = ("salary_flag", "pensioner_flag", "segment_code")


def account_panel(funds: DataFrame, product: str | None = "CURRENT", currency: str | None = "RUB") -> DataFrame:
    """Monthly balance and account count per client-flag series.

    Product matching ignores case and surrounding spaces; ``RUR`` is ``RUB``.
    The decimal balance is summed exactly, then returned as double.
    """
    df = funds
    if product is not None:
        df = df.where(F.upper(F.trim("product")) == F.lit(product.upper().strip()))
    if currency is not None:
        df = df.where(normalise_currency("currency") == F.lit(currency))
    return (
        df.groupBy("report_dt", *PANEL_KEYS)
        .agg(F.sum("balance").alias("balance"), F.sum("accounts").alias("accounts"))
        .select(
            "report_dt",
            *PANEL_KEYS,
            F.col("balance").cast("double").alias("balance"),
            F.col("accounts").cast("long").alias("accounts"),
        )
    )


def current_versions(versions: DataFrame) -> DataFrame:
    """Versions that are not deleted."""
    return versions.where(~F.col("deleted"))
