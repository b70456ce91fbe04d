"""Cleaned inputs shared by the named jobs.

Each helper reads one raw table from the data folder given by the caller
and applies the cleaning every job agrees on.  Reading is lazy, so the
filters and column choices of the job that uses a helper reach the Parquet
scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.functions.codes import nan_to_null, normalise_currency
from fundcast.operators.rates import rate_grid as offered_rates
from fundcast.session import cut_lineage
from fundcast.sources.accounts import account_panel
from fundcast.sources.business import dedupe_contracts, inflow_tenor_shares
from fundcast.sources.cohorts import ingest_cohort_snapshots, select_live_portfolio
from fundcast.sources.feed import monthly_ftp_curve
from fundcast.sources.scenarios import ingest_scenarios, scenario_origins
from fundcast.sources.tables import read_table

# The month-end most jobs forecast from, unless told otherwise.
DEFAULT_ORIGIN = "2024-06-30"


def cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort snapshots, one row per book, cohort and month (latest load)."""
    return ingest_cohort_snapshots(read_table(spark, data_dir, "deposit_cohorts"))


def live_portfolio(spark: SparkSession, data_dir: str, origin=DEFAULT_ORIGIN, currency: str | None = "RUB") -> DataFrame:
    """Live cohorts at ``origin`` in one currency."""
    return select_live_portfolio(cohorts(spark, data_dir), origin, currency)


def inflow_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean monthly inflow per book and cell, with tenor shares."""
    return inflow_tenor_shares(read_table(spark, data_dir, "new_business"))


def contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_contracts(read_table(spark, data_dir, "deposit_contracts"))


def ftp_curve(spark: SparkSession, data_dir: str, how: str = "mean", code: str | None = None,
              currency: str | None = None) -> DataFrame:
    """Month-end transfer-price curve in percent, optionally one code and currency."""
    curve = monthly_ftp_curve(read_table(spark, data_dir, "ftp_feed"), how=how)
    if code is not None:
        curve = curve.where(F.col("rate_code") == code)
    if currency is not None:
        curve = curve.where(F.col("currency") == currency)
    return curve


def observed_rate(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Observed monthly market rate ``name`` per month and currency."""
    rates = read_table(spark, data_dir, "market_rates").where((F.col("rate_name") == name) & (F.col("scenario_id") == "ACTUAL"))
    return rates.groupBy("report_dt", normalise_currency("currency").alias("currency")).agg(F.max("value").alias(name))


def planned_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned deposit total per book, currency and month-end; the plan set last counts."""
    return read_table(spark, data_dir, "book_targets").groupBy("book_id", "currency", "target_dt").agg(
        F.max(F.struct("set_at", nan_to_null("target_balance").alias("target"))).alias("_last")
    ).select("book_id", "currency", "target_dt", F.col("_last.target").alias("target")).where("target IS NOT NULL")


def scenario_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed scenario parameters as long rows (unreadable payloads left out)."""
    long, _ = ingest_scenarios(read_table(spark, data_dir, "scenario_inputs"))
    return long


def scenario_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin and horizon per scenario and currency."""
    return scenario_origins(read_table(spark, data_dir, "scenario_inputs"))


@dataclass(frozen=True)
class Scenarios:
    """The scenarios that a forecast runs under."""

    # Origin and horizon of each run: scenario_id, currency, origin_dt, horizon_months.
    heads: DataFrame
    # Parameters by month, in long rows.
    params: DataFrame
    # Offered client rates by month and cell.
    grid: DataFrame

    @classmethod
    def submitted(cls, spark: SparkSession, data_dir: str, ids=None) -> Scenarios:
        """The submitted scenarios, or those of them named in ``ids``."""
        heads, params = scenario_heads(spark, data_dir), scenario_params(spark, data_dir)
        if ids is not None:
            heads, params = (t.where(F.col("scenario_id").isin(*ids)) for t in (heads, params))
        return cls(heads, params, offered_rates(params))

    def stored(self) -> Scenarios:
        """The same tables, written once for a job that reads them many times."""
        return Scenarios(cut_lineage(self.heads), cut_lineage(self.params), cut_lineage(self.grid))


def panel(spark: SparkSession, data_dir: str, product: str = "CURRENT", currency: str = "RUB") -> DataFrame:
    """Monthly current-account panel per client-flag series."""
    return account_panel(read_table(spark, data_dir, "account_funds"), product, currency)
