"""Search for the rate offers that earn the deposit book the most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundcast.operators import rates as R
from fundcast.operators.projection import priced_balances
from fundcast.plans.common import Scenarios, ftp_curve
from fundcast.plans.forecast import forecast_deposits
from fundcast.plans.margin import option_spreads


def shifted_offers(base: Scenarios, n: int, seed: int = 0) -> Scenarios:
    """``base`` itself as scenario 0, and ``n`` copies of it whose offered
    rates are shifted by one draw per segment and option."""
    def numbered(df: DataFrame) -> DataFrame:
        return df.withColumn("scenario_id", F.explode(F.sequence(F.lit(0), F.lit(int(n))).cast("array<string>")))

    grid = base.grid.withColumn("scenario_id", F.lit("0"))
    if n:
        shifted = R.shock_scenarios(base.grid, n, seed).withColumn("scenario_id", F.col("shock_no").cast("string"))
        grid = grid.unionByName(shifted.select(grid.columns))
    return Scenarios(numbered(base.heads), numbered(base.params), grid)


def interest_margin(balances: DataFrame, prices: DataFrame, spreads: DataFrame, terms: DataFrame) -> DataFrame:
    """Margin per run and month of balances grouped by their transfer price.

    ``balances``: (scenario_id, currency, report_dt, price_month, option_code,
    tenor_days, balance, rate_sum).  ``prices``: ftp per currency, month and
    tenor.  ``spreads``: option spread per month, option and tenor, 0 where
    missing.  ``terms``: reserve (%) and insurance (points) per currency and
    month.  All rates are percent a year; a month earns a twelfth.  Balance
    without a transfer price has no margin.
    """
    priced = balances.withColumn("spread_month", F.trunc("price_month", "month")).join(
        F.broadcast(prices), ["currency", "price_month", "tenor_days"], "left"
    ).join(F.broadcast(spreads), ["spread_month", "option_code", "tenor_days"], "left").join(
        F.broadcast(terms), ["currency", "report_dt"], "left"
    )
    earned = F.col("ftp") * (1 - F.col("reserve") / 100.0) - F.col("insurance") - F.coalesce("option_spread", F.lit(0.0))
    return priced.groupBy("scenario_id", "currency", "report_dt").agg(
        F.sum("balance").alias("balance"), F.sum((F.col("balance") * earned - F.col("rate_sum")) / 1200.0).alias("margin")
    )


def rate_offer_search(spark: SparkSession, data_dir: str, base: str = "SC0001", n: int = 100, seed: int = 0) -> DataFrame:
    """Many shifted rate offers, each with the deposit book it leads to,
    ranked by interest margin.

    Offer 0 is the scenario ``base`` as it is; offers 1 to ``n`` shift its
    client rates by one draw per segment and option.  New business, run-off
    and renewals react to every offer.  Offers are runs of one projection, so
    the number of Spark jobs does not depend on ``n``, and the models are
    fitted once.  Cohorts keep the transfer price and option spread of the
    month in which their rate was last set: an observed price up to the
    origin, the scenario's own after it.

    One row per currency and offer: the book's total in the last month, the
    margin over all months, and the rank of the offer by margin (ties go to
    the lower number).
    """
    scenarios = Scenarios.submitted(spark, data_dir, [base])
    offers = shifted_offers(scenarios, n, seed)
    balances = forecast_deposits(spark, data_dir, offers, summary=priced_balances)

    heads = scenarios.heads.select("currency", "origin_dt")
    observed = ftp_curve(spark, data_dir, "mean", "FTP_DEP").select("currency", F.col("report_dt").alias("price_month"), "tenor_days", F.col("value").alias("ftp"))
    planned = R.scenario_curve(scenarios.params).select("currency", F.col("report_dt").alias("price_month"), "tenor_days", "ftp")
    prices = observed.join(heads, "currency").where("price_month <= origin_dt").unionByName(
        planned.join(heads, "currency").where("price_month > origin_dt")
    ).drop("origin_dt")
    terms = R.scenario_wide(scenarios.params).select("currency", "report_dt", "reserve", "insurance")

    months = interest_margin(balances, prices, option_spreads(spark, data_dir), terms)
    zero = F.lit(0.0)
    last = F.col("report_dt") == F.last_day(F.add_months("origin_dt", F.col("horizon_months")))
    # A currency without deposits has its offers too.
    found = offers.heads.join(months, ["scenario_id", "currency"], "left").groupBy("currency", F.col("scenario_id").cast("int").alias("shock_no")).agg(
        F.coalesce(F.sum(F.when(last, F.col("balance"))), zero).alias("end_total"), F.coalesce(F.sum("margin"), zero).alias("margin")
    )
    order = Window.partitionBy("currency").orderBy(F.desc("margin"), "shock_no")
    return found.select("currency", "shock_no", "end_total", "margin", F.row_number().over(order).alias("rank_no"))
