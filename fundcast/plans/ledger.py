"""Interest-ledger and contract jobs: point-in-time customer attributes,
interest expense by product and segment, tenor matching and repricing.

The ledger is the largest table and one pooled customer holds about a tenth
of its entries.  The customer-version join is an equi-join on customer with
the validity range as a residual condition; adaptive execution broadcasts
the version table when its measured size allows and otherwise splits the
hot customer's partition across tasks (skew-join handling), so no task has
to hold that customer's entries alone.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.functions.codes import normalise_currency
from fundcast.functions.dates import month_end
from fundcast.operators.joins import join_point_in_time, match_tenor_band as match_band
from fundcast.plans.common import contracts
from fundcast.sources.tables import read_table

LOG = logging.getLogger(__name__)
PARTY_ATTRS = ["segment_code", "salary_flag", "pensioner_flag", "region"]


def _entries(spark, data_dir):
    # rows that share an entry id are copies of one posting
    return read_table(spark, data_dir, "ledger_entries").dropDuplicates(["entry_id"])


def _parties(spark, data_dir):
    return read_table(spark, data_dir, "party_versions").withColumn("region", F.upper(F.trim("region")))


def point_in_time_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger entry with the customer attributes valid at its time."""
    entries = _entries(spark, data_dir).select("entry_id", "entry_ts", "customer_id")
    joined = join_point_in_time(entries, _parties(spark, data_dir), "customer_id", "entry_ts", dim_cols=PARTY_ATTRS)
    return joined.select("entry_id", "entry_ts", "customer_id", *PARTY_ATTRS)


# First match wins, by number: column, beginning of its text, product.
PRODUCT_RULES = (
    (1, "product_group", "DEPOSIT", "deposits"),
    (2, "product_code", "SAV", "savings"),
    (3, "product_group", "SAVINGS", "savings"),
)
UNCOVERED_PRODUCT = "current"


def classify_interest_entries(spark: SparkSession, data_dir: str, rules=PRODUCT_RULES) -> DataFrame:
    """Every live interest posting with its product and the rule that gave it.

    ``rules`` are rows (number, column, prefix, product).  A rule holds where
    the column's text, trimmed and without regard to case, begins with the
    prefix; the lowest number that holds decides.  What no rule covers is
    ``current`` with a null ``rule_no``; its count and sum are logged.
    """
    entries = _entries(spark, data_dir).where(~F.col("deleted"))
    found = F.coalesce(*[
        F.when(F.startswith(F.upper(F.trim(column)), F.lit(prefix.upper())), F.struct(F.lit(number).alias("rule_no"), F.lit(product).alias("product")))
        for number, column, prefix, product in sorted(rules)
    ], F.lit(None).cast("struct<rule_no:int,product:string>"))
    out = entries.withColumn("_rule", found).select(
        "entry_id", month_end("entry_ts").alias("report_dt"), normalise_currency("currency", default="RUB").alias("currency"),
        F.coalesce("_rule.product", F.lit(UNCOVERED_PRODUCT)).alias("product"), "_rule.rule_no",
        (F.col("sign") * F.col("amount")).alias("interest"),
    )
    count, total = out.where("rule_no IS NULL").agg(F.count("*"), F.coalesce(F.sum("interest"), F.lit(0.0))).first()
    LOG.info("no rule covers %d postings with %.2f of interest", count, total)
    return out


def savings_interest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly interest expense by product, customer segment and currency.

    Live (non-deleted) postings, signed; the segment is the customer's at
    the posting time, 0 when unknown.  The aggregate is partial per task
    before the shuffle, so the hot customer adds rows but no hot key.
    """
    entries = _entries(spark, data_dir).where(~F.col("deleted")).select(
        "entry_ts", "customer_id", "product_group", "currency", "sign", "amount"
    )
    joined = join_point_in_time(entries, _parties(spark, data_dir), "customer_id", "entry_ts", dim_cols=["segment_code"])
    return joined.groupBy(
        month_end("entry_ts").alias("report_dt"),
        F.upper(F.trim("product_group")).alias("product"),
        F.coalesce(F.col("segment_code"), F.lit(0)).cast("int").alias("segment_code"),
        normalise_currency("currency", default="RUB").alias("currency"),
    ).agg(
        F.sum(F.col("sign") * F.col("amount")).alias("interest"),
        F.count(F.lit(1)).alias("entries"),
    )


def match_tenor_band(spark: SparkSession, data_dir: str, tol: int = 25) -> DataFrame:
    """Each contract's deposit tenor within ``tol`` days of its term, or null."""
    return match_band(contracts(spark, data_dir), "term_days", tol).select("contract_id", "term_days", "tenor_days")


# Contracts closing on or after this date are priced at their first opening.
REPRICING_CLOSE_LIMIT = "2030-01-01"


def repricing_date(spark: SparkSession, data_dir: str, renewal_gap_days: int = 10) -> DataFrame:
    """The date a deposit was last priced.

    A contract is renewed when its last renewal is more than 10 days after
    opening; a renewed contract closing before 2030 was priced at close
    minus its term, others at opening.
    """
    c = contracts(spark, data_dir)
    renewed = F.coalesce(F.datediff("last_renewal_dt", "open_dt") > renewal_gap_days, F.lit(False))
    repriced = F.when(
        renewed & (F.col("plan_close_dt") < F.lit(REPRICING_CLOSE_LIMIT).cast("date")),
        F.date_sub("plan_close_dt", F.col("term_days")),
    ).otherwise(F.col("open_dt"))
    return c.select("contract_id", renewed.alias("renewed"), repriced.alias("repriced_dt"))
