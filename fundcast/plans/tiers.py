"""The deposit book by pricing tier under every scenario."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundcast.functions.dates import month_index
from fundcast.operators.projection import RUN, origins_of
from fundcast.plans.common import Scenarios, cohorts
from fundcast.plans.forecast import forecast_deposits
from fundcast.plans.scenarios import migrate_tiers, tier_shares

AMOUNTS = (*RUN, "report_dt", "segment_code", "opened", "amount")


def amounts_by_opening(rows: DataFrame) -> DataFrame:
    """A month's balance per segment and, for what new money opened since the
    origin, the month in which it did."""
    anew = (F.col("renewal_count") < 1) & (F.col("open_month") > F.col("origin_dt"))
    return rows.where(F.col("kind") != "closing").groupBy(
        *RUN, "report_dt", "segment_code", F.when(anew, F.last_day("open_month")).alias("opened")
    ).agg(F.sum("balance").alias("amount"))


def split_over_tiers(amounts: DataFrame, at_origin: DataFrame, migrated: DataFrame) -> DataFrame:
    """``amounts`` split over the tiers of their segment.

    ``at_origin``: (scenario_id, currency, segment_code, tier_no, share) for
    whatever was on the book, or renewed.  ``migrated``: the same per
    ``report_dt`` for what opened in that month.  Shares are divided by their
    sum; a segment without any has the one tier 0.
    """
    def whole(shares: DataFrame, keys: list[str], name: str) -> DataFrame:
        total = F.sum("share").over(Window.partitionBy(*keys))
        parts = shares.withColumn("share", F.col("share") / F.when(total > 0, total)).where("share IS NOT NULL")
        return parts.groupBy(*keys).agg(F.collect_list(F.struct(F.col("tier_no").cast("int").alias("tier_no"), "share")).alias(name))

    segment = [*RUN, "segment_code"]
    opened = migrated.withColumnRenamed("report_dt", "opened")
    tiers = F.coalesce("_new", "_old", F.array(F.struct(F.lit(0).alias("tier_no"), F.lit(1.0).alias("share"))))
    # Tiers are as few as scenarios x months x segments.
    split = amounts.join(F.broadcast(whole(at_origin, segment, "_old")), segment, "left").join(
        F.broadcast(whole(opened, [*segment, "opened"], "_new")), [*segment, "opened"], "left"
    ).select(*RUN, "report_dt", "segment_code", "amount", F.inline(tiers))
    out = split.groupBy(*RUN, "report_dt", "segment_code", "tier_no").agg(F.sum(F.col("amount") * F.col("share")).alias("amount"))
    total = F.sum("amount").over(Window.partitionBy(*RUN, "report_dt", "segment_code"))
    return out.withColumn("share", F.try_divide("amount", total))


def deposits_by_tier(spark: SparkSession, data_dir: str, scenarios=None) -> DataFrame:
    """How much of the deposit book lies in each pricing tier, by month and
    segment under every scenario (or those named in ``scenarios``).

    What is on the book at a scenario's origin keeps the tier shares of its
    segment, also when it renews.  What new money opens takes the shares to
    which the month's rates have moved depositors, and keeps them.
    """
    chosen = Scenarios.submitted(spark, data_dir, scenarios)
    runs = chosen.heads.select(*RUN, "origin_dt")
    live = cohorts(spark, data_dir).where((month_index("close_month") > month_index("report_dt")) & (F.col("balance") > 0))
    start = live.join(F.broadcast(runs), (live["report_dt"] == F.col("origin_dt")) & (live["currency"] == runs["currency"])).drop(live["currency"]).groupBy(
        *RUN, "report_dt", "segment_code"
    ).agg(F.sum("balance").alias("amount")).withColumn("opened", F.lit(None).cast("date"))
    amounts = start.select(*AMOUNTS).union(forecast_deposits(spark, data_dir, chosen, summary=amounts_by_opening).select(*AMOUNTS))

    def known_at_origins(job) -> DataFrame:
        """What ``job`` gives at each origin (a handful)."""
        found = [job(spark, data_dir, origin).withColumn("origin_dt", F.lit(origin)) for origin in origins_of(runs)]
        return reduce(DataFrame.unionByName, found)

    at_origin = known_at_origins(tier_shares).join(runs, "origin_dt").select(*RUN, "segment_code", "tier_no", "share")
    migrated = known_at_origins(migrate_tiers).join(runs, [*RUN, "origin_dt"]).drop("origin_dt")
    return split_over_tiers(amounts, at_origin, migrated)
