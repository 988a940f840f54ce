"""Monthly monitors: rule coverage and leakage growth alerts.

Both work on monthly aggregates (a few rows per year), so their ``lag`` windows, which
have no partition key, run on a handful of rows in one task by design.  A previous row
counts only when it is the previous calendar month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.numeric import ratio, zero_money

DOLLARS = "decimal(28,2)"


def _previous_month(col: str):
    by_month = Window.orderBy("service_month")
    prev_month = F.lag("service_month").over(by_month)
    is_prev = prev_month == F.add_months(F.col("service_month"), -1)
    return F.when(is_prev, F.lag(col).over(by_month))


def rule_coverage_alert(denials: DataFrame, unclassified: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Per service month with denials: denied dollars, the dollars no rule explains and
    their share; ``alert`` when the share exceeds ``threshold`` in this month and in the
    previous calendar month."""
    month = F.trunc("service_date", "month").alias("service_month")
    tagged = denials.select(month, F.lit(False).alias("_u"), "denied_amount").unionByName(
        unclassified.select(month, F.lit(True).alias("_u"), "denied_amount")
    )
    monthly = tagged.groupBy("service_month").agg(
        F.sum(F.when(~F.col("_u"), F.col("denied_amount"))).cast(DOLLARS).alias("denied_dollars"),
        F.count(F.when(~F.col("_u"), F.lit(1))).alias("_denials"),
        zero_money(F.sum(F.when(F.col("_u"), F.col("denied_amount")))).alias("unclassified_dollars"),
    ).where(F.col("_denials") > 0)
    return coverage_alert(monthly, threshold)


def coverage_alert(monthly: DataFrame, threshold: float = 0.2) -> DataFrame:
    """``rule_coverage_alert`` from monthly totals: (service_month, denied_dollars,
    unclassified_dollars)."""
    shared = monthly.withColumn("unclassified_share", ratio("unclassified_dollars", "denied_dollars"))
    over = F.coalesce(F.col("unclassified_share") > F.lit(threshold), F.lit(False))
    flagged = shared.withColumn("_over", over)
    alert = F.col("_over") & F.coalesce(_previous_month("_over"), F.lit(False))
    return flagged.select(
        "service_month", "denied_dollars", "unclassified_dollars", "unclassified_share", alert.alias("alert")
    ).orderBy("service_month")


def leakage_growth_alert(mart: DataFrame, detected: DataFrame) -> DataFrame:
    """Per mart month: billed and preventable dollars, their growth over the previous
    calendar month, whether preventable dollars grew faster, and ``alert`` when they did
    in this month and the previous calendar month."""
    preventable = detected.groupBy(F.trunc("service_date", "month").alias("service_month")).agg(
        F.sum("denied_amount").alias("_prev_dollars")
    )
    monthly = mart.select("service_month", "billed_dollars").join(preventable, "service_month", "left").select(
        "service_month",
        F.col("billed_dollars").cast(DOLLARS).alias("billed_dollars"),
        zero_money(F.col("_prev_dollars")).alias("preventable_dollars"),
    )

    def growth(col: str):
        prev = _previous_month(col)
        return F.when(prev != 0, ratio(col, prev) - F.lit(1.0))

    grown = monthly.withColumn("billed_growth", growth("billed_dollars")).withColumn(
        "preventable_growth", growth("preventable_dollars")
    )
    faster = grown.withColumn("faster", F.col("preventable_growth") > F.col("billed_growth"))
    alert = F.coalesce(F.col("faster"), F.lit(False)) & F.coalesce(_previous_month("faster"), F.lit(False))
    return faster.select(
        "service_month",
        "billed_dollars",
        "preventable_dollars",
        "billed_growth",
        "preventable_growth",
        "faster",
        alert.alias("alert"),
    ).orderBy("service_month")
