"""What payers pay after all on claims they first denied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.numeric import round_ratio, zero_money


def recoveries(denials: DataFrame, stg_remits: DataFrame) -> DataFrame:
    """(claim_id, recovered): per claim, what was paid on remits dated after its first denial.
    Copies of a remit count once; a payment on the day of the denial is no recovery."""
    first = denials.groupBy("claim_id").agg(F.min("remit_date").alias("_denied_on"))
    paid = stg_remits.where((F.col("denial_flag") == F.lit(False)) & (F.col("paid_amount") > 0))
    paid = paid.groupBy("claim_id", "remit_id").agg(F.first("remit_date").alias("_paid_on"), F.first("paid_amount").alias("_paid"))
    later = paid.join(first, "claim_id").where("_paid_on > _denied_on")
    return later.groupBy("claim_id").agg(F.sum("_paid").alias("recovered"))


def appeal_recovery(denials: DataFrame, detected: DataFrame, unclassified: DataFrame, stg_remits: DataFrame) -> DataFrame:
    """Per payer and root cause (NULL for unexplained denials), the denied claims and dollars,
    and how many claims and dollars came back later.

    A claim counts once per cell, with its largest denial there; with several causes it
    counts in each of their cells.
    """
    keys = ["payer_id", "detected_cause"]
    none = F.lit(None).cast("string").alias("detected_cause")
    flagged = detected.select(*keys, "claim_id", "denied_amount").union(unclassified.select("payer_id", none, "claim_id", "denied_amount"))
    claims = flagged.groupBy(*keys, "claim_id").agg(F.max("denied_amount").alias("_denied"))
    cells = claims.join(recoveries(denials, stg_remits), "claim_id", "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("denied_claims"),
        F.sum("_denied").cast("decimal(28,2)").alias("denied_dollars"),
        F.count("recovered").alias("recovered_claims"),
        zero_money(F.sum("recovered")).alias("recovered_dollars"),
    )
    return cells.withColumn("recovery_rate", round_ratio("recovered_claims", "denied_claims", 4))
