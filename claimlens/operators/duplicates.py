"""Duplicate submissions: staged claims that repeat an earlier claim.

A duplicate group is the staged claims sharing patient, payer, procedure and service
date (NULLs group together).  Within a group the rows are ordered by submission date,
NULLs last, then claim id; the first row is the original and every other row a repeat.

To find the repeats, the claims are dealt out by group once; counting the rows of a claim and
ordering its group both use that one shuffle.  Clusters are totals, combined before theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_KEYS = ("patient_id", "payer_id", "cpt_code", "service_date")


# Sort key of a missing submission date: after every real day.
_NO_DATE = 1 << 40


def _submission_key(submission: Column) -> Column:
    """The submission date as a day number, NULLs last; a fixed-width key keeps the
    per-claim aggregation a hash aggregation."""
    return F.coalesce(F.unix_date(submission).cast("long"), F.lit(_NO_DATE))


def _per_claim(stg_claims: DataFrame, with_billed: bool = False) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("claim_rows"),
        F.min(_submission_key(F.col("submission_date"))).alias("first_key"),
    ]
    if with_billed:
        aggs.append(F.sum("billed_amount").alias("billed"))
    return stg_claims.groupBy(*GROUP_KEYS, "claim_id").agg(*aggs)


def _per_group(per_claim: DataFrame, with_billed: bool = False) -> DataFrame:
    aggs = [
        F.sum("claim_rows").alias("claim_rows"),
        F.count(F.lit(1)).alias("distinct_claims"),
        F.min(F.struct(F.col("first_key").alias("key"), F.col("claim_id"))).alias("original"),
    ]
    if with_billed:
        aggs.append(F.sum("billed").alias("total_billed"))
    return per_claim.groupBy(*GROUP_KEYS).agg(*aggs)


def duplicate_clusters(stg_claims: DataFrame) -> DataFrame:
    """One row per duplicate group with two or more rows: the four group values,
    ``claim_rows``, ``distinct_claims``, ``original_claim_id`` and ``total_billed``."""
    groups = _per_group(_per_claim(stg_claims, with_billed=True), with_billed=True).where(F.col("claim_rows") >= 2)
    return groups.select(
        *GROUP_KEYS,
        F.col("claim_rows").cast("long").alias("claim_rows"),
        F.col("distinct_claims").cast("long").alias("distinct_claims"),
        F.col("original.claim_id").alias("original_claim_id"),
        F.col("total_billed").cast("decimal(28,2)").alias("total_billed"),
    )


def duplicate_claims(stg_claims: DataFrame) -> DataFrame:
    """Distinct ``claim_id`` values with at least one repeat row in their group.

    Every staged claim takes part, paid or denied: the original of a repeated service is
    usually paid, so ranking only denials would mistake repeats for originals.
    """
    columns = stg_claims.select(*GROUP_KEYS, "claim_id", "submission_date").repartition(*GROUP_KEYS)
    place = F.row_number().over(Window.partitionBy(*GROUP_KEYS).orderBy("first_key", "claim_id"))
    return _per_claim(columns).withColumn("place", place).where("place > 1 or claim_rows > 1").select("claim_id").distinct()


def group_originals(stg_claims: DataFrame) -> DataFrame:
    """Per claim_id, the number of duplicate groups (of any size) whose first row it is."""
    originals = _per_group(_per_claim(stg_claims)).select(F.col("original.claim_id").alias("claim_id"))
    return originals.groupBy("claim_id").agg(F.count(F.lit(1)).alias("first_rows"))
