"""Combinations of attribute values that are typical of unexplained denials."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ("payer_id", "department_id", "cpt_code", "icd10_code", "modifier")


def _patterns(rows: DataFrame, aggs: list) -> DataFrame:
    """Aggregates for every combination of one to five attribute values.  In a combination NULL
    means that the attribute takes no part, so rows without a value don't enter it."""
    taken = [F.grouping(a) == 0 for a in ATTRIBUTES]
    cube = rows.cube(*ATTRIBUTES).agg(*aggs, *[t.alias(f"_with_{a}") for t, a in zip(taken, ATTRIBUTES, strict=True)])
    some = " or ".join(f"_with_{a}" for a in ATTRIBUTES)
    filled = " and ".join(f"(not _with_{a} or {a} is not null)" for a in ATTRIBUTES)
    return cube.where(f"({some}) and {filled}").drop(*[f"_with_{a}" for a in ATTRIBUTES])


def denial_patterns(
    unclassified: DataFrame,
    stg_claims: DataFrame,
    stg_remits: DataFrame,
    min_claims: int = 3,
    min_dollars: float = 500.0,
    min_percent: int = 1,
) -> DataFrame:
    """Patterns of payer, department, procedure, diagnosis and modifier among unexplained
    denials that are rarer among paid claims: candidates for new rules.

    ``support`` is the pattern's share of all unexplained denials and ``lift`` that share
    divided by its share of the paid claim and remit pairs, NULL when none has it.  Rows with
    equal values are counted first, so the combinations are built from few rows; at
    ``min_percent`` and above at most ``31 * 100 / min_percent`` patterns are left to be
    looked for among paid claims.
    """
    denied = unclassified.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"), F.sum("denied_amount").alias("dollars"))
    found = _patterns(denied, [F.sum("n").alias("denied_claims"), F.sum("dollars").cast("decimal(28,2)").alias("denied_dollars")])
    paid_remits = stg_remits.where(F.col("denial_flag") == F.lit(False)).groupBy("claim_id").agg(F.count(F.lit(1)).alias("_paid_remits"))
    paid = stg_claims.join(paid_remits, "claim_id").groupBy(*ATTRIBUTES).agg(F.sum("_paid_remits").alias("n"))

    all_denied = unclassified.agg(F.count(F.lit(1))).scalar()
    all_paid = paid.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    frequent = found.withColumn("_denied", all_denied).where(
        (F.col("denied_claims") >= min_claims)
        & (F.col("denied_dollars") >= F.lit(min_dollars).cast("decimal(28,2)"))
        & (F.col("denied_claims") * 100 >= F.col("_denied") * min_percent)
    )
    among_paid = _patterns(paid, [F.sum("n").alias("_paid_with")]).select(*[F.col(a).alias(f"_p_{a}") for a in ATTRIBUTES], "_paid_with")
    same = [frequent[a].eqNullSafe(among_paid[f"_p_{a}"]) for a in ATTRIBUTES]
    rated = frequent.join(among_paid, same, "left").withColumn("_paid", all_paid)
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    above = F.col("_paid_with").isNull() | (whole("denied_claims") * whole("_paid") > whole("_paid_with") * whole("_denied"))
    support = F.col("denied_claims") / F.col("_denied")
    return rated.where(above).select(
        *ATTRIBUTES, "denied_claims", "denied_dollars", support.alias("support"), (support / (F.col("_paid_with") / F.col("_paid"))).alias("lift")
    )
