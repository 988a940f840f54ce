"""Data-quality checks over a production load.

Each check returns ``(check, violations, passed)`` rows and ``quality_report`` stacks
them.  Checks that relate two inputs total each side per key first and join the totals,
so a key with many rows costs one row in the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.numeric import count_if, money
from claimlens.operators.duplicates import group_originals
from claimlens.schemas import CAUSES, LABEL_COLUMNS
from claimlens.sources.feeds import Dimensions

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def _check(name: str, agg_df: DataFrame, violations: str = "violations") -> DataFrame:
    v = F.coalesce(F.col(violations), F.lit(0)).cast("long")
    return agg_df.select(F.lit(name).alias("check"), v.alias("violations"), (v == 0).alias("passed"))


def _many(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(count_if(F.col("_n") > 1).alias("violations"))


def check_one_to_one(stg_claims: DataFrame, stg_remits: DataFrame, key: str = "claim_id") -> DataFrame:
    """The join key is unique on both sides of the claim-to-remit join; an identical
    repeated row is a violation."""
    return _check("claims_claim_id_unique", _many(stg_claims, key)).unionByName(
        _check("remits_claim_id_unique", _many(stg_remits, key))
    )


def check_denials_only(denials: DataFrame, stg_remits: DataFrame) -> DataFrame:
    """No denial fact shares its claim with a paid remit: pairs of a denial row and a
    remit with ``denial_flag`` false, counted from per-claim totals."""
    d = denials.groupBy("claim_id").agg(F.count(F.lit(1)).alias("_d"))
    paid = stg_remits.where(F.col("denial_flag") == F.lit(False)).groupBy("claim_id").agg(F.count(F.lit(1)).alias("_p"))
    pairs = d.join(paid, "claim_id", "inner").agg(F.sum(F.col("_d") * F.col("_p")).alias("violations"))
    return _check("denials_only", pairs)


def check_reconciliation(
    claims: DataFrame,
    denials: DataFrame,
    surface: DataFrame,
    mart: DataFrame,
    detected: DataFrame,
    aligned: DataFrame,
) -> DataFrame:
    """Surface dollars equal denial dollars to the cent; mart claims equal raw claims
    rows; the claims scored as true or false positives equal the flagged claims.

    ``aligned`` holds the ``aligned_cells`` of the scoring.  Claims are compared there and
    not rows, since a claim may rightly have several denials and labels."""
    dollars = (
        surface.select(F.lit("surface").alias("_src"), F.col("denied_dollars").cast("decimal(28,2)").alias("_v"))
        .union(denials.select(F.lit("denial"), F.col("denied_amount").cast("decimal(28,2)")))
        .agg(
            F.sum(F.when(F.col("_src") == "surface", F.col("_v"))).alias("_s"),
            F.sum(F.when(F.col("_src") == "denial", F.col("_v"))).alias("_d"),
        )
        .select(F.when(F.col("_s").eqNullSafe(F.col("_d")), 0).otherwise(1).alias("violations"))
    )
    rows = (
        mart.select(F.lit("mart").alias("_src"), F.col("total_claims").cast("long").alias("_v"))
        .union(claims.select(F.lit("claims"), F.lit(1).cast("long")))
        .agg(
            F.coalesce(F.sum(F.when(F.col("_src") == "mart", F.col("_v"))), F.lit(0)).alias("_m"),
            F.coalesce(F.sum(F.when(F.col("_src") == "claims", F.col("_v"))), F.lit(0)).alias("_c"),
        )
        .select(F.abs(F.col("_m") - F.col("_c")).alias("violations"))
    )
    scored = aligned.where(F.col("d_rows").isNotNull()).select(
        F.when(F.col("t_rows").isNull(), "false positive").otherwise("true positive").alias("_src"), "claim_id"
    )
    claims_per_source = scored.union(detected.select(F.lit("detected"), "claim_id")).distinct().groupBy("_src").agg(F.count("claim_id").alias("_n"))
    signed = F.when(F.col("_src") == "detected", -F.col("_n")).otherwise(F.col("_n"))
    flagged = claims_per_source.agg(F.abs(F.sum(signed)).alias("violations"))
    return (
        _check("surface_dollars", dollars)
        .unionByName(_check("mart_claims", rows))
        .unionByName(_check("flagged_rows", flagged))
    )


def check_kpi_complement(mart: DataFrame) -> DataFrame:
    """Denial rate plus first pass yield is 1 in every month, allowing one unit in the
    fourth place that independent rounding can produce.  Compared in whole units of
    0.0001, so binary floating point cannot tip a legal month over."""
    units = F.round(F.col("denial_rate") * 10000) + F.round(F.col("first_pass_yield") * 10000) - 10000
    return _check("kpi_complement", mart.agg(count_if(F.abs(units) > 1).alias("violations")))


def check_detections(detected: DataFrame, stg_claims: DataFrame) -> DataFrame:
    """Causes are known and at least five occur; no group original is flagged duplicate
    without reason code 18."""
    known = detected.agg(
        count_if(F.coalesce(~F.col("detected_cause").isin(*CAUSES), F.lit(True))).alias("violations")
    )
    variety = detected.agg(F.greatest(F.lit(0), F.lit(5) - F.countDistinct("detected_cause")).alias("violations"))
    suspect = (
        detected.where((F.col("detected_cause") == "duplicate_claim") & (F.col("carc_code") != F.lit("18")))
        .groupBy("claim_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    originals = suspect.join(group_originals(stg_claims), "claim_id", "inner").agg(
        F.sum(F.col("_rows") * F.col("first_rows")).alias("violations")
    )
    return (
        _check("known_causes", known)
        .unionByName(_check("cause_variety", variety))
        .unionByName(_check("originals_not_flagged", originals))
    )


def check_payment_band(remits: DataFrame, low: float = 0.45, high: float = 0.75) -> DataFrame:
    """Every paid remit pays between ``low`` and ``high`` of its billed amount, inclusive;
    a paid remit billed at 0 is a violation.  Whole cents are compared with the exact band, so
    a payment right at its end is inside."""
    paid = F.col("denial_flag") == F.lit(False)
    billed = money("billed_amount")
    ends = [billed * F.lit(str(share)).cast("decimal(9,6)") for share in (low, high)]
    outside = (billed == 0) | ~money("paid_amount").between(F.least(*ends), F.greatest(*ends))
    return _check("payment_band", remits.agg(count_if(paid & F.coalesce(outside, F.lit(True))).alias("violations")))


def _weighted_count(condition, weight: str):
    """Rows where ``condition`` is true, each counted ``weight`` times; 0 over no rows."""
    return F.coalesce(F.sum(F.when(condition, F.col(weight)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def check_labels(stg_claims: DataFrame, dims: Dimensions, remits: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled faults look as their labels say: late-filing labels exceed the payer
    limit; missing-modifier labels have no modifier and a valid diagnosis; preventable
    claims were denied."""
    # Labels are counted per claim first, so a claim id labelled many times joins once.
    faults = (
        labels.where(F.col("injected_error").isin("timely_filing", "missing_modifier"))
        .groupBy("claim_id", "injected_error")
        .agg(F.count(F.lit(1)).alias("_labels"))
    )
    allowed = dims.side("dx_pairs").select("cpt_code", "icd10_code", F.lit(True).alias("_valid"))
    shaped = (
        stg_claims.select("claim_id", "submission_lag_days", "filing_limit_days", "modifier", "cpt_code", "icd10_code")
        .join(faults, "claim_id", "inner")
        .join(allowed, ["cpt_code", "icd10_code"], "left")
    )
    late_bad = (F.col("injected_error") == "timely_filing") & ~F.coalesce(
        F.col("submission_lag_days") > F.col("filing_limit_days"), F.lit(False)
    )
    modifier_bad = (F.col("injected_error") == "missing_modifier") & (
        F.col("modifier").isNotNull() | F.col("_valid").isNull()
    )
    shapes = shaped.agg(_weighted_count(late_bad, "_labels").alias("_late"), _weighted_count(modifier_bad, "_labels").alias("_mod"))
    preventable = labels.where(F.col("is_preventable") == F.lit(True)).groupBy("claim_id").agg(F.count(F.lit(1)).alias("_labels"))
    undenied = (
        remits.where(~F.coalesce(F.col("denial_flag"), F.lit(False)))
        .groupBy("claim_id")
        .agg(F.count(F.lit(1)).alias("_remits"))
        .join(preventable, "claim_id", "inner")
        .agg(F.sum(F.col("_remits") * F.col("_labels")).alias("violations"))
    )
    return (
        _check("late_filing_over_limit", shapes, "_late")
        .unionByName(_check("modifier_fault_shape", shapes, "_mod"))
        .unionByName(_check("preventable_denied", undenied))
    )


def label_columns(df: DataFrame) -> list[str]:
    """The columns of ``df`` that carry a ground-truth label, ignoring case."""
    return [c for c in df.columns if c.lower() in LABEL_COLUMNS]


def label_isolation_guard(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: how many label columns it carries and whether it may be published."""
    rows = [(name, len(label_columns(df)), len(label_columns(df)) == 0) for name, df in tables.items()]
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("label_columns", T.LongType()),
            T.StructField("passed", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def assert_publishable(name: str, df: DataFrame) -> None:
    """Raise before a table carrying a label column is written."""
    found = label_columns(df)
    if found:
        raise ValueError(f"refusing to publish {name}: it carries label column(s) {', '.join(found)}")


def quality_report(checks: list[DataFrame]) -> DataFrame:
    """All check rows in one report."""
    return reduce(DataFrame.unionByName, checks)


def remit_claim_reconciliation(claims: DataFrame, remits: DataFrame) -> DataFrame:
    """Claims without a remit, remits without a claim, and claims answered by several
    distinct remits, from one full outer join of per-claim totals."""
    c = claims.groupBy("claim_id").agg(F.lit(True).alias("_claim"))
    per_remit = remits.groupBy("claim_id", "remit_id").agg(F.count(F.lit(1)).alias("_rows"))
    r = per_remit.groupBy("claim_id").agg(F.sum("_rows").alias("_remit_rows"), F.count(F.lit(1)).alias("_remit_ids"))
    both = c.join(r, "claim_id", "full")
    return both.agg(
        count_if(F.col("_claim").isNotNull() & F.col("_remit_rows").isNull()).alias("claims_without_remit"),
        F.coalesce(F.sum(F.when(F.col("_claim").isNull(), F.col("_remit_rows"))), F.lit(0)).cast("long").alias("remits_without_claim"),
        count_if(F.col("_remit_ids") >= 2).alias("claims_with_several_remits"),
    )


def repeated_raw_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (equal in every column, NULL equal to NULL) and the
    repeats.  Grouping by every column pre-aggregates copies on the map side, so a row
    copied a million times costs one row per partition in the shuffle."""
    parts = []
    for name, df in tables.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            copies.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
                F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "total_rows",
                "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)

