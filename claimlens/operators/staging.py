"""Staging: conform the raw feeds and build the denial facts.

Lookups join by broadcast (see ``Dimensions.side``), so staging never shuffles the
facts.  The one fact-to-fact join, remits to claims on ``claim_id``, shuffles both sides
on that key; only denied remits enter it, since the filter is pushed below the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.numeric import money
from claimlens.sources.feeds import Dimensions

STAGED_CLAIM_COLUMNS = (
    "claim_id",
    "patient_id",
    "payer_id",
    "payer_name",
    "filing_limit_days",
    "department_id",
    "department_name",
    "auth_required",
    "cpt_code",
    "cpt_desc",
    "modifier_required",
    "icd10_code",
    "modifier",
    "auth_number",
    "service_date",
    "submission_date",
    "coverage_end_date",
    "submission_lag_days",
    "billed_amount",
    "units",
)

STAGED_REMIT_COLUMNS = (
    "remit_id",
    "claim_id",
    "payer_id",
    "remit_date",
    "carc_code",
    "carc_desc",
    "denial_flag",
    "paid_amount",
    "billed_amount",
    "adjustment_amount",
)

DENIAL_COLUMNS = STAGED_CLAIM_COLUMNS[:18] + (
    "remit_date",
    "days_to_remit",
    "carc_code",
    "carc_desc",
    "billed_amount",
    "denied_amount",
    "dx_pair_valid",
)


def _days_between(end: str, start: str):
    return F.datediff(F.col(end), F.col(start)).cast("long")


def stage_claims(claims: DataFrame, dims: Dimensions, extra: Sequence[str] = ()) -> DataFrame:
    """Claims with payer, department and procedure attributes, dates as days and the
    submission lag.  A claim whose payer, department or procedure matches no lookup key
    exactly is dropped (see ``dropped_claims``); repeated rows stay repeated.  ``extra``
    names more columns of ``claims`` to keep as they are."""
    payers = dims.side("payers").select("payer_id", "payer_name", "filing_limit_days")
    departments = dims.side("departments").select("department_id", "department_name", "auth_required")
    procedures = dims.side("procedures").select("cpt_code", "cpt_desc", "modifier_required")
    joined = (
        claims.join(payers, "payer_id", "inner")
        .join(departments, "department_id", "inner")
        .join(procedures, "cpt_code", "inner")
    )
    return joined.select(
        "claim_id",
        "patient_id",
        "payer_id",
        "payer_name",
        F.col("filing_limit_days").cast("long").alias("filing_limit_days"),
        "department_id",
        "department_name",
        "auth_required",
        "cpt_code",
        "cpt_desc",
        "modifier_required",
        "icd10_code",
        "modifier",
        "auth_number",
        F.col("service_date").cast("date").alias("service_date"),
        F.col("submission_date").cast("date").alias("submission_date"),
        F.col("coverage_end_date").cast("date").alias("coverage_end_date"),
        F.datediff(F.col("submission_date").cast("date"), F.col("service_date").cast("date"))
        .cast("long")
        .alias("submission_lag_days"),
        money("billed_amount").alias("billed_amount"),
        F.col("units").cast("long").alias("units"),
        *extra,
    )


def stage_remits(remits: DataFrame, dims: Dimensions, extra: Sequence[str] = ()) -> DataFrame:
    """Remits with the remit date as a day, money as cents and the reason-code text.
    An unknown or NULL code keeps the remit with a NULL description.  ``extra`` names more
    columns of ``remits`` to keep as they are."""
    carc = dims.side("reason_codes").select("carc_code", "carc_desc")
    return remits.join(carc, "carc_code", "left").select(
        "remit_id",
        "claim_id",
        "payer_id",
        F.col("remit_date").cast("date").alias("remit_date"),
        "carc_code",
        "carc_desc",
        "denial_flag",
        money("paid_amount").alias("paid_amount"),
        money("billed_amount").alias("billed_amount"),
        money("adjustment_amount").alias("adjustment_amount"),
        *extra,
    )


def mark_valid_pairs(claims: DataFrame, dims: Dimensions) -> DataFrame:
    """``claims`` with ``dx_pair_valid``: (cpt_code, icd10_code) is an allowed pair, so a NULL
    diagnosis is invalid."""
    allowed = dims.side("dx_pairs").select("cpt_code", "icd10_code", F.lit(True).alias("_allowed"))
    marked = claims.join(allowed, ["cpt_code", "icd10_code"], "left")
    return marked.select(*[claims[c] for c in claims.columns], F.col("_allowed").isNotNull().alias("dx_pair_valid"))


def denial_facts(stg_claims: DataFrame, stg_remits: DataFrame, dims: Dimensions) -> DataFrame:
    """One row per denied remit paired with its staged claim.

    Only ``denial_flag`` true is a denial.  ``denied_amount`` is the remit's whole billed
    amount, even when part was paid; ``payer_id`` comes from the claim; ``dx_pair_valid``
    tells whether (cpt_code, icd10_code) is an allowed pair, so a NULL diagnosis is
    invalid.  A claim with two denied remits gives two rows.
    """
    denied = stg_remits.where(F.col("denial_flag")).select(
        "claim_id",
        "remit_date",
        "carc_code",
        "carc_desc",
        F.col("billed_amount").alias("remit_billed_amount"),
    )
    claim_cols = [c for c in STAGED_CLAIM_COLUMNS[:18]]
    pairs = stg_claims.select(*claim_cols).join(denied, "claim_id", "inner")
    return mark_valid_pairs(pairs, dims).select(
        *claim_cols,
        "remit_date",
        F.datediff("remit_date", "submission_date").cast("long").alias("days_to_remit"),
        "carc_code",
        "carc_desc",
        F.col("remit_billed_amount").alias("billed_amount"),
        F.col("remit_billed_amount").alias("denied_amount"),
        "dx_pair_valid",
    )


def claim_remit_pairs(stg_claims: DataFrame, stg_remits: DataFrame, claim_cols, remit_cols) -> DataFrame:
    """Every staged claim paired with each of its staged remits (inner join on
    ``claim_id``); a claim with no remit is left out, one with two counts twice.  Only the
    named columns travel through the shuffle."""
    c = stg_claims.select("claim_id", *claim_cols)
    r = stg_remits.select("claim_id", *remit_cols)
    return c.join(r, "claim_id", "inner")


def dropped_claims(claims: DataFrame, dims: Dimensions) -> DataFrame:
    """The claims rows staging drops, each with the first lookup it fails:
    ``unknown_payer``, ``unknown_department`` or ``unknown_procedure``."""
    payers = dims.side("payers").select("payer_id", F.lit(True).alias("_payer"))
    departments = dims.side("departments").select("department_id", F.lit(True).alias("_dept"))
    procedures = dims.side("procedures").select("cpt_code", F.lit(True).alias("_cpt"))
    marked = (
        claims.select("claim_id", "patient_id", "payer_id", "department_id", "cpt_code")
        .join(payers, "payer_id", "left")
        .join(departments, "department_id", "left")
        .join(procedures, "cpt_code", "left")
    )
    reason = (
        F.when(F.col("_payer").isNull(), "unknown_payer")
        .when(F.col("_dept").isNull(), "unknown_department")
        .when(F.col("_cpt").isNull(), "unknown_procedure")
    )
    return (
        marked.withColumn("drop_reason", reason)
        .where(F.col("drop_reason").isNotNull())
        .select("claim_id", "patient_id", "payer_id", "department_id", "cpt_code", "drop_reason")
    )


# What surrounds a mistyped key without being part of it.
_AROUND = " \t\r\n"


def _plain(key: Column) -> Column:
    return F.lower(F.btrim(key, F.lit(_AROUND)))


def _repaired(claims: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """``claims`` with ``sent_<key>`` as received, ``<key>`` as the lookup writes it, NULL when
    it names no entry or several, and ``_known_<key>``: it was right as sent."""
    exact = lookup.select(F.col(key).alias("_exact")).distinct()
    alike = lookup.groupBy(_plain(F.col(key)).alias("_plain")).agg(F.min(key).alias("_one"), F.max(key).alias("_last"))
    alike = alike.where("_one = _last").drop("_last")
    found = claims.join(exact, claims[key] == exact["_exact"], "left").join(alike, _plain(claims[key]) == alike["_plain"], "left")
    kept = [F.coalesce("_exact", "_one").alias(c) if c == key else F.col(c) for c in claims.columns]
    return found.select(*kept, claims[key].alias(f"sent_{key}"), F.col("_exact").isNotNull().alias(f"_known_{key}"))


LOOKUP_KEYS = {"payer_id": "payers", "department_id": "departments", "cpt_code": "procedures"}


def repair_dropped_claims(claims: DataFrame, dims: Dimensions) -> tuple[DataFrame, DataFrame]:
    """The claims rows that staging drops, as (repaired, beyond repair).

    A payer, department or procedure key that matches no lookup key becomes the one lookup
    key that differs from it only in letter case and in white space around it.  Both results
    have the columns of ``claims``: the first holds the repaired keys and, as ``sent_<key>``,
    the received ones; the second holds the rows as received.
    """
    found = claims
    for key, lookup in LOOKUP_KEYS.items():
        found = _repaired(found, dims.side(lookup), key)
    dropped = found.where(" or ".join(f"not _known_{key}" for key in LOOKUP_KEYS))
    mended = " and ".join(f"{key} is not null" for key in LOOKUP_KEYS)
    as_sent = [F.col(f"sent_{c}").alias(c) if c in LOOKUP_KEYS else F.col(c) for c in claims.columns]
    repaired = dropped.where(mended).select(*claims.columns, *[f"sent_{key}" for key in LOOKUP_KEYS])
    return repaired, dropped.where(f"not ({mended})").select(*as_sent)
