"""Declared schemas of the input feeds and lookups, and the names of the root causes."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CLAIMS_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("payer_id", T.StringType()),
        T.StructField("department_id", T.StringType()),
        T.StructField("cpt_code", T.StringType()),
        T.StructField("service_date", T.TimestampNTZType()),
        T.StructField("submission_date", T.TimestampNTZType()),
        T.StructField("billed_amount", T.DoubleType()),
        T.StructField("units", T.LongType()),
        T.StructField("icd10_code", T.StringType()),
        T.StructField("modifier", T.StringType()),
        T.StructField("auth_number", T.StringType()),
        T.StructField("coverage_end_date", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("billing_note", T.StringType()),
    ]
)

# Columns a claims feed must carry; the load fails when one is absent.
CLAIMS_REQUIRED = (
    "claim_id",
    "patient_id",
    "payer_id",
    "department_id",
    "cpt_code",
    "service_date",
    "submission_date",
    "billed_amount",
    "units",
    "icd10_code",
    "modifier",
    "auth_number",
    "coverage_end_date",
)

REMITS_SCHEMA = T.StructType(
    [
        T.StructField("remit_id", T.StringType()),
        T.StructField("claim_id", T.StringType()),
        T.StructField("payer_id", T.StringType()),
        T.StructField("remit_date", T.TimestampNTZType()),
        T.StructField("carc_code", T.StringType()),
        T.StructField("denial_flag", T.BooleanType()),
        T.StructField("paid_amount", T.DoubleType()),
        T.StructField("billed_amount", T.DoubleType()),
        T.StructField("adjustment_amount", T.DoubleType()),
        T.StructField("remark_codes", T.ArrayType(T.StringType())),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# Columns a remittance feed must carry; the load fails when one is absent.
REMITS_REQUIRED = (
    "remit_id",
    "claim_id",
    "payer_id",
    "remit_date",
    "carc_code",
    "denial_flag",
    "paid_amount",
    "billed_amount",
    "adjustment_amount",
)

LABELS_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("injected_error", T.StringType()),
        T.StructField("is_preventable", T.BooleanType()),
    ]
)

REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("found_cause", T.StringType()),
        T.StructField("review_date", T.TimestampNTZType()),
    ]
)

PAYERS_SCHEMA = T.StructType(
    [
        T.StructField("payer_id", T.StringType()),
        T.StructField("payer_name", T.StringType()),
        T.StructField("filing_limit_days", T.LongType()),
        T.StructField("payer_class", T.StringType()),
    ]
)

DEPARTMENTS_SCHEMA = T.StructType(
    [
        T.StructField("department_id", T.StringType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("auth_required", T.BooleanType()),
    ]
)

PROCEDURES_SCHEMA = T.StructType(
    [
        T.StructField("cpt_code", T.StringType()),
        T.StructField("cpt_desc", T.StringType()),
        T.StructField("modifier_required", T.BooleanType()),
        T.StructField("valid_dx", T.ArrayType(T.StringType())),
    ]
)

REASON_CODES_SCHEMA = T.StructType(
    [
        T.StructField("carc_code", T.StringType()),
        T.StructField("carc_desc", T.StringType()),
    ]
)

# The six preventable root causes, in rule precedence order.
CAUSES = (
    "duplicate_claim",
    "coverage_termed",
    "timely_filing",
    "missing_auth",
    "invalid_dx_pair",
    "missing_modifier",
)

# Columns whose presence in a published table would leak the ground truth.
LABEL_COLUMNS = ("is_preventable", "injected_error")
