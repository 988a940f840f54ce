"""Small hand-made loads for unit tests.

Every row here is made up for the tests: the ids, payers, procedures and diagnosis
codes only exercise one rule boundary or NULL case each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimlens import schemas
from claimlens.sources.feeds import Dimensions, dimensions_from_frames


def day(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def lookups(spark: SparkSession) -> Dimensions:
    payers = spark.createDataFrame(
        [("P1", "Alpha Plan", 90, "commercial"), ("P2", "Beta Plan", 365, "medicare")], schemas.PAYERS_SCHEMA
    )
    departments = spark.createDataFrame(
        [("D1", "Surgery", True), ("D2", "Clinic", False)], schemas.DEPARTMENTS_SCHEMA
    )
    procedures = spark.createDataFrame(
        [
            ("C1", "Knee repair", True, ["A1", "A2"]),
            ("C2", "Office visit", False, ["B1", "B1"]),
            ("C3", "Lab panel", False, []),
        ],
        schemas.PROCEDURES_SCHEMA,
    )
    reason_codes = spark.createDataFrame(
        [("18", "Duplicate"), ("27", "Coverage ended"), ("29", "Late filing"), ("45", "Contract"), ("197", "No auth")],
        schemas.REASON_CODES_SCHEMA,
    )
    return dimensions_from_frames(payers, departments, procedures, reason_codes)


OWN = object()


def claim(
    claim_id,
    patient=OWN,
    payer="P2",
    dept="D2",
    cpt="C2",
    service="2025-03-01",
    submitted="2025-03-05",
    billed=100.0,
    icd="B1",
    modifier=None,
    auth=None,
    coverage="2025-12-31",
):
    return (
        claim_id,
        f"PAT-{claim_id}" if patient is OWN else patient,
        payer,
        dept,
        cpt,
        day(service),
        day(submitted) if submitted else None,
        billed,
        1,
        icd,
        modifier,
        auth,
        day(coverage) if coverage else None,
        1,
        day("2025-08-01"),
        None,
    )


def remit(remit_id, claim_id, denied=True, carc="45", billed=100.0, paid=0.0, remit_date="2025-04-01", payer="P2"):
    return (remit_id, claim_id, payer, day(remit_date), carc, denied, paid, billed, billed - paid, None, 1, day("2025-08-01"))


# Each claim isolates one rule boundary; EXPECTED_CAUSE gives its detected cause.
CLAIMS = [
    claim("K01", patient="PX", service="2025-01-10", submitted="2025-01-12"),
    claim("K02", patient="PX", service="2025-01-10", submitted="2025-01-20", dept="D1", auth="PA1"),
    claim("K03", service="2025-02-10", coverage="2025-02-09"),
    claim("K04", service="2025-02-10", coverage="2025-02-10"),
    claim("K05", payer="P1", service="2025-01-01", submitted="2025-04-02"),
    claim("K06", payer="P1", service="2025-01-01", submitted="2025-04-01"),
    claim("K07", dept="D1", auth=None),
    claim("K08", dept="D1", auth=""),
    claim("K09", icd="A1"),
    claim("K10", icd=None),
    claim("K11", cpt="C1", icd="A1", modifier=None),
    claim("K12", cpt="C1", icd="A2", modifier=""),
    claim("K13", payer="P1", service="2025-01-01", submitted="2025-06-01", coverage="2024-12-31"),
    claim("K14", patient="PY"),
    claim("K15", submitted=None, dept="D1", auth=None),
    claim("K16", patient="PZ", icd="A1"),
    claim("K17", payer="p1"),
    claim("K18", patient=None, service="2025-05-05", submitted="2025-05-06"),
    claim("K19", patient=None, service="2025-05-05", submitted="2025-05-07"),
    claim("K20", patient="PW", service="2025-05-09"),
    claim("K20", patient="PW", service="2025-05-09"),
    claim("K21", cpt="C3", icd="B1"),
    claim("K22", patient="PV"),
]

REMITS = [
    remit("R01", "K01", denied=False, carc=None, paid=60.0),
    remit("R02", "K02"),
    remit("R03", "K03"),
    remit("R04", "K04"),
    remit("R05", "K05"),
    remit("R06", "K06"),
    remit("R07", "K07"),
    remit("R08", "K08"),
    remit("R09", "K09"),
    remit("R10", "K10"),
    remit("R11", "K11"),
    remit("R12", "K12"),
    remit("R13", "K13"),
    remit("R14", "K14", carc="18"),
    remit("R15", "K15"),
    remit("R16", "K16", billed=70.0),
    remit("R16b", "K16", billed=30.0, remit_date="2025-05-01"),
    remit("R17", "K17"),
    remit("R18", "K18", denied=False, carc="45", paid=60.0),
    remit("R19", "K19"),
    remit("R20", "K20"),
    remit("R21", "K21"),
    remit("R22", "K22", denied=None, carc=None),
    remit("R23", "K99"),
]

EXPECTED_CAUSE = {
    "K02": "duplicate_claim",
    "K03": "coverage_termed",
    "K05": "timely_filing",
    "K07": "missing_auth",
    "K09": "invalid_dx_pair",
    "K10": "invalid_dx_pair",
    "K11": "missing_modifier",
    "K13": "coverage_termed",
    "K14": "duplicate_claim",
    "K15": "missing_auth",
    "K16": "invalid_dx_pair",
    "K19": "duplicate_claim",
    "K20": "duplicate_claim",
    "K21": "invalid_dx_pair",
}


def claims_df(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else CLAIMS, schemas.CLAIMS_SCHEMA)


def remits_df(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else REMITS, schemas.REMITS_SCHEMA)
