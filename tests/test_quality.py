"""Every check passes on sound rows and counts what is broken on purpose.  The staged rows are
those of ``rows``, where each claim isolates one case."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimlens.operators import detection, duplicates, marts, quality, reports, scoring, staging
from claimlens.plans import jobs
from rows import CLAIMS, claim, claims_df, lookups, remit, remits_df


class Staged:
    def __init__(self, spark, claims, remits):
        self.dims = lookups(spark)
        self.raw_claims, self.raw_remits = claims_df(spark, claims), remits_df(spark, remits)
        self.claims, self.remits = staging.stage_claims(self.raw_claims, self.dims), staging.stage_remits(self.raw_remits, self.dims)
        self.denials = staging.denial_facts(self.claims, self.remits, self.dims)
        self.detected = detection.detect_leakage(self.denials, duplicates.duplicate_claims(self.claims))
        self.mart, self.surface = marts.monthly_kpis(self.claims, self.remits), marts.leakage_surface(self.denials)


def violations(checks) -> dict[str, int]:
    rows = checks.collect()
    assert all(r["passed"] == (r["violations"] == 0) for r in rows)
    return {r["check"]: r["violations"] for r in rows}


def labels(spark, rows):
    return spark.createDataFrame(rows, "claim_id string, injected_error string, is_preventable boolean")


def test_one_to_one(spark):
    s = Staged(spark, [claim("A"), claim("B"), claim("B"), claim("B")], [remit("1", "A"), remit("2", "A"), remit("3", "B"), remit("3", "C"), remit("4", "C")])
    assert violations(quality.check_one_to_one(s.claims, s.remits)) == {"claims_claim_id_unique": 1, "remits_claim_id_unique": 2}


def test_denials_beside_payments(spark):
    s = Staged(spark, [claim("A"), claim("B"), claim("C")], [remit("1", "A"), remit("2", "A"), remit("3", "B"), remit("4", "C", denied=False)])
    assert violations(quality.check_denials_only(s.denials, s.remits)) == {"denials_only": 0}
    more = s.remits.union(staging.stage_remits(remits_df(spark, [remit("5", "A", denied=False), remit("6", "B", denied=None)]), s.dims))
    assert violations(quality.check_denials_only(s.denials, more)) == {"denials_only": 2}


def reconciled(s, truth, detected=None, surface=None, claims=None):
    aligned = scoring.aligned_cells(truth, s.denials, s.detected)
    return violations(quality.check_reconciliation(claims or s.raw_claims, s.denials, surface or s.surface, s.mart, detected or s.detected, aligned))


def test_reconciliation(spark):
    # A is denied twice and both times flagged, so it has two labelled and two flagged rows.
    s = Staged(spark, [claim("A", icd="A1"), claim("B", icd="A1"), claim("C")], [remit("1", "A"), remit("2", "B"), remit("3", "C", denied=False)])
    s2 = Staged(spark, [claim("A", icd="A1"), claim("B", icd="A1")], [remit("1", "A"), remit("2", "A", billed=30.0), remit("3", "B")])
    truth = labels(spark, [("A", "invalid_dx_pair", True), ("B", None, False)])
    sound = {"surface_dollars": 0, "mart_claims": 0, "flagged_rows": 0}
    assert reconciled(s, truth) == sound
    assert reconciled(s2, truth) == {**sound, "mart_claims": 1}
    assert reconciled(s, truth, detected=s.detected.where("claim_id = 'A'"))["flagged_rows"] == 1
    assert reconciled(s, truth, surface=s.surface.withColumn("denied_dollars", F.col("denied_dollars") + Decimal("0.01")))["surface_dollars"] == 1
    assert reconciled(s, truth, claims=s.raw_claims.limit(1))["mart_claims"] == 2


@pytest.mark.parametrize("load", ["oracle_load", "odd_load"])
def test_flagged_claims_reconcile_on_whole_loads(spark, request, load):
    checks = violations(jobs.check_reconciliation(spark, request.getfixturevalue(load)))
    assert checks["flagged_rows"] == checks["surface_dollars"] == 0


def test_kpi_complement(spark):
    rows = [(0.0313, 0.9688), (0.25, 0.75), (0.3333, 0.6669), (0.5, 0.4)]  # one unit off may be rounding
    assert violations(quality.check_kpi_complement(spark.createDataFrame(rows, "denial_rate double, first_pass_yield double"))) == {"kpi_complement": 2}


def test_detections(spark):
    s = Staged(spark, CLAIMS, [remit(f"R{i}", c[0], carc="45") for i, c in enumerate(CLAIMS)])
    assert violations(quality.check_detections(s.detected, s.claims)) == {"known_causes": 0, "cause_variety": 0, "originals_not_flagged": 4}
    some = s.detected.where("detected_cause in ('missing_auth', 'timely_filing') or claim_id = 'K01'")
    wrong = some.withColumn("detected_cause", F.when(F.col("claim_id") == "K07", F.lit("other")).otherwise(F.col("detected_cause")))
    flagged = wrong.union(s.detected.where("claim_id = 'K03'").withColumn("detected_cause", F.lit("duplicate_claim")))
    assert violations(quality.check_detections(flagged, s.claims)) == {"known_causes": 1, "cause_variety": 1, "originals_not_flagged": 1}
    allowed = flagged.withColumn("carc_code", F.lit("18"))
    assert violations(quality.check_detections(allowed, s.claims))["originals_not_flagged"] == 0


def test_labels(spark):
    claims = [
        claim("L1", payer="P1", service="2025-01-01", submitted="2025-04-02"),
        claim("L2", payer="P1", service="2025-01-01", submitted="2025-04-01"),
        claim("L3", submitted=None),
        claim("M1", cpt="C1", icd="A1"),
        claim("M2", cpt="C1", icd="A1", modifier=""),
        claim("M3", cpt="C1", icd="B1"),
    ]
    s = Staged(spark, claims, [remit("1", "L1"), remit("2", "L2", denied=False), remit("3", "L3", denied=None), remit("4", "M1"), remit("5", "N", denied=False)])
    late, bare = ("timely_filing", True), ("missing_modifier", True)
    truth = labels(spark, [("L1", *late), ("L2", *late), ("L3", *late), ("M1", *bare), ("M2", *bare), ("M3", *bare), ("N", None, False)])
    assert violations(quality.check_labels(s.claims, s.dims, s.raw_remits, truth)) == {
        "late_filing_over_limit": 2,
        "modifier_fault_shape": 2,
        "preventable_denied": 2,
    }


def test_payment_band_at_its_ends(spark):
    # In binary floating point 45 % of 10.40 is more than 4.68.
    rows = [(False, 4.68, 10.4), (False, 7.8, 10.4), (False, 0.57, 0.76), (False, 4.67, 10.4), (False, 7.81, 10.4), (None, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "denial_flag boolean, paid_amount double, billed_amount double")
    assert violations(quality.check_payment_band(df)) == {"payment_band": 2}


def test_surface_totals_and_order_of_the_mart(spark):
    claims = [claim("A", service="2025-03-31"), claim("B", service="2025-03-02"), claim("C", dept="D1", service="2025-02-01")]
    remits = [remit("1", "A", billed=10.0), remit("2", "A", billed=5.5, carc=None), remit("3", "B", billed=0.25), remit("4", "C", billed=7.0), remit("5", "C", denied=False)]
    s = Staged(spark, claims, remits)
    rows = {(r["carc_code"], r["department_id"]): tuple(r)[6:] for r in s.surface.collect()}
    march = lambda d: dt.date(2025, 3, d)
    assert rows == {
        ("45", "D2"): (2, Decimal("10.25"), 5.125, march(2), march(31)),
        (None, "D2"): (1, Decimal("5.50"), 5.5, march(31), march(31)),
        ("45", "D1"): (1, Decimal("7.00"), 7.0, dt.date(2025, 2, 1), dt.date(2025, 2, 1)),
    }
    assert [(r["service_month"].month, r["total_claims"]) for r in s.mart.collect()] == [(2, 2), (3, 3)]


def test_report_tables(spark):
    claims = [claim("A", icd="A1", service="2025-02-27"), claim("B", payer="P1", dept="D1", auth="x", service="2025-03-02"), claim("C")]
    s = Staged(spark, claims, [remit("1", "A", billed=30.0), remit("2", "B", billed=10.0), remit("3", "C", denied=False), remit("4", "C", denied=False)])
    assert sorted(map(tuple, reports.dim_payer(s.denials).collect())) == [("P1", "Alpha Plan"), ("P2", "Beta Plan")]
    assert sorted(map(tuple, reports.dim_department(s.denials).collect())) == [("D1", "Surgery"), ("D2", "Clinic")]
    assert [tuple(r) for r in reports.dim_cause(s.detected).collect()] == [("invalid_dx_pair",)]
    assert tuple(reports.command_center(s.mart, s.denials, s.detected).first()) == (0.5, 0.5, Decimal("40.00"), Decimal("30.00"))
    totals = marts.detection_totals(s.detected)
    assert tuple(totals.first()) == (1, Decimal("30.00"))
    assert tuple(marts.detection_totals(s.detected.limit(0)).first()) == (0, Decimal("0.00"))
    days = [tuple(r) for r in reports.date_dimension(s.claims).orderBy("date").collect()]
    assert days == [
        (dt.date(2025, 2, 27), 2025, 1, 2, 27, 4, dt.date(2025, 2, 1)),
        (dt.date(2025, 2, 28), 2025, 1, 2, 28, 5, dt.date(2025, 2, 1)),
        (dt.date(2025, 3, 1), 2025, 1, 3, 1, 6, dt.date(2025, 3, 1)),
        (dt.date(2025, 3, 2), 2025, 1, 3, 2, 7, dt.date(2025, 3, 1)),
    ]


def test_leading_patterns_and_causes_side_by_side(spark):
    rows = [(f"P{i}", "missing_auth", "D", 3, Decimal(100 * (i % 7))) for i in range(12)]
    patterns = spark.createDataFrame(rows, "payer_name string, detected_cause string, department_name string, denied_claims long, denied_dollars decimal(28,2)")
    best = [(r["payer_name"], int(r["denied_dollars"])) for r in marts.top_patterns(patterns, 4).collect()]
    assert best == [("P6", 600), ("P5", 500), ("P11", 400), ("P4", 400)]

    s = Staged(spark, [claim("A", icd="A1"), claim("B", icd="A1"), claim("C")], [remit("1", "A"), remit("2", "A"), remit("3", "B"), remit("4", "C")])
    truth = labels(spark, [("A", "missing_auth", True), ("C", "timely_filing", True), ("B", None, False)])
    got = {tuple(r) for r in scoring.cause_confusion(truth, s.denials, s.detected).collect()}
    assert got == {("missing_auth", "invalid_dx_pair", 4), (None, "invalid_dx_pair", 1), ("timely_filing", None, 1)}
