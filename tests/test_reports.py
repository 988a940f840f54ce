"""Reports with answers worked out by hand, on a few made-up detections."""

from __future__ import annotations

from decimal import Decimal

from claimlens.operators import marts, reports
from claimlens.operators.detection import DETECTED_COLUMNS


def detections(spark, rows):
    """(claim, payer, department, cause, dollars) as detections."""
    kinds = {"service_date": "date", "submission_date": "date", "denied_amount": "decimal(18,2)"}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in DETECTED_COLUMNS)
    full = []
    for claim, payer, department, cause, dollars in rows:
        values = {"claim_id": claim, "payer_id": payer, "payer_name": payer, "department_id": department, "department_name": department}
        values |= {"detected_cause": cause, "denied_amount": Decimal(dollars)}
        full.append(tuple(values.get(c) for c in DETECTED_COLUMNS))
    return spark.createDataFrame(full, schema)


def test_patterns_keep_both_floors_and_their_order(spark):
    rows = [(f"A{i}", "P1", "D1", "timely_filing", "200.00") for i in range(3)]
    rows += [("B1", "P1", "D2", "missing_auth", "166.66"), ("B2", "P1", "D2", "missing_auth", "166.67"), ("B3", "P1", "D2", "missing_auth", "166.67")]
    rows += [(f"C{i}", "P2", "D1", "missing_auth", "9000.00") for i in range(2)]
    rows += [("E1", "P2", "D2", "missing_auth", "166.66"), ("E2", "P2", "D2", "missing_auth", "166.66"), ("E3", "P2", "D2", "missing_auth", "166.67")]
    got = marts.leakage_patterns(detections(spark, rows), min_dollars=500.0, min_claims=3).collect()
    assert [(r["payer_name"], r["department_name"]) for r in got] == [("P1", "D1"), ("P1", "D2")]


def test_decomposition_levels_add_up(spark):
    rows = [("A", "P1", "D1", "missing_auth", "10.00"), ("B", "P1", "D2", "missing_auth", "5.00"), ("C", None, None, "timely_filing", "1.50")]
    got = {tuple(r) for r in reports.cause_decomposition(detections(spark, rows)).collect()}
    d = Decimal
    assert got == {
        (0, None, None, None, 3, d("16.50")),
        (1, "missing_auth", None, None, 2, d("15.00")),
        (1, "timely_filing", None, None, 1, d("1.50")),
        (2, "missing_auth", "P1", None, 2, d("15.00")),
        (2, "timely_filing", None, None, 1, d("1.50")),
        (3, "missing_auth", "P1", "D1", 1, d("10.00")),
        (3, "missing_auth", "P1", "D2", 1, d("5.00")),
        (3, "timely_filing", None, None, 1, d("1.50")),
    }
    assert [tuple(r) for r in reports.cause_decomposition(detections(spark, [])).collect()] == [(0, None, None, None, 0, None)]


def test_worklist_breaks_ties_by_claim(spark):
    rows = [("B", "P1", "D1", "missing_auth", "7.00"), ("A", "P1", "D1", "missing_auth", "7.00"), ("C", "P2", "D1", "missing_auth", "9.00")]
    assert [r["claim_id"] for r in reports.worklist(detections(spark, rows), n=2).collect()] == ["C", "A"]
    assert {r["claim_id"] for r in reports.worklist(detections(spark, rows), n=1, by=["payer_id"]).collect()} == {"A", "C"}


def test_matrix_has_a_column_per_cause(spark):
    rows = [("A", "P1", "D1", "missing_auth", "7.00"), ("B", "P1", "D1", "missing_auth", "1.00"), ("C", "P1", "D1", "timely_filing", "2.00")]
    r = reports.leakage_matrix(detections(spark, rows)).first()
    assert (r["missing_auth"], r["timely_filing"], r["coverage_termed"]) == (Decimal("8.00"), Decimal("2.00"), None)
