"""Measures, alerts and scores with answers worked out by hand, on a few made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from claimlens.operators import measures, monitoring, quality, scoring

DENIALS = "claim_id string, service_date date, denied_amount decimal(18,2)"
DETECTED = "claim_id string, payer_name string, detected_cause string, service_date date, denied_amount decimal(18,2)"
MART = "service_month date, total_claims long, denied_claims long, billed_dollars decimal(28,2), paid_dollars decimal(28,2), denied_dollars decimal(28,2)"


def month(number: int) -> dt.date:
    return dt.date(2025, number, 1)


def dollars(*amounts: int) -> list[Decimal]:
    return [Decimal(a) for a in amounts]


def test_denial_measures_and_their_empty_denominator(spark):
    denials = spark.createDataFrame([("A", month(1), Decimal(30)), ("B", month(1), Decimal(10))], DENIALS)
    detected = denials.where("claim_id = 'B'")
    assert tuple(measures.denial_measures(denials, detected).first()) == (Decimal(40), 2, Decimal(10), 1, 0.25)
    none = denials.limit(0)
    assert tuple(measures.denial_measures(none, none).first()) == (None, 0, None, 0, None)


def test_kpi_measures_weigh_months_by_their_claims(spark):
    mart = spark.createDataFrame([(month(1), 1, 1, *dollars(100, 0, 100)), (month(2), 3, 0, *dollars(300, 150, 0))], MART)
    assert tuple(measures.kpi_measures(mart).first()) == (0.25, 0.75, Decimal(400), Decimal(150), Decimal(100), 0.5)
    only_denied = measures.kpi_measures(mart.where("total_claims = 1")).first()
    assert only_denied["net_collection_proxy"] is None


def test_tied_leaders_are_all_named(spark):
    rows = [("A", "P2", "missing_auth", month(1), Decimal(5)), ("B", "P1", "missing_auth", month(1), Decimal(5)), ("C", "P3", "missing_auth", month(1), Decimal(4))]
    found = measures.top_leakage_pattern(spark.createDataFrame(rows, DETECTED))
    assert found.first()[0] == "P1 / missing_authP2 / missing_auth"


def test_coverage_alert_needs_two_months_in_a_row(spark):
    denials = spark.createDataFrame([(f"C{m}", month(m), Decimal(10)) for m in (1, 3, 4)], DENIALS)
    rows = monitoring.rule_coverage_alert(denials, denials, threshold=0.2).collect()
    assert [(r["service_month"].month, r["alert"]) for r in rows] == [(1, False), (3, False), (4, True)]


def test_growth_alert_skips_over_a_missing_month(spark):
    mart = spark.createDataFrame([(month(m), 1, 1, *dollars(100, 0, 0)) for m in (1, 2, 3, 5)], MART)
    spent = [(f"C{m}", "P", "missing_auth", month(m), Decimal(d)) for m, d in ((1, 1), (2, 2), (3, 4), (5, 8))]
    rows = monitoring.leakage_growth_alert(mart, spark.createDataFrame(spent, DETECTED)).collect()
    assert [(r["preventable_growth"], r["faster"], r["alert"]) for r in rows] == [(None, None, False), (1.0, True, False), (1.0, True, True), (None, None, False)]


def test_confusion_counts_pair_every_remit_of_a_claim(spark):
    labels = spark.createDataFrame(
        [("A", "missing_auth", True), ("B", "timely_filing", True), ("C", None, False)], "claim_id string, injected_error string, is_preventable boolean"
    )
    denials = spark.createDataFrame([("A", month(1), Decimal(10)), ("A", month(1), Decimal(20)), ("B", month(1), Decimal(5)), ("C", month(1), Decimal(7))], DENIALS)
    found = [("A", "P", "missing_auth", month(1), Decimal(10)), ("A", "P", "missing_auth", month(1), Decimal(20)), ("C", "P", "missing_auth", month(1), Decimal(7))]
    counts = scoring.confusion_counts(labels, denials, spark.createDataFrame(found, DETECTED)).first()
    # Two truth rows meet two detections of claim A: four pairs, 2 * 30 dollars.
    assert tuple(counts) == (4, 1, 1, 4, Decimal(60), Decimal(65))


def test_payment_band_includes_its_ends(spark):
    rows = [(False, 45.0, 100.0), (False, 75.0, 100.0), (True, 0.0, 100.0)]
    schema = "denial_flag boolean, paid_amount double, billed_amount double"
    assert tuple(quality.check_payment_band(spark.createDataFrame(rows, schema)).first()) == ("payment_band", 0, True)
    bad = [*rows, (False, 44.0, 100.0), (False, 0.0, 0.0)]
    assert tuple(quality.check_payment_band(spark.createDataFrame(bad, schema)).first()) == ("payment_band", 2, False)
