"""Root-cause rules, precedence, boundaries and NULL handling on hand-made rows."""

from __future__ import annotations

from collections import Counter

import pytest

import rows
from claimlens.operators import detection, duplicates, staging


@pytest.fixture(scope="module")
def frames(spark):
    dims = rows.lookups(spark)
    stg_claims = staging.stage_claims(rows.claims_df(spark), dims)
    stg_remits = staging.stage_remits(rows.remits_df(spark), dims)
    denials = staging.denial_facts(stg_claims, stg_remits, dims)
    repeats = duplicates.duplicate_claims(stg_claims)
    return dims, stg_claims, stg_remits, denials, repeats


def test_staging_drops_unknown_keys_and_keeps_repeats(frames, spark):
    dims, stg_claims, *_ = frames
    ids = Counter(r["claim_id"] for r in stg_claims.collect())
    assert "K17" not in ids
    assert ids["K20"] == 2
    dropped = staging.dropped_claims(rows.claims_df(spark), dims).collect()
    assert [(r["claim_id"], r["drop_reason"]) for r in dropped] == [("K17", "unknown_payer")]


def test_denials_only_from_denial_flag(frames):
    *_, denials, _ = frames
    ids = Counter(r["claim_id"] for r in denials.collect())
    assert "K01" not in ids and "K18" not in ids and "K22" not in ids and "K99" not in ids
    assert ids["K16"] == 2
    assert ids["K20"] == 2


def test_denied_amount_is_the_remit_billed_amount(frames):
    *_, denials, _ = frames
    amounts = sorted(float(r["denied_amount"]) for r in denials.where("claim_id = 'K16'").collect())
    assert amounts == [30.0, 70.0]


def test_dx_pair_validity(frames):
    *_, denials, _ = frames
    valid = {r["claim_id"]: r["dx_pair_valid"] for r in denials.collect()}
    assert valid["K09"] is False and valid["K10"] is False and valid["K21"] is False
    assert valid["K11"] is True and valid["K12"] is True and valid["K02"] is True


def test_duplicates_rank_all_claims_with_nulls_grouped(frames):
    *_, repeats = frames
    assert sorted(r["claim_id"] for r in repeats.collect()) == ["K02", "K19", "K20"]


def test_duplicate_clusters(frames):
    _, stg_claims, *_ = frames
    clusters = {r["original_claim_id"]: r for r in duplicates.duplicate_clusters(stg_claims).collect()}
    assert set(clusters) == {"K01", "K18", "K20"}
    assert clusters["K20"]["claim_rows"] == 2 and clusters["K20"]["distinct_claims"] == 1
    assert clusters["K18"]["patient_id"] is None


def test_detected_causes_follow_precedence(frames):
    *_, denials, repeats = frames
    detected = detection.detect_leakage(denials, repeats).collect()
    causes = {r["claim_id"]: r["detected_cause"] for r in detected}
    assert causes == rows.EXPECTED_CAUSE
    assert Counter(r["claim_id"] for r in detected)["K16"] == 2


def test_unclassified_are_the_rest(frames):
    *_, denials, repeats = frames
    left = sorted(r["claim_id"] for r in detection.unclassified_denials(denials, repeats).collect())
    assert left == ["K04", "K06", "K08", "K12"]


@pytest.mark.parametrize(
    "rule, expected",
    [
        ("duplicate_claim", {"K02", "K14", "K19", "K20"}),
        ("coverage_termed", {"K03", "K13"}),
        ("timely_filing", {"K05", "K13"}),
        ("missing_auth", {"K07", "K15"}),
        ("invalid_dx_pair", {"K09", "K10", "K16", "K21"}),
        ("missing_modifier", {"K11"}),
    ],
)
def test_each_rule_alone(frames, rule, expected):
    *_, denials, repeats = frames
    hits = {r["claim_id"] for r in detection.rule_hits(denials, repeats, rule).collect()}
    assert hits == expected


def test_rule_overlap_diagonal_matches_rule_hits(frames):
    *_, denials, repeats = frames
    overlap = {(r["rule_a"], r["rule_b"]): r["denials"] for r in detection.rule_overlap(denials, repeats).collect()}
    assert len(overlap) == 21
    assert overlap[("coverage_termed", "timely_filing")] == 1
    assert overlap[("invalid_dx_pair", "invalid_dx_pair")] == 5


def test_explain_causes_attaches_reason(frames):
    *_, denials, repeats = frames
    explained = detection.explain_causes(detection.detect_leakage(denials, repeats)).collect()
    assert all(r["cause_reason"] for r in explained)
    reasons = {r["detected_cause"]: r["cause_reason"] for r in explained}
    assert reasons["coverage_termed"] == "Service date after the member coverage end date"
