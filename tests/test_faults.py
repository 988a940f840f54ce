"""Fault injection: exact label counts, partition-independent draws, and faults that
meet their own rule, on hand-made clean claims."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import rows
from claimlens.functions.rules import rule_by_name
from claimlens.operators import detection, duplicates, faults, scoring, staging
from claimlens.schemas import CAUSES


def clean_claims(n: int):
    """Made-up claims with no fault of their own: known keys, valid diagnoses, in-time
    submission, coverage, authorization and modifiers present."""
    out = []
    for i in range(n):
        modifier_needed = i % 3 == 0
        out.append(
            rows.claim(
                f"Q{i:05d}",
                patient=f"PT{i:05d}",
                payer="P1" if i % 2 else "P2",
                dept="D1" if i % 4 == 0 else "D2",
                cpt="C1" if modifier_needed else "C2",
                icd="A2" if modifier_needed else "B1",
                modifier="LT" if modifier_needed else None,
                auth="PA0001" if i % 4 == 0 else None,
                service=f"2025-0{1 + i % 6}-{1 + i % 27:02d}",
                submitted=f"2025-0{1 + i % 6}-{2 + i % 27:02d}",
            )
        )
    return out


@pytest.fixture(scope="module")
def load(spark):
    dims = rows.lookups(spark)
    claims = rows.claims_df(spark, clean_claims(3000))
    return dims, claims


def test_rate_must_be_a_share(load):
    _, claims = load
    with pytest.raises(ValueError):
        faults.assign_faults(claims, rate=1.5)


def test_exact_count_and_every_claim_labelled(load):
    _, claims = load
    labels = faults.assign_faults(claims, rate=0.12, seed=42).collect()
    assert len(labels) == 3000
    picked = [r for r in labels if r["is_preventable"]]
    assert len(picked) == 360
    assert all(r["injected_error"] in CAUSES for r in picked)
    assert all(r["injected_error"] is None for r in labels if not r["is_preventable"])
    assert len(Counter(r["injected_error"] for r in picked)) == 6


def test_draws_ignore_partitioning_and_depend_on_seed(load):
    _, claims = load
    a = {r["claim_id"]: r["injected_error"] for r in faults.assign_faults(claims, 0.12, 42).collect()}
    shuffled = claims.repartition(7).orderBy(F.rand(3))
    b = {r["claim_id"]: r["injected_error"] for r in faults.assign_faults(shuffled, 0.12, 42).collect()}
    c = {r["claim_id"]: r["injected_error"] for r in faults.assign_faults(claims, 0.12, 7).collect()}
    assert a == b
    assert a != c


def test_rate_edges(load):
    _, claims = load
    assert faults.assign_faults(claims, 0.0).where("is_preventable").count() == 0
    assert faults.assign_faults(claims, 1.0).where("is_preventable").count() == 3000


def test_each_planted_fault_meets_its_rule_and_backtest_scores_high(load):
    dims, claims = load
    stg = staging.stage_claims(claims, dims)
    labels = faults.assign_faults(claims, 0.12, 42)
    planted = faults.inject_faults(stg, labels, dims, 42)
    planted = faults.inject_duplicates(planted, labels, orphan_rate=0.15, seed=42)
    assert planted.count() == 3000
    remits = staging.stage_remits(
        rows.remits_df(spark=claims.sparkSession, rows=[rows.remit(f"RM{i:05d}", f"Q{i:05d}", denied=False, carc=None, paid=60.0) for i in range(3000)]),
        dims,
    )
    denied = faults.deny_injected(remits, stg, planted, labels, dims, noise_rate=0.2, seed=42)
    denials = staging.denial_facts(planted, denied, dims)
    repeats = duplicates.duplicate_claims(planted)
    marked = detection.mark_repeats(denials, repeats).join(labels, "claim_id")
    for cause in CAUSES:
        rule = rule_by_name(cause)
        faulted = marked.where(F.col("injected_error") == cause)
        if cause == "duplicate_claim":
            # Orphans carry only the payer's duplicate code; copies also repeat a donor.
            assert faulted.where(~rule.condition()).count() == 0
        else:
            assert faulted.where(~F.coalesce(rule.condition(), F.lit(False))).count() == 0, cause
    score = scoring.detection_scoring(labels, denials, detection.detect_leakage(denials, repeats)).first()
    assert score["recall"] == 1.0
    assert score["precision"] >= 0.95
    assert score["cause_accuracy"] >= 0.95


def test_noisy_codes_share(load, spark):
    dims, claims = load
    stg = staging.stage_claims(claims, dims)
    labels = faults.assign_faults(claims, 0.5, 42)
    remits = staging.stage_remits(
        rows.remits_df(spark, [rows.remit(f"RM{i:05d}", f"Q{i:05d}", denied=False, carc=None, paid=60.0) for i in range(3000)]),
        dims,
    )
    denied = faults.deny_injected(remits, stg, stg, labels, dims, noise_rate=0.2, seed=42)
    mismatch = scoring.reason_code_mismatch(
        denied.withColumn("remark_codes", F.lit(None)), labels
    ).first()
    assert mismatch["preventable_denials"] == 1500
    # duplicate_claim and timely_filing keep their code when noisy, so about 2/3 of 20%.
    assert 0.08 < mismatch["mismatch_share"] < 0.2


@pytest.fixture(scope="module")
def labelled(load, tmp_path_factory):
    """Labels and the staged claims with them, written as a run writes them."""
    dims, claims = load
    labels = faults.assign_faults(claims, 0.12, 42)
    path = f"{tmp_path_factory.mktemp('labelled')}/claims"
    staging.stage_claims(faults.label_claims(claims, labels), dims, extra=["injected_error"]).write.parquet(path)
    return labels, claims.sparkSession.read.parquet(path)


def plan_without_broadcast(spark, build) -> str:
    """The plan of what ``build`` returns, as if every table were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return build()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_faults_are_planted_in_labelled_claims_without_shuffling_them_by_id(spark, load, labelled):
    labels, claims = labelled
    assert "hashpartitioning(claim_id" not in plan_without_broadcast(spark, lambda: faults.inject_faults(claims, labels, load[0], 42))
    planted = faults.inject_faults(claims, labels, load[0], 42).drop("injected_error")
    unlabelled = faults.inject_faults(claims.drop("injected_error"), labels, load[0], 42)
    assert planted.count() == 3000
    assert planted.exceptAll(unlabelled).count() == 0


def test_each_copy_has_the_donor_it_drew_and_only_drawn_donors_are_shuffled_again(spark, labelled):
    labels, claims = labelled
    plan = plan_without_broadcast(spark, lambda: faults.inject_duplicates(claims, labels, 0.0, 42))
    assert plan.index("hashpartitioning(_donor") < plan.index("array_contains(_places") < plan.index("row_number()")

    keyed = claims.withColumns({"_key": faults.draw(42, "donor"), "_drawn": faults.draw(42, "donor-pick")}).collect()
    donors = sorted((r for r in keyed if r["injected_error"] is None), key=lambda r: (r["_key"], r["claim_id"]))
    want = {r["claim_id"]: donors[r["_drawn"] % len(donors)]["patient_id"] for r in keyed if r["injected_error"] == "duplicate_claim"}
    copied = faults.inject_duplicates(claims, labels, 0.0, 42).where("injected_error = 'duplicate_claim'")
    assert want and {r["claim_id"]: r["patient_id"] for r in copied.collect()} == want


def test_remits_meet_labelled_claims_in_one_join(spark, load, labelled):
    labels, claims = labelled
    remits = staging.stage_remits(rows.remits_df(spark, [rows.remit("RM1", "Q00001")]), load[0])
    plan = plan_without_broadcast(spark, lambda: faults.deny_injected(remits, claims, claims, labels, load[0]))
    assert "LeftSemi" not in plan
    assert plan.count("Join [claim_id") == 3  # two gather what the claims say, one meets the remits
