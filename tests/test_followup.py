"""Claims before and after their denial: risks, repairs, recoveries, unexplained patterns and
restated figures, against answers worked out by hand or by a plain recount."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from claimlens.operators import detection, duplicates, marts, patterns, recovery, staging
from claimlens.plans import jobs
from compare import normalized
from rows import EXPECTED_CAUSE, CLAIMS, claim, claims_df, day, lookups, remit, remits_df


def staged(spark, claims, remits):
    dims = lookups(spark)
    return staging.stage_claims(claims_df(spark, claims), dims), staging.stage_remits(remits_df(spark, remits), dims), dims


def test_unanswered_claims_that_break_a_rule(spark):
    claims, _, dims = staged(spark, CLAIMS, [])
    answered = remits_df(spark, [remit("R1", "K03"), remit("R2", "K05", denied=None), remit("R3", "K09", denied=False)])
    got = detection.claims_at_risk(claims, answered, duplicates.duplicate_claims(claims), dims).collect()
    # K14 and K16 count as denied only by reason code 18 or as an original, K16 has a wrong diagnosis.
    want = {k: v for k, v in EXPECTED_CAUSE.items() if k not in ("K03", "K05", "K09", "K14")}
    assert {r["claim_id"]: r["expected_cause"] for r in got} == want
    assert len(got) == len(want) + 1  # K20 was sent twice


def test_mistyped_keys_are_repaired_when_only_one_lookup_key_fits(spark):
    claims = [
        claim("A", payer=" p2\t"),
        claim("B", dept="d2", cpt="c2\n"),
        claim("C", payer="P2 2"),
        claim("D", dept=None),
        claim("E", payer="p1", dept="D99"),
        claim("F"),
        claim("G", payer="p1"),
        claim("G", payer="p1"),
    ]
    dims = lookups(spark)
    twice = dims.payers.union(dims.payers.where("payer_id = 'P1'").withColumn("payer_id", F.lit("p1 ")))
    raw = claims_df(spark, claims)
    repaired, rest = staging.repair_dropped_claims(raw, dims)
    keys = ["payer_id", "department_id", "cpt_code"]
    assert sorted(tuple(r) for r in repaired.select("claim_id", *keys, *[f"sent_{k}" for k in keys]).collect()) == [
        ("A", "P2", "D2", "C2", " p2\t", "D2", "C2"),
        ("B", "P2", "D2", "C2", "P2", "d2", "c2\n"),
        ("G", "P1", "D2", "C2", "p1", "D2", "C2"),
        ("G", "P1", "D2", "C2", "p1", "D2", "C2"),
    ]
    assert sorted(r["claim_id"] for r in rest.collect()) == ["C", "D", "E"]
    assert rest.exceptAll(raw).count() == 0
    dims.payers = twice  # now "p1" could be either of two payers
    assert sorted(r["claim_id"] for r in staging.repair_dropped_claims(raw, dims)[1].collect()) == ["C", "D", "E", "G", "G"]


def test_every_claim_is_staged_repaired_or_quarantined(spark, odd_load):
    ctx = jobs.Context(spark, odd_load)
    repaired, rest = staging.repair_dropped_claims(ctx.claims, ctx.dims)
    assert ctx.stg_claims.count() + repaired.count() + rest.count() == ctx.claims.count()
    assert staging.stage_claims(repaired, ctx.dims).count() == repaired.count() > 0
    assert staging.stage_claims(rest, ctx.dims).count() == 0


def test_recoveries(spark):
    claims = [claim("A", icd="A1"), claim("B", icd="A1"), claim("C"), claim("D", icd="A1", payer="P1")]
    remits = [
        remit("1", "A", billed=90.0, remit_date="2025-04-01"),
        remit("2", "A", billed=40.0, remit_date="2025-04-09", carc="18"),  # a second denial, another cause
        remit("3", "A", denied=False, paid=25.5, remit_date="2025-04-05"),
        remit("3", "A", denied=False, paid=25.5, remit_date="2025-04-05"),  # a copy
        remit("4", "A", denied=False, paid=10.0, remit_date="2025-04-01"),  # on the day of the denial
        remit("5", "A", denied=False, paid=0.0, remit_date="2025-05-01"),
        remit("6", "B", billed=10.0),
        remit("7", "B", denied=None, paid=10.0, remit_date="2025-05-01"),  # unknown, so not paid
        remit("8", "C", billed=5.0),
        remit("9", "C", denied=False, paid=5.0, remit_date="2025-04-02"),
        remit("10", "C", denied=False, paid=1.0, remit_date="2025-04-03"),
        remit("11", "D", billed=7.0),
    ]
    stg_claims, stg_remits, dims = staged(spark, claims, remits)
    denials, repeats = staging.denial_facts(stg_claims, stg_remits, dims), duplicates.duplicate_claims(stg_claims)
    detected, left = detection.detect_leakage(denials, repeats), detection.unclassified_denials(denials, repeats)
    got = recovery.appeal_recovery(denials, detected, left, stg_remits).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == {
        ("P2", "invalid_dx_pair"): (2, Decimal("100.00"), 1, Decimal("25.50"), 0.5),
        ("P2", "duplicate_claim"): (1, Decimal("40.00"), 1, Decimal("25.50"), 1.0),
        ("P2", None): (1, Decimal("5.00"), 1, Decimal("6.00"), 1.0),
        ("P1", "invalid_dx_pair"): (1, Decimal("7.00"), 0, Decimal("0.00"), 0.0),
    }


def plain_patterns(denied: list[dict], paid: list[dict]) -> set:
    """Counts every combination of values one by one."""
    found, among_paid = defaultdict(lambda: [0, Decimal(0)]), defaultdict(int)
    for rows, paid_rows in ((denied, False), (paid, True)):
        for row in rows:
            values = [(a, row[a]) for a in patterns.ATTRIBUTES if row[a] is not None]
            for n in range(1, 6):
                for chosen in combinations(values, n):
                    key = tuple(dict(chosen).get(a) for a in patterns.ATTRIBUTES)
                    if paid_rows:
                        among_paid[key] += row["n"]
                    else:
                        found[key][0] += 1
                        found[key][1] += row["denied_amount"]
    total, out = sum(r["n"] for r in paid), set()
    for key, (n, dollars) in found.items():
        if n >= 3 and dollars >= 500 and 100 * n >= len(denied):
            p = among_paid[key]
            if p == 0 or n * total > p * len(denied):
                out.add((*key, n, dollars, round(n / len(denied), 9), round(n / len(denied) / (p / total), 9) if p else None))
    return out


def test_patterns_equal_a_plain_count(spark, odd_load):
    ctx = jobs.Context(spark, odd_load)
    paid = ctx.stg_remits.where("not denial_flag").groupBy("claim_id").agg(F.count("*").alias("n"))
    want = plain_patterns(
        [r.asDict() for r in ctx.unclassified.collect()], [r.asDict() for r in ctx.stg_claims.join(paid, "claim_id").collect()]
    )
    got = [tuple(r) for r in patterns.denial_patterns(ctx.unclassified, ctx.stg_claims, ctx.stg_remits).collect()]
    assert len(got) == len(want) > 0
    assert {(*r[:7], round(r[7], 9), r[8] and round(r[8], 9)) for r in got} == want


def test_a_planted_pattern_stands_out(spark):
    planted = [claim(f"X{i}", payer="P1", dept="D1", auth="PA", submitted="2025-03-02") for i in range(6)]
    others = [claim(f"Y{i}", payer=("P1", "P2")[i % 2], dept=("D1", "D2")[i // 2 % 2], auth="PA", submitted="2025-03-02") for i in range(40)]
    remits = [remit(f"R{i}", f"X{i}", billed=300.0) for i in range(6)] + [remit(f"S{i}", f"Y{i}", denied=False, paid=9.0) for i in range(40)]
    stg_claims, stg_remits, dims = staged(spark, planted + others, remits)
    left = detection.unclassified_denials(staging.denial_facts(stg_claims, stg_remits, dims), duplicates.duplicate_claims(stg_claims))
    best = patterns.denial_patterns(left, stg_claims, stg_remits).orderBy(F.desc("lift"), F.desc_nulls_last("cpt_code")).first()
    assert (best["payer_id"], best["department_id"], best["denied_claims"], best["denied_dollars"]) == ("P1", "D1", 6, Decimal("1800.00"))
    assert best["support"] == 1.0 and best["lift"] == pytest.approx(4.0)


def test_figures_as_they_were_known(spark):
    at = lambda row, received, place: (*row[:place], day(received), *row[place + 1 :])
    claims = [at(claim("A", billed=10.0), "2025-03-09", 14), at(claim("B", billed=20.0), "2025-06-30", 14)]
    remits = [
        at(remit("1", "A", denied=False, paid=4.0), "2025-04-30", 11),
        at(remit("2", "A"), "2025-06-01", 11),
        at(remit("3", "B", denied=False, paid=5.0), "2025-04-02", 11),
    ]
    dims = lookups(spark)
    stg_claims = staging.stage_claims(claims_df(spark, claims), dims, extra=["received_at"])
    stg_remits = staging.stage_remits(remits_df(spark, remits), dims, extra=["received_at"])
    got = [(r["as_of_month"].month, r["total_claims"], r["billed_dollars"], r["denial_rate"]) for r in marts.kpi_restatement(stg_claims, stg_remits).collect()]
    assert got == [(4, 1, Decimal("10.00"), 0.0), (5, 1, Decimal("10.00"), 0.0), (6, 3, Decimal("40.00"), 0.3333)]


def test_last_restatement_is_the_mart(spark, odd_load):
    restated = jobs.kpi_restatement(spark, odd_load)
    last = restated.agg(F.max("as_of_month")).first()[0]
    assert normalized(restated.where(F.col("as_of_month") == last).drop("as_of_month").collect()) == normalized(jobs.monthly_kpis(spark, odd_load).collect())


def test_patients_of_any_span(spark, oracle_load):
    claims = jobs.stage_claims(spark, oracle_load).select(F.trunc("service_date", "month").alias("month"), "patient_id").toPandas()
    got = jobs.distinct_patients_by_span(spark, oracle_load).collect()
    months = sorted(claims["month"].unique())
    assert {(r["first_month"], r["last_month"]) for r in got} == {(a, b) for a in months for b in months if a <= b}
    for r in got:
        inside = claims[(claims["month"] >= r["first_month"]) & (claims["month"] <= r["last_month"])]
        assert r["claims"] == len(inside)
        assert abs(r["distinct_patients"] - inside["patient_id"].nunique()) <= 0.05 * inside["patient_id"].nunique()


def test_months_without_known_patients(spark):
    claims, _, _ = staged(spark, [claim("A", patient=None), claim("B", patient="x", service="2025-04-02")], [])
    got = marts.distinct_patients_by_span(marts.patient_sketches(claims)).collect()
    assert sorted((r["first_month"].month, r["last_month"].month, r["claims"], r["distinct_patients"]) for r in got) == [(3, 3, 1, 0), (3, 4, 2, 1), (4, 4, 1, 1)]
