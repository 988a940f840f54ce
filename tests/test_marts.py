"""The KPI mart totals remits per claim before joining; it must count every claim and
remit pair exactly as the pair join does, including claim ids repeated on both sides."""

from __future__ import annotations

from pyspark.sql import functions as F

import rows
from claimlens.operators import marts, staging


def remit(remit_id, claim_id, denied, paid, remit_date):
    billed = 100.0
    return (remit_id, claim_id, "P2", rows.day(remit_date) if remit_date else None, "45", denied, paid, billed, None, None, 1, rows.day("2025-08-01"))


def hot_key_frames(spark):
    # Made-up rows: one claim id repeated on both sides (the pair join would multiply
    # them), with NULL amounts, dates and denial flags mixed in, next to ordinary claims.
    claims = [rows.claim("H", service=f"2025-0{1 + i % 3}-1{i % 9}", billed=None if i % 7 == 0 else 10.0 + i) for i in range(40)]
    claims += [rows.claim("H", submitted=None), rows.claim("H", payer="P1", billed=None, submitted=None)]
    claims += [rows.claim("A1"), rows.claim("A2", payer="P1", submitted=None), rows.claim("NB", billed=None)]
    remits = [
        remit(f"HR{i}", "H", [True, False, None][i % 3], None if i % 5 == 0 else 1.5 * i, None if i % 4 == 0 else f"2025-04-{10 + i % 20}")
        for i in range(30)
    ]
    remits += [rows.remit("A1R", "A1"), rows.remit("A2R", "A2", denied=False, paid=80.0), rows.remit("NBR", "NB", denied=True)]
    remits += [rows.remit("NBR2", "NB", denied=True)]
    dims = rows.lookups(spark)
    stg_claims = staging.stage_claims(rows.claims_df(spark, claims), dims)
    stg_remits = staging.stage_remits(rows.remits_df(spark, remits), dims)
    return stg_claims, stg_remits


def brute_force(stg_claims, stg_remits, by):
    pairs = marts.kpi_pairs(stg_claims, stg_remits, by).withColumn("service_month", F.trunc("service_date", "month"))
    agg = pairs.groupBy("service_month", *by).agg(*marts.kpi_sums())
    return agg.select("service_month", *by, *marts.kpi_columns())


def test_monthly_kpis_count_pairs_without_building_them(spark):
    stg_claims, stg_remits = hot_key_frames(spark)
    for by in ([], ["payer_id"]):
        ours = marts.monthly_kpis(stg_claims, stg_remits, by)
        assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, brute_force(stg_claims, stg_remits, by).collect()))
        assert ours.agg(F.sum("total_claims")).first()[0] == 42 * 30 + 1 + 1 + 2


def test_remits_are_totalled_per_claim_before_the_join(spark):
    stg_claims, stg_remits = hot_key_frames(spark)
    text = marts.monthly_kpis(stg_claims, stg_remits)._jdf.queryExecution().executedPlan().toString()
    join_at = min(i for i in (text.find("SortMergeJoin"), text.find("BroadcastHashJoin")) if i >= 0)
    assert "HashAggregate(keys=[claim_id" in text[join_at:]


def exact_percentiles(stg_claims, stg_remits):
    """Brute force: every pair's day count, sorted per payer, read at rank ceil(p * n)."""
    pairs = staging.claim_remit_pairs(stg_claims, stg_remits, ["payer_id", "submission_date"], ["remit_date"])
    days = pairs.where("submission_date IS NOT NULL AND remit_date IS NOT NULL").select(
        "payer_id", F.datediff("remit_date", "submission_date").alias("d")
    )
    by_payer = {}
    for r in days.collect():
        by_payer.setdefault(r["payer_id"], []).append(r["d"])
    out = {}
    for payer, values in by_payer.items():
        values.sort()
        n = len(values)
        out[payer] = (n, values[-(-5 * n // 10) - 1], values[-(-9 * n // 10) - 1])
    return out


def test_days_to_remit_percentiles_are_exact_on_hot_keys(spark):
    stg_claims, stg_remits = hot_key_frames(spark)
    got = {r["payer_id"]: (r["remit_pairs"], r["p50_days"], r["p90_days"]) for r in marts.days_to_remit_percentiles(stg_claims, stg_remits).collect()}
    assert got == exact_percentiles(stg_claims, stg_remits)


def test_days_to_remit_percentiles_are_exact_on_odd_rows(spark, odd_load):
    from claimlens.plans import jobs

    stg_claims, stg_remits = jobs.stage_claims(spark, odd_load), jobs.stage_remits(spark, odd_load)
    got = {r["payer_id"]: (r["remit_pairs"], r["p50_days"], r["p90_days"]) for r in marts.days_to_remit_percentiles(stg_claims, stg_remits).collect()}
    assert got == exact_percentiles(stg_claims, stg_remits)
