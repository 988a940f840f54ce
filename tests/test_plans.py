"""Plan shape: lookups broadcast, filters and pruning reach the scan, no Python runs
inside the jobs, and results do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimlens.operators import detection, duplicates, staging
from claimlens.plans import jobs
from claimlens.sources.layout import Load


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_broadcast_and_no_python(spark, small_load):
    text = plan_of(jobs.detect_leakage(spark, small_load))
    assert "BroadcastHashJoin" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, small_load):
    text = plan_of(jobs.monthly_kpis(spark, small_load))
    assert "billing_note" not in text
    assert "remark_codes" not in text


def test_denial_filter_is_pushed_to_the_remit_scan(spark, small_load):
    text = plan_of(jobs.denial_facts(spark, small_load))
    assert "EqualTo(denial_flag,true)" in text


def test_rules_on_the_denial_itself_scan_claims_once(spark, small_load):
    text = plan_of(jobs.rule_timely_filing(spark, small_load))
    assert text.count("claims.parquet") == 1 and "Window" not in text


def test_results_do_not_depend_on_partitioning(spark, small_load):
    load = Load.in_folder(small_load)
    dims = load.dimensions(spark)

    def detected(n):
        claims = load.claims_df(spark).repartition(n)
        remits = load.remits_df(spark).repartition(n)
        stg = staging.stage_claims(claims, dims)
        den = staging.denial_facts(stg, staging.stage_remits(remits, dims), dims)
        return sorted(map(tuple, detection.detect_leakage(den, duplicates.duplicate_claims(stg)).collect()))

    assert detected(1) == detected(13)


def test_duplicates_match_a_window_ranking(spark, odd_load):
    from pyspark.sql import Window

    stg = jobs.stage_claims(spark, odd_load)
    w = Window.partitionBy("patient_id", "payer_id", "cpt_code", "service_date").orderBy(
        F.asc_nulls_last("submission_date"), "claim_id"
    )
    brute = stg.withColumn("rn", F.row_number().over(w)).where("rn > 1").select("claim_id").distinct()
    ours = duplicates.duplicate_claims(stg)
    assert sorted(brute.collect()) == sorted(ours.collect())
