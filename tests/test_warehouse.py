"""The warehouse build: thirteen names that always point to one complete set of tables."""

from __future__ import annotations

import pytest

from claimlens.operators import marts
from claimlens.plans import jobs, warehouse
from claimlens.plans.workspace import run_folder
from claimlens.sources.layout import Load
from compare import normalized

SAME_AS = {
    "ref_valid_dx_pairs": jobs.valid_dx_pairs,
    "stg_claims": jobs.stage_claims,
    "stg_remits": jobs.stage_remits,
    "fct_denials": jobs.denial_facts,
    "fct_leakage": jobs.leakage_surface,
    "mart_rcm_kpis": jobs.monthly_kpis,
    "detected_leakage": jobs.detect_leakage,
}
FEEDS = {"raw_claims": "claims", "raw_remits": "remits", "ref_payers": "payers", "ref_departments": "departments", "ref_procedures": "procedure_codes", "ref_carc": "reason_codes"}


def counts(df) -> dict[str, int]:
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_thirteen_tables_by_name(spark, odd_load):
    spark.range(3).createOrReplaceTempView("stg_claims")  # an earlier table of that name
    built = counts(jobs.warehouse_build(spark, odd_load))
    assert built.keys() == SAME_AS.keys() | FEEDS.keys()
    assert all(spark.table(name).count() == rows for name, rows in built.items())
    for name, feed in FEEDS.items():
        raw = spark.read.parquet(f"{odd_load}/{feed}.parquet")
        assert spark.table(name).select(*raw.columns).exceptAll(raw).count() == 0 and built[name] == raw.count()
    for name, job in SAME_AS.items():
        want = job(spark, odd_load)
        assert spark.table(name).dtypes == want.dtypes
        assert normalized(spark.table(name).collect()) == normalized(want.collect()), name
    assert counts(jobs.warehouse_build(spark, odd_load)) == built


def test_a_failed_table_leaves_the_earlier_set(spark, small_load, odd_load, monkeypatch):
    built = counts(jobs.warehouse_build(spark, small_load))

    def fail(denials):
        raise RuntimeError("no surface")

    monkeypatch.setattr(marts, "leakage_surface", fail)
    with pytest.raises(RuntimeError, match="no surface"):
        jobs.warehouse_build(spark, odd_load)
    assert {name: spark.table(name).count() for name in built} == built


def test_a_missing_input_is_named(spark, small_load):
    load = Load.in_folder(small_load)
    with pytest.raises(FileNotFoundError, match="nowhere.parquet"):
        warehouse.build_warehouse(spark, Load(**{**load.__dict__, "reason_codes": "/tmp/nowhere.parquet"}), run_folder(spark, "missing"))


def test_views_for_other_sessions(spark, small_load):
    spark.sql("CREATE DATABASE IF NOT EXISTS rcm")
    load = Load.in_folder(small_load)
    for _ in range(2):
        built = counts(warehouse.build_warehouse(spark, load, run_folder(spark, "shared"), database="rcm"))
    other = spark.newSession()
    assert {name: other.table(f"rcm.{name}").count() for name in built} == built
