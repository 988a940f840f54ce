"""Loading, publishing and the end-to-end runs: missing inputs fail with their path,
written tables are replaced on rerun, and no label column is ever published."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from claimlens.operators import quality
from claimlens.plans import denial_run, jobs
from claimlens.plans.workspace import run_folder
from claimlens.sources import feeds, sinks
from claimlens.sources.layout import Load


def test_missing_input_names_the_path(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/absent.parquet"
    with pytest.raises(FileNotFoundError, match="absent.parquet"):
        feeds.read_claims(spark, path)
    with pytest.raises(FileNotFoundError, match="absent.parquet"):
        feeds.read_labels(spark, path)


def test_missing_column_fails(spark, small_load):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{small_load}/claims.parquet").drop("icd10_code").write.parquet(f"{folder}/claims.parquet")
    with pytest.raises(ValueError, match="icd10_code"):
        feeds.read_claims(spark, f"{folder}/claims.parquet")


def test_raw_claims_are_unchanged_and_counted(spark, small_load, caplog):
    with caplog.at_level("INFO", logger="claimlens.sources.feeds"):
        df = jobs.load_raw_claims(spark, small_load)
    raw = spark.read.parquet(f"{small_load}/claims.parquet")
    assert df.exceptAll(raw.select(*df.columns)).count() == 0
    assert f"claims: {raw.count()} rows read" in caplog.text


@pytest.mark.parametrize("change", ["all paid", "no claims", "no remits"])
def test_runs_without_denials(spark, small_load, change):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    claims, remits = (spark.read.parquet(f"{small_load}/{t}.parquet") for t in ("claims", "remits"))
    claims = claims.limit(0) if change == "no claims" else claims
    remits = remits.withColumn("denial_flag", F.lit(False)) if change == "all paid" else remits
    claims.write.parquet(f"{folder}/claims.parquet")
    (remits.limit(0) if change == "no remits" else remits).write.parquet(f"{folder}/remits.parquet")
    load = Load(**{**Load.in_folder(small_load).__dict__, "claims": f"{folder}/claims.parquet", "remits": f"{folder}/remits.parquet"})
    result = denial_run.run(spark, load, run_folder(spark, "test-empty"))
    assert result.patterns.count() == 0 and spark.table("detected_leakage").count() == 0
    assert result.input_rows == {"claims": claims.count(), "remits": 0 if change == "no remits" else remits.count()}


def test_unreadable_export_raises(spark, small_load):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{out}/fct_denials.parquet", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception, match="fct_denials|not a Parquet"):
        sinks.exported_tables(spark, out)["fct_denials"].count()


def test_label_columns_are_refused(spark):
    df = spark.createDataFrame([("C1", True)], "claim_id string, IS_PREVENTABLE boolean")
    with pytest.raises(ValueError, match="IS_PREVENTABLE"):
        sinks.write_table(df, f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/t.parquet", "t")
    guard = quality.label_isolation_guard(spark, {"t": df}).first()
    assert guard["label_columns"] == 1 and guard["passed"] is False


def test_denial_run_writes_four_tables_and_reruns_identically(spark, small_load):
    load = Load.in_folder(small_load)
    out = run_folder(spark, "test-run")
    first = denial_run.run(spark, load, out)
    snapshot = {name: spark.read.parquet(path).collect() for name, path in first.paths.items()}
    assert set(snapshot) == set(sinks.EXPORTED_TABLES)
    assert first.input_rows["claims"] == spark.read.parquet(load.claims).count()
    patterns = first.patterns.collect()
    second = denial_run.run(spark, load, out)
    for name, path in second.paths.items():
        assert sorted(map(tuple, spark.read.parquet(path).collect())) == sorted(map(tuple, snapshot[name]))
    assert second.patterns.collect() == patterns
    for name, path in second.paths.items():
        assert not quality.label_columns(spark.read.parquet(path)), name


def test_run_and_score_fails_first_on_missing_labels(spark, small_load):
    load = Load.in_folder(small_load)
    broken = Load(**{**load.__dict__, "labels": f"{small_load}/no_labels_here.parquet"})
    with pytest.raises(FileNotFoundError, match="no_labels_here"):
        denial_run.run_and_score(spark, broken, run_folder(spark, "test-score"))


def test_export_parquet_round_trip(spark, small_load):
    df = spark.read.parquet(f"{small_load}/payers.parquet")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = sinks.export_parquet({"fct_leakage": df, "mart_rcm_kpis": None}, out)
    assert list(paths) == ["fct_leakage"]
    assert sorted(spark.read.parquet(paths["fct_leakage"]).collect()) == sorted(df.collect())
    with pytest.raises(FileNotFoundError):
        sinks.exported_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
