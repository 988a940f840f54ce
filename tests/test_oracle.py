"""Every job with reference SQL agrees with DuckDB on the load with NULLs, repeated
rows and repeated keys."""

from __future__ import annotations

import pytest

from claimlens.plans import jobs
from claimlens.plans.oracle import oracle_queries
from compare import duckdb_rows, mismatch

ORACLE = oracle_queries()
NAMES = sorted(n for n in ORACLE if hasattr(jobs, n))


def test_every_reference_query_has_a_job():
    assert NAMES == sorted(ORACLE)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, odd_load, name):
    df = getattr(jobs, name)(spark, odd_load)
    got = df.collect()
    cols, want = duckdb_rows(odd_load, ORACLE[name])
    problem = mismatch(got, df.columns, cols, want)
    assert problem is None, problem


def test_repeated_label_keys_match_reference_sql(spark, odd_load, tmp_path):
    """The report totals labels per claim before joining; with every label row
    repeated (one claim ten times) it must still count each pair as the SQL does."""
    import os
    import shutil

    import pyarrow as pa
    import pyarrow.parquet as pq

    for table in ("claims", "remits", "payers", "departments", "procedure_codes", "reason_codes"):
        path = f"{odd_load}/{table}.parquet"
        copy = shutil.copytree if os.path.isdir(path) else shutil.copy
        copy(path, tmp_path / f"{table}.parquet")
    labels = pq.read_table(f"{odd_load}/fault_labels.parquet")
    hot = labels.filter(pa.compute.equal(labels["is_preventable"], True)).slice(0, 1)
    pq.write_table(pa.concat_tables([labels, labels] + [hot] * 8), tmp_path / "fault_labels.parquet")

    df = jobs.reason_code_mismatch(spark, str(tmp_path))
    cols, want = duckdb_rows(str(tmp_path), ORACLE["reason_code_mismatch"])
    problem = mismatch(df.collect(), df.columns, cols, want)
    assert problem is None, problem
