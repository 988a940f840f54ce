"""Loads folded in one by one leave the tables that one run over all rows writes."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimlens.plans import denial_run, incremental
from claimlens.plans.workspace import run_folder
from claimlens.sources import sinks
from claimlens.sources.layout import Load
from compare import normalized
from rows import claim, claims_df, lookups, remit, remits_df


def bag(df) -> Counter:
    return Counter(map(repr, normalized(df.collect())))


def cells(df) -> dict:
    """Rows and dollars per claim and cause."""
    rows = df.groupBy("claim_id", "detected_cause").agg(F.count("*"), F.sum("denied_amount")).collect()
    return {tuple(r)[:2]: tuple(r)[2:] for r in rows}


def test_loads_in_any_order_equal_one_run(spark, odd_load):
    load = Load.in_folder(odd_load)
    dims, claims, remits = load.dimensions(spark), load.claims_df(spark), load.remits_df(spark)
    whole = denial_run.run(spark, load, run_folder(spark, "whole"))
    tables = incremental.DenialTables(spark, run_folder(spark, "loads"))
    part = lambda df, key, n: df.where(F.pmod(F.xxhash64(key), F.lit(3)) == n)
    before: dict = {}
    for n in range(3):  # claims and their remits mostly arrive in different loads
        changes = tables.apply(f"load {n}", part(claims, "batch_id", n), part(remits, "remit_id", n), dims).collect()
        after = cells(tables.table("detected_leakage"))
        none = (0, Decimal("0.00"))
        want = {(*k, *(x for pair in zip(before.get(k, none), after.get(k, none)) for x in pair)) for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
        assert {tuple(r) for r in changes} == want and len(changes) == len(want)
        before = after
    for name, path in whole.paths.items():
        want_table = spark.read.parquet(path)
        got = tables.table(name)
        assert got.dtypes == want_table.dtypes, name
        assert bag(got) == bag(want_table), name


@pytest.fixture
def two_loads(spark):
    """The second load brings the original of a claim that counted as the first of its group."""
    early = [claim("B", patient="P", submitted="2025-03-09", icd="A1"), claim("X", icd=None)]
    late = [claim("A", patient="P", submitted="2025-03-02")]
    return (claims_df(spark, early), remits_df(spark, [remit("R1", "B", billed=70.0), remit("R2", "X")])), (claims_df(spark, late), remits_df(spark, []))


def test_late_original_corrects_a_stored_cause(spark, two_loads):
    tables, dims = incremental.DenialTables(spark, run_folder(spark, "late")), lookups(spark)
    first = tables.apply("1", *two_loads[0], dims).collect()
    assert {tuple(r)[:4] for r in first} == {("B", "invalid_dx_pair", 0, 1), ("X", "invalid_dx_pair", 0, 1)}
    second = {tuple(r) for r in tables.apply("2", *two_loads[1], dims).collect()}
    some, none = Decimal("70.00"), Decimal("0.00")
    assert second == {("B", "invalid_dx_pair", 1, 0, some, none), ("B", "duplicate_claim", 0, 1, none, some)}
    assert cells(tables.table("detected_leakage")).keys() == {("B", "duplicate_claim"), ("X", "invalid_dx_pair")}


def test_a_load_counts_once_and_a_stopped_one_starts_over(spark, two_loads, monkeypatch):
    tables, dims = incremental.DenialTables(spark, run_folder(spark, "again")), lookups(spark)
    tables.apply("1", *two_loads[0], dims)
    before = {name: bag(tables.table(name)) for name in sinks.EXPORTED_TABLES}
    assert tables.apply("1", *two_loads[0], dims).count() == 0

    check = sinks.assert_publishable
    for last in ("fct_denials", "mart_rcm_kpis", "changes"):  # written until here, then stopped

        def stop(name, df, last=last):
            if name == last:
                raise InterruptedError(name)
            check(name, df)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(sinks, "assert_publishable", stop)
            tables.apply("2", *two_loads[1], dims)
        assert {name: bag(tables.table(name)) for name in before} == before
    assert tables.apply("2", *two_loads[1], dims).count() == 2
    assert [row["load_id"] for row in tables.applied()] == ["1", "2"]


def test_loads_without_rows(spark):
    tables, dims = incremental.DenialTables(spark, run_folder(spark, "empty")), lookups(spark)
    with pytest.raises(FileNotFoundError):
        tables.table("fct_denials")
    assert tables.apply("none", claims_df(spark, []), remits_df(spark, []), dims).count() == 0
    assert all(tables.table(name).count() == 0 for name in sinks.EXPORTED_TABLES)
