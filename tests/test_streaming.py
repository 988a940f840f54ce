"""Streams over landed remittance files equal the batch results, with a stop and a
restart between two waves of files, late and repeated rows included."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

import rows
from claimlens.operators import detection, duplicates, marts, monitoring, staging
from claimlens.streaming import remits as streams

# The second wave repeats a remit row, carries a remit that arrives months late, and gives a
# cause (code 18) to a claim whose first denial had none.
WAVES = [
    rows.REMITS[:12] + [rows.remit("R40", "K06", remit_date="2025-04-02")],
    rows.REMITS[12:] + [rows.REMITS[3], rows.remit("R30", "K05", remit_date="2025-11-30"), rows.remit("R41", "K06", carc="18")],
]


@pytest.fixture(scope="module")
def claims(spark):
    return streams.claim_table(spark, rows.claims_df(spark), rows.lookups(spark), tempfile.mkdtemp(prefix="run-", dir="/tmp"), "stream_claims", buckets=4)


@pytest.fixture(scope="module")
def batch(spark):
    """The staged claims, remits and denials of all waves together."""
    dims = rows.lookups(spark)
    stg_claims = staging.stage_claims(rows.claims_df(spark), dims)
    stg_remits = staging.stage_remits(rows.remits_df(spark, WAVES[0] + WAVES[1]), dims)
    return stg_claims, stg_remits, staging.denial_facts(stg_claims, stg_remits, dims), duplicates.duplicate_claims(stg_claims)


def run(spark, start, files: int = 2) -> tuple[str, list]:
    """Start the stream once per wave; returns the output folder and the ended queries."""
    work, queries = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    for wave in WAVES:
        rows.remits_df(spark, wave).repartition(3).write.mode("append").parquet(f"{work}/landing")
        query = start(streams.read_remit_stream(spark, f"{work}/landing", max_files_per_trigger=files), f"{work}/out", f"{work}/checkpoint")
        query.awaitTermination()
        queries.append(query)
    return f"{work}/out", queries


def bag(df) -> list:
    return sorted(map(repr, map(tuple, df.collect())))


def test_detection_stream_equals_batch(spark, claims, batch):
    out, _ = run(spark, lambda s, o, c: streams.remit_detection_stream(s, claims, rows.lookups(spark), o, c))
    assert bag(spark.read.parquet(out)) == bag(detection.detect_leakage(batch[2], batch[3]))


def test_claims_are_not_shuffled_per_micro_batch(spark, claims):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the new remits were many
    try:
        _, queries = run(spark, lambda s, o, c: streams.remit_detection_stream(s, claims, rows.lookups(spark), o, c))
        plan = queries[-1]._jsq.explainInternal(False).split("Initial Plan")[0].splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line and "Bucketed: true" in line)
    join = max(i for i, line in enumerate(plan[:scan]) if "Join [claim_id" in line)
    assert not [line for line in plan[join:scan] if "Exchange" in line and _depth(line) <= _depth(plan[scan])]


def _depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-*"))


def test_kpi_stream_equals_batch(spark, claims, batch):
    out, _ = run(spark, lambda s, o, c: streams.monthly_kpis_stream(s, claims, rows.lookups(spark), o, c), files=1)
    assert bag(streams.current(spark, out)) == bag(marts.monthly_kpis(batch[0], batch[1]))


def test_coverage_stream_equals_batch(spark, claims, batch):
    out, _ = run(spark, lambda s, o, c: streams.rule_coverage_stream(s, claims, rows.lookups(spark), o, c))
    want = monitoring.rule_coverage_alert(batch[2], detection.unclassified_denials(batch[2], batch[3]))
    assert bag(streams.current(spark, out)) == bag(want)
    assert spark.read.parquet(out).select("version").distinct().count() >= 3  # earlier versions stay readable


def test_coverage_state_needs_no_python_call_per_claim(spark, claims):
    _, queries = run(spark, lambda s, o, c: streams.rule_coverage_stream(s, claims, rows.lookups(spark), o, c))
    plan = queries[-1]._jsq.explainInternal(False)
    assert "StateStoreSave" in plan and "Pandas" not in plan


def test_ledger_follows_each_claim(spark):
    out, _ = run(spark, streams.claim_ledger_stream)
    got = {r["claim_id"]: tuple(r)[1:] for r in streams.claim_ledger(spark, rows.claims_df(spark), out).collect()}
    assert len(got) == len({c[0] for c in rows.CLAIMS} | {"K99"})
    day, hundred = dt.date, Decimal("100.00")
    zero = Decimal("0.00")
    assert got["K01"] == ("paid", hundred, 1, 0, Decimal("60.00"), day(2025, 4, 1), day(2025, 4, 1))
    assert got["K04"] == ("denied", hundred, 1, 1, zero, day(2025, 4, 1), day(2025, 4, 1))  # its remit came twice
    assert got["K05"] == ("denied", hundred, 2, 2, zero, day(2025, 4, 1), day(2025, 11, 30))
    assert got["K22"] == ("paid", hundred, 1, 0, zero, day(2025, 4, 1), day(2025, 4, 1))  # an unknown flag is no denial
    assert got["K99"] == ("denied", None, 1, 1, zero, day(2025, 4, 1), day(2025, 4, 1))
    answered = {r[1] for r in WAVES[0] + WAVES[1]}
    assert {k for k, v in got.items() if v[0] == "open"} == {c[0] for c in rows.CLAIMS} - answered
