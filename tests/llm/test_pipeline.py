"""The corpus pipeline as a whole, on made-up documents."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from claimlens.plans import workspace


def words(draw: random.Random, n: int) -> str:
    return " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))


def test_clashing_columns_and_what_is_left_behind(spark, tmp_path, monkeypatch):
    draw = random.Random(1)
    rows = [(i, f"Home About\n{words(draw, 90)}", "ab"[i % 2]) for i in range(60)] + [(None, words(draw, 90), None), (99, None, "a"), (98, "", "a")]
    rows += [(100 + i, words(random.Random(7), 80) + f" {i}", "a") for i in range(5)]
    clashing = ["frequent", "site_key", "cut", "row", "_row", "kept_lines", "shard", "s", "c", "taken_row"]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in clashing)
    spark.createDataFrame([(*r, *clashing) for r in rows], schema).write.parquet(f"{tmp_path}/documents.parquet")
    root = tmp_path / "shared"
    monkeypatch.setattr(workspace, "checkpoint_root", lambda spark: f"file://{root}")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == schema.replace(" long", "").replace(" string", "").split(", "), name
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if name == "near duplicates":
            assert {r["doc_id"] for r in docs.collect()} == {*range(60), None, 100}
    mixed = {r["doc_id"] for r in docs.collect()}  # sources with a small weight give only a part

    before = {d for d, _, files in os.walk(root) if files}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == mixed and len(mixed) > 30
    left = {d for d, _, files in os.walk(root) if files} - before
    assert len(left) == 1 and next(iter(left)).endswith("/result")
