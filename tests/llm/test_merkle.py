"""The hash manifest against a tree that is built and rebuilt in plain Python."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from claimlens.llm import merkle, sha_states
from claimlens.plans.workspace import WorkTables


def digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    """A tree's levels, from the leaves to its top."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(out[-1][i : i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def climb(tree: list[list[str]], at: int, value: str, siblings: list[str]) -> str:
    for level in tree[:-1]:
        run, slot = level[at // 8 * 8 : at // 8 * 8 + 8], at % 8
        siblings += run[:slot] + run[slot + 1 :]
        value, at = digest(run[:slot] + [value] + run[slot + 1 :]), at // 8
    return value


def test_states_continue_where_they_were_kept():
    blocks = np.frombuffer(os.urandom(100 * 3 * 64), np.uint8).reshape(100, 3, 64)
    kept = sha_states.absorb(sha_states.fresh(100), blocks[:, 0])
    for second in (1, 2):
        done = sha_states.finish(sha_states.absorb(kept, blocks[:, second]), np.full(100, 2))
        for i in range(100):
            assert bytes(done[i]).decode() == hashlib.sha256(blocks[i, 0].tobytes() + blocks[i, second].tobytes()).hexdigest()


def test_manifest_and_folding_equal_a_plain_tree(spark):
    # Trees of 1, 8, 9, 64 and 600 leaves, one without a name, a null id and equal records.
    names = [None] + ["a"] * 8 + ["b"] * 9 + ["é"] * 64 + ["z"] * 600
    rows = [(n, None if i == 3 else i // 2, digest([str(i // 3)]), digest([str(i // 3), "x" * (i % 5 == 0)])) for i, n in enumerate(names)]
    records = spark.createDataFrame(rows, "tree string, id long, digest string, now string").repartition(7)
    got = merkle.fold_records(merkle.merkle_manifest(records, WorkTables(spark, "test"))).collect()

    order = sorted(set(names), key=lambda n: (n is not None, (n or "").encode()))
    of = {n: sorted((r for r in rows if r[0] == n), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for n in order}
    trees = {n: levels([r[2] for r in of[n]]) for n in order}
    top = levels([trees[n][-1][0] for n in order])
    want = []
    for place, name in enumerate(order):
        for at, (_, key, leaf, now) in enumerate(of[name]):
            siblings: list[str] = []
            folded = climb(top, place, climb(trees[name], at, now, siblings), siblings)
            want.append((key, leaf, digest(siblings), folded, trees[name][-1][0], top[-1][0]))
    text = lambda rows: sorted(map(str, map(tuple, rows)))
    same = lambda rows: text((r[0], r[1], *r[4:]) for r in rows)
    assert same(got) == same(want)
    # Equal records of one id may change places, so their proofs and folded roots may too.
    once = {r[0] for r in want if sum(w[:2] == r[:2] for w in want) == 1}
    assert text(r for r in got if r[0] in once) == text(r for r in want if r[0] in once)


def test_no_records(spark):
    none = spark.createDataFrame([], "tree string, id long, digest string, now string")
    assert merkle.fold_records(merkle.merkle_manifest(none, WorkTables(spark, "test"))).count() == 0


@pytest.mark.parametrize("value, written", [(None, "-"), ("", "0:"), ("é-", "3:é-")])
def test_records_are_hashed_with_lengths(spark, value, written):
    from pyspark.sql import functions as F

    one = spark.createDataFrame([(value, 7)], "a string, b int").select(merkle.record_digest([F.col("a"), F.col("b")])).first()[0]
    assert one == digest([written, "1:7"])
