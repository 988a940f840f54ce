"""Large groups of near copies: no link is lost, and the work follows the group's size."""

from __future__ import annotations

import random

import pytest

from claimlens.llm import similar


def near_copies(n: int, seed: int = 3) -> list[tuple[int, str]]:
    """Copies of one text of 150 made-up words with up to five words changed.  Those with one or
    two changes mostly link; the others share nearly everything and still link with nothing."""
    draw = random.Random(seed)
    base = [f"w{draw.randrange(10**6)}" for _ in range(150)]
    rows = []
    for i in range(n):
        words = list(base)
        for at in draw.sample(range(150), draw.randint(0, 5)):
            words[at] = f"x{draw.randrange(10**9)}"
        rows.append((i, " ".join(words)))
    return rows


def components(rows: list[tuple[int, str]], size: int, percent: int) -> dict[int, int]:
    sets = {i: {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} for i, t in rows for w in [t.split()]}
    parent = {i: i for i in sets}

    def top(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return {i: top(i) for i in sets}


@pytest.mark.parametrize("size, percent, most_broadcast", [(4, 85, 0), (5, 80, 10**6)])
def test_no_link_is_lost_in_a_large_group(spark, size, percent, most_broadcast):
    rows = near_copies(400)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = similar.similar_groups(docs, size, percent, most_broadcast=most_broadcast).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == components(rows, size, percent)


def test_candidates_grow_with_the_group_not_its_pairs(spark, monkeypatch):
    seen = []
    find = similar._candidates

    def counted(changes, percent):
        pairs = find(changes, percent)
        seen.append((changes.count(), pairs.count()))
        return pairs

    monkeypatch.setattr(similar, "_candidates", counted)
    for n in (300, 600, 1200):
        similar.similar_groups(spark.createDataFrame(near_copies(n), "doc_id long, text string"), 4, 85)
    for n, (compared, candidates) in zip((300, 600, 1200), seen, strict=True):
        assert compared <= 3 * n and candidates <= 3 * n
