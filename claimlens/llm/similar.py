"""Near-duplicate documents by an exact n-gram Jaccard join under several token orders.

A document is the set of its distinct word n-grams ("shingles").  Two documents link
when the shared share of their joint shingles reaches the threshold; documents that links
join, directly or through others, form one group.

The join never compares all pairs:

1. Documents with the same set collapse into one class, so copies cost one comparison.
2. Screening.  A linked document has at most ``n - ceil(t*n)`` shingles that its partner
   lacks.  Of a fixed quarter of all hash values, the shingles found in one document only
   are counted; a class with more of them than that can have no partner and is done.
   The bound is exact: it never drops a link.
3. The other classes fetch their whole sets.  Three global orders of the shingles, each
   placing rarer ones first, give each class three prefixes; linked classes share a
   shingle in every one of them.
4. The classes whose first prefixes share a shingle gather around one of them, its head, and
   are compared with that.  Most near copies link there.
5. Two of a head's classes differ by what just one of them changed against the head.  Where
   one of them doesn't link with the head, they can only link if they share changes, so
   the same prefix filter on the changes, rarest first, finds the candidates.  Near copies
   that were each changed in their own way share none, however many there are.
6. Candidates must share prefixes under the other two orders as well before their whole sets
   are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm import text
from claimlens.llm.components import connected_components
from claimlens.plans.workspace import WorkTables

# A shingle takes part in the screening when its hash is in the lowest 2**62 of 2**64.
SCREENED = np.uint64(1 << 62)
# Document ids (8 bytes each) that may be sent to every executor.
MOST_BROADCAST = 4_000_000
# Classes around one head that one task compares with it.
AROUND = 5_000


def sized(ids: DataFrame, most: int = MOST_BROADCAST) -> DataFrame:
    """``ids`` to join texts with: sent to every executor when there are at most ``most``, so the
    texts stay where they are; else both sides are shuffled."""
    return F.broadcast(ids) if ids.count() <= most else ids


def _allowed(n: str, percent: int) -> Column:
    """How many of its n shingles a linked document's partner may lack."""
    return F.expr(f"{n} - div({percent} * {n} + 99, 100)")


def _sets(size: int, whole: bool):
    """Arrow batches of (id, text) to set keys with the screened or all shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for first, data, starts in text.chunks(batch.column("text")):
                part = pa.array([bytes(data[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary()).cast(pa.string())
                sets = list(text.shingle_sets(part, size))
                kept = sets if whole else [s[: np.searchsorted(s, SCREENED)] for s in sets]
                with np.errstate(over="ignore"):
                    keys = [[int(s.sum()), int(text.mix(s ^ np.uint64(0x5BF03635)).sum())] for s in sets]
                keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
                offsets = np.cumsum([0, *map(len, kept)]).astype(np.int32)
                flat = np.concatenate([*kept, np.zeros(0, np.uint64)]).view(np.int64)
                assert first == row
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(row, len(sets)),
                        pa.array(keys[:, 0]),
                        pa.array(keys[:, 1]),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                    ],
                    names=["id", "k1", "k2", "n", "shingles"],
                )
                row += len(sets)

    return run


SET_ROW = "id long, k1 long, k2 long, n long, shingles array<long>"


def _hash_sets(docs: DataFrame, size: int, whole: bool) -> DataFrame:
    return docs.mapInArrow(_sets(size, whole), SET_ROW)


def _postings(sets: DataFrame, percent: int, work: WorkTables) -> tuple[DataFrame, DataFrame]:
    """Each class with its prefixes and its shared shingles, rarest first, and the first
    order's prefix as rows (class, share of its shingles that no other has, shingle)."""
    every = sets.select("c", "n", F.explode("shingles").alias("s"))
    common = every.groupBy("s").agg(F.count("*").alias("df")).where("df > 1")
    shared = every.join(common, "s").groupBy("c", "n").agg(F.collect_list(F.struct("df", "s")).alias("shared"))
    # Unshared shingles come first in every order; they only take up places.
    left = F.greatest(F.lit(0), _allowed("n", percent) + 1 - (F.col("n") - F.size("shared"))).cast("int")

    def front(key) -> Column:
        ordered = F.sort_array(F.transform("shared", lambda x: F.struct(*key(x), x["s"].alias("s"))))
        return F.slice(ordered["s"], F.lit(1), left)

    rarity = lambda x: F.length(F.bin(x["df"]))
    prefixes = work.keep(
        shared.where(left > 0).select(
            "c",
            "n",
            front(lambda x: [x["df"].alias("df")]).alias("p1"),
            F.sort_array("shared")["s"].alias("shared"),
            front(lambda x: [rarity(x).alias("r"), F.xxhash64(x["s"]).alias("h")]).alias("p2"),
            front(lambda x: [rarity(x).alias("r"), F.xxhash64(x["s"], F.lit(3)).alias("h")]).alias("p3"),
        ),
        "prefixes",
    )
    alone = (F.col("n") - F.size("shared")) / F.col("n")
    return prefixes, prefixes.select("c", alone.alias("alone"), F.explode("p1").alias("s"))


def _changes(postings: DataFrame, sets: DataFrame, prefixes: DataFrame, work: WorkTables) -> DataFrame:
    """(h, c, n, head_n, d): the classes c around each head h, with the shingles d that only
    one of the two has, those first in which fewest classes around h differ from it.  A shingle's
    head is, of the classes with it in their prefix, the one least changed, which most near
    copies share and are closest to."""
    first = F.min(F.struct("alone", F.xxhash64("c").alias("draw"), F.col("c").alias("h")))
    heads = postings.groupBy("s").agg(first.alias("head"), F.count("*").alias("listed")).where("listed > 1")
    around = work.keep(postings.join(heads.select("s", "head.h"), "s").where("c <> h").select("h", "c").distinct(), "around")
    parts = around.groupBy("h").agg((F.count("*") / AROUND).cast("int").alias("last_part"))
    dealt = around.join(parts, "h").withColumn("part", F.pmod(F.xxhash64("c"), F.col("last_part") + 1).cast("int"))
    ordered = sets.join(prefixes.select("c", "shared"), "c").select("c", "n", F.concat(F.array_except("shingles", "shared"), "shared").alias("x"))
    centres = parts.join(ordered.select(F.col("c").alias("h"), F.col("n").alias("head_n"), F.col("x").alias("y")), "h")
    centres = centres.select("h", "head_n", "y", F.explode(F.sequence(F.lit(0), "last_part")).alias("part"))
    both = dealt.join(ordered, "c").join(centres, ["h", "part"])
    found = both.select("h", "c", "n", "head_n", F.concat(F.array_except("x", "y"), F.array_except("y", "x")).alias("d"))
    every = work.keep(found, "differences").select("h", "c", "n", "head_n", F.explode("d").alias("e"))
    often = every.groupBy("h", "e").agg(F.count("*").alias("k"))
    return every.join(often, ["h", "e"]).groupBy("h", "c", "n", "head_n").agg(F.sort_array(F.collect_list(F.struct("k", "e")))["e"].alias("d"))


def _near(percent: int) -> str:
    """A class links with its head."""
    return f"{100 - percent} * (n + head_n) >= {100 + percent} * size(d)"


def _candidates(changes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b), a < b, of classes around one head that may link though one of them, x,
    doesn't link with the head.

    Sets of n and m shingles link when at most (100 - percent) / (100 + percent) * (n + m)
    are in one of them only.  So x and y have to share at least half of
    size(dx) + size(dy) less that number.  Each side's prefix follows from the least that this can
    be for any partner; the number itself, with the places of the shared change, is tested per row."""
    more, less = 100 + percent, 100 - percent
    size = changes.withColumn("size", F.size("d").cast("long"))

    def prefix(rows: DataFrame, least: str) -> DataFrame:
        shared = F.greatest(F.lit(1), F.expr(f"size - div({less} * n, {percent})"), F.expr(least))
        front = F.slice("d", F.lit(1), F.greatest(F.lit(0), F.col("size") - shared + 1).cast("int"))
        return rows.select("h", "c", "n", "size", F.posexplode(front).alias("place", "e"))

    apart = prefix(size.where(f"not ({_near(percent)})"), f"div({more} * size - {less} * (n + head_n) + {2 * more - 1}, {2 * more})")
    every = prefix(size, f"div({more} * size - {less} * (n - head_n), {2 * more}) + 1")
    enough = f"{2 * more} * least(x.size - x.place, y.size - y.place) >= {more} * (x.size + y.size) - {less} * (x.n + y.n)"
    met = apart.alias("x").join(every.alias("y"), F.expr(f"x.h = y.h and x.e = y.e and x.c <> y.c and {enough}"))
    return met.select(F.least("x.c", "y.c").alias("a"), F.greatest("x.c", "y.c").alias("b")).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that share prefixes under the other orders too and really link."""
    full = sets.join(prefixes.select("c", "p2", "p3"), "c")
    side = lambda name: full.select(F.col("c").alias(name), F.struct("n", "shingles", "p2", "p3").alias(f"{name}_set"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    both = both.where("arrays_overlap(a_set.p2, b_set.p2) and arrays_overlap(a_set.p3, b_set.p3)")
    common = both.select("a", "b", F.expr("a_set.n + b_set.n").alias("total"), F.expr("size(array_intersect(a_set.shingles, b_set.shingles))").alias("common"))
    return common.where(f"100 * common >= {percent} * (total - common)").select("a", "b")


def similar_groups(
    docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text", most_broadcast: int = MOST_BROADCAST
) -> DataFrame:
    """One row per row of ``docs``: (doc_id, n_shingles, component_id).

    ``size`` is the words per shingle and ``percent`` the least similarity, in whole
    percent.  Words are runs of characters other than ASCII white space, A-Z lower-cased.
    A text with fewer words than ``size`` is one shingle; a null, empty or blank text has
    none and links with nothing.  component_id is the smallest doc_id reachable by links.
    Rows with a null doc_id keep it and take part like others; their group's id is its
    smallest doc_id that is not null.  A repeated row is a copy of itself.  Rows of one
    doc_id with different texts count as separate documents.  Other columns are ignored,
    and an empty table gives no rows.
    """
    work = WorkTables(docs.sparkSession, "similar")
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    screened = work.keep(_hash_sets(docs, size, whole=False).withColumn("row", F.monotonically_increasing_id()), "screened")
    seen = work.keep(screened.drop("shingles"), "seen")

    single = (
        screened.select("row", F.explode("shingles").alias("s"))
        .groupBy("s")
        .agg(F.min("row").alias("row"), F.max("row").alias("other"))
        .where("row = other")
        .groupBy("row")
        .agg(F.count("*").alias("single"))
    )
    hopeful = seen.join(single, "row", "left").where(F.coalesce("single", F.lit(0)) <= _allowed("n", percent)).where("n > 0")
    # One document stands for its class, and the class has the number c.
    classes = hopeful.groupBy("k1", "k2").agg(F.min(F.struct("id", "row")).alias("first"))
    classes = work.keep(classes.select("k1", "k2", F.col("first.id").alias("id"), F.col("first.row").alias("c")), "classes")

    work.release(screened)

    wanted = classes.select(F.col("id").alias("wanted")).distinct()
    chosen = docs.join(sized(wanted, most_broadcast), F.expr("id <=> wanted"), "left_semi")
    sets = _hash_sets(chosen, size, whole=True).drop("id").join(classes.select("k1", "k2", "c"), ["k1", "k2"])
    sets = work.keep(sets.select("c", "n", "shingles").dropDuplicates(["c"]), "sets")
    prefixes, postings = _postings(sets, percent, work)

    changes = work.keep(_changes(postings, sets, prefixes, work), "changes")
    near = changes.where(_near(percent)).select(F.col("h").alias("a"), F.col("c").alias("b"))
    links = near.union(_verified(_candidates(changes, percent), sets, prefixes, percent))
    groups = connected_components(links, work)

    members = classes.join(groups.withColumnRenamed("node", "c"), "c").select("k1", "k2", F.col("component").alias("g"))
    least = seen.where("n > 0").groupBy("k1", "k2").agg(F.min("id").alias("least")).join(members, ["k1", "k2"], "left")
    joined = least.where("g is not null").groupBy("g").agg(F.min("least").alias("joined"))
    named = least.join(joined, "g", "left").select("k1", "k2", F.coalesce("joined", "least").alias("component"))
    out = seen.join(named, ["k1", "k2"], "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id")
    )
    return work.result(out)
