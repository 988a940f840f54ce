"""A Merkle manifest of a dataset: one hash tree per group of records, and one over the groups.

Up to ``WIDTH`` neighbouring nodes have one parent, the SHA-256 of their hex digests.  Such
a digest fills exactly one SHA-256 block, so a parent can keep the hash state it had before
each child.  To verify a record, its digest is folded up to the root: each parent resumes
the state from before that child and takes in the new digest and the siblings to its right;
the siblings to its left are never hashed again.

A tree level is a table with one row per parent, about an eighth of the level below, so
neither a large group nor the whole tree has to fit one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm import sha_states as sha
from claimlens.plans.workspace import WorkTables

WIDTH = 8


def record_digest(fields: Sequence[Column]) -> Column:
    """The lowercase hex SHA-256 of the fields, each written as its UTF-8 length, a colon and
    its value, or as a hyphen when null, so that no two records read the same."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(nodes: DataFrame, order: Sequence[str], work: WorkTables) -> DataFrame:
    """``nodes`` with ``at``, their place in their tree by ``order``, and its ``size``.

    The rows are sorted over all tasks and counted per task and tree, so the places follow
    from running sums over the tasks and no task sorts a whole tree."""
    rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("row", F.monotonically_increasing_id())
    rows = work.keep(rows.withColumn("task", F.shiftrightunsigned("row", 33)), "sorted")
    parts = rows.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    parts = parts.selectExpr("*", "sum(n) over (partition by tree order by task) - n as before", "sum(n) over (partition by tree) as size")
    return rows.join(parts, ["tree", "task"]).withColumn("at", F.expr("before + row - first")).drop("row", "task", "first", "n", "before")


PARENT = "tree string, at long, size long, nodes array<struct<slot:int,id:long,digest:string,now:string>>, states array<binary>, digest string"


def _blocks(strings: pa.Array) -> np.ndarray:
    """The 64-byte blocks of strings that consist of hex digests."""
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset : strings.offset + len(strings) + 1]
    return data[offsets[0] : offsets[-1]].reshape(-1, sha.BLOCK) if len(strings) else data[:0].reshape(-1, sha.BLOCK)


def _hash_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each run of nodes the states before each child and the parent's digest.  The
    only node of a tree has no parent: it passes on its own digest."""
    for batch in batches:
        runs = batch.column("nodes")
        first = np.concatenate([[0], np.cumsum(runs.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        blocks = _blocks(runs.flatten().field("digest"))
        sizes = np.diff(first)
        state, before = sha.fresh(len(sizes)), np.zeros((len(blocks), 8), ">u4")
        for slot in range(WIDTH):
            on = np.flatnonzero(sizes > slot)
            before[first[on] + slot] = state[:, on].T
            state[:, on] = sha.absorb(state[:, on], blocks[first[on] + slot])
        digests = sha.finish(state, sizes)
        alone = batch.column("size").to_numpy() == 1
        digests[alone] = blocks[first[:-1][alone]]
        states = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array([s.tobytes() for s in before], pa.binary()))
        columns = [*batch.columns, states, pa.array([bytes(d).decode() for d in digests], pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "states", "digest"])


def _parents(nodes: DataFrame) -> DataFrame:
    """One row per run of ``WIDTH`` nodes that are next to each other in their tree."""
    node = F.struct(F.expr(f"cast(at % {WIDTH} as int)").alias("slot"), "id", "digest", "now")
    runs = nodes.groupBy("tree", F.expr(f"div(at, {WIDTH})").alias("at")).agg(F.first("size").alias("size"), F.sort_array(F.collect_list(node)).alias("nodes"))
    return runs.mapInArrow(_hash_parents, PARENT)


def _grown(nodes: DataFrame, work: WorkTables) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees over ``nodes`` (tree, at, size, id, digest, now), lowest first,
    and (tree, height, digest) of their tops."""
    levels, tops = [], None
    while True:
        level = work.keep(_parents(nodes), "level")
        levels.append(level)
        done = level.where(f"size <= {WIDTH}").select("tree", F.lit(len(levels)).alias("height"), "digest")
        tops = done if tops is None else tops.union(done)
        higher = level.where(f"size > {WIDTH}")
        if higher.isEmpty():
            return levels, tops
        none = F.lit(None)
        nodes = higher.select("tree", "at", F.expr(f"div(size + {WIDTH - 1}, {WIDTH})").alias("size"), none.cast("long").alias("id"), "digest", none.cast("string").alias("now"))


STEPS = "array<struct<state:binary,left:string,right:string>>"


def _each(level: DataFrame) -> DataFrame:
    """One row per node of a level, its ``path`` beginning with the step past its siblings."""
    each = level.select("*", F.posexplode("states").alias("slot", "state"))
    digests = lambda nodes: F.expr(f"array_join(transform({nodes}, n -> n.digest), '')")
    step = F.struct("state", digests("slice(nodes, 1, slot)").alias("left"), digests("slice(nodes, slot + 2, size(nodes))").alias("right"))
    return each.withColumn("path", F.when(F.col("size") > 1, F.concat(F.array(step), "path")).otherwise(F.col("path")))


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level, each parent with its ``path``: what folding needs from there to the
    root, a step per level.  ``tops`` has (tree, height, path) and more columns to hand down."""
    more = [c for c in tops.columns if c not in ("tree", "height", "path")]
    above = None
    for height in range(len(levels), 0, -1):
        top = tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("at"), "path", *more)
        level = levels[height - 1].drop("digest").join(top if above is None else top.union(above), ["tree", "at"])
        if height == 1:
            return level
        above = _each(level).select("tree", (F.col("at") * WIDTH + F.col("slot")).alias("at"), "path", *more)
    raise AssertionError("a tree has one level at least")


def merkle_manifest(records: DataFrame, work: WorkTables) -> DataFrame:
    """The manifest of ``records``: (tree, id, digest, now), as one row per run of leaves.

    ``digest`` is a record's hash, and ``now`` the hash to verify in its place.  The leaves
    of a tree ascend by id, nulls first; records of one id by digest.  Trees ascend by name,
    nulls first, and their tops are the leaves of the tree that gives ``root``.  Each row has
    its leaves in ``nodes``, the ``states`` before them, the ``path`` above them, and the
    digests ``subroot`` and ``root``.  An empty table gives no rows.
    """
    named = F.coalesce(F.concat(F.lit("="), "tree"), F.lit(""))  # null comes before all names
    leaves = work.keep(records.select(named.alias("tree"), "id", "digest", "now"), "leaves")
    levels, tops = _grown(_numbered(leaves, ["id", "digest"], work), work)
    names = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "height", "digest")
    names = work.keep(_numbered(names, ["name"], work), "names")
    upper, root = _grown(names.select("tree", "at", "size", F.col("at").alias("id"), "digest", F.lit(None).cast("string").alias("now")), work)
    root = root.select("tree", "height", F.array().cast(STEPS).alias("path"), F.col("digest").alias("root"))
    each = _each(_with_paths(upper, root)).select(F.expr("nodes[slot].id").alias("at"), "path", "root")
    tops = names.select(F.col("name").alias("tree"), "height", "at", F.col("digest").alias("subroot")).join(each, "at").drop("at")
    return _with_paths(levels, work.keep(tops, "tops"))


FOLDED = "id long, digest string, proof string, folded string, subroot string, root string"


def _resumed(state: np.ndarray, left: np.ndarray, child: np.ndarray, siblings: np.ndarray, first: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Parents' digests with ``child`` in the place that ``state`` was kept for: ``left``
    blocks came before it, and ``right`` siblings follow, from the row ``first`` on."""
    state = sha.absorb(state, child)
    for k in range(int(right.max(initial=0))):
        on = np.flatnonzero(right > k)
        state[:, on] = sha.absorb(state[:, on], siblings[first[on] + k])
    return sha.finish(state, left + 1 + right)


def _states(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), ">u4").reshape(-1, 8).T.astype(np.uint32)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, path = batch.column("nodes"), batch.column("path")
        counts = runs.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        nodes = runs.flatten()
        run = np.repeat(np.arange(len(counts)), counts)
        first = np.cumsum(counts) - counts
        slot = np.arange(len(run)) - first[run]
        leaves = _blocks(nodes.field("digest"))
        value = _blocks(nodes.field("now")).copy()
        on = np.flatnonzero(batch.column("size").to_numpy()[run] > 1)
        if len(on):
            state = _states(batch.column("states").flatten())[:, on]
            value[on] = _resumed(state, slot[on], value[on], leaves, on + 1, counts[run[on]] - slot[on] - 1)

        depth = path.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        steps, begin = path.flatten(), np.cumsum(depth) - depth
        sides = [steps.field("left").to_pylist(), steps.field("right").to_pylist()]
        left, right = (np.array([len(s) // sha.BLOCK for s in side], np.int64) for side in sides)
        siblings, start = _blocks(steps.field("right")), np.cumsum(right) - right
        states = _states(steps.field("state"))
        for level in range(int(depth.max(initial=0))):
            on = np.flatnonzero(depth[run] > level)
            at = begin[run[on]] + level
            value[on] = _resumed(states[:, at], left[at], value[on], siblings, start[at], right[at])

        above = ["".join(a + b for a, b in zip(sides[0][i : i + n], sides[1][i : i + n], strict=True)).encode() for i, n in zip(begin, depth, strict=True)]
        proofs = []
        for r, n, i in zip(range(len(counts)), counts, first, strict=True):
            own = leaves[i : i + n].tobytes()
            for k in range(n):
                proofs.append(hashlib.sha256(own[: k * sha.BLOCK] + own[(k + 1) * sha.BLOCK :] + above[r]).hexdigest())
        names = ["id", "digest", "proof", "folded", "subroot", "root"]
        folded = pa.array([bytes(v).decode() for v in value], pa.string())
        columns = [nodes.field("id"), nodes.field("digest"), pa.array(proofs, pa.string()), folded, *[batch.column(c).take(pa.array(run)) for c in names[4:]]]
        yield pa.RecordBatch.from_arrays(columns, names=names)


def fold_records(manifest: DataFrame) -> DataFrame:
    """One row per leaf of a manifest: (id, digest, proof, folded, subroot, root).

    ``folded`` is the root that follows when the record's hash is ``now``; it equals ``root``
    exactly for unchanged records.  ``proof`` is the hash of all siblings on the way up.
    """
    return manifest.select("size", "nodes", "states", "path", "subroot", "root").mapInArrow(_fold, FOLDED)
