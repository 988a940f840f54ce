"""Mixing sources to target weights through fixed-length blocks and index permutations.

Every source's documents form one stream of words, cut into blocks of a fixed length.
A source gets as many output slots as its target needs.  Each output shard draws how many
slots of each source it holds from a multinomial distribution; the draws add up to the
source's slots exactly.  A source's n-th slot takes the block that a pseudorandom
permutation of the source's blocks puts there, and starts a new permutation after each
full pass, so no block is taken twice before all others were taken once.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from claimlens.llm.lines import unused
from claimlens.llm.text import mix
from claimlens.plans.workspace import WorkTables

WEIGHTS = (1, 2, 3)
# A source gives at most so many times its own size.
MOST_REPEATS = 3
SHARD_SLOTS = 4096
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(k, source, source_size, target) from (source, size): k numbers the sources by code
    point, null last, and ``WEIGHTS`` repeat in that order.

    The targets share all words by weight.  A source whose share exceeds ``MOST_REPEATS``
    times its size stops there and the others share the rest by weight.  With the sources
    ordered by the share at which they stop, the common share per weight follows from
    running sums; the windows see one row per source.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").isNull(), "source")
    cap = F.lit(MOST_REPEATS) * F.col("source_size")
    ranked = total.withColumn("k", F.row_number().over(order) - 1).withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), F.col("k") % len(WEIGHTS) + 1))
    ranked = ranked.withColumn("full_at", cap / F.col("weight"))
    before = Window.orderBy("full_at", "k").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("full_at", "k").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).orderBy("full_at", "k")
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    ranked = ranked.withColumn("level", left / F.sum("weight").over(rest))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return ranked.select("k", "source", "source_size", F.least(cap.cast("double"), level * F.col("weight")).alias("target"))


def permuted(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0..n-1, one for each key, sends each index."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(n, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():  # values past n go round again until they are inside
        x, h, m, k = value[todo], half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = x >> h, x & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + k * np.uint64(8) + np.uint64(turn)) & m)
        value[todo] = left << h | right
        todo = value >= n.astype(np.uint64)
    return value.astype(np.int64)


def _shard_range(slots: int, shard: int, levels: int, seed: int) -> tuple[int, int]:
    """The first slot and the number of slots that ``shard`` holds of a source.  Halving
    the shards again and again, a binomial draw splits the slots between the halves, so
    the counts over all shards are multinomial and every shard finds its own alone."""
    first, node = 0, 1
    for level in range(levels - 1, -1, -1):
        lower = int(np.random.default_rng([seed, node]).binomial(slots, 0.5))
        if shard >> level & 1:
            first, slots, node = first + lower, slots - lower, 2 * node + 1
        else:
            slots, node = lower, 2 * node
    return first, slots


def _draw(levels: int, seed: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for k, blocks, slots, shard in frame.itertuples(index=False):
                first, count = _shard_range(int(slots), int(shard), levels, seed * 1_000_003 + int(k))
                at = np.arange(first, first + count)
                turn = at // blocks
                key = mix(turn.astype(np.uint64) + np.uint64(k) * np.uint64(MOST_REPEATS + 1) + np.uint64(seed) * np.uint64(1 << 32)) >> np.uint64(8)
                index = permuted(at % blocks, np.full(count, blocks), key)
                yield pd.DataFrame({"shard": shard, "k": k, "turn": turn, "block": index})

    return run


def mix_sources(sizes: DataFrame, work: WorkTables, block_words: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """(targets, parts) for the documents in ``sizes``: (row, source, size, place), where
    place orders the documents of a source.

    parts has (shard, k, turn, block, row, start, end): the mixture takes the words from
    ``start`` to ``end`` of document ``row``; blocks of one shard belong together.
    """
    targets = work.keep(source_targets(sizes), "targets")
    known = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select("row", "k", "size", "place")

    # Running word counts per source: within ranges of the hash, then over the ranges.
    ranges = sizes.count() // 50_000 + 1
    known = known.where("size > 0").withColumn("part", F.pmod(F.shiftrightunsigned("place", 8), F.lit(ranges)))
    sums = known.groupBy("k", "part").agg(F.sum("size").alias("part_size"))
    sums = sums.select("k", "part", (F.sum("part_size").over(Window.partitionBy("k").orderBy("part")) - F.col("part_size")).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("k", "part").orderBy("place", "row")) - F.col("size")
    streamed = known.withColumn("inside", inside).join(sums, ["k", "part"]).select("row", "k", "size", (F.col("before") + F.col("inside")).alias("first"))

    b = block_words
    pieces = streamed.select("*", F.explode(F.expr(f"sequence(div(first, {b}), div(first + size - 1, {b}))")).alias("block"))
    start = F.greatest(F.lit(0), F.col("block") * b - F.col("first"))
    end = F.least(F.col("size"), (F.col("block") + 1) * b - F.col("first"))
    pieces = pieces.select("k", "block", "row", start.alias("start"), end.alias("end"))

    blocks = F.expr(f"div(source_size + {b - 1}, {b})")
    slots = F.round(blocks * F.col("target") / F.col("source_size")).cast("long")
    needed = targets.where("source_size > 0").select("k", blocks.alias("blocks"), slots.alias("slots"))
    levels = ((needed.agg(F.sum("slots")).first()[0] or 0) // SHARD_SLOTS).bit_length()
    shards = needed.select("*", F.explode(F.sequence(F.lit(0), F.lit((1 << levels) - 1))).alias("shard"))
    # The planner sees the few rows that go into the draw, not the many that come out: a
    # fixed number of partitions keeps them apart, and the hint keeps it from broadcasting.
    tasks = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = shards.repartition(tasks, "k", "shard").mapInPandas(_draw(levels, seed), "shard long, k long, turn long, block long")
    return targets, drawn.hint("merge").join(pieces, ["k", "block"])


def _sized(docs: DataFrame, text: str, source: str) -> list:
    return [
        F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(*docs.columns).alias("place"),
    ]


def mixture_sizes(docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source", block_words: int = 128, seed: int = 7) -> DataFrame:
    """(doc_id, size, source_size, target, taken, shards), one row per document: ``taken`` counts
    the words of it in the mixture, repeats included, and ``shards`` lists the output shards
    that hold some of them.

    A null text has no words; a null source is a source.  Repeated rows are documents of
    their own, and null ids are kept.  The same rows and seed give the same mixture up to
    the exchange of repeated rows.  An empty table gives no rows.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"), F.col(source).alias("source"))
    work = WorkTables(docs.sparkSession, "mixing")
    sizes = work.keep(docs.select("doc_id", *_sized(docs, "text", "source"), F.monotonically_increasing_id().alias("row")), "sizes")
    targets, parts = mix_sources(sizes, work, block_words, seed)
    taken = parts.groupBy("row").agg(F.sum(F.col("end") - F.col("start")).alias("taken"), F.sort_array(F.collect_set("shard")).alias("shards"))
    out = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).join(taken, "row", "left")
    return work.result(out.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), F.coalesce("shards", F.array().cast("array<bigint>")).alias("shards")))


@F.pandas_udf(StringType())
def _cut(text: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
    """The words from ``start`` to ``end`` with the white space between them."""

    def one(body: str | None, first: int, last: int) -> str | None:
        if body is None:
            return None
        found = islice(_WORD.finditer(body), first, last)
        begin = next(found)
        return body[begin.start() : deque(found, maxlen=1).pop().end() if last - first > 1 else begin.end()]

    return pd.Series([one(*row) for row in zip(text, start, end, strict=True)], dtype=object)


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source", block_words: int = 1024, seed: int = 7, written: bool = True) -> DataFrame:
    """The mixture as documents with the columns of ``docs``, in the order of its shards, so that
    a trainer that reads on meets the sources in their proportions.

    A pass over a source yields each of its documents once: whole, or, when the mixture
    takes only some blocks of it, each run of words taken as a document.  A document that
    spans blocks is in the shard of its first one.  Documents without words are dropped; null
    sources and repeated rows count as in ``mixture_sizes``.  An empty table gives no rows.
    With ``written`` false the caller writes the result, and the work tables stay until then.
    """
    work = WorkTables(docs.sparkSession, "mixing")
    row, taken_row = unused(docs, "row"), unused(docs, "taken_row")
    stored = work.keep(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    sizes = work.keep(stored.select(*_sized(docs, text, source), F.col(row).alias("row")), "sizes")
    _, parts = mix_sources(sizes, work, block_words, seed)
    last = Window.partitionBy("row", "turn").orderBy("start")
    fresh = F.when(F.col("start") == F.lag("end").over(last), 0).otherwise(1)
    runs = parts.withColumn("fresh", fresh).withColumn("run", F.sum("fresh").over(last))
    runs = runs.groupBy("row", "turn", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("shard", "start").alias("shard"))
    piece = F.struct("shard", "start", "end", F.expr("start = 0 and end = size").alias("whole"))
    runs = runs.join(sizes.select("row", "size"), "row").select(F.col("row").alias(taken_row), piece.alias(f"{taken_row}_piece"))
    taken = stored.join(runs, F.col(row) == F.col(taken_row))
    at = F.col(f"{taken_row}_piece")
    some = _cut(F.when(~at["whole"], F.col(text)), at["start"], at["end"])
    columns = [F.when(at["whole"], F.col(text)).otherwise(some).alias(c) if c == text else F.col(c) for c in docs.columns]
    placed = taken.select(*columns, at["shard"].alias(taken_row)).repartitionByRange(taken_row).sortWithinPartitions(taken_row).drop(taken_row)
    return work.result(placed) if written else placed
