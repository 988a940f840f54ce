"""Substring deduplication: passages that an earlier document has, to the exact word.

Of every stretch of consecutive word shingles the one with the smallest hash is an anchor,
so two documents that share a long enough run of words share an anchor in it, wherever the
run starts and ends.  An anchor that a document with a smaller id has too is extended word
by word against the earliest document's text around it.  Extended anchors that overlap form
a run; runs of more than a given number of words are removed as passages.  The earliest
document keeps them, and the removed spans stay on record with their original offsets.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.text import chunks, windows, words
from claimlens.plans.workspace import WorkTables

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LAST = (1 << 63) - 1


def anchor_sizes(least_words: int) -> tuple[int, int]:
    """(words of a shingle, shingles of a stretch): a stretch spans ``least_words`` + 1 words."""
    size = (least_words + 2) // 2
    return size, least_words + 2 - size


def anchors(texts: pa.Array, size: int, stretch: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(word hashes, first word of each anchor, digest of each anchor) of every text."""
    for _, data, starts in chunks(pc.utf8_lower(texts)):
        word, _, of_row = words(data, starts)
        every = windows(word, size).view(np.int64)
        for a, b in zip(of_row[:-1], of_row[1:], strict=True):
            found = every[a : max(a, b - size + 1)]
            at = np.zeros(0, np.int64)
            if len(found) >= stretch:
                least = np.lib.stride_tricks.sliding_window_view(found, stretch).argmin(axis=1)
                at = np.unique(least + np.arange(len(least)))
            yield word[a:b].astype(np.uint32), at, found[at]


def _digests(size: int, stretch: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(digest) for _, _, digest in anchors(batch.column("text"), size, stretch)]
            yield pa.RecordBatch.from_arrays([batch.column("rank"), pa.array(found, pa.list_(pa.int64()))], names=["rank", "digests"])

    return run


def _surroundings(size: int, stretch: int):
    """The words before and after each wanted anchor, as far as the next anchor can be."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = set()
            for rank, wanted, (word, at, digest) in zip(batch.column("rank").to_pylist(), batch.column("wanted"), anchors(batch.column("text"), size, stretch), strict=True):
                for k in np.flatnonzero(np.isin(digest, wanted.values.to_numpy())):
                    i = at[k]
                    out.add((int(digest[k]), rank, word[max(0, i - stretch + 1) : i].tobytes(), word[i + size : i + size + stretch - 1].tobytes()))
            columns = list(zip(*out, strict=True)) or [[], [], [], []]
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["digest", "first", "before", "after"])

    return run


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading words are equal."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def repeated_runs(word: np.ndarray, at: np.ndarray, digest: np.ndarray, shared: list[dict], size: int, least_words: int) -> list[tuple[int, int]]:
    """(first word, end) of the runs of more than ``least_words`` words, in order and apart."""
    around = defaultdict(list)
    for s in shared:
        around[s["digest"]].append((np.frombuffer(s["before"], np.uint32), np.frombuffer(s["after"], np.uint32)))
    spans = []
    for i, d in zip(at.tolist(), digest.tolist(), strict=True):
        for before, after in around.get(d, ()):
            left = _equal(word[max(0, i - len(before)) : i][::-1], before[::-1])
            spans.append((i - left, i + size + _equal(word[i + size : i + size + len(after)], after)))
    runs: list[tuple[int, int]] = []
    # Neighbouring anchors of one passage overlap by a shingle at least.
    for reach, least in ((size, least_words), (0, 0)):
        runs = []
        for start, end in sorted(spans):
            if runs and start + reach <= runs[-1][1]:
                runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
            else:
                runs.append((start, end))
        spans = runs = [r for r in runs if r[1] - r[0] > least]
    return runs


def _cut(size: int, stretch: int, least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for text, shared in zip(batch.column("text").to_pylist(), batch.column("shared").to_pylist(), strict=True):
                gone = []
                if text and shared:
                    word, at, digest = next(anchors(pa.array([text]), size, stretch))
                    if runs := repeated_runs(word, at, digest, shared, size, least_words):
                        places = [m.span() for m in _WORD.finditer(text)]
                        gone = [(places[a][0] if a else 0, places[b - 1][1] if b < len(places) else len(text)) for a, b in runs]
                edges = [0, *(x for span in gone for x in span), len(text or "")]
                texts.append(text and "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                spans.append([{"start": a, "end": b} for a, b in gone])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(spans, kind)], names=["doc_id", "text", "removed"])

    return run


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 50) -> DataFrame:
    """(doc_id, text, removed): ``text`` without the passages of more than ``least_words``
    words that a document with a smaller id has, and their spans in the original text.

    Case and spacing don't matter.  A copy loses its whole text when it is long enough.
    Rows of one doc_id count as one document and don't remove from each other; rows with a
    null doc_id come last together.  A null text stays null; other columns are ignored; an
    empty table gives no rows.
    """
    size, stretch = anchor_sizes(least_words)
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    docs = docs.withColumn("rank", F.coalesce("doc_id", F.lit(_LAST)))
    ranked = docs.select("rank", "text")
    every = ranked.mapInArrow(_digests(size, stretch), "rank long, digests array<long>").select("rank", F.explode("digests").alias("digest"))
    shared = every.groupBy("digest").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where("first < last")
    # Written, so that the planner knows how small it is before it joins the texts.
    wanted = WorkTables(docs.sparkSession, "passages").result(shared.groupBy("first").agg(F.collect_list("digest").alias("wanted")))
    earliest = ranked.join(wanted, F.col("rank") == F.col("first")).select("rank", "text", "wanted")
    around = earliest.mapInArrow(_surroundings(size, stretch), "digest long, first long, before binary, after binary")
    later = every.join(around, "digest").where("rank > first").groupBy("rank").agg(F.collect_list(F.struct("digest", "before", "after")).alias("shared"))
    marked = docs.join(later, "rank", "left").select("doc_id", "text", "shared")
    return marked.mapInArrow(_cut(size, stretch, least_words), "doc_id long, text string, removed array<struct<start:long,end:long>>")
