"""A quality classifier without hand labels.

Simple labellers vote good, bad or nothing on each document.  Expectation-maximisation
over the counts of all vote patterns estimates how reliable each labeller is and how
likely each pattern means a good document.  Those probabilities train a logistic scorer
on hashed pairs of neighbouring bytes, which then scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm import text as hashing

FEATURES = 1024
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&<>|!"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(97, 123)) | (np.arange(256) >= 128)
_PROSE = _LETTER | np.isin(np.arange(256), list(b" \n.,;:'-0123456789"))
GOOD, NONE, BAD = 2, 1, 0
LABELLERS = 6


def _vote(value: np.ndarray, bad: float, good: float = -np.inf) -> np.ndarray:
    """Bad from ``bad`` on, good up to ``good``, else no vote."""
    return np.where(value >= bad, BAD, np.where(value <= good, GOOD, NONE))


def _repeats(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: its words, the share equal to the word before, and the share of 4-word
    windows that are not new."""
    word, _, of_row = hashing.words(data, starts)
    n = np.diff(of_row)
    same = np.concatenate([[0, 0], np.cumsum(word[1:] == word[:-1])])[: len(word) + 1]
    every = hashing.windows(word, 4)
    again = [1 - len(np.unique(every[a : b - 3])) / (b - 3 - a) if b - a > 4 else 0.0 for a, b in zip(of_row[:-1], of_row[1:], strict=True)]
    return n, np.diff(same[of_row]) / np.maximum(n, 1), np.array(again)


def votes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of votes per text: on symbols per word, bytes that prose rarely has, capital
    letters, words said twice in a row, repeated 4-word windows, and very short texts.
    The absence of a single defect says little, so only the first two can vote good."""
    count = lambda kind: np.diff(np.concatenate([[0], np.cumsum(kind[data])])[starts])
    n, twins, again = _repeats(data, starts)
    return np.stack(
        [
            _vote(count(_SYMBOL) / np.maximum(n, 1), 0.4, 0.1),
            _vote(count(~_PROSE) / np.maximum(np.diff(starts), 1), 0.05, 0.01),
            _vote(count(_UPPER) / np.maximum(count(_LETTER), 1), 0.5),
            _vote(twins, 0.3),
            _vote(again, 0.4),
            _vote(-n, -4),
        ],
        axis=1,
    )


def features(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs, of words said twice in a row and of
    repeated windows, one row per text."""
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    pair = data[:-1].astype(np.int64) * 257 + data[1:]
    same = row[:-1] == row[1:]
    cell = row[:-1][same] * FEATURES + (pair[same] * 2654435761 >> 11) % FEATURES
    counts = np.bincount(cell, minlength=(len(starts) - 1) * FEATURES).reshape(-1, FEATURES)
    shares = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    return np.sqrt(np.column_stack([shares, *_repeats(data, starts)[1:]]))


def reliability(patterns: np.ndarray, counts: np.ndarray, turns: int = 100) -> np.ndarray:
    """The probability that each vote pattern belongs to a good document."""
    good = np.where((patterns == BAD).any(1), 0.1, 0.9)  # to start with, any defect counts
    for _ in range(turns):
        log = []
        for share in (good, 1 - good):
            weight = share * counts
            each = np.stack([((patterns == v) * weight[:, None]).sum(0) + 1 for v in (BAD, NONE, GOOD)])
            each = np.log(each / each.sum(0))
            log.append(np.log(weight.sum() + 1) + each[patterns, np.arange(patterns.shape[1])].sum(1))
        good = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
    return good


def train(x: np.ndarray, y: np.ndarray, turns: int = 500) -> np.ndarray:
    """Logistic weights, the last one constant, for labels between 0 and 1."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(turns):
        slope = x.T @ (1 / (1 + np.exp(-x @ w)) - y) / max(1, len(x)) + 1e-5 * w
        speed = 0.9 * speed - 2.0 * slope
        w += speed
    return w


def _voting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, starts in hashing.chunks(batch.column(0)):
            code = votes(data, starts) @ 3 ** np.arange(LABELLERS)
            yield pa.RecordBatch.from_arrays([pa.array(code, pa.int64())], names=["pattern"])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, starts in hashing.chunks(batch.column(0)):
            x = features(data, starts).astype("<f4")
            code = votes(data, starts) @ 3 ** np.arange(LABELLERS)
            yield pa.RecordBatch.from_arrays([pa.array(code, pa.int64()), pa.array([r.tobytes() for r in x], pa.binary())], names=["pattern", "x"])


def score_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", most_examples: int = 8_000, least: float = 0.5) -> DataFrame:
    """(doc_id, score, kept), one row per document; kept from a score of ``least`` on.

    The labellers' reliability comes from all documents.  A defect that only one labeller
    sees, and that never comes with another, is not learnt as bad: a phrase repeated in
    otherwise clean prose may score high.  The scorer is fitted on at most
    ``most_examples`` of them, those with the smallest text hashes.  A null or blank text
    scores 0.  Rows are scored one by one, so repeated rows and null ids are kept; other
    columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    counted = docs.select("text").mapInArrow(_voting, "pattern long").groupBy("pattern").count().collect()  # at most 3**6 rows
    codes = np.array([r["pattern"] for r in counted], dtype=np.int64)
    patterns = codes[:, None] // 3 ** np.arange(LABELLERS) % 3
    good = dict(zip(codes.tolist(), reliability(patterns, np.array([r["count"] for r in counted], float)).tolist(), strict=True))

    total = sum(r["count"] for r in counted)
    share = min(1.0, most_examples / max(1, total))
    drawn = docs.where(F.abs(F.xxhash64("text") % 1_000_000) < share * 1_000_000).select("text")
    drawn = drawn.mapInArrow(_examples, "pattern long, x binary").limit(most_examples).collect()
    x = np.frombuffer(b"".join(r["x"] for r in drawn), "<f4").reshape(-1, FEATURES + 2)
    w = train(x, np.array([good[r["pattern"]] for r in drawn], float))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, starts in hashing.chunks(batch.column("text")):
                score = 1 / (1 + np.exp(-(features(data, starts) @ w[:-1] + w[-1])))
                score[np.diff(hashing.words(data, starts)[2]) == 0] = 0
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(score)), pa.array(score)], names=["doc_id", "score"])

    return docs.mapInArrow(run, "doc_id long, score double").withColumn("kept", F.col("score") >= least)
