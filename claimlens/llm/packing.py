"""Packing by power-of-two decomposition: no padding, and no sequence crosses documents.

A document's tokens, closed by an end token, are cut into pieces whose lengths are powers
of two: as many of the longest length as fit, then one for each binary digit of the rest.
Every piece is a training sequence of its own; batches are made of equal lengths.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def encoder(ranks: bytes) -> Callable[[str], bytes]:
    """A function from text to its token ids as little-endian unsigned 32-bit numbers."""
    import tiktoken

    pairs = map(bytes.split, ranks.splitlines())
    model = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
    return lambda text: np.array(model.encode_ordinary(text), "<u4").tobytes()


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as a sum of powers of two of at most ``longest``, largest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(longest.bit_length() - 1, -1, -1) if rest >> k & 1]


PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(docs: DataFrame, ranks_file: str, longest: int = 1024, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: (doc_id, start, length, doc_tokens, ids, sequence_id, offset).

    ``ranks_file`` holds a byte-level BPE vocabulary as lines of a base64 token and its id;
    any path that Spark reads will do.  ``longest`` is a power of two.  ``ids`` are the
    piece's tokens, 4 bytes each; ``start`` counts the document's tokens before it.  A
    piece is a whole sequence: its offset is 0, and ``length`` is the bucket it belongs to.
    A null or empty text is one piece that holds the end token.  Rows are packed one by
    one, so repeated rows and null ids are kept; other columns are ignored; an empty table
    gives no rows.  Nothing is shuffled.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest has to be a power of two")
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(bytes(spark.read.format("binaryFile").load(ranks_file).first()["content"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            out: list[tuple] = []
            held = 0
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                doc, ids = doc.as_py(), encode(text.as_py() or "") + end
                total, start = len(ids) // 4, 0
                for length in piece_lengths(total, longest):
                    out.append((doc, start, length, total, ids[4 * start : 4 * (start + length)]))
                    start += length
                held += len(ids)
                if held > 1 << 24:
                    yield _batch(out)
                    out, held = [], 0
            if out:
                yield _batch(out)

    pieces = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(run, PIECE)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 4 + [pa.binary()]
    names = ["doc_id", "start", "length", "doc_tokens", "ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def write_buckets(pieces: DataFrame, folder: str) -> None:
    """Write the pieces into one subfolder per length, from which a trainer draws batches."""
    pieces.write.partitionBy("length").parquet(folder)
