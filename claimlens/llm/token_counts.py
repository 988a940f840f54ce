"""Token counts under a unigram model of the corpus, without producing the tokens.

The pieces come from a public vocabulary.  How probable each is follows from how often the
vocabulary's own tokenizer uses it in all documents.  An Aho-Corasick automaton lists all vocabulary pieces that end at each character.  A
Viterbi pass keeps, for each position, the best score and how many pieces it takes.  Of
equally good paths the one whose last piece starts first wins, as in the public unigram
tokenizers; characters without a piece cost more than any piece and count one token for
each of their bytes.
"""

from __future__ import annotations

import collections
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
# Words whose counts a task remembers before it starts anew.
REMEMBERED = 300_000


class Counter:
    """Counts the pieces of texts.  No piece has a space after another character, so
    every space starts a new word that is counted alone."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self.found = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.splits = not any(SPACE in piece.lstrip(SPACE) for piece, _ in vocabulary)
        self.runs = any(piece.startswith(SPACE * 2) for piece, _ in vocabulary)
        self.known: dict[str, int] = {}

    def viterbi(self, text: str) -> int:
        """The number of tokens of the best path through ``text``."""
        size = len(text)
        # score and tokens of the best path through the first i characters
        score, tokens = [0.0] * (size + 1), [0] * (size + 1)
        matches = self.found.iter(text) if size else iter(())
        end, piece = next(matches, (size, None))
        for i in range(1, size + 1):
            best, single = None, False
            while end == i - 1:
                length, worth = piece
                single |= length == 1
                value = score[i - length] + worth
                if best is None or value > best:
                    best, tokens[i] = value, tokens[i - length] + 1
                end, piece = next(matches, (size, None))
            if not single and (best is None or score[i - 1] + self.unknown > best):
                best, tokens[i] = score[i - 1] + self.unknown, tokens[i - 1] + len(text[i - 1].encode("utf-8", "surrogatepass"))
            score[i] = best
        return tokens[size]

    def __call__(self, text: str) -> int:
        """Tokens of a text, whose spaces count as ``SPACE`` and which gets one in front."""
        if not text:
            return 0
        if not self.splits or (self.runs and "  " in text) or text[0] == " " or SPACE in text:
            return self.viterbi(SPACE + text.replace(" ", SPACE))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, total = self.known, 0
        for word in text.split(" "):
            count = known.get(word)
            if count is None:
                count = known[word] = self.viterbi(SPACE + word)
            total += count
        return total


def _processor(model_file: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model_file)


def unigram_vocabulary(model_file: bytes, used: dict[int, int]) -> list[tuple[str, float]]:
    """The ordinary pieces of a sentencepiece model and their log-probabilities, from how
    often each piece id is ``used``; half a use is added to each, so none is impossible."""
    model = _processor(model_file)
    ordinary = [i for i in range(len(model)) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(used.get(i, 0) + 0.5 for i in ordinary))
    return [(model.id_to_piece(i), math.log(used.get(i, 0) + 0.5) - total) for i in ordinary]


def piece_uses(docs: DataFrame, model, text_column: str = "text") -> dict[int, int]:
    """How often the model's own tokenizer uses each piece id in all texts.  ``model`` is a
    broadcast model file.  At most one row per piece and task is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, uses = _processor(model.value).encode, collections.Counter()
        words: collections.Counter[str] = collections.Counter()

        def settle() -> None:
            for ids, times in zip(encode(list(words)), words.values(), strict=True):
                for i in ids:
                    uses[i] += times
            words.clear()

        for batch in batches:
            for text in batch.column(0):
                # Every space starts a piece, so words are encoded alone, and once each.
                words.update((text.as_py() or "").split(" "))
                if len(words) > REMEMBERED:
                    settle()
        settle()
        yield pa.RecordBatch.from_arrays([pa.array(list(uses), pa.int32()), pa.array(list(uses.values()), pa.int64())], names=["piece", "uses"])

    found = docs.select(text_column).mapInArrow(run, "piece int, uses long").groupBy("piece").agg(F.sum("uses").alias("uses"))
    return {r["piece"]: r["uses"] for r in found.collect()}


def count_tokens(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_tokens), one row per document.

    ``model_file`` is a sentencepiece model at any path that Spark reads.  A null or empty
    text has no tokens.  Rows are counted one by one, so repeated rows and null ids are
    kept; other columns are ignored; an empty table gives no rows.  The texts are read
    twice, first for the pieces' probabilities, and never shuffled.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    file = bytes(spark.read.format("binaryFile").load(model_file).first()["content"])
    vocabulary = spark.sparkContext.broadcast(unigram_vocabulary(file, piece_uses(docs, spark.sparkContext.broadcast(file))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = Counter(vocabulary.value)
        for batch in batches:
            totals = [count(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(totals, pa.int64())], names=["doc_id", "n_tokens"])

    return docs.mapInArrow(run, "doc_id long, n_tokens long")
