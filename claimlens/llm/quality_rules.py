"""Quality rules: text statistics, and lines that many documents of a host carry.

Such lines are removed, and documents that consist of little else are rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.lines import SPACE, let as _let, unused, with_frequent_lines, without_lines

WINDOW = 8
# A phrase, heading or quotation may stand in so many documents of a host; beyond that the host
# puts it there.
MOST_DOCUMENTS = 10


def _words(text: Column) -> Column:
    inner = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE))


def _covered(windows: Column) -> Column:
    """Words inside windows that occur twice or more, each word once."""

    def repeated(pairs: Column) -> Column:
        same = lambda p, i, step: F.coalesce(F.get(pairs, i + step)["h"] == p["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(pairs, lambda p, i: same(p, i, -1) | same(p, i, 1)), lambda p: p["i"]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(s - F.get(starts, i - 1), F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _let(_let(pairs, repeated), covered)


def repeated_words(text: Column) -> Column:
    """How many words of ``text`` lie in an 8-word window that it has twice or more."""

    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    def count(h: Column) -> Column:
        some = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w)).otherwise(0)
        return F.when(F.size(h) > WINDOW, _let(windows(h), some)).otherwise(0)

    return _let(F.transform(_words(text), lambda w: F.xxhash64(w)), count).cast("long")


def quality_rules(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    most_documents: int = MOST_DOCUMENTS,
    most_removed: float = 0.5,
    least_words: int = 20,
    most_repeated: int = 30,
) -> DataFrame:
    """``docs`` with frequent lines cut from ``text``, and n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, n_frequent_words and kept.

    The statistics describe the text as it was.  A document fails the base rules with fewer
    than ``least_words`` words or more than ``most_repeated`` percent of them in repeated 8-word
    windows.  Lines that more than ``most_documents`` different documents of the host carry are
    removed; a document that loses more than ``most_removed`` of its words that way is depleted
    and not kept.  A null text has no words and fails;
    documents with a null host form a host of their own.  Every row is judged by itself,
    so repeated rows get the same verdict.  Columns of ``docs`` with the names above are
    replaced; an empty table gives no rows.  Only line hashes are shuffled, never texts,
    unless the hosts' lists outgrow the planner's broadcast limit.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "n_frequent_words", "kept"]
    docs = docs.drop(*[c for c in made if c not in (text, host)])
    body = F.coalesce(F.col(text), F.lit(""))
    worded = F.filter(F.split(body, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    frequent, cut = unused(docs, "frequent"), unused(docs, "cut")
    judged = with_frequent_lines(docs, host, text, most_documents, 0.0, frequent).withColumn(cut, without_lines(text, frequent))
    out = judged.select(
        *[F.col(f"{cut}.text").alias(c) if c == text else F.col(c) for c in docs.columns],
        F.regexp_count(body, F.lit("[^\\x20\\x09-\\x0D]+")).cast("long").alias("n_words"),
        F.length(F.regexp_replace(body, SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(body, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _let(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(body).alias("n_repeat_words"),
        F.col(f"{cut}.words").alias("n_frequent_words"),
    )
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    depleted = F.col("n_frequent_words") > most_removed * F.col("n_words")
    return out.withColumn("base_failed", failed).withColumn("kept", ~(failed | depleted))
