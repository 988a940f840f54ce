"""One-permutation MinHash fingerprints with optimal densification and packed low bits.

Every shingle is hashed once.  The hash's high bits choose one of ``BINS`` bins, and each
bin keeps its smallest value.  An empty bin borrows from a filled one that a fixed
sequence of hashes of (bin, attempt) reaches first, so texts with the same filled bins
borrow alike.  Only the low ``BITS`` bits of each value are stored; two unrelated values
then agree by chance once in 2**BITS, which the likeness estimate takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.lines import SPACE
from claimlens.plans.workspace import WorkTables

BINS = 128
BITS = 8
SHINGLE = 5


def _let(value: Column, body) -> Column:
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column) -> Column:
    """The fingerprint as ``BINS`` two-digit hexadecimal numbers; a text without words
    has the empty fingerprint, one with fewer than ``SHINGLE`` words is one shingle."""
    low = F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r"))
    shift = 64 - (BINS.bit_length() - 1)
    bin_of = lambda h: F.shiftright(h, shift)
    # The largest value of each bin, which marks an empty one.
    ends = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)), lambda b: F.shiftleft(b.cast("long"), shift).bitwiseOR((1 << shift) - 1))

    def shingles(w: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)]))
        return F.when(F.size(w) >= SHINGLE, each).otherwise(F.array(F.xxhash64(w)))

    def smallest(h: Column) -> Column:
        return F.filter(h, lambda x, i: F.when(i == 0, True).otherwise(bin_of(x) != bin_of(F.get(h, i - 1))))

    def densified(mins: Column) -> Column:
        empty = lambda x: F.shiftleft(x, 64 - shift) == F.lit(-1 << (64 - shift))

        def borrowed(b: Column) -> Column:
            step = F.pmod(F.xxhash64(b), F.lit(BINS // 2)).cast("int") * 2 + 1
            source = lambda j: F.get(mins, (b + j * step).bitwiseAND(BINS - 1))
            tried = lambda first, last: F.get(F.filter(F.sequence(F.lit(first), F.lit(last)), lambda j: ~empty(source(j))), F.lit(0))
            return source(F.coalesce(tried(1, 8), tried(9, BINS - 1)))

        digits = lambda x: F.substr(F.hex(x.bitwiseAND((1 << BITS) - 1) + (1 << BITS)), F.lit(2))
        return F.lower(F.array_join(F.transform(mins, lambda x, b: digits(F.when(empty(x), borrowed(b)).otherwise(x))), ""))

    hashes = lambda w: F.sort_array(F.concat(shingles(w), ends))
    return F.when(low == "", "").otherwise(_let(_let(_let(F.split(low, SPACE), hashes), smallest), densified))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles, 0 to 1, corrected for chance agreement.  Two
    empty fingerprints are alike, an empty one and another are not."""
    same = F.aggregate(
        F.sequence(F.lit(0), F.lit(BINS - 1)),
        F.lit(0),
        lambda n, i: n + (F.substr(a, 2 * i + 1, F.lit(2)) == F.substr(b, 2 * i + 1, F.lit(2))).cast("int"),
    )
    chance = 1 / (1 << BITS)
    estimate = F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(estimate)


# Ranges of ids that rows are dealt over to find their successors.
MOST_RANGES = 2_000


def with_next(docs: DataFrame, column: str, edges: list[float]) -> DataFrame:
    """``docs`` with next_<column>: that of the following row by (doc_id, tie), the first
    row's after the last.  Rows are sorted within the ranges of doc_id between ``edges``;
    only the last row of a range takes its value from the next range's first row."""
    part = F.size(F.filter(F.lit(edges).cast("array<double>"), lambda e: e <= F.col("doc_id"))) if edges else F.lit(0)
    parted = docs.withColumn("part", F.when(F.col("doc_id").isNull(), -1).otherwise(part))
    heads = parted.groupBy("part").agg(F.min_by(column, F.struct("doc_id", "tie")).alias("head"))
    around = Window.orderBy("part")
    first = F.first("part").over(around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    follows = parted.select("part").distinct().select("part", F.coalesce(F.lead("part").over(around), first).alias("next_part"))
    heads = follows.join(heads.withColumnRenamed("part", "next_part"), "next_part").select("part", "head")
    inside = Window.partitionBy("part").orderBy("doc_id", "tie")
    after = F.struct(F.lead(column).over(inside).alias("v"), F.lead("part").over(inside).alias("p"))
    joined = parted.withColumn("after", after).join(heads, "part")
    return joined.select(*docs.columns, F.when(F.col("after.p").isNull(), F.col("head")).otherwise(F.col("after.v")).alias(f"next_{column}"))


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rows_per_range: int = 5_000) -> DataFrame:
    """(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next), one row per document.

    The edited text has its last half replaced by as much of the next document's start,
    which shows how the estimate answers to a known change.  A null text is empty.  Rows
    with a null doc_id come first in the order; rows of one doc_id follow their text's
    hash.  A single row is its own next document.  An empty table gives no rows.
    """
    work = WorkTables(docs.sparkSession, "fingerprints")
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.xxhash64(text_column).alias("tie"))
    ranges = min(MOST_RANGES, docs.count() // rows_per_range + 1)
    cuts = [i / ranges for i in range(1, ranges)]
    edges = sorted(set(docs.where("doc_id is not null").approxQuantile("doc_id", cuts, 0.1 / ranges))) if cuts else []

    half = F.expr("cast(div(length(text), 2) as int)")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - half), F.substr("next_text", F.lit(1), half))
    made = with_next(docs, "text", edges).withColumn("edited", edited)
    made = work.keep(
        made.select(
            "doc_id",
            "tie",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            fingerprint(F.col("text")).alias("fingerprint"),
            fingerprint(F.col("edited")).alias("edited_fingerprint"),
        ),
        "fingerprints",
    )
    return work.result(
        with_next(made, "fingerprint", edges).select(
            *[c for c in made.columns if c != "tie"],
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        )
    )
