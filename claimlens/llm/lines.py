"""Normalised lines and how many different pages of a site carry them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.plans.workspace import WorkTables

SPACE = "[\\x20\\x09-\\x0D]+"
# A page is a copy of others when less than this share of its words is in lines of its own.
LEAST_OWN = 0.1
# A line with so many words is also known by three of its parts, one of which survives an edit.
PARTS_FROM = 6


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def unused(df: DataFrame, name: str) -> str:
    """``name``, or with underscores behind it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _plain(line: Column) -> Column:
    """The line in lower case with single spaces."""
    return F.btrim(F.lower(F.regexp_replace(line, SPACE, " ")))


def line_key(line: Column) -> Column:
    """A hash of the line in lower case with single spaces; null for a blank line."""
    return let(_plain(line), lambda p: F.when(p != "", F.xxhash64(p)))


def _described(text: Column) -> Column:
    """The lines of a text that aren't blank: (key, words, parts), where parts are hashes of the
    first, middle and last three words of a long line."""
    def describe(plain: Column) -> Column:
        def with_words(w: Column) -> Column:
            n = F.size(w)
            places = F.array(F.lit(1), (n / 2).cast("int"), n - 2)
            parts = F.transform(places, lambda at, i: F.xxhash64(i, F.slice(w, at, 3)))
            none = F.array().cast("array<bigint>")
            return F.struct(F.xxhash64(plain).alias("key"), n.alias("words"), F.when(n >= PARTS_FROM, parts).otherwise(none).alias("parts"))

        return let(F.split(plain, " "), with_words)

    return F.transform(F.filter(F.transform(F.split(text, "\n"), _plain), lambda p: p != ""), describe)


def frequent_lines(docs: DataFrame, site: str, text: str, most_pages: int, share: float = 0.0) -> DataFrame:
    """One row per site with frequent lines: (site_key, frequent array<long>).

    A line is frequent when more than ``most_pages`` different pages of the site, and more than
    ``share`` of them, carry it.  Equal pages count once.  So do near-copies, or a large group
    of them would make all their lines frequent: pages count as different only if a tenth of
    their words is in lines of their own, which neither are nor resemble lines that many pages
    carry.  Pages are counted in two steps, which spreads a site with very many pages over all
    tasks.
    """
    work = WorkTables(docs.sparkSession, "frequent-lines")
    pages = docs.select(F.col(site).alias("site_key"), F.xxhash64(site, text).alias("page"), F.col(text).alias("page_text"))
    keys = F.array_distinct(F.transform(F.split("page_text", "\n"), line_key))
    lines = pages.select("site_key", "page", F.explode(keys).alias("line")).where("line is not null")
    carried = lines.groupBy("site_key", "line").agg(F.count_distinct("page").alias("pages")).where(F.col("pages") > most_pages)
    totals = pages.groupBy("site_key").agg(F.count_distinct("page").alias("total")).withColumnRenamed("site_key", "of_site")
    often = carried.join(totals, F.expr("site_key <=> of_site")).where(F.col("pages") > share * F.col("total"))
    often = work.keep(often.groupBy("of_site").agg(F.collect_list("line").alias("often"), F.first("total").alias("total")), "often")

    # The lines of the pages that carry such lines, without their texts.
    some = pages.join(often, F.expr("site_key <=> of_site")).withColumn("held", F.array_intersect("often", keys)).where(F.size("held") > 0)
    some = work.keep(some.select("site_key", "page", "held", _described(F.col("page_text")).alias("lines")).dropDuplicates(["page"]), "pages")
    parts = some.select("site_key", F.explode(F.filter("lines", lambda x: F.array_contains("held", x["key"]))["parts"]).alias("parts"))
    parts = parts.select("site_key", F.explode("parts").alias("part")).distinct()
    known = work.keep(parts.groupBy(F.col("site_key").alias("of_site")).agg(F.collect_list("part").alias("known")), "parts")
    words = lambda found: F.aggregate(found, F.lit(0), lambda n, x: n + x["words"])
    alike = lambda x: F.coalesce(F.arrays_overlap(x["parts"], "known"), F.lit(False))
    own = F.filter("lines", lambda x: ~F.array_contains("held", x["key"]) & ~alike(x))
    different = (words(own) >= LEAST_OWN * words(F.col("lines"))).alias("different")
    some = some.join(known, F.expr("site_key <=> of_site"), "left").select("site_key", "page", "held", different)
    copies = some.where("not different").groupBy(F.col("site_key").alias("in_site")).agg(F.count("*").alias("copies"))
    counted = some.select("site_key", "different", F.explode("held").alias("line")).groupBy("site_key", "line").agg(F.count_if("different").alias("pages"), F.count("*").alias("all_pages"))
    sites = often.join(copies, F.expr("of_site <=> in_site"), "left").select("of_site", (F.col("total") - F.coalesce("copies", F.lit(0))).alias("total"))
    # In a huge group of near-copies a few were changed so much that they seem different.
    found = counted.where((F.col("pages") > most_pages) & (100 * F.col("pages") >= F.col("all_pages")))
    found = found.join(sites, F.expr("site_key <=> of_site")).where(F.col("pages") > share * F.col("total"))
    # Written, so that the planner knows how small it is before it joins the texts.
    return work.result(found.groupBy("site_key").agg(F.collect_list("line").alias("frequent")))


def with_frequent_lines(docs: DataFrame, site: str, text: str, most_pages: int, share: float, name: str) -> DataFrame:
    """``docs`` with the column ``name``: its site's frequent lines, or null."""
    often = frequent_lines(docs, site, text, most_pages, share)
    key = unused(docs, "site_key")
    often = often.select(F.col("site_key").alias(key), F.col("frequent").alias(name))
    return docs.join(often, docs[site].eqNullSafe(often[key]), "left").drop(key)


def without_lines(text: str, frequent: str) -> Column:
    """(text, removed, words): the text without the lines listed in ``frequent``, how many went and
    how many words they had.  A text without such lines stays as it is."""

    def cut(lines: Column) -> Column:
        gone = F.filter(lines, lambda x: F.coalesce(F.array_contains(frequent, line_key(x)), F.lit(False)))
        left = lambda g: F.array_join(F.filter(lines, lambda x: ~F.array_contains(g, x)), "\n")
        words = lambda g: F.aggregate(g, F.lit(0), lambda n, x: n + F.regexp_count(x, F.lit("[^\\x20\\x09-\\x0D]+")))
        parts = lambda g: F.struct(
            F.when(F.size(g) > 0, left(g)).otherwise(F.col(text)).alias("text"), F.size(g).cast("long").alias("removed"), words(g).cast("long").alias("words")
        )
        return let(gone, parts)

    nothing = F.struct(F.col(text).alias("text"), F.lit(0).cast("long").alias("removed"), F.lit(0).cast("long").alias("words"))
    return F.when(F.col(frequent).isNull() | F.col(text).isNull(), nothing).otherwise(let(F.split(text, "\n"), cut))
