"""License notices: an exact set-similarity join of text blocks with notice templates.

A block is one line or several consecutive ones, so that wrapped notices are found: from
every line on, as many as the longest template can span.  It matches a template when it
holds at least a given share of the template's distinct words, among them all that name the
version or variant, and its first and last line both add to them.  The template words are ordered by how many documents use
them, rarest first.  A block that reaches the share must hold one of the template's first
words in that order (the prefix), have enough distinct words (length), and, counted from
the first word they share, the template must have enough words left (position).  Only
blocks that pass are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"

# Word sequences that name a license wherever they stand, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

GRANT = "you can redistribute it and or modify it under the terms of the gnu {} as published by the free software foundation either version {}"
SHORT = "licensed under the gnu {} version {}"


def _gnu(name: str, version: str) -> str:
    return GRANT.format(name, version) + "\n" + SHORT.format(name, version)


# Notices as projects print them, by the label they earn; one label's notices are lines.
TEMPLATES = {
    "mit": "released under the mit license\nspdx license identifier mit",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "apache-2.0": "licensed under the apache license version 2 0\nspdx license identifier apache 2 0",
    "gpl-1.0": _gnu("general public license", "1"),
    "gpl-2.0": _gnu("general public license", "2"),
    "gpl-3.0": _gnu("general public license", "3"),
    "lgpl-2.1": _gnu("lesser general public license", "2 1"),
    "lgpl-3.0": _gnu("lesser general public license", "3"),
    "agpl-3.0": _gnu("affero general public license", "3"),
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "epl-2.0": "made available under the terms of the eclipse public license 2 0",
    "bsl-1.0": "distributed under the boost software license version 1 0",
    "zlib": "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "cc0-1.0": "creative commons cc0 1 0 universal\nto the extent possible under law has waived all copyright and related or neighboring rights to this work",
    "cc-by-nc-sa-4.0": "licensed under cc by nc sa 4 0\ncreative commons attribution noncommercial sharealike 4 0 international license",
    "cc-by-nc-nd-4.0": "licensed under cc by nc nd 4 0\ncreative commons attribution noncommercial noderivatives 4 0 international license",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0\ncreative commons attribution noncommercial 4 0 international license",
    "cc-by-sa-4.0": "licensed under cc by sa 4 0\ncreative commons attribution sharealike 4 0 international license",
    "cc-by-nd-4.0": "licensed under cc by nd 4 0\ncreative commons attribution noderivatives 4 0 international license",
    "cc-by-4.0": "licensed under cc by 4 0\ncreative commons attribution 4 0 international license",
}

# Words that tell licenses of one family apart, those of equal meaning together.  A block must
# hold the template's and no others.  Version numbers must be there too, but others may
# stand beside them.
VARIANTS = (("lesser",), ("affero",), ("noncommercial", "nc"), ("sharealike", "sa"), ("noderivatives", "nd"))
VERSIONS = ("1", "2", "3", "4")


def distinctions(notice: str) -> tuple[list[str], list[str]]:
    """The words that a block must hold to match the notice, and those that it must not."""
    words = set(notice.split())
    needed = [w for w in (*VERSIONS, *(w for kind in VARIANTS for w in kind)) if w in words]
    return needed, [w for kind in VARIANTS if not words & set(kind) for w in kind]


def _let(value: Column, body) -> Column:
    return F.transform(F.array(value), body)[0]


def _low(text: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(low: Column) -> Column:
    return F.filter(F.split(low, OTHER), lambda w: w != "")


def phrase_places(words: Column) -> Column:
    """The word index of every place where a phrase stands, with its label."""

    def at(w: Column, i: Column) -> Column:
        found = F.lit(None).cast("string")
        for phrase, label in PHRASES.items():
            here = [F.get(w, i + k) == part for k, part in enumerate(phrase.split())]
            test = here[0]
            for more in here[1:]:
                test = test & more
            found = F.when(test, label).otherwise(found)
        return found

    places = lambda w: F.transform(w, lambda _, i: F.struct(i.cast("long").alias("at"), at(w, i).alias("label")))
    return F.filter(_let(words, places), lambda p: p["label"].isNotNull())


def template_matches(docs: DataFrame, least: float, templates: dict[str, str]) -> DataFrame:
    """(row, found, score) of the rows with a block that holds ``least`` of a template's
    words; score is the largest share held."""
    spark = docs.sparkSession
    # The templates are a parameter, so what is sent to the executors has a fixed size.
    vocabulary = sorted({w for t in templates.values() for w in t.split()})
    listed = F.array(*map(F.lit, vocabulary))
    used = docs.select(F.explode(F.array_intersect(listed, _words(F.col("low")))).alias("word")).groupBy("word").count()
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w, n={r["word"]: r["count"] for r in used.collect()}: (n.get(w, 0), w)))}
    rows = []
    notices = [(label, notice) for label, lines in templates.items() for notice in lines.split("\n")]
    for label, notice in notices:
        order = sorted(set(notice.split()), key=rank.get)
        need = -int(-least * len(order) // 1)
        rows += [(word, label, order, place, need, *distinctions(notice)) for place, word in enumerate(order[: len(order) - need + 1])]
    prefixes = spark.createDataFrame(rows, "word string, label string, template array<string>, place int, need int, needed array<string>, barred array<string>")
    front = F.array(*map(F.lit, sorted({r[0] for r in rows})))

    # Of each line only its number of words and the templates' words in it are needed.
    longest = max((len(notice.split()) for _, notice in notices), default=0)
    line = lambda w: F.struct(F.size(w).alias("n"), F.array_intersect(w, listed).alias("w"))
    lines = F.filter(F.transform(F.split("low", "\\n"), lambda x: _let(_words(x), line)), lambda x: x["n"] > 0)
    ahead = lambda every: F.transform(every, lambda x, i: F.when(F.size(x["w"]) > 0, F.slice(every, i + 1, longest)))
    starts = docs.where(F.arrays_overlap(front, _words(F.col("low")))).select("row", F.posexplode(_let(lines, ahead)).alias("start", "ahead"))
    starts = starts.where(F.col("ahead").isNotNull() & F.arrays_overlap(front, F.flatten("ahead.w")))
    blocks = starts.select("*", F.explode(F.sequence(F.lit(1), F.size("ahead"))).alias("k"))
    between = F.aggregate(F.slice("ahead.n", 2, F.greatest(F.col("k") - 2, F.lit(0))), F.lit(0), lambda n, x: n + x)
    blocks = blocks.where(between <= longest - 2)
    part = lambda first, count: F.array_distinct(F.flatten(F.slice("ahead.w", first, count)))
    blocks = blocks.select("row", "start", "k", part(1, F.col("k")).alias("block"), part(2, F.col("k") - 1).alias("no_first"), part(1, F.col("k") - 1).alias("no_last"))
    hits = blocks.withColumn("word", F.explode(F.array_intersect("block", front))).join(F.broadcast(prefixes), "word")
    hits = hits.where((F.size("block") >= F.col("need")) & (F.size("template") - F.col("place") >= F.col("need")))
    held = lambda words: F.size(F.array_intersect("template", words))
    hits = hits.withColumn("held", held("block")).where("held >= need")
    hits = hits.where((F.size(F.array_except("needed", "block")) == 0) & ~F.arrays_overlap("barred", "block"))
    hits = hits.where((F.col("held") > held("no_first")) & (F.col("held") > held("no_last")))
    # Notices resemble each other; the label is that of the template held best from a line on.
    best = hits.groupBy("row", "start").agg(F.max(F.struct((F.col("held") / F.size("template")).alias("share"), -F.col("k"), "held", "label")).alias("best"))
    return best.groupBy("row").agg(F.collect_set("best.label").alias("found"), F.max("best.share").alias("score"))


def license_scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = 0.85, templates: dict[str, str] | None = None) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score).

    n_base counts the places of the phrases, first_word and last_word are the first and
    last of them by word, or null.  labels adds the templates' labels to base_labels; both
    are sorted and joined by commas.  score is 1 with a phrase, else the largest share of
    a template that a block holds, else 0.  A null text is empty; repeated rows and null
    ids are kept; other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    docs = docs.select("doc_id", _low(F.col("text")).alias("low"), F.xxhash64("text", F.lit(1)).alias("row"))
    matches = template_matches(docs, least, TEMPLATES if templates is None else templates)
    phrased = F.lit(False)
    for phrase in PHRASES:
        phrased = phrased | F.contains("low", F.lit(phrase.split()[-1]))
    none = F.array().cast("array<struct<at:bigint,label:string>>")
    places = docs.select("doc_id", "row", F.regexp_count("low", F.lit(WORD)).cast("long").alias("n_words"), F.when(phrased, phrase_places(_words(F.col("low")))).otherwise(none).alias("places"))
    base = F.array_sort(F.array_distinct("places.label"))
    joined = places.join(matches, "row", "left")
    return joined.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").alias("first_word"),
        F.array_max("places.at").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"),
    )
