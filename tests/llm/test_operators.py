"""Every operator against a brute-force version or an exact round trip, on small texts
made up for the tests.  ``ODD`` holds the unusual rows: nulls, blank and long texts, ties
and repeated rows, with extra columns whose names clash with those the operators make."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.llm import fingerprints, licenses, line_dedup, mixing, packing, passages, quality_model, quality_rules, similar, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words long, frequent string, row long, kept boolean"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghinorst", k=draw.randint(1, 8))) for _ in range(words))


BASE = prose(1, 200)
ODD = [
    (1, BASE, "a"),
    (2, BASE, "a"),
    (2, BASE, "a"),
    (3, BASE.replace(BASE.split()[100], "changed"), "b"),
    (4, None, "b"),
    (5, "", None),
    (6, " \t\n ", None),
    (7, "one", "c"),
    (8, "One", "c"),
    (None, "one two three é ß 漢字", None),
    (9, prose(2, 30_000), "c"),
    (10, "same words here again " * 60, "a"),
    (11, BASE.split()[0] + "\n\n" + prose(3, 70), "a"),
    (12, "x" * 50_000, "d"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, 1, "f", 2, True) for r in ODD], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shingles(text: str | None, size: int) -> frozenset:
    w = WORD.findall((text or "").lower())
    return frozenset(tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))) if w else frozenset()


def brute_groups(rows, size: int, percent: int) -> dict[int, int]:
    sets = [(i, shingles(t, size)) for i, t in rows]
    group = {i: i for i, _ in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                group[high] = low
    return {i: top(i) for i in group}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_similar_groups_match_all_pairs(spark, size, percent):
    draw, rows = random.Random(5), []
    for family in range(12):
        words = prose(100 + family, draw.choice([6, 40, 150])).split()
        for copy in range(9):
            edited = list(words)
            for _ in range(draw.randint(0, 1 + len(words) // 40)):
                edited[draw.randrange(len(edited))] = f"w{draw.randrange(9999)}"
            rows.append((len(rows), " ".join(edited)))
    draw.shuffle(rows)
    got = similar.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == brute_groups(rows, size, percent)
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(shingles(t, size)) for i, t in rows}


def test_similar_groups_on_odd_rows(odd, none):
    got = Counter(tuple(r) for r in similar.similar_groups(odd, 4, 85).collect())
    assert sum(got.values()) == len(ODD)
    group = {i: c for i, _, c in got}
    assert (group[1], group[2], group[3], group[8]) == (1, 1, 1, 7)
    assert all(group[i] == i for i in (4, 5, 6, 9, 10, 11, 12))
    assert similar.similar_groups(none, 4, 85).count() == 0


def test_packing_is_an_exact_round_trip(odd, none):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    model.encode_special_tokens = True
    ranks = "file://" + vocabulary("byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(odd.dropDuplicates(["doc_id"]), ranks).collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    assert all(p["length"] & (p["length"] - 1) == 0 and p["length"] <= 1024 and p["offset"] == 0 for p in pieces)
    ids = defaultdict(bytes)
    for p in sorted(pieces, key=lambda p: (p["doc_id"] or 0, p["start"])):
        assert len(ids[p["doc_id"]]) == 4 * p["start"]
        ids[p["doc_id"]] += bytes(p["ids"])
    text = {i: t or "" for i, t, _ in ODD}
    for i, got in ids.items():
        want = np.array([*model.encode(text[i], add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert zlib.crc32(got) == zlib.crc32(want), i
    assert packing.pack_documents(none, ranks).count() == 0


@pytest.mark.parametrize("tokens", [1, 2, 1023, 1024, 1025, 5000])
def test_piece_lengths_add_up(tokens):
    got = packing.piece_lengths(tokens, 1024)
    assert sum(got) == tokens and len(set(got) - {1024}) == len([x for x in got if x != 1024])


def test_quality_rules_match_plain_python(odd, none):
    got = quality_rules.quality_rules(odd).collect()
    assert len(got) == len(ODD)
    for r in got:
        text = r["text"] or ""
        words = WORD.findall(text)
        windows = defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i : i + 8])].append(i)
        covered = {k for at in windows.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
        assert (r["n_words"], r["n_repeat_words"], r["word_chars"]) == (len(words), len(covered), sum(map(len, words)))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert quality_rules.quality_rules(none).count() == 0


def test_site_lines(spark, none):
    menu = "Home  About Contact"
    rows = [(i, f"{menu if i % 2 else menu.upper()}\n{prose(i, 30)}\n\nend {i}", "a") for i in range(20)]
    rows += [(20 + i, menu, "a") for i in range(3)] + [(30, f"{menu}\nonly here", None), (31, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cut = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in line_dedup.drop_site_lines(docs).collect()}
    assert all(cut[i] == (rows[i][1].split("\n", 1)[1], 1) for i in range(20))
    assert cut[20] == ("", 1) and cut[30] == (f"{menu}\nonly here", 0) and cut[31] == (None, 0)
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.quality_rules(docs, least_words=3).collect()}
    assert all(kept[i] for i in range(20)) and not kept[20] and kept[30] and not kept[31]
    assert line_dedup.drop_site_lines(none).count() == 0


def test_small_sites_lose_their_menu_too(spark):
    rows = [(i, f"Home About Contact\n{prose(i, 30)}", "small") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert all(r["text"] == rows[r["doc_id"]][1].split("\n")[1] for r in line_dedup.drop_site_lines(docs).collect())


def test_one_of_many_near_copies_survives(spark):
    import corpus_pipeline

    page = [prose(300 + k, 25) for k in range(6)]
    rows = []
    for i in range(40):  # one word differs in each copy
        lines = list(page)
        lines[i % 6] = lines[i % 6].replace(lines[i % 6].split()[i % 20], f"changed{i}", 1)
        rows.append((i, "\n".join(lines), "a"))
    menu = "Home About Contact Imprint"
    rows += [(100 + i, f"{menu}\n{prose(400 + i, 60)}", "a") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    got = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert got == {0: rows[0][1]} | {i: t.split("\n")[1] for i, t, _ in rows[40:]}


def test_mixture_meets_its_targets(spark, odd, none):
    rows = [(i, prose(i, 300), f"s{i % 4}") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixture_sizes(docs, block_words=50).collect()
    taken, target = Counter(), {}
    for r in got:
        source = rows[r["doc_id"]][2]
        assert r["size"] == 300 and r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
        target[source] = r["target"]
    assert [round(target[f"s{k}"]) for k in range(4)] == [round(36_000 * w / 7) for w in (1, 2, 3, 1)]
    assert all(abs(taken[s] - target[s]) <= 100 for s in target)
    again = mixing.mixture_sizes(docs, block_words=50).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    assert mixing.mixture_sizes(odd).count() == len(ODD)
    assert mixing.mixture_sizes(none).count() == 0 and mixing.mixed_documents(none).count() == 0


def test_small_source_stops_at_three_times_its_size(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), (None, 990)], "source string, size long")
    got = {r["source"]: (r["k"], r["target"]) for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": (0, 492.5), "b": (1, 30.0), None: (2, 1477.5)}


def test_mixed_documents_keep_text_and_columns(odd):
    mixed = mixing.mixed_documents(odd, block_words=64)
    assert mixed.columns == odd.columns
    whole = {i: t for i, t, _ in ODD}
    for r in mixed.collect():
        assert r["text"] in whole[r["doc_id"]]


@pytest.mark.parametrize("n", [1, 2, 3, 10, 1000])
def test_permutation_is_one_to_one(n):
    at = mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 7))
    assert sorted(at) == list(range(n))


def test_fingerprints(odd, none):
    got = fingerprints.fingerprints(odd, rows_per_range=4).collect()
    assert len(got) == len(ODD)
    by = {r["doc_id"]: r for r in got}
    assert by[1]["fingerprint"] == by[2]["fingerprint"] and by[4]["fingerprint"] == by[6]["fingerprint"] == ""
    assert by[7]["fingerprint"] == by[8]["fingerprint"] and by[1]["near_next"] == 1.0
    assert abs(by[3]["near_edited"] - 0.5) < 0.2 and by[11]["near_next"] < 0.1
    assert fingerprints.fingerprints(none).count() == 0


def test_likeness_follows_the_share_of_common_shingles(spark):
    words = prose(9, 400).split()
    rows = [(k, " ".join(words[: 400 - 40 * k] + prose(50 + k, 40 * k).split())) for k in range(9)]
    docs = spark.createDataFrame(rows, "k int, text string").withColumn("f", fingerprints.fingerprint(F.col("text")))
    first = docs.where("k = 0").select(F.col("f").alias("g"))
    for r in docs.join(F.broadcast(first)).select("k", fingerprints.likeness(F.col("f"), F.col("g")).alias("near")).collect():
        a, b = shingles(rows[0][1], 5), shingles(rows[r["k"]][1], 5)
        assert abs(r["near"] - len(a & b) / len(a | b)) < 0.17


def test_license_scan(spark, odd, none):
    rows = [
        (1, "Intro.\nReleased under the MIT License.\nMIT-license again", "mit", 2, 4, 6),
        (2, "under the license of mit", "", 0, None, None),
        (3, "Licensed under CC BY-NC 4.0.", "cc-by-nc-4.0", 0, None, None),
        (4, "GNU General\nPublic License and Apache License", "apache,gpl", 2, 1, 5),
        (5, None, "", 0, None, None),
    ]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    got = {r["doc_id"]: r for r in licenses.license_scan(docs).collect()}
    for i, _, labels, n, first, last in rows:
        r = got[i]
        assert (r["labels"], r["n_base"], r["first_word"], r["last_word"]) == (labels, n, first, last)
    assert licenses.license_scan(odd).count() == len(ODD)
    assert licenses.license_scan(none).count() == 0


GNU = """you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software
Foundation, either version {} of the License, or (at your option) any later version."""


def plain_labels(text: str) -> set[str]:
    """Tries every block of lines with every notice."""
    lines = [re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", line.lower()) for line in text.split("\n")]
    lines = [line for line in lines if line]
    notices = [(label, n.split()) for label, ns in licenses.TEMPLATES.items() for n in ns.split("\n")]
    longest, found = max(len(n) for _, n in notices), set()
    for start in range(len(lines)):
        fits = []
        for k in range(1, longest + 1):
            if start + k > len(lines) or sum(map(len, lines[start + 1 : start + k - 1])) > longest - 2:
                break
            block, no_first, no_last = ({w for line in lines[a:b] for w in line} for a, b in ((start, start + k), (start + 1, start + k), (start, start + k - 1)))
            for label, notice in notices:
                words = set(notice)
                needed, barred = licenses.distinctions(" ".join(notice))
                held = len(words & block)
                if 100 * held >= 85 * len(words) and held > max(len(words & no_first), len(words & no_last)) and set(needed) <= block and not block & set(barred):
                    fits.append((held / len(words), -k, held, label))
        if fits:
            found.add(max(fits)[3])
    return found


def test_license_labels_equal_a_plain_search(spark):
    draw, notices = random.Random(8), [n for ns in licenses.TEMPLATES.values() for n in ns.split("\n")]
    texts = []
    for _ in range(150):
        words = [w for n in draw.sample(notices, draw.randint(1, 2)) for w in n.split() if draw.random() > 0.06] + prose(draw.randrange(99), 5).split()
        texts.append("".join(w + ("\n" if draw.random() < 0.12 else " ") for w in words))
    got = licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    base = {"mit", "gpl", "apache"}
    assert {r["doc_id"]: set(filter(None, r["labels"].split(","))) - base for r in got} == {i: plain_labels(t) - base for i, t in enumerate(texts)}


def test_wrapped_license_notices(spark):
    notices = {
        "mit-grant": "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files (the \"Software\"), to deal",
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy",
        "cc-by-4.0": "under a Creative Commons Attribution 4.0\nInternational License.",
        "cc-by-nc-4.0,mit": "Released under the MIT\nLicense.\nLicensed under CC BY-NC 4.0",
        "gpl,gpl-2.0": "This work is licensed under the GNU General Public License, version\n2.",
        "gpl,gpl-3.0": "This library is licensed under the GNU General Public License version 3",
        "gpl,lgpl-2.1": GNU.format("Lesser General", "2.1"),
        "agpl-3.0,gpl": GNU.format("Affero General", "3"),
        "gpl,gpl-1.0": GNU.format("General", "1"),
        "isc": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that",
        "cc0-1.0": "Creative Commons CC0 1.0 Universal",
        "cc-by-nc-sa-4.0": "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License (CC BY-NC-SA 4.0)",
        "gpl": "under some version of the GNU General Public License",
    }
    docs = spark.createDataFrame([(i, f"Intro\n\n{t}\nmore") for i, t in enumerate(notices.values())], "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.license_scan(docs).collect()}
    assert [got[i] for i in range(len(notices))] == list(notices)


def test_repeated_passages_go_from_later_documents(spark, odd, none):
    passage = ". ".join(prose(k, 12) for k in range(6)) + "."
    rows = [(1, f"First text here. {passage} The end."), (2, f"Other words. {passage.upper()}\nTail."), (3, prose(77, 100) + ". Tail."), (4, None)]
    got = {r["doc_id"]: r for r in passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1]["text"] == rows[0][1] and got[3]["text"] == rows[2][1] and got[4]["text"] is None
    span = got[2]["removed"][0]
    assert rows[1][1][span["start"] : span["end"]].strip() == passage.upper()
    assert got[2]["text"] == rows[1][1][: span["start"]] + rows[1][1][span["end"] :]
    assert passages.drop_repeated_passages(odd).count() == len(ODD)
    assert passages.drop_repeated_passages(none).count() == 0


def test_passages_may_start_and_end_inside_a_sentence(spark):
    shared = [prose(500 + k, n) for k, n in enumerate((51, 64, 300, 50))]
    rows = [(k, f"{prose(600 + k, 40)} {t} {prose(700 + k, 40)}") for k, t in enumerate(shared)]
    rows += [(10 + k, f"{prose(800 + k, 30)} {t} {prose(900 + k, 30)}") for k, t in enumerate(shared)]
    got = {r["doc_id"]: r for r in passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, passage in enumerate(shared):
        text = dict(rows)[10 + k]
        assert [text[s["start"] : s["end"]] for s in got[10 + k]["removed"]] == ([passage] if k < 3 else []), k
        assert got[k]["removed"] == []


def test_token_counts_match_the_public_unigram_model(spark, odd, none):
    from tokenizers import Tokenizer, models

    with open(vocabulary("piece_bpe_32k.model"), "rb") as f:
        file = f.read()
    docs = odd.where("doc_id <> 12 or doc_id is null")
    pieces = token_counts.unigram_vocabulary(file, token_counts.piece_uses(docs, spark.sparkContext.broadcast(file)))
    model = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces, *((f"<0x{b:02X}>", 0.0) for b in range(256))], unk_id=0, byte_fallback=True))
    got = token_counts.count_tokens(docs, "file://" + vocabulary("piece_bpe_32k.model")).collect()
    text = {i: t for i, t, _ in ODD}
    for r in got:
        body = text[r["doc_id"]]
        want = len(model.encode("▁" + body.replace(" ", "▁")).ids) if body else 0
        assert r["n_tokens"] == want, r["doc_id"]
    assert token_counts.count_tokens(none, "file://" + vocabulary("piece_bpe_32k.model")).count() == 0


def test_token_counts_are_near_the_vocabularys_own_tokenizer(spark):
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    texts = ["The quick brown fox jumps over the lazy dog and then returns home.", "\u0f40\u0f41\u0f42\u0f44" * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in token_counts.count_tokens(docs, "file://" + vocabulary("piece_bpe_32k.model")).collect():
        want = len(own.encode(texts[r["doc_id"]]))
        assert abs(r["n_tokens"] - want) <= 0.05 * want, (r["n_tokens"], want)


def test_tied_paths_take_the_longest_last_piece():
    count = token_counts.Counter([("a", -1.0), ("b", -1.0), ("c", -1.0), ("ab", -2.0), ("bc", -2.0), ("▁", -1.0)])
    assert count.viterbi("ab") == 1 and count.viterbi("abc") == 2 and count.viterbi("xxa") == 3 and count.viterbi("éa") == 3


def test_quality_model_separates_held_out_texts(spark, odd, none):
    clean = [(i, ". ".join(prose(1000 + 9 * i + k, 12) for k in range(9)) + ".") for i in range(150)]
    # Spoilt texts overlap in their defects, from which the labellers' reliability is learnt.
    spoilt = lambda i, t: [(t[:120].upper().replace(" ", "!! ") + " ") * 5, t.replace(" ", "### "), " ".join(w for w in t.split()[:20] for _ in range(12))][i % 3]
    junk = [(1000 + i, spoilt(i, t)) for i, t in clean[:60]]
    scored = quality_model.score_quality(spark.createDataFrame(clean + junk, "doc_id long, text string"), most_examples=100).collect()
    right = sum(r["kept"] == (r["doc_id"] < 1000) for r in scored)
    assert len(scored) == 210 and right >= 200
    assert quality_model.score_quality(odd).count() == len(ODD)
    assert quality_model.score_quality(none).count() == 0


def test_pipeline_stages_keep_the_columns(spark, odd, none):
    import corpus_pipeline

    docs = odd.select("doc_id", "text", F.lit("en").alias("lang"), "source", F.length("text").cast("long").alias("n_chars"))
    for start in (docs, docs.limit(0)):
        step = start
        for name, stage in corpus_pipeline.STAGES[:-1]:
            step = stage(spark, step, "")
            assert step.columns == docs.columns, name
        packed = corpus_pipeline.STAGES[-1][1](spark, step, "")
        assert (packed.count() > 0) == (start is docs)
        assert all(len(p["ids"]) == 4 * p["length"] for p in packed.collect())
