"""Which lines of a site are boilerplate.  The pages are made up."""

from __future__ import annotations

import random

import pytest

from claimlens.llm import line_dedup, quality_rules

SCHEMA = "doc_id long, text string, source string, frequent string, site_key string, cut string"


def prose(draw: random.Random, words: int) -> str:
    return " ".join(f"w{draw.randrange(10**7)}" for _ in range(words))


def frame(spark, texts: list[str]):
    return spark.createDataFrame([(i, t, "a", "f", "s", "c") for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("lines", [1, 6])
@pytest.mark.parametrize("operator", [quality_rules.quality_rules, line_dedup.drop_site_lines])
def test_a_menu_goes_even_where_it_is_most_of_the_page(spark, operator, lines):
    draw = random.Random(1)
    menu = "\n".join(prose(draw, 120 // lines) for _ in range(lines))
    own = [prose(draw, 20) for _ in range(30)]
    got = operator(frame(spark, [f"{menu}\n{o}" for o in own])).collect()
    assert {r["doc_id"]: r["text"] for r in got} == dict(enumerate(own))
    assert {(r["frequent"], r["site_key"], r["cut"]) for r in got} == {("f", "s", "c")}


@pytest.mark.parametrize("operator", [quality_rules.quality_rules, line_dedup.drop_site_lines])
def test_a_heading_on_a_few_pages_stays(spark, operator):
    draw = random.Random(2)
    texts = [("Summary\n" if i < 3 else "") + prose(draw, 60) for i in range(30)]
    assert {r["doc_id"]: r["text"] for r in operator(frame(spark, texts)).collect()} == dict(enumerate(texts))


@pytest.mark.parametrize("operator", [quality_rules.quality_rules, line_dedup.drop_site_lines])
def test_near_copies_keep_their_lines(spark, operator):
    draw = random.Random(3)
    page = [[f"w{draw.randrange(10**7)}" for _ in range(14)] for _ in range(10)]
    texts = []
    for _ in range(800):
        lines = [list(line) for line in page]
        for _ in range(draw.randint(0, 4)):
            draw.choice(lines)[draw.randrange(14)] = f"x{draw.randrange(10**9)}"
        texts.append("\n".join(" ".join(line) for line in lines))
    texts += [f"Home About Contact\n{prose(draw, 50)}" for _ in range(200)]
    got = {r["doc_id"]: r["text"] for r in operator(frame(spark, texts)).collect()}
    assert got == {i: t.removeprefix("Home About Contact\n") for i, t in enumerate(texts)}


def test_documents_that_lose_most_of_their_words_are_rejected(spark):
    draw = random.Random(4)
    menu = prose(draw, 60)
    texts = [f"{menu}\n{prose(draw, 80)}" for _ in range(20)] + [f"{menu}\n{prose(draw, 50)}", menu, f"{prose(draw, 50)} #*$ a|b\n \nx\nX\nx\n"]
    got = {r["doc_id"]: r for r in quality_rules.quality_rules(frame(spark, texts)).collect()}
    assert [i for i, r in got.items() if not r["kept"]] == [20, 21]
    assert got[20]["n_frequent_words"] == 60 and got[20]["n_words"] == 110
    assert (got[22]["n_symbols"], got[22]["n_dup_lines"]) == (4, 1)
