"""URL rules against a plain version, and the trees on held-out URLs.  All URLs are made up."""

from __future__ import annotations

import random
import re

from claimlens.llm import url_filter
from claimlens.plans.workspace import WorkTables

RULES = [("allow", "com/"), ("block", "shop.com/en/"), ("allow", "www.shop.com/en/"), ("block", "net/fr/")]


def plain(url: str | None) -> tuple:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = []
    for verdict, rule in RULES:
        name, start = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules(spark):
    hosts = ["shop.com", "WWW.Shop.com", "a.www.shop.com", "workshop.com", "x.net", "net", "com", "É.org", "", "user@x.net:80"]
    ends = ["", "/", "/en/1?a=/fr/", "/fr/", "/en", "?q=://x.com/", "#/en/", "/EN/x\ny"]
    urls = [f"{start}{h}{e}" for start in ("http://", "://", "") for h in hosts for e in ends] + [None, "", "http://shop.com/en/ http://b.net/fr/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    got = url_filter.filter_urls(pages, WorkTables(spark, "test"), RULES).collect()
    assert len(got) == 2 * len(urls)
    for row in got:
        host, path, rule, verdict = plain(urls[row["page_id"]])
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] in ("allow", "block") if verdict is None else row["verdict"] == verdict


def made_up(draw: random.Random, bad: bool) -> str:
    """Unwanted URLs tend to have digits, hyphens and parameters, and some sites have more."""
    word = lambda n: "".join(draw.choices("aeioulmnrst", k=n))
    odd = lambda p: draw.random() < (p if bad else 1 - p)
    host = f"{word(5)}-{word(4)}-{draw.randint(10, 999)}" if odd(0.85) else word(7)
    path = f"{draw.getrandbits(50):x}/{draw.getrandbits(60)}" if odd(0.85) else f"{word(6)}/{word(5)}"
    query = "?" + "&".join(f"{word(2)}={draw.randint(1, 10**6)}" for _ in range(4)) if odd(0.8) else ""
    return f"https://{host}.{'top' if odd(0.7) else 'org'}/{path}{query}"


def test_trees_on_held_out_urls(spark):
    draw = random.Random(5)
    rows = [(i, made_up(draw, i % 2 == 1), i % 2) for i in range(4000)]
    labelled = spark.createDataFrame(rows[:3000], "page_id long, url string, label int")
    pages = spark.createDataFrame(rows[3000:], "page_id long, url string, label int")
    got = url_filter.filter_urls(pages, WorkTables(spark, "test"), [], labelled).collect()
    right = sum((r["verdict"] == "block") == (r["page_id"] % 2 == 1) for r in got)
    assert right > 920


def test_few_or_no_labels(spark):
    schema = "page_id long, url string"
    rows = [(1, "http://a.org/x"), (None, None), (2, "http://b.com/")]
    pages = spark.createDataFrame(rows, schema)
    for rules, expected in ([], "allow"), ([("block", "com/")], "block"), ([("allow", "com/")], "allow"):
        got = url_filter.filter_urls(pages, WorkTables(spark, "test"), rules).collect()
        assert [r["verdict"] for r in got] == [expected] * 3
    assert url_filter.filter_urls(spark.createDataFrame([], schema), WorkTables(spark, "test"), RULES).count() == 0
