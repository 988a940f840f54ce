"""URL filtering: a list of rules, and boosted trees on lexical features for the rest.

A rule names a host and the start of a path.  URLs that no rule fits are judged by
gradient-boosted trees, which learn from labelled URLs what unwanted ones look like: their
length, depth, digits, entropy and parameters, and how the labelled URLs of the same host
suffixes were judged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.plans.workspace import WorkTables

ALLOW, BLOCK = "allow", "block"
# Labelled URLs that the trees are fitted on at most.
MOST_EXAMPLES = 20_000


def _rest(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))


def url_host(url: Column) -> Column:
    """The host with A-Z in lower case; empty for a null URL or one without ``://``."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The path, from behind the host up to the query or fragment."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule that fits, or null.  A rule like ``example.com/en/``
    fits that host and its subdomains where the path starts with the rule's."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1].index("/"))):
        name, start = rule[: rule.index("/")], rule[rule.index("/") :]
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(start))
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _entropy(url: Column) -> Column:
    """Bits per character, from how often each character occurs."""
    length = F.length(url)
    share = lambda c: (length - F.length(F.replace(url, c, F.lit("")))) / length
    return F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, c: total - F.when(c != "", share(c) * F.log2(share(c))).otherwise(0.0))


LEXICAL = ("length", "host_length", "host_depth", "path_depth", "digit_ratio", "hyphens", "entropy", "parameters")


def lexical_features(url: Column, host: Column, path: Column) -> list[Column]:
    """The features that the URL's own characters give, in the order of ``LEXICAL``."""
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern))
    values = [
        F.length(url),
        F.length(host),
        count(host, r"\."),
        count(path, "/[^/]"),
        F.when(F.length(url) > 0, count(url, "[0-9]") / F.length(url)).otherwise(0),
        count(host, "-"),
        F.when(F.length(url) > 0, _entropy(url)).otherwise(0),
        F.when(F.contains(url, F.lit("?")), count(url, "[?&][^&#]+")).otherwise(0),
    ]
    return [v.cast("double").alias(name) for v, name in zip(values, LEXICAL, strict=True)]


SUFFIXES = {"top": 1, "site": 2}  # com, example.com


def _described(urls: DataFrame) -> DataFrame:
    """``urls`` with their lexical features and host suffixes."""
    url = F.coalesce("url", F.lit(""))
    suffixes = [F.substring_index("host", ".", -parts).alias(name) for name, parts in SUFFIXES.items()]
    return urls.select("*", *lexical_features(url, F.col("host"), F.col("path")), *suffixes)


def _suffix_table(labelled: DataFrame, name: str) -> DataFrame:
    """Per suffix, how many labelled URLs it has and the smoothed share of unwanted ones."""
    counted = labelled.groupBy(name).agg(F.count("*").alias("n"), F.sum("label").alias("bad"))
    return counted.select(name, F.log2(F.col("n") + 1).alias(f"{name}_known"), ((F.col("bad") + 1) / (F.col("n") + 2)).alias(f"{name}_bad"))


def _with_suffixes(described: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    for name, table in tables.items():
        described = described.join(table, name, "left")
    return described.fillna({f"{name}_known": 0.0 for name in tables} | {f"{name}_bad": 0.5 for name in tables})


def train_url_trees(labelled: DataFrame, work: WorkTables, trees: int = 12, depth: int = 4, seed: int = 7):
    """A function that adds ``bad``, the probability that a URL is unwanted, to rows with url,
    host and path.

    ``labelled`` has these columns and ``label``, 1 for unwanted URLs.  Suffix statistics
    count every other labelled URL, chosen by hash, and the trees learn from at most
    ``MOST_EXAMPLES`` of the rest, those with the smallest hashes, so the trees see how far
    the statistics can be trusted.  With labels of one kind only every URL gets that label,
    and without labels 0.
    """
    labelled = work.keep(_described(labelled.select("url", "host", "path", F.col("label").cast("double").alias("label"))).withColumn("draw", F.xxhash64("url", F.lit(seed))), "labelled")
    half = F.col("draw") % 2 == 0
    tables = {name: work.keep(_suffix_table(labelled.where(half), name), f"suffix-{name}") for name in SUFFIXES}
    examples = labelled.where(~half).orderBy("draw", "url").limit(MOST_EXAMPLES)
    columns = [*LEXICAL, *[f"{name}_{kind}" for name in SUFFIXES for kind in ("known", "bad")]]
    vectors = VectorAssembler(inputCols=columns, outputCol="features")
    examples = work.keep(_with_suffixes(examples, tables), "examples")
    low, high = labelled.agg(F.min("label"), F.max("label")).first()
    if examples.agg(F.count_distinct("label")).first()[0] < 2:
        return lambda urls: urls.withColumn("bad", F.lit(float(high or 0) if low == high else 0.5))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed).fit(vectors.transform(examples).select("features", "label"))

    def score(urls: DataFrame) -> DataFrame:
        judged = model.transform(vectors.transform(_with_suffixes(_described(urls), tables)))
        return judged.select(*urls.columns, F.element_at(vector_to_array("probability"), 2).alias("bad"))

    return score


def filter_urls(pages: DataFrame, work: WorkTables, rules: Sequence[tuple[str, str]], labelled: DataFrame | None = None, limit: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad), one row per row of ``pages``.

    The longest rule that fits decides; other URLs are blocked when the trees find them
    unwanted with a probability above ``limit``.  The trees learn from ``labelled`` (url,
    label), or from the URLs that the rules decide.  A null URL is judged as an empty one.
    Repeated rows and null ids are kept, other columns ignored; an empty table gives no rows.
    """
    part = lambda df, *more: df.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), *more)
    ruled = part(pages, "page_id").withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = work.keep(ruled.select("page_id", "url", "host", "path", "found.rule", "found.verdict"), "ruled")
    if labelled is None:
        labelled = ruled.where("rule is not null").withColumn("label", (F.col("verdict") == BLOCK).cast("int"))
    else:
        labelled = part(labelled, "label")
    judged = train_url_trees(labelled, work)(ruled)
    verdict = F.coalesce("verdict", F.when(F.col("bad") > limit, BLOCK).otherwise(ALLOW))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "bad")
