"""One job per operator, each a function of (spark, folder) over the folder's tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import fingerprints, licenses, line_dedup, merkle, mixing, packing, passages, quality_model, quality_rules, similar, token_counts, url_filter, whitening
from claimlens.plans.workspace import WorkTables


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A file in the folder of public vocabularies that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into power-of-two sequences, with a checksum for the ids."""
    return packed_pieces(_table(spark, folder, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The packed pieces with their token ids."""
    return packing.pack_documents(docs, "file://" + vocabulary("byte_bpe_50k.tiktoken"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return quality_rules.quality_rules(docs).drop("text", "source")


def mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture by source weights takes from every document."""
    return mixing.mixture_sizes(_table(spark, folder, "documents"))


def drop_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_site_lines(docs)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles."""
    return similar.similar_groups(_table(spark, folder, "documents"), size=4, percent=85)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their likeness."""
    return fingerprints.fingerprints(_table(spark, folder, "documents"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.license_scan(_table(spark, folder, "documents"))


def drop_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the long passages that an earlier one has."""
    return passages.drop_repeated_passages(_table(spark, folder, "documents"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    return quality_model.score_quality(_table(spark, folder, "documents"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram model with a public vocabulary's pieces."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), "file://" + vocabulary("piece_bpe_32k.model"))


def verify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A hash manifest of all documents, one tree per language, and a check of it that finds
    documents whose text was put in lower case.  A third of them, by their id, was."""
    docs = _table(spark, folder, "documents")
    record = lambda text: merkle.record_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("tree"), record(F.col("text")).alias("digest"), F.when(changed, record(lower)).alias("changed"))
    work = WorkTables(spark, "manifest")
    manifest = merkle.merkle_manifest(leaves.select("tree", "id", "digest", F.coalesce("changed", "digest").alias("now")), work)
    checked = merkle.fold_records(manifest).select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", F.col("proof").alias("proof_sha256"), F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified")
    )
    return work.result(checked)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of all embeddings, whose entries are put on a grid
    of 1/1024 so that sums over them are exact."""
    finite = "embedding is not null and not exists(embedding, c -> c is null or isnan(c) or abs(c) = float('inf'))"
    vectors = _table(spark, folder, "embeddings").where(finite)
    vectors = vectors.selectExpr("vec_id", "transform(embedding, c -> floor(1024 * double(c)) + 100000) as x")
    work = WorkTables(spark, "whitening")
    return work.result(whitening.whiten(vectors, work).withColumn("deviation", F.col("deviation").try_cast("long")))


# URLs that are known to be wanted or not; the longest entry that fits a URL counts.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to fetch each page, by ``URL_RULES`` or by trees learnt from what they decide."""
    work = WorkTables(spark, "urls")
    return work.result(url_filter.filter_urls(_table(spark, folder, "pages"), work, URL_RULES))
