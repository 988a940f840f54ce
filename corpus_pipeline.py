"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes (spark, docs, folder) and returns a
frame that is written as Parquet and read back as the next stage's ``docs``; all but the
last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import jobs
from claimlens.llm.line_dedup import drop_site_lines
from claimlens.llm.mixing import mixed_documents
from claimlens.llm.quality_rules import quality_rules
from claimlens.llm.similar import similar_groups, sized
from claimlens.plans.workspace import WorkTables, temporary_tables


def _recounted(docs: DataFrame) -> DataFrame:
    """n_chars after a change of the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their host repeats."""
    return _recounted(quality_rules(docs).where("kept").select(*docs.columns))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats; emptied ones go."""
    return _recounted(drop_site_lines(docs).where("text <> ''").select(*docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.  Documents without
    an id stay, and rows that share an id stay or go together."""
    groups = similar_groups(docs, size=5, percent=80)
    first = F.max(F.col("doc_id") == F.col("component_id"))
    others = groups.groupBy("doc_id").agg(first.alias("first")).where("not first").select("doc_id")
    return docs.join(sized(others), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the proportions of their sources' weights."""
    return _recounted(mixed_documents(docs, written=False))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of power-of-two lengths, with their token ids."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_boilerplate),
    ("near duplicates", keep_one_of_similar),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    work = WorkTables(spark, "pipeline")
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES[:-1]:
        with temporary_tables():
            docs = work.keep(stage(spark, docs, folder), name.replace(" ", "-"))
        if before is not None:
            work.release(before)
        before = docs
    return work.result(STAGES[-1][1](spark, docs, folder))
