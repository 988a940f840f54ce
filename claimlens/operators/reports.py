"""Datasets behind the report pages: star dimensions, the calendar, the command-center
cards, the leakage matrix, the worklists and the cause decomposition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.numeric import ratio
from claimlens.schemas import CAUSES

DOLLARS = "decimal(28,2)"


def dim_payer(denials: DataFrame) -> DataFrame:
    """Payers present in the denial facts (detections are a subset)."""
    return denials.select("payer_id", "payer_name").distinct()


def dim_department(denials: DataFrame) -> DataFrame:
    """Departments present in the denial facts."""
    return denials.select("department_id", "department_name").distinct()


def dim_cause(detected: DataFrame) -> DataFrame:
    """Root causes that occur among the detections."""
    return detected.select("detected_cause").distinct()


def date_dimension(stg_claims: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last service date, with its year,
    quarter, month, day of month, ISO day of week (1 = Monday) and month start."""
    span = stg_claims.agg(F.min("service_date").alias("lo"), F.max("service_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(
        "date",
        F.year("date").cast("long").alias("year"),
        F.quarter("date").cast("long").alias("quarter"),
        F.month("date").cast("long").alias("month"),
        F.dayofmonth("date").cast("long").alias("day_of_month"),
        (((F.dayofweek("date") + 5) % 7) + 1).cast("long").alias("day_of_week"),
        F.trunc("date", "month").alias("month_start"),
    )


def command_center(mart: DataFrame, denials: DataFrame, detected: DataFrame) -> DataFrame:
    """One row of cards: denial rate and first pass yield over all months of the mart,
    and denied and preventable dollars.  One pass over a tagged union of the inputs."""
    m = mart.select(
        F.lit("mart").alias("_src"),
        F.col("denied_claims").cast("long").alias("_denied"),
        F.col("total_claims").cast("long").alias("_total"),
        F.lit(None).cast("decimal(18,2)").alias("_amount"),
    )
    d = denials.select(F.lit("denial").alias("_src"), F.lit(None).cast("long"), F.lit(None).cast("long"), "denied_amount")
    p = detected.select(F.lit("detection").alias("_src"), F.lit(None).cast("long"), F.lit(None).cast("long"), "denied_amount")
    tagged = m.union(d).union(p)
    agg = tagged.agg(
        F.sum("_denied").alias("_denied"),
        F.sum("_total").alias("_total"),
        F.sum(F.when(F.col("_src") == "denial", F.col("_amount"))).cast(DOLLARS).alias("denied_dollars"),
        F.sum(F.when(F.col("_src") == "detection", F.col("_amount"))).cast(DOLLARS).alias("preventable_dollars"),
    )
    rate = ratio("_denied", "_total")
    return agg.select(
        rate.alias("denial_rate"),
        F.coalesce(F.lit(1.0) - rate, F.lit(1.0)).alias("first_pass_yield"),
        "denied_dollars",
        "preventable_dollars",
    )


def leakage_matrix(detected: DataFrame, drill: bool = False) -> DataFrame:
    """Preventable dollars per payer (and department when ``drill``) with one column per
    cause.  The causes are listed, so the pivot needs no extra pass to find them."""
    keys = ["payer_name", "department_name"] if drill else ["payer_name"]
    wide = detected.groupBy(*keys).pivot("detected_cause", list(CAUSES)).agg(F.sum("denied_amount"))
    return wide.select(*keys, *[F.col(c).cast(DOLLARS).alias(c) for c in CAUSES])


# The worklist order: dollars, then claim id, then reason code (NULLs last).  Rows equal
# in all three are identical copies, so the chosen rows are fixed.
def worklist_order() -> list:
    return [F.desc("denied_amount"), F.asc("claim_id"), F.asc_nulls_last("carc_code")]


def worklist(detected: DataFrame, n: int = 100, by: Sequence[str] = ()) -> DataFrame:
    """The top ``n`` flagged claims by denied dollars, overall or within each ``by``
    group.  Per group, ``row_number() <= n`` lets Spark keep only the top rows of each
    group in every partition before the shuffle, so a payer holding a third of the rows
    sends at most ``n`` rows per partition."""
    by = list(by)
    if not by:
        return detected.orderBy(*worklist_order()).limit(n)
    w = Window.partitionBy(*by).orderBy(*worklist_order())
    return detected.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def cause_decomposition(detected: DataFrame) -> DataFrame:
    """Preventable claims and dollars at four levels: total (0), cause (1), cause and
    payer (2), cause, payer and department (3).  Columns above the level are NULL."""
    keys = ["detected_cause", "payer_name", "department_name"]
    cells = detected.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("denied_amount").cast(DOLLARS).alias("dollars"))
    # An empty cell keeps the total in place when there are no detections.
    empty = detected.sparkSession.range(1).select(*[F.lit(None).cast("string").alias(k) for k in keys], F.lit(0).cast("long").alias("n"), F.lit(None).cast(DOLLARS).alias("dollars"))
    rolled = cells.unionByName(empty).rollup(*keys).agg(
        F.grouping_id().alias("_gid"),
        F.sum("n").alias("preventable_claims"),
        F.sum("dollars").cast(DOLLARS).alias("preventable_dollars"),
    )
    level = F.when(F.col("_gid") == 7, 0).when(F.col("_gid") == 3, 1).when(F.col("_gid") == 1, 2).otherwise(3)
    real = rolled.where((F.col("_gid") == 7) | (F.col("preventable_claims") > 0))
    return real.select(level.cast("long").alias("level"), *keys, "preventable_claims", "preventable_dollars")
