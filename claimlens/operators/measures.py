"""Report measures: denial measures over the facts and KPI measures over the mart.

The facts have different grains, so each is totalled on its own and only the totals are
matched: never the rows, which would multiply dollars when a claim has several remits.
Single-row measures over two facts are computed in one pass over a tagged union of
both, so no cross join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.numeric import ratio

DOLLARS = "decimal(28,2)"


def _tagged(denials: DataFrame, detected: DataFrame, by: Sequence[str]) -> DataFrame:
    d = denials.select(*by, F.lit("denial").alias("_src"), "denied_amount")
    p = detected.select(*by, F.lit("detection").alias("_src"), "denied_amount")
    return d.unionByName(p)


def _measure_aggs() -> list:
    is_d = F.col("_src") == "denial"
    is_p = F.col("_src") == "detection"
    return [
        F.sum(F.when(is_d, F.col("denied_amount"))).cast(DOLLARS).alias("denied_dollars"),
        F.count(F.when(is_d, F.lit(1))).alias("denied_claims"),
        F.sum(F.when(is_p, F.col("denied_amount"))).cast(DOLLARS).alias("preventable_dollars"),
        F.count(F.when(is_p, F.lit(1))).alias("preventable_claims"),
    ]


def denial_measures(denials: DataFrame, detected: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Denied and preventable dollars and claims and the preventable share of denied
    dollars, overall or per ``by`` columns of the denials (a NULL value its own group)."""
    by = list(by)
    if not by:
        agg = _tagged(denials, detected, []).agg(*_measure_aggs())
        return agg.select(
            "denied_dollars",
            "denied_claims",
            "preventable_dollars",
            "preventable_claims",
            ratio("preventable_dollars", "denied_dollars").alias("preventable_share"),
        )
    denied = denials.groupBy(*by).agg(
        F.sum("denied_amount").cast(DOLLARS).alias("denied_dollars"), F.count(F.lit(1)).alias("denied_claims")
    )
    prevented = detected.groupBy(*by).agg(
        F.sum("denied_amount").cast(DOLLARS).alias("preventable_dollars"),
        F.count(F.lit(1)).alias("preventable_claims"),
    )
    prevented = prevented.select(*[F.col(c).alias(f"_p_{c}") for c in by], "preventable_dollars", "preventable_claims")
    cond = [denied[c].eqNullSafe(prevented[f"_p_{c}"]) for c in by]
    joined = denied.join(prevented, cond, "left")
    return joined.select(
        *by,
        "denied_dollars",
        "denied_claims",
        "preventable_dollars",
        F.coalesce("preventable_claims", F.lit(0)).cast("long").alias("preventable_claims"),
        ratio("preventable_dollars", "denied_dollars").alias("preventable_share"),
    )


def kpi_measures(mart: DataFrame, by: Sequence = ()) -> DataFrame:
    """Denial rate (total denied over total claims, not a mean of monthly rates), first
    pass yield, billed, paid and denied dollars and the net collection proxy, over the
    monthly mart, overall or per ``by`` expressions of its columns."""
    by = list(by)
    grouped = mart.groupBy(*by) if by else mart
    agg = grouped.agg(
        F.sum("denied_claims").alias("_denied"),
        F.sum("total_claims").alias("_total"),
        F.sum("billed_dollars").cast(DOLLARS).alias("billed_dollars"),
        F.sum("paid_dollars").cast(DOLLARS).alias("paid_dollars"),
        F.sum("denied_dollars").cast(DOLLARS).alias("denied_dollars"),
    )
    rate = ratio("_denied", "_total")
    return agg.select(
        *[F.col(k) for k in agg.columns[: len(by)]],
        rate.alias("denial_rate"),
        F.coalesce(F.lit(1.0) - rate, F.lit(1.0)).alias("first_pass_yield"),
        "billed_dollars",
        "paid_dollars",
        "denied_dollars",
        ratio(F.col("paid_dollars"), F.col("billed_dollars") - F.col("denied_dollars")).alias("net_collection_proxy"),
    )


def kpi_measures_by_quarter(mart: DataFrame) -> DataFrame:
    """The KPI measures per calendar quarter of service."""
    return kpi_measures(mart, [F.trunc("service_month", "quarter").alias("quarter_start")])


def preventable_share_by_cause(detected: DataFrame, denials: DataFrame) -> DataFrame:
    """Preventable claims and dollars per cause, and their share of all denied dollars
    (denials carry no cause, so the denominator is every denial)."""
    d = denials.select(F.lit(None).cast("string").alias("detected_cause"), F.lit(False).alias("_p"), "denied_amount")
    p = detected.select("detected_cause", F.lit(True).alias("_p"), "denied_amount")
    cells = d.unionByName(p).groupBy("_p", "detected_cause").agg(
        F.count(F.lit(1)).alias("preventable_claims"), F.sum("denied_amount").cast(DOLLARS).alias("preventable_dollars")
    )
    # At most seven aggregated cells: the window moves them to one partition on purpose.
    everything = Window.partitionBy()
    total = F.max(F.when(~F.col("_p"), F.col("preventable_dollars"))).over(everything)
    return (
        cells.withColumn("_total", total)
        .where(F.col("_p"))
        .select(
            "detected_cause",
            "preventable_claims",
            "preventable_dollars",
            ratio("preventable_dollars", "_total").alias("preventable_share"),
        )
    )


def top_leakage_pattern(detected: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The payer and cause with the most preventable dollars as ``"<payer> / <cause>"``,
    overall (one row, NULL when there are no detections) or per ``by`` group.  Tied
    leaders are all kept, sorted by code point and joined with no separator."""
    by = list(by)
    cells = detected.groupBy(*by, "payer_name", "detected_cause").agg(F.sum("denied_amount").alias("_dollars"))
    # Ranks the aggregated payer x cause cells, a few hundred per group at most.
    ranked = cells.withColumn("_rank", F.rank().over(Window.partitionBy(*by).orderBy(F.desc("_dollars"))))
    label = F.concat(F.col("payer_name"), F.lit(" / "), F.col("detected_cause"))
    leaders = ranked.where(F.col("_rank") == 1).withColumn("_label", label)
    grouped = leaders.groupBy(*by) if by else leaders
    return grouped.agg(
        F.when(F.count(F.lit(1)) > 0, F.array_join(F.array_sort(F.collect_list("_label")), "")).alias("top_leakage_pattern")
    )
