"""Backtest scoring of the detections against held-out fault labels.

Truth rows are preventable labels paired with the denials of their claim; detection rows
are the detections.  They align on ``claim_id``, each matching pair being one aligned
row.  Rather than materializing those pairs, each side is first totalled per claim (and
the detections per claim and cause), so the full outer join sees at most one truth row
and six detection cells per claim, and every count is a product of the two sides'
per-claim totals.  A claim with many remits therefore costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.numeric import round_ratio

DOLLARS = "decimal(28,2)"

# The payer reason code a denial of each fault class usually carries.
USUAL_CARC = {
    "duplicate_claim": "18",
    "coverage_termed": "27",
    "timely_filing": "29",
    "missing_auth": "197",
    "invalid_dx_pair": "11",
    "missing_modifier": "4",
}


def _truth_per_claim(labels: DataFrame, denials: DataFrame) -> DataFrame:
    per_claim = denials.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("t_rows"), F.sum("denied_amount").alias("t_dollars")
    )
    preventable = labels.where(F.col("is_preventable") == F.lit(True)).select("claim_id", "injected_error")
    return preventable.join(per_claim, "claim_id", "inner")


def aligned_cells(labels: DataFrame, denials: DataFrame, detected: DataFrame) -> DataFrame:
    """Per claim and detected cause: the truth side's rows, dollars and injected error and
    the detection side's rows.  A missing side has NULL rows."""
    truth = _truth_per_claim(labels, denials)
    cells = detected.groupBy("claim_id", "detected_cause").agg(F.count(F.lit(1)).alias("d_rows"))
    return truth.join(cells, "claim_id", "full")


def confusion_counts(labels: DataFrame, denials: DataFrame, detected: DataFrame) -> DataFrame:
    """One row of raw confusion counts: true and false positives, false negatives, right
    causes, and the truth dollars caught and in total; zeros when empty."""
    a = aligned_cells(labels, denials, detected)
    both = F.col("t_rows").isNotNull() & F.col("d_rows").isNotNull()
    pairs = F.col("t_rows") * F.col("d_rows")
    zero = F.lit(0).cast("long")
    money0 = F.lit(0).cast(DOLLARS)
    return a.agg(
        F.coalesce(F.sum(F.when(both, pairs)), zero).cast("long").alias("true_positives"),
        F.coalesce(F.sum(F.when(F.col("t_rows").isNull(), F.col("d_rows"))), zero).cast("long").alias("false_positives"),
        F.coalesce(F.sum(F.when(F.col("d_rows").isNull(), F.col("t_rows"))), zero).cast("long").alias("false_negatives"),
        F.coalesce(F.sum(F.when(both & (F.col("injected_error") == F.col("detected_cause")), pairs)), zero)
        .cast("long")
        .alias("cause_correct"),
        F.coalesce(F.sum(F.when(both, F.col("t_dollars") * F.col("d_rows"))), money0).cast(DOLLARS).alias("tp_dollars"),
        F.coalesce(
            F.sum(F.when(F.col("t_rows").isNotNull(), F.col("t_dollars") * F.coalesce(F.col("d_rows"), F.lit(1)))), money0
        )
        .cast(DOLLARS)
        .alias("truth_dollars"),
    )


def scorecard(counts: DataFrame) -> DataFrame:
    """Precision, recall, F1, cause accuracy and dollar recall from the confusion counts,
    each rounded half away from zero to 4 places and 0.0 on a zero denominator."""
    tp, fp, fn = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")

    def cents(c: str):
        return (F.col(c) * 100).cast("decimal(38,0)")

    return counts.select(
        "true_positives",
        "false_positives",
        "false_negatives",
        round_ratio(tp, tp + fp, 4, 0.0).alias("precision"),
        round_ratio(tp, tp + fn, 4, 0.0).alias("recall"),
        round_ratio(tp * 2, tp * 2 + fp + fn, 4, 0.0).alias("f1"),
        round_ratio(F.col("cause_correct"), tp, 4, 0.0).alias("cause_accuracy"),
        round_ratio(cents("tp_dollars"), cents("truth_dollars"), 4, 0.0).alias("dollar_recall"),
    )


def detection_scoring(labels: DataFrame, denials: DataFrame, detected: DataFrame) -> DataFrame:
    """The one-row scorecard of the detections against the labels."""
    return scorecard(confusion_counts(labels, denials, detected))


def cause_confusion(labels: DataFrame, denials: DataFrame, detected: DataFrame) -> DataFrame:
    """Aligned rows per (injected_error, detected_cause); a NULL error marks false
    positives and a NULL cause false negatives."""
    a = aligned_cells(labels, denials, detected)
    rows = F.coalesce(F.col("t_rows"), F.lit(1)) * F.coalesce(F.col("d_rows"), F.lit(1))
    return a.groupBy("injected_error", "detected_cause").agg(F.sum(rows).cast("long").alias("claims"))


def reason_code_mismatch(remits: DataFrame, labels: DataFrame) -> DataFrame:
    """Share of preventable denials whose reason code is not their class's usual one."""
    usual = F.create_map(*[x for k, v in USUAL_CARC.items() for x in (F.lit(k), F.lit(v))])
    # Each side is counted per claim and value first; a label and denial pair counts as
    # the product of the two counts, so repeated claim ids never multiply rows.
    preventable = (
        labels.where(F.col("is_preventable") == F.lit(True))
        .groupBy("claim_id", "injected_error")
        .agg(F.count(F.lit(1)).alias("_labels"))
    )
    denied = (
        remits.where(F.col("denial_flag") == F.lit(True)).groupBy("claim_id", "carc_code").agg(F.count(F.lit(1)).alias("_denials"))
    )
    pairs = preventable.join(denied, "claim_id", "inner").withColumn("_pairs", F.col("_labels") * F.col("_denials"))
    mismatch = F.coalesce(F.col("carc_code") != usual[F.col("injected_error")], F.lit(True))
    agg = pairs.agg(
        F.coalesce(F.sum("_pairs"), F.lit(0)).cast("long").alias("preventable_denials"),
        F.coalesce(F.sum(F.when(mismatch, F.col("_pairs")).otherwise(0)), F.lit(0)).cast("long").alias("mismatched"),
    )
    return agg.select(
        "preventable_denials", "mismatched", round_ratio("mismatched", "preventable_denials", 4, 0.0).alias("mismatch_share")
    )
