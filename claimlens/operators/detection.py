"""Root-cause detection over the denial facts.

Each denial gets the first cause whose rule holds, in fixed precedence, as one CASE
expression; no rule reads the labels.  The only join is the repeat-submission flag: a
left join of the denials to the distinct ``duplicate_claims`` ids on ``claim_id``.  Both
sides grow with the data, so the join method is left to the planner and AQE.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.numeric import count_if, zero_money
from claimlens.functions.rules import DEFAULT_RULES, Rule, first_cause, holds, reason_map, rule_by_name
from claimlens.operators.staging import DENIAL_COLUMNS, mark_valid_pairs
from claimlens.sources.feeds import Dimensions

DETECTED_COLUMNS = (
    "claim_id",
    "patient_id",
    "payer_id",
    "payer_name",
    "department_id",
    "department_name",
    "cpt_code",
    "icd10_code",
    "carc_code",
    "carc_desc",
    "service_date",
    "submission_date",
    "denied_amount",
    "detected_cause",
)

RULE_HIT_COLUMNS = ("claim_id", "payer_id", "department_id", "cpt_code", "service_date", "carc_code", "denied_amount")


def mark_repeats(denials: DataFrame, repeat_ids: DataFrame) -> DataFrame:
    """The denials with ``is_repeat``: the claim is listed in ``repeat_ids``."""
    marker = repeat_ids.select(F.col("claim_id").alias("_repeat_id"), F.lit(True).alias("_repeat"))
    # The same match as a plain equality, written null-safe so that Spark infers no NOT
    # NULL filter for the repeat ids: such a filter reaches only one of their two
    # per-claim branches, and the branches would then be computed twice instead of once.
    key = denials["claim_id"]
    joined = denials.join(marker, key.isNotNull() & key.eqNullSafe(marker["_repeat_id"]), "left")
    return joined.withColumn("is_repeat", F.col("_repeat").isNotNull()).drop("_repeat", "_repeat_id")


def classify(denials: DataFrame, repeat_ids: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Every denial with ``is_repeat`` and ``detected_cause`` (NULL when no rule holds)."""
    return mark_repeats(denials, repeat_ids).withColumn("detected_cause", first_cause(rules))


def detect_leakage(denials: DataFrame, repeat_ids: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """The denials that some rule explains, each with its first cause; repeated rows are
    kept.  ``repeat_ids`` is the output of ``duplicate_claims``."""
    return classify(denials, repeat_ids, rules).where(F.col("detected_cause").isNotNull()).select(*DETECTED_COLUMNS)


def unclassified_denials(
    denials: DataFrame, repeat_ids: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """The denials of claims that no rule explains on any of their denials: the worklist
    for new rules, and the remainder behind the rule-coverage metric.  Same columns as the
    denial facts and those named in ``keep``, repeated rows kept; a claim is here or among
    the detections, never both (an anti join on ``claim_id``)."""
    explained = detect_leakage(denials, repeat_ids, rules).select("claim_id")
    return denials.join(explained, "claim_id", "left_anti").select(*DENIAL_COLUMNS, *keep)


AT_RISK_COLUMNS = (
    "claim_id",
    "patient_id",
    "payer_id",
    "payer_name",
    "department_id",
    "department_name",
    "cpt_code",
    "icd10_code",
    "service_date",
    "submission_date",
    "billed_amount",
    "expected_cause",
)


def claims_at_risk(
    stg_claims: DataFrame, remits: DataFrame, repeat_ids: DataFrame, dims: Dimensions, rules: tuple[Rule, ...] = DEFAULT_RULES
) -> DataFrame:
    """The staged claims without any remit yet that already break a rule, each with the first
    such cause as ``expected_cause``; repeated rows are kept.  There is no reason code before
    the payer answers, so only what the claim itself shows counts."""
    unanswered = stg_claims.join(remits.select("claim_id"), "claim_id", "left_anti")
    marked = mark_valid_pairs(unanswered, dims).withColumn("carc_code", F.lit(None).cast("string"))
    expected = classify(marked, repeat_ids, rules).withColumnRenamed("detected_cause", "expected_cause")
    return expected.where(F.col("expected_cause").isNotNull()).select(*AT_RISK_COLUMNS)


def explain_causes(detected: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """The detections with ``cause_reason``, the one-sentence reason of their rule."""
    return detected.withColumn("cause_reason", reason_map(rules)[F.col("detected_cause")])


def rule_hits(denials: DataFrame, repeat_ids: DataFrame, name: str, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """The denials on which one rule holds, whatever the other rules say."""
    rule = rule_by_name(name, rules)
    marked = mark_repeats(denials, repeat_ids) if rule.reads_repeats else denials
    return marked.where(holds(rule.condition())).select(*RULE_HIT_COLUMNS)


def rule_overlap(denials: DataFrame, repeat_ids: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """For every unordered pair of rules (a rule with itself included), the denials on
    which both hold and their dollars, in one pass over the denials."""
    marked = mark_repeats(denials, repeat_ids).select(
        "denied_amount", *[holds(r.condition()).alias(f"_f{i}") for i, r in enumerate(rules)]
    )
    pairs = [(i, j) for i in range(len(rules)) for j in range(i, len(rules))]
    aggs = []
    for i, j in pairs:
        both = F.col(f"_f{i}") & F.col(f"_f{j}")
        aggs += [count_if(both).alias(f"n_{i}_{j}"), zero_money(F.sum(F.when(both, F.col("denied_amount")))).alias(f"d_{i}_{j}")]
    totals = marked.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(rules[i].name).alias("rule_a"),
                F.lit(rules[j].name).alias("rule_b"),
                F.col(f"n_{i}_{j}").alias("denials"),
                F.col(f"d_{i}_{j}").alias("denied_dollars"),
            )
            for i, j in pairs
        ]
    )
    return totals.select(F.inline(rows))
