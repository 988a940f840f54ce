"""The six preventable root-cause rules as boolean Column expressions over a denial row.

Each condition reads only the denial's own columns plus ``is_repeat`` (whether the claim
is a repeat submission, see ``duplicate_claims``).  A condition on a NULL value is NULL,
which ``F.when`` treats as not holding, so such a denial falls through to the next rule.
Only NULL is missing: an empty modifier or authorization number counts as present.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The payer's reason code that by itself marks a duplicate submission.
DUPLICATE_CARC = "18"


@dataclass(frozen=True)
class Rule:
    """A named root cause, the sentence that explains it, its condition, and whether the
    condition reads ``is_repeat``."""

    name: str
    reason: str
    condition: Callable[[], Column]
    reads_repeats: bool = False


def duplicate_claim() -> Column:
    return F.col("is_repeat") | (F.col("carc_code") == F.lit(DUPLICATE_CARC))


def coverage_termed() -> Column:
    return F.col("service_date") > F.col("coverage_end_date")


def timely_filing() -> Column:
    return F.col("submission_lag_days") > F.col("filing_limit_days")


def missing_auth() -> Column:
    return F.col("auth_required") & F.col("auth_number").isNull()


def invalid_dx_pair() -> Column:
    return ~F.col("dx_pair_valid")


def missing_modifier() -> Column:
    return F.col("modifier_required") & F.col("modifier").isNull()


# The rules in precedence order (first match wins), each with its one-sentence reason.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule(
        "duplicate_claim",
        "Attribute-identical to another claim for the same patient, payer, procedure and service date, or payer says duplicate (CARC 18)",
        duplicate_claim,
        reads_repeats=True,
    ),
    Rule("coverage_termed", "Service date after the member coverage end date", coverage_termed),
    Rule("timely_filing", "Submission lag exceeds the payer filing limit", timely_filing),
    Rule("missing_auth", "Auth-required department with no authorization number", missing_auth),
    Rule("invalid_dx_pair", "Diagnosis outside the valid set for the procedure", invalid_dx_pair),
    Rule("missing_modifier", "Modifier-required procedure billed without a modifier", missing_modifier),
)


def first_cause(rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """The name of the first rule that holds, or NULL: one CASE expression."""
    expr = None
    for rule in rules:
        expr = F.when(rule.condition(), F.lit(rule.name)) if expr is None else expr.when(rule.condition(), F.lit(rule.name))
    return expr


def holds(condition: Column) -> Column:
    """``condition`` as a non-NULL boolean: NULL becomes false."""
    return F.coalesce(condition, F.lit(False))


def reason_map(rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    pairs = []
    for rule in rules:
        pairs += [F.lit(rule.name), F.lit(rule.reason)]
    return F.create_map(*pairs)


def rule_by_name(name: str, rules: tuple[Rule, ...] = DEFAULT_RULES) -> Rule:
    for rule in rules:
        if rule.name == name:
            return rule
    raise KeyError(f"unknown rule: {name}")
