"""claimlens: claim-denial analytics on Spark.

Reads hospital claims and payer remittances, finds the denied claims, attributes each
to one preventable root cause, totals the lost dollars by payer, department and cause,
builds monthly KPIs and report datasets, audits data quality and backtests the rules
against held-out fault labels.  Every operator is a ``DataFrame -> DataFrame`` function
built from Spark column expressions, so Catalyst plans the whole job.
"""

from claimlens.sources.feeds import (
    Dimensions,
    load_dimensions,
    read_claims,
    read_labels,
    read_remits,
    valid_dx_pairs,
)
from claimlens.operators.staging import denial_facts, dropped_claims, stage_claims, stage_remits
from claimlens.operators.duplicates import duplicate_claims, duplicate_clusters
from claimlens.operators.detection import detect_leakage, explain_causes

__all__ = [
    "Dimensions",
    "load_dimensions",
    "read_claims",
    "read_labels",
    "read_remits",
    "valid_dx_pairs",
    "stage_claims",
    "stage_remits",
    "denial_facts",
    "dropped_claims",
    "duplicate_claims",
    "duplicate_clusters",
    "detect_leakage",
    "explain_causes",
]
