"""Backtest the rules at scale: plant labelled faults in the caller's own claims and
remits, run detection on the result, and score it against the planted labels.

The planted claims and remits are written under ``out_dir`` before detection, which
cuts the lineage of the injection joins: detection and scoring start from files, and a
lost executor never replays the injection.  The planted labels stay in the work folder,
in a table of their own and beside the claims that later steps start from, and enter no
published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import detection, duplicates, faults, scoring, staging
from claimlens.sources import sinks
from claimlens.sources.layout import Load


def fault_backtest(
    spark: SparkSession,
    load: Load,
    out_dir: str,
    rate: float = 0.12,
    seed: int = 42,
    orphan_rate: float = 0.15,
    noise_rate: float = 0.2,
) -> DataFrame:
    """The scorecard of the rules against faults planted in ``load``'s claims."""
    base = out_dir.rstrip("/")
    dims = load.dimensions(spark)
    stg_remits = staging.stage_remits(load.remits_df(spark), dims)

    labels = faults.assign_faults(load.claims_df(spark), rate=rate, seed=seed)
    labels.write.mode("overwrite").parquet(f"{base}/planted_labels.parquet")
    labels = spark.read.parquet(f"{base}/planted_labels.parquet")

    def labelled(claims: DataFrame, name: str) -> DataFrame:
        """Claims with their planted label, written for the next step."""
        claims.write.mode("overwrite").parquet(f"{base}/{name}.parquet")
        return spark.read.schema(claims.schema).parquet(f"{base}/{name}.parquet")

    stg_claims = staging.stage_claims(faults.label_claims(load.claims_df(spark), labels), dims, extra=["injected_error"])
    stg_claims = labelled(stg_claims, "labelled_claims")
    planted = labelled(faults.inject_faults(stg_claims, labels, dims, seed=seed), "faulty_claims")
    planted = faults.inject_duplicates(planted, labels, orphan_rate=orphan_rate, seed=seed).drop("injected_error")
    planted = sinks.write_table(planted, f"{base}/planted_claims.parquet", "planted_claims")
    remits = faults.deny_injected(stg_remits, stg_claims, planted, labels, dims, noise_rate=noise_rate, seed=seed)
    remits = sinks.write_table(remits, f"{base}/planted_remits.parquet", "planted_remits")

    denials = staging.denial_facts(planted, remits, dims)
    detected = detection.detect_leakage(denials, duplicates.duplicate_claims(planted))
    return scoring.detection_scoring(labels, denials, detected)
