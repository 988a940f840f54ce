"""The main job: claims and remittance files to the published denial tables.

Reads both feeds column-checked, stages them against the lookups, and writes
``fct_denials``, ``fct_leakage``, ``mart_rcm_kpis`` and ``detected_leakage`` as Parquet,
each replacing its earlier copy.  Labels are never read.  Returns the leakage pattern
report and logs the input row counts, the flagged totals and the top ten patterns.

Plan shape: the lookups broadcast into the scans; the denial facts shuffle remits and
claims once on ``claim_id`` and are written, then read back, so the surface and the
detections start from the files.  The monthly mart reads only the six columns it needs
from each feed.  Duplicate ranking pre-aggregates per group before its shuffle.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import detection, duplicates, marts, scoring, staging
from claimlens.sources import feeds, sinks
from claimlens.sources.layout import Load

log = logging.getLogger(__name__)


@dataclass
class RunResult:
    """The written tables (read back from their files) and the pattern report."""

    denials: DataFrame
    surface: DataFrame
    mart: DataFrame
    detected: DataFrame
    patterns: DataFrame
    paths: dict[str, str]
    input_rows: dict[str, int]


def run(
    spark: SparkSession,
    load: Load,
    out_dir: str,
    min_dollars: float = 500.0,
    min_claims: int = 3,
) -> RunResult:
    """Run the denial job on ``load`` and write its four tables under ``out_dir``.

    Independent writes are submitted together (the denial facts, the mart and the repeat
    claim ids; then the surface and the detections) so their stages share the executors.
    The written tables are also temporary views under their names.
    """
    dims = load.dimensions(spark)
    claims = load.claims_df(spark)
    remits = load.remits_df(spark)
    stg_claims = staging.stage_claims(claims, dims)
    stg_remits = staging.stage_remits(remits, dims)

    base = out_dir.rstrip("/")
    paths = {name: f"{base}/{name}.parquet" for name in sinks.EXPORTED_TABLES}

    def write(name: str, df: DataFrame) -> DataFrame:
        return sinks.write_table(df, paths[name], name)

    with ThreadPoolExecutor(max_workers=4) as pool:
        denials_job = pool.submit(write, "fct_denials", staging.denial_facts(stg_claims, stg_remits, dims))
        mart_job = pool.submit(write, "mart_rcm_kpis", marts.monthly_kpis(stg_claims, stg_remits))
        repeats_job = pool.submit(
            sinks.write_table, duplicates.duplicate_claims(stg_claims), f"{base}/work/repeat_claim_ids.parquet", "repeat_claim_ids"
        )
        counted = {name: pool.submit(feeds.count_rows, feed, name) for name, feed in (("claims", claims), ("remits", remits))}
        denials = denials_job.result()
        surface_job = pool.submit(write, "fct_leakage", marts.leakage_surface(denials))
        detected_job = pool.submit(write, "detected_leakage", detection.detect_leakage(denials, repeats_job.result()))
        detected = detected_job.result()
        totals_job = pool.submit(marts.detection_totals(detected).first)
        patterns = marts.leakage_patterns(detected, min_dollars, min_claims)
        top = marts.top_patterns(patterns, 10).collect()
        mart, surface, totals = mart_job.result(), surface_job.result(), totals_job.result()
        input_rows = {name: job.result() for name, job in counted.items()}

    sinks.publish_views({"fct_denials": denials, "fct_leakage": surface, "mart_rcm_kpis": mart, "detected_leakage": detected})
    log.info("detection complete: %d flagged claims, %s flagged dollars", *totals)
    for row in top:
        log.info("pattern: %s", row.asDict())
    return RunResult(denials, surface, mart, detected, patterns, paths, input_rows)


def run_and_score(
    spark: SparkSession,
    load: Load,
    out_dir: str,
    min_dollars: float = 500.0,
    min_claims: int = 3,
) -> DataFrame:
    """The denial job, then the scorecard of its detections against the fault labels.
    The labels file is checked first, so a missing one fails before any work."""
    labels = load.labels_df(spark)
    result = run(spark, load, out_dir, min_dollars, min_claims)
    return scoring.detection_scoring(labels, result.denials, result.detected)
