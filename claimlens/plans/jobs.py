"""One job per report, each a function of ``(spark, folder)`` over one load.

``folder`` holds the load's tables as ``<table>.parquet`` (see ``Load``).  Each job
composes the operators lazily and returns its DataFrame; only the jobs that publish
tables write anything, into a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import (
    detection,
    duplicates,
    fallback,
    faults,
    marts,
    measures,
    monitoring,
    patterns,
    quality,
    recovery,
    reports,
    scoring,
    staging,
)
from claimlens.plans import backtest, denial_run as run_module, incremental, warehouse
from claimlens.plans.workspace import WorkTables, run_folder
from claimlens.sources import feeds, sinks
from claimlens.sources.layout import Load

log = logging.getLogger(__name__)


class Context:
    """The lazily built frames of one load, shared by the jobs below."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.load = Load.in_folder(folder)

    @cached_property
    def dims(self):
        return self.load.dimensions(self.spark)

    @cached_property
    def claims(self) -> DataFrame:
        return self.load.claims_df(self.spark)

    @cached_property
    def remits(self) -> DataFrame:
        return self.load.remits_df(self.spark)

    @cached_property
    def labels(self) -> DataFrame:
        return self.load.labels_df(self.spark)

    @cached_property
    def stg_claims(self) -> DataFrame:
        return staging.stage_claims(self.claims, self.dims)

    @cached_property
    def stg_remits(self) -> DataFrame:
        return staging.stage_remits(self.remits, self.dims)

    @cached_property
    def denials(self) -> DataFrame:
        return staging.denial_facts(self.stg_claims, self.stg_remits, self.dims)

    @cached_property
    def repeat_ids(self) -> DataFrame:
        return duplicates.duplicate_claims(self.stg_claims)

    @cached_property
    def detected(self) -> DataFrame:
        return detection.detect_leakage(self.denials, self.repeat_ids)

    @cached_property
    def unclassified(self) -> DataFrame:
        return detection.unclassified_denials(self.denials, self.repeat_ids)

    @cached_property
    def mart(self) -> DataFrame:
        return marts.monthly_kpis(self.stg_claims, self.stg_remits)

    @cached_property
    def surface(self) -> DataFrame:
        return marts.leakage_surface(self.denials)

    @cached_property
    def aligned(self) -> DataFrame:
        return scoring.aligned_cells(self.labels, self.denials, self.detected)

    @cached_property
    def counts(self) -> DataFrame:
        return scoring.confusion_counts(self.labels, self.denials, self.detected)


class WrittenContext(Context):
    """A context whose staged feeds, denial facts and repeat ids are written once as work
    tables and read back.  Reports made of many checks start from those files instead of
    re-reading and re-joining the raw feeds in every branch of their plan."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        super().__init__(spark, folder)
        self.work = WorkTables(spark, name)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return self.work.keep(df, name)

    @cached_property
    def stg_claims(self) -> DataFrame:
        return self._keep(staging.stage_claims(self.claims, self.dims), "stg_claims")

    @cached_property
    def stg_remits(self) -> DataFrame:
        return self._keep(staging.stage_remits(self.remits, self.dims), "stg_remits")

    @cached_property
    def denials(self) -> DataFrame:
        return self._keep(staging.denial_facts(self.stg_claims, self.stg_remits, self.dims), "fct_denials")

    @cached_property
    def repeat_ids(self) -> DataFrame:
        return self._keep(duplicates.duplicate_claims(self.stg_claims), "repeat_claim_ids")

    def written(self) -> WrittenContext:
        """Write the shared tables now, independent ones together, and return self."""
        with ThreadPoolExecutor(max_workers=2) as pool:
            for stage in (("stg_claims", "stg_remits"), ("denials", "repeat_ids")):
                list(pool.map(lambda name: getattr(self, name), stage))
        return self


# Loading and staging


def load_raw_claims(spark: SparkSession, folder: str) -> DataFrame:
    """The claims feed; logs the number of rows."""
    claims = Context(spark, folder).claims
    feeds.count_rows(claims, "claims")
    return claims


def load_raw_remits(spark: SparkSession, folder: str) -> DataFrame:
    """The remittance feed; logs the number of rows."""
    remits = Context(spark, folder).remits
    feeds.count_rows(remits, "remits")
    return remits


def load_fault_labels(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).labels


def valid_dx_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).dims.dx_pairs


def stage_claims(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).stg_claims


def stage_remits(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).stg_remits


def denial_facts(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).denials


def dropped_claims(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantined claims, written as a table and read back."""
    ctx = Context(spark, folder)
    out = f"{run_folder(spark, 'dropped_claims')}/quarantine_claims.parquet"
    return sinks.write_table(staging.dropped_claims(ctx.claims, ctx.dims), out, "quarantine_claims")


# Duplicates and rules


def duplicate_claims(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).repeat_ids


def duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.duplicate_clusters(Context(spark, folder).stg_claims)


def _rule(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        ctx = Context(spark, folder)
        return detection.rule_hits(ctx.denials, ctx.repeat_ids, name)

    job.__name__ = f"rule_{name}"
    job.__doc__ = f"Denials on which the {name} rule holds, whatever the other rules say."
    return job


rule_duplicate_claim = _rule("duplicate_claim")
rule_coverage_termed = _rule("coverage_termed")
rule_timely_filing = _rule("timely_filing")
rule_missing_auth = _rule("missing_auth")
rule_invalid_dx_pair = _rule("invalid_dx_pair")
rule_missing_modifier = _rule("missing_modifier")


def detect_leakage(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).detected


def explain_causes(spark: SparkSession, folder: str) -> DataFrame:
    return detection.explain_causes(Context(spark, folder).detected)


def rule_overlap(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return detection.rule_overlap(ctx.denials, ctx.repeat_ids)


def unclassified_denials(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).unclassified


def claims_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return detection.claims_at_risk(ctx.stg_claims, ctx.remits, ctx.repeat_ids, ctx.dims)


def repair_dropped_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the repaired claims as a feed that can be loaded again and the rest as a
    quarantine table, and returns the repaired claims as staged from that feed."""
    ctx = Context(spark, folder)
    repaired, rest = staging.repair_dropped_claims(ctx.claims, ctx.dims)
    out = run_folder(spark, "repair_dropped_claims")
    feed = sinks.write_table(repaired, f"{out}/claims.parquet", "claims")
    sinks.write_table(rest, f"{out}/quarantine_claims.parquet", "quarantine_claims")
    return staging.stage_claims(feed, ctx.dims, extra=[f"sent_{key}" for key in staging.LOOKUP_KEYS])


def unclassified_denial_patterns(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return patterns.denial_patterns(ctx.unclassified, ctx.stg_claims, ctx.stg_remits)


def unclassified_denial_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """A proposed cause with its probability for every denial that no rule explains, learnt
    from the billers' reviews; logs the accuracy on reviews held out."""
    ctx = Context(spark, folder)
    work = WorkTables(spark, "fallback")
    denials = work.keep(fallback.denial_traits(ctx.denials, ctx.remits), "traits")
    model, score = fallback.train_fallback(denials, ctx.load.reviews_df(spark))
    log.info("fallback causes on held-out reviews: %s", score.first().asDict())
    left = detection.unclassified_denials(denials, ctx.repeat_ids, keep=["traits"])
    return work.result(fallback.propose_causes(model, left))


# Facts, marts and summaries


def leakage_surface(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).surface


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).mart


def monthly_kpis_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return marts.monthly_kpis(ctx.stg_claims, ctx.stg_remits, by=["payer_id", "payer_name"])


def payer_kpis(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return marts.payer_kpis(ctx.stg_claims, ctx.stg_remits, ctx.detected)


def department_kpis(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return marts.department_kpis(ctx.stg_claims, ctx.stg_remits, ctx.detected)


def leakage_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return marts.leakage_patterns(Context(spark, folder).detected)


def top_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return marts.top_patterns(marts.leakage_patterns(Context(spark, folder).detected), 10)


def detection_totals(spark: SparkSession, folder: str) -> DataFrame:
    return marts.detection_totals(Context(spark, folder).detected)


def monthly_preventable_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    return marts.monthly_preventable_by_cause(Context(spark, folder).detected)


def carc_cause_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return marts.carc_cause_crosstab(Context(spark, folder).detected)


def days_to_remit_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return marts.days_to_remit_percentiles(ctx.stg_claims, ctx.stg_remits)


def approx_distinct_patients_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return marts.approx_distinct_patients_by_month(Context(spark, folder).stg_claims)


def distinct_patients_by_span(spark: SparkSession, folder: str) -> DataFrame:
    """Writes one patient summary per month and answers every span of months from them."""
    sketches = marts.patient_sketches(Context(spark, folder).stg_claims)
    out = f"{run_folder(spark, 'distinct_patients_by_span')}/patient_sketches.parquet"
    return marts.distinct_patients_by_span(sinks.write_table(sketches, out, "patient_sketches"))


def kpi_restatement(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    claims = staging.stage_claims(ctx.claims, ctx.dims, extra=["received_at"])
    return marts.kpi_restatement(claims, staging.stage_remits(ctx.remits, ctx.dims, extra=["received_at"]))


def appeal_recovery(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return recovery.appeal_recovery(ctx.denials, ctx.detected, ctx.unclassified, ctx.stg_remits)


# Scoring against the labels


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).counts


def detection_scoring(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.scorecard(Context(spark, folder).counts)


def cause_confusion(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return scoring.cause_confusion(ctx.labels, ctx.denials, ctx.detected)


def reason_code_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return scoring.reason_code_mismatch(ctx.remits, ctx.labels)


# Measures and report datasets


def denial_measures(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return measures.denial_measures(ctx.denials, ctx.detected)


def denial_measures_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return measures.denial_measures(ctx.denials, ctx.detected, by=["payer_id", "payer_name"])


def denial_measures_by_department(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return measures.denial_measures(ctx.denials, ctx.detected, by=["department_id", "department_name"])


def preventable_share_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return measures.preventable_share_by_cause(ctx.detected, ctx.denials)


def kpi_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.kpi_measures(Context(spark, folder).mart)


def kpi_measures_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return measures.kpi_measures_by_quarter(Context(spark, folder).mart)


def top_leakage_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return measures.top_leakage_pattern(Context(spark, folder).detected)


def top_leakage_pattern_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return measures.top_leakage_pattern(Context(spark, folder).detected, by=["department_name"])


def command_center(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return reports.command_center(ctx.mart, ctx.denials, ctx.detected)


def dim_payer(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dim_payer(Context(spark, folder).denials)


def dim_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dim_department(Context(spark, folder).denials)


def dim_cause(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dim_cause(Context(spark, folder).detected)


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return reports.date_dimension(Context(spark, folder).stg_claims)


def leakage_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.leakage_matrix(Context(spark, folder).detected)


def leakage_matrix_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.leakage_matrix(Context(spark, folder).detected, drill=True)


def worklist(spark: SparkSession, folder: str) -> DataFrame:
    return reports.worklist(Context(spark, folder).detected, n=100)


def worklist_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    return reports.worklist(Context(spark, folder).detected, n=10, by=["payer_id"])


def cause_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cause_decomposition(Context(spark, folder).detected)


# Monitors


def rule_coverage_alert(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return monitoring.rule_coverage_alert(ctx.denials, ctx.unclassified)


def leakage_growth_alert(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return monitoring.leakage_growth_alert(ctx.mart, ctx.detected)


# Data quality


def check_one_to_one(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return quality.check_one_to_one(ctx.stg_claims, ctx.stg_remits)


def check_denials_only(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return quality.check_denials_only(ctx.denials, ctx.stg_remits)


def check_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    ctx = WrittenContext(spark, folder, "check_reconciliation").written()
    return ctx.work.result(quality.check_reconciliation(ctx.claims, ctx.denials, ctx.surface, ctx.mart, ctx.detected, ctx.aligned))


def check_kpi_complement(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_kpi_complement(Context(spark, folder).mart)


def check_detections(spark: SparkSession, folder: str) -> DataFrame:
    ctx = WrittenContext(spark, folder, "check_detections").written()
    return ctx.work.result(quality.check_detections(ctx.detected, ctx.stg_claims))


def check_payment_band(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_payment_band(Context(spark, folder).remits)


def check_labels(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return quality.check_labels(ctx.stg_claims, ctx.dims, ctx.remits, ctx.labels)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    ctx = WrittenContext(spark, folder, "quality_report").written()
    report = quality.quality_report(
        [
            quality.check_one_to_one(ctx.stg_claims, ctx.stg_remits),
            quality.check_denials_only(ctx.denials, ctx.stg_remits),
            quality.check_reconciliation(ctx.claims, ctx.denials, ctx.surface, ctx.mart, ctx.detected, ctx.aligned),
            quality.check_kpi_complement(ctx.mart),
            quality.check_detections(ctx.detected, ctx.stg_claims),
            quality.check_payment_band(ctx.remits),
            quality.check_labels(ctx.stg_claims, ctx.dims, ctx.remits, ctx.labels),
        ]
    )
    return ctx.work.result(report)


def remit_claim_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return quality.remit_claim_reconciliation(ctx.claims, ctx.remits)


def repeated_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return quality.repeated_raw_rows({"claims": ctx.claims, "remits": ctx.remits})


# Fault injection and backtests


def assign_faults(spark: SparkSession, folder: str) -> DataFrame:
    return faults.assign_faults(Context(spark, folder).claims, rate=0.12, seed=42)


class Planted(Context):
    """Labels and claims with planted faults, each written once for the steps after it.  The
    claims carry their label from one step to the next; the results leave it out."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        super().__init__(spark, folder)
        self.work = WorkTables(spark, name)

    @cached_property
    def drawn(self) -> DataFrame:
        return self.work.keep(faults.assign_faults(self.claims, rate=0.12, seed=42), "labels")

    @cached_property
    def labelled(self) -> DataFrame:
        claims = faults.label_claims(self.claims, self.drawn)
        return self.work.keep(staging.stage_claims(claims, self.dims, extra=["injected_error"]), "labelled")

    def faulty(self) -> DataFrame:
        return faults.inject_faults(self.labelled, self.drawn, self.dims, seed=42)

    def copied(self) -> DataFrame:
        return faults.inject_duplicates(self.work.keep(self.faulty(), "faulty"), self.drawn, orphan_rate=0.15, seed=42)


def inject_faults(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Planted(spark, folder, "inject_faults")
    return ctx.work.result(ctx.faulty().drop("injected_error"))


def inject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Planted(spark, folder, "inject_duplicates")
    return ctx.work.result(ctx.copied().drop("injected_error"))


def deny_injected(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Planted(spark, folder, "deny_injected")
    copied = ctx.work.keep(ctx.copied(), "copied")
    return ctx.work.result(faults.deny_injected(ctx.stg_remits, ctx.labelled, copied, ctx.drawn, ctx.dims, noise_rate=0.2, seed=42))


def fault_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Plants faults in claims that have none of their own, so the score is that of the rules."""
    return backtest.fault_backtest(spark, Load.baseline_in_folder(folder), run_folder(spark, "fault_backtest"))


# The published run


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.build_warehouse(spark, Load.in_folder(folder), run_folder(spark, "warehouse"))


def denial_run(spark: SparkSession, folder: str) -> DataFrame:
    return run_module.run(spark, Load.in_folder(folder), run_folder(spark, "denial_run")).patterns


def incremental_denial_run(spark: SparkSession, folder: str, since: str = "2025-09-01") -> DataFrame:
    """Runs the denial job on what was received before ``since``, folds the rest in as a new
    load, and returns the flagged denials that it changed."""
    ctx = Context(spark, folder)
    tables = incremental.DenialTables(spark, run_folder(spark, "incremental_denial_run"))
    early = F.coalesce(F.col("received_at") < F.lit(since).cast("timestamp_ntz"), F.lit(False))
    tables.apply(f"before {since}", ctx.claims.where(early), ctx.remits.where(early), ctx.dims)
    return tables.apply(f"from {since}", ctx.claims.where(~early), ctx.remits.where(~early), ctx.dims)


def run_and_score(spark: SparkSession, folder: str) -> DataFrame:
    return run_module.run_and_score(spark, Load.in_folder(folder), run_folder(spark, "run_and_score"))


def label_isolation_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the denial job, then inspects the four tables as written."""
    result = run_module.run(spark, Load.in_folder(folder), run_folder(spark, "label_isolation_guard"))
    written = {name: spark.read.parquet(path) for name, path in result.paths.items()}
    return quality.label_isolation_guard(spark, written)

