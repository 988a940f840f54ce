"""Where the input tables of one load live.

A load is a folder holding one Parquet dataset per table, named ``<table>.parquet``:
``claims``, ``remits``, ``fault_labels``, ``denial_reviews`` and the lookups ``payers``,
``departments``, ``procedure_codes`` and ``reason_codes``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from claimlens.sources import feeds


@dataclass(frozen=True)
class Load:
    """Paths of one load's tables."""

    claims: str
    remits: str
    labels: str
    payers: str
    departments: str
    procedures: str
    reason_codes: str
    reviews: str | None = None

    @classmethod
    def in_folder(cls, folder: str) -> "Load":
        base = folder.rstrip("/")
        return cls(
            claims=f"{base}/claims.parquet",
            remits=f"{base}/remits.parquet",
            labels=f"{base}/fault_labels.parquet",
            payers=f"{base}/payers.parquet",
            departments=f"{base}/departments.parquet",
            procedures=f"{base}/procedure_codes.parquet",
            reason_codes=f"{base}/reason_codes.parquet",
            reviews=f"{base}/denial_reviews.parquet",
        )

    @classmethod
    def baseline_in_folder(cls, folder: str) -> "Load":
        """The folder's feed of claims and remits without faults, ``baseline_claims`` and
        ``baseline_remits``, with the same lookups."""
        base = folder.rstrip("/")
        return replace(cls.in_folder(folder), claims=f"{base}/baseline_claims.parquet", remits=f"{base}/baseline_remits.parquet")

    def dimensions(self, spark: SparkSession) -> feeds.Dimensions:
        return feeds.load_dimensions(spark, self.payers, self.departments, self.procedures, self.reason_codes)

    def claims_df(self, spark: SparkSession) -> DataFrame:
        return feeds.read_claims(spark, self.claims)

    def remits_df(self, spark: SparkSession) -> DataFrame:
        return feeds.read_remits(spark, self.remits)

    def labels_df(self, spark: SparkSession) -> DataFrame:
        return feeds.read_labels(spark, self.labels)

    def reviews_df(self, spark: SparkSession) -> DataFrame:
        return feeds.read_reviews(spark, self.reviews)
