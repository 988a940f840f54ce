"""Readers for the claims and remittance feeds, the fault labels and the lookups.

Feeds are read column-checked and cast to their declared types; values are never
trimmed, case-folded or deduplicated.  A missing path fails at once and names it.
Lookups are small dimension tables.  They carry no broadcast hint: the planner broadcasts
a join side only when its measured size (file sizes, or the rows of an in-memory frame)
is under ``spark.sql.autoBroadcastJoinThreshold``, and AQE re-checks the real size at run
time, so a lookup that grows past the bound is joined by shuffle instead.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens import schemas

log = logging.getLogger(__name__)

def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"input not found: {path}") from exc
        raise


def conform(df: DataFrame, schema: T.StructType, required: tuple[str, ...], what: str) -> DataFrame:
    """Check that ``required`` columns are present, then select the declared columns with
    their declared types.  Declared columns that are optional and absent read as NULL."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def count_rows(feed: DataFrame, name: str) -> int:
    """Count and log a feed's rows.  No column is read: Parquet keeps the counts."""
    rows = feed.count()
    log.info("%s: %d rows read", name, rows)
    return rows


def read_claims(spark: SparkSession, path: str) -> DataFrame:
    """The claims feed with its sixteen declared columns, every row kept."""
    return conform(_read_parquet(spark, path), schemas.CLAIMS_SCHEMA, schemas.CLAIMS_REQUIRED, f"claims at {path}")


def read_remits(spark: SparkSession, path: str) -> DataFrame:
    """The remittance feed with its twelve declared columns, every row kept."""
    return conform(_read_parquet(spark, path), schemas.REMITS_SCHEMA, schemas.REMITS_REQUIRED, f"remits at {path}")


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Held-out fault labels, for scoring only; never joined into a published table."""
    return conform(
        _read_parquet(spark, path),
        schemas.LABELS_SCHEMA,
        ("claim_id", "injected_error", "is_preventable"),
        f"fault labels at {path}",
    )


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """What billers found when they looked into denied claims by hand."""
    return conform(_read_parquet(spark, path), schemas.REVIEWS_SCHEMA, ("claim_id", "found_cause"), f"denial reviews at {path}")


def valid_dx_pairs(procedures: DataFrame) -> DataFrame:
    """One row per allowed (cpt_code, icd10_code) pair; a code listed twice counts once."""
    return (
        procedures.select("cpt_code", F.explode("valid_dx").alias("icd10_code"))
        .where(F.col("icd10_code").isNotNull())
        .distinct()
    )


@dataclass
class Dimensions:
    """The four lookups, plus the allowed diagnosis pairs derived from procedures."""

    payers: DataFrame
    departments: DataFrame
    procedures: DataFrame
    reason_codes: DataFrame
    dx_pairs: DataFrame = None

    def __post_init__(self) -> None:
        if self.dx_pairs is None:
            self.dx_pairs = valid_dx_pairs(self.procedures)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "payers": self.payers,
            "departments": self.departments,
            "procedures": self.procedures,
            "reason_codes": self.reason_codes,
            "dx_pairs": self.dx_pairs,
        }

    def side(self, name: str) -> DataFrame:
        """A lookup ready to join; the planner's size check decides whether it is
        broadcast."""
        return self.tables()[name]


def _read_lookup(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A lookup read with its declared schema, which spares a schema-inference pass."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"input not found: {path}") from exc
        raise


def load_dimensions(
    spark: SparkSession,
    payers: str,
    departments: str,
    procedures: str,
    reason_codes: str,
) -> Dimensions:
    """Read the four lookup files with their declared schemas."""
    return Dimensions(
        payers=_read_lookup(spark, payers, schemas.PAYERS_SCHEMA),
        departments=_read_lookup(spark, departments, schemas.DEPARTMENTS_SCHEMA),
        procedures=_read_lookup(spark, procedures, schemas.PROCEDURES_SCHEMA),
        reason_codes=_read_lookup(spark, reason_codes, schemas.REASON_CODES_SCHEMA),
    )


def dimensions_from_frames(
    payers: DataFrame, departments: DataFrame, procedures: DataFrame, reason_codes: DataFrame
) -> Dimensions:
    """Dimensions from DataFrames the caller already holds."""
    return Dimensions(payers, departments, procedures, reason_codes)
