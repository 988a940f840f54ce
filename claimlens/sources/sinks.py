"""Sinks: Parquet tables replaced on every run, named views, and a JDBC copy.

Every write replaces the earlier copy of its table, so a rerun, or a restart after a
stop, leaves the same outputs.  No table carrying a label column is ever written.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.quality import assert_publishable

log = logging.getLogger(__name__)

# The tables a denial run exports, in the order they are written.
EXPORTED_TABLES = ("fct_denials", "fct_leakage", "mart_rcm_kpis", "detected_leakage")


def write_table(df: DataFrame, path: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing any earlier copy, and return the
    written table read back.  Reading back cuts the lineage: later jobs start from the
    files, and a lost executor recomputes nothing upstream of them."""
    assert_publishable(name, df)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_views(tables: dict[str, DataFrame]) -> None:
    """Create or replace a temporary view per table, so SQL users see the same names."""
    for name, df in tables.items():
        assert_publishable(name, df)
        df.createOrReplaceTempView(name)


def export_parquet(tables: dict[str, DataFrame | None], out_dir: str) -> dict[str, str]:
    """Write each present table as ``<out_dir>/<name>.parquet``; an absent one is
    skipped with a warning.  Returns the written paths."""
    paths = {}
    for name, df in tables.items():
        if df is None:
            log.warning("table %s is absent; not exported", name)
            continue
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        write_table(df, path, name)
        paths[name] = path
    return paths


def exported_tables(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """The exported tables found in ``export_dir``, in name order.  One that is there but
    can't be read raises its error."""
    found = {}
    for name in sorted(EXPORTED_TABLES):
        path = f"{export_dir.rstrip('/')}/{name}.parquet"
        try:
            found[name] = spark.read.parquet(path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
    if not found:
        raise FileNotFoundError(f"no exported tables in {export_dir}")
    return found


def export_jdbc(spark: SparkSession, export_dir: str, url: str, properties: dict[str, str]) -> DataFrame:
    """Copy every exported table, in name order, into the database at ``url``, replacing
    the table of the same name, and count each one's rows back from the database.
    Executors write their partitions in parallel; ``properties`` carries the driver class,
    credentials and options such as ``batchsize`` and ``numPartitions``."""
    counts = []
    for name, df in exported_tables(spark, export_dir).items():
        df.write.jdbc(url, name, mode="overwrite", properties=properties)
        back = spark.read.jdbc(url, name, properties=properties)
        counts.append((name, back.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint").orderBy(F.col("table_name"))
