"""All tables of a load under one set of names, for SQL users.

The tables are built in order into a folder of their own, each from those before it.  Only
when all thirteen are there do their names point to the new ones, so a table that fails
leaves the earlier set in place, and nobody reads old and new tables together.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import detection, duplicates, marts, staging
from claimlens.operators.quality import assert_publishable
from claimlens.sources import sinks
from claimlens.sources.feeds import Dimensions
from claimlens.sources.layout import Load

log = logging.getLogger(__name__)


def build_warehouse(spark: SparkSession, load: Load, folder: str, database: str | None = None) -> DataFrame:
    """Build every table of ``load`` under ``folder``, which must be new, and return
    (table_name, row_count).

    Afterwards the tables are temporary views of the session; with ``database`` also views
    there, which other sessions see.  The feeds and lookups are read where they lie and not
    copied.  A missing input fails with its path, and a label column stops the build.
    """
    claims, remits = load.claims_df(spark), load.remits_df(spark)
    paths = {"raw_claims": load.claims, "raw_remits": load.remits}
    paths |= {"ref_payers": load.payers, "ref_departments": load.departments, "ref_procedures": load.procedures, "ref_carc": load.reason_codes}
    dims = load.dimensions(spark)
    tables = {"raw_claims": claims, "raw_remits": remits, "ref_payers": dims.payers, "ref_departments": dims.departments}
    tables |= {"ref_procedures": dims.procedures, "ref_carc": dims.reason_codes}
    for name, table in tables.items():
        assert_publishable(name, table)

    steps: dict[str, Callable[[], DataFrame]] = {
        "ref_valid_dx_pairs": lambda: dims.dx_pairs,
        "stg_claims": lambda: staging.stage_claims(claims, dims),
        "stg_remits": lambda: staging.stage_remits(remits, dims),
        "fct_denials": lambda: staging.denial_facts(tables["stg_claims"], tables["stg_remits"], with_pairs()),
        "fct_leakage": lambda: marts.leakage_surface(tables["fct_denials"]),
        "mart_rcm_kpis": lambda: marts.monthly_kpis(tables["stg_claims"], tables["stg_remits"]),
        "detected_leakage": lambda: detection.detect_leakage(tables["fct_denials"], duplicates.duplicate_claims(tables["stg_claims"])),
    }

    def with_pairs() -> Dimensions:
        return Dimensions(dims.payers, dims.departments, dims.procedures, dims.reason_codes, tables["ref_valid_dx_pairs"])

    for name, build in steps.items():
        paths[name] = f"{folder.rstrip('/')}/{name}"
        tables[name] = sinks.write_table(build(), paths[name], name)

    counts = [(name, table.count()) for name, table in tables.items()]
    if database:
        for name in tables:
            spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{paths[name]}`")
    sinks.publish_views(tables)
    for name, rows in counts:
        log.info("%s: %d rows", name, rows)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
