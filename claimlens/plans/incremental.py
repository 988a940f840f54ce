"""The denial tables kept current load by load, without recomputing earlier loads.

Every load adds its own part ``load=<number>`` to each stored table and changes no other:

* its staged claims and remits, and the denial facts that it adds: new claims with all
  denied remits, and earlier claims with new ones;
* the claims that its rows turn into repeats.  Rows only arrive, so a repeat stays one; but a
  late original makes the claim that came first until now a repeat, whose stored denials
  then have another cause;
* its share of the sums behind the leakage surface and the monthly KPIs, whose tables are
  totalled again from all shares;
* the detections of each service month in which it adds denials or changes causes.

A row in ``<tables>/applied`` ends a load.  Readers see the tables of the recorded loads, so
they never meet a half-written one; a load that was stopped writes its parts anew.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.numeric import zero_money
from claimlens.operators import detection, duplicates, marts, staging
from claimlens.sources import sinks
from claimlens.sources.feeds import Dimensions

log = logging.getLogger(__name__)

APPLIED = "number int, load_id string, months array<string>"
NO_MONTH = "none"


def _month() -> Column:
    return F.coalesce(F.date_format("service_date", "yyyy-MM"), F.lit(NO_MONTH)).alias("month")


def _changed_cells(before: DataFrame, after: DataFrame, rest: DataFrame | None) -> DataFrame:
    """Per claim and cause whose detections differ between the two: rows and dollars on either
    side, those in ``rest`` added to both."""
    parts = [(before, -1), (after, 1)]
    keys = ["claim_id", "detected_cause"]
    tagged = reduce(DataFrame.union, [df.select(*keys, "denied_amount", F.lit(side).alias("side")) for df, side in parts])

    def totals(side: int, name: str) -> list[Column]:
        here = F.col("side") == side
        return [F.count_if(here).alias(f"rows_{name}"), zero_money(F.sum(F.when(here, F.col("denied_amount")))).alias(f"dollars_{name}")]

    cells = tagged.groupBy(*keys).agg(*totals(-1, "before"), *totals(1, "after"))
    cells = cells.where("rows_before <> rows_after or dollars_before <> dollars_after")
    if rest is not None:
        more = rest.join(cells.select("claim_id").distinct(), "claim_id", "left_semi").groupBy(*keys)
        more = more.agg(F.count("*").alias("more_rows"), F.sum("denied_amount").alias("more_dollars"))
        cells = cells.join(more, keys, "left").fillna(0, ["more_rows"])
        for name in ("before", "after"):
            cells = cells.withColumn(f"rows_{name}", F.col(f"rows_{name}") + F.col("more_rows"))
            cells = cells.withColumn(f"dollars_{name}", zero_money(F.col(f"dollars_{name}") + F.coalesce("more_dollars", F.lit(0))))
    return cells.select(*keys, "rows_before", "rows_after", "dollars_before", "dollars_after")


class DenialTables:
    """``fct_denials``, ``fct_leakage``, ``mart_rcm_kpis`` and ``detected_leakage`` under one
    folder, as the loads applied so far leave them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def applied(self) -> list[Row]:
        """The recorded loads in order: number, load_id, and the months they rebuilt."""
        try:
            found = self.spark.read.schema(APPLIED).parquet(f"{self.folder}/applied").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(found, key=lambda row: row["number"])

    def _path(self, number: int, name: str) -> str:
        return f"{self.folder}/{name}/load={number}"

    def _parts(self, name: str, loads: list[Row], schema: T.StructType) -> DataFrame:
        """What the loads added to a stored table."""
        if not loads:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.folder}/{name}")
        return reader.parquet(*[self._path(row["number"], name) for row in loads]).select(*schema.fieldNames())

    def _detected(self, loads: list[Row], schema: T.StructType, keep) -> DataFrame:
        """The detections of the months that ``keep`` accepts, each as rebuilt last."""
        latest = {month: row["number"] for row in loads for month in row["months"]}
        paths = [f"{self._path(n, 'detected_leakage')}/month={m}" for m, n in sorted(latest.items()) if keep(m)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def table(self, name: str) -> DataFrame:
        """One of the four tables, as the denial run writes it."""
        loads = self.applied()
        if not loads:
            raise FileNotFoundError(f"no load was applied to {self.folder}")
        last = loads[-1]["number"]
        if name in ("fct_leakage", "mart_rcm_kpis"):
            return self.spark.read.parquet(self._path(last, name))
        if name == "fct_denials":
            return self._parts(name, loads, self.spark.read.parquet(self._path(last, "denial_columns")).schema)
        if name == "detected_leakage":
            return self._detected(loads, self.spark.read.parquet(self._path(last, "detected_columns")).schema, lambda month: True)
        raise KeyError(f"no such table: {name}")

    def apply(self, load_id: str, claims: DataFrame, remits: DataFrame, dims: Dimensions) -> DataFrame:
        """Fold a load of both feeds in and return the claims and causes whose detections
        changed: (claim_id, detected_cause, rows_before, rows_after, dollars_before,
        dollars_after).  A load that was applied before changes nothing."""
        loads = self.applied()
        number = len(loads) + 1
        if load_id in {row["load_id"] for row in loads}:
            log.info("load %s was applied before", load_id)
            now = self.table("detected_leakage").limit(0)
            return _changed_cells(now, now, None)

        def write(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
            sinks.assert_publishable(name, df)
            path = self._path(number, name)
            writer = df.write.mode("overwrite")
            (writer.partitionBy(by) if by else writer).parquet(path)
            return self.spark.read.schema(df.schema).parquet(path)

        def earlier(name: str, like: DataFrame) -> DataFrame:
            return self._parts(name, loads, like.schema)

        new_claims = write(staging.stage_claims(claims, dims), "stg_claims")
        new_remits = write(staging.stage_remits(remits, dims), "stg_remits")
        old_claims, old_remits = earlier("stg_claims", new_claims), earlier("stg_remits", new_remits)
        # Every pair of a claim and a remit that was not there before, once.
        met = [(new_claims, old_remits.union(new_remits))] + [(old_claims, new_remits)] * bool(loads)

        denials = reduce(DataFrame.union, [staging.denial_facts(c, r, dims) for c, r in met])
        write(denials.limit(0), "denial_columns")
        denials = write(denials.withColumn("month", _month()), "fct_denials", by="month")
        old_denials = earlier("fct_denials", denials)

        keys = list(duplicates.GROUP_KEYS)
        touched = new_claims.select(*[F.col(k).alias(f"new_{k}") for k in keys]).distinct()
        group = reduce(Column.__and__, [old_claims[k].eqNullSafe(touched[f"new_{k}"]) for k in keys])
        old_repeats = earlier("repeat_claim_ids", new_claims.select("claim_id"))
        members = old_claims.join(touched, group, "left_semi").union(new_claims)
        repeats = write(duplicates.duplicate_claims(members).join(old_repeats, "claim_id", "left_anti"), "repeat_claim_ids")

        self._write_sums(write, loads, met, denials)

        moved = old_denials.join(repeats, "claim_id", "left_semi").select("month")
        months = [row["month"] for row in denials.select("month").union(moved).distinct().collect()]
        current = old_denials.union(denials.select(*old_denials.columns)).where(F.col("month").isin(months))
        detected = detection.detect_leakage(current, old_repeats.union(repeats))
        schema = write(detected.limit(0), "detected_columns").schema
        written = write(detected.withColumn("month", _month()), "detected_leakage", by="month")
        filled = sorted(row["month"] for row in written.select("month").distinct().collect())

        before = self._detected(loads, schema, lambda month: month in filled)
        rest = self._detected(loads, schema, lambda month: month not in filled)
        changes = write(_changed_cells(before, written, rest), "changes")
        done = self.spark.createDataFrame([(number, load_id, filled)], APPLIED)
        done.coalesce(1).write.mode("append").parquet(f"{self.folder}/applied")
        log.info("load %s: %d months rebuilt", load_id, len(filled))
        return changes

    def _write_sums(self, write, loads: list[Row], met: list[tuple[DataFrame, DataFrame]], denials: DataFrame) -> None:
        """This load's share of the monthly KPI and surface sums, and both tables from all shares."""
        month = F.trunc("service_date", "month").alias("service_month")
        shares = [marts.kpi_claim_rows(c, r, []).groupBy(month).agg(*marts.kpi_weighted_sums()) for c, r in met]
        for name, share, total in (
            ("mart_rcm_kpis", reduce(DataFrame.union, shares), marts.kpis_from_sums),
            ("fct_leakage", marts.surface_sums(denials), marts.surface_from_sums),
        ):
            mine = write(share, f"{name}_sums")
            before = self._parts(f"{name}_sums", loads, mine.schema)
            write(total(before.union(mine)), name)
