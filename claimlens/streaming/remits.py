"""Structured Streaming over arriving remittance files.

Remits arrive as Parquet files in a landing folder; claims and the lookups are tables.
``claim_table`` prepares the claims once: staged, with their repeat and diagnosis flags, and
bucketed by claim id.  Each micro-batch joins to its buckets, so only the new remits are
shuffled, however many claims there are, and a late remit is classified or counted in its
claim's service month like any other.  Progress lives in a checkpoint folder: a stopped
stream resumes where it left off, and every input row is counted exactly once.

* ``remit_detection_stream`` appends detections to a Parquet sink table, whose commit
  log makes the append exactly-once.
* ``monthly_kpis_stream`` keeps per-month partial sums in the state store (one small
  row per month).
* ``rule_coverage_stream`` keeps each denied claim in the state store and adds what a
  micro-batch changes to the monthly totals.
* ``claim_ledger_stream`` keeps the totals of each claim in the state store.

The last three write a new version of their table after each micro-batch; ``current``
and ``claim_ledger`` read the latest, so there is a whole table at any time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlens import schemas
from claimlens.functions.numeric import count_if, money
from claimlens.functions.rules import first_cause
from claimlens.operators import detection, duplicates, marts, monitoring, staging
from claimlens.sources.feeds import Dimensions, conform


def read_remit_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The remittance files under ``source`` as a stream with the declared schema."""
    reader = spark.readStream.schema(schemas.REMITS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.parquet(source)
    return conform(raw, schemas.REMITS_SCHEMA, schemas.REMITS_REQUIRED, f"remit stream at {source}")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def claim_table(spark: SparkSession, claims: DataFrame, dims: Dimensions, folder: str, name: str, buckets: int = 64) -> DataFrame:
    """Write the claims that streams join to as the catalog table ``name`` under ``folder``:
    the staged claims with ``is_repeat`` and ``dx_pair_valid``, in ``buckets`` by claim id.
    An earlier table of that name is replaced."""
    staged = staging.mark_valid_pairs(staging.stage_claims(claims, dims), dims)
    marked = detection.mark_repeats(staged, duplicates.duplicate_claims(staged))
    writer = marked.repartition(buckets, "claim_id").write.mode("overwrite").option("path", f"{folder.rstrip('/')}/{name}")
    writer.bucketBy(buckets, "claim_id").sortBy("claim_id").saveAsTable(name)
    return spark.table(name)


def _denials(remit_stream: DataFrame, claims: DataFrame, dims: Dimensions) -> DataFrame:
    """Arriving denials with their claim and first cause, as in batch."""
    denied = staging.stage_remits(remit_stream, dims).where(F.col("denial_flag"))
    denied = denied.select("claim_id", "carc_code", "carc_desc", F.col("billed_amount").alias("denied_amount"))
    return claims.drop("billed_amount").join(denied, "claim_id").withColumn("detected_cause", first_cause())


def remit_detection_stream(
    remit_stream: DataFrame, claims: DataFrame, dims: Dimensions, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Classify denials as remits arrive and append the detections to ``sink``.  ``claims`` is
    the ``claim_table``."""
    detected = _denials(remit_stream, claims, dims).where(F.col("detected_cause").isNotNull()).select(*detection.DETECTED_COLUMNS)
    writer = detected.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), available_now).start()


def _new_version(path: str, shape: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Writes what ``shape`` makes of a micro-batch as a version of its own, as one file, so
    it appears at once; a replayed micro-batch writes its version again."""

    def write(batch: DataFrame, batch_id: int) -> None:
        shape(batch).coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/version={batch_id}")

    return write


def current(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of a table that a stream keeps at ``path``."""
    versions = spark.read.parquet(path)
    latest = versions.agg(F.max("version")).scalar()
    return versions.where(F.col("version") == latest).drop("version")


def monthly_kpis_stream(
    remit_stream: DataFrame, claims: DataFrame, dims: Dimensions, mart_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the monthly KPI mart at ``mart_path`` current as remits arrive.

    The state holds per-month sums and counts; rates and averages are derived from them
    when the mart is written, exactly as the batch mart derives them.
    """
    stg_remits = staging.stage_remits(remit_stream, dims)
    pairs = marts.kpi_pairs(claims, stg_remits, []).withColumn("service_month", F.trunc("service_date", "month"))
    sums = pairs.groupBy("service_month").agg(*marts.kpi_sums())
    shape = lambda batch: batch.select("service_month", *marts.kpi_columns())
    writer = sums.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(_new_version(mart_path, shape)), available_now).start()


COVERAGE = "service_month date, denials long, denied_cents long, unclassified_cents long"


def _coverage_changes(batch: DataFrame) -> DataFrame:
    """What the claims of a micro-batch change in the monthly totals, from all denials of each
    and the time of the micro-batch that brought them.  A claim's dollars count as
    unclassified until one of its denials has a cause, which takes them back."""
    fresh = lambda d: d["arrived"] == F.col("now")
    explained = F.exists("denials", lambda d: d["explained"])
    before = F.exists("denials", lambda d: d["explained"] & ~fresh(d))
    denial = batch.select("now", explained.alias("explained"), before.alias("before"), F.explode("denials").alias("d"))
    is_new, cents = fresh(F.col("d")), F.coalesce("d.cents", F.lit(0))
    counted_now, counted_before = ~F.col("explained"), ~is_new & ~F.col("before")
    return denial.select(
        "d.service_month",
        is_new.cast("long").alias("denials"),
        F.when(is_new, cents).otherwise(0).alias("denied_cents"),
        (cents * (counted_now.cast("long") - counted_before.cast("long"))).alias("unclassified_cents"),
    )


def rule_coverage_stream(
    remit_stream: DataFrame,
    claims: DataFrame,
    dims: Dimensions,
    alert_path: str,
    checkpoint: str,
    threshold: float = 0.2,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the monthly rule-coverage alert table at ``alert_path`` current.

    A denial counts as unclassified only when no denial of its claim has a cause, and
    those may arrive in different micro-batches.  So the state store keeps the denials of each
    claim with the time of their micro-batch, which a replay repeats, and a micro-batch adds
    what it changed to the monthly totals of the one before it; its work follows the new
    denials, not the history.
    """
    totals = f"{alert_path.rstrip('/')}_totals"
    arrived = _denials(remit_stream, claims, dims).select(
        "claim_id",
        F.trunc("service_date", "month").alias("service_month"),
        (F.col("denied_amount") * 100).cast("long").alias("cents"),
        F.col("detected_cause").isNotNull().alias("explained"),
    )
    now = F.current_timestamp()
    denials = F.collect_list(F.struct("arrived", "service_month", "cents", "explained")).alias("denials")
    claimed = arrived.withColumn("arrived", now).groupBy("claim_id").agg(denials).withColumn("now", now)

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            before = spark.read.parquet(totals).where(F.col("version") < batch_id)
            before = before.where(F.col("version") == before.agg(F.max("version")).scalar()).drop("version")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            before = spark.createDataFrame([], COVERAGE)
        names = ["denials", "denied_cents", "unclassified_cents"]
        changes = _coverage_changes(batch)
        summed = changes.unionByName(before).groupBy("service_month").agg(*[F.sum(c).alias(c) for c in names])
        _new_version(totals, lambda df: df)(summed, batch_id)
        kept = spark.read.schema(COVERAGE).parquet(f"{totals}/version={batch_id}")
        _new_version(alert_path, lambda df: monitoring.coverage_alert(df, threshold))(_in_dollars(kept), batch_id)

    writer = claimed.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(update), available_now).start()


def _in_dollars(totals: DataFrame) -> DataFrame:
    dollars = lambda c: (F.col(f"{c}_cents").cast("decimal(26,0)") / 100).cast("decimal(28,2)").alias(f"{c}_dollars")
    return totals.select("service_month", dollars("denied"), dollars("unclassified"))


def claim_ledger_stream(remit_stream: DataFrame, ledger_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the totals of every answered claim at ``ledger_path`` current; ``claim_ledger`` reads
    them.  Copies of a remit count once, whenever they arrive.  A micro-batch writes only the
    claims that it changed."""
    latest = F.max(F.struct("remit_date", "received_at", "remit_id", "denial_flag")).alias("latest")
    answered = remit_stream.dropDuplicates(["remit_id"]).groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("remits"),
        count_if(F.col("denial_flag") == F.lit(True)).alias("denials"),
        F.sum(money("paid_amount")).cast("decimal(28,2)").alias("paid_amount"),
        F.min("remit_date").cast("date").alias("first_remit_date"),
        F.max("remit_date").cast("date").alias("last_remit_date"),
        latest,
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{ledger_path.rstrip('/')}/version={batch_id}")

    writer = answered.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(write), available_now).start()


def claim_ledger(spark: SparkSession, claims: DataFrame, ledger_path: str) -> DataFrame:
    """One row per claim, answered or not: its status after the latest remit (``open`` without
    one), the largest billed amount, and its remits, denials, payments and remit dates."""
    answers = spark.read.parquet(ledger_path)
    values = F.struct(*[c for c in answers.columns if c not in ("claim_id", "version")])
    answers = answers.groupBy("claim_id").agg(F.max_by(values, "version").alias("a")).select(F.col("claim_id").alias("_answered"), "a.*")
    billed = claims.groupBy("claim_id").agg(F.max(money("billed_amount")).alias("billed_amount"))
    both = billed.join(answers, F.col("claim_id").eqNullSafe(F.col("_answered")), "full")
    status = F.when(F.col("remits").isNull(), "open").when(F.col("latest.denial_flag"), "denied").otherwise("paid")
    zero = lambda c, kind: F.coalesce(c, F.lit(0)).cast(kind).alias(c)
    return both.select(
        F.coalesce("claim_id", "_answered").alias("claim_id"),
        status.alias("status"),
        "billed_amount",
        zero("remits", "long"),
        zero("denials", "long"),
        zero("paid_amount", "decimal(28,2)"),
        "first_remit_date",
        "last_remit_date",
    )
