"""Facts and marts: the leakage surface, the monthly KPI mart and its splits, the
pattern report and the detection summaries.

Every operator here is a grouped aggregate, which Spark runs as a partial aggregate per
input partition followed by a small final one, so only one row per group and partition
crosses the shuffle.  Money is summed as decimal (exact and order-independent); averages
are ``double(sum) / count``; rates are rounded on the exact ratio of two counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.numeric import count_if, ratio, round_ratio, zero_money
from claimlens.operators.staging import claim_remit_pairs

DOLLARS = "decimal(28,2)"


def _dollars(c) -> F.Column:
    return F.sum(c).cast(DOLLARS)


SURFACE_KEYS = ("payer_id", "payer_name", "carc_code", "carc_desc", "department_id", "department_name")


def surface_sums(denials: DataFrame) -> DataFrame:
    """Denied claims, dollars and first and last service date per cell of the leakage surface;
    those of several sets of denials add up with ``surface_from_sums``."""
    return denials.groupBy(*SURFACE_KEYS).agg(
        F.count(F.lit(1)).alias("denied_claims"),
        _dollars("denied_amount").alias("denied_dollars"),
        F.min("service_date").alias("first_service_date"),
        F.max("service_date").alias("last_service_date"),
    )


def _surface_columns(sums: DataFrame) -> DataFrame:
    average = ratio("denied_dollars", "denied_claims").alias("avg_denied_amount")
    return sums.select(*SURFACE_KEYS, "denied_claims", "denied_dollars", average, "first_service_date", "last_service_date")


def surface_from_sums(sums: DataFrame) -> DataFrame:
    """The leakage surface from the ``surface_sums`` of separate sets of denials."""
    total = sums.groupBy(*SURFACE_KEYS).agg(
        F.sum("denied_claims").alias("denied_claims"),
        _dollars("denied_dollars").alias("denied_dollars"),
        F.min("first_service_date").alias("first_service_date"),
        F.max("last_service_date").alias("last_service_date"),
    )
    return _surface_columns(total)


def leakage_surface(denials: DataFrame) -> DataFrame:
    """Denied claims and dollars per payer, reason code and department, over every
    denial, flagged or not."""
    return _surface_columns(surface_sums(denials))


def kpi_pairs(stg_claims: DataFrame, stg_remits: DataFrame, extra: Sequence[str]) -> DataFrame:
    """Every claim-and-remit pair with the KPI inputs; the streaming mart aggregates these
    per micro-batch."""
    return claim_remit_pairs(
        stg_claims,
        stg_remits,
        ["service_date", "submission_date", "submission_lag_days", F.col("billed_amount").alias("claim_billed"), *extra],
        ["denial_flag", "paid_amount", "remit_date"],
    ).withColumn("days_to_remit", F.datediff("remit_date", "submission_date").cast("long"))


def kpi_sums() -> list:
    denied = F.col("denial_flag") == F.lit(True)
    return [
        F.count(F.lit(1)).alias("total_claims"),
        _dollars("claim_billed").alias("billed_dollars"),
        _dollars("paid_amount").alias("paid_dollars"),
        count_if(denied).alias("denied_claims"),
        F.sum(F.when(denied, F.col("claim_billed")).otherwise(F.lit(0))).cast(DOLLARS).alias("denied_dollars"),
        F.sum("days_to_remit").alias("_remit_days"),
        F.count("days_to_remit").alias("_remit_n"),
        F.sum("submission_lag_days").alias("_lag_days"),
        F.count("submission_lag_days").alias("_lag_n"),
    ]


def kpi_columns() -> list:
    return [
        "total_claims",
        "billed_dollars",
        "paid_dollars",
        "denied_claims",
        "denied_dollars",
        round_ratio("denied_claims", "total_claims", 4).alias("denial_rate"),
        round_ratio(F.col("total_claims") - F.col("denied_claims"), "total_claims", 4).alias("first_pass_yield"),
        round_ratio("_remit_days", "_remit_n", 1).alias("avg_days_to_remit"),
        round_ratio("_lag_days", "_lag_n", 1).alias("avg_submission_lag_days"),
    ]


def remit_totals(stg_remits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per ``claim_id`` (and the columns ``by``): remits, denials (``denial_flag`` true), paid dollars, and the sum
    and count of the remit dates as day numbers.  Spark combines these on the map side,
    so a claim id with a huge number of remits crosses the shuffle as one row per
    partition."""
    return stg_remits.groupBy("claim_id", *by).agg(
        F.count(F.lit(1)).alias("_remits"),
        count_if(F.col("denial_flag") == F.lit(True)).alias("_denials"),
        F.sum("paid_amount").alias("_paid"),
        F.sum(F.unix_date("remit_date").cast("long")).alias("_remit_day_sum"),
        F.count("remit_date").alias("_remit_day_n"),
    )


def kpi_claim_rows(stg_claims: DataFrame, stg_remits: DataFrame, extra: Sequence[str]) -> DataFrame:
    """Each staged claim row that has a remit, with its claim's remit totals."""
    claims = stg_claims.select(
        "claim_id", "service_date", "submission_date", "submission_lag_days", F.col("billed_amount").alias("claim_billed"), *extra
    )
    return claims.join(remit_totals(stg_remits), "claim_id", "inner")


def kpi_weighted_sums() -> list:
    """``kpi_sums`` over claim rows carrying their remit totals: every claim-and-remit
    pair is counted exactly as in ``kpi_pairs``, without building the pairs, so a claim
    id repeated on both sides costs rows on each side instead of their product."""
    remits, denials = F.col("_remits"), F.col("_denials")
    billed, lag = F.col("claim_billed"), F.col("submission_lag_days")
    submitted = F.col("submission_date").isNotNull()
    submitted_day = F.unix_date("submission_date").cast("long")
    days = F.col("_remit_day_sum") - F.col("_remit_day_n") * submitted_day
    # A pair adds its claim's billed dollars when denied and 0 otherwise; a claim with no
    # billed amount adds nothing for its denied pairs and 0 for the rest.
    denied_dollars = F.when(billed.isNotNull(), billed * denials).when(remits > denials, F.lit(0))
    return [
        F.sum(remits).alias("total_claims"),
        _dollars(billed * remits).alias("billed_dollars"),
        _dollars("_paid").alias("paid_dollars"),
        F.sum(denials).alias("denied_claims"),
        F.sum(denied_dollars).cast(DOLLARS).alias("denied_dollars"),
        F.sum(F.when(submitted & (F.col("_remit_day_n") > 0), days)).alias("_remit_days"),
        F.sum(F.when(submitted, F.col("_remit_day_n")).otherwise(F.lit(0))).alias("_remit_n"),
        F.sum(lag * remits).alias("_lag_days"),
        F.sum(F.when(lag.isNotNull(), remits).otherwise(F.lit(0))).alias("_lag_n"),
    ]


def monthly_kpis(stg_claims: DataFrame, stg_remits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The monthly KPI mart: one row per service month (optionally split by claim columns
    ``by``) over claim and remit pairs, ascending by month.

    A claim with no remit is left out and one with two remits counts twice; only
    ``denial_flag`` true is a denial.  Rates round the exact ratio to 4 places, day
    averages to 1 place, half away from zero.  Remits are totalled per claim before the
    join (see ``kpi_weighted_sums``).
    """
    by = list(by)
    rows = kpi_claim_rows(stg_claims, stg_remits, by).withColumn("service_month", F.trunc("service_date", "month"))
    agg = rows.groupBy("service_month", *by).agg(*kpi_weighted_sums())
    return agg.select("service_month", *by, *kpi_columns()).orderBy(
        F.asc_nulls_last("service_month"), *[F.asc_nulls_last(c) for c in by]
    )


def kpis_from_sums(sums: DataFrame) -> DataFrame:
    """The monthly KPI mart from the ``kpi_weighted_sums`` of separate sets of claim and remit
    pairs, one row per set and service month."""
    added = [F.sum(c).cast(kind).alias(c) for c, kind in sums.dtypes if c != "service_month"]
    return sums.groupBy("service_month").agg(*added).select("service_month", *kpi_columns()).orderBy("service_month")


def kpi_restatement(stg_claims: DataFrame, stg_remits: DataFrame) -> DataFrame:
    """How the monthly KPIs read at the end of each calendar month (``as_of_month``).

    Both inputs carry ``received_at``.  A claim and remit pair is known from the month in
    which the later of the two was received.  Pairs are summed once per service month and
    month of knowledge; what was known by a month is a running total over those few rows.
    """
    received = F.trunc(F.col("received_at").cast("date"), "month")
    claims = stg_claims.withColumn("_claim_known", received).withColumnRenamed("billed_amount", "claim_billed")
    remits = remit_totals(stg_remits.withColumn("_remit_known", received), ["_remit_known"])
    pairs = claims.join(remits, "claim_id").select("*", F.greatest("_claim_known", "_remit_known").alias("as_of_month"))
    new = pairs.groupBy("as_of_month", F.trunc("service_date", "month").alias("service_month")).agg(*kpi_weighted_sums())

    # One row per service month and calendar month since it was first known, up to the last.
    months = new.groupBy("service_month").agg(F.min("as_of_month").alias("first"), F.max("as_of_month").alias("last"))
    latest = F.max("last").over(Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    every = months.withColumn("latest", latest).select("service_month", F.explode(F.expr("sequence(first, latest, interval 1 month)")).alias("as_of_month"))
    grid = every.join(new, (every["service_month"].eqNullSafe(new["service_month"])) & (every["as_of_month"] == new["as_of_month"]), "left")
    until = Window.partitionBy(every["service_month"]).orderBy(every["as_of_month"])
    known = grid.select(
        every["as_of_month"],
        every["service_month"],
        *[F.sum(c).over(until).cast(kind).alias(c) for c, kind in new.dtypes if c not in ("as_of_month", "service_month")],
    )
    return known.select("as_of_month", "service_month", *kpi_columns()).orderBy("as_of_month", "service_month")


def _kpis_with_preventable(stg_claims: DataFrame, stg_remits: DataFrame, detected: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys = list(keys)
    rows = kpi_claim_rows(stg_claims, stg_remits, keys)
    kpis = rows.groupBy(*keys).agg(*kpi_weighted_sums()).select(*keys, *kpi_columns()[:6])
    prevented = detected.groupBy(keys[0]).agg(
        F.count(F.lit(1)).alias("preventable_claims"), _dollars("denied_amount").alias("preventable_dollars")
    )
    return kpis.join(prevented, keys[0], "left").select(
        *keys,
        "total_claims",
        "billed_dollars",
        "paid_dollars",
        "denied_claims",
        "denied_dollars",
        "denial_rate",
        F.coalesce("preventable_claims", F.lit(0)).cast("long").alias("preventable_claims"),
        zero_money(F.col("preventable_dollars")).alias("preventable_dollars"),
    )


def payer_kpis(stg_claims: DataFrame, stg_remits: DataFrame, detected: DataFrame) -> DataFrame:
    """KPIs per payer (claims, billed, paid and denied dollars, denial rate) with the
    payer's preventable leakage from the detections."""
    return _kpis_with_preventable(stg_claims, stg_remits, detected, ["payer_id", "payer_name"])


def department_kpis(stg_claims: DataFrame, stg_remits: DataFrame, detected: DataFrame) -> DataFrame:
    """KPIs per department with the department's preventable leakage."""
    return _kpis_with_preventable(stg_claims, stg_remits, detected, ["department_id", "department_name"])


def leakage_patterns(detected: DataFrame, min_dollars: float = 500.0, min_claims: int = 3) -> DataFrame:
    """Payer, cause and department cells (by name) whose preventable dollars and claim
    count both reach their floors, largest first."""
    agg = detected.groupBy("payer_name", "detected_cause", "department_name").agg(
        F.count(F.lit(1)).alias("denied_claims"), _dollars("denied_amount").alias("denied_dollars")
    )
    kept = agg.where(
        (F.col("denied_dollars") >= F.lit(min_dollars).cast(DOLLARS)) & (F.col("denied_claims") >= F.lit(min_claims))
    )
    return kept.orderBy(*pattern_order())


def pattern_order() -> list:
    return [
        F.desc("denied_dollars"),
        F.asc_nulls_last("payer_name"),
        F.asc_nulls_last("detected_cause"),
        F.asc_nulls_last("department_name"),
    ]


def top_patterns(patterns: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leading patterns, as the run reports them."""
    return patterns.orderBy(*pattern_order()).limit(n)


def detection_totals(detected: DataFrame) -> DataFrame:
    """Flagged claims (rows) and flagged dollars (0.00 when none)."""
    return detected.agg(
        F.count(F.lit(1)).alias("flagged_claims"), zero_money(F.sum("denied_amount")).alias("flagged_dollars")
    )


def monthly_preventable_by_cause(detected: DataFrame) -> DataFrame:
    """Preventable claims and dollars per service month and root cause."""
    return (
        detected.groupBy(F.trunc("service_date", "month").alias("service_month"), "detected_cause")
        .agg(F.count(F.lit(1)).alias("preventable_claims"), _dollars("denied_amount").alias("preventable_dollars"))
    )


def carc_cause_crosstab(detected: DataFrame) -> DataFrame:
    """How the payer reason codes spread over each detected cause."""
    cells = detected.groupBy("detected_cause", "carc_code").agg(
        F.count(F.lit(1)).alias("claims"), _dollars("denied_amount").alias("denied_dollars")
    )
    # The window runs over the aggregated cells (causes x codes), not over claims.
    per_cause = Window.partitionBy("detected_cause")
    return cells.withColumn("share_of_cause", ratio(F.col("claims"), F.sum("claims").over(per_cause)))


def days_to_remit_percentiles(stg_claims: DataFrame, stg_remits: DataFrame) -> DataFrame:
    """Median and 90th percentile of days from submission to remit over the claim and
    remit pairs of each claim payer (both dates set), with the pair count.

    Exact, and without building the pairs: each side is counted per claim id and date,
    the counts join on claim id and multiply into a weight, and the weights sum into a
    per-payer histogram of day counts (a few hundred rows per payer however many claims
    it has).  A percentile is the smallest day count whose cumulative weight reaches that
    share of the payer's pairs.
    """
    claims = (
        stg_claims.where(F.col("submission_date").isNotNull())
        .groupBy("claim_id", "payer_id", "submission_date")
        .agg(F.count(F.lit(1)).alias("_claim_rows"))
    )
    remits = stg_remits.where(F.col("remit_date").isNotNull()).groupBy("claim_id", "remit_date").agg(
        F.count(F.lit(1)).alias("_remit_rows")
    )
    histogram = (
        claims.join(remits, "claim_id", "inner")
        .groupBy("payer_id", F.datediff("remit_date", "submission_date").cast("long").alias("days"))
        .agg(F.sum(F.col("_claim_rows") * F.col("_remit_rows")).alias("_pairs"))
    )
    # The window runs over each payer's histogram, one row per distinct day count.
    upto = Window.partitionBy("payer_id").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = histogram.withColumn("_upto", F.sum("_pairs").over(upto)).withColumn(
        "_total", F.sum("_pairs").over(Window.partitionBy("payer_id"))
    )

    def reaching(tenths: int) -> F.Column:
        return F.min(F.when(F.col("_upto") * 10 >= F.col("_total") * tenths, F.col("days")))

    return cumulative.groupBy("payer_id").agg(
        F.sum("_pairs").cast("long").alias("remit_pairs"),
        reaching(5).alias("p50_days"),
        reaching(9).alias("p90_days"),
    )


def approx_distinct_patients_by_month(stg_claims: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Staged claims and an estimate of distinct patients per service month.  The
    HyperLogLog++ sketch merges partially, so no task holds a month's patient ids."""
    return stg_claims.groupBy(F.trunc("service_date", "month").alias("service_month")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.approx_count_distinct("patient_id", rsd).cast("long").alias("distinct_patients"),
    )


# Registers of a patient sketch, as a power of two: about 0.8 % standard error.
SKETCH_SIZE = 14


def patient_sketches(stg_claims: DataFrame) -> DataFrame:
    """(service_month, claims, patients): staged claims per month and a mergeable sketch of
    their distinct patients, a few kilobytes however many there are."""
    return stg_claims.groupBy(F.trunc("service_date", "month").alias("service_month")).agg(
        F.count(F.lit(1)).alias("claims"), F.hll_sketch_agg("patient_id", F.lit(SKETCH_SIZE)).alias("patients")
    )


def distinct_patients_by_span(sketches: DataFrame) -> DataFrame:
    """Staged claims and estimated distinct patients for every span of months, from the stored
    ``patient_sketches`` alone."""
    # The windows run over the months, one row each.
    started = sketches.withColumn("_started", F.collect_list("service_month").over(Window.orderBy("service_month")))
    spans = started.select("*", F.explode("_started").alias("first_month"))
    so_far = Window.partitionBy("first_month").orderBy("service_month")
    merged = spans.select(
        "first_month",
        F.col("service_month").alias("last_month"),
        F.sum("claims").over(so_far).alias("claims"),
        F.hll_union_agg("patients").over(so_far).alias("patients"),
    )
    return merged.select("first_month", "last_month", "claims", F.coalesce(F.hll_sketch_estimate("patients"), F.lit(0)).cast("long").alias("distinct_patients"))
