"""Labelled fault injection, to backtest the rules on the caller's own claims.

Every random choice is a hash of ``(seed, purpose, claim_id)``, so the picks are the
same under any partitioning or row order and differ between seeds.  Nothing is sorted
globally: an exact share of claims is picked as the claims with the smallest hashes,
found from per-bucket counts, and donors for repeat submissions are numbered through
per-bucket offsets.  Lookup choices (an auth-required department, a modifier-required
procedure, a diagnosis code) join the numbered lookup rows.
"""

from __future__ import annotations

from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.numeric import money
from claimlens.operators.scoring import USUAL_CARC
from claimlens.operators.staging import STAGED_CLAIM_COLUMNS, STAGED_REMIT_COLUMNS
from claimlens.schemas import CAUSES
from claimlens.sources.feeds import Dimensions

# Reason code a payer sends instead of the usual one, per fault class (the noisy share).
NOISY_CARC = {
    "duplicate_claim": "18",
    "coverage_termed": "26",
    "timely_filing": "29",
    "missing_auth": "16",
    "invalid_dx_pair": "16",
    "missing_modifier": "16",
}

_KEY_BITS = 53
_BUCKET_BITS = 17


def draw(seed: int, purpose: str, col: str = "claim_id") -> Column:
    """A uniform 53-bit integer drawn from ``(seed, purpose, col)``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), F.col(col)), F.lit(1 << _KEY_BITS))


def uniform(seed: int, purpose: str, col: str = "claim_id") -> Column:
    """A uniform draw in [0, 1)."""
    return draw(seed, purpose, col).cast("double") / F.lit(float(1 << _KEY_BITS))


def pick_index(seed: int, purpose: str, size: Column | int) -> Column:
    """A uniform index in [0, size); NULL when size is 0."""
    size = F.lit(size) if isinstance(size, int) else size
    return F.when(size > 0, F.pmod(draw(seed, purpose), size.cast("long")))


def _literal_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _numbered(values: DataFrame, order: str) -> DataFrame:
    """A lookup's rows with ``_index`` from 0 in the order of a unique column."""
    return values.withColumn("_index", F.row_number().over(Window.orderBy(order)).cast("long") - 1)


def assign_faults(claims: DataFrame, rate: float = 0.12, seed: int = 42) -> DataFrame:
    """Label every distinct claim id: exactly ``floor(n * rate)`` of them, picked without
    replacement, get one of the six fault classes (each equally likely), the rest NULL.

    The picked claims are those with the smallest hash keys.  Keys fall into 2^17
    buckets; a running total over the bucket counts finds the bucket holding the cut, and
    only that bucket's keys are ranked.
    """
    if not 0.0 <= rate <= 1.0:
        raise ValueError(f"fault rate must lie in [0, 1], got {rate}")
    shift = _KEY_BITS - _BUCKET_BITS
    ids = (
        claims.select("claim_id")
        .distinct()
        .withColumn("_key", draw(seed, "pick"))
        .withColumn("_bucket", F.shiftright(F.col("_key"), shift))
    )
    per_bucket = ids.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per non-empty bucket (at most 2^17): a running total in one task is cheap.
    running = per_bucket.withColumn("_upto", F.sum("_n").over(Window.orderBy("_bucket")))
    n = running.agg(F.coalesce(F.max("_upto"), F.lit(0)).alias("n")).first()["n"]
    k = int((Decimal(str(rate)) * n).to_integral_value(rounding=ROUND_FLOOR))

    if k == 0:
        picked = F.lit(False)
    elif k >= n:
        picked = F.lit(True)
    else:
        cut = running.where(F.col("_upto") >= k).orderBy("_bucket").first()
        rank_in_bucket = k - (cut["_upto"] - cut["_n"])
        last = (
            ids.where(F.col("_bucket") == cut["_bucket"])
            .withColumn("_rank", F.row_number().over(Window.orderBy("_key", "claim_id")))
            .where(F.col("_rank") == rank_in_bucket)
            .first()
        )
        picked = (F.col("_key") < F.lit(last["_key"])) | (
            (F.col("_key") == F.lit(last["_key"])) & (F.col("claim_id") <= F.lit(last["claim_id"]))
        )
    fault = F.element_at(_literal_array(list(CAUSES)), (pick_index(seed, "class", len(CAUSES)) + 1).cast("int"))
    return ids.select(
        "claim_id",
        F.when(picked, fault).alias("injected_error"),
        picked.alias("is_preventable"),
    )


def label_claims(claims: DataFrame, labels: DataFrame) -> DataFrame:
    """``claims`` with the fault to plant in each as ``injected_error``, NULL without one.

    The steps below read the claims once per kind of fault.  They take claims that carry
    this column as they are and keep it, so write the labelled claims first: then the labels
    are joined once, and no step shuffles the claims for them again.
    """
    if "injected_error" in claims.columns:
        return claims
    faults = labels.where(F.col("injected_error").isNotNull()).select("claim_id", "injected_error")
    return claims.join(faults, "claim_id", "left")


def _columns(claims: DataFrame) -> list[str]:
    """The columns of staged claims, and their label if they came with it."""
    return [*STAGED_CLAIM_COLUMNS, *(c for c in claims.columns if c == "injected_error")]


def inject_faults(stg_claims: DataFrame, labels: DataFrame, dims: Dimensions, seed: int = 42) -> DataFrame:
    """Plant each labelled attribute fault in the staged claims, so the claim carries the
    error its label names; unlabelled and duplicate-labelled rows are unchanged.

    missing_auth moves the claim to an auth-required department and blanks the number;
    timely_filing submits it 5 to 89 days past the payer's limit; coverage_termed ends
    coverage 10 to 119 days before service; invalid_dx_pair swaps in a diagnosis listed
    for another procedure; missing_modifier moves it to a modifier-required procedure,
    redraws a valid diagnosis and blanks the modifier.
    """
    departments = _numbered(dims.departments.where("auth_required").select("department_id", "department_name", "auth_required"), "department_id")
    listed = dims.procedures.where(F.col("modifier_required") & (F.size(F.array_compact("valid_dx")) > 0))
    procedures = _numbered(listed.select("cpt_code", "cpt_desc", "modifier_required", "valid_dx"), "cpt_code")
    codes = _numbered(dims.dx_pairs.select("icd10_code").distinct(), "icd10_code")
    n_departments, n_procedures, n_codes = departments.count(), procedures.count(), codes.count()
    if not n_departments or not n_procedures:
        raise ValueError("lookups offer no auth-required department or no modifier-required procedure")

    err = F.col("injected_error")
    x = label_claims(stg_claims, labels)
    columns = x.columns

    # Only claims with the fault in question meet the lookup it draws from.
    drawn = x.where(err == "missing_auth").withColumn("_index", pick_index(seed, "department", n_departments))
    no_auth = drawn.drop("department_id", "department_name", "auth_required").join(departments, "_index").select(*columns)

    drawn = x.where(err == "missing_modifier").withColumn("_index", pick_index(seed, "procedure", n_procedures))
    drawn = drawn.drop("cpt_code", "cpt_desc", "modifier_required").join(procedures, "_index")
    allowed = F.array_distinct(F.array_compact("valid_dx"))
    good = F.element_at(allowed, (pick_index(seed, "good-dx", F.size(allowed)) + 1).cast("int"))
    no_modifier = drawn.withColumn("icd10_code", good).select(*columns)

    # A wrong diagnosis is drawn among all codes but the procedure's own: the draw steps
    # past the places of those in the numbered list.
    own = dims.dx_pairs.join(codes, "icd10_code").groupBy("cpt_code").agg(F.sort_array(F.collect_list("_index")).alias("_own"))
    drawn = x.where(err == "invalid_dx_pair").drop("icd10_code").join(own, "cpt_code", "left")
    places = F.coalesce("_own", F.array().cast("array<bigint>"))
    drawn = drawn.withColumn("_own", places).withColumn("_draw", pick_index(seed, "bad-dx", F.lit(n_codes) - F.size("_own")))
    passed = F.size(F.filter("_own", lambda p, i: p - i <= F.col("_draw")))
    wrong_dx = drawn.withColumn("_index", F.col("_draw") + passed).join(codes, "_index", "left").select(*columns)

    rest = x.where(err.isNull() | ~err.isin("missing_auth", "missing_modifier", "invalid_dx_pair"))
    y = rest.unionByName(no_auth).unionByName(no_modifier).unionByName(wrong_dx)
    late_by = F.col("filing_limit_days") + F.lit(5) + F.pmod(draw(seed, "late"), F.lit(85))
    submitted = F.when(err == "timely_filing", F.date_add("service_date", late_by.cast("int"))).otherwise(
        F.col("submission_date")
    )
    ended = F.when(
        err == "coverage_termed", F.date_sub("service_date", (F.lit(10) + F.pmod(draw(seed, "coverage"), F.lit(110))).cast("int"))
    ).otherwise(F.col("coverage_end_date"))
    planted = y.withColumns(
        {
            "modifier": F.when(err == "missing_modifier", F.lit(None).cast("string")).otherwise(F.col("modifier")),
            "auth_number": F.when(err == "missing_auth", F.lit(None).cast("string")).otherwise(F.col("auth_number")),
            "submission_date": submitted,
            "coverage_end_date": ended,
        }
    ).withColumn("submission_lag_days", F.datediff("submission_date", "service_date").cast("long"))
    return planted.select(*_columns(stg_claims))


DONOR_COLUMNS = (
    "patient_id",
    "payer_id",
    "payer_name",
    "filing_limit_days",
    "department_id",
    "department_name",
    "auth_required",
    "cpt_code",
    "cpt_desc",
    "modifier_required",
    "service_date",
    "icd10_code",
    "modifier",
    "auth_number",
    "coverage_end_date",
    "billed_amount",
)


def inject_duplicates(claims: DataFrame, labels: DataFrame, orphan_rate: float = 0.15, seed: int = 42) -> DataFrame:
    """Turn duplicate-labelled claims into late copies of a donor: an unlabelled claim
    with a submission date.  A share ``orphan_rate`` (by a draw on claim id) stays
    unchanged, a repeat with no visible original.  The rest keep their claim id, take the
    donor's patient, payer, department, procedure, service date, diagnosis, modifier,
    authorization, coverage and amount, and are submitted 1 to 19 days after it.

    Donors are numbered without a global sort: per-bucket counts give each bucket an
    offset, and a row number within the bucket completes the index.  Each copy draws an
    index, which is a place in one bucket.  A bucket's donors meet the short list of places
    drawn there where they were numbered, so only drawn donors are shuffled once more.
    """
    if not 0.0 <= orphan_rate <= 1.0:
        raise ValueError(f"orphan rate must lie in [0, 1], got {orphan_rate}")
    err = F.col("injected_error")
    x, columns = label_claims(claims, labels), _columns(claims)
    copy = (err == "duplicate_claim") & (uniform(seed, "orphan") >= F.lit(orphan_rate))
    x = x.withColumn("_copy", F.coalesce(copy, F.lit(False)))

    shift = _KEY_BITS - _BUCKET_BITS
    donors = (
        x.where(err.isNull() & F.col("submission_date").isNotNull())
        .select("claim_id", "submission_date", *DONOR_COLUMNS)
        .withColumn("_key", draw(seed, "donor"))
        .withColumn("_bucket", F.shiftright(F.col("_key"), shift))
    )
    per_bucket = donors.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most 2^17 bucket rows: their running total is computed in one task by design.
    offsets = per_bucket.withColumn("_offset", F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n"))
    total = offsets.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n")).first()["n"]

    rest = x.where(~F.col("_copy")).select(*columns)
    if total == 0:
        return rest.unionByName(x.where(F.col("_copy")).select(*columns))
    # An index finds its bucket among those that share its stretch of the numbering.
    width = -(-total >> _BUCKET_BITS)
    first, last = F.floor(F.col("_offset") / width), F.floor((F.col("_offset") + F.col("_n") - 1) / width)
    stretches = offsets.select("_bucket", "_offset", "_n", F.explode(F.sequence(first, last)).alias("_stretch"))
    copies = x.where(F.col("_copy")).withColumn("_donor", F.pmod(draw(seed, "donor-pick"), F.lit(total)))
    drawn = copies.select("_donor", F.floor(F.col("_donor") / width).alias("_stretch")).join(F.broadcast(stretches), "_stretch")
    drawn = drawn.withColumn("_place", F.col("_donor") - F.col("_offset")).where("_place >= 0 and _place < _n")
    places = drawn.groupBy("_bucket").agg(F.first("_offset").alias("_offset"), F.collect_set("_place").alias("_places"))
    in_order = Window.partitionBy("_bucket").orderBy("_key", "claim_id", "submission_date")
    numbered = (
        donors.withColumn("_place", F.row_number().over(in_order).cast("long") - 1)
        .join(places, "_bucket")
        .where(F.array_contains("_places", F.col("_place")))
        .select((F.col("_offset") + F.col("_place")).alias("_donor"), "submission_date", *DONOR_COLUMNS)
    )
    donor_side = numbered.select(
        "_donor", F.col("submission_date").alias("_donor_submitted"), *[F.col(c).alias(f"_d_{c}") for c in DONOR_COLUMNS]
    )
    matched = copies.join(donor_side, "_donor", "inner")
    submitted = F.date_add("_donor_submitted", (F.lit(1) + F.pmod(draw(seed, "resubmit"), F.lit(19))).cast("int"))
    replaced = matched.withColumns({c: F.col(f"_d_{c}") for c in DONOR_COLUMNS}).withColumn("submission_date", submitted)
    replaced = replaced.withColumn("submission_lag_days", F.datediff("submission_date", "service_date").cast("long"))
    return rest.unionByName(replaced.select(*columns))


def deny_injected(
    stg_remits: DataFrame,
    original_claims: DataFrame,
    planted_claims: DataFrame,
    labels: DataFrame,
    dims: Dimensions,
    noise_rate: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Deny the remits of labelled claims: paid 0.00, adjustment = billed, the class's
    usual reason code (its noisy one for a share ``noise_rate``), payer and billed amount
    from the corrupted claim, and the remit date keeping its lag after the claim's new
    submission date.  Other remits are unchanged.  What labelled claims say is gathered
    first, so the remits are shuffled once, to meet it."""
    faults = labels.where(F.col("injected_error").isNotNull()).select("claim_id", "injected_error")
    # Only labelled claims matter, so the others leave before the totals per claim.
    planted_claims = label_claims(planted_claims, labels).where(F.col("injected_error").isNotNull())
    original_claims = label_claims(original_claims, labels).where(F.col("injected_error").isNotNull())
    planted = planted_claims.groupBy("claim_id").agg(
        F.min(F.struct("payer_id", "billed_amount", "submission_date")).alias("_planted")
    )
    original = original_claims.groupBy("claim_id").agg(F.min("submission_date").alias("_was_submitted"))
    known = faults.join(planted, "claim_id", "left").join(original, "claim_id", "left")
    x = stg_remits.join(known, "claim_id", "left")

    usual = F.create_map(*[v for k, c in USUAL_CARC.items() for v in (F.lit(k), F.lit(c))])
    noisy = F.create_map(*[v for k, c in NOISY_CARC.items() for v in (F.lit(k), F.lit(c))])
    err = F.col("injected_error")
    hit = err.isNotNull()
    code = F.when(uniform(seed, "noise") < F.lit(noise_rate), noisy[err]).otherwise(usual[err])
    billed = F.coalesce(F.col("_planted.billed_amount"), F.col("billed_amount"))
    lag = F.datediff("remit_date", "_was_submitted")
    moved_date = F.coalesce(F.date_add("_planted.submission_date", lag), F.col("remit_date"))
    denied = x.withColumns(
        {
            "payer_id": F.when(hit, F.coalesce(F.col("_planted.payer_id"), F.col("payer_id"))).otherwise(F.col("payer_id")),
            "remit_date": F.when(hit, moved_date).otherwise(F.col("remit_date")),
            "carc_code": F.when(hit, code).otherwise(F.col("carc_code")),
            "denial_flag": F.when(hit, F.lit(True)).otherwise(F.col("denial_flag")),
            "paid_amount": F.when(hit, money(F.lit(0))).otherwise(F.col("paid_amount")),
            "billed_amount": F.when(hit, billed).otherwise(F.col("billed_amount")),
            "adjustment_amount": F.when(hit, billed).otherwise(F.col("adjustment_amount")),
        }
    ).drop("carc_desc")
    carc = dims.side("reason_codes").select("carc_code", "carc_desc")
    return denied.join(carc, "carc_code", "left").select(*STAGED_REMIT_COLUMNS)
