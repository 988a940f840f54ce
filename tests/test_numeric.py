"""Exact half-away-from-zero rounding of integer ratios, checked against Decimal."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimlens.functions.numeric import round_ratio


def expected(n: int, d: int, places: int):
    if d == 0:
        return None
    q = Decimal(n) / Decimal(d)
    return float(q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**9), 10**9), st.integers(0, 10**7)),
        min_size=1,
        max_size=40,
    ),
    st.sampled_from([1, 4]),
)
def test_round_ratio_matches_decimal(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r["r"] for r in df.select(round_ratio("n", "d", places).alias("r")).collect()]
    assert got == [expected(n, d, places) for n, d in pairs]


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 32), (5, 11), (-1, 32), (3, 20000), (0, 5), (7, 0)], "n long, d long")
    got = [r["r"] for r in df.select(round_ratio("n", "d", 4).alias("r")).collect()]
    assert got == [0.0313, 0.4545, -0.0313, 0.0002, 0.0, None]


def test_zero_value_for_empty_denominator(spark):
    df = spark.range(1).select(round_ratio(F.lit(3), F.lit(0), 4, 0.0).alias("r"))
    assert df.first()["r"] == 0.0


def test_totals_of_ten_quadrillion_dollars(spark):
    cents = 10**18
    df = spark.createDataFrame([(cents // 3, cents), (cents, cents)], "n long, d long")
    assert [r["r"] for r in df.select(round_ratio("n", "d", 4).alias("r")).collect()] == [0.3333, 1.0]
