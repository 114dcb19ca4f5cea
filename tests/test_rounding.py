"""Half-up rounding of exact means and ratios agrees with decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetpulse.functions import half_up_mean, half_up_ratio


def _expected(total: Decimal, count: int, places: int):
    if count == 0:
        return None
    return float((total / Decimal(count)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


cases = st.lists(
    st.tuples(
        st.integers(min_value=-10**9, max_value=10**9).map(lambda v: Decimal(v).scaleb(-3)),
        st.integers(min_value=0, max_value=10**6),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=5, deadline=None)
@given(cases)
def test_half_up_mean_matches_decimal(spark, rows):
    df = spark.createDataFrame([(str(t), n) for t, n in rows], "total string, n long")
    got = df.select(half_up_mean(F.col("total").cast("decimal(28,6)"), F.col("n")).alias("m")).collect()
    assert [r.m for r in got] == [_expected(t, n, 2) for t, n in rows]


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([("10.075", 1), ("-10.075", 1), ("403", 40), ("1", 8)], "total string, n long")
    got = [r.m for r in df.select(half_up_mean(F.col("total").cast("decimal(28,6)"), F.col("n")).alias("m")).collect()]
    assert got == [10.08, -10.08, 10.08, 0.13]


def test_ratio_to_four_places(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (0, 5), (5, 0)], "a long, b long")
    got = [r.r for r in df.select(half_up_ratio(F.col("a"), F.col("b"), 4).alias("r")).collect()]
    assert got == [0.3333, 0.6667, 0.125, 0.0, None]
