"""Exact rounded means and sums against decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyfold.functions.numeric import mean_of, round_half_away, sum_of, total


def _half_away(x: Decimal, d: int) -> float:
    return float(x.quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_UP))


def _agg(spark, values, d):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = df.agg(mean_of(total(F.col("x")), d).alias("m"), sum_of(total(F.col("x")), d).alias("s")).first()
    return r.m, r.s


def test_ties_round_away_from_zero(spark):
    assert _agg(spark, [0.125], 2) == (0.13, 0.13)
    assert _agg(spark, [-0.125], 2) == (-0.13, -0.13)
    assert _agg(spark, [1.005], 2) == (1.01, 1.01)
    assert _agg(spark, [0.1, 0.2], 2) == (0.15, 0.3)
    assert _agg(spark, [50.0, 51.0], 1) == (50.5, 101.0)
    assert _agg(spark, [0.05, 0.1], 1) == (0.1, 0.2)


def test_many_decimals_are_rounded_once(spark):
    assert _agg(spark, [0.00499999999], 2) == (0.0, 0.0)
    assert _agg(spark, [0.00499999999, 0.00500000001], 2) == (0.01, 0.01)
    assert _agg(spark, [-1.2349999999999, 3.0], 2) == (0.88, 1.77)


def test_faulty_huge_readings_do_not_fail_a_group(spark):
    assert _agg(spark, [9e12, 1.5], 2) == (4500000000000.75, 9000000000001.5)
    assert _agg(spark, [1e30, 2.0], 2) == (5e29, 1e30)
    assert _agg(spark, [float("inf"), float("nan"), 2.0], 2) == (2.0, 2.0)


def test_all_null_group_is_null(spark):
    assert _agg(spark, [None, None], 2) == (None, None)


def test_round_half_away_one_value(spark):
    df = spark.createDataFrame([(2.675,), (-2.675,), (None,), (0.00499999999,), (1e30,)], "x double")
    got = [r.r for r in df.select(round_half_away(F.col("x"), 2).alias("r")).collect()]
    assert got == [2.68, -2.68, None, 0.0, 1e30]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-5000, max_value=5000), min_size=1, max_size=30))
def test_mean_and_sum_of_one_decimal_readings(spark, tenths):
    values = [t / 10 for t in tenths]
    exact = [Decimal(t) / 10 for t in tenths]
    mean, total = _agg(spark, values, 2)
    assert mean == _half_away(sum(exact) / len(exact), 2)
    assert total == _half_away(sum(exact), 2)
