"""Exact rounded means and sums.

Readings are decimals stored as doubles. Averaging the doubles and rounding
the result lands on the wrong side of a tie often enough to matter (a mean of
0.125 must give 0.13), and the digit then depends on summation order. So
readings are summed exactly and rounded once, half away from zero.

A sum has three parts, of which ordinary readings only fill the first:

* readings with at most six decimals, as a whole number of millionths;
* readings with more decimals, as decimals with 18 places;
* readings of a million million and more, which have no two exact decimals, as doubles.

NULL, NaN and infinite readings count as missing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT = 1_000_000
_PLAIN, _HUGE = 1e6, 1e12
_FINE = "decimal(31,18)"


def _units(x: Column) -> Column:
    return F.rint(x * _UNIT)


def _parts(x: Column) -> tuple[Column, Column, Column]:
    """The value of a reading in the one part that it belongs to, and NULL in the others."""
    x = x.cast("double")
    size = F.abs(x)
    # Both sides are the double nearest to the same decimal.
    plain = (size < _PLAIN) & (_units(x) / _UNIT == x)
    return (
        F.when(plain, _units(x).cast("bigint")),
        F.when(~plain & (size < _HUGE), x).try_cast(_FINE),
        F.when((size >= _HUGE) & (size < float("inf")), x),
    )


def total(x: Column) -> Column:
    """Aggregate: the exact total and the number of the readings, for the functions below."""
    plain, fine, huge = _parts(x)
    n = F.count(plain) + F.count(fine) + F.count(huge)
    return F.struct(F.sum(plain).alias("plain"), F.sum(fine).alias("fine"), F.sum(huge).alias("huge"), n.alias("n"))


def _rounded(plain: Column, fine: Column, huge: Column, n: Column, decimals: int) -> Column:
    """The sum of the three parts divided by ``n``, rounded once half away from zero."""
    scale = 10**decimals

    def half_away(amount: Column, one: Column) -> Column:
        up = F.call_function("div", F.abs(amount) * 2 + one, one * 2)
        return F.when(amount < 0, -up).otherwise(up) / F.lit(float(scale))

    in_units = half_away(plain, n * (_UNIT // scale))
    whole = (F.coalesce(plain, F.lit(0)).cast("decimal(19,0)") * F.lit(Decimal("0.000001"))).cast(_FINE) + fine.cast(_FINE)
    in_decimals = half_away(whole.cast("decimal(33,18)") * F.lit(Decimal(scale)), n.cast("decimal(19,0)"))
    in_doubles = (huge + F.coalesce(fine.cast("double"), F.lit(0.0)) + F.coalesce(plain / _UNIT, F.lit(0.0))) / n
    return F.when(huge.isNotNull(), in_doubles).when(fine.isNotNull(), in_decimals).otherwise(in_units)


def mean_of(total: Column, decimals: int) -> Column:
    """Rounded mean of a :func:`total`; NULL without a reading."""
    return F.when(total["n"] > 0, _rounded(total["plain"], total["fine"], total["huge"], total["n"], decimals))


def sum_of(total: Column, decimals: int) -> Column:
    """Rounded sum of a :func:`total`; NULL without a reading."""
    return F.when(total["n"] > 0, _rounded(total["plain"], total["fine"], total["huge"], F.lit(1).cast("bigint"), decimals))


def round_half_away(x: Column, decimals: int) -> Column:
    """Round one reading half away from zero."""
    return _rounded(*_parts(x), F.lit(1).cast("bigint"), decimals)


def weighted_mean(one: tuple[Column, Column], other: tuple[Column, Column], decimals: int) -> Column:
    """Rounded mean of two finite readings, each given with its weight, a whole number."""
    pairs = [(_parts(x), weight.cast("bigint")) for x, weight in (one, other)]

    def part(k: int, kind: str) -> Column:
        (a, v), (b, w) = ((parts[k], weight) for parts, weight in pairs)
        none = F.lit(0).cast(kind)
        return F.when(a.isNotNull() | b.isNotNull(), (F.coalesce(a, none) * v + F.coalesce(b, none) * w).cast(kind))

    return _rounded(part(0, "bigint"), part(1, _FINE), part(2, "double"), pairs[0][1] + pairs[1][1], decimals)
