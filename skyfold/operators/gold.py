"""Silver → Gold rollups: daily (and monthly) metrics per place.

A rollup is computed in two steps. ``rollup_state`` aggregates mergeable
partial state per group (exact totals, extremes, rows); Spark
combines it map-side before the shuffle. ``finalize`` turns state into the
rounded metrics. Batch refreshes, incremental merges and the streaming
rollup all share these two steps, so they agree to the last digit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions.numeric import mean_of, round_half_away, sum_of, total
from skyfold.functions.time import utc_date, utc_month
from skyfold.schemas import (
    COUNT_COLUMN,
    DAILY_METRICS,
    LOCATION_COLUMNS,
    MONTHLY_METRICS,
    STAMP_COLUMN,
    Metric,
)

DAY_KEYS: tuple[str, ...] = (*LOCATION_COLUMNS, "fecha")
MONTH_KEYS: tuple[str, ...] = (*LOCATION_COLUMNS, "month")


def _state_columns(metrics: Sequence[Metric]) -> list[Column]:
    """Partial aggregates behind ``metrics``; each source appears once per kind."""
    seen: dict[str, Column] = {}
    for m in metrics:
        x = F.col(m.source)
        if m.kind in ("mean", "sum"):
            seen.setdefault(f"_total_{m.source}", total(x))
        elif m.kind == "max":
            seen.setdefault(f"_max_{m.source}", F.max(x))
        elif m.kind == "min":
            seen.setdefault(f"_min_{m.source}", F.min(x))
        else:
            raise ValueError(f"unknown metric kind {m.kind}")
    return [c.alias(name) for name, c in seen.items()] + [F.count(F.lit(1)).alias("_rows")]


def with_day(silver: DataFrame) -> DataFrame:
    return silver.withColumn("fecha", utc_date("time"))


def with_month(silver: DataFrame) -> DataFrame:
    return silver.withColumn("month", utc_month("time"))


def rollup_state(rows: DataFrame, keys: Sequence[str], metrics: Sequence[Metric] = DAILY_METRICS) -> DataFrame:
    """Mergeable per-group state of ``metrics`` over rows that carry ``keys``."""
    return rows.groupBy(*keys).agg(*_state_columns(metrics))


def finalize(state: DataFrame, keys: Sequence[str], metrics: Sequence[Metric] = DAILY_METRICS,
             updated_at: Column | None | bool = None, carry: Sequence[str] = ()) -> DataFrame:
    """Rounded metrics, the row count and the refresh stamp from state.

    ``updated_at=False`` leaves the stamp out; ``carry`` names extra state
    columns passed through after the keys.
    """
    out = []
    for m in metrics:
        if m.kind == "mean":
            v = mean_of(F.col(f"_total_{m.source}"), m.decimals)
        elif m.kind == "sum":
            v = sum_of(F.col(f"_total_{m.source}"), m.decimals)
        elif m.kind == "max":
            v = round_half_away(F.col(f"_max_{m.source}").cast("double"), m.decimals)
        else:
            v = round_half_away(F.col(f"_min_{m.source}").cast("double"), m.decimals)
        out.append(v.cast("double").alias(m.name))
    cols = [*keys, *carry, *out, F.col("_rows").cast("bigint").alias(COUNT_COLUMN)]
    if updated_at is not False:
        cols.append((F.current_timestamp() if updated_at is None else updated_at).alias(STAMP_COLUMN))
    return state.select(*cols)


def daily_rollup(silver: DataFrame, metrics: Sequence[Metric] = DAILY_METRICS,
                 updated_at: Column | None = None) -> DataFrame:
    """Gold: one row per (city, country, latitude, longitude, UTC date).

    NULL measures are skipped and an all-NULL group gives NULL; the row
    count includes every stored row, repeated keys and all. Partial days are
    kept and missing days absent. The order of rows is left to the caller
    (see :func:`newest_first`).
    """
    state = rollup_state(with_day(silver), DAY_KEYS, metrics)
    return finalize(state, DAY_KEYS, metrics, updated_at)


def freshness(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Newest Gold day and newest Silver hour of every place that either table holds.

    ``lag_days`` is how many days Gold is behind, NULL for a place that only one table
    has. One aggregation of both tables matches places with NULL parts too.
    """
    days = gold.select(*LOCATION_COLUMNS, F.col("fecha").alias("day"), F.lit(None).cast("timestamp").alias("hour"))
    hours = silver.select(*LOCATION_COLUMNS, F.lit(None).cast("date").alias("day"), F.col("time").alias("hour"))
    newest = days.unionAll(hours).groupBy(*LOCATION_COLUMNS).agg(F.max("day").alias("newest_day"), F.max("hour").alias("newest_time"))
    return newest.withColumn("lag_days", F.datediff(utc_date("newest_time"), "newest_day"))


def newest_first(gold: DataFrame) -> DataFrame:
    """Gold ordered by day descending, then city ascending."""
    return gold.orderBy(F.col("fecha").desc(), F.col("city").asc())


def monthly_rollup(silver: DataFrame, metrics: Sequence[Metric] = MONTHLY_METRICS) -> DataFrame:
    """Per place and UTC calendar month: temperature and rain by the daily rules."""
    state = rollup_state(with_month(silver), MONTH_KEYS, metrics)
    return finalize(state, MONTH_KEYS, metrics, updated_at=False)


def country_daily(silver: DataFrame) -> DataFrame:
    """Per country and UTC date: places reporting, rows, mean temperature, total rain.

    A NULL country forms its own group; a place is a distinct
    (city, latitude, longitude).
    """
    metrics = (Metric("temp_promedio", "mean", "temperature_2m", 2),
               Metric("precipitacion_total_mm", "sum", "precipitation", 2))
    keys = ("country", "fecha")
    state = with_day(silver).groupBy(*keys).agg(
        *_state_columns(metrics),
        F.count_distinct(F.struct("city", "latitude", "longitude")).cast("bigint").alias("places"),
    )
    done = finalize(state, keys, metrics, updated_at=False, carry=("places",))
    return done.select("country", "fecha", "places", COUNT_COLUMN, "temp_promedio", "precipitacion_total_mm")


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Gold rows that differ between two versions of the table, with the values of the new one.

    ``change`` is new, gone or changed, and ``changed_columns`` names the metrics that
    differ in a changed row. NULL equals NULL, and the stamp of a row doesn't count.
    """
    metrics = [*(m.name for m in DAILY_METRICS), COUNT_COLUMN]
    sides = [df.select(*DAY_KEYS, F.lit(place).alias("_side"), F.struct(*metrics).alias("_row")) for place, df in (("old", old), ("new", new))]
    # Grouping treats NULL keys as equal, so one shuffle pairs the versions of each row.
    both = sides[0].unionByName(sides[1]).groupBy(*DAY_KEYS).agg(*(F.any_value(F.when(F.col("_side") == s, F.col("_row")), True).alias(s) for s in ("old", "new")))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{m}").eqNullSafe(F.col(f"new.{m}")), F.lit(m)) for m in metrics)))
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").when(F.size(differing) > 0, "changed")
    found = both.withColumn("change", change).filter("change is not null")
    names = F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>"))
    return found.select(*DAY_KEYS, "change", names.alias("changed_columns"), *(F.col(f"new.{m}").alias(m) for m in metrics))
