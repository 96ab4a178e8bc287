"""Series of single hours per place: filled gaps, rain events, hours to fetch again.

A place is a (city, country, latitude, longitude). A NULL country is a value of
its own, and city compares as exact text. Of several rows of a place and hour the
earliest extraction counts, with ties going to the smallest measures, NULL first.
That choice is made by place and hour, so a place that is polled all day is spread
over many tasks. What is left of a place is one row an hour, which bounds the
windows over its history however often it was polled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.functions import numeric as N
from skyfold.functions.time import utc_date
from skyfold.operators.silver import first_per_key, keyed
from skyfold.schemas import LOCATION_COLUMNS, MEASURES, measure_names

_HOUR_MICROS = 3_600_000_000

#: Measures that add up over an hour, so that neighbouring hours say nothing about them.
HOURLY_SUMS = ("precipitation",)


def _finite(x: Column) -> Column:
    """The reading as a double, NULL where it is missing, NaN or infinite."""
    x = x.cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) < float("inf")), x)


def _hour(time: str) -> Column:
    """Hours since 1970, for whole hours."""
    return F.call_function("div", F.unix_micros(time), F.lit(_HOUR_MICROS))


def _whole_hours(rows: DataFrame) -> DataFrame:
    return rows.filter(F.unix_micros("time") % _HOUR_MICROS == 0)


def filled_hours(silver: DataFrame, longest: int = 6) -> DataFrame:
    """Every hour of each place from its first to its last one, with short gaps filled.

    Each measure is filled on its own: up to ``longest`` missing hours in a row between
    two readings get values on the straight line between them, with three decimals.
    Longer gaps and the ends stay NULL, and so do hourly sums. ``filled`` names the
    measures that were filled in an hour. Rows off the whole hour take no part.
    """
    measures = measure_names(MEASURES)
    in_time = Window.partitionBy(*LOCATION_COLUMNS).orderBy("_hour")
    rows = first_per_key(_whole_hours(silver), (*LOCATION_COLUMNS, "time")).withColumn("_hour", _hour("time"))
    lines = [m for m in measures if m not in HOURLY_SUMS]
    until = F.coalesce(F.lead("_hour").over(in_time) - 1, F.col("_hour")).alias("_until")
    rows = rows.select(*LOCATION_COLUMNS, "_hour", *measures, until).withColumns({m: _finite(F.col(m)) for m in measures})

    def reading(m: str) -> Column:
        return F.when(F.col(m).isNotNull(), F.struct(F.col(m).alias("value"), F.col("_hour").alias("hour")))

    # Rows are at least an hour apart, so these frames reach as far as a gap may. The hours
    # without a row are added after the windows, which then need a single sort of the rows.
    before, after = in_time.rowsBetween(-longest, 0), in_time.rowsBetween(1, longest)
    framed = rows.select(
        "*", *(F.last(reading(m), ignorenulls=True).over(before).alias(f"_before_{m}") for m in lines),
        *(F.first(reading(m), ignorenulls=True).over(after).alias(f"_after_{m}") for m in lines),
    ).withColumnRenamed("_hour", "_stored").withColumn("_hour", F.explode(F.sequence("_stored", "_until")))
    framed = framed.withColumns({m: F.when(F.col("_hour") == F.col("_stored"), F.col(m)) for m in measures})

    def gap(m: str) -> Column:
        a, b = F.col(f"_before_{m}"), F.col(f"_after_{m}")
        short = F.col(m).isNull() & (b["hour"] - a["hour"] <= longest + 1)
        return F.when(short, F.struct(F.lit(m).alias("name"), a.alias("a"), b.alias("b"), F.col("_hour").alias("hour")))

    def on_line(x: Column) -> Column:
        a, b = x["a"], x["b"]
        return F.struct(x["name"], N.weighted_mean((a["value"], b["hour"] - x["hour"]), (b["value"], x["hour"] - a["hour"]), 3))

    # One expression for all measures keeps the generated code small.
    gaps = F.array_compact(F.array(*map(gap, lines)))
    values = framed.select(*LOCATION_COLUMNS, "_hour", *measures, F.map_from_entries(F.transform(gaps, on_line)).alias("_filled"))
    return values.select(
        *LOCATION_COLUMNS, F.timestamp_seconds(F.col("_hour") * 3600).alias("time"),
        *(F.coalesce(F.col(m), F.try_element_at("_filled", F.lit(m))).alias(m) for m in measures), F.map_keys("_filled").alias("filled"),
    )


def rain_events(silver: DataFrame, gap_hours: int = 6) -> DataFrame:
    """Rain events of each place: stretches of wet hours, each at most ``gap_hours`` after the one before.

    An hour is wet when its precipitation is a finite number above zero. Totals are
    exact and rounded once; ``peak_at`` is the first hour with the largest amount.
    """
    in_time = Window.partitionBy(*LOCATION_COLUMNS).orderBy("time")
    hours = first_per_key(silver, (*LOCATION_COLUMNS, "time"))
    wet = hours.select(*LOCATION_COLUMNS, "time", _finite(F.col("precipitation")).alias("_rain")).filter(F.col("_rain") > 0)
    pause = F.unix_micros("time") - F.unix_micros(F.lag("time").over(in_time))
    opened = wet.withColumn("_opened", F.when(pause.isNull() | (pause > gap_hours * _HOUR_MICROS), F.col("time")))
    events = opened.withColumn("started_at", F.last("_opened", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return events.groupBy(*LOCATION_COLUMNS, "started_at").agg(
        F.max("time").alias("ended_at"), F.count(F.lit(1)).alias("wet_hours"), N.total(F.col("_rain")).alias("_total"),
        F.max("_rain").alias("_peak"), F.min_by("time", F.struct(-F.col("_rain"), "time")).alias("peak_at"),
    ).select(
        *LOCATION_COLUMNS, "started_at", "ended_at", "wet_hours", N.sum_of(F.col("_total"), 2).alias("total_mm"),
        N.round_half_away(F.col("_peak"), 2).alias("peak_mm"), "peak_at",
    )


def catch_up_requests(locations: DataFrame, silver: DataFrame, bronze: DataFrame, first_day: date, run_day: date) -> DataFrame:
    """Places that lack hours from ``first_day`` until ``run_day``, and the past days that a request on ``run_day`` must cover.

    An hour is there when a stored or landed row has the place's city and that time.
    Registry entries without coordinates can't be fetched and are left out; entries
    that are listed twice count once. A city's hours are gathered as a set, which the
    span of days bounds.
    """
    first, end = ((d - date(1970, 1, 1)).days * 24 for d in (first_day, run_day))
    there = silver.select("city", "time").unionByName(keyed(bronze).select("city", "time"))
    hours = _whole_hours(there).select("city", _hour("time").alias("hour")).filter(F.col("hour").between(first, end - 1))
    stored = hours.groupBy("city").agg(F.collect_set("hour").alias("_stored"))
    places = locations.filter("latitude is not null and longitude is not null").groupBy(*LOCATION_COLUMNS).agg(F.min("location_id").alias("location_id"))
    wanted = F.sequence(F.lit(first).cast("bigint"), F.lit(end - 1).cast("bigint")) if end > first else F.array().cast("array<bigint>")
    missing = F.array_except(wanted, F.coalesce("_stored", F.array().cast("array<bigint>")))
    short = places.join(stored, "city", "left").withColumn("_missing", missing).filter(F.size("_missing") > 0)
    return short.select(
        "location_id", "city", "country", "latitude", "longitude", F.size("_missing").cast("bigint").alias("missing_hours"),
        F.timestamp_seconds(F.array_min("_missing") * 3600).alias("first_missing"), F.timestamp_seconds(F.array_max("_missing") * 3600).alias("last_missing"),
    ).withColumn("past_days", F.date_diff(F.lit(run_day), utc_date("first_missing")))
