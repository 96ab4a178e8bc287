"""Data-quality audits of the registry, the landed rows and the hourly history.

Each audit is a grouped aggregate keyed by what it reports on. City compares
as exact text everywhere except in :func:`city_name_variants`, whose point is
to find texts that differ only in form.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.types import StringType
from pyspark.sql import functions as F

from skyfold.functions.payload import missing_names
from skyfold.functions.time import floor_hours_between, hour_format, hours_between, utc_date
from skyfold.operators.silver import absent_from, key_frame, keyed
from skyfold.session import ship_package

_PLACE = ("country", "latitude", "longitude")


def location_check(locations: DataFrame) -> DataFrame:
    """Registry rows with an issue: missing values, repeated entries, shared names.

    ``repeated``: another row has the same city, country and coordinates.
    ``shared_name``: another row has the same city but another place.
    NULLs count as equal in both.
    """
    entry = Window.partitionBy("city", *_PLACE)
    name = Window.partitionBy("city")
    place = F.struct(*_PLACE)
    checked = locations.select(
        "location_id",
        missing_names(("city", *_PLACE)).alias("missing"),
        (F.count(F.lit(1)).over(entry) > 1).alias("repeated"),
        (F.min(place).over(name) != F.max(place).over(name)).alias("shared_name"),
    )
    return checked.filter((F.size("missing") > 0) | F.col("repeated") | F.col("shared_name"))


def time_format_profile(bronze: DataFrame) -> DataFrame:
    """Rows per hour-text layout: minutes, seconds, other or null."""
    return bronze.groupBy(hour_format("time").alias("format")).agg(F.count(F.lit(1)).alias("rows"))


def bronze_run_counts(bronze: DataFrame) -> DataFrame:
    """Rows and distinct hour texts per extraction run and city."""
    return bronze.groupBy("extracted_at", "city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("time").alias("hours"),
    )


def name_collisions(bronze: DataFrame) -> DataFrame:
    """City names carried by more than one (country, latitude, longitude)."""
    places = bronze.filter(F.col("city").isNotNull()).select("city", *_PLACE).distinct()
    per_name = places.groupBy("city").agg(
        F.count(F.lit(1)).alias("places"),
        F.array_sort(F.collect_set("country")).alias("countries"),
    )
    return per_name.filter(F.col("places") > 1)


@F.pandas_udf(StringType())
def normalized_name(names: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, lower case."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def city_name_variants(locations: DataFrame, bronze: DataFrame) -> DataFrame:
    """Normalised names reached by two or more distinct original city texts.

    Only distinct texts reach the Python normaliser; Bronze is reduced to
    one row per text with its row count first.
    """
    ship_package(bronze.sparkSession)
    counts = bronze.filter(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
    registry = locations.filter(F.col("city").isNotNull()).select("city").distinct()
    texts = counts.join(registry, "city", "full_outer").select("city", F.coalesce("rows", F.lit(0)).alias("rows"))
    normalized = texts.withColumn("normalized", normalized_name("city"))
    grouped = normalized.groupBy("normalized").agg(
        F.array_sort(F.collect_list("city")).alias("variants"),
        F.sum("rows").cast("bigint").alias("rows"),
    )
    return grouped.filter(F.size("variants") >= 2)


def location_drift(bronze: DataFrame) -> DataFrame:
    """Coordinates per (city, country) for pairs seen at more than one place."""
    coords = bronze.filter(F.col("city").isNotNull()).groupBy("city", *_PLACE).agg(
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
        F.count(F.lit(1)).alias("rows"),
    )
    pair = Window.partitionBy("city", "country")
    return coords.withColumn("_n", F.count(F.lit(1)).over(pair)).filter(F.col("_n") > 1).drop("_n")


def silver_duplicate_keys(silver: DataFrame) -> DataFrame:
    """Keys stored more than once, with the places and extractions behind them.

    Only rows of repeated keys reach the distinct counts, which multiply their input.
    """
    repeated = silver.groupBy(F.col("city").alias("_city"), F.col("time").alias("_time")).count().filter(F.col("count") > 1)
    same_key = F.col("city").eqNullSafe(F.col("_city")) & F.col("time").eqNullSafe(F.col("_time"))
    return silver.join(repeated, same_key, "left_semi").groupBy("city", "time").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*_PLACE)).alias("places"),
        F.count_distinct("extracted_at").alias("extractions"),
    )


def daily_coverage(silver: DataFrame) -> DataFrame:
    """Rows and distinct hours per city and UTC date, with the hours missing from 24."""
    per_day = silver.groupBy("city", utc_date("time").alias("fecha")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("time").alias("hours"),
    )
    return per_day.withColumn("missing_hours", (F.lit(24) - F.col("hours")).cast("bigint"))


def missing_hours(silver: DataFrame) -> DataFrame:
    """Every whole UTC hour between a city's first and last stored hour that it lacks.

    Each city's span is expanded into hours and anti-joined with the stored
    keys, so the work spreads by (city, hour) and a city with very many
    rows is not gathered into one task.
    """
    bounds = silver.groupBy("city").agg(F.min("time").alias("lo"), F.max("time").alias("hi"))
    first = F.timestamp_seconds(F.ceil(F.unix_seconds("lo") / 3600) * 3600)
    hours = bounds.filter(first <= F.col("hi")).select(
        "city", F.explode(F.sequence(first, F.col("hi"), F.expr("INTERVAL 1 HOUR"))).alias("time")
    )
    return absent_from(hours, silver)


def location_history_span(silver: DataFrame) -> DataFrame:
    """Per city: first and last hour, rows, distinct hours and places sharing the name.

    Hours and places are counted apart: each side then shuffles its own short keys only.
    """
    per_place = silver.groupBy("city", *_PLACE).agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.count(F.lit(1)).alias("rows")
    )
    spans = per_place.groupBy("city").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("places"),
    )
    hours = silver.select(F.col("city").alias("_city"), "time").distinct().groupBy("_city").agg(F.count("time").alias("hours"))
    return spans.join(hours, F.col("city").eqNullSafe(F.col("_city"))).select(
        "city", "first_time", "last_time", "rows", "hours", "places"
    )


def new_keys(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Keys in landed rows that the history lacks, with first arrival and copies."""
    per_key = keyed(bronze).groupBy("city", "time").agg(
        F.min("extracted_at").alias("first_extracted_at"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("extracted_at").alias("extractions"),
    )
    return absent_from(per_key, silver)


def late_keys(bronze: DataFrame, silver: DataFrame, min_lag_hours: float = 72.0) -> DataFrame:
    """New keys that first arrived more than ``min_lag_hours`` after their hour."""
    lag = hours_between("first_extracted_at", "time")
    return new_keys(bronze, silver).select(
        "city", "time", "first_extracted_at", lag.alias("lag_hours")
    ).filter(F.col("lag_hours") > min_lag_hours)


def files_with_new_rows(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per landed file: rows, keyed rows and rows whose key the history lacks."""
    totals = bronze.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("city").isNotNull() & F.col("time").isNotNull(), F.lit(1))).alias("keyed_rows"),
    )
    fresh = absent_from(keyed(bronze).select("source_file", "city", "time"), silver)
    new = fresh.groupBy("source_file").agg(F.count(F.lit(1)).alias("new_rows"))
    return totals.join(new, "source_file", "left").select(
        "source_file", "rows", "keyed_rows", F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows")
    )


def run_overlap(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per run: distinct keys, those seen earlier (in the history or an earlier run), new ones."""
    runs = keyed(bronze).select("city", "time", "extracted_at").distinct()
    first_run = F.min("extracted_at").over(Window.partitionBy("city", "time"))
    stored = key_frame(silver).distinct().withColumn("_stored", F.lit(True))
    flagged = runs.withColumn("_first", first_run).join(stored, ["city", "time"], "left")
    seen = F.col("_stored").isNotNull() | (F.col("extracted_at") > F.col("_first"))
    per_run = flagged.groupBy("extracted_at").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(seen, F.lit(1))).alias("seen_before"),
    )
    return per_run.withColumn("new_keys", F.col("keys") - F.col("seen_before"))


def revision_spread(bronze: DataFrame) -> DataFrame:
    """Keys extracted by two or more runs, with the spread of their temperatures."""
    per_key = keyed(bronze).groupBy("city", "time").agg(
        F.count_distinct("extracted_at").alias("extractions"),
        F.min("temperature_2m").alias("temp_min"),
        F.max("temperature_2m").alias("temp_max"),
    )
    return per_key.filter(F.col("extractions") >= 2).withColumn(
        "temp_range", F.col("temp_max") - F.col("temp_min")
    )


def forecast_error_by_lead(bronze: DataFrame) -> DataFrame:
    """Mean absolute temperature difference from an hour's latest extraction, by lead time.

    The reference value of a key is the mean temperature of its rows at its
    latest extraction; each row of an earlier extraction is one pair, filed
    under the whole hours from its extraction to the hour.

    The reference values come from partial aggregates (one small row per
    key and extraction) and are joined back to the rows, so a key with very
    many copies is split by the join instead of gathered into one window.
    """
    rows = keyed(bronze).filter(F.col("temperature_2m").isNotNull()).select(
        "city", "time", "extracted_at", "temperature_2m"
    )
    per_run = rows.groupBy("city", "time", "extracted_at").agg(
        F.sum("temperature_2m").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    latest = per_run.groupBy("city", "time").agg(
        F.max("extracted_at").alias("_latest"),
        F.max_by(F.struct("_sum", "_n"), F.col("extracted_at")).alias("_at_latest"),
    ).select("city", "time", "_latest", (F.col("_at_latest._sum") / F.col("_at_latest._n")).alias("_ref"))
    pairs = rows.join(latest, ["city", "time"]).filter(F.col("extracted_at") < F.col("_latest")).select(
        floor_hours_between("time", "extracted_at").alias("lead_hours"),
        F.abs(F.col("temperature_2m") - F.col("_ref")).alias("_diff"),
    )
    return pairs.groupBy("lead_hours").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("_diff").alias("mean_abs_diff"),
    )
