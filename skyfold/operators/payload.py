"""Validation and flattening of stored weather-service replies.

The service answers with one JSON document per location and run whose
``hourly`` object holds parallel arrays: ``time`` and one array per measure,
aligned by position. These operators decode each body once, classify it,
and turn accepted replies into one row per hour without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions import payload as P
from skyfold.functions.time import try_parse_hour, utc_date, utc_midnight
from skyfold.schemas import MEASURES, REQUIRED_COLUMNS, Measure


def decode(responses: DataFrame, measures: tuple[Measure, ...] = MEASURES) -> DataFrame:
    """Add ``status``, ``reason``, ``hours``, ``hourly`` and ``hourly_object`` to replies.

    ``status`` is fetch_failed (no body), malformed (not one JSON object),
    api_error (truthy ``error`` field) or ok. ``reason`` is the body's reason
    for API errors and the stored fetch error for the first two. ``hours`` is
    the length of ``hourly.time`` for ok replies, 0 when it is absent.
    The body itself is dropped once parsed.
    """
    doc = P.parse_object(F.col("body"))
    st = P.status(F.col("body"), doc)
    hourly = P.hourly(doc, measures)
    decoded = (
        responses.withColumn("_doc", doc)
        .withColumn("status", st)
        .withColumn(
            "reason",
            F.when(F.col("status") == P.API_ERROR, F.try_variant_get("_doc", "$.reason", "string"))
            .when(F.col("status").isin(P.FETCH_FAILED, P.MALFORMED), F.col("error")),
        )
        .withColumn("hourly", F.when(F.col("status") == P.OK, hourly))
        .withColumn("hourly_object", (F.col("status") == P.OK) & P.has_hourly_object(F.col("_doc")))
        .withColumn(
            "hours",
            F.when(F.col("status") == P.OK, F.coalesce(F.array_size("hourly.time"), F.lit(0))),
        )
    )
    return decoded.drop("_doc", "body")


def payload_status(decoded: DataFrame) -> DataFrame:
    """One row per reply with its status, reason and hour count."""
    return decoded.select(
        "response_id", "location_id", "requested_at", "status", "reason",
        F.col("hours").cast("int").alias("hours"),
    )


def is_accepted() -> Column:
    """An ok reply for a location whose country and coordinates are all known."""
    cond = F.col("status") == P.OK
    for c in REQUIRED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(is_accepted())


def rejected(decoded: DataFrame) -> DataFrame:
    """Quarantine of replies that yield no Bronze rows, with status and reason.

    An ok reply for an incomplete location is ``invalid_location``, its reason
    the comma-joined names of the missing location columns.
    """
    return decoded.filter(~is_accepted()).select(
        "response_id", "location_id", "requested_at",
        F.when(F.col("status") == P.OK, F.lit(P.INVALID_LOCATION)).otherwise(F.col("status")).alias("status"),
        F.when(F.col("status") == P.OK, F.array_join(P.missing_names(REQUIRED_COLUMNS), ","))
        .otherwise(F.col("reason")).alias("reason"),
    )


def _hour_rows(measures: tuple[Measure, ...]) -> Column:
    """Array of per-hour structs built from the parallel arrays.

    Driven by ``hourly.time`` alone: a shorter, absent or null measure array
    gives NULL and surplus elements are ignored. Building the structs before
    exploding keeps the arrays out of every output row.
    """
    def one_hour(t: Column, i: Column) -> Column:
        fields = [i.alias("position"), t.alias("time")]
        for m in measures:
            v = F.get(F.col(f"hourly.{m.name}"), i)
            fields.append((v.try_cast("bigint") if m.whole else v).alias(m.name))
        return F.struct(*fields)

    return F.transform(F.col("hourly.time"), one_hour)


def flatten(decoded: DataFrame, measures: tuple[Measure, ...] = MEASURES) -> DataFrame:
    """One row per reply and position of ``hourly.time``, location from the reply row.

    ``extracted_at`` is the run instant ``requested_at``; whole-number
    percentages written as ``50.0`` become integers, and one too large for an
    integer becomes NULL.
    """
    rows = decoded.select(
        "response_id", "city", "country", "latitude", "longitude",
        F.col("requested_at").alias("extracted_at"),
        F.explode(_hour_rows(measures)).alias("h"),
    )
    return rows.select(
        "response_id",
        F.col("h.position").cast("int").alias("position"),
        "city", "country", "latitude", "longitude",
        F.col("h.time").alias("time"),
        "extracted_at",
        *[F.col(f"h.{m.name}").alias(m.name) for m in measures],
    )


def flatten_ok(decoded: DataFrame, measures: tuple[Measure, ...] = MEASURES) -> DataFrame:
    """Flattened rows of every ok reply, complete location or not."""
    return flatten(decoded.filter(F.col("status") == P.OK), measures)


def bronze_rows(decoded: DataFrame, measures: tuple[Measure, ...] = MEASURES) -> DataFrame:
    """Bronze rows of the accepted replies, partition date included."""
    flat = flatten(accepted(decoded), measures)
    return flat.select(
        "city", "country", "latitude", "longitude", "time", "extracted_at",
        *[m.name for m in measures],
        utc_date("extracted_at").alias("extracted_date"),
    )


def array_length_mismatches(decoded: DataFrame, measures: tuple[Measure, ...] = MEASURES) -> DataFrame:
    """Ok replies with an ``hourly`` object whose measure arrays do not match ``time``.

    One row per reply and measure whose array is absent, null, or of another
    length than ``hourly.time``.
    """
    ok = decoded.filter(F.col("hourly_object"))
    time_len = F.coalesce(F.array_size("hourly.time"), F.lit(0))
    per_measure = F.array(*[
        F.struct(F.lit(m.name).alias("measure"), F.array_size(f"hourly.{m.name}").alias("array_len"))
        for m in measures
    ])
    exploded = ok.select("response_id", time_len.alias("time_len"), F.inline(per_measure))
    return exploded.filter(
        F.col("array_len").isNull() | (F.col("array_len") != F.col("time_len"))
    ).select(
        "response_id", "measure",
        F.col("time_len").cast("int").alias("time_len"),
        F.col("array_len").cast("int").alias("array_len"),
    )


def window_coverage(decoded: DataFrame) -> DataFrame:
    """Whether each ok reply covers its requested window of whole days.

    The window runs from midnight UTC ``past_days`` before the run date
    through the end of the last forecast day.
    """
    ok = decoded.filter(F.col("status") == P.OK)
    parsed = F.transform(F.col("hourly.time"), lambda t: try_parse_hour(t))
    out = ok.select(
        "response_id",
        (F.lit(24) * (F.col("past_days") + F.col("forecast_days"))).cast("int").alias("expected_hours"),
        F.col("hours").cast("int").alias("hours"),
        F.array_min(parsed).alias("first_time"),
        F.array_max(parsed).alias("last_time"),
        utc_midnight("requested_at", F.col("past_days")).alias("window_start"),
    )
    return out.withColumn(
        "complete",
        F.coalesce(
            (F.col("hours") == F.col("expected_hours")) & (F.col("first_time") == F.col("window_start")),
            F.lit(False),
        ),
    )


def run_location_state(decoded: DataFrame) -> DataFrame:
    """Per run and location: replies, whether any was accepted, and its Bronze rows."""
    return decoded.groupBy("requested_at", "location_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.max(is_accepted().cast("int")).alias("ok"),
        F.sum(F.when(is_accepted(), F.col("hours")).otherwise(F.lit(0))).alias("rows"),
    )


def summarize_runs(per_location: DataFrame) -> DataFrame:
    """Per run from per-location state: replies, locations, succeeded, failed, rows."""
    return per_location.groupBy("requested_at").agg(
        F.sum("responses").cast("bigint").alias("responses"),
        F.count(F.lit(1)).cast("bigint").alias("locations"),
        F.sum("ok").cast("bigint").alias("succeeded"),
        (F.count(F.lit(1)) - F.sum("ok")).cast("bigint").alias("failed"),
        F.sum("rows").cast("bigint").alias("rows"),
    )


def run_summary(decoded: DataFrame) -> DataFrame:
    """Per run (``requested_at``): replies, locations, succeeded, failed, Bronze rows.

    A location succeeds when at least one of its replies is accepted, even
    one with no hours. Two aggregation levels keep a run with very many
    locations spread over tasks.
    """
    return summarize_runs(run_location_state(decoded))
