"""Input that is cut off, repeated, out of range or written by another tool. All of it is made up."""

from __future__ import annotations

import http.client
import json
import tempfile
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import data_folder
from skyfold.functions import payload as P
from skyfold.functions.numeric import mean_of, total
from skyfold.operators import payload as PL
from skyfold.operators import quality
from skyfold.plans import queries as Q
from skyfold.session import use_utc
from skyfold.schemas import API_RESPONSE_COLUMNS, bronze_schema
from skyfold.sources import forecast_api as FA

RUN = datetime(2026, 5, 1, 6)


def _scratch(spark) -> str:
    return tempfile.mkdtemp(prefix="odd-", dir=spark.conf.get("spark.checkpoint.dir"))


def _reply(number: int, body: str | None) -> dict:
    known = {"response_id": number, "location_id": number, "city": f"c{number}", "country": "EC", "latitude": 0.5, "longitude": 1.5,
             "requested_at": RUN, "past_days": 2, "forecast_days": 1, "attempts": 1, "error": None, "body": body}
    return {c: known[c] for c in API_RESPONSE_COLUMNS}


def _replies(spark, *bodies: str | None):
    like = spark.read.parquet(f"{data_folder('sf0.001')}/api_responses.parquet").select(*API_RESPONSE_COLUMNS)
    return spark.createDataFrame([tuple(_reply(k, b).values()) for k, b in enumerate(bodies)], like.schema)


def test_a_body_is_exactly_one_object(spark):
    bodies = ['{"a": 1}', ' {"a": {"b": [1]}}\n', '{"a": 1}{"b": 2}', '{"a": 1} x }', '{"a": 1}, {"b": 2}', '{"a": 1}, null, {"b": 2}', '[{"a": 1}]', "{", "", '{"a": 1}],[{"b": 2}', '{"a": 1},1,{"b": 2}', '{"a": 1, "a": 2}']
    rows = use_utc(spark).createDataFrame([(k, b) for k, b in enumerate(bodies)], "k int, body string")
    found = rows.select("k", P.parse_object(F.col("body")).isNotNull().alias("ok")).orderBy("k").collect()
    assert [r["ok"] for r in found] == [True, True] + [False] * 9 + [True]


def test_a_percentage_out_of_range_is_null(spark):
    body = json.dumps({"hourly": {"time": ["2026-05-01T00:00", "2026-05-01T01:00"], "relative_humidity_2m": [1e30, 50.0]}})
    rows = PL.flatten_ok(PL.decode(_replies(spark, body))).orderBy("position").collect()
    assert [r["relative_humidity_2m"] for r in rows] == [None, 50]


def _landed(spark, city: str):
    return spark.createDataFrame([(city, "EC", -0.2, -78.5, "2026-05-01T00:00", RUN, 1.0, 50, 1.0, 0.0, 5.0, 1000.0, 20, RUN.date())], bronze_schema())


def test_daily_report_keeps_places_without_country(spark):
    folder = data_folder("sf0.01")
    days = Q.first_per_key(spark, folder).select("city", "country", "latitude", "longitude", F.to_date("time").alias("day")).distinct()
    report = Q.flagship(spark, folder)
    assert report.count() == days.count()
    assert report.where("country is null").count() == days.where("country is null").count() > 0


def test_no_hour_is_missing_within_an_hour(spark):
    rows = spark.createDataFrame([("half", datetime(2026, 5, 1, 10, 30)), ("gap", datetime(2026, 5, 1, 10)), ("gap", datetime(2026, 5, 1, 12))], "city string, time timestamp")
    assert [tuple(r) for r in quality.missing_hours(rows).select("city", "time").collect()] == [("gap", datetime(2026, 5, 1, 11))]


def test_nan_is_no_reading(spark):
    rows = spark.createDataFrame([(float("nan"),), (10.0,), (None,)], "x double")
    assert rows.agg(mean_of(total(F.col("x")), 2)).first()[0] == 10.0


def test_a_reply_that_is_cut_off_fails_one_try(monkeypatch):
    def broken(*args, **kwargs):
        raise http.client.IncompleteRead(b"{")

    monkeypatch.setattr(FA.urllib.request, "urlopen", broken)
    with pytest.raises(FA.TransportError):
        FA.UrlTransport().get(FA.Request("http://weather.invalid", {}, 1.0))


def test_a_location_without_coordinates_is_not_asked_for(spark):
    places = spark.createDataFrame([(1, None, 2.0, 2, 1)], "location_id long, latitude double, longitude double, past_days int, forecast_days int")
    row = FA.fetch(places, "http://weather.invalid").first()
    assert (row["attempts"], row["error"], row["attempt_log"]) == (0, "location without coordinates", [])
