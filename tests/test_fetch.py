"""Forecast fetch: retries, waits and the distributed run, with a scripted transport."""

from __future__ import annotations

import http.client
import json
import sys
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from skyfold.operators import payload as PL
from skyfold.sources import forecast_api as FA

# Workers receive the scripted transport by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GOOD = json.dumps({"hourly": {"time": ["2026-05-01T00:00"], "temperature_2m": [10.0]}})


class Scripted:
    """Answers from a fixed script per city; made up for the tests."""

    SCRIPTS = {
        "Quito": ["ok"],
        "Lima": ["timeout", "http", "ok"],
        "Cusco": ["api", "bad", "timeout", "http", "api"],
    }

    def __init__(self):
        self.calls = {}

    def get(self, request):
        city = request.row["city"]
        k = self.calls.get(city, 0)
        self.calls[city] = k + 1
        step = self.SCRIPTS[city][k]
        if step == "timeout":
            raise FA.TransportError("timed out")
        if step == "http":
            return 503, "unavailable"
        if step == "bad":
            return 200, "<html>"
        if step == "api":
            return 200, json.dumps({"error": True, "reason": "rate limited"})
        return 200, GOOD


class Line:
    """Stands in for a connection: answers twice, then the server has hung up. Made up for the tests."""

    opened: list[Line] = []

    def __init__(self, server, timeout):
        self.server, self.asked, self.closed = server, [], False
        self.opened.append(self)

    def request(self, method, path):
        if len(self.asked) == 2:
            raise http.client.RemoteDisconnected("closed by the server")
        self.asked.append(path)

    def getresponse(self):
        return SimpleNamespace(status=404 if "missing" in self.asked[-1] else 200, read=lambda: "21 °C".encode())

    def close(self):
        self.closed = True


def test_connections_stay_open_between_requests(monkeypatch):
    monkeypatch.setattr(http.client, "HTTPSConnection", Line)
    monkeypatch.setattr(FA.urllib.request, "getproxies", dict)
    monkeypatch.setattr(Line, "opened", [])
    transport = FA.UrlTransport()
    answers = [transport.get(FA.Request("https://weather.invalid/v1", {"q": q}, 1.0)) for q in ("a b", "missing", "c")]
    assert answers == [(200, "21 °C"), (404, "21 °C"), (200, "21 °C")]
    first, second = Line.opened
    assert first.asked == ["/v1?q=a+b", "/v1?q=missing"] and first.closed
    assert second.asked == ["/v1?q=c"] and not second.closed


def test_a_new_connection_that_fails_is_no_reply(monkeypatch):
    def refuse(server, timeout):
        raise ConnectionRefusedError("refused")

    monkeypatch.setattr(http.client, "HTTPConnection", refuse)
    monkeypatch.setattr(FA.urllib.request, "getproxies", dict)
    with pytest.raises(FA.TransportError, match="refused"):
        FA.UrlTransport().get(FA.Request("http://weather.invalid/v1", {}, 1.0))


def test_retries_with_linear_waits_and_no_final_wait():
    waits = []
    r = FA.fetch_one(Scripted(), FA.Request("u", {}, 1.0, {"city": "Cusco"}), sleep=waits.append)
    assert r["attempts"] == 5 and r["error"].startswith("API error")
    assert waits == [2.0, 4.0, 6.0, 8.0]
    assert [a["outcome"] for a in r["attempt_log"]] == ["api_error", "bad_json", "timeout", "http_error", "api_error"]
    assert r["body"] == json.dumps({"error": True, "reason": "rate limited"})


def test_success_after_failures():
    waits = []
    r = FA.fetch_one(Scripted(), FA.Request("u", {}, 1.0, {"city": "Lima"}), sleep=waits.append)
    assert (r["attempts"], r["error"], r["body"]) == (3, None, GOOD)
    assert waits == [2.0, 4.0]


def test_distributed_fetch_and_validation(spark):
    locations = spark.createDataFrame(
        [(1, "Quito", "EC", -0.22, -78.52), (2, "Lima", "PE", -12.05, -77.04), (3, "Cusco", "PE", -13.5, -72.0)],
        "location_id bigint, city string, country string, latitude double, longitude double",
    )
    requests = FA.run_requests(locations, F.lit(datetime(2026, 5, 1, 6)).cast("timestamp"))
    fetched = FA.fetch(requests, "http://weather.invalid/forecast", Scripted, sleep=lambda s: None, parallelism=2)
    replies = FA.replies(fetched)
    got = {r.city: (r.attempts, r.error is None) for r in replies.collect()}
    assert got == {"Quito": (1, True), "Lima": (3, True), "Cusco": (5, False)}
    status = {r.location_id: r.status for r in PL.payload_status(PL.decode(replies)).collect()}
    assert status == {1: "ok", 2: "ok", 3: "api_error"}
    assert FA.attempt_log(fetched).count() == 9
