"""Distributed fetch of hourly forecast documents, one request per location and run.

Requests are rows of a DataFrame; ``mapInPandas`` sends each partition's
requests through one transport, so the
number of partitions caps how many requests run at once. A request is
tried up to ``attempts`` times: a transport error (timeout, refused
connection), an HTTP status of 400 or more, a body that is not one JSON
object, and a body whose ``error`` field is truthy all count as failures.
The wait before try ``k + 1`` is ``backoff_s * k`` seconds; there is no
wait after the last try.

The service may answer differently when asked again, so a fetch must be
written out once and read back before anything else uses it (see
:func:`skyfold.plans.jobs.fetch_and_store`).
"""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.schemas import MEASURES, Measure
from skyfold.session import ship_package

# Default request window: two days back, one forecast day.
PAST_DAYS = 2
FORECAST_DAYS = 1
# Per-try timeout, tries per request and base of the linear backoff.
TIMEOUT_S = 30.0
ATTEMPTS = 5
BACKOFF_S = 2.0

# Outcome of one try, as written to the attempt log.
OK = "ok"
TIMEOUT = "timeout"
HTTP_ERROR = "http_error"
BAD_JSON = "bad_json"
API_ERROR = "api_error"

ATTEMPT_TYPE = T.StructType([
    T.StructField("attempt", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("elapsed_ms", T.LongType()),
])

FETCH_COLUMNS = T.StructType([
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("attempt_log", T.ArrayType(ATTEMPT_TYPE)),
])


@dataclass
class Request:
    """One GET: endpoint, query parameters, timeout and the request row's columns."""

    url: str
    params: dict
    timeout: float
    row: dict = field(default_factory=dict)


class TransportError(Exception):
    """No HTTP answer arrived (timeout, refused or reset connection)."""


class UrlTransport:
    """HTTP GET with the standard library; one instance per task, which keeps its connections open.

    A server may close an idle connection at any time, so a request that fails on a
    used one is sent again on a new one. Redirects and proxies are left to urllib.
    """

    def __init__(self) -> None:
        self._open: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def get(self, request: Request) -> tuple[int, str]:
        url = f"{request.url}?{urllib.parse.urlencode(request.params)}"
        parts = urllib.parse.urlsplit(url)
        proxied = parts.scheme in urllib.request.getproxies() and not urllib.request.proxy_bypass(parts.hostname or "")
        try:
            answer = None if proxied else self._kept_open(parts, request.timeout)
            if answer is None or answer[0] in (301, 302, 303, 307, 308):
                answer = self._once(url, request.timeout)
        except (OSError, http.client.HTTPException) as exc:
            raise TransportError(str(exc)) from exc
        return answer[0], answer[1].decode("utf-8", errors="replace")

    def _kept_open(self, parts: urllib.parse.SplitResult, timeout: float) -> tuple[int, bytes]:
        server = parts.scheme, parts.netloc
        used = self._open.pop(server, None)
        if used is not None:
            try:
                return self._ask(used, server, parts)
            except (ConnectionError, http.client.RemoteDisconnected, http.client.CannotSendRequest):
                pass
        kind = http.client.HTTPSConnection if parts.scheme == "https" else http.client.HTTPConnection
        return self._ask(kind(parts.netloc, timeout=timeout), server, parts)

    def _ask(self, connection: http.client.HTTPConnection, server: tuple[str, str], parts: urllib.parse.SplitResult) -> tuple[int, bytes]:
        try:
            connection.request("GET", f"{parts.path or '/'}?{parts.query}")
            reply = connection.getresponse()
            answer = reply.status, reply.read()
        except BaseException:
            connection.close()
            raise
        self._open[server] = connection
        return answer

    @staticmethod
    def _once(url: str, timeout: float) -> tuple[int, bytes]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as reply:
                return reply.status, reply.read()
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read()


def _truthy(value) -> bool:
    return bool(value)


def classify_answer(status: int, text: str | None) -> tuple[str, str | None]:
    """Outcome of one answer and, for failures, why."""
    if status >= 400:
        return HTTP_ERROR, f"HTTP {status}"
    try:
        doc = json.loads(text) if text is not None else None
    except ValueError as exc:
        return BAD_JSON, f"invalid JSON: {exc}"
    if not isinstance(doc, dict):
        return BAD_JSON, "reply is not a JSON object"
    if _truthy(doc.get("error")):
        return API_ERROR, f"API error: {doc.get('reason')}"
    return OK, None


def fetch_one(transport, request: Request, attempts: int = ATTEMPTS, backoff_s: float = BACKOFF_S,
              sleep: Callable[[float], None] = time.sleep,
              clock: Callable[[], float] = time.time) -> dict:
    """Try one request until it succeeds or ``attempts`` tries failed.

    Returns the tries made, the final error (None on success), the last body
    received (None when none arrived) and one log entry per try.
    """
    body, error, log = None, None, []
    for k in range(1, attempts + 1):
        started = clock()
        status = None
        try:
            status, text = transport.get(request)
            body = text
            outcome, error = classify_answer(status, text)
        except TransportError as exc:
            outcome, error = TIMEOUT, f"no reply: {exc}"
        elapsed = int(round((clock() - started) * 1000))
        log.append({"attempt": k, "started_at": pd.Timestamp(round(started * 1_000_000), unit="us"), "http_status": status,
                    "outcome": outcome, "elapsed_ms": elapsed})
        if outcome == OK:
            return {"attempts": k, "error": None, "body": body, "attempt_log": log}
        if k < attempts:
            sleep(backoff_s * k)
    return {"attempts": attempts, "error": error, "body": body, "attempt_log": log}


def request_params(row: dict, measures: tuple[Measure, ...]) -> dict:
    return {
        "latitude": row["latitude"],
        "longitude": row["longitude"],
        "hourly": ",".join(m.name for m in measures),
        "timezone": "UTC",
        "past_days": int(row["past_days"]),
        "forecast_days": int(row["forecast_days"]),
    }


def fetch(requests: DataFrame, endpoint: str, transport_factory: Callable[[], object] = UrlTransport,
          measures: tuple[Measure, ...] = MEASURES, attempts: int = ATTEMPTS, backoff_s: float = BACKOFF_S,
          timeout_s: float = TIMEOUT_S, sleep: Callable[[float], None] = time.sleep,
          parallelism: int | None = None) -> DataFrame:
    """Fetch one document per request row.

    ``requests`` needs latitude, longitude, past_days and forecast_days;
    all its columns are kept and ``attempts``, ``error``, ``body`` and
    ``attempt_log`` are added. A row without coordinates isn't asked for; it
    gets an error and no tries. ``parallelism`` sets the number of tasks,
    and with it the number of requests in flight at once.
    """
    ship_package(requests.sparkSession)
    if parallelism:
        requests = requests.repartition(parallelism)
    out_schema = T.StructType(list(requests.schema.fields) + list(FETCH_COLUMNS.fields))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for frame in frames:
            results = []
            for row in frame.to_dict("records"):
                if pd.isna(row["latitude"]) or pd.isna(row["longitude"]):
                    results.append({"attempts": 0, "error": "location without coordinates", "body": None, "attempt_log": []})
                    continue
                req = Request(endpoint, request_params(row, measures), timeout_s, row)
                results.append(fetch_one(transport, req, attempts, backoff_s, sleep))
            extra = pd.DataFrame(results, columns=list(FETCH_COLUMNS.fieldNames()), index=frame.index)
            yield pd.concat([frame, extra], axis=1)

    return requests.mapInPandas(run, out_schema)


def run_requests(locations: DataFrame, requested_at: F.Column, past_days: int = PAST_DAYS,
                 forecast_days: int = FORECAST_DAYS) -> DataFrame:
    """One request per location for a run at ``requested_at``."""
    return locations.select(
        "location_id", "city", "country", "latitude", "longitude",
        requested_at.alias("requested_at"),
        F.lit(past_days).cast("int").alias("past_days"),
        F.lit(forecast_days).cast("int").alias("forecast_days"),
    )


def replies(fetched: DataFrame) -> DataFrame:
    """The stored-reply layout: one row per request, with its id."""
    return fetched.select(
        F.xxhash64("location_id", "requested_at").alias("response_id"),
        "location_id", "city", "country", "latitude", "longitude", "requested_at",
        "past_days", "forecast_days", "attempts", "error", "body",
    )


def attempt_log(fetched: DataFrame) -> DataFrame:
    """The per-try log of a fetch: one row per try."""
    tries = fetched.select(
        F.xxhash64("location_id", "requested_at").alias("response_id"),
        F.explode("attempt_log").alias("a"),
    )
    return tries.select(
        F.xxhash64("response_id", "a.attempt").alias("attempt_id"), "response_id",
        "a.attempt", "a.started_at", "a.http_status", "a.outcome", "a.elapsed_ms",
    )
