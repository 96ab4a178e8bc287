"""Reply validation and flattening on hand-made bodies, against a plain-Python version."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from skyfold.operators import payload as PL
from skyfold.schemas import API_RESPONSE_COLUMNS, MEASURES

RUN = datetime(2026, 5, 1, 6, 0, 0)
HOURS = ["2026-04-29T00:00", "2026-04-29T01:00", "2026-04-29T02:00:00"]


def _hourly(**over):
    doc = {"time": HOURS}
    for m in MEASURES:
        doc[m.name] = [1.5, None, 3.25] if not m.whole else [50.0, 60, None]
    doc.update(over)
    return doc


# Made-up replies covering the shapes a weather service can return.
BODIES = {
    1: json.dumps({"latitude": 1.0, "hourly": _hourly(), "hourly_units": {"temperature_2m": "°C"}}),
    2: None,
    3: "<html>502 Bad Gateway</html>",
    4: '{"hourly": {"time": ["2026-04-29T00:00"',
    5: "{}",
    6: json.dumps({"error": True, "reason": "Latitude must be in range"}),
    7: json.dumps({"error": False, "hourly": _hourly(temperature_2m=[9.0])}),
    8: json.dumps({"error": 0, "hourly": _hourly(cloud_cover=None)}),
    9: json.dumps({"error": "", "hourly": {"time": HOURS}}),
    10: json.dumps({"error": [], "hourly": None}),
    11: json.dumps({"error": {}, "hourly": _hourly(wind_speed_10m=[1, 2, 3, 4, 5])}),
    12: json.dumps({"error": "yes", "reason": "quota"}),
    13: "[1, 2, 3]",
    14: json.dumps({"hourly": {"time": [], "temperature_2m": []}}),
    15: json.dumps({"hourly": _hourly(time=None)}),
}
ERRORS = {2: "timeout after 5 attempts", 3: "bad gateway", 4: "truncated"}


def _responses(spark):
    rows = []
    for rid, body in BODIES.items():
        country = None if rid == 7 else "AR"
        rows.append((rid, 100 + rid, f"City {rid}", country, -34.6, -58.4, RUN, 2, 1,
                     1 if body else 5, ERRORS.get(rid), body))
    schema = ("response_id bigint, location_id bigint, city string, country string, latitude double, "
              "longitude double, requested_at timestamp, past_days int, forecast_days int, attempts int, "
              "error string, body string")
    return spark.createDataFrame(rows, schema).select(*API_RESPONSE_COLUMNS)


def _expected_status(body):
    if body is None:
        return "fetch_failed"
    try:
        doc = json.loads(body)
    except ValueError:
        return "malformed"
    if not isinstance(doc, dict):
        return "malformed"
    return "api_error" if doc.get("error") else "ok"


def _brute_force_rows(rid, body):
    """One row per element of hourly.time, measures by position."""
    doc = json.loads(body)
    hourly = doc.get("hourly") or {}
    times = hourly.get("time") or []
    out = []
    for i, t in enumerate(times):
        row = [rid, i, t]
        for m in MEASURES:
            arr = hourly.get(m.name) or []
            v = arr[i] if i < len(arr) else None
            row.append(None if v is None else (int(v) if m.whole else float(v)))
        out.append(tuple(row))
    return out


def test_status_reason_and_hours(spark):
    got = {r.response_id: r for r in PL.payload_status(PL.decode(_responses(spark))).collect()}
    for rid, body in BODIES.items():
        st = _expected_status(body)
        assert got[rid].status == st, rid
        if st == "ok":
            hourly = (json.loads(body).get("hourly") or {})
            assert got[rid].hours == len(hourly.get("time") or []), rid
            assert got[rid].reason is None
        else:
            assert got[rid].hours is None
    assert got[6].reason == "Latitude must be in range"
    assert got[12].reason == "quota"
    assert got[2].reason == ERRORS[2] and got[3].reason == ERRORS[3]


def test_flatten_matches_brute_force(spark):
    flat = PL.flatten_ok(PL.decode(_responses(spark)))
    cols = ["response_id", "position", "time", *[m.name for m in MEASURES]]
    got = sorted(tuple(r) for r in flat.select(*cols).collect())
    want = []
    for rid, body in BODIES.items():
        if _expected_status(body) == "ok":
            want += _brute_force_rows(rid, body)
    assert got == sorted(want)


def test_location_comes_from_the_row_and_run_stamp(spark):
    flat = PL.flatten_ok(PL.decode(_responses(spark))).filter("response_id = 1").collect()
    assert {(r.city, r.latitude, r.extracted_at) for r in flat} == {("City 1", -34.6, RUN)}


def test_rejected_and_bronze_split(spark):
    decoded = PL.decode(_responses(spark))
    rejected = {r.response_id: r for r in PL.rejected(decoded).collect()}
    assert rejected[7].status == "invalid_location" and rejected[7].reason == "country"
    ok_complete = [rid for rid, b in BODIES.items() if _expected_status(b) == "ok" and rid != 7]
    assert set(rejected) == set(BODIES) - set(ok_complete)
    bronze = PL.bronze_rows(decoded)
    assert bronze.count() == sum(len(_brute_force_rows(r, BODIES[r])) for r in ok_complete)


def test_array_length_mismatches(spark):
    got = {(r.response_id, r.measure): (r.time_len, r.array_len)
           for r in PL.array_length_mismatches(PL.decode(_responses(spark))).collect()}
    assert got[(7, "temperature_2m")] == (3, 1)
    assert got[(8, "cloud_cover")] == (3, None)
    assert got[(11, "wind_speed_10m")] == (3, 5)
    assert (1, "temperature_2m") not in got
    assert all(rid != 10 for rid, _ in got)


@pytest.mark.parametrize("hours", [0, 3])
def test_run_summary_counts(spark, hours):
    decoded = PL.decode(_responses(spark))
    summary = PL.run_summary(decoded).collect()
    assert len(summary) == 1
    s = summary[0]
    assert s.responses == len(BODIES) and s.locations == len(BODIES)
    assert s.succeeded + s.failed == s.locations
    assert s.rows == PL.bronze_rows(decoded).count()
