"""Filled gaps, rain events, fetch outages and table upkeep against plain Python, on made-up rows."""

from __future__ import annotations

import math
import random
import tempfile
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from conftest import data_folder
from skyfold.operators import gold as G
from skyfold.operators import hours as H
from skyfold.operators import runs as R
from skyfold.operators import sketches as K
from skyfold.plans import jobs as J
from skyfold.plans import queries as Q
from skyfold.schemas import MEASURES, bronze_schema, measure_names, silver_columns, silver_schema
from skyfold.session import use_utc
from skyfold.sources import tables as T
from skyfold.sources.store import VersionedTable, join_path
from skyfold.streaming import jobs as SJ
from tables import spark_rows

START = datetime(2026, 5, 1, tzinfo=timezone.utc)
PLACE = {"country": None, "latitude": 1.0, "longitude": 2.0}


def _scratch(spark) -> str:
    return tempfile.mkdtemp(prefix="hours-", dir=spark.conf.get("spark.checkpoint.dir"))


def _hours(spark, rows: list[dict]):
    base = dict.fromkeys(silver_columns()) | PLACE | {"extracted_at": START, "loaded_at": START}
    return use_utc(spark).createDataFrame([tuple((base | r).values()) for r in rows], silver_schema()).repartition(3)


def _plain(t: datetime) -> datetime:
    return t.replace(tzinfo=None)


def _rounded(x: Fraction, decimals: int) -> float:
    sign, size = (-1 if x < 0 else 1), abs(x) * 10**decimals
    return sign * math.floor(size + Fraction(1, 2)) / 10**decimals


def test_gaps_are_filled_on_straight_lines(spark):
    draw = random.Random(3)
    rows = []
    for city in "AB":
        for h in range(400):
            if draw.random() < 0.7 and not 100 <= h < 107 and not 200 <= h < 206:
                value = draw.choice([None, math.nan, math.inf, -3.7, 0.0005, 12.1, 8.25])
                rows.append({"city": city, "time": START + timedelta(hours=h), "temperature_2m": value, "precipitation": value, "cloud_cover": draw.choice([None, 7, 50])})
    later = [r | {"extracted_at": START + timedelta(days=1), "temperature_2m": 99.0} for r in rows[::5]]
    off_hour = [{"city": "A", "time": START + timedelta(minutes=30), "temperature_2m": 1.0}]
    got = {(r.city, r.t): r for r in H.filled_hours(_hours(spark, rows + later + off_hour + rows[:9])).withColumn("t", F.col("time").cast("timestamp_ntz")).collect()}

    stored = defaultdict(dict)
    for r in rows:
        stored[r["city"]][(r["time"] - START) // timedelta(hours=1)] = r
    expected = 0
    for city, own in stored.items():
        for h in range(min(own), max(own) + 1):
            expected += 1
            row, names = got[city, _plain(START + timedelta(hours=h))], []
            for m in measure_names(MEASURES):
                there = {k: Fraction(str(r[m])) for k, r in own.items() if r.get(m) is not None and math.isfinite(r[m])}
                want = float(there[h]) if h in there else None
                a, b = max((k for k in there if k < h), default=None), min((k for k in there if k > h), default=None)
                if want is None and m != "precipitation" and a is not None and b is not None and b - a <= 7:
                    want = _rounded(there[a] + (there[b] - there[a]) * Fraction(h - a, b - a), 3)
                    names.append(m)
                assert row[m] == want, (city, h, m)
            assert row.filled == names
    assert len(got) == expected
    assert H.filled_hours(_hours(spark, [])).count() == 0


def test_rain_events_of_each_place(spark):
    draw = random.Random(4)
    rain = {(c, h): draw.choice([0.1, 0.125, 2.5, 2.5]) for c in "AB" for h in range(600) if draw.random() < 0.2}
    rows = [{"city": c, "time": START + timedelta(hours=h), "precipitation": x} for (c, h), x in rain.items()]
    dry = [{"city": "A", "time": START + timedelta(hours=700 + k), "precipitation": x} for k, x in enumerate([0.0, None, math.nan, math.inf, -1.0])]
    got = H.rain_events(_hours(spark, rows + dry + rows[:20])).drop("country", "latitude", "longitude")
    want = []
    for city in "AB":
        events: list[list[int]] = []
        for h in sorted(h for c, h in rain if c == city):
            if events and h - events[-1][-1] <= 6:
                events[-1].append(h)
            else:
                events.append([h])
        for e in events:
            amounts = {h: Decimal(str(rain[city, h])) for h in e}
            peak = max(amounts.values())
            total, top = (float(x.quantize(Decimal("0.01"), ROUND_HALF_UP)) for x in (sum(amounts.values()), peak))
            at = [_plain(START + timedelta(hours=h)) for h in (e[0], e[-1], min(h for h in e if amounts[h] == peak))]
            want.append((city, at[0], at[1], len(e), total, top, at[2]))
    assert [(*r[:4], float(r[4]), float(r[5]), r[6]) for r in spark_rows(got)] == sorted(want, key=repr)


def test_requests_that_bring_missing_hours(spark):
    places = spark.createDataFrame(
        [(5, "A", None, 1.0, 2.0), (3, "A", None, 1.0, 2.0), (7, "New", "X", 0.0, 0.0), (8, "No place", "X", None, 0.0), (9, "Whole", "X", 0.0, 0.0)],
        "location_id long, city string, country string, latitude double, longitude double",
    )
    silver = [{"city": c, "time": START + timedelta(hours=h)} for c in ("A", "Whole") for h in range(-5, 60) if c == "Whole" or h not in (30, 31, 40)]
    line = dict.fromkeys(bronze_schema().fieldNames()) | {"city": "A", "time": "2026-05-02T07:00", "extracted_at": START}
    got = H.catch_up_requests(places, _hours(spark, silver), spark.createDataFrame([tuple(line.values())] * 2, bronze_schema()), date(2026, 5, 1), date(2026, 5, 3))
    may = datetime(2026, 5, 1)
    assert spark_rows(got.select("location_id", "city", "missing_hours", "first_missing", "last_missing", "past_days")) == [
        (3, "A", 2, may + timedelta(hours=30), may + timedelta(hours=40), 1), (7, "New", 48, may, may + timedelta(hours=47), 2),
    ]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_distinct_keys_of_any_range_are_close(spark, name):
    folder = data_folder(name)
    rows = T.bronze_readings(use_utc(spark), folder).filter("city is not null and time is not null").select("extracted_date", "city", F.substring("time", 1, 16).alias("hour")).distinct().toPandas()
    got = Q.distinct_keys_between(spark, folder).toPandas()
    assert len(got) == 2 * T.bronze_readings(spark, folder).select("extracted_date").distinct().count()
    for r in got.itertuples():
        exact = len(rows[(rows.extracted_date >= r.from_date) & (rows.extracted_date <= r.to_date)][["city", "hour"]].drop_duplicates())
        assert abs(r.keys_estimate - exact) <= 0.05 * exact


def test_a_new_day_leaves_other_sketches(spark):
    path = join_path(_scratch(spark), "sketches")
    base = dict.fromkeys(bronze_schema().fieldNames()) | {"extracted_at": START}
    for day, hours in ((1, range(5)), (2, range(3, 9)), (2, range(3, 10))):
        lines = [tuple((base | {"city": "A", "time": f"2026-05-01T{h:02}:00", "extracted_date": date(2026, 5, day)}).values()) for h in hours]
        K.store_key_sketches(spark.createDataFrame(lines, bronze_schema()), path)
    ranges = spark.createDataFrame([(date(2026, 4, 1), date(2026, 5, 1)), (date(2026, 5, 1), date(2026, 5, 2)), (date(2026, 5, 3), date(2026, 5, 4))], "from_date date, to_date date")
    assert [r[2] for r in spark_rows(K.distinct_keys_between(spark, path, ranges))] == [5, 10, 0]


def test_corrected_gold_equals_a_rebuild(spark):
    gold = VersionedTable(spark, join_path(_scratch(spark), "gold"))
    silver = _hours(spark, [{"city": c, "time": START + timedelta(days=d), "temperature_2m": float(d)} for c in "AB" for d in range(4)])
    gold.replace(G.daily_rollup(silver))
    before = gold.read()
    newer = silver.filter("city = 'A' or day(time) > 1").withColumn("temperature_2m", F.when(F.expr("city = 'B' and day(time) = 3"), 9.0).otherwise(F.col("temperature_2m")))
    newer = newer.unionByName(_hours(spark, [{"city": "C", "time": START}]))
    found = J.correct_gold(gold, newer)
    columns = ["temp_promedio", "temp_maxima", "temp_minima"]
    assert [(r[0], r[1].day, r[2], list(r[3])) for r in spark_rows(found.select("city", "fecha", "change", "changed_columns"))] == [
        ("B", 1, "gone", []), ("B", 3, "changed", columns), ("C", 1, "new", []),
    ]
    assert spark_rows(gold.read().drop("gold_updated_at")) == spark_rows(G.daily_rollup(newer).drop("gold_updated_at"))
    assert spark_rows(gold.read().filter("city = 'A'")) == spark_rows(before.filter("city = 'A'"))
    assert J.correct_gold(gold, newer).count() == 0


def test_compaction_keeps_every_row_and_later_loads(spark):
    root = _scratch(spark)
    loads = J.silver_table(spark, join_path(root, "silver"))
    for d in range(3):
        loads.append(_hours(spark, [{"city": "A", "time": START + timedelta(days=d, hours=h // 2)} for h in range(8)]))
    before, target = spark_rows(loads.read()), VersionedTable(spark, join_path(root, "compacted"))
    broken = J.silver_table(spark, join_path(root, "silver"), base=[join_path(root, "not-there")])
    with pytest.raises(Exception, match="not-there"):
        J.compact_silver(broken, target)
    assert spark_rows(loads.read()) == before

    table = J.compact_silver(loads, target)
    assert spark_rows(table.read()) == before
    line = dict.fromkeys(bronze_schema().fieldNames()) | PLACE | {"country": "X", "city": "A", "extracted_at": START}
    batch = spark.createDataFrame([tuple((line | {"time": t}).values()) for t in ("2026-05-01T00:00", "2026-05-03T03:00", "2026-05-03T04:00")], bronze_schema())
    assert J.load_silver(table, batch).appended().count() == 1
    again = J.compact_silver(J.compacted_silver(target), target)
    assert again.read().count() == len(before) + 1 and J.load_silver(again, batch).appended().count() == 0


def test_streamed_outages_equal_a_plain_search_after_restarts(spark):
    draw, root = random.Random(5), _scratch(spark)
    schema = "attempt_id long, response_id long, attempt int, started_at timestamp, http_status int, outcome string, elapsed_ms long"
    responses = use_utc(spark).createDataFrame([(k, k % 3) for k in range(40)], "response_id long, location_id long")
    tries = [(k, draw.randrange(44), 1, START + timedelta(minutes=10 * draw.randrange(300)), None, draw.choice(["ok", "timeout", "http_error"]), 5) for k in range(400)]
    tries.sort(key=lambda r: r[3])
    # The last try succeeds and ends the outages before it.
    lines = [*tries, *tries[100:150], (999, 43, 1, START + timedelta(days=4), 200, "ok", 5)]
    for k, part in enumerate((lines[:200], lines[400:450] + lines[200:400], lines[450:])):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(join_path(root, "log"))
        stream = spark.readStream.schema(schema).parquet(join_path(root, "log"))
        SJ.await_all(SJ.outage_stream(stream, responses, join_path(root, "outages"), join_path(root, "checkpoint")))
    want = []
    for location in range(3):
        series: list[list[tuple]] = []
        for r in (r for r in tries if r[1] < 40 and r[1] % 3 == location and r[5] != "ok"):
            if series and r[3] - series[-1][-1][3] <= timedelta(minutes=30):
                series[-1].append(r)
            else:
                series.append([r])
        want += [(location, _plain(s[0][3]), _plain(s[-1][3]), len(s), len({r[1] for r in s}), tuple(sorted({r[5] for r in s}))) for s in series]
    want.sort(key=repr)
    assert spark_rows(spark.read.parquet(join_path(root, "outages"))) == want
    assert spark_rows(R.fetch_outages(spark.createDataFrame(lines, schema), responses)) == want


def test_gaps_are_filled_with_one_sort_by_place(spark):
    history = T.hourly_history(spark, data_folder("sf0.001"))
    plan = H.filled_hours(history)._jdf.queryExecution().executedPlan().toString()
    # One shuffle and sort choose a row for each hour, the others put a place in order.
    assert plan.count("Exchange ") == 2 and plan.count("Sort [") == 2
