"""Silver load rules on hand-made landed rows."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_folder
from skyfold.operators import gold as G
from skyfold.operators import silver as S
from skyfold.plans import jobs as J
from skyfold.schemas import bronze_schema, silver_schema
from skyfold.sources import tables as T

R1 = datetime(2026, 5, 1, 6, 0, 0)
R2 = datetime(2026, 5, 2, 6, 0, 0)


def stamp():
    return F.lit(datetime(2026, 5, 3, 0, 0)).cast("timestamp")


def _row(city, time, run, temp, country="AR", lat=-34.6, lon=-58.4):
    return (city, country, lat, lon, time, run, temp, 50, temp, 0.0, 10.0, 1000.0, 20, run.date())


def _bronze(spark, rows):
    return spark.createDataFrame(rows, bronze_schema())


def _table(spark):
    return J.silver_table(spark, tempfile.mkdtemp(prefix="silver-", dir=spark.conf.get("spark.checkpoint.dir")))


def _overlapping(spark):
    return _bronze(spark, [
        _row("Quito", "2026-05-01T00:00", R1, 10.0),
        _row("Quito", "2026-05-01T00:00", R2, 11.0),      # later revision of the same hour
        _row("Quito", "2026-05-01T00:00", R1, 10.0),      # repeated line
        _row("Quito", "2026-05-01T01:00:00", R2, 12.0),   # hour text with seconds
        _row(None, "2026-05-01T02:00", R1, 1.0),          # no city
        _row("Quito", None, R1, 1.0),                     # no time
        _row("quito", "2026-05-01T00:00", R1, 99.0),      # other city text
    ])


def test_load_keeps_first_value_and_drops_null_keys(spark):
    table = _table(spark)
    J.load_silver(table, _overlapping(spark), loaded_at=stamp())
    got = {(r.city, r.time.hour): r.temperature_2m for r in table.read().collect()}
    assert got == {("Quito", 0): 10.0, ("Quito", 1): 12.0, ("quito", 0): 99.0}


def test_replay_adds_nothing(spark):
    table = _table(spark)
    batch = _overlapping(spark)
    J.load_silver(table, batch)
    before = table.read().count()
    J.load_silver(table, batch)
    assert table.read().count() == before == 3


def test_loading_run_by_run_equals_loading_all(spark):
    batch = _overlapping(spark)
    all_at_once, by_run = _table(spark), _table(spark)
    J.load_silver(all_at_once, batch, loaded_at=stamp())
    for run in (R1, R2):
        J.load_silver(by_run, batch.filter(F.col("extracted_at") == F.lit(run)), loaded_at=stamp())
    assert sorted(all_at_once.read().collect()) == sorted(by_run.read().collect())


def test_literal_load_keeps_every_copy(spark):
    table = _table(spark)
    J.load_silver(table, _overlapping(spark), dedupe_batch=False)
    assert table.read().count() == 5


def test_missing_required_value_fails_and_leaves_table(spark):
    table = _table(spark)
    J.load_silver(table, _overlapping(spark))
    bad = _bronze(spark, [_row("Lima", "2026-05-01T00:00", R1, 20.0, country=None)])
    with pytest.raises(Exception, match="required column country"):
        J.load_silver(table, bad)
    assert table.read().count() == 3


def test_missing_value_on_a_stored_key_does_not_fail(spark):
    table = _table(spark)
    J.load_silver(table, _overlapping(spark))
    again = _bronze(spark, [_row("Quito", "2026-05-01T00:00", R2, 20.0, country=None)])
    J.load_silver(table, again)
    assert table.read().count() == 3


def test_ties_prefer_null_then_smallest_values(spark):
    rows = _bronze(spark, [
        _row("Lima", "2026-05-01T00:00", R1, 20.0, lat=-12.0),
        _row("Lima", "2026-05-01T00:00", R1, 19.0, lat=-12.0),
        _row("Lima", "2026-05-01T00:00", R1, 25.0, lat=-13.0),
    ])
    got = S.first_per_key(S.keyed(rows)).collect()
    assert [(r.latitude, r.temperature_2m) for r in got] == [(-13.0, 25.0)]


def test_unparseable_hour_fails_the_load(spark):
    rows = _bronze(spark, [_row("Lima", "01/05/2026 00:00", R1, 20.0)])
    with pytest.raises(Exception, match="unparseable hour text"):
        S.conform(rows).collect()


def test_silver_layout(spark):
    out = S.conform(_overlapping(spark), stamp())
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in silver_schema()]


def test_stored_keys_are_never_broadcast(spark):
    silver = spark.createDataFrame([], silver_schema())
    plan = S.new_rows(_overlapping(spark), silver, dedupe_batch=False)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("keys", [("city", "time"), ("city", "country", "latitude", "longitude", "time")])
def test_rows_are_ranked_after_a_single_shuffle(spark, keys):
    history = T.hourly_history(spark, data_folder("sf0.001"))
    plan = S.first_per_key(history, keys)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    assert "Sort " not in plan.split("Exchange ")[1]


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_a_load_shuffles_new_rows_and_stored_keys_once(spark):
    history = T.hourly_history(spark, data_folder("sf0.001"))
    assert _shuffles(S.new_rows(_overlapping(spark), history)) == 1


def test_a_stored_key_wins_over_an_earlier_extraction(spark):
    table = _table(spark)
    J.load_silver(table, _bronze(spark, [_row("Quito", "2026-05-01T00:00", R2, 11.0)]))
    J.load_silver(table, _overlapping(spark))
    got = {(r.city, r.time.hour): r.temperature_2m for r in table.read().collect()}
    assert got == {("Quito", 0): 11.0, ("Quito", 1): 12.0, ("quito", 0): 99.0}


def test_a_load_by_location_shuffles_new_rows_and_stored_keys_once(spark):
    history = T.hourly_history(spark, data_folder("sf0.001"))
    assert _shuffles(S.new_rows_by_location(_overlapping(spark), history)[0]) == 1


def test_merged_rows_of_a_day_are_rolled_up_without_another_shuffle(spark):
    history = T.hourly_history(spark, data_folder("sf0.001"))
    assert _shuffles(G.daily_rollup(S.upsert_latest(history, _overlapping(spark)))) == 1


def test_first_rows_of_a_day_are_rolled_up_without_another_shuffle(spark):
    first = S.first_per_key(S.keyed(_overlapping(spark)), by_day=True)
    assert _shuffles(G.daily_rollup(S.to_silver(first))) == 1
