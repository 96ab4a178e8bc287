"""Hourly series, place matching and taking back a run, against plain Python on made-up rows."""

from __future__ import annotations

import math
import os
import random
import tempfile
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import data_folder
from skyfold.operators import gold as G
from skyfold.operators import places as P
from skyfold.operators import silver as S
from skyfold.plans import jobs as J
from skyfold.plans import queries as Q
from skyfold.schemas import bronze_schema, silver_columns, silver_schema
from skyfold.session import use_utc
from skyfold.sources import tables as T
from skyfold.sources.store import VersionedTable

START = datetime(2026, 5, 1, tzinfo=timezone.utc)


def _scratch(spark) -> str:
    return tempfile.mkdtemp(prefix="series-", dir=spark.conf.get("spark.checkpoint.dir"))


def _hours(spark, rows: list[dict]):
    base = dict.fromkeys(silver_columns()) | {"country": None, "latitude": 1.0, "longitude": 2.0}
    return use_utc(spark).createDataFrame([tuple((base | r).values()) for r in rows], silver_schema()).repartition(3)


def _landed(spark, rows: list[dict]):
    base = dict.fromkeys(bronze_schema().fieldNames()) | {"country": None, "latitude": 1.0, "longitude": 2.0}
    return use_utc(spark).createDataFrame([tuple((base | r).values()) for r in rows], bronze_schema()).repartition(3)


def test_the_nearest_registry_entry_names_a_place(spark):
    fields = "location_id long, city string, country string, latitude double, longitude double"
    registry = spark.createDataFrame([(4, "Río", "AR", 1.0, 2.0), (3, "Río", "AR", 1.1, 2.0), (2, "río ", "AR", 1.1, 2.0), (1, "Río", "CL", 1.05, 2.0), (0, "Río", None, 1.05, 2.0)], fields)
    places = spark.createDataFrame([(0, "Río", "AR", 1.05, 2.0), (0, " RÍO", "AR", 1.2, 2.1), (0, "Río", "AR", 1.2001, 2.0), (0, "Río", None, 1.05, 2.0)], fields)
    found = {(r.city, r.latitude): tuple(r.entry) for r in P.registry_entries(places, registry).collect()}
    assert found == {("Río", 1.05): ("río ", 1.1, 2.0), (" RÍO", 1.2): ("río ", 1.1, 2.0)}


def test_unified_hours_of_a_day_are_shuffled_once_and_counted_once(spark):
    registry = spark.createDataFrame([(1, "Río", "AR", 1.0, 2.0)], "location_id long, city string, country string, latitude double, longitude double")
    stored = [{"city": city, "country": country, "time": START + timedelta(hours=h), "extracted_at": START, "temperature_2m": 1.0} for city, country in (("RÍO ", "AR"), ("Río", None)) for h in (0, 0, 23, 24)]
    landed = [{"city": "Río", "country": country, "latitude": 1.05, "time": hour, "extracted_at": START - timedelta(days=1), "temperature_2m": t} for country, hour, t in (("AR", "2026-05-01T00:00", 5.0), ("AR", "2026-05-01T00:00", None), ("AR", "2026-05-01T01:00:00", 4.0), (None, "2026-05-01T02:00", 9.0), ("AR", None, 9.0))]
    daily = G.daily_rollup(P.unified_hours(_hours(spark, stored), _landed(spark, landed), registry))
    first_exchange = daily._jdf.queryExecution().executedPlan().toString().split(" Exchange ")[1].split("\n")[0]
    assert "REPARTITION_BY_COL" in first_exchange
    found = {(r.city, r.country, r.fecha.day): (r.horas_registradas, r.temp_promedio) for r in daily.collect()}
    # The smallest of two equally early readings of the first hour is the one without a temperature.
    assert found == {("Río", "AR", 1): (3, 2.5), ("Río", "AR", 2): (1, 1.0), ("Río", None, 1): (2, 1.0), ("Río", None, 2): (1, 1.0)}


def test_tasks_for_places_by_day_take_fewer_bytes_until_the_next_report(spark):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    Q.unify_places(spark, data_folder("sf0.001"))
    assert spark.conf.get(name) == "16m"
    use_utc(spark)
    assert spark.conf.get(name) == "32m"


def test_taking_back_a_run_corrects_both_tables_or_none(spark):
    history, bronze = (f(use_utc(spark), data_folder("sf0.001")) for f in (T.hourly_history, T.bronze_readings))
    root = _scratch(spark)
    silver, gold = VersionedTable(spark, os.path.join(root, "silver")), VersionedTable(spark, os.path.join(root, "gold"))
    silver.replace(history)
    gold.replace(G.daily_rollup(history))
    broken = bronze.withColumn("country", F.raise_error(F.lit("lost file")).cast("string"))
    with pytest.raises(Exception, match="lost file"):
        J.revoke_run(silver, gold, broken, Q.REVOKED_DATE)
    assert silver.read().exceptAll(history).isEmpty() and silver.read().count() == history.count()

    after = J.revoke_run(silver, gold, bronze, Q.REVOKED_DATE)
    assert not after.exceptAll(history).isEmpty() or after.count() < history.count()
    kept, rebuilt = gold.read().drop("gold_updated_at"), G.daily_rollup(after).drop("gold_updated_at")
    assert kept.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(kept).isEmpty()
    before = after.count()
    again = J.revoke_run(silver, gold, bronze, Q.REVOKED_DATE)
    assert again.exceptAll(after).isEmpty() and again.count() == before


def test_taking_back_a_run_leaves_rows_of_other_days_unshuffled(spark):
    silver = _hours(spark, [{"city": "A", "time": START, "extracted_at": START, "loaded_at": START}])
    landed = _landed(spark, [{"city": "A", "country": "AR", "time": f"2026-05-{d:02}T00:00", "extracted_at": START + timedelta(days=d)} for d in range(1, 20)])
    rows = S.without_run(silver, landed, "2026-05-01", F.lit(START))
    assert [r.extracted_at.day for r in rows.collect()] == [2]
    assert "BroadcastNestedLoopJoin BuildRight, LeftSemi" in rows._jdf.queryExecution().executedPlan().toString()
