"""End-to-end jobs on the sf0.01 tables and on hand-made failures."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_folder
from skyfold.operators import gold as G
from skyfold.plans import jobs as J
from skyfold.plans import queries as Q
from skyfold.sources import tables as T
from skyfold.sources.store import VersionedTable


def _scratch(spark):
    return tempfile.mkdtemp(prefix="jobs-", dir=spark.conf.get("spark.checkpoint.dir"))


def test_incremental_gold_equals_full_rebuild(spark):
    folder = data_folder("sf0.01")
    merged = Q.gold_incremental_refresh(spark, folder).drop("gold_updated_at")
    rebuilt = Q.bronze_to_gold(spark, folder).drop("gold_updated_at")
    assert merged.count() == rebuilt.count()
    assert merged.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(merged).count() == 0


def test_merge_rewrites_only_touched_days(spark):
    history = T.hourly_history(spark, data_folder("sf0.001"))
    root = os.path.join(_scratch(spark), "gold")
    J.write_gold_days(G.daily_rollup(history), root)
    before = {tuple(r) for r in J.read_gold_days(spark, root).collect()}
    files = {d: set(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if d.startswith("fecha=")}
    day = max(d for d in files).removeprefix("fecha=")
    touched = history.filter(F.to_date("time") == day).limit(1)
    after = J.merge_gold(history, touched, root).collect()
    assert [d for d, held in files.items() if set(os.listdir(os.path.join(root, d))) != held] == [f"fecha={day}"]
    changed = [r for r in after if tuple(r) not in before]
    assert len(after) == len(before) and [str(r.fecha) for r in changed] == [day]


def test_merge_of_nothing_and_empty_gold(spark):
    history = T.hourly_history(spark, data_folder("sf0.001"))
    root = os.path.join(_scratch(spark), "gold")
    J.write_gold_days(G.daily_rollup(history.limit(0)), root)
    assert J.merge_gold(history, history.limit(0), root).count() == 0
    assert J.merge_gold(history, history, root).count() == G.daily_rollup(history).count()


def test_refresh_returns_newest_day_first(spark):
    rows = Q.refresh_gold(spark, data_folder("sf0.01")).select("fecha", "city").collect()
    keys = [(r.fecha, r.city) for r in rows]
    assert keys == sorted(keys, key=lambda k: (-k[0].toordinal(), k[1]))


def test_failed_refresh_keeps_previous_gold(spark):
    history = T.hourly_history(spark, data_folder("sf0.01"))
    target = VersionedTable(spark, os.path.join(_scratch(spark), "gold"))
    first = J.refresh_gold(history, target).count()
    broken = history.withColumn("temperature_2m", F.raise_error(F.lit("lost executor")).cast("double"))
    with pytest.raises(Exception, match="lost executor"):
        J.refresh_gold(broken, target)
    assert target.read().count() == first


def test_replayed_load_adds_nothing(spark):
    folder = data_folder("sf0.01")
    table = J.silver_table(spark, os.path.join(_scratch(spark), "silver"),
                           base=[T.table_path(folder, "hourly_history")])
    batch = T.bronze_readings(spark, folder)
    J.load_silver(table, batch)
    after_first = table.read().count()
    result = J.load_silver(table, batch)
    assert table.read().count() == after_first
    assert result.appended().count() == 0


def test_event_date_layout_keeps_rows(spark):
    folder = data_folder("sf0.01")
    laid = Q.silver_event_date_layout(spark, folder)
    history = T.hourly_history(spark, folder)
    assert laid.count() == history.count()
    assert laid.exceptAll(history).count() == 0


def test_span_read_prunes_event_dates(spark):
    folder = data_folder("sf0.01")
    table = J.silver_table(spark, os.path.join(_scratch(spark), "silver"), by_event_date=True)
    table.append(T.hourly_history(spark, folder))
    lo = int(datetime(2026, 5, 1).timestamp() * 1_000_000)
    hi = int(datetime(2026, 5, 2).timestamp() * 1_000_000) - 1
    span = table.read_span("time", lo, hi, date_partition=J.EVENT_DATE)
    plan = span._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    history = T.hourly_history(spark, folder)
    day = history.filter((F.unix_micros("time") >= lo) & (F.unix_micros("time") <= hi))
    assert span.count() == day.count()


def test_gold_does_not_depend_on_partitioning(spark):
    history = T.hourly_history(spark, data_folder("sf0.01"))
    one = G.daily_rollup(history.repartition(1)).drop("gold_updated_at")
    many = G.daily_rollup(history.repartition(13, "temperature_2m")).drop("gold_updated_at")
    assert one.count() == many.count()
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_hour_counts_sum_to_silver_rows(spark):
    history = T.hourly_history(spark, data_folder("odd"))
    gold = G.daily_rollup(history)
    assert gold.agg(F.sum("horas_registradas")).first()[0] == history.count()


def test_shuffles_of_a_session_with_few_partitions_are_cut_into_many_tasks(spark):
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    plan = Q.first_per_key(spark, data_folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert ", 200)" in plan


def test_a_scan_is_cut_by_sixteen_megabytes(spark):
    Q.bronze_run_counts(spark, data_folder("sf0.001"))
    assert spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() == 16 << 20


def test_days_are_rewritten_by_tasks_of_thirty_two_megabytes(spark):
    Q.silver_event_date_layout(spark, data_folder("sf0.001"))
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "32m"


def test_hours_are_not_shuffled_to_find_their_registry_entry(spark):
    folder = data_folder("sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = Q.unify_places(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan.split("BroadcastHashJoin")[1].split("\n")[0]
