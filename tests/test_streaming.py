"""Streaming jobs equal their batch forms across stops and restarts."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

from skyfold.operators import gold as G
from skyfold.schemas import silver_schema
from skyfold.streaming import jobs as SJ
from skyfold.streaming.sinks import UpdateLog

T0 = datetime(2026, 5, 1, 0, 0)


def _scratch(spark):
    return tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))


def _silver_rows(spark, start, n, load):
    rows = []
    for i in range(n):
        t = start + timedelta(hours=i)
        city = "Quito" if i % 3 else "Lima"
        rows.append((city, "EC", -0.2, -78.5, t, 10.0 + i % 7 * 0.05, 9.0, 50 + i % 3, 0.1, 5.0, 1000.0,
                     20 + i % 2, t - timedelta(days=1), load))
    return spark.createDataFrame(rows, silver_schema())


def test_gold_stream_equals_refresh_across_restarts(spark):
    root = _scratch(spark)
    arrivals, log = f"{root}/arrivals", UpdateLog(spark, f"{root}/gold", G.DAY_KEYS)
    parts = [_silver_rows(spark, T0 + timedelta(hours=30 * k), 50, T0 + timedelta(days=k)) for k in range(3)]
    for part in parts:
        part.write.mode("append").parquet(arrivals)
        SJ.await_all(SJ.gold_stream(spark.readStream.schema(silver_schema()).parquet(arrivals), log, f"{root}/ck"))
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2])
    want = G.daily_rollup(whole).drop("gold_updated_at")
    got = SJ.gold_table(log).drop("gold_updated_at")
    assert sorted(got.collect()) == sorted(want.collect())


def test_update_log_compaction_keeps_the_current_table(spark):
    root = _scratch(spark)
    arrivals, log = f"{root}/arrivals", UpdateLog(spark, f"{root}/gold", G.DAY_KEYS)
    parts = [_silver_rows(spark, T0 + timedelta(hours=20 * k), 40, T0 + timedelta(days=k)) for k in range(3)]
    for k, part in enumerate(parts):
        part.write.mode("append").parquet(arrivals)
        SJ.await_all(SJ.gold_stream(spark.readStream.schema(silver_schema()).parquet(arrivals), log, f"{root}/ck"))
        if k == 1:
            log.compact()
    before = sorted(SJ.gold_table(log).collect())
    log.compact()
    after = sorted(SJ.gold_table(log).collect())
    assert before == after
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2])
    want = sorted(G.daily_rollup(whole).drop("gold_updated_at").collect())
    assert sorted(SJ.gold_table(log).drop("gold_updated_at").collect()) == want
