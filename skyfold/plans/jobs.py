"""End-to-end jobs: ingest replies to Bronze, load Silver, refresh Gold.

Each job composes the DataFrame operators with the table storage of
:mod:`skyfold.sources`. Nothing passes through the driver except one-row
results (a batch's time span, an emptiness check). Writers: an append to
Silver reads the stored keys and then adds new ones, which is only safe
with one writer per Silver table at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.time import utc_date
from skyfold.operators import gold as G
from skyfold.operators import payload as PL
from skyfold.operators import silver as S
from skyfold.schemas import silver_schema
from skyfold.session import shared_root
from skyfold.sources import bronze as B
from skyfold.sources.store import AppendTable, VersionedTable, join_path

EVENT_DATE = "event_date"


class EmptyBatchError(RuntimeError):
    """Raised when an ingest yields no rows; nothing has been written."""


def silver_table(spark: SparkSession, root: str, base: Sequence[str] = (),
                 by_event_date: bool = False) -> AppendTable:
    """The Silver table at ``root``, with optional read-only base history.

    ``by_event_date`` stores appended rows under a hidden UTC event-date
    partition, so loads and daily queries read only the days they need.
    """
    parts = {EVENT_DATE: utc_date("time")} if by_event_date else None
    return AppendTable(spark, root, silver_schema(), base=base, partition_by=parts)


# ---------------------------------------------------------------- Silver


@dataclass
class LoadResult:
    """What a Silver load appended: the load id (None when nothing new)."""

    table: AppendTable
    load_id: str | None

    def appended(self) -> DataFrame:
        if self.load_id is None:
            return self.table.spark.createDataFrame([], self.table.schema)
        return self.table.read_load(self.load_id)

    def silver(self) -> DataFrame:
        return self.table.read()


def _stored_keys_for(table: AppendTable, batch: DataFrame) -> DataFrame:
    """Stored Silver rows that can share a key with ``batch``.

    Keys outside the batch's hour span cannot match, so only that span of
    the history is read; on an event-date layout whole days are pruned.
    """
    span = S.keyed(batch).agg(
        F.unix_micros(F.min("time")).alias("lo"), F.unix_micros(F.max("time")).alias("hi")
    ).first()
    if span is None or span["lo"] is None:
        return table.spark.createDataFrame([], table.schema)
    return table.read_span("time", span["lo"], span["hi"], date_partition=EVENT_DATE)


def load_silver(table: AppendTable, batch: DataFrame, dedupe_batch: bool = True,
                loaded_at: Column | None = None, load_id: str | None = None) -> LoadResult:
    """Append the batch's new keys to Silver, first value wins.

    The typed table is created if absent. Keys already stored are dropped;
    with ``dedupe_batch`` each new key enters once (earliest extraction),
    without it every batch copy enters. A new row lacking country or
    coordinates fails the whole write, and the table stays as it was.
    Loading the same batch again appends nothing.
    """
    table.ensure()
    existing = _stored_keys_for(table, batch)
    rows = S.new_rows(batch, existing, dedupe_batch=dedupe_batch, loaded_at=loaded_at)
    load_id = table.append(rows, load_id)
    return LoadResult(table, load_id)


def load_silver_by_location(table: AppendTable, batch: DataFrame, rejected_root: str,
                            loaded_at: Column | None = None) -> LoadResult:
    """Silver load keyed by place and hour; incomplete rows go to ``rejected_root``."""
    table.ensure()
    existing = _stored_keys_for(table, batch)
    rows, bad = S.new_rows_by_location(batch, existing, loaded_at=loaded_at)
    bad.write.mode("append").parquet(rejected_root)
    load_id = table.append(rows)
    return LoadResult(table, load_id)


def upsert_latest(spark: SparkSession, silver: DataFrame, batch: DataFrame, target: VersionedTable,
                  loaded_at: Column | None = None) -> DataFrame:
    """Merge ``batch`` into Silver last-write-wins as a new version of ``target``."""
    target.replace(S.upsert_latest(silver, batch, loaded_at))
    return target.read()


def repair_duplicates(silver: DataFrame, target: VersionedTable) -> DataFrame:
    """Rewrite Silver with one row per key as a new version of ``target``."""
    target.replace(S.repair_duplicates(silver))
    return target.read()


def event_date_layout(silver: DataFrame, target: VersionedTable) -> DataFrame:
    """Rewrite Silver partitioned by the UTC date of ``time``.

    Rows are clustered by date before the write, so each task writes few
    date folders. Days too large for one task are split over several.
    """
    cols = silver.columns
    laid = silver.withColumn(EVENT_DATE, utc_date("time")).hint("rebalance", EVENT_DATE)
    target.replace(laid, partition_by=[EVENT_DATE])
    return target.read(drop=[EVENT_DATE]).select(*cols)


def compacted_silver(target: VersionedTable) -> AppendTable:
    """Silver as its last compaction left it, with the loads since then on top."""
    current = target.current_path()
    if current is None:
        raise FileNotFoundError(f"no compacted Silver under {target.root}")
    later = "loads-after-" + current.rsplit("=", 1)[-1]
    return silver_table(target.spark, join_path(target.root, later), base=[current], by_event_date=True)


def compact_silver(table: AppendTable, target: VersionedTable) -> AppendTable:
    """Rewrite all loads of a Silver table into one file set per event date, and return the table to load into from then on.

    Rows are copied as they are, repeated ones too. Readers of :func:`compacted_silver`
    see the new files once all are written, and never together with the loads that they
    replace, since later loads have a folder of their own. A failed compaction changes
    nothing. No load may run meanwhile.
    """
    event_date_layout(table.read(), target)
    return compacted_silver(target)


# ---------------------------------------------------------------- Gold


def refresh_gold(silver: DataFrame, target: VersionedTable,
                 updated_at: Column | None = None) -> DataFrame:
    """Replace Gold with the daily rollup of the whole of ``silver``.

    The new version becomes current only when its write has committed; a
    failed refresh leaves the previous Gold readable. Returned rows are
    ordered newest day first, then city.
    """
    target.replace(G.daily_rollup(silver, updated_at=updated_at))
    return G.newest_first(target.read())


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(Column.__and__, (left[k].eqNullSafe(right[k]) for k in keys))


def write_gold_days(gold: DataFrame, path: str) -> None:
    """Write Gold rows into the table kept by day at ``path``; days without a row here stay as they are."""
    days = gold.hint("rebalance", "fecha").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    days.partitionBy("fecha").parquet(path)


def read_gold_days(spark: SparkSession, path: str) -> DataFrame:
    """The Gold table kept by day at ``path``."""
    schema = G.daily_rollup(spark.createDataFrame([], silver_schema())).schema
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _on_days(days: Sequence[date]) -> Column:
    """Whether ``time`` falls on one of ``days``: a range for each stretch of days, which scans can skip by."""
    found = F.lit(False)
    start = None
    for day, following in zip(days, [*days[1:], None], strict=True):
        start = start or day
        if following != day + timedelta(days=1):
            low, high = (F.timestamp_seconds(F.lit((d - date(1970, 1, 1)).days * 86_400)) for d in (start, day + timedelta(days=1)))
            found = found | ((F.col("time") >= low) & (F.col("time") < high))
            start = None
    return found


def merge_gold(silver: DataFrame, touched_rows: DataFrame, path: str, updated_at: Column | None = None) -> DataFrame:
    """Recompute only the place-days that ``touched_rows`` fall in, and merge them into Gold by day.

    Touched groups are recomputed from ``silver`` and replace their Gold rows; new
    groups are added. Other rows of a touched day are copied unchanged, stamp included.
    Days that no touched row falls in are neither read nor written. Keys compare
    NULL-safe, so a NULL country is a group of its own. The driver handles a list of
    days, never rows.
    """
    spark, keys = silver.sparkSession, list(G.DAY_KEYS)
    shared_root(spark)
    touched = G.with_day(touched_rows).select(*keys).distinct()
    days = sorted(r["fecha"] for r in touched.select("fecha").distinct().collect())
    if days:
        hours = G.with_day(silver.filter(_on_days(days)))
        affected = hours.join(touched, _null_safe_keys(hours, touched, keys), "left_semi")
        gold = read_gold_days(spark, path).filter(F.col("fecha").isin(days))
        kept = gold.join(touched, _null_safe_keys(gold, touched, keys), "left_anti")
        # Checkpointed before the write, which replaces files that the merge reads.
        merged = kept.unionByName(G.finalize(G.rollup_state(affected, keys), keys, updated_at=updated_at)).checkpoint()
        write_gold_days(merged, path)
    return G.newest_first(read_gold_days(spark, path))


def correct_gold(gold: VersionedTable, silver: DataFrame) -> DataFrame:
    """Bring Gold in line with ``silver`` where figures differ, and return the differing rows.

    Rows that don't differ keep their values and stamps. The corrected table is a new
    version, so a failed run leaves Gold as before. Another run finds no difference.
    """
    shared_root(gold.spark)
    old, keys = gold.read(), list(G.DAY_KEYS)
    found = G.changes(old, G.daily_rollup(silver)).checkpoint()
    stamped = found.filter("change != 'gone'").withColumn("gold_updated_at", F.current_timestamp()).select(*old.columns)
    gold.replace(old.join(found, _null_safe_keys(old, found, keys), "left_anti").unionByName(stamped))
    return found


def revoke_run(silver: VersionedTable, gold: VersionedTable, bronze: DataFrame, run_date: str) -> DataFrame:
    """Take a faulty extraction day back from Silver and Gold, and return Silver afterwards.

    Hours that are left without a row are refilled from other landed runs. Gold is
    recomputed for every place and day that lost or gained rows, and loses those
    without hours. Both tables are written in full before readers see either, so a
    failed run leaves them as they were. Revoking a day again changes nothing.
    """
    spark, keys = silver.spark, list(G.DAY_KEYS)
    before, stamp = silver.read(), F.lit(datetime.now(timezone.utc))
    new_silver = silver.prepare(S.without_run(before, bronze, run_date, stamp))
    after = spark.read.schema(before.schema).parquet(new_silver)
    removed = before.filter(utc_date("extracted_at") == F.lit(run_date).cast("date"))
    touched = G.with_day(removed.unionByName(after.filter(F.col("loaded_at") == stamp))).select(*keys).distinct()
    # Refilled hours are among the removed ones, so the removed rows name all days to recompute.
    days = F.broadcast(G.with_day(removed).select("fecha").distinct())
    hours, old = G.with_day(after), gold.read()
    hours = hours.join(days, _null_safe_keys(hours, days, ["fecha"]), "left_semi")
    fresh = G.finalize(G.rollup_state(hours.join(touched, _null_safe_keys(hours, touched, keys), "left_semi"), keys), keys)
    new_gold = gold.prepare(old.join(touched, _null_safe_keys(old, touched, keys), "left_anti").unionByName(fresh))
    silver.publish(new_silver)
    gold.publish(new_gold)
    return silver.read()


# ---------------------------------------------------------------- Bronze


@dataclass
class IngestResult:
    landing_root: str
    rejected_path: str
    summary_path: str


def ingest_bronze(spark: SparkSession, responses: DataFrame, landing_root: str,
                  side_root: str) -> IngestResult:
    """Validate, flatten and land stored replies as Bronze NDJSON.

    Accepted replies (ok body, complete location) become one row per hour
    under ``<landing_root>/weather/extracted_date=…/``. Rejected replies and
    the per-run summary are written under ``side_root``. Raises
    :class:`EmptyBatchError` before writing anything when no row results.
    """
    # Bodies are parsed once; the landing, the quarantine and the summary
    # all read the decoded replies from the checkpoint folder.
    shared_root(spark)
    decoded = PL.decode(responses).checkpoint(eager=True)
    rows = PL.bronze_rows(decoded)
    if rows.isEmpty():
        raise EmptyBatchError("no Bronze rows in this batch of replies")
    B.write(rows, landing_root)
    rejected_path = join_path(side_root, "rejected")
    PL.rejected(decoded).write.mode("append").parquet(rejected_path)
    summary_path = join_path(side_root, "run_summary")
    PL.run_summary(decoded).write.mode("append").parquet(summary_path)
    return IngestResult(landing_root, rejected_path, summary_path)


# ---------------------------------------------------------------- fetch


@dataclass
class FetchResult:
    replies_path: str
    attempts_path: str


def fetch_and_store(fetched: DataFrame, root: str) -> FetchResult:
    """Write a fetch once, as the reply table and the per-try log, under ``root``.

    The fetch is evaluated by one write; everything downstream reads the
    stored replies, so no request is ever sent twice for the same run.
    """
    from skyfold.sources import forecast_api as FA

    staged = join_path(root, "fetched")
    fetched.write.mode("errorifexists").parquet(staged)
    stored = fetched.sparkSession.read.parquet(staged)
    result = FetchResult(join_path(root, "api_responses"), join_path(root, "fetch_attempts"))
    FA.replies(stored).write.mode("errorifexists").parquet(result.replies_path)
    FA.attempt_log(stored).write.mode("errorifexists").parquet(result.attempts_path)
    return result
