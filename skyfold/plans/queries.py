"""Runnable reports and jobs over a data folder.

Every function takes a ``SparkSession`` and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that
write put their tables in a new folder under the session's shared
checkpoint folder and return what they wrote, read back from storage.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import gold as G
from skyfold.operators import hours as H
from skyfold.operators import payload as PL
from skyfold.operators import places as P
from skyfold.operators import quality as Q
from skyfold.operators import runs as R
from skyfold.operators import silver as S
from skyfold.operators import sketches as K
from skyfold.plans import jobs as J
from skyfold.schemas import bronze_columns
from skyfold.session import run_folder, use_day_tasks, use_utc
from skyfold.sources import tables as T
from skyfold.sources.store import VersionedTable, join_path

# Extraction-date range of the catch-up load.
BACKFILL_FROM = "2026-05-20"
BACKFILL_TO = "2026-05-31"

# Days whose missing hours are to be fetched again, and the day of that run.
CATCH_UP_FROM = date(2026, 4, 1)
CATCH_UP_RUN = date(2026, 6, 4)

# Extraction day that is taken back.
REVOKED_DATE = "2026-05-08"


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return PL.decode(T.api_responses(use_utc(spark), folder))


def _silver_on_history(spark: SparkSession, folder: str, name: str, by_event_date: bool = False):
    root = run_folder(spark, name)
    return J.silver_table(spark, join_path(root, "silver"), base=[T.table_path(folder, "hourly_history")],
                          by_event_date=by_event_date), root


# ---------------------------------------------------------------- replies


def location_check(spark: SparkSession, folder: str) -> DataFrame:
    return Q.location_check(T.locations(use_utc(spark), folder))


def payload_status(spark: SparkSession, folder: str) -> DataFrame:
    return PL.payload_status(_decoded(spark, folder))


def flatten_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return PL.flatten_ok(_decoded(spark, folder))


def array_length_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return PL.array_length_mismatches(_decoded(spark, folder))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return PL.run_summary(_decoded(spark, folder))


def rejected_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Write the replies that yield no Bronze rows to a folder of their own and read it back."""
    rejected = PL.rejected(_decoded(spark, folder))
    path = run_folder(spark, "rejected_responses")
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def window_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return PL.window_coverage(_decoded(spark, folder))


def fetch_retry_summary(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return R.fetch_retry_summary(T.api_responses(spark, folder), T.fetch_attempts(spark, folder))


def attempt_log_consistency(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return R.attempt_log_consistency(T.api_responses(spark, folder), T.fetch_attempts(spark, folder))


# ---------------------------------------------------------------- Bronze audits


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    return T.bronze_readings(use_utc(spark), folder)


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return T.hourly_history(use_utc(spark), folder)


def conform_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return S.conform(_bronze(spark, folder))


def null_key_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return S.null_key_rejects(_bronze(spark, folder))


def required_column_violations(spark: SparkSession, folder: str) -> DataFrame:
    return S.required_column_violations(_bronze(spark, folder), _history(spark, folder))


def new_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Q.new_keys(_bronze(spark, folder), _history(spark, folder))


def late_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Q.late_keys(_bronze(spark, folder), _history(spark, folder))


def first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return S.to_silver(S.first_per_key(S.keyed(_bronze(spark, folder)).drop("source_file", "extracted_date")))


def files_with_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Q.files_with_new_rows(_bronze(spark, folder), _history(spark, folder))


def time_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.time_format_profile(_bronze(spark, folder))


def bronze_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.bronze_run_counts(_bronze(spark, folder))


def run_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return Q.run_overlap(_bronze(spark, folder), _history(spark, folder))


def name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return Q.name_collisions(_bronze(spark, folder))


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return Q.city_name_variants(T.locations(use_utc(spark), folder), _bronze(spark, folder))


def location_drift(spark: SparkSession, folder: str) -> DataFrame:
    return Q.location_drift(_bronze(spark, folder))


def revision_spread(spark: SparkSession, folder: str) -> DataFrame:
    return Q.revision_spread(_bronze(spark, folder))


def forecast_error_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    return Q.forecast_error_by_lead(_bronze(spark, folder))


def approx_distinct_keys_per_run(spark: SparkSession, folder: str) -> DataFrame:
    return K.approx_distinct_keys_per_run(_bronze(spark, folder))


def distinct_keys_between(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct landed keys of the 7 and the 30 days up to each extraction date, from one stored sketch a day."""
    bronze, path = _bronze(spark, folder), run_folder(spark, "key_sketches")
    K.store_key_sketches(bronze, path)
    days = bronze.select(F.col("extracted_date").alias("to_date")).distinct()
    ranges = days.select(F.explode(F.array(*(F.date_sub("to_date", n - 1) for n in (7, 30)))).alias("from_date"), "to_date")
    return K.distinct_keys_between(spark, path, ranges)


# ---------------------------------------------------------------- history audits


def daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return Q.daily_coverage(_history(spark, folder))


def missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    return Q.missing_hours(_history(spark, folder))


def silver_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Q.silver_duplicate_keys(_history(spark, folder))


def location_history_span(spark: SparkSession, folder: str) -> DataFrame:
    return Q.location_history_span(_history(spark, folder))


def country_daily(spark: SparkSession, folder: str) -> DataFrame:
    return G.country_daily(_history(spark, folder))


def monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return G.monthly_rollup(_history(spark, folder))


def filled_hours(spark: SparkSession, folder: str) -> DataFrame:
    return H.filled_hours(_history(spark, folder))


def rain_events(spark: SparkSession, folder: str) -> DataFrame:
    return H.rain_events(_history(spark, folder))


def catch_up_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Places to fetch again after missed runs, and how many past days each request must cover."""
    return H.catch_up_requests(T.locations(spark, folder), _history(spark, folder), _bronze(spark, folder), CATCH_UP_FROM, CATCH_UP_RUN)


def approx_daily_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return K.approx_daily_temperature_quantiles(_history(spark, folder))


# ---------------------------------------------------------------- loads and rollups


def load_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after loading all landed rows on top of the stored history."""
    table, _ = _silver_on_history(spark, folder, "load_silver")
    return J.load_silver(table, _bronze(spark, folder)).silver()


def load_silver_literal(spark: SparkSession, folder: str) -> DataFrame:
    """The load without in-batch deduplication: every copy of a new key enters."""
    table, _ = _silver_on_history(spark, folder, "load_silver_literal")
    return J.load_silver(table, _bronze(spark, folder), dedupe_batch=False).silver()


def load_silver_by_location(spark: SparkSession, folder: str) -> DataFrame:
    table, root = _silver_on_history(spark, folder, "load_silver_by_location")
    return J.load_silver_by_location(table, _bronze(spark, folder), join_path(root, "rejected")).silver()


def gold_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """How far daily metrics of the stored history lag behind a history with all landed rows."""
    return G.freshness(G.daily_rollup(_history(spark, folder)), load_silver_by_location(spark, folder))


def unify_places(spark: SparkSession, folder: str) -> DataFrame:
    """Daily metrics with renamed or slightly moved places under their registry entry."""
    hours = P.unified_hours(_history(spark, folder), _bronze(spark, folder), T.locations(spark, folder))
    use_day_tasks(spark)
    return G.daily_rollup(hours)


def upsert_silver_latest(spark: SparkSession, folder: str) -> DataFrame:
    target = VersionedTable(spark, join_path(run_folder(spark, "upsert_silver_latest"), "silver"))
    return J.upsert_latest(spark, _history(spark, folder), _bronze(spark, folder), target)


def repair_silver_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    target = VersionedTable(spark, join_path(run_folder(spark, "repair_silver_duplicates"), "silver"))
    return J.repair_duplicates(_history(spark, folder), target)


def silver_event_date_layout(spark: SparkSession, folder: str) -> DataFrame:
    target = VersionedTable(spark, join_path(run_folder(spark, "silver_event_date_layout"), "silver"))
    return J.event_date_layout(_history(spark, folder), target)


def refresh_gold(spark: SparkSession, folder: str) -> DataFrame:
    target = VersionedTable(spark, join_path(run_folder(spark, "refresh_gold"), "gold"))
    return J.refresh_gold(_history(spark, folder), target)


def bronze_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Load landed rows into Silver, then rebuild Gold from the result."""
    table, root = _silver_on_history(spark, folder, "bronze_to_gold")
    loaded = J.load_silver(table, _bronze(spark, folder))
    return J.refresh_gold(loaded.silver(), VersionedTable(spark, join_path(root, "gold")))


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Gold from the history, then a Silver load, then a merge of touched days only."""
    table, root = _silver_on_history(spark, folder, "gold_incremental_refresh")
    gold = join_path(root, "gold")
    J.write_gold_days(G.daily_rollup(table.read()), gold)
    loaded = J.load_silver(table, _bronze(spark, folder))
    return J.merge_gold(loaded.silver(), loaded.appended(), gold)


def gold_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Daily figures that change once newer landed values replace stored ones, and are corrected in Gold."""
    gold = VersionedTable(spark, join_path(run_folder(spark, "gold_changes"), "gold"))
    gold.replace(G.daily_rollup(_history(spark, folder)))
    return J.correct_gold(gold, upsert_silver_latest(spark, folder))


def revoke_run(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after taking back the rows of a faulty extraction day."""
    root = run_folder(spark, "revoke_run")
    silver, gold = VersionedTable(spark, join_path(root, "silver")), VersionedTable(spark, join_path(root, "gold"))
    silver.replace(_history(spark, folder))
    gold.replace(G.daily_rollup(silver.read()))
    return J.revoke_run(silver, gold, _bronze(spark, folder), REVOKED_DATE)


def flagship(spark: SparkSession, folder: str) -> DataFrame:
    """Daily metrics per place from overlapping landed extracts, newest first.

    Landed rows are reduced to one per (city, hour), earliest extraction
    first, and rolled up per place and UTC day without any stored state.
    """
    landed = S.keyed(_bronze(spark, folder)).drop("source_file", "extracted_date")
    rows = S.to_silver(S.first_per_key(landed, by_day=True))
    return G.newest_first(G.daily_rollup(rows))
