"""Bronze → Silver transforms: typing, key filtering, deduplication, anti-join.

Silver is the typed hourly history keyed by (city, time). City compares as
exact text. "First value wins": a key already stored is never replaced, and
among new copies the earliest extraction is kept. One row per key is
chosen by ranking within the key, so no group is ever gathered whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.functions.payload import missing_names
from skyfold.functions.time import parse_hour, utc_date
from skyfold.schemas import (
    MEASURES,
    REQUIRED_COLUMNS,
    SILVER_KEY,
    measure_names,
    silver_columns,
)

_LOCATION_TIEBREAK = ("country", "latitude", "longitude")


def keyed(bronze: DataFrame) -> DataFrame:
    """Bronze rows with non-NULL city and time, ``time`` parsed as UTC.

    A time text in any layout other than ``yyyy-MM-ddTHH:mm[:ss]`` fails the job.
    """
    rows = bronze.filter(F.col("city").isNotNull() & F.col("time").isNotNull())
    return rows.withColumn("time", parse_hour(F.col("time")))


def to_silver(rows: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Project typed rows into Silver column order, stamping ``loaded_at``."""
    stamp = F.current_timestamp() if loaded_at is None else loaded_at
    cols = [c for c in silver_columns() if c != "loaded_at"]
    return rows.select(*cols, stamp.alias("loaded_at"))


def conform(bronze: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Typed Silver rows from raw rows, every copy kept, NULL keys dropped."""
    return to_silver(keyed(bronze), loaded_at)


def null_key_rejects(bronze: DataFrame) -> DataFrame:
    """Raw rows a Silver load drops silently because city or time is NULL."""
    city_null = F.col("city").isNull()
    time_null = F.col("time").isNull()
    return bronze.filter(city_null | time_null).select(
        "source_file", "city", "country", "time", "extracted_at",
        F.when(city_null & time_null, F.lit("both")).when(city_null, F.lit("city"))
        .otherwise(F.lit("time")).alias("reason"),
    )


def first_per_key(rows: DataFrame, keys: Sequence[str] = SILVER_KEY,
                  order: Sequence[str] | None = None, latest: bool = False, by_day: bool = False,
                  ahead: str | None = None) -> DataFrame:
    """One row per key: the earliest (or latest) ``extracted_at``, ties by ``order``.

    ``order`` defaults to country, latitude, longitude, then the measures in
    Bronze order, each ascending with NULL first. All columns of the
    winning row are kept.

    Rows are hashed to tasks by key and sorted once there; ranking stops at
    the first row of each key. Copies of a key come from different runs,
    which land in different files, so combining them before the shuffle
    would rarely shrink it. It would also sort each scanned piece of a file in
    memory, and other writers make pieces of many million rows.

    ``by_day`` sends all hours of a day to one task, for daily rollups that follow: each
    task then keeps state for few groups, where it would else start one for nearly every
    row. The hours of a place resemble each other, so the shuffled rows also compress
    better. Leave it out before a join on the key, which would deal the rows out again.

    ``ahead`` names a boolean column; a row that has it true wins over all that don't.
    """
    order = list(order if order is not None else (*_LOCATION_TIEBREAK, *measure_names(MEASURES)))
    order = [c for c in order if c not in keys]
    lead = F.col("extracted_at").desc_nulls_last() if latest else F.col("extracted_at").asc_nulls_last()
    day = [utc_date("time")] if by_day else []
    leads = [F.col(ahead).desc(), lead] if ahead else [lead]
    w = Window.partitionBy(*keys, *day).orderBy(*leads, *[F.col(c).asc_nulls_first() for c in order])
    # Windows compare fractions in a normal form, so they don't see that rows are dealt by them.
    dealt_by = [k for k in keys if rows.schema[k].dataType not in (T.DoubleType(), T.FloatType())] or keys
    if by_day:
        dealt_by = [*(k for k in dealt_by if k != "time"), *day]
    return rows.repartition(*dealt_by).withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def key_frame(silver: DataFrame, keys: Sequence[str] = SILVER_KEY) -> DataFrame:
    return silver.select(*keys)


def absent_from(rows: DataFrame, existing: DataFrame, keys: Sequence[str] = SILVER_KEY) -> DataFrame:
    """Rows whose key is not in ``existing`` (plain equality, as a NOT EXISTS).

    Stored keys grow with the history, so they are never broadcast.
    """
    return rows.join(key_frame(existing, keys).hint("merge"), list(keys), "left_anti")


def first_absent_from(rows: DataFrame, existing: DataFrame, keys: Sequence[str] = SILVER_KEY,
                      order: Sequence[str] | None = None) -> DataFrame:
    """One row per key, as :func:`first_per_key`, of the keys that are not in ``existing``.

    Stored keys are ranked together with the rows, ahead of them. So all is shuffled
    once and by day, which a join on the key wouldn't allow.
    """
    stored = key_frame(existing, keys).withColumn("_stored", F.lit(True))
    both = rows.withColumn("_stored", F.lit(False)).unionByName(stored, allowMissingColumns=True)
    return first_per_key(both, keys, order, by_day=True, ahead="_stored").filter(~F.col("_stored")).drop("_stored")


def require_not_null(rows: DataFrame, cols: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Fail the job when any row lacks one of ``cols``; other rows pass unchanged."""
    out = rows
    for c in cols:
        out = out.withColumn(
            c,
            F.when(F.col(c).isNull(), F.raise_error(F.lit(f"required column {c} is NULL in a new Silver row")))
            .otherwise(F.col(c)),
        )
    return out


def new_rows(batch: DataFrame, silver: DataFrame, dedupe_batch: bool = True,
             loaded_at: Column | None = None) -> DataFrame:
    """Silver rows a load appends: new keys only, first value wins.

    ``dedupe_batch=False`` keeps every batch copy of a new key, which is what
    a plain NOT EXISTS insert does when overlapping extracts arrive together.
    The required-column check runs once stored keys are gone, so copies of keys
    that are already stored never fail a load.
    """
    candidates = keyed(batch).select(*[c for c in silver_columns() if c != "loaded_at"])
    fresh = first_absent_from(candidates, silver) if dedupe_batch else absent_from(candidates, silver)
    return to_silver(require_not_null(fresh), loaded_at)


def new_rows_by_location(batch: DataFrame, silver: DataFrame,
                         loaded_at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Load keyed by place and hour: (rows to append, rows rejected for missing location).

    The key is (city, country, latitude, longitude, time), so same-named
    places do not collide. Rows lacking country or coordinates go to the
    rejected output instead of failing the load.
    """
    keys = ("city", "country", "latitude", "longitude", "time")
    candidates = keyed(batch)
    complete = F.col("country").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    bad = candidates.filter(~complete).withColumn("missing", missing_names(REQUIRED_COLUMNS))
    good = candidates.filter(complete).select(*[c for c in silver_columns() if c != "loaded_at"])
    fresh = first_absent_from(good, silver, keys, order=measure_names(MEASURES))
    return to_silver(fresh, loaded_at), bad


def upsert_latest(silver: DataFrame, batch: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Merge a batch into Silver last-write-wins: one row per key, latest extraction.

    A stored row keeps its ``loaded_at``; a batch row that wins is stamped
    with the run instant. Between a stored row and an identical batch copy
    the stored row wins, so unchanged keys are left as they were.
    """
    stamp = F.current_timestamp() if loaded_at is None else loaded_at
    cols = [c for c in silver_columns() if c != "loaded_at"]
    stored = silver.select(*cols, F.lit(0).alias("_src"), "loaded_at")
    incoming = keyed(batch).select(*cols, F.lit(1).alias("_src"), F.lit(None).cast("timestamp").alias("loaded_at"))
    order = [*_LOCATION_TIEBREAK, *measure_names(MEASURES), "_src"]
    merged = first_per_key(stored.unionByName(incoming), order=order, latest=True, by_day=True)
    return merged.select(
        *cols, F.when(F.col("_src") == 0, F.col("loaded_at")).otherwise(stamp).alias("loaded_at")
    )


def repair_duplicates(silver: DataFrame) -> DataFrame:
    """Silver with each key stored once: earliest extraction, then earliest load.

    Every value of the kept row, ``loaded_at`` included, is copied unchanged.
    """
    order = ["loaded_at", *_LOCATION_TIEBREAK, *measure_names(MEASURES)]
    return first_per_key(silver, order=order).select(*silver_columns())


def without_run(silver: DataFrame, bronze: DataFrame, run_date: str, loaded_at: Column) -> DataFrame:
    """Silver without the rows extracted on ``run_date``, their hours refilled from other runs.

    An hour that no remaining row holds gets the earliest complete landed row of
    another day, stamped ``loaded_at``; without one it stays absent. Remaining rows are
    unchanged, repeated ones included. One run brings the hours of a few days, so only
    rows within their span are shuffled.
    """
    on_date = F.coalesce(utc_date("extracted_at") == F.lit(run_date).cast("date"), F.lit(False))
    left, removed = silver.filter(~on_date), silver.filter(on_date)
    span = F.broadcast(removed.agg(F.min("time").alias("_first"), F.max("time").alias("_last")))
    within = F.col("time").between(F.col("_first"), F.col("_last"))
    gone = absent_from(removed.select(*SILVER_KEY).distinct(), left.join(span, within, "left_semi"))
    landed = keyed(bronze.filter(~on_date).dropna(subset=list(REQUIRED_COLUMNS))).join(span, within, "left_semi")
    others = landed.join(gone, list(SILVER_KEY), "left_semi")
    return left.unionByName(to_silver(first_per_key(others), loaded_at))


def required_column_violations(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Keyed raw rows lacking a required value, flagged when their key is new."""
    rows = keyed(bronze).filter(
        F.col("country").isNull() | F.col("latitude").isNull() | F.col("longitude").isNull()
    )
    # The history is cut to the few keys in question before it is made distinct.
    asked = key_frame(silver).join(rows.select(*SILVER_KEY), list(SILVER_KEY), "left_semi")
    flagged = rows.join(asked.distinct().withColumn("_stored", F.lit(True)), list(SILVER_KEY), "left")
    return flagged.select(
        "city", "time", "extracted_at", "source_file",
        missing_names(REQUIRED_COLUMNS).alias("missing"),
        F.col("_stored").isNull().alias("new_key"),
    )
