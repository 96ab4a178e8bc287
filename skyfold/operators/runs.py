"""Fetch bookkeeping: the reply table against the per-attempt log.

The attempt log may hold the same line twice; a line is identified by
``attempt_id``, so every count here is over distinct lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """The attempt log with repeated lines removed."""
    return attempts.dropDuplicates(["attempt_id"])


def attempts_per_response(attempts: DataFrame) -> DataFrame:
    """Per response: logged lines, timeouts, attempt numbers and the last outcome."""
    lines = distinct_attempts(attempts)
    return lines.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("logged"),
        F.count(F.when(F.col("outcome") == "timeout", F.lit(1))).alias("timeouts"),
        F.count_distinct("attempt").alias("numbers"),
        F.min("attempt").alias("first_number"),
        F.max("attempt").alias("last_number"),
        F.max(F.struct("attempt", "attempt_id", "outcome")).getField("outcome").alias("last_outcome"),
    )


def fetch_retry_summary(responses: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per location: replies, logged attempts, retried, gave up, timeouts, most attempts."""
    per_response = attempts_per_response(attempts)
    joined = responses.select("response_id", "location_id", "attempts", "error").join(
        per_response, "response_id", "left"
    )
    return joined.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.coalesce(F.sum("logged"), F.lit(0)).cast("bigint").alias("attempts"),
        F.count(F.when(F.col("attempts") > 1, F.lit(1))).alias("retried"),
        F.count(F.when(F.col("error").isNotNull(), F.lit(1))).alias("gave_up"),
        F.coalesce(F.sum("timeouts"), F.lit(0)).cast("bigint").alias("timeouts"),
        F.max("attempts").cast("int").alias("max_attempts"),
    )


def attempt_log_consistency(responses: DataFrame, attempts: DataFrame) -> DataFrame:
    """Replies whose attempt count or final error disagrees with the attempt log.

    A reply is consistent when the log holds exactly attempts 1..attempts,
    once each, and the last outcome is ok exactly when no error is stored.
    """
    per_response = attempts_per_response(attempts)
    joined = responses.select("response_id", "attempts", "error").join(per_response, "response_id", "left")
    logged = F.coalesce(F.col("logged"), F.lit(0))
    numbers_ok = (
        (F.coalesce(F.col("numbers"), F.lit(0)) == F.col("attempts"))
        & (F.col("first_number") == 1)
        & (F.col("last_number") == F.col("attempts"))
    )
    outcome_ok = F.col("last_outcome") == "ok"
    bad = (
        (logged != F.col("attempts"))
        | ~F.coalesce(numbers_ok, F.lit(False))
        | (outcome_ok & F.col("error").isNotNull())
        | (~outcome_ok & F.col("error").isNull())
    )
    return joined.filter(F.coalesce(bad, F.lit(False))).select(
        "response_id", "attempts", logged.cast("bigint").alias("logged"), "last_outcome"
    )


def fetch_outages(attempts: DataFrame, responses: DataFrame, pause: str = "30 minutes", lateness: str = "1 hour") -> DataFrame:
    """Stretches of failed tries of each location, each try starting at most ``pause`` after the one before.

    Works on a table and on a stream of tries alike. A stream accepts lines up to
    ``lateness`` after later ones, gives an outage once it can no longer grow, and then
    forgets it; a successful try with a response id moves its clock as a failed one does.
    Lines that are logged twice count once; those without a response in
    ``responses`` take no part. The ids of an outage's tries are kept until it ends.
    """
    # The condition reads the time, so that successful tries too move the stream's clock forward.
    failed = F.when(F.col("outcome") != "ok", F.col("started_at")).isNotNull()
    tries = attempts.withWatermark("started_at", lateness).filter(failed)
    located = tries.join(responses.select("response_id", "location_id"), "response_id")
    return located.groupBy("location_id", F.session_window("started_at", pause)).agg(
        F.min("started_at").alias("first_failed_at"), F.max("started_at").alias("last_failed_at"),
        F.size(F.collect_set("attempt_id")).cast("bigint").alias("failed_tries"), F.size(F.collect_set("response_id")).cast("bigint").alias("responses"),
        F.sort_array(F.collect_set("outcome")).alias("outcomes"),
    ).drop("session_window")
