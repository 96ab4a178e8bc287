"""Approximate aggregates for monitoring at scale.

All use sketches that Spark merges map-side, so their cost per group does
not grow with the group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.time import utc_date
from skyfold.operators.silver import keyed

#: Binary logarithm of a key sketch's registers: a standard error of 0.8% in at most 16 KB.
KEY_SKETCH_SIZE = 14


def approx_distinct_keys_per_run(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per landing folder date: exact rows and an estimate of distinct (city, hour text) keys.

    ``rsd`` is the relative standard deviation of the HyperLogLog++ estimate.
    """
    key = F.when(F.col("city").isNotNull() & F.col("time").isNotNull(), F.struct("city", "time"))
    return bronze.groupBy("extracted_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, rsd).cast("bigint").alias("keys_estimate"),
    )


def approx_daily_temperature_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of hourly temperature per city and UTC date.

    Each result is one of the group's readings; its rank error is at most
    ``n / accuracy``.
    """
    rows = silver.filter(F.col("temperature_2m").isNotNull())
    q = F.percentile_approx("temperature_2m", [0.5, 0.9], accuracy)
    per_day = rows.groupBy("city", utc_date("time").alias("fecha")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return per_day.select("city", "fecha", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def store_key_sketches(bronze: DataFrame, path: str) -> None:
    """Keep one small sketch of the distinct (city, hour) keys for each extraction date of ``bronze`` at ``path``.

    Sketches of these dates are replaced, those of other dates stay as they are. A
    date whose rows all lack a city or time gets none.
    """
    keys = keyed(bronze).select("extracted_date", F.xxhash64("city", "time").alias("key"))
    sketches = keys.groupBy("extracted_date").agg(F.hll_sketch_agg("key", KEY_SKETCH_SIZE).alias("keys"))
    days = sketches.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    days.partitionBy("extracted_date").parquet(path)


def distinct_keys_between(spark: SparkSession, path: str, ranges: DataFrame) -> DataFrame:
    """Estimated distinct keys for each of ``ranges`` (from_date, to_date, both included), from stored sketches alone.

    Keys that landed on several days count once. A range without any gives 0.
    """
    sketches = spark.read.schema("keys binary, extracted_date date").parquet(path)
    asked = ranges.select("from_date", "to_date").distinct()
    days = asked.withColumn("extracted_date", F.explode(F.sequence("from_date", "to_date")))
    merged = days.join(sketches, "extracted_date", "left").groupBy("from_date", "to_date").agg(F.hll_union_agg("keys").alias("keys"))
    return merged.select("from_date", "to_date", F.coalesce(F.hll_sketch_estimate("keys"), F.lit(0)).cast("bigint").alias("keys_estimate"))
