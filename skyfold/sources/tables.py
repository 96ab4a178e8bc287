"""Readers of the input tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``:
locations, api_responses, fetch_attempts, bronze_readings, landed_files and
hourly_history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold.schemas import silver_columns


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def locations(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "locations")


def api_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "api_responses")


def fetch_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "fetch_attempts")


def bronze_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "bronze_readings")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "landed_files")


def hourly_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored Silver history, in Silver column order."""
    return read(spark, folder, "hourly_history").select(*silver_columns())
