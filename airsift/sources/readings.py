"""The readings table: one row per (site, parameter, ts, value) reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift.functions.columns import finite_or_null

READINGS_COLUMNS = ["site", "parameter", "ts", "value", "seq"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings as stored, including NaN and infinite values."""
    return load_table(spark, data_dir, "readings")


def clean_readings(readings: DataFrame) -> DataFrame:
    """Readings with NaN and infinities turned into NULL; other columns untouched."""
    return readings.withColumn("value", finite_or_null("value"))


def load_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-parameter exceedance limits: parameter, limit_1h, limit_24h, unit."""
    return load_table(spark, data_dir, "parameter_limits")
