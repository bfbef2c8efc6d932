"""Session helpers: the UTC calendar and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All calendar parts (hour, weekday, month, season) are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables that jobs write: the cluster's checkpoint folder.

    Falls back to the session's warehouse folder when no checkpoint folder is
    configured, so written tables land where ``saveAsTable`` would put them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = path.get() if path.isDefined() else None
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of a writing job."""
    return f"{work_dir(spark)}/airsift/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Keep Spark from generating methods of over 8000 bytes, which the JVM never compiles and so runs slowly.

    For work with very many expressions on a row, such as parsing in all known time formats.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for intermediates that several outputs read.

    The rows are written as a Parquet table in the shared work folder (the
    cluster's checkpoint folder) and read back: computed once, unlike an RDD
    checkpoint, and durable when executors are lost, unlike a cache.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
