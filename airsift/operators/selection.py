"""Selections of the readings table and the headline views over them.

A selection is one parameter, a list of sites and an inclusive date range that
runs from 00:00:00 on the first date to 23:59:00 on the last. Every
per-selection analysis starts from ``select_readings``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airsift.functions.columns import minute_text, rnd


@dataclass(frozen=True)
class DateRange:
    """Inclusive UTC date range, as 'yyyy-MM-dd' texts."""

    first: str
    last: str

    @property
    def start_text(self) -> str:
        return f"{self.first} 00:00:00"

    @property
    def end_text(self) -> str:
        return f"{self.last} 23:59:00"

    def start(self):
        return F.lit(self.start_text).cast("timestamp")

    def end(self):
        return F.lit(self.end_text).cast("timestamp")


def date_extent(readings: DataFrame) -> DataFrame:
    """First and last reading time and date of the whole table, with its row count."""
    return readings.agg(
        F.to_date(F.min("ts")).alias("first_date"),
        F.to_date(F.max("ts")).alias("last_date"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("rows"),
    )


def default_range(readings: DataFrame) -> DateRange | None:
    """The full extent of the table as a date range; None for an empty table.

    The two dates are fetched as one small row so that later filters on ``ts``
    are literals that reach the Parquet scan.
    """
    row = readings.agg(
        F.date_format(F.min("ts"), "yyyy-MM-dd").alias("d1"),
        F.date_format(F.max("ts"), "yyyy-MM-dd").alias("d2"),
    ).first()
    if row is None or row["d1"] is None:
        return None
    return DateRange(row["d1"], row["d2"])


def resolve_range(readings: DataFrame, first: str | None = None, last: str | None = None) -> DateRange | None:
    """The range to use: both dates when both are given, else the table's extent."""
    if first is not None and last is not None:
        return DateRange(first, last)
    return default_range(readings)


def in_range(rng: DateRange | None, ts: str = "ts"):
    if rng is None:
        return F.lit(False)
    return (F.col(ts) >= rng.start()) & (F.col(ts) <= rng.end())


def select_readings(
    readings: DataFrame,
    parameter: str,
    sites: list[str] | None = None,
    rng: DateRange | None = None,
) -> DataFrame:
    """Rows of one parameter, the given sites (None means all) and the date range.

    Names compare as exact text. An empty site list selects nothing. Repeated
    rows and missing values are kept.
    """
    cond = (F.col("parameter") == F.lit(parameter)) & in_range(rng)
    if sites is not None:
        cond = cond & (F.col("site").isin(list(sites)) if sites else F.lit(False))
    return readings.where(cond).select("site", "parameter", "ts", "value", "seq")


def catalog(readings: DataFrame) -> DataFrame:
    """Distinct parameters and sites with their 1-based rank in code-point order."""
    names = readings.select(F.lit("parameter").alias("kind"), F.col("parameter").alias("name")).unionByName(
        readings.select(F.lit("site").alias("kind"), F.col("site").alias("name"))
    ).distinct()
    w = Window.partitionBy("kind").orderBy("name")
    return names.withColumn("position", F.row_number().over(w).cast("int"))


def overview_metrics(selection: DataFrame, parameter: str) -> DataFrame:
    """Rows, distinct sites and missing values of a selection, as one row."""
    counts = selection.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("site").alias("sites"),
        F.count_if(F.col("value").isNull()).alias("missing"),
    )
    return counts.select(
        F.lit(parameter).alias("parameter"),
        F.col("rows").cast("long"),
        F.col("sites").cast("long"),
        F.coalesce(F.col("missing"), F.lit(0)).cast("long").alias("missing"),
    )


def overview_rows(selection: DataFrame) -> DataFrame:
    """The selection for display: times to the minute, values to three decimals."""
    return selection.select(
        "site",
        "parameter",
        minute_text("ts").alias("datetime"),
        rnd("value", 3).alias("value"),
    )
