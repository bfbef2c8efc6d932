"""Jobs over the whole readings table or the default selection's headline views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airsift.operators import quality as qa
from airsift.operators import selection as sl
from airsift.plans.common import SelectionSpec, prepare, readings
from airsift.session import new_output_dir, use_utc
from airsift.sources.readings import load_readings, table_path


def select_readings(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    """The selection: one parameter, chosen sites, date range; missing values as NULL."""
    return prepare(spark, data_dir, spec).selection


def overview_metrics(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    """Rows, sites and missing values of the selection."""
    return sl.overview_metrics(prepare(spark, data_dir, spec).selection, spec.parameter)


def overview_rows(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    """The selection listed with times to the minute and values to three decimals."""
    return sl.overview_rows(prepare(spark, data_dir, spec).selection)


def readings_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parameters and sites in code-point order, as offered for selection."""
    return sl.catalog(readings(spark, data_dir))


def date_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last reading time and date of the whole table."""
    return sl.date_extent(readings(spark, data_dir))


def series_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per series: rows, missing values, repeated times, first and last time."""
    return qa.series_inventory(readings(spark, data_dir))


def readings_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: NULL, NaN, infinite, copied and conflicting rows."""
    use_utc(spark)
    return qa.quality_counts(load_readings(spark, data_dir))


def duplicate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series time carrying more than one row."""
    use_utc(spark)
    return qa.duplicate_timestamps(load_readings(spark, data_dir))


def corrected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive with one current reading per series and time, and return it.

    The table is written as ``readings.parquet`` in a new folder, so any job can
    be pointed at that folder.
    """
    path = table_path(new_output_dir(spark, "corrected"), "readings")
    qa.current_readings(readings(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def series_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of more than 24 hours without a valid reading, which 24-reading means silently bridge."""
    return qa.outages(readings(spark, data_dir))
