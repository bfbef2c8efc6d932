"""Shared set-up of the jobs: load the readings and build the default selection.

Defaults are the usual first view of a network: parameter 'PM2.5', every
site, the full date extent of the table, limits 10 (1-hour) and 8 (24-hour).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airsift.operators.selection import DateRange, resolve_range, select_readings
from airsift.session import use_utc
from airsift.sources.readings import clean_readings, load_readings

DEFAULT_PARAMETER = "PM2.5"
DEFAULT_T1 = 10.0
DEFAULT_T24 = 8.0


@dataclass(frozen=True)
class SelectionSpec:
    """What the user picks: parameter, sites (None = all), dates (None = full extent), limits."""

    parameter: str = DEFAULT_PARAMETER
    sites: tuple[str, ...] | None = None
    first: str | None = None
    last: str | None = None
    t1: float = DEFAULT_T1
    t24: float = DEFAULT_T24


@dataclass
class Prepared:
    readings: DataFrame
    rng: DateRange | None
    selection: DataFrame
    spec: SelectionSpec


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings (missing values as NULL) in a UTC session."""
    use_utc(spark)
    return clean_readings(load_readings(spark, data_dir))


def prepare(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> Prepared:
    r = readings(spark, data_dir)
    rng = resolve_range(r, spec.first, spec.last)
    sites = list(spec.sites) if spec.sites is not None else None
    return Prepared(r, rng, select_readings(r, spec.parameter, sites, rng), spec)
