"""Jobs for descriptive, calendar and distribution statistics.

Statistics that only need values and calendar parts skip the rolling mean:
they read the selection with its UTC calendar parts, which is the same rows
and values as the enriched selection without the series sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift.operators import statistics as st
from airsift.operators.exceedance import calendar_parts, explode_periods
from airsift.plans.common import SelectionSpec, prepare, readings
from airsift.sources.tables import table_root, write_version


def _calendar_selection(spark: SparkSession, data_dir: str, spec: SelectionSpec) -> DataFrame:
    return calendar_parts(prepare(spark, data_dir, spec).selection)


def describe_sites(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    """Per-site descriptive statistics of the selection, to three decimals."""
    sel = prepare(spark, data_dir, spec).selection
    return st.describe(sel.withColumnRenamed("site", "Sitename"), ["Sitename"])


def describe_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of every (site, parameter) series of the whole table."""
    return st.describe(readings(spark, data_dir), ["site", "parameter"])


def approx_describe_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series statistics with sketch quantiles, for series too long for exact ones."""
    return st.approx_describe(readings(spark, data_dir), ["site", "parameter"])


def period_stats(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    """Statistics per site and hour, weekday, month and season: the report's period tables."""
    sel = _calendar_selection(spark, data_dir, spec).withColumnRenamed("site", "Sitename")
    return st.period_stats(sel, ["Sitename"])


def period_stats_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact period statistics for every (site, parameter) series of the whole table."""
    return st.period_stats(calendar_parts(readings(spark, data_dir)), ["site", "parameter"])


def approx_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period statistics of every series with sketch quartiles."""
    return st.approx_period_stats(calendar_parts(readings(spark, data_dir)), ["site", "parameter"])


def diurnal_profile(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    """Mean, SD and quartiles per site for all 24 hours."""
    return st.profile(_calendar_selection(spark, data_dir, spec), ["site"], "hour")


def monthly_profile(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    """Mean, SD and quartiles per site for all twelve months."""
    return st.profile(_calendar_selection(spark, data_dir, spec), ["site"], "month")


def diurnal_profile_all_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day profiles of every (site, parameter) series of the whole table."""
    return st.profile(calendar_parts(readings(spark, data_dir)), ["site", "parameter"], "hour")


def seasonal_diurnal(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    """Hour-of-day mean and mean +- SD per season and site."""
    return st.seasonal_profile(_calendar_selection(spark, data_dir, spec), ["site"], "hour")


def seasonal_monthly(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    """Monthly mean and mean +- SD per season and site."""
    return st.seasonal_profile(_calendar_selection(spark, data_dir, spec), ["site"], "month")


def seasonal_profiles_all_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day and monthly profiles per season for every (site, parameter) series of the whole table."""
    return st.seasonal_profiles(calendar_parts(readings(spark, data_dir)), ["site", "parameter"])


def season_counts(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    """Valid selected values per season over all selected sites."""
    return st.season_counts(_calendar_selection(spark, data_dir, spec))


def _by_period(spark: SparkSession, data_dir: str, spec: SelectionSpec, period: str) -> DataFrame:
    """The selection with the column ``period``: hour, weekday, month or season."""
    column = {"hour": "hod", "weekday": "dow", "month": "mon", "season": "season"}[period]
    return _calendar_selection(spark, data_dir, spec).withColumnRenamed(column, period)


def box_stats(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec(), period: str = "hour") -> DataFrame:
    """Box-plot quartiles, whiskers and outlier counts per site and hour, weekday, month or season."""
    return st.box_stats(_by_period(spark, data_dir, spec, period), ["site", period])


def box_outliers(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec(), period: str = "hour") -> DataFrame:
    """Readings beyond the whiskers of their site and hour, weekday, month or season."""
    return st.box_outliers(_by_period(spark, data_dir, spec, period), ["site", period])


def violin_density(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec(), period: str = "hour") -> DataFrame:
    """Kernel density curves and medians per site and hour, weekday, month or season."""
    return st.violin_density(_by_period(spark, data_dir, spec, period), ["site", period])


def distribution_report(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    """Box-plot numbers per site and hour, weekday, month and season.

    Writes the outlier readings and the density curves of the same groups as
    tables; ``has_curve`` tells which groups have a curve.
    """
    keys = ["site", "period_kind", "period", "period_order"]
    rows = explode_periods(_calendar_selection(spark, data_dir, spec), st.ALL_PERIOD_KINDS, ["site", "ts", "seq", "value"])
    write_version(st.box_outliers(rows, keys), table_root(spark, "distribution_outliers"))
    curves = spark.read.parquet(write_version(st.violin_density(rows, keys), table_root(spark, "distribution_curves")))
    curved = curves.where("point = 0").select(*keys, F.lit(True).alias("has_curve"))
    return st.box_stats(rows, keys).join(curved, keys, "left").fillna(False, ["has_curve"])
