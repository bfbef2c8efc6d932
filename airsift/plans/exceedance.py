"""Jobs over the selection's rolling means and limit exceedances.

Each job takes a Spark session and the folder holding the tables and returns a
DataFrame; parameters default to those of ``common.SelectionSpec``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airsift.operators import exceedance as ex
from airsift.operators.rolling import rolling_mean
from airsift.operators.selection import in_range, resolve_range
from airsift.plans.common import SelectionSpec, prepare, readings
from airsift.sources.readings import load_limits


def enriched_selection(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    p = prepare(spark, data_dir, spec)
    return ex.enrich(p.selection, spec.t1, spec.t24)


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default selection with roll24, exc_1h, exc_24h, hod, dow, mon and season."""
    return enriched_selection(spark, data_dir)


def exceedance_summary(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    """Per site: how many readings and rolling means exceeded each limit."""
    return ex.exceedance_summary(enriched_selection(spark, data_dir, spec), spec.t1, spec.t24)


def exceedance_rows_1h(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    """Readings above the 1-hour limit with the limit and excess."""
    return ex.exceedance_rows_1h(enriched_selection(spark, data_dir, spec), spec.t1)


def exceedance_rows_24h(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    """Readings whose rolling mean is above the 24-hour limit."""
    return ex.exceedance_rows_24h(enriched_selection(spark, data_dir, spec), spec.t24)


def rolling_table(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    """Readings beside their rolling means, rounded for the report."""
    return ex.rolling_table(enriched_selection(spark, data_dir, spec))


def threshold_series(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    """Raw and rolling series with their limits and exceedance band."""
    return ex.threshold_series(enriched_selection(spark, data_dir, spec), spec.t1, spec.t24)


def exceedance_counts_by_period(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    """Exceeding readings per site by hour, weekday and month for both flags."""
    return ex.exceedance_counts_by_period(enriched_selection(spark, data_dir, spec))


def exceedance_pivot(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    """Exceedance counts as a period-by-site matrix over every calendar period.

    The matrix has one column per site, so the site list is fetched first; it
    is the catalog of stations, not the readings.
    """
    p = prepare(spark, data_dir, spec)
    if spec.sites is not None:
        sites = sorted(spec.sites)
    else:
        sites = [r["site"] for r in p.selection.select("site").distinct().orderBy("site").collect()]
    counts = ex.exceedance_counts_by_period(ex.enrich(p.selection, spec.t1, spec.t24))
    return ex.exceedance_pivot(counts, sites)


def report_thresholds(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    """The two-row header of the report: limits, parameter, sites and range."""
    p = prepare(spark, data_dir, spec)
    if spec.sites is not None:
        names = spark.createDataFrame([(s,) for s in spec.sites], "site string")
    else:
        names = p.readings.select("site")
    first = p.rng.first if p.rng else ""
    last = p.rng.last if p.rng else ""
    return ex.report_thresholds(spec.parameter, ex.sites_text(names), first, last, spec.t1, spec.t24)


def network_exceedance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exceedance counts for every limited parameter and site, each with its own limits."""
    r = readings(spark, data_dir)
    rng = resolve_range(r)
    enriched = ex.network_limits_enriched(r, load_limits(spark, data_dir), in_range(rng))
    return ex.network_exceedance_summary(enriched)


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes above the 1-hour limit for every limited parameter and site."""
    r = readings(spark, data_dir)
    return ex.exceedance_episodes(r.where(in_range(resolve_range(r))), load_limits(spark, data_dir))


def rolling_mean_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24-reading rolling mean of every (site, parameter) series of the whole table."""
    r = readings(spark, data_dir).select("site", "parameter", "ts", "seq", "value")
    out = rolling_mean(r, by=["site", "parameter"], rows=24, mean_col="roll24", count_col="valid_in_window")
    return out.select("site", "parameter", "ts", "seq", "value", "roll24", "valid_in_window")

