"""Jobs for wind pairs, wind roses and pollutant-by-wind surfaces.

The wind parameters are guessed from the catalog by name; the date range is
the full extent of the table unless given.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airsift.operators import polar as pl
from airsift.operators import wind as wn
from airsift.operators.selection import in_range, resolve_range
from airsift.plans.common import DEFAULT_PARAMETER, readings
from airsift.session import materialize
from airsift.sources.readings import load_limits


@dataclass(frozen=True)
class WindSpec:
    """Pollutant, optional wind parameter names and dates, grid size and smoothing."""

    pollutant: str = DEFAULT_PARAMETER
    speed: str | None = None
    direction: str | None = None
    first: str | None = None
    last: str | None = None
    n_grid: int = 100
    sigma: float = 2.0
    pct: float = 95.0


@dataclass
class WindInputs:
    readings: DataFrame
    speed: str
    direction: str
    range_filter: object


def _inputs(spark: SparkSession, data_dir: str, spec: WindSpec) -> WindInputs:
    r = readings(spark, data_dir)
    speed, direction = spec.speed, spec.direction
    if speed is None or direction is None:
        g_speed, g_dir = wn.guess_wind_parameters(r)
        speed = speed or g_speed
        direction = direction or g_dir
    rng = resolve_range(r, spec.first, spec.last)
    return WindInputs(r, speed, direction, in_range(rng))


def wind_parameter_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wind speed and direction parameter names picked from the catalog."""
    r = readings(spark, data_dir)
    speed, direction = wn.guess_wind_parameters(r)
    return spark.createDataFrame([(speed, direction)], "speed string, direction string")


def wind_pairs(spark: SparkSession, data_dir: str, spec: WindSpec = WindSpec()) -> DataFrame:
    """Speed and direction paired per site on equal times, with the season."""
    i = _inputs(spark, data_dir, spec)
    return wn.wind_pairs(i.readings, i.speed, i.direction, i.range_filter)


def _written_pairs(spark: SparkSession, data_dir: str, spec: WindSpec) -> DataFrame:
    """The pairs as a table: a rose reads them several times, and so joins only once."""
    return materialize(wind_pairs(spark, data_dir, spec), "wind_pairs")


def polar_triples(spark: SparkSession, data_dir: str, spec: WindSpec = WindSpec()) -> DataFrame:
    """Wind pairs joined with the pollutant on equal site and time."""
    i = _inputs(spark, data_dir, spec)
    return wn.polar_triples(i.readings, i.speed, i.direction, spec.pollutant, i.range_filter)


def _written_triples(spark: SparkSession, data_dir: str, spec: WindSpec) -> DataFrame:
    """The triples as a table: surfaces read them for speeds, cells and quantiles, and so join only once."""
    return materialize(polar_triples(spark, data_dir, spec), "polar_triples")


def _written_groups(triples: DataFrame, by: list[str], min_triples: int, **outer) -> DataFrame:
    """The groups that get a surface, as a table: they scale the cells, are counted, and span the grid."""
    return materialize(pl.polar_groups(triples, by, min_triples, **outer), "polar_groups")


def wind_rose(spark: SparkSession, data_dir: str, spec: WindSpec = WindSpec()) -> DataFrame:
    """Direction-by-speed frequencies per site: 16 sectors by 5 speed bins."""
    return wn.wind_rose(_written_pairs(spark, data_dir, spec), ["site"])


def seasonal_wind_rose(spark: SparkSession, data_dir: str, spec: WindSpec = WindSpec()) -> DataFrame:
    """The wind rose per site and season, each with its own speed edges."""
    return wn.wind_rose(_written_pairs(spark, data_dir, spec), ["site", "season"])


def approx_wind_rose(spark: SparkSession, data_dir: str, spec: WindSpec = WindSpec()) -> DataFrame:
    """Wind roses with sketch 99th-percentile speed edges, for very many sites or pairs."""
    return wn.wind_rose(_written_pairs(spark, data_dir, spec), ["site"], approx=True)


def polar_season_stats(spark: SparkSession, data_dir: str, spec: WindSpec = WindSpec()) -> DataFrame:
    """Pollutant count, mean, median, P95 and max per season over wind-matched readings."""
    return pl.season_stats(polar_triples(spark, data_dir, spec), ["site"], min_triples=30)


def polar_cell_stats(spark: SparkSession, data_dir: str, spec: WindSpec = WindSpec()) -> DataFrame:
    """Pollutant statistics per cell of each site's wind-vector grid, before smoothing."""
    t = _written_triples(spark, data_dir, spec)
    groups = pl.polar_groups(t, ["site"], 30)
    return pl.cell_stats(pl.grid_cells(t, groups, ["site"], spec.n_grid), ["site"], spec.pct)


def _site_surface(spark: SparkSession, data_dir: str, spec: WindSpec, stat: str, approx: bool = False) -> DataFrame:
    t = _written_triples(spark, data_dir, spec)
    groups = _written_groups(t, ["site"], 30)
    cells = pl.cell_stats(
        pl.grid_cells(t, groups, ["site"], spec.n_grid), ["site"], spec.pct, approx=approx, stats=pl.SURFACE_INPUT[stat]
    )
    return pl.surface(cells, groups, ["site"], stat, spec.n_grid, spec.sigma)


def polar_surface_mean(spark: SparkSession, data_dir: str, spec: WindSpec = WindSpec()) -> DataFrame:
    """Smoothed mean pollutant by wind speed and direction per site."""
    return _site_surface(spark, data_dir, spec, "mean")


def polar_surface_median(spark: SparkSession, data_dir: str, spec: WindSpec = WindSpec()) -> DataFrame:
    """Smoothed median pollutant by wind speed and direction per site."""
    return _site_surface(spark, data_dir, spec, "median")


def polar_surface_max(spark: SparkSession, data_dir: str, spec: WindSpec = WindSpec()) -> DataFrame:
    """Smoothed maximum pollutant by wind speed and direction per site."""
    return _site_surface(spark, data_dir, spec, "max")


def polar_surface_percentile(spark: SparkSession, data_dir: str, spec: WindSpec = WindSpec()) -> DataFrame:
    """Smoothed percentile (default 95th) of the pollutant per site."""
    return _site_surface(spark, data_dir, spec, "percentile")


def approx_polar_surface_percentile(spark: SparkSession, data_dir: str, spec: WindSpec = WindSpec()) -> DataFrame:
    """Smoothed percentile surfaces from sketch per-cell percentiles, for very full cells."""
    return _site_surface(spark, data_dir, spec, "percentile", approx=True)


def polar_surface_count(spark: SparkSession, data_dir: str, spec: WindSpec = WindSpec()) -> DataFrame:
    """Smoothed number of observations by wind speed and direction per site."""
    return _site_surface(spark, data_dir, spec, "count")


def polar_surface_weighted_mean(spark: SparkSession, data_dir: str, spec: WindSpec = WindSpec()) -> DataFrame:
    """Smoothed speed-weighted mean pollutant per site, blurred without normalising."""
    return _site_surface(spark, data_dir, spec, "weighted.mean")


def seasonal_polar_surface(spark: SparkSession, data_dir: str, spec: WindSpec = WindSpec()) -> DataFrame:
    """Smoothed mean surface per site and season, each season on its own speed scale.

    Sites need 30 triples in all and each season 20 of its own; the grid is
    ``max(60, n_grid - 20)`` cells wide.
    """
    t = _written_triples(spark, data_dir, spec)
    n = max(60, spec.n_grid - 20)
    by = ["site", "season"]
    groups = _written_groups(t, by, 20, outer_by=["site"], outer_min=30)
    cells = pl.cell_stats(pl.grid_cells(t, groups, by, n), by, spec.pct, stats=("mean",))
    return pl.surface(cells, groups, by, "mean", n, spec.sigma)


def polar_surface_all_pollutants(spark: SparkSession, data_dir: str, spec: WindSpec = WindSpec()) -> DataFrame:
    """Smoothed mean surfaces for every limited pollutant and site in one job."""
    i = _inputs(spark, data_dir, spec)
    t = wn.polar_triples_many(i.readings, i.speed, i.direction, load_limits(spark, data_dir), i.range_filter)
    t = materialize(t, "polar_triples")
    by = ["parameter", "site"]
    groups = _written_groups(t, by, 30)
    cells = pl.cell_stats(pl.grid_cells(t, groups, by, spec.n_grid), by, spec.pct, stats=("mean",))
    return pl.surface(cells, groups, by, "mean", spec.n_grid, spec.sigma)
