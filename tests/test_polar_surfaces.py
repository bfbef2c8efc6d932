"""All six surface statistics against a dense NumPy computation."""

import math
import random

import numpy as np
import pytest

from airsift.operators import polar

N, SIGMA, PCT = 20, 1.0, 90.0
OF_CELL = {
    "mean": lambda p, ws: np.mean(p), "median": lambda p, ws: np.median(p), "max": lambda p, ws: np.max(p),
    "percentile": lambda p, ws: np.percentile(p, PCT), "count": lambda p, ws: len(p),
    "weighted.mean": lambda p, ws: np.sum(p * ws) / (np.sum(ws) + 1e-9),
}


def blur(grid):
    radius = int(4 * SIGMA + 0.5)
    weights = np.exp(-0.5 * (np.arange(-radius, radius + 1) / SIGMA) ** 2)
    weights /= weights.sum()
    for _ in range(2):
        padded = np.pad(grid, ((radius, radius), (0, 0)), mode="symmetric")
        grid = sum(w * padded[k : k + N] for k, w in enumerate(weights)).T
    return grid


def dense_surface(ws, wd, pollutant, stat):
    m = np.percentile(ws, 99)
    at = [np.clip(np.floor((ws * f(np.radians(wd)) + m) / (2 * m / N)), 0, N - 1).astype(int) for f in (np.cos, np.sin)]
    z, count = np.zeros((N, N)), np.zeros((N, N))
    for r, c in set(zip(*at)):
        own = (at[0] == r) & (at[1] == c)
        z[r, c], count[r, c] = OF_CELL[stat](pollutant[own], ws[own]), own.sum()
    if stat in ("count", "weighted.mean"):
        z = blur(z)
    else:
        seen = blur(count)
        z = np.where(seen > 0.5, blur(z * count) / np.maximum(seen, 1e-300), np.nan)
    axis = 2 * np.arange(N) - (N - 1)
    return np.where(axis[:, None] ** 2 + axis**2 <= (N - 1) ** 2, z, np.nan)


@pytest.fixture(scope="module")
def winds(spark):
    r = random.Random(8)
    rows = [(site, season, r.gammavariate(2, 2), r.uniform(1, 359), r.lognormvariate(2, 1))
            for site in ("A", "B") for season in ("Spring", "Winter") for _ in range(250)]
    table = spark.createDataFrame(rows, "site string, season string, ws double, wd double, pollutant double").cache()
    return rows, table


@pytest.mark.parametrize("stat,by", [*[(s, ["site"]) for s in OF_CELL], ("mean", ["site", "season"])])
def test_surface_equals_a_dense_computation(winds, stat, by):
    rows, table = winds
    groups = polar.polar_groups(table, by, 20)
    cells = polar.cell_stats(polar.grid_cells(table, groups, by, N), by, PCT, stats=polar.SURFACE_INPUT[stat])
    found = {}
    for x in polar.surface(cells, groups, by, stat, N, SIGMA).collect():
        found.setdefault(tuple(x[c] for c in by), np.full((N, N), math.nan))[x.r, x.c] = math.nan if x.z is None else x.z
    assert set(found) == {row[: len(by)] for row in rows}
    for key, got in found.items():
        ws, wd, pollutant = np.array([row[2:] for row in rows if row[: len(by)] == key]).T
        np.testing.assert_allclose(got, dense_surface(ws, wd, pollutant, stat), rtol=1e-9, atol=1e-12)
