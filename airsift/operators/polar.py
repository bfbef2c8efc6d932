"""Pollutant-by-wind surfaces: grid the wind vector, aggregate per cell, blur, mask.

A group's triples (speed, direction, pollutant) become wind vectors
``u = ws*sin(wd)``, ``v = ws*cos(wd)`` on an ``n x n`` grid spanning
``[-m, m]`` with ``m`` the group's 99th-percentile speed. Per-cell statistics
are then smoothed with a separable Gaussian blur (mirrored borders), written
here as two sparse scatter passes: each occupied cell sends weights to the at
most ``2*radius+1`` cells its kernel reaches, and a ``groupBy`` sums them.
The work per pass follows the occupied cells, not the readings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift.functions.columns import DEG_TO_RAD, approx_quantiles, rnd
from airsift.operators.quantiles import exact_mean, summarize

NORMALISED_STATS = ("mean", "median", "max", "percentile")
ALL_STATS = (*NORMALISED_STATS, "count", "weighted.mean")

#: Groups that a task takes at once where every group grows to a whole grid.
TASK_GROUPS = 32


def gaussian_kernel(sigma: float) -> list[tuple[int, float]]:
    """Offsets and weights of a Gaussian truncated at ``int(4*sigma + 0.5)``, summing to 1."""
    radius = int(4.0 * sigma + 0.5)
    raw = [math.exp(-0.5 * d * d / (sigma * sigma)) for d in range(-radius, radius + 1)]
    total = sum(raw)
    return [(d, w / total) for d, w in zip(range(-radius, radius + 1), raw)]


def polar_groups(
    triples: DataFrame,
    by: Sequence[str],
    min_triples: int,
    outer_by: Sequence[str] | None = None,
    outer_min: int | None = None,
    approx: bool = False,
) -> DataFrame:
    """Groups with enough triples and a positive 99th-percentile speed: (by, m, n_triples).

    ``outer_by``/``outer_min`` add a minimum over a coarser key (e.g. a site's
    triples over all seasons for seasonal surfaces).
    """
    by = list(by)
    count = F.count(F.lit(1)).alias("n_triples")
    if approx:
        g = triples.groupBy(*by).agg(count, approx_quantiles("ws", [0.99])[0].alias("m"))
    else:
        g = summarize(triples, by, "ws", [count], [0.99], ["m"])
    if outer_by is not None:
        outer = g.groupBy(*outer_by).agg(F.sum("n_triples").alias("_outer")).where(F.col("_outer") >= outer_min)
        g = g.join(outer.select(*outer_by), list(outer_by), "left_semi")
    return g.where((F.col("n_triples") >= min_triples) & (F.col("m") > 0)).select(
        *by, "m", F.col("n_triples").cast("long")
    )


def grid_cells(triples: DataFrame, groups: DataFrame, by: Sequence[str], n: int) -> DataFrame:
    """Each triple of a qualifying group with its grid row ``r`` (from v) and column ``c`` (from u).

    Points beyond ``m`` are clamped to the border cells.
    """
    by = list(by)
    t = triples.join(groups.select(*by, "m"), by)
    rad = F.col("wd") * F.lit(DEG_TO_RAD)
    u = F.col("ws") * F.sin(rad)
    v = F.col("ws") * F.cos(rad)
    w = F.lit(2.0) * F.col("m") / F.lit(float(n))

    def cell(x):
        return F.least(F.greatest(F.floor((x + F.col("m")) / w), F.lit(0)), F.lit(n - 1)).cast("int")

    return t.select(*by, cell(v).alias("r"), cell(u).alias("c"), "ws", "pollutant")


CELL_STATS = ("count", "mean", "median", "max", "p95", "wmean")


def cell_stats(
    cells: DataFrame,
    by: Sequence[str],
    pct: float = 95.0,
    approx: bool = False,
    stats: Sequence[str] = CELL_STATS,
) -> DataFrame:
    """Count and the requested statistics of the pollutant per occupied cell.

    ``p95`` is the ``pct`` percentile and ``wmean`` the speed-weighted mean.
    Quantiles (median, p95) cost a second pass over the cell's distinct
    values, so they are only computed when asked for.
    """
    keys = [*by, "r", "c"]
    moments = {
        "mean": F.avg("pollutant").alias("mean"),
        "max": F.max("pollutant").alias("max"),
        "wmean": (F.sum(F.col("pollutant") * F.col("ws")) / (F.sum("ws") + F.lit(1e-9))).alias("wmean"),
    }
    aggs = [F.count(F.lit(1)).alias("count")] + [moments[s] for s in moments if s in stats]
    wanted = [q for q in ("median", "p95") if q in stats]
    qs = [0.5 if q == "median" else pct / 100.0 for q in wanted]
    if not wanted:
        agg = cells.groupBy(*keys).agg(*aggs)
    elif approx:
        q = approx_quantiles("pollutant", qs).alias("_q")
        agg = cells.groupBy(*keys).agg(*aggs, q).select(
            *keys, *[a for a in ("count", "mean", "max", "wmean") if a == "count" or a in stats],
            *[F.col("_q")[i].alias(name) for i, name in enumerate(wanted)],
        )
    else:
        agg = summarize(cells, keys, "pollutant", aggs, qs, wanted)
    return agg.select(*keys, F.col("count").cast("long"), *[s for s in CELL_STATS[1:] if s in stats])


SURFACE_INPUT = {
    "mean": ("mean",), "median": ("median",), "max": ("max",), "percentile": ("p95",), "count": (),
    "weighted.mean": ("wmean",),
}


def _blur_axis(df: DataFrame, by: Sequence[str], axis: str, other: str, n: int, taps, values: Sequence[str]) -> DataFrame:
    """One separable pass along ``axis``, with mirrored borders (j<0 -> -j-1, j>=n -> 2n-1-j).

    A source index k stands for itself and, within a kernel radius of the
    border, its mirror image -k-1 or 2n-1-k; each image spreads to image + d
    with weight w(d), and only targets inside 0..n-1 are kept, which is
    exactly the mirrored correlation. Plain generators keep it in generated code.
    """
    radius = max(d for d, _ in taps)
    k = F.col(axis)
    images = F.array(
        k,
        F.when(k < radius, -k - F.lit(1)),
        F.when(k >= n - radius, F.lit(2 * n - 1) - k),
    )
    kernel = F.array(*[F.struct(F.lit(d).alias("_d"), F.lit(w).alias("_w")) for d, w in taps])
    spread = (
        df.select(*by, other, *values, F.explode(images).alias("_e"))
        .where(F.col("_e").isNotNull())
        .select(*by, other, *values, "_e", F.inline(kernel))
        .withColumn("_i", F.col("_e") + F.col("_d"))
        .where((F.col("_i") >= 0) & (F.col("_i") < n))
    )
    return spread.groupBy(*by, other, F.col("_i").alias(axis)).agg(
        *[F.sum(F.col("_w") * F.col(v)).alias(v) for v in values]
    )


def _few_groups_a_task(df: DataFrame, by: Sequence[str], groups: int) -> DataFrame:
    """The same rows, whole groups together. Occupied cells are few bytes, from which Spark would plan too few tasks."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-groups // TASK_GROUPS))
    return df.repartition(tasks, *by)


def gaussian_blur(cells: DataFrame, by: Sequence[str], n: int, sigma: float, values: Sequence[str]) -> DataFrame:
    """Blur the sparse cell columns ``values`` over rows ``r``, then columns ``c``; empty cells count as 0."""
    radius = int(4.0 * sigma + 0.5)
    if radius > n:
        raise ValueError(f"kernel radius {radius} exceeds grid size {n}")
    taps = gaussian_kernel(sigma)
    rows = _blur_axis(cells.select(*by, "r", "c", *values), by, "r", "c", n, taps, values)
    return _blur_axis(rows, by, "c", "r", n, taps, values)


def surface(
    cells: DataFrame,
    groups: DataFrame,
    by: Sequence[str],
    stat: str = "mean",
    n: int = 100,
    sigma: float = 2.0,
) -> DataFrame:
    """The smoothed surface of one statistic on every cell of each group's grid.

    For mean, median, max and percentile the cell statistic is weighted by its
    count, ``z = B(stat*count) / B(count)`` where ``B(count) > 0.5``. ``count``
    is ``B(count)`` and ``weighted.mean`` is ``B(wmean)``, not normalised, so
    empty neighbours pull it toward 0. Cells outside the inscribed disc are NULL.

    ``groups`` is counted first, so it should be a written table.
    """
    by = list(by)
    if stat not in ALL_STATS:
        raise ValueError(f"unknown statistic {stat!r}; choose from {ALL_STATS}")
    n_groups = groups.count()
    column = {"mean": "mean", "median": "median", "max": "max", "percentile": "p95"}
    if stat in NORMALISED_STATS:
        src = cells.select(*by, "r", "c", (F.col(column[stat]) * F.col("count")).alias("num"),
                           F.col("count").cast("double").alias("den"))
        blurred = gaussian_blur(_few_groups_a_task(src, by, n_groups), by, n, sigma, ["num", "den"])
        z = F.when(F.col("den") > 0.5, F.col("num") / F.col("den"))
    else:
        value = F.col("count").cast("double") if stat == "count" else F.col("wmean")
        src = cells.select(*by, "r", "c", value.alias("num"))
        blurred = gaussian_blur(_few_groups_a_task(src, by, n_groups), by, n, sigma, ["num"])
        z = F.coalesce(F.col("num"), F.lit(0.0))
    grid = _few_groups_a_task(groups, by, n_groups).select(
        *by, "m", "n_triples", F.explode(F.sequence(F.lit(0), F.lit(n * n - 1))).alias("_idx")
    )
    grid = grid.select(
        *by, "m", "n_triples",
        (F.col("_idx") / F.lit(n)).cast("int").alias("r"),
        (F.col("_idx") % F.lit(n)).cast("int").alias("c"),
    )
    out = grid.join(blurred, [*by, "r", "c"], "left")
    inside = (F.col("c") * 2 - (n - 1)) * (F.col("c") * 2 - (n - 1)) + (F.col("r") * 2 - (n - 1)) * (
        F.col("r") * 2 - (n - 1)
    ) <= F.lit((n - 1) * (n - 1))
    step = F.lit(2.0) * F.col("m") / F.lit(float(n - 1))
    return out.select(
        *by,
        "r",
        "c",
        (-F.col("m") + F.col("c") * step).alias("x"),
        (-F.col("m") + F.col("r") * step).alias("y"),
        F.when(inside, z).alias("z"),
        F.col("m").alias("ws_max"),
        "n_triples",
    )


def season_stats(triples: DataFrame, by: Sequence[str], min_triples: int = 30) -> DataFrame:
    """N, Mean, Median, P95 and Max of the pollutant per group and season, to three decimals.

    Only groups (sites) with at least ``min_triples`` triples in all take part.
    """
    by = list(by)
    enough = triples.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_triples)
    t = triples.join(enough.select(*by), by, "left_semi")
    agg = summarize(
        t,
        [*by, "season"],
        "pollutant",
        [F.count(F.lit(1)).alias("N"), exact_mean("pollutant").alias("Mean"), F.max("pollutant").alias("Max")],
        [0.5, 0.95],
        ["Median", "P95"],
    )
    return agg.select(
        *by, "season", F.col("N").cast("long"), *[rnd(c).alias(c) for c in ("Mean", "Median", "P95", "Max")]
    )
