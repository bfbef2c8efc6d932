"""Wind parameters, speed-direction pairs, pollutant triples and wind roses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airsift.functions.columns import approx_quantiles, season
from airsift.operators.quantiles import summarize

# Case-insensitive name patterns for the wind parameters, in priority order.
SPEED_PATTERNS = ["wind.?speed", "wspeed", "^ws$"]
DIRECTION_PATTERNS = ["wind.?dir", "wdir", "^wd$", "direction"]


def _matches(patterns: Sequence[str]):
    return F.col("parameter").rlike("(?i)(" + "|".join(patterns) + ")")


def guess_wind_parameters(readings: DataFrame) -> tuple[str | None, str | None]:
    """The first parameter name (code-point order) that looks like wind speed, and direction.

    Without a match, speed falls back to the first name and direction to the
    second (the first when there is only one). Returns plain names so that the
    later parameter filters reach the Parquet scan.
    """
    names = readings.select("parameter").distinct()
    row = names.agg(
        F.min(F.when(_matches(SPEED_PATTERNS), F.col("parameter"))).alias("speed"),
        F.min(F.when(_matches(DIRECTION_PATTERNS), F.col("parameter"))).alias("direction"),
        F.min("parameter").alias("first"),
    ).first()
    speed, direction, first = row["speed"], row["direction"], row["first"]
    if speed is None:
        speed = first
    if direction is None:
        second = names.where(F.col("parameter") > F.lit(first)).agg(F.min("parameter")).first()[0] if first else None
        direction = second if second is not None else first
    return speed, direction


def parameter_values(readings: DataFrame, parameter: str, name: str, range_filter) -> DataFrame:
    """(site, ts, <name>) for the non-missing values of one parameter within the range."""
    return readings.where((F.col("parameter") == F.lit(parameter)) & range_filter & F.col("value").isNotNull()).select(
        "site", "ts", F.col("value").alias(name)
    )


def wind_pairs(readings: DataFrame, speed: str, direction: str, range_filter) -> DataFrame:
    """Speed and direction rows of one site paired on exactly equal times, with the season.

    Repeated times multiply, as an equi-join does. Missing values and the range
    are filtered before the join; both sides share ``ts``, so this is the same
    as filtering the pairs.
    """
    ws = parameter_values(readings, speed, "ws", range_filter)
    wd = parameter_values(readings, direction, "wd", range_filter)
    return ws.join(wd, ["site", "ts"]).select("site", "ts", "ws", "wd", season("ts").alias("season"))


def polar_triples(readings: DataFrame, speed: str, direction: str, pollutant: str, range_filter) -> DataFrame:
    """Wind pairs joined with one pollutant on exactly equal site and time.

    All three inputs are keyed by (site, ts), so both joins use one partitioning.
    """
    ws = parameter_values(readings, speed, "ws", range_filter)
    wd = parameter_values(readings, direction, "wd", range_filter)
    pol = parameter_values(readings, pollutant, "pollutant", range_filter)
    return ws.join(wd, ["site", "ts"]).join(pol, ["site", "ts"]).select(
        "site", "ts", "ws", "wd", "pollutant", season("ts").alias("season")
    )


def polar_triples_many(readings: DataFrame, speed: str, direction: str, pollutants: DataFrame, range_filter) -> DataFrame:
    """Triples for several pollutants at once, keyed by ``parameter``.

    ``pollutants`` is a small table with a ``parameter`` column (the limits
    table); the pollutant side is one scan joined to it.
    """
    ws = parameter_values(readings, speed, "ws", range_filter)
    wd = parameter_values(readings, direction, "wd", range_filter)
    pol = (
        readings.where(range_filter & F.col("value").isNotNull())
        .join(F.broadcast(pollutants.select("parameter").distinct()), "parameter")
        .select("parameter", "site", "ts", F.col("value").alias("pollutant"))
    )
    return ws.join(wd, ["site", "ts"]).join(pol, ["site", "ts"]).select(
        "parameter", "site", "ts", "ws", "wd", "pollutant", season("ts").alias("season")
    )


def direction_sector(wd, n_dir: int = 16):
    """Right-closed sectors from north: (w*i, w*(i+1)], sector 0 also takes 0; none outside 0-360."""
    width = 360.0 / n_dir
    return F.when(
        (wd >= 0) & (wd <= 360), F.greatest(F.ceil(wd / F.lit(width)) - 1, F.lit(0))
    ).cast("int")


def speed_bin(ws, top, n_spd: int = 5):
    """Right-closed equal bins from 0 to ``top``; bin 0 also takes 0; none outside [0, top]."""
    above = [F.when(ws > F.lit(float(j)) * top / F.lit(float(n_spd)), 1).otherwise(0) for j in range(1, n_spd)]
    total = above[0]
    for a in above[1:]:
        total = total + a
    return F.when((ws >= 0) & (ws <= top), total).cast("int")


def wind_rose(
    pairs: DataFrame,
    by: Sequence[str],
    n_dir: int = 16,
    n_spd: int = 5,
    min_pairs: int = 10,
    approx: bool = False,
) -> DataFrame:
    """Counts and percentages for every sector and speed bin of each group, zeros included.

    Speed edges run from 0 to the group's 99th percentile of speed; the
    denominator is all of the group's pairs, binned or not. Groups with fewer
    than ``min_pairs`` pairs or a 99th percentile of 0 give no rows.
    """
    by = list(by)
    total = F.count(F.lit(1)).alias("total")
    if approx:
        groups = pairs.groupBy(*by).agg(total, approx_quantiles("ws", [0.99])[0].alias("p99"))
    else:
        groups = summarize(pairs, by, "ws", [total], [0.99], ["p99"])
    groups = groups.where((F.col("total") >= min_pairs) & (F.col("p99") > 0))
    binned = pairs.join(groups.select(*by, "p99"), by).select(
        *by,
        direction_sector(F.col("wd"), n_dir).alias("dir_bin"),
        speed_bin(F.col("ws"), F.col("p99"), n_spd).alias("spd_bin"),
    )
    counts = binned.where(F.col("dir_bin").isNotNull() & F.col("spd_bin").isNotNull()).groupBy(
        *by, "dir_bin", "spd_bin"
    ).agg(F.count(F.lit(1)).alias("n"))
    cells = F.array(
        *[F.struct(F.lit(i).alias("dir_bin"), F.lit(j).alias("spd_bin")) for i in range(n_dir) for j in range(n_spd)]
    )
    grid = groups.select(*by, "total", "p99", F.inline(cells))
    out = grid.join(counts, [*by, "dir_bin", "spd_bin"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    width = 360.0 / n_dir
    out = out.withColumns(
        {
            "dir_mid": F.col("dir_bin") * F.lit(width) + F.lit(width / 2),
            "spd_lo": F.col("spd_bin") * F.col("p99") / F.lit(float(n_spd)),
            "spd_hi": F.when(F.col("spd_bin") == n_spd - 1, F.col("p99")).otherwise(
                (F.col("spd_bin") + 1) * F.col("p99") / F.lit(float(n_spd))
            ),
            "pct": F.lit(100.0) * F.col("n") / F.col("total"),
        }
    )
    below = Window.partitionBy(*by, "dir_bin").orderBy("spd_bin").rowsBetween(Window.unboundedPreceding, -1)
    out = out.withColumn("pct_below", F.coalesce(F.sum("pct").over(below), F.lit(0.0)))
    return out.select(
        *by, "dir_bin", "spd_bin", "dir_mid", "spd_lo", "spd_hi", "n", F.col("total").cast("long"), "pct", "pct_below"
    )
