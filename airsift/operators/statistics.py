"""Descriptive, calendar-period and distribution statistics.

Quantiles are exact and linear between order statistics (see ``quantiles``)
unless the function name says ``approx``; the approx variants use a bounded
sketch for groups with very many distinct values. Means that get rounded are
computed exactly, so ties round the same way whatever the partial sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift.functions.columns import MONTHS, SEASONS, approx_quantiles, rnd
from airsift.operators.exceedance import explode_periods
from airsift.operators.quantiles import exact_mean, order_statistic_table, summarize

DESCRIBE_QS = [0.5, 0.05, 0.25, 0.75, 0.95]


def describe(df: DataFrame, by: Sequence[str], rounded: bool = True) -> DataFrame:
    """N, Missing, Mean, SD, Median, Min, P05, P25, P75, P95, Max per group.

    Statistics cover the non-missing values, SD uses divisor N - 1, and all are
    rounded to three decimals (ties to even) when ``rounded``.
    """
    agg = summarize(
        df,
        by,
        "value",
        [
            F.count("value").alias("N"),
            F.count_if(F.col("value").isNull()).alias("Missing"),
            exact_mean("value").alias("Mean"),
            F.stddev_samp("value").alias("SD"),
            F.min("value").alias("Min"),
            F.max("value").alias("Max"),
        ],
        DESCRIBE_QS,
        ["Median", "P05", "P25", "P75", "P95"],
    )

    def r(name: str):
        return (rnd(name, 3) if rounded else F.col(name)).alias(name)

    return agg.select(
        *by,
        F.col("N").cast("long"),
        F.col("Missing").cast("long"),
        *[r(c) for c in ("Mean", "SD", "Median", "Min", "P05", "P25", "P75", "P95", "Max")],
    )


def approx_describe(df: DataFrame, by: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """As ``describe`` with sketch quantiles and exact, unrounded moments."""
    qs = [0.05, 0.25, 0.5, 0.75, 0.95]
    agg = df.groupBy(*by).agg(
        F.count("value").alias("N"),
        F.count_if(F.col("value").isNull()).alias("Missing"),
        F.avg("value").alias("Mean"),
        F.stddev_samp("value").alias("SD"),
        F.min("value").alias("Min"),
        F.max("value").alias("Max"),
        approx_quantiles("value", qs, accuracy).alias("_q"),
    )
    return agg.select(
        *by,
        F.col("N").cast("long"),
        F.col("Missing").cast("long"),
        "Mean",
        "SD",
        "Min",
        "Max",
        F.col("_q")[0].alias("P05"),
        F.col("_q")[1].alias("P25"),
        F.col("_q")[2].alias("Median"),
        F.col("_q")[3].alias("P75"),
        F.col("_q")[4].alias("P95"),
    )


ALL_PERIOD_KINDS = ("hour", "weekday", "month", "season")


def period_stats(enriched: DataFrame, by: Sequence[str], kinds: Sequence[str] = ALL_PERIOD_KINDS) -> DataFrame:
    """N, Mean, SD, Median, P25, P75, Min, Max per group, period kind and period.

    All four kinds come from one aggregation: every row is expanded once per
    kind before the partial aggregate, so the readings are shuffled once.
    Periods present among a group's rows appear even when all values are missing.
    """
    per = explode_periods(enriched, kinds, [*by, "value"])
    agg = summarize(
        per,
        [*by, "period_kind", "period", "period_order"],
        "value",
        [
            F.count("value").alias("N"),
            exact_mean("value").alias("Mean"),
            F.stddev_samp("value").alias("SD"),
            F.min("value").alias("Min"),
            F.max("value").alias("Max"),
        ],
        [0.5, 0.25, 0.75],
        ["Median", "P25", "P75"],
    )
    return agg.select(
        *by,
        "period_kind",
        "period",
        F.col("period_order").cast("int"),
        F.col("N").cast("long"),
        *[rnd(c).alias(c) for c in ("Mean", "SD", "Median", "P25", "P75", "Min", "Max")],
    )


def approx_period_stats(enriched: DataFrame, by: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Period statistics with exact unrounded moments and sketch quartiles."""
    per = explode_periods(enriched, ALL_PERIOD_KINDS, [*by, "value"])
    agg = per.groupBy(*by, "period_kind", "period").agg(
        F.count("value").alias("N"),
        F.avg("value").alias("Mean"),
        F.stddev_samp("value").alias("SD"),
        F.min("value").alias("Min"),
        F.max("value").alias("Max"),
        approx_quantiles("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select(
        *by, "period_kind", "period", F.col("N").cast("long"), "Mean", "SD", "Min", "Max",
        F.col("_q")[0].alias("P25"), F.col("_q")[1].alias("Median"), F.col("_q")[2].alias("P75"),
    )


def _densify(groups: DataFrame, periods: list[tuple], schema: list[str], stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every group with every period of a literal calendar, left-joined to the observed statistics.

    The calendar (24 hours or 12 months) is generated per group by ``inline``,
    so no cross join is planned.
    """
    cal = F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(p, schema)]) for p in periods])
    return groups.select("*", F.inline(cal)).join(stats, list(keys), "left")


HOURS = [(h,) for h in range(24)]
MONTH_ROWS = [(m, i + 1) for i, m in enumerate(MONTHS)]


def profile(enriched: DataFrame, by: Sequence[str], period: str) -> DataFrame:
    """Mean, SD and quartiles per group for every hour (``period='hour'``) or month.

    Periods without values are NULL, never 0; the band columns blank quartiles
    that are 0 or less, so a log-scale band can be drawn from them.
    """
    if period == "hour":
        key = F.col("hod").alias("hour")
        periods, schema = HOURS, ["hour"]
        keys = [*by, "hour"]
    elif period == "month":
        key = F.month("ts").cast("int").alias("month_no")
        periods, schema = MONTH_ROWS, ["month", "month_no"]
        keys = [*by, "month_no"]
    else:
        raise ValueError(f"unknown profile period {period!r}")
    keyed = enriched.select(*by, key, "value")
    stats = summarize(
        keyed,
        keys,
        "value",
        [F.count("value").alias("n"), exact_mean("value").alias("mean"), F.stddev_samp("value").alias("sd")],
        [0.25, 0.75],
        ["p25", "p75"],
    )
    groups = stats.select(*by).distinct()
    out = _densify(groups, periods, schema, stats, keys).withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    out = out.withColumns(
        {
            "band_p25": F.when(F.col("p25") > 0, F.col("p25")),
            "band_p75": F.when(F.col("p75") > 0, F.col("p75")),
        }
    )
    lead = [*by, "hour"] if period == "hour" else [*by, "month", "month_no"]
    return out.select(*lead, "n", "mean", "sd", "p25", "p75", "band_p25", "band_p75")


def seasonal_profile(enriched: DataFrame, by: Sequence[str], period: str) -> DataFrame:
    """Mean and mean +- SD per season, group and hour (or month), every period listed.

    Site-seasons without any valid value are left out, as the panels for them
    cannot be drawn.
    """
    if period == "hour":
        key = F.col("hod").alias("hour")
        periods, schema, pkeys = HOURS, ["hour"], ["hour"]
    else:
        key = F.month("ts").cast("int").alias("month_no")
        periods, schema, pkeys = MONTH_ROWS, ["month", "month_no"], ["month_no"]
    stats = enriched.groupBy("season", *by, key).agg(
        exact_mean("value").alias("mean"), F.stddev_samp("value").alias("sd"), F.count("value").alias("_n")
    )
    groups = stats.groupBy("season", *by).agg(F.sum("_n").alias("_valid")).where(F.col("_valid") > 0).drop("_valid")
    out = _densify(groups, periods, schema, stats.drop("_n"), ["season", *by, *pkeys])
    out = out.withColumns({"lo": F.col("mean") - F.col("sd"), "hi": F.col("mean") + F.col("sd")})
    lead = ["season", *by, "hour"] if period == "hour" else ["season", *by, "month", "month_no"]
    return out.select(*lead, "mean", "sd", "lo", "hi")


def seasonal_profiles(enriched: DataFrame, by: Sequence[str]) -> DataFrame:
    """Mean and mean +- SD per group, season and every hour and month, from one aggregation.

    ``log_lo`` and ``log_hi`` are the bounds where they are above 0, for bands on
    a log scale. Groups without a valid value in a season are left out there.
    """
    period = ["period_kind", "period", "period_order"]
    keys = [*by, "season", *period]
    stats = explode_periods(enriched, ("hour", "month"), [*by, "season", "value"]).groupBy(*keys).agg(
        F.count("value").alias("n"), exact_mean("value").alias("mean"), F.stddev_samp("value").alias("sd")
    )
    groups = stats.where("n > 0").select(*by, "season").distinct()
    calendar = [("hour", str(h), h) for h in range(24)] + [("month", m, i) for m, i in MONTH_ROWS]
    out = _densify(groups, calendar, period, stats, keys)
    out = out.withColumns({"lo": F.col("mean") - F.col("sd"), "hi": F.col("mean") + F.col("sd")})
    return out.select(
        *keys, F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", "sd", "lo", "hi",
        F.when(F.col("lo") > 0, F.col("lo")).alias("log_lo"), F.when(F.col("hi") > 0, F.col("hi")).alias("log_hi"),
    )


def season_counts(enriched: DataFrame) -> DataFrame:
    """Valid values per season over all groups; 0 for a season without any."""
    spark = enriched.sparkSession
    seasons = spark.createDataFrame([(s, i + 1) for i, s in enumerate(SEASONS)], "season string, season_order int")
    counts = enriched.groupBy("season").agg(F.count("value").alias("n"))
    return (
        F.broadcast(seasons)
        .join(counts, "season", "left")
        .select("season", "season_order", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )


def box_stats(enriched: DataFrame, by: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers and outlier count per group (e.g. site and hour).

    A whisker ends at the furthest value within 1.5 IQR of the box and never
    inside the box. Values beyond a whisker are exactly the values beyond its
    fence, so one join of the quartiles back to the values gives both.
    """
    valid = enriched.where(F.col("value").isNotNull())
    q = summarize(valid, by, "value", [F.count("value").alias("n")], [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns(
        {"_lo": F.col("q1") - F.lit(1.5) * F.col("iqr"), "_hi": F.col("q3") + F.lit(1.5) * F.col("iqr")}
    )
    w = valid.select(*by, "value").join(q.select(*by, "_lo", "_hi"), list(by)).groupBy(*by).agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("_wlo"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("_whi"),
        F.count_if((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))).alias("n_outliers"),
    )
    out = q.join(w, list(by))
    return out.select(
        *by,
        F.col("n").cast("long"),
        "q1",
        "median",
        "q3",
        "iqr",
        F.least(F.col("q1"), F.col("_wlo")).alias("whisker_lo"),
        F.greatest(F.col("q3"), F.col("_whi")).alias("whisker_hi"),
        F.col("n_outliers").cast("long"),
    )


def box_outliers(enriched: DataFrame, by: Sequence[str], keep: Sequence[str] = ("ts", "seq")) -> DataFrame:
    """The rows whose value lies beyond the whiskers of their group."""
    valid = enriched.where(F.col("value").isNotNull())
    q = order_statistic_table(valid, by, "value", [0.25, 0.75], ["q1", "q3"])
    q = q.select(
        *by,
        (F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    j = valid.select(*by, *keep, "value").join(q, list(by))
    return j.where((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))).select(*by, *keep, "value")


def violin_density(enriched: DataFrame, by: Sequence[str], points: int = 100, min_n: int = 4) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced values, and the median, per group.

    Bandwidth is Scott's rule, ``h = s * n^(-1/5)``. Equal values are counted
    first, so the work per group follows its distinct values times ``points``.
    Groups with fewer than ``min_n`` values or no spread give no rows.
    """
    valid = enriched.where(F.col("value").isNotNull())
    g = summarize(
        valid,
        by,
        "value",
        [
            F.count("value").alias("_n"),
            F.stddev_samp("value").alias("_s"),
            F.min("value").alias("_min"),
            F.max("value").alias("_max"),
        ],
        [0.5],
        ["median"],
    ).where((F.col("_n") >= min_n) & (F.col("_s") > 0))
    g = g.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    distinct = valid.groupBy(*by, "value").agg(F.count(F.lit(1)).alias("_w"))
    j = distinct.join(g, list(by)).withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("_min") + F.col("point") * (F.col("_max") - F.col("_min")) / F.lit(float(points - 1))
    z = (x - F.col("value")) / F.col("_h")
    dens = j.groupBy(*by, "point").agg(
        F.first(x).alias("x"),
        F.sum(F.col("_w") * F.exp(-z * z / F.lit(2.0))).alias("_k"),
        F.first(F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))).alias("_norm"),
        F.first("median").alias("median"),
    )
    return dens.select(*by, "point", "x", (F.col("_k") / F.col("_norm")).alias("density"), "median")

