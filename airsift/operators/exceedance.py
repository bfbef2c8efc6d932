"""Rolling means, limit flags and the exceedance tables built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airsift.functions.columns import (
    MONTHS,
    WEEKDAYS,
    minute_text,
    month_name,
    rnd,
    season,
    weekday_name,
)
from airsift.operators.rolling import rolling_mean

ENRICHED_COLUMNS = [
    "site", "parameter", "ts", "seq", "value", "roll24", "exc_1h", "exc_24h", "hod", "dow", "mon", "season",
]


def calendar_parts(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Hour 0-23, weekday and month names and season, all in UTC."""
    return df.withColumns(
        {
            "hod": F.hour(ts).cast("int"),
            "dow": weekday_name(ts),
            "mon": month_name(ts),
            "season": season(ts),
        }
    )


def exceedance_flags(df: DataFrame, t1, t24) -> DataFrame:
    """Strict ``value > t1`` and ``roll24 > t24``; false where that side is missing.

    ``t1`` and ``t24`` are numbers or columns (per-parameter limits).
    """
    t1 = F.lit(float(t1)) if isinstance(t1, (int, float)) else t1
    t24 = F.lit(float(t24)) if isinstance(t24, (int, float)) else t24
    return df.withColumns(
        {
            "exc_1h": F.coalesce(F.col("value") > t1, F.lit(False)),
            "exc_24h": F.coalesce(F.col("roll24") > t24, F.lit(False)),
        }
    )


def enrich(selection: DataFrame, t1=10.0, t24=8.0, by: Sequence[str] = ("site",)) -> DataFrame:
    """A selection with its 24-reading rolling mean, both flags and calendar parts.

    The mean restarts where the selection starts: it only sees selected rows.
    """
    rolled = rolling_mean(selection, by=list(by), rows=24, value="value", mean_col="roll24")
    out = calendar_parts(exceedance_flags(rolled, t1, t24))
    extra = [c for c in out.columns if c not in ENRICHED_COLUMNS]
    return out.select(*ENRICHED_COLUMNS, *extra)


def _pct(exceed: str, valid: str):
    return rnd(F.lit(100.0) * F.col(exceed) / F.greatest(F.col(valid), F.lit(1)), 2)


def exceedance_counts(enriched: DataFrame, by: Sequence[str]) -> DataFrame:
    """Valid and exceeding counts for both limits per group, with percentages."""
    counts = enriched.groupBy(*by).agg(
        F.count("value").alias("valid_1h"),
        F.count_if("exc_1h").alias("exceed_1h"),
        F.count("roll24").alias("valid_24h"),
        F.count_if("exc_24h").alias("exceed_24h"),
    )
    return counts.withColumns({"pct_1h": _pct("exceed_1h", "valid_1h"), "pct_24h": _pct("exceed_24h", "valid_24h")})


def exceedance_summary(enriched: DataFrame, t1: float, t24: float) -> DataFrame:
    """Per site: limits, valid and exceeding rows and percentages for both limits."""
    c = exceedance_counts(enriched, ["site"])
    return c.select(
        F.col("site").alias("Site"),
        F.lit(float(t1)).alias("Threshold_1h"),
        F.lit(float(t24)).alias("Threshold_24h"),
        F.col("valid_1h").cast("long").alias("Valid_1h"),
        F.col("exceed_1h").cast("long").alias("Exceed_1h"),
        F.col("pct_1h").alias("Pct_1h"),
        F.col("valid_24h").cast("long").alias("Valid_24h"),
        F.col("exceed_24h").cast("long").alias("Exceed_24h"),
        F.col("pct_24h").alias("Pct_24h"),
    )


def exceedance_rows_1h(enriched: DataFrame, t1: float) -> DataFrame:
    """Every reading above the 1-hour limit with the limit and the rounded excess."""
    return enriched.where("exc_1h").select(
        F.col("site").alias("Sitename"),
        minute_text("ts").alias("datetime"),
        F.col("value").alias("Value_1h"),
        F.lit(float(t1)).alias("Threshold_1h"),
        rnd(F.col("value") - F.lit(float(t1)), 3).alias("Exceed_Amt"),
    )


def exceedance_rows_24h(enriched: DataFrame, t24: float) -> DataFrame:
    """Every reading whose rolling mean is above the 24-hour limit; no episode merging."""
    return enriched.where("exc_24h").select(
        F.col("site").alias("Sitename"),
        minute_text("ts").alias("datetime"),
        F.col("roll24").alias("RollingAvg_24h"),
        F.lit(float(t24)).alias("Threshold_24h"),
        rnd(F.col("roll24") - F.lit(float(t24)), 3).alias("Exceed_Amt"),
    )


def rolling_table(enriched: DataFrame) -> DataFrame:
    """Each reading beside its rolling mean, both to three decimals."""
    return enriched.select(
        F.col("site").alias("Sitename"),
        minute_text("ts").alias("datetime"),
        rnd("value", 3).alias("Value_1h"),
        rnd("roll24", 3).alias("RollingAvg_24h"),
    )


def threshold_series(enriched: DataFrame, t1: float, t24: float) -> DataFrame:
    """Raw and rolling series beside their limits, with the shaded band's bounds.

    The band reaches 1.05 times the largest value of its kind over all sites,
    and exists only when that top is above the limit.
    """
    kinds = enriched.select(
        F.explode(
            F.array(
                F.struct(F.lit("1h").alias("kind"), F.col("value").alias("y"), F.lit(float(t1)).alias("limit")),
                F.struct(F.lit("24h").alias("kind"), F.col("roll24").alias("y"), F.lit(float(t24)).alias("limit")),
            )
        ).alias("k"),
        "site",
        "ts",
        "seq",
    ).select("k.kind", "site", "ts", "seq", "k.y", "k.limit")
    tops = kinds.groupBy("kind").agg((F.max("y") * F.lit(1.05)).alias("top"))
    out = kinds.join(F.broadcast(tops), "kind", "left")
    has_band = F.col("top") > F.col("limit")
    return out.select(
        "kind",
        "site",
        "ts",
        "seq",
        "y",
        "limit",
        F.when(has_band, F.col("limit")).alias("band_lo"),
        F.when(has_band, F.col("top")).alias("band_hi"),
    )


PERIOD_KINDS = ("hour", "weekday", "month")


def _period_struct(kind: str):
    if kind == "hour":
        return F.struct(F.lit("hour").alias("period_kind"), F.col("hod").cast("string").alias("period"),
                        F.col("hod").alias("period_order"))
    if kind == "weekday":
        return F.struct(F.lit("weekday").alias("period_kind"), F.col("dow").alias("period"),
                        F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("dow")).cast("int")
                        .alias("period_order"))
    if kind == "month":
        return F.struct(F.lit("month").alias("period_kind"), F.col("mon").alias("period"),
                        F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.col("mon")).cast("int")
                        .alias("period_order"))
    if kind == "season":
        return F.struct(F.lit("season").alias("period_kind"), F.col("season").alias("period"),
                        F.array_position(F.array(*[F.lit(s) for s in ("Spring", "Summer", "Autumn", "Winter")]),
                                         F.col("season")).cast("int").alias("period_order"))
    raise ValueError(f"unknown period kind {kind!r}")


def explode_periods(enriched: DataFrame, kinds: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per input row and period kind, with period text and calendar order."""
    return enriched.select(
        *keep, F.inline(F.array(*[_period_struct(k) for k in kinds]))
    )


def exceedance_counts_by_period(enriched: DataFrame, kinds: Sequence[str] = PERIOD_KINDS) -> DataFrame:
    """Exceeding rows per site, flag and period; periods without rows give no row."""
    per = explode_periods(enriched, kinds, ["site", "exc_1h", "exc_24h"])
    counts = per.groupBy("site", "period_kind", "period", "period_order").agg(
        F.count_if("exc_1h").alias("n1"), F.count_if("exc_24h").alias("n24")
    )
    return counts.select(
        "site",
        F.inline(
            F.array(
                F.struct(F.lit("1h").alias("flag"), F.col("n1").cast("long").alias("exceedances")),
                F.struct(F.lit("24h").alias("flag"), F.col("n24").cast("long").alias("exceedances")),
            )
        ),
        "period_kind",
        "period",
        "period_order",
    ).select("site", "flag", "period_kind", "period", "period_order", "exceedances")


def exceedance_pivot(counts_by_period: DataFrame, sites: list[str]) -> DataFrame:
    """Period-by-site matrix of exceedance counts for a bounded list of sites.

    A period that some site has but another lacks is 0 for the latter; a period
    no site has is NULL for all (every period of the calendar is listed).
    """
    spark = counts_by_period.sparkSession
    calendar = (
        [("hour", str(h), h) for h in range(24)]
        + [("weekday", d, i + 1) for i, d in enumerate(WEEKDAYS)]
        + [("month", m, i + 1) for i, m in enumerate(MONTHS)]
    )
    grid = spark.createDataFrame(
        [(f, *c) for f in ("1h", "24h") for c in calendar],
        "flag string, period_kind string, period string, period_order int",
    )
    wide = (
        counts_by_period.groupBy("flag", "period_kind", "period")
        .pivot("site", sites)
        .agg(F.sum("exceedances"))
    )
    keys = ["flag", "period_kind", "period"]
    counts = [F.coalesce(F.col(f"`{s.replace('`', '``')}`"), F.lit(0)).alias(s) for s in sites]
    wide = wide.select(*keys, *counts)
    out = F.broadcast(grid).join(wide, keys, "left")
    return out.orderBy("flag", "period_kind", "period_order")


def network_limits_enriched(readings: DataFrame, limits: DataFrame, rng_filter) -> DataFrame:
    """Every limited parameter's readings in range, enriched with its own limits.

    One rolling pass serves all parameters: the series key is (parameter, site).
    ``limits`` is the fixed per-parameter table, broadcast because it does not
    grow with the readings.
    """
    lim = limits.select("parameter", "limit_1h", "limit_24h")
    sel = readings.where(rng_filter).join(F.broadcast(lim), "parameter", "inner")
    rolled = rolling_mean(sel, by=["parameter", "site"], rows=24, value="value", mean_col="roll24")
    return exceedance_flags(rolled, F.col("limit_1h"), F.col("limit_24h"))


def network_exceedance_summary(enriched: DataFrame) -> DataFrame:
    """Counts and percentages per parameter and site, each with its own limits."""
    c = enriched.groupBy("parameter", "site", "limit_1h", "limit_24h").agg(
        F.count("value").alias("valid_1h"),
        F.count_if("exc_1h").alias("exceed_1h"),
        F.count("roll24").alias("valid_24h"),
        F.count_if("exc_24h").alias("exceed_24h"),
    )
    return c.select(
        "parameter", "site", "limit_1h", "limit_24h",
        F.col("valid_1h").cast("long"), F.col("exceed_1h").cast("long"), _pct("exceed_1h", "valid_1h").alias("pct_1h"),
        F.col("valid_24h").cast("long"), F.col("exceed_24h").cast("long"),
        _pct("exceed_24h", "valid_24h").alias("pct_24h"),
    )


def exceedance_episodes(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Runs of consecutive valid readings above their parameter's 1-hour limit, per parameter and site.

    Missing values and gaps in time do not end an episode. Readings above the
    limit belong together when equally many readings of the series up to them are
    not above it. That count is taken per day and added up over the days, so a
    long series is not one task.
    """
    series = ["parameter", "site"]
    rows = (
        readings.where(F.col("value").isNotNull())
        .join(F.broadcast(limits.select("parameter", "limit_1h")), "parameter")
        .select(*series, "ts", "seq", "value", "limit_1h", F.to_date("ts").alias("_day"),
                (F.col("value") <= F.col("limit_1h")).cast("long").alias("_low"))
    )
    earlier_days = Window.partitionBy(*series).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*series, "_day").agg(F.sum("_low").alias("_lows")).select(
        *series, "_day", F.coalesce(F.sum("_lows").over(earlier_days), F.lit(0)).alias("_earlier")
    )
    so_far = Window.partitionBy(*series, "_day").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    above = rows.withColumn("_today", F.sum("_low").over(so_far)).where("_low = 0").join(days, [*series, "_day"])
    episodes = above.groupBy(*series, "limit_1h", (F.col("_earlier") + F.col("_today")).alias("_episode")).agg(
        F.min(F.struct("ts", "seq")).alias("_first"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.max("value").alias("peak"),
        F.avg(F.col("value") - F.col("limit_1h")).alias("mean_excess"),
    )
    return episodes.select(
        *series, F.col("_first.ts").alias("start_ts"), F.col("_first.seq").alias("first_seq"), "end_ts", "readings",
        "limit_1h", "peak", "mean_excess",
    )


def report_thresholds(parameter: str, sites_text, first: str, last: str, t1: float, t24: float) -> DataFrame:
    """The two rows describing limits, parameter, sites and range at the head of a report.

    ``sites_text`` is a one-row DataFrame with column ``Sites``.
    """
    rows = F.array(
        F.struct(F.lit("1-hr").alias("Period"), F.lit(float(t1)).alias("Threshold")),
        F.struct(F.lit("24-hr").alias("Period"), F.lit(float(t24)).alias("Threshold")),
    )
    return sites_text.select(F.inline(rows), "Sites").select(
        "Period",
        "Threshold",
        F.lit(parameter).alias("Parameter"),
        "Sites",
        F.lit(f"{first} 00:00:00+00:00").alias("From"),
        F.lit(f"{last} 23:59:00+00:00").alias("To"),
    )


def sites_text(site_names: DataFrame) -> DataFrame:
    """Site names of a ``site`` column, distinct, sorted by code point and joined with ';', as one row."""
    return site_names.agg(F.array_join(F.array_sort(F.collect_set("site")), ";").alias("Sites"))

