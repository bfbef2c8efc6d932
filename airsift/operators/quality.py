"""Checks of the readings table: inventory, data quality, repeated times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airsift.functions.columns import finite_or_null

SERIES = ["site", "parameter"]

#: Rows that a task takes where rows of one time are brought together.
TASK_ROWS = 2_000_000


def _times_together(readings: DataFrame) -> DataFrame:
    """The same rows, those of one series and time in one task, over as many tasks as the number of rows asks for.

    Nearly every row has a time of its own. Grouping them where they are read
    would keep all of a task's rows in memory and leave no fewer to send.
    """
    tasks = max(readings.sparkSession.sparkContext.defaultParallelism, -(-readings.count() // TASK_ROWS))
    return readings.repartition(tasks, *SERIES, "ts")


def series_inventory(readings: DataFrame) -> DataFrame:
    """Rows, missing values, repeated times and time span of every (site, parameter) series.

    ``readings`` holds values already cleaned to NULL for NaN and infinities.
    """
    per_ts = _times_together(readings.select(*SERIES, "ts", "value")).groupBy(*SERIES, "ts").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("value").alias("_valid")
    )
    agg = per_ts.groupBy(*SERIES).agg(
        F.sum("_rows").alias("rows"),
        F.sum("_valid").alias("valid"),
        F.count(F.lit(1)).alias("distinct_ts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return agg.select(
        *SERIES,
        F.col("rows").cast("long"),
        F.col("valid").cast("long"),
        (F.col("rows") - F.col("valid")).cast("long").alias("missing"),
        F.col("distinct_ts").cast("long"),
        (F.col("rows") - F.col("distinct_ts")).cast("long").alias("repeated_ts"),
        "first_ts",
        "last_ts",
    )


def quality_counts(raw: DataFrame) -> DataFrame:
    """Per series: rows, NULL, NaN and infinite values, exact copies and conflicting times.

    ``raw`` is the readings table as stored (NaN and infinities intact). A time
    conflicts when its rows disagree in value, NULL and NaN each counting as a
    value of their own. Grouping first by (series, ts) keeps each group to the
    rows of one time, so a large station spreads over many tasks.
    """
    v = F.col("value")
    whole = _times_together(raw).groupBy("site", "parameter", "ts", "value", "seq", "received_at").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_ts = whole.groupBy(*SERIES, "ts").agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.sum(F.when(v.isNull(), F.col("_n"))).alias("_nulls"),
        F.sum(F.when(F.isnan(v), F.col("_n"))).alias("_nans"),
        F.sum(F.when(F.abs(v) == F.lit(float("inf")), F.col("_n"))).alias("_infs"),
        (F.countDistinct(v) + F.max(F.when(v.isNull(), 1).otherwise(0))).alias("_values"),
    )
    agg = per_ts.groupBy(*SERIES).agg(
        F.sum("_rows").alias("rows"),
        F.sum("_distinct_rows").alias("_distinct_rows"),
        F.sum("_nulls").alias("null_values"),
        F.sum("_nans").alias("nan_values"),
        F.sum("_infs").alias("infinite_values"),
        F.count_if(F.col("_values") > 1).alias("conflicting_ts"),
    )
    return agg.select(
        *SERIES,
        F.col("rows").cast("long"),
        F.coalesce("null_values", F.lit(0)).cast("long").alias("null_values"),
        F.coalesce("nan_values", F.lit(0)).cast("long").alias("nan_values"),
        F.coalesce("infinite_values", F.lit(0)).cast("long").alias("infinite_values"),
        (F.col("rows") - F.col("_distinct_rows")).cast("long").alias("copies"),
        F.col("conflicting_ts").cast("long"),
    )


def duplicate_timestamps(raw: DataFrame) -> DataFrame:
    """Every (site, parameter, ts) with two or more rows, with its distinct values.

    All missing values (NULL, NaN, infinite) together count as one value.
    """
    clean = finite_or_null("value")
    g = _times_together(raw).groupBy(*SERIES, "ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(clean).alias("_valid_values"),
        F.max(F.when(clean.isNull(), 1).otherwise(0)).alias("_has_missing"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.array_sort(F.collect_set(clean)).alias("values"),
    )
    return g.where(F.col("rows") >= 2).select(
        *SERIES,
        "ts",
        F.col("rows").cast("long"),
        (F.col("_valid_values") + F.col("_has_missing")).cast("long").alias("distinct_values"),
        "first_seq",
        "last_seq",
        "values",
    )


def current_readings(readings: DataFrame) -> DataFrame:
    """One reading per (site, parameter, ts): the one that arrived last, even when its value is missing.

    ``superseded`` counts the other readings of that time; exact copies, which
    share their ``seq``, do not count.
    """
    last = F.max(F.struct("received_at", "seq", "value"))
    kept = _times_together(readings).groupBy(*SERIES, "ts").agg(last.alias("_last"), (F.countDistinct("seq") - 1).alias("superseded"))
    return kept.select(
        *SERIES, "ts", F.col("_last.value").alias("value"), F.col("_last.seq").alias("seq"),
        F.col("_last.received_at").alias("received_at"), "superseded",
    )


def compare_readings(sent: DataFrame, archive: DataFrame) -> DataFrame:
    """``sent`` with ``archived_value`` and ``status``: is a reading new to the archive, the same there, or different?

    ``archive`` has one row per series and time (see ``current_readings``).
    Two missing values are the same. Repeated readings are compared each time.
    """
    known = archive.select(*SERIES, "ts", F.col("value").alias("archived_value"), F.lit(True).alias("_known"))
    status = (
        F.when(F.col("_known").isNull(), "new")
        .when(F.col("value").eqNullSafe(F.col("archived_value")), "same")
        .otherwise("different")
    )
    return sent.join(known, [*SERIES, "ts"], "left").withColumn("status", status).drop("_known")


def outages(readings: DataFrame, hours: float = 24) -> DataFrame:
    """Stretches of more than ``hours`` between two successive valid readings of a series.

    ``missing_ts`` counts the times in between that arrived without a value.
    Repeated rows change nothing. A long series is cut into UTC months that are
    searched by themselves; only the first and last valid time of each month
    meet in one window.
    """
    times = (
        _times_together(readings).groupBy(*SERIES, "ts").agg((F.count("value") > 0).alias("_valid"))
        .withColumn("_month", F.date_trunc("month", "ts"))
    )
    valid, month = F.when(F.col("_valid"), F.col("ts")), [*SERIES, "_month"]
    before = Window.partitionBy(*month).orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    in_month = times.withColumns({
        "last_valid": F.last(valid, ignorenulls=True).over(before),
        "_silent": F.count_if(~F.col("_valid")).over(before),
    })
    # Silent times since the month began, at its valid times; what lies between two of them is the difference.
    at_valid = in_month.where("_valid").withColumn(
        "_silent_before", F.lag("_silent").over(Window.partitionBy(*month).orderBy("ts")))
    inside = at_valid.where("last_valid is not null").select(
        *SERIES, "last_valid", F.col("ts").alias("next_valid"), (F.col("_silent") - F.col("_silent_before")).alias("missing_ts"))

    months = in_month.groupBy(*month).agg(
        F.min(valid).alias("_first"), F.max(valid).alias("_last"), F.count_if(~F.col("_valid")).alias("_all"),
        F.min(F.when(F.col("_valid"), F.col("_silent"))).alias("_head"), F.max(F.when(F.col("_valid"), F.col("_silent"))).alias("_upto"))
    earlier = Window.partitionBy(*SERIES).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    # Silent times of the series before each month, and before the last valid time of the months before.
    months = months.withColumn("_before", F.coalesce(F.sum("_all").over(earlier), F.lit(0)))
    months = months.withColumns({
        "last_valid": F.max("_last").over(earlier),
        "_silent_then": F.max(F.when(F.col("_last").isNotNull(), F.col("_before") + F.col("_upto"))).over(earlier),
    })
    across = months.where("_first is not null and last_valid is not null").select(
        *SERIES, "last_valid", F.col("_first").alias("next_valid"),
        (F.col("_before") + F.col("_head") - F.col("_silent_then")).alias("missing_ts"))
    apart = (F.unix_micros("next_valid") - F.unix_micros("last_valid")) / 3.6e9
    return inside.unionByName(across).withColumn("hours", apart).where(F.col("hours") > hours).select(
        *SERIES, "last_valid", "next_valid", "hours", "missing_ts")
