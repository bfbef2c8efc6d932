"""How work on large tables is spread over tasks."""

import datetime as dt

from pyspark.sql import functions as F

from airsift.operators import polar, quality
from airsift.operators.quantiles import summarize


def tasks_of(df, keys):
    """How many tasks hold rows of each key, and the number of tasks."""
    placed = df.withColumn("_task", F.spark_partition_id()).groupBy(*keys).agg(F.countDistinct("_task").alias("n"))
    return {row.n for row in placed.collect()}, df.rdd.getNumPartitions()


def test_rows_of_one_time_meet_in_tasks_of_limited_size(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 20)
    start = dt.datetime(2024, 1, 1)
    rows = [("A", "NO2", start + dt.timedelta(hours=k // 2), float(k) if k % 5 else None) for k in range(400)]
    readings = spark.createDataFrame(rows, "site string, parameter string, ts timestamp, value double")
    assert tasks_of(quality._times_together(readings), ["site", "parameter", "ts"]) == ({1}, 20)
    row = quality.series_inventory(readings).first()
    assert (row.rows, row.valid, row.distinct_ts, row.repeated_ts) == (400, 320, 200, 200)


def test_surfaces_of_many_groups_take_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(polar, "TASK_GROUPS", 2)
    cells = spark.range(600).select((F.col("id") % 60).cast("string").alias("site"), F.col("id").alias("r"))
    assert tasks_of(polar._few_groups_a_task(cells, ["site"], 60), ["site"]) == ({1}, 30)


def test_values_are_counted_once_for_quantiles(spark, tmp_path):
    rows = [("A", float(k)) for k in range(5)] + [(None, 1.0)]
    spark.createDataFrame(rows, "site string, value double").write.parquet(f"{tmp_path}/values")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        medians = summarize(
            spark.read.parquet(f"{tmp_path}/values"), ["site"], "value", [F.count("value").alias("n")], [0.5], ["median"])
        assert "ReusedExchange" in medians._jdf.queryExecution().executedPlan().toString()
        assert {tuple(row) for row in medians.collect()} == {("A", 5, 2.0), (None, 1, None)}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
