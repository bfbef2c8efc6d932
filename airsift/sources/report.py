"""Sinks: the selection report's datasets and the single-file CSV export."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift.functions.columns import minute_text, shortest_text
from airsift.session import materialize
from airsift.sources.tables import name_single_part


def write_datasets(tables: dict[str, DataFrame], out_dir: str, parallel: int = 4) -> dict[str, str]:
    """Write each table as a Parquet dataset ``out_dir/<name>``; empty tables keep their schema.

    The writes are independent jobs; submitting a few at once lets small ones
    share the cluster instead of running one after another.
    """
    paths = {name: f"{out_dir}/{name}" for name in tables}

    def write(name: str) -> None:
        tables[name].write.mode("errorifexists").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for done in [pool.submit(write, name) for name in tables]:
            done.result()
    return paths


def dataset_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per written dataset: table_name and its row count, read back from storage."""
    parts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_frame(selection: DataFrame) -> DataFrame:
    """The selection as the export's four text columns, sorted by site, time and arrival."""
    return selection.orderBy("site", "ts", "seq").select(
        F.col("site").alias("Sitename"),
        F.col("parameter").alias("Parameter"),
        minute_text("ts").alias("datetime"),
        shortest_text("value").alias("value"),
    )


def _joined_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of lines as one text, numbered by partition and batch."""
    part = TaskContext.get().partitionId()
    for number, batch in enumerate(batches):
        if len(batch):
            text = "\n".join(batch["line"].to_pylist())
            yield pa.RecordBatch.from_pydict({"part": [part], "number": [number], "text": [text]})


def write_single_csv(df: DataFrame, out_dir: str) -> str:
    """Write a sorted frame as one CSV file with a header; returns the folder.

    All tasks sort and format their rows and write them as texts of many
    lines. The one task that a single file needs puts these texts in order and
    copies them.
    """
    spark = df.sparkSession
    style = {"quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false"}
    lines = df.select(F.to_csv(F.struct(*df.columns), style).alias("line"))
    texts = materialize(lines.mapInArrow(_joined_lines, "part long, number long, text string"), "csv_lines")
    header = spark.range(1).select(F.lit(-1).cast("long").alias("part"), F.lit(0).cast("long").alias("number"), F.lit(",".join(df.columns)).alias("text"))
    ordered = texts.unionByName(header).coalesce(1).sortWithinPartitions("part", "number")
    ordered.select("text").write.mode("errorifexists").text(out_dir)
    name_single_part(spark, out_dir, "rows.csv")
    return out_dir


def with_file_order(spark: SparkSession, df: DataFrame, name: str = "row_no") -> DataFrame:
    """Number the rows of a file scan 1, 2, ... in file order without a single-task window.

    Rows of a scan partition keep file order and partitions follow file
    offsets; each partition's count is fetched (one number per partition) to
    offset the in-partition index.
    """
    tagged = df.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    counts = {r["_pid"]: r["n"] for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], 0
    for pid in range(max(counts) + 1 if counts else 0):
        offsets.append(total)
        total += counts.get(pid, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_pid") + 1) if offsets else F.lit(0)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.withColumn(name, (offset + local + 1).cast("long")).drop("_pid", "_mid")
