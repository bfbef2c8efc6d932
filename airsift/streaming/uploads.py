"""Delimited uploads ingested as they arrive, each file exactly once.

``upload_files`` rows arrive as a stream; a file's lines are in place when its
row arrives. Each micro-batch parses its files exactly as the batch loader
does (``sources.uploads``) and appends the accepted rows, and the per-file
counts, to durable batch logs. A replayed batch is skipped, so rows are
neither lost nor doubled across stops and restarts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airsift.session import compiled_methods, materialize
from airsift.sources import uploads as up
from airsift.streaming.state import BatchLog

ACCEPTED_SCHEMA = "file_id long, line_no int, site string, parameter string, ts timestamp, value double"


@dataclass
class UploadState:
    spark: SparkSession
    root: str
    lines: DataFrame

    def __post_init__(self):
        self.accepted = BatchLog(self.spark, f"{self.root}/accepted")
        self.files = BatchLog(self.spark, f"{self.root}/files")

    def process(self, files: DataFrame, batch_id: int) -> None:
        files = files.persist()
        try:
            lines = self.lines.join(files.select("file_id"), "file_id", "left_semi")
            parsed = materialize(up.parsed_records(files, lines), "upload_records")
            plan = materialize(up.file_plan(parsed), "upload_plan")
            rows = up.typed_rows(parsed, plan, up.explicit_formats(files))
            with compiled_methods(rows.sparkSession):
                typed = materialize(rows, "upload_rows")
            self.accepted.append(up.accepted(typed), batch_id)
            per_file = typed.groupBy("file_id").agg(
                F.count(F.lit(1)).alias("rows_read"), F.count("ts").alias("rows_accepted")
            )
            self.files.append(files.select("file_id").join(per_file, "file_id", "left"), batch_id)
        finally:
            files.unpersist()

    def current(self) -> DataFrame:
        """Every accepted row of every file processed so far."""
        return self.accepted.read(ACCEPTED_SCHEMA).drop("batch_id")


def run_upload_stream(
    files_stream: DataFrame, lines: DataFrame, state_root: str, checkpoint: str
) -> tuple[StreamingQuery, UploadState]:
    """Start ingesting the files of ``files_stream``; runs what is available and stops, resumable."""
    state = UploadState(files_stream.sparkSession, state_root, lines)
    query = (
        files_stream.writeStream.foreachBatch(state.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return query, state
