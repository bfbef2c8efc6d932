"""Durable per-batch logs: exactly-once appends from ``foreachBatch``.

A micro-batch may run again after a failure. Each append writes the batch's
rows to a fresh attempt folder and then records the batch as committed with a
small marker naming that folder; a batch already committed is skipped, and
readers only see committed attempts. Nothing is ever deleted, so a crashed
attempt is simply ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchLog:
    """An append-only table of micro-batch outputs under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def _markers(self, pattern: str) -> list[str]:
        fs, p = self._fs(f"{self.root}/_commits/{pattern}")
        found = fs.globStatus(p)
        return sorted(st.getPath().getName() for st in found) if found else []

    def committed(self, batch_id: int) -> bool:
        return bool(self._markers(f"{batch_id:020d}.*"))

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` once for this batch, tagged with a ``batch_id`` column.

        The marker's name carries the attempt folder, so committing is one
        empty-file creation after the data is fully written.
        """
        if self.committed(batch_id):
            return
        name = f"b{batch_id:020d}-{uuid.uuid4().hex[:12]}"
        df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(
            f"{self.root}/data/{name}"
        )
        fs, p = self._fs(f"{self.root}/_commits/{batch_id:020d}.{name}")
        fs.create(p, False).close()

    def _compaction(self) -> tuple[int, str] | None:
        fs, p = self._fs(f"{self.root}/_compacted/*")
        found = fs.globStatus(p)
        names = sorted(st.getPath().getName() for st in found) if found else []
        if not names:
            return None
        batch, name = names[-1].split(".", 1)
        return int(batch), f"{self.root}/data/{name}"

    def attempts(self) -> list[str]:
        """Folders to read: the newest compaction, then committed batches after it, in batch order."""
        compacted = self._compaction()
        upto = compacted[0] if compacted else -1
        seen, paths = set(), [compacted[1]] if compacted else []
        for marker in self._markers("*"):
            batch, name = marker.split(".", 1)
            if int(batch) > upto and batch not in seen:
                seen.add(batch)
                paths.append(f"{self.root}/data/{name}")
        return paths

    def last_batch(self) -> int | None:
        markers = self._markers("*")
        return int(markers[-1].split(".", 1)[0]) if markers else None

    def compact(self, rows: DataFrame) -> None:
        """Record ``rows`` (which must keep ``batch_id``) as the log's content up to its last batch.

        Readers then start from this copy; the batch folders it replaces stay
        on storage untouched. ``rows`` is usually ``read()``, or a filtered
        version of it that drops superseded rows.
        """
        last = self.last_batch()
        if last is None:
            return
        name = f"c{last:020d}-{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").parquet(f"{self.root}/data/{name}")
        fs, p = self._fs(f"{self.root}/_compacted/{last:020d}.{name}")
        fs.create(p, False).close()

    def read(self, schema: str) -> DataFrame:
        """Every committed batch's rows; an empty frame of ``schema`` (plus batch_id) when none."""
        paths = self.attempts()
        if not paths:
            return self.spark.createDataFrame([], f"{schema}, batch_id long")
        return self.spark.read.parquet(*paths)
