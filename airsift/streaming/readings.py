"""Readings as a stream: rolling exceedances, exceedance counts and wind roses kept current.

Rows arrive in any time order, some weeks late. Each job runs a Structured
Streaming query whose ``foreachBatch`` appends to durable state (see
``state.BatchLog``); the checkpoint folder of the query records progress, so a
stopped job resumes at the next unprocessed batch.

Rolling means follow time order, not arrival order: a late row changes the
means of the up to 23 rows after it. For every site with new rows, a batch
recomputes the site's rows from its earliest new time onward, using at least
the 23 rows just before that time as the window's lead-in, and writes them as a
new version. Reading the output keeps, for each row, the newest version that
covers it, so revised rows replace what was emitted before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from airsift.functions.columns import finite_or_null
from airsift.operators import exceedance as ex
from airsift.operators import wind as wn
from airsift.operators.rolling import rolling_mean
from airsift.operators.selection import DateRange, in_range
from airsift.streaming.state import BatchLog

ROWS_SCHEMA = "site string, parameter string, ts timestamp, seq long, value double"
OUT_SCHEMA = "site string, parameter string, ts timestamp, seq long, value double, roll24 double"
RANGES_SCHEMA = "site string, t_from timestamp"
EXTENT_SCHEMA = "first_ts timestamp, last_ts timestamp"


@dataclass
class RollingState:
    """State folders of a rolling-exceedance stream for one parameter."""

    spark: SparkSession
    root: str
    parameter: str = "PM2.5"
    window: int = 24

    def __post_init__(self):
        self.rows = BatchLog(self.spark, f"{self.root}/rows")
        self.out = BatchLog(self.spark, f"{self.root}/out")
        self.ranges = BatchLog(self.spark, f"{self.root}/ranges")
        self.extent = BatchLog(self.spark, f"{self.root}/extent")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of readings (all parameters) into the state.

        The batch is read twice rather than kept in memory, where it takes several times its size in files.
        """
        batch = batch.select("site", "parameter", "ts", "seq", finite_or_null("value").alias("value"))
        self.extent.append(batch.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")), batch_id)
        self.rows.append(batch.where(F.col("parameter") == F.lit(self.parameter)), batch_id)
        new = self.rows.read(ROWS_SCHEMA).where(F.col("batch_id") == batch_id)
        starts = new.groupBy("site").agg(F.min("ts").alias("t_from")).persist()
        spans = self._spans(starts, batch_id).persist()
        try:
            if not self.out.committed(batch_id):
                self.out.append(self._recompute(spans, batch_id), batch_id)
            self.ranges.append(starts, batch_id)
        finally:
            spans.unpersist()
            starts.unpersist()

    def _stored(self, batch_id: int, sites: DataFrame) -> DataFrame:
        """Rows received up to a batch, of the given sites, with the columns of ``sites``.

        Few sites are sent to the rows: a join by site would put all rows of a site into one task.
        """
        stored = self.rows.read(ROWS_SCHEMA).where(F.col("batch_id") <= batch_id).drop("batch_id")
        return stored.join(F.broadcast(sites) if sites.count() <= 100_000 else sites, "site")

    def _spans(self, starts: DataFrame, batch_id: int) -> DataFrame:
        """Each start with ``lead_from``: from then on, the site has a whole window of rows before its start.

        Found by counting rows per day, so it may lie up to a day earlier than needed. A site with fewer
        rows before its start has its first time there.
        """
        days = self._stored(batch_id, starts).groupBy("site", "t_from", F.to_date("ts").alias("_day")).agg(
            F.min("ts").alias("_first"), F.count_if(F.col("ts") < F.col("t_from")).alias("_before")
        )
        later = Window.partitionBy("site").orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
        needed = days.withColumn("_found", F.coalesce(F.sum("_before").over(later), F.lit(0)))
        return needed.where(F.col("_found") < self.window).groupBy("site", "t_from").agg(
            F.min("_first").alias("lead_from")
        )

    def _recompute(self, spans: DataFrame, batch_id: int) -> DataFrame:
        """Rows of sites with new data from their earliest new time, with fresh rolling means."""
        work = self._stored(batch_id, spans).where(F.col("ts") >= F.col("lead_from")).drop("lead_from")
        rolled = rolling_mean(work, by=["site"], rows=self.window, mean_col="roll24")
        return rolled.where(F.col("ts") >= F.col("t_from")).select("site", "parameter", "ts", "seq", "value", "roll24")

    def compact(self) -> None:
        """Shrink the output log to the rows' current versions, so reads stop growing with revisions."""
        self.out.compact(self._current_versions())

    def current(self) -> DataFrame:
        """Every stored row with its newest rolling mean."""
        return self._current_versions().drop("batch_id")

    def _current_versions(self) -> DataFrame:
        out = self.out.read(OUT_SCHEMA)
        ranges = self.ranges.read(RANGES_SCHEMA)
        later = Window.partitionBy("site").orderBy(F.col("batch_id").desc()).rowsBetween(
            Window.unboundedPreceding, -1
        )
        until = ranges.withColumn("_until", F.min("t_from").over(later)).select("site", "batch_id", "_until")
        joined = out.join(until, ["site", "batch_id"], "left")
        return joined.where(F.col("_until").isNull() | (F.col("ts") < F.col("_until"))).drop("_until")

    def date_range(self) -> DateRange | None:
        row = self.extent.read(EXTENT_SCHEMA).agg(
            F.date_format(F.min("first_ts"), "yyyy-MM-dd").alias("d1"),
            F.date_format(F.max("last_ts"), "yyyy-MM-dd").alias("d2"),
        ).first()
        if row is None or row["d1"] is None:
            return None
        return DateRange(row["d1"], row["d2"])

    def enriched(self, t1: float = 10.0, t24: float = 8.0) -> DataFrame:
        """The enriched selection over everything received: default date range of all rows so far.

        Rows after 23:59 on the last date fall out of the range; as the window
        only looks back, that does not change the means of the rows kept.
        """
        cur = self.current().where(in_range(self.date_range()))
        out = ex.calendar_parts(ex.exceedance_flags(cur, t1, t24))
        return out.select(*ex.ENRICHED_COLUMNS)

    def summary(self, t1: float = 10.0, t24: float = 8.0) -> DataFrame:
        return ex.exceedance_summary(self.enriched(t1, t24), t1, t24)


def run_rolling_stream(
    readings_stream: DataFrame,
    state_root: str,
    checkpoint: str,
    parameter: str = "PM2.5",
) -> tuple[StreamingQuery, RollingState]:
    """Start the rolling-exceedance stream and return it with its state.

    ``readings_stream`` is a streaming DataFrame of readings rows; ``checkpoint``
    is the query's checkpoint folder (progress), ``state_root`` the state's.
    The query processes what is available and stops; running it again with the
    same folders resumes.
    """
    state = RollingState(readings_stream.sparkSession, state_root, parameter)
    query = (
        readings_stream.writeStream.foreachBatch(state.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return query, state


@dataclass
class WindState:
    """Stored wind readings of a wind-rose stream: every row of a wind-like parameter."""

    spark: SparkSession
    root: str

    def __post_init__(self):
        self.rows = BatchLog(self.spark, f"{self.root}/wind_rows")
        self.extent = BatchLog(self.spark, f"{self.root}/extent")
        self.names = BatchLog(self.spark, f"{self.root}/names")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Keep wind-like rows and the parameter names and time extent seen so far.

        The batch is read twice rather than kept in memory, where it takes several times its size in files.
        """
        batch = batch.select("site", "parameter", "ts", "seq", finite_or_null("value").alias("value"))
        seen = batch.groupBy("parameter").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")).persist()
        try:
            self.extent.append(seen.agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")), batch_id)
            self.names.append(seen.select("parameter"), batch_id)
            windy = wn._matches(wn.SPEED_PATTERNS) | wn._matches(wn.DIRECTION_PATTERNS)
            self.rows.append(batch.where(windy), batch_id)
        finally:
            seen.unpersist()

    def rose(self) -> DataFrame:
        """The wind rose of every site over all pairs received, with the final speed edges.

        Speed and direction rows pair on equal site and time whenever each
        arrived; the wind parameters are those guessed from all names seen.
        """
        names = self.names.read("parameter string").select("parameter").distinct()
        speed, direction = wn.guess_wind_parameters(names)
        row = self.extent.read(EXTENT_SCHEMA).agg(
            F.date_format(F.min("first_ts"), "yyyy-MM-dd").alias("d1"),
            F.date_format(F.max("last_ts"), "yyyy-MM-dd").alias("d2"),
        ).first()
        rng = DateRange(row["d1"], row["d2"]) if row and row["d1"] else None
        rows = self.rows.read(ROWS_SCHEMA).drop("batch_id")
        pairs = wn.wind_pairs(rows, speed, direction, in_range(rng))
        return wn.wind_rose(pairs, ["site"])


def run_wind_stream(readings_stream: DataFrame, state_root: str, checkpoint: str) -> tuple[StreamingQuery, WindState]:
    """Start the wind-rose stream; see ``run_rolling_stream`` for folders and triggers."""
    state = WindState(readings_stream.sparkSession, state_root)
    query = (
        readings_stream.writeStream.foreachBatch(state.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return query, state
