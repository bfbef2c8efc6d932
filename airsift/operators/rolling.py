"""Row-count rolling means that stay parallel inside long series.

The mean of a row and the rows before it is a row-frame window. A plain
``Window.partitionBy(series)`` puts a whole series into one task, and one
station may hold a large share of all rows. Here a series is cut into time
buckets that are windowed in parallel; only the first ``rows - 1`` rows of
each bucket need rows from earlier buckets. Those head rows, together with the
last ``rows - 1`` rows of every bucket (their possible predecessors), form a
small table whose size is bounded by the number of buckets, not by the data,
and get the exact window there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from airsift.operators.quantiles import mean_of_sums, millionths

DAY_SECONDS = 86_400
TARGET_BUCKET_ROWS = 2_000_000
MIN_BUCKET_SECONDS = 3_600
MAX_BUCKET_SECONDS = 366 * DAY_SECONDS

_PARTS = ["_high", "_low", "_rest"]


def rolling_mean(
    df: DataFrame,
    by: Sequence[str],
    rows: int = 24,
    value: str = "value",
    order: Sequence[str] = ("ts", "seq"),
    mean_col: str = "roll24",
    count_col: str | None = None,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Add the mean of the non-missing ``value`` among each row and up to ``rows - 1`` rows before it.

    Values with up to six decimals are summed exactly: limit tests such as
    ``roll24 > 8`` do not flip on the order a frame was summed.

    Rows are ordered by ``order`` within each group of ``by``; rows count, not
    time, so gaps and missing values use up places. The mean is NULL when the
    frame holds no value. ``count_col`` optionally receives the number of
    values averaged.

    ``bucket_seconds`` sets the time buckets; by default it is sized so that
    the densest series puts about ``TARGET_BUCKET_ROWS`` rows in a bucket,
    found with one aggregate of rows per series and day.
    """
    back = rows - 1
    by = list(by)
    order = list(order)
    ts = order[0]
    if bucket_seconds is None:
        bucket_seconds = auto_bucket_seconds(df, by, ts)
    bucket_micros = float(bucket_seconds) * 1_000_000.0
    part = by + ["_bucket"]

    in_bucket = Window.partitionBy(*part).orderBy(*order)
    frame = in_bucket.rowsBetween(-back, 0)
    staged = (
        df.withColumn("_bucket", F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_micros)))
        .withColumns(dict(zip(_PARTS, millionths(F.col(value)))))
        .withColumn("_rn", F.row_number().over(in_bucket))
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*part)))
        .withColumns(_frame_aggs(value, frame))
    )

    # Rows deep enough inside their bucket already have their whole frame.
    inner = staged.where(F.col("_rn") > back)

    # Heads need earlier buckets; tails are the only rows a later head can need.
    series_frame = Window.partitionBy(*by).orderBy(*order).rowsBetween(-back, 0)
    edges = (
        staged.where((F.col("_rn") <= back) | (F.col("_n") - F.col("_rn") < back))
        .withColumns(_frame_aggs(value, series_frame))
        .where(F.col("_rn") <= back)
    )

    out = inner.unionByName(edges)
    out = out.withColumn(mean_col, mean_of_sums(*[F.col(f"{part}_sum") for part in _PARTS], F.col("_cnt")))
    if count_col:
        out = out.withColumn(count_col, F.col("_cnt").cast("int"))
    return out.drop("_bucket", "_rn", "_n", "_cnt", *_PARTS, *[f"{part}_sum" for part in _PARTS])


def auto_bucket_seconds(df: DataFrame, by: Sequence[str], ts: str = "ts") -> int:
    """Bucket width giving the densest series about ``TARGET_BUCKET_ROWS`` rows per bucket."""
    densest = (
        df.groupBy(*by, F.to_date(F.col(ts)).alias("_day"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.max("_n"))
        .first()[0]
    )
    if not densest:
        return MAX_BUCKET_SECONDS
    width = TARGET_BUCKET_ROWS * DAY_SECONDS // densest
    return int(max(MIN_BUCKET_SECONDS, min(MAX_BUCKET_SECONDS, width)))


def _frame_aggs(value: str, frame: WindowSpec) -> dict[str, Column]:
    """The number of values in a frame and the sums of their parts."""
    return {"_cnt": F.count(value).over(frame), **{f"{part}_sum": F.sum(part).over(frame) for part in _PARTS}}
