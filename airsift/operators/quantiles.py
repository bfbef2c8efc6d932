"""Exact linear quantiles from order statistics, exact means, and per-group summaries using them.

The quantile q of N sorted values lies at 0-based position ``p = (N-1)q``;
with ``k = floor(p)`` and ``f = p - k`` it is ``x[k] + (x[k+1] - x[k]) * f``.
Equal values are counted first (map-side). A group's values are cut into
ranges, and the rows in each range are counted. The counts tell which ranges
hold the wanted order statistics, and only those are sorted, each by itself.
So no task has to hold all values of a group, however many it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


#: Ranges for each doubling of a value.
RANGES = 1024


def _value_range(value: Column) -> Column:
    """Number of the range that a value falls into; never lower for a higher value, and NaN is highest."""
    number = (F.signum(value) * F.floor(F.log2(F.abs(value) + 1) * RANGES)).try_cast("long")
    return F.coalesce(number, F.lit(2**63 - 1))


def order_statistic_table(df: DataFrame, by: Sequence[str], value: str, qs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row per group with a non-missing value: ``by`` columns and one column per quantile."""
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.withColumn("_range", _value_range(F.col(value)))
    so_far = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = counts.groupBy(*by, "_range").agg(F.sum("_c").alias("_in")).withColumns(
        {"_N": F.sum("_in").over(Window.partitionBy(*by)), "_before": F.sum("_in").over(so_far) - F.col("_in")}
    )
    last = F.col("_N") - F.lit(1)
    positions = [last.cast("double") * F.lit(float(q)) for q in qs]
    wanted = [(F.floor(p), F.least(F.floor(p) + F.lit(1), last)) for p in positions]

    def covers(index: Column, before: Column, n: Column) -> Column:
        return (before <= index) & (index < before + n)

    holds = reduce(or_, [covers(k, F.col("_before"), F.col("_in")) for pair in wanted for k in pair])
    within = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    # Groups may have null keys, which equal each other here.
    same = reduce(and_, [F.col(f"v.{c}").eqNullSafe(F.col(f"r.{c}")) for c in [*by, "_range"]])
    found = (
        counts.alias("v").join(ranges.where(holds).alias("r"), same)
        .select("v.*", "_N", "_before")
        .withColumn("_at", F.col("_before") + F.sum("_c").over(within) - F.col("_c"))
    )
    aggs = []
    for i, (position, pair) in enumerate(zip(positions, wanted)):
        low, high = (F.max(F.when(covers(k, F.col("_at"), F.col("_c")), F.col(value))) for k in pair)
        aggs += [low.alias(f"_lo{i}"), high.alias(f"_hi{i}"), F.first(position - pair[0]).alias(f"_f{i}")]
    g = found.groupBy(*by).agg(*aggs)
    return g.select(
        *by,
        *[
            F.when(F.col(f"_f{i}") == 0, F.col(f"_lo{i}"))
            .otherwise(F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_f{i}"))
            .alias(name)
            for i, name in enumerate(names)
        ],
    )


#: Millionths are summed in a high and a low part, split here, so that no sum overflows.
_SPLIT = 1 << 26


def millionths(value: Column) -> tuple[Column, Column, Column]:
    """High part, low part and rest of a double.

    A value with at most six decimals is a whole number of millionths, given by
    the first two; its rest is null. Any other value, and one beyond 1.4e11
    (where doubles have fewer decimals), is all rest.
    """
    whole = F.rint(value * F.lit(1e6))
    low = whole % F.lit(float(_SPLIT))
    high = ((whole - low) / F.lit(float(_SPLIT))).try_cast("int")
    exact = (whole / F.lit(1e6) == value) & high.isNotNull()
    return F.when(exact, high), F.when(exact, low.try_cast("long")), F.when(~exact, value)


def mean_of_sums(high: Column, low: Column, rest: Column, n: Column) -> Column:
    """Mean of ``n`` values from the sums of their ``millionths``; null without values.

    The division is done in whole numbers first, so a mean with at most six
    decimals comes out exact whatever the number of values and their order.
    """
    n = F.nullif(n, F.lit(0))
    high, low = F.coalesce(high, F.lit(0)), F.coalesce(low, F.lit(0))
    left = high % n * F.lit(_SPLIT) + low
    whole = F.call_function("div", high, n) * F.lit(float(_SPLIT)) + F.call_function("div", left, n)
    return (whole + left % n / n) / F.lit(1e6) + F.coalesce(rest, F.lit(0.0)) / n


def exact_mean(c: str | Column) -> Column:
    """Mean of a double column that does not depend on the order in which partial sums meet.

    This holds for values with at most six decimals; the others are summed as doubles.
    """
    c = F.col(c) if isinstance(c, str) else c
    return mean_of_sums(*[F.sum(part) for part in millionths(c)], F.count(c))


def summarize(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    aggs: Sequence[Column],
    qs: Sequence[float] = (),
    names: Sequence[str] = (),
) -> DataFrame:
    """Aggregates ``aggs`` per group joined with exact quantiles ``qs`` named ``names``.

    Groups without any non-missing value keep NULL quantiles. Both sides are
    grouped by ``by``, so the join reuses their partitioning.
    """
    by = list(by)
    moments = df.groupBy(*by).agg(*aggs)
    if not qs:
        return moments
    # A null key never matches in the join. Without those rows from the start, the plans of
    # both uses of the value counts are equal, and Spark counts once.
    keyed = df.where(reduce(and_, [F.col(c).isNotNull() for c in by]))
    quant = order_statistic_table(keyed, by, value, qs, names)
    return moments.join(quant, by, "left")
