"""Connected components and size-checked broadcasts, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift.session import materialize

#: Rows of a few numbers that may be sent to every executor; larger tables are joined by shuffling.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(narrow: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table of a few narrow columns for broadcasting if it has at most ``rows`` rows."""
    return F.broadcast(narrow) if narrow.count() <= rows else narrow


def component_roots(links: DataFrame) -> DataFrame:
    """The component of every linked node: (node, root), root being one node of the component.

    ``links`` has columns ``a`` and ``b``; order, repeats and self-links do not
    matter, links with a null end are ignored. Every round each node points to
    its smallest neighbour, pointers are shortened, and the links between what
    they point to go to the next round, until none is left. Nodes without links
    are not in the result.
    """
    links = links.where("a is not null and b is not null")
    edges = materialize(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links"
    )
    roots = None
    while roots is None or not edges.isEmpty():
        smallest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
        up = smallest.select("node", F.least("node", "near").alias("up"))
        above = up.select(F.col("node").alias("up"), F.col("up").alias("top"))
        parents = materialize(up.join(above, "up").select("node", F.col("top").alias("parent")), "parents")
        if roots is None:
            roots = parents.select("node", F.col("parent").alias("root"))
        else:
            moved = parents.select(F.col("node").alias("root"), "parent")
            roots = roots.join(moved, "root", "left").select("node", F.coalesce("parent", "root").alias("root"))
        ends = [parents.select(F.col("node").alias(c), F.col("parent").alias(f"{c}_up")) for c in "ab"]
        edges = materialize(
            edges.where("a < b")
            .join(ends[0], "a")
            .join(ends[1], "b")
            .where("a_up != b_up")
            .select(F.explode(F.array(F.struct(F.col("a_up").alias("a"), F.col("b_up").alias("b")),
                                      F.struct(F.col("b_up").alias("a"), F.col("a_up").alias("b")))).alias("e"))
            .select("e.*")
            .distinct(),
            "links",
        )
    return materialize(roots, "roots")
