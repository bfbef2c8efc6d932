"""Mix sources to target weights with Sainte-Lague apportionment of equal-token blocks.

Targets are stated in words. The mix is made of blocks of ``BLOCK_WORDS``
words, dealt to shards of equal size. Each shard's blocks go to the sources
with the highest quotients target / (2k - 1), which gives every source an
integer quota in every shard. A source's documents stand in a seeded order,
end to end and again from the start when the quota asks for more than one
pass; the blocks are taken from that line in turn.

All of it is DataFrame operations. Documents are never sorted as a whole: the
place where a source's quota ends is found from sums over hash ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airsift.llm.batches import put_back, set_aside
from airsift.llm.graphs import broadcast_if_small
from airsift.session import materialize

BLOCK_WORDS = 64
SHARDS = 8
#: How often the mix may repeat a document at most.
MOST_PASSES = 3

_RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of runs of anything but white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most_passes: int = MOST_PASSES) -> DataFrame:
    """(source, place, source_size, target) from (source, size).

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3, ... and
    share all words. No target exceeds ``most_passes`` times its source; what a
    source cannot take goes to the others by weight.
    """
    # One row for each source from here on.
    everywhere, filled = Window.partitionBy(), Window.orderBy("ratio", "place")
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
        .withColumns({"weight": (F.col("place") - 1) % 3 + 1, "most": most_passes * F.col("source_size")})
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumns({
            # If this source and all with a lower ratio had their most, the others would get this much a weight.
            "left": F.sum("source_size").over(everywhere) - F.sum("most").over(filled),
            "weights_left": F.sum("weight").over(everywhere) - F.sum("weight").over(filled),
            "next": F.lead("ratio").over(filled),
            "first_ratio": F.min("ratio").over(everywhere),
            "plain": F.sum("source_size").over(everywhere) / F.sum("weight").over(everywhere),
        })
        .withColumn("level", F.when(F.col("weights_left") > 0, F.col("left") / F.col("weights_left")))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("next"), F.struct("ratio", "place", "level"))).over(everywhere)["level"])
        .withColumn("level", F.when(F.col("plain") <= F.col("first_ratio"), F.col("plain")).otherwise(F.col("level")))
        .select("source", "place", "source_size",
                F.least(F.col("most").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target"))
    )


def block_quotas(targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """(source, shard, blocks): integer quotas by Sainte-Lague; equal quotients go to the earlier source.

    Seats never move when more blocks are dealt, so a shard's quotas are the
    difference between the apportionments that end with it and before it. Only
    quotients near the deciding one are ranked, about two for each source.
    """
    house = Window.partitionBy("shard")
    total, half = F.sum("target").over(house), F.sum(F.signum("target")).over(house) / 2
    share = F.try_divide("target", total)
    dealt = (
        targets.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
        .withColumn("seats", F.round(total / block_words * F.col("shard") / shards).cast("long"))
        .withColumns({
            # These quotients are surely high enough, and none below `likely` can be.
            "sure": F.greatest(F.lit(0), F.floor(share * (F.col("seats") - half) + 0.5 - 1e-6)),
            "likely": F.floor(share * (F.col("seats") + half) + 0.5 + 1e-6),
        })
        .withColumn("open", F.col("seats") - F.sum("sure").over(house))
    )
    ranked = (
        dealt.where("likely > sure")
        .withColumn("seat", F.explode(F.expr("sequence(sure + 1, likely)")))
        .withColumn("quotient", F.col("target") / (2 * F.col("seat") - 1))
        .withColumn("rank", F.row_number().over(house.orderBy(F.desc("quotient"), "place")))
        .where("rank <= open").groupBy("shard", "place").agg(F.count("*").alias("more"))
    )
    by_shard = Window.partitionBy("place").orderBy("shard")
    so_far = F.col("sure") + F.coalesce("more", F.lit(0))
    return (
        dealt.join(ranked, ["shard", "place"], "left").withColumn("so_far", F.coalesce(so_far, F.lit(0)))
        .select("source", "place", "shard", (F.col("so_far") - F.lag("so_far", 1, 0).over(by_shard)).alias("blocks"))
    )


def _cuts(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """For each source, the hash at which its last pass ends and the words taken there."""
    def running(window):
        return F.sum("size").over(window) - F.col("size")

    same = F.col("s.source").eqNullSafe(F.col("p.source"))
    within = F.expr("before <= rest and rest < before + size")
    ranges = (
        sizes.groupBy("source", "range").agg(F.sum("size").alias("size"))
        .withColumn("before", running(Window.partitionBy("source").orderBy("range"))).alias("s")
        .join(plan.alias("p"), same).where(within).select("p.*", "range", "before")
    )
    ranges = broadcast_if_small(materialize(ranges, "ranges")).alias("p")
    return (
        sizes.alias("s").join(ranges, same & (F.col("s.range") == F.col("p.range")))
        .groupBy("p.source", "source_size", "target", "passes", "rest", "before", "key").agg(F.sum("s.size").alias("size"))
        .withColumn("before", F.col("before") + running(Window.partitionBy("source").orderBy("key"))).where(within)
        .select("source", "source_size", "target", "passes", F.col("key").alias("cut"), F.expr("(rest - before) / size").alias("part"))
    )


def mix_sources(documents: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (all in words) to every document.

    ``taken`` counts the words that the mix takes from the document, repeats
    included; only the document where a source's quota ends is taken in part.
    Empty and null texts have size 0 and take 0. Repeated rows share a place in
    the order and are taken alike. Columns of these names are replaced.
    """
    key = F.xxhash64("doc_id", F.lit(seed))
    documents = documents.drop("size", "source_size", "target", "taken")
    sizes = materialize(
        documents.select("source", word_count(F.col("text")).alias("size"), key.alias("key"),
                         F.shiftright(key, 64 - _RANGE_BITS).alias("range")), "sizes"
    )
    targets = materialize(source_targets(sizes), "targets")
    words = F.least(F.sum("blocks") * block_words, MOST_PASSES * F.first("source_size"))
    plan = (
        block_quotas(targets, block_words).join(targets.drop("source"), "place")
        .groupBy("place", "source").agg(words.alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
        .withColumn("passes", F.coalesce(F.expr("try_divide(words - words % nullif(source_size, 0), source_size)"), F.lit(0)).cast("long"))
        .withColumn("rest", F.col("words") - F.col("passes") * F.col("source_size")).drop("place", "words")
    )
    plan = materialize(plan, "plan")
    cuts = materialize(_cuts(sizes, plan), "cuts")
    empty = plan.where("source_size = 0").select("source", "source_size", "target", "passes", F.lit(None).cast("long"), F.lit(0.0))
    cuts = broadcast_if_small(materialize(cuts.union(empty), "cuts"))
    last = F.when(F.col("key") < F.col("cut"), F.col("size")).when(
        F.col("key") == F.col("cut"), F.round(F.col("size") * F.col("part")).cast("long")).otherwise(0)
    return (
        documents.withColumns({"size": word_count(F.col("text")), "key": key}).alias("d")
        .join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
        .select("d.*", "source_size", "target", (F.col("passes") * F.col("size") + last).alias("taken"))
        .drop("key")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with the sizes and targets behind it."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def repeat_to_mix(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix takes it, rounded to whole documents, with the columns of ``documents``."""
    copies = F.coalesce(F.expr("cast(round(taken / nullif(size, 0)) as int)"), F.lit(0))
    used = ("doc_id", "source", "text")
    mixed = mix_sources(set_aside(documents, *used)).withColumn("copy", copies).where("copy > 0")
    return put_back(mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copy")))), documents, *used)
