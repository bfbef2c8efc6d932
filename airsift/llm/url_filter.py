"""Judge urls by host and path rules, and the rest by a character language model.

Two Markov models of variable order read a url's characters, one learned from
accepted urls and one from rejected ones. Each estimates the next character
from up to six before it, smoothed with the estimates from fewer; where a
context was never seen, the shorter one decides alone. A url's score is the mean
over its characters of the difference in log-likelihood; the threshold is
calibrated on labelled urls that the models haven't seen.

Characters are taken as they are, whatever their script, but for capitals. The
models are tables of character sequences that grow with the urls, and are
applied by joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airsift.session import materialize

#: (host, path, verdict).
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters that the longest context has.
_CONTEXT = 6
#: Weight of the shorter context, in characters seen.
_SMOOTHING = 4.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for urls without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits the host or a parent domain, and the path's beginning; else null."""
    fits = [
        F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for h, p, v in sorted(rules, key=lambda r: -len(r[0] + r[1]))
    ]
    return F.coalesce(*fits)


def _sequences(text: Column) -> Column:
    """For every character, it and the ``_CONTEXT`` before it; line feeds stand before the start."""
    padded = F.concat(F.lit("\n" * _CONTEXT), F.lower(text))
    return F.transform(F.sequence(F.lit(1), F.length(padded) - _CONTEXT), lambda i: F.substring(padded, i, F.lit(_CONTEXT + 1)))


def ratio_model(sequences: DataFrame) -> DataFrame:
    """(sequence, ratio): the log-likelihood difference of each sequence's last character.

    ``sequences`` has each ``sequence`` once, and how often accepted (``good``)
    and rejected (``bad``) urls have it, which may be never.
    """
    def ending(length: int) -> DataFrame:
        return sequences.groupBy(F.right("sequence", F.lit(length)).alias("sequence")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))

    total = ending(1).agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"), F.count("*").alias("characters"))
    model = ending(1).crossJoin(F.broadcast(total)).select(
        "sequence", *(((F.col(n) + 1) / (F.col(f"all_{n}") + F.col("characters"))).alias(f"p_{n}") for n in ("good", "bad")))
    for length in range(2, _CONTEXT + 2):
        context = Window.partitionBy(F.left("sequence", F.lit(length - 1)))
        counts = ending(length).withColumns({f"all_{n}": F.sum(n).over(context) for n in ("good", "bad")})
        shorter = model.withColumnRenamed("sequence", "shorter")
        model = counts.withColumn("shorter", F.right("sequence", F.lit(length - 1))).join(shorter, "shorter").select(
            "sequence", *(((F.col(n) + _SMOOTHING * F.col(f"p_{n}")) / (F.col(f"all_{n}") + _SMOOTHING)).alias(f"p_{n}") for n in ("good", "bad")))
    return model.select("sequence", F.log(F.col("p_good") / F.col("p_bad")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block) to every row with a ``url``.

    The models learn from the urls that rules decide. A url without a rule is
    allowed if its score reaches the threshold; one without characters scores
    0. Without labelled urls of both kinds the threshold is 0. Repeated rows
    are judged alike. Columns of these names are replaced.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.drop("host", "path", "rule", "score", "verdict").withColumns({"host": host, "path": path})
    ruled = parts.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumn("url_text", F.concat("host", "path"))
    # A text's host and path, and so its label, are always the same.
    texts = ruled.where("url_text != ''").groupBy("url_text").agg(F.count("*").alias("n"), F.first(F.col("fit.verdict") == "allow").alias("accepted"))
    kept_back = F.pmod(F.xxhash64("url_text"), F.lit(4)) == 0
    texts = materialize(texts.withColumns({"kept_back": kept_back, "text_id": F.monotonically_increasing_id()}), "urls")
    places = texts.withColumn("sequence", F.explode(_sequences(F.col("url_text"))))
    sequences = places.groupBy("sequence").agg(*(
        F.sum(F.when((F.col("accepted") == accepted) & ~F.col("kept_back"), F.col("n")).otherwise(0)).alias(name)
        for name, accepted in (("good", True), ("bad", False))))
    model = ratio_model(materialize(sequences, "sequences"))
    scores = places.select("text_id", "sequence").join(model, "sequence").groupBy("text_id").agg(F.avg("ratio").alias("score"))
    scores = materialize(texts.join(scores, "text_id").drop("text_id"), "url-scores")

    def moments(accepted: bool) -> tuple[Column, Column]:
        """Mean and standard deviation over the rows of urls kept back."""
        n = F.when(F.col("accepted") == accepted, F.col("n"))
        mean = F.sum(n * F.col("score")) / F.sum(n)
        return mean, F.sqrt(F.greatest(F.sum(n * F.col("score") ** 2) / F.sum(n) - mean**2, F.lit(0.0)))

    (good, good_spread), (bad, bad_spread) = moments(True), moments(False)
    # The same number of standard deviations from either mean.
    middle = (good * (bad_spread + 5e-10) + bad * (good_spread + 5e-10)) / (good_spread + bad_spread + 1e-9)
    threshold = scores.where("kept_back").agg(F.coalesce(middle, F.lit(0.0)).alias("threshold")).scalar()
    scored = ruled.where("url_text != ''").join(scores.select("url_text", "score"), "url_text")
    scored = scored.unionByName(ruled.where("url_text = ''").withColumn("score", F.lit(0.0))).drop("url_text")
    other = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return scored.withColumns({"rule": F.col("fit.rule"), "verdict": F.coalesce("fit.verdict", other)}).drop("fit")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, and the rule that says so if there is one."""
    judged = judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")
