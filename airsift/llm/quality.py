"""Text quality by weak supervision: rules vote, and how far each is trusted follows from their agreement.

Each rule looks at one trait of a document and votes "good", "bad" or not at
all. No rule is right alone, and asking all of them to pass throws good texts
away. So documents are taken to be good or bad without anyone having said
which, and expectation-maximisation finds how often each rule is right. From
these accuracies and a document's votes follows the probability that it is good.

Documents with the same votes are alike to the model, so it works on a table of
vote patterns and their numbers of documents, whose size the rules alone bound.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift.session import materialize

_SPACE = " \t\n\x0b\f\r"

#: Frequent short words of English, German, French and Spanish prose.
COMMON_WORDS = [
    "the", "of", "and", "to", "in", "is", "was", "that", "for", "with", "as", "it", "on", "be", "by", "at", "are", "this",
    "der", "die", "das", "und", "zu", "den", "von", "mit", "dem", "ein", "eine", "nicht", "ist", "auf", "sich", "für", "im",
    "le", "la", "les", "des", "et", "du", "un", "une", "est", "que", "qui", "dans", "pour", "par", "au", "pas", "sur", "en",
    "el", "los", "las", "del", "y", "de", "con", "una", "se", "es", "por", "su", "para", "al", "lo", "como", "más",
]

_ROUNDS, _SETTLED = 60, 1e-3


def measured(documents: DataFrame) -> DataFrame:
    """Whole-text counts for each row of (doc_id, text); other columns are left out. A null text has no words.

    Words are runs of anything but ASCII white space, ``word_chars`` their
    characters. ``n_dup_lines``: lines with a word that equal an earlier line.
    ``n_repeat_words``: words inside any run of three words that the text has
    twice or more, told apart by 64-bit hashes. ``n_capitals``: runs of two or
    more capital letters. ``n_shouts``: words that end in an exclamation mark.
    ``n_common``: how many of COMMON_WORDS occur.
    """
    text = F.coalesce("text", F.lit(""))
    no_words = F.array().cast("array<string>")
    counted = (
        documents.select("doc_id", F.btrim(text, F.lit(_SPACE)).alias("text"), F.split(text, "\n").alias("lines"))
        .select("doc_id", "text", F.when(F.col("text") == "", no_words).otherwise(F.split("text", "[ \t-\r]+")).alias("words"),
                F.filter("lines", lambda line: F.btrim(line, F.lit(_SPACE)) != "").alias("lines"))
        .select(
            "doc_id",
            F.size("words").alias("n_words"),
            F.length(F.array_join("words", "")).alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).alias("n_symbols"),
            F.regexp_count("text", F.lit(r"\p{Lu}{2,}")).alias("n_capitals"),
            F.regexp_count("text", F.lit(r"!(?=\s|$)")).alias("n_shouts"),
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
            F.size(F.array_intersect("words", F.lit(COMMON_WORDS))).alias("n_common"),
            F.transform("words", lambda word: F.xxhash64(word)).alias("words"),
        )
    )
    return _with_repeated_words(counted)


def _with_repeated_words(counted: DataFrame) -> DataFrame:
    """Replace ``words`` (hashes) by ``n_repeat_words``.

    Runs of three words are sorted by hash, so equal ones stand side by side.
    Texts without equal runs, which most are, need no sorting.
    """
    rest = F.greatest(F.size("words") - 2, F.lit(0))
    pairs = F.zip_with(F.slice("words", 1, rest), F.slice("words", 2, rest), lambda a, b: F.xxhash64(a, b))
    runs = F.zip_with(pairs, F.slice("words", 3, rest), lambda a, b: F.xxhash64(a, b))
    placed = F.sort_array(F.transform("runs", lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
    twice = F.zip_with(
        "placed", F.slice("placed", 2, F.size("placed")),
        lambda a, b: F.when(a["run"] == b["run"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")))
    covered = F.flatten(F.transform(F.array_distinct(F.flatten(twice)), lambda at: F.array(at, at + 1, at + 2)))
    return (
        counted.withColumn("runs", runs)
        .withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed))
        .withColumn("n_repeat_words", F.when(F.col("placed").isNull(), 0).otherwise(F.size(F.array_distinct(covered))))
        .drop("words", "runs", "placed")
    )


def votes() -> dict[str, Column]:
    """The rules' votes on ``measured`` rows: 1 for good, -1 for bad, 0 for none.

    Most rules know one kind of bad text and say nothing of others.
    """
    words = F.col("n_words")

    def bad_above(limit: float, part: str, whole: str, least: int = 1) -> Column:
        return F.when((F.col(whole) >= least) & (F.col(part) > limit * F.col(whole)), -1).otherwise(0)

    return {
        "length": F.when(words >= 100, 1).when(words < 50, -1).otherwise(0),
        "word_length": F.when((words > 0) & ~F.col("word_chars").between(3 * words, 10 * words), -1).otherwise(0),
        "symbols": bad_above(0.02, "n_symbols", "word_chars"),
        "repeats": bad_above(0.2, "n_repeat_words", "n_words"),
        "capitals": bad_above(0.2, "n_capitals", "n_words"),
        "shouts": bad_above(0.1, "n_shouts", "n_words"),
        "same_lines": bad_above(0.3, "n_dup_lines", "n_lines", least=3),
        "common_words": F.when(F.col("n_common") >= 5, 1).when((words >= 20) & (F.col("n_common") <= 2), -1).otherwise(0),
    }


def good_probability(accuracies: list[float], rules: list[str]) -> Column:
    """The probability that a document with the votes in columns ``rules`` is good.

    Without any vote it is one half. It must not follow the share of good
    documents: where bad ones are few, that share would outvote every rule.
    """
    weights = F.lit([math.log(p / (1 - p)) for p in accuracies])
    return 1 / (1 + F.exp(-sum((F.col(rule) * weights[k] for k, rule in enumerate(rules)), F.lit(0.0))))


def agreed_accuracies(voted: DataFrame, rules: list[str]) -> list[float]:
    """How often each rule's votes are right, by expectation-maximisation over all rows of ``voted``.

    It starts from rules that are right four times in five, which tells good
    from bad, and ends when no accuracy moves any more. Five made-up votes of
    that kind stay in each accuracy, so none becomes 1, and a rule that never
    votes keeps the start. No rule counts as worse than chance.
    """
    patterns = materialize(voted.groupBy(rules).count().coalesce(1), "vote-patterns")
    accuracies = [0.8] * len(rules)
    for _ in range(_ROUNDS):
        good = good_probability(accuracies, rules)
        sums = []
        for rule in rules:
            right = F.when(F.col(rule) == 1, good).when(F.col(rule) == -1, 1 - good)
            sums += [F.sum(F.col("count") * F.abs(rule)), F.sum(F.col("count") * right)]
        found = [x or 0 for x in patterns.agg(*sums).first()]
        last, accuracies = accuracies, [max((right + 4) / (cast + 5), 0.5) for cast, right in zip(found[0::2], found[1::2])]
        if max(abs(a - b) for a, b in zip(last, accuracies)) < _SETTLED:
            break
    return accuracies


def judge_quality(documents: DataFrame) -> DataFrame:
    """Every document's measures (see ``measured``), the rules' votes, and ``good``, the probability that it is good.

    ``documents`` has doc_id and text; other columns are left out. Repeated
    rows are judged, and count for the rates, each time. Rules that need words
    abstain on empty texts.
    """
    rules = votes()
    judged = materialize(measured(documents).select("*", *[vote.alias(rule) for rule, vote in rules.items()]), "votes")
    return judged.withColumn("good", good_probability(agreed_accuracies(judged, list(rules)), list(rules)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep: long enough, not half repeated, and more likely good than bad by the rules' votes."""
    judged = judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    failed = (F.col("n_words") < 50) | (2 * F.col("n_repeat_words") > F.col("n_words"))
    counts = [F.col(c).cast("long") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, failed.alias("base_failed"), (~failed & (F.col("good") >= 0.5)).alias("kept"), "good")
