"""Counts against plain Python, accuracies against known ones, and verdicts on made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from airsift.llm import quality

SPACE = " \t\n\x0b\f\r"


def words_of(text):
    for c in SPACE:
        text = (text or "").replace(c, " ")
    return [w for w in text.split(" ") if w]


def counts(text):
    words, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
    runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    repeated = {k + n for k, run in enumerate(runs) if runs.count(run) > 1 for n in range(3)}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_python(spark, texts):
    r = random.Random(2)
    rows = [(k, "".join(r.choice(["a", "b", "cé", "#", " ", " ", "\n", "\n\n", "\t", "\x0b", "\xa0", "😀"]) for _ in range(r.randrange(80)))) for k in range(200)]
    rows += [(300, None), (301, ""), (302, " \n "), (303, "a b c a b c"), (303, "a a a a"), (None, "x\nx\n x"), (304, "w " * 30_000)]
    got = quality.measured(texts(rows)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    expected = [(i, *(counts(t) if i != 304 else (30_000, 30_000, 0, 0, 30_000))) for i, t in rows]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_accuracies_of_made_up_voters_are_found(spark):
    r = random.Random(7)
    right = [0.95, 0.9, 0.8, 0.7, 0.6]

    def row():
        truth = r.choice([1, -1])
        return (truth, *[0 if r.random() < 0.2 else truth if r.random() < p else -truth for p in right])

    rules = [f"rule{k}" for k in range(5)]
    voted = spark.createDataFrame([row() for _ in range(6000)], ["truth", *rules])
    found = quality.agreed_accuracies(voted, rules)
    assert found == pytest.approx(right, abs=0.04)
    sure = voted.withColumn("good", quality.good_probability(found, rules) > 0.5)
    assert sure.where(F.col("good") == (F.col("truth") == 1)).count() > 5400


def test_bad_texts_are_told_from_good_ones(spark, texts):
    r = random.Random(5)
    names = [f"{a}{b}{c}" for a in "bdfg" for b in "aeio" for c in ("nt", "st", "rm")]

    def prose(k):
        made = [r.choice(quality.COMMON_WORDS if r.random() < 0.4 else names) for _ in range(160)]
        if k % 10 == 0:
            made = [w + "%%" for w in made]
        elif k % 10 == 1:
            made = [w.upper() + "!!" for w in made]
        return " ".join(made)

    rows = [(k, prose(k)) for k in range(300)] + [(900, None), (901, ""), (902, "!")]
    good = {x.doc_id: x.good for x in quality.judge_quality(texts(rows)).collect()}
    assert all((good[k] >= 0.5) == (k % 10 > 1) for k in range(300))
    assert len(good) == 303 and all(0 <= p <= 1 for p in good.values())
    assert quality.judge_quality(texts([])).count() == 0
