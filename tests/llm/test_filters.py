"""Toxicity, near duplicates and benchmark decontamination on small made-up texts."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from airsift.llm import chains, decontamination, toxicity
from airsift.llm.words import SPACED, hashed_words

ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (4, "one"), (None, "no id here"), (6, "w " * 30_000)]


def prose(r, n, words=400):
    return " ".join(f"w{r.randrange(words)}" for _ in range(n))


def test_word_hashes_tell_words_apart():
    cases = ["a b a", "", None, "Ab\x0bAB  ab ", "é É"]
    found = [w for c in hashed_words(pa.array(cases), SPACED) for w in np.split(c.hashes, c.bounds[1:-1])]
    assert [len(w) for w in found] == [3, 0, 0, 3, 2]
    assert found[0][0] == found[0][2] != found[0][1] and len(set(found[3])) == 1 and found[4][0] != found[4][1]


def brute_groups(rows):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if sets[i] and sets[j] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def brute_hits(text, items, window):
    w = (text or "").lower().split()
    hit, found = set(), set()
    for name, item in items:
        p = (item or "").lower().split()
        n = min(window, len(p))
        for k in range(len(p) - n + 1 if n else 0):
            for at in range(len(w) - n + 1):
                if w[at : at + n] == p[k : k + n]:
                    hit.update(range(at, at + n))
                    found.add(str(name))
    return len(w), sorted(hit), sorted(found)


@pytest.mark.parametrize("window,group_words", [(10, 10**6), (3, 10**6), (4, 20)])
def test_benchmark_search_equals_direct_comparison(spark, texts, window, group_words):
    r = random.Random(window)
    items = [(k, prose(r, n, 6)) for k, n in enumerate((1, 2, 3, 5, 12, 30))] + [(50, None), (51, ""), (1, "w1 w2 w3 w4")]
    rows = [(k, prose(r, r.randrange(60), 6)) for k in range(40)] + [(97, None), (98, ""), (99, items[5][1])]
    benchmark = spark.createDataFrame([*items, (None, "w1 w2")], "item_id long, text string")
    got = decontamination.find_benchmark_items(texts(rows), benchmark, window, group_words).collect()
    assert {g.doc_id: (g.n_words, g.hit_words, g.items) for g in got} == {i: brute_hits(t, items, window) for i, t in rows}


def test_benchmark_search_of_odd_rows(spark, texts):
    empty = spark.createDataFrame([], "item_id long, text string")
    got = decontamination.find_benchmark_items(texts(ODD), empty).collect()
    assert len(got) == len(ODD) and not any(g.hit_words for g in got) and got[0].score == 7


def test_marginals_and_best_tags_equal_enumeration():
    r = np.random.default_rng(5)
    transitions, bounds = r.normal(size=(2, 2)), np.array([0, 1, 1, 6])
    emissions = r.normal(size=6)
    got = chains.marginals(emissions, bounds, transitions)
    for a, b in zip(bounds[:-1], bounds[1:]):
        tags = [[x >> k & 1 for k in range(b - a)] for x in range(2 ** (b - a))]
        score = np.array([emissions[a:b] @ t + sum(transitions[x, y] for x, y in zip(t, t[1:])) for t in tags])
        p = np.exp(score) / np.exp(score).sum()
        assert np.allclose(got[a:b], p @ np.array(tags).reshape(len(tags), -1))
        assert chains.best_tags(emissions[a:b].tolist(), transitions) == tags[int(score.argmax())]


def test_toxic_texts_are_found_with_their_words(spark, texts):
    r = random.Random(1)

    def made(k):  # made-up insults for the test
        words = prose(r, 60).split()
        if k % 4 == 0:
            for _ in range(3):
                words[r.randrange(60)] = r.choice(("foulword", "badword", "vileword"))
        return " ".join(words)

    rows = [(k, made(k)) for k in range(600)]
    model = toxicity.train([t for _, t in rows[:400]], [k % 4 == 0 for k, _ in rows[:400]], 0.25)
    got = toxicity.score_toxicity(texts(rows[400:] + ODD), model).collect()
    right = [(g.score >= 0.3) == (g.doc_id % 4 == 0) for g in got[:200]]
    assert sum(right) >= 195
    assert all(g.text.split()[k].endswith("word") for g in got[:200] if g.doc_id % 4 == 0 for k in g.toxic_words)
    assert all(0 <= g.score <= 1 for g in got) and len(got) == 200 + len(ODD)
    untrained = toxicity.train([], [], 0.0)
    assert toxicity.score_toxicity(texts([]), untrained).count() == 0
