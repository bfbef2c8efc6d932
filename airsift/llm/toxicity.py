"""Toxicity scores from a linear-chain conditional random field over words.

The model tags every word as toxic or not. Its features are hashes of the word,
of its beginnings and of its neighbours; transitions tie neighbouring tags.
Forward-backward marginals give each word's probability of being toxic, and
with it the offending places. A document's score is a logistic function of how
many toxic words the marginals add up to, and of the most certain one.

Only whole documents carry labels, so words are labelled first: in documents
marked toxic, the words whose form or beginning is far more common there than
in documents marked clean.

Training takes at most ``TRAINING_DOCUMENTS`` labelled documents, chosen by hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airsift.llm.batches import in_small_batches, put_back, set_aside
from airsift.llm.chains import forward_backward, marginals, tag_probabilities, transition_slope
from airsift.llm.words import ALPHANUMERIC, hashed_words

#: Labelled documents that training uses at most.
TRAINING_DOCUMENTS = 3_000

#: Documents with at least this score are toxic.
THRESHOLD = 0.3

_BITS = 18
_FEATURES = 6
_PIECE = 128
#: Bytes of the word beginnings used as features.
_BEGINNINGS = (4, 6, 8)


class Model(NamedTuple):
    """``weights``: by feature kind and hash; ``transitions``: log potential of tag pairs; ``document``: of the document score."""

    weights: np.ndarray
    transitions: np.ndarray
    document: np.ndarray


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _BITS)).astype(np.int32)


def _features(chunk) -> np.ndarray:
    """Table slots of every word's features, one row for each kind; slot -1 stands for no neighbour."""
    own = _slots(chunk.hashes)
    before, after = np.roll(own, 1), np.roll(own, -1)
    full = chunk.bounds[1:] > chunk.bounds[:-1]
    before[chunk.bounds[:-1][full]] = -1
    after[chunk.bounds[1:][full] - 1] = -1
    return np.stack([own, *(_slots(h) for h in chunk.beginnings), before, after])


def _emissions(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log odds of the toxic tag from a word's own features; the last table entry, zero, stands for slot -1."""
    return sum(weights[k][features[k]] for k in range(_FEATURES))


def _document_features(toxic: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Constant, expected number of toxic words, its share of the text and the most certain word, for each text."""
    out = np.zeros((len(bounds) - 1, 4))
    out[:, 0] = 1
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        total = np.add.reduceat(toxic, bounds[full])
        out[full, 1] = np.log1p(total)
        out[full, 2] = np.sqrt(total / np.diff(bounds)[full])
        out[full, 3] = np.maximum.reduceat(toxic, bounds[full])
    return out


def _word_labels(features: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Label words of toxic texts whose form or beginning marks toxic texts.

    A form is a mark if its share of the toxic texts is twelve times its share
    of the clean ones, and if chance would hardly do that (a likelihood ratio
    of e**13 against the share of toxic texts among all).
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    labels = np.zeros(features.shape[1], dtype=bool)
    for row in features[: 1 + len(_BEGINNINGS)]:
        pairs = np.unique(text.astype(np.int64) << _BITS | row)
        slot, marked = pairs & ((1 << _BITS) - 1), toxic[pairs >> _BITS]
        bad, good = (np.bincount(slot[m], minlength=1 << _BITS) for m in (marked, ~marked))
        share, usual = (bad + 1e-9) / (bad + good + 2e-9), np.clip(toxic.sum() / max(len(toxic), 1), 1e-9, 1 - 1e-9)
        surprise = bad * np.log(share / usual) + good * np.log((1 - share) / (1 - usual))
        mark = (surprise >= 13) & (bad / max(toxic.sum(), 1) > 12 * good / max((~toxic).sum(), 1))
        labels |= mark[row]
    return labels & toxic[text]


def train(texts: list[str | None], toxic: list[bool], toxic_share: float, rounds: int = 30) -> Model:
    """Fit tags by gradient ascent on the labels' log-likelihood, then the document score by logistic regression.

    ``toxic_share``: the share of toxic documents to expect, whatever it is in the sample.
    Tags learn from two thirds of the texts, the document score from the rest.
    The chains of long texts are cut every ``_PIECE`` words for training only.
    """
    for_tags = np.arange(len(texts)) % 3 > 0
    marked = np.array(toxic, dtype=bool)
    features, bounds = _read(texts, for_tags)
    weights, transitions = _train_tags(features, bounds, _word_labels(features, bounds, marked[for_tags]), rounds)
    features, bounds = _read(texts, ~for_tags)
    found = _document_features(marginals(_emissions(features, weights), bounds, transitions), bounds)
    return Model(weights.astype(np.float32), transitions, _fit_document(found, marked[~for_tags], toxic_share))


def _read(texts: list[str | None], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word features of the chosen texts, and where each text begins."""
    parts, sizes = [], [np.zeros(1, np.int64)]
    for chunk in hashed_words(pa.array(texts, pa.large_string()).filter(pa.array(chosen)), ALPHANUMERIC, _BEGINNINGS):
        parts.append(_features(chunk))
        sizes.append(np.diff(chunk.bounds))
    features = np.concatenate(parts, axis=1) if parts else np.zeros((_FEATURES, 0), np.int32)
    return features, np.cumsum(np.concatenate(sizes))


def _train_tags(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and transitions that make the word labels likely."""
    labels = labels.astype(float)
    weights, transitions = np.zeros((_FEATURES, (1 << _BITS) + 1)), np.zeros((2, 2))
    squares, t_squares = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    pieces = np.union1d(bounds, np.arange(0, bounds[-1], _PIECE))
    for _ in range(rounds if len(labels) else 0):
        odds, forward, backward = forward_backward(_emissions(features, weights), pieces, transitions)
        error = labels - tag_probabilities(forward, backward)
        for k in range(_FEATURES):
            slope = np.bincount(features[k] % ((1 << _BITS) + 1), error, (1 << _BITS) + 1) - 0.01 * weights[k]
            slope[-1] = 0
            squares[k] += slope**2
            weights[k] += 0.5 * slope / np.sqrt(squares[k])
        slope = transition_slope(labels, odds, forward, backward, pieces, transitions) - 0.001 * transitions
        t_squares += slope**2
        transitions += 0.1 * slope / np.sqrt(t_squares)
    return weights, transitions


def _fit_document(found: np.ndarray, marked: np.ndarray, toxic_share: float) -> np.ndarray:
    """Logistic regression on the documents' features, weighted to the expected share of toxic ones."""
    document = np.zeros(found.shape[1])
    sampled = np.clip(marked.mean() if len(marked) else 0.5, 1e-6, 1 - 1e-6)
    toxic_share = np.clip(toxic_share, 1e-6, 1 - 1e-6)
    weight = np.where(marked, toxic_share / sampled, (1 - toxic_share) / (1 - sampled))
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(found @ document, -30, 30)))
        slope = found.T @ (weight * (marked - p)) - 0.01 * document
        curve = (found * (weight * p * (1 - p))[:, None]).T @ found + 0.01 * np.eye(len(document))
        document += np.linalg.solve(curve, slope)
    return document


def score_toxicity(documents: DataFrame, model: Model, span_probability: float = 0.5) -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_words`` (positions of words tagged toxic, from 0) to every document.

    Null and empty texts score what the model gives a text without toxic
    words. Repeated rows score alike. Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("score", "toxic_words")
    names = kept.columns
    at = names.index("text")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, transitions, document = shared.value
        for batch in batches:
            emissions, sizes = [np.zeros(0, np.float32)], [np.zeros(1, np.int64)]
            for chunk in hashed_words(batch.column(at), ALPHANUMERIC, _BEGINNINGS):
                emissions.append(_emissions(_features(chunk), weights))
                sizes.append(np.diff(chunk.bounds))
            bounds = np.cumsum(np.concatenate(sizes))
            toxic = marginals(np.concatenate(emissions), bounds, transitions)
            scores = 1 / (1 + np.exp(-np.clip(_document_features(toxic, bounds) @ document, -30, 30)))
            tagged = np.flatnonzero(toxic >= span_probability)
            cuts = np.searchsorted(tagged, bounds)
            inside = tagged - np.repeat(bounds[:-1], np.diff(cuts))
            spans = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(inside, pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), spans], names=[*names, "score", "toxic_words"])

    new = StructType.fromDDL("score double, toxic_words array<int>")
    return in_small_batches(kept).mapInArrow(score, StructType([*kept.schema, *new]))


def _held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the ids, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on_labels(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """Train on labelled documents that aren't held out: as many toxic as clean ones, ``most`` together at most."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~_held_out()).select("doc_id", F.col("toxic").alias("label"))
    halves = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2) for k in (0, 1)]
    chosen = F.broadcast(halves[0].union(halves[1]))
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "label").collect()
    rows.sort(key=lambda r: (r.label, r.doc_id, r.text or ""))
    share = known.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    return train([r.text for r in rows], [r.label == 1 for r in rows], share)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, from a model trained on the labels outside the held-out quarter."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train_on_labels(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(documents, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "toxic_words"
    )


def remove_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents that score below the threshold, with their columns."""
    model = train_on_labels(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_toxicity(set_aside(documents, "text"), model)
    return put_back(scored.where(F.col("score") < THRESHOLD), documents, "text")
