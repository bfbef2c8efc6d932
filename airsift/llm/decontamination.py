"""Benchmark decontamination: find benchmark passages in documents by Wu-Manber search.

Items and documents are compared as lower-cased words. Every ``window``
consecutive words of an item form one pattern; a shorter item is one pattern
by itself. The search works on blocks of two words. A shift table says for
each block how far the end of the nearest pattern holding it can be; positions
that a shift rules out are skipped. What is left is looked up in buckets by the
hash of the pattern's last block, and compared word by word.

Benchmarks are held in memory by the tasks, in groups of at most
``GROUP_WORDS`` words; each further group is one more pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift.llm.batches import in_small_batches, put_back, set_aside
from airsift.llm.words import ALPHANUMERIC, hashed_words, mix
from airsift.session import materialize

#: Benchmark words that one pass holds in memory.
GROUP_WORDS = 2_000_000

_TABLE_BITS = 18


def _slot(words: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Table slot of each block of two words."""
    return (mix(words * np.uint64(3) + after) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


class PatternTable:
    """Shift table and suffix buckets of patterns that all have ``length`` words.

    Pattern k is the words from place ``first[k]`` on. Patterns that several
    items share are held once; ``owners`` names the items.
    """

    def __init__(self, words: np.ndarray, places: np.ndarray, items: np.ndarray, length: int):
        self.words, self.length = words, length
        known = np.zeros(len(places), dtype=np.uint64)
        for k in range(length):
            known = mix(known * np.uint64(3) + words[places + k])
        order = np.argsort(known, kind="stable")
        new = np.append(True, known[order[1:]] != known[order[:-1]])
        self.first, self.items = places[order[new]], items[order]
        self.bounds = np.append(np.flatnonzero(new), len(order))
        #: Shifts only count words back from a pattern's end, so a one-word pattern is its own block.
        self.shift = np.full(1 << _TABLE_BITS, max(length - 1, 1), dtype=np.int16)
        for back in range(max(length - 2, 0), -1, -1):
            end = self.first + length - 1 - back
            slots = self._slots(words[end]) if length == 1 else _slot(words[end - 1], words[end])
            self.shift[slots] = np.minimum(self.shift[slots], back)
        self.order = np.argsort(slots, kind="stable")
        self.starts = np.searchsorted(slots[self.order], np.arange((1 << _TABLE_BITS) + 1))

    def owners(self, pattern: int) -> list[int]:
        return self.items[self.bounds[pattern] : self.bounds[pattern + 1]].tolist()

    def _slots(self, words: np.ndarray) -> np.ndarray:
        return (mix(words.copy()) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and pattern number of every occurrence in a sequence of words."""
        none = np.zeros(0, dtype=np.int64)
        if len(words) < self.length:
            return none, none
        slots = self._slots(words) if self.length == 1 else _slot(words[:-1], words[1:])
        shifts = self.shift[slots]
        ends = np.flatnonzero(shifts == 0)
        for back in range(1, self.length - 1):
            ends = ends[ends >= back]
            ends = ends[shifts[ends - back] <= back]
        first = ends - (self.length - 2 if self.length > 1 else 0)
        keep = first >= 0
        first, bucket = first[keep], slots[ends[keep]]
        found_at, found = [none], [none]
        size = self.starts[bucket + 1] - self.starts[bucket]
        for k in range(int(size.max(initial=0))):
            have = size > k
            at, pattern = first[have], self.order[self.starts[bucket[have]] + k]
            equal = np.ones(len(at), dtype=bool)
            for j in range(self.length):
                equal &= words[at + j] == self.words[self.first[pattern] + j]
            found_at.append(at[equal])
            found.append(pattern[equal])
        return np.concatenate(found_at), np.concatenate(found)


def pattern_tables(texts: list[str | None], window: int) -> list[PatternTable]:
    """One table for each pattern length found among the items; items are known by their place in the list."""
    chunks = list(hashed_words(pa.array(texts, pa.large_string()), ALPHANUMERIC))
    if not chunks:
        return []
    words = np.concatenate([c.hashes for c in chunks])
    sizes = np.concatenate([np.diff(c.bounds) for c in chunks])
    items = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    lengths = np.minimum(sizes, window)
    rest = np.cumsum(sizes)[items] - np.arange(len(words))  # words from each place to its item's end
    whole = rest >= lengths[items]
    tables = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        places = np.flatnonzero(whole & (lengths[items] == length))
        tables.append(PatternTable(words, places, items[places], length))
    return tables


_held: dict[tuple[str, int], list[PatternTable]] = {}


def _shared_tables(texts: list[str | None], window: int, key: str) -> list[PatternTable]:
    """This process's tables for the items with this key. Spark's workers outlive tasks, and keep the last ones built."""
    if (key, window) not in _held:
        _held.clear()
        _held[key, window] = pattern_tables(texts, window)
    return _held[key, window]


def _search(tables: list[PatternTable], names: list[str], texts: pa.Array) -> Iterator[tuple[int, np.ndarray, list[str]]]:
    """Per text: number of words, the hit words' positions and the items found."""
    for chunk in hashed_words(texts, ALPHANUMERIC):
        words, bounds = chunk.hashes, chunk.bounds
        hit = np.zeros(len(words) + 1, dtype=np.int32)
        items: dict[int, set[int]] = {}
        for table in tables:
            at, pattern = table.occurrences(words)
            text = np.searchsorted(bounds, at, side="right") - 1
            inside = at + table.length <= bounds[text + 1]
            at, pattern, text = at[inside], pattern[inside], text[inside]
            np.add.at(hit, at, 1)
            np.add.at(hit, at + table.length, -1)
            for t, p in set(zip(text.tolist(), pattern.tolist())):
                items.setdefault(t, set()).update(table.owners(p))
        covered = np.cumsum(hit[:-1]) > 0
        for i in range(len(bounds) - 1):
            found = np.flatnonzero(covered[bounds[i] : bounds[i + 1]]) if i in items else covered[:0]
            yield int(bounds[i + 1] - bounds[i]), found, [names[k] for k in items.get(i, ())]


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Add to every document what it shares with the benchmark.

    Added columns: ``n_words``; ``hit_words`` (positions of words inside any
    occurrence of a pattern, ascending); ``items`` (ids of the items with
    occurring patterns, as strings, sorted, each once). Null and empty texts
    have no words and hit nothing; items without words or without an id are
    left out. Repeated documents are judged each by itself; repeated item ids
    count as one item. Columns of these names in ``documents`` are replaced.
    """
    found = documents.drop("n_words", "hit_words", "items").withColumns(
        {
            "n_words": F.lit(0).cast("long"),
            "hit_words": F.array().cast("array<int>"),
            "items": F.array().cast("array<string>"),
        }
    )
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null")
    # A word and the space after it take two characters at least.
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // 2
    groups = total // group_words + 1
    for group in range(groups):
        held = items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        found = _add_group(found, [r.item_id for r in held], [r.text for r in held], window)
        if group + 1 < groups:
            found = materialize(found, "decontamination")
    return found


def _add_group(found: DataFrame, names: list[str], texts: list[str | None], window: int) -> DataFrame:
    shared = found.sparkSession.sparkContext.broadcast((names, texts))
    key = sha256(repr(texts).encode("utf-8", "surrogatepass")).hexdigest()
    columns = found.columns

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, texts = shared.value
        tables = _shared_tables(texts, window, key)
        for batch in batches:
            before = {c: batch.column(columns.index(c)) for c in ("hit_words", "items")}
            n_words, hits, items = [], [], []
            for i, (n, hit, found_items) in enumerate(_search(tables, names, batch.column(columns.index("text")))):
                n_words.append(n)
                if found_items:
                    hits.append(np.union1d(before["hit_words"][i].as_py(), hit).astype(np.int32).tolist())
                    items.append(sorted({*before["items"][i].as_py(), *found_items}))
                else:
                    hits.append(before["hit_words"][i].as_py())
                    items.append(before["items"][i].as_py())
            new = {"n_words": pa.array(n_words, pa.int64()), "hit_words": pa.array(hits, pa.list_(pa.int32())),
                   "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(k)) for k, c in enumerate(columns)], names=columns)

    return in_small_batches(found).mapInArrow(search, found.schema)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_items(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def remove_contaminated(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents that share no window with the benchmark, with their columns."""
    found = find_benchmark_items(set_aside(documents, "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return put_back(found.where(F.size("hit_words") == 0), documents, "text")
