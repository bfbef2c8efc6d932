"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections one by one costs more and can give other tokens. Here each
document is encoded once, and its tokens are joined to the sections by their
character spans. A token that crosses a boundary goes to one section by a
stated rule, so a document's counts always add up to its tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airsift.llm.tokenizing import read_tokenizer, shared_encoder

#: How a token that crosses a boundary is allocated.
RULES = ("first", "last", "most")


def allocate(first: np.ndarray, last: np.ndarray, starts: np.ndarray, rule: str = "first") -> np.ndarray:
    """The section of every token, given first and last characters and where sections start (0 first).

    "first" and "last": the section of the token's first or last character.
    "most": the one with most of its characters, the earlier one of equals.
    """
    from_, to = (np.searchsorted(starts, at, side="right") - 1 for at in (first, last))
    if rule == "first":
        return from_
    if rule == "last":
        return to
    out = from_.copy()
    ends = np.append(starts[1:], np.iinfo(np.int64).max)
    for k in np.flatnonzero(from_ != to):
        inside = range(from_[k], to[k] + 1)
        out[k] = max(inside, key=lambda s: (min(last[k] + 1, ends[s]) - max(first[k], starts[s]), -s))
    return out


def section_tokens(documents: DataFrame, boundary: str = r"\n", rule: str = "first", tokenizer: str | None = None) -> DataFrame:
    """(doc_id, section, first_char, n_chars, n_tokens) for every section of every text.

    A new section starts after each match of the regular expression
    ``boundary``; matches belong to the section before. ``tokenizer`` is a file
    of the tokenizers library, word_bpe_49k.json in TOKENIZER_DIR by default.
    Null and empty texts have one section with nothing in it. Repeated rows
    give repeated sections.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    content = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer, "word_bpe_49k.json"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "section", "first_char", "n_chars", "n_tokens"]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, after = shared_encoder(content.value), re.compile(boundary)
        for batch in batches:
            rows, columns = [], [[np.zeros(0, np.int64)] for _ in names[1:]]
            for row, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                starts = np.array([0, *sorted({m.end() for m in after.finditer(text)} - {0, len(text)})])
                _, first, last = encoder.spans(text)
                counts = np.bincount(allocate(first, last, starts, rule), minlength=len(starts))
                rows += [row] * len(starts)
                for column, values in zip(columns, (np.arange(len(starts)), starts, np.diff(np.append(starts, len(text))), counts)):
                    column.append(values)
            arrays = [pa.array(np.concatenate(c), pa.int64()) for c in columns]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *arrays], names=names)

    return documents.select("doc_id", "text").mapInArrow(
        count, f"doc_id {id_type}, section long, first_char long, n_chars long, n_tokens long")


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens in every line of every document."""
    return section_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
