"""Token ids of documents as Parquet files that allow selective reads.

One row holds one document: its id, its token ids as a list column, their
number, and where they start in the file's stream of ids. Rows are in ascending
order of doc_id, within and across files. The ids are dictionary-encoded (a
vocabulary fits one dictionary page), the other columns delta-encoded. Row
groups and pages are small and pages are indexed, so a reader can fetch a few
documents, or only counts and offsets, without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airsift.llm.batches import in_small_batches
from airsift.llm.graphs import broadcast_if_small
from airsift.llm.tokenizing import read_tokenizer, shared_encoder
from airsift.session import new_output_dir

#: Appended to every document.
END_ID = 1

FORMAT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.enable.dictionary#offset": "false",
}

def write_tokens(documents: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode ``documents`` (doc_id, text) and write them to the new folder ``path``.

    ``tokenizer`` is a file of the tokenizers library, word_bpe_49k.json in
    TOKENIZER_DIR by default. Null texts are empty ones and hold the end id
    alone. Repeated ids are written each time they occur, next to each other.
    """
    content = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer, "word_bpe_49k.json"))
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(content.value)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, bounds = encoder.encode(batch.column(1))
            ids, bounds = np.insert(ids, bounds[1:], END_ID), bounds + np.arange(len(bounds))
            sizes = np.diff(bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)), pa.array(sizes),
                 pa.array(np.full(len(sizes), part, np.int32)), pa.array(start + bounds[:-1])],
                names=["doc_id", "tokens", "n_tokens", "part", "offset"],
            )
            start += int(bounds[-1])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    tokens = in_small_batches(ordered).mapInArrow(encode, f"doc_id {id_type}, tokens array<int>, n_tokens long, part int, offset long")
    tokens.write.options(**FORMAT).parquet(path)


def token_starts(files: DataFrame) -> DataFrame:
    """Add to written documents ``start``, the number of ids of all documents before; reads no token ids for it."""
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    return files.join(broadcast_if_small(parts.select("part", before.alias("before"))), "part").withColumn(
        "start", F.col("before") + F.col("offset")).drop("before")


def _checksums(files: DataFrame) -> DataFrame:
    """Replace the token ids by the CRC-32 of their little-endian 32-bit form."""
    names = files.columns
    at = names.index("tokens")

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(at)
            bounds = lists.offsets.to_numpy().tolist()
            ids = memoryview(lists.values.to_numpy().astype("<u4")).cast("B")
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(bounds[:-1], bounds[1:])]
            columns = [pa.array(sums, pa.int64()) if k == at else c for k, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names[:at], "ids_crc32", *names[at + 1 :]])

    fields = ", ".join("ids_crc32 long" if f.name == "tokens" else f"{f.name} {f.dataType.simpleString()}" for f in files.schema)
    return files.mapInArrow(digest, fields)


def encode_to_files(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' token ids and return, from the files, each document's place, length and checksum."""
    path = new_output_dir(spark, "tokens")
    write_tokens(documents, path)
    files = spark.read.parquet(path)
    return _checksums(token_starts(files)).select("doc_id", "start", "n_tokens", "ids_crc32")


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token files; its place, length and checksum as read back."""
    return encode_to_files(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir)
