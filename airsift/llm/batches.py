"""How documents travel through operators: in small batches, and with their other columns kept apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts differ in length by orders of magnitude, so batches are bounded by bytes, not by rows alone.
BATCH_BYTES = 2 << 20


def in_small_batches(texts: DataFrame) -> DataFrame:
    """The same rows, which from now on reach Python in small batches; holds for the whole session."""
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return texts


def set_aside(documents: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and all others in one column, where no name can clash with an operator's own."""
    others = [F.col(f"`{c}`") for c in documents.columns if c not in used]
    return documents.select(*used, F.struct(*others, F.lit(0).alias("_")).alias("other_columns"))


def put_back(found: DataFrame, documents: DataFrame, *used: str) -> DataFrame:
    """The rows of ``found``, which came from ``set_aside``, with the columns of ``documents``."""
    return found.select(*[F.col(c) if c in used else F.col("other_columns")[c].alias(c) for c in documents.columns])
