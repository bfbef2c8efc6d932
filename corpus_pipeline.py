"""From raw documents to token files: filter, de-duplicate, decontaminate, mix, encode.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the
last return documents with the columns they came with. ``run`` writes each
stage's result to the shared work folder and hands the next stage what it reads
back, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airsift.llm.decontamination import remove_contaminated
from airsift.llm.mixing import repeat_to_mix
from airsift.llm.similarity import keep_one_per_group
from airsift.llm.token_files import encode_to_files
from airsift.llm.toxicity import remove_toxic
from airsift.session import materialize

STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", keep_one_per_group),
    ("benchmark decontamination", remove_contaminated),
    ("source mix", repeat_to_mix),
    ("token files", encode_to_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
