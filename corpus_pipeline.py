"""Turn raw documents into the layout of training sequences.

The stages run in order; each works on what its predecessor kept, which is
stored as Parquet in between:

1. drop documents that the quality classifier finds bad,
2. keep one document of each class of near-duplicates,
3. mask personal data,
4. repeat or leave out documents to meet the weights of their sources,
5. pack the tokenized documents into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.mixing import mixing_stage
from tillroll.llm.near_duplicates import near_duplicates_stage
from tillroll.llm.packing import packing_stage
from tillroll.llm.private_data import masking_stage
from tillroll.llm.quality import quality_stage
from tillroll.sources.sinks import stage_table

STAGES = [
    ("quality", quality_stage),
    ("near-duplicates", near_duplicates_stage),
    ("private data", masking_stage),
    ("mixing", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir``."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
