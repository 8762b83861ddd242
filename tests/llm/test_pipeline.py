"""The whole pipeline on a small corpus that the test builds."""

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm.near_duplicates import near_duplicates_stage
from tillroll.llm.private_data import masking_stage
from tillroll.llm.quality import quality_stage

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_stages_take_effect_one_after_another(spark, scratch):
    # Made-up prose, junk and contact data.
    rng = np.random.default_rng(3)
    prose = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))
    clean = [prose(120) for _ in range(60)]
    texts = [*clean, *["buy now " * rng.integers(40, 90) for _ in range(60)], clean[0], clean[1] + " end", clean[2] + " ann@mail.example", None]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(120)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet"))

    kept = quality_stage(spark, docs, scratch)
    assert {r.doc_id for r in kept.collect()} >= set(range(60)) and kept.where("doc_id between 60 and 119").isEmpty()
    single = near_duplicates_stage(spark, kept, scratch)
    assert {r.doc_id for r in single.collect()} & {0, 1, 2, 120, 121, 122} == {0, 1, 2}
    masked = masking_stage(spark, docs.where("doc_id = 122"), scratch)
    assert "ann@mail.example" not in masked.first().text and masked.first().text.startswith(clean[2])
    assert kept.columns == single.columns == masked.columns == docs.columns

    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} <= {r.doc_id for r in single.collect()}
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 2048
