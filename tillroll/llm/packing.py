"""Pack tokenized documents into sequences of one length.

Documents are cut into pieces no longer than a sequence. Only the histogram
of piece lengths is packed: the longest lengths are placed first, always
into the shortest packs that have room, and whole runs of equal packs are
handled at once. The runs are then joined back to the pieces by their rank
among the pieces of equal length.
"""

from __future__ import annotations

import heapq
import json
import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tokens import default_tokenizer, encoded_documents
from tillroll.sources.sinks import stage_table

#: Pieces of one length are ranked in groups of about this many.
RANK_GROUP = 20_000


def cut_pieces(docs: DataFrame, sequence_length: int, tokenizer_file: str, end_id: int) -> DataFrame:
    """One row per piece: ``start`` and ``length`` in its document's tokens.

    Every document gets ``end_id`` after its last token, so NULL and empty
    texts have one token. Pieces are as long as a sequence but for the last.
    """

    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, ids in encoded_documents([batch], tokenizer_file, end_id):
                for at in range(0, len(ids), 4 * sequence_length):
                    piece = ids[at : at + 4 * sequence_length]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        cut, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    )


def pack_histogram(counts: dict[int, int], sequence_length: int) -> list[dict]:
    """Places for all pieces, given how many there are of each length.

    Returns runs: pieces of ``run_length`` with ranks ``first_rank`` up to
    ``end_rank`` go one each to the sequences from ``first_sequence`` on, at
    ``offset``. The packs are (tokens used, first sequence, number of packs).
    """
    packs: list[tuple[int, int, int]] = []
    runs, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, count = 0, counts[length]
        while rank < count:
            if packs and packs[0][0] + length <= sequence_length:
                used, first, same = heapq.heappop(packs)
            else:
                # As many new packs as these pieces fill when packed alone.
                used, first, same = 0, sequences, -(-(count - rank) // (sequence_length // length))
                sequences += same
            taken = min(same, count - rank)
            runs.append(
                {"run_length": length, "first_rank": rank, "end_rank": rank + taken, "first_sequence": first, "offset": used}
            )
            if used + length < sequence_length:
                heapq.heappush(packs, (used + length, first, taken))
            if taken < same:
                heapq.heappush(packs, (used, first + taken, same - taken))
            rank += taken
    return runs


def pack(pieces: DataFrame, sequence_length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row by its ``length``.

    Lengths lie between 1 and ``sequence_length``. Sequences are filled from
    offset 0 without gaps; what is left of them is padding. The driver sees
    one count per length. Equal rows get places of their own. ``pieces`` is
    read three times and should be stored.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    groups = 1 + max(counts.values(), default=0) // RANK_GROUP
    runs = spark.range(1).select(
        F.inline(
            F.from_json(
                F.lit(json.dumps(pack_histogram(counts, sequence_length))),
                "array<struct<run_length:bigint,first_rank:bigint,end_rank:bigint,first_sequence:bigint,offset:bigint>>",
            )
        )
    )
    columns = pieces.columns
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        grouped.groupBy("length", "_group")
        .agg(F.count("*").alias("rows"))
        .select("length", "_group", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_before"))
    )
    in_group = Window.partitionBy("length", "_group").orderBy("doc_id", "start")
    ranked = (
        grouped.withColumn("_rank", F.row_number().over(in_group) - 1)
        .join(offsets, ["length", "_group"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    )
    return ranked.join(
        F.broadcast(runs),  # a few runs per length
        (F.col("length") == F.col("run_length")) & F.col("_rank").between(F.col("first_rank"), F.col("end_rank") - 1),
    ).select(
        *columns, (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"), "offset"
    )


def pack_texts(
    docs: DataFrame, sequence_length: int = 2048, tokenizer_file: str | None = None, end_id: int = 1
) -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece."""
    pieces = cut_pieces(docs, sequence_length, tokenizer_file or default_tokenizer(), end_id)
    return pack(stage_table(pieces, "pieces"), sequence_length)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    return pack_texts(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))


def packing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: the layout of the training sequences."""
    return pack_texts(docs)
