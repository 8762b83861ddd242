"""Equal shards from a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring of hash cells, and a row
belongs to the first node clockwise from its own cell. A shard accepts rows
only up to its quota; the rows of an arc that its shard cannot take continue
clockwise to the next shard with room. Quotas differ by one row at most, so
the balance is exact, while most rows keep the shard their hash gives them
when the number of shards or rows changes.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The ring is divided into 2 ** 16 cells. Tables with a row per cell have a
#: constant size, whatever the number of documents.
CELL_BITS = 16


def ring_cell(hashed: Column) -> Column:
    """The ring cell of a 64-bit hash."""
    return F.shiftrightunsigned(hashed, 64 - CELL_BITS)


def ring_arcs(spark: SparkSession, n_shards: int, virtual_nodes: int) -> DataFrame:
    """Every cell with the arc (cell of the next node clockwise) and its shard.

    A node's place depends on its shard and its number there, so one more shard
    adds nodes and leaves the others where they are.
    """
    shard, number = (F.col("id") % n_shards).cast("int"), F.floor(F.col("id") / n_shards)
    nodes = (
        spark.range(n_shards * virtual_nodes)
        .select(ring_cell(F.xxhash64(F.lit("node"), shard, number)).alias("cell"), shard.alias("owner"))
        .groupBy("cell")
        .agg(F.min("owner").alias("owner"))
    )
    node = F.when(F.col("owner").isNotNull(), F.struct(F.col("cell").alias("arc"), "owner"))
    clockwise = Window.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, 0)
    around = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        spark.range(1 << CELL_BITS)
        .withColumnRenamed("id", "cell")
        .join(nodes, "cell", "left")
        .withColumn("node", node)
        .select(
            "cell",
            F.coalesce(
                F.last("node", ignorenulls=True).over(clockwise),
                F.first("node", ignorenulls=True).over(around),
            ).alias("next_node"),
        )
        .select("cell", "next_node.*")
    )


def fill_shards(arcs: list[tuple[int, int, int]], n_shards: int) -> list[dict]:
    """Fill the shards arc by arc; overflow moves on clockwise.

    ``arcs`` holds (arc, owner, rows) in ring order, one per virtual node.
    Returns runs of ranks within an arc: rows ``first_rank`` up to
    ``end_rank`` go to ``shard``, from ``first_slot`` on.
    """
    total = sum(rows for _, _, rows in arcs)
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    used = [0] * n_shards
    runs = []
    for i, (arc, _, rows) in enumerate(arcs):
        rank, step = 0, 0
        while rank < rows:
            shard = arcs[(i + step) % len(arcs)][1] if step < len(arcs) else room.index(max(room))
            taken = min(rows - rank, room[shard])
            if taken:
                runs.append(
                    {"run_arc": arc, "first_rank": rank, "end_rank": rank + taken, "shard": shard, "first_slot": used[shard]}
                )
                rank, room[shard], used[shard] = rank + taken, room[shard] - taken, used[shard] + taken
            step += 1
    return runs


def assign_shards(rows: DataFrame, key: str, n_shards: int, virtual_nodes: int = 128) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (its place there).

    Shards hold equally many rows, or one more; slots run from 0 without
    gaps. Rows are placed by the hash of ``key``; rows that share it (NULLs
    too) lie side by side on the ring and may be split over shards. An empty
    table stays empty. Only the count of rows per virtual node is gathered on
    the driver. Existing columns named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    others = [F.col(f"`{c}`") for c in rows.columns]
    hashed = F.xxhash64(F.col(key))
    per_cell = rows.select(ring_cell(hashed).alias("cell")).groupBy("cell").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("arc").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        ring_arcs(spark, n_shards, virtual_nodes)
        .join(per_cell, "cell", "left")
        .fillna(0, ["rows"])
        .withColumn("rows_before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    )
    arcs = [tuple(r) for r in cells.groupBy("arc", "owner").agg(F.sum("rows")).orderBy("arc").collect()]
    runs = spark.range(1).select(
        F.inline(
            F.from_json(
                F.lit(json.dumps(fill_shards(arcs, n_shards))),
                "array<struct<run_arc:bigint,first_rank:bigint,end_rank:bigint,shard:int,first_slot:bigint>>",
            )
        )
    )
    in_cell = Window.partitionBy(F.col("_place.cell")).orderBy(F.col("_place.hashed"), *others)
    ranked = (
        rows.withColumn("_place", F.struct(ring_cell(hashed).alias("cell"), hashed.alias("hashed")))
        .withColumn("_rank", F.row_number().over(in_cell) - 1)
        .select(F.struct(*others).alias("row"), F.col("_place.cell").alias("cell"), "_rank")
    )
    rank = F.col("_rank") + F.col("rows_before")
    return (
        ranked.join(cells.select("cell", "arc", "rows_before"), "cell")
        .select("row", "arc", rank.alias("rank"))
        .join(
            F.broadcast(runs),  # at most one run per virtual node and shard
            (F.col("arc") == F.col("run_arc")) & F.col("rank").between(F.col("first_rank"), F.col("end_rank") - 1),
        )
        .select("row.*", "shard", (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot"))
    )


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Put every document into one of ``n_shards`` shards of equal row count.

    A NULL text has size 1 and the checksum of an empty text. ``law`` names
    what is balanced; ``grown_shard`` is NULL, as a shard depends on all rows
    and not on the document's id alone.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    digests = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(digests, "doc_id", n_shards).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
