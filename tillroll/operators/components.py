"""Groups of rows that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.sinks import stage_table


def connect(links: DataFrame) -> DataFrame:
    """``id`` and ``group_id``, the lowest id it is connected to, of every linked id.

    ``links`` has the columns ``a`` and ``b``, of any type with an order. Every
    pass takes the lowest group among an id's neighbours and then that group's
    own, so long chains shorten by half. Each pass is stored before the next.
    """
    links = stage_table(links.select("a", "b"), "links")
    edges = stage_table(links.union(links.select("b", "a")).distinct(), "edges")
    groups = stage_table(edges.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("group_id")), "groups")
    while True:
        near = (
            edges.join(groups, edges["b"] == groups["id"])
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("group_id").alias("near"))
        )
        lower = groups.join(near, "id").select("id", F.col("group_id").alias("old"), F.least("group_id", "near").alias("next"))
        parents = groups.select(F.col("id").alias("next"), F.col("group_id").alias("parent"))
        # The least of two values skips NULL, so an id without a parent keeps its own.
        passed = stage_table(
            lower.join(parents, "next", "left").select("id", "old", F.least("next", "parent").alias("group_id")), "groups"
        )
        groups = passed.select("id", "group_id")
        if passed.where("old != group_id").isEmpty():
            return groups
