"""Nearest vectors by inner product, with an adaptive scan of dimensions.

One extra dimension turns the largest inner product into the smallest
distance. Vectors are rotated at random and put into lists around centres.
A query visits its nearest lists, and there reads the candidates' rotated
coordinates in blocks: after each block a test on the partial distance gives
up those that are almost surely farther than the nearest found so far. What
is left is scored exactly on the original vectors.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.sinks import stage_table

#: Vectors that the centres are fitted on, at most; all vectors are indexed.
SAMPLE_ROWS = 10_000

#: Coordinates read between two tests, and how many standard errors of a
#: partial distance a candidate may lie too far out before it is given up.
BLOCK = 32
TOLERANCE = 1.5

#: Largest number of candidates, and of queries, that meet in one group.
GROUP_CANDIDATES, GROUP_QUERIES = 4_000, 1_000


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (array<double>) of the rows that take part.

    NULL ids, NULL, empty and zero vectors and those with a NULL or
    non-finite component are left out.
    """
    vector = F.col("vector")
    wrong = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (
        table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
        .filter(F.col("vec_id").isNotNull() & vector.isNotNull())
        .filter(~F.coalesce(F.exists(vector, wrong), F.lit(False)) & F.exists(vector, lambda x: x != 0))
    )


class Rotation:
    """The extra dimension and a random rotation, alike in every task."""

    def __init__(self, dimensions: int, longest: float):
        self._longest = longest
        self._turn = np.linalg.qr(np.random.default_rng(11).normal(size=(dimensions + 1, dimensions + 1)))[0]

    def candidates(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self._longest**2 - (x * x).sum(axis=1), 0))
        return np.column_stack([x, rest]) @ self._turn

    def queries(self, x: np.ndarray) -> np.ndarray:
        """Queries at the length of the longest vector; their ranking is the same."""
        x = x * (self._longest / np.sqrt((x * x).sum(axis=1)))[:, None]
        return np.column_stack([x, np.zeros(len(x))]) @ self._turn


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)


def fit_centres(vectors: np.ndarray, count: int, passes: int = 8) -> np.ndarray:
    """Centres of ``count`` lists by k-means on a sample."""
    centres = vectors[np.random.default_rng(5).permutation(len(vectors))[:count]]
    for _ in range(passes):
        near = _distances(vectors, centres).argmin(axis=1)
        filled = np.unique(near)
        centres = np.stack([vectors[near == c].mean(axis=0) for c in filled])
    return centres


def scan(queries: np.ndarray, candidates: np.ndarray, keep: int) -> list[np.ndarray]:
    """Candidates of each query that survive the adaptive scan.

    The bound is the ``keep``-th least distance among those that look nearest
    after the first block. A partial distance over m of d coordinates, scaled
    by d / m, has a relative error of about sqrt(2 / m) under a random rotation.
    """
    queries, candidates = queries.astype("float32"), candidates.astype("float32")
    size, looked = candidates.shape[1], 8 * keep
    part = _distances(queries[:, :BLOCK], candidates[:, :BLOCK])
    found = []
    for query, near in zip(queries, part):
        if len(near) <= looked:
            found.append(np.arange(len(near)))
            continue
        best = np.argpartition(near, looked - 1)[:looked]
        bound = np.partition(((candidates[best] - query) ** 2).sum(axis=1), keep - 1)[keep - 1] * 1.0001 + 1e-6
        left, at = np.arange(len(near)), min(BLOCK, size)
        while True:
            slack = 1 + TOLERANCE * np.sqrt(2 / at * (1 - at / size))
            close = near <= bound * slack * at / size
            left, near = left[close], near[close]
            if at >= size:
                break
            end = min(at + BLOCK, size)
            near = near + ((candidates[left, at:end] - query[at:end]) ** 2).sum(axis=1)
            at = end
        found.append(left)
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, probes: float = 0.9) -> DataFrame:
    """The ``k`` nearest vectors of each query, by inner product.

    Both tables have ``vec_id`` and ``vector``; a query is no neighbour of
    itself. There are about as many lists as the square root of the number
    of vectors over 4, and a query visits the share ``probes`` of them, at
    least eight. Large lists are dealt out to several groups, so many equal vectors don't
    meet in one task. Ties go to the smaller ``vec_id``. Tables without
    usable vectors give no rows.
    """
    spark = vectors.sparkSession
    result = "query_id bigint, vec_id bigint, score double"
    vectors = stage_table(vectors, "vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    count, longest, dimensions = vectors.agg(F.count("*"), F.max(length), F.max(F.size("vector"))).first()
    if not count:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rotation = Rotation(dimensions, longest)
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toPandas()
    lists = max(1, int(count**0.5 / 4))
    centres = fit_centres(rotation.candidates(np.stack(sample["vector"])), lists)
    visits = min(len(centres), max(8, int(probes * len(centres))))

    @F.pandas_udf("int")
    def own_list(vector: pd.Series) -> pd.Series:
        return pd.Series(_distances(rotation.candidates(np.stack(vector)), centres).argmin(axis=1))

    @F.pandas_udf("array<int>")
    def near_lists(vector: pd.Series) -> pd.Series:
        away = _distances(rotation.queries(np.stack(vector)), centres)
        return pd.Series(list(np.argsort(away, axis=1)[:, :visits]))

    listed = stage_table(vectors.withColumn("list", own_list("vector")), "vector-lists")
    asked = queries.select("vec_id", "vector", F.explode(near_lists("vector")).alias("list"))
    asked = stage_table(asked, "vector-queries")
    parts = listed.groupBy("list").agg(F.ceil(F.count("*") / GROUP_CANDIDATES).alias("parts"))
    slices = asked.groupBy("list").agg(F.ceil(F.count("*") / GROUP_QUERIES).alias("slices"))
    groups = F.broadcast(parts.join(slices, "list"))  # a row per list
    deal = lambda rows, n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), (F.col(n) - 1).cast("int")))
    candidates = listed.join(groups, "list").withColumn("part", deal(listed, "parts")).withColumn("slice", every("slices"))
    asked = asked.join(groups, "list").withColumn("slice", deal(asked, "slices")).withColumn("part", every("parts"))

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or there.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        there = there.sort_values("vec_id")
        x, q, ids = np.stack(there["vector"]), np.stack(asked["vector"]), there["vec_id"].to_numpy()
        found = []
        for query_id, query, left in zip(asked["vec_id"], q, scan(rotation.queries(q), rotation.candidates(x), k + 1)):
            left = left[ids[left] != query_id]
            score = (x[left] * query).sum(axis=1)
            best = np.argsort(-score, kind="stable")[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[left[best]], "score": score[best]}))
        return pd.concat(found)

    keys, columns = ["list", "part", "slice"], ["vec_id", "vector", "list", "part", "slice"]
    found = asked.select(*columns).groupBy(*keys).cogroup(candidates.select(*columns).groupBy(*keys)).applyInPandas(search, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = usable_vectors(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")))
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
