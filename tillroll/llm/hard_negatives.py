"""Find hard negatives: rows of another label that score nearly as high as a positive.

An anchor's positives are the best-scoring rows of its own label. Each opens a
window of scores, from a share of its own score up to all of it, and the best
rows of other labels in that window are its negatives.

Anchors are compared with all rows in blocks. Every batch of rows keeps only
what could be among an anchor's first positives, and then among the first
negatives of its windows. What is left is sorted by anchor, falling score and
id in one shuffle, and a single pass over that stream opens the windows and
gives out negatives, so no anchor's rows are held together.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.sinks import stage_table

#: Anchors that are compared with all rows in one pass.
BLOCK_ANCHORS = 1_000

_MINED = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def whole_number_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, its components as floor(scale * x).

    Whole numbers make scores exact, so ties are true ties on every machine.
    Rows with a NULL id, label or vector, or a NULL or non-finite component,
    are left out.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("bigint"),
        F.col("label").cast("bigint"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"),
    )


def _matrix(vectors, width: int) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, as floats where those are exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


def first_places(scores: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest allowed scores; of ties the first."""
    at = np.flatnonzero(allowed)
    if len(at) > count:
        own = scores[at]
        bar = np.partition(own, len(own) - count)[len(own) - count]
        above = at[own > bar]
        at = np.concatenate([above, at[own == bar][: count - len(above)]])
    return at


def _compare(vectors: DataFrame, anchors: pd.DataFrame, width: int, choose) -> DataFrame:
    """Rows that ``choose`` takes for each anchor, batch by batch.

    ``choose`` gets an anchor's row, the scores and whether labels and ids are
    the anchor's, and returns places in the batch.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((anchors, _matrix(anchors["vector"], width)))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors, matrix = shared.value
        for rows in batches:
            rows = rows.sort_values("vec_id")
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            scores = inner_products(matrix, _matrix(rows["vector"], width))
            found = [choose(a, s, labels == a.label, ids == a.vec_id) for a, s in zip(anchors.itertuples(), scores)]
            yield pd.DataFrame(
                {
                    "anchor_id": np.repeat(anchors["vec_id"].to_numpy(), [len(f) for f in found]),
                    "vec_id": np.concatenate([ids[f] for f in found]),
                    "score": np.concatenate([s[f] for s, f in zip(scores, found)]),
                }
            )

    return vectors.mapInPandas(compare, "anchor_id bigint, vec_id bigint, score bigint")


def _mine_block(vectors: DataFrame, anchors: pd.DataFrame, width: int, positives: int, negatives: int, least: int) -> DataFrame:
    """Positives of a block of anchors and all rows that may be their negatives."""
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    same = _compare(vectors, anchors, width, lambda a, s, label, own: first_places(s, label & ~own, positives))
    same = stage_table(
        same.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") <= positives).drop("_rank"), "positives"
    )
    # At most ``positives`` scores for each anchor of the block.
    windows = same.groupBy("anchor_id").agg(F.collect_set("score").alias("windows")).toPandas()
    anchors = anchors.merge(windows, left_on="vec_id", right_on="anchor_id")

    def choose(anchor, scores, label, own):
        fits = lambda top: ~label & (100 * scores >= least * top) & (scores <= top)
        return np.unique(np.concatenate([first_places(scores, fits(int(top)), negatives) for top in anchor.windows]))

    if anchors.empty:
        return same.withColumn("negative", F.lit(0))
    others = _compare(vectors, anchors, width, choose)
    return same.withColumn("negative", F.lit(0)).union(others.withColumn("negative", F.lit(1)))


def _stream_windows(rows, negatives: int, least: int):
    """Negatives of each positive, from keys sorted by anchor and falling score."""
    current, windows = None, []
    for (anchor, falling, negative, vec_id), _ in rows:
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            windows.append([vec_id, -falling, 0])
            continue
        for window in windows:
            positive_id, top, given = window
            if given < negatives and least * top <= -100 * falling:
                window[2] += 1
                yield anchor, positive_id, window[2], vec_id, top, -falling


def mine_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, least: int = 80) -> DataFrame:
    """The first negatives of each anchor's first positives.

    ``vectors`` comes from :func:`whole_number_vectors`, and ``is_anchor`` is a
    condition on its rows. Higher inner products come first, ties by smaller
    id. A negative scores from ``least`` percent of its positive's score up to
    all of it; below a positive with a negative score there are none. Anchors
    without positives, and positives without negatives, give no rows. Ids are
    taken as unique.
    """
    spark = vectors.sparkSession
    vectors = stage_table(vectors, "vectors")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    anchors = vectors.filter(is_anchor).toLocalIterator()
    found = []
    while block := list(itertools.islice(anchors, BLOCK_ANCHORS)):
        block = pd.DataFrame(block, columns=vectors.columns)
        found.append(stage_table(_mine_block(vectors, block, width, positives, negatives, least), "scored-pairs"))
    if not found:
        return spark.createDataFrame([], _MINED)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    # At one score a positive comes first, so its window is open for the ties.
    keyed = pairs.rdd.map(lambda r: ((r.anchor_id, -r.score, r.negative, r.vec_id), None))
    in_order = keyed.repartitionAndSortWithinPartitions(
        int(spark.conf.get("spark.sql.shuffle.partitions")), lambda key: hash(key[0])
    )
    return spark.createDataFrame(in_order.mapPartitions(lambda rows: _stream_windows(rows, negatives, least)), _MINED)
