"""Grade documents with an ordinal classifier and keep the good ones.

Grades run from 0 (junk) over 1 (well written but abusive) to 2 (clean). One
weight per hashed text feature is shared by all grades; ordered thresholds
cut the resulting score into grades (a cumulative-link model). That gives an
expected grade and the probability of the top grade for every document.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURE_BITS = 18

#: At most this many labelled documents are used to fit, chosen by a hash.
TRAINING_ROWS = 8_000

#: The share of different words is taken in windows of so many words.
WINDOW_WORDS = 100

#: Documents are kept at this probability of the top grade.
MIN_CLEAN_PROBABILITY = 0.5


def different_share(words: Column) -> Column:
    """Mean share of different words over all windows of a text.

    Over a whole text this share falls with its length, in any prose. The
    last window ends with the text, so all are full in a text that fills one.
    """
    last = F.greatest(F.size(words) - WINDOW_WORDS, F.lit(0))
    starts = F.sequence(F.lit(0), F.ceil(F.size(words) / WINDOW_WORDS).cast("int") - 1)
    windows = F.transform(starts, lambda i: F.slice(words, F.least(i * WINDOW_WORDS, last) + 1, WINDOW_WORDS))
    different = F.aggregate(windows, F.lit(0), lambda n, w: n + F.size(F.array_distinct(w)))
    return different / (F.size(starts) * F.least(F.size(words), F.lit(WINDOW_WORDS)))


def add_features(docs: DataFrame) -> DataFrame:
    """Add ``features``: the distinct hashed features of the whole text.

    Each word gives its first four and six characters in lower case and its
    last two. Two more features tell, in tenths, which share of the words
    repeats the word before and which share is different words nearby.
    """
    words = F.split(F.coalesce(F.col("text"), F.lit("")), r"\s+")
    bucket = lambda kind, value: F.shiftrightunsigned(F.hash(F.lit(kind), value), 32 - FEATURE_BITS)
    word = F.col("_words")
    stems = F.transform(word, lambda w: bucket("stem", F.lower(F.substring(w, 1, 4))))
    heads = F.transform(word, lambda w: bucket("head", F.lower(F.substring(w, 1, 6))))
    tails = F.transform(word, lambda w: bucket("tail", F.substring(w, -2, 2)))
    pairs = F.zip_with(word, F.slice(word, 2, F.size(word)), lambda a, b: (a == b).cast("int"))
    again = F.size(F.filter(pairs, lambda same: same == 1))
    tenths = lambda share: F.floor(10 * share).cast("string")
    shares = F.array(bucket("again", tenths(again / F.size(word))), bucket("different", tenths(different_share(word))))
    return (
        docs.withColumn("_words", words)
        .withColumn("features", F.array_distinct(F.concat(stems, heads, tails, shares)))
        .drop("_words")
    )


@dataclass(frozen=True)
class OrdinalModel:
    """Feature weights and the ascending thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, rows: pd.Series) -> np.ndarray:
        """Probability of a grade above 0, above 1, ... for each feature row."""
        scores = np.array([self.weights[r].sum() for r in rows])
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def fit(rows: list[np.ndarray], grades: np.ndarray, least_pull: float = 2e-3, ridge: float = 1e-5, steps: int = 300) -> OrdinalModel:
    """Fit by accelerated gradient steps.

    Each threshold is a logistic model of "above this grade" and all share
    the weights. Only features that clearly differ between grades take part:
    ``least_pull`` is the least slope that a feature has before the first
    step. So long texts don't gather noise from words that say nothing.
    Weights never rise above zero: a feature can only speak against a text,
    so a short clean text needs no proof of being good.
    """
    n_grades = max(int(grades.max(initial=0)) + 1, 2)
    above = grades[:, None] > np.arange(n_grades - 1)
    # Rows of a rare and a common grade weigh alike.
    share = (1 / np.bincount(grades, minlength=n_grades).clip(1))[grades] / len(np.unique(grades))
    size = 1 << FEATURE_BITS
    pull_of_row = share[:, None] * (above - share @ above)
    pulls = np.zeros((n_grades - 1, size))
    for at in range(0, len(rows), 500):  # in parts, to keep the driver's memory small
        columns = np.concatenate(rows[at : at + 500])
        lengths = [len(r) for r in rows[at : at + 500]]
        for pull, of_row in zip(pulls, pull_of_row[at : at + 500].T):
            pull += np.bincount(columns, weights=np.repeat(of_row, lengths), minlength=size)
    told = np.flatnonzero(pulls.min(axis=0) <= -least_pull)
    place = np.full(size, -1)
    place[told] = np.arange(len(told))
    rows = [place[r][place[r] >= 0] for r in rows]
    columns, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    lengths = np.bincount(owner, minlength=len(rows))
    # The curvature along a feature is at most this, so no step overshoots.
    curve = above.shape[1] / 4 * np.bincount(columns, weights=(share * lengths)[owner], minlength=len(told)) + ridge
    weights, thresholds = np.zeros(len(told)), np.linspace(-1.0, 0.0, n_grades - 1)
    ahead_w, ahead_t, pace = weights, thresholds, 1.0
    for _ in range(steps):
        scores = np.bincount(owner, weights=ahead_w[columns], minlength=len(rows))
        error = (1 / (1 + np.exp(np.clip(ahead_t - scores[:, None], -50, 50))) - above) * share[:, None]
        slope = np.bincount(columns, weights=error.sum(axis=1)[owner], minlength=len(told)) + ridge * ahead_w
        new_w, new_t = np.minimum(ahead_w - slope / curve, 0), np.sort(ahead_t + error.sum(axis=0))
        new_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        push = (pace - 1) / new_pace
        ahead_w, ahead_t = new_w + push * (new_w - weights), new_t + push * (new_t - thresholds)
        weights, thresholds, pace = new_w, new_t, new_pace
    full = np.zeros(size, "float32")
    full[told] = weights
    return OrdinalModel(full, thresholds)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> OrdinalModel:
    """Fit on at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; rows with a NULL
    among them are left out. Without any labelled document the model knows
    nothing and keeps everything.
    """
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    chosen = (
        labels.dropna(subset=["doc_id", "quality", "toxic"])
        .select("doc_id", grade.alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    rows = add_features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).select("features", "grade").toPandas()
    if rows.empty:
        return OrdinalModel(np.zeros(1 << FEATURE_BITS, "float32"), np.array([-2.0, -1.0]))
    return fit(list(rows["features"]), rows["grade"].to_numpy())


def grade_documents(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add ``expected_grade`` and ``clean_probability`` to every document.

    NULL and empty texts are graded by the thresholds alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, clean_probability double")
    def grade(features: pd.Series) -> pd.DataFrame:
        above = shared.value.above(features)
        return pd.DataFrame({"expected_grade": above.sum(axis=1), "clean_probability": above[:, -1]})

    columns = [c for c in docs.columns if c not in ("expected_grade", "clean_probability")]
    # A filter on the grade would otherwise be worked out from the text on its own, many times over.
    grade = grade.asNondeterministic()
    graded = add_features(docs.select(*columns).drop("features")).withColumn("_grade", grade("features"))
    return graded.select(*[c for c in columns if c != "features"], "_grade.*")


def is_clean(probability: Column) -> Column:
    return probability >= MIN_CLEAN_PROBABILITY


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is kept."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    return grade_documents(docs, train(docs, labels)).select(
        "doc_id", "expected_grade", "clean_probability", is_clean(F.col("clean_probability")).alias("keep")
    )


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: only the documents that the classifier finds clean."""
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    graded = grade_documents(docs.select(*columns), train(docs, labels))
    return graded.filter(is_clean(F.col("clean_probability"))).select(*columns)
