"""Mix sources to target weights by repeating documents.

Each source gets a share of all words by its weight, but never more than a
set multiple of what it has. Target words over own words is the source's
repetition rate: a document is emitted floor(rate) times, plus once more with
a probability equal to the fraction, drawn from a hash of its id, so a
re-run makes the same choice.

The draws are linked: of a source's documents of about one size, taken in the
order of their hashes, just the share that the fraction says is emitted once
more. So long and short documents are drawn alike, and the source ends near
its target. Only a limit on the hash per source and size is handed to the texts.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.sinks import stage_table

#: Size classes for each doubling of the size, and starts that are tried.
SIZE_CLASSES, STARTS = 16, 32

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def count_words(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """One row per source: ``source_size``, ``target`` and ``rate``.

    ``sizes`` has ``source`` and ``size``. Sources take the weights in turn in
    code-point order, NULL last. A target is the smaller of ``max_repeats``
    times the source and ``level`` times its weight, with the one level at
    which the targets add up to all words. Taking the sources in the order in
    which they run full, each gives the level that would hold if exactly those
    before it were full; none exceeds the true level, so that is the largest.
    The windows below see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fullness = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "weight",
            F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights)),
        )
        .withColumn("most", F.col("source_size") * float(max_repeats))
    )
    full_before = F.coalesce(
        F.sum("most").over(by_fullness.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    weight_before = F.sum("weight").over(by_fullness.rowsBetween(Window.unboundedPreceding, 0)) - F.col("weight")
    weight_left = F.sum("weight").over(everything) - weight_before
    level = (F.sum("source_size").over(everything) - full_before) / weight_left
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least("most", F.col("level") * F.col("weight")))
        .select(
            "source",
            "source_size",
            "target",
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
        )
    )


def size_class(size: Column) -> Column:
    """Classes of documents whose sizes differ by a twentieth at most."""
    return F.floor(F.log2(size + F.lit(1)) * SIZE_CLASSES)


def source_key(source: Column) -> Column:
    """The source as text that is never NULL, to join by."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def draw_limits(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """The largest hash that is drawn, ``limit``, for each source ``key`` and size ``class``.

    ``sizes`` has ``key``, ``class``, ``size`` and ``draw``, a hash from 0 on.
    Down the classes of a source, every 1 / fraction-th document is due for one
    more copy, from a start within the first step. A seed gives a few starts, of
    which the one that ends nearest to the target is taken. The document that is
    the last one due in its class has the limit; classes without any are left
    out. A class is searched in slices of the hash, so one that holds most
    documents is shared out.
    """
    sizes = sizes.withColumn("slice", F.shiftright("draw", 57))
    slices = stage_table(
        sizes.groupBy("key", "class", "slice").agg(F.count("*").alias("rows"), F.sum("size").alias("words")), "size-classes"
    )
    # Up to the last step, tables have a row per source, class and slice or start.
    classes = slices.groupBy("key", "class").agg(F.sum("rows").alias("rows"), F.sum("words").alias("words"))
    fraction = (F.col("rate") - F.floor("rate")).alias("fraction")
    start = F.pmod(F.xxhash64(F.lit(seed), "key") / float(1 << 63) + F.col("start") / STARTS, F.lit(1.0))
    due_by = lambda rows: F.floor(rows * F.col("fraction") + start)
    planned = (
        classes.withColumn("end", F.sum("rows").over(Window.partitionBy("key").orderBy("class")))
        .join(targets.select(source_key(F.col("source")).alias("key"), fraction), "key")
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(STARTS - 1))))
        .withColumn("due", due_by(F.col("end")) - due_by(F.col("end") - F.col("rows")))
        .withColumn("more", F.col("words") * (F.col("due") / F.col("rows") - F.col("fraction")))
    )
    misses = planned.groupBy("key", "start").agg(F.abs(F.sum("more")).alias("miss"))
    best = misses.groupBy("key").agg(F.min(F.struct("miss", "start")).alias("best")).select("key", "best.start")
    before = Window.partitionBy("key", "class").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        slices.drop("words")
        .withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
        .join(planned.join(best, ["key", "start"]).select("key", "class", "due"), ["key", "class"])
        .where((F.col("due") > F.col("before")) & (F.col("due") <= F.col("before") + F.col("rows")))
        .select("key", "class", "slice", (F.col("due") - F.col("before")).alias("nth"))
    )
    in_slice = Window.partitionBy("key", "class", "slice").orderBy("draw")
    return (
        sizes.join(stage_table(last, "last-slices"), ["key", "class", "slice"])
        .withColumn("rank", F.row_number().over(in_slice))
        .where(F.col("rank") == F.col("nth"))
        .select("key", "class", F.col("draw").alias("limit"))
    )


def plan_copies(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3, seed: int = 17
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    NULL sources form one source. Documents without words take no part in
    the balance but follow their source's rate. A NULL id draws from the text
    instead; repeated ids of one size share their draw. An empty table stays
    empty. Existing columns with the added names are replaced.
    """
    added = ["size", "source_size", "target", "copies"]
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added])
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id"), F.xxhash64("text"))), 1)
    sized = (
        docs.select(row.alias("doc"), "source", source_key(F.col("source")).alias("key"), count_words(F.col("text")).alias("size"), draw.alias("draw"))
        .withColumn("class", size_class(F.col("size")))
    )
    sizes = stage_table(sized.drop("doc"), "document-sizes")
    # Stored first, so their sizes are known when Spark chooses how to join them.
    targets = stage_table(source_targets(sizes, weights, max_repeats), "source-targets")
    limits = stage_table(draw_limits(sizes.drop("source"), targets, seed), "draw-limits")
    once_more = F.coalesce(F.col("draw") <= F.col("limit"), F.lit(False)).cast("int")
    return (
        sized.drop("source")
        .join(targets.withColumn("key", source_key(F.col("source"))).drop("source"), "key")
        .join(limits, ["key", "class"], "left")
        .select("doc.*", "size", "source_size", "target", (F.floor("rate").cast("int") + once_more).alias("copies"))
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3) -> DataFrame:
    """The mixed corpus: every document as often as its plan says."""
    planned = plan_copies(docs.select(*DOCUMENT_COLUMNS), weights, max_repeats)
    return planned.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("copies")))).select(
        *DOCUMENT_COLUMNS
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's target."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return plan_copies(docs.select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def mixing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: documents repeated or left out to meet the weights."""
    return mix_sources(docs)
