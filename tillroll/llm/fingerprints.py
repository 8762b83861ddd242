"""Bottom-k fingerprints of texts.

A fingerprint keeps the k smallest hashes of a text's word shingles. Two
fingerprints estimate how alike their texts are and how much of one lies in
the other; one alone estimates the number of distinct shingles. Sketches of
parts merge into the sketch of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def add_shingles(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the hashes of all five-word shingles of ``text``, in their order.

    Words are separated by white space. A text of fewer than five words has
    one shingle of all its words; one without words (or NULL) has none.
    """
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"), lambda w: w != "")
    hashes = F.col("_words")
    shingles = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (SHINGLE_WORDS - 1), F.least(F.size(hashes), F.lit(1)))),
        lambda first, i: F.xxhash64(first, *[F.get(hashes, i + j) for j in range(1, SHINGLE_WORDS)]),
    )
    # The hashed words are a step of their own, used more than once: Spark
    # then computes them once a row and not again for every shingle.
    return docs.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w))).withColumn(name, shingles).drop("_words")


def add_sketch(docs: DataFrame, text: str, name: str, size: int = SKETCH_SIZE) -> DataFrame:
    """Add the sketch of column ``text`` as array<bigint> column ``name``.

    Texts with equal words have equal sketches; without words it is empty.
    """
    distinct = F.sort_array(F.array_distinct("_shingles"))
    return add_shingles(docs, text, "_shingles").withColumn(name, F.slice(distinct, 1, size)).drop("_shingles")


def merge_sketches(parts: DataFrame, key: str, sketch: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per ``key`` from the sketches of its parts.

    Hashes are ranked per key and cut to ``size`` before and after the
    shuffle, so a key with very many parts never meets whole in one task.
    Keys whose parts are all empty get an empty sketch.
    """
    smallest = Window.partitionBy(key).orderBy("_hash")
    hashes = (
        parts.select(key, F.explode_outer(sketch).alias("_hash"))
        .distinct()
        .withColumn("_rank", F.row_number().over(smallest))
        .filter(F.col("_rank") <= size + 1)  # a NULL of an empty part may come first
    )
    merged = F.sort_array(F.collect_list("_hash"))
    return hashes.groupBy(key).agg(F.slice(merged, 1, size).alias(sketch))


def _smallest_of_both(a: Column, b: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated shared share of all shingles of two texts, 0 to 1.

    Exact while both texts have at most ``size`` shingles together. Two
    empty sketches are equal (1); an empty and a filled one share nothing.
    """
    union = _smallest_of_both(a, b, size)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(F.size(union) == 0, 1.0).otherwise(shared / F.size(union))


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = F.element_at(a, -1) / float(1 << 64) + 0.5
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too."""
    union = _smallest_of_both(a, b, size)
    shared = resemblance(a, b, size) * distinct_shingles(union, size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def sketch_text(sketch: Column) -> Column:
    """The sketch as text: its hashes in hexadecimal, comma-joined."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), ",")


def compare_texts(docs: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, with likenesses.

    ``docs`` has ``doc_id``, ``text``, ``edited`` (a changed version of the
    text) and ``next_text`` (another text). NULL texts count as empty.
    """
    for text, sketch in (("text", "own"), ("edited", "changed"), ("next_text", "other")):
        docs = add_sketch(docs, text, sketch)
    return docs.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        sketch_text(F.col("own")).alias("fingerprint"),
        sketch_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        resemblance(F.col("own"), F.col("other")).alias("near_next"),
        distinct_shingles(F.col("own")).alias("distinct_shingles"),
    )
