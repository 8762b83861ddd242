"""Group near-duplicate documents by weighted MinHash signatures.

The signatures are DartMinHash's: darts, thrown by a hash, fall on a plane
of elements and ranks. A document owns as much of the plane as its shingles
weigh, and of the darts on its part each coordinate keeps the one of lowest
rank. Only darts that hit are ever made, so a signature costs about as much
as the text has shingles. Two signatures agree in a coordinate with the
weighted likeness of the texts as probability. They only propose pairs: a
link is made when the shingles of both whole texts are alike enough.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.fingerprints import add_shingles
from tillroll.sources.sinks import stage_table

#: A band is equal with probability 0.33 at a likeness of 0.8.
BANDS, BAND_ROWS = 25, 5
COORDINATES = BANDS * BAND_ROWS

#: The coordinates are dealt into bands in so many ways, and two bands of
#: different ways have at most one in common. Among thousands of texts that
#: share a template, most bands hold the template's coordinates and many texts.
#: The more bands, the surer two texts find one that only they share: with a
#: likeness of 0.82 to each other and 0.70 to the rest, one way misses 4% of them.
WAYS = 3

#: Texts are near-duplicates from this weighted likeness of their shingles.
MIN_LIKENESS = 0.8

#: Equal coordinates from which two texts are compared themselves: a likeness
#: of 0.8 less four and a half standard errors of the estimate.
MIN_EQUAL = 80

#: Texts that are signed together: their arrays fit a processor's cache.
TEXTS_AT_ONCE = 128

#: Shingles of the texts that are compared with each other in one group, about.
GROUP_SHINGLES = 200_000

#: Shingles that are counted at once for all texts of a group.
COLUMNS_AT_ONCE = 4096

#: Rank slabs that are thrown one after another: halving widths near zero,
#: then one wide each.
FIRST_SLABS = [0.0, *(2.0**-i for i in range(6, -1, -1))]


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hits(area: float) -> np.ndarray:
    """Bounds on a 64-bit hash for one, two, ... darts on such an area."""
    chance, total, bounds = np.exp(-area), 0.0, []
    for i in range(1, 20):
        total += chance
        chance *= area / i
        bounds.append(min(int(total * 2.0**64), 2**64 - 1))
    return np.array(bounds, dtype=np.uint64)


_HITS = {width: _hits(width) for width in {b - a for a, b in zip(FIRST_SLABS, FIRST_SLABS[1:])} | {1.0}}


def signature(shingles: np.ndarray) -> np.ndarray:
    """Signature of a text's shingle hashes; repeats add to their weight."""
    return sign_texts([shingles])[0]


def sign_texts(texts: list[np.ndarray]) -> np.ndarray:
    """Signatures of several texts' shingle hashes, one row per text.

    A shingle that occurs n times owns n unit areas, each with darts of its
    own. A text without shingles gets the signature of one fixed element.
    """
    texts = [np.sort(np.asarray(text, dtype=np.int64)) if len(text) else np.zeros(1, np.int64) for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    elements = np.concatenate(texts).view(np.uint64)
    first = np.concatenate([[True], (elements[1:] != elements[:-1]) | (owner[1:] != owner[:-1])])
    at = np.arange(len(elements))
    repeat = at - np.maximum.accumulate(np.where(first, at, 0))
    elements = _mix(elements + _mix(repeat.astype(np.uint64)))
    found, open_ = np.zeros(len(texts) * COORDINATES, np.int32), np.ones(len(texts) * COORDINATES, bool)
    slab = 0
    while len(elements):
        low = FIRST_SLABS[slab] if slab < len(FIRST_SLABS) else slab - len(FIRST_SLABS) + 1.0
        width = FIRST_SLABS[slab + 1] - low if slab + 1 < len(FIRST_SLABS) else 1.0
        more = _mix(elements ^ np.uint64((slab + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        thrower, darts, cells = owner, [], []
        for bound in _HITS[width]:
            hit = np.flatnonzero(more >= bound)
            if not len(hit):
                break
            more, thrower = more[hit], thrower[hit]
            darts.append(_mix(more + np.uint64((len(darts) + 1) * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF)))
            cells.append(thrower * COORDINATES + ((darts[-1] >> np.uint64(32)) % np.uint64(COORDINATES)).astype(np.int64))
        if darts:
            darts, cells = np.concatenate(darts), np.concatenate(cells)
            keep = open_[cells]
            darts, cells = darts[keep], cells[keep]
            order = np.argsort(_mix(darts))[::-1]  # the lowest rank is written last
            found[cells[order]] = darts[order].astype(np.uint32).view(np.int32)
            open_[cells] = False
            unsigned = open_.reshape(-1, COORDINATES).any(axis=1)[owner]
            if not unsigned.all():
                elements, owner = elements[unsigned], owner[unsigned]
        slab += 1
    return found.reshape(-1, COORDINATES)


def add_signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``signature`` and ``content`` of every document with an id.

    ``content`` is a digest of all shingles, equal for texts of likeness 1.
    """

    def sign(batches):
        for batch in batches:
            shingles = batch.column("shingles")
            values, ends = shingles.flatten().to_numpy(zero_copy_only=False), np.cumsum(shingles.value_lengths())
            parts = [np.sort(part) for part in np.split(values, ends)[:-1]]
            rows = [sign_texts(parts[i : i + TEXTS_AT_ONCE]) for i in range(0, len(parts), TEXTS_AT_ONCE)]
            content = pa.array([hashlib.blake2b(part.tobytes(), digest_size=16).digest() for part in parts], pa.binary())
            flat = pa.array(np.concatenate(rows).ravel() if rows else np.empty(0, np.int32))
            offsets = pa.array(np.arange(len(parts) + 1) * COORDINATES, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, flat), content], ["doc_id", "signature", "content"]
            )

    shingled = add_shingles(docs.filter(F.col("doc_id").isNotNull()), "text", "shingles")
    return shingled.select(F.col("doc_id").cast("bigint"), "shingles").mapInArrow(
        sign, "doc_id bigint, signature array<int>, content binary"
    )


def band_coordinates() -> np.ndarray:
    """The coordinates of every band, one row per band, those of all ways in turn."""
    way, band, row = np.ogrid[:WAYS, :BANDS, :BAND_ROWS]
    return (row * BANDS + (band + way * row) % BANDS).reshape(-1, BAND_ROWS)


def _bands(signatures: DataFrame) -> DataFrame:
    """A row per document and band: ``bucket`` stands for the values there.

    Buckets of the first way, which alone cover all coordinates, are even numbers.
    """
    order = band_coordinates()

    def deal(batches):
        for batch in batches:
            values = batch.column("signature").flatten().to_numpy().view(np.uint32).reshape(-1, COORDINATES)
            bucket = np.broadcast_to(_mix(np.arange(1, len(order) + 1, dtype=np.uint64)), (len(values), len(order)))
            for row in range(BAND_ROWS):
                bucket = _mix(bucket + values[:, order[:, row]])
            bucket = bucket & ~np.uint64(1) | (np.arange(len(order)) >= BANDS).astype(np.uint64)
            doc_id = np.repeat(batch.column("doc_id").to_numpy(), len(order))
            yield pa.RecordBatch.from_arrays([pa.array(doc_id), pa.array(bucket.ravel().view(np.int64))], ["doc_id", "bucket"])

    return signatures.select("doc_id", "signature").mapInArrow(deal, "doc_id bigint, bucket bigint")


def _equal(a: Column, b: Column) -> Column:
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted likeness of two texts' shingle hashes; repeats count."""
    (a_values, a_counts), (b_values, b_counts) = (np.unique(x, return_counts=True) for x in (a, b))
    _, in_a, in_b = np.intersect1d(a_values, b_values, assume_unique=True, return_indices=True)
    shared = int(np.minimum(a_counts[in_a], b_counts[in_b]).sum())
    total = len(a) + len(b) - shared
    return shared / total if total else 1.0


def keep_alike(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole texts are near-duplicates."""

    def compare(batches):
        for batch in batches:
            sides = []
            for name in ("a_shingles", "b_shingles"):
                shingles = batch.column(name)
                values = shingles.flatten().to_numpy(zero_copy_only=False)
                sides.append(np.split(values, np.cumsum(shingles.value_lengths()))[:-1])
            alike = pa.array([likeness(a, b) >= MIN_LIKENESS for a, b in zip(*sides)], pa.bool_())
            yield batch.select(["a", "b"]).filter(alike)

    texts = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), "text")
    both = pairs.join(texts.toDF("a", "a_text"), "a").join(texts.toDF("b", "b_text"), "b")
    for side in ("a", "b"):
        both = add_shingles(both, f"{side}_text", f"{side}_shingles")
    return both.select("a", "b", "a_shingles", "b_shingles").mapInArrow(compare, "a bigint, b bigint")


def _link_group(doc_ids: np.ndarray, texts: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all near-duplicates among a few texts, given as shingle hashes.

    All pairs are compared; of texts that are all alike, each gets one link only.
    The likeness is that of :func:`likeness`: the n-th repeat of a shingle is an
    element of its own, and texts share as many as the product of their 0/1 rows says.
    """
    sizes = np.array([len(text) for text in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    shingles = np.concatenate(texts)
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    at = np.arange(len(shingles))
    first = np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])])[: len(at)]
    repeat = at - np.maximum.accumulate(np.where(first, at, 0))
    elements = _mix(shingles.view(np.uint32) + _mix(repeat.astype(np.uint64)))
    _, column, count = np.unique(elements, return_inverse=True, return_counts=True)
    shared_columns = np.cumsum(count > 1) - 1
    keep = count[column] > 1
    owner, column = owner[keep], shared_columns[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(texts), len(texts)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        start, end = np.searchsorted(column, [low, low + COLUMNS_AT_ONCE])
        part = np.zeros((len(texts), int(column[end - 1]) + 1 - low), np.float32)
        part[owner[start:end], column[start:end] - low] = 1
        shared += part @ part.T
    alike = shared >= MIN_LIKENESS * (sizes[:, None] + sizes[None, :] - shared)
    links, fresh = [], np.ones(len(texts), bool)
    for start in range(len(texts)):
        reached = [start] if fresh[start] else []
        fresh[start] = False
        while reached:
            near = reached.pop()
            found = np.flatnonzero(alike[near] & fresh)
            fresh[found] = False
            links += [(int(doc_ids[i]), int(doc_ids[near])) for i in found]
            reached += found.tolist()
    return links


def link_crowds(crowds: DataFrame, signatures: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all near-duplicates within each ``bucket`` of ``crowds``.

    Copies are linked to their lowest id, which alone is compared with other
    texts. A large bucket is dealt into parts, and every two parts meet in a
    group of their own, so no task holds more than a group.
    """
    members = crowds.select("doc_id").distinct()
    contents = stage_table(signatures.join(members, "doc_id").select("doc_id", "content"), "contents")
    firsts = contents.groupBy("content").agg(F.min("doc_id").alias("first"))
    copies = contents.join(firsts, "content").filter(F.col("doc_id") != F.col("first")).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").join(firsts.select(F.col("first").alias("doc_id")), "doc_id")
    half = F.transform("shingles", lambda h: F.shiftright(h, 32).cast("int"))  # enough to tell those of a group apart
    texts = add_shingles(texts.distinct(), "text", "shingles").select("doc_id", half.alias("shingles"))
    texts = stage_table(texts, "shingles")
    sizes = texts.groupBy("doc_id").agg(F.sum(F.size("shingles")).alias("size"))
    compared = crowds.join(sizes, "doc_id")
    # Buckets with the same members are compared once.
    buckets = compared.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("members"), F.sum("size").alias("weight")
    )
    buckets = buckets.filter("n > 1").groupBy("n", "members", "weight").agg(F.min("bucket").alias("bucket"))
    parts = buckets.select("bucket", F.ceil(F.col("weight") / GROUP_SHINGLES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    dealt = compared.join(parts, "bucket").select("bucket", "doc_id", part.alias("part"), F.explode(others).alias("other"))
    groups = dealt.select("doc_id", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("group"))

    def compare(group: pa.Table) -> pa.Table:
        shingles = group.column("shingles").combine_chunks()
        values = shingles.flatten().to_numpy(zero_copy_only=False)
        links = _link_group(group.column("doc_id").to_numpy(), np.split(values, np.cumsum(shingles.value_lengths()))[:-1])
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    found = groups.join(texts, "doc_id").groupBy("group").applyInArrow(compare, "a bigint, b bigint")
    return copies.union(found)


def find_links(signatures: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all near-duplicates that share a bucket.

    First every document is compared with the one of lowest id in each of its
    75 buckets, which joins large groups of copies at little cost. Where a
    bucket still holds texts of several classes, all its texts are compared. The
    buckets of one way are enough for that: they miss 1 in 20,000 pairs of likeness 0.8.
    """
    members = _bands(signatures)
    centres = members.groupBy("bucket").agg(F.min("doc_id").alias("centre"), F.count("*").alias("n")).filter("n > 1")
    met = stage_table(members.join(centres, "bucket").filter(F.col("doc_id") != F.col("centre")), "met")
    sides = signatures.toDF("centre", "centre_signature", "centre_content")
    proposed = stage_table(
        met.select("doc_id", "centre").distinct()
        .join(signatures, "doc_id")
        .join(sides, "centre")
        .filter(_equal(F.col("signature"), F.col("centre_signature")) >= MIN_EQUAL)
        .select(F.col("doc_id").alias("a"), F.col("centre").alias("b"), (F.col("content") == F.col("centre_content")).alias("same")),
        "proposed",
    )
    links = proposed.filter("same").select("a", "b").union(keep_alike(proposed.filter("not same").select("a", "b"), docs))
    classes = connect(links)
    # The centre has met all others of its bucket, so two of these must be left.
    rest = met.filter("n > 2 and bucket % 2 = 0").join(classes, "doc_id", "left").select("bucket", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    rest = stage_table(rest, "rest")
    mixed = rest.groupBy("bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).filter("low < high")
    crowds = stage_table(rest.join(mixed, "bucket").select("bucket", "doc_id").distinct(), "crowds")
    links = classes.filter("doc_id != class_id").toDF("a", "b")
    return links if crowds.isEmpty() else links.union(link_crowds(crowds, signatures, docs))


def thin_links(links: DataFrame) -> DataFrame:
    """Fewer links (``a``, ``b``) that connect the same documents.

    Of a document's links only that to the lowest id stays, and its other
    partners are linked to that one. Texts that are nearly the same have few
    partners between them, so a large group keeps about one link per text.
    """
    stars = links.groupBy("a").agg(F.min("b").alias("low"), F.collect_set("b").alias("near"))
    ends = stars.select(F.explode(F.array_append("near", F.col("a"))).alias("a"), F.col("low").alias("b"))
    return ends.filter("a != b").distinct()


def connect(links: DataFrame) -> DataFrame:
    """The lowest id (``class_id``) that each linked ``doc_id`` is connected to.

    Every pass takes the lowest class among a document's neighbours and then
    that class's own, so chains shorten by half. Each is stored before the next.
    """
    links = stage_table(thin_links(links), "links")
    edges = stage_table(links.union(links.select("b", "a")).distinct(), "edges")
    classes = edges.groupBy(F.col("a").alias("doc_id")).agg(F.least("doc_id", F.min("b")).alias("class_id"))
    classes = stage_table(classes, "classes")
    while True:
        near = (
            edges.join(classes, edges["b"] == classes["doc_id"])
            .groupBy(F.col("a").alias("doc_id"))
            .agg(F.min("class_id").alias("near"))
        )
        lower = classes.join(near, "doc_id").select(
            "doc_id", F.col("class_id").alias("old"), F.least("class_id", "near").alias("next")
        )
        jumped = lower.join(classes.select(F.col("doc_id").alias("next"), "class_id"), "next", "left").select(
            "doc_id", "old", F.least("next", F.coalesce("class_id", "next")).alias("class_id")
        )
        jumped = stage_table(jumped, "classes")
        classes = jumped.select("doc_id", "class_id")
        if jumped.filter(F.col("old") != F.col("class_id")).isEmpty():
            return classes


def find_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document that has near-duplicates.

    A class is named for its lowest id. Texts without words are all alike.
    Rows without an id take no part; rows that share one count as one.
    """
    signatures = stage_table(add_signatures(docs), "signatures")
    return connect(find_links(signatures, docs))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document; its own id if it has none."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    return (
        docs.select("doc_id")
        .join(find_classes(docs), "doc_id", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    )


def near_duplicates_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: one document of each class stays, that of lowest id."""
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    dropped = stage_table(find_classes(docs).filter(F.col("doc_id") != F.col("class_id")).select("doc_id"), "copies")
    return docs.select(*columns).join(dropped, "doc_id", "left_anti").select(*columns)
