"""Corpus operators on small tables that the tests build."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import (
    fingerprints, mixing, near_duplicates, neighbours, packing, private_data, quality, sharding, token_files,
)
from tillroll.llm.tokens import Encoder, default_tokenizer
from tillroll.session import fresh_work_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def random_words():
    rng = np.random.default_rng(3)
    return lambda n: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


def docs(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def test_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    texts = ["", " ", "a  b\n\n c", "it's 2²x\x1cy z  ", "word.Next,wörd|x\n", "日本 ñandú'll\t\t!", "don't\r\n  go", "x <|endoftext|> y", "a<|endoftext|>"]
    plain = Tokenizer.from_file(default_tokenizer())
    expected = [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert Encoder(default_tokenizer()).encode(texts) == expected


def test_shards_are_equal_and_gapless(spark):
    rows = spark.range(1003).withColumn("shard", F.lit("old")).withColumn("cell", F.lit(1))
    out = sharding.assign_shards(rows, "id", 4).collect()
    assert len(out) == 1003 and sorted(Counter(r.shard for r in out).values()) == [250, 251, 251, 251]
    for shard in range(4):
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(sum(r.shard == shard for r in out)))
    assert sharding.assign_shards(rows.limit(0), "id", 4).count() == 0


def test_mixing_targets_fill_up_and_repeat(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), (None, 90)], "source string, size bigint")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (1, 2, 3), 3).collect()}
    assert found == pytest.approx({"a": 42.5, "b": 30.0, None: 127.5})
    table = docs(spark, ["x y", None, ""])
    assert sum(r["size"] for r in mixing.plan_copies(table).collect()) == 2


def test_base_spans_and_learned_identifiers(spark):
    # Made-up contact data.
    known = [f"write to member {n}{n}@mail.example.com today" for n in "abcdefghijklmnopqrstuvwxyz"]
    texts = [*known, "write to member x9-unlisted today", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", None, "300.1.1.1 10.0.0.1"]
    rows = private_data.find_private_data(docs(spark, texts)).orderBy("doc_id").collect()
    assert [(s.kind, s.start, s.end) for s in rows[26].spans] == [("email", 16, 27)] and rows[26].base == []
    assert [(s.kind, s.start, s.end) for s in rows[27].base] == [("card", 5, 24)]
    assert rows[28].spans == [] and [s.start for s in rows[29].base] == [10]


def test_identifiers_that_start_with_digits_are_learned(spark):
    # Made-up contact data.
    known = [f"write to member {n}{n}@mail.example.com today" for n in "abcdefghijklmnopqrstuvwxyz"]
    values = ["555-123-4567", "078-05-1120", "4711081512", "12AB3456"]
    texts = [*known, *[f"write to member {v} today" for v in values], *[f"{a}room has 12 {a}seats" for a in "abcdefghijklmnopqrstuvwxyz"]]
    rows = private_data.find_private_data(docs(spark, [*texts, "write to member 12 today"])).orderBy("doc_id").collect()
    for row, value in zip(rows[26:30], values):
        assert [(s.start, s.end) for s in row.spans] == [(16, 16 + len(value))]
    assert all(r.spans == [] for r in rows[30:])  # a common number


def test_near_duplicates_link_copies_and_spare_others(spark, random_words):
    text = random_words(300)
    texts = [text, text + " tail", text, random_words(300), random_words(300), None, ""]
    found = {r.doc_id: r.class_id for r in near_duplicates.find_classes(docs(spark, texts)).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 5: 5, 6: 5}
    assert near_duplicates.find_classes(docs(spark, [text]).limit(0)).count() == 0


def test_documents_that_share_a_long_passage_are_no_copies(spark, random_words):
    passage = random_words(300)
    texts = [f"{passage} {random_words(50)}" for _ in range(12)]  # a likeness of 0.75 to each other
    assert near_duplicates.find_classes(docs(spark, texts)).count() == 0


def test_pairs_among_many_texts_of_one_template_are_found(spark, random_words):
    # Likeness 0.84 within a pair and 0.70 to the 2,000 others.
    template, texts = random_words(370), []
    for _ in range(1000):
        shared = random_words(40)
        texts += [f"{template} {shared} {random_words(38)}" for _ in range(2)]
    ids = np.random.default_rng(1).permutation(len(texts)).tolist()
    table = spark.createDataFrame(list(zip(ids, texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.find_classes(table).collect()}
    lost = [(a, b) for a, b in zip(ids[::2], ids[1::2]) if a not in found]
    # Signatures miss a pair now and then; with bands dealt in one way only it would be about nine.
    assert len(lost) <= 2
    assert all(found[a] == found[b] == min(a, b) for a, b in zip(ids[::2], ids[1::2]) if (a, b) not in lost)


def test_alike_texts_are_linked_though_the_first_of_their_bucket_is_like_neither(spark, random_words):
    text, other = random_words(300), random_words(300)
    table = docs(spark, [random_words(300), text, f"{text} tail", other, other, random_words(300)])
    # Made-up signatures, all equal, so that all texts share every bucket.
    signatures = near_duplicates.add_signatures(table).withColumn("signature", F.array_repeat(F.lit(7), near_duplicates.COORDINATES))
    classes = near_duplicates.connect(near_duplicates.find_links(signatures, table)).collect()
    assert {r.doc_id: r.class_id for r in classes} == {1: 1, 2: 1, 3: 3, 4: 3}


def test_a_text_with_many_partners_keeps_one_link(spark):
    links = [(text, partner) for text in range(20, 120) for partner in range(10)] + [(201, 200)]
    thin = near_duplicates.thin_links(spark.createDataFrame(links, "a bigint, b bigint"))
    assert thin.count() == 100 + 9 + 1
    classes = {r.doc_id: r.class_id for r in near_duplicates.connect(thin).collect()}
    assert classes == {text: 0 for text in [*range(10), *range(20, 120)]} | {200: 200, 201: 200}


def test_all_pairs_of_a_group_are_compared_by_their_likeness():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**31, 200, dtype=np.int32)
    texts = [np.concatenate([base[: rng.integers(150, 201)], base[: rng.integers(0, 9)]]) for _ in range(30)] + [base[:0], base[:0]]
    pairs = [(i, j) for i in range(32) for j in range(i) if near_duplicates.likeness(texts[i], texts[j]) >= near_duplicates.MIN_LIKENESS]
    classes = list(range(32))
    for i, j in pairs * 32:
        classes[i] = classes[j] = min(classes[i], classes[j])
    found = list(range(32))
    links = near_duplicates._link_group(np.arange(32), texts)
    for i, j in links * 32:
        found[i] = found[j] = min(found[i], found[j])
    assert found == classes and set(links) <= {p for i, j in pairs for p in ((i, j), (j, i))}


def test_bands_of_different_ways_share_at_most_one_coordinate():
    bands = [set(b) for b in near_duplicates.band_coordinates().tolist()]
    assert {len(b) for b in bands} == {near_duplicates.BAND_ROWS}
    assert max(len(a & b) for i, a in enumerate(bands) for b in bands[:i]) == 1


def test_signature_estimates_likeness():
    rng = np.random.default_rng(8)
    a = rng.integers(-2**62, 2**62, 600)
    b = np.concatenate([a[:500], rng.integers(-2**62, 2**62, 100)])
    same = (near_duplicates.signature(a) == near_duplicates.signature(b)).mean()
    assert abs(same - 500 / 700) < 0.15


def test_packing_covers_every_token_once(spark, random_words):
    out = packing.pack_texts(docs(spark, [random_words(n) for n in (0, 3, 40, 400, 90)] + [None]), 64).collect()
    places = Counter((r.sequence_id, r.offset + i) for r in out for i in range(r.length))
    assert max(places.values()) == 1 and max(at for _, at in places) < 64
    for doc_id in range(6):
        pieces = sorted((r.start, r.length) for r in out if r.doc_id == doc_id)
        assert sum(n for _, n in pieces) == next(r.doc_tokens for r in out if r.doc_id == doc_id)


def test_token_files_round_trip(spark, random_words):
    texts = [random_words(50), None, random_words(5), ""]
    folder = fresh_work_path(spark, "tokens")
    table = docs(spark, texts)
    out = token_files.read_token_files(token_files.write_token_files(table, folder, sequence_length=16), folder)
    start = 0
    for row, ids in zip(sorted(out.collect()), Encoder(default_tokenizer()).encode([t or "" for t in texts])):
        ids += (2).to_bytes(4, "little")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_nearest_equals_brute_force_and_skips_odd_vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 8))
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id bigint, embedding array<double>")
    vectors = neighbours.usable_vectors(table)
    out = neighbours.nearest(vectors, vectors.filter("vec_id < 5"), k=5).collect()
    for query in range(5):
        score = x @ x[query]
        score[query] = -np.inf
        found = [r.vec_id for r in sorted(out, key=lambda r: r["rank"]) if r.query_id == query]
        assert found == np.argsort(-score)[:5].tolist()


def test_classifier_learns_held_out_grades():
    rng = np.random.default_rng(6)
    grades = rng.integers(0, 3, 900)
    rows = [np.unique(np.append(rng.integers(100, 400, 30), [[1, 2], [2], [3]][g])) for g in grades]
    model = quality.fit(rows[:600], grades[:600])
    assert ((model.above(rows[600:])[:, -1] >= 0.5) == (grades[600:] == 2)).mean() > 0.95


def test_share_of_different_words_does_not_fall_with_length(spark):
    rng = np.random.default_rng(5)
    prose = lambda n: " ".join(f"w{i}" for i in rng.zipf(1.3, n) % 5000)
    texts = [prose(n) for n in (400, 20_000)] + ["buy now " * 200]
    table = docs(spark, texts).select(quality.different_share(F.split("text", " ")).alias("share"))
    usual, long, junk = (r.share for r in table.collect())
    assert abs(usual - long) < 0.05 and junk < 0.1


def test_very_long_clean_document_is_kept(spark):
    rng = np.random.default_rng(5)
    prose = lambda n: " ".join(f"{i}w" for i in rng.integers(0, 60, n))
    junk = lambda n: " ".join(f"{i}w" for i in rng.choice(rng.integers(0, 60, 12), n))
    texts = [prose(200) for _ in range(60)] + [junk(200) for _ in range(60)] + [prose(20_000)]
    table = docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id bigint, quality int, toxic int")
    graded = quality.grade_documents(table, quality.train(table, labels)).filter("doc_id = 120").first()
    assert graded.clean_probability >= quality.MIN_CLEAN_PROBABILITY


def test_fingerprints_estimate_and_merge(spark, random_words):
    a, b = random_words(60), random_words(60)
    table = spark.createDataFrame([(1, a, a, b), (2, None, "", b)], "doc_id bigint, text string, edited string, next_text string")
    rows = {r.doc_id: r for r in fingerprints.compare_texts(table).collect()}
    assert (rows[1].near_edited, rows[1].near_next, rows[2].near_edited, rows[2].near_next) == (1.0, 0.0, 1.0, 0.0)
    parts = spark.createDataFrame([(1, [1, 5]), (1, [2, 5]), (2, [])], "k int, sketch array<bigint>")
    assert {r.k: r.sketch for r in fingerprints.merge_sketches(parts, "k", "sketch", 2).collect()} == {1: [1, 2], 2: []}


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(20_000)
    old, new = ({r.id: r.shard for r in sharding.assign_shards(rows, "id", n).collect()} for n in (8, 9))
    assert sum(old[i] != new[i] for i in old) < 0.2 * len(old)
    assert sorted(Counter(new.values()).values()) == [2222] * 7 + [2223] * 2


def test_every_source_ends_near_its_target(spark, random_words):
    rng = np.random.default_rng(7)
    lengths = {"a": rng.integers(1, 60, 400), "b": (rng.pareto(1.2, 150) * 10 + 1).clip(max=900).astype(int), None: np.full(500, 20)}
    texts = [(source, "w " * n) for source, sizes in lengths.items() for n in sizes]
    table = spark.createDataFrame([(i, t, "en", s, 0) for i, (s, t) in enumerate(texts)], SCHEMA).withColumn("rate", F.lit("old"))
    planned = mixing.plan_copies(table).toPandas()
    again = mixing.plan_copies(table.repartition(7)).toPandas()
    assert planned.set_index("doc_id").copies.sort_index().equals(again.set_index("doc_id").copies.sort_index())
    assert set(planned["rate"]) == {"old"} and (planned["copies"] <= 3).all()
    for _, own in planned.groupby("source", dropna=False):
        assert abs((own["size"] * own["copies"]).sum() - own["target"].iloc[0]) <= own["size"].max()
    assert mixing.plan_copies(table.limit(0)).count() == 0


def test_filtering_by_grade_splits_each_text_once(spark):
    table = docs(spark, ["some text"])
    graded = quality.grade_documents(table, quality.train(table, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")))
    plan = graded.filter(quality.is_clean(F.col("clean_probability")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1


def test_nearest_of_many_dimensions_finds_nearly_all(spark):
    x = np.random.default_rng(4).normal(size=(3000, 96))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    vectors = neighbours.usable_vectors(table)
    found = neighbours.nearest(vectors, vectors.filter("vec_id < 40"), k=10).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        score = x @ x[query]
        score[query] = -np.inf
        hits += len(set(own.vec_id) & set(np.argsort(-score)[:10].tolist()))
        assert own.score.tolist() == pytest.approx(score[own.vec_id].tolist())
    assert hits >= 0.9 * 400


def test_scan_gives_up_far_candidates_early_and_keeps_near_ones():
    rng = np.random.default_rng(1)
    query, far = rng.normal(size=(1, 128)), rng.normal(size=(2000, 128))
    near = query + 0.1 * rng.normal(size=(15, 128))
    left = neighbours.scan(query, np.concatenate([far, near]), 15)[0]
    assert set(range(2000, 2015)) <= set(left.tolist()) and len(left) < 100
