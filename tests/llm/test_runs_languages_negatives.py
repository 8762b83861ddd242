"""Periodic runs, languages and hard negatives on small tables that the tests build."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives, languages, periodic_runs

DOCS = "doc_id bigint, text string"


def every_run(words):
    """Runs by comparing the words at every distance."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((start, q, end - start) for (start, end), q in found.items())


def test_runs_equal_those_of_every_distance():
    rng = np.random.default_rng(1)
    for _ in range(300):
        texts = []
        for number in range(rng.integers(1, 4)):
            parts = [np.tile(rng.integers(0, rng.integers(1, 5), rng.integers(1, 9)), rng.integers(1, 9)) for _ in range(rng.integers(0, 5))]
            texts.append(np.concatenate([np.empty(0, int), *parts]) + 10 * number)
        bounds = np.cumsum([0, *map(len, texts)])
        found = periodic_runs.find_runs(np.concatenate(texts).astype(np.int64), bounds)
        expected = [(a + b, a + b + n, q) for text, b in zip(texts, bounds) for a, q, n in every_run(text.tolist())]
        assert [tuple(r) for r in found.tolist()] == expected


def test_long_periodic_texts_take_little_work():
    far_apart = np.tile(np.arange(10_001), 12)
    for words, period in ((np.zeros(300_000, np.int64), 1), (far_apart, 10_001)):
        found = periodic_runs.find_runs(words.astype(np.int64), np.array([0, len(words)]))
        assert found.tolist() == [[0, len(words), period]]
        assert len(periodic_runs.compress(words).first) < 25_000


def test_runs_are_collapsed_and_odd_rows_kept(spark):
    texts = ["say\tit " * 5 + "once", "no no no no no", "one word " * 6, "", None, "say it " * 5 + "once"]
    table = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("runs", F.lit("other"))
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(table).collect()}
    assert [r.collapsed for _, r in sorted(rows.items())] == ["say it once", texts[1], "one word", "", "", "say it once"]
    assert [tuple(run) for run in rows[0].runs] == [(0, 10, 2)] and rows[1].runs == []
    report = {r.doc_id: r for r in periodic_runs.report_runs(table).collect()}
    assert tuple(report[0])[1:6] == (1, 0, 10, 2, 5000)
    assert report[0].runs_sha256 == hashlib.sha256(b"0,10,2\n").hexdigest()
    assert tuple(report[4])[1:6] == (0, None, None, None, None)
    assert report[4].collapsed_sha256 == report[4].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.report_runs(table.limit(0)).count() == 0


@pytest.fixture(scope="module")
def prose():
    # Made-up words from the letters of three made-up languages.
    rng = np.random.default_rng(5)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "éèüabmno"}
    return lambda lang, n: " ".join("".join(rng.choice(list(letters[lang]), rng.integers(2, 8))) for _ in range(n))


def test_languages_of_texts_not_learned_from(spark, prose):
    rows = [(prose(lang, 60), lang) for lang in ("aa", "bb", "cc") for _ in range(60 if lang == "aa" else 25)]
    model = languages.train(spark.createDataFrame([*rows, (None, "aa"), ("123", "bb"), (rows[0][0], None)], "text string, lang string"))
    asked = [(i, prose(lang, n), lang) for i, (lang, n) in enumerate([(k, n) for k in ("aa", "bb", "cc") for n in (6, 50, 3000) for _ in range(10)])]
    odd = [(900, None, None), (901, "", None), (902, "12 + 7 = 19!", None)]
    table = spark.createDataFrame(asked + odd, "doc_id bigint, text string, lang string").withColumn("score", F.lit("old"))
    found = languages.identify_languages(table, model).collect()
    assert np.mean([r.lang_pred == r.lang for r in found if r.lang]) > 0.97
    assert all(0 < r.score <= 1 for r in found if r.lang)
    assert {(r.lang_pred, r.score, r.accepted) for r in found if not r.lang} == {("und", 0.0, False)}


def test_doubtful_answers_score_low_and_are_not_accepted(prose):
    texts = [(prose(lang, 40), lang) for lang in ("aa", "bb") for _ in range(100)]
    wrong = [(prose("aa", 40), "bb") for _ in range(40)]  # a fifth of this language's look cannot be told
    model = languages.fit(*map(list, zip(*texts, *wrong)))
    sure, doubtful = model.probabilities([prose("bb", 40), prose("aa", 40)]).max(axis=1)
    assert doubtful < 0.9 < sure and model.accept_from > doubtful


def test_languages_without_labels(spark):
    table = spark.createDataFrame([(1, "some text")], DOCS)
    nothing = languages.train(table.select("text", F.lit(None).cast("string").alias("lang")))
    assert languages.identify_languages(table, nothing).first().lang_pred == "und"


def test_negatives_equal_a_full_ranking(spark, monkeypatch):
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(400, 6)) * 4) / 8
    x[100:160] = x[7]  # many equal vectors, so ids break ties
    label = rng.integers(0, 3, 400)
    odd = [(900, None, 1), (901, [1.0] * 6, None), (902, [float("nan")] * 6, 1), (903, [None] * 6, 1)]
    table = spark.createDataFrame([(i, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(x, label))] + odd, "vec_id bigint, embedding array<double>, label int")
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    vectors = hard_negatives.whole_number_vectors(table.repartition(5))
    found = hard_negatives.mine_negatives(vectors, "vec_id % 20 = 0").collect()
    whole, expected = np.floor(256 * x).astype(int), []
    for a in range(0, 400, 20):
        score = whole @ whole[a]
        order = np.lexsort((np.arange(400), -score))
        for p in [i for i in order if label[i] == label[a] and i != a][:5]:
            fits = [i for i in order if label[i] != label[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            expected += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits, 1)]
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 50
    assert hard_negatives.mine_negatives(vectors.limit(0), "true").count() == 0


def test_inner_products_stay_exact_when_large():
    a = np.array([[2**30 + 1, 3]])
    assert hard_negatives.inner_products(a, a).tolist() == [[(2**30 + 1) ** 2 + 9]]
