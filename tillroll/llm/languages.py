"""Tell the language of texts from the letters of their words.

Every subword, two to four neighbouring bytes, has an embedding, found by its
hash. The mean of a text's embeddings goes through a linear softmax. Both are
trained by stochastic gradient descent on a bounded sample. Labelled texts
that training didn't see then set the temperature that makes the scores honest
probabilities, and the score from which an answer is accepted.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUBWORD_BYTES = (2, 3, 4)
HASH_BITS, DIMENSIONS = 16, 16

#: Texts to learn from, at most, and characters taken of each, from a place
#: that its hash picks. Only so many languages are learned, the most common.
TRAINING_TEXTS, TRAINING_CHARACTERS = 8_000, 2_000
MOST_LANGUAGES = 400

#: Share of accepted answers that shall be right.
ACCEPTED_RIGHT = 0.99

#: The answer for texts without a letter.
UNKNOWN = "und"

#: Bytes that are no letters separate words; all bytes beyond ASCII are kept.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))

#: A long text's embeddings are added up in parts of so many bytes.
_PART = 1 << 18


def subwords(text: str) -> np.ndarray:
    """The text in lower case as bytes, with one blank around each word."""
    words = text.lower().encode("utf-8", "replace").translate(_LETTERS).split()
    return np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)


def hash_subwords(letters: np.ndarray) -> np.ndarray:
    """Embedding numbers of all subwords."""
    found, grams = [], letters
    for size in range(2, max(SUBWORD_BYTES) + 1):
        grams = (grams[:-1] << np.uint32(8)) | letters[size - 1 :]
        mixed = (grams ^ np.uint32(size * 0x3C6EF372 & 0xFFFFFFFF)) * np.uint32(0x9E3779B1)
        found.append((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(32 - HASH_BITS))
    return np.concatenate(found)


@dataclass(frozen=True)
class LanguageModel:
    """Subword embeddings, softmax weights, and how far to trust the result."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    accept_from: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        """One number per language for the whole text."""
        letters, total, count = subwords(text), np.zeros(DIMENSIONS), 0
        overlap = max(SUBWORD_BYTES) - 1
        for at in range(0, max(len(letters) - overlap, 1), _PART):
            numbers = hash_subwords(letters[at : at + _PART + overlap])
            total += self.embeddings[numbers].sum(axis=0, dtype=np.float64)
            count += len(numbers)
        return total / max(count, 1) @ self.weights + self.bias

    def probabilities(self, texts) -> np.ndarray:
        """One row per text, one column per language."""
        return _softmax(np.stack([self.logits(t) for t in texts]) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[str], languages: list[str], passes: int = 6, rate: float = 0.5, seed: int = 9) -> LanguageModel:
    """Train on four fifths of the texts and calibrate on the others.

    A step reads a random stretch of a text, from a few words to all of it, so
    short texts are learned too. With fewer than two languages there is
    nothing to tell apart, and every answer has the score 1.
    """
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (1 << HASH_BITS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(names))), np.zeros(len(names))
    if len(names) < 2:
        return LanguageModel(names, embeddings, weights, bias)
    target = np.searchsorted(names, languages)
    letters = [subwords(t) for t in texts]
    order = rng.permutation(len(texts))
    held, seen = order[: len(texts) // 5], order[len(texts) // 5 :]
    for turn in range(passes):
        step = rate * (1 - turn / passes)
        for i in rng.permutation(seen):
            length = int(len(letters[i]) ** rng.uniform(0.4, 1)) + max(SUBWORD_BYTES)
            begin = rng.integers(0, max(len(letters[i]) - length, 0) + 1)
            numbers, times = np.unique(hash_subwords(letters[i][begin : begin + length]), return_counts=True)
            if not len(numbers):
                continue
            share = (times / times.sum())[:, None]
            mean = (embeddings[numbers] * share).sum(axis=0)
            error = _softmax(mean @ weights + bias)
            error[target[i]] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            # A subword's share is small, so its step is scaled up to the size of the text.
            embeddings[numbers] -= step * np.minimum(share * len(numbers), 4) * back
    model = LanguageModel(names, embeddings, weights, bias)
    return calibrate(model, [texts[i] for i in held], target[held]) if len(held) else model


def calibrate(model: LanguageModel, texts: list[str], target: np.ndarray) -> LanguageModel:
    """Set the temperature and the least score to accept, on texts not learned from."""
    logits = np.stack([model.logits(t) for t in texts])
    own = np.arange(len(texts)), target
    loss = lambda t: -np.log(_softmax(logits / t)[own] + 1e-12).mean()
    temperature = min(np.geomspace(1, 50, 60), key=loss)
    chances = _softmax(logits / temperature)
    score, right = chances.max(axis=1), chances.argmax(axis=1) == target
    order = np.argsort(-score, kind="stable")
    good = np.flatnonzero(np.cumsum(right[order]) >= ACCEPTED_RIGHT * np.arange(1, len(order) + 1))
    accept_from = score[order[good[-1]]] if len(good) else 1.0
    return LanguageModel(model.languages, model.embeddings, model.weights, model.bias, float(temperature), float(accept_from))


def sampling_rates(counts: dict[str, int], total: int) -> dict[str, float]:
    """Share of each language's rows to take, so that about ``total`` are taken.

    All languages give equally many rows, but those that have fewer give all.
    """
    left, rates = total, {}
    for done, (lang, count) in enumerate(sorted(counts.items(), key=lambda item: item[1])):
        taken = min(count, left / (len(counts) - done))
        left, rates[lang] = left - taken, taken / count
    return rates


def train(labelled: DataFrame, max_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit on at most ``max_texts`` rows with a ``text`` and a ``lang``.

    A rare language is learned beside a common one, and copies of a text count
    once. Rows with a NULL in either column or without a letter teach nothing.
    """
    labelled = labelled.filter(F.col("lang").isNotNull())
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES)
    rates = sampling_rates({r["lang"]: r["count"] for r in counts.collect()}, max_texts)
    if not rates:
        return fit([], [])
    rate = F.element_at(F.create_map(*[F.lit(x) for pair in rates.items() for x in pair]), F.col("lang"))
    longest = F.greatest(F.length("text") - TRAINING_CHARACTERS, F.lit(0)) + 1
    stretch = F.substring("text", F.pmod(F.col("hash"), longest).cast("int") + 1, F.lit(TRAINING_CHARACTERS))
    rows = (
        labelled.withColumn("hash", F.xxhash64("text"))
        .filter((F.shiftrightunsigned("hash", 11) / float(1 << 53) < rate) & has_letter("text"))
        .select("hash", "lang", stretch.alias("text"))
        .distinct()
        .orderBy("hash", "lang")
        .limit(max_texts)
        .toPandas()
    )
    return fit(rows["text"].tolist(), rows["lang"].tolist())


def has_letter(text: str) -> Column:
    """Whether the text holds a letter of any script; false for NULL."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every document.

    ``score`` is the probability that ``lang_pred`` is right, and ``accepted``
    says whether that is enough. Only the whole ``text`` decides. NULL texts,
    those without a letter, and all texts when no language was learned get
    ``und`` with the score 0. Existing columns with these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        told = texts.notna().to_numpy() & bool(model.languages)
        found = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "accepted": False}, index=texts.index)
        if told.any():
            chances = model.probabilities(texts[told])
            score = chances.max(axis=1)
            found.loc[told, "lang_pred"] = np.array(model.languages, object)[chances.argmax(axis=1)]
            found.loc[told, "score"] = score
            found.loc[told, "accepted"] = score >= model.accept_from
        return found

    return docs.withColumn("_found", identify(F.when(has_letter("text"), F.col("text")))).select(*docs.columns, "_found.*")


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with a quarter of them never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).withColumn("held_out", held_out)
    model = train(docs.filter(~F.col("held_out")).select("text", "lang"))
    return identify_languages(docs.select("doc_id", "text", "held_out"), model).drop("text")
