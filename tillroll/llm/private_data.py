"""Find personal data in texts: by pattern, then by learned context.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form. They are the seeds of a bootstrap that looks for identifiers of
other forms: the words around the seeds become contexts, each context is
scored by how many of the values seen in it are known identifiers, values
are scored by their contexts, and confident values become seeds of the next
pass. Only tokens with a digit or an ``@`` are candidates.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.sinks import stage_table

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: A token with a digit or an @, without the punctuation that follows it.
OTHER = r"(?<!\S)[^\s0-9@]*+[0-9@](?:\S*[\p{L}\p{N}])?+"

#: How many characters around a span are searched for its context words.
CONTEXT_CHARS = 48

#: Bootstrap: passes, least number of different known values that support a
#: context, and least confidence for a value to count as an identifier.
PASSES = 3
MIN_SUPPORT = 3
MIN_CONFIDENCE = 0.9

#: Least mean confidence over all contexts of a value, so that common numbers
#: don't gather it from a few of very many places.
MIN_MEAN = 0.1

SPAN = "array<struct<start:bigint,end:bigint,value:string,left:string,right:string>>"


def running_totals(numbers: Column) -> Column:
    """Running sums of an array, by adding ever wider shifts of it to itself."""
    shifts = F.transform(
        F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + 1.0)).cast("int")),
        lambda i: F.pow(F.lit(2), i).cast("int"),
    )
    return F.aggregate(
        shifts,
        numbers,
        lambda sums, by: F.transform(
            sums, lambda x, i: x + F.when(i >= by, F.get(sums, i - by)).otherwise(F.lit(0).cast("bigint"))
        ),
    )


def add_spans(docs: DataFrame, pattern: str, name: str, group: int = 0) -> DataFrame:
    """Add all matches of ``pattern`` in ``text`` with places and context words.

    Offsets count code points, ends are exclusive. The pieces between the
    matches give the offsets: both come from the same left-to-right search.
    """
    match, gap = F.col("_matches"), F.col("_gaps")
    lengths = F.transform(match, lambda m, i: (F.length(F.get(gap, i)) + F.length(m)).cast("bigint"))
    last_word = lambda t: F.regexp_extract(F.substring(t, -CONTEXT_CHARS, CONTEXT_CHARS), r"(\S++)\s*+$", 1)
    first_word = lambda t: F.regexp_extract(F.substring(t, 1, CONTEXT_CHARS), r"^\s*+(\S++)", 1)
    spans = F.transform(
        match,
        lambda m, i: F.struct(
            (F.get(F.col("_ends"), i) - F.length(m)).alias("start"),
            F.get(F.col("_ends"), i).alias("end"),
            (m if group == 0 else F.get(F.col("_values"), i)).alias("value"),
            F.lower(last_word(F.get(gap, i))).alias("left"),
            F.lower(first_word(F.get(gap, i + 1))).alias("right"),
        ),
    )
    found = F.col("text").rlike(pattern)
    docs = docs.withColumn("_matches", F.when(found, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))
    some = F.col("_matches").isNotNull()
    docs = docs.withColumn("_gaps", F.when(some, F.split("text", pattern, -1)))
    if group:
        docs = docs.withColumn("_values", F.when(some, F.regexp_extract_all("text", F.lit(pattern), F.lit(group))))
    return (
        docs.withColumn("_ends", F.when(some, running_totals(lengths)))
        .withColumn(name, F.when(some, spans).otherwise(F.array().cast(SPAN)))
        .drop("_matches", "_gaps", "_ends", "_values")
    )


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    from_right = F.split(F.reverse(digits), "")
    doubled = lambda d: d * 2 - F.when(d > 4, 9).otherwise(0)
    total = F.aggregate(
        F.transform(from_right, lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int"))),
        F.lit(0),
        lambda a, b: a + b,
    )
    return total % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


#: Kinds in their order, with pattern and the check that a match must pass.
KINDS = {
    "email": (EMAIL, lambda v: F.lit(True)),
    "ip": (IP, lambda v: v.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")),
    "card": (CARD, lambda v: F.when(F.length(_digits(v)).between(13, 19), passes_luhn(_digits(v))).otherwise(False)),
    "phone": (PHONE, lambda v: F.length(_digits(v)).between(9, 15)),
}


def _keep(spans: str, valid: Callable[[Column], Column]) -> Column:
    return F.filter(spans, lambda s: valid(s["value"]))


def _labelled(spans: str) -> Column:
    """Spans of one kind, with its name and without their values."""
    labelled = F.transform(spans, lambda s: F.struct(F.lit(spans).alias("kind"), s["start"], s["end"]))
    return labelled.cast("array<struct<kind:string,start:bigint,end:bigint>>")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def find_by_form(docs: DataFrame) -> DataFrame:
    """Add an array of spans per kind, and ``other`` with the candidates.

    Candidates are all tokens with a digit or an ``@``, and groups of tokens
    that match a kind but fail its check, where no span of any kind overlaps.
    """
    docs = add_spans(docs, OTHER, "other")
    for kind, (pattern, valid) in KINDS.items():
        docs = add_spans(docs, pattern, kind)
        docs = docs.withColumn("other", F.concat("other", _keep(kind, lambda v: v.contains(" ") & ~valid(v))))
        docs = docs.withColumn(kind, _keep(kind, valid))
    free = lambda s: reduce(
        Column.__and__, [~F.exists(kind, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])) for kind in KINDS]
    )
    return docs.withColumn("other", F.filter("other", free))


def _contexts(kind: Column, span: Column) -> Column:
    """Lexical contexts of a span: the word on either side, and both."""
    left, right = F.concat(span["left"], F.lit(" _")), F.concat(F.lit("_ "), span["right"])
    return F.array(left, right, F.concat(span["left"], F.lit(" _ "), span["right"]))


def learn_identifiers(found: DataFrame) -> DataFrame:
    """Values (``value``, ``kind``) that their contexts show to be identifiers.

    ``found`` is what ``find_by_form`` gives. The graph has an edge for each
    different value and context, so a value repeated in many copies counts
    once. Context and value scores are sums per key, partly added up before
    each shuffle.
    """
    mentions = reduce(
        DataFrame.unionByName,
        [
            found.select(F.lit(kind if kind in KINDS else None).cast("string").alias("kind"), F.explode(kind).alias("s"))
            for kind in [*KINDS, "other"]
        ],
    )
    edges = stage_table(
        mentions.select("kind", "s.value", F.explode(_contexts(F.col("kind"), F.col("s"))).alias("context")).distinct(),
        "contexts",
    )
    places = edges.filter(F.col("kind").isNull()).groupBy("value").agg(F.count("*").alias("places"))
    learned = None
    for _ in range(PASSES):
        known = edges
        if learned is not None:
            known = edges.join(learned.withColumnRenamed("kind", "learned"), "value", "left").withColumn(
                "kind", F.coalesce("kind", "learned")
            )
        counts = [F.count_if(F.col("kind") == k).alias(k) for k in KINDS]
        best = F.array_max(F.array(*[F.struct(F.col(k).alias("n"), F.lit(k).alias("kind")) for k in KINDS]))
        contexts = (
            known.groupBy("context")
            .agg(F.count("*").alias("values"), *counts)
            .select("context", best.alias("best"), (best["n"] / (F.col("values") + 1)).alias("confidence"))
            .filter(F.col("best.n") >= MIN_SUPPORT)
            .select("context", F.col("best.kind").alias("kind"), "confidence")
        )
        doubt = F.exp(F.sum(F.log(1 - F.col("confidence"))))
        learned = stage_table(
            edges.filter(F.col("kind").isNull())
            .select("value", "context")
            .join(contexts, "context")
            .groupBy("value", "kind")
            .agg((1 - doubt).alias("confidence"), F.sum("confidence").alias("total"))
            .filter(F.col("confidence") >= MIN_CONFIDENCE)
            .join(places, "value")
            .filter(F.col("total") >= MIN_MEAN * F.col("places"))
            .groupBy("value")
            .agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind")),
            "identifiers",
        )
    return learned


def find_private_data(docs: DataFrame) -> DataFrame:
    """Add ``base`` and ``spans`` to every document.

    ``base`` holds the spans found by form, ``spans`` also the learned ones;
    both are array<struct<kind, start, end>> by kind and start. A learned span
    never overlaps one found by form. NULL and empty texts have none; equal
    rows get equal spans. Only ``doc_id`` and ``text`` are kept beside them.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = stage_table(
        find_by_form(docs.filter(F.col("text").rlike("[0-9@]"))).select(key.alias("key"), *KINDS, "other"), "private-data"
    )
    span = "array<struct<kind:string,start:bigint,end:bigint>>"
    base = F.concat(*[_labelled(kind) for kind in KINDS])
    overlaps = lambda s: F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    more = (
        found.select("key", base.alias("base"), F.explode("other").alias("s"))
        .join(learn_identifiers(found), F.col("s.value") == F.col("value"))
        .filter(~overlaps(F.col("s")))
        .groupBy("key")
        .agg(F.collect_set(F.struct("kind", "s.start", "s.end")).cast(span).alias("more"))
    )
    order = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    both = F.transform(
        F.array_sort(F.transform(F.concat("base", "more"), lambda s: F.struct(order[s["kind"]].alias("o"), s["start"], s["end"], s["kind"]))),
        lambda s: F.struct(s["kind"], s["start"], s["end"]),
    ).cast(span)
    spans = (
        found.select("key", base.alias("base"))
        .distinct()
        .filter(F.size("base") > 0)
        .join(more, "key", "full")
        .select("key", *[F.coalesce(c, F.array().cast(span)).alias(c) for c in ("base", "more")])
        .select("key", "base", both.alias("spans"))
    )
    spans = stage_table(spans, "private-spans")
    return (
        docs.withColumn("key", key)
        .join(spans, "key", "left")
        .select("doc_id", "text", *[F.coalesce(c, F.array().cast(span)).alias(c) for c in ("base", "spans")])
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets.

    Overlapping spans become one, named for the first of them.
    """
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    merged = F.aggregate(
        by_start,
        F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>"),
        lambda done, s: F.when(
            s["start"] < F.coalesce(F.get(done, F.size(done) - 1)["end"], F.lit(0)),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(
                    F.struct(
                        F.get(done, F.size(done) - 1)["start"].alias("start"),
                        F.greatest(F.get(done, F.size(done) - 1)["end"], s["end"]).alias("end"),
                        F.get(done, F.size(done) - 1)["kind"].alias("kind"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    masked = F.aggregate(
        merged,
        F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            s["end"].alias("at"),
            F.concat(
                acc["out"],
                F.substring(text, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int")),
                F.lit("["),
                F.upper(s["kind"]),
                F.lit("]"),
            ).alias("out"),
        ),
        lambda acc: F.concat(acc["out"], F.substring(text, (acc["at"] + 1).cast("int"), F.length(text))),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def find_private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind and all spans."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    found = find_private_data(docs)
    return found.select(
        "doc_id",
        *[_count("base", kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def masking_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: the documents with personal data masked in their texts."""
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    docs = docs.select(*columns).withColumn("_hash", F.xxhash64("text"))
    found = (
        find_private_data(docs)
        .filter(F.size("spans") > 0)
        .select("doc_id", F.xxhash64("text").alias("_hash"), "spans")
        .dropDuplicates(["doc_id", "_hash"])
        .withColumnsRenamed({"doc_id": "_id", "_hash": "_text_hash"})
    )
    found = stage_table(found, "masks")
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (docs["_hash"] == found["_text_hash"])
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(mask_spans(F.col("text"), F.col("spans")))
    return docs.join(found, same, "left").select(
        "doc_id",
        text.alias("text"),
        "lang",
        "source",
        F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.length(text).cast("bigint")).alias("n_chars"),
    )
