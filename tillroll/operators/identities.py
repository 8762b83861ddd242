"""Loyalty accounts that belong to one person, despite small differences in spelling.

Two texts that few edits turn into each other are equal once as many characters
are left out of each. So every text is filed under all it can become that way,
and only texts with a key in common are compared: none is missed, and texts that
merely share a domain or a surname never meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.components import connect
from tillroll.sources.sinks import stage_table

NAME_EDITS, EMAIL_EDITS = 1, 2

#: Keys are made from so many first characters, so no text has more than 276 of them.
#: Texts that are alike as a whole have a key in common there too.
KEY_CHARS = 24

#: Texts whose keys a task holds at one time.
ROWS_AT_ONCE = 500


@F.pandas_udf(T.StringType())
def _decompose(text: pd.Series) -> pd.Series:
    """Letters and accents as characters of their own, which Spark's functions cannot do."""
    return text.str.normalize("NFD")


def fold_spelling(text: Column | str) -> Column:
    """Text in lower case, without accents and outer white space."""
    bare = F.regexp_replace(_decompose(F.lower(text)), r"\p{M}+", "")
    return F.regexp_replace(bare, r"(?U)^\s+|\s+$", "")


def with_near_keys(rows: DataFrame, column: str, edits: int) -> DataFrame:
    """The rows once per ``key``; texts that so many edits make equal share at least one.

    The spaces stand for the end of a text, so fewer characters may be left out.
    """

    def keys(text: str) -> list[str]:
        start = (text + " " * edits)[:KEY_CHARS]
        return list({"".join(kept).rstrip(" ") for kept in combinations(start, len(start) - edits)})

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[at : at + ROWS_AT_ONCE]
                yield part.assign(key=part[column].map(keys)).explode("key")

    schema = T.StructType([*rows.schema.fields, T.StructField("key", T.StringType())])
    # Few rows become many, so they are spread before, and never broadcast by their size before.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, column).mapInPandas(explode, schema).withColumn("key", F.xxhash64("key")).hint("merge")


def _alike(a: Column | str, b: Column | str, edits: int) -> Column:
    """Whether at most so many edits turn ``a`` into ``b``; beyond them Spark returns -1."""
    return F.levenshtein(a, b, edits) >= 0


def similar_emails(emails: DataFrame) -> DataFrame:
    """Pairs (``email``, ``other``) of different, similar e-mails, each pair once."""
    keyed = with_near_keys(emails, "email", EMAIL_EDITS)
    others = keyed.select(F.col("email").alias("other"), "key")
    return (
        keyed.join(others.hint("merge"), "key")
        .where(F.col("email") < F.col("other"))
        .where(_alike("email", "other", EMAIL_EDITS))
        .select("email", "other")
        .distinct()
    )


def link_accounts(customers: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between ids whose names and e-mails are both similar.

    Accounts of equal name and e-mail are linked to the first of them. The others
    meet only under a similar e-mail and a key of their names together, so neither
    a common name nor an address that many accounts share makes a large group.
    """
    folded = customers.select("customer_id", fold_spelling("name").alias("name"), fold_spelling("email").alias("email"))
    accounts = stage_table(folded.where("customer_id is not null and name != '' and email != ''").distinct(), "accounts")
    spellings = stage_table(accounts.groupBy("name", "email").agg(F.min("customer_id").alias("first_id")), "spellings")
    equal = accounts.join(spellings, ["name", "email"]).where("customer_id != first_id").select("customer_id", "first_id")

    emails = spellings.select("email").distinct()
    near = similar_emails(emails).union(emails.select("email", F.col("email").alias("other")))
    keyed = with_near_keys(spellings, "name", NAME_EDITS)
    others = keyed.select(
        F.col("email").alias("other"), "key", F.col("name").alias("other_name"), F.col("first_id").alias("other_id")
    )
    similar = (
        keyed.join(near, "email")
        .join(others.hint("merge"), ["other", "key"])
        .where("first_id != other_id")
        .where(_alike("name", "other_name", NAME_EDITS))
        .select("first_id", "other_id")
    )
    return equal.union(similar).toDF("a", "b").distinct()


def resolve_identities(customers: DataFrame) -> DataFrame:
    """The person behind every account: ``customer_id``, ``person_id``, ``accounts``.

    A person is named for the first of their ids. Linked ids are one person, over
    any number of steps. An account without a name or e-mail stays on its own,
    unless another row of the same id has both.
    """
    persons = stage_table(connect(link_accounts(customers)), "persons")
    sizes = persons.groupBy("group_id").agg(F.count("*").alias("accounts"))
    return (
        customers.select("customer_id")
        .distinct()
        .join(persons.join(sizes, "group_id").withColumnRenamed("id", "customer_id"), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("person_id"),
            F.coalesce("accounts", F.lit(1)).alias("accounts"),
        )
    )
