"""Accounts of one person against a comparison of all pairs. Names and addresses are made up."""

import random
import unicodedata

from tillroll import schemas
from tillroll.operators.identities import resolve_identities


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _fold(text):
    bare = (c for c in unicodedata.normalize("NFD", (text or "").lower()) if not unicodedata.category(c).startswith("M"))
    return "".join(bare).strip()


def _persons(rows):
    """Compare every pair of rows, and join groups until nothing changes."""
    person = {r[0]: r[0] for r in rows}
    folded = [(r[0], _fold(r[1]), _fold(r[2])) for r in rows]
    folded = [r for r in folded if r[1] and r[2]]
    for i, a in enumerate(folded):
        for b in folded[:i]:
            if person[a[0]] != person[b[0]] and _distance(a[1], b[1]) <= 1 and _distance(a[2], b[2]) <= 2:
                low, high = sorted((person[a[0]], person[b[0]]))
                person = {k: low if v == high else v for k, v in person.items()}
    sizes = list(person.values())
    return {(k, v, sizes.count(v)) for k, v in person.items()}


def _resolve(spark, rows):
    table = spark.createDataFrame([(i, name, email, None) for i, name, email in rows], schemas.CUSTOMERS)
    found = [tuple(r) for r in resolve_identities(table).collect()]
    assert len(found) == len(set(found))
    return set(found)


def _misspell(chance, text, edits):
    for _ in range(edits):
        at = chance.randrange(len(text) + 1)
        text = text[:at] + chance.choice(["", "x", "é", " "]) + text[at + chance.randrange(2):]
    return text


def test_persons_equal_a_comparison_of_all_pairs(spark):
    chance = random.Random(8)
    names = ["Ann Example", "Ann Exampel", "Zoë Sample", "Bo"]
    emails = ["ann.example@example.com", "a@b.c", "zoe@example.org", "long." * 9 + "name@example.com", "x" * 22, "y" * 23]
    rows = [
        (f"C{chance.randrange(260):03}", _misspell(chance, chance.choice(names), chance.randrange(3)),
         _misspell(chance, chance.choice(emails), chance.randrange(5)))
        for _ in range(300)
    ]
    expected = _persons(rows)
    assert _resolve(spark, rows) == expected
    assert len({p for _, p, _ in expected}) > 20 and max(n for _, _, n in expected) > 5


def test_odd_accounts(spark):
    rows = [
        ("C1", "Ann", "ann@example.com"),
        ("C1", "Ann", "ann@example.com"),
        ("C2", " ÁNN ", "ANN@example.com "),
        ("C3", "Ann", None),
        ("C4", "", "ann@example.com"),
        ("C5", None, None),
        ("C5", "Anne", "ann@example.co"),  # an id is linked by any of its rows
        ("C6", "Ann", "anna12@example.com"),  # three edits
    ]
    alone = {(c, c, 1) for c in ("C3", "C4", "C6")}
    assert _resolve(spark, rows) == alone | {(c, "C1", 3) for c in ("C1", "C2", "C5")}
    assert _resolve(spark, rows[3:4]) == {("C3", "C3", 1)}
    assert _resolve(spark, []) == set()


def test_one_name_and_one_address_shared_by_many(spark):
    """Hundreds of different people under one name, and under one address, stay apart."""
    chance = random.Random(9)
    word = lambda: "".join(chance.choices("abcdefghij", k=12))
    rows = [(f"A{i:03}", "Ann Example", f"{word()}@example.com") for i in range(600)]
    rows += [(f"B{i:03}", word(), "office@example.com") for i in range(600)]
    rows += [("C1", rows[7][1], "x" + rows[7][2]), ("C2", rows[607][1] + "s", "office@example.com")]
    pairs = {(i, p) for i, p, n in _resolve(spark, rows) if n > 1}
    assert pairs == {("A007", "A007"), ("C1", "A007"), ("B007", "B007"), ("C2", "B007")}
