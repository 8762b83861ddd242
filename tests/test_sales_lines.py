"""Flattening, parsing and enrichment of baskets into sales lines."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import ts
from tillroll.operators.cart import explode_cart, nest_lines
from tillroll.operators.enrich import sales_lines
from tillroll.operators.weekly import weekly_totals
from tillroll.schemas import SALES


def _lines(tables, baskets, customers=None, products=None, shops=None):
    return sales_lines(
        tables.baskets(baskets),
        tables.customers(customers),
        tables.products(products),
        tables.shops(shops),
    )


def test_schema_and_simple_line(tables):
    df = _lines(tables, [{}])
    assert df.schema == SALES
    row = df.collect()[0]
    assert row.date == ts("2024-03-06 10:00:00")
    assert (row.customer_name, row.product_name, row.category, row.shop_name) == (
        "Ann Example", "Novel", "Books", "Shop_Town")
    assert row.price_paid == 10.0


def test_empty_null_and_broken_carts_give_no_lines(tables):
    df = _lines(tables, [{"cart": []}, {"cart": None}, {"date": None, "shop_id": None, "cart": None}])
    assert df.count() == 0


def test_bad_values_become_null_without_errors(spark, tables):
    # Made-up malformed till values.
    baskets = [
        {"date": "x", "cart": [["P001"], ["P001", "x"], [None, "1.00"], ["P001", None]]},
        {"date": "2024-02-30 10:00:00", "cart": [["P001", "12,50"], ["P001", "5d"], ["P001", "1e5"],
                                                 ["P001", " 5"], ["P001", "NaN"], ["P001", ""]]},
        {"date": "06/03/2024 10:00", "cart": [["P001", "+5"], ["P001", "5."], ["P001", ".5"], ["P001", "-0.00"]]},
        {"date": "2024-03-06T10:00:00", "cart": [["P001", "1.2.3"]]},
    ]
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            rows = _lines(tables, baskets).collect()
        finally:
            spark.conf.set("spark.sql.ansi.enabled", "true")
        assert all(r.date is None for r in rows)
        found = Counter((r.transaction_id, r.product_id, r.price_paid) for r in rows)
        assert found == Counter(
            [("T00000", "P001", None)] * 3 + [("T00000", None, 1.0)] + [("T00001", "P001", None)] * 6
            + [("T00002", "P001", p) for p in (5.0, 5.0, 0.5, -0.0)] + [("T00003", "P001", None)]
        )


def test_dimension_fan_out_and_unknown_ids(tables):
    products = [("P001", "Books", "Novel", 10.0), ("P001", "Books", "Novel v2", 11.0)]
    df = _lines(tables, [{"cart": [["P001", "1.00"], ["P404", "2.00"]], "purchaser_id": "C404"}],
                products=products)
    rows = sorted(df.collect(), key=lambda r: (r.product_id, r.product_name or ""))
    assert [(r.product_id, r.product_name) for r in rows] == [
        ("P001", "Novel"), ("P001", "Novel v2"), ("P404", None)]
    assert all(r.customer_name is None for r in rows)


def test_text_is_kept_exactly(tables):
    # Made-up names with spaces, case and combining characters.
    name = " Aná  MARIA "
    df = _lines(tables, [{}], customers=[("C001", name, None, None)],
                products=[("P001", "books ", "Novel", 1.0)])
    row = df.collect()[0]
    assert row.customer_name == name and row.category == "books "


def test_weeks_start_on_thursday_and_null_times_drop(tables):
    df = _lines(tables, [
        {"date": "2024-03-06 23:59:59"}, {"date": "2024-03-07 00:00:00"}, {"date": None},
    ])
    weeks = sorted(r.week_start for r in weekly_totals(df, ["customer_name"]).collect())
    assert weeks == [dt.datetime(2024, 2, 29), dt.datetime(2024, 3, 7)]


def test_weeks_ignore_session_time_zone(spark, tables):
    df = _lines(tables, [{"date": "2024-03-10 02:30:00"}])
    expected = weekly_totals(df, ["customer_name"]).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert weekly_totals(df, ["customer_name"]).collect() == expected
        assert df.collect()[0].date == ts("2024-03-10 02:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_money_sums_are_exact(tables):
    df = _lines(tables, [{"cart": [["P001", "0.10"], ["P001", "0.20"]]}])
    assert weekly_totals(df, ["customer_name"]).collect()[0].weekly_sales == 0.3


def test_explode_equals_fact_projection_when_ids_unique(tables):
    b = tables.baskets([{"cart": [["P001", "1.00"], ["P001", "1.00"]]}, {"cart": [["P002", "x"]]}])
    lines = explode_cart(b)
    fact = sales_lines(b, tables.customers(), tables.products(), tables.shops())
    cols = lines.columns
    assert sorted(map(tuple, lines.collect())) == sorted(map(tuple, fact.select(*cols).collect()))


def test_nest_then_explode_keeps_the_multiset(tables):
    b = tables.baskets([
        {"cart": [["P002", "2.00"], ["P001", "1.00"], ["P001", "1.00"], [None, None]]},
        {"transaction_id": "T00000", "cart": [["P003", "3.00"]]},
        {"date": None, "cart": [["P001", "-1.00"]]},
    ])
    lines = explode_cart(b)
    nested = nest_lines(lines)
    again = nested.select(
        "transaction_id", "date", "shop_id", "purchaser_id", F.explode("cart").alias("e")
    ).select("transaction_id", "date", "shop_id", "purchaser_id", "e.product_id", "e.price_paid")
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(map(tuple, lines.collect()), key=key) == sorted(map(tuple, again.collect()), key=key)
    first = [r for r in nested.collect() if r.n_entries == 5][0]
    assert [e.product_id for e in first.cart] == [None, "P001", "P001", "P002", "P003"]
