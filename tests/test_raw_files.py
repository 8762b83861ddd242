"""Raw CSV and JSON-lines files to stored tables."""

import datetime as dt
import os
from collections import Counter

import pytest

from tillroll import schemas
from tillroll.operators.enrich import sales_lines
from tillroll.plans import ingest, raw_files
from tillroll.sources import read_csv, read_parquet, write_csv, write_jsonl


def _rows(df):
    return Counter(map(str, df.collect()))


@pytest.fixture()
def raw(tables, scratch):
    """Awkward master data, made up for the test, as raw files without baskets."""
    customers = tables.customers([("C001", ' Ann "A", x\ny ', "", dt.date(2024, 1, 2)), ("C002", None, None, None), ("C003", "Zoë", '""', None)])
    products = tables.products([("P001", "Books ", "a\r\nb", 10.0), ("P002", None, "", None), ("007", "Toys", "\\", 0.1)])
    promotions = tables.promotions([("PROMO001", "P001", dt.date(2024, 1, 1), None, 0.1)] * 2)
    for name, table in (("customers", customers), ("products", products), ("shops", tables.shops()), ("promotions", promotions)):
        write_csv(table, f"{scratch}/{name}.csv")
    return scratch, customers, products, promotions


def test_fact_from_raw_files_equals_the_fact_from_tables(spark, tables, raw):
    folder, customers, products, promotions = raw
    baskets = tables.baskets([{"purchaser_id": c, "cart": [["P001", "1.50"], ["P002", "n/a"], ["007", None], ["P001"]]} for c in ("C001", "C002", "C003", "")]
                             + [{"cart": None}, {"cart": []}, {"date": "é \"x\"\n", "cart": [["P001", ""]]}])
    write_jsonl(baskets, f"{folder}/baskets.jsonl")
    expected = _rows(sales_lines(baskets, customers, products, tables.shops()))
    assert _rows(raw_files.ingest_raw_files(spark, folder, f"{folder}/out")) == expected
    assert _rows(read_parquet(spark, f"{folder}/out/promotions", schemas.PROMOTIONS)) == _rows(promotions)
    assert _rows(raw_files.ingest_raw_files(spark, folder, f"{folder}/out")) == expected  # replaces, not adds


def test_broken_lines_give_nothing_and_numbers_are_prices(spark, raw):
    lines = [
        '{"transaction_id": "T1", "date": "2024-03-06 10:00:00", "shop_id": "S000", "cart": [["P001", 20.5], ["P001", "20.50"], ["P001", -3]]}',
        '{"transaction_id": "T2", "cart": [["P001", 1.0]], "date": "2024-0',
        '{"transaction_id": "T3", "cart": [["P001", 1.0]]} and more',
        '{"transaction_id": "T4", "cart": [["P001", 1.0]], "received_at": 17}',
        '{"transaction_id": "T5", "cart": "none"}',
        "", "null", "no json", '["T6"]',
    ]
    os.makedirs(f"{raw[0]}/baskets.jsonl")
    with open(f"{raw[0]}/baskets.jsonl/part-0", "w") as f:
        f.write("\n".join(lines))
    fact = raw_files.ingest_raw_files(spark, raw[0], f"{raw[0]}/out")
    assert sorted((r.transaction_id, r.price_paid) for r in fact.collect()) == [("T1", -3.0), ("T1", 20.5), ("T1", 20.5), ("T4", 1.0)]


def test_large_csv_without_line_breaks_is_read_by_many_tasks(spark, scratch):
    wide = spark.range(60_000).selectExpr("concat('C', id) customer_id", "repeat('x', 100) name", "concat('a,\"', id) email", "date'2024-01-02' join_date")
    write_csv(wide.coalesce(1), f"{scratch}/wide")
    write_csv(wide.limit(2).selectExpr("customer_id", "'a\nb' name", "email", "join_date"), f"{scratch}/broken")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        back = read_csv(spark, f"{scratch}/wide", schemas.CUSTOMERS)
        assert back.rdd.getNumPartitions() > 4
        assert back.exceptAll(wide).isEmpty() and back.count() == 60_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r.name for r in read_csv(spark, f"{scratch}/broken", schemas.CUSTOMERS).collect()} == {"a\nb"}


def test_types_are_inferred_without_a_schema(spark, scratch):
    table = spark.createDataFrame([("007a", 1, 2.5, dt.date(2024, 1, 2))], "id string, n int, x double, day date")
    write_csv(table, f"{scratch}/inferred")
    back = read_csv(spark, f"{scratch}/inferred")
    assert dict(back.dtypes) == dict(table.dtypes) and back.collect() == table.collect()


def test_job_from_tables_matches(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    for name in ("customers", "products", "shops", "promotions"):
        write_csv(read_parquet(spark, f"{base}/{name}.parquet", schemas.RAW_SCHEMAS[name]), f"{scratch}/{name}.csv")
    write_jsonl(read_parquet(spark, f"{base}/baskets.parquet", schemas.BASKETS), f"{scratch}/baskets.jsonl")
    assert _rows(raw_files.ingest_raw_files(spark, scratch, f"{scratch}/out")) == _rows(ingest.prepare_sales(spark, base, f"{scratch}/fact"))
