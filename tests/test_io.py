"""File round trips, stored tables, merges and arrival-window loads."""

import pytest
import time
import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.enrich import sales_lines
from tillroll.plans import daily, ingest
from tillroll.sources import read_csv, read_jsonl, write_csv, write_jsonl


def _frozen(v):
    return tuple(_frozen(x) for x in v) if isinstance(v, (list, tuple)) else v


def _multiset(df):
    return Counter(_frozen(tuple(r)) for r in df.collect())


def test_csv_round_trip_keeps_every_value(spark, scratch):
    # Made-up customer rows with awkward text.
    rows = [
        ("C001", " Ann ", "ANN@EXAMPLE.COM", dt.date(2020, 1, 2)),
        ("C002", "", None, None),
        ("C003", None, "", dt.date(2025, 6, 30)),
        ("C004", 'Quote "q", comma', "x\\y@example.org", None),
        ("C005", "Zoë Ångström", "z" * 300 + "@example.net", None),
        ("C006", "multi\nline", None, None),
        ("C001", " Ann ", "ANN@EXAMPLE.COM", dt.date(2020, 1, 2)),
    ]
    df = spark.createDataFrame(rows, schemas.CUSTOMERS)
    path = os.path.join(scratch, "customers_csv")
    write_csv(df, path)
    write_csv(df, path)  # replacing earlier output
    assert _multiset(read_csv(spark, path, schemas.CUSTOMERS)) == _multiset(df)


def test_jsonl_round_trip_keeps_carts(spark, tables, scratch):
    b = tables.baskets([
        {"cart": [["P001", "1.50"], ["P001"], [None, "2.00"], ["P002", None], None]},
        {"cart": []},
        {"cart": None, "date": None},
        {"received_at": dt.datetime(2024, 1, 1, 0, 0, 0, 123456)},
    ])
    path = os.path.join(scratch, "baskets_jsonl")
    write_jsonl(b, path)
    back = read_jsonl(spark, path, schemas.BASKETS)
    assert _multiset(back) == _multiset(b)
    lines = spark.read.text(path).count()
    assert lines == 4


def test_prepare_sales_writes_and_replaces(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "fact")
    first = ingest.prepare_sales(spark, base, out).count()
    again = ingest.prepare_sales(spark, base, out)
    assert again.count() == first
    assert again.schema == schemas.SALES


def test_quarantine_splits_rows(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "checked")
    bad = ingest.quarantine_bad_baskets(spark, base, out)
    clean = ingest.clean_baskets(spark, out)
    total = spark.read.parquet(os.path.join(base, "baskets.parquet")).count()
    assert bad.count() + clean.count() == total
    assert bad.where(F.size("reasons") == 0).count() == 0


def test_quarantine_of_no_baskets_is_empty(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    folder = os.path.join(scratch, "raw")
    for name in ("customers", "products", "shops", "promotions", "baskets"):
        table = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
        table.limit(0 if name == "baskets" else 10).write.parquet(os.path.join(folder, f"{name}.parquet"))
    assert ingest.quarantine_bad_baskets(spark, folder, os.path.join(scratch, "out")).count() == 0
    assert ingest.clean_baskets(spark, os.path.join(scratch, "out")).columns == schemas.BASKETS.fieldNames()


@pytest.mark.parametrize("zone", ["Europe/Berlin", "America/New_York"])
def test_arrival_bounds_ignore_the_host_time_zone(spark, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        bound = spark.range(1).select(ingest._zoneless(dt.datetime(2025, 1, 1)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert bound == "2025-01-01 00:00:00"


def _upserted_expected(spark, baskets, t):
    latest = baskets.groupBy("transaction_id").agg(F.max("received_at").alias("m"))
    kept = baskets.join(latest, (baskets.transaction_id == latest.transaction_id) & (baskets.received_at == latest.m), "left_semi").distinct()
    return sales_lines(kept, t["customers"], t["products"], t["shops"])


def test_upsert_is_idempotent_and_order_free(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    t = {n: spark.read.parquet(os.path.join(base, f"{n}.parquet")) for n in ("customers", "products", "shops")}
    baskets = spark.read.schema(schemas.BASKETS).parquet(os.path.join(base, "baskets.parquet"))
    expected = _multiset(_upserted_expected(spark, baskets, t))

    one = os.path.join(scratch, "one")
    daily.merge_baskets(spark, baskets, t["customers"], t["products"], t["shops"], one)
    again = daily.merge_baskets(spark, baskets, t["customers"], t["products"], t["shops"], one)
    assert _multiset(again) == expected

    # Newer versions first, older versions later: the older rows must not win.
    newer = baskets.where(F.col("received_at") >= F.lit("2025-01-01").cast("timestamp_ntz"))
    older = baskets.where(F.col("received_at") < F.lit("2025-01-01").cast("timestamp_ntz"))
    two = os.path.join(scratch, "two")
    daily.merge_baskets(spark, newer, t["customers"], t["products"], t["shops"], two)
    result = daily.merge_baskets(spark, older, t["customers"], t["products"], t["shops"], two)
    assert _multiset(result) == expected


def test_arrival_windows_add_up_and_rerun_cleanly(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "by_arrival")
    cut = dt.datetime(2024, 9, 1)
    ingest.load_arrival_window(spark, base, dt.datetime(2000, 1, 1), cut, out)
    ingest.load_arrival_window(spark, base, cut, dt.datetime(2100, 1, 1), out)
    ingest.load_arrival_window(spark, base, dt.datetime(2000, 1, 1), cut, out)  # re-run after a stop
    empty = ingest.load_arrival_window(spark, base, dt.datetime(1990, 1, 1), dt.datetime(1991, 1, 1), out)
    assert empty.count() == 0
    stored = spark.read.parquet(out).drop("arrival_window")
    full = ingest.prepare_sales(spark, base, os.path.join(scratch, "fact"))
    assert _multiset(stored.select(*schemas.SALES_COLUMNS)) == _multiset(full)


def test_merge_clears_a_day_whose_new_version_has_no_lines(spark, tables, scratch):
    first = tables.baskets([{"transaction_id": "T1", "received_at": dt.datetime(2024, 3, 6, 11),
                             "cart": [["P001", "1.00"], ["P001", "2.00"]]}])
    again = tables.baskets([{"transaction_id": "T1", "received_at": dt.datetime(2024, 3, 9, 11), "cart": []}])
    dims = (tables.customers(), tables.products(), tables.shops())
    table = os.path.join(scratch, "merge")
    assert daily.merge_baskets(spark, first, *dims, table).count() == 2
    assert daily.merge_baskets(spark, again, *dims, table).count() == 0
    assert daily.merge_baskets(spark, first, *dims, table).count() == 0  # older version loses
    assert daily.refresh_summary(spark, table).count() == 0


def _files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_merges_and_summary_touch_only_changed_days(spark, tables, scratch):
    dims = (tables.customers(), tables.products(), tables.shops())
    table = os.path.join(scratch, "daily")
    row = lambda i, day, price, received: {"transaction_id": f"T{i}", "date": day and f"2024-03-{day} 10:00:00", "cart": [["P001", price]],
                                           "received_at": dt.datetime(2024, 3, received)}
    batches = [
        [row(1, "01", "1.00", 2), row(2, "02", "5.00", 3), row(3, None, "7.00", 3), row(4, "04", "-2.50", 5)],
        [row(1, "02", "1.50", 6), row(4, "04", "-2.50", 5)],  # the first sale moves to another day
        [row(3, "03", "8.00", 7), row(1, "01", "1.00", 2)],  # an undated sale gets a date, an old version comes again
        [row(1, "01", "1.75", 8)],  # and the first sale moves back
    ]
    expected = [
        {1: 1.0, 2: 5.0, None: 7.0, 4: -2.5},
        {2: 6.5, None: 7.0, 4: -2.5},
        {2: 6.5, 3: 8.0, 4: -2.5},
        {1: 1.75, 2: 5.0, 3: 8.0, 4: -2.5},
    ]
    unchanged = None
    for batch, sales in zip(batches, expected):
        daily.merge_baskets(spark, tables.baskets(batch), *dims, table)
        found = {r.sale_date and r.sale_date.day: r for r in daily.refresh_summary(spark, table).collect()}
        assert {day: r.net_sales for day, r in found.items()} == sales
        assert (found[4].gross_sales, found[4].returned_sales, found[4].line_count) == (0.0, -2.5, 1)
        fourth = {f: t for name in ("fact", "daily_sales") for f, t in _files(os.path.join(table, name, "sale_day=2024-03-04")).items()}
        assert unchanged in (None, fourth) and fourth
        unchanged = fourth
    before = _files(table)
    daily.merge_baskets(spark, tables.baskets([r for b in batches for r in b]), *dims, table)
    daily.refresh_summary(spark, table)
    assert _files(table) == before


def test_changes_of_a_stopped_run_are_taken_in_later(spark, tables, scratch):
    dims = (tables.customers(), tables.products(), tables.shops())
    table = os.path.join(scratch, "stopped")
    baskets = tables.baskets([{"cart": [["P001", "3.00"]]}])
    daily.log_baskets(baskets, table)  # and the run stops here
    assert daily.merge_baskets(spark, baskets, *dims, table).count() == 1
    assert daily.refresh_summary(spark, table).first().net_sales == 3.0


def test_rerun_of_an_emptied_window_clears_it(spark, tables, scratch):
    base = os.path.join(scratch, "pos")
    tables.customers().write.parquet(os.path.join(base, "customers.parquet"))
    tables.products().write.parquet(os.path.join(base, "products.parquet"))
    tables.shops().write.parquet(os.path.join(base, "shops.parquet"))
    tables.promotions([]).write.parquet(os.path.join(base, "promotions.parquet"))
    baskets = os.path.join(base, "baskets.parquet")
    tables.baskets([{}, {"received_at": dt.datetime(2024, 5, 1)}]).write.parquet(baskets)
    out = os.path.join(scratch, "windows")
    window = (dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1))
    assert ingest.load_arrival_window(spark, base, *window, out).count() == 1
    tables.baskets([{"received_at": dt.datetime(2024, 5, 1)}]).write.mode("overwrite").parquet(baskets)
    assert ingest.load_arrival_window(spark, base, *window, out).count() == 0
    assert spark.read.parquet(out).count() == 0
