"""Merging baskets and summing their lines moves few rows, with the same result for short and long lists."""

import datetime as dt

import pytest

from tests.conftest import ts
from tillroll import schemas
from tillroll.operators.monthly import monthly_sales
from tillroll.plans import daily


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _basket(id_, day, price, minute, buyer="C001"):
    at = dt.datetime(2024, 3, 9, 10, minute)
    return {"transaction_id": id_, "date": f"2024-03-0{day} 10:00:00", "cart": [["P001", price]], "received_at": at, "purchaser_id": buyer}


@pytest.mark.parametrize("most_copied", [2_000_000, 1, 0])
def test_merges_agree_for_short_and_long_lists(tables, spark, scratch, monkeypatch, most_copied):
    monkeypatch.setattr(daily, "MOST_COPIED_ROWS", most_copied)
    moved, again, single = _basket("T1", 2, "2", 2), _basket("T2", 1, "5", 3), _basket("T3", 3, "7", 1, None)
    first = [_basket("T1", 1, "1", 1), moved, moved, _basket("T2", 1, "4", 1), again, single]
    second = [*first, _basket("T3", 1, "8", 4), _basket("T2", 1, "6", 2), _basket("T4", 4, "9", 1, "C002")]
    customers = tables.customers([("C001", "Ann Example", None, None)] * 2 + [("C002", "Bo Example", None, None)])
    dims = [customers, tables.products(), tables.shops()]
    found = lambda: sorted((r.transaction_id, r.date.day, r.price_paid) for r in daily.stored_fact(spark, scratch).collect())
    daily.merge_baskets(spark, tables.baskets(first), *dims, scratch)
    assert found() == [("T1", 2, 2.0)] * 2 + [("T2", 1, 5.0)] * 2 + [("T3", 3, 7.0)]
    daily.merge_baskets(spark, tables.baskets(second), *dims, scratch)
    assert found() == [("T1", 2, 2.0)] * 2 + [("T2", 1, 5.0)] * 2 + [("T3", 1, 8.0)] * 2 + [("T4", 4, 9.0)]


def test_logged_days_fall_into_lines_where_they_lie(tables, spark, scratch):
    daily.log_baskets(tables.baskets([{}, {}]), scratch)
    log = spark.read.schema(daily._LOG).parquet(f"{scratch}/baskets")
    lines = daily.day_lines(log, tables.customers(), tables.products(), tables.shops(), 2)
    assert lines.count() == 2 and "hashpartitioning" not in _plan(lines)


def test_daily_summary_moves_lines_once(tables):
    line = {"transaction_id": "T1", "shop_id": "S1", "category": "Toys", "date": ts("2024-03-01 10:00:00"), "price_paid": 2.0}
    lines = tables.sales([line, line]).selectExpr("*", "cast(date as date) as sale_day")
    summary = daily.summarize_days(lines, 1)
    assert [(r.line_count, r.basket_count, r.net_sales) for r in summary.collect()] == [(2, 1, 4.0)]
    assert _plan(summary).count("Exchange hashpartitioning") == 1


def test_monthly_report_moves_each_line_once_for_all_levels(tables, spark, scratch):
    line = {"transaction_id": "T1", "shop_id": "S1", "category": "Toys", "date": ts("2024-03-01 10:00:00"), "price_paid": 2.0}
    tables.sales([line, line | {"category": "Books"}, line | {"transaction_id": None}]).write.parquet(f"{scratch}/lines")
    report = monthly_sales(spark.read.schema(schemas.SALES).parquet(f"{scratch}/lines"), tables.shops())
    assert {(r.level, r.category, r.basket_count, r.net_sales) for r in report.collect()} == {
        ("total", None, 1, 6.0), ("location", None, 1, 6.0), ("shop", None, 1, 6.0), ("category", "Toys", 1, 4.0), ("category", "Books", 1, 2.0),
    }
    # Rows are multiplied by levels in Expand, which reads what was added up.
    below = _plan(report).split("Expand")[-1]
    assert "HashAggregate" in below and "transaction_id" in below.split("Exchange", 1)[1]
