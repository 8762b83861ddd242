"""Report semantics on small hand-built sales lines."""


from tests.conftest import ts
from tillroll.operators import ranking, weekly


def test_average_covers_active_weeks_only(tables):
    sales = tables.sales([
        {"product_id": "P1", "product_name": "a", "date": ts("2024-03-07 10:00:00"), "price_paid": 10.0},
        {"product_id": "P1", "product_name": "a", "date": ts("2024-04-11 10:00:00"), "price_paid": 30.0},
        {"product_id": "P1", "product_name": "a", "date": None, "price_paid": 500.0},
        {"product_id": "P2", "product_name": "b", "date": ts("2024-04-11 10:00:00"), "price_paid": None},
    ])
    got = {r.product_id: r.avg_weekly_sales for r in weekly.average_weekly(sales, ["product_id", "product_name"]).collect()}
    assert got == {"P1": 20.0, "P2": None}


def _averages(spark, values):
    rows = [(f"P{i}", "n", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "product_id string, product_name string, avg_weekly_sales double")


def test_sort_report_orders_and_places_nulls(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 3.0)], "category string, return_rate double")
    out = [r.category for r in ranking.sort_report(df, ranking.REPORT_ORDERS["category_return_rate"]).collect()]
    assert out == ["c", "a", "b"]
    asc = [r.category for r in ranking.sort_report(df, [("return_rate", False)]).collect()]
    assert asc == ["b", "a", "c"]
