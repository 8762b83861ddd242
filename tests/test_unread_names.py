"""Reports that read no names still count sales as often as an id is listed."""

import pytest

from tillroll.plans import reports


@pytest.fixture()
def many_customers(spark, tables, scratch):
    customers = [(f"C{i:05d}", f"Name {i * 7919 % 100003}", None, None) for i in range(5000)]
    tables.baskets([{"purchaser_id": "C00001"}, {"purchaser_id": "C00002"}, {"purchaser_id": None}]).write.parquet(f"{scratch}/baskets.parquet")
    tables.customers([*customers, customers[1]]).write.parquet(f"{scratch}/customers.parquet")
    tables.products().write.parquet(f"{scratch}/products.parquet")
    tables.shops().write.parquet(f"{scratch}/shops.parquet")
    tables.promotions([]).write.parquet(f"{scratch}/promotions.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "6000")  # the customers are larger
    yield scratch
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("report", [reports.weekly_product_sales, reports.weekly_shop_sales])
def test_sales_are_not_shuffled_for_unread_names(spark, many_customers, report):
    result = report(spark, many_customers)
    assert "hashpartitioning(purchaser_id" not in result._jdf.queryExecution().executedPlan().toString()
    assert [r.weekly_sales for r in result.collect()] == [40.0]
