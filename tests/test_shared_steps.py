"""Costly steps that several results need are done once, and lines aren't moved for short lists."""

import datetime as dt
import os
from tillroll.operators.enrich import copied_to_tasks, sales_lines


def test_lines_are_not_moved_for_a_bounded_product_list(spark, tables):
    baskets, products = tables.baskets([{}, {"cart": [["P9", "1"], [None, "2"]]}]), tables.products([("P001", "Books", "Novel", 10.0)] * 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = {}
        for most in (2, 1):
            lines = sales_lines(baskets, tables.customers(), copied_to_tasks(products, most), tables.shops())
            found[most] = sorted(map(str, lines.collect()))
            assert ("BroadcastHashJoin" in lines._jdf.queryExecution().executedPlan().toString()) == (most == 2)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found[1] == found[2] and len(found[1]) == 4
