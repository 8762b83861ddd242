"""Every job with an SQL statement of its result, checked against DuckDB."""

import collections
import decimal
import math
import os

import duckdb
import pytest

from tillroll.plans import  promotions

TABLES = ["baskets", "customers", "products", "shops", "promotions"]
HELPERS = {"FLAGGED_SQL", "SALES_LINES_SQL", "MONEY_SUM_SQL", "WEEK_START_SQL"}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _folders(root):
    return [os.path.join(root, f) for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, f))]


def test_class_comparison_matches_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    found = promotions.promotion_impact_significance(spark, folder).drop("p_value").collect()
    expected = [con.execute(sql).fetchone() for sql in (promotions.PRODUCT_CLASS_COMPARISON_SQL, promotions.SHOP_CLASS_COMPARISON_SQL)]
    assert [r[:3] for r in map(tuple, found)] == [r[:3] for r in expected]
    assert [list(r)[3:] for r in found] == [pytest.approx(r[3:]) for r in expected]
