"""Shared inputs of the jobs and the sales-line fact in SQL."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.operators.enrich import repeated_ids, sales_lines
from tillroll.sources import load_tables, path_exists, read_parquet, read_table, stage_table

# The sales-line fact over the raw tables, as a SQL common table expression
# (DuckDB dialect): one row per cart entry, strict time and price parsing,
# left joins to the three dimensions.
SALES_LINES_TEMPLATE = r"""
sales_lines AS (
  SELECT l.transaction_id, l.date, l.shop_id, s.name AS shop_name,
         l.purchaser_id, c.name AS customer_name,
         l.product_id, p.name AS product_name, p.category, l.price_paid
  FROM (
    SELECT transaction_id,
           CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS date,
           shop_id, purchaser_id,
           entry[1] AS product_id,
           CASE WHEN regexp_full_match(entry[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(entry[2] AS DOUBLE) END AS price_paid
    FROM (SELECT transaction_id, date, shop_id, purchaser_id, unnest(cart) AS entry
          FROM {source})
  ) l
  LEFT JOIN shops s ON l.shop_id = s.shop_id
  LEFT JOIN customers c ON l.purchaser_id = c.customer_id
  LEFT JOIN products p ON l.product_id = p.product_id
)"""


def sales_lines_sql(source: str = "baskets") -> str:
    """The sales-line CTE over basket rows taken from relation ``source``."""
    return SALES_LINES_TEMPLATE.replace("{source}", source)


SALES_LINES_SQL = sales_lines_sql()

# Exact net total of price_paid in SQL: a decimal sum, reported as a double.
MONEY_SUM_SQL = "CAST(SUM(CAST(price_paid AS DECIMAL(18,2))) AS DOUBLE)"

# The Thursday-aligned sale week of a line in SQL.
WEEK_START_SQL = "time_bucket(INTERVAL 7 DAY, date, TIMESTAMP '1970-01-01')"


def is_prepared(spark: SparkSession, base_dir: str) -> bool:
    """Whether ``base_dir`` holds a stored fact and no raw baskets, which would be newer."""
    raw, fact = (os.path.join(base_dir, name) for name in ("baskets.parquet", "sales_fact"))
    return not path_exists(spark, raw) and path_exists(spark, fact)


def load_promotions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The promotions below ``base_dir``, raw or as prepared beside the stored fact."""
    if is_prepared(spark, base_dir):
        return read_parquet(spark, os.path.join(base_dir, "promotions"), schemas.PROMOTIONS)
    return read_table(spark, base_dir, "promotions")


def multipliers(dim: DataFrame) -> DataFrame:
    """What a report that reads no attribute of ``dim`` joins instead of it.

    Stored, so that Spark knows how small it is and need not shuffle the sales.
    """
    return stage_table(repeated_ids(dim, dim.columns[0]), "repeated-ids")


def load_sales(spark: SparkSession, base_dir: str, customer_names: bool = True, product_names: bool = True) -> DataFrame:
    """The sales-line fact below ``base_dir``: stored, or computed from the raw tables.

    Reports that read no customer names, or no product names and categories,
    say so: they are then left NULL, and the lines aren't shuffled for them.
    """
    if is_prepared(spark, base_dir):
        return read_parquet(spark, os.path.join(base_dir, "sales_fact"), schemas.SALES)
    t = load_tables(spark, base_dir)
    customers = t.customers if customer_names else multipliers(t.customers)
    products = t.products if product_names else multipliers(t.products)
    return sales_lines(t.baskets, customers, products, t.shops)
