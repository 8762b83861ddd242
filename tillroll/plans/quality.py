"""Data-quality jobs on the dimensions and cart lines, with SQL oracles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import quality
from tillroll.operators.feeds import daily_feeds
from tillroll.sources import load_tables, read_table

DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'customers' AS table_name, customer_id AS id, COUNT(*) AS copies,
       COUNT(DISTINCT (customer_id, name, email, join_date)) AS versions
FROM customers GROUP BY customer_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'products', product_id, COUNT(*),
       COUNT(DISTINCT (product_id, category, name, base_price))
FROM products GROUP BY product_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'shops', shop_id, COUNT(*), COUNT(DISTINCT (shop_id, location, name))
FROM shops GROUP BY shop_id HAVING COUNT(*) >= 2
"""

CHECK_DAILY_TILL_FEEDS_SQL = r"""
WITH dated AS (
  SELECT shop_id, CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS DATE) AS sale_date FROM baskets
  WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')),
days AS (SELECT DISTINCT sale_date FROM dated WHERE sale_date IS NOT NULL),
counts AS (
  SELECT s.shop_id, d.sale_date, COUNT(b.shop_id) AS baskets
  FROM shops s CROSS JOIN days d LEFT JOIN dated b ON b.shop_id = s.shop_id AND b.sale_date = d.sale_date GROUP BY ALL),
compared AS (
  SELECT *, CASE WHEN COUNT(*) OVER earlier = 8 THEN list_sort(LIST(baskets) OVER earlier)[4] END AS usual FROM counts
  WINDOW earlier AS (PARTITION BY shop_id, dayofweek(sale_date) ORDER BY sale_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
SELECT shop_id, sale_date, baskets, usual, baskets / NULLIF(usual, 0) AS ratio FROM compared
"""

ORPHAN_SALES_LINES_SQL = """
WITH lines AS (
  SELECT transaction_id, shop_id, purchaser_id, entry[1] AS product_id
  FROM (SELECT transaction_id, shop_id, purchaser_id, unnest(cart) AS entry FROM baskets)
),
orphans AS (
  SELECT 'customer' AS kind, purchaser_id AS id, transaction_id FROM lines l
  WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = l.purchaser_id)
  UNION ALL
  SELECT 'product', product_id, transaction_id FROM lines l
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
  UNION ALL
  SELECT 'shop', shop_id, transaction_id FROM lines l
  WHERE NOT EXISTS (SELECT 1 FROM shops s WHERE s.shop_id = l.shop_id)
)
SELECT kind, id, COUNT(*) AS line_count, COUNT(DISTINCT transaction_id) AS basket_count
FROM orphans GROUP BY kind, id
"""


LATE_ARRIVAL_PROFILE_SQL = r"""
WITH d AS (
  SELECT date_diff('day',
           CAST(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS DATE),
           CAST(received_at AS DATE)) AS delay_days
  FROM baskets
)
SELECT CAST(delay_days AS INTEGER) AS delay_days, COUNT(*) AS basket_rows,
       COUNT(*) / (SELECT COUNT(*) FROM baskets) AS share
FROM d GROUP BY delay_days
"""


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Basket rows per whole-day arrival delay, to size reload windows and stream state."""
    return quality.arrival_delay_profile(read_table(spark, base_dir, "baskets"))


def duplicate_dimension_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension ids present in more than one row, which multiply joined lines."""
    t = load_tables(spark, base_dir)
    parts = [
        quality.duplicate_keys(t.customers, "customers", "customer_id"),
        quality.duplicate_keys(t.products, "products", "product_id"),
        quality.duplicate_keys(t.shops, "shops", "shop_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart lines whose customer, product or shop is missing, per unknown id."""
    t = load_tables(spark, base_dir)
    return quality.orphan_lines(t.baskets, t.customers, t.products, t.shops)


def check_daily_till_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baskets received per shop and day against what is usual, to notice lost or doubled files."""
    t = load_tables(spark, base_dir)
    return daily_feeds(t.baskets, t.shops)
