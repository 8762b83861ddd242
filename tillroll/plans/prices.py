"""Price jobs, with the same result in SQL (DuckDB dialect)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.prices import price_history
from tillroll.operators.product_master import clean_products, till_prices
from tillroll.plans.ingest import EXPLODE_CART_SQL, default_output, explode_cart
from tillroll.sources import load_tables, read_parquet, write_parquet

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH sold AS (
  SELECT product_id, CAST(date AS DATE) AS day, price_paid FROM ({EXPLODE_CART_SQL})
  WHERE price_paid > 0 AND product_id IS NOT NULL AND date IS NOT NULL),
days AS (SELECT product_id, day, CAST(quantile_disc(price_paid, 0.5) AS DECIMAL(18,2)) AS p FROM sold GROUP BY ALL),
marked AS (
  SELECT *, LAG(p) OVER (PARTITION BY product_id ORDER BY day) AS q FROM days),
periods AS (
  SELECT product_id, day, MAX(CASE WHEN q IS NULL OR 95 * p > 105 * q OR 105 * p < 95 * q THEN day END)
           OVER (PARTITION BY product_id ORDER BY day) AS valid_from
  FROM marked),
prices AS (
  SELECT product_id, valid_from, quantile_disc(price_paid, 0.5) AS price, COUNT(*) AS line_count
  FROM sold JOIN periods USING (product_id, day) GROUP BY ALL)
SELECT product_id, valid_from,
       CAST(LEAD(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) - 1 AS DATE) AS valid_to, price, line_count
FROM prices
"""

CLEAN_PRODUCT_MASTER_SQL = f"""
WITH regular AS (
  SELECT product_id, quantile_disc(price_paid, 0.5) AS till_price FROM ({EXPLODE_CART_SQL}) l
  WHERE price_paid > 0 AND NOT EXISTS (
    FROM promotions p WHERE p.product_id = l.product_id
     AND l.date >= CAST(p.start_date AS TIMESTAMP) AND l.date <= CAST(p.end_date AS TIMESTAMP))
  GROUP BY product_id),
listed AS (SELECT DISTINCT *, LOWER(TRIM(category)) AS plain FROM products),
spellings AS (
  SELECT plain, category, ROW_NUMBER() OVER (PARTITION BY plain ORDER BY COUNT(*) DESC, category) AS n
  FROM listed GROUP BY plain, category),
ranked AS (
  SELECT listed.*, till_price, ROW_NUMBER() OVER (
    PARTITION BY listed.product_id
    ORDER BY COALESCE(base_price > 0, FALSE) DESC,
             CASE WHEN base_price > 0 THEN ABS(CAST(base_price AS DECIMAL(18,2)) - CAST(till_price AS DECIMAL(18,2))) END NULLS LAST,
             base_price NULLS LAST, category NULLS LAST, name NULLS LAST) AS n
  FROM listed LEFT JOIN regular ON listed.product_id = regular.product_id)
SELECT product_id, s.category, name, CASE WHEN base_price > 0 THEN base_price ELSE till_price END AS base_price, till_price
FROM ranked r LEFT JOIN spellings s ON r.plain = s.plain AND s.n = 1 WHERE r.n = 1
"""


def product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The periods in which each product's till price held."""
    return price_history(explode_cart(spark, base_dir))


def clean_product_master(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a product table with one row per product, so sales lines don't multiply."""
    t = load_tables(spark, base_dir)
    out = out_dir or default_output(spark, "clean_products", base_dir)
    write_parquet(clean_products(t.products, till_prices(explode_cart(spark, base_dir), t.promotions)), out)
    return read_parquet(spark, out)
