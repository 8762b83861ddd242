"""Report jobs over the sales-line fact: weekly spend, velocity classes and
the trend questions (returns, customer value, top category, busiest day).

Each job computes the fact lazily from the raw tables, so one plan runs from
the Parquet scans to the report and Catalyst keeps only the columns the
report needs. Beside each job is the same report written in SQL (DuckDB
dialect) over the raw tables, which the tests use as an independent oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import money_sum
from tillroll.operators import quantiles, ranking, reports, velocity, weekly
from tillroll.operators.enrich import enrich_lines, unnamed_lines
from tillroll.plans.common import MONEY_SUM_SQL, SALES_LINES_SQL, WEEK_START_SQL, is_prepared, load_sales, multipliers
from tillroll.sources import load_tables, read_table
from tillroll.sources.sinks import stage_table

PRODUCT_KEYS = ["product_id", "product_name"]
SHOP_KEYS = ["shop_id", "shop_name"]


# --- row count ---------------------------------------------------------------

SALES_ROW_COUNT_SQL = f"WITH {SALES_LINES_SQL} SELECT COUNT(*) AS row_count FROM sales_lines"


def sales_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of sales lines, counting every repeat and dimension fan-out."""
    return reports.row_count(load_sales(spark, base_dir, customer_names=False, product_names=False))


# --- weekly series -----------------------------------------------------------

WEEKLY_CUSTOMER_SPEND_SQL = f"""
WITH {SALES_LINES_SQL}
SELECT customer_name, {WEEK_START_SQL} AS week_start, {MONEY_SUM_SQL} AS total_spend
FROM sales_lines WHERE date IS NOT NULL
GROUP BY customer_name, week_start
"""


def weekly_spend(sales: DataFrame) -> DataFrame:
    """Net spend per customer name and Thursday-aligned week."""
    return weekly.weekly_totals(sales, ["customer_name"], out="total_spend").select(
        "customer_name", "week_start", "total_spend"
    )


def weekly_customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net spend of each customer name in each sale week."""
    return weekly_spend(load_sales(spark, base_dir, product_names=False))


TOP_FIVE_CUSTOMERS_SQL = f"""
WITH {SALES_LINES_SQL},
weekly AS (
  SELECT customer_name, {WEEK_START_SQL} AS week_start, {MONEY_SUM_SQL} AS total_spend
  FROM sales_lines WHERE date IS NOT NULL GROUP BY customer_name, week_start
)
SELECT customer_name,
       CAST(SUM(CAST(COALESCE(total_spend, 0) AS DECIMAL(18,2))) AS DOUBLE) AS total_spend
FROM weekly WHERE customer_name IS NOT NULL
GROUP BY customer_name
ORDER BY total_spend DESC, customer_name ASC
LIMIT 5
"""


def top_five_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five named customers with the highest total spend over all weeks."""
    return ranking.top_customers(weekly_spend(load_sales(spark, base_dir, product_names=False)), 5)


TOP_CUSTOMER_TREND_SQL = f"""
WITH {SALES_LINES_SQL},
weekly AS (
  SELECT customer_name, {WEEK_START_SQL} AS week_start, {MONEY_SUM_SQL} AS total_spend
  FROM sales_lines WHERE date IS NOT NULL GROUP BY customer_name, week_start
),
top5 AS (
  SELECT customer_name FROM weekly WHERE customer_name IS NOT NULL
  GROUP BY customer_name
  ORDER BY CAST(SUM(CAST(COALESCE(total_spend, 0) AS DECIMAL(18,2))) AS DOUBLE) DESC,
           customer_name ASC
  LIMIT 5
)
SELECT w.customer_name, w.week_start, w.total_spend
FROM weekly w SEMI JOIN top5 t ON w.customer_name = t.customer_name
"""


def top_customer_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full weekly spend series of the five top customers (the trend chart's data).

    The weekly series is read twice (to rank customers and to keep their
    rows), so it is staged once in the shared folder.
    """
    spend = stage_table(weekly_spend(load_sales(spark, base_dir, product_names=False)), "weekly_spend")
    top = ranking.top_customers(spend, 5)
    return ranking.keep_members(spend, top, "customer_name")


def _weekly_sql(keys: str) -> str:
    return f"""
WITH {SALES_LINES_SQL}
SELECT {keys}, {WEEK_START_SQL} AS week_start, {MONEY_SUM_SQL} AS weekly_sales
FROM sales_lines WHERE date IS NOT NULL
GROUP BY {keys}, week_start
"""


WEEKLY_PRODUCT_SALES_SQL = _weekly_sql("product_id, product_name")
WEEKLY_SHOP_SALES_SQL = _weekly_sql("shop_id, shop_name")


def weekly_named_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Weekly net sales per product, from lines without product names.

    Lines are added up by product id before they meet ``products``, so a best
    seller reaches the join as one row per week. An id listed k times counts
    its sales k times, as in the fact.
    """
    totals = enrich_lines(weekly.weekly_totals(lines, ["product_id"]), products)
    return totals.groupBy(*PRODUCT_KEYS, "week_start").agg(money_sum("weekly_sales").alias("weekly_sales"))


def weekly_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales of each product in each sale week."""
    if is_prepared(spark, base_dir):
        return weekly.weekly_totals(load_sales(spark, base_dir), PRODUCT_KEYS)
    t = load_tables(spark, base_dir)
    return weekly_named_products(unnamed_lines(t.baskets, multipliers(t.customers), t.shops), t.products)


def weekly_shop_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales of each shop in each sale week."""
    return weekly.weekly_totals(load_sales(spark, base_dir, customer_names=False, product_names=False), SHOP_KEYS)


# --- average weekly sales and velocity classes --------------------------------


def _avg_weekly_cte(keys: str, with_lines: bool = True) -> str:
    lines = f"{SALES_LINES_SQL},\n" if with_lines else ""
    return f"""{lines}weekly AS (
  SELECT {keys}, {WEEK_START_SQL} AS week_start,
         SUM(CAST(price_paid AS DECIMAL(18,2))) AS weekly_sales
  FROM sales_lines WHERE date IS NOT NULL GROUP BY {keys}, week_start
),
averages AS (
  SELECT {keys}, CAST(SUM(weekly_sales) AS DOUBLE) / COUNT(weekly_sales) AS avg_weekly_sales
  FROM weekly GROUP BY {keys}
)"""


def _thresholds_cte() -> str:
    return """,
ranked AS (
  SELECT avg_weekly_sales AS v,
         row_number() OVER (ORDER BY avg_weekly_sales) AS pos,
         COUNT(*) OVER () AS n
  FROM averages WHERE avg_weekly_sales IS NOT NULL
),
thresholds AS (
  SELECT MAX(v) FILTER (WHERE pos = (33 * n + 99) // 100) AS low_threshold,
         MAX(v) FILTER (WHERE pos = (66 * n + 99) // 100) AS high_threshold
  FROM ranked HAVING COUNT(*) > 0
)"""


def classes_cte(keys: str) -> str:
    """CTEs ending in ``classes``: exact velocity classes over ``sales_lines``."""
    return f"""{_avg_weekly_cte(keys, with_lines=False)}{_thresholds_cte()},
classes AS (
  SELECT {keys}, avg_weekly_sales,
         CASE WHEN avg_weekly_sales > high_threshold THEN 'Fast'
              WHEN avg_weekly_sales < low_threshold THEN 'Slow'
              ELSE 'Medium' END AS classification
  FROM averages LEFT JOIN thresholds ON TRUE
)"""


def _classified_sql(keys: str) -> str:
    return f"WITH {SALES_LINES_SQL},\n{classes_cte(keys)}\nSELECT * FROM classes\n"


AVG_WEEKLY_PRODUCT_SALES_SQL = (
    f"WITH {_avg_weekly_cte('product_id, product_name')} SELECT * FROM averages"
)
AVG_WEEKLY_SHOP_SALES_SQL = f"WITH {_avg_weekly_cte('shop_id, shop_name')} SELECT * FROM averages"
PRODUCT_VELOCITY_THRESHOLDS_SQL = (
    f"WITH {_avg_weekly_cte('product_id, product_name')}{_thresholds_cte()} SELECT * FROM thresholds"
)
SHOP_VELOCITY_THRESHOLDS_SQL = (
    f"WITH {_avg_weekly_cte('shop_id, shop_name')}{_thresholds_cte()} SELECT * FROM thresholds"
)
CLASSIFY_PRODUCTS_EXACT_SQL = _classified_sql("product_id, product_name")
CLASSIFY_SHOPS_EXACT_SQL = _classified_sql("shop_id, shop_name")
FASTEST_TEN_PRODUCTS_SQL = (
    CLASSIFY_PRODUCTS_EXACT_SQL
    + "ORDER BY avg_weekly_sales DESC NULLS LAST, product_id ASC NULLS LAST,"
    " product_name ASC NULLS LAST LIMIT 10\n"
)
FASTEST_TEN_SHOPS_SQL = (
    CLASSIFY_SHOPS_EXACT_SQL
    + "ORDER BY avg_weekly_sales DESC NULLS LAST, shop_id ASC NULLS LAST,"
    " shop_name ASC NULLS LAST LIMIT 10\n"
)


def product_averages(sales: DataFrame) -> DataFrame:
    """Average weekly net sales per (product_id, product_name)."""
    return weekly.average_weekly(sales, PRODUCT_KEYS)


def shop_averages(sales: DataFrame) -> DataFrame:
    """Average weekly net sales per (shop_id, shop_name)."""
    return weekly.average_weekly(sales, SHOP_KEYS)


def avg_weekly_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average weekly net sales of each product over the weeks it sold."""
    return weekly.average_of_weeks(weekly_product_sales(spark, base_dir), PRODUCT_KEYS)


def avg_weekly_shop_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average weekly net sales of each shop over the weeks it sold."""
    return shop_averages(load_sales(spark, base_dir, customer_names=False, product_names=False))


def product_velocity_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 33rd / 66th percentiles of product average weekly sales."""
    return quantiles.exact_thresholds(avg_weekly_product_sales(spark, base_dir), "avg_weekly_sales")


def shop_velocity_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 33rd / 66th percentiles of shop average weekly sales."""
    return quantiles.exact_thresholds(avg_weekly_shop_sales(spark, base_dir), "avg_weekly_sales")


def product_velocity_thresholds_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based 33rd / 66th percentiles of product average weekly sales."""
    return quantiles.approx_thresholds(avg_weekly_product_sales(spark, base_dir), "avg_weekly_sales")


def shop_velocity_thresholds_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based 33rd / 66th percentiles of shop average weekly sales."""
    return quantiles.approx_thresholds(avg_weekly_shop_sales(spark, base_dir), "avg_weekly_sales")


def _materialized(df: DataFrame) -> DataFrame:
    """Compute a small per-entity table once, staged in the shared folder."""
    return stage_table(df, "averages")


def classify_exact(averages: DataFrame) -> DataFrame:
    """Fast / Medium / Slow against exact percentile thresholds.

    The averages feed both the thresholds and the labelling, so they are
    computed once and staged rather than derived from the lines twice.
    """
    averages = _materialized(averages)
    thresholds = quantiles.exact_thresholds(averages, "avg_weekly_sales", input_staged=True)
    return velocity.classify(averages, thresholds)


def classify_approx(averages: DataFrame) -> DataFrame:
    """Fast / Medium / Slow against sketch-based percentile thresholds."""
    averages = _materialized(averages)
    return velocity.classify(averages, quantiles.approx_thresholds(averages, "avg_weekly_sales"))


def classify_products_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product labelled against exact thresholds (reproducible)."""
    return classify_exact(avg_weekly_product_sales(spark, base_dir))


def classify_shops_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every shop labelled against exact thresholds (reproducible)."""
    return classify_exact(avg_weekly_shop_sales(spark, base_dir))


def classify_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product labelled against sketch thresholds, for very many products."""
    return classify_approx(avg_weekly_product_sales(spark, base_dir))


def classify_shops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every shop labelled against sketch thresholds."""
    return classify_approx(avg_weekly_shop_sales(spark, base_dir))


def _fastest(classes: DataFrame, keys: list[str], n: int = 10) -> DataFrame:
    order = [F.col("avg_weekly_sales").desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]
    return ranking.top_n(classes, order, n)


def fastest_ten_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten products with the highest average weekly sales, with class."""
    return _fastest(classify_products_exact(spark, base_dir), PRODUCT_KEYS)


def fastest_ten_shops(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten shops with the highest average weekly sales, with class."""
    return _fastest(classify_shops_exact(spark, base_dir), SHOP_KEYS)


# --- trend questions -----------------------------------------------------------

CATEGORY_RETURN_RATE_SQL = f"""
WITH {SALES_LINES_SQL}
SELECT category, COUNT(transaction_id) AS total_txns,
       COUNT(*) FILTER (WHERE price_paid < 0) AS return_count,
       CAST(COUNT(*) FILTER (WHERE price_paid < 0) AS DOUBLE)
         / NULLIF(COUNT(transaction_id), 0) AS return_rate
FROM sales_lines GROUP BY category
"""

CUSTOMER_FREQUENCY_MONETARY_SQL = f"""
WITH {SALES_LINES_SQL}
SELECT customer_name, COUNT(DISTINCT transaction_id) AS frequency, {MONEY_SUM_SQL} AS monetary
FROM sales_lines GROUP BY customer_name
"""

HIGHEST_SPENDING_CUSTOMERS_SQL = (
    CUSTOMER_FREQUENCY_MONETARY_SQL
    + "ORDER BY monetary DESC NULLS LAST, customer_name ASC NULLS LAST LIMIT 10\n"
)

SHOP_CATEGORY_SALES_SQL = f"""
WITH {SALES_LINES_SQL}
SELECT shop_name, category, {MONEY_SUM_SQL} AS total_sales
FROM sales_lines GROUP BY shop_name, category
"""

TOP_CATEGORY_PER_SHOP_SQL = f"""
WITH {SALES_LINES_SQL},
totals AS (
  SELECT shop_name, category, {MONEY_SUM_SQL} AS total_sales
  FROM sales_lines GROUP BY shop_name, category
)
SELECT shop_name, category, total_sales FROM totals
QUALIFY row_number() OVER (PARTITION BY shop_name
                           ORDER BY total_sales DESC NULLS LAST, category ASC NULLS LAST) = 1
"""

WEEKDAY_VOLUME_SQL = f"""
WITH {SALES_LINES_SQL}
SELECT strftime(date, '%a') AS day_of_week, COUNT(transaction_id) AS txn_count
FROM sales_lines GROUP BY day_of_week
"""


def category_return_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of sales lines that are returns, per product category."""
    return reports.category_return_rate(load_sales(spark, base_dir, customer_names=False))


def customer_frequency_monetary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit frequency (distinct baskets) and net spend per customer name."""
    return reports.customer_frequency_monetary(load_sales(spark, base_dir, product_names=False))


def highest_spending_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten customer names with the highest net spend."""
    value = customer_frequency_monetary(spark, base_dir)
    order = [F.col("monetary").desc_nulls_last(), F.col("customer_name").asc_nulls_last()]
    return ranking.top_n(value, order, 10)


def shop_category_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales per shop name and product category."""
    return reports.shop_category_sales(load_sales(spark, base_dir, customer_names=False))


def top_category_per_shop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shop name's best-selling category by net sales."""
    return reports.top_category_per_shop(load_sales(spark, base_dir, customer_names=False))


def weekday_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines per day of the week, to find the busiest trading day."""
    return reports.weekday_volume(load_sales(spark, base_dir, customer_names=False, product_names=False))


BASKET_SIZE_MIX_SQL = r"""
SELECT shop_id, CAST(coalesce(len(cart), 0) AS INTEGER) AS n_entries,
       coalesce(len(cart) > 0 AND len(list_filter(cart, lambda e:
         NOT coalesce(regexp_full_match(e[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                      AND TRY_CAST(e[2] AS DOUBLE) < 0, false))) = 0, false) AS is_return,
       COUNT(*) AS basket_rows
FROM baskets GROUP BY ALL
"""


def basket_size_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Basket rows per shop, cart size and return flag, to watch very large carts."""
    return reports.basket_size_mix(read_table(spark, base_dir, "baskets"))
