"""Promotion jobs: flagging, period stats, lift, expected till
prices and promotion-table checks. SQL oracles (DuckDB dialect) sit beside
the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import money_sum, safe_divide
from tillroll.operators import promotions as P
from tillroll.operators import quantiles, ranking, velocity
from tillroll.operators.cart import explode_cart
from tillroll.operators.enrich import enrich_lines, unnamed_lines
from tillroll.plans import reports
from tillroll.plans.common import MONEY_SUM_SQL, SALES_LINES_SQL, is_prepared, load_promotions, load_sales, multipliers
from tillroll.plans.ingest import EXPLODE_CART_SQL
from tillroll.sources import load_tables, read_table, stage_table

# --- flagging and period stats ------------------------------------------------

FLAGGED_SQL = f"""{SALES_LINES_SQL},
flagged AS (
  SELECT l.*, CASE WHEN p.promotion_id IS NOT NULL THEN 1 ELSE 0 END AS is_promo
  FROM sales_lines l LEFT JOIN promotions p
    ON l.product_id = p.product_id
   AND l.date >= CAST(p.start_date AS TIMESTAMP)
   AND l.date <= CAST(p.end_date AS TIMESTAMP)
)"""

FLAG_PROMOTED_SALES_SQL = f"WITH {FLAGGED_SQL} SELECT * FROM flagged"


def flagged_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines with ``is_promo``; a line repeats once per matching promotion."""
    return P.flag_promotions(load_sales(spark, base_dir), load_promotions(spark, base_dir))


def flag_promoted_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mark each sales line as sold under a promotion or at the regular price."""
    return flagged_sales(spark, base_dir)


def _stats_cte(keys: str) -> str:
    return f""",
stats AS (
  SELECT {keys}, is_promo, {MONEY_SUM_SQL} AS total_sales, COUNT(DISTINCT date) AS days_active
  FROM flagged GROUP BY {keys}, is_promo
)"""


PRODUCT_PROMO_PERIOD_STATS_SQL = (
    f"WITH {FLAGGED_SQL}{_stats_cte('product_id, product_name')} SELECT * FROM stats"
)
SHOP_PROMO_PERIOD_STATS_SQL = (
    f"WITH {FLAGGED_SQL}{_stats_cte('shop_id, shop_name')} SELECT * FROM stats"
)


def product_promo_period_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales and distinct sale times per product, promoted vs regular."""
    return P.promo_period_stats(flagged_sales(spark, base_dir), reports.PRODUCT_KEYS)


def shop_promo_period_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales and distinct sale times per shop, promoted vs regular."""
    return P.promo_period_stats(flagged_sales(spark, base_dir), reports.SHOP_KEYS)


# --- lift ----------------------------------------------------------------------


def _lift_cte(k1: str, k2: str) -> str:
    return f"""{FLAGGED_SQL}{_stats_cte(f'{k1}, {k2}')},
lift AS (
  SELECT r.{k1}, r.{k2},
         r.total_sales AS reg_sales, r.days_active AS reg_days,
         p.total_sales AS promo_sales, p.days_active AS promo_days,
         r.total_sales / NULLIF(r.days_active, 0) AS avg_daily_reg,
         p.total_sales / NULLIF(p.days_active, 0) AS avg_daily_promo,
         (p.total_sales / NULLIF(p.days_active, 0) - r.total_sales / NULLIF(r.days_active, 0))
           / NULLIF(r.total_sales / NULLIF(r.days_active, 0), 0) AS lift
  FROM (SELECT * FROM stats WHERE is_promo = 0) r
  LEFT JOIN (SELECT * FROM stats WHERE is_promo = 1) p
    ON r.{k1} = p.{k1} AND r.{k2} = p.{k2}
)"""


PRODUCT_PROMOTION_LIFT_SQL = f"WITH {_lift_cte('product_id', 'product_name')} SELECT * FROM lift"
SHOP_PROMOTION_LIFT_SQL = f"WITH {_lift_cte('shop_id', 'shop_name')} SELECT * FROM lift"

HIGHEST_LIFT_PRODUCTS_SQL = f"""WITH {_lift_cte('product_id', 'product_name')}
SELECT product_id, product_name, avg_daily_reg, avg_daily_promo, lift FROM lift
ORDER BY lift DESC NULLS LAST, product_id ASC NULLS LAST, product_name ASC NULLS LAST LIMIT 10
"""
HIGHEST_LIFT_SHOPS_SQL = f"""WITH {_lift_cte('shop_id', 'shop_name')}
SELECT shop_id, shop_name, avg_daily_reg, avg_daily_promo, lift FROM lift
ORDER BY lift DESC NULLS LAST, shop_id ASC NULLS LAST, shop_name ASC NULLS LAST LIMIT 10
"""


def _lift_by_class_sql(k1: str, k2: str) -> str:
    return f"""WITH {_lift_cte(k1, k2)},
{reports.classes_cte(f'{k1}, {k2}')}
SELECT c.classification, AVG(l.lift) AS avg_lift
FROM lift l JOIN classes c ON l.{k1} = c.{k1}
GROUP BY c.classification
"""


LIFT_BY_PRODUCT_CLASS_SQL = _lift_by_class_sql("product_id", "product_name")
LIFT_BY_SHOP_CLASS_SQL = _lift_by_class_sql("shop_id", "shop_name")


def product_lift(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Product lift from sales lines and promotions."""
    stats = P.promo_period_stats(P.flag_promotions(sales, promotions), reports.PRODUCT_KEYS)
    return P.promotion_lift(stats, reports.PRODUCT_KEYS)


def shop_lift(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Shop lift from sales lines and promotions."""
    stats = P.promo_period_stats(P.flag_promotions(sales, promotions), reports.SHOP_KEYS)
    return P.promotion_lift(stats, reports.SHOP_KEYS)


def product_promotion_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in each product's sales per active selling time under promotion."""
    return product_lift(load_sales(spark, base_dir), load_promotions(spark, base_dir))


def shop_promotion_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in each shop's sales per active selling time on promoted lines."""
    return shop_lift(load_sales(spark, base_dir), load_promotions(spark, base_dir))


def _highest(lift: DataFrame, keys: list[str]) -> DataFrame:
    order = [F.col("lift").desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]
    return ranking.top_n(lift, order, 10).select(*keys, "avg_daily_reg", "avg_daily_promo", "lift")


def highest_lift_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten products whose sales rose most under promotion."""
    return _highest(product_promotion_lift(spark, base_dir), reports.PRODUCT_KEYS)


def highest_lift_shops(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten shops with the strongest reaction to promotions."""
    return _highest(shop_promotion_lift(spark, base_dir), reports.SHOP_KEYS)


def product_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales in and out of promotions, and by week, of each product id and name.

    Lines are added up by product id before they meet ``products``. An id
    listed k times under a name counts its sales k times, as in the fact.
    """
    if is_prepared(spark, base_dir):
        return P.sales_summary(load_sales(spark, base_dir), load_promotions(spark, base_dir), reports.PRODUCT_KEYS)
    t = load_tables(spark, base_dir)
    by_id = P.sales_summary(unnamed_lines(t.baskets, multipliers(t.customers), t.shops), t.promotions, ["product_id"])
    sums = ["reg_sales", "promo_sales", "week_sales"]
    same = [c for c in by_id.columns if c not in ("product_id", *sums)]
    return (
        enrich_lines(by_id, t.products)
        .groupBy(*reports.PRODUCT_KEYS)
        .agg(*[F.max(c).alias(c) for c in same], *[money_sum(c).alias(c) for c in sums])
    )


def shop_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales in and out of promotions, and by week, of each shop."""
    return P.sales_summary(load_sales(spark, base_dir), load_promotions(spark, base_dir), reports.SHOP_KEYS)


def classed_lifts(summary: DataFrame, keys: list[str]) -> DataFrame:
    """Each lift with the velocity class of its product or shop.

    The summary, one row per key, is stored once in the shared folder: lifts,
    class limits and classes all come from it.
    """
    summary = stage_table(summary, "sales-summary")
    averages = summary.where("is_dated").select(*keys, safe_divide("week_sales", "weeks").alias("avg_weekly_sales"))
    thresholds = quantiles.exact_thresholds(averages, "avg_weekly_sales", input_staged=True)
    return P.attach_class(P.lift_of_summary(summary, keys), velocity.classify(averages, thresholds), keys[0])


def lift_by_product_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean promotion lift of Fast, Medium and Slow products."""
    return P.mean_lift_by_class(classed_lifts(product_summary(spark, base_dir), reports.PRODUCT_KEYS))


def lift_by_shop_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean promotion lift of Fast, Medium and Slow shops."""
    return P.mean_lift_by_class(classed_lifts(shop_summary(spark, base_dir), reports.SHOP_KEYS))


def _class_comparison_sql(entity: str, k1: str, k2: str) -> str:
    return f"""WITH {_lift_cte(k1, k2)},
{reports.classes_cte(f'{k1}, {k2}')},
pairs AS (SELECT c.classification, l.lift FROM lift l JOIN classes c ON l.{k1} = c.{k1}),
f AS (SELECT COUNT(lift) AS n, AVG(lift) AS m, VAR_SAMP(lift) AS v FROM pairs WHERE classification = 'Fast'),
s AS (SELECT COUNT(lift) AS n, AVG(lift) AS m, VAR_SAMP(lift) AS v FROM pairs WHERE classification = 'Slow')
SELECT '{entity}' AS entity, f.n AS fast_count, s.n AS slow_count, f.m AS fast_avg_lift, s.m AS slow_avg_lift,
       (f.m - s.m) / sqrt(f.v / f.n + s.v / s.n) AS t_value,
       (f.v / f.n + s.v / s.n) ** 2 / ((f.v / f.n) ** 2 / (f.n - 1) + (s.v / s.n) ** 2 / (s.n - 1)) AS degrees_of_freedom
FROM f, s
"""


# All columns but the p-value, for classes with enough differing lifts.
PRODUCT_CLASS_COMPARISON_SQL = _class_comparison_sql("product", "product_id", "product_name")
SHOP_CLASS_COMPARISON_SQL = _class_comparison_sql("shop", "shop_id", "shop_name")


def promotion_impact_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether promotions affect Fast and Slow products, and shops, differently.

    One row for products and one for shops, each with Welch's t-test of the
    lifts that the mean lift per class is made of.
    """
    products = classed_lifts(product_summary(spark, base_dir), reports.PRODUCT_KEYS)
    shops = classed_lifts(shop_summary(spark, base_dir), reports.SHOP_KEYS)
    return P.compare_classes(products, "product").union(P.compare_classes(shops, "shop"))


# --- expected till prices -----------------------------------------------------

PROMO_PRICE_LINES_SQL = r"""
WITH lines AS (
  SELECT transaction_id,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS date,
         entry[1] AS product_id,
         row_number() OVER () AS line_id
  FROM (SELECT transaction_id, date, unnest(cart) AS entry FROM baskets)
),
firsts AS (
  SELECT line_id, promotion_id, discount_percentage FROM (
    SELECT l.line_id, p.promotion_id, p.discount_percentage,
           row_number() OVER (PARTITION BY l.line_id
                              ORDER BY CAST(regexp_extract(p.promotion_id, '(\d+)$', 1) AS HUGEINT),
                                       p.promotion_id) AS rn
    FROM lines l JOIN promotions p
      ON l.product_id = p.product_id
     AND p.discount_percentage IS NOT NULL
     AND l.date >= CAST(p.start_date AS TIMESTAMP)
     AND l.date <= CAST(p.end_date AS TIMESTAMP)
  ) WHERE rn = 1
)
SELECT l.transaction_id, l.date, l.product_id, d.base_price, f.promotion_id,
       CASE WHEN f.promotion_id IS NULL THEN d.base_price
            ELSE CAST(ROUND(CAST(d.base_price AS DECIMAL(18,2))
                            * (1 - CAST(f.discount_percentage AS DECIMAL(18,6))), 2) AS DOUBLE)
       END AS list_price
FROM lines l
JOIN products d ON l.product_id = d.product_id
LEFT JOIN firsts f ON l.line_id = f.line_id
"""


def promo_price_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected till price per cart line: list price under the first active promotion."""
    t = load_tables(spark, base_dir)
    return P.promo_price_lines(explode_cart(t.baskets), t.products, t.promotions)


PRICE_CHECK_LINES_SQL = r"""
WITH lines AS (
  SELECT transaction_id,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS date,
         entry[1] AS product_id,
         CASE WHEN regexp_full_match(entry[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(entry[2] AS DOUBLE) END AS price_paid,
         row_number() OVER () AS line_id
  FROM (SELECT transaction_id, date, unnest(cart) AS entry FROM baskets)
),
firsts AS (
  SELECT line_id, promotion_id, discount_percentage FROM (
    SELECT l.line_id, p.promotion_id, p.discount_percentage,
           row_number() OVER (PARTITION BY l.line_id
                              ORDER BY CAST(regexp_extract(p.promotion_id, '(\d+)$', 1) AS HUGEINT),
                                       p.promotion_id) AS rn
    FROM lines l JOIN promotions p
      ON l.product_id = p.product_id
     AND p.discount_percentage IS NOT NULL
     AND l.date >= CAST(p.start_date AS TIMESTAMP)
     AND l.date <= CAST(p.end_date AS TIMESTAMP)
  ) WHERE rn = 1
),
checked AS (
  SELECT l.transaction_id, l.date, l.product_id, l.price_paid,
         CASE WHEN f.promotion_id IS NULL THEN d.base_price
              ELSE CAST(ROUND(CAST(d.base_price AS DECIMAL(18,2))
                              * (1 - CAST(f.discount_percentage AS DECIMAL(18,6))), 2) AS DOUBLE)
         END AS list_price,
         f.promotion_id
  FROM lines l
  JOIN products d ON l.product_id = d.product_id
  LEFT JOIN firsts f ON l.line_id = f.line_id
)
SELECT *, abs(price_paid) / NULLIF(list_price, 0) - 1.0 AS deviation FROM checked
WHERE price_paid IS NOT NULL AND list_price IS NOT NULL
  AND abs(abs(price_paid) - list_price) > abs(list_price) * 0.05 + 0.01
"""


def price_check_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart lines paid more than 5% (plus a cent) away from the expected till price."""
    t = load_tables(spark, base_dir)
    return P.price_deviations(explode_cart(t.baskets), t.products, t.promotions)


# --- promotion-table checks ---------------------------------------------------

OVERLAPPING_PROMOTIONS_SQL = r"""
WITH p AS (
  SELECT DISTINCT * FROM promotions
  WHERE end_date IS NOT NULL AND end_date >= start_date
),
n AS (SELECT *, CAST(regexp_extract(promotion_id, '(\d+)$', 1) AS HUGEINT) AS num FROM p)
SELECT a.product_id, a.promotion_id AS first_promotion_id, b.promotion_id AS second_promotion_id,
       CAST(date_diff('day', greatest(a.start_date, b.start_date),
                             least(a.end_date, b.end_date)) + 1 AS INTEGER) AS overlap_days
FROM n a JOIN n b
  ON a.product_id = b.product_id
 AND a.promotion_id <> b.promotion_id
 AND (a.num < b.num OR (a.num = b.num AND a.promotion_id < b.promotion_id))
 AND a.start_date <= b.end_date AND b.start_date <= a.end_date
"""

INVALID_PROMOTIONS_SQL = r"""
SELECT promotion_id, product_id, reasons FROM (
  SELECT p.promotion_id, p.product_id,
         list_sort(list_filter([
           CASE WHEN p.discount_percentage IS NOT NULL
                 AND NOT (p.discount_percentage > 0 AND p.discount_percentage < 1)
                THEN 'discount_out_of_range' END,
           CASE WHEN p.end_date < p.start_date THEN 'end_before_start' END,
           CASE WHEN p.discount_percentage IS NULL THEN 'missing_discount' END,
           CASE WHEN p.end_date IS NULL THEN 'missing_end' END,
           CASE WHEN d.product_id IS NULL THEN 'unknown_product' END
         ], lambda x: x IS NOT NULL)) AS reasons
  FROM promotions p LEFT JOIN (SELECT DISTINCT product_id FROM products) d
    ON p.product_id = d.product_id
) WHERE len(reasons) > 0
"""


def overlapping_promotions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of promotions of one product whose periods share at least one day."""
    return P.overlapping_pairs(read_table(spark, base_dir, "promotions"))


def invalid_promotions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promotion rows that cannot price or flag sales correctly, with reasons."""
    t = load_tables(spark, base_dir)
    return P.promotion_problems(t.promotions, t.products)


# --- before and during a promotion ----------------------------------------------

PROMOTION_EFFECT_BY_PERIOD_SQL = f"""
WITH lines AS ({EXPLODE_CART_SQL}),
periods AS (
  SELECT DISTINCT promotion_id, product_id, start_date, end_date, CAST(end_date - start_date AS INTEGER) AS days
  FROM promotions WHERE end_date > start_date),
sums AS (
  SELECT p.promotion_id, p.product_id, p.days,
    COALESCE(CAST(SUM(CAST(l.price_paid AS DECIMAL(18,2))) FILTER (l.date < p.start_date) AS DOUBLE), 0) / p.days AS before,
    COALESCE(CAST(SUM(CAST(l.price_paid AS DECIMAL(18,2))) FILTER (l.date >= p.start_date) AS DOUBLE), 0) / p.days AS during
  FROM periods p LEFT JOIN lines l
    ON l.product_id = p.product_id AND l.date >= p.start_date - p.days AND l.date <= p.end_date
  GROUP BY p.promotion_id, p.product_id, p.days)
SELECT promotion_id, product_id, days, before AS daily_before, during AS daily_during,
       CASE WHEN before <> 0 THEN (during - before) / before END AS lift
FROM sums
"""


def promotion_effect_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sales during each promotion against the equally long period before it."""
    lines = explode_cart(read_table(spark, base_dir, "baskets"))
    return P.period_effect(lines, read_table(spark, base_dir, "promotions"))
