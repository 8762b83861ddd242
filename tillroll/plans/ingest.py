"""Ingest jobs: build and store the sales fact and the prepared promotions,
flatten and re-nest carts, drop resent repeats, quarantine bad baskets,
load by arrival window, and export raw tables.

Jobs that store data take an output folder; when none is given they use a
folder below the cluster's shared ``spark.checkpoint.dir``. Writes replace
earlier output in full, or only the partitions a re-run owns, so every job
can be re-run after a failure without losing or repeating rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import __version__, schemas
from tillroll.operators import quality
from tillroll.operators.cart import explode_cart as explode_cart_rows
from tillroll.operators.cart import nest_lines
from tillroll.operators.enrich import copied_to_tasks, sales_lines
from tillroll.plans.common import SALES_LINES_SQL
from tillroll.session import work_path
from tillroll.sources import (
    load_tables,
    path_exists,
    read_csv,
    read_jsonl,
    read_parquet,
    read_table,
    write_csv,
    write_jsonl,
    write_parquet,
)


def default_output(spark: SparkSession, job: str, base_dir: str) -> str:
    """Stable output folder of ``job`` for the inputs below ``base_dir``.

    The folder is keyed by the library version as well, since the stored
    layout (and a stream's checkpoint) may change between versions.
    """
    key = f"{__version__}:{os.path.abspath(base_dir)}"
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    return work_path(spark, job, digest)


# --- the sales fact and prepared promotions ------------------------------------

PREPARE_SALES_SQL = f"WITH {SALES_LINES_SQL} SELECT * FROM sales_lines"


def prepare_sales(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the enriched sales-line fact and store it as Parquet.

    Reads the raw tables with declared schemas, replaces any earlier fact in
    full and returns the stored fact. Malformed times, prices and short cart
    entries become NULLs; the job never fails on them.
    """
    out = out_dir or default_output(spark, "sales_fact", base_dir)
    t = load_tables(spark, base_dir)
    write_parquet(sales_lines(t.baskets, t.customers, copied_to_tasks(t.products), t.shops), out)
    return read_parquet(spark, out, schemas.SALES)


STORE_PROMOTIONS_SQL = "SELECT * FROM promotions"


def store_promotions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the promotions unchanged (repeats, NULLs and bad intervals kept)."""
    out = out_dir or default_output(spark, "promotions", base_dir)
    write_parquet(read_table(spark, base_dir, "promotions"), out)
    return read_parquet(spark, out, schemas.PROMOTIONS)


# --- carts -------------------------------------------------------------------------

EXPLODE_CART_SQL = r"""
SELECT transaction_id,
       CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS date,
       shop_id, purchaser_id, entry[1] AS product_id,
       CASE WHEN regexp_full_match(entry[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(entry[2] AS DOUBLE) END AS price_paid
FROM (SELECT transaction_id, date, shop_id, purchaser_id, unnest(cart) AS entry FROM baskets)
"""

NEST_LINES_TO_BASKETS_SQL = f"""
WITH lines AS ({EXPLODE_CART_SQL})
SELECT transaction_id, date, shop_id, purchaser_id,
       list({{'product_id': product_id, 'price_paid': price_paid}}
            ORDER BY product_id ASC NULLS FIRST, price_paid ASC NULLS FIRST) AS cart,
       CAST(COUNT(*) AS INTEGER) AS n_entries
FROM lines GROUP BY transaction_id, date, shop_id, purchaser_id
"""


def explode_cart(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per cart entry with parsed time and price, no dimensions."""
    return explode_cart_rows(read_table(spark, base_dir, "baskets"))


def nest_lines_to_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild nested baskets from the flattened cart lines."""
    return nest_lines(explode_cart_rows(read_table(spark, base_dir, "baskets")))


# --- repeats and validation ------------------------------------------------------

DEDUPE_RESENT_BASKETS_SQL = "SELECT DISTINCT * FROM baskets"


def dedupe_resent_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop exact repeats of basket rows; corrected re-sends are all kept."""
    return quality.distinct_rows(read_table(spark, base_dir, "baskets"))


QUARANTINE_BAD_BASKETS_SQL = r"""
WITH entries AS (
  SELECT transaction_id, received_at, unnest(cart) AS entry FROM baskets
),
unknown AS (
  SELECT DISTINCT transaction_id, received_at FROM entries e
  WHERE entry[1] IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = e.entry[1])
),
checked AS (
  SELECT b.transaction_id, b.received_at,
         list_sort(list_filter([
           CASE WHEN NOT coalesce(regexp_full_match(b.date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), false)
                  OR try_strptime(b.date, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_date' END,
           CASE WHEN len(list_filter(b.cart, lambda e: e IS NULL OR len(e) <> 2 OR e[1] IS NULL
                  OR NOT coalesce(regexp_full_match(e[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))) > 0
                THEN 'bad_entry' END,
           CASE WHEN b.cart IS NOT NULL AND len(b.cart) = 0 THEN 'empty_cart' END,
           CASE WHEN b.cart IS NULL THEN 'null_cart' END,
           CASE WHEN u.transaction_id IS NOT NULL THEN 'unknown_product' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = b.purchaser_id)
                THEN 'unknown_purchaser' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM shops s WHERE s.shop_id = b.shop_id)
                THEN 'unknown_shop' END
         ], lambda x: x IS NOT NULL)) AS reasons,
         CAST(coalesce(len(b.cart), 0) AS INTEGER) AS n_entries
  FROM baskets b
  LEFT JOIN unknown u ON b.transaction_id = u.transaction_id AND b.received_at = u.received_at
)
SELECT * FROM checked WHERE len(reasons) > 0
"""


def quarantine_bad_baskets(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate basket rows; store clean rows and quarantined rows with reasons.

    Two tables are written below the output folder: ``clean`` holds the
    basket rows that break no rule (raw columns), ``quarantine`` the others
    with their reasons. Returns the quarantined rows as
    (transaction_id, received_at, reasons, n_entries).
    """
    t = load_tables(spark, base_dir)
    checked = quality.basket_problems(t.baskets, t.customers, t.products, t.shops)
    out = out_dir or default_output(spark, "baskets_checked", base_dir)
    write_parquet(checked.where(F.size("reasons") > 0), os.path.join(out, "quarantine"))
    stored = spark.read.schema(checked.schema).parquet(os.path.join(out, "quarantine"))
    # Rows that share both keys are copies, so the few bad keys tell the clean rows.
    bad = stored.select(F.col("transaction_id").alias("_id"), F.col("received_at").alias("_at")).distinct()
    is_bad = F.col("transaction_id").eqNullSafe(F.col("_id")) & F.col("received_at").eqNullSafe(F.col("_at"))
    write_parquet(t.baskets.join(bad, is_bad, "left_anti"), os.path.join(out, "clean"))
    return stored.select("transaction_id", "received_at", "reasons", "n_entries")


def clean_baskets(spark: SparkSession, checked_dir: str) -> DataFrame:
    """The clean basket table written by :func:`quarantine_bad_baskets`."""
    return read_parquet(spark, os.path.join(checked_dir, "clean"), schemas.BASKETS)


# --- stored partitions -----------------------------------------------------------


def replace_partition(df: DataFrame, root: str, column: str, value) -> None:
    """Replace the single partition ``column=value`` of the table at ``root``
    with ``df`` (which lacks the partition column), even when ``df`` is empty."""
    write_parquet(df, os.path.join(root, f"{column}={value}"))


# --- loads by arrival window ------------------------------------------------------

APPEND_SALES_BY_ARRIVAL_SQL = PREPARE_SALES_SQL


def _window_label(ts: dt.datetime) -> str:
    return ts.strftime("%Y%m%dT%H%M%S%f")


def _zoneless(ts: dt.datetime) -> Column:
    """The wall-clock time as written, whatever time zone this host is in."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def load_arrival_window(
    spark: SparkSession,
    base_dir: str,
    from_ts: dt.datetime,
    to_ts: dt.datetime,
    out_dir: str,
) -> DataFrame:
    """Write the sales lines of baskets received in [from_ts, to_ts).

    The window's lines replace exactly their own partition of ``out_dir``
    (``arrival_window=<from>-<to>``), also when the window now holds no rows,
    so re-running a window after a stop neither loses nor duplicates lines,
    and consecutive windows add up to the whole fact. Returns the window's
    stored lines.
    """
    t = load_tables(spark, base_dir)
    arrived = t.baskets.where(
        (F.col("received_at") >= _zoneless(from_ts)) & (F.col("received_at") < _zoneless(to_ts))
    )
    label = f"{_window_label(from_ts)}-{_window_label(to_ts)}"
    lines = sales_lines(arrived, t.customers, t.products, t.shops)
    replace_partition(lines, out_dir, "arrival_window", label)
    stored = spark.read.parquet(out_dir)
    return stored.where(F.col("arrival_window") == label).select(*schemas.SALES_COLUMNS)


def yearly_windows(spark: SparkSession, base_dir: str) -> list[tuple[dt.datetime, dt.datetime]]:
    """Consecutive calendar-year arrival windows covering every basket row."""
    bounds = read_table(spark, base_dir, "baskets").agg(
        F.min("received_at").alias("lo"), F.max("received_at").alias("hi")
    ).first()
    if bounds["lo"] is None:
        return []
    years = range(bounds["lo"].year, bounds["hi"].year + 1)
    return [(dt.datetime(y, 1, 1), dt.datetime(y + 1, 1, 1)) for y in years]


def append_sales_by_arrival(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the fact window by window (calendar years of arrival) and return it."""
    out = out_dir or default_output(spark, "sales_by_arrival", base_dir)
    windows = yearly_windows(spark, base_dir)
    for from_ts, to_ts in windows:
        load_arrival_window(spark, base_dir, from_ts, to_ts, out)
    if not path_exists(spark, out):
        return spark.createDataFrame([], schemas.SALES)
    labels = [f"{_window_label(a)}-{_window_label(b)}" for a, b in windows]
    # Windows of earlier runs that the baskets no longer cover stay out.
    return read_parquet(spark, out).where(F.col("arrival_window").isin(labels)).select(*schemas.SALES_COLUMNS)


# --- exports -----------------------------------------------------------------------

EXPORT_CUSTOMERS_CSV_SQL = "SELECT * FROM customers"
EXPORT_BASKETS_JSONL_SQL = "SELECT * FROM baskets"


def export_customers_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write customers as headered CSV and read them back with the declared schema."""
    out = out_dir or default_output(spark, "customers_csv", base_dir)
    write_csv(read_table(spark, base_dir, "customers"), out)
    return read_csv(spark, out, schemas.CUSTOMERS)


def export_baskets_jsonl(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write baskets as JSON lines and read them back with the declared schema."""
    out = out_dir or default_output(spark, "baskets_jsonl", base_dir)
    write_jsonl(read_table(spark, base_dir, "baskets"), out)
    return read_jsonl(spark, out, schemas.BASKETS)
