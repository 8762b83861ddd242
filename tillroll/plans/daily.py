"""A sales fact that re-sent transactions correct, and a daily summary kept from it.

Accepted baskets are appended to a log that is partitioned by sale day. The
fact and the summary are partitioned alike, and a table of changes says which
days each merge touched, so a merge rewrites those days only. Each stored
table notes the changes it has taken in. A run that stops half-way leaves its
changes open, and the next run takes them in.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.functions import money_sum, parse_sale_time
from tillroll.operators.cart import explode_entries, non_empty_carts, parse_headers
from tillroll.operators.enrich import MOST_COPIED_ROWS, copied_to_tasks, enrich_headers, enrich_lines
from tillroll.operators.monthly import monthly_sales
from tillroll.plans.common import MONEY_SUM_SQL, sales_lines_sql
from tillroll.plans.ingest import default_output, path_exists, replace_partition
from tillroll.sources import load_tables, stage_table

UPSERT_SALES_FACT_SQL = f"""
WITH latest AS (
  SELECT DISTINCT * FROM baskets b
  WHERE received_at = (SELECT MAX(received_at) FROM baskets b2
                       WHERE b2.transaction_id = b.transaction_id)
),
{sales_lines_sql('latest')}
SELECT * FROM sales_lines
"""

REFRESH_DAILY_SALES_SQL = f"""
SELECT CAST(date AS DATE) AS sale_date, shop_id, category,
       COUNT(*) AS line_count, COUNT(DISTINCT transaction_id) AS basket_count,
       CAST(COALESCE(SUM(CAST(price_paid AS DECIMAL(18,2))) FILTER (WHERE price_paid > 0), 0) AS DOUBLE) AS gross_sales,
       CAST(COALESCE(SUM(CAST(price_paid AS DECIMAL(18,2))) FILTER (WHERE price_paid < 0), 0) AS DOUBLE) AS returned_sales,
       CAST(COALESCE(SUM(CAST(price_paid AS DECIMAL(18,2))), 0) AS DOUBLE) AS net_sales
FROM ({UPSERT_SALES_FACT_SQL}) GROUP BY ALL
"""

MONTHLY_SALES_REPORT_SQL = f"""
WITH dated AS (
  SELECT f.*, s.location, CAST(date_trunc('month', date) AS DATE) AS month
  FROM ({UPSERT_SALES_FACT_SQL}) f LEFT JOIN shops s ON f.shop_id = s.shop_id WHERE date IS NOT NULL),
grouped AS (
  SELECT month, GROUPING(location, shop_id, category) AS g, location, shop_id, category,
         COUNT(DISTINCT transaction_id) AS basket_count, COALESCE({MONEY_SUM_SQL}, 0) AS net_sales
  FROM dated
  GROUP BY GROUPING SETS ((month), (month, location), (month, location, shop_id), (month, location, shop_id, category)))
SELECT n.month, CASE n.g WHEN 7 THEN 'total' WHEN 3 THEN 'location' WHEN 1 THEN 'shop' ELSE 'category' END AS level,
       n.location, n.shop_id, n.category, n.basket_count, n.net_sales, b.net_sales AS year_before,
       (n.net_sales - b.net_sales) / NULLIF(b.net_sales, 0) AS change
FROM grouped n LEFT JOIN grouped b
  ON b.month = n.month - INTERVAL 12 MONTH AND b.g = n.g AND b.location IS NOT DISTINCT FROM n.location
 AND b.shop_id IS NOT DISTINCT FROM n.shop_id AND b.category IS NOT DISTINCT FROM n.category
"""

DAY, PART = "sale_day", "part"
_DAY_FIELD = T.StructField(DAY, T.DateType())
_LOG = T.StructType([*schemas.BASKETS.fields, T.StructField("moved_away", T.BooleanType()), _DAY_FIELD])
_CHANGES = f"merge string, {DAY} date, baskets bigint"

# A day with more baskets is written by several tasks, each to a file of its own.
BASKETS_PER_FILE = 1_000_000
_SUMMARY = T.StructType(
    [
        T.StructField("shop_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("basket_count", T.LongType()),
        T.StructField("gross_sales", T.DoubleType()),
        T.StructField("returned_sales", T.DoubleType()),
        T.StructField("net_sales", T.DoubleType()),
        _DAY_FIELD,
    ]
)


def _read(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path``, empty where there is none yet."""
    if not path_exists(spark, path):
        # The condition tells Spark before the run that there are no rows, so nothing is moved to join them.
        return spark.createDataFrame([], schema).where(F.lit(False))
    return spark.read.schema(schema).parquet(path)


def _on_days(table: DataFrame, days: list) -> DataFrame:
    """The partitions of these days; None stands for baskets without a valid date."""
    wanted = F.col(DAY).isin([d for d in days if d is not None])
    return table.where(F.coalesce(wanted, F.lit(False)) | F.col(DAY).isNull() if None in days else wanted)


def _by_day(table: DataFrame, largest_day: int, *within: str) -> DataFrame:
    """Rows of a day together, but by ``within`` in several tasks where a day is large.

    Grouping by day, ``part`` and the columns ``within`` then moves no row again.
    """
    parts = largest_day // BASKETS_PER_FILE + 1
    return table.withColumn(PART, F.pmod(F.xxhash64(*within), F.lit(parts))).repartition(DAY, PART)


def _same(left: DataFrame, right: DataFrame, *columns: str) -> Column:
    """Whether these columns are equal, NULLs too."""
    return reduce(and_, [left[c].eqNullSafe(right[c]) for c in columns])


def _accepted(incoming: DataFrame, versions: DataFrame) -> DataFrame:
    """The incoming rows of accepted versions.

    Either few versions are accepted or few are not, and the rows are
    compared with the shorter list, so whole baskets needn't be moved.
    """
    new = versions.where("is_new").select("transaction_id", "newest")
    if new.count() <= MOST_COPIED_ROWS:
        wanted = incoming["transaction_id"].eqNullSafe(new["transaction_id"]) & incoming["newest"].eqNullSafe(new["newest"])
        return incoming.join(F.broadcast(new), wanted, "left_semi")
    mixed = versions.where("has_older or not is_new").select("transaction_id", F.col("newest").alias("only"), "is_new")
    joined = incoming.join(copied_to_tasks(mixed, MOST_COPIED_ROWS), _same(incoming, mixed, "transaction_id"), "left")
    return joined.where(mixed["is_new"].isNull() | (mixed["is_new"] & F.col("newest").eqNullSafe(F.col("only")))).select(incoming["*"])


def log_baskets(incoming: DataFrame, table_dir: str) -> None:
    """Append the baskets that are newer than what the log holds of their transaction.

    Ids, times and days alone tell which these are. A new version with another
    sale day also leaves a note on the old day, so every day can be rebuilt
    from its own partition. Which days change is stored before the baskets.
    """
    spark = incoming.sparkSession
    log_dir = os.path.join(table_dir, "baskets")
    incoming = incoming.select(*schemas.BASKETS.fieldNames()).withColumn(DAY, F.to_date(parse_sale_time("date")))
    incoming = incoming.withColumn("newest", F.struct("received_at", DAY))
    latest = incoming.groupBy("transaction_id").agg(
        F.max("newest").alias("newest"), (F.min("received_at") < F.max("received_at")).alias("has_older")
    )
    log = _read(spark, log_dir, _LOG).where("not moved_away")
    known = (
        log.join(latest, _same(log, latest, "transaction_id"), "left_semi")
        .groupBy("transaction_id")
        .agg(F.max(F.struct("received_at", DAY)).alias("known"))
    )
    is_new = F.col("known").isNull() | (F.col("newest.received_at") > F.col("known.received_at"))
    versions = latest.join(known, _same(latest, known, "transaction_id"), "left").select(latest["*"], "known", is_new.alias("is_new"))
    versions = stage_table(versions, "basket-versions")
    new = versions.where("is_new").select("transaction_id", "newest.*", F.col(f"known.{DAY}").alias("_old_day"), "known")
    left = new.where(F.col("known").isNotNull() & ~F.col("_old_day").eqNullSafe(F.col(DAY)))
    gone = left.select("transaction_id", "received_at", F.lit(True).alias("moved_away"), F.col("_old_day").alias(DAY))
    changes = stage_table(new.select(DAY).union(gone.select(DAY)).groupBy(DAY).agg(F.count("*").alias("baskets")), "changes")
    largest = changes.agg(F.max("baskets")).first()[0]
    if largest:
        merge = F.lit(uuid.uuid4().hex).alias("merge")
        changes.select(merge, DAY, "baskets").coalesce(1).write.mode("append").parquet(os.path.join(table_dir, "changes"))
        rows = _accepted(incoming, versions).drop("newest").withColumn("moved_away", F.lit(False))
        rows = _by_day(rows.unionByName(gone, allowMissingColumns=True), largest, "transaction_id")
        one_copy = rows.dropDuplicates([DAY, PART, "transaction_id"]).select(*_LOG.fieldNames())
        one_copy.write.mode("append").partitionBy(DAY).parquet(log_dir)


def refresh_days(table_dir: str, name: str, build, spark: SparkSession) -> None:
    """Rebuild the days of the stored table ``name`` that changed since it last took in changes.

    ``build`` makes the rows of a list of days, each day in few tasks, and gets
    the number of baskets of the largest day as well. The list is no longer than
    the calendar. Days left without rows are emptied, others are not touched.
    """
    seen_dir, target = os.path.join(table_dir, f"{name}_seen"), os.path.join(table_dir, name)
    changes = _read(spark, os.path.join(table_dir, "changes"), _CHANGES)
    seen = _read(spark, seen_dir, "merge string").distinct()
    pending = stage_table(changes.join(seen, "merge", "left_anti"), "pending-days")
    sizes = changes.groupBy(DAY).agg(F.sum("baskets").alias("baskets"))
    sizes = sizes.join(pending.select(F.col(DAY).alias("_day")).distinct(), F.col(DAY).eqNullSafe(F.col("_day"))).collect()
    days = [r[DAY] for r in sizes]
    if not days:
        return
    run, is_new = uuid.uuid4().hex, not path_exists(spark, target)
    rows = build(days, max(r["baskets"] for r in sizes))
    writer = rows.withColumn("written_by", F.lit(run)).write.partitionBy(DAY)
    if is_new:
        writer.mode("append").parquet(target)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(target)
        # Only partitions that get rows are replaced, so days left without any still hold old ones.
        filled = _on_days(_read(spark, target, f"written_by string, {DAY} date"), days).where(F.col("written_by") == run)
        for day in set(days) - {r[DAY] for r in filled.select(DAY).distinct().collect()}:
            value = "__HIVE_DEFAULT_PARTITION__" if day is None else day
            replace_partition(spark.createDataFrame([], rows.drop(DAY).schema), target, DAY, value)
    pending.select("merge").distinct().coalesce(1).write.mode("append").parquet(seen_dir)


def day_lines(log: DataFrame, customers: DataFrame, products: DataFrame, shops: DataFrame, largest_day: int) -> DataFrame:
    """The sales lines of logged days, from the latest version of each basket.

    The log lies by day already. Lists short enough are copied to its readers,
    and only a longer one moves the baskets, which are then put back by day
    before they fall into lines.
    """
    times = log.groupBy("transaction_id", DAY).agg(F.max("received_at").alias("latest"), F.count("*").alias("n"))
    resent = stage_table(times.where("n > 1").drop("n"), "resent-baskets")
    lists = [resent, customers, shops, products]
    copied = [copied_to_tasks(t, MOST_COPIED_ROWS) for t in lists]
    is_long = [c is t for c, t in zip(copied, lists)]  # such a list comes back as it is
    versions = log.join(copied[0], _same(log, resent, "transaction_id", DAY), "left")
    baskets = versions.where("not moved_away and (latest is null or received_at = latest)").select(log["*"])
    headers = enrich_headers(parse_headers(non_empty_carts(baskets)), copied[1], copied[2]).withColumn(DAY, F.to_date("date"))
    if any(is_long[:3]) and not is_long[3]:
        headers = _by_day(headers, largest_day, "transaction_id")
    lines = explode_entries(headers, [c for c in headers.columns if c not in ("cart", PART)])
    lines = enrich_lines(lines, copied[3])
    if is_long[3]:
        lines = _by_day(lines, largest_day, "transaction_id")
    return lines.select(*schemas.SALES_COLUMNS, DAY)


def merge_baskets(
    spark: SparkSession,
    incoming: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    shops: DataFrame,
    table_dir: str,
) -> DataFrame:
    """Merge basket rows into the fact stored below ``table_dir``, and return it.

    The latest version of a transaction counts, in whatever order or batches
    versions come. Merging rows again changes nothing.
    """
    log_baskets(incoming, table_dir)

    def lines_of(days: list, largest_day: int) -> DataFrame:
        log = _on_days(_read(spark, os.path.join(table_dir, "baskets"), _LOG), days)
        return day_lines(log, customers, products, shops, largest_day)

    refresh_days(table_dir, "fact", lines_of, spark)
    return stored_fact(spark, table_dir).select(*schemas.SALES_COLUMNS)


def stored_fact(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged fact with its partition column ``sale_day``."""
    return _read(spark, os.path.join(table_dir, "fact"), T.StructType([*schemas.SALES.fields, _DAY_FIELD]))


def upsert_sales_fact(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maintain the fact so a re-sent transaction replaces its earlier version.

    Merges all basket rows below ``base_dir`` into the table at ``out_dir``
    and returns the merged fact.
    """
    t = load_tables(spark, base_dir)
    out = out_dir or default_output(spark, "merged_sales", base_dir)
    return merge_baskets(spark, t.baskets, t.customers, t.products, t.shops, out)


def summarize_days(lines: DataFrame, largest_day: int) -> DataFrame:
    """Lines, baskets and sales per day, shop and category; undated lines form a day of their own."""
    price = F.col("price_paid")
    total = lambda amount: F.coalesce(money_sum(amount), F.lit(0.0))
    lines = lines.select(DAY, "shop_id", "category", "transaction_id", "price_paid")
    groups = _by_day(lines, largest_day, "shop_id", "category").groupBy(DAY, PART, "shop_id", "category")
    return groups.agg(
        F.count("*").alias("line_count"),
        F.count_distinct("transaction_id").alias("basket_count"),
        total(F.when(price > 0, price)).alias("gross_sales"),
        total(F.when(price < 0, price)).alias("returned_sales"),
        total(price).alias("net_sales"),
    ).drop(PART)


def refresh_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bring the daily summary below ``table_dir`` up to its stored fact, and return it."""

    def summary_of(days: list, largest_day: int) -> DataFrame:
        return summarize_days(_on_days(stored_fact(spark, table_dir), days), largest_day)

    refresh_days(table_dir, "daily_sales", summary_of, spark)
    summary = _read(spark, os.path.join(table_dir, "daily_sales"), _SUMMARY)
    return summary.select(F.col(DAY).alias("sale_date"), *[c for c in _SUMMARY.fieldNames() if c != DAY])


def refresh_daily_sales(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep daily sales per shop and category current from the stored fact.

    New and corrected baskets below ``base_dir`` are merged into the fact
    first; the summary then reads only the fact's changed days.
    """
    out = out_dir or default_output(spark, "merged_sales", base_dir)
    upsert_sales_fact(spark, base_dir, out)
    return refresh_summary(spark, out)


def monthly_sales_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly net sales by location, shop and category, with subtotals and last year's.

    Reads the stored fact, after merging new and corrected baskets into it.
    """
    out = out_dir or default_output(spark, "merged_sales", base_dir)
    return monthly_sales(upsert_sales_fact(spark, base_dir, out), load_tables(spark, base_dir).shops)
