"""Ordering, top-k and membership helpers for reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money_sum


# Presentation order of each stored report: (column, descending?) pairs.
# Ascending keys put NULLs first, descending keys put them last.
REPORT_ORDERS = {
    "weekly_customer_spend": [("customer_name", False), ("week_start", False)],
    "top_customer_trend": [("customer_name", False), ("week_start", False)],
    "product_classes": [("avg_weekly_sales", True)],
    "shop_classes": [("avg_weekly_sales", True)],
    "product_classes_sketch": [("avg_weekly_sales", True)],
    "shop_classes_sketch": [("avg_weekly_sales", True)],
    "product_promotion_lift": [("lift", True)],
    "shop_promotion_lift": [("lift", True)],
    "lift_by_product_class": [("avg_lift", False)],
    "lift_by_shop_class": [("avg_lift", False)],
    "category_return_rate": [("return_rate", True)],
    "customer_frequency_monetary": [("monetary", True)],
    "top_category_per_shop": [("shop_name", False)],
    "weekday_volume": [("txn_count", True)],
}


def sort_report(df: DataFrame, order: Sequence[tuple[str, bool]]) -> DataFrame:
    """Globally sort a report by (column, descending) keys.

    Reports are aggregates, so the range-partitioned sort runs on small data;
    only sort where a reader needs the order (stored or displayed reports).
    """
    cols = [F.col(c).desc() if desc else F.col(c).asc() for c, desc in order]
    return df.orderBy(*cols)


def top_n(df: DataFrame, order: Sequence[Column], n: int = 10) -> DataFrame:
    """The first ``n`` rows in ``order``.

    Planned as a per-task top-n followed by one merge of at most
    ``n * tasks`` rows, never a full sort.
    """
    return df.orderBy(*order).limit(n)


def top_customers(weekly: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` named customers with the largest total weekly spend.

    NULL names are left out, a NULL weekly total counts as 0 and ties go to
    the name first in code-point order.
    """
    totals = (
        weekly.where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(money_sum(F.coalesce(F.col("total_spend"), F.lit(0.0))).alias("total_spend"))
    )
    return top_n(totals, [F.col("total_spend").desc(), F.col("customer_name").asc()], n)


def keep_members(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``members``.

    ``members`` must be a bounded result such as a top-n list; it is
    broadcast, so ``df`` is filtered without a shuffle.
    """
    return df.join(F.broadcast(members.select(key).distinct()), key, "left_semi")
