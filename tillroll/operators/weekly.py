"""Weekly totals and average weekly sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import CENT_SCALE, money_sum, safe_divide, week_start


def weekly_totals(
    sales: DataFrame,
    keys: Sequence[str],
    metric: str = "price_paid",
    out: str = "weekly_sales",
    scale: int = CENT_SCALE,
) -> DataFrame:
    """Net total per key and week: returns subtract, NULL when all are NULL.

    Lines without a sale time are left out. Keys group exactly as stored,
    NULLs together. The aggregation is partial (map-side) before the shuffle,
    so a key holding a large share of the lines costs one row per task.
    """
    return (
        sales.where(F.col("date").isNotNull())
        .groupBy(*keys, week_start("date").alias("week_start"))
        .agg(money_sum(metric, scale).alias(out))
    )


def average_weekly(
    sales: DataFrame,
    keys: Sequence[str],
    metric: str = "price_paid",
    out: str = "avg_weekly_sales",
    scale: int = CENT_SCALE,
) -> DataFrame:
    """Mean weekly total per key over the weeks in which it sold.

    Weeks without sales are not zero-filled; a partial week counts in full;
    weeks whose total is NULL are skipped. The mean is computed from exact
    weekly totals, so it does not depend on partitioning.
    """
    return average_of_weeks(weekly_totals(sales, keys, metric, "_total", scale), keys, "_total", out, scale)


def average_of_weeks(
    weekly: DataFrame,
    keys: Sequence[str],
    total: str = "weekly_sales",
    out: str = "avg_weekly_sales",
    scale: int = CENT_SCALE,
) -> DataFrame:
    """Mean of the weekly totals per key; NULL totals are skipped."""
    return weekly.groupBy(*keys).agg(safe_divide(money_sum(total, scale), F.count(total)).alias(out))
