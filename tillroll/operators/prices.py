"""How prices at the tills changed over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def median_price(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Median price per key, of an even number the lower middle one, and the number of lines.

    ``counts`` has one row per key and ``price_paid``, with ``line_count``
    lines, so a best seller is no more rows than it has different prices.
    """
    up_to_here = Window.partitionBy(*keys).orderBy("price_paid")
    total = F.sum("line_count").over(Window.partitionBy(*keys))
    return (
        counts.groupBy(*keys, "price_paid")
        .agg(F.sum("line_count").alias("line_count"))
        .withColumns({"_up_to": F.sum("line_count").over(up_to_here), "_total": total})
        .where(2 * F.col("_up_to") >= F.col("_total"))
        .groupBy(*keys)
        .agg(F.min("price_paid").alias("price"), F.max("_total").alias("line_count"))
    )


def _moved(price: Column, before: Column) -> Column:
    """Whether two prices differ by more than tills vary around one list price.

    Amounts beyond the decimal range are compared as doubles.
    """
    exact = [c.try_cast("decimal(20,6)") for c in (price, before)]
    differ = lambda p, q: (95 * p > 105 * q) | (105 * p < 95 * q)
    return F.coalesce(differ(*exact), differ(price, before))


def price_history(lines: DataFrame) -> DataFrame:
    """Periods in which each product's price held, from cart lines.

    Sales count, returns and lines without a date, product or price do not. A
    period starts on a selling day whose median price differs from that of the
    selling day before by more than the tills' 5% on either side. It lasts until
    the next begins; ``valid_to`` is NULL for the last. ``price`` is the median
    over the whole period.
    """
    sold = lines.where((F.col("price_paid") > 0) & F.col("product_id").isNotNull() & F.col("date").isNotNull())
    counts = sold.groupBy("product_id", F.to_date("date").alias("day"), "price_paid").agg(F.count("*").alias("line_count"))
    # One row per product and selling day from here on.
    by_day = Window.partitionBy("product_id").orderBy("day")
    before = F.lag("price").over(by_day)
    starts = F.coalesce(_moved(F.col("price"), F.col("_before")), F.lit(True))
    days = (
        median_price(counts, ["product_id", "day"])
        .withColumn("_before", before)
        .withColumn("_start", F.when(starts, F.col("day")))
        .select("product_id", "day", F.last("_start", ignorenulls=True).over(by_day).alias("valid_from"))
    )
    periods = median_price(counts.join(days, ["product_id", "day"]), ["product_id", "valid_from"])
    next_start = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return periods.select("product_id", "valid_from", F.date_sub(next_start, 1).alias("valid_to"), "price", "line_count")
