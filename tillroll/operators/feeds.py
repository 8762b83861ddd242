"""Whether the till files of a shop and day are complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import parse_sale_time

#: Days of the same weekday that tell what is usual.
WEEKS = 8


def daily_feeds(baskets: DataFrame, shops: DataFrame) -> DataFrame:
    """Received baskets per shop and day against the median of the eight same weekdays before.

    Every shop has a row for each day on which any shop sold, so a lost file shows
    as 0. Repeated rows count again, so a doubled file shows as about 2 in ``ratio``.
    """
    received = (
        baskets.select("shop_id", F.to_date(parse_sale_time("date")).alias("sale_date"))
        .where("sale_date is not null")
        .groupBy("shop_id", "sale_date")
        .agg(F.count("*").alias("baskets"))
    )
    # No longer than the calendar.
    days = received.agg(F.collect_set("sale_date")).scalar()
    every = shops.select("shop_id").distinct().select("shop_id", F.explode(days).alias("sale_date"))
    counts = every.join(received, ["shop_id", "sale_date"], "left").fillna(0, "baskets")
    before = Window.partitionBy("shop_id", F.weekday("sale_date")).orderBy("sale_date").rowsBetween(-WEEKS, -1)
    earlier = F.sort_array(F.collect_list("baskets").over(before))
    usual = F.when(F.size(earlier) == WEEKS, F.get(earlier, F.lit((WEEKS - 1) // 2)))
    return counts.withColumn("usual", usual).withColumn(
        "ratio", F.when(F.col("usual") > 0, F.col("baskets") / F.col("usual"))
    )
