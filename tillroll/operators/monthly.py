"""Monthly net sales with subtotals, and what till files usually hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money_sum, safe_divide

#: Levels of the monthly report, from the total to the finest.
LEVELS = ["total", "location", "shop", "category"]
GROUPS = ["location", "shop_id", "category"]


def monthly_sales(lines: DataFrame, shops: DataFrame) -> DataFrame:
    """Baskets and net sales per month: in total, per location, shop and category.

    ``year_before`` is the amount of the same group twelve months earlier, NULL if
    it sold nothing then. Lines without a date don't count. A group may be NULL;
    ``level`` tells such a row from a subtotal.
    """
    places = shops.select("shop_id", "location")
    needed = [F.trunc("date", "month").alias("month"), "transaction_id", "shop_id", "category", "price_paid"]
    dated = lines.where("date is not null").select(*needed).repartition("month", "transaction_id").join(places, "shop_id", "left")
    # In each group a basket counts with its first line there, so counts add up like amounts.
    basket = Window.partitionBy("month", "transaction_id").orderBy(*GROUPS)
    marked = dated.withColumn("_before", F.lag(F.struct(*GROUPS)).over(basket))
    same, firsts = F.col("_before").isNotNull(), []
    for group in [None, *GROUPS]:
        same = same if group is None else same & F.col(group).eqNullSafe(F.col(f"_before.{group}"))
        firsts.append(F.count_if(F.col("transaction_id").isNotNull() & ~same).alias(f"_baskets_{len(firsts)}"))
    finest = marked.groupBy("month", *GROUPS).agg(*firsts, money_sum("price_paid").alias("_sales"))
    # The bits of the grouping id are set for columns that are summed over: 7, 3, 1, 0.
    level = F.lit(3) - F.bit_count(F.grouping_id())
    grouped = finest.groupingSets([["month", *GROUPS[:n]] for n in range(len(LEVELS))], "month", *GROUPS).agg(
        F.get(F.array(*map(F.lit, LEVELS)), level).alias("level"),
        F.get(F.array(*[F.sum(f"_baskets_{n}") for n in range(len(LEVELS))]), level).alias("basket_count"),
        F.coalesce(money_sum("_sales"), F.lit(0.0)).alias("net_sales"),
    )
    number = 12 * F.year("month") + F.month("month")
    same_group = Window.partitionBy("level", *GROUPS).orderBy(number)
    before = F.first("net_sales").over(same_group.rangeBetween(-12, -12))
    change = safe_divide(F.col("net_sales") - F.col("year_before"), F.col("year_before"))
    return grouped.withColumn("year_before", before).select(
        "month", "level", *GROUPS, "basket_count", "net_sales", "year_before", change.alias("change")
    )
