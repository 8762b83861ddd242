"""Weekly demand forecasts for all products at once.

A product is forecast as its share of all units sold, so the season, which
moves all products alike, is learned from the whole chain. A recent week counts
more than an old one; how fast weight fades is fitted per product, on its
latest weeks. Promoted days raise a week's sales by one factor for all.

A product's history is one row with a short array, an entry per week, so the
fit is plain arithmetic within that row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money_sum, safe_divide
from tillroll.operators.promotions import valid_intervals
from tillroll.sources.sinks import stage_table

#: Weeks after which a week counts half, to choose from for each product, and
#: the latest weeks on which they are compared.
HALF_LIVES = (4, 13, 52)
TRIAL_WEEKS = 8

#: The chain's level is the mean of so many latest weeks.
LEVEL_WEEKS = 8

#: What a chain that sells few units seems to show is mostly chance. So many
#: units without a season or a promotion's effect are added to the counts.
PLAIN_UNITS = 500

YEAR_WEEKS = 52


def week_number(day: str) -> F.Column:
    """Weeks since 1970-01-01, starting on Thursdays."""
    return F.floor(F.unix_date(F.to_date(day)) / 7).cast("int")


def weekly_demand(lines: DataFrame) -> DataFrame:
    """Units sold less units returned, and their value, per product and week.

    A negative price marks a return. Undated lines and those without a product
    are left out.
    """
    unit = F.when(F.col("price_paid") < 0, -1).otherwise(1)
    return (
        lines.where(F.col("date").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_id", week_number("date").alias("week"))
        .agg(F.sum(unit).alias("units"), money_sum("price_paid").alias("sales"))
    )


def promoted_days(promotions: DataFrame) -> DataFrame:
    """Days of each product and week under at least one promotion.

    A promotion ends as its last date begins.
    """
    days = F.sequence("start_date", F.date_sub("end_date", 1))
    return (
        valid_intervals(promotions)
        .where("end_date > start_date")
        .select("product_id", F.explode(days).alias("day"))
        .distinct()
        .groupBy("product_id", week_number("day").alias("week"))
        .agg(F.count("*").cast("int").alias("days"))
    )


def market_outlook(totals: dict[int, float], last: int, ahead: int) -> list[float]:
    """Units of the whole chain in the weeks after ``last``.

    The present level moves as it did a year before, where that is known.
    """
    mean = lambda end: sum(totals.get(w, 0.0) for w in range(end - LEVEL_WEEKS + 1, end + 1)) / LEVEL_WEEKS
    if last - YEAR_WEEKS - LEVEL_WEEKS < min(totals):
        return [mean(last)] * ahead
    year_ago = max(mean(last - YEAR_WEEKS), 0.0) + PLAIN_UNITS
    seasons = [max(totals.get(last + i - YEAR_WEEKS, 0.0), 0.0) + PLAIN_UNITS for i in range(1, ahead + 1)]
    return [mean(last) * season / year_ago for season in seasons]


def product_histories(demand: DataFrame, days: DataFrame, market: list[float], first: int) -> DataFrame:
    """One row per product: each week's units, market and promoted share since its first sale."""
    by_week = lambda value: F.map_from_entries(F.collect_list(F.struct("week", value)))
    last = first + len(market) - 1
    promoted = days.groupBy("product_id").agg(by_week("days").alias("promoted"))
    sold = demand.groupBy("product_id").agg(
        F.min("week").alias("start"), by_week("units").alias("sold"), safe_divide(F.sum("sales"), F.sum("units")).alias("price")
    )
    week = lambda w: F.struct(
        F.coalesce(F.try_element_at("sold", w), F.lit(0)).cast("double").alias("units"),
        F.get(F.array(*map(F.lit, market)), w - first).alias("market"),
        (F.coalesce(F.try_element_at("promoted", w), F.lit(0)) / 7).alias("promoted"),
    )
    return sold.join(promoted, "product_id", "left").select(
        "product_id", "price", "promoted", F.transform(F.sequence("start", F.lit(last)), week).alias("weeks")
    )


def promotion_uplift(histories: DataFrame) -> float:
    """By how much a fully promoted week sells more, as a share, over all products.

    Few promoted sales say little, so ``PLAIN_UNITS`` that sold as usual are added.
    """
    total = lambda value, when: F.aggregate(F.filter("weeks", when), F.lit(0.0), lambda a, w: a + value(w))
    plain, promoted = (lambda w: w["promoted"] == 0), (lambda w: w["promoted"] > 0)
    usual = safe_divide(total(lambda w: w["units"], plain), total(lambda w: w["market"], plain))
    sums = histories.select(
        total(lambda w: w["units"], promoted).alias("units"),
        (usual * total(lambda w: w["market"], promoted)).alias("expected"),
        (usual * total(lambda w: w["market"] * w["promoted"], promoted)).alias("weight"),
    ).where("expected > 0")
    found = sums.agg(safe_divide(F.sum("units") - F.sum("expected"), F.sum("weight") + PLAIN_UNITS)).first()[0]
    return max(found or 0.0, -0.5)


def forecast_demand(demand: DataFrame, promotions: DataFrame, last: int, ahead: int = 4) -> DataFrame:
    """Expected units and sales of every product in the ``ahead`` weeks after week ``last``.

    ``demand`` comes from :func:`weekly_demand`; weeks after ``last`` are not
    read. ``promotions`` also holds the planned ones. Products that only had
    returns are expected to sell nothing. Without any sales there are no rows.
    """
    demand = stage_table(demand.where(F.col("week") <= last), "weekly-demand")
    # One number per calendar week.
    totals = {r["week"]: float(r["units"]) for r in demand.groupBy("week").agg(F.sum("units").alias("units")).collect()}
    if not totals:
        return demand.sparkSession.createDataFrame(
            [], "product_id string, week_start date, promoted_days int, expected_units double, expected_sales double"
        )
    first = min(totals)
    market = [totals.get(w, 0.0) for w in range(first, last + 1)]
    histories = stage_table(product_histories(demand, promoted_days(promotions), market, first), "product-histories")
    uplift = promotion_uplift(histories)
    expected = lambda w: w["market"] * (1 + uplift * w["promoted"])

    def share(weeks, fade: float):
        start = F.struct(F.lit(0.0).alias("units"), F.lit(0.0).alias("market"))
        add = lambda a, w: F.struct((a["units"] * fade + w["units"]).alias("units"), (a["market"] * fade + expected(w)).alias("market"))
        return F.aggregate(weeks, start, add, lambda a: safe_divide(a["units"], a["market"]))

    length = F.size("weeks")
    early = F.slice("weeks", F.lit(1), F.greatest(length - TRIAL_WEEKS, F.lit(0)))
    late = F.slice("weeks", F.greatest(length - TRIAL_WEEKS, F.lit(0)) + 1, F.lit(TRIAL_WEEKS))
    fades = [0.5 ** (1 / weeks) for weeks in HALF_LIVES]
    tried = histories.withColumn("tried", F.array(*[share(early, fade) for fade in fades]))
    miss = lambda part: F.aggregate(late, F.lit(0.0), lambda a, w: a + F.pow(w["units"] - part * expected(w), 2.0))
    fits = [F.struct(miss(F.get("tried", F.lit(i))), share(F.col("weeks"), fade).alias("share")) for i, fade in enumerate(fades)]
    ahead_weeks = F.array(
        *[F.struct(F.lit(last + i).alias("week"), F.lit(m).alias("market")) for i, m in enumerate(market_outlook(totals, last, ahead), 1)]
    )
    days = F.coalesce(F.try_element_at("promoted", F.col("next.week")), F.lit(0))
    units = F.greatest(F.col("share") * F.col("next.market") * (1 + uplift * days / 7), F.lit(0.0))
    return (
        tried.select("product_id", "price", "promoted", F.array_min(F.array(*fits))["share"].alias("share"))
        .withColumn("next", F.explode(ahead_weeks))
        .select(
            "product_id",
            F.date_from_unix_date(F.col("next.week") * 7).alias("week_start"),
            days.alias("promoted_days"),
            F.coalesce(units, F.lit(0.0)).alias("expected_units"),
            (F.coalesce(units, F.lit(0.0)) * F.greatest("price", F.lit(0.0))).alias("expected_sales"),
        )
    )
