"""Forecast jobs, for ordering stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import parse_sale_time
from tillroll.operators import forecast
from tillroll.operators.cart import explode_cart
from tillroll.operators.quality import latest_versions
from tillroll.sources import load_tables


def forecast_weekly_product_sales(spark: SparkSession, base_dir: str, ahead: int = 4) -> DataFrame:
    """Units and sales to expect of every product in the next weeks.

    The last week that the baskets cover in full is the last one learned from,
    and the first forecast is for the week after it. Re-sent baskets count once.
    """
    t = load_tables(spark, base_dir)
    lines = explode_cart(latest_versions(t.baskets))
    # A sale dated after its arrival is a slip of the till, not the latest sale.
    sale_time = parse_sale_time("date")
    latest = t.baskets.where(sale_time <= F.col("received_at")).agg(F.unix_date(F.to_date(F.max(sale_time)))).first()[0]
    last_week = ((latest or 0) + 1) // 7 - 1
    return forecast.forecast_demand(forecast.weekly_demand(lines), t.promotions, last_week, ahead)
