"""Demand forecasts on made-up series and on held-out weeks."""

import datetime as dt
import os

import pytest

from tillroll.operators import forecast
from tillroll.operators.cart import explode_cart
from tillroll.plans import forecasts

DEMAND = "product_id string, week int, units bigint, sales double"
LAST = 2800


def _forecast(spark, tables, series, promotions=(), ahead=2):
    rows = [(p, LAST - len(units) + 1 + i, u, 2.0 * u) for p, units in series.items() for i, u in enumerate(units) if u]
    found = forecast.forecast_demand(spark.createDataFrame(rows, DEMAND), tables.promotions(list(promotions)), LAST, ahead)
    return {(r.product_id, (r.week_start - dt.date(1970, 1, 1)).days // 7 - LAST): r for r in found.collect()}


def test_steady_products_stay_steady_and_new_ones_are_not_diluted(spark, tables):
    found = _forecast(spark, tables, {"old": [10] * 40, "new": [0] * 30 + [30] * 10, "returned": [-1] * 40})
    # The chain's level is 39 units a week over the last eight.
    assert found["old", 1].expected_units < found["new", 1].expected_units < 31
    assert found["returned", 2].expected_units == 0.0 and found["returned", 2].expected_sales == 0.0
    assert found["new", 1].expected_sales == pytest.approx(2 * found["new", 1].expected_units)


def test_season_of_the_year_before_comes_again(spark, tables):
    series = [10**6] * 70
    series[70 - forecast.YEAR_WEEKS] = 2 * 10**6  # a year before the first week ahead
    found = _forecast(spark, tables, {"p": series})
    assert found["p", 1].expected_units == pytest.approx(2e6, rel=0.01) and found["p", 2].expected_units == pytest.approx(1e6)


def test_planned_promotions_raise_the_forecast(spark, tables):
    thursday = lambda week: dt.date(1970, 1, 1) + dt.timedelta(7 * (LAST + week))
    series = {"p": [20_000 if i % 5 == 0 else 10_000 for i in range(40)], "q": [1_000_000] * 40}
    past = [("PROMO1", "p", thursday(i - 39), thursday(i - 38), 0.1) for i in range(0, 40, 5)]
    planned = [("PROMO2", "p", thursday(2), thursday(3), 0.1), ("PROMO3", "p", None, None, 0.1)]
    found = _forecast(spark, tables, series, past + past + planned)
    assert (found["p", 1].promoted_days, found["p", 2].promoted_days) == (0, 7)
    assert found["p", 2].expected_units == pytest.approx(2 * found["p", 1].expected_units, rel=0.05)


def test_no_sales_give_no_forecast(spark, tables):
    assert _forecast(spark, tables, {}) == {}


def test_the_first_forecast_follows_the_last_full_week(spark, data_root):
    weeks = forecasts.forecast_weekly_product_sales(spark, os.path.join(data_root, "sf0.001")).select("week_start").distinct().collect()
    assert sorted(r.week_start for r in weeks) == [dt.date(2025, 6, 26) + dt.timedelta(7 * i) for i in range(4)]
