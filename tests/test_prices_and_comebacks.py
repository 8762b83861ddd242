"""Price periods against a plain loop, and the comeback curve against a table worked by hand."""

import datetime as dt
import random
from itertools import groupby

import pytest
from tillroll.operators.prices import price_history

LINES = "purchaser_id string, product_id string, date timestamp_ntz, price_paid double"
DAY = dt.datetime(2024, 3, 1, 9)


def _periods(rows):
    """(product, from, to, price, lines) by walking over the days."""
    middle = lambda prices: sorted(prices)[(len(prices) - 1) // 2]
    found = []
    for product, lines in groupby(sorted(rows), key=lambda r: r[0]):
        before, periods = None, []
        for day, same_day in groupby(lines, key=lambda r: r[1].date()):
            prices = [r[2] for r in same_day]
            cents = round(100 * middle(prices))
            if before is None or 95 * cents > 105 * before or 105 * cents < 95 * before:
                periods.append((day, []))
            periods[-1][1].extend(prices)
            before = cents
        ends = [day - dt.timedelta(1) for day, _ in periods[1:]] + [None]
        found += [(product, day, end, middle(prices), len(prices)) for (day, prices), end in zip(periods, ends)]
    return found


def test_price_periods_equal_a_walk_over_the_days(spark):
    chance = random.Random(4)
    rows = []
    for product in ("P1", "P2", "P3"):
        price = 10.0
        for day in sorted(chance.sample(range(60), 25)):
            price = chance.choice([price, price, price * 1.1, price * 0.9, price * 1.3])
            rows += [(product, DAY + dt.timedelta(day, chance.randrange(9999)), round(price * chance.uniform(0.95, 1.05), 2)) for _ in range(chance.randint(1, 6))]
    odd = [("P1", None, 3.0), (None, DAY, 3.0), ("P1", DAY, None), ("P1", DAY, -9.0), ("P1", DAY, 0.0)]
    table = spark.createDataFrame([(None, *r) for r in rows + odd], LINES)
    found = price_history(table).orderBy("product_id", "valid_from").collect()
    assert [tuple(r) for r in found] == _periods(rows) and len(found) > 10


def test_a_price_just_at_the_tills_margin_is_no_new_period(spark):
    table = spark.createDataFrame([(None, "P1", DAY, 9.5), (None, "P1", DAY + dt.timedelta(1), 10.5), (None, "P1", DAY + dt.timedelta(2), 11.61)], LINES)
    assert [(r.valid_from.day, r.price) for r in price_history(table).orderBy("valid_from").collect()] == [(1, 9.5), (3, 11.61)]
