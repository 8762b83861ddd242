"""Counting rows, and following the top customers, on rows worked out by hand."""

from tests.conftest import ts
from tillroll.operators import ranking, weekly

WEEK_1, WEEK_2 = ts("2024-03-07 10:00:00"), ts("2024-03-14 10:00:00")


def test_trend_keeps_all_weeks_of_the_top_names_only(tables):
    spent = [("Bo", WEEK_1, 5.0), ("Bo", WEEK_2, 5.0), ("Al", WEEK_1, 10.0), ("Cy", WEEK_2, 10.0), ("Di", WEEK_1, 9.0),
             (None, WEEK_1, 99.0), ("Di", None, 50.0), ("Al", WEEK_2, None), ("Cy", WEEK_2, -0.0)]
    lines = tables.sales([{"customer_name": n, "date": d, "price_paid": p} for n, d, p in spent])
    spend = weekly.weekly_totals(lines, ["customer_name"], out="total_spend")
    # Three names tie at 10; the first two in the alphabet stay. Unnamed buyers and undated lines don't count.
    top = ranking.top_customers(spend, 2)
    assert [r.customer_name for r in top.collect()] == ["Al", "Bo"]
    trend = ranking.keep_members(spend, top, "customer_name").select("customer_name", "week_start", "total_spend").collect()
    assert sorted((n, w.day, s) for n, w, s in trend) == [("Al", 7, 10.0), ("Al", 14, None), ("Bo", 7, 5.0), ("Bo", 14, 5.0)]
