"""Monthly totals, till feeds and the product master on hand-built tables."""

import datetime as dt

from tests.conftest import ts
from tillroll.operators.feeds import daily_feeds
from tillroll.operators.monthly import monthly_sales
from tillroll.operators.product_master import clean_products, till_prices


def test_monthly_levels_add_up_and_look_a_year_back(tables):
    line = lambda id_, date, shop, category, price: dict(
        transaction_id=id_, date=date and ts(f"{date} 10:00:00"), shop_id=shop, category=category, price_paid=price
    )
    lines = tables.sales([
        line("T1", "2024-03-01", "S1", "Toys", 10.0),
        line("T1", "2024-03-01", "S1", None, 5.0),
        line("T2", "2025-03-31", "S1", "Toys", 15.0),
        line("T3", "2025-03-05", None, "Toys", -3.0),
        line("T4", "2025-03-05", "S2", "Toys", None),
        line("T5", "2025-04-05", "S2", "Toys", 1.0),
        line("T6", None, "S1", "Toys", 99.0),
    ])
    shops = tables.shops([("S1", "Town", "a"), ("S2", None, "b")])
    found = {tuple(r)[:5]: tuple(r)[5:] for r in monthly_sales(lines, shops).collect()}
    march, march25 = dt.date(2024, 3, 1), dt.date(2025, 3, 1)
    assert found[march, "total", None, None, None] == (1, 15.0, None, None)
    assert found[march25, "total", None, None, None] == (3, 12.0, 15.0, -0.2)
    assert found[march25, "location", "Town", None, None] == (1, 15.0, 15.0, 0.0)
    assert found[march25, "location", None, None, None] == (2, -3.0, None, None)
    assert found[march25, "shop", None, None, None] == (1, -3.0, None, None)
    assert found[march25, "shop", None, "S2", None] == (1, 0.0, None, None)
    assert found[march, "category", "Town", "S1", None] == (1, 5.0, None, None)
    assert found[march25, "category", "Town", "S1", "Toys"] == (1, 15.0, 10.0, 0.5)
    for month in {k[0] for k in found}:
        sums = {sum(v[1] for k, v in found.items() if k[:2] == (month, level)) for level in ("total", "location", "shop", "category")}
        assert len(sums) == 1


def test_feeds_show_lost_and_doubled_files(tables):
    monday = dt.date(2024, 1, 1)
    per_week = [1, 2, 3, 4, 5, 6, 7, 8, 9, 0, 5]
    weeks = [monday + dt.timedelta(7 * i) for i in range(len(per_week))]
    rows = [dict(date=f"{day} 09:00:00", shop_id="S1", cart=None) for day, n in zip(weeks, per_week) for _ in range(n)]
    rows += [dict(date=f"{day} 09:00:00", shop_id="S9") for day in weeks]  # an unknown shop still makes it a selling day
    rows += [dict(date="n/a", shop_id="S1"), dict(date="2024-01-02 09:00:00", shop_id=None)]
    found = daily_feeds(tables.baskets(rows), tables.shops([("S1", None, "a"), ("S2", None, "b")])).collect()
    first = sorted((r.sale_date, r.baskets, r.usual, r.ratio) for r in found if r.shop_id == "S1" and r.sale_date.weekday() == 0)
    usual = [None] * 8 + [4, 5, 5]
    assert first == [(d, n, u, u and n / u) for d, n, u in zip(weeks, per_week, usual)]
    second = [r for r in found if r.shop_id == "S2"]
    assert len(second) == 12 and {(r.baskets, r.ratio) for r in second} == {(0, None)} and {r.usual for r in second} == {None, 0}


def test_product_master_settles_prices_and_spelling(tables):
    rows = [
        ("P1", "Toys", "Top", 10.0), ("P1", "Toys", "Top", 12.0), ("P1", "Toys", "Top", 12.0),
        ("P2", "toys ", "Kite", None), ("P2", None, "Kite", 0.0),
        ("P3", None, None, None),
        ("P4", "toys ", "Drum", 7.0), ("P4", "Toys", "Drum", 9.0),  # as far from 8.00
    ]
    line = lambda product, price, date="2024-03-06 10:00:00": dict(product_id=product, price_paid=price, date=date and ts(date))
    sales = tables.sales([
        line("P1", 11.5), line("P1", 11.8, None), line("P1", 6.0, "2024-05-02 10:00:00"), line("P1", 6.0, "2024-05-03 00:00:00"),
        line("P1", -11.5), line("P2", 3.0), line("P2", 4.0), line("P4", 8.0), line(None, 8.0),
    ])
    promotions = tables.promotions([("PROMO001", "P1", dt.date(2024, 5, 1), dt.date(2024, 5, 3), 0.5)])
    found = {r.product_id: tuple(r)[1:] for r in clean_products(tables.products(rows), till_prices(sales, promotions)).collect()}
    assert found == {
        "P1": ("Toys", "Top", 12.0, 11.5),
        "P2": (None, "Kite", 3.0, 3.0),  # the row with the lower price, though 0, goes first
        "P3": (None, None, None, None),
        "P4": ("Toys", "Drum", 7.0, 8.0),
    }
