"""Promotion flagging, lift, expected prices and checks on hand-built rows."""

import datetime as dt
import math

import pytest

from tests.conftest import ts
from tillroll.operators import promotions as P

D = dt.date


def _promo(pid, product, start, end, discount=0.1):
    return (pid, product, start, end, discount)


def test_overlapping_promotions_count_each_line_once_per_promotion(tables):
    sales = tables.sales([{"transaction_id": "T1", "product_id": "P1", "product_name": "a",
                           "date": ts("2024-03-02 10:00:00"), "price_paid": 10.0}])
    promos = tables.promotions([_promo("PROMO1", "P1", D(2024, 3, 1), D(2024, 3, 5)),
                                _promo("PROMO2", "P1", D(2024, 2, 28), D(2024, 3, 3))])
    flagged = P.flag_promotions(sales, promos)
    assert [r.is_promo for r in flagged.collect()] == [1, 1]
    stats = P.promo_period_stats(flagged, ["product_id", "product_name"]).collect()[0]
    assert (stats.total_sales, stats.days_active) == (20.0, 1)


def test_promotion_ends_at_midnight_of_end_date(tables):
    sales = tables.sales([
        {"product_id": "P1", "date": ts("2024-03-01 00:00:00")},
        {"product_id": "P1", "date": ts("2024-03-04 00:00:00")},
        {"product_id": "P1", "date": ts("2024-03-04 10:00:00")},
        {"product_id": "P1", "date": None},
        {"product_id": None, "date": ts("2024-03-02 00:00:00")},
    ])
    promos = tables.promotions([
        _promo("PROMO1", "P1", D(2024, 3, 1), D(2024, 3, 4)),
        _promo("PROMO2", "P1", D(2024, 3, 1), None),
        _promo("PROMO3", "P1", D(2024, 3, 5), D(2024, 3, 1)),
    ])
    got = [(r.date, r.is_promo) for r in P.flag_promotions(sales, promos).collect()]
    assert sorted(got, key=lambda x: (x[0] is None, x[0] or dt.datetime.min)) == [
        (ts("2024-03-01 00:00:00"), 1), (ts("2024-03-02 00:00:00"), 0),
        (ts("2024-03-04 00:00:00"), 1), (ts("2024-03-04 10:00:00"), 0), (None, 0)]


def test_long_promotions_span_many_buckets(tables):
    sales = tables.sales([{"product_id": "P1", "date": ts("2024-06-15 12:00:00")}])
    promos = tables.promotions([_promo("PROMO1", "P1", D(2024, 1, 1), D(2024, 12, 31))])
    assert [r.is_promo for r in P.flag_promotions(sales, promos).collect()] == [1]


def _lift(tables, rows, keys=("product_id", "product_name")):
    stats = tables.spark.createDataFrame(
        rows, "product_id string, product_name string, is_promo int, total_sales double, days_active bigint")
    return {r.product_id: r for r in P.promotion_lift(stats, list(keys)).collect()}


def test_lift_cases(tables):
    got = _lift(tables, [
        ("A", "a", 0, 40.0, 2), ("A", "a", 1, 30.0, 1),      # lift 0.5
        ("B", "b", 1, 30.0, 1),                              # promoted only: no row
        ("C", "c", 0, 40.0, 2),                              # never promoted
        ("D", "d", 0, 0.0, 2), ("D", "d", 1, 5.0, 1),        # zero baseline
        ("E", "e", 0, -10.0, 1), ("E", "e", 1, 10.0, 1),     # negative baseline
        ("F", None, 0, 10.0, 1), ("F", None, 1, 10.0, 1),    # NULL key
        ("G", "g", 0, 10.0, 0), ("G", "g", 1, 10.0, 1),      # no dated regular sale
    ])
    assert set(got) == {"A", "C", "D", "E", "F", "G"}
    assert (got["A"].avg_daily_reg, got["A"].avg_daily_promo, got["A"].lift) == (20.0, 30.0, 0.5)
    assert got["C"].promo_sales is None and got["C"].lift is None
    assert got["D"].lift is None
    assert got["E"].lift == -2.0
    assert got["F"].promo_sales is None and got["F"].lift is None
    assert got["G"].avg_daily_reg is None and got["G"].lift is None


def test_shop_lift_compares_lines(tables):
    d = ts("2024-03-02 10:00:00")
    sales = tables.sales([
        {"shop_id": "S1", "shop_name": "s", "product_id": "P1", "date": d, "price_paid": 40.0},
        {"shop_id": "S1", "shop_name": "s", "product_id": "P2", "date": d, "price_paid": 60.0},
        {"shop_id": "S1", "shop_name": "s", "product_id": "P3", "date": d, "price_paid": 10.0},
    ])
    promos = tables.promotions([_promo("PROMO1", "P3", D(2024, 3, 1), D(2024, 3, 5))])
    stats = P.promo_period_stats(P.flag_promotions(sales, promos), ["shop_id", "shop_name"])
    row = P.promotion_lift(stats, ["shop_id", "shop_name"]).collect()[0]
    assert row.lift == pytest.approx(-0.9)


def test_mean_lift_ignores_nulls(spark):
    lift = spark.createDataFrame([("A", 0.5), ("B", -0.1), ("C", None), ("D", None)], "product_id string, lift double")
    classes = spark.createDataFrame([("A", "Fast"), ("B", "Fast"), ("C", "Fast"), ("D", "Slow"), ("A", "Fast")],
                                    "product_id string, classification string")
    got = {r.classification: r.avg_lift for r in P.mean_lift_by_class(P.attach_class(lift, classes, "product_id")).collect()}
    assert got["Fast"] == pytest.approx((0.5 + 0.5 - 0.1) / 3)
    assert got["Slow"] is None


def test_first_promotion_in_numeric_order_and_exact_rounding(tables):
    lines = tables.spark.createDataFrame(
        [("T1", ts("2024-03-02 10:00:00"), "P1"), ("T2", ts("2024-03-02 10:00:00"), "P2"),
         ("T3", ts("2024-04-02 10:00:00"), "P1"), ("T4", None, "P1"), ("T5", ts("2024-03-02 10:00:00"), "P9")],
        "transaction_id string, date timestamp_ntz, product_id string")
    products = tables.products([("P1", "Home", "x", 100.0), ("P2", "Home", "y", 5.35),
                                ("P2", "Home", "y", None)])
    promos = tables.promotions([
        _promo("PROMO1000", "P1", D(2024, 3, 1), D(2024, 3, 5), 0.5),
        _promo("PROMO999", "P1", D(2024, 3, 1), D(2024, 3, 5), 0.1),
        _promo("PROMO0001", "P1", D(2024, 3, 1), D(2024, 3, 5), None),
        _promo("PROMO7", "P2", D(2024, 3, 1), D(2024, 3, 5), 0.5),
    ])
    got = sorted(((r.transaction_id, r.promotion_id, r.list_price)
                  for r in P.promo_price_lines(lines, products, promos).collect()),
                 key=lambda t: (t[0], t[2] is None, t[2] or 0.0))
    assert got == [("T1", "PROMO999", 90.0), ("T2", "PROMO7", 2.68), ("T2", "PROMO7", None),
                   ("T3", None, 100.0), ("T4", None, 100.0)]


def test_overlapping_pairs_match_brute_force(spark, tables):
    import itertools
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(120):
        start = D(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 120))
        end = start + dt.timedelta(days=rnd.randint(-2, 40))
        rows.append((f"PROMO{rnd.randint(0, 150):03d}", f"P{rnd.randint(0, 6)}", start,
                     end if rnd.random() > 0.05 else None, 0.1))
    rows += rows[:5]
    got = sorted(map(tuple, P.overlapping_pairs(tables.promotions(rows)).collect()))
    valid = sorted({r for r in rows if r[3] is not None and r[3] >= r[2]})
    expected = set()
    for a, b in itertools.permutations(valid, 2):
        if a[1] == b[1] and a[0] != b[0] and (int(a[0][5:]), a[0]) < (int(b[0][5:]), b[0]):
            lo, hi = max(a[2], b[2]), min(a[3], b[3])
            if lo <= hi:
                expected.add((a[1], a[0], b[0], (hi - lo).days + 1))
    assert got == sorted(expected)


def test_invalid_promotions_reasons(tables):
    promos = tables.promotions([
        _promo("PROMO1", "P1", D(2024, 3, 5), D(2024, 3, 1), None),
        _promo("PROMO2", "P404", D(2024, 3, 1), None, 1.0),
        _promo("PROMO3", "P1", D(2024, 3, 1), D(2024, 3, 2), 0.25),
        _promo("PROMO3", "P1", D(2024, 3, 1), D(2024, 3, 2), 0.25),
        _promo("PROMO4", "P1", D(2024, 3, 1), D(2024, 3, 2), 0.0),
    ])
    products = tables.products([("P1", "Home", "x", 1.0), ("P1", "Home", "x", 1.0)])
    got = sorted((r.promotion_id, tuple(r.reasons)) for r in P.promotion_problems(promos, products).collect())
    assert got == [
        ("PROMO1", ("end_before_start", "missing_discount")),
        ("PROMO2", ("discount_out_of_range", "missing_end", "unknown_product")),
        ("PROMO4", ("discount_out_of_range",)),
    ]


def test_price_deviations_flag_only_out_of_band_lines(tables):
    lines = tables.spark.createDataFrame(
        [("T1", ts("2024-03-02 10:00:00"), "P1", 90.0),     # promoted price, exact
         ("T2", ts("2024-03-02 10:00:00"), "P1", -94.4),    # return within 5%
         ("T3", ts("2024-03-02 10:00:00"), "P1", 100.0),    # full price while promoted
         ("T4", ts("2024-04-02 10:00:00"), "P1", 80.0),     # too cheap, no promotion
         ("T5", ts("2024-04-02 10:00:00"), "P1", None),
         ("T6", ts("2024-04-02 10:00:00"), "P9", 1.0)],
        "transaction_id string, date timestamp_ntz, product_id string, price_paid double")
    products = tables.products([("P1", "Home", "x", 100.0)])
    promos = tables.promotions([_promo("PROMO1", "P1", D(2024, 3, 1), D(2024, 3, 5), 0.1)])
    got = {r.transaction_id: (r.list_price, r.promotion_id, round(r.deviation, 4))
           for r in P.price_deviations(lines, products, promos).collect()}
    assert got == {"T3": (90.0, "PROMO1", 0.1111), "T4": (100.0, None, -0.2)}


def test_sales_summary_equals_line_level(tables):
    d1, d2, midnight = ts("2024-03-02 10:00:00"), ts("2024-03-09 10:00:00"), ts("2024-03-05 00:00:00")
    rows = []
    for i, (d, p) in enumerate([(d1, 0.1), (d1, 5.0), (d2, 7.5), (d2, None), (None, 3.0), (d1, -2.0), (midnight, 1.0)]):
        rows.append({"transaction_id": f"T{i}", "product_id": "P1", "product_name": "a", "date": d, "price_paid": p})
    rows.append({"transaction_id": "T7", "product_id": "P2", "product_name": None, "date": d1, "price_paid": 4.0})
    rows.append({"transaction_id": "T8", "product_id": "P2", "product_name": None, "date": d2, "price_paid": 4.0})
    rows.append({"transaction_id": "T9", "product_id": None, "product_name": None, "date": d2, "price_paid": 9.0})
    rows.append({"transaction_id": "T10", "product_id": "P3", "product_name": "only promoted", "date": d2, "price_paid": 9.0})
    sales = tables.sales(rows)
    promos = tables.promotions([_promo("PROMO1", "P1", D(2024, 3, 1), D(2024, 3, 5)),
                                _promo("PROMO2", "P1", D(2024, 3, 2), D(2024, 3, 3)),
                                _promo("PROMO2", "P1", D(2024, 3, 2), D(2024, 3, 3)),
                                _promo("PROMO3", "P2", D(2024, 3, 9), D(2024, 3, 12)),
                                _promo("PROMO4", "P3", D(2024, 3, 9), D(2024, 3, 12))])
    for keys in (["product_id", "product_name"], ["category"]):
        line_level = P.promotion_lift(P.promo_period_stats(P.flag_promotions(sales, promos), keys), keys)
        summary = P.sales_summary(sales, promos, keys)
        expected = {tuple(r[k] for k in keys): r.lift for r in line_level.collect()}
        assert {tuple(r[k] for k in keys): r.lift for r in P.lift_of_summary(summary, keys).collect()} == expected
    row = P.sales_summary(sales, promos, ["product_id"]).where("product_id = 'P1'").first()
    assert (row.reg_sales, row.reg_days, row.promo_sales, row.promo_days) == (10.5, 1, 10.3, 2)
    assert (row.week_sales, row.weeks) == (11.6, 2)


def test_class_comparison_is_welchs_t_test(spark):
    pairs = [("Fast", v) for v in (0.1, 0.4, 0.3, None)] + [("Slow", v) for v in (0.9, 0.5, 1.1, 0.8)] + [("Medium", 7.0)]
    row = P.compare_classes(spark.createDataFrame(pairs, "classification string, lift double"), "product").first()
    # Worked by hand: variances 0.07/3 and 0.1875/3 over 3 and 4 lifts.
    spread = 0.07 / 3 / 3 + 0.1875 / 3 / 4
    assert (row.fast_count, row.slow_count) == (3, 4)
    assert row.t_value == pytest.approx((0.8 / 3 - 0.825) / spread**0.5)
    assert row.degrees_of_freedom == pytest.approx(spread**2 / ((0.07 / 9) ** 2 / 2 + (0.1875 / 12) ** 2 / 3))
    assert row.p_value == pytest.approx(0.0150, abs=0.0005)


@pytest.mark.parametrize("pairs", [[], [("Fast", 1.0), ("Slow", 1.0), ("Slow", 2.0)], [("Fast", 1.0), ("Slow", 2.0)] * 3])
def test_class_comparison_without_enough_lifts(spark, pairs):
    row = P.compare_classes(spark.createDataFrame(pairs, "classification string, lift double"), "shop").first()
    assert row.entity == "shop" and (row.t_value, row.degrees_of_freedom, row.p_value) == (None, None, None)


def test_first_active_promotion_matches_brute_force(tables):
    import random

    rnd = random.Random(5)
    promos = []
    for i in range(60):
        start = D(2024, 3, 1) + dt.timedelta(days=rnd.randint(0, 20))
        end = start + dt.timedelta(days=rnd.randint(-1, 6)) if rnd.random() > 0.05 else None
        disc = rnd.choice([0.1, 0.2, 0.25, 0.5, None])
        promos.append((f"PROMO{rnd.randint(0, 1200):0{rnd.choice([3, 4])}d}", f"P{rnd.randint(0, 3)}", start, end, disc))
    lines = []
    for i in range(400):
        day = dt.datetime(2024, 3, 1) + dt.timedelta(days=rnd.randint(0, 28))
        t = day if rnd.random() < 0.4 else day + dt.timedelta(seconds=rnd.randint(1, 86399))
        lines.append((f"T{i}", t if rnd.random() > 0.03 else None, f"P{rnd.randint(0, 4)}"))
    df = tables.spark.createDataFrame(lines, "transaction_id string, date timestamp_ntz, product_id string")
    got = {r.transaction_id: r._promotion_id for r in P.first_active_promotion(df, tables.promotions(promos)).collect()}

    def first(t, product):
        active = [p for p in promos if p[1] == product and p[4] is not None and p[3] is not None and t is not None
                  and dt.datetime.combine(p[2], dt.time()) <= t <= dt.datetime.combine(p[3], dt.time())]
        return min(active, key=lambda p: (int(p[0][5:]), p[0]))[0] if active else None

    assert got == {tid: first(t, product) for tid, t, product in lines}
