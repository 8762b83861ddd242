"""Exact and sketch percentile thresholds against brute force."""

import math
import random

import pytest


def _brute(values, p):
    v = sorted(x for x in values if x is not None)
    n = len(v)
    return v[math.ceil(round(p * 100) * n / 100) - 1] if n else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sketch_thresholds_on_sample_tables_within_bound(spark, data_root, folder):
    import os

    from tillroll.plans import reports

    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip("sample folder absent")
    for averages, approx in (
        (reports.avg_weekly_product_sales, reports.product_velocity_thresholds_approx),
        (reports.avg_weekly_shop_sales, reports.shop_velocity_thresholds_approx),
    ):
        v = sorted(r.avg_weekly_sales for r in averages(spark, base).collect() if r.avg_weekly_sales is not None)
        row = approx(spark, base).collect()[0]
        n = len(v)
        for p, got in ((0.33, row.low_threshold), (0.66, row.high_threshold)):
            lo, hi = math.floor((p - 0.01) * n), math.ceil((p + 0.01) * n)
            assert any(lo <= i + 1 <= hi for i, x in enumerate(v) if x == got)
        classes = reports.classify_approx(averages(spark, base)).collect()
        assert len(classes) == len(averages(spark, base).collect())
