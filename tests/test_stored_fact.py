"""Reports from a prepared folder equal those from the raw tables."""

import os

from tillroll.plans import ingest, promotions, reports

JOBS = [
    reports.weekday_volume,
    reports.weekly_product_sales,
    promotions.shop_promotion_lift,
    promotions.product_summary,
    promotions.lift_by_product_class,
]


def _rows(df):
    rows = (tuple(f"{v:.10g}" if isinstance(v, float) else str(v) for v in r) for r in df.select(*sorted(df.columns)).collect())
    return sorted(rows)


def test_reports_read_the_stored_fact(spark, data_root, scratch):
    raw = os.path.join(data_root, "sf0.001")
    ingest.prepare_sales(spark, raw, os.path.join(scratch, "sales_fact"))
    ingest.store_promotions(spark, raw, os.path.join(scratch, "promotions"))
    for job in JOBS:
        assert _rows(job(spark, scratch)) == _rows(job(spark, raw)), job.__name__
    assert "baskets" not in reports.weekday_volume(spark, scratch)._jdf.queryExecution().executedPlan().toString()
