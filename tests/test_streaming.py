"""Streaming fact and reports equal their batch versions and resume cleanly."""

import os
from collections import Counter


from tillroll import schemas
from tillroll.plans.common import load_sales
from tillroll.operators.weekly import weekly_totals
from tillroll.plans import reports
from tillroll.streaming import sales_stream as S


def _split_baskets(spark, base, folder, parts=3):
    """Copy the baskets into several files, as a stream of deliveries."""
    baskets = spark.read.schema(schemas.BASKETS).parquet(os.path.join(base, "baskets.parquet"))
    baskets.repartition(parts).write.parquet(folder)


def test_fact_stream_in_micro_batches_and_restart(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    inbox = os.path.join(scratch, "inbox")
    _split_baskets(spark, base, inbox)
    dims = {n: spark.read.schema(schemas.RAW_SCHEMAS[n]).parquet(os.path.join(base, f"{n}.parquet"))
            for n in ("customers", "products", "shops")}
    from tillroll.operators.enrich import sales_lines

    def run():
        lines = sales_lines(S.basket_stream(spark, inbox, max_files_per_trigger=1),
                            dims["customers"], dims["products"], dims["shops"])
        q = S.start_fact_stream(lines, os.path.join(scratch, "fact"), os.path.join(scratch, "ckpt"))
        q.awaitTermination()
        return q

    q = run()
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) >= 2
    run()  # restart: nothing new, nothing repeated
    got = Counter(map(tuple, spark.read.parquet(os.path.join(scratch, "fact")).collect()))
    expected = Counter(map(tuple, load_sales(spark, base).collect()))
    assert got == expected


def test_report_streams_equal_batch(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    pairs = [
        (S.stream_weekly_customer_spend, reports.weekly_customer_spend),
        (S.stream_category_return_rate, reports.category_return_rate),
        (S.stream_weekday_volume, reports.weekday_volume),
    ]
    for i, (streamed, batch) in enumerate(pairs):
        out = os.path.join(scratch, f"r{i}")
        first = Counter(map(tuple, streamed(spark, base, out).collect()))
        again = Counter(map(tuple, streamed(spark, base, out).collect()))
        expected = Counter(map(tuple, batch(spark, base).collect()))
        assert first == expected and again == expected


def test_weekly_spend_merges_changed_groups_across_batches(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    inbox = os.path.join(scratch, "inbox")
    _split_baskets(spark, base, inbox, parts=4)
    dims = {n: spark.read.schema(schemas.RAW_SCHEMAS[n]).parquet(os.path.join(base, f"{n}.parquet"))
            for n in ("customers", "products", "shops")}
    from pyspark.sql import functions as F

    from tillroll.operators.enrich import sales_lines

    lines = sales_lines(S.basket_stream(spark, inbox, max_files_per_trigger=1),
                        dims["customers"], dims["products"], dims["shops"])
    totals = weekly_totals(lines, ["customer_name"], out="total_spend").withColumn("week", F.to_date("week_start"))
    table = os.path.join(scratch, "weekly")
    q = S.start_keyed_report_stream(totals, table, os.path.join(scratch, "ckpt"),
                                    ["customer_name", "week_start"], "week")
    q.awaitTermination()
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) == 4
    got = Counter(map(tuple, spark.read.parquet(table).select("customer_name", "week_start", "total_spend").collect()))
    expected = Counter(map(tuple, reports.weekly_customer_spend(spark, base).collect()))
    assert got == expected


def test_fact_stream_from_a_folder_of_part_files(spark, tables, data_root, scratch):
    base = os.path.join(scratch, "pos")
    src = os.path.join(data_root, "sf0.001")
    for name in ("customers", "products", "shops", "promotions"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(os.path.join(base, f"{name}.parquet"))
    _split_baskets(spark, src, os.path.join(base, "baskets.parquet"), parts=2)
    got = Counter(map(tuple, S.stream_sales_fact(spark, base, os.path.join(scratch, "out")).collect()))
    assert got == Counter(map(tuple, load_sales(spark, src).collect()))


def test_resent_baskets_pass_once_also_after_a_stop(spark, tables, scratch):
    import datetime as dt

    base = os.path.join(scratch, "pos")
    day = lambda n: dt.datetime(2024, 3, n, 12)
    a, b = {"transaction_id": "T1", "received_at": day(1)}, {"transaction_id": "T2", "received_at": day(1), "cart": None}
    corrected = {"transaction_id": "T1", "received_at": day(2), "cart": []}
    later = [{"transaction_id": f"T{n}", "received_at": day(n), "date": "no date"} for n in range(3, 9)]
    deliveries = [[a, b, a], [b, corrected], [corrected, *later]]
    for rows in deliveries:  # every run reads one delivery and stops
        tables.baskets(rows).coalesce(1).write.mode("append").parquet(os.path.join(base, "baskets.parquet"))
        found = S.stream_distinct_baskets(spark, base, os.path.join(scratch, "distinct"))
    assert sorted((r.transaction_id, r.received_at.day) for r in found.collect()) == [
        ("T1", 1), ("T1", 2), ("T2", 1), *[(f"T{n}", n) for n in range(3, 9)]
    ]
    state = spark.read.format("statestore").load(os.path.join(scratch, "distinct", "checkpoint"))
    assert state.count() <= 2  # only the last day is remembered
