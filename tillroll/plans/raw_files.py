"""The whole preparation from raw CSV and JSON-lines files to the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.operators.enrich import copied_to_tasks, sales_lines
from tillroll.plans.ingest import default_output
from tillroll.sources import RawTables, read_csv, read_jsonl, read_parquet, write_parquet


def load_raw_files(spark: SparkSession, raw_dir: str) -> RawTables:
    """Bind the raw files below ``raw_dir``, each a file or a folder of part files.

    ``customers.csv``, ``products.csv``, ``shops.csv`` and ``promotions.csv``
    have a header line; ``baskets.jsonl`` has one basket per line, in plain or
    gzip-compressed files. Lines that are no valid JSON are left out.
    """
    masters = {
        name: read_csv(spark, os.path.join(raw_dir, f"{name}.csv"), schemas.RAW_SCHEMAS[name])
        for name in ("customers", "products", "shops", "promotions")
    }
    return RawTables(baskets=read_jsonl(spark, os.path.join(raw_dir, "baskets.jsonl"), schemas.BASKETS, skip_broken=True), **masters)


def ingest_raw_files(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the sales fact and the promotions table from raw files.

    Earlier output is replaced in full. ``sales_fact`` and ``promotions`` lie
    below the output folder; the stored fact is returned.
    """
    out = out_dir or default_output(spark, "raw_files", raw_dir)
    t = load_raw_files(spark, raw_dir)
    lines = sales_lines(t.baskets, t.customers, copied_to_tasks(t.products), t.shops)
    write_parquet(lines, os.path.join(out, "sales_fact"))
    write_parquet(t.promotions, os.path.join(out, "promotions"))
    return read_parquet(spark, os.path.join(out, "sales_fact"), schemas.SALES)
