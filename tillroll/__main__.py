"""Command line: ``python -m tillroll <command> <data_folder> [--out FOLDER]``.

Commands:
  prepare   build the sales fact and prepared promotions (Parquet)
  ingest    the same from raw files: headered CSV and baskets as JSON lines
  refresh   merge new and corrected baskets and bring daily sales up to date
  reports   prepare, then run and store every report
  stream    process newly arrived baskets into the fact (resumable)
  validate  write clean and quarantined baskets (status=clean | status=quarantine)
  show JOB  print the first rows of any job, e.g. ``show weekday_volume``

Run it with ``spark-submit -m tillroll`` on a cluster, or plain ``python``
for a local session. Output folders default to a folder below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import os
import sys

from tillroll.plans import customers, daily, forecasts, ingest, prices, promotions, quality, raw_files, reports, suite
from tillroll.session import LARGE_INPUT_SETTINGS, build_session
from tillroll.streaming import sales_stream

# Streaming sources are building blocks, not jobs with a printable result.
_NOT_JOBS = {"arriving_baskets", "sales_line_stream"}

JOBS = {}
for _module in (customers, daily, forecasts, ingest, prices, promotions, quality, reports, suite, sales_stream):
    for _name in dir(_module):
        _fn = getattr(_module, _name)
        code = getattr(_fn, "__code__", None)
        if code and code.co_varnames[:2] == ("spark", "base_dir") and not _name.startswith("_"):
            if _name not in _NOT_JOBS:
                JOBS[_name] = _fn


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["prepare", "ingest", "refresh", "reports", "stream", "validate", "show"])
    parser.add_argument("data", help="folder holding baskets/customers/products/shops/promotions .parquet (ingest: .jsonl and .csv)")
    parser.add_argument("job", nargs="?", help="job name for 'show'")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--master", default=os.environ.get("SPARK_MASTER"))
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--large-input", action="store_true", help="use settings for many-terabyte inputs")
    args = parser.parse_args(argv)

    spark = build_session(args.master, settings=LARGE_INPUT_SETTINGS if args.large_input else None)
    out = args.out
    if args.command == "prepare":
        fact = ingest.prepare_sales(spark, args.data, out and os.path.join(out, "sales_fact"))
        ingest.store_promotions(spark, args.data, out and os.path.join(out, "promotions"))
        print(f"sales lines: {fact.count()}")
    elif args.command == "ingest":
        print(f"sales lines: {raw_files.ingest_raw_files(spark, args.data, out).count()}")
    elif args.command == "refresh":
        print(f"daily totals: {daily.refresh_daily_sales(spark, args.data, out).count()}")
    elif args.command == "reports":
        suite.retail_report_suite(spark, args.data, out).show(100, truncate=False)
    elif args.command == "stream":
        print(f"sales lines: {sales_stream.stream_sales_fact(spark, args.data, out).count()}")
    elif args.command == "validate":
        bad = ingest.quarantine_bad_baskets(spark, args.data, out)
        print(f"quarantined basket rows: {bad.count()}")
    else:
        if args.job not in JOBS:
            parser.error(f"unknown job {args.job!r}; one of: {', '.join(sorted(JOBS))}")
        JOBS[args.job](spark, args.data).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
