"""Jobs: each reads the raw tables below a folder and returns a DataFrame.

Every job takes ``(spark, base_dir)`` and binds the tables lazily, so the
whole computation is one plan that Catalyst prunes and pushes down into the
Parquet scans. Jobs that store results also take an output folder.
"""
