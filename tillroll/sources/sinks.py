"""Writers for prepared tables and exports.

Every writer replaces earlier output in full unless it is asked to replace
only the partitions it writes (``dynamic=True``), which is how re-runnable
loads overwrite exactly their own slice of a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillroll.sources.tables import JSON_TIMESTAMP_NTZ_FORMAT


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    dynamic: bool = False,
) -> None:
    """Write Parquet, replacing the folder, or only the written partitions."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV folder, no index column, values kept exactly.

    Spark trims whitespace on write by default; that is switched off, and
    quotes are doubled (RFC 4180) so any text survives a round trip. NULL is
    written as an empty field and the empty string as ``""``.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .csv(path)
    )


def write_jsonl(df: DataFrame, path: str) -> None:
    """One JSON object per row per line; NULL fields are omitted."""
    df.write.mode("overwrite").option("timestampNTZFormat", JSON_TIMESTAMP_NTZ_FORMAT).json(path)


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder below the shared checkpoint folder
    and return it read back.

    Used where a small intermediate result feeds several later passes: the
    read-back plan has no lineage to the inputs, so it is computed once and
    survives the loss of any executor. (``DataFrame.checkpoint`` would
    compute the input twice: once to count it and once to write it.)
    """
    from tillroll.session import fresh_work_path

    spark = df.sparkSession
    path = fresh_work_path(spark, "stage", label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
