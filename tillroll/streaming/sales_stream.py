"""Streaming sales fact and continuously maintained reports.

Baskets arrive as files in a folder and are read as a stream; dimensions are
static tables joined to each micro-batch (stream-static left joins). The
fact is appended through Spark's file sink, whose commit log makes every
micro-batch land exactly once, and the offset log in the checkpoint lets a
stopped job resume where it left off. Reports are streaming aggregations
whose running totals live in the state store (checkpointed with the job);
each micro-batch republishes the complete result. No watermark is used:
late baskets (received days after the sale) still land in their sale week,
and nothing is dropped for lateness.

Small reports (per category, per weekday) republish their complete result.
The weekly spend report is large (names x weeks), so it runs in update mode:
each micro-batch carries only the groups it changed, and they are merged
into the stored table partition by partition, rewriting only the weeks the
batch touched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import schemas
from tillroll.operators import reports
from tillroll.operators.enrich import sales_lines
from tillroll.operators.weekly import weekly_totals
from tillroll.plans.ingest import default_output, path_exists
from tillroll.sources import read_parquet, read_table, stage_table, write_parquet


def basket_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of basket rows from the Parquet files arriving in ``folder``.

    ``file_pattern`` (a glob on file names) selects the basket files when the
    folder holds other files too.
    """
    reader = spark.readStream.schema(schemas.BASKETS)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def arriving_baskets(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the baskets below ``base_dir``.

    ``baskets.parquet`` may be a folder of part files (new deliveries land
    there) or a single file next to the other tables.
    """
    source = os.path.join(base_dir, "baskets.parquet")
    if _is_folder(spark, source):
        return basket_stream(spark, source, None, max_files_per_trigger)
    return basket_stream(spark, base_dir, "baskets.parquet", max_files_per_trigger)


def sales_line_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales lines of streamed baskets enriched with the static dimensions."""
    return sales_lines(
        arriving_baskets(spark, base_dir, max_files_per_trigger),
        read_table(spark, base_dir, "customers"),
        read_table(spark, base_dir, "products"),
        read_table(spark, base_dir, "shops"),
    )


def distinct_baskets(baskets: DataFrame, remember: str = "1 day") -> DataFrame:
    """Each basket of a stream once, though files are sent again.

    Rows with one transaction id and arrival time are copies. Baskets come in
    order of arrival, so one is forgotten when the stream is ``remember``
    further; what is kept in state does not grow with the stream. Corrected
    baskets arrive later and are passed on as baskets of their own.
    """
    # Watermarks need a time with a zone. As UTC, no two times fall together.
    arrival = F.concat(F.col("received_at").cast("string"), F.lit("+00:00")).cast("timestamp")
    timed = baskets.withColumn("_arrival", arrival).withWatermark("_arrival", remember)
    return timed.dropDuplicates(["transaction_id", "_arrival"]).drop("_arrival")


def start_fact_stream(lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append streamed rows to the Parquet table at ``out_dir``."""
    writer = (
        lines.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_sales_fact(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Process all baskets available now into the fact and return the fact.

    Running it again resumes from the checkpoint: already processed files
    are not read again, so no line is lost or repeated.
    """
    out = out_dir or default_output(spark, "stream_sales_fact", base_dir)
    query = start_fact_stream(
        sales_line_stream(spark, base_dir), os.path.join(out, "table"), os.path.join(out, "checkpoint")
    )
    query.awaitTermination()
    return read_parquet(spark, os.path.join(out, "table"), schemas.SALES)


def stream_distinct_baskets(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append every basket available now to a table exactly once, and return the table.

    A later run goes on where the last one stopped, and still knows the baskets
    of the last day before the stop.
    """
    out = out_dir or default_output(spark, "stream_distinct_baskets", base_dir)
    baskets = distinct_baskets(arriving_baskets(spark, base_dir, max_files_per_trigger))
    start_fact_stream(baskets, os.path.join(out, "table"), os.path.join(out, "checkpoint")).awaitTermination()
    return read_parquet(spark, os.path.join(out, "table"), schemas.BASKETS)


def start_report_stream(report: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the complete result of a streaming aggregation published at ``out_dir``.

    Each micro-batch rewrites the table from the state store's complete
    result; replaying a batch after a failure rewrites the same content.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    writer = (
        report.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def merge_report_batch(
    batch: DataFrame, table_dir: str, keys: list[str], partition_col: str
) -> None:
    """Merge changed report rows into the table at ``table_dir``.

    Rows of the touched partitions whose keys (NULLs equal) were not changed
    are kept, changed rows replace theirs, and only the touched partitions
    are rewritten. The result is staged first so the table is never read and
    overwritten by the same job; replaying a batch gives the same table.
    """
    spark = batch.sparkSession
    changed = stage_table(batch, "report_changes")
    touched = [r[0] for r in changed.select(partition_col).distinct().collect()]
    if not touched:
        return
    merged = changed
    if path_exists(spark, table_dir):
        existing = spark.read.parquet(table_dir).where(F.col(partition_col).isin(touched))
        kept = existing.join(changed.select(*keys), _null_safe_keys(existing, changed, keys), "left_anti")
        merged = kept.unionByName(changed.select(*existing.columns))
    write_parquet(stage_table(merged, "report_merged"), table_dir, partition_by=[partition_col], dynamic=True)


def start_keyed_report_stream(
    report: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    keys: list[str],
    partition_col: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a large aggregation current by merging each batch's changed groups."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        merge_report_batch(batch, out_dir, keys, partition_col)

    writer = (
        report.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _run_report(spark: SparkSession, base_dir: str, job: str, build, out_dir: str | None) -> DataFrame:
    out = out_dir or default_output(spark, job, base_dir)
    table = os.path.join(out, "table")
    query = start_report_stream(build(sales_line_stream(spark, base_dir)), table, os.path.join(out, "checkpoint"))
    query.awaitTermination()
    return spark.read.parquet(table)


def stream_weekly_customer_spend(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly spend per customer name, kept current as baskets stream in.

    The stored table is partitioned by sale week (``week`` as a date); a
    micro-batch rewrites only the weeks in which totals changed.
    """
    out = out_dir or default_output(spark, "stream_weekly_customer_spend", base_dir)
    table = os.path.join(out, "table")
    totals = weekly_totals(sales_line_stream(spark, base_dir), ["customer_name"], out="total_spend").withColumn(
        "week", F.to_date("week_start")
    )
    query = start_keyed_report_stream(
        totals, table, os.path.join(out, "checkpoint"), ["customer_name", "week_start"], "week"
    )
    query.awaitTermination()
    if not path_exists(spark, table):
        return spark.createDataFrame([], "customer_name string, week_start timestamp_ntz, total_spend double")
    return spark.read.parquet(table).select("customer_name", "week_start", "total_spend")


def stream_category_return_rate(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Return rate per category, kept current as baskets stream in."""
    return _run_report(spark, base_dir, "stream_category_return_rate", reports.category_return_rate, out_dir)


def stream_weekday_volume(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines per weekday, kept current as baskets stream in."""
    return _run_report(spark, base_dir, "stream_weekday_volume", reports.weekday_volume, out_dir)


__all__ = [
    "basket_stream",
    "sales_line_stream",
    "start_fact_stream",
    "start_report_stream",
    "stream_distinct_baskets",
    "stream_category_return_rate",
    "stream_sales_fact",
    "stream_weekday_volume",
    "stream_weekly_customer_spend",
]
