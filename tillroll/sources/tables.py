"""Scans of the raw point-of-sale tables with declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillroll import schemas

# Zoneless timestamps in JSON carry all six fractional digits; Spark's
# default JSON layout keeps only milliseconds.
JSON_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Parquet scan; with a schema, only the declared columns are read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` (``<base_dir>/<name>.parquet``) with its declared schema."""
    return read_parquet(spark, os.path.join(base_dir, f"{name}.parquet"), schemas.RAW_SCHEMAS[name])


def has_line_breaks_in_fields(spark: SparkSession, path: str) -> bool:
    """Whether any CSV record at ``path`` goes over more than one line.

    Quotes within a field are doubled, so a line has an odd number of them only
    where a field is left open. The text is searched line by line in many tasks.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool | None = None
) -> DataFrame:
    """Headered CSV. Declared schemas avoid an inference pass over the data.

    Values are read exactly: no whitespace trimming, an unquoted empty field is
    NULL and a quoted empty field ``""`` is the empty string. (The parser
    reports an unquoted empty field as the ``nullValue`` marker and a quoted
    one as the empty string; a NUL character as marker keeps them apart.)

    A file whose fields hold line breaks can only be read by one task. Unless
    ``multi_line`` says whether there are any, the files are searched for them,
    and files without are read by many tasks.
    """
    if multi_line is None:
        multi_line = has_line_breaks_in_fields(spark, path)
    reader = (
        spark.read.option("header", True)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("encoding", "UTF-8")
    )
    if schema is not None:
        reader = reader.schema(schema).option("mode", "PERMISSIVE")
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_jsonl(
    spark: SparkSession, path: str, schema: StructType | None = None, skip_broken: bool = False
) -> DataFrame:
    """JSON lines, one basket per line.

    What a line that is no valid JSON still gives is kept, with NULLs for the
    rest. With ``skip_broken``, which needs a schema, such lines give no row;
    lines of valid JSON stay, also where a value has an unexpected type.
    """
    options = {"mode": "PERMISSIVE", "timestampNTZFormat": JSON_TIMESTAMP_NTZ_FORMAT}
    if skip_broken:
        # In brackets, a line is valid only without anything after its basket.
        line = F.concat(F.lit("["), "value", F.lit("]"))
        lines = spark.read.text(path).where(F.try_parse_json(line).isNotNull())
        rows = lines.select(F.from_json(line, ArrayType(schema), options).alias("rows"))
        return rows.select(F.when(F.size("rows") == 1, F.get("rows", F.lit(0))).alias("row")).where("row is not null").select("row.*")
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


@dataclass(frozen=True)
class RawTables:
    """The five raw tables of one data set."""

    baskets: DataFrame
    customers: DataFrame
    products: DataFrame
    shops: DataFrame
    promotions: DataFrame


def load_tables(spark: SparkSession, base_dir: str) -> RawTables:
    """Bind all raw tables below ``base_dir``; only file listing happens now."""
    return RawTables(
        baskets=read_table(spark, base_dir, "baskets"),
        customers=read_table(spark, base_dir, "customers"),
        products=read_table(spark, base_dir, "products"),
        shops=read_table(spark, base_dir, "shops"),
        promotions=read_table(spark, base_dir, "promotions"),
    )
