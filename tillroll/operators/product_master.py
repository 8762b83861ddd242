"""One row per product from a master table with repeats and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.prices import median_price
from tillroll.operators.promotions import count_promotions


def till_prices(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Median price of each product over its sales outside promotions (``till_price``)."""
    sold = lines.where("price_paid > 0 and product_id is not null")
    regular = count_promotions(sold, promotions).where("promotion_rows = 0")
    counts = regular.groupBy("product_id", "price_paid").agg(F.count("*").alias("line_count"))
    return median_price(counts, ["product_id"]).select("product_id", F.col("price").alias("till_price"))


def clean_products(products: DataFrame, till_price: DataFrame) -> DataFrame:
    """One row per product: the one whose list price is closest to what the tills charged.

    Rows with a price above 0 go first. Ties go to the lower price, then to the
    first category and name. Where no row has a price, the tills' price stands in.
    The category is spelled as most rows of that category spell it.
    """
    rows = products.select("product_id", "category", "name", "base_price").distinct()
    plain = lambda category: F.regexp_replace(F.lower(category), r"(?U)^\s+|\s+$", "")
    spelling = (
        rows.where("category is not null")
        .groupBy("category")
        .agg(F.count("*").alias("rows"))
        .groupBy(plain("category").alias("_plain"))
        .agg(F.min(F.struct(-F.col("rows"), F.col("category").alias("spelling")))["spelling"].alias("_spelling"))
    )
    priced = F.coalesce(F.col("base_price") > 0, F.lit(False))
    amount = lambda price: F.col(price).try_cast("decimal(30,6)")
    gap = F.when(priced, F.abs(amount("base_price") - amount("till_price")))
    best = Window.partitionBy("product_id").orderBy(
        F.desc(priced), gap.asc_nulls_last(), F.asc_nulls_last("base_price"), F.asc_nulls_last("category"), F.asc_nulls_last("name")
    )
    kept = rows.join(till_price, "product_id", "left").withColumn("_place", F.row_number().over(best)).where("_place = 1")
    return (
        kept.withColumn("_plain", plain("category"))
        .join(spelling, "_plain", "left")
        .select(
            "product_id",
            F.col("_spelling").alias("category"),
            "name",
            F.when(priced, F.col("base_price")).otherwise(F.col("till_price")).alias("base_price"),
            "till_price",
        )
    )
