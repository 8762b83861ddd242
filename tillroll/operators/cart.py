"""Flattening nested carts into lines, and nesting lines back into carts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import entry_price, entry_product, parse_sale_time

LINE_COLUMNS = ["transaction_id", "date", "shop_id", "purchaser_id", "product_id", "price_paid"]
HEADER_COLUMNS = ["transaction_id", "date", "shop_id", "purchaser_id"]


def non_empty_carts(baskets: DataFrame) -> DataFrame:
    """Basket rows that can yield lines (a NULL cart has size -1)."""
    return baskets.where(F.size("cart") > 0)


def parse_headers(baskets: DataFrame) -> DataFrame:
    """Header columns with the sale time parsed once per basket, plus the cart."""
    return baskets.select(
        "transaction_id",
        parse_sale_time("date").alias("date"),
        "shop_id",
        "purchaser_id",
        "cart",
    )


def explode_entries(headers: DataFrame, keep: list[str]) -> DataFrame:
    """One row per cart entry with ``keep`` columns, product and parsed price."""
    exploded = headers.select(*keep, F.explode("cart").alias("_entry"))
    return exploded.select(
        *keep,
        entry_product("_entry").alias("product_id"),
        entry_price("_entry").alias("price_paid"),
    )


def explode_cart(baskets: DataFrame) -> DataFrame:
    """One row per cart entry of every basket row, without any dimension.

    Repeated basket rows count again; NULL and empty carts give no rows. The
    time and price are parsed; malformed values become NULL, never errors.
    """
    headers = parse_headers(non_empty_carts(baskets))
    return explode_entries(headers, HEADER_COLUMNS).select(*LINE_COLUMNS)


def nest_lines(lines: DataFrame) -> DataFrame:
    """Rebuild one basket per distinct header from its lines.

    The cart keeps repeats and is sorted by (product_id, price_paid) with
    NULLs first, so the result does not depend on shuffle order. Exploding
    it again gives back the same multiset of lines. Partial aggregation
    builds per-task lists before the shuffle on the header key.
    """
    entry = F.struct(F.col("product_id"), F.col("price_paid"))
    return (
        lines.groupBy(*HEADER_COLUMNS)
        .agg(F.sort_array(F.collect_list(entry)).alias("cart"))
        .select(*HEADER_COLUMNS, "cart", F.size("cart").alias("n_entries"))
    )
