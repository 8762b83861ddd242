"""The sales-line fact: flattened carts enriched with customer, product and shop.

Join plan. Shop and customer attributes belong to the basket, so they are
joined before the cart is exploded: the shuffle then moves each cart once
instead of once per line. Only the product join runs per line. All three
are left equi-joins: unknown ids keep their lines with NULL attributes, and
a dimension id present in k rows yields k lines (the fact reproduces what
the dimension tables say). Spark's size threshold and adaptive execution
choose broadcast only for small measured sides, and skewed keys (the walk-in
guest, everyday products) are split by adaptive skew-join handling. Jobs that
store the fact mark a product list of bounded length for broadcast, see
:func:`copied_to_tasks`: moving every line would cost far more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cart import explode_entries, non_empty_carts, parse_headers
from tillroll.schemas import SALES_COLUMNS

#: Rows of a few short columns that every executor can hold: some 300 MB.
MOST_COPIED_ROWS = 2_000_000


def qualify_name(dim: DataFrame, id_col: str, key_alias: str, name_alias: str, *extra: str) -> DataFrame:
    """Project a dimension to its join key and a qualified name column."""
    return dim.select(
        F.col(id_col).alias(key_alias),
        F.col("name").alias(name_alias),
        *extra,
    )


def copied_to_tasks(dim: DataFrame, most_rows: int = MOST_COPIED_ROWS) -> DataFrame:
    """``dim``, marked for a broadcast join unless it has more than ``most_rows`` rows.

    Its rows are counted at once. A longer table is joined as Spark sees fit.
    """
    return F.broadcast(dim) if dim.count() <= most_rows else dim


def repeated_ids(dim: DataFrame, id_col: str) -> DataFrame:
    """The ids listed more than once, as often as listed, without attributes.

    For reports that read no attribute of ``dim``: joined in its place, these few
    rows multiply the lines just as ``dim`` does.
    """
    listed = dim.groupBy(id_col).agg(F.count("*").cast("int").alias("_n")).where(F.col("_n") > 1)
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in dim.schema if f.name != id_col]
    return listed.select(id_col, F.explode(F.sequence(F.lit(1), "_n")).alias("_copy")).select(id_col, *others)


def enrich_headers(headers: DataFrame, customers: DataFrame, shops: DataFrame) -> DataFrame:
    """Attach shop and customer names to basket headers by left joins."""
    shop_dim = qualify_name(shops, "shop_id", "_shop_key", "shop_name")
    customer_dim = qualify_name(customers, "customer_id", "_customer_key", "customer_name")
    with_shop = headers.join(shop_dim, headers["shop_id"] == shop_dim["_shop_key"], "left")
    with_customer = with_shop.join(
        customer_dim, with_shop["purchaser_id"] == customer_dim["_customer_key"], "left"
    )
    return with_customer.drop("_shop_key", "_customer_key")


def enrich_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Attach product name and category to lines by a left join."""
    product_dim = qualify_name(products, "product_id", "_product_key", "product_name", "category")
    joined = lines.join(product_dim, lines["product_id"] == product_dim["_product_key"], "left")
    return joined.drop("_product_key")


def unnamed_lines(baskets: DataFrame, customers: DataFrame, shops: DataFrame) -> DataFrame:
    """The sales lines without the columns of ``products``."""
    headers = parse_headers(non_empty_carts(baskets))
    enriched = enrich_headers(headers, customers, shops)
    keep = ["transaction_id", "date", "shop_id", "shop_name", "purchaser_id", "customer_name"]
    return explode_entries(enriched, keep)


def sales_lines(
    baskets: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    shops: DataFrame,
) -> DataFrame:
    """The enriched sales-line fact, one row per cart entry (lazy).

    Columns: transaction_id, date (timestamp_ntz), shop_id, shop_name,
    purchaser_id, customer_name, product_id, product_name, category,
    price_paid. Text is kept exactly as stored.
    """
    return enrich_lines(unnamed_lines(baskets, customers, shops), products).select(*SALES_COLUMNS)
