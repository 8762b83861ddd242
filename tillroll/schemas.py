"""Declared schemas of the raw tables and of the sales-line fact.

Raw tables are always read with these schemas, never inferred, so a scan
costs no inference job and a malformed file cannot silently change a type.
"""

from pyspark.sql import types as T

SHOPS = T.StructType(
    [
        T.StructField("shop_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("join_date", T.DateType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("base_price", T.DoubleType()),
    ]
)

PROMOTIONS = T.StructType(
    [
        T.StructField("promotion_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("discount_percentage", T.DoubleType()),
    ]
)

# A cart is a list of [product_id, price_text] entries exactly as the till sent them.
CART = T.ArrayType(T.ArrayType(T.StringType()))

BASKETS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("shop_id", T.StringType()),
        T.StructField("purchaser_id", T.StringType()),
        T.StructField("cart", CART),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

SALES = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("shop_id", T.StringType()),
        T.StructField("shop_name", T.StringType()),
        T.StructField("purchaser_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price_paid", T.DoubleType()),
    ]
)

SALES_COLUMNS = [f.name for f in SALES.fields]

RAW_SCHEMAS = {
    "shops": SHOPS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "promotions": PROMOTIONS,
    "baskets": BASKETS,
}
