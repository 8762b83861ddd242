import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Row

from tillroll import schemas
from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="tillroll-tests",
        shuffle_partitions=8,
        checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


class Tables:
    """Small raw tables built in a test; values are invented for the test."""

    def __init__(self, spark):
        self.spark = spark

    def baskets(self, rows):
        full = []
        for i, r in enumerate(rows):
            r = dict(r)
            r.setdefault("transaction_id", f"T{i:05d}")
            r.setdefault("date", "2024-03-06 10:00:00")
            r.setdefault("shop_id", "S000")
            r.setdefault("purchaser_id", "C001")
            r.setdefault("cart", [["P001", "10.00"]])
            r.setdefault("received_at", dt.datetime(2024, 3, 6, 10, 5) + dt.timedelta(seconds=i))
            full.append(Row(**{f: r[f] for f in schemas.BASKETS.fieldNames()}))
        return self.spark.createDataFrame(full, schemas.BASKETS)

    def customers(self, rows=None):
        rows = rows if rows is not None else [("C001", "Ann Example", None, None)]
        return self.spark.createDataFrame(rows, schemas.CUSTOMERS)

    def products(self, rows=None):
        rows = rows if rows is not None else [("P001", "Books", "Novel", 10.0)]
        return self.spark.createDataFrame(rows, schemas.PRODUCTS)

    def shops(self, rows=None):
        rows = rows if rows is not None else [("S000", "Town", "Shop_Town")]
        return self.spark.createDataFrame(rows, schemas.SHOPS)

    def promotions(self, rows):
        return self.spark.createDataFrame(rows, schemas.PROMOTIONS)

    def sales(self, rows):
        """Sales lines given as dicts; missing columns are NULL."""
        full = [Row(**{c: r.get(c) for c in schemas.SALES_COLUMNS}) for r in rows]
        return self.spark.createDataFrame(full, schemas.SALES)


@pytest.fixture()
def tables(spark):
    return Tables(spark)


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
