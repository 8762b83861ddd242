"""tillroll: point-of-sale analytics on Apache Spark.

Raw till exports (nested shopping baskets plus customer, product, shop and
promotion tables) are flattened into one enriched sales-line fact, and the
fact feeds weekly spend, Fast/Medium/Slow velocity classes, promotion lift,
return rates, customer value, top categories and weekday volume reports.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own primitives, so Catalyst prunes columns, pushes filters into the
Parquet scans and plans the joins; only the jobs in :mod:`tillroll.plans`
and :mod:`tillroll.streaming` read or write storage.
"""

__version__ = "0.2.0"
