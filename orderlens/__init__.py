"""orderlens: retail order analytics on Apache Spark.

The package checks staged product, order and order-line CSV uploads against
column contracts, loads the accepted ones, reports broken foreign keys and
computes daily category and order KPIs that are upserted into keyed stores.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst plans it and it scales with the cluster.
"""

__all__ = ["contracts", "session"]
