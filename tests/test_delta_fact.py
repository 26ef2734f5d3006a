"""The stream's delta joins add up to the full sales fact, whatever the arrival order."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import types as T

from orderlens.contracts import loaded_schema
from orderlens.operators.fact import SALES_FACT_COLUMNS, sales_fact
from orderlens.streaming.staging_stream import delta_fact
from tests.compare import assert_same_rows, spark_rows

KEYS = st.one_of(st.none(), st.integers(1, 4))
EPOCHS = st.integers(0, 2)
T0 = dt.datetime(2025, 3, 1, 9, 0)

# Small made-up rows: (epoch, key fields); keys repeat and may be null.
ITEMS = st.lists(st.tuples(EPOCHS, KEYS, KEYS, st.sampled_from([1.5, 2.0, None])), max_size=8)
ORDERS = st.lists(st.tuples(EPOCHS, KEYS, st.sampled_from(["returned", "shipped", None])), max_size=6)
PRODUCTS = st.lists(st.tuples(EPOCHS, KEYS, st.sampled_from(["Books", "Toys", None])), max_size=5)


def _with_epoch(dataset):
    return T.StructType([T.StructField("epoch", T.IntegerType())] + loaded_schema(dataset).fields)


def _frames(spark, items, orders, products):
    i = spark.createDataFrame(
        [(e, n, o, 7, p, "delivered", T0, None, None, None, price, "i")
         for n, (e, o, p, price) in enumerate(items)],
        _with_epoch("order_items"))
    o = spark.createDataFrame(
        [(e, oid, 7, s, T0 + dt.timedelta(hours=k), None, None, None, 1, "o")
         for k, (e, oid, s) in enumerate(orders)],
        _with_epoch("orders"))
    p = spark.createDataFrame(
        [(e, pid, "S", 1.0, c, "n", "b", 1.0, "d", "p") for e, pid, c in products],
        _with_epoch("products"))
    return {"order_items": i, "orders": o, "products": p}


@settings(max_examples=12, deadline=None)
@given(ITEMS, ORDERS, PRODUCTS)
def test_deltas_sum_to_the_fact(spark, items, orders, products):
    frames = _frames(spark, items, orders, products)
    parts = []
    for epoch in range(3):
        old = {d: f.where(f.epoch < epoch).drop("epoch") for d, f in frames.items()}
        new = {d: f.where(f.epoch == epoch).drop("epoch") for d, f in frames.items()}
        parts += spark_rows(delta_fact(old, new).select(*SALES_FACT_COLUMNS))
    full = {d: f.drop("epoch") for d, f in frames.items()}
    expected = spark_rows(sales_fact(full["order_items"], full["orders"], full["products"]))
    assert_same_rows(parts, expected)
