"""Hand-worked examples: a nine-line dataset on which the two bases differ."""

import datetime as dt

import pytest

from orderlens.contracts import loaded_schema
from orderlens.operators import integrity, kpis
from orderlens.operators.fact import sales_fact
from tests.compare import assert_same_rows, spark_rows


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


@pytest.fixture(scope="module")
def golden(spark):
    products = spark.createDataFrame([
        (1, "SKU-1", 4.0, "Books", "Atlas", "Acme", 10.0, "Media", "p.csv"),
        (2, "SKU-2", 9.0, "Books", "Verse, collected", "Birch", 20.0, "Media", "p.csv"),
        (3, "SKU-3", 12.0, "Toys", "Kite", "Acme", 30.0, "Kids", "p.csv"),
    ], loaded_schema("products"))
    orders = spark.createDataFrame([
        (100, 7, "delivered", ts("2025-03-01 09:15:00"), None, ts("2025-03-02 08:00:00"),
         ts("2025-03-04 12:00:00"), 3, "o.csv"),
        (101, 8, "returned", ts("2025-03-01 23:50:00"), ts("2025-03-08 10:00:00"), None, None, 2,
         "o.csv"),
        (102, 7, "delivered", ts("2025-03-02 09:40:00"), None, None, None, 2, "o.csv"),
        (103, 9, "processing", ts("2025-03-02 11:00:00"), None, None, None, 1, "o.csv"),
    ], loaded_schema("orders"))
    rows = [
        (1, 100, 7, 1, "delivered", "2025-03-01 09:15:00", None, 10.0),
        (2, 100, 99, 2, "delivered", "2025-03-01 09:15:00", None, 20.0),
        (3, 100, 7, 3, "returned", "2025-03-01 09:15:00", "2025-03-09 10:00:00", 30.0),
        (4, 101, 8, 1, "returned", "2025-03-01 23:50:00", "2025-03-08 10:00:00", 9.0),
        (5, 101, 8, 3, "delivered", "2025-03-02 00:05:00", None, 25.0),
        (6, 102, 7, 2, "delivered", "2025-03-02 09:40:00", None, 18.0),
        (7, 102, 7, 404, "delivered", "2025-03-02 09:40:00", None, 50.0),
        (8, 999, 7, 1, "delivered", "2025-03-02 12:00:00", None, 10.0),
        (9, 999, 7, 404, "delivered", "2025-03-02 12:00:00", None, 5.0),
    ]
    items = spark.createDataFrame(
        [(i, o, u, p, s, ts(c), None, None, ts(r), price, "i.csv")
         for i, o, u, p, s, c, r, price in rows], loaded_schema("order_items"))
    return items, orders, products


D1, D2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)


def test_fact_has_six_rows(golden):
    assert sales_fact(*golden).count() == 6


@pytest.mark.parametrize("basis, expected", [
    ("order", [("Books", D1, 39.0, 13.0, 1 / 3), ("Books", D2, 18.0, 18.0, 0.0),
               ("Toys", D1, 55.0, 27.5, 0.5)]),
    ("item", [("Books", D1, 39.0, 13.0, 1 / 3), ("Books", D2, 18.0, 18.0, 0.0),
              ("Toys", D1, 30.0, 30.0, 1.0), ("Toys", D2, 25.0, 25.0, 0.0)]),
])
def test_category_kpis(golden, basis, expected):
    assert_same_rows(spark_rows(kpis.category_kpis(*golden, basis=basis)), expected)


@pytest.mark.parametrize("basis, expected", [
    ("order", [(D1, "daily_summary", 2, 94.0, 5, 0.4, 2), (D2, "daily_summary", 1, 18.0, 1, 0.0, 1)]),
    ("item", [(D1, "daily_summary", 2, 69.0, 4, 0.5, 3), (D2, "daily_summary", 2, 43.0, 2, 0.0, 2)]),
])
def test_order_kpis(golden, basis, expected):
    assert_same_rows(spark_rows(kpis.order_kpis(*golden, basis=basis)), expected)


def test_integrity(golden):
    items, orders, products = golden
    assert sorted(r.id for r in integrity.orphan_orders(items, orders).collect()) == [8, 9]
    assert sorted(r.id for r in integrity.orphan_products(items, products).collect()) == [7, 9]
    assert_same_rows(spark_rows(integrity.integrity_report(items, orders, products)),
                     [("order_items", "orders", 2), ("order_items", "products", 2)])


def test_integrity_is_empty_when_a_dataset_is(golden):
    items, orders, products = golden
    assert integrity.integrity_report(items, orders.limit(0), products).count() == 0


def test_views(golden):
    assert_same_rows(spark_rows(kpis.category_revenue(*golden)),
                     [("Books", 4, 57.0), ("Toys", 2, 55.0)])
    assert_same_rows(spark_rows(kpis.top_brands(*golden)), [(1, "Acme", 74.0), (2, "Birch", 38.0)])
    h = dt.datetime.fromisoformat
    assert_same_rows(spark_rows(kpis.hourly_revenue(*golden)),
                     [(h("2025-03-01 09:00:00"), 60.0), (h("2025-03-01 23:00:00"), 34.0),
                      (h("2025-03-02 09:00:00"), 18.0)])
    assert_same_rows(spark_rows(kpis.orders_per_hour(*golden)),
                     [(h("2025-03-01 09:00:00"), 1), (h("2025-03-01 23:00:00"), 1),
                      (h("2025-03-02 09:00:00"), 1)])


def test_all_null_prices_give_null_revenue(spark, golden):
    items, orders, products = golden
    nulled = items.withColumn("sale_price", items.sale_price * None)
    rows = kpis.category_kpis(nulled, orders, products).collect()
    assert all(r.daily_revenue is None and r.avg_order_value is None for r in rows)


def test_duplicate_keys_multiply(spark, golden):
    items, orders, products = golden
    doubled = products.unionByName(products.where("id = 1"))
    rows = {(r.category, r.order_date): r for r in kpis.category_kpis(items, orders, doubled).collect()}
    # lines 1 (10.00) and 4 (9.00) sell product 1 on 03-01, so each is counted twice
    assert rows[("Books", D1)].daily_revenue == 58.0
