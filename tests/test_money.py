"""Extreme prices stay visible in the KPIs and stop none of them."""

import datetime as dt
import math

import pytest

from orderlens.contracts import loaded_schema
from orderlens.functions.money import money_sum
from orderlens.operators import approx, kpis

DAY = dt.datetime(2026, 5, 1, 9)


@pytest.mark.parametrize("prices, total", [
    ([0.1, 0.2, None], 0.3), ([None], None), ([1e23, 1.0], 1e23), ([1.0, float("inf")], math.inf), ([-1e30], -1e30)])
def test_sum(spark, prices, total):
    table = spark.createDataFrame([(p,) for p in prices], "price double")
    assert table.agg(money_sum("price")).first()[0] == total


@pytest.mark.parametrize("price", [1e23, float("nan"), float("inf"), -1e40])
def test_kpis_with_an_extreme_price(spark, price):
    items = spark.createDataFrame([(i, 1, 7, 1, None, DAY, None, None, None, p, "f") for i, p in enumerate([10.0, price])], loaded_schema("order_items"))
    orders = spark.createDataFrame([(1, 7, "delivered", DAY, None, None, None, 2, "f")], loaded_schema("orders"))
    products = spark.createDataFrame([(1, "s", 1.0, "denim", "n", "b", 2.0, "d", "f")], loaded_schema("products"))
    found = [kpis.category_kpis(items, orders, products).first().daily_revenue, kpis.order_kpis(items, orders, products).first().total_revenue,
             kpis.hourly_kpis(items, orders, products).first().revenue, approx.approx_order_kpis(items, orders, products).first().total_revenue,
             kpis.top_brands(items, orders, products).first().revenue]
    assert all(math.isnan(f) if math.isnan(price) else f == 10.0 + price for f in found)
