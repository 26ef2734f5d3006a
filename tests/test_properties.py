"""Properties that tie the reports together, and checks of the physical plans."""

import math

import pytest
from pyspark.sql import functions as F

from orderlens import queries as q
from orderlens.operators import integrity
from orderlens.operators.fact import sales_fact
from orderlens.sources.tables import read_retail


def test_category_revenue_sums_to_order_revenue(spark, sf001):
    cat = q.category_kpis(spark, sf001).groupBy("order_date").agg(F.sum("daily_revenue").alias("r"))
    day = {r.order_date: r.total_revenue for r in q.order_kpis(spark, sf001).collect()}
    for r in cat.collect():
        assert (r.r is None) == (day[r.order_date] is None)
        if r.r is not None:
            assert math.isclose(r.r, day[r.order_date], rel_tol=1e-9)


def test_fact_plus_orphans_is_all_lines_with_unique_parents(spark, sf001):
    t = read_retail(spark, sf001)
    orders = t.orders.dropDuplicates(["order_id"])
    products = t.products.dropDuplicates(["id"])
    fact = sales_fact(t.items, orders, products).count()
    no_order = integrity.orphan_orders(t.items, orders)
    no_product = integrity.orphan_products(t.items, products)
    neither = integrity.orphan_products(no_order, products)
    # lines orphaned on both keys are in both reports; count them once
    orphans = no_order.count() + no_product.count() - neither.count()
    assert fact + orphans == t.items.count()


def test_item_basis_equals_order_basis_when_lines_agree(spark, sf001):
    from orderlens.operators import kpis

    t = read_retail(spark, sf001)
    orders = t.orders.dropDuplicates(["order_id"])
    pairs = t.items.alias("i").join(orders.alias("o"), "order_id")
    items = pairs.select(F.col("i.id").alias("id"), "order_id", F.col("o.user_id").alias("user_id"),
                         F.col("i.product_id").alias("product_id"),
                         F.col("o.status").alias("status"),
                         F.col("o.created_at").alias("created_at"),
                         F.col("i.sale_price").alias("sale_price"))
    a = sorted(map(tuple, kpis.category_kpis(items, orders, t.products, "order").collect()), key=str)
    b = sorted(map(tuple, kpis.category_kpis(items, orders, t.products, "item").collect()), key=str)
    assert len(a) == len(b) > 0
    for x, y in zip(a, b):
        assert x[:2] == y[:2] and all(
            (u is None and v is None) or math.isclose(u, v, rel_tol=1e-9) for u, v in zip(x[2:], y[2:]))


PLAN_REPORTS = ["category_kpis", "order_kpis", "hourly_kpis", "top_brands", "integrity_report",
                "duplicate_item_rows", "schema_check", "csv_scan_order_items", "quarantine_rows",
                "unparsed_fields", "repeated_staged_lines"]


@pytest.mark.parametrize("name", PLAN_REPORTS)
def test_plans_have_no_python_evaluation(spark, sf0001, name):
    plan = getattr(q, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas"):
        assert node not in plan


def test_fact_scans_prune_columns_and_push_join_filters(spark, sf0001):
    plan = q.category_kpis(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,sale_price:double>" in plan
    assert "IsNotNull(order_id)" in plan and "IsNotNull(product_id)" in plan
    assert "source_file" not in plan
