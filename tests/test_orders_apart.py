"""Reports that tell orders apart, on tables of several tasks."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.operators import behaviour, fact, kpis


@pytest.fixture
def shop(spark, monkeypatch):
    """1,000 orders that hold products 1 and 2, every tenth one product 3 as well; order 7 is loaded twice."""
    monkeypatch.setattr(fact, "LINES_PER_TASK", 100)
    ids = spark.range(1000)
    lines = ids.select(F.col("id").alias("order_id"), F.explode(F.expr("if(id % 10 = 0, array(1L, 2L, 3L), array(1L, 2L))")).alias("product_id"))
    items = lines.select(F.expr("order_id * 10 + product_id").alias("id"), "order_id", "product_id", F.lit(1).alias("user_id"),
                         F.lit("shipped").alias("status"), F.expr("timestamp'2024-05-06 07:08:09'").alias("created_at"), F.lit(2.5).alias("sale_price"))
    orders = ids.union(spark.range(7, 8)).select(F.col("id").alias("order_id"), F.lit(1).alias("user_id"), F.lit("shipped").alias("status"),
                                                F.expr("timestamp'2024-05-06 07:08:09'").alias("created_at"))
    products = spark.createDataFrame([(1, "a", "x"), (2, "a", "x"), (3, "b", None)], "id long, category string, brand string")
    return items, orders, products


def test_no_task_holds_more_orders_on_larger_tables(shop):
    rows = fact.dealt_by_order(fact.sales_fact(*shop), shop[0]).select("order_id", F.spark_partition_id()).collect()
    assert len({order for order, _ in rows}) == len(set(map(tuple, rows))) == 1000
    assert max(Counter(task for _, task in rows).values()) < 200


@pytest.mark.parametrize("report", [kpis.brand_category_revenue, kpis.monthly_category_kpis, behaviour.bought_together])
def test_reports_deal_their_rows_by_order(shop, report, capsys):
    """Without this, a task would hold all orders of its part of the scan."""
    report(*shop).explain()
    assert re.search(r"hashpartitioning\(order_id#\d+L?, 21\), REPARTITION_BY_NUM", capsys.readouterr().out)


def test_orders_count_once(shop):
    assert sorted(map(tuple, kpis.brand_category_revenue(*shop).collect()), key=str) == [("x", "a", 2002, 5005.0, 1000), (None, "b", 100, 250.0, 100)]
    assert sorted(map(tuple, behaviour.bought_together(*shop).collect())) == [(1, 2, 1000, 1000, 1000), (1, 3, 100, 1000, 100), (2, 3, 100, 1000, 100)]
