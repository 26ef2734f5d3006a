"""Approximate KPIs for very large inputs.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 2%
relative standard deviation: no exact distinct set is shuffled, only fixed-size
sketches per group.  Sums and counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.contracts import DAILY_SUMMARY
from orderlens.functions.money import money_sum
from orderlens.functions.time_keys import hour_start
from orderlens.operators.fact import order_lines, sales_fact
from orderlens.operators.kpis import ORDER_KPI_COLUMNS, is_returned, product_rollup

RELATIVE_SD = 0.02


def _bounded(estimate: F.Column, upper: F.Column, lower: int) -> F.Column:
    """An estimate clipped into [lower, upper]: a distinct count can never exceed
    the rows it was taken over."""
    return F.least(F.greatest(estimate, F.lit(lower).cast("bigint")), upper)


def approx_order_kpis(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Daily order KPIs with sketched distinct orders and customers."""
    fact = sales_fact(items, orders, products)
    daily = fact.groupBy("order_date").agg(
        F.approx_count_distinct("order_id", RELATIVE_SD).alias("_orders"),
        money_sum("sale_price").alias("total_revenue"),
        F.count("order_item_id").alias("total_items_sold"),
        F.try_divide(F.count_if(is_returned(F.col("status"))).cast("double"),
                     F.count(F.lit(1)).cast("double")).alias("return_rate"),
        F.approx_count_distinct("user_id", RELATIVE_SD).alias("_customers"),
    )
    items_sold = F.col("total_items_sold")
    return daily.select(
        "order_date", F.lit(DAILY_SUMMARY).alias("summary"),
        _bounded(F.col("_orders"), items_sold, 0).alias("total_orders"),
        "total_revenue", "total_items_sold", "return_rate",
        _bounded(F.col("_customers"), items_sold, 0).alias("unique_customers"),
    ).select(*ORDER_KPI_COLUMNS)


def approx_orders_per_hour(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sketched distinct orders per clock hour, at least 1 and at most the rows."""
    fact = sales_fact(items, orders, products).where(F.col("created_at").isNotNull())
    hourly = fact.groupBy(hour_start(F.col("created_at")).alias("hour_start")).agg(
        F.approx_count_distinct("order_id", RELATIVE_SD).alias("_orders"),
        F.count(F.lit(1)).alias("_rows"),
        F.count("order_id").alias("_ids"))
    lower = F.when(F.col("_ids") > 0, 1).otherwise(0)
    estimate = F.least(F.greatest(F.col("_orders"), lower.cast("bigint")), F.col("_rows"))
    return hourly.select("hour_start", estimate.alias("orders"))


def approx_top_brands(items: DataFrame, orders: DataFrame, products: DataFrame,
                      n: int = 10) -> DataFrame:
    """The n leading brands by revenue.

    Brand revenue is pre-aggregated per product before the catalogue join, so
    the per-brand table is small and its top n is exact; the result therefore
    meets any approximation bound.
    """
    r = product_rollup(order_lines(items, orders), products, [], ["brand"])
    per_brand = (r.where(F.col("brand").isNotNull())
                 .select("brand", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")))
    top = per_brand.orderBy(F.col("revenue").desc(), F.col("brand").asc()).limit(n)
    order = Window.orderBy(F.col("revenue").desc(), F.col("brand").asc())
    return top.select(F.row_number().over(order).alias("rank"), "brand", "revenue")
