"""The sales fact: order lines joined to their orders and products.

Two bases exist.  On the ``order`` basis (the default) date, status and
customer come from the order; on the ``item`` basis they come from the line
itself.  Joins are inner equi-joins: a null key never matches, unmatched lines
drop and repeated keys multiply rows, so duplicates stay visible in revenue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.time_keys import calendar_date

BASES = ("order", "item")

ITEMS_WITH_ORDERS_COLUMNS = (
    "order_item_id", "order_id", "product_id", "item_user_id", "item_status",
    "item_created_at", "sale_price", "user_id", "order_status", "order_created_at",
)

SALES_FACT_COLUMNS = (
    "order_item_id", "order_id", "product_id", "user_id", "status", "created_at",
    "order_date", "sale_price", "category", "brand",
)


def items_with_orders(items: DataFrame, orders: DataFrame,
                      by: Sequence[str] = ()) -> DataFrame:
    """Every pair of an order line and an order with the same non-null order_id.

    ``by`` names further columns both sides carry (such as a processing batch)
    that must also be equal; they are kept in front of the output.
    """
    lines = items.select(
        *by, F.col("id").alias("order_item_id"), "order_id", "product_id",
        F.col("user_id").alias("item_user_id"), F.col("status").alias("item_status"),
        F.col("created_at").alias("item_created_at"), "sale_price")
    heads = orders.select(
        *by, "order_id", "user_id", F.col("status").alias("order_status"),
        F.col("created_at").alias("order_created_at"))
    return lines.join(heads, [*by, "order_id"], "inner").select(*by, *ITEMS_WITH_ORDERS_COLUMNS)


def order_lines(items: DataFrame, orders: DataFrame, basis: str = "order",
                by: Sequence[str] = ()) -> DataFrame:
    """Lines joined to orders, with user_id, status, created_at and order_date
    taken from the side the basis names."""
    if basis not in BASES:
        raise ValueError(f"basis must be one of {BASES}, not {basis!r}")
    pairs = items_with_orders(items, orders, by)
    side = "order" if basis == "order" else "item"
    user = "user_id" if basis == "order" else "item_user_id"
    created = F.col(f"{side}_created_at")
    return pairs.select(
        *by, "order_item_id", "order_id", "product_id",
        F.col(user).alias("user_id"), F.col(f"{side}_status").alias("status"),
        created.alias("created_at"), calendar_date(created).alias("order_date"),
        "sale_price")


def catalog(products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Product attributes the fact carries, keyed by product_id."""
    return products.select(*by, F.col("id").alias("product_id"), "category", "brand")


def fact_from_lines(lines: DataFrame, products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The sales fact of lines already joined to their orders (``order_lines``)."""
    return lines.join(catalog(products, by), [*by, "product_id"], "inner") \
        .select(*by, *SALES_FACT_COLUMNS)


def sales_fact(items: DataFrame, orders: DataFrame, products: DataFrame,
               basis: str = "order", by: Sequence[str] = ()) -> DataFrame:
    """One row per (line, matching order, matching product)."""
    return fact_from_lines(order_lines(items, orders, basis, by), products, by)


#: Order lines per task where a report tells the orders apart.
LINES_PER_TASK = 500_000


def dealt_by_order(fact: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of a fact of these order lines, with all rows of an order in one task.

    A task that tells orders apart holds each of its orders in memory.  The number of
    tasks follows the number of lines, so that a task's share stays the same on larger tables.
    """
    return fact.repartition(-(-items.count() // LINES_PER_TASK) or 1, "order_id")


# --- reference SQL (DuckDB) ------------------------------------------------

ITEMS_WITH_ORDERS_SQL = """
SELECT i.id AS order_item_id, i.order_id, i.product_id, i.user_id AS item_user_id,
       i.status AS item_status, i.created_at AS item_created_at, i.sale_price,
       o.user_id, o.status AS order_status, o.created_at AS order_created_at
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
"""

SALES_FACT_SQL = """
SELECT i.id AS order_item_id, i.order_id, i.product_id, o.user_id, o.status, o.created_at,
       CAST(o.created_at AS DATE) AS order_date, i.sale_price, p.category, p.brand
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.id
"""
