"""Late uploads, prices against the catalogue, baskets and customer cohorts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import money_of_parts, money_parts, money_sum
from orderlens.operators.fact import dealt_by_order, order_lines, sales_fact

# The year and month segments of a source file's key, such as archive/orders/2024/06/x.csv.
FILE_MONTH = r"(?:^|/)([0-9]{4})/(0[1-9]|1[0-2])(?=/|$)"


def month(time: Column) -> Column:
    return F.trunc(time.cast("date"), "month")


def late_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose file is of a later month than their creation, per dataset and pair of months.

    Rows without a creation time or a month in their file's key are left out.
    """

    def late(name: str, rows: DataFrame) -> DataFrame:
        parts = (F.regexp_extract("source_file", FILE_MONTH, i) for i in (1, 2))
        file_month = F.try_to_date(F.concat_ws("-", *parts, F.lit("01")))
        dated = rows.select(F.lit(name).alias("dataset"), month(F.col("created_at")).alias("created_month"),
                            file_month.alias("file_month"), F.col("created_at").cast("date").alias("day"))
        return dated.where("file_month > created_month")

    found = reduce(DataFrame.unionByName, (late(name, rows) for name, rows in tables.items()))
    return found.groupBy("dataset", "created_month", "file_month").agg(
        F.count("*").alias("late_rows"), F.count_distinct("day").alias("days"))


def priced_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with the retail price of each of their catalogue rows, where both prices are known."""
    retail = products.where("retail_price is not null").select(F.col("id").alias("product_id"), "retail_price")
    lines = order_lines(items.where("sale_price is not null"), orders)
    return lines.join(retail, "product_id")


def price_vs_retail(priced: DataFrame) -> DataFrame:
    """Mean sale and retail price per product and day, and the lines sold above retail."""
    n = F.count("*")
    return priced.groupBy("product_id", "order_date").agg(
        n.alias("lines"), (money_sum("sale_price") / n).alias("avg_sale_price"),
        (money_sum("retail_price") / n).alias("avg_retail_price"),
        F.count_if(F.col("sale_price") > F.col("retail_price")).alias("lines_above_retail"))


def bought_together(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every pair of products that some order holds, with the orders of both and of each."""
    held = dealt_by_order(sales_fact(items, orders, products).select("order_id", "product_id"), items).distinct()
    counts = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    first, second = (held.select("order_id", F.col("product_id").alias(f"product_{x}")) for x in "ab")
    pairs = (first.join(second, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders")))
    for x in "ab":
        pairs = pairs.join(counts.select(F.col("product_id").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}")), f"product_{x}")
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b")


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Customers, orders and revenue per month of first order and month of order.

    The fact is reduced to one row per customer, month and order, which is checkpointed
    and gives all counts.
    """
    visits = fact.where("user_id is not null and created_at is not null").groupBy(
        "user_id", month(F.col("created_at")).alias("order_month"), "order_id").agg(money_parts("sale_price").alias("spent")).checkpoint()
    first = visits.groupBy("user_id").agg(F.min("order_month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return (visits.join(first, "user_id").groupBy("cohort_month", "order_month").agg(
        F.count_distinct("user_id").alias("customers"), F.count_distinct("order_id").alias("orders"), money_of_parts("spent").alias("revenue"))
        .join(sizes, "cohort_month").select("cohort_month", "order_month", "cohort_size", "customers", "orders", "revenue"))


# --- reference SQL (DuckDB) ------------------------------------------------

LATE_ROWS_SQL = r"""
WITH r AS (
  SELECT 'orders' AS dataset, created_at, source_file FROM shop_orders
  UNION ALL SELECT 'order_items', created_at, source_file FROM order_items),
m AS (
  SELECT dataset, created_at, CAST(date_trunc('month', created_at) AS DATE) AS created_month,
         TRY_CAST(replace(regexp_extract(source_file, '(^|/)([0-9]{4}/(0[1-9]|1[0-2]))(/|$)', 2), '/', '-') || '-01' AS DATE) AS file_month
  FROM r)
SELECT dataset, created_month, file_month, COUNT(*) AS late_rows, COUNT(DISTINCT CAST(created_at AS DATE)) AS days
FROM m WHERE file_month > created_month GROUP BY ALL
"""

PRICE_VS_RETAIL_SQL = """
SELECT i.product_id, CAST(o.created_at AS DATE) AS order_date, COUNT(*) AS lines, AVG(i.sale_price) AS avg_sale_price,
       AVG(p.retail_price) AS avg_retail_price, COUNT(*) FILTER (WHERE i.sale_price > p.retail_price) AS lines_above_retail
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id JOIN products p ON i.product_id = p.id
WHERE i.sale_price IS NOT NULL AND p.retail_price IS NOT NULL GROUP BY 1, 2
"""

BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT i.order_id, i.product_id FROM order_items i
           JOIN shop_orders o ON i.order_id = o.order_id JOIN products p ON i.product_id = p.id),
n AS (SELECT product_id, COUNT(*) AS orders FROM h GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders,
       ANY_VALUE(x.orders) AS orders_a, ANY_VALUE(y.orders) AS orders_b
FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n x ON x.product_id = a.product_id JOIN n y ON y.product_id = b.product_id
GROUP BY 1, 2
"""

CUSTOMER_COHORTS_SQL = """
WITH f AS (SELECT o.user_id, i.order_id, i.sale_price, CAST(date_trunc('month', o.created_at) AS DATE) AS order_month
           FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id JOIN products p ON i.product_id = p.id
           WHERE o.user_id IS NOT NULL AND o.created_at IS NOT NULL),
c AS (SELECT user_id, MIN(order_month) AS cohort_month FROM f GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, order_month, ANY_VALUE(cohort_size) AS cohort_size, COUNT(DISTINCT f.user_id) AS customers,
       COUNT(DISTINCT order_id) AS orders, SUM(sale_price) AS revenue
FROM f JOIN c ON f.user_id = c.user_id JOIN s ON s.cohort_month = c.cohort_month GROUP BY 1, 2
"""
