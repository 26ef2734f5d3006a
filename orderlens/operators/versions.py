"""Re-exported rows: the current version of every loaded thing, and what the others inflate.

Files may repeat an order, a line or a product, unchanged or updated.  Joins multiply
such rows, so KPIs over all loaded rows count some sales more than once.  The version of
the greatest ``source_file`` is current; the remaining columns, from left to right, settle
ties, with null least and NaN greatest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.money import money_of_parts, money_parts, money_sum
from orderlens.functions.time_keys import calendar_date
from orderlens.operators.fact import catalog, sales_fact
from orderlens.operators.kpis import is_returned
from orderlens.sources.tables import RetailTables

CANCELLED_STATUS = "cancelled"


def current_versions(rows: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, with the columns of ``rows``.

    Every task keeps one version per key before the shuffle, so an id with very many
    versions stays cheap."""
    others = [c for c in rows.columns if c not in (key, "source_file")]
    newest = rows.groupBy(key).agg(F.max(F.struct("source_file", *others)).alias("_row"))
    return newest.select(*[F.col(c) if c == key else F.col(f"_row.{c}").alias(c) for c in rows.columns])


def write_current(spark: SparkSession, tables: RetailTables, out: str) -> RetailTables:
    """Write the current versions of the three datasets below ``out`` and return them."""
    written = []
    for name, rows, key in (("products", tables.products, "id"), ("orders", tables.orders, "order_id"),
                            ("order_items", tables.items, "id")):
        current_versions(rows, key).write.parquet(f"{out}/current/{name}")
        written.append(spark.read.parquet(f"{out}/current/{name}"))
    return RetailTables(*written)


def history_effect(tables: RetailTables, current: RetailTables) -> DataFrame:
    """Per order date: lines, revenue and return rate over all loaded rows and over current versions."""
    def fact(t: RetailTables, is_current: bool) -> DataFrame:
        return sales_fact(t.items, t.orders, t.products).select(
            "order_date", "sale_price", is_returned(F.col("status")).alias("returned"), F.lit(is_current).alias("is_current"))

    def measures(prefix: str, chosen: F.Column) -> list[F.Column]:
        lines = F.count_if(chosen)
        rate = F.try_divide(F.count_if(chosen & F.col("returned")).cast("double"), lines.cast("double"))
        return [lines.alias(f"{prefix}_lines"), money_sum(F.when(chosen, F.col("sale_price"))).alias(f"{prefix}_revenue"),
                rate.alias(f"{prefix}_return_rate")]

    both = fact(tables, False).unionByName(fact(current, True))
    is_current = F.col("is_current")
    return both.groupBy("order_date").agg(*measures("reported", ~is_current), *measures("current", is_current)).select(
        "order_date", *[f"{p}_{m}" for m in ("lines", "revenue", "return_rate") for p in ("reported", "current")])


def net_revenue(current: RetailTables) -> DataFrame:
    """Revenue per category and day after cancellations and refunds, over current versions.

    A sale counts on the day its order was created, and a cancellation takes it back on that
    day.  A refund is booked on the day of the return, so it leaves earlier days as they were.
    """
    orders = current.orders.select("order_id", "status", calendar_date(F.col("created_at")).alias("created"),
                                   calendar_date(F.col("returned_at")).alias("returned"))
    price, none = F.coalesce("sale_price", F.lit(0.0)), F.lit(0.0)

    def booking(day: str, gross: F.Column, cancelled: F.Column, refund: F.Column) -> F.Column:
        return F.struct(F.col(day).alias("day"), gross.alias("gross"), cancelled.alias("cancelled"), refund.alias("refund"))

    sale = booking("created", price, F.when(F.col("status") == CANCELLED_STATUS, price).otherwise(none), none)
    refund = F.when(is_returned(F.col("status")), booking("returned", none, none, price))
    booked = (current.items.select("order_id", "product_id", "sale_price").join(orders, "order_id")
              .select("product_id", F.explode(F.array_compact(F.array(sale, refund))).alias("b")).select("product_id", "b.*"))
    kinds = ("gross", "cancelled", "refund")
    # Summing per product first leaves a best-selling product one row per day for the join.
    per_product = booked.groupBy("product_id", "day").agg(*[money_parts(k).alias(k) for k in kinds])
    totals = (per_product.join(catalog(current.products), "product_id").groupBy("category", "day")
              .agg(*[money_of_parts(k).alias(k) for k in kinds]))
    return totals.select("category", "day", F.round("gross", 4).alias("gross_revenue"),
                         F.round("cancelled", 4).alias("cancelled_revenue"), F.round("refund", 4).alias("refunds"),
                         F.round(F.col("gross") - F.col("cancelled") - F.col("refund"), 4).alias("net_revenue"))


# --- reference SQL (DuckDB) ------------------------------------------------

def _current_sql(table: str, key: str, columns: tuple[str, ...]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ("source_file", *columns))
    return f"(SELECT * FROM {table} QUALIFY ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"


CURRENT_VERSIONS_SQL = f"""
WITH cp AS {_current_sql("products", "id", ("sku", "cost", "category", "name", "brand", "retail_price", "department"))},
co AS {_current_sql("shop_orders", "order_id", ("user_id", "status", "created_at", "returned_at", "shipped_at",
                                                "delivered_at", "num_of_item"))},
ci AS {_current_sql("order_items", "id", ("order_id", "user_id", "product_id", "status", "created_at", "shipped_at",
                                          "delivered_at", "returned_at", "sale_price"))}"""

HISTORY_EFFECT_SQL = f"""{CURRENT_VERSIONS_SQL},
reported AS (
  SELECT CAST(o.created_at AS DATE) AS d, COUNT(*) AS n, SUM(i.sale_price) AS revenue,
         AVG(CASE WHEN o.status = 'returned' THEN 1.0 ELSE 0.0 END) AS rate
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id JOIN products p ON i.product_id = p.id GROUP BY 1),
kept AS (
  SELECT CAST(o.created_at AS DATE) AS d, COUNT(*) AS n, SUM(i.sale_price) AS revenue,
         AVG(CASE WHEN o.status = 'returned' THEN 1.0 ELSE 0.0 END) AS rate
  FROM ci i JOIN co o ON i.order_id = o.order_id JOIN cp p ON i.product_id = p.id GROUP BY 1)
SELECT r.d AS order_date, r.n AS reported_lines, COALESCE(k.n, 0) AS current_lines, r.revenue AS reported_revenue,
       k.revenue AS current_revenue, r.rate AS reported_return_rate, k.rate AS current_return_rate
FROM reported r LEFT JOIN kept k ON r.d IS NOT DISTINCT FROM k.d
"""

NET_REVENUE_SQL = f"""{CURRENT_VERSIONS_SQL},
sales AS (
  SELECT p.category, o.status, CAST(o.created_at AS DATE) AS created, CAST(o.returned_at AS DATE) AS returned,
         COALESCE(i.sale_price, 0) AS price
  FROM ci i JOIN co o ON i.order_id = o.order_id JOIN cp p ON i.product_id = p.id),
booked AS (
  SELECT category, created AS day, price AS gross, CASE WHEN status = 'cancelled' THEN price ELSE 0 END AS cancelled,
         0 AS refund FROM sales
  UNION ALL SELECT category, returned, 0, 0, price FROM sales WHERE status = 'returned')
SELECT category, day, ROUND(SUM(gross), 4) AS gross_revenue, ROUND(SUM(cancelled), 4) AS cancelled_revenue,
       ROUND(SUM(refund), 4) AS refunds, ROUND(SUM(gross) - SUM(cancelled) - SUM(refund), 4) AS net_revenue
FROM booked GROUP BY 1, 2
"""
