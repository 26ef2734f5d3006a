"""Daily, hourly, category and brand KPIs of the sales fact.

Measures keep the retail job's meanings: ``avg_order_value`` is the mean line
price, ``return_rate`` is the share of fact rows whose status is exactly
``returned`` (weighted by lines), revenue includes returned lines and is null
when every price is null.

Measures that only add up (sums and counts) are pre-aggregated per product
before the catalogue join: the lines, joined to their orders, are reduced to
one row per product and key, then joined to products and summed again.  This
keeps a hot product from skewing the product join and shuffles only the
reduced rows.  Distinct counts work on the full fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.contracts import DAILY_SUMMARY, RETURNED_STATUS
from orderlens.functions.money import money_of_parts, money_parts, money_sum
from orderlens.functions.time_keys import hour_start, month_start
from orderlens.operators.fact import catalog, dealt_by_order, order_lines, sales_fact


def is_returned(status: Column) -> Column:
    """True only for the exact text 'returned'; null status is not returned."""
    return F.coalesce(status == F.lit(RETURNED_STATUS), F.lit(False))


def returned_flag(status: Column) -> Column:
    return F.when(is_returned(status), 1).otherwise(0)


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def product_rollup(lines: DataFrame, products: DataFrame, line_keys: Sequence[str],
                   product_keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Additive measures of the fact grouped by line keys and product attributes.

    ``lines`` are order lines joined to orders (see ``order_lines``).  Columns:
    the keys, ``revenue`` (sum of sale_price), ``priced`` (non-null prices),
    ``rows`` (fact rows), ``items`` (rows with a line id), ``returned`` (rows
    whose status is 'returned') and ``returned_revenue``.  ``by`` names
    columns both sides carry that must also match, such as a processing batch.
    """
    keyed = lines.select(*by, "product_id", *line_keys, "sale_price", "order_item_id", "status")
    returned = is_returned(F.col("status"))
    partial = keyed.groupBy(*by, "product_id", *line_keys).agg(
        money_parts("sale_price").alias("revenue"),
        F.count("sale_price").alias("priced"),
        F.count(F.lit(1)).alias("rows"),
        F.count("order_item_id").alias("items"),
        F.count_if(returned).alias("returned"),
        money_parts(F.when(returned, F.col("sale_price"))).alias("returned_revenue"),
    )
    attrs = catalog(products, by).select(*by, "product_id", *product_keys)
    joined = partial.join(attrs, [*by, "product_id"], "inner")
    return joined.groupBy(*by, *product_keys, *line_keys).agg(
        money_of_parts("revenue").alias("revenue"),
        F.sum("priced").alias("priced"),
        F.sum("rows").alias("rows"),
        F.sum("items").alias("items"),
        F.sum("returned").alias("returned"),
        money_of_parts("returned_revenue").alias("returned_revenue"),
    )


# --- category KPIs ---------------------------------------------------------

CATEGORY_KPI_COLUMNS = ("category", "order_date", "daily_revenue", "avg_order_value",
                        "return_rate")


def category_kpis_from_lines(lines: DataFrame, products: DataFrame,
                             by: Sequence[str] = ()) -> DataFrame:
    """Category KPIs per (category, order_date) of lines already joined to orders."""
    r = product_rollup(lines, products, ["order_date"], ["category"], by)
    return r.select(
        *by, "category", "order_date",
        F.col("revenue").alias("daily_revenue"),
        F.try_divide(F.col("revenue"), F.col("priced").cast("double")).alias("avg_order_value"),
        _share(F.col("returned"), F.col("rows")).alias("return_rate"),
    )


def category_kpis(items: DataFrame, orders: DataFrame, products: DataFrame,
                  basis: str = "order") -> DataFrame:
    """Daily revenue, mean line price and return rate per category and day."""
    return category_kpis_from_lines(order_lines(items, orders, basis), products)


def category_revenue(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Items sold and revenue per category over all days (order basis)."""
    r = product_rollup(order_lines(items, orders), products, [], ["category"])
    return r.select("category", F.col("rows").alias("items_sold"), "revenue")


def category_return_rates(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, returned lines, return rate and returned revenue per category."""
    r = product_rollup(order_lines(items, orders), products, [], ["category"])
    return r.select(
        "category", F.col("rows").alias("lines"), F.col("returned").alias("returned_lines"),
        _share(F.col("returned"), F.col("rows")).alias("return_rate"), "returned_revenue")


def hourly_revenue(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per clock hour of order creation; null times are left out."""
    lines = (order_lines(items, orders).where(F.col("created_at").isNotNull())
             .withColumn("hour_start", hour_start(F.col("created_at"))))
    r = product_rollup(lines, products, ["hour_start"], [])
    return r.select("hour_start", "revenue")


def top_brands(items: DataFrame, orders: DataFrame, products: DataFrame,
               n: int = 10) -> DataFrame:
    """The n brands with the highest revenue, ties by brand; ranks 1..n."""
    r = product_rollup(order_lines(items, orders), products, [], ["brand"])
    per_brand = (r.where(F.col("brand").isNotNull())
                 .select("brand", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")))
    # A top-k: each task keeps its n best brands, so only n rows per task move.
    top = per_brand.orderBy(F.col("revenue").desc(), F.col("brand").asc()).limit(n)
    order = Window.orderBy(F.col("revenue").desc(), F.col("brand").asc())
    return top.select(F.row_number().over(order).alias("rank"), "brand", "revenue")


def top_brands_daily(items: DataFrame, orders: DataFrame, products: DataFrame,
                     n: int = 3) -> DataFrame:
    """The n highest-revenue brands of each day with ranks 1..n."""
    lines = order_lines(items, orders).where(F.col("order_date").isNotNull())
    r = product_rollup(lines, products, ["order_date"], ["brand"])
    per_day = (r.where(F.col("brand").isNotNull())
               .select("order_date", "brand",
                       F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")))
    order = Window.partitionBy("order_date").orderBy(F.col("revenue").desc(), F.col("brand").asc())
    ranked = per_day.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select("order_date", "rank", "brand", "revenue")


# --- order KPIs ------------------------------------------------------------

ORDER_KPI_COLUMNS = ("order_date", "summary", "total_orders", "total_revenue",
                     "total_items_sold", "return_rate", "unique_customers")


def order_kpis_with_counts(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Daily order KPIs plus ``returned_rows`` and ``fact_rows``, the two counts
    behind the return rate."""
    return fact.groupBy(*by, "order_date").agg(
        F.count_distinct("order_id").alias("total_orders"),
        money_sum("sale_price").alias("total_revenue"),
        F.count("order_item_id").alias("total_items_sold"),
        F.count_if(is_returned(F.col("status"))).alias("returned_rows"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("user_id").alias("unique_customers"),
    ).withColumn("summary", F.lit(DAILY_SUMMARY)).withColumn(
        "return_rate", _share(F.col("returned_rows"), F.col("fact_rows")))


def order_kpis_from_fact(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Daily orders, revenue, items, return rate and distinct customers."""
    return order_kpis_with_counts(fact, by).select(*by, *ORDER_KPI_COLUMNS)


def order_kpis(items: DataFrame, orders: DataFrame, products: DataFrame,
               basis: str = "order") -> DataFrame:
    return order_kpis_from_fact(sales_fact(items, orders, products, basis))


def orders_per_hour(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct orders with sales per clock hour of order creation."""
    fact = sales_fact(items, orders, products).where(F.col("created_at").isNotNull())
    return (fact.groupBy(hour_start(F.col("created_at")).alias("hour_start"))
            .agg(F.count_distinct("order_id").alias("orders")))


def hourly_kpis(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Hourly revenue, orders, items, return rate and customers."""
    fact = sales_fact(items, orders, products).where(F.col("created_at").isNotNull())
    return (fact.groupBy(hour_start(F.col("created_at")).alias("hour_start")).agg(
        money_sum("sale_price").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        _share(F.count_if(is_returned(F.col("status"))), F.count(F.lit(1))).alias("return_rate"),
        F.count_distinct("user_id").alias("customers"),
    ))


def brand_category_revenue(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Items, revenue and distinct orders per (brand, category)."""
    fact = sales_fact(items, orders, products).select("brand", "category", "order_id", "sale_price")
    return dealt_by_order(fact, items).groupBy("brand", "category").agg(
        F.count(F.lit(1)).alias("items_sold"),
        money_sum("sale_price").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def monthly_category_kpis(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Category KPIs rolled up to calendar months of order creation."""
    fact = sales_fact(items, orders, products).select("category", month_start(F.col("created_at")).alias("month"), "order_id", "sale_price", "status")
    return dealt_by_order(fact, items).groupBy("category", "month").agg(
        money_sum("sale_price").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        _share(F.count_if(is_returned(F.col("status"))), F.count(F.lit(1))).alias("return_rate"),
    )


def customer_kpis(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, lines, revenue, return rate and active span per customer (the
    order's user_id), on the order-basis fact.  A reseller holding a large
    share of orders stays one group: sums are combined per task before the
    shuffle, and the distinct order count is taken over (customer, order)
    pairs first."""
    fact = sales_fact(items, orders, products).where(F.col("user_id").isNotNull())
    return fact.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        money_sum("sale_price").alias("revenue"),
        _share(F.count_if(is_returned(F.col("status"))), F.count(F.lit(1))).alias("return_rate"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def fulfilment_times(orders: DataFrame) -> DataFrame:
    """Per day of order creation: orders, how many were shipped and delivered,
    and the mean hours from creation to shipping and to delivery (over orders
    having both times).  Every loaded order row counts."""
    rows = orders.where(F.col("created_at").isNotNull()).withColumn(
        "order_date", F.col("created_at").cast("date"))

    def hours(end: str) -> Column:
        micros = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col(end))
        return micros.cast("double") / F.lit(3.6e9)

    return rows.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("shipped_at").alias("shipped"),
        F.count("delivered_at").alias("delivered"),
        F.avg(hours("shipped_at")).alias("avg_hours_to_ship"),
        F.avg(hours("delivered_at")).alias("avg_hours_to_deliver"),
    )


# Rank accuracy of the lead-time percentiles: the returned value's rank is
# within rows / PERCENTILE_ACCURACY of the exact one; each group keeps a sketch
# of bounded size, so a busy day never holds all its values in one task.
PERCENTILE_ACCURACY = 10000


def fulfilment_percentiles(orders: DataFrame) -> DataFrame:
    """Per day of order creation and order status: orders, and the median and
    95th percentile hours from creation to shipping and to delivery (over
    orders having both times)."""
    rows = orders.where(F.col("created_at").isNotNull()).withColumn(
        "order_date", F.col("created_at").cast("date"))

    def hours(end: str) -> Column:
        return F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col(end)).cast("double") \
            / F.lit(3.6e9)

    def quantiles(end: str) -> Column:
        return F.percentile_approx(hours(end), [0.5, 0.95], PERCENTILE_ACCURACY)

    per = rows.groupBy("order_date", "status").agg(
        F.count(F.lit(1)).alias("orders"),
        quantiles("shipped_at").alias("_ship"), quantiles("delivered_at").alias("_deliver"))
    return per.select(
        "order_date", "status", "orders",
        F.col("_ship")[0].alias("p50_hours_to_ship"), F.col("_ship")[1].alias("p95_hours_to_ship"),
        F.col("_deliver")[0].alias("p50_hours_to_deliver"),
        F.col("_deliver")[1].alias("p95_hours_to_deliver"))


# --- views over the category KPIs ------------------------------------------

def category_revenue_share(category: DataFrame) -> DataFrame:
    """Each category's share of its day's revenue (non-null days)."""
    rows = category.where(F.col("order_date").isNotNull())
    day = rows.groupBy("order_date").agg(money_sum("daily_revenue").alias("day_revenue"))
    joined = rows.join(day, "order_date", "inner")
    share = F.when(F.col("day_revenue") != 0,
                   F.try_divide(F.col("daily_revenue"), F.col("day_revenue")))
    return joined.select("category", "order_date", "daily_revenue", "day_revenue",
                         share.alias("share"))


def category_daily_rank(category: DataFrame) -> DataFrame:
    """Rank categories within each day by revenue, nulls last, ties by name."""
    rows = category.where(F.col("order_date").isNotNull())
    order = Window.partitionBy("order_date").orderBy(
        F.col("daily_revenue").desc_nulls_last(), F.col("category").asc_nulls_last())
    per_day = Window.partitionBy("order_date")
    return rows.select(
        "order_date", "category", "daily_revenue",
        F.row_number().over(order).alias("rank"),
        F.count(F.lit(1)).over(per_day).cast("int").alias("n_categories"))


def basis_divergence(order_basis: DataFrame, item_basis: DataFrame) -> DataFrame:
    """Daily revenue and return rate of the two bases side by side."""
    o = order_basis.where(F.col("order_date").isNotNull()).select(
        "order_date", F.col("total_revenue").alias("order_revenue"),
        F.col("return_rate").alias("order_return_rate"))
    i = item_basis.where(F.col("order_date").isNotNull()).select(
        "order_date", F.col("total_revenue").alias("item_revenue"),
        F.col("return_rate").alias("item_return_rate"))
    both = o.join(i, "order_date", "full_outer")
    gap = F.coalesce(F.col("item_revenue"), F.lit(0.0)) - F.coalesce(F.col("order_revenue"), F.lit(0.0))
    return both.select("order_date", "order_revenue", "item_revenue", gap.alias("revenue_gap"),
                       "order_return_rate", "item_return_rate")


# --- reference SQL (DuckDB, over tables products, shop_orders, order_items) ----

_ORDER_FACT_SQL = """
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.id
"""

_RETURNED_O = "CASE WHEN o.status = 'returned' THEN 1.0 ELSE 0.0 END"
_RETURNED_I = "CASE WHEN i.status = 'returned' THEN 1.0 ELSE 0.0 END"

CATEGORY_KPIS_SQL = f"""
SELECT p.category, CAST(o.created_at AS DATE) AS order_date,
       SUM(i.sale_price) AS daily_revenue, AVG(i.sale_price) AS avg_order_value,
       AVG({_RETURNED_O}) AS return_rate
{_ORDER_FACT_SQL}
GROUP BY 1, 2
"""

CATEGORY_KPIS_ITEM_BASIS_SQL = f"""
SELECT p.category, CAST(i.created_at AS DATE) AS order_date,
       SUM(i.sale_price) AS daily_revenue, AVG(i.sale_price) AS avg_order_value,
       AVG({_RETURNED_I}) AS return_rate
{_ORDER_FACT_SQL}
GROUP BY 1, 2
"""

ORDER_KPIS_SQL = f"""
SELECT CAST(o.created_at AS DATE) AS order_date, 'daily_summary' AS summary,
       COUNT(DISTINCT i.order_id) AS total_orders, SUM(i.sale_price) AS total_revenue,
       COUNT(i.id) AS total_items_sold, AVG({_RETURNED_O}) AS return_rate,
       COUNT(DISTINCT o.user_id) AS unique_customers
{_ORDER_FACT_SQL}
GROUP BY 1
"""

ORDER_KPIS_ITEM_BASIS_SQL = f"""
SELECT CAST(i.created_at AS DATE) AS order_date, 'daily_summary' AS summary,
       COUNT(DISTINCT i.order_id) AS total_orders, SUM(i.sale_price) AS total_revenue,
       COUNT(i.id) AS total_items_sold, AVG({_RETURNED_I}) AS return_rate,
       COUNT(DISTINCT i.user_id) AS unique_customers
{_ORDER_FACT_SQL}
GROUP BY 1
"""

CATEGORY_REVENUE_SQL = f"""
SELECT p.category, COUNT(*) AS items_sold, SUM(i.sale_price) AS revenue
{_ORDER_FACT_SQL}
GROUP BY 1
"""

HOURLY_REVENUE_SQL = f"""
SELECT date_trunc('hour', o.created_at) AS hour_start, SUM(i.sale_price) AS revenue
{_ORDER_FACT_SQL}
WHERE o.created_at IS NOT NULL
GROUP BY 1
"""

ORDERS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', o.created_at) AS hour_start, COUNT(DISTINCT i.order_id) AS orders
{_ORDER_FACT_SQL}
WHERE o.created_at IS NOT NULL
GROUP BY 1
"""

HOURLY_KPIS_SQL = f"""
SELECT date_trunc('hour', o.created_at) AS hour_start, SUM(i.sale_price) AS revenue,
       COUNT(DISTINCT i.order_id) AS orders, COUNT(*) AS items,
       AVG({_RETURNED_O}) AS return_rate, COUNT(DISTINCT o.user_id) AS customers
{_ORDER_FACT_SQL}
WHERE o.created_at IS NOT NULL
GROUP BY 1
"""

TOP_BRANDS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, brand) AS INTEGER) AS rank, brand, revenue
FROM (SELECT p.brand, COALESCE(SUM(i.sale_price), 0) AS revenue
      {_ORDER_FACT_SQL}
      WHERE p.brand IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10
"""

CATEGORY_RETURN_RATES_SQL = f"""
SELECT p.category, COUNT(*) AS lines,
       SUM(CASE WHEN o.status = 'returned' THEN 1 ELSE 0 END) AS returned_lines,
       AVG({_RETURNED_O}) AS return_rate,
       SUM(CASE WHEN o.status = 'returned' THEN i.sale_price END) AS returned_revenue
{_ORDER_FACT_SQL}
GROUP BY 1
"""

TOP_BRANDS_DAILY_SQL = f"""
SELECT order_date, rank, brand, revenue FROM (
  SELECT order_date, brand, revenue,
         CAST(ROW_NUMBER() OVER (PARTITION BY order_date ORDER BY revenue DESC, brand) AS INTEGER) AS rank
  FROM (SELECT CAST(o.created_at AS DATE) AS order_date, p.brand,
               COALESCE(SUM(i.sale_price), 0) AS revenue
        {_ORDER_FACT_SQL}
        WHERE p.brand IS NOT NULL AND o.created_at IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""

BRAND_CATEGORY_REVENUE_SQL = f"""
SELECT p.brand, p.category, COUNT(*) AS items_sold, SUM(i.sale_price) AS revenue,
       COUNT(DISTINCT i.order_id) AS orders
{_ORDER_FACT_SQL}
GROUP BY 1, 2
"""

MONTHLY_CATEGORY_KPIS_SQL = f"""
SELECT p.category, CAST(date_trunc('month', o.created_at) AS DATE) AS month,
       SUM(i.sale_price) AS revenue, COUNT(*) AS lines, COUNT(DISTINCT i.order_id) AS orders,
       AVG({_RETURNED_O}) AS return_rate
{_ORDER_FACT_SQL}
GROUP BY 1, 2
"""

CATEGORY_REVENUE_SHARE_SQL = f"""
WITH c AS ({CATEGORY_KPIS_SQL})
SELECT category, order_date, daily_revenue,
       SUM(daily_revenue) OVER (PARTITION BY order_date) AS day_revenue,
       CASE WHEN SUM(daily_revenue) OVER (PARTITION BY order_date) <> 0
            THEN daily_revenue / SUM(daily_revenue) OVER (PARTITION BY order_date) END AS share
FROM c WHERE order_date IS NOT NULL
"""

CATEGORY_DAILY_RANK_SQL = f"""
WITH c AS ({CATEGORY_KPIS_SQL})
SELECT order_date, category, daily_revenue,
       CAST(ROW_NUMBER() OVER (PARTITION BY order_date
            ORDER BY daily_revenue DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank,
       CAST(COUNT(*) OVER (PARTITION BY order_date) AS INTEGER) AS n_categories
FROM c WHERE order_date IS NOT NULL
"""

BASIS_DIVERGENCE_SQL = f"""
WITH a AS ({ORDER_KPIS_SQL}), b AS ({ORDER_KPIS_ITEM_BASIS_SQL})
SELECT COALESCE(a.order_date, b.order_date) AS order_date,
       a.total_revenue AS order_revenue, b.total_revenue AS item_revenue,
       COALESCE(b.total_revenue, 0) - COALESCE(a.total_revenue, 0) AS revenue_gap,
       a.return_rate AS order_return_rate, b.return_rate AS item_return_rate
FROM (SELECT * FROM a WHERE order_date IS NOT NULL) a
FULL OUTER JOIN (SELECT * FROM b WHERE order_date IS NOT NULL) b ON a.order_date = b.order_date
"""


# --- KPIs of an already joined fact ----------------------------------------

def category_kpis_from_fact(fact: DataFrame) -> DataFrame:
    """Category KPIs of a sales fact that is already joined."""
    return fact.groupBy("category", "order_date").agg(
        money_sum("sale_price").alias("daily_revenue"),
        F.try_divide(money_sum("sale_price"), F.count("sale_price").cast("double")).alias("avg_order_value"),
        _share(F.count_if(is_returned(F.col("status"))), F.count(F.lit(1))).alias("return_rate"))


def hourly_revenue_from_fact(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("created_at").isNotNull())
    return rows.groupBy(hour_start(F.col("created_at")).alias("hour_start")).agg(
        money_sum("sale_price").alias("revenue"))


def orders_per_hour_from_fact(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("created_at").isNotNull())
    return rows.groupBy(hour_start(F.col("created_at")).alias("hour_start")).agg(
        F.count_distinct("order_id").alias("orders"))

CUSTOMER_KPIS_SQL = f"""
SELECT o.user_id, COUNT(DISTINCT i.order_id) AS orders, COUNT(*) AS lines,
       SUM(i.sale_price) AS revenue, AVG({_RETURNED_O}) AS return_rate,
       MIN(CAST(o.created_at AS DATE)) AS first_order_date,
       MAX(CAST(o.created_at AS DATE)) AS last_order_date
{_ORDER_FACT_SQL}
WHERE o.user_id IS NOT NULL
GROUP BY 1
"""

FULFILMENT_TIMES_SQL = """
SELECT CAST(created_at AS DATE) AS order_date, COUNT(*) AS orders,
       COUNT(shipped_at) AS shipped, COUNT(delivered_at) AS delivered,
       AVG((epoch_us(shipped_at) - epoch_us(created_at)) / 3.6e9) AS avg_hours_to_ship,
       AVG((epoch_us(delivered_at) - epoch_us(created_at)) / 3.6e9) AS avg_hours_to_deliver
FROM shop_orders WHERE created_at IS NOT NULL
GROUP BY 1
"""
