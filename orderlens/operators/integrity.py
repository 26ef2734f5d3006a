"""Foreign-key and duplicate-key checks of the loaded tables.

Order lines reference orders by ``order_id`` and products by ``product_id``.
A null key never matches, so it is always an orphan; this keeps the report in
line with the inner joins of the KPI fact.  Orphans are found with anti joins,
never ``NOT IN`` (one null parent key would empty it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.contracts import ORDER_ITEMS, ORDERS, PRODUCTS
from orderlens.operators.fact import items_with_orders

INTEGRITY_COLUMNS = ("dataset", "reference", "invalid_count")


def orphan_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose order_id is null or matches no order."""
    known = orders.select("order_id").where(F.col("order_id").isNotNull())
    return items.join(known, "order_id", "left_anti").select(*items.columns)


def orphan_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose product_id is null or matches no product."""
    known = products.select(F.col("id").alias("product_id")).where(F.col("product_id").isNotNull())
    return items.join(known, "product_id", "left_anti").select(*items.columns)


def integrity_report(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orphan line counts per referenced dataset, only when above zero.

    Empty when any of the three datasets has no rows, as the checks would be
    meaningless; the gate is an EXISTS test per dataset, planned by Spark.
    """
    by_order = orphan_orders(items, orders).agg(F.count(F.lit(1)).alias("invalid_count")) \
        .select(F.lit(ORDER_ITEMS).alias("dataset"), F.lit(ORDERS).alias("reference"), "invalid_count")
    by_product = orphan_products(items, products).agg(F.count(F.lit(1)).alias("invalid_count")) \
        .select(F.lit(ORDER_ITEMS).alias("dataset"), F.lit(PRODUCTS).alias("reference"), "invalid_count")
    report = by_order.unionByName(by_product).where(F.col("invalid_count") > 0)
    all_present = items.exists() & orders.exists() & products.exists()
    return report.where(all_present).select(*INTEGRITY_COLUMNS)


def _repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur in two or more rows (a partial aggregation, then a filter)."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") >= 2).select(key))


def _version(df: DataFrame, exclude: tuple[str, ...]) -> F.Column:
    """All columns but ``exclude`` as one struct: grouping on it treats null as
    equal to null."""
    return F.struct(*[F.col(c) for c in df.columns if c not in exclude])


def duplicate_order_keys(orders: DataFrame) -> DataFrame:
    """Order ids that occur more than once, with their versions, files and statuses."""
    repeated = orders.join(_repeated_keys(orders, "order_id"), "order_id", "left_semi")
    return repeated.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(_version(orders, ("source_file",))).alias("n_versions"),
        F.count_distinct("source_file").alias("n_files"),
        F.sort_array(F.collect_set("status")).alias("statuses"),
    )


def duplicate_product_keys(products: DataFrame) -> DataFrame:
    """Product ids that occur more than once, with versions, price range and categories."""
    repeated = products.join(_repeated_keys(products, "id"), "id", "left_semi")
    return repeated.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(_version(products, ("source_file",))).alias("n_versions"),
        F.min("retail_price").alias("min_retail_price"),
        F.max("retail_price").alias("max_retail_price"),
        F.sort_array(F.collect_set("category")).alias("categories"),
    )


def repeated_by_hash(df: DataFrame, cols: list[str], scope: list[str] = ()) -> DataFrame:
    """Rows of ``df`` whose values over ``cols`` might occur twice (within equal
    ``scope`` values): an 8-byte hash of the values is counted first, so only
    hashes are shuffled for the bulk of the rows.  Equal rows always share a
    hash, so no repeat is missed; the caller's exact grouping removes rows that
    merely collide."""
    hashed = df.withColumn("_h", F.xxhash64(*[F.col(c) for c in cols]))
    twice = (hashed.groupBy(*scope, "_h").agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") >= 2).select(*scope, "_h"))
    return hashed.join(twice, [*scope, "_h"], "left_semi").drop("_h")


def duplicate_item_rows(items: DataFrame) -> DataFrame:
    """Value combinations (all columns, nulls equal) that occur in two or more rows."""
    cols = list(items.columns)
    candidates = repeated_by_hash(items, cols)
    return (candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).select(*cols, "copies"))


def item_count_mismatch(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose claimed num_of_item is null or differs from their line count."""
    counts = (items.where(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("line_count")))
    joined = orders.select("order_id", "num_of_item", "source_file") \
        .join(counts, "order_id", "left")
    line_count = F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint")
    return (joined.withColumn("line_count", line_count)
            .where(F.col("num_of_item").isNull() | (F.col("num_of_item") != F.col("line_count")))
            .select("order_id", "num_of_item", "line_count", "source_file"))


def status_disagreement(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order date, line-order pairs whose status, date or customer differ."""
    pairs = items_with_orders(items, orders)
    item_day = F.col("item_created_at").cast("date")
    order_day = F.col("order_created_at").cast("date")
    return pairs.groupBy(order_day.alias("order_date")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(~F.col("item_status").eqNullSafe(F.col("order_status"))).alias("n_status_diff"),
        F.count_if(~item_day.eqNullSafe(order_day)).alias("n_date_diff"),
        F.count_if(~F.col("item_user_id").eqNullSafe(F.col("user_id"))).alias("n_user_diff"),
    )


# --- reference SQL (DuckDB) ------------------------------------------------

ORPHAN_ORDERS_SQL = """
SELECT i.* FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
"""

ORPHAN_PRODUCTS_SQL = """
SELECT i.* FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.id = i.product_id)
"""

INTEGRITY_REPORT_SQL = f"""
SELECT 'order_items' AS dataset, reference, invalid_count FROM (
  SELECT 'orders' AS reference, COUNT(*) AS invalid_count FROM ({ORPHAN_ORDERS_SQL})
  UNION ALL
  SELECT 'products' AS reference, COUNT(*) AS invalid_count FROM ({ORPHAN_PRODUCTS_SQL}))
WHERE invalid_count > 0
  AND EXISTS (SELECT 1 FROM order_items) AND EXISTS (SELECT 1 FROM shop_orders)
  AND EXISTS (SELECT 1 FROM products)
"""

DUPLICATE_ORDER_KEYS_SQL = """
WITH d AS (SELECT order_id FROM shop_orders GROUP BY 1 HAVING COUNT(*) >= 2)
SELECT o.order_id, COUNT(*) AS n_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, status, created_at, returned_at, shipped_at,
                                     delivered_at, num_of_item
                              FROM shop_orders x WHERE x.order_id = o.order_id)) AS n_versions,
       COUNT(DISTINCT o.source_file) AS n_files,
       COALESCE(list_sort(list_distinct(list(o.status) FILTER (WHERE o.status IS NOT NULL))),
                []::VARCHAR[]) AS statuses
FROM shop_orders o JOIN d ON o.order_id = d.order_id
GROUP BY o.order_id
"""

DUPLICATE_PRODUCT_KEYS_SQL = """
WITH d AS (SELECT id FROM products GROUP BY 1 HAVING COUNT(*) >= 2)
SELECT p.id, COUNT(*) AS n_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT sku, cost, category, name, brand, retail_price,
                                     department
                              FROM products x WHERE x.id = p.id)) AS n_versions,
       MIN(p.retail_price) AS min_retail_price, MAX(p.retail_price) AS max_retail_price,
       COALESCE(list_sort(list_distinct(list(p.category) FILTER (WHERE p.category IS NOT NULL))),
                []::VARCHAR[]) AS categories
FROM products p JOIN d ON p.id = d.id
GROUP BY p.id
"""

DUPLICATE_ITEM_ROWS_SQL = """
SELECT id, order_id, user_id, product_id, status, created_at, shipped_at, delivered_at,
       returned_at, sale_price, source_file, COUNT(*) AS copies
FROM order_items
GROUP BY ALL HAVING COUNT(*) >= 2
"""

ITEM_COUNT_MISMATCH_SQL = """
SELECT o.order_id, o.num_of_item, COALESCE(c.line_count, 0) AS line_count, o.source_file
FROM shop_orders o
LEFT JOIN (SELECT order_id, COUNT(*) AS line_count FROM order_items
           WHERE order_id IS NOT NULL GROUP BY 1) c ON o.order_id = c.order_id
WHERE o.num_of_item IS NULL OR o.num_of_item <> COALESCE(c.line_count, 0)
"""

STATUS_DISAGREEMENT_SQL = """
SELECT CAST(o.created_at AS DATE) AS order_date, COUNT(*) AS n_pairs,
       SUM(CASE WHEN i.status IS DISTINCT FROM o.status THEN 1 ELSE 0 END) AS n_status_diff,
       SUM(CASE WHEN CAST(i.created_at AS DATE) IS DISTINCT FROM CAST(o.created_at AS DATE)
                THEN 1 ELSE 0 END) AS n_date_diff,
       SUM(CASE WHEN i.user_id IS DISTINCT FROM o.user_id THEN 1 ELSE 0 END) AS n_user_diff
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
GROUP BY 1
"""
