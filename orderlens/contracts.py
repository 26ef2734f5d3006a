"""Column contracts of the three retail datasets and of the served KPI stores.

A staged CSV file is accepted only when its header names, as a set, equal the
contract of its dataset.  The loaded tables carry the same columns plus
``source_file``, the object the row came from.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCTS = "products"
ORDERS = "orders"
ORDER_ITEMS = "order_items"

# The datasets in the order the staging area is documented.
DATASETS = (PRODUCTS, ORDERS, ORDER_ITEMS)

# Header names each dataset's CSV files must carry (order is free).
CONTRACT_COLUMNS: dict[str, tuple[str, ...]] = {
    PRODUCTS: ("id", "sku", "cost", "category", "name", "brand", "retail_price", "department"),
    ORDERS: ("order_id", "user_id", "status", "created_at", "returned_at", "shipped_at",
             "delivered_at", "num_of_item"),
    ORDER_ITEMS: ("id", "order_id", "user_id", "product_id", "status", "created_at",
                  "shipped_at", "delivered_at", "returned_at", "sale_price"),
}

# Spark type of each contract column once loaded.
COLUMN_TYPES: dict[str, dict[str, T.DataType]] = {
    PRODUCTS: {
        "id": T.LongType(), "sku": T.StringType(), "cost": T.DoubleType(),
        "category": T.StringType(), "name": T.StringType(), "brand": T.StringType(),
        "retail_price": T.DoubleType(), "department": T.StringType(),
    },
    ORDERS: {
        "order_id": T.LongType(), "user_id": T.LongType(), "status": T.StringType(),
        "created_at": T.TimestampNTZType(), "returned_at": T.TimestampNTZType(),
        "shipped_at": T.TimestampNTZType(), "delivered_at": T.TimestampNTZType(),
        "num_of_item": T.IntegerType(),
    },
    ORDER_ITEMS: {
        "id": T.LongType(), "order_id": T.LongType(), "user_id": T.LongType(),
        "product_id": T.LongType(), "status": T.StringType(),
        "created_at": T.TimestampNTZType(), "shipped_at": T.TimestampNTZType(),
        "delivered_at": T.TimestampNTZType(), "returned_at": T.TimestampNTZType(),
        "sale_price": T.DoubleType(),
    },
}


def loaded_schema(dataset: str) -> T.StructType:
    """Schema of a loaded dataset table: the contract columns plus ``source_file``."""
    fields = [T.StructField(name, COLUMN_TYPES[dataset][name], True)
              for name in CONTRACT_COLUMNS[dataset]]
    fields.append(T.StructField("source_file", T.StringType(), True))
    return T.StructType(fields)


# The only status text that means a return: exact, lower case.
RETURNED_STATUS = "returned"

# Sort key value of every row of the daily order KPI store.
DAILY_SUMMARY = "daily_summary"

CATEGORY_STORE_KEY = ("category", "order_date")
DAILY_STORE_KEY = ("order_date", "summary")

CATEGORY_STORE_SCHEMA = T.StructType([
    T.StructField("category", T.StringType(), True),
    T.StructField("order_date", T.StringType(), True),
    T.StructField("daily_revenue", T.DoubleType(), True),
    T.StructField("avg_order_value", T.DoubleType(), True),
    T.StructField("avg_return_rate", T.DoubleType(), True),
])

DAILY_STORE_SCHEMA = T.StructType([
    T.StructField("order_date", T.StringType(), True),
    T.StructField("summary", T.StringType(), True),
    T.StructField("total_orders", T.LongType(), True),
    T.StructField("total_revenue", T.DoubleType(), True),
    T.StructField("total_items_sold", T.LongType(), True),
    T.StructField("return_rate", T.DoubleType(), True),
    T.StructField("unique_customers", T.LongType(), True),
])

LANDING_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("size_bytes", T.LongType(), True),
    T.StructField("modified_at", T.TimestampNTZType(), True),
    T.StructField("batch_id", T.LongType(), True),
])

LANDING_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])
