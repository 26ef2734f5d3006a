"""Readers of the loaded retail tables and the served KPI stores.

Each reader takes the folder that holds the tables as Parquet.  Tables are
read with their stored schema; Catalyst prunes the columns a query does not
use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RetailTables:
    """The three loaded datasets."""

    products: DataFrame
    orders: DataFrame
    items: DataFrame


def read_retail(spark: SparkSession, root: str) -> RetailTables:
    """The loaded products, orders and order lines."""
    return RetailTables(
        products=read_table(spark, root, "products"),
        orders=read_table(spark, root, "shop_orders"),
        items=read_table(spark, root, "order_items"),
    )


def read_category_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "category_kpi_store")


def read_daily_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_kpi_store")


def read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_files")


def read_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_lines")
