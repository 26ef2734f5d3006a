"""Recomputing days already served from all loaded history and the accepted uploads.

An upload may repeat rows that were loaded before, with corrections.  Its last version of
an id replaces all other rows of that id.  Computed days replace stored ones as a whole,
so a category that corrections took from a day leaves no stale row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.contracts import CONTRACT_COLUMNS, DAILY_STORE_KEY, ORDER_ITEMS, ORDERS, PRODUCTS
from orderlens.operators import serving
from orderlens.plans.jobs import Stores, missing_datasets, write_kpis, write_stores
from orderlens.plans.staged import StagedLoad
from orderlens.sources.tables import RetailTables

ID_COLUMNS = {PRODUCTS: "id", ORDERS: "order_id", ORDER_ITEMS: "id"}


def with_uploads(dataset: str, loaded: DataFrame, staged: DataFrame, files: DataFrame) -> DataFrame:
    """The loaded rows of a dataset with its staged rows merged in.

    The last staged row of an id wins: by its file's ``modified_at`` in ``files``, then by path and
    line.  Ids that were not staged keep all their rows, and staged rows without an id all stay.
    """
    key, columns = ID_COLUMNS[dataset], CONTRACT_COLUMNS[dataset]
    timed = staged.join(files.select(F.col("path").alias("source_file"), "modified_at"), "source_file")
    last = timed.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        F.max_by(F.struct(*columns), F.struct("modified_at", "source_file", "line_no")).alias("row"))
    kept = loaded.join(last.select(F.col("_key").alias(key)), key, "left_anti")
    return kept.select(*columns).unionByName(last.select("row.*")).unionByName(staged.where(F.col(key).isNull()).select(*columns))


def run_backfill(spark: SparkSession, tables: RetailTables, load: StagedLoad, files: DataFrame, stores: Stores, out: str) -> Stores:
    """Write both stores with every day that the merged rows cover computed anew; returns them.

    The merged rows are written too.  Running it again on its own result changes nothing.
    If a dataset is empty, the given stores are returned.
    """
    merged = []
    for name, loaded, staged in ((PRODUCTS, tables.products, load.products), (ORDERS, tables.orders, load.orders),
                                 (ORDER_ITEMS, tables.items, load.items)):
        with_uploads(name, loaded, staged, files).write.parquet(f"{out}/merged/{name}")
        merged.append(spark.read.parquet(f"{out}/merged/{name}"))
    if missing_datasets(*merged):
        return stores
    computed = write_kpis(spark, *merged, out)
    return write_stores(spark, Stores(category=serving.upsert(stores.category, computed.category, ["order_date"]),
                                      daily=serving.upsert(stores.daily, computed.daily, DAILY_STORE_KEY)), out)
