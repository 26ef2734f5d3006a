"""Incremental KPI stores fed batch by batch, holding back incomplete batches.

Each micro-batch is one upload batch.  Its new files are checked and loaded;
validated files join the pending set.  When the pending rows hold products,
orders and order lines, category and daily KPIs are computed from the pending
rows alone, upserted into the stores, and the pending files become processed;
otherwise they wait.  Under the output folder:

* ``files/epoch=e``: the new listed files with status and upload batch;
* ``raw/<dataset>/epoch=e``: typed rows of the new validated files;
* ``processed/epoch=e``: files processed at the epoch;
* ``stores/category/epoch=e`` and ``stores/daily/epoch=e``: store snapshots
  after the epoch (seeded with the given stores at ``epoch=-1``);
* ``events``: audit events as JSON lines by stage and batch.

An epoch reads only state of earlier epochs and overwrites its own
partitions, so replaying it after a failure gives the same stores.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.contracts import (CATEGORY_STORE_KEY, CATEGORY_STORE_SCHEMA, DAILY_STORE_KEY,
                                 DAILY_STORE_SCHEMA, DATASETS, ORDER_ITEMS, ORDERS, PRODUCTS)
from orderlens.operators import kpis, serving
from orderlens.operators.fact import order_lines, sales_fact
from orderlens.operators.validation import VALIDATED, target_key
from orderlens.plans import audit
from orderlens.plans.jobs import Stores, missing_datasets
from orderlens.plans.staged import load_staging
from orderlens.sources.staging import lines_of_batches
from orderlens.streaming.staging_stream import (EPOCH, epoch_path, init_table, listing_stream,
                                                read_epochs, seeded, staged_schema, write_epoch)

FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("dataset", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("batch_id", T.LongType()),
])
PROCESSED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("processed_batch", T.LongType()),
])


class HoldBackStream:
    """``foreachBatch`` processor keeping both KPI stores current.

    ``read_lines`` reads the staged lines anew for every batch; of lines partitioned by
    ``batch_id``, only the batch's own partition is scanned.
    """

    def __init__(self, read_lines: Callable[[], DataFrame], out: str):
        self.read_lines = read_lines
        self.out = out

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def init(self, spark: SparkSession, stores: Stores) -> None:
        for d in DATASETS:
            init_table(spark, self.path(f"raw/{d}"), staged_schema(d))
        init_table(spark, self.path("files"), FILES_SCHEMA)
        init_table(spark, self.path("processed"), PROCESSED_SCHEMA)
        write_epoch(stores.category.select(*CATEGORY_STORE_SCHEMA.names),
                    self.path("stores/category"), -1)
        write_epoch(stores.daily.select(*DAILY_STORE_SCHEMA.names), self.path("stores/daily"), -1)

    def store(self, spark: SparkSession, name: str, schema: T.StructType, epoch: int) -> DataFrame:
        """The store snapshot an epoch starts from: the one written by epoch - 1
        (epochs are numbered consecutively; -1 is the seed)."""
        table = read_epochs(spark, self.path(f"stores/{name}"), schema)
        return table.where(F.col(EPOCH) == epoch - 1).drop(EPOCH)

    def process(self, files: DataFrame, epoch: int) -> None:
        spark = files.sparkSession
        lines = lines_of_batches(files, self.read_lines())
        load = load_staging(files, lines, materialize=True)
        batch_id = files.agg(F.max("batch_id")).first()[0]
        batch = F.lit(batch_id).cast("bigint")
        write_epoch(load.checked.select(*FILES_SCHEMA.names), self.path("files"), epoch)
        rows = {PRODUCTS: load.products, ORDERS: load.orders, ORDER_ITEMS: load.items}
        for d in DATASETS:
            write_epoch(rows[d], self.path(f"raw/{d}"), epoch)

        done = read_epochs(spark, self.path("processed"), PROCESSED_SCHEMA) \
            .where(F.col(EPOCH) < epoch).select("path")
        pending_files = (read_epochs(spark, self.path("files"), FILES_SCHEMA)
                         .where((F.col(EPOCH) <= epoch) & (F.col("status") == VALIDATED))
                         .select("path", EPOCH).join(done, "path", "left_anti")
                         .checkpoint(eager=True))
        # Rows of pending files lie in the epochs since the oldest pending
        # file arrived; reading only those partitions bounds the work per
        # epoch by the pending window, not by all history.
        first = pending_files.agg(F.min(EPOCH)).first()[0]
        first = epoch if first is None else first
        pending = {}
        for d in DATASETS:
            table = read_epochs(spark, self.path(f"raw/{d}"), staged_schema(d))
            upto = table.where((F.col(EPOCH) >= first) & (F.col(EPOCH) <= epoch)).drop(EPOCH)
            pending[d] = upto.join(pending_files.select(F.col("path").alias("source_file")),
                                   "source_file", "left_semi").checkpoint(eager=True)
        missing = missing_datasets(pending[PRODUCTS], pending[ORDERS], pending[ORDER_ITEMS])

        category = self.store(spark, "category", CATEGORY_STORE_SCHEMA, epoch)
        daily = self.store(spark, "daily", DAILY_STORE_SCHEMA, epoch)
        checked = load.checked.withColumn(
            "_target", target_key(F.col("status"), F.col("dataset"), F.col("file_name")))
        events = [audit.file_events(checked, F.col("_target"), batch)]
        one = spark.range(1)
        events.append(audit.events(one, stage=F.lit(audit.TRANSFORMATION), batch_id=batch,
                                   level=F.lit("info"), message=F.lit("transformation started")))
        if missing:
            events.append(audit.events(
                one, stage=F.lit(audit.TRANSFORMATION), batch_id=batch, level=F.lit("warning"),
                message=F.lit("datasets missing, files stay pending"),
                missing_datasets=F.array(*[F.lit(d) for d in sorted(missing)])))
            processed = spark.createDataFrame([], PROCESSED_SCHEMA)
        else:
            items, orders, products = pending[ORDER_ITEMS], pending[ORDERS], pending[PRODUCTS]
            computed_cat = serving.served_category_kpis(
                kpis.category_kpis_from_lines(order_lines(items, orders), products))
            computed_day = serving.served_order_kpis(
                kpis.order_kpis_from_fact(sales_fact(items, orders, products)))
            category = serving.upsert(category, computed_cat, CATEGORY_STORE_KEY)
            daily = serving.upsert(daily, computed_day, DAILY_STORE_KEY)
            processed = pending_files.select("path", batch.alias("processed_batch"))
        write_epoch(category, self.path("stores/category"), epoch)
        write_epoch(daily, self.path("stores/daily"), epoch)
        write_epoch(processed, self.path("processed"), epoch)
        archived = read_epochs(spark, self.path("processed"), PROCESSED_SCHEMA) \
            .where(F.col(EPOCH) == epoch)
        events.append(audit.events(archived, stage=F.lit(audit.TRANSFORMATION), batch_id=batch,
                                   level=F.lit("info"), message=F.lit("file archived"),
                                   source=F.col("path"),
                                   target=F.concat(F.lit("archive/"), F.col("path"))))
        audit.union_events(events).write.mode("overwrite").json(
            epoch_path(self.path("events"), epoch))


def run_holdback_stream(spark: SparkSession, listing_folder: str, read_lines: Callable[[], DataFrame],
                        stores: Stores, out: str, checkpoint: str | None = None):
    """Process every listed batch in order and stop; progress is kept in the
    checkpoint, so a later run continues after the last committed batch."""
    processor = HoldBackStream(read_lines, out)
    checkpoint = checkpoint or f"{out}/checkpoint"
    if not seeded(spark, f"{out}/stores/daily"):  # the last table that init writes
        processor.init(spark, stores)
    query = (listing_stream(spark, listing_folder).writeStream
             .foreachBatch(processor.process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def latest(spark: SparkSession, out: str, name: str, schema: T.StructType) -> DataFrame:
    """The newest snapshot of a store."""
    table = read_epochs(spark, f"{out}/stores/{name}", schema)
    newest = table.agg(F.max(EPOCH).alias(EPOCH))
    return table.join(newest, EPOCH, "left_semi").drop(EPOCH)


def ledger(spark: SparkSession, out: str) -> DataFrame:
    """Per listed file: arrival batch, status, processing batch and zone."""
    files = read_epochs(spark, f"{out}/files", FILES_SCHEMA).drop(EPOCH)
    done = read_epochs(spark, f"{out}/processed", PROCESSED_SCHEMA).drop(EPOCH)
    joined = files.join(done, "path", "left")
    zone = (F.when(F.col("processed_batch").isNotNull(), "archive")
            .when(F.col("status") == VALIDATED, "raw")
            .when(F.col("status") == "rejected", "rejected").otherwise("staging"))
    return joined.select("path", "batch_id", "status", zone.alias("zone"), "processed_batch")
