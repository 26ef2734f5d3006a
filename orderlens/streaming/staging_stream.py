"""Continuous validation, loading and an incrementally maintained sales fact.

Per micro-batch (epoch ``e``) the processor writes, under its output folder:

* ``routing/epoch=e``: dataset, status and target of each new listed file;
* ``quarantine/epoch=e``: lines that cannot load, with their reason;
* ``raw/<dataset>/epoch=e``: typed rows of the new validated files;
* ``fact/epoch=e``: the fact rows the epoch adds;
* ``partial/category/epoch=e`` and ``partial/hourly/epoch=e``: additive sums of
  those rows, which the category and hourly views add up.

The fact is kept exact with delta joins.  With L, O, P the rows loaded before
``e`` and dL, dO, dP those of ``e``, the new fact rows are
``dL x (O+dO) x (P+dP)  +  L x dO x (P+dP)  +  L x O x dP``, so lines whose
order or product arrives in a later batch are counted once it arrives, and
repeated keys multiply rows as in the batch fact.  Views with exact distinct
counts aggregate the maintained fact; the others sum the per-epoch partials.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.contracts import (CONTRACT_COLUMNS, COLUMN_TYPES, DATASETS, LANDING_FILES_SCHEMA,
                                 ORDER_ITEMS, ORDERS, PRODUCTS)
from orderlens.functions.money import money_sum
from orderlens.operators import kpis
from orderlens.operators.fact import SALES_FACT_COLUMNS, sales_fact
from orderlens.operators.loading import quarantine_rows
from orderlens.plans.jobs import validation_report
from orderlens.plans.staged import load_staging
from orderlens.sources.staging import lines_of_batches

EPOCH = "epoch"

ROUTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("dataset", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("missing_columns", T.ArrayType(T.StringType())),
    T.StructField("extra_columns", T.ArrayType(T.StringType())),
    T.StructField("target", T.StringType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
])

CATEGORY_PARTIAL_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()), T.StructField("order_date", T.DateType()),
    T.StructField("revenue", T.DoubleType()), T.StructField("priced", T.LongType()),
    T.StructField("rows", T.LongType()), T.StructField("returned", T.LongType()),
])

HOURLY_PARTIAL_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampNTZType()), T.StructField("revenue", T.DoubleType()),
])

FACT_SCHEMA = T.StructType([
    T.StructField("order_item_id", T.LongType()), T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("order_date", T.DateType()), T.StructField("sale_price", T.DoubleType()),
    T.StructField("category", T.StringType()), T.StructField("brand", T.StringType()),
])


def staged_schema(dataset: str) -> T.StructType:
    """Schema of the rows the loader produces for a dataset."""
    fields = [T.StructField(c, COLUMN_TYPES[dataset][c]) for c in CONTRACT_COLUMNS[dataset]]
    fields += [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
               T.StructField("batch_id", T.LongType())]
    return T.StructType(fields)


def listing_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """New staged objects as a stream, one listing file per trigger."""
    return (spark.readStream.schema(LANDING_FILES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(folder))


def epoch_path(base: str, epoch: int) -> str:
    return f"{base}/{EPOCH}={epoch}"


def write_epoch(df: DataFrame, base: str, epoch: int) -> None:
    """Write one epoch's partition of a stream's table.  When Spark replays an
    epoch after a failure, the partition is rewritten with the same rows; it
    only ever holds what this processor wrote for that epoch."""
    df.write.mode("overwrite").parquet(epoch_path(base, epoch))


def read_epochs(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """All epochs of a table, with the ``epoch`` column."""
    full = T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])
    return spark.read.schema(full).parquet(base)


def seeded(spark: SparkSession, base: str) -> bool:
    """Whether a table was already seeded by an earlier run of the stream."""
    try:
        spark.read.parquet(epoch_path(base, -1)).schema
        return True
    except AnalysisException:
        return False


def init_table(spark: SparkSession, base: str, schema: T.StructType) -> None:
    """Create the table with an empty seed partition so that it can be read
    before the first epoch."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(epoch_path(base, -1))


def delta_fact(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Fact rows that ``new`` rows add to the fact of ``old`` rows.

    Both map each dataset name to its rows.  With L, O, P the old rows and dL,
    dO, dP the new ones: dL x (O+dO) x (P+dP) + L x dO x (P+dP) + L x O x dP.
    Old lines can only gain fact rows through the new orders or products, so
    they are first narrowed to those keys (a semi join against the small delta)
    before the joins.
    """
    orders_all = old[ORDERS].unionByName(new[ORDERS])
    products_all = old[PRODUCTS].unionByName(new[PRODUCTS])
    new_order_ids = new[ORDERS].select("order_id")
    new_product_ids = new[PRODUCTS].select(F.col("id").alias("product_id"))
    old_by_order = old[ORDER_ITEMS].join(new_order_ids, "order_id", "left_semi")
    old_by_product = old[ORDER_ITEMS].join(new_product_ids, "product_id", "left_semi")
    return (sales_fact(new[ORDER_ITEMS], orders_all, products_all)
            .unionByName(sales_fact(old_by_order, new[ORDERS], products_all))
            .unionByName(sales_fact(old_by_product, old[ORDERS], new[PRODUCTS])))


class StagingStream:
    """``foreachBatch`` processor of new staged objects.

    ``read_lines`` is called for every batch: a DataFrame's file list is fixed when it is
    made, so one made at the start would miss the lines of later uploads.
    """

    def __init__(self, read_lines: Callable[[], DataFrame], out: str):
        self.read_lines = read_lines
        self.out = out

    def raw(self, dataset: str) -> str:
        return f"{self.out}/raw/{dataset}"

    def init(self, spark: SparkSession) -> None:
        for d in DATASETS:
            init_table(spark, self.raw(d), staged_schema(d))
        init_table(spark, f"{self.out}/fact", FACT_SCHEMA)
        init_table(spark, f"{self.out}/routing", ROUTING_SCHEMA)
        init_table(spark, f"{self.out}/partial/category", CATEGORY_PARTIAL_SCHEMA)
        init_table(spark, f"{self.out}/partial/hourly", HOURLY_PARTIAL_SCHEMA)
        init_table(spark, f"{self.out}/quarantine", QUARANTINE_SCHEMA)

    def process(self, files: DataFrame, epoch: int) -> None:
        spark = files.sparkSession
        lines = lines_of_batches(files, self.read_lines())
        load = load_staging(files, lines, materialize=True)
        write_epoch(validation_report(load), f"{self.out}/routing", epoch)
        write_epoch(quarantine_rows(load.checked, lines), f"{self.out}/quarantine", epoch)
        rows = {PRODUCTS: load.products, ORDERS: load.orders, ORDER_ITEMS: load.items}
        for d in DATASETS:
            write_epoch(rows[d], self.raw(d), epoch)
        new, old = {}, {}
        for d in DATASETS:
            table = read_epochs(spark, self.raw(d), staged_schema(d))
            new[d] = table.where(F.col(EPOCH) == epoch).drop(EPOCH)
            old[d] = table.where(F.col(EPOCH) < epoch).drop(EPOCH)
        delta = delta_fact(old, new)
        write_epoch(delta.select(*SALES_FACT_COLUMNS), f"{self.out}/fact", epoch)
        # Additive partials of the epoch's new fact rows: the category and
        # hourly views sum these small tables instead of re-reading the fact.
        added = read_epochs(spark, f"{self.out}/fact", FACT_SCHEMA).where(F.col(EPOCH) == epoch)
        returned = kpis.is_returned(F.col("status"))
        category = added.groupBy("category", "order_date").agg(
            money_sum("sale_price").alias("revenue"), F.count("sale_price").alias("priced"),
            F.count(F.lit(1)).alias("rows"), F.count_if(returned).alias("returned"))
        write_epoch(category, f"{self.out}/partial/category", epoch)
        write_epoch(kpis.hourly_revenue_from_fact(added), f"{self.out}/partial/hourly", epoch)


def run_staging_stream(spark: SparkSession, listing_folder: str, read_lines: Callable[[], DataFrame], out: str,
                       checkpoint: str | None = None, available_now: bool = True):
    """Start the stream; with ``available_now`` it processes what is listed and
    stops.  Progress is kept in ``checkpoint`` (default ``<out>/checkpoint``)."""
    processor = StagingStream(read_lines, out)
    if not seeded(spark, f"{out}/quarantine"):  # the last table that init writes
        processor.init(spark)
    writer = (listing_stream(spark, listing_folder).writeStream
              .foreachBatch(processor.process)
              .option("checkpointLocation", checkpoint or f"{out}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --- views over the stream's output ----------------------------------------

def streamed_routing(spark: SparkSession, out: str) -> DataFrame:
    """One row per file the stream has seen: dataset, status and target."""
    return read_epochs(spark, f"{out}/routing", ROUTING_SCHEMA).select(
        "path", "dataset", "status", "target")


def streamed_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_epochs(spark, f"{out}/quarantine", QUARANTINE_SCHEMA).drop(EPOCH)


def streamed_fact(spark: SparkSession, out: str) -> DataFrame:
    return read_epochs(spark, f"{out}/fact", FACT_SCHEMA).drop(EPOCH)


def streamed_category_kpis(spark: SparkSession, out: str) -> DataFrame:
    """Category KPIs summed from the per-epoch partials."""
    parts = read_epochs(spark, f"{out}/partial/category", CATEGORY_PARTIAL_SCHEMA)
    total = parts.groupBy("category", "order_date").agg(
        money_sum("revenue").alias("revenue"), F.sum("priced").alias("priced"),
        F.sum("rows").alias("rows"), F.sum("returned").alias("returned"))
    return total.select(
        "category", "order_date", F.col("revenue").alias("daily_revenue"),
        F.try_divide(F.col("revenue"), F.col("priced").cast("double")).alias("avg_order_value"),
        F.try_divide(F.col("returned").cast("double"), F.col("rows").cast("double"))
        .alias("return_rate"))


def streamed_order_kpis(spark: SparkSession, out: str) -> DataFrame:
    return kpis.order_kpis_from_fact(streamed_fact(spark, out))


def streamed_hourly_revenue(spark: SparkSession, out: str) -> DataFrame:
    """Hourly revenue summed from the per-epoch partials."""
    parts = read_epochs(spark, f"{out}/partial/hourly", HOURLY_PARTIAL_SCHEMA)
    return parts.groupBy("hour_start").agg(money_sum("revenue").alias("revenue"))


def streamed_orders_per_hour(spark: SparkSession, out: str) -> DataFrame:
    return kpis.orders_per_hour_from_fact(streamed_fact(spark, out))
