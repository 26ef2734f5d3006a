"""The two jobs of the retail flow and their end-to-end composition.

``run_validation`` checks every staged file's header, routes it (validated
files to the raw zone, rejected ones aside, unreadable ones stay staged),
reports broken keys among the accepted rows and writes a verdict and audit
events.  ``run_transformation`` joins the loaded tables, computes both KPI
tables on the order basis, upserts them into the stores, records processed
files in a ledger and writes audit events.  ``run_end_to_end`` feeds the rows
accepted by validation straight into the transformation.

Outputs go to a new folder the caller names (existing tables there are never
replaced; a job fails rather than overwrite).  Stores are read from one
folder and the upserted stores written to another, so a store is never
overwritten while it is read.  Re-running a job on the same inputs into a new
folder writes the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.contracts import (CATEGORY_STORE_KEY, DAILY_STORE_KEY, ORDER_ITEMS, ORDERS,
                                 PRODUCTS)
from orderlens.operators import kpis, serving
from orderlens.operators.fact import fact_from_lines, order_lines
from orderlens.operators.integrity import integrity_report
from orderlens.operators.loading import quarantine_rows
from orderlens.operators.validation import REJECTED, VALIDATED, batch_verdict, target_key
from orderlens.plans import audit
from orderlens.plans.staged import StagedLoad, load_staging

REPORT_COLUMNS = ("path", "dataset", "status", "missing_columns", "extra_columns", "target")


@dataclass(frozen=True)
class Stores:
    """Current category and daily KPI stores."""

    category: DataFrame
    daily: DataFrame


def _write(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a new table; an existing path is an error, never replaced."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def rejected_zone(checked: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of the rejected files as uploaded, header included, with the file's target key."""
    target = target_key(F.col("status"), F.col("dataset"), F.col("file_name"))
    rejected = checked.where(F.col("status") == REJECTED).select("path", target.alias("target"))
    return lines.join(rejected, "path").select("path", "target", "line_no", "line")


def validation_report(load: StagedLoad) -> DataFrame:
    """Per listed file: dataset, status, missing and extra names, target key."""
    target = target_key(F.col("status"), F.col("dataset"), F.col("file_name"))
    return load.checked.select(*REPORT_COLUMNS[:-1], target.alias("target"))


def run_validation(spark: SparkSession, landing_files: DataFrame, landing_lines: DataFrame,
                   out: str, run_id: int = 0) -> DataFrame:
    """Validate the staging area and write the zones, report, verdict and events.

    Writes under ``out``: ``report`` (per file, with its target zone key),
    ``raw/dataset=<d>`` (the raw zone: typed rows of validated files, with
    source file and line), ``quarantine`` partitioned by reason
    (``reason=rejected_file`` holds the data lines of rejected files; ``reason=field_count`` holds lines of validated files with a
    wrong field count), ``rejected``
    (the rejected zone: every line of rejected files, header included), ``integrity`` (orphan counts),
    ``verdict`` (one JSON row) and ``events`` (JSON lines).  Staged objects
    themselves are never moved or deleted.  Returns the report read back from
    its table.
    """
    load = load_staging(landing_files, landing_lines, materialize=True)
    report = validation_report(load)
    _write(report, f"{out}/report")
    for name, rows in ((PRODUCTS, load.products), (ORDERS, load.orders), (ORDER_ITEMS, load.items)):
        _write(rows, f"{out}/raw/dataset={name}")
    raw = {d: spark.read.parquet(f"{out}/raw/dataset={d}") for d in (PRODUCTS, ORDERS, ORDER_ITEMS)}
    _write(quarantine_rows(load.checked, landing_lines), f"{out}/quarantine", ("reason",))
    _write(rejected_zone(load.checked, landing_lines), f"{out}/rejected")
    integrity = integrity_report(raw[ORDER_ITEMS], raw[ORDERS], raw[PRODUCTS])
    _write(integrity, f"{out}/integrity")
    verdict = load.checked.agg(
        (F.count(F.lit(1)) > 0).alias("validated"),
        F.bool_or(F.col("status") == VALIDATED).alias("has_valid_files"))
    verdict.select("validated", F.coalesce("has_valid_files", F.lit(False)).alias("has_valid_files")) \
        .coalesce(1).write.mode("errorifexists").json(f"{out}/verdict")
    batch = F.lit(run_id).cast("bigint")
    checked_with_target = load.checked.withColumn(
        "_target", target_key(F.col("status"), F.col("dataset"), F.col("file_name")))
    found = batch_verdict(spark.range(1).select(batch.alias("batch_id")), load.checked.withColumn("batch_id", batch))
    audit.write_events(audit.union_events([
        audit.file_events(checked_with_target, F.col("_target"), batch), audit.no_files_events(found),
        audit.integrity_events(spark.read.parquet(f"{out}/integrity"), batch)]), f"{out}/events")
    return spark.read.parquet(f"{out}/report")


def missing_datasets(products: DataFrame, orders: DataFrame, items: DataFrame) -> list[str]:
    """Names of the datasets without rows.  One small job reads at most one row
    of each dataset and returns the names present."""
    named = ((PRODUCTS, products), (ORDERS, orders), (ORDER_ITEMS, items))
    probes = [df.select(F.lit(name).alias("dataset")).limit(1) for name, df in named]
    present = probes[0].unionByName(probes[1]).unionByName(probes[2])
    found = {r.dataset for r in present.collect()}
    return [name for name, _ in named if name not in found]


def unprocessed(df: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Rows whose source file the ledger does not list as processed."""
    if ledger is None:
        return df
    return df.join(ledger.select(F.col("path").alias("source_file")), "source_file", "left_anti")


def write_kpis(spark: SparkSession, products: DataFrame, orders: DataFrame, items: DataFrame, out: str) -> Stores:
    """Both KPI tables of the given rows in served form, written as ``category_kpis`` and ``daily_kpis``.

    Both start from the lines joined to their orders, the largest join of the job.  It is
    written once to the shared output, as are the KPIs, which an upsert reads twice.
    """
    _write(order_lines(items, orders), f"{out}/order_lines")
    lines = spark.read.parquet(f"{out}/order_lines")
    _write(serving.served_category_kpis(kpis.category_kpis_from_lines(lines, products)), f"{out}/category_kpis")
    _write(serving.served_order_kpis(kpis.order_kpis_from_fact(fact_from_lines(lines, products))), f"{out}/daily_kpis")
    return Stores(category=spark.read.parquet(f"{out}/category_kpis"), daily=spark.read.parquet(f"{out}/daily_kpis"))


def write_stores(spark: SparkSession, stores: Stores, out: str) -> Stores:
    """The stores written as ``category_kpi_store`` and ``daily_kpi_store``."""
    _write(stores.category, f"{out}/category_kpi_store")
    _write(stores.daily, f"{out}/daily_kpi_store")
    return Stores(category=spark.read.parquet(f"{out}/category_kpi_store"), daily=spark.read.parquet(f"{out}/daily_kpi_store"))


def run_transformation(spark: SparkSession, products: DataFrame, orders: DataFrame,
                       items: DataFrame, stores: Stores, out: str,
                       ledger: DataFrame | None = None, run_id: int = 0,
                       accepted: DataFrame | None = None, absent: list[str] | None = None) -> Stores:
    """Compute both KPI tables and upsert them; returns the stores after the run.

    Rows of files the ``ledger`` lists are skipped, and the new ledger keeps its entries.
    ``accepted`` lists the input files (path) where some may have no rows, and ``absent``
    names the datasets without rows if the caller knows them.  When a dataset has no rows
    nothing is computed or written but a warning event naming the missing
    datasets, and the given stores are returned.  Otherwise writes
    ``category_kpi_store``, ``daily_kpi_store``, ``ledger`` (files processed so
    far) and ``events`` under ``out``, besides the tables they are made from.
    """
    products, orders, items = (unprocessed(df, ledger) for df in (products, orders, items))
    batch = F.lit(run_id).cast("bigint")
    one = spark.range(1)
    started = audit.events(one, stage=F.lit(audit.TRANSFORMATION), batch_id=batch,
                           level=F.lit("info"), message=F.lit("transformation started"))
    if absent is None:
        absent = missing_datasets(products, orders, items)
    if absent:
        warn = audit.events(one, stage=F.lit(audit.TRANSFORMATION), batch_id=batch,
                            level=F.lit("warning"), message=F.lit("datasets missing"),
                            missing_datasets=F.array(*[F.lit(d) for d in sorted(absent)]))
        audit.write_events(started.unionByName(warn), f"{out}/events")
        return stores
    computed = write_kpis(spark, products, orders, items, out)
    after = write_stores(spark, Stores(category=serving.upsert(stores.category, computed.category, CATEGORY_STORE_KEY),
                                       daily=serving.upsert(stores.daily, computed.daily, DAILY_STORE_KEY)), out)
    files = (products.select("source_file").unionByName(orders.select("source_file"))
             .unionByName(items.select("source_file")).select(F.col("source_file").alias("path")))
    if accepted is not None:
        files = files.unionByName(accepted.select("path"))
    _write(files.distinct().select("path", batch.alias("processed_batch")), f"{out}/processed")
    processed = spark.read.parquet(f"{out}/processed")
    earlier = processed.limit(0) if ledger is None else ledger.select("path", "processed_batch")
    _write(earlier.unionByName(processed), f"{out}/ledger")
    archived = audit.events(processed, stage=F.lit(audit.TRANSFORMATION), batch_id=batch,
                            level=F.lit("info"), message=F.lit("file archived"),
                            source=F.col("path"), target=F.concat(F.lit("archive/"), F.col("path")))
    audit.write_events(started.unionByName(archived), f"{out}/events")
    return after


def run_end_to_end(spark: SparkSession, landing_files: DataFrame, landing_lines: DataFrame,
                   stores: Stores, out: str, run_id: int = 0) -> Stores:
    """Validate the staging area, then transform the rows of accepted files."""
    report = run_validation(spark, landing_files, landing_lines, f"{out}/validation", run_id)
    raw = f"{out}/validation/raw"
    staged = {d: spark.read.parquet(f"{raw}/dataset={d}") for d in (PRODUCTS, ORDERS, ORDER_ITEMS)}
    return run_transformation(spark, staged[PRODUCTS], staged[ORDERS], staged[ORDER_ITEMS],
                              stores, f"{out}/transformation", run_id=run_id,
                              accepted=report.where(F.col("status") == VALIDATED))
