"""Ready-to-run reports over a folder of tables.

Each function takes a session and the folder holding the Parquet tables and
returns the report as a lazy DataFrame; nothing is collected.  The loaded
retail tables are ``products``, ``shop_orders`` and ``order_items``; the
staging area is ``landing_files`` and ``landing_lines``; the served stores are
``category_kpi_store`` and ``daily_kpi_store``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.contracts import CATEGORY_STORE_KEY, DAILY_STORE_KEY
from orderlens.operators import (approx, behaviour, customer_days, integrity, kpis, loading, multiline, repair,
                                 validation, versions)
from orderlens.operators.fact import items_with_orders as _pairs
from orderlens.operators.fact import sales_fact as _fact
from orderlens.plans import backfill, batches, jobs, staged, workflow
from orderlens.plans.jobs import Stores, run_end_to_end, run_transformation, run_validation
from orderlens.session import fresh_run_folder
from orderlens.sources import staging
from orderlens.sources.tables import (read_category_store, read_daily_store, read_landing_files,
                                      read_landing_lines, read_retail)


# --- sales fact and joins --------------------------------------------------

def items_with_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every loaded order line paired with every loaded order of its order id."""
    t = read_retail(spark, root)
    return _pairs(t.items, t.orders)


def sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """The order-basis sales fact."""
    t = read_retail(spark, root)
    return _fact(t.items, t.orders, t.products)


# --- KPIs ------------------------------------------------------------------

def category_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue, mean line price and return rate per category (order basis)."""
    t = read_retail(spark, root)
    return kpis.category_kpis(t.items, t.orders, t.products)


def category_kpis_item_basis(spark: SparkSession, root: str) -> DataFrame:
    """Category KPIs with date and status taken from each order line."""
    t = read_retail(spark, root)
    return kpis.category_kpis(t.items, t.orders, t.products, basis="item")


def order_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders, revenue, items, return rate and customers (order basis)."""
    t = read_retail(spark, root)
    return kpis.order_kpis(t.items, t.orders, t.products)


def order_kpis_item_basis(spark: SparkSession, root: str) -> DataFrame:
    """Daily order KPIs with date, status and customer taken from each line."""
    t = read_retail(spark, root)
    return kpis.order_kpis(t.items, t.orders, t.products, basis="item")


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = read_retail(spark, root)
    return kpis.category_revenue(t.items, t.orders, t.products)


def hourly_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = read_retail(spark, root)
    return kpis.hourly_revenue(t.items, t.orders, t.products)


def orders_per_hour(spark: SparkSession, root: str) -> DataFrame:
    t = read_retail(spark, root)
    return kpis.orders_per_hour(t.items, t.orders, t.products)


def top_brands(spark: SparkSession, root: str) -> DataFrame:
    t = read_retail(spark, root)
    return kpis.top_brands(t.items, t.orders, t.products)


def hourly_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = read_retail(spark, root)
    return kpis.hourly_kpis(t.items, t.orders, t.products)


def category_return_rates(spark: SparkSession, root: str) -> DataFrame:
    t = read_retail(spark, root)
    return kpis.category_return_rates(t.items, t.orders, t.products)


def top_brands_daily(spark: SparkSession, root: str) -> DataFrame:
    t = read_retail(spark, root)
    return kpis.top_brands_daily(t.items, t.orders, t.products)


def brand_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = read_retail(spark, root)
    return kpis.brand_category_revenue(t.items, t.orders, t.products)


def monthly_category_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = read_retail(spark, root)
    return kpis.monthly_category_kpis(t.items, t.orders, t.products)


def customer_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines, revenue, return rate and active span per customer."""
    t = read_retail(spark, root)
    return kpis.customer_kpis(t.items, t.orders, t.products)


def fulfilment_times(spark: SparkSession, root: str) -> DataFrame:
    """Daily shipping and delivery counts and mean lead times of loaded orders."""
    return kpis.fulfilment_times(read_retail(spark, root).orders)


def fulfilment_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Daily median and 95th percentile lead times to shipping and delivery, per status."""
    return kpis.fulfilment_percentiles(read_retail(spark, root).orders)


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return kpis.category_revenue_share(category_kpis(spark, root))


def category_daily_rank(spark: SparkSession, root: str) -> DataFrame:
    return kpis.category_daily_rank(category_kpis(spark, root))


def basis_divergence(spark: SparkSession, root: str) -> DataFrame:
    return kpis.basis_divergence(order_kpis(spark, root), order_kpis_item_basis(spark, root))


def approx_order_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = read_retail(spark, root)
    return approx.approx_order_kpis(t.items, t.orders, t.products)


def approx_orders_per_hour(spark: SparkSession, root: str) -> DataFrame:
    t = read_retail(spark, root)
    return approx.approx_orders_per_hour(t.items, t.orders, t.products)


def approx_top_brands(spark: SparkSession, root: str) -> DataFrame:
    t = read_retail(spark, root)
    return approx.approx_top_brands(t.items, t.orders, t.products)


# --- integrity and duplicates ----------------------------------------------

def orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    t = read_retail(spark, root)
    return integrity.orphan_orders(t.items, t.orders)


def orphan_products(spark: SparkSession, root: str) -> DataFrame:
    t = read_retail(spark, root)
    return integrity.orphan_products(t.items, t.products)


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    t = read_retail(spark, root)
    return integrity.integrity_report(t.items, t.orders, t.products)


def duplicate_order_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.duplicate_order_keys(read_retail(spark, root).orders)


def duplicate_product_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.duplicate_product_keys(read_retail(spark, root).products)


def duplicate_item_rows(spark: SparkSession, root: str) -> DataFrame:
    return integrity.duplicate_item_rows(read_retail(spark, root).items)


def item_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = read_retail(spark, root)
    return integrity.item_count_mismatch(t.orders, t.items)


def status_disagreement(spark: SparkSession, root: str) -> DataFrame:
    t = read_retail(spark, root)
    return integrity.status_disagreement(t.items, t.orders)


# --- served layout and upserts ---------------------------------------------


# --- staging area ----------------------------------------------------------

def _staging(spark: SparkSession, root: str):
    return read_landing_files(spark, root), read_landing_lines(spark, root)


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every listed staged CSV object with dataset, name, size, time and batch."""
    files, _ = _staging(spark, root)
    return staging.file_manifest(files)


def header_scan(spark: SparkSession, root: str) -> DataFrame:
    """Column names of every listed staged file."""
    files, lines = _staging(spark, root)
    return staging.header_scan(staging.file_manifest(files), lines)


def _checked(spark: SparkSession, root: str, materialize: bool = False):
    """Staging tables and the per-file check; ``materialize`` checkpoints the
    check for reports that use it more than once."""
    files, lines = _staging(spark, root)
    checked = staged.checked_table(files, lines) if materialize else validation.checked_files(files, lines)
    return files, lines, checked


def schema_check(spark: SparkSession, root: str) -> DataFrame:
    """validated / rejected / error per listed file, with missing and extra names."""
    _, _, checked = _checked(spark, root)
    return validation.schema_check(checked)


def file_routing(spark: SparkSession, root: str) -> DataFrame:
    """Target zone key per listed file and whether two files share it."""
    _, _, checked = _checked(spark, root)
    return validation.file_routing(checked)


def batch_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Per upload batch: files found, valid files, counts per status."""
    files, _, checked = _checked(spark, root)
    return validation.batch_verdict(files, checked)


def rejection_reasons(spark: SparkSession, root: str) -> DataFrame:
    """How many rejected files miss or add each column name."""
    _, _, checked = _checked(spark, root)
    return validation.rejection_reasons(checked)


def _scan(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    _, lines, checked = _checked(spark, root)
    return loading.csv_scan(checked, lines, dataset).drop("batch_id")


def csv_scan_products(spark: SparkSession, root: str) -> DataFrame:
    """Typed product rows of validated staged files, bound by header name."""
    return _scan(spark, root, "products")


def csv_scan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Typed order rows of validated staged files, bound by header name."""
    return _scan(spark, root, "orders")


def csv_scan_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Typed order-line rows of validated staged files, bound by header name."""
    return _scan(spark, root, "order_items")


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged data lines that cannot be loaded, with their reason."""
    _, lines, checked = _checked(spark, root)
    return loading.quarantine_rows(checked, lines)


def promote_and_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the loaded rows per dataset and the quarantined lines; per listed file: zone, loaded rows and quarantined lines."""
    files, lines = _staging(spark, root)
    load = staged.load_staging(files, lines, materialize=True)
    out = fresh_run_folder(spark, "promote_and_quarantine")
    for name, rows in (("products", load.products), ("orders", load.orders), ("order_items", load.items)):
        rows.write.parquet(f"{out}/raw/{name}")
    loading.quarantine_rows(load.checked, lines).write.parquet(f"{out}/quarantine")
    return loading.line_outcomes(load.checked, lines)


def rejected_zone(spark: SparkSession, root: str) -> DataFrame:
    """Write the rejected zone: every line of rejected files, header included, to be repaired and uploaded again."""
    _, lines, checked = _checked(spark, root)
    path = f"{fresh_run_folder(spark, 'rejected_zone')}/rejected"
    jobs.rejected_zone(checked, lines).write.parquet(path)
    return spark.read.parquet(path)


def repair_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Repair rejected files whose header only slips in case, spaces or surplus columns; the repaired rows.

    Writes the repaired files for a new upload, their lines that still cannot load, and the other rejected files."""
    _, lines, checked = _checked(spark, root, materialize=True)
    repairable = repair.repairable_files(checked).checkpoint(eager=True)
    out = fresh_run_folder(spark, "repair_rejected")
    repair.repaired_rows(repairable, lines).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    repair.repaired_lines(repairable, rows).write.parquet(f"{out}/repaired")
    loading.quarantine_rows(repairable, lines).write.parquet(f"{out}/quarantine")
    jobs.rejected_zone(checked.join(repairable, "path", "left_anti"), lines).write.parquet(f"{out}/rejected")
    return rows


def multiline_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of validated files whose quoted fields may hold line breaks; all other records go to quarantine."""
    _, lines, checked = _checked(spark, root)
    placed = multiline.record_lines(checked, lines).checkpoint(eager=True)
    multiline.unloadable_records(placed).write.parquet(f"{fresh_run_folder(spark, 'multiline_records')}/quarantine")
    return multiline.multiline_records(placed)


def unparsed_fields(spark: SparkSession, root: str) -> DataFrame:
    """Per validated file and typed column: fields that could not be parsed."""
    _, lines, checked = _checked(spark, root, materialize=True)
    texts = loading.loadable_texts(checked, lines).checkpoint(eager=True)
    return loading.unparsed_fields(checked, lines, texts)


def repeated_staged_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines a staged file holds more than once."""
    _, lines, checked = _checked(spark, root)
    return loading.repeated_staged_lines(checked, lines)


def dataset_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and dataset: accepted files and rows, and whether it is missing."""
    files, lines, checked = _checked(spark, root, materialize=True)
    return loading.dataset_completeness(files, loading.loaded_counts(checked, lines))


def _load(spark: SparkSession, root: str):
    files, lines = _staging(spark, root)
    return staged.load_staging(files, lines, materialize=True)


def staged_category_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Category KPIs of the accepted staged files alone."""
    return staged.staged_category_kpis(_load(spark, root))


def staged_order_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily order KPIs of the accepted staged files alone."""
    return staged.staged_order_kpis(_load(spark, root))


def staged_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Broken foreign keys among accepted staged order lines."""
    return staged.staged_integrity_report(_load(spark, root))


# --- late rows, prices, baskets and cohorts ---------------------------------

def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Orders and lines whose file is of a later month than their creation."""
    t = read_retail(spark, root)
    return behaviour.late_rows({"orders": t.orders, "order_items": t.items})


def price_vs_retail(spark: SparkSession, root: str) -> DataFrame:
    """Sale against retail price per product and day; lines sold above retail go to a table."""
    t = read_retail(spark, root)
    priced = behaviour.priced_lines(t.items, t.orders, t.products)
    above = priced.where("sale_price > retail_price")
    above.write.parquet(f"{fresh_run_folder(spark, 'price_vs_retail')}/above_retail")
    return behaviour.price_vs_retail(priced)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products held by the same order, with the orders of each."""
    t = read_retail(spark, root)
    return behaviour.bought_together(t.items, t.orders, t.products)


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Returning customers and their spending by month of first order."""
    return behaviour.customer_cohorts(sales_fact(spark, root))


def active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers of the last 7, 30 and 90 days, from a table of one summary per day."""
    path = f"{fresh_run_folder(spark, 'active_customers')}/customer_days"
    customer_days.customer_days(sales_fact(spark, root)).write.parquet(path)
    return customer_days.active_customers(spark.read.parquet(path))


# --- re-exported rows --------------------------------------------------------

def consolidate_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the current version of every loaded row; per day, how far re-exported rows inflate the KPIs."""
    t = read_retail(spark, root)
    return versions.history_effect(t, versions.write_current(spark, t, fresh_run_folder(spark, "consolidate_history")))


def net_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category and day after cancellations and refunds, each re-exported sale counted once."""
    t = read_retail(spark, root)
    return versions.net_revenue(versions.write_current(spark, t, fresh_run_folder(spark, "net_revenue")))


# --- batch-by-batch processing ---------------------------------------------

def _batches(spark: SparkSession, root: str):
    files, lines = _staging(spark, root)
    load = staged.load_staging(files, lines, materialize=True)
    log = batches.schedule_log(batches.batch_flags(files, load.loaded_counts()))
    return load, batches.schedule(log).checkpoint(eager=True)


def processed_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per listed file: arrival batch, status, processing batch and zone.

    Needs only loaded row counts per file, not the typed rows."""
    files, lines, checked = _checked(spark, root, materialize=True)
    log = batches.schedule_log(batches.batch_flags(files, loading.loaded_counts(checked, lines)))
    return batches.processed_ledger(checked, batches.schedule(log))


def stranded_items(spark: SparkSession, root: str) -> DataFrame:
    """Staged lines whose order only arrived in a later processed batch."""
    load, sched = _batches(spark, root)
    return batches.stranded_items(load, sched)


def audit_events(spark: SparkSession, root: str) -> DataFrame:
    """All validation and transformation events over the staged batches."""
    files, lines = _staging(spark, root)
    load = staged.load_staging(files, lines, materialize=True)
    log = batches.schedule_log(batches.batch_flags(files, load.loaded_counts())).checkpoint(eager=True)
    return batches.audit_events(files, load, log)


# --- jobs ------------------------------------------------------------------

def _stores(spark: SparkSession, root: str):
    return Stores(category=read_category_store(spark, root), daily=read_daily_store(spark, root))


def validate_staging(spark: SparkSession, root: str) -> DataFrame:
    """Run the validation job over the staging area; the per-file report."""
    files, lines = _staging(spark, root)
    return run_validation(spark, files, lines, fresh_run_folder(spark, "validate_staging"))


def transform_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Run the transformation job on the loaded tables; the category store after it."""
    t = read_retail(spark, root)
    stores = run_transformation(spark, t.products, t.orders, t.items, _stores(spark, root),
                                fresh_run_folder(spark, "transform_kpis"))
    return stores.category


def validated_kpis(spark: SparkSession, root: str) -> DataFrame:
    """From staged CSV lines to the category store, using accepted files only."""
    files, lines = _staging(spark, root)
    stores = run_end_to_end(spark, files, lines, _stores(spark, root),
                            fresh_run_folder(spark, "validated_kpis"))
    return stores.category


def workflow_runs(spark: SparkSession, root: str) -> DataFrame:
    """One validation and transformation run per upload batch, each starting from what earlier runs left."""
    return workflow.run_batches(spark, fresh_run_folder(spark, "workflow"), *_staging(spark, root), _stores(spark, root))


def backfill_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The category store after all history and the accepted uploads were computed together."""
    files, lines = _staging(spark, root)
    load = staged.load_staging(files, lines, materialize=True)
    out = fresh_run_folder(spark, "backfill")
    return backfill.run_backfill(spark, read_retail(spark, root), load, files, _stores(spark, root), out).category
