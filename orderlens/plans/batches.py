"""Batch-by-batch processing of the staging area with hold-back.

Upload batches are taken in ascending ``batch_id``.  At each batch the
validated files of this and earlier batches not yet processed are pending; they
are processed together only when products, orders and order lines each have a
loaded row among them, otherwise they wait for a later batch.

The schedule depends only on one flag triple per batch, so it is computed from
a per-batch summary: loaded row counts are aggregated per (batch, dataset), the
summary (one small struct per upload batch, bounded by the number of trigger
runs, not by data volume) is folded in batch order with ``aggregate``, and the
resulting (arrival batch -> processing batch) table is joined back to files and
rows.  All KPI work then runs as ordinary joins and aggregations keyed by the
processing batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.contracts import DATASETS
from orderlens.operators import kpis, serving
from orderlens.operators.fact import order_lines, sales_fact
from orderlens.operators.validation import VALIDATED, batch_verdict, target_key
from orderlens.plans import audit
from orderlens.plans.staged import StagedLoad

BATCH = "processed_batch"

_FLAG = {d: f"has_{d}" for d in DATASETS}


def batch_flags(landing_files: DataFrame, counts: DataFrame) -> DataFrame:
    """Per batch id: whether its validated files load any row of each dataset."""
    batches = landing_files.select("batch_id").distinct()
    flags = counts.groupBy("batch_id").agg(
        *[F.bool_or((F.col("dataset") == d) & (F.col("loaded_rows") > 0)).alias(_FLAG[d])
          for d in DATASETS])
    joined = batches.join(flags, "batch_id", "left")
    return joined.select("batch_id", *[F.coalesce(F.col(_FLAG[d]), F.lit(False)).alias(_FLAG[d])
                                       for d in DATASETS])


def _fold_state(seen: dict[str, Column], pending: Column, out: Column, log: Column) -> Column:
    return F.struct(*[seen[d].alias(d) for d in DATASETS], pending.alias("pending"),
                    out.alias("out"), log.alias("log"))


def schedule_log(flags: DataFrame) -> DataFrame:
    """Fold the batches in order.  Returns one row per batch id with
    ``processed`` (whether pending files were processed at it) and, for each
    dataset, ``seen_<dataset>`` (whether the pending files hold its rows), plus
    the ``processed_batch`` of files arriving at it (null while pending)."""
    seq = flags.agg(F.sort_array(F.collect_list(
        F.struct("batch_id", *[_FLAG[d] for d in DATASETS]))).alias("b"))
    pair_type = "array<struct<batch_id:bigint,processed_batch:bigint>>"
    log_type = ("array<struct<batch_id:bigint,processed:boolean,"
                + ",".join(f"seen_{d}:boolean" for d in DATASETS) + ">>")
    init = _fold_state({d: F.lit(False) for d in DATASETS},
                       F.array().cast("array<bigint>"), F.array().cast(pair_type),
                       F.array().cast(log_type))

    def step(acc: Column, x: Column) -> Column:
        seen = {d: acc[d] | x[_FLAG[d]] for d in DATASETS}
        ready = seen[DATASETS[0]] & seen[DATASETS[1]] & seen[DATASETS[2]]
        pending = F.concat(acc["pending"], F.array(x["batch_id"]))
        done = F.transform(pending, lambda b: F.struct(b.alias("batch_id"),
                                                       x["batch_id"].alias("processed_batch")))
        entry = F.array(F.struct(x["batch_id"].alias("batch_id"), ready.alias("processed"),
                                 *[seen[d].alias(f"seen_{d}") for d in DATASETS]))
        log = F.concat(acc["log"], entry)
        return F.when(ready, _fold_state({d: F.lit(False) for d in DATASETS},
                                         F.array().cast("array<bigint>"),
                                         F.concat(acc["out"], done), log)) \
            .otherwise(_fold_state(seen, pending, acc["out"], log))

    state = seq.select(F.aggregate("b", init, step).alias("s"))
    log = state.select(F.explode("s.log").alias("x")).select("x.*")
    pairs = state.select(F.explode("s.out").alias("x")).select("x.*")
    return log.join(pairs, "batch_id", "left")


def schedule(log: DataFrame) -> DataFrame:
    """(batch_id, processed_batch): the batch in which files that arrived at
    batch_id are processed, null if they are still pending after the last."""
    return log.select("batch_id", BATCH)


def processed_ledger(checked: DataFrame, sched: DataFrame) -> DataFrame:
    """Per listed file: arrival batch, status, processing batch and zone."""
    joined = checked.select("path", "batch_id", "status").join(F.broadcast(sched), "batch_id", "left")
    processed = F.when(F.col("status") == VALIDATED, F.col(BATCH))
    zone = (F.when(processed.isNotNull(), "archive").when(F.col("status") == VALIDATED, "raw")
            .when(F.col("status") == "rejected", "rejected").otherwise("staging"))
    return joined.select("path", "batch_id", "status", zone.alias("zone"), processed.alias(BATCH))


def _with_batch(rows: DataFrame, sched: DataFrame) -> DataFrame:
    """Rows of processed files tagged with their processing batch.  The
    schedule has one row per upload batch, so broadcasting it is bounded."""
    return rows.join(F.broadcast(sched), "batch_id", "inner").where(F.col(BATCH).isNotNull())


def _latest(rows: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Per key, the values computed by the latest processing batch."""
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("v"))
    return latest.select(*key, *[F.col(f"v.{c}").alias(c) for c in values])


def batch_category_kpis(load: StagedLoad, sched: DataFrame) -> DataFrame:
    """Served category KPIs of each processing batch's files alone, latest batch
    winning per key."""
    items, orders, products = (_with_batch(df, sched) for df in (load.items, load.orders, load.products))
    lines = order_lines(items, orders, by=[BATCH])
    cat = kpis.category_kpis_from_lines(lines, products, by=[BATCH])
    served = cat.where(F.col("category").isNotNull() & F.col("order_date").isNotNull()).select(
        BATCH, "category", serving.date_text("order_date").alias("order_date"),
        "daily_revenue", "avg_order_value", F.col("return_rate").alias("avg_return_rate"))
    return _latest(served, ["category", "order_date"],
                   ["daily_revenue", "avg_order_value", "avg_return_rate"])


def batch_order_kpis(load: StagedLoad, sched: DataFrame) -> DataFrame:
    """Served daily order KPIs of each processing batch, latest batch winning."""
    items, orders, products = (_with_batch(df, sched) for df in (load.items, load.orders, load.products))
    fact = sales_fact(items, orders, products, by=[BATCH])
    daily = kpis.order_kpis_from_fact(fact, by=[BATCH]).where(F.col("order_date").isNotNull())
    served = daily.select(BATCH, serving.date_text("order_date").alias("order_date"),
                          *serving.SERVED_ORDER_COLUMNS[1:])
    return _latest(served, ["order_date", "summary"], list(serving.SERVED_ORDER_COLUMNS[2:]))


def stranded_items(load: StagedLoad, sched: DataFrame) -> DataFrame:
    """Processed staged lines whose order only arrived in a later processed batch."""
    lines = _with_batch(load.items, sched).where(F.col("order_id").isNotNull())
    held = _with_batch(load.orders, sched).select("order_id", BATCH).distinct()
    missing_now = lines.join(held, ["order_id", BATCH], "left_anti")
    later = held.select("order_id", F.col(BATCH).alias("order_batch"))
    joined = missing_now.join(later, "order_id", "inner").where(F.col("order_batch") > F.col(BATCH))
    return joined.groupBy("id", "order_id", "source_file", "line_no", BATCH).agg(
        F.min("order_batch").alias("order_batch")).select(
        "id", "order_id", "source_file", "line_no", F.col(BATCH).alias("line_batch"), "order_batch")


def batch_integrity(load: StagedLoad, sched: DataFrame) -> DataFrame:
    """Orphan line counts per processing batch, over the files processed in it
    (the raw zone as that batch's validation run sees it)."""
    items, orders, products = (_with_batch(df, sched) for df in (load.items, load.orders, load.products))
    by_order = items.join(orders.select("order_id", BATCH).distinct(), ["order_id", BATCH], "left_anti")
    by_product = items.join(products.select(F.col("id").alias("product_id"), BATCH).distinct(),
                            ["product_id", BATCH], "left_anti")
    parts = [rows.groupBy(BATCH).agg(F.count(F.lit(1)).alias("invalid_count"))
             .select(BATCH, F.lit("order_items").alias("dataset"), F.lit(ref).alias("reference"),
                     "invalid_count")
             for rows, ref in ((by_order, "orders"), (by_product, "products"))]
    return parts[0].unionByName(parts[1])


def audit_events(landing_files: DataFrame, load: StagedLoad, log: DataFrame) -> DataFrame:
    """Validation and transformation events of every batch in order."""
    sched = schedule(log)
    checked = load.checked.withColumn(
        "_target", target_key(F.col("status"), F.col("dataset"), F.col("file_name")))
    arrival = F.col("batch_id")
    validation = audit.file_events(checked, F.col("_target"), arrival)
    no_files = audit.no_files_events(batch_verdict(landing_files, load.checked))
    integrity = audit.integrity_events(batch_integrity(load, sched), F.col(BATCH))
    transformation = audit.transformation_events(log, processed_ledger(load.checked, sched))
    return audit.union_events([validation, no_files, integrity, transformation])
