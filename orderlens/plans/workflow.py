"""The scheduled workflow over stores that last from run to run.

A home folder keeps one row per run in ``runs`` and the tables of every run that
computed KPIs in a folder of its own.  The row is appended last and names that folder, so
it is what makes a run count: a run that breaks off leaves the stores and the archive as
they were, and the next one starts from the same files.  Only one run may write at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.contracts import CATEGORY_STORE_KEY, DAILY_STORE_KEY, ORDER_ITEMS, ORDERS, PRODUCTS
from orderlens.operators.validation import VALIDATED, batch_verdict
from orderlens.plans.jobs import Stores, missing_datasets, run_transformation, unprocessed
from orderlens.plans.staged import load_staging

RUN_COLUMNS = ("batch_id", "validated", "transformed", "missing_datasets", "processed_files", "category_rows_new",
               "category_rows_replaced", "day_rows_new", "day_rows_replaced")
RUN_SCHEMA = ("batch_id long, validated boolean, transformed boolean, missing_datasets array<string>, processed_files long, "
              "category_rows_new long, category_rows_replaced long, day_rows_new long, day_rows_replaced long, folder string")


@dataclass(frozen=True)
class State:
    """What runs left: the stores, the archived files (null before the first), the last run's
    batch, and whether that run computed KPIs."""

    stores: Stores
    archive: DataFrame | None
    last_run: int | None
    transformed: bool = False


def past_runs(spark: SparkSession, home: str) -> DataFrame:
    """One row per run so far; empty for a new home."""
    try:
        return spark.read.schema(RUN_SCHEMA).parquet(f"{home}/runs")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RUN_SCHEMA)


def _last_run(spark: SparkSession, home: str) -> tuple[int | None, str | None]:
    """The last run's batch and the folder of the last run that computed KPIs."""
    computed = F.when(F.col("folder").isNotNull(), F.col("batch_id"))
    return tuple(past_runs(spark, home).agg(F.max("batch_id"), F.max_by("folder", computed)).first())


def archived_files(spark: SparkSession, home: str) -> DataFrame | None:
    """(path, processed_batch) of every file that some run processed; null before the first."""
    _, folder = _last_run(spark, home)
    return None if folder is None else spark.read.parquet(f"{folder}/ledger")


def current_state(spark: SparkSession, home: str, first: Stores) -> State:
    """The stores and archive after the last run; ``first`` are the stores of a new home."""
    last_run, folder = _last_run(spark, home)
    if folder is None:
        return State(first, None, last_run)
    stores = Stores(category=spark.read.parquet(f"{folder}/category_kpi_store"), daily=spark.read.parquet(f"{folder}/daily_kpi_store"))
    return State(stores, spark.read.parquet(f"{folder}/ledger"), last_run)


def _new_and_replaced(computed: DataFrame, store: DataFrame, key: tuple[str, ...]) -> tuple[int, int]:
    held = store.select(*key, F.lit(True).alias("held")).distinct()
    return tuple(computed.join(held, list(key), "left").agg(F.count_if(F.col("held").isNull()), F.count_if("held")).first())


def run_once(spark: SparkSession, home: str, first: Stores, products: DataFrame, orders: DataFrame, items: DataFrame,
             batch_id: int | None = None, validated: bool = True, accepted: DataFrame | None = None) -> State:
    """One transformation run over the rows whose files no earlier run archived; returns the state after it.

    ``batch_id`` numbers the run (by default one more than the last).  ``validated`` is the
    verdict of the validation run before it and ``accepted`` lists accepted files (path),
    also those without rows.  If a dataset has no pending row, nothing is computed and the files wait.
    """
    state = current_state(spark, home, first)
    batch_id = (state.last_run or 0) + 1 if batch_id is None else batch_id
    products, orders, items = (unprocessed(df, state.archive) for df in (products, orders, items))
    if accepted is not None and state.archive is not None:
        accepted = accepted.join(state.archive, "path", "left_anti")
    absent = sorted(missing_datasets(products, orders, items))
    folder = f"{home}/run-{batch_id}-{uuid.uuid4().hex}"
    after = run_transformation(spark, products, orders, items, state.stores, folder, ledger=state.archive, run_id=batch_id,
                               accepted=accepted, absent=absent)
    row = (batch_id, validated, False, absent, 0, 0, 0, 0, 0, None)
    if not absent:
        row = (batch_id, validated, True, absent, spark.read.parquet(f"{folder}/processed").count(),
               *_new_and_replaced(spark.read.parquet(f"{folder}/category_kpis"), state.stores.category, CATEGORY_STORE_KEY),
               *_new_and_replaced(spark.read.parquet(f"{folder}/daily_kpis"), state.stores.daily, DAILY_STORE_KEY), folder)
    spark.createDataFrame([row], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{home}/runs")
    return State(after, state.archive if absent else spark.read.parquet(f"{folder}/ledger"), batch_id, not absent)


def run_batches(spark: SparkSession, home: str, landing_files: DataFrame, landing_lines: DataFrame, first: Stores) -> DataFrame:
    """One run per upload batch after the last one that ran, in order; returns all runs of the home.

    Without new batches nothing is read or written but the list of runs.  Staged rows are
    loaded once and written by upload batch, so a run reads only the batches that wait.
    """
    state = current_state(spark, home, first)
    new = landing_files if state.last_run is None else landing_files.where(F.col("batch_id") > state.last_run)
    batches = [r.batch_id for r in new.select("batch_id").distinct().orderBy("batch_id").collect()]
    if batches:
        load = load_staging(landing_files, landing_lines, materialize=True)
        verdicts = {r.batch_id: r.validated for r in batch_verdict(new, load.checked).collect()}
        staged = f"{home}/staged-{uuid.uuid4().hex}"
        rows = {}
        for name, table in ((PRODUCTS, load.products), (ORDERS, load.orders), (ORDER_ITEMS, load.items)):
            table.write.partitionBy("batch_id").parquet(f"{staged}/{name}")
            rows[name] = spark.read.schema(table.schema).parquet(f"{staged}/{name}")
        archived = None if state.archive is None else state.archive.agg(F.max("processed_batch")).first()[0]
        for batch in batches:
            waiting = (F.col("batch_id") <= batch) & (F.lit(True) if archived is None else F.col("batch_id") > archived)
            done = run_once(spark, home, first, *(rows[name].where(waiting) for name in (PRODUCTS, ORDERS, ORDER_ITEMS)), batch_id=batch,
                     validated=verdicts[batch], accepted=load.checked.where(waiting & (F.col("status") == VALIDATED)))
            archived = batch if done.transformed else archived
    return past_runs(spark, home).select(*RUN_COLUMNS)
