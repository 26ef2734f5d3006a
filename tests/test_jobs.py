"""The validation and transformation jobs on made-up inputs."""

import datetime as dt
import os

import pytest

from orderlens.contracts import LANDING_FILES_SCHEMA, LANDING_LINES_SCHEMA, loaded_schema
from orderlens.plans.jobs import Stores, run_transformation, run_validation
from orderlens.session import fresh_run_folder
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def tables(spark):
    ts = dt.datetime(2025, 3, 1, 9, 15)
    products = spark.createDataFrame([(1, "S1", 1.0, "Books", "Atlas", "Acme", 10.0, "Media", "p.csv")],
                                     loaded_schema("products"))
    orders = spark.createDataFrame([(100, 7, "returned", ts, None, None, None, 1, "o.csv")],
                                   loaded_schema("orders"))
    items = spark.createDataFrame([(1, 100, 7, 1, "returned", ts, None, None, None, 10.0, "i.csv")],
                                  loaded_schema("order_items"))
    stores = Stores(
        category=spark.createDataFrame([("Toys", "2025-02-01", 3.0, 3.0, 0.0)],
                                       "category string, order_date string, daily_revenue double, "
                                       "avg_order_value double, avg_return_rate double"),
        daily=spark.createDataFrame([("2025-02-01", "daily_summary", 1, 3.0, 1, 0.0, 1)],
                                    "order_date string, summary string, total_orders bigint, "
                                    "total_revenue double, total_items_sold bigint, "
                                    "return_rate double, unique_customers bigint"))
    return products, orders, items, stores


def test_transformation_upserts_and_a_rerun_changes_nothing(spark, tables):
    products, orders, items, stores = tables
    out = fresh_run_folder(spark, "test-transform")
    after = run_transformation(spark, products, orders, items, stores, out, run_id=1)
    expected = [("Toys", "2025-02-01", 3.0, 3.0, 0.0), ("Books", "2025-03-01", 10.0, 10.0, 1.0)]
    assert_same_rows(spark_rows(after.category), expected)
    assert_same_rows(spark_rows(after.daily),
                     [("2025-02-01", "daily_summary", 1, 3.0, 1, 0.0, 1),
                      ("2025-03-01", "daily_summary", 1, 10.0, 1, 1.0, 1)])
    ledger = spark.read.parquet(f"{out}/ledger")
    assert {r.path for r in ledger.collect()} == {"p.csv", "o.csv", "i.csv"}

    # With every input file in the ledger, the rerun finds no rows and writes no store.
    again_out = fresh_run_folder(spark, "test-transform")
    again = run_transformation(spark, products, orders, items, after, again_out, ledger=ledger,
                               run_id=2)
    assert_same_rows(spark_rows(again.category), expected)
    assert not os.path.exists(f"{again_out}/category_kpi_store".replace("file:", ""))
    warn = spark.read.json(f"{again_out}/events").where("level = 'warning'").first()
    assert sorted(warn.missing_datasets) == ["order_items", "orders", "products"]


def test_transformation_stops_when_a_dataset_is_empty(spark, tables):
    products, orders, items, stores = tables
    out = fresh_run_folder(spark, "test-transform")
    after = run_transformation(spark, products.limit(0), orders, items, stores, out)
    assert_same_rows(spark_rows(after.category), spark_rows(stores.category))
    warn = spark.read.json(f"{out}/events").where("level = 'warning'").first()
    assert warn.missing_datasets == ["products"]


def test_validation_writes_zones_verdict_and_events(spark):
    t0 = dt.datetime(2026, 1, 1)
    header = "id,sku,cost,category,name,brand,retail_price,department"
    # Made-up staged files: one good, one rejected, one empty.
    files = {"staging/products/good.csv": [header, "1,S,1.0,Books,Atlas,Acme,2.0,Media", "2,S"],
             "staging/products/bad.csv": ["id,sku", "1,S"],
             "staging/products/empty.csv": []}
    fdf = spark.createDataFrame([(p, 10, t0, 1) for p in files], LANDING_FILES_SCHEMA)
    ldf = spark.createDataFrame([(p, i + 1, x) for p, ls in files.items() for i, x in enumerate(ls)],
                                LANDING_LINES_SCHEMA)
    out = fresh_run_folder(spark, "test-validate")
    report = {r.path: (r.status, r.target) for r in run_validation(spark, fdf, ldf, out).collect()}
    assert report == {"staging/products/good.csv": ("validated", "raw/products/good.csv"),
                      "staging/products/bad.csv": ("rejected", "rejected/products/bad.csv"),
                      "staging/products/empty.csv": ("error", None)}
    verdict = spark.read.json(f"{out}/verdict").first()
    assert verdict.validated and verdict.has_valid_files
    assert spark.read.parquet(f"{out}/raw/dataset=products").count() == 1
    quarantine = {(r.path, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert quarantine == {("staging/products/good.csv", "field_count"),
                          ("staging/products/bad.csv", "rejected_file")}
    statuses = {(r.dataset, r.status) for r in spark.read.json(f"{out}/events").collect() if r.status}
    assert statuses == {*(("products", s) for s in ("validated", "rejected", "error")),
                        ("orders", "no_files_found"), ("order_items", "no_files_found")}
