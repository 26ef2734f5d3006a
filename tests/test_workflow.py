"""Runs that build on each other, and backfilled days, against plain-Python models."""

import datetime as dt

import pandas as pd
import pytest

from orderlens import queries as q
from orderlens.contracts import LANDING_FILES_SCHEMA, LANDING_LINES_SCHEMA
from orderlens.plans import backfill, staged, workflow
from orderlens.plans.jobs import Stores
from orderlens.session import fresh_run_folder
from orderlens.sources.tables import read_category_store, read_daily_store, read_retail
from tests import batch_model as bm
from tests.compare import assert_same_rows, spark_rows
from tests.staging_model import Staging

DATASETS = ("products", "orders", "order_items")


def expected_runs(root):
    m = Staging(root)
    batch = {p: int(c["batch_id"]) for p, c in m.checked.items()}
    accepted = {p for p, c in m.checked.items() if c["status"] == "validated"}
    category = {(r.category, r.order_date) for r in pd.read_parquet(f"{root}/category_kpi_store.parquet").itertuples()}
    daily = {r.order_date for r in pd.read_parquet(f"{root}/daily_kpi_store.parquet").itertuples()}
    rows, archived = [], set()
    for b in sorted({int(x) for x in m.files.batch_id}):
        pending = {p for p in accepted - archived if batch[p] <= b}
        held = {d: [r for r in m.loaded(d) if r["source_file"] in pending] for d in DATASETS}
        missing = sorted(d for d in DATASETS if not held[d])
        counts = (0,) * 5
        if not missing:
            kpis = set(bm.served(bm.category_kpis(held["order_items"], held["orders"], held["products"])))
            facts = bm.fact_rows(held["order_items"], held["orders"], held["products"])
            days = {o["created_at"].date().isoformat() for _, o, _ in facts if o["created_at"] is not None}
            counts = (len(pending), len(kpis - category), len(kpis & category), len(days - daily), len(days & daily))
            category, daily, archived = category | kpis, daily | days, archived | pending
        rows.append((b, b in batch.values(), not missing, missing, *counts))
    return rows


def test_a_broken_run_leaves_the_state(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.01"
    tables = read_retail(spark, root)
    rows = (tables.products, tables.orders, tables.items)
    first = Stores(category=read_category_store(spark, root), daily=read_daily_store(spark, root))
    home = fresh_run_folder(spark, "test-workflow")
    with monkeypatch.context() as patched:
        patched.setattr(workflow, "_new_and_replaced", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            workflow.run_once(spark, home, first, *rows)
    assert workflow.current_state(spark, home, first).archive is None
    done = workflow.run_once(spark, home, first, *rows)
    assert_same_rows(spark_rows(done.stores.category), spark_rows(q.transform_kpis(spark, root)))
    again = workflow.run_once(spark, home, first, *rows)
    assert_same_rows(spark_rows(again.stores.category), spark_rows(done.stores.category))
    assert [r.transformed for r in workflow.past_runs(spark, home).orderBy("batch_id").collect()] == [True, False]


def merged(root, m, dataset, table, key):
    names = {"products": "products", "orders": "shop_orders", "order_items": "order_items"}
    modified = dict(zip(m.files.path, m.files.modified_at))
    last, loose = {}, []
    for r in m.loaded(dataset):
        place = (modified[r["source_file"]], r["source_file"], r["line_no"])
        if r[key] is None:
            loose.append(r)
        elif r[key] not in last or place > last[r[key]][0]:
            last[r[key]] = (place, r)
    loaded = [r.asDict() for r in table(names[dataset]).collect()]
    return [r for r in loaded if r[key] not in last] + [r for _, r in last.values()] + loose


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    m = Staging(root)
    rows = {d: merged(root, m, d, lambda name: spark.read.parquet(f"{root}/{name}.parquet"), "order_id" if d == "orders" else "id") for d in DATASETS}
    computed = bm.served(bm.category_kpis(rows["order_items"], rows["orders"], rows["products"]))
    days = {day for _, day in computed}
    store = [tuple(r) for r in pd.read_parquet(f"{root}/category_kpi_store.parquet").itertuples(index=False) if r.order_date not in days]
    assert_same_rows(spark_rows(q.backfill_kpis(spark, root)), store + [(*k, *v) for k, v in computed.items()], context="backfill")


def test_a_corrected_category_leaves_no_stale_row(spark, data_dir):
    """Made-up upload that moves the only product of a day to another category."""
    day = dt.datetime(2026, 5, 1, 9)
    path = "staging/products/fix.csv"
    header = "id,sku,cost,category,name,brand,retail_price,department"
    files = spark.createDataFrame([(path, 10, day, 1)], LANDING_FILES_SCHEMA)
    lines = spark.createDataFrame([(path, 1, header), (path, 2, "1,S,1.0,Denim,n,b,2.0,d")], LANDING_LINES_SCHEMA)
    tables = read_retail(spark, f"{data_dir}/sf0.001")
    make = spark.createDataFrame
    tables = type(tables)(products=make([(1, "S", 1.0, "Toys", "n", "b", 2.0, "d", "f")], tables.products.schema),
                          orders=make([(1, 7, "delivered", day, None, None, None, 1, "f")], tables.orders.schema),
                          items=make([(1, 1, 7, 1, None, day, None, None, None, 5.0, "f")], tables.items.schema))
    stores = Stores(category=make([("Toys", "2026-05-01", 5.0, 5.0, 0.0), ("Toys", "2026-04-30", 1.0, 1.0, 0.0)],
                                  read_category_store(spark, f"{data_dir}/sf0.001").schema),
                    daily=read_daily_store(spark, f"{data_dir}/sf0.001").limit(0))
    expected = [("Denim", "2026-05-01", 5.0, 5.0, 0.0), ("Toys", "2026-04-30", 1.0, 1.0, 0.0)]
    load = staged.load_staging(files, lines)
    for _ in range(2):  # The second run starts from the stores of the first.
        stores = backfill.run_backfill(spark, tables, load, files, stores, fresh_run_folder(spark, "test-backfill"))
        assert_same_rows(spark_rows(stores.category), expected)
        assert [r.total_revenue for r in stores.daily.collect()] == [5.0]


def test_entry_points_share_the_lasting_stores(spark, data_dir, monkeypatch, capsys):
    """The second pair of runs finds every file archived and keeps the KPIs of the first."""
    import json

    from orderlens import transform, validate

    root, home = f"{data_dir}/sf0.001", fresh_run_folder(spark, "test-workflow")
    monkeypatch.setenv("ORDERLENS_TABLES", root)
    monkeypatch.setenv("ORDERLENS_STORES", home)
    for module in (validate, transform):
        monkeypatch.setattr(module, "build_session", lambda: spark)
    printed = []
    for _ in range(2):
        validate.main()
        transform.main()
        printed += [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert [p["transformed"] for p in printed if "transformed" in p] == [True, False]
    stores = workflow.current_state(spark, home, None).stores
    assert_same_rows(spark_rows(stores.category), spark_rows(q.transform_kpis(spark, root)))
