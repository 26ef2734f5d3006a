"""Batch schedule, ledger, stranded lines and staged KPIs against plain-Python models."""

import pandas as pd
import pytest

from orderlens import queries as q
from tests import batch_model as bm
from tests.compare import assert_same_rows, spark_rows
from tests.staging_model import Staging

FOLDERS = ["sf0.01", "odd", "sf0.001", "sf0.1"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir):
    root = f"{data_dir}/{request.param}"
    m = Staging(root)
    return root, m, bm.schedule(m)


def test_processed_ledger(spark, case):
    root, m, sched = case
    pb = bm.processed_batch_of_file(m, sched)
    zones = {"rejected": "rejected", "error": "staging"}
    exp = []
    for p, c in m.checked.items():
        zone = ("archive" if pb[p] is not None else "raw") if c["status"] == "validated" \
            else zones[c["status"]]
        exp.append((p, c["batch_id"], c["status"], zone, pb[p]))
    assert_same_rows(spark_rows(q.processed_ledger(spark, root)), exp, context="ledger")


def test_stranded_items(spark, case):
    root, m, sched = case
    pb = bm.processed_batch_of_file(m, sched)
    order_batches = {}
    for o in m.loaded("orders"):
        b = pb[o["source_file"]]
        if b is not None and o["order_id"] is not None:
            order_batches.setdefault(o["order_id"], set()).add(b)
    exp = []
    for i in m.loaded("order_items"):
        b = pb[i["source_file"]]
        if b is None or i["order_id"] is None:
            continue
        bs = order_batches.get(i["order_id"], set())
        later = [x for x in bs if x > b]
        if b not in bs and later:
            exp.append((i["id"], i["order_id"], i["source_file"], i["line_no"], b, min(later)))
    assert_same_rows(spark_rows(q.stranded_items(spark, root)), exp, context="stranded")


def _by_batch(m, pb, dataset):
    out = {}
    for r in m.loaded(dataset):
        b = pb[r["source_file"]]
        if b is not None:
            out.setdefault(b, []).append(r)
    return out


def test_staged_category_kpis(spark, case):
    root, m, _ = case
    cat = bm.category_kpis(m.loaded("order_items"), m.loaded("orders"), m.loaded("products"))
    exp = [(c, d, *v) for (c, d), v in cat.items()]
    assert_same_rows(spark_rows(q.staged_category_kpis(spark, root)), exp, context="staged")


def test_validated_kpis(spark, case):
    root, m, _ = case
    items, orders, products = m.loaded("order_items"), m.loaded("orders"), m.loaded("products")
    store = list(pd.read_parquet(f"{root}/category_kpi_store.parquet").itertuples(index=False))
    if items and orders and products:
        exp = bm.upsert(store, bm.served(bm.category_kpis(items, orders, products)))
    else:
        exp = [tuple(r) for r in store]
    assert_same_rows(spark_rows(q.validated_kpis(spark, root)), exp, context="validated_kpis")


def test_staged_integrity_report(spark, case):
    root, m, _ = case
    items, orders, products = m.loaded("order_items"), m.loaded("orders"), m.loaded("products")
    exp = []
    if items and orders and products:
        oid = {o["order_id"] for o in orders if o["order_id"] is not None}
        pid = {p["id"] for p in products if p["id"] is not None}
        n_o = sum(1 for i in items if i["order_id"] is None or i["order_id"] not in oid)
        n_p = sum(1 for i in items if i["product_id"] is None or i["product_id"] not in pid)
        exp = [r for r in (("order_items", "orders", n_o), ("order_items", "products", n_p)) if r[2] > 0]
    assert_same_rows(spark_rows(q.staged_integrity_report(spark, root)), exp, context="staged_integrity")


def test_audit_events(spark, case):
    root, m, sched = case
    pb = bm.processed_batch_of_file(m, sched)
    exp = []

    def event(*start, **fields):
        names = ("missing_columns", "extra_columns", "error", "reference", "invalid_count", "message", "source", "target", "missing_datasets")
        exp.append((*start, *(fields.get(n) for n in names)))

    for p, c in m.checked.items():
        b, status = int(c["batch_id"]), c["status"]
        event("validation", b, "info" if status == "validated" else "error", c["dataset"], p, status, missing_columns=c["missing"],
              extra_columns=c["extra"], error="no header line" if status == "error" else None)
        if status != "error":
            zone = "raw" if status == "validated" else "rejected"
            event("validation", b, "info", None, None, None, message="file moved", source=p, target=f"{zone}/{c['dataset']}/{c['file_name']}")
    items, orders, products = (_by_batch(m, pb, d) for d in ("order_items", "orders", "products"))
    pending = set()
    for b in sorted({int(x) for x in m.files.batch_id}):
        listed = {c["dataset"] for c in m.checked.values() if c["batch_id"] == b}
        for d in set(bm.DATASETS) - listed:
            event("validation", b, "info", d, None, "no_files_found")
        if not listed:
            event("validation", b, "info", None, None, None, message="no files staged")
        for reference, key, ids in (("orders", "order_id", {o["order_id"] for o in orders.get(b, [])}),
                                    ("products", "product_id", {x["id"] for x in products.get(b, [])})):
            invalid = sum(i[key] is None or i[key] not in ids for i in items.get(b, []))
            if invalid:
                event("validation", b, "error", "order_items", None, "invalid_references", reference=reference, invalid_count=invalid)
        event("transformation", b, "info", None, None, None, message="transformation started")
        pending |= {d for d in bm.DATASETS for r in m.loaded(d) if m.checked[r["source_file"]]["batch_id"] == b}
        if sched[b] == b:
            pending = set()
        else:
            event("transformation", b, "warning", None, None, None, message="datasets missing, files stay pending",
                  missing_datasets=sorted(set(bm.DATASETS) - pending))
    for p, b in pb.items():
        if b is not None:
            event("transformation", b, "info", None, None, None, message="file archived", source=p, target=f"archive/{p}")
    assert_same_rows(spark_rows(q.audit_events(spark, root)), exp, context="audit events")
