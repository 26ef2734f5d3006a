"""Header contract cases on a made-up staging area, and the batch schedule fold."""

import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st

from orderlens.contracts import LANDING_FILES_SCHEMA, LANDING_LINES_SCHEMA
from orderlens.operators import loading, validation
from orderlens.plans import batches
from orderlens.plans.staged import load_staging

HEADER = "id,sku,cost,category,name,brand,retail_price,department"
ROW = '1,SKU-1,4.00,Books,"Verse, collected",Acme,10.00,Media'
BOM = "﻿"

# Made-up staged files: (path, lines) for each header case.
CASES = {
    "staging/products/exact.csv": [HEADER, ROW],
    "staging/products/reversed.csv": [",".join(reversed(HEADER.split(","))),
                                      "Media,10.00,Acme,Atlas,Books,4.00,SKU-1,1"],
    "staging/products/bom.csv": [BOM + HEADER, ROW],
    "staging/products/crlf.csv": [HEADER + "\r", ROW + "\r"],
    "staging/products/quoted.csv": [",".join(f'"{c}"' for c in HEADER.split(",")), ROW],
    "staging/products/blank_first.csv": ["", HEADER, ROW],
    "staging/products/header_only.csv": [HEADER],
    "staging/products/deep/nested/n.csv": [HEADER, ROW],
    "staging/products/ragged.csv": [HEADER, ROW, "2,SKU-2,1.00,Toys", ROW + ",extra"],
    "staging/products/no_brand.csv": ["id,sku,cost,category,name,retail_price,department"],
    "staging/products/colour.csv": [HEADER + ",colour"],
    "staging/products/upper.csv": [HEADER.replace("id,", "ID,", 1)],
    "staging/products/space.csv": [HEADER.replace(",sku", ", sku")],
    "staging/products/twice.csv": [HEADER + ",id"],
    "staging/products/trailing.csv": [HEADER + ","],
    "staging/products/zero.csv": [],
    "staging/products/blank_only.csv": ["", "\r"],
    "staging/products/p.CSV": [HEADER],
    "staging/products/p.txt": [HEADER],
}

EXPECTED = {
    "exact": ("validated", [], []), "reversed": ("validated", [], []),
    "bom": ("validated", [], []), "crlf": ("validated", [], []),
    "quoted": ("validated", [], []), "blank_first": ("validated", [], []),
    "header_only": ("validated", [], []), "n": ("validated", [], []),
    "ragged": ("validated", [], []),
    "no_brand": ("rejected", ["brand"], []), "colour": ("rejected", [], ["colour"]),
    "upper": ("rejected", ["id"], ["ID"]), "space": ("rejected", ["sku"], [" sku"]),
    "twice": ("rejected", [], ["id"]), "trailing": ("rejected", [], [""]),
    "zero": ("error", None, None), "blank_only": ("error", None, None),
}


@pytest.fixture(scope="module")
def staged(spark):
    t0 = dt.datetime(2026, 1, 1)
    files = spark.createDataFrame(
        [(p, sum(len(x) + 1 for x in lines), t0, 1) for p, lines in CASES.items()],
        LANDING_FILES_SCHEMA)
    lines = spark.createDataFrame(
        [(p, i + 1, x) for p, ls in CASES.items() for i, x in enumerate(ls)], LANDING_LINES_SCHEMA)
    return files, lines, validation.checked_files(files, lines)


def _name(path):
    return path.rsplit("/", 1)[1].rsplit(".", 1)[0]


def test_statuses(staged):
    _, _, checked = staged
    got = {_name(r.path): (r.status, r.missing_columns, r.extra_columns)
           for r in validation.schema_check(checked).collect()}
    assert got == EXPECTED


def test_reordered_file_loads_by_name(staged):
    files, lines, checked = staged
    rows = {r.source_file.rsplit("/", 1)[1]: r
            for r in loading.csv_scan(checked, lines, "products").collect()}
    assert rows["reversed.csv"].sku == "SKU-1" and rows["reversed.csv"].retail_price == 10.0
    assert rows["exact.csv"].name == "Verse, collected"
    assert rows["crlf.csv"].department == "Media"
    assert "header_only.csv" not in rows


def test_ragged_lines_are_quarantined(staged):
    _, lines, checked = staged
    q = {(r.path.rsplit("/", 1)[1], r.line_no): r.reason
         for r in loading.quarantine_rows(checked, lines).collect()}
    assert q[("ragged.csv", 3)] == "field_count" and q[("ragged.csv", 4)] == "field_count"
    assert ("ragged.csv", 2) not in q
    assert all(reason == "rejected_file" for (f, _), reason in q.items() if f != "ragged.csv")


def test_routing_and_collisions(spark):
    t0 = dt.datetime(2026, 1, 1)
    paths = ["staging/orders/a/export.csv", "staging/orders/b/export.csv", "staging/orders/c.csv"]
    files = spark.createDataFrame([(p, 10, t0, 1) for p in paths], LANDING_FILES_SCHEMA)
    header = "order_id,user_id,status,created_at,returned_at,shipped_at,delivered_at,num_of_item"
    lines = spark.createDataFrame([(p, 1, header) for p in paths], LANDING_LINES_SCHEMA)
    routed = {r.path: (r.target, r.target_collision) for r in
              validation.file_routing(validation.checked_files(files, lines)).collect()}
    assert routed[paths[0]] == ("raw/orders/export.csv", True)
    assert routed[paths[1]] == ("raw/orders/export.csv", True)
    assert routed[paths[2]] == ("raw/orders/c.csv", False)


def _loop(flags):
    out, pending, seen = {}, [], set()
    for b, p, o, i in sorted(flags):
        pending.append(b)
        seen |= {n for n, f in zip(("products", "orders", "order_items"), (p, o, i)) if f}
        if len(seen) == 3:
            out.update({x: b for x in pending})
            pending, seen = [], set()
    out.update({x: None for x in pending})
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.booleans(), st.booleans()), min_size=1, max_size=10))
def test_schedule_fold_matches_a_loop(spark, triples):
    flags = [(b + 1, *t) for b, t in enumerate(triples)]
    df = spark.createDataFrame(flags, "batch_id long, has_products boolean, has_orders boolean, "
                                      "has_order_items boolean")
    got = {r.batch_id: r.processed_batch for r in batches.schedule(batches.schedule_log(df)).collect()}
    assert got == _loop(flags)


def test_staged_load_counts(staged):
    files, lines, _ = staged
    load = load_staging(files, lines)
    counts = {r.path.rsplit("/", 1)[1]: r.loaded_rows for r in load.loaded_counts().collect()}
    assert counts["header_only.csv"] == 0 and counts["ragged.csv"] == 1 and counts["exact.csv"] == 1
