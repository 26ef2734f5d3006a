"""Plain-Python model of batch processing with hold-back, for brute-force checks."""

from __future__ import annotations

import collections
import datetime as dt

from tests.staging_model import Staging

DATASETS = ("products", "orders", "order_items")


def schedule(m: Staging) -> dict[int, int | None]:
    """arrival batch -> processing batch (None while pending), by an explicit loop."""
    loaded = collections.defaultdict(int)
    for d in DATASETS:
        for r in m.loaded(d):
            loaded[(m.checked[r["source_file"]]["batch_id"], d)] += 1
    out, pending, seen = {}, [], set()
    for b in sorted(set(int(x) for x in m.files.batch_id)):
        pending.append(b)
        seen |= {d for d in DATASETS if loaded[(b, d)] > 0}
        if seen == set(DATASETS):
            for p in pending:
                out[p] = b
            pending, seen = [], set()
    for p in pending:
        out[p] = None
    return out


def processed_batch_of_file(m: Staging, sched) -> dict[str, int | None]:
    return {p: (sched[int(c["batch_id"])] if c["status"] == "validated" else None)
            for p, c in m.checked.items()}


def fact_rows(items, orders, products):
    """Inner joins with null never matching and repeats multiplying."""
    by_order = collections.defaultdict(list)
    for o in orders:
        if o["order_id"] is not None:
            by_order[o["order_id"]].append(o)
    by_product = collections.defaultdict(list)
    for p in products:
        if p["id"] is not None:
            by_product[p["id"]].append(p)
    for i in items:
        for o in by_order.get(i["order_id"], []) if i["order_id"] is not None else []:
            for p in by_product.get(i["product_id"], []) if i["product_id"] is not None else []:
                yield i, o, p


def category_kpis(items, orders, products):
    groups = collections.defaultdict(list)
    for i, o, p in fact_rows(items, orders, products):
        day = o["created_at"].date() if o["created_at"] is not None else None
        groups[(p["category"], day)].append((i["sale_price"], o["status"] == "returned"))
    out = {}
    for k, rows in groups.items():
        prices = [x for x, _ in rows if x is not None]
        out[k] = (sum(prices) if prices else None,
                  sum(prices) / len(prices) if prices else None,
                  sum(1 for _, r in rows if r) / len(rows))
    return out


def served(cat):
    return {(c, d.isoformat()): v for (c, d), v in cat.items() if c is not None and d is not None}


def upsert(store_rows, computed):
    out = {(r[0], r[1]): tuple(r[2:]) for r in store_rows}
    out.update(computed)
    return [(k[0], k[1], *v) for k, v in out.items()]


def day(x):
    return x.date() if isinstance(x, dt.datetime) else None
