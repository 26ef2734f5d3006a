"""Approximate KPIs stay within their error bounds of the exact ones."""

import pytest

from orderlens import queries as q


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_order_kpis_within_bounds(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exact = {r.order_date: r for r in q.order_kpis(spark, root).collect()}
    approx = {r.order_date: r for r in q.approx_order_kpis(spark, root).collect()}
    assert set(exact) == set(approx)
    for col in ("total_orders", "unique_customers"):
        close = sum(1 for k, e in exact.items()
                    if abs(getattr(approx[k], col) - getattr(e, col)) <= 0.05 * getattr(e, col))
        assert close >= 0.95 * len(exact), col
    for k, e in exact.items():
        a = approx[k]
        assert a.total_items_sold == e.total_items_sold
        assert a.total_orders <= a.total_items_sold and a.unique_customers <= a.total_items_sold
        assert (a.total_revenue is None) == (e.total_revenue is None)


def test_approx_orders_per_hour_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    exact = {r.hour_start: r.orders for r in q.orders_per_hour(spark, root).collect()}
    approx = {r.hour_start: r.orders for r in q.approx_orders_per_hour(spark, root).collect()}
    assert set(exact) == set(approx)
    close = sum(1 for k, e in exact.items() if abs(approx[k] - e) <= 0.05 * e)
    assert close >= 0.95 * len(exact)
    assert all(v >= 1 for v in approx.values())


def test_fulfilment_percentiles_rank_bound(spark, data_dir):
    import numpy as np
    import pandas as pd

    from orderlens.operators.kpis import PERCENTILE_ACCURACY

    root = f"{data_dir}/odd"
    got = {(r.order_date, r.status): r for r in q.fulfilment_percentiles(spark, root).collect()}
    o = pd.read_parquet(f"{root}/shop_orders.parquet")
    o = o[o.created_at.notna()]
    o["order_date"] = o.created_at.dt.date
    o["ship"] = (o.shipped_at - o.created_at).dt.total_seconds() / 3600.0
    checked = 0
    for (day, status), g in o.groupby(["order_date", "status"], dropna=False):
        status = None if pd.isna(status) else status
        r = got[(day, status)]
        assert r.orders == len(g)
        values = np.sort(g.ship.dropna().to_numpy())
        if len(values) == 0:
            assert r.p50_hours_to_ship is None
            continue
        err = len(values) / PERCENTILE_ACCURACY + 1
        for p, v in ((0.5, r.p50_hours_to_ship), (0.95, r.p95_hours_to_ship)):
            # with repeated values a value spans the ranks from (count below) to (count at or below)
            below = int(np.searchsorted(values, v - 1e-9, side="left"))
            upto = int(np.searchsorted(values, v + 1e-9, side="right"))
            assert below - err <= p * len(values) <= upto + err
            checked += 1
    assert checked > 0
