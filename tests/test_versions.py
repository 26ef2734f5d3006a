"""Current versions of re-exported rows, and distinct customers over spans of days."""

import datetime as dt

import pandas as pd
import pytest

from orderlens import queries as q
from orderlens.operators.customer_days import active_customers, customer_days, merge_days
from orderlens.operators.versions import current_versions, history_effect, net_revenue
from orderlens.sources.tables import RetailTables, read_retail
from tests.compare import assert_same_rows, spark_rows


def test_current_version(spark):
    nan = float("nan")
    rows = spark.createDataFrame([
        (1, "a", 1.0, "f1"), (1, None, 9.0, "f2"),  # a later file wins
        (2, None, 5.0, "f1"), (2, "a", None, "f1"), (2, "a", 1.0, "f1"),  # null is least
        (3, "a", nan, "f1"), (3, "a", 1e300, "f1"), (3, "Z", nan, "f1"),  # NaN is greatest, Z comes before a
        (4, None, None, "f1"), (4, None, None, "f1"),
    ], "id long, status string, price double, source_file string")
    assert_same_rows(spark_rows(current_versions(rows, "id")),
                     [(1, None, 9.0, "f2"), (2, "a", 1.0, "f1"), (3, "a", nan, "f1"), (4, None, None, "f1")])


def test_repeated_rows_change_nothing_current(spark, sf0001):
    def current(t):
        return RetailTables(current_versions(t.products, "id"), current_versions(t.orders, "order_id"), current_versions(t.items, "id"))

    t = read_retail(spark, sf0001)
    doubled = RetailTables(*[d.unionAll(d) for d in (t.products, t.orders, t.items)])
    columns = ["order_date", "current_lines", "current_revenue", "current_return_rate"]
    once, twice = (spark_rows(history_effect(x, current(x)).select(columns)) for x in (t, doubled))
    assert_same_rows(twice, once)


def test_a_refund_leaves_earlier_days_as_they_were(spark):
    # Made-up sales: one delivered, one cancelled, one returned two days later and one returned without a date.
    day = dt.datetime(2026, 3, 1, 12)
    orders = spark.createDataFrame(
        [(1, "delivered", day, None), (2, "cancelled", day, None), (3, "returned", day, day + dt.timedelta(days=2)),
         (4, "returned", day, None)], "order_id long, status string, created_at timestamp_ntz, returned_at timestamp_ntz")
    items = spark.createDataFrame([(1, 7, 10.0), (2, 7, 4.0), (3, 7, 2.5), (4, 7, 1.0), (1, 7, None)],
                                  "order_id long, product_id long, sale_price double")
    products = spark.createDataFrame([(7, "Toys", "Acme")], "id long, category string, brand string")
    assert_same_rows(spark_rows(net_revenue(RetailTables(products, orders, items))), [
        ("Toys", dt.date(2026, 3, 1), 17.5, 4.0, 0.0, 13.5), ("Toys", dt.date(2026, 3, 3), 0.0, 0.0, 2.5, -2.5),
        ("Toys", None, 0.0, 0.0, 1.0, -1.0)])


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_active_customers(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    sales = q.sales_fact(spark, root).where("order_date is not null").select("order_date", "user_id").distinct().toPandas()
    sales["day"] = pd.to_datetime(sales.order_date)
    got = {r.order_date: r for r in q.active_customers(spark, root).collect()}
    days = sorted(set(sales.order_date))
    assert sorted(got) == days
    for day in days[::25] + days[-1:]:
        for span in (7, 30, 90):
            held = (sales.day <= pd.Timestamp(day)) & (sales.day > pd.Timestamp(day) - pd.Timedelta(days=span))
            exact = sales.user_id[held].nunique()
            assert abs(got[day][f"customers_{span}d"] - exact) <= 0.05 * exact


def test_stored_days_merge_with_a_new_load(spark):
    def fact(rows):
        return spark.createDataFrame([(dt.date(2026, 1, d), u) for d, u in rows], "order_date date, user_id long")

    old, new = customer_days(fact([(1, 5), (1, 6), (2, 5), (9, None)])), customer_days(fact([(2, 5), (2, 7), (8, 5)]))
    got = spark_rows(active_customers(merge_days(old, new), (2, 7)))
    assert_same_rows([tuple(map(lambda v: round(v) if isinstance(v, float) else v, r)) for r in got],
                     [(dt.date(2026, 1, 1), 2, 2), (dt.date(2026, 1, 2), 3, 3), (dt.date(2026, 1, 8), 1, 2), (dt.date(2026, 1, 9), 1, 1)])
