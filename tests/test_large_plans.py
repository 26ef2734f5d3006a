"""Reports under the plans of large inputs, where Spark broadcasts nothing."""

import pytest

from orderlens import queries as q
from orderlens.plans.jobs import Stores, run_transformation
from orderlens.sources.tables import read_category_store, read_daily_store, read_retail
from tests.compare import assert_same_rows, spark_rows

THRESHOLDS = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
REPORTS = (q.header_scan, q.schema_check, q.repeated_staged_lines, q.quarantine_rows, q.csv_scan_orders, q.processed_ledger, q.rejected_zone,
           q.integrity_report, q.duplicate_item_rows, q.category_kpis)


@pytest.fixture
def no_broadcasts(spark):
    for name in THRESHOLDS:
        spark.conf.set(name, "-1")
    yield
    for name in THRESHOLDS:
        spark.conf.unset(name)


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_same_rows_without_broadcasts(spark, sf0001, report, request):
    expected = spark_rows(report(spark, sf0001))
    request.getfixturevalue("no_broadcasts")
    assert_same_rows(spark_rows(report(spark, sf0001)), expected, context=report.__name__)


def test_rejected_zone_keeps_whole_files(spark, sf0001):
    rejected = {r.path for r in q.schema_check(spark, sf0001).where("status = 'rejected'").collect()}
    lines = spark.read.parquet(f"{sf0001}/landing_lines.parquet").select("path", "line_no", "line").collect()
    found = q.rejected_zone(spark, sf0001).select("path", "line_no", "line").collect()
    assert sorted(found) == sorted(r for r in lines if r.path in rejected)
    assert found


def test_a_rerun_with_other_splits_changes_no_store(spark, sf001, tmp_path):
    """Exact comparison: sums must not depend on the order of rows."""
    t = read_retail(spark, sf001)
    stores = Stores(category=read_category_store(spark, sf001), daily=read_daily_store(spark, sf001))
    first = run_transformation(spark, t.products, t.orders, t.items, stores, f"{tmp_path}/1")
    again = run_transformation(spark, t.products, t.orders.repartition(7), t.items.repartition(5), first, f"{tmp_path}/2")
    for name in ("category", "daily"):
        a, b = getattr(first, name), getattr(again, name)
        assert a.exceptAll(b).isEmpty()
        assert b.exceptAll(a).isEmpty()


def test_the_ledger_keeps_files_of_earlier_runs(spark, sf0001, tmp_path):
    t = read_retail(spark, sf0001)
    stores = Stores(category=read_category_store(spark, sf0001), daily=read_daily_store(spark, sf0001))
    old = spark.createDataFrame([("earlier.csv", 1)], "path string, processed_batch long")
    run_transformation(spark, t.products, t.orders, t.items, stores, str(tmp_path), ledger=old, run_id=2)
    ledger = {r.path: r.processed_batch for r in spark.read.parquet(f"{tmp_path}/ledger").collect()}
    assert ledger.pop("earlier.csv") == 1
    assert set(ledger.values()) == {2}
