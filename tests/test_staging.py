"""Staging operators against the plain-Python model of the same rules."""

import collections

import pytest

from orderlens import queries as q
from orderlens.contracts import CONTRACT_COLUMNS
from orderlens.session import fresh_run_folder
from orderlens.sources.staging import lines_of_batches, write_lines_by_batch
from tests.compare import assert_same_rows, spark_rows
from tests.staging_model import Staging

FOLDERS = ["sf0.01", "odd", "sf0.001"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, Staging(root)


def test_schema_check(spark, case):
    root, m = case
    exp = [(c["path"], c["dataset"], c["status"], c["missing"], c["extra"])
           for c in m.checked.values()]
    assert_same_rows(spark_rows(q.schema_check(spark, root)), exp, context="schema_check")


def test_header_scan(spark, case):
    root, m = case
    exp = [(c["path"], c["names"], len(c["names"] or [])) for c in m.checked.values()]
    assert_same_rows(spark_rows(q.header_scan(spark, root)), exp, context="header_scan")


def test_file_routing(spark, case):
    root, m = case
    targets = {}
    for c in m.checked.values():
        zone = {"validated": "raw", "rejected": "rejected"}.get(c["status"])
        targets[c["path"]] = f"{zone}/{c['dataset']}/{c['file_name']}" if zone else None
    counts = collections.Counter(t for t in targets.values() if t)
    exp = [(p, m.checked[p]["status"], t, bool(t) and counts[t] > 1) for p, t in targets.items()]
    assert_same_rows(spark_rows(q.file_routing(spark, root)), exp, context="file_routing")


@pytest.mark.parametrize("dataset", ["products", "orders", "order_items"])
def test_csv_scan(spark, case, dataset):
    root, m = case
    fn = {"products": q.csv_scan_products, "orders": q.csv_scan_orders,
          "order_items": q.csv_scan_order_items}[dataset]
    cols = list(CONTRACT_COLUMNS[dataset]) + ["source_file", "line_no"]
    exp = [tuple(r[c] for c in cols) for r in m.loaded(dataset)]
    got = fn(spark, root)
    assert got.columns == cols
    assert_same_rows(spark_rows(got), exp, context=f"csv_scan_{dataset}")


def test_quarantine_rows(spark, case):
    root, m = case
    assert_same_rows(spark_rows(q.quarantine_rows(spark, root)), m.quarantine(),
                     context="quarantine_rows")


def test_promote_and_quarantine(spark, case):
    root, m = case
    loaded = collections.Counter()
    for d in CONTRACT_COLUMNS:
        for r in m.loaded(d):
            loaded[r["source_file"]] += 1
    quarantined = collections.Counter(r[0] for r in m.quarantine())
    zones = {"validated": "raw", "rejected": "rejected", "error": "staging"}
    exp = [(p, c["status"], zones[c["status"]], loaded[p], quarantined[p])
           for p, c in m.checked.items()]
    assert_same_rows(spark_rows(q.promote_and_quarantine(spark, root)), exp,
                     context="promote_and_quarantine")


def test_unparsed_fields(spark, case):
    root, m = case
    from orderlens.contracts import COLUMN_TYPES
    agg = {}
    for d in CONTRACT_COLUMNS:
        for r in m.loaded(d):
            for c in CONTRACT_COLUMNS[d]:
                if COLUMN_TYPES[d][c].simpleString() == "string":
                    continue
                t = r["_text_" + c]
                if t is not None and r[c] is None:
                    n, ex = agg.get((r["source_file"], c), (0, None))
                    agg[(r["source_file"], c)] = (n + 1, t if ex is None else min(ex, t))
    exp = [(p, c, n, ex) for (p, c), (n, ex) in agg.items()]
    assert_same_rows(spark_rows(q.unparsed_fields(spark, root)), exp, context="unparsed_fields")


def test_repeated_staged_lines(spark, case):
    root, m = case
    exp = []
    for p in m.checked:
        seen = collections.defaultdict(list)
        for ln, _, text in m.data_lines(p):
            seen[text].append(ln)
        exp += [(p, t, len(v), min(v)) for t, v in seen.items() if len(v) >= 2]
    assert_same_rows(spark_rows(q.repeated_staged_lines(spark, root)), exp,
                     context="repeated_staged_lines")


def test_batch_verdict(spark, case):
    root, m = case
    exp = []
    for b in sorted(set(m.files.batch_id)):
        cs = [c for c in m.checked.values() if c["batch_id"] == b]
        st = collections.Counter(c["status"] for c in cs)
        ds = {c["dataset"] for c in cs}
        exp.append((b, bool(cs), st["validated"] > 0, st["validated"], st["rejected"], st["error"],
                    sorted(d for d in CONTRACT_COLUMNS if d not in ds)))
    assert_same_rows(spark_rows(q.batch_verdict(spark, root)), exp, context="batch_verdict")


def test_dataset_completeness(spark, case):
    root, m = case
    loaded = collections.Counter()
    for d in CONTRACT_COLUMNS:
        for r in m.loaded(d):
            loaded[r["source_file"]] += 1
    exp = []
    for b in sorted(set(m.files.batch_id)):
        for d in CONTRACT_COLUMNS:
            fs = [p for p, c in m.checked.items()
                  if c["batch_id"] == b and c["dataset"] == d and c["status"] == "validated"]
            rows = sum(loaded[p] for p in fs)
            exp.append((b, d, len(fs), rows, rows == 0))
    assert_same_rows(spark_rows(q.dataset_completeness(spark, root)), exp,
                     context="dataset_completeness")


def test_rejection_reasons(spark, case):
    root, m = case
    agg = {}
    for c in m.checked.values():
        if c["status"] != "rejected":
            continue
        for kind, names in (("missing", c["missing"]), ("extra", c["extra"])):
            for n in names:
                f, b = agg.get((c["dataset"], kind, n), (0, None))
                agg[(c["dataset"], kind, n)] = (f + 1, c["batch_id"] if b is None else min(b, c["batch_id"]))
    exp = [(d, k, n, f, b) for (d, k, n), (f, b) in agg.items()]
    assert_same_rows(spark_rows(q.rejection_reasons(spark, root)), exp, context="rejection_reasons")


def test_file_manifest(spark, case):
    root, m = case
    exp = [(r.path, r.path.split("/")[1], r.path.split("/")[-1], r.size_bytes, r.modified_at,
            r.batch_id) for r in m.files.itertuples() if r.path.endswith(".csv")]
    assert_same_rows(spark_rows(q.file_manifest(spark, root)), exp, context="file_manifest")


def test_lines_of_a_batch_are_read_from_its_own_partition(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    files, lines = (spark.read.parquet(f"{root}/landing_{name}.parquet") for name in ("files", "lines"))
    folder = fresh_run_folder(spark, "test-lines")
    write_lines_by_batch(files, lines, folder)
    batch = files.where("batch_id = 3")
    found = lines_of_batches(batch, spark.read.parquet(folder))
    assert sorted(found.select(*lines.columns).collect()) == sorted(lines.join(batch.select("path"), "path", "left_semi").select(*lines.columns).collect())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "batch_id" in plan.split("PartitionFilters: [")[1].split("]")[0]
