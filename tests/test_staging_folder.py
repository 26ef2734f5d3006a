"""Reading a folder of staged CSV objects into the staging tables."""

import os

import pytest

from orderlens.operators import validation
from orderlens.sources.staging_folder import landing_files_from_folder, landing_lines_from_folder

# Made-up staged objects: bytes per key below the staging root.
OBJECTS = {
    "staging/orders/a.csv": b"order_id,user_id,status,created_at,returned_at,shipped_at,"
                            b"delivered_at,num_of_item\r\n1,2,shipped,2026-01-01 10:00:00,,,,1\r\n",
    "staging/orders/zero.csv": b"",
    "staging/products/deep/with space+plus.csv":
        b"\xef\xbb\xbfid,sku,cost,category,name,brand,retail_price,department\n"
        b'5,S,1.0,Toys,"a, b",Acme,2.0,Kids\n\n',
    "staging/products/p.CSV": b"id\n1",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    base = tmp_path_factory.mktemp("bucket")
    for key, data in OBJECTS.items():
        path = base / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    return str(base / "staging")


def test_files(spark, folder):
    got = {r.path: r for r in landing_files_from_folder(spark, folder, 3).collect()}
    assert set(got) == set(OBJECTS)
    for key, data in OBJECTS.items():
        assert got[key].size_bytes == len(data) and got[key].batch_id == 3
    assert got["staging/orders/a.csv"].modified_at is not None


def test_lines(spark, folder):
    got = sorted((r.path, r.line_no, r.line) for r in landing_lines_from_folder(spark, folder).collect())
    expected = []
    for key, data in OBJECTS.items():
        # the text reader drops a byte order mark at the start of a file
        text = data.decode("utf-8").removeprefix("\ufeff")
        if not text:
            continue
        parts = text.split("\n")
        if parts[-1] == "":
            parts = parts[:-1]
        expected += [(key, i + 1, line) for i, line in enumerate(parts)]
    assert got == sorted(expected)


def test_folder_feeds_validation(spark, folder):
    files = landing_files_from_folder(spark, folder, 1)
    lines = landing_lines_from_folder(spark, folder)
    status = {r.path: r.status for r in validation.schema_check(validation.checked_files(files, lines)).collect()}
    assert status == {"staging/orders/a.csv": "validated", "staging/orders/zero.csv": "error",
                      "staging/products/deep/with space+plus.csv": "validated"}


def test_validate_entry_point_reads_a_staging_folder(spark, folder, monkeypatch, capsys):
    import json

    from orderlens import validate
    from orderlens.session import fresh_run_folder

    out = fresh_run_folder(spark, "test-validate-cli")
    monkeypatch.setenv("ORDERLENS_STAGING", folder)
    monkeypatch.setenv("ORDERLENS_BATCH", "4")
    monkeypatch.setenv("ORDERLENS_OUTPUT", out)
    validate.main()
    printed = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert printed["validated"] and printed["has_valid_files"] and printed["output"] == out
    report = {r.path: r.status for r in spark.read.parquet(f"{out}/report").collect()}
    assert report["staging/orders/a.csv"] == "validated"
    assert report["staging/orders/zero.csv"] == "error"


def test_line_numbers_survive_file_splits(spark, tmp_path):
    base = tmp_path / "bucket" / "staging" / "orders"
    base.mkdir(parents=True)
    # Made-up order lines, enough to span several small file splits.
    lines = ["order_id,user_id,status,created_at,returned_at,shipped_at,delivered_at,num_of_item"]
    lines += [f"{i},{i % 7},shipped,2026-01-01 10:00:00,,,,1" for i in range(1, 3001)]
    (base / "big.csv").write_text("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        root = str(tmp_path / "bucket" / "staging")
        blocks = (spark.read.option("recursiveFileLookup", "true").text(root)
                  .select("_metadata.file_block_start").distinct().count())
        assert blocks > 1
        got = sorted((r.line_no, r.line) for r in landing_lines_from_folder(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == [(i + 1, line) for i, line in enumerate(lines)]


def test_keys_are_relative_to_the_folder_above_the_root(spark):
    from pyspark.sql import functions as F

    from orderlens.sources.staging_folder import _relative

    cases = [("s3a://bucket/data/staging", "s3a://bucket/data/staging/orders/a.csv"),
             ("/tmp/x/staging", "file:/tmp/x/staging/orders/b.csv"),
             ("file:///tmp/x/staging/", "file:///tmp/x/staging/deep/c d.csv")]
    for root, path in cases:
        got = spark.createDataFrame([(path,)], "p string").select(
            _relative(F.col("p"), root).alias("k")).first().k
        assert got == "staging/" + path.split("/staging/", 1)[1]


@pytest.mark.parametrize("key", ["orders/_x.csv", "_late/x.csv", "orders/.x.csv"])
def test_objects_that_spark_skips_stop_the_run(spark, tmp_path, key):
    path = tmp_path / "staging" / key
    path.parent.mkdir(parents=True)
    path.write_text("order_id\n1\n")
    for read in (lambda root: landing_files_from_folder(spark, root, 1), lambda root: landing_lines_from_folder(spark, root)):
        with pytest.raises(ValueError, match="cannot read .*x.csv"):
            read(str(tmp_path / "staging"))
