"""Entry point of the transformation job: ``python -m orderlens.transform``.

``ORDERLENS_STORES`` names a lasting folder that keeps the stores and the archive of
processed files from run to run.  The first run starts it from the stores in
``ORDERLENS_TABLES``; every run takes the loaded tables from there and skips files that an
earlier run archived, so nothing is handed over by the caller.

Without it, the job reads the loaded tables and the two stores from ``ORDERLENS_TABLES``, skips
rows of files listed in the ledger at ``ORDERLENS_LEDGER`` (if set), and writes
the upserted stores, the new ledger entries and events below
``ORDERLENS_OUTPUT`` (a fresh folder under the checkpoint root if unset).
"""

from __future__ import annotations

import json
import os

from orderlens.plans.jobs import Stores, run_transformation
from orderlens.plans.workflow import past_runs, run_once
from orderlens.session import build_session, fresh_run_folder
from orderlens.sources.tables import read_category_store, read_daily_store, read_retail


def main() -> None:
    tables = os.environ.get("ORDERLENS_TABLES")
    if not tables:
        raise SystemExit("set ORDERLENS_TABLES to the folder holding the loaded tables")
    spark = build_session()
    t = read_retail(spark, tables)
    stores = Stores(category=read_category_store(spark, tables), daily=read_daily_store(spark, tables))
    home = os.environ.get("ORDERLENS_STORES")
    if home:
        run_once(spark, home, stores, t.products, t.orders, t.items)
        last = past_runs(spark, home).orderBy("batch_id", ascending=False).first()
        print(json.dumps({**last.asDict(), "output": home}))
        return
    out = os.environ.get("ORDERLENS_OUTPUT") or fresh_run_folder(spark, "transformation")
    ledger_path = os.environ.get("ORDERLENS_LEDGER")
    ledger = spark.read.parquet(ledger_path) if ledger_path else None
    run_transformation(spark, t.products, t.orders, t.items, stores, out, ledger=ledger)
    print(json.dumps({"output": out}))


if __name__ == "__main__":
    main()
