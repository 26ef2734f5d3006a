"""Entry point of the incremental KPI stream: ``python -m orderlens.incremental``.

Reads new staged objects as listing files (rows shaped like ``landing_files``)
from ``ORDERLENS_LISTING``, their text lines and the starting stores from the
tables in ``ORDERLENS_TABLES``, and keeps both KPI stores current below
``ORDERLENS_OUTPUT`` batch by batch, holding back batches that lack a dataset.
If ``landing_lines`` is partitioned by ``batch_id``, each batch reads its own lines only.
Progress is kept in ``<output>/checkpoint``: a later run continues after the
last committed batch, and a batch replayed after a failure writes the same
stores.  Processes what is listed, then stops.
"""

from __future__ import annotations

import json
import os

from orderlens.plans.jobs import Stores
from orderlens.session import build_session
from orderlens.sources.tables import read_category_store, read_daily_store, read_landing_lines
from orderlens.streaming import holdback_stream


def main() -> None:
    listing = os.environ.get("ORDERLENS_LISTING")
    tables = os.environ.get("ORDERLENS_TABLES")
    out = os.environ.get("ORDERLENS_OUTPUT")
    if not (listing and tables and out):
        raise SystemExit("set ORDERLENS_LISTING, ORDERLENS_TABLES and ORDERLENS_OUTPUT")
    spark = build_session()
    stores = Stores(category=read_category_store(spark, tables), daily=read_daily_store(spark, tables))
    holdback_stream.run_holdback_stream(spark, listing, lambda: read_landing_lines(spark, tables), stores, out)
    print(json.dumps({"output": out}))


if __name__ == "__main__":
    main()
