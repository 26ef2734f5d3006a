"""Entry point of the validation job: ``python -m orderlens.validate``.

Reads the staging area either from a folder of CSV objects named by
``ORDERLENS_STAGING`` (tagged with upload batch ``ORDERLENS_BATCH``, default 1)
or as ``landing_files`` and ``landing_lines`` tables in ``ORDERLENS_TABLES``.
Writes the zones, report, verdict and events into ``ORDERLENS_OUTPUT`` (a fresh
folder under the checkpoint root if unset) and prints the verdict as JSON.  With
``ORDERLENS_STORES``, files that a transformation run has archived there are passed over.
"""

from __future__ import annotations

import json
import os

from orderlens.plans.jobs import run_validation
from orderlens.plans.workflow import archived_files
from orderlens.session import build_session, fresh_run_folder
from orderlens.sources.staging_folder import landing_files_from_folder, landing_lines_from_folder
from orderlens.sources.tables import read_landing_files, read_landing_lines


def main() -> None:
    staging = os.environ.get("ORDERLENS_STAGING")
    tables = os.environ.get("ORDERLENS_TABLES")
    if not (staging or tables):
        raise SystemExit("set ORDERLENS_STAGING to a staging folder or ORDERLENS_TABLES "
                         "to the folder holding the staging tables")
    spark = build_session()
    out = os.environ.get("ORDERLENS_OUTPUT") or fresh_run_folder(spark, "validation")
    if staging:
        batch = int(os.environ.get("ORDERLENS_BATCH", "1"))
        files = landing_files_from_folder(spark, staging, batch)
        lines = landing_lines_from_folder(spark, staging)
    else:
        files, lines = read_landing_files(spark, tables), read_landing_lines(spark, tables)
    home = os.environ.get("ORDERLENS_STORES")
    archive = archived_files(spark, home) if home else None
    if archive is not None:
        files = files.join(archive, "path", "left_anti")
    run_validation(spark, files, lines, out)
    verdict = spark.read.json(f"{out}/verdict").first().asDict()
    print(json.dumps({**verdict, "output": out}))


if __name__ == "__main__":
    main()
