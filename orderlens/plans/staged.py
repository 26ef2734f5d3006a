"""One staging run: classify every listed file and load the accepted ones.

``StagedLoad`` bundles the per-file check and the typed rows of the three
datasets loaded from validated files.  The KPI and integrity operators take
these rows exactly as they take the loaded tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.contracts import ORDER_ITEMS, ORDERS, PRODUCTS
from orderlens.operators import integrity, kpis
from orderlens.operators.fact import order_lines, sales_fact
from orderlens.operators.loading import csv_scan, loadable_texts
from orderlens.operators.validation import VALIDATED, checked_files


@dataclass(frozen=True)
class StagedLoad:
    checked: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame

    def loaded_counts(self) -> DataFrame:
        """Loaded rows per validated file (0 for a header-only file)."""
        rows = self.products.select("source_file").unionByName(
            self.orders.select("source_file")).unionByName(self.items.select("source_file"))
        counts = rows.groupBy(F.col("source_file").alias("path")).agg(
            F.count(F.lit(1)).alias("loaded_rows"))
        files = self.checked.where(F.col("status") == VALIDATED).select("path", "dataset", "batch_id")
        return files.join(counts, "path", "left").select(
            "path", "dataset", "batch_id",
            F.coalesce(F.col("loaded_rows"), F.lit(0).cast("bigint")).alias("loaded_rows"))


def checked_table(landing_files: DataFrame, landing_lines: DataFrame) -> DataFrame:
    """The per-file check, materialised as a reliable checkpoint.

    It has one row per listed file and feeds every later step, so writing it
    once to the shared checkpoint folder cuts the header-scan lineage out of
    all downstream plans.
    """
    return checked_files(landing_files, landing_lines).checkpoint(eager=True)


def load_staging(landing_files: DataFrame, landing_lines: DataFrame,
                 materialize: bool = False) -> StagedLoad:
    """Check every listed file and load the validated ones.

    With ``materialize`` the loadable field texts are checkpointed too, for
    plans that use the rows several times (batch schedules, staged KPIs).
    """
    checked = checked_table(landing_files, landing_lines)
    # With ``materialize`` the lines are split once for all three datasets and
    # the field texts checkpointed; the typed rows are projections of them.
    texts = loadable_texts(checked, landing_lines).checkpoint(eager=True) if materialize else None

    def scan(dataset: str) -> DataFrame:
        return csv_scan(checked, landing_lines, dataset, texts)

    return StagedLoad(checked=checked, products=scan(PRODUCTS), orders=scan(ORDERS),
                      items=scan(ORDER_ITEMS))


def staged_category_kpis(load: StagedLoad) -> DataFrame:
    """Category KPIs of the accepted staged rows alone (order basis)."""
    return kpis.category_kpis_from_lines(order_lines(load.items, load.orders), load.products)


def staged_order_kpis(load: StagedLoad) -> DataFrame:
    """Daily order KPIs of the accepted staged rows alone (order basis)."""
    return kpis.order_kpis_from_fact(sales_fact(load.items, load.orders, load.products))


def staged_integrity_report(load: StagedLoad) -> DataFrame:
    """Broken foreign keys among the accepted staged order lines."""
    return integrity.integrity_report(load.items, load.orders, load.products)
