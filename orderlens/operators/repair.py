"""Repairing rejected uploads whose headers only slip in case, spaces or surplus columns."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.loading import MAX_COLUMNS, loadable_texts
from orderlens.operators.validation import REJECTED, VALIDATED, contract_of


def repairable_files(checked: DataFrame) -> DataFrame:
    """The rejected files in which exactly one header name fits each contract column.

    Names fit if they are equal without outer spaces and with A to Z read as a to z.  The rows
    come back as those of validated files with the fitting names in ``columns``, so whatever
    loads or quarantines the lines of validated files takes them.
    """
    names = F.transform("columns", lambda n: F.translate(F.trim(n), ascii_uppercase, ascii_lowercase))
    contract = contract_of(F.col("dataset"))
    fits_once = F.forall(contract, lambda c: F.size(F.filter(names, lambda n: n == c)) == 1)
    return (checked.where((F.col("status") == REJECTED) & (F.size(contract) > 0) & fits_once)
            .withColumn("columns", names).withColumn("status", F.lit(VALIDATED)))


def repaired_rows(repairable: DataFrame, lines: DataFrame) -> DataFrame:
    """The field texts of each loadable line of repairable files, in the contract's column order."""
    texts = F.array(*[F.col(f"_t{i}") for i in range(MAX_COLUMNS)])
    return loadable_texts(repairable, lines).select(
        F.col("source_file").alias("path"), "line_no", "dataset",
        F.slice(texts, F.lit(1), F.size(contract_of(F.col("dataset")))).alias("fields"))


def csv_line(fields: Column) -> Column:
    """Field texts as a CSV line; those that hold commas, quotes or line breaks are quoted."""
    def written(text: Column) -> Column:
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.rlike('[",\r\n]'), quoted).otherwise(F.coalesce(text, F.lit("")))

    return F.array_join(F.transform(fields, written), ",")


def repaired_lines(repairable: DataFrame, rows: DataFrame) -> DataFrame:
    """Repaired files as staged lines, each with its contract's header, ready for a new upload."""
    headers = repairable.select("path", F.col("header_line_no").alias("line_no"),
                                csv_line(contract_of(F.col("dataset"))).alias("line"))
    return headers.unionByName(rows.select("path", "line_no", csv_line(F.col("fields")).alias("line")))
