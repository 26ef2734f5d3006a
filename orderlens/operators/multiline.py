"""Staged files read as records whose quoted fields may hold line breaks.

A line that opens or closes a quote without its partner holds an odd number of quotes.
Of these lines in a file, the first opens a record, the second closes it, the third opens
the next, and so on.  Counting them needs no file in one task: each block of lines is
counted by itself and starts from the count of the blocks before it.  Only records of several
lines that will load are put together; others stay lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.csv_text import drop_trailing_cr, empty_as_null, split_fields, unquote
from orderlens.operators.loading import REASON_FIELD_COUNT
from orderlens.operators.validation import VALIDATED, contract_of

BLOCK_LINES = 10_000
REASON_OPEN_QUOTE = "open_quote"


def _occurrences(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def record_lines(checked: DataFrame, lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """The lines after the header of validated files, each with its place in a record.

    Columns: path, line_no, line, dataset, columns, ``odd`` (1 if it opens or closes a record of
    several lines), ``record`` (that record's number in its file; null for a record of one line)
    and ``commas`` (those outside quotes).
    """
    files = checked.where(F.col("status") == VALIDATED).select("path", "dataset", "columns", "header_line_no")
    rows = (lines.join(files, "path").where(F.col("line_no") > F.col("header_line_no"))
            .select("path", "line_no", "line", "dataset", "columns", (_occurrences(F.col("line"), '"') % 2).alias("odd"),
                    F.floor(F.col("line_no") / block_lines).alias("_block")))
    blocks = rows.groupBy("path", "_block").agg(F.sum("odd").alias("_odd"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("path", "_block", F.coalesce(F.sum("_odd").over(earlier), F.lit(0)).alias("_carried"))
    above = Window.partitionBy("path", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_carried") + F.coalesce(F.sum("odd").over(above), F.lit(0))
    placed = rows.join(carried, ["path", "_block"]).withColumn("_before", before)
    inside = F.col("_before") % 2 == 1
    outside_quotes = F.regexp_replace(F.concat(F.when(inside, '"').otherwise(""), "line"), r'"[^"]*+(?:"|\z)', "")
    return placed.select("path", "line_no", "line", "dataset", "columns", "odd",
                         F.when(inside | (F.col("odd") == 1), F.floor(F.col("_before") / 2)).alias("record"),
                         _occurrences(outside_quotes, ",").alias("commas"))


def _spans(placed: DataFrame) -> DataFrame:
    """Per record of several lines: the lines it spans, and why it can't load (null if it can)."""
    whole = placed.where(F.col("record").isNotNull()).groupBy("path", "record").agg(
        F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"), F.sum("odd").alias("_odd"),
        (F.sum("commas") + 1).alias("_fields"), F.max(F.size("columns")).alias("_expected"))
    reason = (F.when(F.col("_odd") < 2, REASON_OPEN_QUOTE)
              .when(F.col("_fields") != F.col("_expected"), REASON_FIELD_COUNT))
    return whole.select("path", "record", "first_line_no", "last_line_no", reason.alias("reason"))


def _single(placed: DataFrame) -> DataFrame:
    return placed.where(F.col("record").isNull() & (drop_trailing_cr(F.col("line")) != ""))


def _fields_in_contract_order(text: Column) -> Column:
    fields = split_fields(drop_trailing_cr(text))
    return F.transform(contract_of(F.col("dataset")), lambda name: empty_as_null(
        unquote(F.try_element_at(fields, F.array_position("columns", name).cast("int")))))


def multiline_records(placed: DataFrame) -> DataFrame:
    """Every record of ``record_lines`` that has as many fields as its header, with its field texts.

    The texts stand in the order of the dataset's contract, unquoted; an empty field is null.
    """
    single = _single(placed).where(F.col("commas") + 1 == F.size("columns")).select(
        "path", "dataset", "columns", F.col("line_no").alias("first_line_no"), F.col("line_no").alias("last_line_no"),
        F.col("line").alias("text"))
    loadable = _spans(placed).where(F.col("reason").isNull()).drop("reason")
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    several = (placed.join(loadable, ["path", "record"])
               .groupBy("path", "dataset", "columns", "first_line_no", "last_line_no")
               .agg(F.array_join(F.transform(in_order, lambda x: x["line"]), "\n").alias("text")))
    return single.unionByName(several).select("path", "dataset", "first_line_no", "last_line_no",
                                              _fields_in_contract_order(F.col("text")).alias("fields"))


def unloadable_records(placed: DataFrame) -> DataFrame:
    """The lines of all other records, with the record's first line and the reason.

    A quote that never closes takes in the rest of its file, so such records stay separate lines.
    """
    single = _single(placed).where(F.col("commas") + 1 != F.size("columns")).select(
        "path", F.col("line_no").alias("first_line_no"), "line_no", "line", F.lit(REASON_FIELD_COUNT).alias("reason"))
    several = placed.join(_spans(placed).where(F.col("reason").isNotNull()), ["path", "record"])
    return single.unionByName(several.select(*single.columns))
