"""The staging area: listed CSV objects and their header lines.

The staging area is held as two tables: ``landing_files`` (one row per object:
path, size, modification time, the upload batch that first saw it) and
``landing_lines`` (one row per text line of every object).  Only objects whose
path ends in ``.csv`` (case-sensitive) are listed; the second path segment
names the dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.csv_text import drop_leading_bom, drop_trailing_cr, unquoted_fields

MANIFEST_COLUMNS = ("path", "dataset", "file_name", "size_bytes", "modified_at", "batch_id")

# Header lookups first read only this many leading lines of each file; files
# whose leading lines are all blank are resolved from their remaining lines.
HEADER_PROBE_LINES = 16


def file_manifest(landing_files: DataFrame) -> DataFrame:
    """One row per listed object: dataset, file name, size, time and batch."""
    listed = landing_files.where(F.col("path").endswith(".csv"))
    return listed.select(
        "path",
        F.try_element_at(F.split(F.col("path"), "/"), F.lit(2)).alias("dataset"),
        F.substring_index(F.col("path"), "/", -1).alias("file_name"),
        "size_bytes", "modified_at", "batch_id")


def _first_nonempty(lines: DataFrame) -> DataFrame:
    """Per path, the first line (by line_no) that is not blank once a leading
    byte order mark and a trailing carriage return are removed."""
    cleaned = lines.select("path", "line_no",
                           drop_leading_bom(drop_trailing_cr(F.col("line"))).alias("text"))
    first = (cleaned.where(F.col("text") != "")
             .groupBy("path").agg(F.min(F.struct("line_no", "text")).alias("h")))
    return first.select("path", F.col("h.line_no").alias("header_line_no"),
                        F.col("h.text").alias("header_text"))


def header_lines(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Per listed path: ``header_line_no`` and ``header_text`` (null if none).

    Reads only the first ``HEADER_PROBE_LINES`` lines of each file, plus the
    rest of the few files whose leading lines are all blank.  Zero-byte objects
    have no lines, so none are looked for.
    """
    paths = manifest.where(F.coalesce("size_bytes", F.lit(1)) > 0).select("path")
    probe = _first_nonempty(
        lines.where(F.col("line_no") <= HEADER_PROBE_LINES).join(paths, "path", "left_semi"))
    unresolved = paths.join(probe.select("path"), "path", "left_anti")
    rest = _first_nonempty(
        lines.where(F.col("line_no") > HEADER_PROBE_LINES).join(unresolved, "path", "left_semi"))
    late = rest.select("path", F.struct("header_line_no", "header_text").alias("late"))
    found = manifest.select("path").join(probe, "path", "left").join(late, "path", "left")
    return found.select("path", *(F.coalesce(name, f"late.{name}").alias(name) for name in ("header_line_no", "header_text")))


def header_scan(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """The column names of every listed file, in file order, unquoted."""
    heads = header_lines(manifest, lines)
    columns = F.when(F.col("header_text").isNotNull(), unquoted_fields(F.col("header_text")))
    return heads.select(
        "path", columns.alias("columns"),
        F.when(columns.isNull(), F.lit(0)).otherwise(F.size(columns)).cast("int").alias("n_columns"))


def write_lines_by_batch(landing_files: DataFrame, lines: DataFrame, folder: str) -> None:
    """Write the staged lines in partitions by upload batch, so that a stream reads each line once."""
    lines.join(landing_files.select("path", "batch_id"), "path").write.partitionBy("batch_id").parquet(folder)


def lines_of_batches(landing_files: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines that can belong to the given files.

    Of lines with a ``batch_id`` (see ``write_lines_by_batch``), only the partitions of the
    files' batches are read; other lines come back as they are.
    """
    if "batch_id" not in lines.columns:
        return lines
    batches = [r.batch_id for r in landing_files.select("batch_id").distinct().collect()]
    return lines.where(F.col("batch_id").isin(batches)).drop("batch_id")


# --- reference SQL (DuckDB, over table landing_files) ----------------------

FILE_MANIFEST_SQL = """
SELECT path, split_part(path, '/', 2) AS dataset, regexp_extract(path, '[^/]*$') AS file_name,
       size_bytes, modified_at, batch_id
FROM landing_files
WHERE path LIKE '%.csv'
"""
