"""Read a staging folder of CSV objects into the two staging tables.

``landing_files`` gets one row per object: its key relative to the bucket
root (``staging/<dataset>/...``), size and modification time, tagged with the
upload batch that sees it.  Spark's file readers skip names starting with
``_`` or ``.``, so a CSV object with such a name stops the run instead of
being lost.  ``landing_lines`` gets one row per text line with
its 1-based number within the object; lines split at line feeds only, so a
carriage return stays part of the line as the validators expect.  Spark's
text reader drops a byte order mark at the start of a file; header lookup
ignores one either way.

Line numbers are computed without gathering a file into one task: each file
split is read in order, so a line's number is the count of lines in earlier
splits of the same file plus its position within its split.  The per-split
counts form a small table (one row per split) whose running totals give every
split's offset.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.contracts import LANDING_FILES_SCHEMA

# A URI scheme and authority, such as 'file:', 'file://' or 's3a://bucket'.
_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(?://[^/]*)?"


def _parent_path(root: str) -> str:
    """The path of the folder above ``root``, without scheme or authority."""
    return re.sub(_SCHEME, "", root.rstrip("/")).rsplit("/", 1)[0]


def _relative(path_col: Column, root: str) -> Column:
    """Object key relative to the folder above ``root``: file:/a/b/staging/x -> staging/x."""
    bare = F.regexp_replace(path_col, _SCHEME, "")
    prefix = "^/*" + re.escape(_parent_path(root).lstrip("/")) + "/"
    return F.regexp_replace(bare, prefix, "")


def _decoded(uri: Column) -> Column:
    """A file URI as a plain path: percent escapes decoded, '+' kept."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def refuse_hidden_objects(spark: SparkSession, root: str) -> None:
    """Raise an error that names a CSV object which Spark's readers would skip."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    objects = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    while objects.hasNext():
        key = objects.next().getPath().toString()
        inside = re.sub(_SCHEME, "", key).removeprefix(re.sub(_SCHEME, "", root.rstrip("/")))
        if key.endswith(".csv") and any(part.startswith(("_", ".")) for part in inside.split("/")):
            raise ValueError(f"Spark cannot read {key}: rename objects and folders that start with '_' or '.'")


def landing_files_from_folder(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """Every object below ``root`` with size and modification time.

    Only metadata is read: the binary file source skips file contents when the
    content column is not selected.  Zero-byte objects are listed too.
    """
    refuse_hidden_objects(spark, root)
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
              .select(_relative(F.col("path"), root).alias("path"),
                      F.col("length").alias("size_bytes"),
                      F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                      F.lit(batch_id).cast("bigint").alias("batch_id")))
    # Spark's file scans skip zero-byte files, but its file index lists them:
    # add those with size 0 (their modification time is not known here).
    bare = [re.sub(_SCHEME, "", unquote(u)) for u in
            spark.read.option("recursiveFileLookup", "true").text(root).inputFiles()]
    parent = _parent_path(root).lstrip("/")
    keys = [re.sub("^/*" + re.escape(parent) + "/", "", b) for b in bare]
    known = spark.createDataFrame([(k,) for k in keys], "path string")
    empty = known.join(listed.select("path"), "path", "left_anti").select(
        "path", F.lit(0).cast("bigint").alias("size_bytes"),
        F.lit(None).cast("timestamp_ntz").alias("modified_at"),
        F.lit(batch_id).cast("bigint").alias("batch_id"))
    return listed.unionByName(empty).select(*LANDING_FILES_SCHEMA.names)


def landing_lines_from_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every text line below ``root`` with its file key and line number."""
    refuse_hidden_objects(spark, root)
    raw = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
           .select(_decoded(F.col("_metadata.file_path")).alias("file_path"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("pos"), F.col("value").alias("line")))
    # Within one task the lines of a split are read in order and get consecutive
    # positions, so position minus the split's first position is the index.
    splits = raw.groupBy("file_path", "block").agg(F.count(F.lit(1)).alias("n"),
                                                   F.min("pos").alias("first_pos"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "block", "first_pos",
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    numbered = raw.join(offsets, ["file_path", "block"], "inner")
    line_no = (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).cast("int")
    return numbered.select(_relative(F.col("file_path"), root).alias("path"),
                           line_no.alias("line_no"), "line")
