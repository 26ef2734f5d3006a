"""Audit events of the validation and transformation runs as one table.

Every event is a row of ``EVENT_SCHEMA``; fields an event does not use are
null.  Events are derived from the per-file check, the integrity counts and
the batch schedule with ordinary DataFrame operations and are written as JSON
lines partitioned by stage and batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.contracts import DATASETS

EVENT_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("level", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("missing_columns", T.ArrayType(T.StringType())),
    T.StructField("extra_columns", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
    T.StructField("reference", T.StringType()),
    T.StructField("invalid_count", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("missing_datasets", T.ArrayType(T.StringType())),
])

VALIDATION, TRANSFORMATION = "validation", "transformation"


def events(df: DataFrame, **fields: Column) -> DataFrame:
    """Rows of ``df`` shaped as events; unnamed fields are null."""
    cols = []
    for f in EVENT_SCHEMA.fields:
        value = fields.get(f.name, F.lit(None))
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def union_events(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_events(checked: DataFrame, routing_target: Column, batch: Column) -> DataFrame:
    """One event per checked file, plus a move event per routed file."""
    status = F.col("status")
    level = F.when(status == "validated", "info").otherwise("error")
    per_file = events(checked, stage=F.lit(VALIDATION), batch_id=batch, level=level,
                      dataset=F.col("dataset"), file=F.col("path"), status=status,
                      missing_columns=F.col("missing_columns"),
                      extra_columns=F.col("extra_columns"),
                      error=F.when(status == "error", F.lit("no header line")))
    moved = events(checked.where(routing_target.isNotNull()), stage=F.lit(VALIDATION),
                   batch_id=batch, level=F.lit("info"), message=F.lit("file moved"),
                   source=F.col("path"), target=routing_target)
    return per_file.unionByName(moved)


def no_files_events(verdict: DataFrame) -> DataFrame:
    """A ``no_files_found`` event per batch and dataset without a listed file,
    and a 'nothing staged' event per batch with no listed file at all."""
    missing = verdict.select("batch_id", F.explode("no_files_datasets").alias("dataset"))
    per_dataset = events(missing, stage=F.lit(VALIDATION), batch_id=F.col("batch_id"),
                         level=F.lit("info"), dataset=F.col("dataset"),
                         status=F.lit("no_files_found"))
    empty = events(verdict.where(~F.col("validated")), stage=F.lit(VALIDATION),
                   batch_id=F.col("batch_id"), level=F.lit("info"),
                   message=F.lit("no files staged"))
    return per_dataset.unionByName(empty)


def integrity_events(report: DataFrame, batch: Column) -> DataFrame:
    return events(report, stage=F.lit(VALIDATION), batch_id=batch, level=F.lit("error"),
                  dataset=F.col("dataset"), status=F.lit("invalid_references"),
                  reference=F.col("reference"), invalid_count=F.col("invalid_count"))


def transformation_events(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per batch: job started; the datasets still missing when held back; one
    archive event per file processed at the batch."""
    started = events(log, stage=F.lit(TRANSFORMATION), batch_id=F.col("batch_id"),
                     level=F.lit("info"), message=F.lit("transformation started"))
    absent = F.array_compact(F.array(*[F.when(~F.col(f"seen_{d}"), F.lit(d))
                                       for d in sorted(DATASETS)]))
    held = events(log.where(~F.col("processed")), stage=F.lit(TRANSFORMATION),
                  batch_id=F.col("batch_id"), level=F.lit("warning"),
                  message=F.lit("datasets missing, files stay pending"),
                  missing_datasets=absent)
    archived_rows = ledger.where(F.col("processed_batch").isNotNull())
    archived = events(archived_rows, stage=F.lit(TRANSFORMATION),
                      batch_id=F.col("processed_batch"), level=F.lit("info"),
                      message=F.lit("file archived"), source=F.col("path"),
                      target=F.concat(F.lit("archive/"), F.col("path")))
    return union_events([started, held, archived])


def write_events(df: DataFrame, path: str) -> None:
    """Append events as JSON lines partitioned by stage and batch."""
    df.write.mode("append").partitionBy("stage", "batch_id").json(path)
