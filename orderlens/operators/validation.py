"""Header contract checks, routing and per-batch verdicts of staged files.

A listed file is ``validated`` when its header names, as a set, equal its
dataset's contract and no name repeats; ``error`` when it has no non-empty
line; ``rejected`` otherwise.  Column order is free, but case and spaces count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.contracts import CONTRACT_COLUMNS, DATASETS
from orderlens.sources.staging import file_manifest, header_lines
from orderlens.functions.csv_text import unquoted_fields

VALIDATED, REJECTED, ERROR = "validated", "rejected", "error"


def contract_of(dataset: Column) -> Column:
    """The contract column names of a dataset, an empty array if unknown."""
    expr = F.array().cast("array<string>")
    for name in reversed(DATASETS):
        expr = F.when(dataset == name, F.array(*[F.lit(c) for c in CONTRACT_COLUMNS[name]])) \
            .otherwise(expr)
    return expr


def _repeated_names(names: Column) -> Column:
    """Names that occur more than once in the array, each once."""
    return F.filter(F.array_distinct(names),
                    lambda n: F.size(F.filter(names, lambda m: m == n)) > 1)


def classify(headers: DataFrame) -> DataFrame:
    """Add status, missing_columns and extra_columns to rows holding
    ``dataset`` and ``columns`` (the header names, null when none)."""
    names = F.col("columns")
    contract = contract_of(F.col("dataset"))
    missing = F.sort_array(F.array_except(contract, names))
    extra = F.sort_array(F.array_distinct(F.concat(F.array_except(names, contract),
                                                  _repeated_names(names))))
    has_header = names.isNotNull()
    return (headers
            .withColumn("missing_columns", F.when(has_header, missing))
            .withColumn("extra_columns", F.when(has_header, extra))
            .withColumn("status", F.when(~has_header, ERROR)
                        .when((F.size("missing_columns") == 0) & (F.size("extra_columns") == 0),
                              VALIDATED)
                        .otherwise(REJECTED)))


def checked_files(landing_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every listed file with its manifest columns, header and status.

    Columns: the manifest's, ``header_line_no``, ``columns``, ``n_columns``,
    ``status``, ``missing_columns``, ``extra_columns``.
    """
    manifest = file_manifest(landing_files)
    heads = header_lines(manifest, lines)
    columns = F.when(F.col("header_text").isNotNull(), unquoted_fields(F.col("header_text")))
    joined = manifest.join(heads, "path", "left").select(
        *manifest.columns, "header_line_no", columns.alias("columns"))
    n_columns = F.when(F.col("columns").isNull(), F.lit(0)).otherwise(F.size("columns"))
    joined = joined.withColumn("n_columns", n_columns.cast("int"))
    return classify(joined)


def schema_check(checked: DataFrame) -> DataFrame:
    return checked.select("path", "dataset", "status", "missing_columns", "extra_columns")


def target_key(status: Column, dataset: Column, file_name: Column) -> Column:
    """raw/<dataset>/<name> for validated files, rejected/... for rejected ones,
    null for error files, which stay in staging."""
    zone = F.when(status == VALIDATED, "raw").when(status == REJECTED, "rejected")
    return F.when(zone.isNotNull(), F.concat_ws("/", zone, dataset, file_name))


def zone_of(status: Column) -> Column:
    return F.when(status == VALIDATED, "raw").when(status == REJECTED, "rejected") \
        .otherwise("staging")


def file_routing(checked: DataFrame) -> DataFrame:
    """Target key per listed file, flagging targets that two files share."""
    routed = checked.select("path", "status",
                            target_key(F.col("status"), F.col("dataset"), F.col("file_name"))
                            .alias("target"))
    shared = (routed.where(F.col("target").isNotNull()).groupBy("target")
              .agg(F.count(F.lit(1)).alias("_n")))
    joined = routed.join(shared, "target", "left")
    collision = F.coalesce(F.col("_n") > 1, F.lit(False))
    return joined.select("path", "status", "target", collision.alias("target_collision"))


def batch_verdict(landing_files: DataFrame, checked: DataFrame) -> DataFrame:
    """Per batch: whether any file was listed, whether any validated, counts per
    status and the datasets with no listed file."""
    batches = landing_files.select("batch_id").distinct()
    per_batch = checked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_files"),
        F.count_if(F.col("status") == VALIDATED).alias("n_validated"),
        F.count_if(F.col("status") == REJECTED).alias("n_rejected"),
        F.count_if(F.col("status") == ERROR).alias("n_error"),
        *[F.bool_or(F.col("dataset") == d).alias(f"_has_{d}") for d in DATASETS],
    )
    joined = batches.join(per_batch, "batch_id", "left")
    absent = [F.when(~F.coalesce(F.col(f"_has_{d}"), F.lit(False)), F.lit(d))
              for d in sorted(DATASETS)]
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "batch_id",
        (F.coalesce(F.col("_files"), zero) > 0).alias("validated"),
        (F.coalesce(F.col("n_validated"), zero) > 0).alias("has_valid_files"),
        F.coalesce(F.col("n_validated"), zero).alias("n_validated"),
        F.coalesce(F.col("n_rejected"), zero).alias("n_rejected"),
        F.coalesce(F.col("n_error"), zero).alias("n_error"),
        F.array_compact(F.array(*absent)).alias("no_files_datasets"),
    )


def rejection_reasons(checked: DataFrame) -> DataFrame:
    """How many rejected files miss or add each column name, per dataset."""
    rejected = checked.where(F.col("status") == REJECTED)
    missing = rejected.select("dataset", "batch_id", F.lit("missing").alias("kind"),
                              F.explode("missing_columns").alias("column_name"))
    extra = rejected.select("dataset", "batch_id", F.lit("extra").alias("kind"),
                            F.explode("extra_columns").alias("column_name"))
    return (missing.unionByName(extra).groupBy("dataset", "kind", "column_name")
            .agg(F.count(F.lit(1)).alias("files"), F.min("batch_id").alias("first_batch")))
