"""Loading staged CSV lines into typed rows, and setting aside what cannot load.

Every non-empty line after a validated file's header whose quote-aware field
count equals the header's becomes one row; fields bind to columns by header
name, so reordered files load correctly.  Other data lines of validated files,
and all data lines of rejected files, go to quarantine with a reason.

The per-file header facts (header line, field count, column positions) form a
table of one row per file; it is joined to the lines on ``path``.  Spark
broadcasts it when small, and adaptive execution splits a hot file's
partition otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.contracts import COLUMN_TYPES, CONTRACT_COLUMNS, DATASETS
from orderlens.functions.csv_text import (drop_trailing_cr, empty_as_null, parse_as,
                                          split_fields, unquote)
from orderlens.operators.integrity import repeated_by_hash
from orderlens.operators.validation import ERROR, REJECTED, VALIDATED, zone_of

REASON_REJECTED_FILE = "rejected_file"
REASON_FIELD_COUNT = "field_count"


def _type_name(data_type) -> str:
    return data_type.simpleString()


def data_lines(checked: DataFrame, lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header of listed files with a header.

    Columns: path, dataset, batch_id, status, line_no, line (as stored), text
    (trailing carriage return dropped), n_fields, n_columns.
    """
    files = checked.where(F.col("status") != ERROR).select(
        "path", "dataset", "batch_id", "status", "header_line_no", "n_columns")
    text = drop_trailing_cr(F.col("line"))
    joined = lines.join(files, "path", "inner")
    rows = joined.where((F.col("line_no") > F.col("header_line_no")) & (text != ""))
    return rows.select("path", "dataset", "batch_id", "status", "line_no", "line",
                       text.alias("text"), "n_columns")


def _with_field_count(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_fields", split_fields(F.col("text"))) \
        .withColumn("n_fields", F.size("_fields"))


# Widest contract: every dataset's field texts fit these positional columns.
MAX_COLUMNS = max(len(cols) for cols in CONTRACT_COLUMNS.values())


def _positions(dataset: Column, columns: Column) -> list[Column]:
    """Per contract slot i, the 1-based position in the file's header of the
    dataset's i-th contract column (null past the dataset's contract)."""
    out = []
    for i in range(MAX_COLUMNS):
        expr = F.lit(None).cast("int")
        for d in DATASETS:
            names = CONTRACT_COLUMNS[d]
            if i < len(names):
                expr = F.when(dataset == d, F.array_position(columns, names[i]).cast("int")) \
                    .otherwise(expr)
        out.append(expr.alias(f"_pos{i}"))
    return out


def loadable_texts(checked: DataFrame, lines: DataFrame) -> DataFrame:
    """Every loadable line of every validated file, in one pass over the lines.

    Columns: source_file, line_no, batch_id, dataset and ``_t0`` .. ``_t9``, the
    unquoted field texts in the dataset's contract order (null for an empty
    field).  Each dataset's typed rows are a projection of its rows here.
    """
    files = checked.where(F.col("status") == VALIDATED).select(
        "path", "dataset", "batch_id", "header_line_no", "n_columns",
        *_positions(F.col("dataset"), F.col("columns")))
    text = drop_trailing_cr(F.col("line"))
    joined = lines.join(files, "path", "inner")
    rows = joined.where((F.col("line_no") > F.col("header_line_no")) & (text != ""))
    rows = rows.withColumn("_fields", split_fields(text))
    rows = rows.where(F.size("_fields") == F.col("n_columns"))
    return rows.select(
        F.col("path").alias("source_file"), "line_no", "batch_id", "dataset",
        *[empty_as_null(unquote(F.try_element_at("_fields", F.col(f"_pos{i}")))).alias(f"_t{i}")
          for i in range(MAX_COLUMNS)])


def field_texts(checked: DataFrame, lines: DataFrame, dataset: str,
                texts: DataFrame | None = None) -> DataFrame:
    """Loadable lines of a dataset's validated files with one text column per
    contract column (``_text_<name>``).  ``texts`` may hold a materialised
    ``loadable_texts`` to read instead of the lines."""
    texts = loadable_texts(checked, lines) if texts is None else texts
    rows = texts.where(F.col("dataset") == dataset)
    return rows.select("source_file", "line_no", "batch_id",
                       *[F.col(f"_t{i}").alias(f"_text_{c}")
                         for i, c in enumerate(CONTRACT_COLUMNS[dataset])])


def typed_rows(texts: DataFrame, dataset: str, keep_texts: bool = False) -> DataFrame:
    """Parse the field texts of ``field_texts`` into the dataset's types."""
    names = CONTRACT_COLUMNS[dataset]
    types = COLUMN_TYPES[dataset]
    typed = [parse_as(F.col(f"_text_{c}"), _type_name(types[c])).alias(c) for c in names]
    extra = [F.col(f"_text_{c}") for c in names] if keep_texts else []
    return texts.select(*typed, "source_file", "line_no", "batch_id", *extra)


def csv_scan(checked: DataFrame, lines: DataFrame, dataset: str,
             texts: DataFrame | None = None) -> DataFrame:
    """Typed rows of a dataset's validated staged files, with source_file, line_no
    and the file's upload batch_id."""
    return typed_rows(field_texts(checked, lines, dataset, texts), dataset)


def quarantine_rows(checked: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines that cannot load: all of a rejected file's, and a validated
    file's lines whose field count differs from its header's."""
    rows = _with_field_count(data_lines(checked, lines))
    reason = (F.when(F.col("status") == REJECTED, REASON_REJECTED_FILE)
              .when((F.col("status") == VALIDATED) & (F.col("n_fields") != F.col("n_columns")),
                    REASON_FIELD_COUNT))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("path", "line_no", "line", "reason"))


def line_outcomes(checked: DataFrame, lines: DataFrame) -> DataFrame:
    """Per listed file: status, zone, loaded rows and quarantined lines."""
    rows = _with_field_count(data_lines(checked, lines))
    loaded = (F.col("status") == VALIDATED) & (F.col("n_fields") == F.col("n_columns"))
    counts = rows.groupBy("path").agg(
        F.count_if(loaded).alias("loaded_rows"),
        F.count_if(~loaded).alias("quarantined_lines"))
    zero = F.lit(0).cast("bigint")
    return checked.select("path", "status").join(counts, "path", "left").select(
        "path", "status", zone_of(F.col("status")).alias("zone"),
        F.coalesce(F.col("loaded_rows"), zero).alias("loaded_rows"),
        F.coalesce(F.col("quarantined_lines"), zero).alias("quarantined_lines"))


def unparsed_fields(checked: DataFrame, lines: DataFrame,
                    texts: DataFrame | None = None) -> DataFrame:
    """Per validated file and typed column: non-empty fields that load as null.
    ``texts`` may hold a materialised ``loadable_texts`` to read instead."""
    texts = loadable_texts(checked, lines) if texts is None else texts
    parts = []
    for dataset in DATASETS:
        types = COLUMN_TYPES[dataset]
        typed_cols = [c for c in CONTRACT_COLUMNS[dataset] if _type_name(types[c]) != "string"]
        rows = typed_rows(field_texts(checked, lines, dataset, texts), dataset, keep_texts=True)
        bad = {c: F.col(f"_text_{c}").isNotNull() & F.col(c).isNull() for c in typed_cols}
        per_file = rows.groupBy("source_file").agg(
            *[F.count_if(bad[c]).alias(f"_n_{c}") for c in typed_cols],
            *[F.min(F.when(bad[c], F.col(f"_text_{c}"))).alias(f"_ex_{c}") for c in typed_cols])
        long = per_file.select(
            F.col("source_file").alias("path"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(f"_n_{c}").alias("unparsed"),
                                         F.col(f"_ex_{c}").alias("example"))
                                for c in typed_cols])).alias("u"))
        parts.append(long.select("path", "u.column_name", "u.unparsed", "u.example"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where(F.col("unparsed") > 0)


def repeated_staged_lines(checked: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines a listed file holds more than once, compared without a
    trailing carriage return."""
    rows = repeated_by_hash(data_lines(checked, lines), ["text"], ["path"])
    return (rows.groupBy("path", F.col("text").alias("line"))
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
            .where(F.col("copies") >= 2))


def loaded_counts(checked: DataFrame, lines: DataFrame) -> DataFrame:
    """Loaded rows per validated listed file (0 for a header-only file)."""
    rows = _with_field_count(data_lines(checked, lines))
    loaded = rows.where((F.col("status") == VALIDATED) & (F.col("n_fields") == F.col("n_columns")))
    counts = loaded.groupBy("path").agg(F.count(F.lit(1)).alias("loaded_rows"))
    files = checked.where(F.col("status") == VALIDATED).select("path", "dataset", "batch_id")
    return files.join(counts, "path", "left").select(
        "path", "dataset", "batch_id",
        F.coalesce(F.col("loaded_rows"), F.lit(0).cast("bigint")).alias("loaded_rows"))


def dataset_completeness(landing_files: DataFrame, counts: DataFrame) -> DataFrame:
    """Per batch and dataset: validated files, loaded rows, and whether the
    dataset is missing (no loaded row)."""
    grid = (landing_files.select("batch_id").distinct()
            .select("batch_id", F.explode(F.array(*[F.lit(d) for d in DATASETS])).alias("dataset")))
    per = counts.groupBy("batch_id", "dataset").agg(
        F.count(F.lit(1)).alias("accepted_files"), F.sum("loaded_rows").alias("accepted_rows"))
    zero = F.lit(0).cast("bigint")
    joined = grid.join(per, ["batch_id", "dataset"], "left")
    rows = F.coalesce(F.col("accepted_rows"), zero)
    return joined.select("batch_id", "dataset",
                         F.coalesce(F.col("accepted_files"), zero).alias("accepted_files"),
                         rows.alias("accepted_rows"), (rows == 0).alias("is_missing"))
