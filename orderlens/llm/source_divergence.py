"""How the sources of each language differ in their use of words.

Identical texts are collapsed first: each distinct text of a language is split into
terms once, and its terms count as often as each source holds the text.  Terms found in
enough documents are kept.  A source's share of a term is a smoothed fraction in parts
per billion, all in whole numbers.  Sources are compared over the terms they hold; terms
that both lack have constant shares, so they enter as one product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.words import LOWER, encode_pieces, raw_bytes, small_batches
from orderlens.session import fresh_run_folder

#: Terms are runs of ASCII letters and characters beyond ASCII.
IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
COUNT_SCHEMA = "lang string, term string, source string, documents long, n long"
MIN_DOCUMENTS = 30
SMOOTHING = 5
PARTS = 1_000_000_000


def distinct_texts(docs: DataFrame) -> DataFrame:
    """(lang, text, held): each text once per language, with the copies that each source holds."""
    keyed = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text"))).withColumn("digest", F.sha2("text", 256))
    held = (keyed.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies"))
            .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("held")))
    return keyed.groupBy("lang", "digest").agg(F.first("text").alias("text")).join(held, ["lang", "digest"]).select("lang", "text", "held")


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Codes of all terms in order, the distinct terms, and where each text's terms begin."""
    data, offsets = raw_bytes(texts)
    data = LOWER[data]
    kept = IN_TERM[data]
    begins = kept.copy()
    begins[1:] &= ~kept[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = kept[edges]
    starts = np.flatnonzero(begins)
    codes, distinct = encode_pieces(data[kept], np.append((np.cumsum(kept) - kept)[starts], kept.sum()))
    return codes, distinct, np.searchsorted(starts, offsets)


def runs(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order with the sum of each value."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def term_counts(texts: DataFrame) -> DataFrame:
    """(lang, term, source, documents, n) of every term in the collapsed texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            codes, distinct, splits = split_terms(batch.column("text"))
            size = max(1, len(distinct))
            # How often each text holds each of its terms.
            pairs, times = runs(np.repeat(np.arange(batch.num_rows), np.diff(splits)) * size + codes, np.ones(len(codes), np.int64))
            begins = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * size)
            # One entry per text and source that holds it.
            held = batch.column("held")
            text = np.repeat(np.arange(batch.num_rows), pc.list_value_length(held).to_numpy())
            entries = held.flatten()
            copies = entries.field("copies").to_numpy()
            groups = pa.StructArray.from_arrays([batch.column("lang").take(pa.array(text)), entries.field("source")], ["lang", "source"]).to_pylist()
            numbers: dict[tuple[str, str], int] = {}
            group = np.fromiter((numbers.setdefault((g["lang"], g["source"]), len(numbers)) for g in groups), np.int64, len(groups))
            lengths = np.diff(begins)[text]
            chosen = np.arange(lengths.sum()) + np.repeat(begins[text] - (np.cumsum(lengths) - lengths), lengths)
            weight = np.repeat(copies, lengths)
            keys, documents, n = runs(np.repeat(group, lengths) * size + pairs[chosen] % size, weight, times[chosen] * weight)
            of = pa.array(keys // size)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang for lang, _ in numbers], pa.string()).take(of), distinct.take(pa.array(keys % size)).cast(pa.string()),
                 pa.array([source for _, source in numbers], pa.string()).take(of), pa.array(documents), pa.array(n)],
                ["lang", "term", "source", "documents", "n"])

    counted = texts.select("lang", F.col("text").cast("binary").alias("text"), "held").mapInArrow(count, COUNT_SCHEMA)
    return counted.groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed parts per billion, at least 1; decimals hold every product exactly."""
    whole = F.greatest(total + SMOOTHING * terms, F.lit(1)).cast("decimal(20,0)")
    return 1 + F.call_function("div", (n + SMOOTHING).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)"), whole)


def pair_divergence(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): summed differences between each two sources of a language.

    ``shares`` has the terms that a source holds (lang, term, source, share) and ``groups``
    the constant share of all others (lang, source, terms, absent).  Each source's own terms
    are first set against the constant share of the other; terms that both hold then
    replace those two differences by the true one.
    """
    held = shares.groupBy("lang", "source", "share").agg(F.count("*").alias("n"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
    alone = held.join(other, "lang").where("source != item").groupBy("lang", "source", "item").agg(
        F.sum(F.abs(F.col("share") - F.col("item_absent")) * F.col("n")).alias("alone"), F.sum("n").alias("n_alone"))
    both = shares.join(groups.select("lang", "source", "absent"), ["lang", "source"])
    a = both.select("lang", "term", "source", F.col("share").alias("p"), F.col("absent").alias("p0"))
    b = both.select("lang", "term", F.col("source").alias("item"), F.col("share").alias("q"), F.col("absent").alias("q0"))
    shared = a.join(b, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item").agg(
        F.sum(F.expr("abs(p - q) - abs(p - q0) - abs(p0 - q)")).alias("shared"), F.count("*").alias("n_shared"))

    def swapped(df: DataFrame) -> DataFrame:
        rest = [c for c in df.columns if c not in ("source", "item")]
        return df.select(F.col("item").alias("source"), F.col("source").alias("item"), *rest)

    turned = swapped(alone).withColumnsRenamed({"alone": "back", "n_alone": "n_back"})
    pairs = groups.join(other, "lang").where("source < item")
    for part in (alone, turned, shared):
        pairs = pairs.join(part, ["lang", "source", "item"], "left")
    pairs = pairs.na.fill(0)
    value = F.expr("alone + back + shared + (terms - n_alone - n_back + n_shared) * abs(absent - item_absent)").alias("value")
    found = pairs.select("lang", "source", "item", value)
    return found.unionByName(swapped(found))


def audit_sources(docs: DataFrame, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) per source of each language.

    Part ``pair`` ranks the other sources by the summed difference of all term shares; part
    ``term`` ranks the terms that the source uses more than its language does, up to
    ``top_terms``.  Null texts, languages and sources count as empty ones.  Repeated rows
    count one by one.  A language without kept terms has pairs with value 0.
    """
    spark, folder = docs.sparkSession, fresh_run_folder(docs.sparkSession, "source_divergence")
    by_term = term_counts(distinct_texts(docs)).groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("held"))
    by_term.where(F.col("documents") >= MIN_DOCUMENTS).write.parquet(f"{folder}/terms")
    kept = spark.read.parquet(f"{folder}/terms")
    counts = kept.select("lang", "term", F.col("n").alias("lang_n"), F.explode("held").alias("h")).select("lang", "term", "lang_n", "h.*")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    sources = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = sources.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups.withColumn("absent", share(F.lit(0), F.col("total"), F.col("terms"))).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "term", "source", share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"))
    terms = shares.where("share > lang_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                      (F.col("share") - F.col("lang_share")).alias("value"))
    pairs = pair_divergence(shares, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return top.unionByName(pairs.withColumn("rank", F.row_number().over(order)))
