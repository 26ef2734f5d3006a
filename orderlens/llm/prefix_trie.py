"""A trie of the turns that conversations begin with, built by halving its depth.

Every prefix is named by a digest of its turns.  The trie is cut at half its depth, which
leaves an upper trie and a forest below the cut prefixes; both are cut again in the same
way, all parts of one size at once.  Each cut first grafts the totals of the forest
below a cut prefix onto that prefix.  After the last cut every node holds the total of
its subtree, so a trie of depth d takes about log2(d) steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import fresh_run_folder

NAME = ["depth", "a", "b"]
END_SCHEMA = "depth long, a long, b long, ends_sha256 string"


def number_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, digest, bytes): turns counted from 1 by ``turn``, null first, then role and text."""
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    content = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    return turns.select("conv_id", F.row_number().over(order).cast("long").alias("depth"), F.sha2(content, 256).alias("digest"),
                        F.octet_length("text").cast("long").alias("bytes"))


def prefixes(sequences: DataFrame, halvings: int) -> DataFrame:
    """Every prefix of every sequence, the empty one included.

    ``sequences`` has (conv_id, depth, digest, bytes) with a row of depth 0 each.  The result
    adds the prefix's name (a, b), its parent's name (up_a, up_b), whether the sequence ends
    there, and the names of its ancestors at the cuts.
    """
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    named = sequences.select("conv_id", "depth", "bytes", *(
        F.bit_xor(F.when(F.col("depth") > 0, digest).otherwise(0)).over(by_depth).alias(name)
        for name, digest in (("a", F.xxhash64("depth", "digest")), ("b", F.xxhash64("digest", "depth")))))

    def ancestor(half: int) -> Column:
        at_cut = F.when(F.col("depth") % (2 * half) == half - 1, F.struct("a", "b"))
        return F.last(at_cut, ignorenulls=True).over(by_depth.rowsBetween(Window.unboundedPreceding, -1))

    return named.select("*", F.lag("a").over(by_depth).alias("up_a"), F.lag("b").over(by_depth).alias("up_b"),
                        F.lead("depth").over(by_depth).isNull().alias("ends"), F.array(*(ancestor(1 << i) for i in range(halvings))).alias("cuts"))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conv_ids per name.  The ids stream through the
    digest in order, so a name shared by very many conversations needs no more memory."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state, done = None, None, []
        for batch in batches:
            for *key, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if key != name:
                    if state:
                        done.append((*name, state.hexdigest()))
                    name, state = key, sha256(str(conv_id).encode())
                else:
                    state.update(f",{conv_id}".encode())
            yield rows(done)
            done = []
        if state:
            yield rows([(*name, state.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = [*zip(*done)] or [()] * 4
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())], [*NAME, "ends_sha256"])

    return ends.select(*NAME, "conv_id").repartition(*NAME).sortWithinPartitions(*NAME, "conv_id").mapInArrow(digest, END_SCHEMA)


def conversation_trie(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations (conv_id, turn, role, text).

    Columns: conv_id (the smallest one that begins so), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens (bytes of all repeated turns in the subtree) and
    ends_sha256 (digest of the conversations that end there).  ``members`` may name further
    conversations (conv_id), which have no turns.

    Null roles and texts count as empty, rows without a conv_id are left out, and repeated
    rows are turns of their own.  Without conversations there is no node, not even a root.
    """
    spark, folder = conversations.sparkSession, fresh_run_folder(conversations.sparkSession, "prefix_trie")
    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    turns = written(number_turns(conversations), "turns")
    every = turns.select("conv_id") if members is None else turns.select("conv_id").union(members.where("conv_id is not null").select("conv_id"))
    starts = every.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit("").alias("digest"), F.lit(0).cast("long").alias("bytes"))
    halvings = (turns.agg(F.max("depth")).first()[0] or 0).bit_length()
    found = written(prefixes(turns.unionByName(starts), halvings), "prefixes")
    members = found.groupBy(*NAME).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = written(members.join(found.drop("ends"), [*NAME, "conv_id"]), "nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    totals = written(nodes.join(children, NAME, "left").join(end_digests(found.where("ends")), NAME, "left").select(
        *NAME, "conv_id", "up_a", "up_b", "cuts", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")), "values")
    for i in reversed(range(halvings)):
        totals = written(graft(totals, i), f"cut_{i}")
    parents = totals.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return totals.join(parents, ["depth", "up_a", "up_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def graft(nodes: DataFrame, i: int) -> DataFrame:
    """Cut all parts of 2 ** (i + 1) levels in half and add the totals below each cut to the prefix above it."""
    half = 1 << i
    within = F.col("depth") % (2 * half)
    below = nodes.where(within >= half).groupBy(
        (F.col("depth") - within + half - 1).alias("depth"), F.col("cuts")[i]["a"].alias("a"), F.col("cuts")[i]["b"].alias("b")).agg(
        F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
    return nodes.join(below, NAME, "left").withColumns({
        "n_leaves": F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)),
        "saved_tokens": F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))}).drop("more_leaves", "more_saved")
