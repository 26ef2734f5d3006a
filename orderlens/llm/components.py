"""Connected components of a link table, by alternating star steps.

Every step is a grouped minimum and a join, so links stay distributed.  Each
pass hangs the neighbours of a node on the smallest one, until every component
is a star around its smallest node.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import fresh_run_folder


def union_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of rows a[i] and b[i]; the smallest label wins."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        high = np.maximum(labels[a], labels[b])
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]
    return labels


def link_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b) but the roots; root is the smallest node reachable.

    Links may repeat, name a node twice or come in either direction.  Each pass is
    written to the shared folder, so a lost executor repeats one pass at most.
    """
    spark = links.sparkSession
    folder = fresh_run_folder(spark, "components")
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ordered.write.parquet(f"{folder}/0")
    current, step = spark.read.parquet(f"{folder}/0"), 0
    while True:
        # Larger neighbours move to the smallest neighbour of their node.
        both = current.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            current.select(F.col("b").alias("node"), F.col("a").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        # Smaller neighbours and the node itself move to the smallest one.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
        step += 1
        small.select("link.*").where("a != b").distinct().write.parquet(f"{folder}/{step}")
        after = spark.read.parquet(f"{folder}/{step}")
        if after.count() == current.count() and after.subtract(current).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        current = after
