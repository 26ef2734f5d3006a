"""Exact search for the vectors with the highest inner product, by a table of pivot angles.

The angles of every vector to a fixed set of pivots are computed once.  For a query
and a candidate, the largest difference between their angles to one pivot is a lower
bound on the angle between them, and so bounds their inner product from above.
Candidates are evaluated in the order of that bound, until it falls below the
score of the last place: no candidate behind it can enter the list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 64
PIVOTS = 64
#: Vectors among which the pivots are picked.
PIVOT_SAMPLE = 2_000
#: Scores beyond 64 bits count as the largest or smallest number of 64 bits.
LARGEST = (1 << 63) - 1
CANDIDATES_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 4_096
FIRST_STEP = 256
#: Slack for the rounding of angles held as 32-bit floats.
SLACK = 1e-5


def scaled(vectors: pa.Array) -> list[np.ndarray]:
    """Every vector with its components x as the integers floor(SCALE * x), held as doubles if 32 bits are too few."""
    rows = (np.floor(v.values.to_numpy(zero_copy_only=False).astype(np.float64) * SCALE) for v in vectors)
    return [row.astype(np.int32) if np.abs(row).max(initial=0) < 2 ** 31 else row for row in rows]


def matrix(vectors: list[np.ndarray], width: int = 0) -> np.ndarray:
    """Vectors as rows, the shorter ones padded with zeros."""
    table = np.zeros((len(vectors), max([width, *map(len, vectors)])), np.float64)
    for row, vector in zip(table, vectors):
        row[:len(vector)] = vector
    return table


def angles(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Angle of every row to every pivot; a zero vector counts as orthogonal to all."""
    width = min(rows.shape[1], pivots.shape[1])
    norms = np.linalg.norm(rows, axis=1)[:, None] * np.linalg.norm(pivots, axis=1)
    return np.arccos(np.clip(rows[:, :width] @ pivots[:, :width].T / np.maximum(norms, 1e-300), -1, 1)).astype(np.float32)


def pick_pivots(sample: list[np.ndarray]) -> np.ndarray:
    """Up to PIVOTS sample vectors, each the one farthest from those picked before."""
    rows = matrix(sample)
    picked, nearest = [0], angles(rows, rows[:1])[:, 0]
    while len(picked) < min(PIVOTS, len(rows)):
        picked.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, angles(rows, rows[picked[-1:]])[:, 0])
    return rows[picked]


def products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products; integers take over where doubles would round, and unbounded ones where 64 bits are too few."""
    if np.abs(rows).max(initial=0) * np.abs(query).max(initial=0) * rows.shape[1] < 2 ** 53:
        return (rows @ query).astype(np.int64)
    fits = np.abs(rows) @ np.abs(query) < 2 ** 62
    # A component cut here meets only zeros, or the product would not fit.
    cut_rows, cut_query = (np.clip(x, -2 ** 62, 2 ** 62).astype(np.int64) for x in (rows, query))
    scores = np.where(fits, cut_rows @ cut_query, 0)
    for i in np.flatnonzero(~fits):
        score = sum(int(x) * int(y) for x, y in zip(rows[i].tolist(), query.tolist()))
        scores[i] = max(-LARGEST - 1, min(score, LARGEST))
    return scores


def upper_bounds(sizes: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Highest possible inner products of vectors with these products of norms that are at least so far apart."""
    return np.maximum(sizes * (np.cos(np.maximum(apart - SLACK, 0)) + 1e-9) + 1e-6, -LARGEST - 1)


def best_of_block(query: np.ndarray, rows: np.ndarray, bounds: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the k best rows, ties to smaller ids, found in the order of their bounds."""
    order = np.argsort(-bounds, kind="stable")
    places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, step = 0, max(FIRST_STEP, k)
    while start < len(order) and (len(scores) < k or bounds[order[start]] >= scores[-1]):
        taken = order[start:start + step]
        places, scores = np.append(places, taken), np.append(scores, products(rows[taken], query))
        best = np.lexsort((ids[places], -scores))[:k]
        places, scores = places[best], scores[best]
        start, step = start + step, 2 * step
    return places, scores


def pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """(vec_id, vector, wide, angles) of every row; integers and angles as packed bytes, ``wide`` ones as doubles."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = scaled(batch.column("embedding"))
            table = angles(matrix(rows, 1), pivots)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([r.tobytes() for r in rows], pa.binary()), pa.array([r.dtype == np.float64 for r in rows], pa.bool_()),
                 pa.array([a.tobytes() for a in table], pa.binary())],
                ["vec_id", "vector", "wide", "angles"])

    return vectors.mapInArrow(measure, "vec_id long, vector binary, wide boolean, angles binary")


def best_matches(vectors: DataFrame, query_step: int, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the highest score per query.

    ``vectors`` has (vec_id, embedding).  Queries are the rows whose vec_id is divisible
    by ``query_step``; all rows with another vec_id are their candidates.  The score is
    the inner product of the scaled integer vectors.  Ties go to the smaller vec_id, null
    last.  Vectors that are null or hold null, NaN or infinite components take no part.
    Of vectors with different lengths, the shorter one counts as padded with zeros.
    Scores beyond 64 bits count as the largest or smallest number of 64 bits.  A
    repeated query row gives one list; repeated candidates count one by one.
    """
    usable = vectors.where(F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    sample = usable.select("embedding", F.xxhash64("embedding").alias("place")).orderBy("place").limit(PIVOT_SAMPLE).toArrow()
    schema = "query long, query_id long, vec_id long, score long"
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    table = pivot_table(usable, pick_pivots(scaled(sample.column("embedding").combine_chunks())))
    # Blocks of candidates meet blocks of queries; both have bounded sizes.
    n = vectors.count()
    candidate_blocks, query_blocks = -(-n // CANDIDATES_PER_BLOCK), -(-n // (query_step * QUERIES_PER_BLOCK))
    own = F.xxhash64("vec_id", "vector")
    candidates = table.select("*", F.pmod(own, F.lit(candidate_blocks)).alias("c"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q"))
    queries = table.where(F.col("vec_id") % query_step == 0).distinct().select(
        "*", own.alias("query"), F.explode(F.sequence(F.lit(0), F.lit(candidate_blocks - 1))).alias("c"), F.pmod(own, F.lit(query_blocks)).alias("q"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            unpacked = [[np.frombuffer(v, np.float64 if wide else np.int32) for v, wide in zip(t["vector"].to_pylist(), t["wide"].to_pylist())]
                        for t in (asked, held)]
            width = max(len(v) for side in unpacked for v in side)
            asking, rows = matrix(unpacked[0], width), matrix(unpacked[1], width)
            near, far = (np.frombuffer(b"".join(t.column("angles").to_pylist()), np.float32).reshape(t.num_rows, -1).T.copy() for t in (asked, held))
            norms = np.linalg.norm(rows, axis=1)
            real_ids = held.column("vec_id").to_pylist()
            ids = np.array([np.iinfo(np.int64).max if i is None else i for i in real_ids])
            for i, (query, query_id) in enumerate(zip(asked.column("query").to_pylist(), asked.column("vec_id").to_pylist())):
                apart = np.zeros(len(rows), np.float32)
                for to_query, to_rows in zip(near[:, i], far):
                    np.maximum(apart, np.abs(to_rows - to_query), out=apart)
                bounds = upper_bounds(norms * np.linalg.norm(asking[i]), apart)
                others = np.flatnonzero(ids != query_id)
                places, scores = best_of_block(asking[i], rows[others] if len(others) < len(ids) else rows, bounds[others], ids[others], k)
                found += [(query, query_id, real_ids[others[p]], int(s)) for p, s in zip(places, scores)]
        columns = [*zip(*found)] or [()] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query", "query_id", "vec_id", "score"])

    found = queries.groupBy("c", "q").cogroup(candidates.groupBy("c", "q")).applyInArrow(search, schema)
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
