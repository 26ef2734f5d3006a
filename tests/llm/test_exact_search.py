import math

import numpy as np
import pytest

from orderlens.llm import exact_search, queries

SCHEMA = "vec_id long, embedding array<float>, rank string, score string"


def brute_force(rows, step, k):
    """Every list of best matches, by comparing all pairs."""
    usable = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for query_id, query in {(i, tuple(v)) for i, v in usable if i is not None and i % step == 0}:
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i is None, i or 0) for i, v in usable if i != query_id)
        found += [(query_id, rank, None if missing else i, -score) for rank, (score, missing, i) in enumerate(scored[:k], 1)]
    return sorted(found, key=str)


def search(spark, rows, step=5, k=7):
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, exact_search.best_matches(table, step, k).collect()), key=str)


def test_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, np.float32(rng.normal(size=8)).tolist()) for i in range(60)]
    rows += [(100 + i, rows[5][1]) for i in range(12)]  # ties
    rows += [(200, None), (205, [1.0, None]), (210, [float("nan")] * 8), (215, [float("inf")] * 8), (220, []), (225, [0.0] * 8),
             (230, [2.5]), (235, [1.0] * 12), (240, [3e6, -3e6, 1.5]), (None, rows[5][1]), (7, rows[7][1])]
    assert search(spark, rows) == brute_force(rows, 5, 7)


def test_components_beyond_32_bits(spark):
    rng = np.random.default_rng(6)
    rows = [(i, np.float32(rng.normal(size=4)).tolist()) for i in range(40)]
    rows += [(50, [1e8, 0.5, 0.0, 0.0]), (51, [-7e6, 1.0, 2.0, 0.0]), (52, [3e6, 3e6, -3e6, 1.0]), (53, [0.0, 0.0, 0.0, 2.0 ** 45])]
    assert search(spark, rows) == brute_force(rows, 5, 7)


def test_scores_beyond_64_bits(spark):
    found = search(spark, [(0, [1e30, 1.0]), (1, [1e30, 1.0]), (2, [-1e30, 1.0]), (3, [0.0, 1.0])])
    assert found == [(0, 1, 1, 2 ** 63 - 1), (0, 2, 3, 64 * 64), (0, 3, 2, -2 ** 63)]


def test_ties_of_opposite_vectors(spark):
    rows = [(0, [1000.0]), *((i, [-1000.0]) for i in range(600, 0, -1))]
    assert search(spark, rows, 1000) == brute_force(rows, 1000, 7)


def test_fewer_rows_than_places(spark):
    rows = [(0, [1.0, 0.5]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])]
    assert search(spark, rows) == brute_force(rows, 5, 7)
    assert search(spark, []) == []
    assert search(spark, [(0, None)]) == []


def test_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "CANDIDATES_PER_BLOCK", 50)
    monkeypatch.setattr(exact_search, "QUERIES_PER_BLOCK", 10)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 16))
    rows = [(i, np.float32(centres[i % 5] + 0.1 * rng.normal(size=16)).tolist()) for i in range(400)]
    assert search(spark, rows, 4) == brute_force(rows, 4, 7)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_whole_table(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, queries.nearest_vectors(spark, root).collect()), key=str) == brute_force(rows, 20, 20)


def test_clustered_vectors_are_mostly_skipped():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 32))
    rows = np.floor(64 * (centres[np.arange(8_000) % 40] + 0.05 * rng.normal(size=(8_000, 32))))
    pivots = exact_search.pick_pivots(list(rows[:2_000].astype(np.int32)))
    table = exact_search.angles(rows, pivots)
    bounds = np.linalg.norm(rows, axis=1) * np.linalg.norm(rows[0]) * np.cos(np.abs(table - table[0]).max(axis=1))
    twentieth = np.sort(rows @ rows[0])[-20]
    assert (bounds >= twentieth).mean() < 0.1
