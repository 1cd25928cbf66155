"""Vector operators against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from judgeframe.llm.vector_duplicates import near_duplicate_vectors
from judgeframe.llm.vector_search import hilbert_keys, nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, n_links string"


def vectors() -> np.ndarray:
    rng = np.random.default_rng(4)
    free = rng.normal(size=(500, 16))
    near = free[:60] + rng.normal(scale=0.15, size=(60, 16))
    return np.concatenate([free, near, free[:20]])


def odd_rows() -> list[tuple]:
    return [(9001, None, ""), (9002, [0.0] * 16, ""), (9003, [float("nan")] * 16, ""), (9004, [None] * 16, ""), (9005, [1.0], ""),
            (None, vectors()[0].tolist(), "")]


def test_links_and_components(spark):
    found = vectors()
    rows = [(k, v.tolist(), "") for k, v in enumerate(found)] + odd_rows()
    result = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), leaf_rows=60, tile_rows=30).collect()}
    unit = found / np.linalg.norm(found, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    label = np.arange(len(found))
    for _ in range(20):
        label = np.where(close, label, len(found)).min(axis=1)
    for k in range(len(found)):
        assert (result[k].n_links, result[k].component_id, result[k].kept) == (close[k].sum() - 1, label[k], label[k] == k)
    assert all(result[k].n_links == 0 and result[k].kept for k in range(9001, 9006)) and len(result) == len(rows)
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nearest_vectors_are_found(spark):
    found = vectors()
    rows = [(k, v.tolist(), "") for k, v in enumerate(found)] + odd_rows()
    result = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=5, ranges=12).collect()
    scores = found @ found.T
    hits = 0
    for query in range(0, len(found), 20):
        own = sorted((r for r in result if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        np.testing.assert_allclose([r.score for r in own], scores[query, [r.vec_id for r in own]])
        best = sorted((k for k in range(len(found)) if k != query), key=lambda k: (-scores[query, k], k))[:5]
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 5 * len(range(0, len(found), 20))
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_small_tables_give_all_neighbours_asked_for(spark):
    for n in (21, 50):
        rows = [(k, v.tolist(), "") for k, v in enumerate(vectors()[:n])]
        result = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.lit(True), curves=2).collect()
        assert sorted((r.query_id, r.rank) for r in result) == [(k, rank) for k in range(n) for rank in range(1, 21)]


def test_equal_scores_go_to_the_smallest_ids(spark):
    found = np.random.default_rng(6).integers(0, 2, size=(900, 12)).astype(float)
    found[:, 0] = 1
    rows = [(k, v.tolist(), "") for k, v in enumerate(found)]
    result = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 30 == 0, k=10, ranges=3).collect()
    scores = found @ found.T
    for query in range(0, len(found), 30):
        best = sorted((k for k in range(len(found)) if k != query), key=lambda k: (-scores[query, k], k))[:10]
        assert [r.vec_id for r in sorted(result, key=lambda r: r.rank) if r.query_id == query] == best


def test_vectors_of_each_length_are_compared(spark):
    found = vectors()
    rows = [(k, v.tolist(), "") for k, v in enumerate(found[:60])] + [(100 + k, v[:8].tolist(), "") for k, v in enumerate(found[:30])]
    rows += [(200, found[0][:8].tolist(), ""), (201, (found[1][:8] * 1.001 + 1e-4).tolist(), "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    links = {r.vec_id: r for r in near_duplicate_vectors(docs).collect()}
    assert (links[200].component_id, links[201].component_id) == (100, 101) and links[0].component_id == 0
    near = nearest_vectors(docs, F.col("vec_id").isin(0, 200), k=40).collect()
    assert {r.vec_id for r in near if r.query_id == 200} == {*range(100, 130), 201}
    assert len(near) == 31 + 40 and all(r.vec_id < 60 for r in near if r.query_id == 0)


def test_hilbert_curve_moves_one_cell_at_a_time():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
