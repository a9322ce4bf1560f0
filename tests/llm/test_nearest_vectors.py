"""Neighbours against a comparison with every vector."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from orderlake.llm import nearest_vectors as nv


def frame(spark, ids, vectors):
    return spark.createDataFrame(pa.table({"vec_id": np.asarray(ids), "embedding": pa.array(list(vectors))}))


def test_all_candidates_where_they_are_few(spark):
    """Odd vectors take no part; equal scores go by id; the query itself is left out."""
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [1.0]), (8, [-1.0, 5.0]), (9, []), (None, [9.0, 9.0]), (10, [float("inf"), 1.0]), (8, [-1.0, 5.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({"cell": F.lit("x"), "rank": F.lit(1), "block": F.lit(None)})
    found = [tuple(r) for r in nv.nearest_vectors(vectors, vectors.where("vec_id IN (0, 3, 8)"), 4).orderBy("query_id", "rank").collect()]
    assert found == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 8, -1.0), (0, 4, 8, -1.0), (8, 1, 0, -1.0), (8, 2, 1, -2.0), (8, 3, 2, -2.0)]
    assert nv.nearest_vectors(vectors.limit(0), vectors, 4).collect() == []
    assert nv.nearest_vectors(vectors, vectors.limit(0), 4).collect() == []


def test_recall_with_a_very_common_vector(spark, monkeypatch):
    """A third of all rows are one vector, which fills several blocks and is searched in several tasks."""
    monkeypatch.setattr(nv, "BLOCK", 500)
    monkeypatch.setattr(nv, "SEARCHES", 60)
    r = np.random.default_rng(3)
    base = r.normal(size=(100, 16))
    v = np.concatenate([np.repeat(base[:1], 2500, axis=0), np.repeat(base, 50, axis=0) + r.normal(scale=0.4, size=(5000, 16))])
    ids = r.permutation(len(v))
    vectors = frame(spark, ids, v)
    queries = vectors.where("vec_id % 20 = 0")
    found = spark.createDataFrame(nv.nearest_vectors(vectors, queries).toArrow())
    assert nv.recall(vectors, queries, found) >= 0.93
    by_id = v[ids.argsort()]
    want = {}
    for q in range(0, len(v), 20):
        near = (by_id * by_id[q]).sum(axis=1)
        near[q] = -np.inf
        want[q] = near
    rows = found.toPandas()
    hits = 0
    for q, own in rows.groupby("query_id"):
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21))
        np.testing.assert_allclose(own["score"], want[q][own["vec_id"]], rtol=1e-12)
        assert own["score"].is_monotonic_decreasing
        hits += len(set(own["vec_id"]) & set(np.lexsort((np.arange(len(v)), -want[q]))[:20].tolist()))
    assert len(want) == rows["query_id"].nunique()
    assert hits >= 0.93 * 20 * len(want)


def test_recall_of_a_folder(spark, sf_mid):
    vectors = spark.read.parquet(f"{sf_mid}/embeddings.parquet")
    found = nv.embedding_neighbours(spark, sf_mid)
    assert nv.recall(vectors, vectors.where("vec_id % 20 = 0"), found) >= 0.9


def test_pairs_come_by_distance():
    r = np.random.default_rng(1)
    index = nv.MultiIndex(r.normal(size=(900, 6)), 9000)
    index.counts[:] = 1
    q = r.normal(size=6)
    left, right = index.distances(q)
    order = index.visit(q, index.k**2)
    assert sorted(order) == list(range(index.k**2))
    sums = (left[:, None] + right).ravel()[order]
    assert (np.diff(sums) >= -1e-12).all()
