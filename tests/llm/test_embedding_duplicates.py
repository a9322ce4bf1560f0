"""Links and components against a full comparison."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from orderlake.llm.embedding_duplicates import STARTS, audit, embedding_duplicates, near_duplicates, nearest_centres


def plain(rows, least=0.9):
    """(n_links, component) of each row, by comparing all pairs."""
    good = [e is not None and len(e) == 8 and all(x is not None and np.isfinite(x) for x in e) and any(e) for _, e in rows]
    v = np.array([np.array(e) / np.linalg.norm(e) if g else np.zeros(8) for (_, e), g in zip(rows, good, strict=True)])
    near = v @ v.T >= least
    np.fill_diagonal(near, False)
    root = np.array([i for i, _ in rows])
    while True:
        new = np.array([min([root[k], *root[near[k]]]) for k in range(len(rows))])
        if (new == root).all():
            return {i: (int(n), int(r)) for (i, _), n, r in zip(rows, near.sum(1), root, strict=True)}
        root = new


def test_made_up_vectors(spark):
    r = np.random.default_rng(4)
    base = r.normal(size=(60, 8))
    some = [b + r.normal(scale=0.12, size=8) for b in base for _ in range(5)]
    rows = [(i, [float(x) for x in e]) for i, e in enumerate(some)]
    n = len(rows)
    rows += [(n, None), (n + 1, [0.0] * 8), (n + 2, [float("nan")] + [1.0] * 7), (n + 3, [None] + [1.0] * 7), (n + 4, [1.0]), (n + 5, rows[9][1]), (n + 6, rows[9][1]), (n + 7, [float("inf")] * 8)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({"node": F.lit(1), "key": F.lit("k")})
    found = {x.vec_id: (x.n_links, x.component_id) for x in near_duplicates(docs).collect()}
    expected = plain(rows)
    assert found.keys() == expected.keys()
    assert all(found[i][0] <= expected[i][0] for i in found)
    assert sum(n for n, _ in found.values()) >= 0.98 * sum(n for n, _ in expected.values())
    assert near_duplicates(docs.limit(0)).collect() == []


def test_recall_of_a_folder(spark, sf_mid):
    vectors = spark.read.parquet(f"{sf_mid}/embeddings.parquet")
    assert audit(vectors, embedding_duplicates(spark, sf_mid)) >= 0.97


def test_links_outside_a_large_group(spark):
    r = np.random.default_rng(6)
    group = r.normal(size=(1, 16)) + r.normal(scale=0.1, size=(1000, 16))
    base = r.normal(size=(1000, 16))
    made_up = np.concatenate([group, base, base + r.normal(scale=0.1, size=base.shape)])
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(len(made_up)), "embedding": pa.array(list(made_up))}))
    found = {x.vec_id: x.n_links for x in near_duplicates(vectors).collect()}
    v = made_up / np.linalg.norm(made_up, axis=1, keepdims=True)
    expected = (v @ v.T >= 0.9).sum(axis=1) - 1
    print("links outside the group:", sum(found[i] for i in range(1000, 3000)), "of", expected[1000:].sum())
    assert found == dict(enumerate(expected.tolist()))


def test_recall_with_a_large_group_over_many_shards(spark):
    r = np.random.default_rng(8)
    noisy = lambda v, scale: v + r.normal(scale=scale, size=v.shape)
    group = noisy(np.repeat(r.normal(size=(1, 16)), 3000, axis=0), 0.2)
    base = r.normal(size=(6000, 16))
    made_up = np.concatenate([group, base, noisy(base, 0.25), r.normal(size=(3000, 16))])
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(len(made_up)), "embedding": pa.array(list(made_up))}))
    found = vectors.sparkSession.createDataFrame(near_duplicates(vectors).toArrow())
    recall = audit(vectors, found), audit(vectors.where("vec_id >= 3000"), found.where("vec_id >= 3000"))
    print("recall of all links and of those outside the large group:", recall)
    assert min(recall) >= 0.99
    assert max(recall) <= 1


def test_nearest_centres_through_leaders():
    r = np.random.default_rng(9)
    rows = lambda n: (x := r.normal(size=(n, 8))) / np.linalg.norm(x, axis=1, keepdims=True)
    for n, least in ((3, 1), (100, 1), (2500, 0.9)):  # up to 12 leaders are all followed
        v, centres = rows(200), rows(n)
        leader = (centres @ centres[: int(np.ceil(n**0.5))].T).argmax(axis=1)
        row, centre, rank = nearest_centres(v, centres, leader)
        expected = np.argsort(-(v @ centres.T), axis=1)[:, :STARTS]
        assert len(row) == expected.size
        assert (rank == np.tile(np.arange(expected.shape[1]), len(v))).all()
        assert np.mean([c in expected[k] for k, c in zip(row, centre, strict=True)]) >= least
