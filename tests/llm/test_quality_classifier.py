"""Held-out accuracy, the pair sum against its definition, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from orderlake.llm.quality_classifier import BUCKETS, STATISTICS, Machine, document_quality, learn, score


def test_pair_sum_equals_all_pairs():
    r = np.random.default_rng(1)
    m = Machine(r.normal(size=9), r.normal(size=(9, 3)))
    owner, index, value = np.array([0, 0, 0, 1, 1]), np.array([1, 4, 8, 0, 2]), r.normal(size=5)
    for text in (0, 1):
        own = np.flatnonzero(owner == text)
        pairs = sum(m.vectors[index[a]] @ m.vectors[index[b]] * value[a] * value[b] for a in own for b in own if a < b)
        assert np.isclose(m.raw(owner, index, value, 2)[0][text], (m.linear[index[own]] * value[own]).sum() + pairs)


def test_held_out_labels_are_met(spark, sf_mid):
    rows = document_quality(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id").where("held_out").collect()
    good = [r for r in rows if r.quality == 1]
    poor = [r for r in rows if r.quality == 0]
    assert np.mean([r.predicted for r in good]) > 0.95
    assert np.mean([r.predicted for r in poor]) < 0.25
    above = np.mean([a.score > b.score for a in good for b in poor])
    assert above > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (1, None, None), (None, "", -5), (2, "word " * 200_000, 3)], "doc_id long, text string, n_chars long").withColumn("score", F.lit("old"))
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    found = score(docs, learn(docs, labels)).collect()
    assert len(found) == 4 and all(0 <= r.score <= 1 for r in found)
    assert score(docs.limit(0), learn(docs.limit(0), labels)).collect() == []
    assert score(docs.drop("n_chars"), Machine(np.zeros(BUCKETS + STATISTICS), np.zeros((BUCKETS + STATISTICS, 2)))).first().score == 0.5
