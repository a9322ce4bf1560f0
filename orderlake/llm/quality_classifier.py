"""A quality classifier for texts: a factorisation machine over words and structure.

Features of a text are its hashed words, statistics of its structure (case, digits, symbols,
line and word lengths, repeats) and its recorded length. The machine adds to a linear model
an interaction for every pair of features, as the product of two short vectors; the sum over
all pairs follows in linear time from the square of sums less the sum of squares.

It is fitted on at most ``sample`` labelled texts, chosen by a hash of their id, and scores
every text whole. Ids, labels, languages and sources are never inputs.

A null or empty text gets the score its few features give, like any other. Rows without an
id never teach. Repeated rows get the same score; an empty table gives an empty result;
without labels of both kinds the score is the share of good ones (a half with none).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.rolling import Stretches, by_size, byte_values, flat_bytes, words

#: Hashed words, statistics after them, length of a feature's vector, and the most labelled texts to learn from.
BUCKETS, STATISTICS, RANK, SAMPLE = 1 << 15, 13, 8, 6000

_KIND = np.zeros((256, 5), np.int64)  # upper case, lower case, digit, symbol, line end
_KIND[ord("A") : ord("Z") + 1, 0] = 1
_KIND[ord("a") : ord("z") + 1, 1] = 1
_KIND[ord("0") : ord("9") + 1, 2] = 1
_KIND[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'-"], 3] = 1
_KIND[10, 4] = 1


def features(data: np.ndarray, bounds: np.ndarray, n_chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature number and value, sorted by text, for one flat stretch of texts."""
    n = len(bounds) - 1
    start, end, text = words(data, bounds)
    hashes = Stretches(byte_values(data))(start, end)
    size = np.bincount(text, minlength=n).astype(float)
    key, count = np.unique(text.astype(np.int64) * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    owner, bucket = key // BUCKETS, key % BUCKETS
    value = np.sqrt(count / size[owner])
    per = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[bounds])
    bytes_ = np.maximum(1, np.diff(bounds))
    kinds = [per(_KIND[:, k][data]) for k in range(5)]
    letters = np.maximum(1, kinds[0] + kinds[1])
    some = np.maximum(1, size)
    distinct = np.bincount(owner, minlength=n)
    again = np.bincount(text[1:][(hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])], minlength=n)  # a word right after itself
    stats = np.stack([
        np.ones(n), kinds[0] / letters, kinds[2] / bytes_ * 5, np.minimum(1, kinds[3] / some), kinds[3] / bytes_ * 5, np.minimum(1, 20 * kinds[4] / some),
        np.minimum(2, bytes_ / some / 8), distinct / some, np.log1p(size) / 10, size < 20, size == 0, np.log1p(n_chars) / 12, again / some,
    ], axis=1)
    owner = np.concatenate([owner, np.repeat(np.arange(n), STATISTICS)])
    order = np.argsort(owner, kind="stable")
    index = np.concatenate([bucket, BUCKETS + np.tile(np.arange(STATISTICS), n)])
    return owner[order], index[order], np.concatenate([value, stats.ravel()])[order]


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, tuple]]:
    for batch in batches:
        for some in by_size(batch, "text"):
            recorded = some.column("_recorded").fill_null(0).to_numpy(zero_copy_only=False)
            yield some, features(*flat_bytes(some.column("text")), np.maximum(0, recorded))


@dataclass
class Machine:
    """A fitted model: score of a text = sigmoid(linear part + pair interactions)."""

    linear: np.ndarray
    vectors: np.ndarray
    constant: float = 0.0

    def raw(self, owner: np.ndarray, index: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        starts = np.searchsorted(owner, np.arange(n))
        parts = self.vectors[index] * value[:, None]
        sums = np.add.reduceat(parts, starts)
        squares = np.add.reduceat((parts**2).sum(1), starts)
        return np.add.reduceat(self.linear[index] * value, starts) + ((sums**2).sum(1) - squares) / 2 + self.constant, sums

    def scores(self, owner: np.ndarray, index: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(owner, index, value, n)[0], -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, rate: float = 0.1, seed: int = 3) -> Machine:
    """Learn from rows of feature numbers and values by adaptive gradient steps on small batches.

    Few rows are gone over more often, so that a small sample is fitted as closely as a large one.
    """
    pick, n_features = np.random.default_rng(seed), BUCKETS + STATISTICS
    model = Machine(np.zeros(n_features), pick.normal(0, 0.02, (n_features, RANK)))
    if len(set(good.tolist())) < 2:
        share = min(0.99, max(0.01, float(good.mean()))) if len(good) else 0.5
        return Machine(model.linear, model.vectors * 0, float(np.log(share / (1 - share))))
    seen_linear, seen_vectors = np.full(n_features, 1e-6), np.full((n_features, RANK), 1e-6)
    for _ in range(max(12, 40_000 // len(rows))):
        order = pick.permutation(len(rows))
        for at in range(0, len(order), 64):
            some = order[at : at + 64]
            index, value = (np.concatenate([rows[k][i] for k in some]) for i in (0, 1))
            owner = np.repeat(np.arange(len(some)), [len(rows[k][0]) for k in some])
            raw, sums = model.raw(owner, index, value, len(some))
            miss = ((1 / (1 + np.exp(-np.clip(raw, -30, 30)))) - good[some])[owner] / len(some)
            used, place = np.unique(index, return_inverse=True)
            step = np.bincount(place, miss * value) + 1e-5 * model.linear[used]
            seen_linear[used] += step**2
            model.linear[used] -= rate * step / np.sqrt(seen_linear[used])
            pull = miss[:, None] * (value[:, None] * sums[owner] - model.vectors[index] * value[:, None] ** 2)
            step = np.stack([np.bincount(place, pull[:, k]) for k in range(RANK)], axis=1) + 1e-4 * model.vectors[used]
            seen_vectors[used] += step**2
            model.vectors[used] -= rate / 5 * step / np.sqrt(seen_vectors[used])
    return model


def held_out() -> Column:
    """Ids whose labels are never learnt from: a fifth, by a checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Machine:
    """Fit on at most ``sample`` labelled documents outside the held-out fifth."""
    chosen = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").where(~held_out()).groupBy("doc_id").agg(F.max("quality").alias("_good"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, (owner, index, value) in _featured(batches):
            cuts = np.searchsorted(owner, np.arange(some.num_rows + 1)).astype(np.int32)
            yield pa.record_batch([some.column("doc_id"), some.column("_good"), pa.ListArray.from_arrays(cuts, pa.array(index.astype(np.int32))), pa.ListArray.from_arrays(cuts, pa.array(value.astype(np.float32)))], names=["doc_id", "good", "index", "value"])

    taught = docs.select(F.col("doc_id").cast("long"), "text", _length(docs).alias("_recorded")).join(F.broadcast(chosen), "doc_id")  # at most `sample` ids
    # a repeated id counts once, so no more than `sample` rows reach the driver
    found = taught.mapInArrow(rows, "doc_id long, good int, index array<int>, value array<float>").dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow()
    pairs = [(i.values.to_numpy(), v.values.to_numpy().astype(float)) for i, v in zip(found.column("index"), found.column("value"), strict=True)]
    return fit(pairs, found.column("good").to_numpy().astype(float))


def _length(docs: DataFrame) -> Column:
    """The recorded length, or the text's own where there is none."""
    own = F.length("text").cast("long")
    return F.coalesce(F.col("n_chars").cast("long"), own) if "n_chars" in docs.columns else own


def score(docs: DataFrame, model: Machine) -> DataFrame:
    """Add score (0 to 1, higher for better texts), replacing a column of that name."""
    kept = docs.drop("score", "_recorded")
    names = kept.columns

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, found in _featured(batches):
            yield pa.record_batch([*(some.column(n) for n in names), pa.array(model.scores(*found, some.num_rows))], names=[*names, "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields), "score double"])
    return kept.withColumn("_recorded", _length(docs)).mapInArrow(scored, schema)


def document_quality(spark: SparkSession, source_dir: str, least: float = 0.3) -> DataFrame:
    """Per document: whether its label was held out, its score, and 1 where that reaches ``least``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "n_chars")
    scored = score(docs, learn(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
