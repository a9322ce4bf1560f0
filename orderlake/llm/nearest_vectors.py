"""The vectors with the largest inner products, found through an inverted multi-index.

1. Both halves of the vectors are clustered on their own, on a sample of at most 20,000. A
   vector lies in the cell named by its two nearest centroids; every vector is indexed.
2. A search goes through the cells in the order of their summed distance, where the distance of
   a half is its negative inner product with the centroid. A heap yields the pairs one by one.
3. It ends when the cells hold enough vectors. How many that takes is measured: for some
   queries the true neighbours are found by a full scan, and the searches go as far as these
   need to find the wanted share of them.
4. Vectors of the visited cells are compared with the query itself, in double precision.

Cells are gathered in blocks of bounded size, and large ones are cut, so that a common vector
makes no large task; blocks with many searches are searched in several tasks.

Vectors that are null, empty or zero, hold null or non-finite components, or have another length
than most, take no part, nor do rows without an id. Of rows that share an id, all can be found,
but one asks. Equal scores are ranked by the smaller id. Other columns are left out. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.stored import stored

#: Vectors that centroids are fitted on, most centroids of a half, and vectors of a cell on average below that.
SAMPLE, CENTROIDS, CELL = 20_000, 256, 64
#: Queries that a full scan answers first, and the share of their neighbours that searches must reach.
MEASURED, SHARE = 128, 0.96
#: Vectors of a block, searches that one task makes in it, and searches compared at once.
BLOCK, SEARCHES, AT_ONCE = 4000, 4000, 250
#: Inner products this close are compared again, always in the same order of additions.
NOISE = 1e-9

FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (doubles) of the rows that take part."""
    size = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = (F.size("embedding") == (size["n"] if size else 0)) & finite & F.exists("embedding", lambda x: x != 0)
    return vectors.where(good & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def centroids(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Means of k clusters (Lloyd's algorithm from random rows)."""
    c = x[np.random.default_rng(7).choice(len(x), k, replace=False)]
    for _ in range(rounds):
        own = nearest(x, c)
        counts = np.bincount(own, minlength=k)
        sums = np.stack([np.bincount(own, column, k) for column in x.T], axis=1) if x.shape[1] else c
        c = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], c)
    return c


def nearest(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    return ((c**2).sum(axis=1) - 2 * x @ c.T).argmin(axis=1)


class MultiIndex:
    """Centroids of both halves, and how many vectors each cell holds."""

    def __init__(self, sample: np.ndarray, vectors: int) -> None:
        self.half = sample.shape[1] // 2
        self.k = min(CENTROIDS, len(sample), max(1, ceil(sqrt(vectors / CELL))))
        self.left, self.right = (centroids(x, self.k) for x in (sample[:, : self.half], sample[:, self.half :]))
        self.counts = np.zeros(self.k**2, np.int64)

    def cells(self, x: np.ndarray) -> np.ndarray:
        return nearest(x[:, : self.half], self.left) * self.k + nearest(x[:, self.half :], self.right)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return -self.left @ query[: self.half], -self.right @ query[self.half :]

    def visit(self, query: np.ndarray, enough: int) -> list[int]:
        """Cells by summed distance until they hold ``enough`` vectors."""
        left, right = self.distances(query)
        by_left, by_right = left.argsort(kind="stable").tolist(), right.argsort(kind="stable").tolist()
        a, b, counts = left[by_left].tolist(), right[by_right].tolist(), self.counts
        heap, cells, k = [(a[0] + b[0], 0, 0)], [], self.k
        while heap and enough > 0:
            _, i, j = heappop(heap)
            if j == 0 and i + 1 < k:  # a row begins once the one before it has
                heappush(heap, (a[i + 1] + b[0], i + 1, 0))
            if j + 1 < k:
                heappush(heap, (a[i] + b[j + 1], i, j + 1))
            cell = by_left[i] * k + by_right[j]
            if counts[cell]:
                cells.append(cell)
                enough -= int(counts[cell])
        return cells

    def blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """For each cell its first block and how many it is cut into; small neighbours share one."""
        first, cuts = np.zeros(len(self.counts), np.int64), np.maximum(1, -(-self.counts // BLOCK))
        block, room = 0, BLOCK
        for cell, n in enumerate(self.counts.tolist()):
            if n > room:
                block, room = block + 1, BLOCK
            first[cell] = block
            if cuts[cell] > 1:
                block, room = block + int(cuts[cell]), BLOCK
            else:
                room -= n
        return first, cuts


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products row by row; equal rows give equal numbers."""
    return np.concatenate([(a[k : k + 50_000] * b[k : k + 50_000]).sum(axis=1) for k in range(0, max(1, len(a)), 50_000)])


def best(who: np.ndarray, q: np.ndarray, ids: np.ndarray, v: np.ndarray, k: int, allowed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of queries and vectors, and scores, of at least the k best of each query."""
    near = q @ v.T
    near[who[:, None] == ids] = -np.inf
    if allowed is not None:
        near[~allowed] = -np.inf
    if near.shape[1] > k:
        least = np.partition(near, -k, axis=1)[:, -k]
        near[near < (least - NOISE * np.maximum(1, np.abs(least)))[:, None]] = -np.inf
    a, b = np.nonzero(near > -np.inf)
    return a, b, scores(q[a], v[b])


def first_k(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best of each query: largest scores first, then smaller ids."""
    order = np.lexsort((ids, -score, query))
    new = np.flatnonzero(np.r_[True, query[order][1:] != query[order][:-1]][: len(order)])
    return order[np.arange(len(order)) - np.repeat(new, np.diff(np.r_[new, len(order)])) < k]


def full_scan(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """query_id, vec_id, score and cell of the k best for a bounded number of queries, compared with every vector."""
    who, q = queries.column("vec_id").to_numpy(), matrix(queries.column("vector"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
        for batch in batches:
            if batch.num_rows:
                ids = batch.column("vec_id").to_numpy()
                a, b, score = best(who, q, ids, matrix(batch.column("vector")), k)
                new = (who[a], ids[b], score, batch.column("cell").to_numpy()[b])
                held = [np.concatenate(x) for x in zip(held, new, strict=True)]
                kept = first_k(*held[:3], k)
                held = [x[kept] for x in held]
        yield pa.record_batch([pa.array(x) for x in held], names=["query_id", "vec_id", "score", "cell"])

    return ranked(vectors.mapInArrow(scan, FOUND + ", cell long"), k)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _enough(index: MultiIndex, vectors: DataFrame, queries: pa.Table, k: int) -> int:
    """Vectors that a search must come by to find the wanted share of true neighbours."""
    true = full_scan(vectors, queries, k).toArrow()  # k rows for each measured query
    if not true.num_rows:
        return k
    ask = dict(zip(queries.column("vec_id").to_pylist(), matrix(queries.column("vector")), strict=True))
    cells, needed = true.column("cell").to_numpy(), []
    by_query = true.column("query_id").to_numpy()
    for query, vector in ask.items():
        left, right = index.distances(vector)
        order = (left[:, None] + right).ravel().argsort(kind="stable")
        passed = np.empty(len(order), np.int64)
        passed[order] = np.cumsum(index.counts[order])
        needed.append(passed[cells[by_query == query]])
    return max(4 * k, int(np.quantile(np.concatenate(needed), SHARE, method="higher")))


def _search(k: int):
    def search(members: pa.Table, searches: pa.Table) -> pa.Table:
        """The best of one block for each search."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if members.num_rows and searches.num_rows:
            members = members.sort_by("vec_id")
            v = matrix(members.column("vector"))
            # of equal vectors only the first k can count, and one more where the query is among them
            rows = np.ascontiguousarray(v).view(np.dtype((np.void, v.shape[1] * 8))).ravel()
            order = np.argsort(rows, kind="stable")
            new = np.r_[True, rows[order][1:] != rows[order][:-1]]
            place = np.arange(len(v)) - np.maximum.accumulate(np.where(new, np.arange(len(v)), 0))
            use = np.sort(order[place <= k])
            v, ids, cells = v[use], members.column("vec_id").to_numpy()[use], members.column("cell").to_numpy()[use]
            names, cell = np.unique(cells, return_inverse=True)
            for at in range(0, searches.num_rows, AT_ONCE):
                some = searches.slice(at, AT_ONCE).combine_chunks()
                lists = some.column("cells").combine_chunks()
                wanted = np.zeros((some.num_rows, len(names) + 1), bool)
                listed = lists.flatten().to_numpy()
                column = np.minimum(np.searchsorted(names, listed), len(names) - 1)
                column = np.where(names[column] == listed, column, len(names))
                wanted[np.repeat(np.arange(some.num_rows), lists.value_lengths().to_numpy()), column] = True
                who = some.column("query_id").to_numpy()
                a, b, score = best(who, matrix(some.column("vector")), ids, v, k, wanted[:, cell])
                kept = first_k(who[a], ids[b], score, k)
                found.append((who[a][kept], ids[b][kept], score[kept]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (np.concatenate(x) for x in zip(*found, strict=True)), strict=True)))

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k nearest that each query finds, its own id left out.

    vectors and queries: vec_id and embedding.
    """
    spark = vectors.sparkSession
    rows = stored(usable(vectors), "vectors")
    ask = stored(usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    drawn = lambda df, n: df.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).toArrow()
    sample = drawn(rows, SAMPLE)
    if not sample.num_rows or ask.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = MultiIndex(matrix(sample.column("vector")), rows.count())

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                yield b.append_column("cell", pa.array(index.cells(matrix(b.column("vector")))))

    rows = stored(rows.mapInArrow(assign, "vec_id long, vector array<double>, cell long"), "cells")
    for r in rows.groupBy("cell").count().collect():  # at most CENTROIDS squared
        index.counts[r["cell"]] = r["count"]
    first, cuts = index.blocks()
    enough = _enough(index, rows, drawn(ask, MEASURED), k)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at, blocks, lists = [], [], []
            for n, q in enumerate(matrix(b.column("vector")) if b.num_rows else ()):
                cells = np.array(index.visit(q, enough), np.int64)
                cells = np.repeat(cells, cuts[cells])
                same = np.r_[0, np.flatnonzero(cells[1:] != cells[:-1]) + 1]
                part = np.arange(len(cells)) - np.repeat(same, np.diff(np.r_[same, len(cells)]))
                block = first[cells] + part
                order = block.argsort(kind="stable")
                names, begin = np.unique(block[order], return_index=True)
                blocks += names.tolist()
                lists += np.split(cells[order], begin[1:])
                at += [n] * len(names)
            take = pa.array(at, pa.int64())
            yield pa.record_batch([b.column("vec_id").take(take), b.column("vector").take(take), pa.array(blocks, pa.int64()), pa.array(lists, pa.list_(pa.int64()))], names=["query_id", "vector", "block", "cells"])

    visits = stored(ask.mapInArrow(visit, "query_id long, vector array<double>, block long, cells array<long>"), "visits")
    tasks = visits.groupBy("block").agg(F.ceil(F.count("*") / SEARCHES).alias("tasks"))
    layout = spark.createDataFrame(pa.table({"cell": np.arange(len(first)), "first": first, "cuts": cuts}))
    members = rows.join(layout, "cell").withColumn("block", F.col("first") + F.pmod(F.xxhash64("vec_id"), "cuts"))
    members = members.join(tasks, "block").withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)))
    searches = visits.join(tasks, "block").withColumn("task", F.pmod(F.xxhash64("query_id"), "tasks"))
    members, searches = members.select("block", "task", "vec_id", "vector", "cell"), searches.select("block", "task", "query_id", "vector", "cells")
    found = members.groupBy("block", "task").cogroup(searches.groupBy("block", "task")).applyInArrow(_search(k), FOUND)
    return ranked(found, k).select("query_id", "rank", "vec_id", "score")


def recall(vectors: DataFrame, queries: DataFrame, found: DataFrame, k: int = 20, most: int = 500) -> float:
    """The share of true neighbours that ``found`` has, for up to ``most`` queries chosen by a hash."""
    some = usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(most).toArrow()
    if not some.num_rows:
        return 1.0
    true = stored(full_scan(usable(vectors).withColumn("cell", F.lit(0).cast("long")), some, k).select("query_id", "vec_id"), "true-neighbours")
    return true.join(found.select("query_id", "vec_id").distinct(), ["query_id", "vec_id"], "left_semi").count() / max(1, true.count())


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
