"""Near-duplicate vectors by searches that walk over cells.

1. Every vector lies in the cell of the nearest of a set of centres. Centres are about as many
   as the vectors ask for, and are found through leaders, so neither cells nor the work for a
   vector grow with the table.
2. Every vector is compared with all vectors in the cells of its nearest centres.
3. It goes on in the cells around the nearest and the farthest vector found within the wanted
   range or a little below it, and around the nearest one of all as long as that gets nearer,
   until no new cell is found. A vector that was found by another searches that one's cell
   too, so links count at both ends.
4. Cosines that single precision cannot tell from the threshold are taken in double precision,
   so no link is below it. Cells return counts and spanning links, never all pairs of a group.

``audit`` compares the links of a share of vectors with those of a full search.

Equal vectors are one entry that counts its copies. Vectors that are null or zero, or have
null or non-finite components or another length than most, link with nothing and are their
own component. Repeated ids are separate vectors of that id. An empty table gives an empty
result.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.components import components
from orderlake.llm.stored import stored

#: Vectors of a cell on average, most centres, nearest centres that a search starts from, and leaders that lead to them.
CELL, CENTRES, STARTS, LEADERS = 1500, 65_536, 6, 12
#: Vectors of a cell, and searches in it, that one task compares; searches compared at once.
MOST, BLOCK = 4000, 500
#: A search also goes on from vectors that are this much below the range, to reach what lies behind them.
MARGIN = 0.05
#: Cosines of single precision that are this near the threshold are taken again; so many at once.
UNSURE, AT_ONCE = 1e-4, 100_000
#: What a row found in a cell tells of a node: links there, a cell to search next, or a node it is connected with.
LINKS, NEXT, JOINED = range(3)


def unit(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of length one, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def nearest_centres(v: np.ndarray, centres: np.ndarray, leader: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, centre and rank of the STARTS nearest centres, looked for under the LEADERS nearest leaders.

    ``leader`` numbers the leader of each centre; leaders are the first centres.
    """
    ahead = np.argsort(-(v @ centres[: leader.max() + 1].T), axis=1, kind="stable")[:, :LEADERS]
    near = np.full((*ahead.shape, STARTS), -2.0)
    which = np.zeros(near.shape, np.int64)
    for k in np.unique(ahead):
        own = np.flatnonzero(leader == k)
        row, slot = np.nonzero(ahead == k)
        there = v[row] @ centres[own].T
        best = np.argsort(-there, axis=1, kind="stable")[:, :STARTS]
        near[row, slot, : best.shape[1]] = np.take_along_axis(there, best, 1)
        which[row, slot, : best.shape[1]] = own[best]
    near, which = near.reshape(len(v), -1), which.reshape(len(v), -1)
    best = np.argsort(-near, axis=1, kind="stable")[:, :STARTS]
    row, rank = np.nonzero(np.take_along_axis(near, best, 1) > -2)
    return row, which[row, best[row, rank]], rank


def _cells(distinct: DataFrame) -> DataFrame:
    """Each vector with its home, the cell it lies in, and the cells where searches near it start."""
    n = distinct.count()
    k = min(CENTRES, max(1, ceil(n / CELL)))
    chosen = distinct.orderBy(F.xxhash64("node"), "node").limit(k).select("vector").toArrow()  # at most CENTRES vectors
    centres = unit(chosen.column("vector")).astype(np.float32) if n else np.zeros((1, 1), np.float32)
    leader = np.concatenate([(centres[at : at + 1000] @ centres[: ceil(k**0.5)].T).argmax(axis=1) for at in range(0, len(centres), 1000)])

    def assign(batches):
        for b in batches:
            if b.num_rows:
                row, centre, rank = nearest_centres(unit(b.column("vector")).astype(np.float32), centres, leader)
                yield pa.record_batch([b.column("node").take(pa.array(row)), pa.array(centre, pa.int64()), pa.array(rank == 0)], names=["node", "centre", "first"])

    rows = stored(distinct.select("node", "vector").mapInArrow(assign, "node long, centre long, first boolean"), "centres")
    cuts = rows.where("first").groupBy("centre").agg(F.ceil(F.count("*") / MOST).alias("cuts"))
    cell = lambda part: F.shiftleft("centre", 32) + part
    rows = rows.join(cuts, "centre")  # a centre without vectors has no cell
    all_cells = F.flatten(F.collect_list(F.transform(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1), cell)))
    home = F.max(F.when(F.col("first"), cell(F.pmod(F.xxhash64("node"), "cuts"))))
    return stored(distinct.select("node", "vector", "copies").join(rows.groupBy("node").agg(home.alias("home"), all_cells.alias("cells")), "node"), "nodes")


def _smallest(link: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The smallest value that each row links with; every row has a link."""
    order = np.argsort(values)
    return values[order][link[:, order].argmax(axis=1)]


def joined(link: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect the same nodes as a matrix of links between ``rows`` and ``columns``."""
    some, others = link.any(axis=1), link.any(axis=0)
    link, rows, columns = link[some][:, others], rows[some], columns[others]
    back = np.ascontiguousarray(link.T)
    a, b = rows, columns
    while len(a):
        new_a = np.minimum(a, _smallest(link, b))
        new_b = np.minimum(b, _smallest(back, new_a))
        if (new_a == a).all() and (new_b == b).all():
            break
        a, b = new_a, new_b
    node, root = np.concatenate([rows, columns]), np.concatenate([a, b])
    return node[node != root], root[node != root]


def links_between(q: np.ndarray, v: np.ndarray, near: np.ndarray, least: float) -> np.ndarray:
    """Which cosines reach ``least``, given the cosines ``near`` in single precision."""
    link = near >= least + UNSURE
    a, b = np.nonzero((near >= least - UNSURE) ^ link)
    for at in range(0, len(a), AT_ONCE):
        some, other = a[at : at + AT_ONCE], b[at : at + AT_ONCE]
        link[some, other] = np.einsum("qd,qd->q", q[some], v[other]) >= least  # the same from both ends
    return link


def _compare(least: float):
    """Searches in one cell: all its vectors against those that search it."""

    def run(members: pa.Table, searches: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int8), *[np.zeros(0, np.int64)] * 2, np.zeros(0))]
        add = lambda kind, node, other, value: found.append((np.full(len(node), kind, np.int8), node, other, value))
        if members.num_rows and searches.num_rows:
            members, searches = members.sort_by("node"), searches.sort_by("home")
            node, v, copies = members.column("node").to_numpy(), unit(members.column("vector")), members.column("copies").to_numpy().astype(float)
            lists, single = members.column("cells").combine_chunks(), v.astype(np.float32).T
            for at in range(0, searches.num_rows, BLOCK):
                some = searches.slice(at, BLOCK)
                who, q, before = some.column("node").to_numpy(), unit(some.column("vector")), some.column("near").to_numpy()
                near = q.astype(np.float32) @ single
                own = np.minimum(np.searchsorted(node, who), len(node) - 1)
                itself = np.flatnonzero(node[own] == who)
                near[itself, own[itself]] = -2
                link, best = links_between(q, v, near, least), near.max(axis=1)
                linked = np.flatnonzero(link.any(axis=1))
                add(LINKS, who[linked], who[linked], link[linked] @ copies)
                add(JOINED, *(x := joined(link, who, node)), np.zeros(len(x[0])))
                go = np.flatnonzero((best > -2) & ((best > before) | (best >= least - MARGIN)))
                row = np.concatenate([go, linked])
                via = np.concatenate([near[go].argmax(axis=1), np.where(link[linked], near[linked], 2).argmin(axis=1)])
                ahead = lists.take(pa.array(via))
                row = np.repeat(row, ahead.value_lengths().to_numpy())
                add(NEXT, who[row], ahead.flatten().to_numpy(), best[row].astype(float))
                homes, start = np.unique(some.column("home").to_numpy(), return_index=True)
                a, b = np.nonzero(np.logical_or.reduceat(link, start, axis=0))
                add(NEXT, node[b], homes[a], np.full(len(a), least))
        return pa.table(dict(zip(("kind", "node", "other", "value"), (np.concatenate(x) for x in zip(*found, strict=True)), strict=True)))

    return run


def _search(distinct: DataFrame, least: float) -> DataFrame:
    """What all searches find: kind, node, other and value."""
    nodes = _cells(distinct)
    members = nodes.toDF("node", "vector", "copies", "cell", "cells")
    visits = stored(nodes.select("node", F.explode("cells").alias("cell"), F.lit(-2.0).alias("near")), "visits")
    visited, found = visits.select("node", "cell"), None
    while True:
        parts = visits.groupBy("cell").agg(F.ceil(F.count("*") / MOST).alias("parts"))
        searches = visits.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("node", "cell"), "parts")).join(nodes.select("node", "vector", "home"), "node")
        each = parts.select("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
        there = members.join(each, "cell")
        new = there.groupBy("cell", "part").cogroup(searches.groupBy("cell", "part")).applyInArrow(_compare(least), "kind byte, node long, other long, value double")
        new = stored(new, "found")
        found = new if found is None else found.union(new)
        ahead = new.where(F.col("kind") == NEXT).groupBy("node", F.col("other").alias("cell")).agg(F.max("value").alias("near"))
        ahead = ahead.withColumn("best", F.max("near").over(Window.partitionBy("node"))).where((F.col("near") >= least - MARGIN) | (F.col("near") == F.col("best")))
        visits = stored(ahead.drop("best").join(visited, ["node", "cell"], "left_anti"), "visits")
        if visits.isEmpty():
            return found
        visited = visited.union(visits.select("node", "cell"))


def near_duplicates(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of vec_id and embedding.

    n_links: other vectors with a cosine of ``least`` or more; component_id: the smallest id
    reachable over links; kept: whether that is the row's own.
    """
    size = vectors.where("embedding IS NOT NULL").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = F.coalesce(
        (F.size("embedding") == (size["n"] if size else 0))
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("vector"))
    rows = stored(rows.withColumns({"row": F.monotonically_increasing_id(), "key": F.when(F.col("vector").isNotNull(), F.struct(F.xxhash64("vector"), F.hash("vector")))}), "vectors")
    distinct = rows.where("key IS NOT NULL").groupBy("key").agg(F.min("row").alias("node"), F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    distinct = stored(distinct, "distinct")
    found = _search(distinct, least)
    links = found.where(F.col("kind") == JOINED).select(F.col("node").alias("a"), F.col("other").alias("b"))
    others = found.where(F.col("kind") == LINKS).groupBy("node").agg(F.sum("value").cast("long").alias("others"))
    grouped = distinct.select("key", "node", "first", "copies").join(components(links), "node", "left").join(others, "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    ids = grouped.groupBy("component").agg(F.min("first").alias("smallest"))
    known = grouped.join(ids, "component").select("key", "smallest", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"))
    out = rows.join(known, "key", "left").select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("smallest", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def audit(vectors: DataFrame, found: DataFrame, least: float = 0.9, queries: int = 1000) -> float:
    """The share of links of up to ``queries`` vectors, chosen by a hash, that ``found`` has; by a full scan."""
    some = vectors.join(found.where("n_links IS NOT NULL").select("vec_id", "n_links"), "vec_id").where("embedding IS NOT NULL").orderBy(F.xxhash64("vec_id"), "vec_id").limit(queries).toArrow()
    if not some.num_rows:
        return 1.0
    wanted = unit(some.column("embedding"))

    def count(batches):
        for b in batches:
            if b.num_rows:
                yield pa.record_batch([pa.array(np.arange(len(wanted))), pa.array((wanted @ unit(b.column("embedding")).T >= least).sum(axis=1))], names=["query", "n"])

    true = vectors.where("embedding IS NOT NULL").select("embedding").mapInArrow(count, "query long, n long").agg(F.sum("n")).first()[0] - some.num_rows
    return sum(some.column("n_links").to_pylist()) / true if true else 1.0


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding with its links and its group of near-duplicates."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
