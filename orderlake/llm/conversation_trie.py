"""The tree of all beginnings that conversations share, with totals for each node.

A node is a distinct sequence of first turns; the conversations that begin with it are its
members. Sorted by their turns, the members of a node stand together, so a sorted stretch of
conversations (a shard) can finish every node that no border between shards runs through.
Those that a border may run through are the beginnings of the conversations chosen as borders:
the skeleton, a small tree that every task gets. Tasks give partial counts for skeleton nodes,
and adding them up finishes these too. Equal conversations are told apart by their id, so
borders also run through large groups of copies.

The skeleton is small at any size of the table: all conversations between two neighbouring
borders share the turns that the borders share, so on average it has no more nodes for each
border than a conversation has turns.

Null role, null text: empty. Turns without a conv_id belong to no conversation and are left
out. Repeated rows are turns of their own. Other columns are left out. An empty table has no
nodes, not even the root.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.stored import stored
from orderlake.llm.turns import filled, in_order, turn_digest

#: Bytes of a turn's digest.
KEY = 16
#: Conversations of a shard, fewest shards, and conversations drawn for each border.
SHARD, FEWEST, DRAWN = 200_000, 16, 8
#: Member ids of a skeleton node that make up one row on their way.
IDS = 50_000
NO_MEMBER = hashlib.sha256().hexdigest()


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order to one row per conversation: its digests one after the other, and its texts' sizes."""
    now, keys, sizes, done = None, [], [], []
    row = lambda: (now, b"".join(keys), np.array(sizes, "<u4").tobytes())
    table = lambda: pa.record_batch([pa.array([r[k] for r in done], t) for k, t in enumerate((pa.int64(), pa.binary(), pa.binary()))], names=["conv_id", "path", "sizes"])
    for b in batches:
        for conv, key, size in zip(*(c.to_pylist() for c in b.columns), strict=True):
            if conv != now:
                done += [row()] if now is not None else []
                now, keys, sizes = conv, [], []
            if key is not None:  # else the row only names a conversation
                keys.append(key)
                sizes.append(size)
        yield table()
        done.clear()
    if now is not None:
        done.append(row())
        yield table()


class Skeleton:
    """All beginnings of some paths as nodes 0, 1, ..., parents first; node 0 is the root."""

    def __init__(self, paths: list[bytes]) -> None:
        self.child: dict[tuple[int, bytes], int] = {}
        self.parent: list[int] = [-1]
        for path in paths:
            node = 0
            for at in range(0, len(path), KEY):
                step = (node, path[at : at + KEY])
                if step not in self.child:
                    self.child[step] = len(self.parent)
                    self.parent.append(node)
                node = self.child[step]


class _Node:
    """An open node. ``key``: its number in the skeleton, if it is there."""

    __slots__ = ("key", "depth", "size", "members", "least", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, key: int | None, depth: int, size: int) -> None:
        self.key, self.depth, self.size = key, depth, size
        self.members = self.children = self.leaves = self.saved = 0
        self.least: int | None = None
        self.ends: list[int] = []
        self.waiting: list[list] = []  # rows of finished children, which need this node's smallest member


#: node: number in the skeleton of a partial row, else null; up: that of the parent, else parent_conv_id is set.
PART = "node int, up int, shard int, piece int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, size long, ends string"
_TYPES = [pa.int32()] * 4 + [pa.int64()] * 8 + [pa.string()]
_NAMES = [c.split()[0] for c in PART.split(", ")]


def _digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() if ids else NO_MEMBER


def _finish(node: _Node, parent: _Node | None, up: int | None, shard: int, out: list[list]) -> None:
    """Close a node: write its row, or its partial counts, and add it to its parent."""
    if parent:
        parent.members += node.members
        parent.least = node.least if parent.least is None else min(parent.least, node.least)
    if node.key is not None:
        counts = [node.least, node.depth, None, node.members, node.children, node.leaves, node.saved, node.size]
        for piece, at in enumerate(range(0, max(1, len(node.ends)), IDS)):
            out.append([node.key, up, shard, piece, *counts, ",".join(map(str, node.ends[at : at + IDS]))])
            counts = [node.least, node.depth, None, 0, 0, 0, 0, node.size]
        return
    leaves = node.leaves or 1
    saved = node.saved + (node.members - 1) * node.size
    for row in node.waiting:
        row[6] = node.least
    out += node.waiting
    row = [None, up, None, None, node.least, node.depth, None, node.members, node.children, leaves, saved, None, _digest(node.ends)]
    parent.children += 1
    parent.leaves += leaves
    parent.saved += saved
    (out if up is not None else parent.waiting).append(row)


def _grow(skeleton: Skeleton):
    """Map: conversations sorted within shards to the nodes of each shard."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: list[_Node] = []
        path, shard, out = b"", None, []

        def close(depth: int) -> None:
            while len(open_) > depth:
                node = open_.pop()
                parent = open_[-1] if open_ else None
                _finish(node, parent, parent.key if parent else None, shard, out)

        def table() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [[]] * len(_NAMES)
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], names=_NAMES)

        for b in batches:
            for now, conv, new, sizes in zip(*(b.column(c).to_pylist() for c in ("shard", "conv_id", "path", "sizes")), strict=True):
                if now != shard:
                    close(0)
                    shard, path = now, b""
                    open_.append(_Node(0, 0, 0))
                same, least = 0, min(len(path), len(new))
                while same < least and path[same : same + KEY] == new[same : same + KEY]:
                    same += KEY
                close(1 + same // KEY)
                size = np.frombuffer(sizes, "<u4")
                for at in range(same, len(new), KEY):
                    key = skeleton.child.get((open_[-1].key, new[at : at + KEY])) if open_[-1].key is not None else None
                    open_.append(_Node(key, len(open_), int(size[at // KEY])))
                last = open_[-1]
                last.members += 1
                last.least = conv if last.least is None else min(last.least, conv)
                last.ends.append(conv)
                path = new
            yield table()
            out.clear()
        close(0)
        yield table()

    return grow


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of member lists in order to one digest for each node."""
    now, tool, done = None, None, []
    table = lambda: pa.record_batch([pa.array([n for n, _ in done], pa.int32()), pa.array([d for _, d in done], pa.string())], names=["node", "ends_sha256"])
    for b in batches:
        for node, ids in zip(b.column("node").to_pylist(), b.column("ends").to_pylist(), strict=True):
            if node == now:
                tool.update(b",")
            else:
                done += [(now, tool.hexdigest())] if tool else []
                now, tool = node, hashlib.sha256()
            tool.update(ids.encode())
        yield table()
        done.clear()
    if tool:
        done.append((now, tool.hexdigest()))
        yield table()


def _skeleton_rows(parts: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """Finished counts of the skeleton's nodes, children before parents; as small as the skeleton."""
    summed = parts.where("node IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("size").alias("size"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    found = {r["node"]: r.asDict() for r in summed.collect()}
    rows = []
    for node in sorted(found, reverse=True):
        own, up = found[node], found.get(skeleton.parent[node])
        own["n_leaves"] = own["n_leaves"] or 1
        own["saved_tokens"] += (own["n_convs"] - 1) * own["size"]
        if up:
            up["n_children"] += 1
            up["n_leaves"] += own["n_leaves"]
            up["saved_tokens"] += own["saved_tokens"]
        rows.append((node, own["conv_id"], own["depth"], up and up["conv_id"], own["n_convs"], own["n_children"], own["n_leaves"], own["saved_tokens"]))
    return rows


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root with none.

    turns: conv_id, turn, role and text. conversations: conv_id of those that count even if
    they have no turns. shard: conversations that one task sorts.

    conv_id: the smallest member; depth: turns; parent_conv_id: the parent's conv_id; n_convs:
    members; n_children; n_leaves: childless nodes below or here; saved_tokens: bytes of text
    that need not be processed again when members share their beginnings, here and below;
    ends_sha256: digest of the sorted ids, joined by commas, of members that end here.
    """
    spark = turns.sparkSession
    rows = filled(turns.where("conv_id IS NOT NULL"))
    if conversations is not None:
        names = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
        rows = rows.unionByName(names, allowMissingColumns=True)
    text_size = F.octet_length("text").alias("size")
    keyed = in_order(rows).select("conv_id", turn_digest().alias("key"), text_size)
    paths = stored(keyed.mapInArrow(_paths, "conv_id long, path binary, sizes binary"), "paths")

    shards = FEWEST + paths.count() // shard
    drawn = paths.orderBy(F.xxhash64("conv_id"), "conv_id").limit(DRAWN * shards).select("path", "conv_id").collect()
    borders = sorted((bytes(r["path"]), r["conv_id"]) for r in drawn)[DRAWN - 1 :: DRAWN]
    skeleton = Skeleton([path for path, _ in borders])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own = zip(b.column("path").to_pylist(), b.column("conv_id").to_pylist(), strict=True)
            yield b.append_column("shard", pa.array([bisect_right(borders, x) for x in own], pa.int32()))

    placed = paths.mapInArrow(place, "conv_id long, path binary, sizes binary, shard int")
    sorted_ = placed.repartition(shards, "shard").sortWithinPartitions("shard", "path", "conv_id")
    parts = stored(sorted_.mapInArrow(_grow(skeleton), PART), "nodes")

    counts = "node int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    known = spark.createDataFrame(_skeleton_rows(parts, skeleton), counts)
    ends = parts.where("node IS NOT NULL AND ends != ''").select("node", "shard", "piece", "ends")
    ends = ends.repartition("node").sortWithinPartitions("node", "shard", "piece").mapInArrow(_joined_ends, "node int, ends_sha256 string")
    above = known.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_MEMBER)))
    parents = known.select(F.col("node").alias("up"), F.col("conv_id").alias("_parent"))
    below = parts.where("node IS NULL").withColumnRenamed("ends", "ends_sha256").join(parents, "up", "left")
    below = below.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent"))
    return above.select(*COLUMNS).unionByName(below.select(*COLUMNS))
