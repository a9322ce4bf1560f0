"""Near-duplicate texts by SimHash, with bit-sliced comparison of fingerprints.

A fingerprint has a bit set where over half of the hashes of a text's word shingles have it.
Fingerprints that differ in at most three bits are linked. Of four bands of 16 bits, one is
then equal in both, so only fingerprints with an equal band (or part of it) meet. Each such
group is stored as bit planes: plane k holds bit k of 64 fingerprints in one machine word. A
comparison runs down the planes and counts differences for 64 fingerprints at once with
carry-save counters; a block is abandoned when all its counts exceed the distance.

Equal fingerprints are one entry before any comparison, so copies cost nothing. A null or
empty text has the fingerprint zero, which links like any other. Repeated rows share a
component. A null id never names a component that has another id. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.components import components
from orderlake.llm.rolling import by_size, flat_bytes, words
from orderlake.llm.stored import stored

#: Fingerprints that a group should hold on average, and the most that are compared in one task.
GROUP, MOST = 256, 1024
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def fingerprints_of(data: np.ndarray, bounds: np.ndarray, shingle: int, seed: int = 42) -> np.ndarray:
    """The fingerprint of each text of one flat stretch."""
    start, end, text = words(data, bounds)
    out = np.zeros(len(bounds) - 1, np.uint64)
    if not len(start):
        return out
    # words in lower case, each followed by one space
    size = end - start
    at = np.concatenate([[0], np.cumsum(size + 1)])
    spaced = np.full(at[-1], 0x20, np.uint8)
    spaced[np.arange(size.sum()) + np.repeat(np.arange(len(size)), size)] = _LOWER[data[np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)]]
    flat = spaced.tobytes()
    first, last = np.searchsorted(text, np.arange(len(out))), np.searchsorted(text, np.arange(len(out)), "right")
    length = np.minimum(shingle, last - first)[text]
    begins = np.flatnonzero((np.arange(len(text)) + length <= last[text]) & ((length == shingle) | (np.arange(len(text)) == first[text])))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(flat[a:b], seed) for a, b in zip(at[begins].tolist(), (at[begins + length[begins]] - 1).tolist(), strict=True)], np.uint64)
    owner = text[begins]
    heads = np.flatnonzero(np.diff(owner, prepend=-1))
    counts = np.diff(np.append(heads, len(owner)))
    for k in range(64):
        ones = np.add.reduceat(((hashes >> np.uint64(k)) & np.uint64(1)).astype(np.int64), heads)
        out[owner[heads]] |= (2 * ones > counts).astype(np.uint64) << np.uint64(k)
    return out


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (a signed number with the same 64 bits)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in by_size(batch, "text"):
                found = fingerprints_of(*flat_bytes(some.column("text")), shingle)
                yield pa.record_batch([some.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def close(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs (i, j) of entries with at most ``radius`` (under 4) differing bits, itself included."""
    n = len(prints)
    width = -(-n // 64)
    bits = np.zeros((64, width * 64), np.uint8)
    bits[:, :n] = (prints[None, :] >> np.arange(64, dtype=np.uint64)[:, None]) & np.uint64(1)
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    flips = np.where(bits[:, :n], ~np.uint64(0), np.uint64(0))
    query, block = (x.ravel() for x in np.indices((n, width)))
    ones = np.zeros(n * width, np.uint64)
    twos, over = ones.copy(), ones.copy()
    empty = np.zeros(width, np.uint64)  # places behind the last fingerprint count as too far
    if n % 64:
        empty[-1] = ~np.uint64(0) << np.uint64(n % 64)
    over |= empty[block]
    for k in range(64):
        differ = planes[k][block] ^ flips[k][query]
        carry = ones & differ
        ones ^= differ
        over |= twos & carry
        twos ^= carry
        if k % 8 == 7:
            live = over != ~np.uint64(0)
            query, block, ones, twos, over = query[live], block[live], ones[live], twos[live], over[live]
    if radius < 3:
        over |= twos if radius < 2 else twos & ones
    if radius < 1:
        over |= ones
    hit = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, lane = np.nonzero(hit)
    return query[row], block[row] * 64 + lane


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest entry that each of n entries reaches; a is sorted, pairs go both ways and include (i, i)."""
    root, start = np.arange(n), np.searchsorted(a, np.arange(n))
    while True:
        new = np.minimum.reduceat(root[b], start)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _group_links(radius: int):
    def links(table: pa.Table) -> pa.Table:
        prints, node = table.column("fingerprint").to_numpy().view(np.uint64), table.column("node").to_numpy()
        a, b = close(prints, radius)
        order = np.argsort(a, kind="stable")
        root = roots(len(prints), a[order], b[order])
        far = root != np.arange(len(root))
        return pa.table({"a": node[far], "b": node[root[far]]})

    return links


def masks(n: int) -> list[int]:
    """Bit masks of which two fingerprints within three bits agree on one at least; longer for more fingerprints."""
    need = max(2, ceil(log2(max(2, n / GROUP))))
    if need <= 16:
        return [((1 << need) - 1) << (16 * band) for band in range(4)]
    deep = min(12, need - 16)
    found = []
    for band in range(4):  # an equal band leaves 48 bits with three differences: of four parts one is equal
        rest = [k for k in range(64) if k // 16 != band]
        found += [0xFFFF << (16 * band) | sum(1 << k for k in rest[12 * part : 12 * part + deep]) for part in range(4)]
    return found


def link_fingerprints(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """Links that connect what is within ``radius`` bits: columns a and b of nodes.

    distinct: fingerprint (each once) and node. Within a group only links that span its
    components are returned. A group beyond MOST entries is cut in parts, and each pair of
    parts is compared on its own.
    """
    if not 0 <= radius <= 3:
        raise ValueError("the distance must be from 0 to 3 bits")
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = [F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("key")) for k, m in enumerate(masks(distinct.count()))]
    rows = distinct.select("fingerprint", "node", F.inline(F.array(*keys)))
    large = rows.groupBy("mask", "key").count().where(F.col("count") > MOST).select("mask", "key", F.ceil(F.col("count") / MOST).cast("int").alias("cuts"))
    rows = rows.join(large, ["mask", "key"], "left").withColumn("cuts", F.coalesce("cuts", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("cuts")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    cells = rows.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    return cells.select("mask", "key", "low", "high", "fingerprint", "node").groupBy("mask", "key", "low", "high").applyInArrow(_group_links(radius), "a long, b long")


def simhash_components(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id reachable over links, for every row.

    docs: doc_id and text; other columns are left out.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    # a fingerprint that only null ids have gets a node of its own below all ids
    alone = F.lit(-(1 << 63)) + F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 62))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).select("fingerprint", "first", F.coalesce("first", alone).alias("node")), "distinct")
    found = components(link_fingerprints(distinct.select("fingerprint", "node"), radius))
    grouped = distinct.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.select("fingerprint", "component").join(ids, "component"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal digits and its group of near-duplicates."""
    found = simhash_components(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
