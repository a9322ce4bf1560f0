"""Removal of every stretch of bytes that occurs more than once in a corpus.

The suffixes of all texts are put into buckets by their first bytes, and buckets are refined
until they tell strings of the wanted length apart, as in bucket-pointer refinement of a
suffix array:

1. Initial buckets hold equal short strings (q-grams). Only sampled offsets take part: of
   every window of the wanted length the q-gram with the smallest identifier, so equal
   windows send the same offset. Buckets with one member are finished.
2. Members of a shared bucket whose whole surroundings agree are repeated as far as any
   window over them reaches; they are settled together.
3. Where surroundings differ, the bucket is refined at every offset: the identifier for 2q
   bytes is made from those for q bytes at the offset and q bytes later, then used again for
   4q, up to the wanted length. Offsets that still share a bucket start a repeated string.

Identifiers are 64-bit hashes of the bytes, so equal strings of any two texts get the same
one without a global sort. Every row is a text of its own: two equal rows repeat each other.
A null text is empty, a null id counts as the smallest, an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import packed
from orderlake.llm.repeated_passages import sliding
from orderlake.llm.rolling import Stretches, by_size, byte_values, flat_bytes, scramble

#: What is known of the surroundings of an offset: all of it occurs twice; windows must be compared.
WHOLE, COMPARE = 1, 2
#: Bytes of text whose offsets are looked at together; their arrays then fit a processor's cache.
SLICE = 1 << 18


def refined(buckets: np.ndarray, offset: int) -> np.ndarray:
    """Buckets by twice as many bytes: each offset's bucket together with that of a later offset."""
    n = max(0, len(buckets) - offset)
    return scramble(buckets[:n] * np.uint64(0x9FB21C651E98DF25) + buckets[offset:])


class Sampled:
    """Buckets of one flat stretch of texts, its sampled offsets and their surroundings."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> None:
        sums = Stretches(byte_values(data))
        self.grams = sums.windows(gram) | np.uint64(1)
        reach = length - gram
        n = max(0, len(data) - length + 1)
        self.least = sliding(self.grams, reach + 1, np.minimum)[:n] if n else np.zeros(0, np.uint64)
        for at in bounds[1:-1]:  # no window crosses from one text to the next
            self.least[max(0, at - length + 1) : at] = 0
        if n:
            rim = np.zeros(reach, np.uint64)
            over = sliding(np.concatenate([rim, self.least, rim]), reach + 1, np.maximum)
            self.at = np.flatnonzero(self.grams == over)
        else:
            self.at = np.zeros(0, np.int64)
        self.text = np.searchsorted(bounds, self.at, "right") - 1
        self.begin = np.maximum(bounds[self.text], self.at - reach)
        self.end = np.minimum(bounds[self.text + 1], self.at + length)
        place = (self.at - self.begin).astype(np.uint64) << np.uint64(32) | (self.end - self.at).astype(np.uint64)
        self.around = scramble(sums(self.begin, self.end) + scramble(place))


def _initial(length: int, gram: int, n: int):
    """Map: sampled offsets by bucket, with their surroundings and the bucket of documents."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            for some in by_size(batch, "text", SLICE):
                s = Sampled(*flat_bytes(some.column("text")), length, gram)
                yield [s.grams[s.at].view(np.int64), s.around.view(np.int64), some.column("_part").to_numpy()[s.text].astype(np.int64)]

    def send(columns: list[np.ndarray]) -> pa.RecordBatch:
        bucket, around, part = columns
        order = np.lexsort((around, bucket))
        bucket, around, part = bucket[order], around[order], part[order]
        state, several = _states(bucket, around, np.zeros(len(bucket), np.int64), np.zeros(len(bucket), bool))
        # what is settled here goes round the others; one member of each bucket meets those of other tasks
        first = np.zeros(len(bucket), bool)
        first[packed.groups(bucket)[0]] = True
        to = np.where(first, bucket.view(np.uint64), scramble(around.view(np.uint64) + part.view(np.uint64)))
        return packed.deal((to % np.uint64(n)).astype(np.int64), [bucket, around, part, state, several, ~first])

    return lambda batches: packed.gathered(entries(batches), send)


def _states(bucket: np.ndarray, around: np.ndarray, state: np.ndarray, several: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of members sorted by bucket and surroundings: their states, and whether the bucket has several surroundings."""
    start, end = packed.groups(bucket, around)
    if not len(start):
        return state, several
    size = end - start
    whole = np.repeat((size > 1) | (np.bitwise_or.reduceat(state, start) & WHOLE > 0), size)
    b_start, b_end = packed.groups(bucket)
    kinds = np.searchsorted(start, b_end) - np.searchsorted(start, b_start)
    several = np.repeat((kinds > 1) | np.logical_or.reduceat(several, b_start), b_end - b_start)
    one = np.zeros(len(bucket), bool)  # one of equal surroundings stands for all
    one[start] = True
    return state | whole * WHOLE | (several & one) * COMPARE, several


def _settled(table: pa.Table) -> pa.Table:
    """Reduce by bucket: surroundings that are settled or need comparing, for each bucket of documents."""
    bucket, around, part, state, several, passing = packed.unpack(table.column("packed").to_pylist(), 6)
    order = np.lexsort((around, bucket, passing))
    bucket, around, part, state, several, passing = (x[order] for x in (bucket, around, part, state, several, passing))
    meet = len(passing) - int(passing.sum())
    state[:meet] = _states(bucket[:meet], around[:meet], state[:meet], several[:meet].astype(bool))[0]
    some = state > 0
    return pa.Table.from_batches([packed.deal(part[some], [around[some], state[some]])])


def _refine(length: int, gram: int, n: int):
    """Reduce by bucket of documents: settled stretches, and windows by their refined bucket."""

    def refine(docs: pa.Table, settled: pa.Table) -> pa.Table:
        around, state = packed.unpack(settled.column("packed").to_pylist(), 2)
        if not docs.num_rows or not len(around):
            return packed.PACKED_ARROW.empty_table()
        order = np.argsort(around.view(np.uint64))
        around, state = around.view(np.uint64)[order], state[order]
        start, _ = packed.groups(around)
        around, state = around[start], np.bitwise_or.reduceat(state, start)
        texts = pa.record_batch([packed.unsqueezed(docs.column("text")), docs.column("_doc").combine_chunks(), docs.column("_tag").combine_chunks()], names=["text", "doc", "tag"])
        held: list[list[np.ndarray]] = []
        for some in by_size(texts, "text", SLICE):
            data, bounds = flat_bytes(some.column("text"))
            s = Sampled(data, bounds, length, gram)
            found = np.searchsorted(around, s.around).clip(max=len(around) - 1)
            mine = np.where(around[found] == s.around, state[found], 0)
            doc, tag = some.column("doc").to_numpy(), some.column("tag").to_numpy()
            whole = np.flatnonzero(mine & WHOLE)
            t = s.text[whole]
            held.append([s.around[whole].view(np.int64), doc[t], tag[t], s.begin[whole] - bounds[t], s.end[whole] - s.begin[whole], np.ones(len(t), np.int64)])
            compare = np.flatnonzero(mine & COMPARE)
            first = s.begin[compare]
            spans = s.at[compare] - first + 1
            at = np.repeat(first - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
            by = np.repeat(s.grams[s.at[compare]], spans)
            inside = at < len(s.least)
            at = at[inside]
            chosen = np.zeros(len(s.least), bool)
            chosen[at[s.least[at] == by[inside]]] = True
            at = np.flatnonzero(chosen)
            if not len(at):
                continue
            buckets, depth = Stretches(byte_values(data)).windows(gram), gram
            while depth * 2 <= length:
                buckets, depth = refined(buckets, depth), depth * 2
            if depth < length:
                buckets = refined(buckets, length - depth)
            t = np.searchsorted(bounds, at, "right") - 1
            held.append([buckets[at].view(np.int64), doc[t], tag[t], at - bounds[t], np.full(len(at), length), np.zeros(len(at), np.int64)])
        bucket, doc, tag, place, size, known = (np.concatenate(c) for c in zip(*held, strict=True))
        twice, first = _twice(bucket, known)
        to = np.where(first, bucket.view(np.uint64), scramble(bucket.view(np.uint64) + doc.view(np.uint64))) % np.uint64(n)
        return pa.Table.from_batches([packed.deal(to.astype(np.int64), [bucket, doc, tag, place, size, twice, ~first])])

    return refine


def _twice(bucket: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each entry is known to repeat, and whether it is the one of its bucket to meet others."""
    twice, first = known.astype(bool), np.zeros(len(bucket), bool)
    rest = np.flatnonzero(~twice)
    rest = rest[np.argsort(bucket[rest], kind="stable")]
    start, end = packed.groups(bucket[rest])
    twice[rest] = np.repeat(end - start > 1, end - start)
    first[rest[start]] = True
    return twice, first


def _repeats(n: int):
    """Reduce by refined bucket: the stretches that occur twice, back to their documents."""

    def repeats(table: pa.Table) -> pa.Table:
        bucket, doc, tag, place, size, twice, passing = packed.unpack(table.column("packed").to_pylist(), 7)
        twice = twice.astype(bool)
        meet = np.flatnonzero(passing == 0)
        found, _ = _twice(bucket[meet], np.zeros(len(meet), bool))
        twice[meet] |= found
        doc, tag, place, size = doc[twice], tag[twice], place[twice], size[twice]
        order = np.lexsort((place, doc))
        doc, tag, place, size = doc[order], tag[order], place[order], size[order]
        return pa.Table.from_batches([packed.deal((doc ^ tag) % n, [doc, tag, place, size])])

    return repeats


def _cut(names: list[str]):
    """Reduce by bucket of documents: the bytes that are left of each text."""

    def cut(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        doc, tag, place, size = packed.unpack(repeats.column("packed").to_pylist(), 4)
        order = np.lexsort((tag, doc))
        doc, tag, place, size = doc[order], tag[order], place[order], size[order]
        where = {(int(doc[a]), int(tag[a])): (a, b) for a, b in zip(*packed.groups(doc, tag), strict=True)}
        new: dict[str, list] = {"kept": [], "n_bytes": [], "n_removed": [], "n_spans": []}
        texts = packed.unsqueezed(docs.column("text")).to_pylist()
        for text, d, t in zip(texts, docs.column("_doc").to_pylist(), docs.column("_tag").to_pylist(), strict=True):
            text = text or b""
            kept, removed, spans = text, 0, 0
            if (d, t) in where:
                a, b = where[d, t]
                edges = np.zeros(len(text) + 1, np.int64)
                np.add.at(edges, place[a:b], 1)
                np.add.at(edges, place[a:b] + size[a:b], -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                removed, spans = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            for column, value in zip(new.values(), (kept, len(text), removed, spans), strict=True):
                column.append(value)
        types = {"kept": pa.binary(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64()}
        return pa.table({name: pa.array(new[name], types[name]) if name in new else docs.column(name) for name in names})

    return cut


def remove_repeated_bytes(docs: DataFrame, length: int = 400, gram: int = 100) -> DataFrame:
    """Per row: the bytes outside every string of ``length`` bytes that also starts elsewhere.

    docs: doc_id, text and any other columns. Returns all columns but the text, and kept
    (binary: a cut may fall inside a character), n_bytes, n_removed and n_spans, the number
    of maximal removed runs; these four replace columns of their names. gram: the bytes that
    initial buckets agree on, at most half of ``length``.
    """
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    n = packed.parts(docs)
    keyed = packed.with_keys(docs.drop(*added), n)
    buckets = keyed.select("text", "_part").mapInArrow(_initial(length, gram, n), packed.PACKED)
    settled = buckets.groupBy("part").applyInArrow(_settled, packed.PACKED)
    texts = packed.squeezed(keyed.select("_doc", "_tag", "_part", "text"))
    windows = texts.groupBy("_part").cogroup(settled.groupBy("part")).applyInArrow(_refine(length, gram, n), packed.PACKED)
    repeats = windows.groupBy("part").applyInArrow(_repeats(n), packed.PACKED)
    kept = [f for f in docs.schema.fields if f.name not in (*added, "text")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "kept binary, n_bytes long, n_removed long, n_spans long"])
    return packed.squeezed(keyed).groupBy("_part").cogroup(repeats.groupBy("part")).applyInArrow(_cut([*(f.name for f in kept), *added]), schema)


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its bytes, the removed ones and their runs, and the digest of what is left."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
