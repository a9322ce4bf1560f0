"""Removal of passages that an earlier document, or an earlier part of the same one, already has.

Seed and extend, in two shuffles of packed numbers:

1. Anchors: of every window's short word runs the one with the smallest hash is its anchor
   (winnowing), so equal windows have equal anchors. Anchors that occur once are dropped.
2. Extension: windows around the anchors that are left are compared whole, by the hash of
   all their words. A window whose words start earlier elsewhere is a repeat, and
   neighbouring repeats merge into maximal passages.

Ties: of windows in documents with the same id, the earlier start comes first. Rows that
repeat id and text are one document and get the same result. A null id counts as the
smallest. A null or empty text has no words, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import packed
from orderlake.llm.rolling import Stretches, by_size, byte_values, flat_bytes, scramble, words

#: Words of an anchor.
ANCHOR_WORDS = 8


def sliding(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """The smallest (or largest) value of every window, by doubling."""
    done, span = values, 1
    while span * 2 <= length:
        done, span = pick(done[:-span], done[span:]), span * 2
    rest = length - span
    return pick(done[: len(done) - rest], done[rest:]) if rest else done


def anchors(data: np.ndarray, bounds: np.ndarray, length: int, anchor: int) -> dict[str, np.ndarray]:
    """Of one flat stretch of texts: each word's text, each window's anchor (0: no window starts here), hashes."""
    start, end, text = words(data, bounds)
    runs = Stretches(Stretches(byte_values(data))(start, end))
    if len(start) < length:
        return {"text": text, "anchor": np.zeros(0, np.uint64), "runs": runs, "short": np.zeros(0, np.uint64)}
    short = runs.windows(anchor) | np.uint64(1)
    least = sliding(short, length - anchor + 1, np.minimum)
    least[text[: len(least)] != text[length - 1 :]] = 0
    return {"text": text, "anchor": least, "runs": runs, "short": short}


def _seeds(length: int, anchor: int, n: int):
    """Map: the anchors of each text, with the bucket of documents that asks for them."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            for some in by_size(batch, "text"):
                found = anchors(*flat_bytes(some.column("text")), length, anchor)
                rim = np.zeros(length - anchor, np.uint64)
                over = sliding(np.concatenate([rim, found["anchor"], rim]), length - anchor + 1, np.maximum)
                new = np.flatnonzero(found["short"] == over[: len(found["short"])])  # short runs that anchor a window over them
                yield [found["short"][new].view(np.int64), some.column("_part").to_numpy()[found["text"][new]].astype(np.int64)]

    def send(columns: list[np.ndarray]) -> pa.RecordBatch:
        seed, part = columns
        order = np.lexsort((part, seed))
        seed, part = seed[order], part[order]
        first = np.diff(seed, prepend=~seed[:1]) != 0
        many = np.zeros(len(seed), bool)  # found twice here already: no need to meet the others
        many[:-1] |= ~first[1:]
        many |= ~first
        to = np.where(first, seed.view(np.uint64), scramble(seed.view(np.uint64) + part.view(np.uint64)))
        return packed.deal((to % np.uint64(n)).astype(np.int64), [seed, part, many])

    return lambda batches: packed.gathered(entries(batches), send)


def _shared(table: pa.Table) -> pa.Table:
    """Reduce: anchors that occur more than once, for each bucket of documents that has them."""
    seed, part, many = packed.unpack(table.column("packed").to_pylist(), 3)
    order = np.argsort(seed, kind="stable")
    seed, part, many = seed[order], part[order], many[order].astype(bool)
    same = seed[1:] == seed[:-1]
    many[1:] |= same
    many[:-1] |= same
    return pa.Table.from_batches([packed.deal(part[many], [seed[many]])])


def _extend(length: int, anchor: int, n: int):
    """Reduce by bucket of documents: windows around shared anchors, each with its place."""

    def extend(docs: pa.Table, shared: pa.Table) -> pa.Table:
        seeds = np.unique(packed.unpack(shared.column("packed").to_pylist(), 1)[0]).view(np.uint64)
        if not docs.num_rows or not len(seeds):
            return packed.PACKED_ARROW.empty_table()
        seeds = np.sort(seeds)
        texts = pa.record_batch([packed.unsqueezed(docs.column("text")), docs.column("_doc").combine_chunks(), docs.column("_tag").combine_chunks()], names=["text", "doc", "tag"])
        held: list[list[np.ndarray]] = []
        for some in by_size(texts, "text"):
            found = anchors(*flat_bytes(some.column("text")), length, anchor)
            least, text = found["anchor"], found["text"]
            at = np.flatnonzero(seeds[np.searchsorted(seeds, least).clip(max=len(seeds) - 1)] == least)
            base = np.searchsorted(text, np.arange(some.num_rows))
            held.append([found["runs"](at, at + length).view(np.int64), some.column("doc").to_numpy()[text[at]], some.column("tag").to_numpy()[text[at]], at - base[text[at]]])
        window, doc, tag, place = (np.concatenate(c) for c in zip(*held, strict=True))
        order = np.lexsort((place, tag, doc, window))
        window, doc, tag, place = window[order], doc[order], tag[order], place[order]
        late = _late(window, doc, tag, place)
        to = np.where(late, scramble(window.view(np.uint64) + doc.view(np.uint64)), window.view(np.uint64)) % np.uint64(n)
        order = np.lexsort((place, tag, doc))
        return pa.Table.from_batches([packed.deal(to[order].astype(np.int64), [x[order] for x in (window, doc, tag, place, late)])])

    return extend


def _late(window: np.ndarray, doc: np.ndarray, tag: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Of entries sorted by window and place: whether an earlier place has the same window."""
    start, end = packed.groups(window)
    first = np.repeat(start, end - start)
    return (doc != doc[first]) | (tag != tag[first]) | (place != place[first])


def _repeats(n: int):
    """Reduce by window: the places that are not a window's first, back to their documents."""

    def repeats(table: pa.Table) -> pa.Table:
        window, doc, tag, place, known = packed.unpack(table.column("packed").to_pylist(), 5)
        sent = known.astype(bool)
        order = np.lexsort((place, tag, doc, window, sent))
        window, doc, tag, place, sent = window[order], doc[order], tag[order], place[order], sent[order]
        late = sent.copy()
        late[~sent] = _late(window[~sent], doc[~sent], tag[~sent], place[~sent])
        doc, tag, place = doc[late], tag[late], place[late]
        order = np.lexsort((place, tag, doc))
        doc, tag, place = doc[order], tag[order], place[order]
        return pa.Table.from_batches([packed.deal((doc ^ tag) % n, [doc, tag, place])])

    return repeats


def _cut(length: int, names: list[str]):
    """Reduce by bucket of documents: take the repeated words out of each text."""

    def cut(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        doc, tag, place = packed.unpack(repeats.column("packed").to_pylist(), 3)
        order = np.lexsort((place, tag, doc))
        doc, tag, place = doc[order], tag[order], place[order]
        where = {(int(doc[a]), int(tag[a])): place[a:b] for a, b in zip(*packed.groups(doc, tag), strict=True)}
        texts, n_words, n_removed = [], [], []
        for text, d, t in zip(packed.unsqueezed(docs.column("text")).to_pylist(), docs.column("_doc").to_pylist(), docs.column("_tag").to_pylist(), strict=True):
            starts = where.get((d, t))
            if starts is None:
                n_words.append(len((text or b"").split()))
                n_removed.append(0)
            else:
                own = text.split()
                edges = np.zeros(len(own) + 1, np.int64)
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + length, -1)
                gone = np.cumsum(edges[:-1]) > 0
                n_words.append(len(own))
                n_removed.append(int(gone.sum()))
                text = b" ".join([w for w, g in zip(own, gone.tolist(), strict=True) if not g])
            texts.append(text)
        new = {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
        return pa.table({name: new[name] if name in new else docs.column(name) for name in names})

    return cut


def remove_repeated_passages(docs: DataFrame, length: int = 20, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """The documents without the words of passages of ``length`` words or more that occur earlier.

    docs: doc_id, text and any other columns. Returns every row with all its columns; a text
    that loses words becomes its remaining words, parted by single spaces; n_words and
    n_removed (which replace columns of those names) count its words and the removed ones.
    """
    n = packed.parts(docs)
    keyed = packed.with_keys(docs.drop("n_words", "n_removed"), n)
    seeds = keyed.select("text", "_part").mapInArrow(_seeds(length, anchor, n), packed.PACKED)
    shared = seeds.groupBy("part").applyInArrow(_shared, packed.PACKED)
    texts = packed.squeezed(keyed.select("_doc", "_tag", "_part", "text"))
    windows = texts.groupBy("_part").cogroup(shared.groupBy("part")).applyInArrow(_extend(length, anchor, n), packed.PACKED)
    repeats = windows.groupBy("part").applyInArrow(_repeats(n), packed.PACKED)
    kept = [c for c in keyed.columns if c not in ("_doc", "_tag", "_part")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name in kept) + ", n_words long, n_removed long"
    return packed.squeezed(keyed).groupBy("_part").cogroup(repeats.groupBy("part")).applyInArrow(_cut(length, [*kept, "n_words", "n_removed"]), schema)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, how many are removed as repeats, and the digest of those kept."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    words_only = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(words_only, 256).alias("kept_sha256"))
