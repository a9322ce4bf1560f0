"""Numbers packed into few, dense rows, for shuffles that would otherwise carry a row per word.

A map task gathers entries, sorts them by the bucket they go to and sends one compressed
value per bucket; the task that gets a bucket unpacks it into numpy arrays. The number of
buckets grows with the data (``parts``), so that a bucket stays small at any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACKED = "part int, packed binary"
PACKED_ARROW = pa.schema([("part", pa.int32()), ("packed", pa.binary())])

#: Text bytes that one bucket stands for.
PART_BYTES = 16 << 20
#: Entries that a map task gathers before it sends them on.
FLUSH = 4_000_000


def parts(docs: DataFrame, text: str = "text") -> int:
    """How many buckets the texts need; one pass over their lengths."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 24 + int(total) // PART_BYTES


def pack(columns: list[np.ndarray]) -> bytes:
    """Integer columns of one length. Each is stored as differences, in planes of equal bytes.

    The first bytes, one for each column, tell how many bytes its differences need.
    """
    planes, widths = [], []
    for c in columns:
        steps = np.diff(np.asarray(c).astype(np.int64), prepend=np.int64(0))
        ends = (steps.min(), steps.max()) if len(steps) else (0, 0)
        width = next(w for w in (1, 2, 4, 8) if -(1 << 8 * w - 1) <= ends[0] and ends[1] < 1 << 8 * w - 1)
        widths.append(width)
        planes.append(steps.astype(f"<i{width}").view(np.uint8).reshape(-1, width).T.tobytes())
    return bytes(widths) + zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def unpack(packed: Iterable[bytes], width: int) -> list[np.ndarray]:
    """The columns of several packed values, one after the other."""
    found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(width)]
    for one in packed:
        widths, planes = one[:width], np.frombuffer(zstandard.ZstdDecompressor().decompress(one[width:]), np.uint8)
        n, at = len(planes) // sum(widths), 0
        for k, w in enumerate(widths):
            steps = np.ascontiguousarray(planes[at : at + n * w].reshape(w, n).T).view(f"<i{w}").ravel()
            found[k].append(np.cumsum(steps, dtype=np.int64))
            at += n * w
    return [np.concatenate(x) for x in found]


def groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of equal entries of sorted columns."""
    n = len(columns[0])
    new = np.ones(n, bool)
    if n:
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    start = np.flatnonzero(new)
    return start, np.append(start[1:], n)[: len(start)]


def deal(part: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket with its entries, in their order."""
    small = len(part) and part.max() < 1 << 16  # numbers of two bytes are sorted without comparisons
    order = np.argsort(part.astype(np.uint16) if small else part, kind="stable")
    part = part[order]
    cuts, ends = groups(part)
    return pa.record_batch(
        [pa.array(part[cuts], pa.int32()), pa.array([pack([c[order[a:b]] for c in columns]) for a, b in zip(cuts, ends, strict=True)], pa.binary())],
        schema=PACKED_ARROW,
    )


def gathered(entries: Iterator[list[np.ndarray]], send: Callable[[list[np.ndarray]], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the entries of many small steps until there are enough to send."""
    held: list[list[np.ndarray]] = []
    for columns in entries:
        held.append(columns)
        if sum(len(c[0]) for c in held) >= FLUSH:
            yield send([np.concatenate(c) for c in zip(*held, strict=True)])
            held = []
    if held:
        yield send([np.concatenate(c) for c in zip(*held, strict=True)])


def home(doc: Column, tag: Column, n: int) -> Column:
    """The bucket of a document; copies of a text spread over all of them."""
    return F.pmod(doc.bitwiseXOR(tag), F.lit(n)).cast("int")


def with_keys(docs: DataFrame, n: int) -> DataFrame:
    """Add ``_doc`` (doc_id, a null one as the smallest number), ``_tag`` (32 bits of the text's hash) and ``_part``.

    Rows that share doc_id and text are one document; rows that share only doc_id are two.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    tag = F.xxhash64("text").bitwiseAND(F.lit(0xFFFFFFFF))
    return docs.withColumns({"_doc": doc, "_tag": tag, "_part": home(doc, tag, n)})


def squeezed(docs: DataFrame) -> DataFrame:
    """The same rows with ``text`` compressed, as texts make up most of a shuffle."""
    schema = ", ".join(f"`{f.name}` {'binary' if f.name == 'text' else f.dataType.simpleString()}" for f in docs.schema.fields)
    at = docs.columns.index("text")

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = zstandard.ZstdCompressor(level=3)
        for b in batches:
            texts = [None if x is None else tool.compress(x) for x in b.column(at).cast(pa.binary()).to_pylist()]
            yield b.set_column(at, "text", pa.array(texts, pa.binary()))

    return docs.mapInArrow(squeeze, schema)


def unsqueezed(texts: pa.ChunkedArray) -> pa.Array:
    """The texts as bytes; null stays null."""
    tool = zstandard.ZstdDecompressor()
    return pa.array([None if x is None else tool.decompress(x) for x in texts.to_pylist()], pa.large_binary())
