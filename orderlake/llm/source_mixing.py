"""A training mix that takes a wanted number of words from every source.

The texts of a source, one after the other, are a stream that is cut in blocks of fixed
length. A mix is a list of slots, each holding one block:

1. Targets: sources share the mix by weight. None gives more than ``repeats`` times its
   words; what is above that is shared among the others again.
2. Slots per output shard are drawn from the multinomial distribution over sources, given
   each source's total (which makes the draws exact instead of near on average).
3. A pseudorandom permutation per source and pass maps slot numbers to block numbers, so no
   block comes twice before all have come once. Blocks are joined by number.

The last slot of a source takes only the first words of its block, so a source gives its
target to the word. Texts follow one another in an order that comes from their content, so the
same rows give the same mix however they are stored and on any number of cores.

A null text has no words; null is a source of its own, the last. Repeated rows are separate
documents. An empty table gives an empty result. Other columns are kept, whatever their names.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.memory import release
from orderlake.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Words of a block, blocks of an output shard, and rows that are numbered together.
BLOCK, SHARD, SOME = 1024, 1 << 18, 50_000


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, repeats: float) -> list[float]:
    """Words that each source gives."""
    out, free, left = [0.0] * len(sizes), {k for k, n in enumerate(sizes) if n}, total
    while free:
        share = left / sum(weights[k] for k in free)
        over = {k for k in free if share * weights[k] > repeats * sizes[k]}
        for k in over or free:
            out[k] = float(repeats * sizes[k]) if over else share * weights[k]
            left -= out[k]
        free -= over or free
    return out


def permuted(at: np.ndarray, n: int, seed: int) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1 at these places: a Feistel cipher, walked until inside."""
    half = max(1, (max(1, n - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = [np.uint64(random.Random(f"{seed}/{r}").getrandbits(64) | 1) for r in range(4)]
    out, todo = at.astype(np.uint64), np.arange(len(at))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & low
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * key
            left, right = right, left ^ ((mixed >> np.uint64(33)) & low)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def draw(slots: Sequence[int], shard: int, seed: int) -> Iterator[tuple[int, int, int, int]]:
    """Rows (shard, source, first slot, slots): how many blocks each source gives to each shard."""
    pick, left, given = np.random.default_rng(seed), np.array(slots, np.int64), np.zeros(len(slots), np.int64)
    for k in range(-(-int(left.sum()) // shard)):
        counts = pick.multivariate_hypergeometric(left, min(shard, int(left.sum())), method="marginals")
        for s in np.flatnonzero(counts).tolist():
            yield k, s, int(given[s]), int(counts[s])
        left, given = left - counts, given + counts


SLOT = "source_no int, block long, shard int, slot long, pass int, words long"


def _slots(sizes: Sequence[int], wanted: Sequence[int], block: int, seed: int):
    """Map: ranges of slots to blocks."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for shard, s, first, many in zip(*(c.to_pylist() for c in b.columns), strict=True):
                size, full = sizes[s], sizes[s] // block
                blocks = -(-size // block)
                whole, rest = divmod(wanted[s], size)
                slot = np.arange(first, first + many)
                turn, at = slot // blocks, slot % blocks
                out, words = np.empty(many, np.int64), np.full(many, block)
                for t in np.unique(turn).tolist():
                    own = turn == t
                    if t < whole:
                        out[own] = permuted(at[own], blocks, seed + 1000 * s + t)
                    else:  # a part of a pass: whole blocks first, then a piece of one
                        inside = own & (at < full)
                        out[inside] = permuted(at[inside], full, seed + 1000 * s + t)
                        out[own & (at >= full)] = full
                        words[own & (at == rest // block)] = rest % block
                words = np.where(out == full, np.minimum(words, size - full * block), words)
                yield pa.record_batch([pa.array(np.full(many, s), pa.int32()), pa.array(out), pa.array(np.full(many, shard), pa.int32()), pa.array(slot), pa.array(turn, pa.int32()), pa.array(words, pa.int64())], names=["source_no", "block", "shard", "slot", "pass", "words"])

    return slots


class Mix:
    """The plan of a mix over documents with the columns source, size (words) and place, and any others.

    place: a hash of what tells documents apart, by which they are ordered.
    documents: the stored rows with row (a number), source_no, source_size and target.
    slots: a row for each block of the mix, with its shard and place.
    """

    def __init__(self, sized: DataFrame, weights: Sequence[float], share: float, repeats: float, block: int = BLOCK, shard: int = SHARD, seed: int = 17) -> None:
        spark = sized.sparkSession
        rows = stored(sized.withColumn("row", F.monotonically_increasing_id()), "documents")
        found = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}  # a row for each source
        names = sorted(found, key=lambda s: (s is None, s or ""))
        sizes = [found[s] for s in names]
        wanted = targets(sizes, [weights[k % len(weights)] for k in range(len(names))], share * sum(sizes), repeats)
        sources = spark.createDataFrame([(s, k, sizes[k], wanted[k]) for k, s in enumerate(names)], "source string, source_no int, source_size long, target double")
        self.block = block
        self.documents = rows.join(sources, rows["source"].eqNullSafe(sources["source"])).drop(sources["source"])
        words = [round(w) for w in wanted]
        count = [(w // n) * -(-n // block) + -(-(w % n) // block) if n else 0 for w, n in zip(words, sizes, strict=True)]
        ranges = [(k, s, first + at, min(SOME, many - at)) for k, s, first, many in draw(count, shard, seed) for at in range(0, many, SOME)]
        plan = spark.createDataFrame(ranges, "shard int, source_no int, first long, many long")
        self.slots = plan.mapInArrow(_slots(sizes, words, block, seed), SLOT)

    def pieces(self) -> DataFrame:
        """row, block, begin and end (words of the document) and offset (of begin in the block)."""
        docs = self.documents.where("size > 0").select("row", "source_no", "size", "place")
        docs = docs.withColumn("part", F.pmod("place", F.lit(1 + docs.count() // SOME)))
        # a source may hold a large share of all rows: parts of it are summed on their own
        before = lambda *keys: Window.partitionBy(*keys)
        parts = docs.groupBy("source_no", "part").agg(F.sum("size").alias("sum"))
        parts = parts.select("source_no", "part", (F.sum("sum").over(before("source_no").orderBy("part")) - F.col("sum")).alias("base"))
        start = F.sum("size").over(before("source_no", "part").orderBy("place", "size", "row")) - F.col("size")
        placed = docs.withColumn("start", start).join(parts, ["source_no", "part"]).withColumn("start", F.col("start") + F.col("base"))
        blocks = F.sequence(F.floor(F.col("start") / self.block), F.floor((F.col("start") + F.col("size") - 1) / self.block))
        placed = placed.select("row", "source_no", "start", "size", F.explode(blocks).alias("block"))
        begin = F.greatest(F.col("block") * self.block - F.col("start"), F.lit(0))
        end = F.least((F.col("block") + 1) * self.block - F.col("start"), "size")
        return placed.select("row", "source_no", "block", begin.alias("begin"), end.alias("end"), (F.col("start") + begin - F.col("block") * self.block).alias("offset"))

    def taken(self) -> DataFrame:
        """row, shard, slot, pass, begin and end: the words of documents that the mix takes."""
        both = self.pieces().join(self.slots, ["source_no", "block"])
        end = F.least("end", F.col("begin") + F.col("words") - F.col("offset"))
        return both.select("row", "shard", "slot", "pass", "begin", end.alias("end")).where("begin < end")


def sized(docs: DataFrame) -> DataFrame:
    """source, size and place of each document, and all of it as one column."""
    known = [c for c in ("doc_id", "source", "text") if c in docs.columns]
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("source", size.alias("size"), F.xxhash64(*known).alias("place"), F.struct(*docs.columns).alias("document"))


def mixed_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words and its source's, the source's target, and the words the mix takes."""
    docs = sized(spark.read.parquet(f"{source_dir}/documents.parquet")).select("document.doc_id", "source", "size", "place")
    mix = Mix(docs, weights=(3, 1, 2), share=1.5, repeats=2)
    taken = mix.taken().groupBy("row").agg(F.sum(F.col("end") - F.col("begin")).alias("taken"))
    return mix.documents.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def _fragments(names: list[str]):
    """Map: a row for each stretch of words that the mix takes of a document."""

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import re

        release()
        word = re.compile(WORD)
        for b in batches:
            at, texts, documents = [], [], b.column("document")
            for k, (text, size, spans) in enumerate(zip(documents.field("text").to_pylist(), b.column("size").to_pylist(), b.column("spans").to_pylist(), strict=True)):
                places = None
                for begin, end in joined(spans):
                    if (begin, end) != (0, size):
                        places = places or [m.span() for m in word.finditer(text)]
                        texts.append(text[places[begin][0] : places[end - 1][1]])
                    else:
                        texts.append(text)
                    at.append(k)
            rows = documents.take(pa.array(at, pa.int64()))
            own = {"text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())}
            yield pa.record_batch([own[n] if n in own else rows.field(n) for n in names], names=names)

    return fragments


def joined(spans: list[dict]) -> list[tuple[int, int]]:
    """Stretches of words, those that follow one another in the same pass put together."""
    out: list[list[int]] = []
    for s in sorted(spans, key=lambda s: (s["pass"], s["begin"])):
        if out and out[-1][0] == s["pass"] and out[-1][2] == s["begin"]:
            out[-1][2] = s["end"]
        else:
            out.append([s["pass"], s["begin"], s["end"]])
    return [(begin, end) for _, begin, end in out]


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: float = 2) -> DataFrame:
    """The mix as documents, with the columns of ``docs``: a row for each stretch of a text that it takes.

    A document taken twice comes twice. n_chars, where present, counts the stretch.
    """
    mix = Mix(sized(docs), weights, share, repeats)
    spans = mix.taken().groupBy("row").agg(F.collect_list(F.struct("pass", "begin", "end")).alias("spans"))
    schema = ", ".join(f"`{f.name}` {'long' if f.name == 'n_chars' else f.dataType.simpleString()}" for f in docs.schema.fields)
    return mix.documents.join(spans, "row").select("document", "size", "spans").mapInArrow(_fragments(docs.columns), schema)
