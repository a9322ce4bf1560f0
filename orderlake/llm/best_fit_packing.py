"""Packing of tokenised documents into as few fixed-length training sequences as best fit finds.

Best fit needs only how many pieces there are of each length, so it runs over that histogram
(at most one entry per length) and not over documents. Its plan says which sequence and
offset the first, second, ... piece of a length takes; pieces find their slot by their rank
within their length.

A null text is an empty document: its end token alone. Repeated rows are packed each; an
empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.memory import release
from orderlake.llm.stored import stored
from orderlake.llm.tokens import token_ids

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Most slots in one row of the plan, and pieces that are ranked together.
SOME = 50_000


def plan(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest first: rows (length, first rank, pieces, first sequence, offset).

    The pieces of a row take the same offset in consecutive sequences.
    """
    free: list[list[tuple[int, int]]] = [[] for _ in range(room + 1)]  # by room left: first sequence, how many
    made, rows = 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        fits = length
        while left:
            while fits <= room and not free[fits]:
                fits += 1
            if fits > room:
                need = -(-left // (room // length))
                free[room].append((made, need))
                made, fits = made + need, room
            first, many = free[fits].pop()
            each = fits // length
            filled = min(many, left // each)
            here = filled or 1  # else one sequence takes the few that are left
            takes = each if filled else left
            if here < many:
                free[fits].append((first + here, many - here))
            for k in range(takes):
                rows.append((length, rank, here, first, room - fits + k * length))
                rank += here
            free[fits - takes * length].append((first, here))
            left -= takes * here
            fits = length
    return rows


def _pieces(tokenizer: str, room: int, end: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        ids, last = token_ids(tokenizer), end.to_bytes(4, "little")
        for b in batches:
            rows: list[tuple] = []
            for doc, text in zip(b.column("doc_id").to_pylist(), b.column("text").cast(pa.binary()).to_pylist(), strict=True):
                own = ids(text or b"") + last
                for k, at in enumerate(range(0, len(own), 4 * room)):
                    part = own[at : at + 4 * room]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names) if rows else pa.record_batch([pa.array([], t) for t in types], names=names)

    return pieces


def with_ranks(pieces: DataFrame) -> DataFrame:
    """Add rank: the place of each piece among those of its length, from 0.

    A common length may hold a large share of all pieces, so pieces are ranked within parts
    of it, and each part begins after those before it.
    """
    split = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(1 + pieces.count() // SOME)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = split.groupBy("length", "_part").count().select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = split.withColumn("_rank", F.row_number().over(within) - 1)
    return ranked.join(starts, ["length", "_part"]).withColumn("rank", F.col("_rank") + F.col("_before")).drop("_part", "_rank", "_before")


def pack(docs: DataFrame, tokenizer: str, room: int = 2048, end: int = 0) -> DataFrame:
    """Pieces of all documents, each with its sequence and its offset there.

    docs: doc_id and text; other columns are left out. A document is its token ids and the
    id ``end``; only one longer than ``room`` is cut. Returns doc_id, piece, start, length,
    ids_crc32, sequence_id and offset; offsets of a sequence follow one another without gaps.
    """
    spark = docs.sparkSession
    cut = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pieces(tokenizer, room, end), PIECES)
    pieces = stored(cut, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length, at most `room`
    rows = [(length, rank + k, min(SOME, many - k), first + k, offset) for length, rank, many, first, offset in plan(counts, room) for k in range(0, many, SOME)]
    slots = spark.createDataFrame(rows, "length long, first long, many long, sequence long, offset long")
    slots = slots.select("length", "offset", "first", "sequence", F.explode(F.sequence(F.lit(0).cast("long"), F.col("many") - 1)).alias("k"))
    slots = slots.select("length", (F.col("first") + F.col("k")).alias("rank"), (F.col("sequence") + F.col("k")).alias("sequence_id"), "offset")
    return with_ranks(pieces).join(slots, ["length", "rank"]).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
