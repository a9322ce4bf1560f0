"""Token counts and packing against the tokenizer's own whole-text output."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm.best_fit_packing import pack, packed_documents, plan
from orderlake.llm.token_counts import count_tokens, token_counts
from orderlake.llm.tokens import TokenIds

#: Texts made up for the test.
TEXTS = ["Hello, world! it's 'quoted' (twice)...", "", None, "İstanbul ΣΑΣ été «ça», naïve line break", "A<|endoftext|>b <|ENDOFTEXT|> c<|", "x" * 300, "tab\tand\x0bmore\x1cend", "12,5% of 3.14!?", "don't DON'T we'll'", "word " * 5000, "日本語 テキスト。", "?!»,«!a", "Hello, world! it's 'quoted' (twice)..."]


def path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole(texts, name="word_bpe_49k.json"):
    from tokenizers import Tokenizer

    tool = Tokenizer.from_file(path(name))
    return [tool.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_the_tokenizers_own(name, spark, sf_small):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").limit(150).collect()]
    ids = TokenIds(path(name))
    assert ids.by_word == name.startswith("word")
    for text, expected in zip(texts, whole(texts, name), strict=True):
        assert np.frombuffer(ids((text or "").encode()), "<u4").tolist() == expected


def test_counts_come_from_the_cache(spark, scratch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumns({"n_tokens": F.lit("x"), "digest": F.lit(1)})
    expected = dict(enumerate(map(len, whole(TEXTS))))
    for _ in range(2):
        assert {r.doc_id: r.n_tokens for r in count_tokens(docs, path(), f"{scratch}/cache").collect()} == expected
    stored = spark.read.parquet(f"{scratch}/cache")
    assert stored.count() == stored.select("digest").distinct().count() == len({" ".join((t or "").split(" ")).strip() for t in TEXTS})
    spark.createDataFrame([(b"other", "another tokenizer", 5)], stored.schema).write.mode("append").parquet(f"{scratch}/cache")
    assert count_tokens(docs.limit(0), path(), f"{scratch}/cache").count() == 0


def test_counts_of_a_folder(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/documents.parquet").collect()
    expected = {(r.doc_id, len((r.text or "").encode()), len(i), len(i) > 2048) for r, i in zip(rows, whole([r.text for r in rows]), strict=True)}
    assert {tuple(r) for r in token_counts(spark, sf_small).collect()} == expected


def test_plan_fills_sequences_without_overlap():
    r = random.Random(3)
    for room in (1, 7, 64):
        counts = {n: r.randint(1, 40) for n in range(1, room + 1) if r.random() < 0.7} or {1: 5}
        taken, ranks = {}, {}
        for length, rank, many, first, offset in plan(counts, room):
            for k in range(many):
                ranks.setdefault(length, []).append(rank + k)
                taken.setdefault(first + k, []).append((offset, length))
        assert {n: sorted(v) for n, v in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
        for slots in taken.values():
            slots.sort()
            assert slots[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(slots, slots[1:])) and sum(slots[-1]) <= room
        need = -(-sum(n * c for n, c in counts.items()) // room)
        assert len(taken) <= need * 1.25 + 1


def test_packing(spark, sf_small):
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "a"), (3, "b"), (3, "b")], "doc_id long, text string").withColumns({"rank": F.lit("x"), "length": F.lit("y")})
    assert pack(docs, path(), 16).count() == sum((len(i) + 16) // 16 for i in whole([*TEXTS, "a", "b", "b"]))
    assert pack(docs.limit(0), path()).collect() == []
    rows = spark.read.parquet(f"{sf_small}/documents.parquet").collect()
    expected = {}
    for r, ids in zip(rows, whole([r.text for r in rows]), strict=True):
        for k, at in enumerate(range(0, len(ids) + 1, 2048)):
            part = [*ids, 0][at : at + 2048]
            expected[r.doc_id, k] = (at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    found = packed_documents(spark, sf_small).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == expected
    by = {}
    for r in found:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for slots in by.values():
        slots.sort()
        assert slots[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(slots, slots[1:])) and sum(slots[-1]) <= 2048
    assert len(by) <= -(-sum(r.length for r in found) // 2048) + 1
