"""Words taken of each source, limits per document, permutations and the mixed texts."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from orderlake.llm import source_mixing
from orderlake.llm.source_mixing import Mix, draw, mixed_documents, mixed_words, permuted, sized, targets


def test_targets_share_what_is_above_the_limit():
    assert targets([100, 100, 100], [3, 1, 2], 450, 2) == [200, 250 / 3, 500 / 3]
    assert targets([10, 1000, 0], [3, 1, 2], 1515, 2) == [20, 1495, 0]
    assert targets([], [], 0, 2) == []


def test_permutations():
    for n in (1, 2, 3, 10, 1000):
        assert sorted(permuted(np.arange(n), n, 5).tolist()) == list(range(n))
    assert permuted(np.arange(100), 100, 1).tolist() != permuted(np.arange(100), 100, 2).tolist()


def test_draws_use_every_slot_once():
    seen = [[], [], []]
    for _, s, first, many in draw([50, 0, 333], 40, 1):
        seen[s] += range(first, first + many)
    assert seen == [list(range(50)), [], list(range(333))]


def test_words_of_a_folder(spark, sf_mid):
    texts = {r.doc_id: r for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    rows = mixed_words(spark, sf_mid).collect()
    assert len(rows) == len(texts)
    by = {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id].text or "")) and r.taken <= 2 * r["size"]
        by.setdefault(texts[r.doc_id].source, []).append(r)
    sizes = [sum(r["size"] for r in by[s]) for s in sorted(by)]
    expected = targets(sizes, [(3, 1, 2)[k % 3] for k in range(len(by))], 1.5 * sum(sizes), 2)
    for s, size, target in zip(sorted(by), sizes, expected, strict=True):
        assert {(r.source_size, r.target) for r in by[s]} == {(size, target)}
        assert abs(sum(r.taken for r in by[s]) - target) <= 1
    assert sorted(map(tuple, mixed_words(spark, sf_mid).collect())) == sorted(map(tuple, rows))


def test_mixed_texts_are_stretches_of_their_documents(spark):
    texts = {k: " ".join(f"w{k}_{i}" for i in range(n)) for k, n in enumerate([5000, 3, 0, 1, 700, 1024, 2048])}
    rows = [(k, t, None if k == 4 else f"s{k % 2}", len(t)) for k, t in texts.items()] + [(9, None, "s0", None), (1, texts[1], "s1", 0), (None, "a b", "s2", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    docs = docs.withColumns({c: F.lit(c) for c in ("row", "size", "target", "source_no", "source_size", "spans", "place", "document")})
    out = mixed_documents(docs).collect()
    assert {(r.row, r["size"], r.spans, r.document) for r in out} == {("row", "size", "spans", "document")}
    words = sum(len((t or "").split()) for _, t, _, _ in rows)
    assert abs(sum(len(r.text.split()) for r in out) - 1.5 * words) <= 3
    for r in out:
        assert r.n_chars == len(r.text) and r.text in (texts[r.doc_id] if r.doc_id is not None else "a b")
    assert mixed_documents(docs.limit(0)).collect() == []
    mix = Mix(sized(docs), (1,), 1, 2, block=16, shard=10)
    assert mix.slots.select("shard").distinct().count() > 1
    assert mix.taken().agg(F.sum(F.col("end") - F.col("begin"))).first()[0] == words


def test_the_mix_does_not_depend_on_files_or_cores(spark, sf_mid, scratch, monkeypatch):
    """Also with several parts for each source."""
    monkeypatch.setattr(source_mixing, "SOME", 100)
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    results = []
    for k, other in enumerate([docs.coalesce(1), docs.repartition(13, F.length("text"))]):
        other.write.parquet(f"{scratch}/{k}/documents.parquet")
        results.append(sorted(map(tuple, mixed_words(spark, f"{scratch}/{k}").collect())))
    assert results[0] == results[1]


def test_words_against_a_plain_mix(spark):
    """The words taken are those of the blocks that the slots name, in the stream of each source."""
    rows = [(k, " ".join(f"{k}.{i}" for i in range(k % 11 * 7)), "ab"[k % 3 == 0]) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = Mix(sized(docs), (3, 1), 1.5, 2, block=16, shard=10)
    placed = sorted((r["place"], r["size"], r["row"], r["source_no"]) for r in mix.documents.collect())
    streams = {s: [(row, i) for _, size, row, own in placed if own == s for i in range(size)] for s in (0, 1)}
    expected = Counter(w for r in mix.slots.collect() for w in streams[r["source_no"]][r["block"] * 16 :][: r["words"]])
    found = Counter((r["row"], i) for r in mix.taken().collect() for i in range(r["begin"], r["end"]))
    assert found == expected
