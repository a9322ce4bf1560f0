"""Fingerprints, links and components against plain versions."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from orderlake.llm import simhash_duplicates as S
from orderlake.llm.components import components


def plain_print(text, shingle=3):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [words[i : i + shingle] for i in range(len(words) - shingle + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}
    find = lambda n: n if root[n] == n else find(root[n])
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_documents(spark, sf_small):
    texts = [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").orderBy("doc_id").collect()]
    texts += [None, "", " \n", "One", "one", "ONE two", "É é\x0bx y", texts[3], texts[3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"node": F.lit(1), "fingerprint": F.lit("old")})
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in S.simhash_components(docs).collect()}
    prints = {k: plain_print(t) for k, t in enumerate(texts)}
    groups = plain_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert found == {k: (prints[k], groups[k]) for k in prints}


def test_odd_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "z"), (7, "q w e r t")], "doc_id long, text string")
    assert sorted(((r.doc_id or 0, r.component_id or 0) for r in S.simhash_components(docs).collect())) == [(0, 0), (0, 4), (4, 4), (4, 4), (7, 7)]
    assert S.simhash_components(docs.limit(0)).collect() == []


def test_every_close_pair_is_found():
    r = np.random.default_rng(5)
    base = r.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([base] + [base ^ sum((np.uint64(1) << r.integers(0, 64, 40).astype(np.uint64)) for _ in range(k)) for k in range(1, 7)]))
    for radius in range(4):
        a, b = S.close(prints, radius)
        far = np.bitwise_count(prints[:, None] ^ prints[None, :])
        assert set(zip(a.tolist(), b.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(far <= radius))))
    for n in (10, 10**5, 10**9, 10**12):
        m = np.array(S.masks(n), np.uint64)
        for _ in range(300):
            x = sum(1 << int(k) for k in r.integers(0, 64, 3))
            assert ((np.uint64(x) & m) == 0).any()


def test_large_groups_are_cut(spark, monkeypatch):
    monkeypatch.setattr(S, "MOST", 20)
    r = random.Random(1)
    base = r.getrandbits(63)
    prints = list({base ^ sum(1 << r.randrange(63) for _ in range(r.randint(0, 4))) for _ in range(150)})
    rows = spark.createDataFrame(list(zip(prints, range(len(prints)))), "fingerprint long, node long")
    found = {r.node: r.component for r in components(S.link_fingerprints(rows)).collect()}
    assert {k: found.get(k, k) for k in range(len(prints))} == plain_components(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, k) for k in range(101, 140)] + [(139, 200), (5, 5), (300, None)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 61)}, **{k: 100 for k in range(101, 140)}, 200: 100}
