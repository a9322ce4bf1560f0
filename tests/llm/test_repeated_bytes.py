"""Removed byte strings against a plain count of every string of the wanted length."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.llm.repeated_bytes import remove_repeated_bytes, repeated_bytes


def plain(texts, length):
    """(bytes, removed, runs, what is left) of each text, by counting all strings."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone, last = [False] * len(t), 0
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                for j in range(max(i, last), i + length):
                    gone[j] = True
                last = i + length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize(("length", "gram"), [(40, 10), (50, 12)])
def test_matches_a_plain_count(spark, length, gram):
    r = random.Random(length)
    some = lambda n: "".join(r.choice("ab é") for _ in range(n))  # texts made up for the test
    passages = [some(n) for n in (length - 4, length, length + 1, 3 * length)]
    texts = ["".join(some(r.randint(0, 60)) + r.choice(passages)[r.randint(0, 3) :] for _ in range(r.randint(0, 4))) for _ in range(80)]
    texts += ["", None, "x" * (length - 1), "y" * (length + 1), texts[0], "z" * 200, passages[3][:-5] + "q"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"kept": F.lit(1), "part": F.lit("p")})
    found = {x.doc_id: (x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in remove_repeated_bytes(docs, length, gram).collect()}
    assert [found[i] for i in range(len(texts))] == plain(texts, length)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "n" * 500), (1, "same" * 150), (1, "same" * 150), (2, None)], "doc_id long, text string")
    assert sorted((x.doc_id or 0, x.n_removed) for x in remove_repeated_bytes(docs).collect()) == [(0, 500), (1, 600), (1, 600), (2, 0)]
    assert remove_repeated_bytes(docs.limit(0)).collect() == []


def test_every_document_of_a_folder(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    expected = {r.doc_id: (*x[:3], hashlib.sha256(x[3]).hexdigest()) for r, x in zip(rows, plain([r.text for r in rows], 400), strict=True)}
    assert {r[0]: tuple(r[1:]) for r in repeated_bytes(spark, sf_small).collect()} == expected
