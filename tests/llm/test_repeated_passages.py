"""Removed passages against a plain search over every window."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from orderlake.llm.repeated_passages import remove_repeated_passages, repeated_passages


def plain(rows, length):
    """(doc_id, text) -> (words, removed, kept text), by looking every window up in a dictionary."""
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", k[1] or "") for k in set(rows)}
    first = {}
    order = sorted(words, key=lambda k: k[0])
    for k in order:
        for i in range(len(words[k]) - length + 1):
            first.setdefault(tuple(words[k][i : i + length]), (k, i))
    out = {}
    for k in order:
        gone = set()
        for i in range(len(words[k]) - length + 1):
            if first[tuple(words[k][i : i + length])] != (k, i):
                gone.update(range(i, i + length))
        out[k] = (len(words[k]), len(gone), " ".join(w for i, w in enumerate(words[k]) if i not in gone))
    return out


def made_up_texts():
    """Texts made up for the test: shared passages of many lengths, edits, repeats inside a text."""
    r = random.Random(7)
    word = lambda: "".join(r.choice("abcdé") for _ in range(r.randint(1, 4)))
    passages = [" ".join(word() for _ in range(n)) for n in (19, 20, 21, 25, 40, 60)]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(r.randint(0, 4)):
            parts.append(" ".join(word() for _ in range(r.randint(0, 30))))
            chosen = r.choice(passages).split()
            if r.random() < 0.5:
                chosen[r.randrange(len(chosen))] = word()
            parts.append(r.choice([" ", "\n", " \t "]).join(chosen))
        texts.append("\n".join(parts))
    texts += ["", None, "x " * 50, "one", texts[3], texts[3], "  " + texts[4]]
    rows = list(enumerate(texts))
    return [*rows, rows[5], (None, texts[6])]


def test_matches_a_plain_search(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"n_words": F.lit("old"), "part": F.lit(1)})
    found = remove_repeated_passages(docs).collect()
    key = lambda d: (-1 if d is None else d)
    expected = plain([(key(d), t) for d, t in rows], 20)
    assert len(found) == len(rows)
    by_id = {}
    for (d, t), x in expected.items():
        by_id.setdefault(d, []).append((x[0], x[1], x[2]))
    for row in found:
        assert row.part == 1
        assert (row.n_words, row.n_removed, " ".join(re.findall(r"[^\x20\x09-\x0D]+", row.text or ""))) in by_id[key(row.doc_id)]


def test_no_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string, part int")).collect() == []


def test_every_document_of_a_folder(spark, sf_small):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    expected = {k[0]: (v[0], v[1], hashlib.sha256(v[2].encode()).hexdigest()) for k, v in plain(rows, 20).items()}
    assert {r[0]: tuple(r[1:]) for r in repeated_passages(spark, sf_small).collect()} == expected
