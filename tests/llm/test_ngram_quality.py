"""Counts against plain Python, and verdicts against labels."""

import re
import struct
from collections import Counter
from math import log

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from orderlake.llm import ngram_quality
from orderlake.llm.ngram_quality import BUCKETS, quality_rules, rule_verdicts


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts(spark, sf_small):
    texts = [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    # texts made up for the test
    texts += [None, "", " \n\t", "a b c d e f g h", "a b c d e f g h a", "x " * 9, "x " * 40, "a\x0bb\n\na\x0bb\n \n#<>|", "é𝄞 ü\n" * 30, "1 2 3 4 5 6 7 8 9 " * 3, "z " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"words": F.lit(1), "good": F.lit(2), "ratio": F.lit("x")})
    found = {r.doc_id: r for r in quality_rules(docs, docs.where("doc_id < 50")).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(text), (i, (text or "")[:80])
        assert not (r.base_failed and r.kept)
    assert quality_rules(docs.limit(0), docs.limit(0)).collect() == []
    assert {r.ratio for r in quality_rules(docs.limit(5), docs.limit(0)).collect()} == {0.0}


def seeded(value, seed=42):
    """XXH64 of a text or a signed 64-bit number, as a signed one."""
    data = value.encode() if isinstance(value, str) else struct.pack("<q", value)
    return struct.unpack("<q", struct.pack("<Q", xxhash.xxh64_intdigest(data, seed % 2**64)))[0]


def entries(text):
    """Buckets of all words and pairs of neighbours; the last word makes a pair with nothing."""
    hashes = [seeded(w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    pairs = [seeded(b, seeded(a)) for a, b in zip(hashes, hashes[1:])] + [seeded(h) for h in hashes[-1:]]
    return [h % BUCKETS for h in hashes + pairs]


@pytest.mark.parametrize("broadcast", [0, 1000])
def test_ratios(spark, sf_small, monkeypatch, broadcast):
    monkeypatch.setattr(ngram_quality, "BROADCAST", broadcast)
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    texts = {r.doc_id: entries(r.text) for r in docs.collect()}
    good = {i for i in texts if i % 3 == 0}
    everywhere, trusted = Counter(), Counter()
    for i, own in texts.items():
        everywhere.update(own)
        if i in good:
            trusted.update(own)
    rest = log(everywhere.total() + BUCKETS) - log(trusted.total() + BUCKETS)
    ratio = {b: log(trusted[b] + 1) - log(n + 1) + rest for b, n in everywhere.items()}
    for r in quality_rules(docs, docs.where("doc_id % 3 = 0")).collect():
        assert r.ratio == pytest.approx(sum(ratio[b] for b in texts[r.doc_id]) / max(1, len(texts[r.doc_id])), abs=1e-9)


def test_verdicts(spark, sf_mid):
    rows = rule_verdicts(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id").where("n_words >= 20 AND NOT base_failed").collect()
    assert np.mean([r.kept for r in rows if r.quality == 1]) > 0.98
    assert np.mean([r.kept for r in rows if r.quality == 0]) < 0.6
    by = {q: sorted(r.ratio for r in rows if r.quality == q) for q in (0, 1)}
    print({q: np.quantile(v, [0, 0.02, 0.1, 0.5, 0.9, 1]).round(3).tolist() for q, v in by.items()})
