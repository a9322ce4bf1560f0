"""Exact places against a plain word search, and notices with errors."""

import re
import time

from pyspark.sql import functions as F

from orderlake.llm.license_notices import NOTICES, find_notices, scan

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def plain(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    hits = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in hits]
    return len(words), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in hits}))


#: Texts made up for the test, with the labels expected of each.
CASES = [
    ("Released under the MIT License.", "mit", 1.0),
    ("Released undr the MIT Licence.", "mit", None),
    ("é Licensed under the Apache Licence, Version 2.0. CC-BY-NC cc by nc by nc", "apache-2,cc-by-nc", 1.0),
    ("Licensed under the Apache License, Version 1.1", "", 0.0),
    ("under the ISC license, under the BSD license, CC BY ND, CC BY", "isc", 1.0),
    ("GNU Lesser General Public License, version 2.1 or GNU Affero General Public Licence version 3", "agpl-3,lgpl-2", 1.0),
    ("GNU General Public License, version 3; under\nthe mit\tlicense under the mit license", "gpl-3,mit", 1.0),
    ("commit license under the mitt license", "", 0.0),
    ("under the MIT lic\u200bense", "mit", None),
    ("und\U0001f600\U0001f600er the MIT license", "mit", None),
    ("", "", 0.0),
    (None, "", 0.0),
    ("x" * 100_000 + " cc by nc " + "y " * 50_000, "cc-by-nc", 1.0),
]


def test_made_up_texts(spark):
    docs = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "doc_id long, text string").withColumns({"labels": F.lit(1), "score": F.lit("x")})
    found = {r.doc_id: r for r in find_notices(docs).collect()}
    for i, (text, labels, score) in enumerate(CASES):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text)
        assert r.labels == labels, text
        assert r.score == score if score is not None else 0.8 < r.score < 1
    assert [(s.label, s.first_word, s.last_word, s.edits) for s in found[1].spans] == [("mit", 1, 4, 2)]
    assert find_notices(docs.limit(0)).collect() == []


def test_a_very_long_text_of_notices():
    """Made up for the test: 10 MB that need time in proportion to their length."""
    ready = [(n, n.pieces, n.pattern) for n in NOTICES]
    seconds = []
    for times in (20_000, 200_000):
        text = b"Under the MIT license. Apache Licence, version 2. " * times
        began = time.process_time()
        found = scan(text, ready)
        seconds.append(time.process_time() - began)
        assert found[:4] == (8 * times, times, 0, 8 * times - 8) and found[5] == "apache-2,mit"
    assert seconds[1] < 25 * seconds[0]


def test_documents_of_a_folder(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in find_notices(docs).collect()}
    assert found == {r.doc_id: plain(r.text) for r in docs.collect()}
    assert any(x[1] for x in found.values())
