"""License notices in texts, also where a few characters are wrong.

A phrase with at most k errors, cut in k + 1 pieces, has one piece intact (pigeonhole).
Exact searches for the pieces locate candidates; the regex library's bounded-error matching
then decides around each of them and reports the edits. The words that name a licence or its
version may not be edited, so similar notices of other licences do not match.

Texts are compared in lower case as words parted by single spaces. A null or empty text has
no words and no labels; repeated rows get the same result; an empty table gives an empty one.
Columns other than doc_id and text are left out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Notice:
    """A phrase and its label. What stands between stars stays exact; the rest may have ``errors`` edits in all."""

    label: str
    marked: str
    errors: int = 0
    base: bool = False

    @property
    def phrase(self) -> str:
        return self.marked.replace("*", "")

    @property
    def pieces(self) -> list[tuple[int, bytes]]:
        """Offset and text of the parts of which one must be intact."""
        size = -(-len(self.phrase) // (self.errors + 1))
        return [(at, self.phrase[at : at + size].encode()) for at in range(0, len(self.phrase), size)]

    @property
    def pattern(self) -> regex.Pattern:
        parts = [f"(?:{p}){{e<={self.errors}}}" if k % 2 == 0 else p for k, p in enumerate(self.marked.split("*")) if p]
        return regex.compile(f"(?b)(?<= ){''.join(parts)}(?= )")


#: Phrases that count as exact places, and further notices that only give labels.
NOTICES = (
    Notice("mit", "under the* mit *license", 2, base=True),
    Notice("apache-2", "*apache *license version* 2*", 2, base=True),
    Notice("cc-by-nc", "*cc by nc*", 0, base=True),
    Notice("agpl-3", "gnu* affero *general public license version* 3*", 2),
    Notice("boost-1", "*boost *software license version* 1*", 2),
    Notice("bsd-2-clause", "*bsd 2 *clause license", 2),
    Notice("bsd-3-clause", "*bsd 3 *clause license", 2),
    Notice("cc-by-sa", "*cc by sa*", 0),
    Notice("epl-2", "*eclipse *public license version* 2*", 2),
    Notice("gpl-2", "gnu* general public *license version* 2*", 2),
    Notice("gpl-3", "gnu* general public *license version* 3*", 2),
    Notice("isc", "under the* isc *license", 2),
    Notice("lgpl-2", "gnu* lesser *general public license version* 2*", 2),
    Notice("lgpl-3", "gnu* lesser *general public license version* 3*", 2),
    Notice("mpl-2", "*mozilla *public license version* 2*", 2),
)

_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

FOUND = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans array<struct<label string, first_word long, last_word long, edits int>>"
SPANS = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int32())]))


def _places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def scan(text: bytes | None, notices: Sequence[tuple[Notice, list, regex.Pattern]]) -> tuple:
    """The values of FOUND for one text."""
    words = (text or b"").translate(_WORDS).split()
    line = b" %b " % b" ".join(words)
    spaces: list[np.ndarray] = []  # where words part, found at the first notice

    def word_at(at: int) -> int:
        if not spaces:
            spaces.append(np.flatnonzero(np.frombuffer(line, np.uint8) == 32))
        return int(np.searchsorted(spaces[0], at)) - 1

    exact, spans, score = [], set(), 0.0
    for notice, pieces, pattern in notices:
        size, k = len(notice.phrase), notice.errors
        done = -1
        for at in _places(line, b" %b " % notice.phrase.encode()):
            first = word_at(at + 1)
            spans.add((notice.label, first, first + notice.phrase.count(" "), 0))
            score = 1.0
            if notice.base:
                exact.append((first, notice.label))
        if not k:
            continue
        for at in sorted({at - offset for offset, piece in pieces for at in _places(line, piece)}):
            if at <= done:
                continue
            begin = max(0, at - 4 * k - 1)  # an edit is a character of up to 4 bytes
            while begin and line[begin] & 0xC0 == 0x80:  # not inside a character
                begin -= 1
            around = line[begin : at + size + 4 * k + 1].decode(errors="ignore")
            if hit := pattern.search(around):
                edits = sum(hit.fuzzy_counts)
                first = word_at(begin + len(around[: hit.start()].encode()))
                done = begin + len(around[: hit.start()].encode())
                if edits and edits <= k:
                    spans.add((notice.label, first, first + hit.group().count(" "), edits))
                    score = max(score, 1 - edits / size)
    starts = [s for s, _ in exact]
    joined = lambda labels: ",".join(sorted(set(labels)))
    return len(words), len(exact), min(starts, default=None), max(starts, default=None), joined(x for _, x in exact), joined(s[0] for s in spans), score, sorted(spans, key=lambda s: (s[1], s[0], s[2], s[3]))


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """doc_id with what was found in its text.

    n_words; n_base, first_word and last_word: number, smallest and largest start (in words,
    from 0) of the exact base phrases; base_labels and labels: distinct, sorted, joined by
    commas; score: 1 for an exact notice, less for each edit of the best one, 0 for none;
    spans: every notice with its words and edits.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = [(n, n.pieces, n.pattern) for n in notices]
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), SPANS]
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
        for b in batches:
            rows = [scan(t, ready) for t in b.column("text").cast(pa.binary()).to_pylist()]
            columns = list(zip(*rows, strict=True)) or [[]] * len(types)
            spans = [[dict(zip(("label", "first_word", "last_word", "edits"), s, strict=True)) for s in own] for own in columns[-1]]
            yield pa.record_batch([b.column("doc_id"), *(pa.array(c, t) for c, t in zip([*columns[:-1], spans], types, strict=True))], names=["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scanned, f"doc_id {kind}, {FOUND}")


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its license notices, exact and with errors, and where they stand."""
    return find_notices(spark.read.parquet(f"{source_dir}/documents.parquet"))
