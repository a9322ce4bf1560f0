"""Numbers packed for a shuffle come back as they were, and small ones take little room."""

import numpy as np

from orderlake.llm import packed


def test_any_numbers_come_back():
    ends = [-(1 << 63), (1 << 63) - 1, 0, -1, 1 << 31, -(1 << 31) - 1]
    columns = [np.array(ends), np.arange(6) * 127, np.arange(6) * -129, np.array([0, 1] * 3, bool), np.array(ends)[::-1]]
    values = [packed.pack(columns), packed.pack([c[:0] for c in columns]), packed.pack([c[1:4] for c in columns])]
    for found, c in zip(packed.unpack(values, 5), columns, strict=True):
        assert found.tolist() == [*c.astype(np.int64), *c[1:4].astype(np.int64)]


def test_buckets_above_two_bytes():
    part = np.array([70_000, 3, 70_000, 65_535, 3])
    dealt = packed.deal(part, [np.arange(5)])
    found = {p: packed.unpack([x], 1)[0].tolist() for p, x in zip(*(c.to_pylist() for c in dealt.columns), strict=True)}
    assert found == {3: [1, 4], 65_535: [3], 70_000: [0, 2]}


def test_small_steps_are_not_compressed_as_long_numbers(monkeypatch):
    sizes = []
    tool = packed.zstandard.ZstdCompressor(level=1)
    monkeypatch.setattr(packed.zstandard, "ZstdCompressor", lambda level: type("", (), {"compress": lambda _, x: sizes.append(len(x)) or tool.compress(x)})())
    packed.pack([np.arange(1000), np.arange(1000) * 300])
    assert sizes == [3000]
