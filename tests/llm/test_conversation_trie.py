"""Totals of shared beginnings against a count over all beginnings."""

import hashlib
import random
from collections import defaultdict

import pytest

from orderlake.llm import conversation_trie
from orderlake.llm.conversation_trie import shared_beginnings


def plain(conversations):
    """{conv_id: [(role, text), ...]} to rows, node by node."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = {}
    for node in sorted(members, key=len, reverse=True):
        below = [rows[c] for c in children[node]]
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        size = len(node[-1][1].encode()) if node else 0
        rows[node] = (
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
            sum(r[5] for r in below) or 1, (len(members[node]) - 1) * size + sum(r[6] for r in below),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return sorted(rows.values(), key=str)


def frame(spark, conversations):
    rows = [(c, k, role, text, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")


@pytest.mark.parametrize("ids", [3, 50_000])
def test_made_up_conversations(spark, monkeypatch, ids):
    """A third are copies of one conversation, others share beginnings of any length."""
    monkeypatch.setattr(conversation_trie, "IDS", ids)
    r = random.Random(5)
    turn = lambda: (r.choice(["user", "assistant"]), r.choice(["", "a", "bé", "c" * 9]))
    some = {c: [turn() for _ in range(r.randrange(6))] for c in range(400)}
    some |= {c: [("user", "same"), ("assistant", "again"), ("user", "end")] for c in range(1000, 1200)}
    some |= {c: [("user", str(k // 7)) for k in range(c % 90)] for c in range(2000, 2010)}
    everyone = spark.createDataFrame([(c,) for c in some], "conv_id long")
    found = shared_beginnings(frame(spark, some), everyone, shard=30)
    assert sorted(map(tuple, found.collect()), key=str) == plain(some)


def test_odd_rows(spark):
    """Null turns come first, null text equals empty text, and turns without a conversation are left out."""
    rows = [(1, 1, "user", "b"), (1, None, None, None), (2, 0, "", ""), (None, 0, "user", "b"), (2, 1, "user", "b"), (3, 0, "user", "x" * 3_000_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = plain({1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b")], 3: [("user", "x" * 3_000_000)]})
    assert sorted(map(tuple, shared_beginnings(turns).collect()), key=str) == expected
    assert shared_beginnings(turns.limit(0)).collect() == []


def test_turns_from_a_join(spark, scratch):
    """Conversations stay whole when Spark changes the join that their turns come from while it runs."""
    some = {c: [("user", str(c % 7)), ("assistant", "yes"), ("user", str(c))] for c in range(300)}
    frame(spark, some).repartition(5).write.parquet(f"{scratch}/turns")
    turns = spark.read.parquet(f"{scratch}/turns")
    everyone = turns.select("conv_id").distinct()
    join = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    try:
        for name, size in zip(join, ("-1", "10MB"), strict=True):
            spark.conf.set(name, size)
        found = shared_beginnings(turns.join(everyone, "conv_id", "left_semi"), everyone).collect()
    finally:
        for name in join:
            spark.conf.unset(name)
    assert sorted(map(tuple, found), key=str) == plain(some)
