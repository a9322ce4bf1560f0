"""Cheapest repairs against all possible repairs of short conversations."""

import hashlib
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm.conversation_repair import Lattice, conversation_digests, repair_plans, repaired_turns

GOOD = re.compile(r"(s?(ua)+)?")


def choices(letter):
    """Every way to treat one turn: edits, cost, initials left."""
    out = [("D", 4, "")]
    if letter != "d":
        extra = 3 if letter.isupper() else 0
        out += [("K", extra, letter.lower()), ("R", 3 + extra, "u"), ("R", 3 + extra, "a")]
    return out


INSERTS = [("I" * n, 3 * n, "".join(p)) for n in range(3) for p in product("ua", repeat=n)]


def every_repair(turns):
    """The least (cost, edits) among all edits with up to two inserts in a place."""
    steps = [INSERTS] + [x for t in turns for x in (choices(t), INSERTS)]
    found = {"": (0, "")}
    for step in steps:
        new = {}
        for roles, (cost, edits) in found.items():
            for edit, more, role in step:
                option = (cost + more, edits + edit)
                if roles + role not in new or option < new[roles + role]:
                    new[roles + role] = option
        found = new
    return min(v for roles, v in found.items() if GOOD.fullmatch(roles))


@settings(max_examples=100, deadline=None)
@given(st.text("suaxSUAXd", max_size=3))
def test_every_short_conversation(turns):
    assert Lattice(turns).solve() == every_repair(turns)


def forward(turns):
    """Least cost by reading the turns once."""
    free = {"": 0, "s": 9e9, "u": 9e9, "a": 9e9}
    settle = lambda c: [c.__setitem__(b, min(c[b], c[a] + 3)) for _ in range(3) for a, b in (("", "u"), ("s", "u"), ("a", "u"), ("u", "a"))]
    settle(free)
    for t in turns:
        new = {k: v + 4 for k, v in free.items()}
        if t != "d":
            extra = 3 if t.isupper() else 0
            for last, cost in free.items():
                to = "a" if last == "u" else "u"
                new[to] = min(new[to], cost + extra + (0 if t.lower() == to else 3))
            if t.lower() == "s":
                new["s"] = min(new["s"], free[""] + extra)
        free = new
        settle(free)
    return min(free[""], free["a"])


@pytest.mark.parametrize("turns", ["suauxxUaudda" * 40, "u" * 500, "d" * 300, "ua" * 5000, "xSa" * 700])
def test_long_conversations(turns):
    cost, edits = Lattice(turns).solve()
    assert cost == forward(turns)
    assert len(edits.replace("I", "")) == len(turns)


# Turns made up for the test.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello there."), (1, 2, "assistant", "Hi."),
    (2, None, "user", "First?"), (2, 3, "user", "Second, cut off"), (2, 5, "assistant", "Yes."), (2, 5, "assistant", "Yes."),
    (3, 0, None, None), (3, 1, "tool", " \n"),
    (4, 7, "assistant", "Long. " * 50_000),
    (None, 0, "user", "Whose?"),
]


def test_faults_plans_and_results(spark):
    turns = spark.createDataFrame([(*t, 1, "x") for t in TURNS], "conv_id long, turn long, role string, text string, place int, audit string")
    plans = repair_plans(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 0, 1, 1, 2, 8, "KDKD"),
        3: (0, 2, 0, 0, 1, 8, "DD"),
        4: (0, 0, 0, 0, 0, 3, "IK"),
        None: (0, 0, 0, 0, 0, 3, "KI"),
    }
    left = repaired_turns(turns, plans)
    rows = sorted(((r["conv_id"] or 0, r["turn"], r["role"], r["text"]) for r in left.collect()))
    assert [r[:3] for r in rows] == [
        (0, 0, "user"), (0, 1, "assistant"), (1, 0, "system"), (1, 1, "user"), (1, 2, "assistant"), (2, 0, "user"), (2, 1, "assistant"), (4, 0, "user"), (4, 1, "assistant"),
    ]
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(left).collect()}
    assert digests[2] == hashlib.sha256(b"user:First?\nassistant:Yes.").hexdigest()
    assert digests[4] == hashlib.sha256(("user:\nassistant:" + "Long. " * 50_000).encode()).hexdigest()
    assert set(digests) == {None, 1, 2, 4}
    assert repair_plans(turns.limit(0)).collect() == repaired_turns(turns.limit(0), plans.limit(0)).collect() == []
