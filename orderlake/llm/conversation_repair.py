"""Repairs conversations at the least cost: an optional system turn, then user and assistant in turn.

A turn may stay, be given the role that fits, or go; an empty turn may be put in. Blank and
repeated turns must go; a turn that ends in the middle of a sentence costs extra if it stays.

The choices of one conversation form a lattice of (turns read, role seen last). Bertsekas'
auction algorithm finds its cheapest paths: a path from the start grows along the arc with the
least cost plus price of the node behind it, and where the price of its last node is below that,
the price rises and the path gives the node up. Prices never exceed the cost still to come, so
afterwards every cheapest path runs over tight arcs, those whose cost is the difference of
prices. Following tight arcs by the name of the edit gives the first of all cheapest repairs.
Long conversations are solved a few turns at a time, from the last to the first, which keeps
the number of price rises in proportion to the turns.

Null role, null text: empty. A null conv_id is a conversation of its own. Repeated rows are
repeated turns, of which one stays. Other columns are left out. An empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.turns import filled, in_order, turn_digest

#: What was read last: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may come next.
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: Turns that are solved together.
STEP = 16

#: A turn as one letter: s, u, a or x by its role's initial, upper case if it is truncated; d if it must go.
MUST_GO = "d"
WORD, SENTENCE_END = r"[^\x20\x09-\x0D]", r"[.!?][\x20\x09-\x0D]*\z"

PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def kept_state(letter: str, state: int) -> int | None:
    """The state after a turn that keeps its role, if it may stand here."""
    if letter == "s":
        return SYSTEM if state == NOTHING else None
    follows = FOLLOWS[state]
    return follows if letter == "ua"[follows == ASSISTANT] else None


class Lattice:
    """Cheapest repairs of one conversation, given as a letter for each turn.

    Node 4 * i + s: i turns are read, s was seen last. The node after all others is the end.
    """

    def __init__(self, turns: str) -> None:
        self.turns = turns
        self.end = 4 * len(turns) + 4
        self.price = [0] * (self.end + 1)

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """(edit, cost, next node), in the order of the edits' names."""
        at, state = divmod(node, 4)
        here, follows = node - state, FOLLOWS[state]
        insert = (INSERT, INSERT_COST, here + follows)
        if at == len(self.turns):
            return [("", 0, self.end), insert] if state in (NOTHING, ASSISTANT) else [insert]
        letter = self.turns[at]
        arcs = [(DELETE, DELETE_COST, node + 4), insert]
        if letter != MUST_GO:
            extra = TRUNCATED_COST if letter.isupper() else 0
            kept = kept_state(letter.lower(), state)
            if kept is not None:
                arcs.append((KEEP, extra, here + 4 + kept))
            arcs.append((REROLE, REROLE_COST + extra, here + 4 + follows))
        return arcs

    def auction(self, origin: int, solved: int) -> None:
        """Raise prices until that of ``origin`` is its cost to the end; it is so already from node ``solved`` on."""
        price, path = self.price, [origin]
        while path[-1] < solved:
            node = path[-1]
            value, best = min((cost + price[to], to) for _, cost, to in self.arcs(node))
            if price[node] < value:
                price[node] = value
                if node != origin:
                    path.pop()
            else:
                path.append(best)

    def solve(self) -> tuple[int, str]:
        """The least cost, and the edits of the first cheapest repair by name."""
        solved = self.end
        while solved:
            layer = max(0, (solved - 1) // 4 - STEP)
            least = min(self.price[solved : solved + 4])  # no node before costs less, so prices may start there
            self.price[4 * layer : solved] = [least] * (solved - 4 * layer)
            for state in range(4) if layer else (NOTHING,):
                self.auction(4 * layer + state, solved)
            solved = 4 * layer
        return self.price[0], self.first()

    def first(self) -> str:
        """Follow tight arcs, the smallest name first; a node left without a way on is not tried again."""
        edits, nodes, ways, seen = [], [0], [iter(self.arcs(0))], {0}
        while nodes[-1] != self.end:
            for edit, cost, to in ways[-1]:
                if to not in seen and self.price[nodes[-1]] == cost + self.price[to]:
                    seen.add(to)
                    edits.append(edit)
                    nodes.append(to)
                    ways.append(iter(self.arcs(to) if to != self.end else ()))
                    break
            else:
                edits.pop(), nodes.pop(), ways.pop()
        return "".join(edits)


@lru_cache(maxsize=50_000)
def _short(turns: str) -> tuple[int, str]:
    return Lattice(turns).solve()


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and edits for a conversation given by its letters; short ones are remembered."""
    return _short(turns) if len(turns) <= STEP else Lattice(turns).solve()


class _Conversation:
    """What is kept of a conversation while its turns pass: a letter and a digest for each."""

    def __init__(self, conv: int | None) -> None:
        self.conv, self.letters, self.initials, self.seen, self.numbers = conv, [], [], set(), set()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}

    def add(self, turn: int | None, initial: str, digest: bytes, blank: bool, ends: bool) -> None:
        letter = initial if initial and initial in "sua" else "x"
        self.initials.append(letter)
        if turn is not None:
            self.numbers.add(turn)
        fault = "blank" if blank else "duplicate" if digest in self.seen else None if ends else "truncated"
        self.seen.add(digest)
        if fault:
            self.faults[fault] += 1
            letter = letter.upper() if fault == "truncated" else MUST_GO
        self.letters.append(letter)

    def row(self) -> tuple:
        gaps = max(self.numbers) - min(self.numbers) + 1 - len(self.numbers) if self.numbers else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(self.initials, self.initials[1:]))
        return (self.conv, gaps, *self.faults.values(), illegal, *cheapest_repair("".join(self.letters)))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64()] * 7 + [pa.string()]
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    now = None
    for b in batches:
        done = []
        for conv, *turn in zip(*(c.to_pylist() for c in b.columns), strict=True):
            if now is None or conv != now.conv:
                done += [now.row()] if now else []
                now = _Conversation(conv)
            now.add(*turn)
        if done:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names=names)
    if now:
        yield pa.record_batch([pa.array([v], t) for v, t in zip(now.row(), types, strict=True)], names=names)


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults and its cheapest repair.

    turns: conv_id, turn, role and text. Each turn counts for its first fault: blank,
    duplicate (role and text came before) or truncated (no ``.!?`` at the end). gaps: turn
    numbers missing between the first and the last; illegal: neighbours whose roles may not
    follow one another; cost and audit: the edits, a letter each (Delete, Insert, Keep, Rerole).
    """
    marked = in_order(filled(turns)).select(
        "conv_id", "turn",
        F.substring("role", 1, 1).alias("initial"),
        turn_digest().alias("digest"),
        (~F.col("text").rlike(WORD)).alias("blank"),
        F.col("text").rlike(SENTENCE_END).alias("ends"),
    )
    return marked.mapInArrow(_plans, PLAN)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, audit, at, state, place = None, "", 0, NOTHING, 0

    def inserted() -> Iterator[tuple]:
        nonlocal at, state, place
        while audit[at : at + 1] == INSERT:
            at, state, place = at + 1, FOLLOWS[state], place + 1
            yield conv, place - 1, ROLES[state], ""

    for b in batches:
        out = []
        for new, is_turn, role, text in zip(*(b.column(c).to_pylist() for c in ("conv_id", "is_turn", "role", "text")), strict=True):
            if not is_turn:
                conv, audit, at, state, place = new, text, 0, NOTHING, 0
            else:
                edit, at = audit[at], at + 1
                if edit != DELETE:
                    state = FOLLOWS[state] if edit == REROLE else kept_state(role[:1], state)
                    out.append((conv, place, ROLES[state] if edit == REROLE else role, text))
                    place += 1
            out += inserted()
        types = (pa.int64(), pa.int64(), pa.string(), pa.string())
        columns = zip(*out, strict=True) if out else [[]] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["conv_id", "turn", "role", "text"])


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that the plans leave, numbered from 0, conversation by conversation.

    A plan is read as a row ahead of its conversation's turns, so neither is held in memory.
    """
    plan = plans.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = plan.unionByName(filled(turns).withColumn("is_turn", F.lit(True)))
    rows = in_order(rows, "conv_id", "is_turn", "turn", "role", "text")
    return rows.mapInArrow(_apply, "conv_id long, turn long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, tool, done = None, None, []
    table = lambda: pa.record_batch([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], names=["conv_id", "sha256"])
    for b in batches:
        for conv, role, text in zip(*(b.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if tool and conv == now:
                tool.update(b"\n")
            else:
                done += [(now, tool.hexdigest())] if tool else []
                now, tool = conv, hashlib.sha256()
            tool.update(f"{role}:{text}".encode())
        yield table()
        done.clear()
    if tool:
        done.append((now, tool.hexdigest()))
        yield table()


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its ``role:text`` lines, for turns that come as from repaired_turns."""
    return repaired.mapInArrow(_digests, "conv_id long, sha256 string")
