"""Conversation repair against a plain search through all audits in order of cost.

All conversations here are made up, and damaged on purpose.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from starmart.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"
OTHER = {"u": "a", "a": "u", "s": "u", "": "u"}


def plain_repair(turns: list[tuple]) -> tuple[int, str, list[str]]:
    """Cost, audit and lines of the least (cost, audit) that leads to a sound conversation."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    open_, seen = [(0, "", 0, ())], set()
    while True:
        cost, audit, at, lines = heapq.heappop(open_)
        roles = "".join(x[0] for x in lines)
        if (at, roles[-1:]) in seen:
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(lines)
        seen.add((at, roles[-1:]))
        name = {"u": "user", "a": "assistant"}[OTHER[roles[-1:]]]
        heapq.heappush(open_, (cost + 2, audit + "I", at, (*lines, f"{name}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(open_, (cost + 3, audit + "D", at + 1, lines))
            if text.strip() and (role, text) not in [t[1:] for t in turns[:at]]:
                extra = text.rstrip()[-1] not in ".!?"
                heapq.heappush(open_, (cost + 2 + extra, audit + "R", at + 1, (*lines, f"{name}:{text}")))
                if re.fullmatch("s?(ua)*u?", roles + role[:1]) and role:
                    heapq.heappush(open_, (cost + extra, audit + "K", at + 1, (*lines, f"{role}:{text}")))


def made_up(draw: random.Random) -> list[tuple]:
    texts = ["Yes.", "No!", "and then", " ", "Why? ", "a\n", "b?", *(f"Line {i}." for i in range(20))]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return [(draw.choice([i, i, i, None]), roles[i % 2] if draw.random() < 0.7 else draw.choice(roles), draw.choice(texts))
            for i in range(draw.randint(1, 9))]


@pytest.mark.parametrize("segment_rows", [256, 2])
def test_audits_are_the_cheapest_and_first(spark, monkeypatch, segment_rows):
    monkeypatch.setattr(conversations, "SEGMENT_ROWS", segment_rows)
    draw = random.Random(segment_rows)
    made = {i: made_up(draw) for i in range(300)}
    turns = spark.createDataFrame([(i, *t, "x") for i, rows in made.items() for t in rows], SCHEMA)
    found = {r["conv_id"]: r for r in conversations.report_conversations(turns).collect()}
    assert len(found) == len(made)
    for conv, rows in made.items():
        cost, audit, lines = plain_repair(rows)
        assert (found[conv]["cost"], found[conv]["audit"]) == (cost, audit)
        assert found[conv]["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_edits_give_the_repaired_conversation(spark):
    rows = [(1, 0, "system", "Be kind.", None), (1, 1, "user", "Hi!", None), (1, 1, "user", "Hi!", None), (1, 4, "user", "there", None),
            (2, None, None, None, None), (None, 5, "assistant", "Hello.", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    edits = sorted(conversations.repair_conversations(turns).collect(), key=lambda r: (r["conv_id"] or 0, r["step"]))
    assert [(r["conv_id"], r["edit"], r["turn"], r["role"], r["text"]) for r in edits] == [
        (None, "I", None, "user", ""), (None, "K", 5, "assistant", "Hello."),
        (1, "K", 0, "system", "Be kind."), (1, "K", 1, "user", "Hi!"), (1, "D", 1, None, None), (1, "R", 4, "assistant", "there"),
        (2, "D", None, None, None)]
    report = {r["conv_id"]: tuple(r)[1:7] for r in conversations.report_conversations(turns).collect()}
    assert report == {1: (2, 0, 1, 1, 2, 6), 2: (0, 1, 0, 0, 0, 3), None: (0, 0, 0, 0, 0, 2)}
    assert conversations.report_conversations(turns.limit(0)).count() == 0


def test_a_long_conversation_spreads_over_segments_and_tasks(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"Line {i}.", None) for i in range(3000)] + [(7, 3000, "user", "Bye.", None)] * 700
    report = conversations.report_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert (report["duplicate"], report["cost"], report["audit"]) == (699, 3 * 699 + 2, "K" * 3001 + "D" * 699 + "I")
