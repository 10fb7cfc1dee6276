"""Conversation repair against a search over all edits. All turns are made up."""

import hashlib
import itertools
import random
import re

import pytest

import wellspring.llm.conversations as conversations
from tests.llm.made_up import LONG
from wellspring.llm.conversations import ENDS, MISSING, crossings, repair_conversations, repair_report, solved, summary

NEXT = {0: 2, 1: 2, 2: 3, 3: 2}


def all_repairs(turns):
    """Cost and edits of every repair with at most two turns inserted at a place."""

    def go(i, roles, cost, done):
        if i == len(turns):
            for k in range(3):
                if any(re.fullmatch("(s?(ua)+)?", roles + "".join(add)) for add in itertools.product("ua", repeat=k)):
                    yield cost + 5 * k, done + "I" * k
            return
        role, fault = turns[i]
        for k in range(3):
            for add in itertools.product("ua", repeat=k):
                now, paid, edits = roles + "".join(add), cost + 5 * k, done + "I" * k
                if re.fullmatch("s?(ua)*u?", now):
                    yield from go(i + 1, now, paid + 2, edits + "D")
                    if fault not in (1, 2):
                        cut = 5 * (fault == 3)
                        yield from go(i + 1, now + "?sua"[role], paid + cut, edits + "K")
                        for other in "ua":
                            yield from go(i + 1, now + other, paid + cut + 1, edits + "R")

    return go(0, "", 0, "")


def repaired(turns, size):
    """Cost and edits found over blocks of ``size`` turns."""
    blocks = [bytes(role + 4 * fault for role, fault in turns[i:i + size]) for i in range(0, len(turns), size)]
    steps = [summary(block) for block in blocks]
    states = [0, *crossings(steps, 0, ENDS)]
    ways = list(zip(blocks, states, states[1:]))
    cost = sum(step.cost[a][b] for step, (_, a, b) in zip(steps, ways)) + ENDS[states[-1]]
    return cost, "".join(edits for way in ways for edits, _, _ in solved(*way)) + "I" * len(MISSING[states[-1]])


def test_edits_are_the_cheapest_and_first_as_text():
    rng = random.Random(8)
    for _ in range(300):
        turns = [(rng.randrange(4), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(1, 4))]
        assert {repaired(turns, size) for size in (1, 2, 9)} == {min(all_repairs(turns))}
    for _ in range(300):
        turns = [(rng.choice([0, 1, 2, 3, 2, 3]), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(60)]
        assert len({repaired(turns, size) for size in (1, 7, 60)}) == 1


@pytest.mark.parametrize("block_turns_log2", [1, 10])
def test_tables(spark, monkeypatch, block_turns_log2):
    monkeypatch.setattr(conversations, "BLOCK_TURNS_LOG2", block_turns_log2)
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"), (1, 3, "assistant", "And more."),
        (2, 5, "system", "Be brief."), (2, 6, "assistant", "Yes."),
        (3, None, None, None), (3, None, "user", " \n"),
        (4, 1, "user", LONG), (4, 2, "user", "Again."), (4, 2, "user", "Again."), (4, 3, "assistant", "Sure.\n"),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
    ]
    turns = spark.createDataFrame([(*row, "x", 0) for row in rows], "conv_id bigint, turn bigint, role string, text string, place string, cost int")
    found = {row["conv_id"]: tuple(row)[1:] for row in repair_report(repair_conversations(turns)).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (1, 0, 0, 0, 1, 2, "KDK", digest("user:Hello there.", "assistant:And more.")),
        2: (0, 0, 0, 0, 1, 1, "RK", digest("user:Be brief.", "assistant:Yes.")),
        3: (0, 2, 0, 0, 1, 4, "DD", digest()),
        4: (0, 0, 1, 1, 2, 4, "DKDK", digest("user:Again.", "assistant:Sure.\n")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Who?", "assistant:Me.")),
    }
    assert repair_report(repair_conversations(turns.limit(0))).count() == 0
