"""Repair of the turn structure of conversations.

A chat is well formed if its roles are an optional system turn and then pairs
of user and assistant, and no turn is blank, repeated or cut off. The cheapest
edits that make it so are found by divide and conquer: costs to reach each of
four states are carried forward to the middle and backward from the end, the
best crossing there is fixed, and both halves are solved alone, so the memory
needed is that of two vectors. The same step works on turns and on blocks of
turns: a long conversation is cut into blocks that many tasks summarise and
solve, and only the summaries meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.sources.scratch import written

#: What the edits cost, and what is left of a turn that was cut off.
RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: A block holds at most so many turns.
BLOCK_TURNS_LOG2 = 10
NEVER = 1 << 60
#: States: nothing yet, after the system turn, after a user turn, after an
#: assistant turn. A conversation may end in the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that the next turn leads to unless it is a system turn.
TURN = (USER, USER, ASSISTANT, USER)
#: Turns missing at the end, by state.
MISSING = ((), (USER, ASSISTANT), (ASSISTANT,), ())
ENDS = tuple(INSERT * len(missing) for missing in MISSING)
ROLES = {USER: "user", ASSISTANT: "assistant"}
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3


class Step(NamedTuple):
    """What it costs to get from each state to each other over one turn or
    block, and how the edits to the states reached from one rank as text."""

    cost: tuple[tuple[int, ...], ...]
    rank: tuple[tuple[int, ...], ...]


@lru_cache(maxsize=None)
def edits(role: int, fault: int) -> tuple[dict[int, tuple[int, str]], ...]:
    """For each state before a turn, the states after it with the least cost
    and edits: I inserts a turn before it, then D, K or R deletes, keeps or
    relabels it. ``role`` is the state that the turn's role fits, or START."""
    found = []
    for state in range(4):
        ways: dict[int, tuple[int, str]] = {}
        at = state
        for inserted in range(3):
            options = [(DELETE, "D", at)]
            if fault not in (BLANK, DUPLICATE):
                extra = CUT_OFF if fault == TRUNCATED else 0
                options.append((RELABEL + extra, "R", TURN[at]))
                if role == TURN[at] or role == SYSTEM and at == START:
                    options.append((extra, "K", role))
            for cost, edit, after in options:
                ways[after] = min(ways.get(after, (NEVER, "")), (cost + INSERT * inserted, "I" * inserted + edit))
            at = TURN[at]
        found.append(ways)
    return tuple(found)


@lru_cache(maxsize=None)
def turn_step(role: int, fault: int) -> Step:
    ways = edits(role, fault)
    cost = tuple(tuple(w.get(after, (NEVER, ""))[0] for after in range(4)) for w in ways)
    order = [sorted(range(4), key=lambda after: w.get(after, (NEVER, "Z"))[1]) for w in ways]
    return Step(cost, tuple(tuple(o.index(after) for after in range(4)) for o in order))


def forward(steps: Sequence[Step], start: int) -> tuple[list[int], list[int]]:
    """The least cost to reach each state, and how the edits on the ways rank.
    No such text begins another, as each ends with the edit of the last turn."""
    cost, rank = [NEVER] * 4, list(range(4))
    cost[start] = 0
    for step in steps:
        came = [min(range(4), key=lambda a: (cost[a] + step.cost[a][b], rank[a])) for b in range(4)]
        order = sorted(range(4), key=lambda b: (rank[came[b]], step.rank[came[b]][b]))
        cost = [min(NEVER, cost[a] + step.cost[a][b]) for b, a in enumerate(came)]
        rank = [order.index(b) for b in range(4)]
    return cost, rank


def backward(steps: Sequence[Step], ends: Sequence[int]) -> list[int]:
    """The least cost from each state to the end."""
    cost = list(ends)
    for step in reversed(steps):
        cost = [min(NEVER, min(c + after for c, after in zip(step.cost[a], cost))) for a in range(4)]
    return cost


def crossings(steps: Sequence[Step], start: int, ends: Sequence[int]) -> list[int]:
    """The state after each step on the cheapest way; of equally cheap ones,
    the way whose edits come first as text."""
    if not steps:
        return []
    middle = (len(steps) + 1) // 2
    cost, rank = forward(steps[:middle], start)
    after = backward(steps[middle:], ends)
    best = min(range(4), key=lambda state: (cost[state] + after[state], rank[state]))
    if len(steps) == 1:
        return [best]
    only = [0 if state == best else NEVER for state in range(4)]
    return crossings(steps[:middle], start, only) + crossings(steps[middle:], best, ends)


@lru_cache(maxsize=1 << 12)
def summary(codes: bytes) -> Step:
    """A block of turns as one step."""
    ways = [forward([turn_step(code & 3, code >> 2) for code in codes], start) for start in range(4)]
    return Step(tuple(tuple(cost) for cost, _ in ways), tuple(tuple(rank) for _, rank in ways))


@lru_cache(maxsize=1 << 12)
def solved(codes: bytes, start: int, end: int) -> list[tuple[str, list[str], str | None]]:
    """For each turn of a block: its edits, the roles of turns inserted before
    it, and its own new role (null if it keeps it or goes)."""
    steps = [turn_step(code & 3, code >> 2) for code in codes]
    states = crossings(steps, start, [0 if state == end else NEVER for state in range(4)])
    found, before = [], start
    for code, state in zip(codes, states):
        done, inserted = edits(code & 3, code >> 2)[before][state][1], []
        for _ in done[:-1]:
            before = TURN[before]
            inserted.append(ROLES[before])
        found.append((done, inserted, ROLES[state] if done[-1] == "R" else None))
        before = state
    return found


def _boundaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the best way of each conversation crosses its blocks."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            steps = [Step(*(tuple(tuple(table[4 * a:4 * a + 4]) for a in range(4)) for table in (block["cost"], block["rank"]))) for block in row["blocks"]]
            states = [START, *crossings(steps, START, ENDS)]
            cost = sum(step.cost[a][b] for step, a, b in zip(steps, states, states[1:])) + ENDS[states[-1]]
            out += [(row["conversation"], block["block"], a, b, cost if i == 0 else 0, i == len(steps) - 1) for i, (block, a, b) in enumerate(zip(row["blocks"], states, states[1:]))]
        columns = list(zip(*out)) or [()] * 6
        types = [batch.schema.field("conversation").type, pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conversation", "block", "enters", "leaves", "cost", "last"])


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        steps = [summary(bytes(codes)) for codes in batch.column("codes").to_pylist()]
        tables = [pa.array([[x for row in table for x in row] for table in column], pa.list_(pa.int64())) for column in (zip(*steps) if steps else ((), ()))]
        yield pa.RecordBatch.from_arrays([batch.column("conversation"), batch.column("block"), *tables], ["conversation", "block", "cost", "rank"])


def _solutions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("edits", pa.string()), ("inserted", pa.list_(pa.string())), ("role", pa.string())]))
    for batch in batches:
        out = []
        for row in batch.select(["codes", "enters", "leaves", "last"]).to_pylist():
            turns = [{"edits": e, "inserted": i, "role": r} for e, i, r in solved(bytes(row["codes"]), row["enters"], row["leaves"])]
            if row["last"] and MISSING[row["leaves"]]:  # turns inserted at the very end
                turns.append({"edits": "I" * len(MISSING[row["leaves"]]), "inserted": [ROLES[state] for state in MISSING[row["leaves"]]], "role": None})
            out.append(turns)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("conversation", "block", "cost", "places")), pa.array(out, kind)], ["conversation", "block", "cost", "places", "turns"])


def _initial() -> Column:
    return F.rpad(F.coalesce(F.substring("role", 1, 1), F.lit("")), 1, " ")


def classified(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Turns in order, stored with ``place`` and their first ``fault``: 1
    blank, 2 seen earlier in the conversation, 3 cut off, else 0.

    Turns go by ``turn``, null first, then by role and text; conversations are
    sorted over many tasks, so one of any length is split. Null roles and texts
    count as one space.
    """
    rows = turns.select(F.col(id_col).alias("conversation"), F.col("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    keys = ["conversation", "turn", "role", "same"]
    rows = rows.withColumn("same", F.sha2(F.col("text").cast("binary"), 256))
    rows = written(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), "turns")
    same = ["conversation", "role", "same"]
    repeated = rows.groupBy(*(F.col(c).alias(f"_{c}") for c in same)).agg(F.min("place").alias("first"), F.count("*").alias("_n")).filter("_n > 1")
    matches = [rows[c].eqNullSafe(repeated[f"_{c}"]) for c in same]
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(end == "", BLANK).when(F.col("place") > F.col("first"), DUPLICATE).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(0)
    return rows.join(repeated, matches, "left").select("conversation", "turn", "role", "text", "place", fault.alias("fault"))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The least edits that leave each conversation well formed.

    ``turns`` has ``id_col``, ``turn``, ``role`` and ``text``. Returns its turns
    in order as ``id_col``, ``place``, ``turn``, ``role``, ``text``, ``fault``
    (see ``classified``), ``edits`` (a letter each: turns inserted before, then
    this one deleted, kept or relabelled), ``inserted`` (the roles of those
    before), ``new_role`` (null if it goes), ``cost``, the conversation's total
    on one of its turns and 0 on others, and ``at_end``, true for a last row of
    its own that only inserts turns. Roles count by their first letter. Equally cheap repairs are told apart by their edits as text.
    """
    rows = written(classified(turns, id_col), "classified")
    role = F.when(_initial() == "s", SYSTEM).when(_initial() == "u", USER).when(_initial() == "a", ASSISTANT).otherwise(START)
    block = F.shiftright("place", BLOCK_TURNS_LOG2)
    packed = rows.groupBy("conversation", block.alias("block")).agg(F.array_sort(F.collect_list(F.struct("place", (role + 4 * F.col("fault")).alias("code")))).alias("turns"))
    blocks = written(packed.select("conversation", "block", F.col("turns.place").alias("places"), F.col("turns.code").alias("codes")), "blocks")
    kind = rows.schema["conversation"].dataType.simpleString()
    steps = blocks.select("conversation", "block", "codes").mapInArrow(_summaries, f"conversation {kind}, block bigint, cost array<bigint>, rank array<bigint>")
    ways = steps.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("block", "cost", "rank"))).alias("blocks"))
    crossed = ways.mapInArrow(_boundaries, f"conversation {kind}, block bigint, enters int, leaves int, cost bigint, last boolean")
    crossed = crossed.withColumnsRenamed({"conversation": "_c", "block": "_b"})
    found = blocks.join(crossed, blocks["conversation"].eqNullSafe(crossed["_c"]) & (blocks["block"] == crossed["_b"])).drop("_c", "_b")
    solutions = found.mapInArrow(_solutions, f"conversation {kind}, block bigint, cost bigint, places array<bigint>, turns array<struct<edits: string, inserted: array<string>, role: string>>")
    done = solutions.select(F.col("conversation").alias("_c"), "cost", "places", F.posexplode("turns").alias("_i", "_t")).select(
        "_c", F.coalesce(F.get("places", F.col("_i")), F.element_at("places", -1) + 1).alias("_p"), F.get("places", F.col("_i")).isNull().alias("at_end"),
        F.when(F.col("_i") == 0, F.col("cost")).otherwise(0).alias("cost"), "_t.*").withColumnRenamed("role", "_role")
    kept = F.when(~F.col("edits").endswith("D") & ~F.col("at_end"), F.coalesce("_role", "role"))
    same = rows["conversation"].eqNullSafe(done["_c"]) & (rows["place"] == done["_p"]) & ~done["at_end"]
    return done.join(rows, same, "left").select(
        F.col("_c").alias(id_col), F.col("_p").alias("place"), "turn", "role", "text", "fault", "edits", "inserted", kept.alias("new_role"), "cost", "at_end")


def repair_report(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row for each conversation of ``repair_conversations``: how many
    turns are missing by number (``gaps``), blank, repeated or cut off, how many
    neighbours have roles that may not follow each other, the repair's cost and
    edits, and a digest of the repaired conversation."""
    turn = F.when(~F.col("at_end"), F.struct("place", _initial().alias("initial")))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    found = repaired.groupBy(id_col).agg(
        gaps.alias("gaps"), *(F.count_if(F.col("fault") == fault).alias(name) for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))),
        F.array_sort(F.collect_list(turn))["initial"].alias("roles"), F.sum("cost").alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct("place", "at_end", "edits")))["edits"], "").alias("audit"))
    follows = lambda i: F.concat(F.get("roles", i - 1), F.get("roles", i)).isin("su", "ua", "au")
    illegal = F.size(F.filter(F.sequence(F.lit(0), F.size("roles") - 1), lambda i: (i > 0) & ~follows(i))).cast("bigint")

    own = F.when(F.col("new_role").isNotNull(), F.array(F.concat("new_role", F.lit(":"), "text"))).otherwise(F.array().cast("array<string>"))
    lines = repaired.select(F.col(id_col).alias("conversation"), "place", "at_end", F.concat(F.transform("inserted", lambda role: F.concat(role, F.lit(":"))), own).alias("lines"))
    kind = lines.schema["conversation"].dataType.simpleString()
    digests = lines.repartition("conversation").sortWithinPartitions("conversation", "place", "at_end").mapInArrow(_digests, f"conversation {kind}, repaired_sha256 string")
    return found.join(digests, found[id_col].eqNullSafe(digests["conversation"])).select(
        id_col, "gaps", "blank", "duplicate", "truncated", illegal.alias("illegal"), "cost", "audit", "repaired_sha256")


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations arrive in order and are hashed as they come, so a task
    holds no more than a batch of turns, however long they are."""
    current, running, kind = None, None, pa.null()
    for batch in batches:
        done, kind = [], batch.schema.field("conversation").type
        for row in batch.to_pylist():
            if running is None or row["conversation"] != current:
                if running:
                    done.append((current, running.hexdigest()))
                current, running, mark = row["conversation"], hashlib.sha256(), b""
            for line in row["lines"]:
                running.update(mark + line.encode())
                mark = b"\n"
        yield _digest_rows(done, kind)
    if running:
        yield _digest_rows([(current, running.hexdigest())], kind)


def _digest_rows(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["conversation", "repaired_sha256"])
