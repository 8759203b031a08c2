"""Repair of chat conversations whose turns are blank, repeated, cut short or out of turn."""

from __future__ import annotations

import re
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What the roles of a repaired conversation have been so far: nothing, a system turn, last a user, last an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: After each of these: what a kept turn leads to by its role's first letter, and the role that any other turn must take.
KEPT_ROLES = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
NEEDED_ROLE = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Where a repaired conversation may end.
COMPLETE = (START, ASSISTANT)
KEEP_COST, RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 2, 3, 2, 1
PROPER_NEIGHBOURS = {"su", "ua", "au"}

_LAST_CHARACTER = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_FOUND = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired", _TURNS)])
_DDL = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>"


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The faults of every conversation and its cheapest repair, one row per conversation.

    A repaired conversation is empty, or has user and assistant turns by turns, after a system turn or none.
    Roles count by their first letter. Turns may be kept (K), given the role user or assistant (R), deleted
    (D), and empty ones inserted (I), at the costs above. Blank turns, and those whose role and text came
    earlier, must go; a turn that doesn't end a sentence costs more if it stays. Of equally cheap repairs the
    one whose letters sort first is taken.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns by their
    first fault, ``illegal`` the neighbours whose roles don't follow each other. ``audit`` has the letters
    of all edits in order, ``repaired`` the turns that result.

    Turns without a number come first; those that share one go by role, then text, null before all. A null
    role or text counts as empty. Conversations of the table ``conversations`` that have no turns get zeros and
    no edits. Rows without ``conv_id`` are left out; other columns are ignored. Equal rows are counted before
    they are sent to their conversation's task, so a turn stored very often is one row there. A result row
    holds a whole conversation, and so does a task, one at a time.
    """
    rows = turns.select(F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.where("conv_id is not null").groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    if conversations is not None:
        none = F.lit(None)
        rows = rows.union(conversations.select(F.col(conv_id).cast("long"), none, none, none, F.lit(0)).where(F.col(conv_id).isNotNull()).distinct())
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repaired, _DDL)


def _repaired(batches):
    """Repairs the conversations of a task, whose turns arrive in order."""
    now, turns, done = None, [], []
    for batch in batches:
        for conv, *rest in zip(*(c.to_pylist() for c in batch.columns)):
            if conv != now:
                if now is not None:
                    done.append(_conversation(now, turns))
                now, turns = conv, []
            turns.append(rest)
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=_FOUND)
            done = []
    if now is not None:
        yield pa.RecordBatch.from_pylist([_conversation(now, turns)], schema=_FOUND)


def _conversation(conv_id: int, counted: list) -> dict:
    turns = [(role, text) for _, role, text, copies in counted for _ in range(copies)]
    numbers = {number for number, *_, copies in counted if copies and number is not None}
    faults = _faults(turns)
    audit, cost = cheapest_edits([role[:1] for role, _ in turns], faults)
    initials = [role[:1] for role, _ in turns]
    return {
        "conv_id": conv_id,
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in PROPER_NEIGHBOURS for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": edited(turns, audit),
    }


def _faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn."""
    seen, faults = set(), []
    for turn in turns:
        last = _LAST_CHARACTER.search(turn[1])
        faults.append("blank" if not last else "duplicate" if turn in seen else None if last[0] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def _edits(initials: list[str], faults: list[str | None], place: tuple[int, int]):
    """Every edit possible at a place, letters in ASCII order: letter, cost, next place.

    A place is how many turns are dealt with and what the repaired roles are so far.
    """
    at, state = place
    needed = NEEDED_ROLE[state]
    if at < len(initials):
        yield "D", DELETE_COST, (at + 1, state)
    yield "I", INSERT_COST, (at, needed)
    if at < len(initials) and faults[at] not in ("blank", "duplicate"):
        more = TRUNCATED_COST if faults[at] else 0
        if initials[at] in KEPT_ROLES[state]:
            yield "K", KEEP_COST + more, (at + 1, KEPT_ROLES[state][initials[at]])
        yield "R", RENAME_COST + more, (at + 1, needed)


def _edits_into(initials: list[str], faults: list[str | None], place: tuple[int, int]):
    """Every edit that leads to a place: cost, place before."""
    at, _ = place
    for before in (at - 1, at) if at else (at,):
        for state in (START, SYSTEM, USER, ASSISTANT):
            for _, cost, after in _edits(initials, faults, (before, state)):
                if after == place:
                    yield cost, (before, state)


def cheapest_edits(initials: list[str], faults: list[str | None]) -> tuple[str, int]:
    """The cheapest edits that repair turns with these roles and faults, and their cost.

    Two searches, from the beginning on and from the end back, always advance the one that is cheaper so
    far. The first way through may not be the only cheapest one, so they go on until no other can cost as
    little. Of all places on cheapest ways, the letters that sort first are then followed.
    """
    begin = (0, START)
    costs = ({begin: 0}, {(len(initials), state): 0 for state in COMPLETE})
    heaps = ([(0, 0, begin)], [(0, 0, place) for place in costs[1]])
    settled, least = (set(), set()), float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= least:
        side = int(heaps[1][0][:2] <= heaps[0][0][:2])
        cost, _, place = heappop(heaps[side])
        if place in settled[side]:
            continue
        settled[side].add(place)
        least = min(least, cost + costs[1 - side].get(place, least))
        steps = _edits_into(initials, faults, place) if side else ((c, after) for _, c, after in _edits(initials, faults, place))
        for more, other in steps:
            if cost + more < costs[side].get(other, float("inf")):
                costs[side][other] = cost + more
                gone = len(initials) - other[0] if side else other[0]
                heappush(heaps[side], (cost + more, gone, other))
    return _first_by_letters(initials, faults, costs, settled, least), int(least)


def _first_by_letters(initials, faults, costs, settled, least) -> str:
    forth, back = costs
    crosses = lambda cost, place: place in settled[1] and cost + back[place] == least
    # Places of the search from the beginning that lie on a cheapest way, found from where it meets the other.
    on_way = {p for p in settled[0] if crosses(forth[p], p) or any(crosses(forth[p] + c, q) for _, c, q in _edits(initials, faults, p))}
    open_ = list(on_way)
    while open_:
        place = open_.pop()
        for cost, before in _edits_into(initials, faults, place):
            if before in settled[0] and before not in on_way and forth[before] + cost == forth[place]:
                on_way.add(before)
                open_.append(before)
    place, spent, letters = (0, START), 0, []
    while not (place[0] == len(initials) and place[1] in COMPLETE and spent == least):
        for letter, cost, after in _edits(initials, faults, place):
            if crosses(spent + cost, after) or (after in on_way and forth[after] == spent + cost):
                break
        letters.append(letter)
        place, spent = after, spent + cost
    return "".join(letters)


def edited(turns: list[tuple[str, str]], audit: str) -> list[dict]:
    """The turns after the edits of ``audit``."""
    at, state, result = 0, START, []
    for letter in audit:
        role, text = turns[at] if letter != "I" else ("", "")
        at += letter != "I"
        if letter == "D":
            continue
        state = KEPT_ROLES[state][role[:1]] if letter == "K" else NEEDED_ROLE[state]
        result.append({"role": role if letter == "K" else ROLE_NAMES[state], "text": text})
    return result
