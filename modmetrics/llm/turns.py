"""Repair of damaged conversations at the least cost.

A conversation is sound when an optional system turn is followed by pairs of a
user and an assistant turn, or when it has no turn.  Turns may be kept, given the
other speaker, deleted, or written anew without text.  The cheapest such edits are
found by depth-first branch and bound; among equally cheap ones the first in
alphabetical order of their initials (D, I, K, R) is taken.

The search reads two letters a turn, never texts.  Very long conversations are cut
into blocks of turn numbers, which are searched apart, once for every role that can
stand before and after them, and then joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modmetrics.config import checkpointed

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added for a turn that stays although its text breaks off.
CUT_COST = 3
#: Faults of a turn; the first that applies counts.
BLANK, REPEATED, CUT, SOUND = "b", "d", "t", "."

#: What the repaired turns end with so far: nothing, a system, a user or an assistant turn.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
#: The speaker who may be added after each.
SPEAKS_NEXT = {BEGIN: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
COMPLETE = (BEGIN, ASSISTANT)
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Pairs of neighbours that a sound conversation can hold.
NEIGHBOURS = {"su", "ua", "au"}

#: What the functions of one block, one conversation and one block again return.
OUTCOMES = "array<struct<enter:int, leave:int, cost:int, audit:string>>"
PLAN = "struct<cost:long, audit:string, illegal:long, steps:array<struct<block:long, enter:int, audit:string>>>"
REMAINING = "array<struct<turn:int, role:string>>"

WHITE_SPACE = " \t\n\x0b\x0c\r"


def may_follow(state: int, initial: str) -> bool:
    return STATE_OF.get(initial) == SPEAKS_NEXT[state] or (initial == "s" and state == BEGIN)


def edits_of(state: int, initial: str, fault: str) -> list[tuple[str, int, int]]:
    """What can be done with a turn after ``state``: edit, cost and new state."""
    edits = [(DELETE, COST[DELETE], state)]
    if fault not in (BLANK, REPEATED):
        stay = CUT_COST if fault == CUT else 0
        if may_follow(state, initial):
            edits.append((KEEP, stay, STATE_OF[initial]))
        else:
            edits.append((REROLE, stay + COST[REROLE], SPEAKS_NEXT[state]))
    return edits


def suffix_bounds(initials: str, faults: str, leave: int) -> list[list[float]]:
    """For every number of turns done and every state the least that the turns left can cost."""

    def with_inserts(costs: list[float]) -> list[float]:
        for _ in SPEAKS_NEXT:  # no more turns than there are states are worth inserting at one place
            costs = [min(costs[s], COST[INSERT] + costs[SPEAKS_NEXT[s]]) for s in SPEAKS_NEXT]
        return costs

    bounds = [with_inserts([0 if s == leave else float("inf") for s in SPEAKS_NEXT])]
    for initial, fault in zip(reversed(initials), reversed(faults), strict=True):
        later = bounds[-1]
        bounds.append(with_inserts([min(c + later[to] for _, c, to in edits_of(s, initial, fault)) for s in SPEAKS_NEXT]))
    return bounds[::-1]


def cheapest_edits(initials: str, faults: str, enter: int = BEGIN, leave: int = ASSISTANT) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from ``enter`` to ``leave``, if any do.

    ``initials`` has the first letter of each turn's role and ``faults`` its fault.
    Open prefixes lie on a stack.  One is dropped when its cost and the bound of the
    turns left exceed the best whole solution, or when another prefix led to the same
    turn and state for less, or for as much with edits that come first.
    """
    bounds, end = suffix_bounds(initials, faults, leave), len(initials)
    best: tuple[float, str] = (float("inf"), "")
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, enter, 0, "")]
    while stack:
        at, state, cost, audit = stack.pop()
        if (cost + bounds[at][state], audit) >= best:
            continue
        if (at, state) in reached and reached[at, state] <= (cost, audit):
            continue
        reached[at, state] = cost, audit
        if at == end and state == leave:
            best = cost, audit
            continue
        edits = [(INSERT, COST[INSERT], SPEAKS_NEXT[state], at)]
        if at < end:
            edits += [(*edit, at + 1) for edit in edits_of(state, initials[at], faults[at])]
        # The most promising goes on the stack last, so it is tried first.
        edits.sort(key=lambda e: (e[1] + bounds[e[3]][e[2]], e[0]), reverse=True)
        stack += [(to, then, cost + price, audit + edit) for edit, price, then, to in edits]
    return (int(best[0]), best[1]) if best[0] < float("inf") else None


def block_outcomes(initials: str, faults: str, alone: bool) -> list[tuple[int, int, int, str]]:
    """The cheapest edits of a block between all states, or between those of a whole conversation."""
    found = []
    for enter in (BEGIN,) if alone else SPEAKS_NEXT:
        for leave in COMPLETE if alone else SPEAKS_NEXT:
            if edits := cheapest_edits(initials, faults, enter, leave):
                found.append((enter, leave, *edits))
    return found


def joined_outcomes(blocks: list) -> tuple[int, str, int, list[tuple[int, int, str]]]:
    """The cheapest way through the blocks of a conversation, and its unsound neighbours."""
    ways: dict[int, tuple[int, str, list]] = {BEGIN: (0, "", [])}
    for block in blocks:
        after: dict[int, tuple[int, str, list]] = {}
        for o in block["outcomes"]:
            if o["enter"] in ways:
                cost, audit, steps = ways[o["enter"]]
                way = cost + o["cost"], audit + o["audit"], [*steps, (block["block"], o["enter"], o["audit"])]
                if o["leave"] not in after or way[:2] < after[o["leave"]][:2]:
                    after[o["leave"]] = way
        ways = after
    cost, audit, steps = min((ways[s] for s in COMPLETE if s in ways), key=lambda way: way[:2])
    initials = "".join(block["initials"] for block in blocks)
    return cost, audit, sum(a + b not in NEIGHBOURS for a, b in zip(initials, initials[1:])), steps


def edited_turns(initials: str, copies: list[int], enter: int, audit: str) -> list[tuple[int | None, str | None]]:
    """The turns that remain: their number in the block, if they were there, and their role, if it is new."""
    origin = [i for i, n in enumerate(copies) for _ in range(n)]
    state, at, remaining = enter, 0, []
    for edit in audit:
        if edit == KEEP:
            state = STATE_OF[initials[at]]
            remaining.append((origin[at], None))
        elif edit != DELETE:
            state = SPEAKS_NEXT[state]
            remaining.append((None if edit == INSERT else origin[at], ROLES[state]))
        at += edit != INSERT
    return remaining


def last_character(text: Column) -> Column:
    """The last character other than white space, or nothing."""
    return F.substring(F.rtrim(text, F.lit(WHITE_SPACE)), -1, 1)


def repair_conversations(
    rows: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    block: int = 1024,
) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and its cheapest repair; and the repaired turns.

    First result, one row a conversation: ``id, gaps`` (missing turn numbers),
    ``blank, duplicate, truncated`` (turns by their first fault), ``illegal``
    (neighbours whose roles cannot follow each other), ``cost`` and ``audit``, the
    initials of the edits in order.  Second result, one row a remaining turn:
    ``id, block, place, role, text``, in the order of ``block`` (nulls first) and ``place``.

    Turns are taken by number, those without one first; at equal numbers by role and
    text.  A null role or text is one space.  A repeated row is a duplicate.  Rows
    without a conversation id are one conversation.  An empty table gives none.  Only
    the named columns are read.  ``block`` turn numbers are searched by one task.
    """
    conv, turn = F.col("conv"), F.col("turn")
    role, text = (F.coalesce(F.col(f"`{c}`"), F.lit(" ")) for c in (role_col, text_col))
    said = rows.select(F.col(f"`{id_col}`").alias("conv"), F.col(f"`{turn_col}`").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    saying = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256)
    said = said.withColumn("saying", saying).withColumn(
        "key", F.concat_ws("/", F.coalesce(conv.cast("string"), F.lit("-")), F.coalesce(turn.cast("string"), F.lit("-")), "saying")
    )
    last = last_character(F.col("text"))
    own_fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(CUT)
    # Texts stay where they are: what follows has a digest and two letters for each turn.
    marks = said.groupBy("conv", "turn", "role", F.substring("text", 1, 40).alias("head"), "saying", "key", own_fault.alias("fault")).count()
    first = marks.groupBy(F.col("conv").alias("of"), F.col("saying").alias("same")).agg(F.min(F.struct(turn.isNotNull(), turn)).alias("first"))
    marks = marks.join(first, conv.eqNullSafe(F.col("of")) & (F.col("saying") == F.col("same")))
    repeated = F.when(F.col("fault") == BLANK, BLANK).otherwise(REPEATED)
    fault = F.when(turn.eqNullSafe(F.col("first.turn")), F.col("fault")).otherwise(repeated)
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*STATE_OF), initial).otherwise("?")
    copies = F.col("count").cast("int")

    one = F.struct(
        "turn", "role", "head", "saying", "key", copies.alias("copies"),
        F.repeat(initial, copies).alias("initials"), F.concat(fault, F.repeat(repeated, copies - 1)).alias("faults"),
    )
    blocks = marks.groupBy("conv", F.floor(turn / block).alias("block")).agg(F.sort_array(F.collect_list(one)).alias("turns")).select(
        "conv", "block", "turns",
        *(F.array_join(f"turns.{letters}", "").alias(letters) for letters in ("initials", "faults")),
    )
    blocks = checkpointed(blocks)
    alone = F.count(F.lit(1)).over(Window.partitionBy("conv")) == 1
    numbers = F.array_distinct(F.filter("turns.turn", lambda n: n.isNotNull()))
    searched = blocks.select("conv", "block", "initials", "faults", numbers.alias("numbers"), alone.alias("alone")).withColumn(
        "outcomes", F.udf(block_outcomes, OUTCOMES, useArrow=True)("initials", "faults", "alone")
    )

    def faulty(letter: str) -> Column:
        return F.sum(F.length("faults") - F.length(F.replace("faults", F.lit(letter), F.lit("")))).cast("long")

    low, high = F.min(F.array_min("numbers")), F.max(F.array_max("numbers"))
    plans = checkpointed(
        searched.groupBy("conv")
        .agg(
            F.coalesce(high - low + 1 - F.sum(F.size("numbers")), F.lit(0)).cast("long").alias("gaps"),
            faulty(BLANK).alias("blank"), faulty(REPEATED).alias("duplicate"), faulty(CUT).alias("truncated"),
            F.sort_array(F.collect_list(F.struct("block", "initials", "outcomes"))).alias("blocks"),
        )
        .withColumn("plan", F.udf(joined_outcomes, PLAN, useArrow=True)("blocks"))
        .drop("blocks")
    )
    report = plans.select(F.col("conv").alias(id_col), "gaps", "blank", "duplicate", "truncated", "plan.illegal", "plan.cost", "plan.audit")

    steps = plans.select(F.col("conv").alias("of"), F.explode("plan.steps").alias("step"))
    remaining = F.udf(edited_turns, REMAINING, useArrow=True)("initials", "turns.copies", "step.enter", "step.audit")
    edited = blocks.join(steps, conv.eqNullSafe(F.col("of")) & F.col("block").eqNullSafe(F.col("step.block"))).select(
        "conv", "block", "turns", F.posexplode(remaining).alias("place", "now")
    )
    origin = F.get("turns", F.col("now.turn"))
    edited = edited.select("conv", "block", "place", F.coalesce("now.role", origin["role"]).alias("role"), origin["key"].alias("origin"))
    texts = said.select("key", "text").dropDuplicates(["key"])
    turns = edited.join(texts, F.col("origin") == F.col("key"), "left").select(
        F.col("conv").alias(id_col), "block", "place", "role", F.coalesce("text", F.lit("")).alias("text")
    )
    return report, turns
