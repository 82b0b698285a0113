"""Repairs the order of speakers in damaged conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  A dynamic program prices the edits that lead there.  Of the cheapest edits,
those whose audit (the edits' initials in order) comes first in the alphabet are chosen by prefix
doubling: places are ranked by the least audit of 1, 2, 4, ... letters that leads on from them,
each length from the ranks and pointers of the one before.

Conversations are cut into pieces of bounded length.  Pieces are priced apart, for each state that
they can start and end in, so that only 16 numbers for each piece are added up in order.  From one
place each letter leads to one other place only, so pieces can also be ranked apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from runlake.functions.ordering import with_position
from runlake.sinks.scratch import stored

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES, START, USER, ASSISTANT = 4, 0, 2, 3
EXPECTED = (USER, USER, ASSISTANT, USER)
KEPT = {(START, "s"): 1, (START, "u"): USER, (1, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
LEGAL_PAIRS = ("su", "ua", "au")
DELETE, INSERT, KEEP, REROLE = 3, 2, 0, 2  # costs
TRUNCATED = 1
NEVER = 1 << 40
# What conversations may end in, and what inserted turns cost before that.
END = (0, INSERT * 2, INSERT, 0)

_BLANK = r"[\x20\x09-\x0D]"


def turn_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (``position``, ``key``, ``role``, ``text``, ``turn``) with each one's first ``fault``, without the texts.

    Faults are ``blank``, ``duplicate`` (role and text were seen before in the conversation) and
    ``truncated`` (no full stop, exclamation or question mark at the end).
    """
    last = F.regexp_extract("text", rf"(?s)([^\x20\x09-\x0D]){_BLANK}*$", 1)
    marked = turns.select("position", "key", "conv", "turn", "role", F.substring("role", 1, 1).alias("initial"), last.alias("last"),
                          F.sha2("text", 256).alias("digest"))
    # Joined by position, which no two turns share, so that a text said very often loads no task.
    first = marked.groupBy("key", "role", "digest").agg(F.min("position").alias("position")).select("position", F.lit(True).alias("first"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    return marked.join(first, "position", "left").select("position", "key", "conv", "turn", "initial", fault.alias("fault"))


def row_arcs(code: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn in a state: initial, cost and the state that follows.

    ``code`` is the role's initial, then ``x`` if the turn must go or ``t`` if it is truncated.
    """
    yield "D", DELETE, state
    if "x" not in code[1:]:
        extra = TRUNCATED * ("t" in code[1:])
        if (state, code[0]) in KEPT:
            yield "K", KEEP + extra, KEPT[state, code[0]]
        yield "R", REROLE + extra, EXPECTED[state]


def costs_before(code: str, after: list[int]) -> list[int]:
    """The least cost to the end from each state before a turn, given those after it."""
    costs = [min(cost + after[to] for _, cost, to in row_arcs(code, state)) for state in range(STATES)]
    for state in (USER, ASSISTANT, USER, START, 1):  # turns may be inserted first
        costs[state] = min(costs[state], INSERT + costs[EXPECTED[state]])
    return costs


def piece_costs(codes: list[str], tail: list[int]) -> list[list[int]]:
    """``costs_before`` each turn of a piece, and ``tail`` last."""
    costs = [tail]
    for code in reversed(codes):
        costs.append(costs_before(code, costs[-1]))
    return costs[::-1]


def least_paths(codes: list[str], tail: list[int], last: bool) -> list[tuple[str, int]]:
    """For each state a piece can start in: the least audit of the cheapest edits, and the state it ends in.

    A place is a turn and a state.  Its cheapest edits are arcs to other places.
    """
    costs, size = piece_costs(codes, tail), STATES * (len(codes) + 1)
    letters, targets = np.full((size, 4), ord("~")), np.tile(np.arange(size)[:, None], 4)
    for i, before in enumerate(costs):
        for state, cost in enumerate(before):
            arcs = [(a, c, STATES * (i + 1) + to, costs[i + 1][to]) for a, c, to in row_arcs(codes[i], state)] if i < len(codes) else []
            if i < len(codes) or last:
                arcs.append(("I", INSERT, STATES * i + EXPECTED[state], before[EXPECTED[state]]))
            best = [(ord(a), to) for a, c, to, rest in arcs if c + rest == cost < NEVER]
            for option, (letter, to) in enumerate(best):
                letters[STATES * i + state, option], targets[STATES * i + state, option] = letter, to
    letters[letters.min(axis=1) == ord("~"), 0] = 0  # an audit that ends here comes before any longer one

    places = np.arange(size)
    pointers, rank, reach = [targets[places, letters.argmin(axis=1)]], letters.min(axis=1), 1
    while (pointers[-1] != pointers[-1][pointers[-1]]).any():
        # The least audits of twice the length: the rank here, then the rank where it leads.
        rank = np.unique(rank * (size + 128) + rank[pointers[-1]], return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])
        reach *= 2
    chosen = (letters * (size + 128) + rank[targets]).argmin(axis=1)
    written = letters[places, chosen]

    paths = np.arange(STATES)[:, None]
    for pointer in pointers:  # the places 1, 2, 4, ... letters on from those known
        paths = np.concatenate([paths, pointer[paths]], axis=1)
    audits = [bytes(written[path][written[path] > 0].astype(np.uint8).tolist()).decode() for path in paths]
    return [(audit, int(path[-1] % STATES)) for audit, path in zip(audits, paths, strict=True)]


def edited_turns(codes: list[str], audit: str, state: int) -> Iterator[tuple[str, str, str | None, str]]:
    """What becomes of each turn of a piece: its edits, the roles inserted before it, its new role (empty: its
    own, None: deleted) and the roles inserted after it."""
    names = {USER: "u", ASSISTANT: "a"}
    turns, letters, before = [], "", ""
    for letter in audit:
        letters += letter
        if letter == "I":
            state = EXPECTED[state]
            before += names[state]
            continue
        code = codes[len(turns)]
        if letter == "K":
            state = KEPT[state, code[0]]
        elif letter == "R":
            state = EXPECTED[state]
        turns.append([letters, before, {"D": None, "K": ""}.get(letter, names.get(state)), ""])
        letters, before = "", ""
    if before:
        turns[-1][0] += letters
        turns[-1][3] = before
    yield from map(tuple, turns)


def _in_order(pieces: DataFrame, order: list[Column], step: Callable, schema: str) -> DataFrame:
    """Streams the pieces of each conversation through one task; ``step(row, state)`` gives its output and the next state."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if row.key != key:
                    key, state = row.key, None
                out, state = step(row, state)
                rows.append(out)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    return pieces.repartition("key").sortWithinPartitions("key", *order).mapInPandas(run, schema)


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds to each piece its costs from each first state (rows) to each last one."""
    for batch in batches:
        ends = [[NEVER * (a != b) for a in range(STATES)] for b in range(STATES)]
        batch["costs"] = [np.array([piece_costs(codes, end)[0] for end in ends]).T.ravel().tolist() for codes in batch["codes"]]
        yield batch


def _add_tail(row, later: tuple | None) -> tuple[tuple, tuple]:
    """Costs after a piece, from those before the next one; counts the wrong neighbours of its turns."""
    tail, following = later or (list(END), "")
    initials = [c[0] for c in row.codes] + [following] * bool(following)
    illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:]))
    before = [min(NEVER, *(c + t for c, t in zip(row.costs[STATES * s:STATES * (s + 1)], tail, strict=True))) for s in range(STATES)]
    return (row.key, row.piece, row.first, row.codes, tail, later is None, illegal, before[START]), (before, initials[0])


def _ranked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        paths = [least_paths(list(codes), list(tail), last) for codes, tail, last in zip(batch["codes"], batch["tail"], batch["last"], strict=True)]
        batch["audits"], batch["ends"] = [[a for a, _ in p] for p in paths], [[e for _, e in p] for p in paths]
        yield batch[["key", "piece", "first", "codes", "audits", "ends"]]


def _choose(row, state: int | None) -> tuple[tuple, int]:
    state = state or START
    return (row.first, list(edited_turns(list(row.codes), row.audits[state], state))), row.ends[state]


def _write_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Joins the edits of each conversation and hashes its repaired turns, one after another."""
    key, audit, digest, written = None, [], hashlib.sha256(), False

    def add(role: str, text: str) -> None:
        nonlocal written
        digest.update(f"{chr(10) * written}{role}:{text}".encode())
        written = True

    names = {"u": "user", "a": "assistant"}
    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            if row.key != key:
                if key is not None:
                    done.append((key, "".join(audit), digest.hexdigest()))
                key, audit, digest, written = row.key, [], hashlib.sha256(), False
            audit.append(row.edits)
            for role in row.before:
                add(names[role], "")
            if row.kept is not None:
                add(names.get(row.kept, row.role), row.text)
            for role in row.after:
                add(names[role], "")
        yield pd.DataFrame(done, columns=["key", "audit", "repaired_sha256"])
    if key is not None:
        yield pd.DataFrame([(key, "".join(audit), digest.hexdigest())], columns=["key", "audit", "repaired_sha256"])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text", piece_turns: int = 4096) -> DataFrame:
    """One row per conversation: its faults, the cost and audit of the cheapest repair, and what that gives.

    Returns ``conv_col``; ``gaps`` (numbers missing between the least and the greatest turn number);
    turns by first fault (``blank``, ``duplicate``, ``truncated``); ``illegal`` neighbours by role;
    ``cost``; ``audit``, the letters of Delete, Insert, Keep and Rerole in order; and
    ``repaired_sha256`` of the repaired turns as ``role:text`` lines.  Blank and duplicate turns have
    to go; a truncated one that stays costs 1.

    Turns are taken by number, nulls first; equal numbers follow each other by role and text.  Null
    roles and texts are empty, and an empty role is never kept.  Turns with a null conversation are
    one conversation.  ``conversations`` (``conv_col``) may name more of them: those without turns
    need no repair.  Other columns are ignored.  An empty table gives an empty result.
    """
    rows = turns.select(F.to_json(F.struct(F.col(conv_col).alias("c"))).alias("key"), F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    ordered = stored(with_position(rows, ["key", F.col("turn").asc_nulls_first(), "role", "text"]), "turns-in-order")
    faults = stored(turn_faults(ordered), "turn-faults")

    def having(fault: str) -> Column:
        return F.count_if(F.coalesce(F.col("fault") == fault, F.lit(False))).alias(fault)

    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint")
    facts = faults.groupBy("key").agg(F.first("conv").alias("conv"), gaps.alias("gaps"), *map(having, ("blank", "duplicate", "truncated")))

    code = F.concat(F.when(F.col("initial") == "", "-").otherwise(F.col("initial")),
                    F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNotNull(), "x").otherwise(""))
    pieces = faults.groupBy("key", F.floor(F.col("position") / piece_turns).alias("piece")).agg(
        F.min("position").alias("first"), F.array_sort(F.collect_list(F.struct("position", code.alias("code")))).alias("codes"))
    pieces = pieces.withColumn("codes", F.col("codes.code"))
    schema = "key string, piece bigint, first bigint, codes array<string>"
    measured = pieces.mapInPandas(_measured, f"{schema}, costs array<bigint>")
    priced = stored(_in_order(measured, [F.desc("piece")], _add_tail,
                              f"{schema}, tail array<bigint>, last boolean, illegal bigint, cost bigint"), "priced-pieces")
    ranked = priced.mapInPandas(_ranked, f"{schema}, audits array<string>, ends array<int>")
    edits = _in_order(ranked, [F.col("piece")], _choose, "first bigint, turns array<struct<edits:string,before:string,kept:string,after:string>>")
    edited = edits.select("first", F.posexplode("turns").alias("i", "edit")).select((F.col("first") + F.col("i")).alias("position"), "edit.*")

    repaired = ordered.join(edited, "position").select("key", "position", "role", "text", "edits", "before", "kept", "after")
    written = repaired.repartition("key").sortWithinPartitions("key", "position").mapInPandas(_write_out, "key string, audit string, repaired_sha256 string")
    totals = priced.groupBy("key").agg(F.sum("illegal").alias("illegal"), F.min_by("cost", "piece").alias("cost"))
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = facts.join(totals, "key").join(written, "key").select(F.col("conv").alias(conv_col), *numbers, "audit", "repaired_sha256")
    if conversations is None:
        return found
    silent = conversations.select(conv_col).distinct().join(facts.select(F.col("conv").alias(conv_col)), conv_col, "left_anti")
    return found.unionByName(silent.select(conv_col, *[F.lit(0).cast("bigint").alias(n) for n in numbers], F.lit("").alias("audit"),
                                           F.sha2(F.lit(""), 256).alias("repaired_sha256")))
