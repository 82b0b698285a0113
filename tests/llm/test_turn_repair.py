"""Repairs of small conversations against a search of all edits.  All turns are invented for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from runlake.llm.turn_repair import repair_conversations

_TURNS = "conv_id bigint, turn bigint, role string, text string, key string, cost int"


def _faults(rows: list[tuple[str, str]]) -> list[str | None]:
    out = []
    for i, (role, text) in enumerate(rows):
        said = text.strip(" \t\n\r\f\v")
        out.append("blank" if not said else "duplicate" if (role, text) in rows[:i] else None if said[-1] in ".!?" else "truncated")
    return out


def _cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Tries edits by cost, then audit, until one gives a sound conversation."""
    faults, heap = _faults(rows), [(0, "", 0, (), "")]
    while heap:
        cost, audit, i, said, roles = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(said)
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, said, roles))
            if faults[i] not in ("blank", "duplicate"):
                more = faults[i] == "truncated"
                heapq.heappush(heap, (cost + more, audit + "K", i + 1, (*said, f"{role}:{text}"), roles + (role[:1] or "-")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 2, audit + "R", i + 1, (*said, f"{new}:{text}"), roles + new[0]))
        for new in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", i, (*said, f"{new}:"), roles + new[0]))


def test_equals_a_search_of_all_edits(spark):
    rng = random.Random(5)
    chats = {}
    for c in range(150):
        rows = [(rng.choice([None, 0, 1, 2, 3, 4, 7]), rng.choice(["user", "user", "assistant", "assistant", "system", "tool", ""]),
                 rng.choice(["Yes.", "No", "So?", " ", "Well. ", "Oh", "Ah!", "Hm."])) for _ in range(rng.randint(1, 7))]
        chats[c] = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    table = spark.createDataFrame([(c, *r, "x", 1) for c, rows in chats.items() for r in rows], _TURNS).repartition(4)
    ids = spark.createDataFrame([(c,) for c in (*chats, 900, 900)], "conv_id bigint")
    for piece in (4096, 2):  # whole conversations, and conversations cut into pieces
        found = {r.conv_id: r for r in repair_conversations(table, ids, piece_turns=piece).collect()}
        assert found.keys() == {*chats, 900}
        for c, rows in chats.items():
            said, numbers = [r[1:] for r in rows], {r[0] for r in rows if r[0] is not None}
            cost, audit, text = _cheapest(said)
            assert (found[c].cost, found[c].audit, found[c].repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())
            assert [found[c][f] for f in ("blank", "duplicate", "truncated")] == [_faults(said).count(f) for f in ("blank", "duplicate", "truncated")]
            assert found[c].gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
            assert found[c].illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
        assert tuple(found[900])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_long_and_empty_conversations(spark):
    turns = [(None, i, "user" if i % 2 else "assistant", f"{i}.", "x", 1) for i in range(3001)] + [(2**60 + 1, None, None, None, "x", 1)]
    table = spark.createDataFrame(turns, _TURNS)
    found = {r.conv_id: r for r in repair_conversations(table, piece_turns=500).collect()}
    assert (found[None].cost, found[None].audit) == (2, "I" + "K" * 3001)
    assert (found[2**60 + 1].cost, found[2**60 + 1].audit, found[2**60 + 1].blank) == (3, "D", 1)
    assert repair_conversations(table.limit(0)).collect() == []
