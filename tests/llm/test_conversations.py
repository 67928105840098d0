"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from dockstat.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, copies string, part int"
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}


def _faults(turns):
    """Each turn's first fault, straight from the definition."""
    found, seen = [], set()
    for role, text in turns:
        kept = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not kept else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".!?" else "none"
        found.append(fault)
        seen.add((role, text))
    return found


def _search(turns):
    """The cheapest edits by trying all that cost no more than deleting everything."""
    faults, best = _faults(turns), (4 * len(turns), "D" * len(turns), [])

    def extend(at, cost, letters, made):
        nonlocal best
        if (cost, letters) > best[:2] and cost >= best[0]:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in made)):
            best = min(best, (cost, letters, made))
        for role in ("user", "assistant"):
            if cost + 3 <= best[0]:
                extend(at, cost + 3, letters + "I", [*made, (role, "")])
        if at == len(turns):
            return
        role, text = turns[at]
        extend(at + 1, cost + 4, letters + "D", made)
        if faults[at] not in ("blank", "duplicate"):
            more = 3 * (faults[at] == "truncated")
            if role:
                extend(at + 1, cost + more, letters + "K", [*made, (role, text)])
            for new in ("user", "assistant"):
                extend(at + 1, cost + 3 + more, letters + "R", [*made, (new, text)])

    extend(0, 0, "", [])
    return best


def _conversations():
    draw = random.Random(3)
    texts = ["One.", "Two!", "three", " \n", "Four?\t", "", None]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    made = {n: [(k if k % 5 else None, draw.choice(roles), draw.choice(texts)) for k in range(draw.randint(1, 5))] for n in range(60)}
    made[100] = [(1, "user", "Hi."), (2, "assistant", "Yes."), (4, "user", "Hi."), (4, "user", "Hi."), (9, "user", "And?")]
    return made


def test_repair_matches_an_exhaustive_search(spark):
    made = _conversations()
    rows = [(n, *turn, "x", 7) for n, turns in made.items() for turn in turns]
    table = spark.createDataFrame([*rows, (None, 1, "user", "Lost.", "x", 7)], SCHEMA).repartition(3)
    got = {row.conv_id: row for row in conversation_repair.repair_conversations(table).collect()}
    written = {}
    for row in conversation_repair.repaired_turns(table).orderBy("conv_id", "turn").collect():
        written.setdefault(row.conv_id, []).append((row.role, row.text))
    assert got.keys() == made.keys()
    for n, turns in made.items():
        filled = [(turn, *(" " if value is None else value for value in rest)) for turn, *rest in turns]
        ordered = [rest for _, *rest in sorted(filled, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))]
        ordered = [tuple(turn) for turn in ordered]
        cost, audit, repaired = _search(ordered)
        faults, initials = _faults(ordered), [role[:1] for role, _ in ordered]
        numbers = {turn for turn, *_ in turns if turn is not None}
        row = got[n]
        assert (row.cost, row.audit) == (cost, audit), ordered
        assert (row.blank, row.duplicate, row.truncated) == tuple(faults.count(x) for x in ("blank", "duplicate", "truncated"))
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert written.get(n, []) == repaired
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in repaired).encode()).hexdigest()


def test_long_conversations_keep_one_path_across_checkpoints():
    kinds = [conversation_repair._kind(initial, 0) for initial in "s" + "ua" * 40_000]
    assert conversation_repair.cheapest_edits(bytes(kinds)) == (0, "K" * 80_001)
    assert conversation_repair.cheapest_edits(bytes(kinds[1:] * 2 + kinds[1:2])) == (3, "K" * 160_001 + "I")


def test_a_text_of_millions_of_blanks_and_an_empty_table(spark):
    rows = [(1, 0, "user", "a" + " " * 3_000_000 + "b."), (1, 1, "assistant", "c." + "\n" * 3_000_000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert conversation_repair.repair_conversations(table).first().audit == "KK"
    assert conversation_repair.repair_conversations(table.limit(0)).isEmpty()
    assert conversation_repair.repaired_turns(table.limit(0)).isEmpty()
