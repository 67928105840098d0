"""Repair the structure of conversations at the least cost.

A repaired conversation is empty or has an optional system turn and then pairs of a user's and
an assistant's turn. To get there, turns are kept (cost 0), given the role user or assistant
(3) or deleted (4), and empty turns of a user or assistant are inserted (3). A turn's first
fault counts: ``blank`` (no character but ASCII white space), ``duplicate`` (role and text were
seen earlier in the conversation) or ``truncated`` (the last such character ends no sentence).
Blank and duplicate turns must be deleted; a truncated one that stays costs 3 more.

1. Spark finds the faults: equal rows are counted once, and the first turn of each text comes
   from a grouped minimum, so one long conversation or one frequent text burdens no task.
2. Turns reach a task in order, as one byte each. Going backward, the cost of the rest from
   each state of the conversation is stored at every k-th turn only, k being the square root
   of their number. Going forward, each block's costs are computed again from its checkpoint,
   and of the edits that keep the total cost the one with the smallest letter is taken.
3. The edits and the texts are read side by side as one sorted stream; no conversation's
   texts are held in memory.

Defined results: a null role or text counts as one space. Null turns come first; turns of
equal number are ordered by role and text. A role's initial decides what it is; an empty role
has none and can't be kept. Repeated rows are duplicates. Conversations with a null id are
left out, other columns are ignored, and an empty table gives no rows.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockstat import workspace

RELABEL, DELETE, INSERT, MEND = 3, 4, 3, 3
_INITIALS = "sua"
_PLAIN, _TRUNCATED, _DROPPED = range(3)
# What may come next in each state: at the start, after the system, a user's and an assistant's turn.
_AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_MAY_END = (True, False, False, True)
_SUMMARY = "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_ORDER = ["conv_id", "part", "turn", "role", "text"]


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: ``gaps`` in its turn numbers, how many turns are ``blank``,
    ``duplicate`` and ``truncated``, neighbours with ``illegal`` roles, the ``cost``, the edits'
    initials in order (``audit``: Keep, Rerole, Delete, Insert; the first in ASCII order among the
    cheapest) and ``repaired_sha256``, the digest of the repaired ``role:text`` lines."""
    turns = _faults(conversations)
    workspace.shared_dir(conversations.sparkSession)
    edits = _edits(turns).checkpoint()
    gaps = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    digests = _side_by_side(turns, edits).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    return gaps.join(edits, "conv_id").join(digests, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"
    )


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``turn`` from 0, ``role``, ``text``."""
    turns = _faults(conversations)
    return _side_by_side(turns, _edits(turns)).mapInArrow(_written, "conv_id long, turn long, role string, text string")


def _faults(conversations: DataFrame) -> DataFrame:
    """Different rows of each conversation with their number of ``copies`` and the first one's fault."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")) for name in ("role", "text"))
    rows = (
        conversations.where(F.col("conv_id").isNotNull())
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("same", F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)))
    )
    rows = rows.withColumn("place", F.struct(F.col("turn").isNotNull().alias("known"), "turn"))
    firsts = rows.groupBy("conv_id", "same").agg(F.min("place").alias("place")).withColumn("is_first", F.lit(True))
    return rows.join(firsts, ["conv_id", "same", "place"], "left").select(
        "conv_id", "turn", "role", "text", "copies", _fault(F.col("text"), F.col("is_first")).alias("fault")
    )


def _fault(text: Column, is_first: Column) -> Column:
    last = F.substring(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), -1, 1)
    return (
        F.when(last == "", "blank")
        .when(is_first.isNull(), "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
        .otherwise("none")
    )


def _edits(turns: DataFrame) -> DataFrame:
    ordered = turns.withColumn("part", F.lit(1)).repartition("conv_id").sortWithinPartitions(*_ORDER)
    return ordered.select("conv_id", F.substring("role", 1, 1).alias("initial"), "fault", "copies").mapInArrow(_audits, _SUMMARY)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)


def _kind(initial: str, fault: int) -> int:
    """A turn as one number: its role, if it has a part in a conversation, and what is wrong."""
    return (_INITIALS.find(initial) if initial else -1) + 1 + 4 * fault


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done, own, before = [], None, ""
    for conv_id, initial, fault, copies in chain(_rows(batches), [(None, "", "", 0)]):
        if own is None or conv_id != own[0]:
            if own is not None:
                done.append((*own, *cheapest_edits(kinds)))
            if len(done) >= 10_000 or conv_id is None:
                yield _table(done, _SUMMARY)
                done = []
            own, kinds, before = [conv_id, 0, 0, 0, 0], bytearray(), None
        if before is not None:
            own[4] += before + initial not in ("su", "ua", "au")
        own[4] += copies - 1  # a turn never may follow its own copy
        before = initial
        if fault == "blank":
            own[1] += copies
        else:
            own[2] += copies - 1 + (fault == "duplicate")
            own[3] += fault == "truncated"
        kinds.append(_kind(initial, {"none": _PLAIN, "truncated": _TRUNCATED}.get(fault, _DROPPED)))
        kinds.extend(bytes([_kind(initial, _DROPPED)]) * (copies - 1))


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, pa.int64() if kind == "long" else pa.string()) for column, kind in zip(columns, kinds)], list(names)
    )


def _moves(state: int, kind: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: the edit's letter, its cost and the state after it."""
    fault, role = divmod(kind, 4)
    moves = [("D", DELETE, state)]
    if fault != _DROPPED:
        mend = MEND * (fault == _TRUNCATED)
        after = _AFTER[state]
        if role and _INITIALS[role - 1] in after:
            moves.append(("K", mend, after[_INITIALS[role - 1]]))
        moves.append(("R", RELABEL + mend, _inserted(state)))
    return moves


def _inserted(state: int) -> int:
    """The state after a turn of a user or an assistant, of whom only one can come next."""
    return _AFTER[state]["a" if "a" in _AFTER[state] else "u"]


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    for _ in costs:
        costs = [min(cost, INSERT + costs[_inserted(state)]) for state, cost in enumerate(costs)]
    return tuple(costs)


_END = _with_inserts([0 if may else math.inf for may in _MAY_END])


@lru_cache(maxsize=None)
def _step(shape: tuple[int, ...], kind: int) -> tuple[tuple[int, ...], int]:
    costs = _with_inserts([min(cost + shape[after] for _, cost, after in _moves(state, kind)) for state in range(4)])
    return tuple(cost - min(costs) for cost in costs), min(costs)


def _back(costs: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """The cost of the rest from each state, given that after the turn. Costs of neighbouring
    states differ by little, so few different steps are ever worked out."""
    least = min(costs)
    shape, more = _step(tuple(cost - least for cost in costs), kind)
    return tuple(cost + least + more for cost in shape)


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """The least cost and the edits' initials, the first in ASCII order among the cheapest."""
    size = max(1, math.isqrt(len(kinds)))
    marks, costs = {}, _END
    for at in range(len(kinds), -1, -1):
        if at < len(kinds):
            costs = _back(costs, kinds[at])
        if at % size == 0 or at == len(kinds):
            marks[at] = costs
    total, state, letters = costs[0], 0, []
    for start in range(0, len(kinds), size):
        end = min(start + size, len(kinds))
        ahead = [marks[end]]
        for at in range(end - 1, start, -1):
            ahead.append(_back(ahead[-1], kinds[at]))
        costs = marks[start]
        for at in range(start, end):
            rest = ahead.pop()
            while True:
                tight = [(letter, after) for letter, cost, after in _moves(state, kinds[at]) if cost + rest[after] == costs[state]]
                if INSERT + costs[_inserted(state)] == costs[state]:
                    tight.append(("I", _inserted(state)))
                letter, state = min(tight)
                letters.append(letter)
                if letter != "I":
                    break
            costs = rest
    while _END[state]:
        letters.append("I")
        state = _inserted(state)
    return total, "".join(letters)


def _side_by_side(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """Each conversation's edits, as the text of its first row, and then its turns in order."""
    nothing = F.lit(None)
    first = edits.select("conv_id", F.lit(0).alias("part"), nothing.cast("long").alias("turn"), nothing.cast("string").alias("role"), F.col("audit").alias("text"), F.lit(1).cast("long").alias("copies"))
    rows = turns.select("conv_id", F.lit(1).alias("part"), "turn", "role", "text", "copies")
    return first.union(rows).repartition("conv_id").sortWithinPartitions(*_ORDER).select("conv_id", "part", "role", "text", "copies")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str | None, str | None]]:
    """Id, role and text of every repaired turn; a null role and text start a conversation."""
    conv_id, edits, roles = None, iter(()), iter(())

    def inserted(letter):
        while letter == "I":
            yield conv_id, next(roles), ""
            letter = next(edits, "")
        return letter

    for own, part, role, text, copies in _rows(batches):
        if part == 0:
            yield from inserted(next(edits, ""))
            conv_id, count = own, len(text) - text.count("D")
            yield conv_id, None, None
            roles = (("user", "assistant", "system")[2 if count % 2 and not at else (at - count % 2) % 2] for at in range(count))
            edits = iter(text)
            continue
        for _ in range(copies):
            letter = yield from inserted(next(edits))
            if letter != "D":
                new = next(roles)
                yield conv_id, role if letter == "K" else new, text
    yield from inserted(next(edits, ""))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema, done, digest = "conv_id long, repaired_sha256 string", [], None
    for conv_id, role, text in _repaired(batches):
        if role is None:
            if digest is not None:
                done.append((own, digest.hexdigest()))
            if len(done) >= 10_000:
                yield _table(done, schema)
                done = []
            own, digest, mark = conv_id, hashlib.sha256(), ""
        else:
            digest.update(f"{mark}{role}:{text}".encode())
            mark = "\n"
    if digest is not None:
        done.append((own, digest.hexdigest()))
    yield _table(done, schema)


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema, done, turn = "conv_id long, turn long, role string, text string", [], 0
    for conv_id, role, text in _repaired(batches):
        if role is None:
            turn = 0
            continue
        done.append((conv_id, turn, role, text))
        turn += 1
        if len(done) >= 1_000:
            yield _table(done, schema)
            done = []
    yield _table(done, schema)
