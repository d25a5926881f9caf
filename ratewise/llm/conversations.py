"""Repair of conversations whose turns are out of order, empty, repeated or cut short.

A sound conversation may open with a system turn and then alternates between user and assistant, ending with
the assistant.  The cheapest edits that lead there are found by dynamic programming over four states, the
last role kept.  What a turn does to the costs is a small min-plus matrix that depends on its role and fault
only.  So equal turns in a row are one run, and a run of n turns takes the cached binary powers of its
matrix instead of n steps.  Afterwards the choices are unrolled turn by turn, for the audit.

Texts don't enter the search: a conversation's turns are put in order across tasks, each task turns its
stretch of it into runs, and only the runs of a conversation meet in one place.  They take no more room than
its audit, which is one value of the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.shared import stored

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: Faults of a turn, of which the first that applies counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: First letters of the roles that may stand in a conversation.
ROLES = {"s": "system", "u": "user", "a": "assistant"}

#: The last role so far: none, system, user or assistant.
_STATES = range(4)
_NONE, _SYSTEM, _USER, _ASSISTANT = _STATES
_NEVER = 1 << 60
#: What a user or assistant turn, whichever is due, leads to.
_DUE = (_USER, _USER, _ASSISTANT, _USER)
#: Turns that are unrolled at a time.
_SPAN = 64

_SPACE = r"[\x20\x09-\x0D]"
Vector = tuple[int, ...]
Matrix = tuple[Vector, ...]


def _after(state: int, role: str) -> int | None:
    """The state after a turn that keeps its role, if it may stand there."""
    if role == "s":
        return _SYSTEM if state == _NONE else None
    due = _DUE[state]
    return due if role == ("a" if due == _ASSISTANT else "u") else None


def _times(left: Matrix, right: Matrix) -> Matrix:
    return tuple(tuple(min(a + right[k][j] for k, a in enumerate(row)) for j in _STATES) for row in left)


def _applied(step: Matrix, costs: Vector) -> Vector:
    """Least costs before a step, from those after it."""
    return tuple(min(a + b for a, b in zip(row, costs)) for row in step)


def _inserts() -> Matrix:
    """The cost from state to state by inserting turns only."""
    rows = []
    for state in _STATES:
        row, cost = [_NEVER] * 4, 0
        while row[state] > cost:
            row[state] = cost
            state, cost = _DUE[state], cost + INSERT_COST
        rows.append(tuple(row))
    return tuple(rows)


_INSERTS = _inserts()
#: Costs after the last turn: inserts up to an assistant turn, unless nothing is left at all.
_END = _applied(_INSERTS, (0, _NEVER, _NEVER, 0))


def _choices(role: str, fault: int, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn: edit, cost and state after it, in alphabetical order."""
    yield DELETE, DELETE_COST, state
    if fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    kept = _after(state, role)
    if kept is not None:
        yield KEEP, extra, kept
    yield REROLE, extra + REROLE_COST, _DUE[state]


@lru_cache(maxsize=None)
def _power(role: str, fault: int, exponent: int) -> Matrix:
    """The step of 2**exponent equal turns, inserts before each included."""
    if exponent:
        half = _power(role, fault, exponent - 1)
        return _times(half, half)
    step = [[_NEVER] * 4 for _ in _STATES]
    for state in _STATES:
        for _, cost, after in _choices(role, fault, state):
            step[state][after] = min(step[state][after], cost)
    return _times(_INSERTS, tuple(map(tuple, step)))


def _before(role: str, fault: int, n: int, costs: Vector) -> Vector:
    """Least costs before a run of ``n`` turns."""
    for exponent in range(n.bit_length()):
        if n >> exponent & 1:
            costs = _applied(_power(role, fault, exponent), costs)
    return costs


def _unrolled(role: str, fault: int, n: int, state: int, after: Vector) -> tuple[str, int]:
    """The alphabetically first of the cheapest edits of a run, and the state that they lead to."""
    if n > _SPAN:
        first, state = _unrolled(role, fault, n // 2, state, _before(role, fault, n - n // 2, after))
        second, state = _unrolled(role, fault, n - n // 2, state, after)
        return first + second, state
    costs = [after]
    for _ in range(n):
        costs.append(_before(role, fault, 1, costs[-1]))
    edits = []
    for turn in range(n):
        before, later = costs[n - turn], costs[n - turn - 1]
        while True:
            found = {edit: to for edit, cost, to in _choices(role, fault, state) if cost + later[to] == before[state]}
            if INSERT_COST + before[_DUE[state]] == before[state]:
                found[INSERT] = _DUE[state]
            edit = min(found)
            edits.append(edit)
            state = found[edit]
            if edit != INSERT:
                break
    return "".join(edits), state


@dataclass(frozen=True)
class Repair:
    cost: int
    audit: str


def cheapest_repair(runs: list[tuple[str, int, int]]) -> Repair:
    """The cheapest edits of a conversation given as runs of role letter, fault and number of turns.

    Among equally cheap ones the alphabetically first is taken.
    """
    costs = [_END]
    for role, fault, n in reversed(runs):
        costs.append(_before(role, fault, n, costs[-1]))
    state, audit = _NONE, []
    for i, (role, fault, n) in enumerate(runs):
        edits, state = _unrolled(role, fault, n, state, costs[len(runs) - 1 - i])
        audit.append(edits)
    while _END[state]:
        audit.append(INSERT)
        state = _DUE[state]
    return Repair(costs[-1][_NONE], "".join(audit))


_cached_repair = lru_cache(maxsize=1 << 14)(lambda runs: cheapest_repair(list(runs)))
#: Conversations of up to so many runs are looked up among those repaired before.
_CACHED_RUNS = 32


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with a number ``row`` in the order of conversations and turns, a hash of role and text, and the fault.

    Turns without a number come first; those with equal numbers go by role and text.  The rows of one
    conversation may lie in many tasks, and equal rows too.
    """
    order = [F.col(name).asc_nulls_first() for name in ("conv_id", "turn", "role", "text")]
    columns = [F.col("conv_id"), F.col("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")]
    # The last key only parts equal rows.
    spread = turns.select(*columns, F.monotonically_increasing_id().alias("_any")).repartitionByRange(*order, "_any")
    sorted_turns = spread.sortWithinPartitions(*order).drop("_any")
    return stored(sorted_turns.withColumn("row", F.monotonically_increasing_id()))


def _faults(turns: DataFrame) -> DataFrame:
    """``conv_id, row, role`` (its letter) and ``fault`` of every turn."""
    text = F.coalesce("text", F.lit(""))
    solid = F.regexp_replace(text, f"{_SPACE}+$", "")
    key = F.struct(F.xxhash64("role", text), F.xxhash64(F.lit("second"), "role", text))
    letter = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    rows = turns.select(
        "conv_id", "row", F.when(letter.isin(*ROLES), letter).otherwise(" ").alias("role"), key.alias("key"),
        (solid == "").alias("blank"), (~F.substring(solid, -1, 1).isin(".", "!", "?")).alias("cut"),
    )
    # Many turns may repeat one text, so they are counted before they meet.
    first = rows.where("not blank").groupBy(F.col("conv_id").alias("_conv"), F.col("key").alias("_key")).agg(F.min("row").alias("_first"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("key") == F.col("_key"))
    fault = F.when(F.col("blank"), BLANK).when(F.col("row") > F.col("_first"), DUPLICATE).when(F.col("cut"), TRUNCATED).otherwise(SOUND)
    return rows.join(first, same, "left").select("conv_id", "row", "role", fault.alias("fault"))


_RUNS = "array<struct<first long, role string, fault int, n long>>"
_RUNS_TYPE = pa.list_(pa.struct([("first", pa.int64()), ("role", pa.string()), ("fault", pa.int32()), ("n", pa.int64())]))
_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
_FOUND = f"struct<{', '.join(f'{name} long' for name in _COUNTS)}, audit string, stretches array<struct<first long, n long>>>"
_STRETCHES_TYPE = pa.list_(pa.struct([("first", pa.int64()), ("n", pa.int64())]))
_FOUND_TYPE = pa.struct([*((name, pa.int64()) for name in _COUNTS), ("audit", pa.string()), ("stretches", _STRETCHES_TYPE)])


def _runs(lists: pa.Array) -> pa.Array:
    """Turns of one stretch, in any order, as runs of equal ones."""
    found = []
    for turns in lists:
        runs = []
        for turn in sorted(turns.as_py(), key=lambda t: t["row"]):
            if runs and (runs[-1]["role"], runs[-1]["fault"]) == (turn["role"], turn["fault"]):
                runs[-1]["n"] += 1
            else:
                runs.append({"first": turn["row"], "role": turn["role"], "fault": turn["fault"], "n": 1})
        found.append(runs)
    return pa.array(found, _RUNS_TYPE)


def _repaired(lists: pa.Array) -> pa.Array:
    """Faults and repair of conversations given as lists of stretches, in any order."""
    found = []
    for conversation in lists:
        stretches = sorted(conversation.as_py(), key=lambda runs: runs[0]["first"])
        runs = tuple((r["role"], r["fault"], r["n"]) for stretch in stretches for r in stretch)
        repair = (_cached_repair if len(runs) <= _CACHED_RUNS else cheapest_repair)(runs)
        counts = [sum(n for _, fault, n in runs if fault == own) for own in (BLANK, DUPLICATE, TRUNCATED)]
        # No role may follow itself.
        illegal = sum(n - 1 for _, _, n in runs) + sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(runs, runs[1:]))
        places = [{"first": stretch[0]["first"], "n": sum(r["n"] for r in stretch)} for stretch in stretches]
        found.append(dict(zip(_FOUND_TYPE.names, (*counts, illegal, repair.cost, repair.audit, places))))
    return pa.array(found, _FOUND_TYPE)


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation of ``ordered_turns``.

    ``gaps`` counts the turn numbers missing between the least and the greatest, ``illegal`` the
    neighbours whose roles may not follow each other.  ``audit`` has a letter for each edit in order:
    D(elete), I(nsert), K(eep) or R(erole).  ``stretches`` says in which rows the turns lie.
    """
    stretch = F.shiftright("row", 33).alias("stretch")  # the task that put the row in order
    lists = _faults(turns).groupBy("conv_id", stretch).agg(F.collect_list(F.struct("row", "role", "fault")).alias("turns"))
    runs = lists.select("conv_id", F.arrow_udf(_runs, _RUNS)("turns").alias("runs")).groupBy("conv_id").agg(F.collect_list("runs").alias("runs"))
    numbers = turns.groupBy("conv_id", "turn").count().groupBy(F.col("conv_id").alias("_conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    repairs = stored(runs.select("conv_id", F.arrow_udf(_repaired, _FOUND)("runs").alias("r")))
    return repairs.join(numbers, F.col("conv_id").eqNullSafe(F.col("_conv"))).select("conv_id", "gaps", "r.*")


#: Edits that are listed at a time.
_LISTED = 1 << 16


def _list_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit, with the row it changes and the role that it leaves."""
    roles = pa.array([*ROLES.values(), None])
    for batch in batches:
        if not batch.num_rows:
            continue
        audits = batch.column(1).cast(pa.large_binary())
        starts = np.frombuffer(audits.buffers()[1], np.int64)[audits.offset :][: len(audits) + 1]
        audit = np.frombuffer(audits.buffers()[2], np.uint8)
        stretches = batch.column(2).flatten()
        firsts, sizes = (stretches.field(name).to_numpy() for name in ("first", "n"))
        ends = np.cumsum(sizes)
        # Edits other than deletions, of each conversation and of all before it.
        n_left = np.add.reduceat(audit[starts[0] : starts[-1]] != ord(DELETE), starts[:-1] - starts[0], dtype=np.int64)
        left_before = np.append(0, np.cumsum(n_left))
        turns = lefts = 0
        for at in range(starts[0], starts[-1], _LISTED):
            edits = audit[at : min(at + _LISTED, starts[-1])]
            position = at + np.arange(len(edits))
            conversation = np.searchsorted(starts, position, "right") - 1
            own, left = edits != ord(INSERT), edits != ord(DELETE)
            turn, kept = turns + np.cumsum(own) - 1, lefts + np.cumsum(left) - 1 - left_before[conversation]
            stretch = np.minimum(np.searchsorted(ends, turn, "right"), len(ends) - 1)
            # What is left are pairs of user and assistant, after a system turn if their number is odd.
            lead = n_left[conversation] % 2
            role = np.where(left, np.where(kept < lead, 0, 1 + (kept - lead) % 2), 3)
            letters = [None, pa.py_buffer(np.arange(len(edits) + 1, dtype=np.int32)), pa.py_buffer(edits.tobytes())]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(conversation)), pa.array(position - starts[conversation]),
                pa.array(firsts[stretch] + turn - (ends - sizes)[stretch], mask=~own),
                pa.Array.from_buffers(pa.string(), len(edits), letters), roles.take(pa.array(role)),
            ], ["conv_id", "place", "row", "edit", "new_role"])
            turns, lefts = turns + int(own.sum()), lefts + int(left.sum())


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Every edit of ``find_repairs``, in order of ``place``, with the ``role`` and ``text`` that it leaves.

    A kept turn has its own role and text, an inserted one an empty text, and a deleted one neither.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    listed = repairs.select("conv_id", "audit", "stretches").mapInArrow(
        _list_edits, f"conv_id {kind}, place long, row long, edit string, new_role string"
    )
    texts = turns.select("row", F.col("role").alias("old_role"), F.col("text").alias("old_text"))
    left = F.col("edit") != DELETE
    return listed.join(texts, "row", "left").select(
        "conv_id", "place", "edit",
        F.when(F.col("edit") == KEEP, F.col("old_role")).otherwise(F.col("new_role")).alias("role"),
        F.when(left, F.coalesce("old_text", F.lit(""))).alias("text"),
    )
