"""Conversation repair against a search over all edits, on chat turns made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from ratewise.llm import conversations
from ratewise.llm.conversations import BLANK, DUPLICATE, SOUND, TRUNCATED

SPACE = " \t\n\x0b\x0c\r"


def _cheapest(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Best-first search over whole edit lists, cheapest first and then alphabetically."""
    waiting, done = [(0, "", 0, "")], set()
    while waiting:
        cost, audit, at, roles = heapq.heappop(waiting)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        # What may follow depends on whether roles are empty, a lone system turn, or on the last role.
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        options = [(3, "I", at, r) for r in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            options.append((4, "D", at + 1, ""))
            if fault not in (BLANK, DUPLICATE):
                extra = 3 * (fault == TRUNCATED)
                options += [(extra, "K", at + 1, role), *((extra + 3, "R", at + 1, r) for r in "ua")]
        for more, edit, to, role in options:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(waiting, (cost + more, audit + edit, to, roles + role))


def test_repairs_are_cheapest_and_alphabetically_first():
    random.seed(3)
    for _ in range(3000):
        turns = [(random.choice("sua "), random.choice([SOUND, SOUND, BLANK, DUPLICATE, TRUNCATED])) for _ in range(random.randint(0, 7))]
        # Runs may also be given in pieces.
        found = conversations.cheapest_repair([(r, f, 1) for r, f in turns])
        assert (found.cost, found.audit) == _cheapest(turns), turns


@pytest.mark.parametrize("fault", [SOUND, DUPLICATE, TRUNCATED])
@pytest.mark.parametrize("role", "sua ")
def test_long_runs_equal_single_turns(role, fault):
    before, after = [("u", SOUND, 1)], [("a", TRUNCATED, 2), ("u", SOUND, 1)]
    whole = conversations.cheapest_repair([*before, (role, fault, 333), *after])
    assert whole == conversations.cheapest_repair([*before, *[(role, fault, 1)] * 333, *after])


def _plain(rows: list[tuple]) -> dict:
    """Faults, repair and what it leaves for each conversation."""
    found = {}
    for conv in {r[0] for r in rows}:
        own = sorted((r[1:] for r in rows if r[0] == conv), key=lambda t: [(x is not None, x if x is not None else 0) for x in t])
        seen, turns = set(), []
        for _, role, text in own:
            solid = (text or "").rstrip(SPACE)
            fault = BLANK if not solid else DUPLICATE if (role, text) in seen else TRUNCATED if solid[-1] not in ".!?" else SOUND
            seen.add((role, text))
            turns.append(((role or " ")[0] if (role or " ")[0] in "sua" else " ", fault))
        cost, audit = _cheapest(turns)
        numbers = {t for t, _, _ in own if t is not None}
        counts = [sum(f == fault for _, f in turns) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        left, rest = [], iter(own)
        for edit in audit:
            turn = None if edit == "I" else next(rest)
            if edit != "D":
                due = "assistant" if left and left[-1][0] == "user" else "user"
                left.append((turn[1] if edit == "K" else due, turn[2] if turn else ""))
        found[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *counts, illegal, cost, audit, left)
    return found


def test_whole_tables_equal_a_plain_loop(spark):
    random.seed(8)
    # Made-up turns; few texts and numbers, so that they repeat and tie.
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "And then?  ", "Tình yêu."]
    rows = [
        (random.choice([1, 2, 3, 4, 5, 6, 7, 8, None]), random.choice([0, 1, 2, 3, 5, 8, None]), random.choice(["system", "user", "assistant", "tool", None]), random.choice(texts))
        for _ in range(60)
    ]
    # One conversation with most of the rows, over many tasks, and many equal ones among them.
    rows += [(9, i // 2, "user" if i % 3 else "assistant", f"Line {i // 5}.") for i in range(200)] + [(9, 7, "user", "Again.")] * 100
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    turns = conversations.ordered_turns(table)
    repairs = conversations.find_repairs(turns)
    left = {}
    for row in conversations.repaired_turns(turns, repairs).orderBy("place").collect():
        if row.edit != "D":
            left.setdefault(row.conv_id, []).append((row.role, row.text))
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, left.get(r.conv_id, [])) for r in repairs.collect()}
    assert got == _plain(rows)


def test_no_turns_give_no_repairs(spark):
    turns = conversations.ordered_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string, row long"))
    repairs = conversations.find_repairs(turns)
    assert repairs.count() == 0 and conversations.repaired_turns(turns, repairs).count() == 0
