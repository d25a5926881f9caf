"""Greedy string tiling against a plain loop, and on a long text of one word; all texts are made up."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest

from ratewise.llm import tiling


def _plain(item: list[str], text: list[str]) -> int:
    """Words of the item that the longest free matches cover, found anew after each one."""
    in_item, in_text = set(), set()
    while True:
        best = None
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and i + n not in in_item and j + n not in in_text:
                    n += 1
                if n >= tiling.MIN_MATCH and (best is None or (-n, i, j) < best):
                    best = -n, i, j
        if best is None:
            return len(in_item)
        n, i, j = best
        in_item.update(range(i, i - n))
        in_text.update(range(j, j - n))


def _found(items: list[str], text: str, coverage: float) -> dict[int, int]:
    import numpy as np

    own = tiling.TestItems(list(range(len(items))), items)
    sieve = np.ones(1 << 22, bool)
    return {item: n for block in tiling._word_blocks(pa.array([text], pa.large_string())) for _, item, n in tiling._search_block(block, own, sieve, coverage)}


@pytest.mark.parametrize("pairs", [1, 40, 1 << 20])
def test_tiles_equal_a_plain_loop(monkeypatch, pairs):
    monkeypatch.setattr(tiling, "PAIRS", pairs)
    rng = random.Random(pairs)
    for _ in range(60):
        items = [[rng.choice("abc") for _ in range(rng.randrange(4, 22))] for _ in range(3)]
        text = [w for _ in range(6) for w in (rng.choice(items)[rng.randrange(5) :] if rng.random() < 0.6 else [rng.choice("abcd")] * 3)]
        expected = {i: n for i, item in enumerate(items) if (n := _plain(item, text)) >= 0.5 * len(item)}
        assert _found([" ".join(item) for item in items], " ".join(text), 0.5) == expected


def test_long_repetitive_texts_take_bounded_memory():
    text = "word " * 600_000
    tracemalloc.start()
    found = _found(["word " * 200], text, 0.8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == {0: 200} and peak < 500 << 20
