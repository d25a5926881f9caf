"""Benchmark decontamination by greedy string tiling.

A test item counts as leaked into a document when long common word sequences cover most of the item,
in whatever order they stand.  Windows of five words, compared by Karp-Rabin hashes, seed the matches;
then the longest match is marked again and again, and no word is marked twice.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.blocks import IS_MARK, TextBlock, mix, text_blocks
from ratewise.llm.shared import stored

MIN_MATCH = 5
MIN_COVERAGE = 0.8
#: Test items are compared in groups of about so many bytes of text; each group is sent to all workers.
GROUP_BYTES = 8 << 20
#: Pairs of equal windows that a worker holds at a time.
PAIRS = 1 << 20

#: The type of the result, for a given type of the items' ids.
LEAKS = "array<struct<item_id {}, n_words int, n_covered int, coverage double>>"

_BASE = np.uint64(0xD1342543DE82EF95)
_SIEVE_BITS = 22


class TestItems:
    """Word hashes of a bounded group of test items and the places of their word windows."""

    def __init__(self, ids: list, texts: list[str | None]) -> None:
        self.ids = ids
        words, seeds, places = [], [], []
        for block in _word_blocks(pa.array(texts, pa.large_string())):
            hashes = block.hashes.of_words(*block.words)
            for i in range(block.n_texts):
                own = hashes[block.word_bounds[i] : block.word_bounds[i + 1]]
                found = _windows(own)
                seeds.append(found)
                places.append(np.stack((np.full(len(found), len(words)), np.arange(len(found))), axis=1))
                words.append(own)
        self.words = words
        self.seeds = np.concatenate([*seeds, np.zeros(0, np.uint64)])
        self.places = np.concatenate([*places, np.zeros((0, 2), np.int64)])
        order = np.argsort(self.seeds, kind="stable")
        self.seeds, self.places = self.seeds[order], self.places[order]


def _word_blocks(texts: pa.Array) -> Iterator[TextBlock]:
    """Lower-cased texts whose words are parted by white space and ASCII punctuation."""
    return text_blocks(pc.utf8_lower(texts), between=IS_MARK)


def _windows(words: np.ndarray) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``MIN_MATCH`` words."""
    n = max(len(words) - MIN_MATCH + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(MIN_MATCH):
        total = total * _BASE + words[k : k + n]
    return mix(total)


def item_groups(items: DataFrame, item_id: str = "item_id", text: str = "text") -> Iterator[TestItems]:
    """The test items in groups small enough to send to every worker, however many there are."""
    rows = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups = -(-size // GROUP_BYTES)
    for group in range(n_groups):
        own = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_groups)) == group).collect()
        yield TestItems([row.item_id for row in own], [row.text for row in own])


def leaked_items(
    text: Column, items: TestItems, id_type: str = "bigint", min_coverage: float = MIN_COVERAGE
) -> Column:
    """For every text, the test items that leaked into it.

    An array of structs: ``item_id``, ``n_words`` of the item, ``n_covered`` of them that lie in common
    sequences of five words or more, and ``coverage``, their share, at least ``min_coverage``.  Case and
    ASCII punctuation do not matter.  The array is empty for a null or empty text; items under five
    words can't be told from common phrases and never match.
    """
    sieve = np.zeros(1 << _SIEVE_BITS, bool)
    sieve[items.seeds >> np.uint64(64 - _SIEVE_BITS)] = True

    @F.arrow_udf(LEAKS.format(id_type))
    def search(texts: pa.Array) -> pa.Array:
        found = [[] for _ in range(len(texts))]
        for block in _word_blocks(texts.cast(pa.large_string())):
            for row, item, covered in _search_block(block, items, sieve, min_coverage):
                n = len(items.words[item])
                found[row].append({"item_id": items.ids[item], "n_words": n, "n_covered": covered, "coverage": covered / n})
        return pa.array(found, pa.list_(_item_type(id_type)))

    return search.asNondeterministic()(text)


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` into which none of the test items (``item_id``, ``text``) leaked."""
    for number, group in enumerate(item_groups(items.withColumn("item_id", F.xxhash64("item_id")))):
        # Workers hold one group of items at a time.
        docs = stored(docs) if number else docs
        rows = docs.select(F.struct("*").alias("row"), F.size(leaked_items(F.col(text), group)).alias("leaks"))
        docs = rows.where("leaks = 0").select("row.*")
    return docs


def _item_type(id_type: str) -> pa.DataType:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.struct([("item_id", kinds[id_type]), ("n_words", pa.int32()), ("n_covered", pa.int32()), ("coverage", pa.float64())])


def _search_block(
    block: TextBlock, items: TestItems, sieve: np.ndarray, min_coverage: float
) -> Iterator[tuple[int, int, int]]:
    """Row, item and covered words of each leak in a block."""
    words = block.hashes.of_words(*block.words)
    seeds = _windows(words)
    at = np.flatnonzero(sieve[seeds >> np.uint64(64 - _SIEVE_BITS)])
    at = at[block.word_texts[at] == block.word_texts[at + MIN_MATCH - 1]]
    first = np.searchsorted(items.seeds, seeds[at])
    last = np.searchsorted(items.seeds, seeds[at], "right")
    at, first, last = (x[last > first] for x in (at, first, last))
    longest = max((len(words) for words in items.words), default=0)
    for row in np.unique(block.word_texts[at]):
        own = slice(*np.searchsorted(block.word_texts[at], [row, row + 1]))
        matches: dict[int, list[np.ndarray]] = {}
        for item, found in _matches(items, at[own] - block.word_bounds[row], first[own], last[own], longest):
            matches.setdefault(item, []).append(found)
        for item, parts in matches.items():
            covered = _tile(np.concatenate(parts, axis=1), len(items.words[item]), min_coverage)
            if covered:
                yield block.first_row + int(row), item, covered


def _matches(
    items: TestItems, text_at: np.ndarray, first: np.ndarray, last: np.ndarray, longest: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Common word sequences of a text and each item: rows of length, place in the item and place in the text.

    The text's windows at ``text_at`` equal the items' seeds from ``first`` to ``last``.  They are paired a
    part of the text at a time.  Parts overlap by the longest item, so every sequence lies whole in one of
    them; a piece of it that another part sees does no harm.
    """
    total = np.concatenate(([0], np.cumsum(last - first)))
    begin = 0
    while begin < len(text_at):
        end = max(np.searchsorted(total, total[begin] + PAIRS), np.searchsorted(text_at, text_at[begin] + 2 * longest), begin + 1)
        end = min(int(end), len(text_at))
        counts = (last - first)[begin:end]
        seed = np.repeat(first[begin:end] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        where, (item, item_at) = np.repeat(text_at[begin:end], counts), items.places[seed].T
        # Windows that follow each other on one diagonal make up one longer match.
        order = np.lexsort((item_at, where - item_at, item))
        item, item_at, where = item[order], item_at[order], where[order]
        breaks = (np.diff(item) != 0) | (np.diff(item_at) != 1) | (np.diff(where) != 1)
        starts = np.flatnonzero(np.concatenate(([True], breaks)))
        lengths = np.diff(np.append(starts, len(item))) + MIN_MATCH - 1
        found = np.stack((lengths, item_at[starts], where[starts]))
        edges = np.flatnonzero(np.diff(item[starts], prepend=-1))
        for a, b in zip(edges, [*edges[1:], len(starts)]):
            yield int(item[starts[a]]), found[:, a:b]
        if end == len(text_at):
            break
        begin = max(int(np.searchsorted(text_at, text_at[end] - longest)), begin + 1)


def _tile(matches: np.ndarray, n_words: int, min_coverage: float) -> int:
    """How many of an item's words the greedy tiles cover; 0 if under the wanted share.

    Longer matches go first, then those that begin earlier in the item, then in the text.
    """
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, matches[1], 1)
    np.add.at(edges, matches[1] + matches[0], -1)
    if np.count_nonzero(np.cumsum(edges[:-1])) < min_coverage * n_words:
        return 0
    order = np.lexsort((matches[2], matches[1], -matches[0]))
    whole = ((-int(n), int(i), int(j)) for n, i, j in (matches[:, k] for k in order))
    following, cut = next(whole, None), []
    in_item, in_text = set(), set()
    while len(in_item) < n_words and (following or cut):
        if cut and (following is None or cut[0] < following):
            n, i, j = heapq.heappop(cut)
        else:
            (n, i, j), following = following, next(whole, None)
        free = [k for k in range(-n) if i + k not in in_item and j + k not in in_text]
        if len(free) == -n:
            in_item.update(range(i, i - n))
            in_text.update(range(j, j - n))
            continue
        # Part of the match is marked by now; what is left of it waits for its turn again.
        for run in np.split(free, np.flatnonzero(np.diff(free) != 1) + 1):
            if len(run) >= MIN_MATCH:
                heapq.heappush(cut, (-len(run), i + int(run[0]), j + int(run[0])))
    return len(in_item) if len(in_item) >= min_coverage * n_words else 0
