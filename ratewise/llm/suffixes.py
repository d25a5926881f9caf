"""Finding repeated windows in a block of text by sorting its suffixes with a difference cover.

Comparing two suffixes byte by byte is slow where long passages repeat.  So the suffixes at a sparse
sample of positions are ranked beforehand.  The sample is a difference cover: for any two positions
there is a small shift that takes both into the sample.  All other suffixes are then sorted by their
first few bytes, and ties are settled by the sample ranks at that shift.
"""

from __future__ import annotations

import numpy as np

PERIOD = 31
#: Every number modulo 31 is a difference of two of these.
COVER = np.array([0, 1, 3, 8, 12, 18])
#: Bytes by which suffixes are sorted before ranks decide; at least ``PERIOD``.
DEPTH = 32

_IN_COVER = np.isin(np.arange(2 * PERIOD), np.concatenate((COVER, COVER + PERIOD)))
#: For two positions modulo 31, the least shift that takes both into the cover.
SHIFTS = np.array(
    [[next(d for d in range(PERIOD) if _IN_COVER[i + d] and _IN_COVER[j + d]) for j in range(PERIOD)] for i in range(PERIOD)]
)


def _words_at(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Eight bytes from each position as a number that sorts like the bytes."""
    return np.ndarray(len(text) - 7, ">u8", text, 0, (1,))[at].astype(np.uint64)


def _head_order(text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order positions by their first ``DEPTH`` bytes; True where a sorted one differs from the one before."""
    words = [_words_at(text, at + k) for k in range(0, DEPTH, 8)]
    order = np.lexsort(words[::-1])
    fresh = np.ones(len(at), bool)
    fresh[1:] = np.any([w[order][1:] != w[order][:-1] for w in words], axis=0)
    return order, fresh


def _cover_ranks(text: np.ndarray, n: int, width: int) -> np.ndarray:
    """The rank of each suffix in the sample, by its first ``width`` bytes at least; else 0."""
    at = np.arange(0, n, PERIOD)[:, None] + COVER
    at = at[at < n]
    order, fresh = _head_order(text, at)
    ranks = np.zeros(len(text), np.int64)
    ranks[at[order]] = np.cumsum(fresh)
    step = PERIOD
    while step < width:
        pairs = ranks[at] * (len(at) + 1) + ranks[np.minimum(at + step, len(text) - 1)]
        ranks[at] = np.unique(pairs, return_inverse=True)[1] + 1
        step *= 2
    return ranks


def repeated_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """True for each start whose ``width`` bytes are also found at another of the ``starts``.

    ``width`` is at least ``DEPTH``, and all windows must lie within ``data``.
    """
    found = np.zeros(len(starts), bool)
    if len(starts) < 2:
        return found
    text = np.concatenate((data, np.zeros(width + 2 * DEPTH, np.uint8)))
    order, fresh = _head_order(text, starts)
    groups = np.cumsum(fresh)
    # Suffixes alone in their group are settled.
    tied = ~fresh
    tied[:-1] |= ~fresh[1:]
    order, groups = order[tied], groups[tied]
    if not len(order):
        return found
    order = _settle_ties(order, groups, starts, _cover_ranks(text, len(data) + DEPTH, width))
    left, right = order[:-1], order[1:]
    for k in range(0, width, 8):
        k = min(k, width - 8)
        same = _words_at(text, starts[left] + k) == _words_at(text, starts[right] + k)
        left, right = left[same], right[same]
    found[left] = found[right] = True
    return found


def _settle_ties(order: np.ndarray, groups: np.ndarray, starts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Sort the suffixes within each group by the sample ranks; ``order`` comes sorted by group.

    A quicksort of all groups at once: each round compares every suffix with the middle one of its
    group, at the shift that takes both into the cover, and splits the group into three.
    """
    order, place = order.copy(), np.arange(len(order))
    while len(place):
        edges = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1))
        sizes = np.diff(np.append(edges, len(groups)))
        own = starts[order[place]]
        pivot = np.repeat(own[edges + sizes // 2], sizes)
        shift = SHIFTS[own % PERIOD, pivot % PERIOD]
        side = np.sign(ranks[own + shift] - ranks[pivot + shift])
        parts = np.repeat(np.arange(len(edges)) * 3, sizes) + side + 1
        moved = np.argsort(parts, kind="stable")
        order[place] = order[place][moved]
        parts = parts[moved]
        # Equal suffixes are done, and so are those left alone in their part.
        more = np.bincount(parts)[parts] > 1
        more &= parts % 3 != 1
        place, groups = place[more], parts[more]
    return order
