"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

The parts of many vectors begin alike.  Sorted, they form a trie with one level for each component.  Its
branches are walked depth first, a bounded group of neighbouring ones at a time: the distances to all
entries that a common beginning has gathered are computed once and shared by everything below it, and a
leaf, which may stand for many equal parts, picks the least.

Workers walk the tries of their own vectors and pass on only sums for each entry, so neither a part
position nor a common vector gathers in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Integer steps in one unit of a component.
SCALE = 256
#: Components are held to this many steps either way, so that sums of squares stay exact.
LIMIT = 1 << 24
#: Leaves whose distances a worker holds at a time.
LEAVES = 4096

_SUMS = "part int, entry int, n long, sums array<long>"
_CODED = "struct<code string, error long>"


@dataclass
class Codebooks:
    """``entries[p, e]`` are the integer components of entry e for part p."""

    entries: np.ndarray

    @property
    def n_components(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and place, in decimal and joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable(vector: Column) -> Column:
    """Whether a vector can be coded: it isn't null and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite


def _steps(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of whole steps, rounded down."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(flat * SCALE), -LIMIT, LIMIT).astype(np.int64)
    return whole.reshape(len(vectors), -1)


def _leaves(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows in lexicographic order, and the place of every row among them."""
    order = np.lexsort(parts.T[::-1])
    fresh = np.ones(len(parts), bool)
    fresh[1:] = (parts[order[1:]] != parts[order[:-1]]).any(axis=1)
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(fresh) - 1
    return parts[order[fresh]], place


def nearest_entries(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every leaf, the first one among equals, and its squared distance.

    ``leaves`` are different parts in lexicographic order.
    """
    best, error = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    for first in range(0, len(leaves), LEAVES):
        branch = leaves[first : first + LEAVES]
        begins = np.zeros(len(branch), bool)
        begins[0] = True
        node, gathered = np.zeros(len(branch), np.int64), np.zeros((1, len(entries)), np.int64)
        for level in range(branch.shape[1]):
            begins[1:] |= branch[1:, level] != branch[:-1, level]
            nodes = np.flatnonzero(begins)
            gathered = gathered[node[nodes]] + (branch[nodes, level, None] - entries[:, level]) ** 2
            node = np.cumsum(begins) - 1
        own = gathered.argmin(axis=1)
        best[first : first + LEAVES] = own
        error[first : first + LEAVES] = gathered[np.arange(len(branch)), own]
    return best, error


def _refined(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry moved to the mean of the parts nearest to it, rounded down; unused ones stay."""
    entries = books.entries
    n_parts, n_entries, width = entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros((n_parts, n_entries), np.int64), np.zeros(entries.shape, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _steps(batch.column(0)).reshape(-1, n_parts, width)
            for part in range(n_parts):
                leaves, place = _leaves(parts[:, part])
                best, _ = nearest_entries(leaves, entries[part])
                weights = np.bincount(place, minlength=len(leaves))
                np.add.at(n[part], best, weights)
                np.add.at(sums[part], best, leaves * weights[:, None])
        part, entry = np.nonzero(n)
        columns = [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(n[part, entry])]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    added = [F.sum(F.col("sums")[i]).alias(f"sum_{i}") for i in range(width)]
    # At most one row for each entry.
    totals = vectors.mapInArrow(add_up, _SUMS).groupBy("part", "entry").agg(F.sum("n").alias("n"), *added).collect()
    moved = entries.copy()
    for row in totals:
        moved[row.part, row.entry] = [row[f"sum_{i}"] // row.n for i in range(width)]
    return Codebooks(moved)


def learn_codebooks(
    vectors: DataFrame, vector: str, order: str, n_parts: int = 16, n_entries: int = 64, rounds: int = 2
) -> Codebooks | None:
    """Codebooks for the parts of all usable vectors, or None if there are none.

    They start from the vectors that come first by ``order``, and each round reads all vectors once.
    Vectors that differ in length from the very first one are left out.
    """
    known = vectors.where(usable(F.col(vector))).select(F.col(order).alias("place"), F.col(vector).alias("vector"))
    first = known.orderBy("place", "vector").limit(1).collect()
    if not first:
        return None
    length = len(first[0].vector)
    if not length or length % n_parts:
        raise ValueError(f"Vectors of {length} components can't be cut into {n_parts} equal parts")
    known = known.where(F.size("vector") == length)
    start = known.orderBy("place", "vector").limit(n_entries).collect()
    whole = _steps(pa.array([row.vector for row in start], pa.list_(pa.float64())))
    books = Codebooks(np.ascontiguousarray(whole.reshape(len(start), n_parts, -1).transpose(1, 0, 2)))
    for _ in range(rounds):
        books = _refined(known.select("vector"), books)
    return books


def encode(vector: Column, books: Codebooks) -> Column:
    """``code`` and ``error`` of a usable vector: two hexadecimal digits for each part's entry, and the squared distance.

    Both are null for a vector of another length than the codebooks'.
    """
    entries, length = books.entries, books.n_components
    if entries.shape[1] > 256:
        raise ValueError("Two hexadecimal digits can't name more than 256 entries")

    @F.arrow_udf(_CODED)
    def code(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], _CODED_TYPE)
        parts = _steps(vectors).reshape(len(vectors), len(entries), -1)
        codes, errors = np.empty(parts.shape[:2], np.uint8), np.zeros(len(vectors), np.int64)
        for part, own in enumerate(entries):
            leaves, place = _leaves(parts[:, part])
            best, error = nearest_entries(leaves, own)
            codes[:, part] = best[place]
            errors += error[place]
        return pa.StructArray.from_arrays([pa.array([row.tobytes().hex() for row in codes]), pa.array(errors)], ["code", "error"])

    # Workers get vectors of one length only: others are replaced by zeros, and their codes dropped.
    fits = F.size(vector) == length
    zeros = F.array_repeat(F.lit(0.0), length)
    return F.when(fits, code.asNondeterministic()(F.when(fits, vector.cast("array<double>")).otherwise(zeros)))


_CODED_TYPE = pa.struct([("code", pa.string()), ("error", pa.int64())])
