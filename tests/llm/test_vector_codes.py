"""Vector codes against a plain loop over entries, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratewise.llm import queries


def _plain(rows: list[tuple], n_parts: int = 16, n_entries: int = 64, rounds: int = 2) -> tuple[dict, str]:
    """Code, error and label of each vector, and the codebooks' digest."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    labels = {i: label for i, _, label in rows}
    width = len(next(iter(kept.values()))) // n_parts
    parts = {i: [v[p * width : (p + 1) * width] for p in range(n_parts)] for i, v in kept.items()}
    books = [[parts[i][p] for i in sorted(kept)[:n_entries]] for p in range(n_parts)]

    def nearest(p, part):
        distances = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in books[p]]
        return min(enumerate(distances), key=lambda d: (d[1], d[0]))

    for _ in range(rounds):
        moved = []
        for p in range(n_parts):
            own = [[] for _ in books[p]]
            for i in kept:
                own[nearest(p, parts[i][p])[0]].append(parts[i][p])
            moved.append([[sum(c) // len(o) for c in zip(*o)] if o else e for o, e in zip(own, books[p])])
        books = moved
    found = {i: [nearest(p, parts[i][p]) for p in range(n_parts)] for i in kept}
    errors = {i: sum(d for _, d in f) for i, f in found.items()}
    by_label = {label: sum(errors[i] for i in kept if labels[i] == label) for label in set(labels.values())}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{e:02x}" for e, _ in f), errors[i], by_label[labels[i]]) for i, f in found.items()}, digest


def _write(folder, rows: list[tuple]) -> str:
    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.list_(pa.float32()), pa.int32()))] if rows else [
        pa.array([], pa.int64()), pa.array([], pa.list_(pa.float32())), pa.array([], pa.int32())
    ]
    pq.write_table(pa.table(columns, ["vec_id", "embedding", "label"]), os.path.join(folder, "embeddings.parquet"))
    return str(folder)


@pytest.mark.parametrize("n", [5, 300])
def test_codes_equal_a_plain_loop(spark, tmp_path, n):
    random.seed(n)
    # Few different values, so that parts share beginnings and distances tie.
    rows = [(i, [random.randint(-9, 9) / 64 for _ in range(32)], random.choice([1, 2, None])) for i in range(n)]
    rows += [(n + i, rows[0][1], 1) for i in range(20)]
    rows += [(1001, None, 1), (1002, [None] * 32, 1), (1003, [math.nan] * 32, 2), (1004, [math.inf] + [0.0] * 31, None), (1005, [1e30] * 32, 3)]
    plain_rows = [(i, [min(x, 65536.0) for x in v] if i == 1005 else v, label) for i, v, label in rows]
    expected, digest = _plain(plain_rows)
    got = queries.embedding_codes(spark, _write(tmp_path, rows)).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in got} == expected
    assert len(got) == len(expected) and {r.codebooks_sha256 for r in got} == {digest}


def test_no_vectors_give_no_codes(spark, tmp_path):
    got = queries.embedding_codes(spark, _write(tmp_path, []))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and got.count() == 0
