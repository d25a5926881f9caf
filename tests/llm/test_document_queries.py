"""Whole queries over documents made up for the tests."""

from __future__ import annotations

import hashlib
import random

from ratewise.llm import queries


def write_documents(spark, folder, texts: list[str | None], labels: list[tuple] = ()) -> str:
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_passages_just_long_enough_are_removed(spark, tmp_path):
    rng = random.Random(1)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    just, under = letters(400), letters(399)
    # Different characters on both sides, so that no repeat is longer than planned.
    texts = [f"{letters(700)}{i}{passage}{i}{letters(500)}" for i, passage in enumerate([just, just, under, under])] + ["", None, letters(3000)]
    rows = {r.doc_id: r for r in queries.documents_without_repeats(spark, write_documents(spark, tmp_path, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        left = (text or "").replace(just, "")
        size = len(text or "")
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans) == (size, size - len(left), int(i < 2))
        assert rows[i].kept_sha256 == hashlib.sha256(left.encode()).hexdigest()
