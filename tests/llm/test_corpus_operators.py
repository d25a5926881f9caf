"""Operators over whole corpora against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.llm import components, sharding, simhash, substrings, suffixes


def _reach(nodes: list, linked) -> dict:
    """The smallest node that each one can reach."""
    found = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    found[a] = found[b] = min(found[a], found[b])
    return found


def test_long_chains_are_one_component(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (101, 100)]
    links = spark.createDataFrame(chain, "a long, b long")
    found = dict(map(tuple, components.connected_components(links).collect()))
    assert len({found[i] for i in range(41)}) == 1 and found[100] == found[101] != found[0]
    assert components.connected_components(links.limit(0)).count() == 0


@pytest.mark.parametrize("part", [2, 512])
def test_simhash_links_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "GROUP_PART", part)
    rng = random.Random(4)
    base = [f"w{rng.randrange(500)}" for _ in range(300)]
    texts = [None, "", "one", "One", " ".join(base), " ".join(base)]
    for _ in range(20):
        words = list(base)
        words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    rows = simhash.near_duplicates(docs).collect()
    prints = {row.doc_id: row.fingerprint & (1 << 64) - 1 for row in rows}
    expected = _reach(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {row.doc_id: row.component_id for row in rows} == expected
    left = simhash.one_of_each_group(docs.union(docs))
    assert sorted(row.doc_id for row in left.collect()) == sorted(set(expected.values())) and left.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_windows_equal_brute_force():
    rng = np.random.default_rng(1)
    for trial in range(200):
        data = rng.integers(97, 98 + trial % 4, int(rng.integers(120, 500))).astype(np.uint8)
        data[10:60] = data[50:100].copy()
        width = int(rng.choice([32, 33, 40, 64]))
        starts = np.flatnonzero(rng.random(len(data) - width + 1) < 0.8)
        text = data.tobytes()
        counts = Counter(text[i : i + width] for i in starts)
        assert suffixes.repeated_windows(data, starts, width).tolist() == [counts[text[i : i + width]] > 1 for i in starts]


@pytest.mark.parametrize(("passages", "width"), [(1, 400), (4096, 400), (1, 77), (2, 200)])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, passages, width):
    monkeypatch.setattr(substrings, "BUCKET_PASSAGES", passages)
    monkeypatch.setattr(substrings, "SPLIT_PASSAGES", passages)
    rng = random.Random(5)

    def filler(n: int) -> str:
        return "".join(rng.choice("abcdé ") for _ in range(n))

    shared = filler(500)
    texts = [filler(100) + shared + filler(90), shared[:430], shared[60:] + filler(300), filler(800), "ab" * 500, None, "", shared[:200]]
    texts += [texts[3], shared[:250] + "X" + shared[251:]]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    blobs = [(t or "").encode() for t in texts]
    counts = Counter(b[i : i + width] for b in blobs for i in range(len(b) - width + 1))
    rows = substrings.with_spans(docs.select("doc_id", "text"), width=width).select("doc_id", substrings.cut_spans(F.col("text"), F.col("spans")).alias("cut"))
    for row in rows.collect():
        blob = blobs[row.doc_id]
        gone = {i + k for i in range(len(blob) - width + 1) if counts[blob[i : i + width]] > 1 for k in range(width)}
        assert bytes(row.cut.kept) == bytes(b for i, b in enumerate(blob) if i not in gone)
        assert row.cut.n_removed == len(gone) and row.cut.n_spans == sum(i - 1 not in gone for i in gone)
    left = {row.doc_id: row for row in substrings.without_repeats(docs).collect()}
    assert left[5].text is None and left[1].text == "" and left[3].spans == "own" and len(left) == len(texts)


def test_common_strings_in_many_surroundings(spark, monkeypatch):
    """One string in many texts, whose surroundings are equal in some: dealt out, the result is the same."""
    rng = random.Random(9)
    common, sides = "".join(rng.choice("abcd ") for _ in range(330)), ["".join(rng.choice("abcd ") for _ in range(300)) for _ in range(9)]
    texts = [rng.choice(sides)[-rng.randrange(20, 300) :] + common + rng.choice(sides)[: rng.randrange(20, 300)] for _ in range(150)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    counts = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    monkeypatch.setattr(substrings, "SPLIT_PASSAGES", 3)
    for row in substrings.without_repeats(docs).collect():
        text = texts[row.doc_id]
        gone = {i + k for i in range(len(text) - 399) if counts[text[i : i + 400]] > 1 for k in range(400)}
        assert row.text == "".join(c for i, c in enumerate(text) if i not in gone)


def test_only_runs_of_enough_words_are_cut(spark):
    """Invented words; two texts each share a passage of 51, of 50, and of 50 with a part of one more."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    own = lambda: " ".join(word() for _ in range(80))
    shared = {n: " ".join(word() for _ in range(n)) for n in (51, 50, 49)}
    texts = [f"{own()} {shared[51]} {own()}" for _ in range(2)] + [f"{own()} {shared[50]} {own()}" for _ in range(2)]
    texts += [f"{own()} {letter}tail {shared[49]} {own()}" for letter in "xy"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    left = {r.doc_id: r.text for r in substrings.without_repeats(docs, width=200, more_words=50).collect()}
    assert all(left[i] == texts[i] for i in range(2, 6))
    assert all(left[i] == texts[i].replace(f"{shared[51]} ", "") for i in range(2))


def test_shards_are_even_gapless_and_move_little(spark):
    assert sharding.cheapest_flow([10, 2], [6, 6]) == {(0, 0): 6, (0, 1): 4, (1, 1): 2}
    rows = spark.range(3000).selectExpr("id", "id % 50 + 1 as size", "cast(id % 4 as int) as old")
    found = sharding.reshard(rows, "size", "old", 4, 5, F.xxhash64("id")).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 3000 and sizes.max() - sizes.min() <= 5 and len(sizes) == 5
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard")["slot"])
    assert found["size"][found.shard != found.old].sum() < 0.22 * found["size"].sum()
    assert sharding.reshard(rows.limit(0), "size", "old", 4, 5, F.xxhash64("id")).count() == 0


def test_merged_shards_hold_every_row_once(spark):
    rows = spark.range(2000).selectExpr("id", "concat('text ', id) as text", "10L as size", "cast(id % 5 as int) as old")
    found = sharding.reshard(rows, "size", "old", 5, 3, F.xxhash64("id"))
    got = found.toPandas()
    assert sorted(got["id"]) == list(range(2000)) and set(got["shard"]) == {0, 1, 2} and got["rewritten"].all()
    assert (got["text"] == "text " + got["id"].astype(str)).all()
    assert {path.split("/")[-2] for path in found.inputFiles() if "/shard=" in path} == {"shard=0", "shard=1", "shard=2"}
    same = sharding.reshard(rows, "size", "old", 5, 5, F.xxhash64("id"))
    assert same.where("not rewritten and shard = old").count() == 2000


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(6)
    clean = [" ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(900)}" for _ in range(60)) for _ in range(40)]
    item = clean[0][:120].rsplit(" ", 1)[0]
    texts = [*clean[1:], clean[1], "short", None, "some words before " + item + " and a few more words after it"]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == set(range(39)) and found[20].text == texts[20]


def test_one_giant_block_leaves_the_other_shards_even():
    rng = random.Random(1)
    blocks = {(i % 4, i): rng.randrange(50, 150) for i in range(300)} | {(1, 999): 20_000}
    placed = sharding.place_blocks(blocks, 4, sharding.equal_capacities(sum(blocks.values()), 10))
    sizes = sorted(sum(n for b, n in blocks.items() if placed[b] == shard) for shard in range(10))
    assert set(placed) == set(blocks) and sizes[-1] == 20_000 and sizes[-2] - sizes[0] < 150


def test_long_words_made_to_share_a_sum_are_told_apart():
    from ratewise.llm.blocks import SpanHashes

    word = "a"
    for _ in range(12):
        word += word.translate({97: 98, 98: 97})
    other = word.translate({97: 98, 98: 97})
    data = np.frombuffer((word + other).encode(), np.uint8)
    starts, ends = np.array([0, len(word)]), np.array([len(word), 2 * len(word)])
    assert len(set(SpanHashes(data).of(starts, ends).tolist())) == 1
    assert len(set(SpanHashes(data).of_words(starts, ends).tolist())) == 2
