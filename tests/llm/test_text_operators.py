"""Per-document operators against plain versions, on rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratewise.llm import bpe, language, licenses, ngrams, quality, tiling, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: Null, empty, blank, repeated, shouted, multi-byte and very long texts.
ODD_TEXTS = [None, "", " \n\t ", "a", "a b a b a b a b a b a b", "é ☃ 日本 #*$", "x\nx\n\nx \nx", "word " * 30_000, "I'LL it's we're\x1c'd"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i % 7 or None, text, "own") for i, text in enumerate(ODD_TEXTS + ODD_TEXTS[:3])]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_quality_counts_match_a_plain_count(odd_docs):
    ratios = quality.learn_log_ratios(odd_docs.withColumn("trusted", F.lit(None).cast("boolean")))
    assert not ratios.any()
    for row in odd_docs.withColumn("q", quality.quality_verdict(F.col("text"), ratios)).collect():
        text = row.text or ""
        words = WORDS.findall(text)
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        expected = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert tuple(row.q)[:5] == expected
        assert row.q.base_failed == (len(words) < 10 or 5 * len(covered) > len(words))


def test_quality_rejects_what_trusted_texts_lack(spark):
    good = [(f"the quick brown fox number {i} jumps over the lazy dog near the river bank", True) for i in range(200)]
    bad = [(f"%%% ### {i} &&& $$$ %%% ||| ### &&& $$$ %%% ||| <<< {i}", False) for i in range(60)]
    docs = spark.createDataFrame(good + bad, "text string, trusted boolean")
    ratios = quality.learn_log_ratios(docs)
    kept = docs.select("trusted", quality.quality_verdict(F.col("text"), ratios)["kept"].alias("kept")).collect()
    assert all(row.trusted == row.kept for row in kept)


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, library = bpe.Vocabulary(path), tokenizers.Tokenizer.from_file(path)
    rng = random.Random(3)
    texts = ODD_TEXTS + ["a<|endoftext|>  b", "aaaa" * 99, "3×4÷5"]
    texts += ["".join(rng.choice("aabcdeinrst  \n'.,!-_0129éß　Ä") for _ in range(40)) for _ in range(300)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = docs.withColumn("ids", bpe.encode(F.col("text"), own)).withColumn("back", bpe.decode(F.col("ids"), own)).collect()
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")


def test_interactions_are_learned(spark):
    # Made-up texts: an insult counts only beside the mention of a group.
    rng = random.Random(1)
    rows = []
    for i in range(1200):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = [f"w{rng.randrange(50)}" for _ in range(8)] + ["fool"] * insult + ["newcomers"] * group
        rows.append((" ".join(words), int(insult and group)))
    docs = spark.createDataFrame(rows + [(None, 0), ("", None)], "text string, toxic int")
    model = toxicity.learn_toxicity(docs)
    found = docs.select("toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    right = [(row.score >= 0.5) == bool(row.toxic) for row in found]
    assert sum(right) > 0.97 * len(right) and all(0 <= row.score <= 1 for row in found)


def test_toxicity_without_labels_is_a_constant(spark, odd_docs):
    model = toxicity.learn_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert len({row[0] for row in odd_docs.select(toxicity.toxicity(F.col("text"), model)).collect()}) == 1


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    vocabularies = {"aa": "the of and with then other where from".split(), "bb": "der die und mit dann andere woher von".split()}
    rows = [(i, " ".join(rng.choices(words, k=25)), name) for name, words in vocabularies.items() for i in range(80)]
    docs = spark.createDataFrame(rows + [(None, None, "aa"), (1, "1234 !", None)], "doc_id long, text string, lang string")
    found = docs.withColumn("l", language.language(F.col("text"), language.learn_dictionaries(docs))).collect()
    assert all(row.l.lang == row.lang for row in found if row.lang and row.text)
    assert [row.l.lang for row in found if not row.text or row.text == "1234 !"] == ["und", "und"]


@pytest.mark.parametrize("broadcast_bytes", [0, ngrams.BROADCAST_BYTES])
def test_exact_base_scores_and_better_model(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(ngrams, "BROADCAST_BYTES", broadcast_bytes)
    texts = ["New york is big", "new york is far", None, "", "york new"] * 3
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, rest string")
    counts = Counter(w for t in texts for w in [*(t or "").lower().split(), None])
    total = sum(counts.values()) + len(counts) + 1
    rows = {row.doc_id: row for row in ngrams.score_texts(docs, ngrams.learn_ngrams(docs)).collect()}
    for i, text in enumerate(texts):
        tokens = [*(text or "").lower().split(), None]
        expected = sum(math.log10((counts[t] + 1) / total) for t in tokens)
        assert rows[i].base_score == pytest.approx(expected) and rows[i].n_known == rows[i].n_tokens == len(tokens)
    assert rows[0].score / 5 > rows[4].score / 3


def test_texts_without_line_breaks_fill_a_dictionary(spark):
    rng = random.Random(7)
    long = " ".join(rng.choices("der die und mit dann andere woher von".split(), k=60_000))
    docs = spark.createDataFrame([(1, long, "bb"), (2, "the\nof and", "aa")], "doc_id long, text string, lang string")
    found = language.learn_dictionaries(docs)
    assert set(found) == {"aa", "bb"} and 100_000 < len(found["bb"]) <= language.DICTIONARY_BYTES


def test_a_model_of_no_texts_knows_nothing(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "red car"), (2, None)], "doc_id long, text string")
    model = ngrams.learn_ngrams(docs.where("false"))
    for broadcast_bytes in (ngrams.BROADCAST_BYTES, -1):
        monkeypatch.setattr(ngrams, "BROADCAST_BYTES", broadcast_bytes)
        found = ngrams.score_texts(docs, model).orderBy("doc_id").collect()
        assert [(row.n_tokens, row.n_known, row.base_score) for row in found] == [(3, 0, 0.0), (1, 0, 0.0)]


def test_pairs_seen_once_count(spark):
    docs = spark.createDataFrame([(1, "red car"), (2, "blue boat"), (3, "red boat")], "doc_id long, text string")
    found = ngrams.score_texts(docs, ngrams.learn_ngrams(docs.where("doc_id < 3"))).collect()
    scores = {row.doc_id: row.score for row in found}
    assert scores[1] > scores[3]


def test_broadcast_and_distributed_models_give_the_same_scores(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "PART_TEXT_BYTES", 100_000)
    texts = [" ".join(f"w{i * 100 + k}" for k in range(100)) for i in range(1000)] + [None, "", "w1 " * 300_000]
    docs = spark.createDataFrame([(i, t, {"a": [i]}) for i, t in enumerate(texts)], "doc_id long, text string, score map<string, array<long>>")
    docs = docs.repartition(3)
    model = ngrams.learn_ngrams(docs)
    assert model.parts.count() == model.n_parts > 5 and model.n_texts == len(texts)

    def scores(rows):
        return {row[0]: row[2:] for row in ngrams.score_texts(rows, model).collect()}

    whole = scores(docs)
    monkeypatch.setattr(ngrams, "BROADCAST_BYTES", 0)
    assert scores(docs) == whole and len(whole) == len(texts)
    assert scores(docs.where("false")) == {}
    whole = {i: row[-1] for i, row in whole.items()}
    shuffled = docs.withColumn("text", F.array_join(F.reverse(F.split("text", " ")), " "))
    other = {i: row[-1] for i, row in scores(shuffled).items()}
    assert all(whole[i] > other[i] for i in range(1000))


def test_reordered_benchmark_items_are_found(spark):
    item = [f"i{k}" for k in range(20)]
    swapped = [*item[10:], "between", *item[:10]]
    docs = spark.createDataFrame(
        [(1, "before " + " ".join(swapped).upper() + ", after"), (2, " ".join(item[:12])), (3, None), (4, " ".join(item[::-1])), (None, " ".join(item * 2))],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([(9, " ".join(item)), (8, "i0 i1"), (7, None)], "item_id long, text string")
    (group,) = tiling.item_groups(items)
    found = docs.select("doc_id", F.explode(tiling.leaked_items(F.col("text"), group)).alias("l")).collect()
    assert {(row.doc_id, row.l.item_id, row.l.n_covered) for row in found} == {(1, 9, 20), (None, 9, 20)}
    assert {row.doc_id for row in tiling.without_leaks(docs, items).collect()} == {2, 3, 4}
    assert tiling.without_leaks(docs, items.limit(0)).count() == 5


def test_licence_rules_need_whole_sequences(spark):
    texts = dict(licenses.SENTENCES)
    mit = ". ".join(texts[x] for x in ("mit-grant", "mit-notice", "mit-warranty", "mit-liability"))
    rows = [
        (1, mit.replace("the software ", "THE\nSOFTWARE ")), (2, texts["mit-notice"]), (3, "no stop\nLicensed under CC BY-NC 4.0.\nmore"),
        (4, None), (5, ""), (6, "a licence to kill"), (7, "Released under the MIT License. Released under the MIT License."),
    ]
    found = {r.doc_id: (r.licenses, r.unmatched) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (["MIT"], []), 2: ([], ["mit-notice"]), 3: (["CC-BY-NC-4.0"], []), 7: (["MIT"], [])}
    assert all(re.search(licenses.STEMS, sentence) for _, sentence in licenses.SENTENCES)


MIT = """MIT License

Copyright (c) 2020 Some Name
{gap}Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
GPL_3 = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
"""
GPL_2 = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
"""
BSD = """Copyright (c) 2020, Some Name
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAMES = """
3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
APACHE = """# Copyright 2020 Some Name
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
"""
LGPL = """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
"""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""
ISC = """Copyright (c) 2020 Some Name

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES.
"""
CC0 = """2. Waiver. To the greatest extent permitted by, but not in contravention
of, applicable law, Affirmer hereby overtly, fully, permanently,
irrevocably and unconditionally waives, abandons, and surrenders all of
Affirmer's Copyright and Related Rights and associated claims and causes
of action, whether now known or unknown (including existing as well as
future claims and causes of action), in the Work (i) in all territories
worldwide, (ii) for the maximum duration provided by applicable law or
treaty (including future time extensions), (iii) in any current or future
medium and for any number of copies, and (iv) for any purpose whatsoever,
including without limitation commercial, advertising or promotional
purposes (the "Waiver"). Affirmer makes the Waiver for the benefit of each
"""
CC_BY_SA = "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License."


def test_callers_can_add_licences(spark):
    docs = spark.createDataFrame([(1, "Use it as you like! Really."), (2, "Use it.")], "doc_id long, text string")
    added = [*licenses.SENTENCES, ("own", "use it as you like")], [("Own", ["own"]), *licenses.RULES]
    assert [(r.doc_id, r.licenses) for r in licenses.scan_licenses(docs, "text", "doc_id", *added).collect()] == [(1, ["Own"])]


def test_licences_are_found_in_their_original_wrapped_texts(spark):
    texts = [
        (MIT.format(gap="\n"), "MIT"), (MIT.format(gap=""), "MIT"), (MIT.format(gap="\n").replace("\n", "\r\n"), "MIT"),
        (GPL_3, "GPL-3.0-or-later"), (GPL_2, "GPL-2.0-or-later"), (BSD, "BSD-2-Clause"), (APACHE, "Apache-2.0"),
        (LGPL, "LGPL-2.1-or-later"), (GPL_3.replace("General", "Lesser General"), "LGPL-3.0-or-later"), (MPL, "MPL-2.0"), (ISC, "ISC"),
        (GPL_3.replace("General", "Affero General"), "AGPL-3.0-or-later"), (CC0, "CC0-1.0"), (CC_BY_SA, "CC-BY-SA-4.0"),
        *((BSD + BSD_NAMES.format(name), "BSD-3-Clause") for name in ("the copyright holder", "Some Name", "Some Inc.")),
    ]
    rows = [(i, text) for i, (text, _) in enumerate(texts)]
    found = {r.doc_id: (r.licenses, r.unmatched) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: ([name], []) for i, (_, name) in enumerate(texts)}
