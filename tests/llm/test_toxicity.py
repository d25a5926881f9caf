"""The toxicity model on texts of made-up words."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ratewise.llm import toxicity


def _accuracy(spark, texts: list[tuple]) -> float:
    """The share of the last quarter that a model of the rest gets right."""
    table = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(texts)], "id long, text string, toxic int")
    n = len(texts) * 3 // 4
    model = toxicity.learn_toxicity(table.where(F.col("id") < n))
    scores = table.where(F.col("id") >= n).select("toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scores)
    return sum((r.score >= 0.5) == r.toxic for r in scores) / len(scores)


def test_pairs_count_where_each_word_alone_is_balanced(spark):
    rng, texts = random.Random(0), []
    for _ in range(4000):
        first, second = rng.randrange(2), rng.randrange(2)
        words = [f"w{rng.randrange(800)}" for _ in range(rng.randrange(10, 40))] + [f"first{first}", f"second{second}"]
        rng.shuffle(words)
        texts.append((" ".join(words), int(first == second)))
    assert _accuracy(spark, texts) > 0.97


def test_odd_texts_and_samples(spark):
    table = spark.createDataFrame([(None, 1), ("", 0), ("…", None), ("word " * 50_000, 0), ("word", 0)], "text string, toxic int")
    for sample in (table, table.limit(0), table.where("toxic = 1")):
        model = toxicity.learn_toxicity(sample)
        scores = [r[0] for r in table.select(toxicity.toxicity(F.col("text"), model)).collect()]
        assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]


def test_large_samples_are_thinned(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "FITTED_TERMS", 30_000)
    rng = random.Random(3)
    texts = [(" ".join([f"w{rng.randrange(500)}" for _ in range(20)] + ["awful"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(4000)]
    assert _accuracy(spark, texts) > 0.97
