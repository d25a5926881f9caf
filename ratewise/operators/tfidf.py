"""TF-IDF in which every group (a category or an aspect) is one document.

``tf`` is the raw count of a word in a group, ``df`` the number of groups containing the word and
``N`` the number of groups with at least one token.  ``score = tf * ln(N / df)`` with no smoothing
or normalisation; a word found in every group scores 0 and may still rank.  (``pyspark.ml``'s IDF
smooths as ``ln((N + 1) / (df + 1))`` and is therefore not used.)

Plan: one aggregation gives ``tf`` per (group, word); ``df`` is a window count over the word on
that already-reduced table, ``N`` a one-row aggregate joined as a scalar, and the per-group top k
uses ``row_number``, which Spark limits per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.relational import top_k_per_group


def tf_idf(tokens: DataFrame, by: str) -> DataFrame:
    """``<by>, word, tf, df, score`` for every (group, word) with a non-null group."""
    tf = tokens.where(F.col(by).isNotNull()).groupBy(by, "word").agg(F.count(F.lit(1)).alias("tf"))
    with_df = tf.withColumn("df", F.count(F.lit(1)).over(Window.partitionBy("word")))
    n_groups = tf.agg(F.count_distinct(by).alias("_n_groups"))
    return with_df.crossJoin(F.broadcast(n_groups)).select(
        by,
        "word",
        "tf",
        "df",
        (F.col("tf") * F.log(F.col("_n_groups") / F.col("df"))).alias("score"),
    )


def top_keywords(tokens: DataFrame, by: str, k: int = 5, digits: int | None = None) -> DataFrame:
    """The k highest-scoring words of each group; ties by word.

    ``digits`` rounds the score before ranking, for callers that compare with engines whose
    logarithm differs in the last bits.
    """
    scored = tf_idf(tokens, by)
    if digits is not None:
        scored = scored.withColumn("score", F.round("score", digits))
    return top_k_per_group(scored, by, "score", ["word"], k)
