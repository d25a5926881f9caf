"""Movies ranked by how strongly users are led to them from what they rated before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.relational import kept_by, valid_ratings
from ratewise.operators.running import next_in_group
from ratewise.plans.ratings import attach_titles

#: The largest relative change of a score in the last pass.
STEADY = 2e-5


def movie_steps(ratings: DataFrame) -> DataFrame:
    """``movie_id, next, share``: of the users who went on from a movie, the share whose next one was ``next``.

    A user's path holds each movie once, by its first rating.  A movie after which nobody went on has
    one row without ``next``.
    """
    firsts = valid_ratings(ratings).where(F.col("ts").isNotNull()).groupBy("user_id", "movie_id").agg(F.min("ts").alias("ts"))
    steps = next_in_group(firsts, "user_id", "movie_id", "ts", "movie_id").groupBy("movie_id", "next").agg(F.count(F.lit(1)).alias("n"))
    totals = steps.groupBy("movie_id").agg(F.sum(F.when(F.col("next").isNotNull(), F.col("n"))).alias("total"))
    return steps.join(totals, "movie_id").where("next is not null or total is null").select(
        "movie_id", "next", (F.col("n") / F.col("total")).alias("share")
    )


def movie_scores(steps: DataFrame, damping: float = 0.85) -> DataFrame:
    """``movie_id, score``: where someone ends up who follows ``steps`` and at times starts afresh anywhere.

    Scores sum to 1.  They are passed along the steps until none changes noticeably; the
    steps stay in place meanwhile, and only scores move.
    """
    steps = kept_by(steps, "movie_id")
    movies = steps.groupBy("movie_id").agg(F.max(F.col("next").isNull()).alias("last")).checkpoint()
    n = movies.count()
    scores, change = movies.withColumn("score", F.lit(1.0 / max(n, 1))), float(n > 0)
    while change > STEADY:
        lost = scores.where("last").agg(F.sum("score")).first()[0] or 0.0
        passed = steps.where("next is not null").join(scores, "movie_id").groupBy(F.col("next").alias("movie_id")).agg(
            F.sum(F.col("share") * F.col("score")).alias("passed")
        )
        score = (1 - damping) / n + damping * (lost / n + F.coalesce("passed", F.lit(0.0)))
        moved = scores.join(passed, "movie_id", "left").select("movie_id", "last", score.alias("score"), F.col("score").alias("before")).checkpoint()
        change = moved.agg(F.max(F.abs(F.col("score") / F.col("before") - 1))).first()[0]
        scores = moved.drop("before")
    steps.unpersist()
    return scores.select("movie_id", "score")


def next_movie_ranking(ratings: DataFrame, films: DataFrame, damping: float = 0.85) -> DataFrame:
    """Every rated movie with its title and score; the session needs a checkpoint folder."""
    return attach_titles(movie_scores(movie_steps(ratings), damping), films).select("movie_id", "title", "score")
