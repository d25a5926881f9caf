"""Analyses that start from raw text files and leave typed tables and quarantined lines on storage."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.relational import attach_spread, broadcast_if_small, count_by, top_k_per_group
from ratewise.plans.ingest import ingest_rating_feed, ingest_review_feed, write_table
from ratewise.plans.reviews import review_tokens
from ratewise.sinks.text import write_delimited
from ratewise.sources.catalog_files import read_films, read_professions, read_stop_terms, read_viewers
from ratewise.sources.tables import read_numbered_lines


def rating_table(spark: SparkSession, ratings: str, films: str, viewers: str, professions: str, out_dir: str) -> DataFrame:
    """Every readable rating line with the details of its movie and rater, null where a catalog lacks them.

    The first four arguments after the session are paths of text files.  The table goes to ``out_dir``,
    and the skipped lines with their reasons beside it.
    """
    lines = read_numbered_lines(spark, ratings)
    rated = ingest_rating_feed(lines, os.path.join(out_dir, "lines"), os.path.join(out_dir, "quarantine"))
    jobs = broadcast_if_small(read_professions(spark, professions))
    people = read_viewers(spark, viewers).join(jobs, "occupation_id", "left").select("user_id", "gender", "age", "occupation")
    full = attach_spread(attach_spread(rated, read_films(spark, films), "movie_id", "user_id"), people, "user_id", "movie_id")
    columns = ["file", "user_id", "movie_id", "rating", "ts", "title", "genres", "gender", "age", "occupation"]
    return write_table(full.select(*columns), os.path.join(out_dir, "ratings"))


def sentiment_words(
    spark: SparkSession, reviews: str, stop_terms: str, out_dir: str, label_order: Sequence[str] = ("aspect", "category"), k: int = 5
) -> DataFrame:
    """The ``k`` most frequent words of positive and of negative reviews in each category.

    ``reviews`` and ``stop_terms`` are paths of text files; ``label_order`` names the two labels before
    the sentiment as they stand in a line.  Writes the typed reviews, the dropped lines and a text for
    each sentiment to ``out_dir``.
    """
    lines = read_numbered_lines(spark, reviews)
    typed = ingest_review_feed(lines, os.path.join(out_dir, "reviews"), os.path.join(out_dir, "quarantine"), label_order)
    tokens = review_tokens(typed, read_stop_terms(spark, stop_terms)).where(F.col("sentiment").isin("positive", "negative"))
    counts = count_by(tokens, "category", "sentiment", "word", name="freq")
    best = write_table(top_k_per_group(counts, ["category", "sentiment"], "freq", ["word"], k), os.path.join(out_dir, "words"))
    for sentiment in ("positive", "negative"):
        rows = best.where(F.col("sentiment") == sentiment).select("category", "word", "freq")
        write_delimited(rows, os.path.join(out_dir, sentiment))
    return best.select("category", "sentiment", "word", "freq")
