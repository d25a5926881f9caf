"""Streaming review jobs: running word counts and category-sentiment counts.

The stop-word list is a static table joined to the stream (a stream-static anti join with the
broadcast list), so each micro-batch filters its tokens without any shuffle of the stop words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.text import lower_label
from ratewise.operators.relational import broadcast_if_small
from ratewise.plans import sql_fragments as _q
from ratewise.plans.reviews import raw_tokens, review_records
from ratewise.sources.dimensions import normalized_stopwords
from ratewise.streaming.ratings import keyed_table, read_stream


def word_counts_stream(
    spark: SparkSession, source: str, stop_terms: DataFrame, out_dir: str
) -> DataFrame:
    """Running count of every non-stop-word token."""
    stops = broadcast_if_small(normalized_stopwords(stop_terms).withColumnRenamed("stopword", "word"))
    tokens = raw_tokens(read_stream(spark, source, "hotel_reviews")).join(stops, "word", "left_anti")
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("freq"))
    return keyed_table(counts, out_dir)


def category_sentiment_stream(
    spark: SparkSession, source: str, out_dir: str
) -> DataFrame:
    """Running count of review records per (category, lower-cased sentiment)."""
    records = review_records(read_stream(spark, source, "hotel_reviews"))
    counts = records.groupBy("category", lower_label(F.col("sentiment")).alias("sentiment")).agg(
        F.count(F.lit(1)).alias("n_records")
    )
    return keyed_table(counts, out_dir)


# ---------------------------------------------------------------- SQL statements of the final results
STREAMING_WORD_COUNTS_SQL = f"WITH {_q.TOKENS} SELECT word, count(*) AS freq FROM tokens GROUP BY word"

STREAMING_CATEGORY_SENTIMENT_COUNTS_SQL = (
    f"WITH {_q.RECORDS} SELECT category, lower(sentiment) AS sentiment, count(*) AS n_records FROM records GROUP BY 1, 2"
)
