"""Ingest jobs: parse feeds, quarantine what fails, and append batches without loss or repeats.

A full ingest replaces its tables as a whole, so rows of withdrawn files go.  An append adds the feed
lines, known by file and line number, that the stored table lacks: a file may arrive in several batches,
and a batch may be run again after a stop.  Spark commits a write only when the whole job succeeds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.relational import rating_sums, valid_ratings
from ratewise.plans.ratings import attach_titles, current_user_ratings
from ratewise.sinks.buckets import BUCKET, read_buckets, update_buckets
from ratewise.plans import sql_fragments as _q
from ratewise.sources.rating_feed import (
    INGEST_RATING_LINES_SQL, classify_rating_lines, parse_rating_lines, rejected_rating_lines, typed_ratings,
)
from ratewise.sources.review_feed import LABEL_ORDER, parse_review_lines, rejected_review_lines

HISTORY_COLUMNS = ["user_id", "movie_id", "rating", "ts", "src_file"]
REVIEW_COLUMNS = ["id", "review", "aspect", "category", "sentiment"]


def _append_new_lines(parsed: DataFrame, path: str) -> DataFrame:
    """Add the rows of ``parsed`` whose feed line is not stored yet, and return the whole table."""
    reader = parsed.sparkSession.read.schema(parsed.schema)
    parsed.limit(0).write.mode("ignore").parquet(path)
    known = reader.parquet(path).select("src_file", "line_no")
    fresh = parsed.dropDuplicates(["src_file", "line_no"]).join(known, ["src_file", "line_no"], "left_anti")
    fresh.select(*parsed.columns).write.mode("append").parquet(path)
    return reader.parquet(path)


def ingest_rating_feed(lines: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Write typed ratings and the rejected lines (with reasons); return the typed table.

    The lines are classified once and kept (memory, spilling to disk) for the two writes; a lost
    cached block is recomputed from the feed.
    """
    classified = classify_rating_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    typed = write_table(typed_ratings(classified), table_dir)
    rejects = classified.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
    write_table(rejects, quarantine_dir)
    classified.unpersist()
    return typed.select("file", "line_no", "user_id", "movie_id", "rating", "ts")


def append_rating_batch(history: DataFrame, lines: DataFrame, feed_dir: str) -> DataFrame:
    """The rating table: the stored history plus each kept feed line exactly once.

    The feed's kept lines are added to ``feed_dir``; the history is read as
    stored, dirty rows and repeats included.
    """
    parsed = parse_rating_lines(lines).withColumn("src_file", F.col("file")).drop("file")
    loaded = _append_new_lines(parsed, feed_dir).select(*HISTORY_COLUMNS)
    return history.select(*HISTORY_COLUMNS).unionByName(loaded)


def ingest_review_feed(
    lines: DataFrame, table_dir: str, quarantine_dir: str, label_order: Sequence[str] = LABEL_ORDER
) -> DataFrame:
    """Write parsed review rows and the dropped lines; return the parsed table."""
    typed = write_table(parse_review_lines(lines, label_order), table_dir)
    write_table(rejected_review_lines(lines), quarantine_dir)
    return typed.select("file", "line_no", *REVIEW_COLUMNS)


def append_review_batch(reviews: DataFrame, lines: DataFrame, feed_dir: str) -> DataFrame:
    """The review table: stored reviews plus each kept feed line exactly once."""
    parsed = parse_review_lines(lines).withColumn("src_file", F.col("file")).drop("file")
    loaded = _append_new_lines(parsed, feed_dir).select(*REVIEW_COLUMNS)
    return reviews.select(*REVIEW_COLUMNS).unionByName(loaded)


def write_quarantine(ratings: DataFrame, clean_dir: str, quarantine_dir: str) -> DataFrame:
    """Split the history into clean rows and failing rows with reasons; return the failing rows."""
    from ratewise.plans.ratings import clean_ratings, quarantined_ratings

    clean_ratings(ratings).write.mode("overwrite").parquet(clean_dir)
    quarantined_ratings(ratings).write.mode("overwrite").parquet(quarantine_dir)
    return ratings.sparkSession.read.parquet(quarantine_dir)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a result table and return it as read back from storage."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Buckets of users in the table of current ratings, and of movies in that of their statistics.
N_BUCKETS = 16


def update_current_ratings(batch: DataFrame, table_dir: str, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Bring the table of each user's latest rating of each movie up to date with a batch, and return it.

    Only the buckets of the batch's users are read and written again.  A batch may come twice or late: the
    latest rating wins whatever the order.
    """
    latest = current_user_ratings(batch)
    update_buckets(latest, table_dir, "user_id", current_user_ratings, n_buckets)
    return read_buckets(batch.sparkSession, table_dir, latest.schema).drop(BUCKET)


def refresh_movie_stats(
    history: DataFrame, lines: DataFrame, films: DataFrame, table_dir: str, feed_dir: str, quarantine_dir: str, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Add a rating feed to the stored statistics of movies, and say how each movie in the feed moved.

    The table keeps the history's and the feed's totals apart.  Which lines are counted is recorded in
    ``feed_dir``, and the feed's totals are taken from there, so a line counts once however often the job
    runs or stops.  Only buckets with a movie whose totals changed are written again.
    """
    write_table(rejected_rating_lines(lines), quarantine_dir)
    parsed = parse_rating_lines(lines).withColumn("src_file", F.col("file")).drop("file")
    counted = _append_new_lines(parsed, feed_dir)
    parts = [
        rating_sums(rows, "movie_id").select("movie_id", F.lit(part).alias("part"), "rating_sum", "n_ratings")
        for part, rows in (("history", valid_ratings(history)), ("feed", counted))
    ]
    totals = parts[0].unionByName(parts[1])
    stored = read_buckets(history.sparkSession, table_dir, totals.schema)
    known = stored.select("movie_id", "part", "n_ratings")
    changed = totals.join(known, ["movie_id", "part", "n_ratings"], "left_anti")
    latest = F.max_by(F.struct("rating_sum", "n_ratings"), "n_ratings").alias("t")
    update_buckets(
        changed.select(*totals.columns), table_dir, "movie_id",
        lambda rows: rows.groupBy("movie_id", "part").agg(latest).select("movie_id", "part", "t.*"), n_buckets,
    )
    stats = read_buckets(history.sparkSession, table_dir, totals.schema)
    of = {part: F.when(F.col("part") == part, F.col("n_ratings")) for part in ("history", "feed")}
    moved = stats.groupBy("movie_id").agg(
        F.coalesce(F.max(of["history"]), F.lit(0)).cast("bigint").alias("n_before"),
        F.max(F.when(F.col("part") == "history", F.col("rating_sum") / F.col("n_ratings"))).alias("avg_before"),
        F.sum("n_ratings").alias("n_after"), (F.sum("rating_sum") / F.sum("n_ratings")).alias("avg_after"), F.max(of["feed"]).alias("_feed"),
    ).where("_feed is not null")
    return attach_titles(moved, films).select("movie_id", "title", "n_before", "avg_before", "n_after", "avg_after")


# ---------------------------------------------------------------- SQL statements of the results
REFRESH_MOVIE_STATS_SQL = (
    f"WITH {_q.VALID}, {_q.LATEST_TITLES}, feed AS ({INGEST_RATING_LINES_SQL}), "
    "old AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM valid GROUP BY 1), "
    "new AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM feed GROUP BY 1) "
    "SELECT new.movie_id, coalesce(title, 'MovieID_' || new.movie_id) AS title, coalesce(old.n, 0) AS n_before, "
    "old.total / old.n AS avg_before, coalesce(old.n, 0) + new.n AS n_after, "
    "(coalesce(old.total, 0) + new.total) / (coalesce(old.n, 0) + new.n) AS avg_after "
    "FROM new LEFT JOIN old ON new.movie_id = old.movie_id LEFT JOIN titles ON new.movie_id = titles.movie_id"
)
