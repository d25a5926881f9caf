"""Streaming rating jobs: feed ingest, per-movie statistics, daily counts and trending movies.

Late rows are never dropped: there is no watermark, so a rating arriving hundreds of days late
still updates its own day or window.  The state this keeps is bounded by the calendar (one row
per day, or per day and movie), not by the number of ratings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.functions.calendar import utc_day
from ratewise.operators.relational import top_k_per_group, valid_ratings
from ratewise.plans import sql_fragments as _q
from ratewise.sources.rating_feed import parse_rating_lines, rejected_rating_lines
from ratewise.sources.schemas import SCHEMAS
from ratewise.streaming.upsert import current_rows, run_until_caught_up, version_writer


#: Days in a window of trending movies.
WINDOW_DAYS = 7
#: Rows of days and movies whose windows one task sums.
PART_DAYS = 1 << 16


def read_stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving Parquet files of ``table`` in the folder ``source``, with the declared schema.

    A run takes all files that have arrived in one batch, unless ``files_per_batch`` bounds it.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def ingest_rating_stream(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Parse arriving feed files; kept lines and rejected lines go to two exactly-once file sinks."""
    lines = read_stream(spark, source, "rating_lines")
    typed, rejected = os.path.join(out_dir, "typed"), os.path.join(out_dir, "quarantine")
    for frame, path, name in (
        (parse_rating_lines(lines), typed, "typed"),
        (rejected_rating_lines(lines), rejected, "quarantine"),
    ):
        writer = frame.writeStream.format("parquet").outputMode("append").option("path", path)
        run_until_caught_up(writer, os.path.join(out_dir, "_checkpoints", name))
    # Reading a file-sink folder goes through its commit log: only committed files are seen.
    return spark.read.schema(
        "file string, line_no bigint, user_id string, movie_id string, rating double, ts bigint"
    ).parquet(typed)


def keyed_table(frame: DataFrame, out_dir: str) -> DataFrame:
    """Bring the table that a stream of running aggregates keeps up to date, and read it."""
    versions = os.path.join(out_dir, "versions")
    writer = frame.writeStream.outputMode("complete").foreachBatch(version_writer(versions))
    run_until_caught_up(writer, os.path.join(out_dir, "_checkpoint"))
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in frame.schema)
    return current_rows(frame.sparkSession, versions, schema)


def movie_stats_stream(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Running mean and count per movie, maintained as a table keyed by movie."""
    stats = valid_ratings(read_stream(spark, source, "movie_ratings")).groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_ratings")
    )
    return keyed_table(stats, out_dir)


def daily_counts_stream(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Ratings per UTC day of event time; late rows update their own day."""
    timed = valid_ratings(read_stream(spark, source, "movie_ratings")).where(F.col("ts").isNotNull())
    daily = timed.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    return keyed_table(daily, out_dir)


def window_counts(daily: DataFrame, parts: int) -> DataFrame:
    """``window_start, movie_id, n_ratings`` of every seven-day window with a rating, from ``day, movie_id, n``.

    A window is made once, at the first day in it that has ratings, where it sums the days from there to its
    end.  So a task sorts the days and needs no table of its windows, up to seven times as many.  Each of the
    ``parts`` holds windows of one year, or of few, so that the best movies of a window lie in few parts.
    """
    first, last = F.year(F.date_sub("day", WINDOW_DAYS - 1)), F.year("day")
    years = daily.withColumn("year", F.explode(F.array_distinct(F.array(first, last)))).repartitionByRange(parts, "year", "movie_id")
    by_day = Window.partitionBy("year", "movie_id").orderBy(F.unix_date("day"))
    sums = F.array(*[F.sum("n").over(by_day.rangeBetween(0, WINDOW_DAYS - 1 - back)) for back in range(WINDOW_DAYS)])
    since_last = F.coalesce(F.date_diff("day", F.lag("day").over(by_day)), F.lit(WINDOW_DAYS))
    days = years.select("year", "day", "movie_id", F.slice(sums, F.lit(1), F.least(since_last, F.lit(WINDOW_DAYS))).alias("sums"))
    counts = days.select("year", "day", "movie_id", F.posexplode("sums").alias("back", "n_ratings"))
    starts = counts.withColumn("window_start", F.date_sub("day", F.col("back")))
    return starts.where(F.year("window_start") == F.col("year")).select("window_start", "movie_id", "n_ratings")


def trending_movies_stream(
    spark: SparkSession, source: str, out_dir: str, k: int = 10
) -> DataFrame:
    """Top k movies by rating count in every seven-day window starting at each UTC midnight.

    The stream keeps the count per (UTC day, movie), so a rating is counted once.  The windows are
    summed from the days when the table is read.  A movie's days are brought together for that, in parts
    of bounded size, so that only the best of each part are shuffled afterwards.
    """
    timed = valid_ratings(read_stream(spark, source, "movie_ratings")).where(F.col("ts").isNotNull())
    daily = keyed_table(timed.groupBy(utc_day("ts").alias("day"), "movie_id").agg(F.count(F.lit(1)).alias("n")), out_dir)
    counts = window_counts(daily, daily.count() // PART_DAYS + 1)
    return top_k_per_group(counts, "window_start", "n_ratings", ["movie_id"], k)


# ---------------------------------------------------------------- SQL statements of the final results
STREAMING_MOVIE_STATS_SQL = (
    f"WITH {_q.VALID} SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM valid GROUP BY movie_id"
)

STREAMING_DAILY_RATING_COUNTS_SQL = (
    f"WITH {_q.VALID} SELECT {_q.utc_day('ts')} AS day, count(*) AS n_ratings, avg(rating) AS avg_rating "
    "FROM valid WHERE ts IS NOT NULL GROUP BY 1"
)

STREAMING_TRENDING_MOVIES_SQL = (
    f"WITH {_q.VALID}, days AS (SELECT movie_id, {_q.utc_day('ts')} AS d FROM valid WHERE ts IS NOT NULL), "
    "windows AS (SELECT CAST(d - CAST(k AS INTEGER) AS DATE) AS window_start, movie_id FROM days CROSS JOIN range(7) AS t(k)), "
    "counts AS (SELECT window_start, movie_id, count(*) AS n_ratings, row_number() OVER ("
    "PARTITION BY window_start ORDER BY count(*) DESC, movie_id) AS rn FROM windows GROUP BY 1, 2) "
    "SELECT window_start, movie_id, n_ratings FROM counts WHERE rn <= 10"
)
