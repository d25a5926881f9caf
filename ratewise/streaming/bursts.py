"""Noticing when a movie suddenly gets far more raters than usual, as ratings arrive.

Each micro-batch is reduced to one row for each movie, day and user, and stored in a folder of its own.  A
batch that is replayed after a stop replaces its folder, so every rating counts once.  Bursts follow from the
stored rows of all batches; a late rating changes its own day, whenever it comes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.functions.calendar import utc_day
from ratewise.operators.relational import valid_ratings
from ratewise.plans import sql_fragments as _q
from ratewise.streaming.ratings import read_stream
from ratewise.streaming.upsert import run_until_caught_up

#: Days before a day that say what is usual.
USUAL_DAYS = 28
_DAYS = "movie_id string, day int, user_id string, n bigint, total double, batch bigint"


def user_days(ratings: DataFrame) -> DataFrame:
    """``movie_id, day, user_id`` with count ``n`` and sum ``total`` of the user's ratings; days are counted from 1970."""
    timed = valid_ratings(ratings).where(F.col("ts").isNotNull())
    return timed.groupBy("movie_id", F.unix_date(utc_day("ts")).alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )


def rating_bursts(days: DataFrame, min_users: int = 3, factor: int = 5) -> DataFrame:
    """The longest runs of busy days of each movie, with count and mean of their ratings.

    A day is busy with at least ``min_users`` users and ``factor`` times the daily mean of the 28 days
    before it.  All rows of a movie's day are brought together once, which tells its users apart and counts them.
    A movie then has one row for each day, so the windows over days hold a calendar at most.
    """
    # Counts and sums run along the users of a day, so its last row has them in full.
    by_user = Window.partitionBy("movie_id", "day").orderBy("user_id")
    running = F.dense_rank().over(by_user).cast("bigint").alias("users"), F.sum("n").over(by_user).alias("n"), F.sum("total").over(by_user).alias("total")
    last = F.lead(F.lit(False), 1, True).over(by_user).alias("last")
    daily = days.select("movie_id", "day", *running, last).where("last").drop("last")
    by_day = Window.partitionBy("movie_id").orderBy("day")
    usual = F.coalesce(F.sum("users").over(by_day.rangeBetween(-USUAL_DAYS, -1)), F.lit(0))
    busy = daily.withColumn("usual", usual).where((F.col("users") >= min_users) & (F.col("users") * USUAL_DAYS >= factor * F.col("usual")))
    # Neighbouring days differ from their rank by the same number.
    runs = busy.withColumn("run", F.col("day") - F.row_number().over(by_day)).groupBy("movie_id", "run")
    return runs.agg(
        F.date_from_unix_date(F.min("day")).alias("first_day"), F.date_from_unix_date(F.max("day")).alias("last_day"),
        F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("avg_rating"),
    ).drop("run")


def rating_bursts_stream(
    spark: SparkSession, source: str, out_dir: str, min_users: int = 3, factor: int = 5, files_per_batch: int | None = None
) -> DataFrame:
    """Take in what has arrived since the last run, and return the bursts of all ratings so far."""
    batches = os.path.join(out_dir, "days")

    def store(rows: DataFrame, batch_id: int) -> None:
        user_days(rows).write.mode("overwrite").parquet(os.path.join(batches, f"batch={batch_id}"))

    writer = read_stream(spark, source, "movie_ratings", files_per_batch).writeStream.foreachBatch(store)
    run_until_caught_up(writer, os.path.join(out_dir, "_checkpoint"))
    spark.createDataFrame([], _DAYS).write.mode("ignore").parquet(batches)
    return rating_bursts(spark.read.schema(_DAYS).parquet(batches), min_users, factor)


# ---------------------------------------------------------------- SQL statements of the final results
STREAMING_RATING_BURSTS_SQL = (
    f"WITH {_q.VALID}, daily AS (SELECT movie_id, {_q.utc_day('ts')} AS day, count(DISTINCT user_id) AS users, count(*) AS n, "
    "sum(rating) AS total FROM valid WHERE ts IS NOT NULL GROUP BY 1, 2), "
    "usual AS (SELECT *, coalesce(sum(users) OVER (PARTITION BY movie_id ORDER BY day "
    "RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS before FROM daily), "
    "busy AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY movie_id ORDER BY day) AS INTEGER) AS run "
    "FROM usual WHERE users >= 3 AND users * 28 >= 5 * before) "
    "SELECT movie_id, min(day) AS first_day, max(day) AS last_day, CAST(sum(n) AS BIGINT) AS n_ratings, "
    "sum(total) / sum(n) AS avg_rating FROM busy GROUP BY movie_id, run"
)
