"""How many people a movie reached in any range of days, from one small summary for each movie and day.

A summary is a mergeable sketch of the day's raters.  Merging those of a range counts each person once
however many days they rated on, so questions never go back to the ratings.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.calendar import utc_day
from ratewise.operators.relational import valid_ratings
from ratewise.plans import sql_fragments as _q

#: Base-two logarithm of a full sketch's registers: a standard error of 0.8%.  Small sketches hold their users' hashes and are exact.
REGISTERS = 14


def daily_raters(ratings: DataFrame) -> DataFrame:
    """``movie_id, day, raters``: a sketch of the distinct users with a valid rating on each UTC day."""
    timed = valid_ratings(ratings).where(F.col("ts").isNotNull())
    return timed.groupBy("movie_id", utc_day("ts").alias("day")).agg(F.hll_sketch_agg("user_id", REGISTERS).alias("raters"))


def write_daily_raters(ratings: DataFrame, path: str) -> None:
    """Store the summaries in order of days, so that a range reads only the files that hold it."""
    daily_raters(ratings).repartitionByRange("day", "movie_id").sortWithinPartitions("day").write.mode("overwrite").parquet(path)


def movie_reach(summaries: DataFrame, last_day: date, days: Sequence[int] = (7, 30, 365)) -> DataFrame:
    """``movie_id, days, n_users``: raters of each movie on ``last_day`` and the days before it, so many in all."""
    ago = F.datediff(F.lit(last_day), "day")
    recent = summaries.where(F.col("day").between(F.date_sub(F.lit(last_day), max(days) - 1), F.lit(last_day)))
    ranges = F.explode(F.filter(F.array(*map(F.lit, days)), lambda n: n > ago)).alias("days")
    merged = recent.select("movie_id", "raters", ranges).groupBy("movie_id", "days").agg(F.hll_union_agg("raters").alias("raters"))
    return merged.select("movie_id", "days", F.hll_sketch_estimate("raters").alias("n_users"))


# ---------------------------------------------------------------- SQL statements of the results
#: Exact counts, which the estimates equal up to 100 users.
MOVIE_REACH_SQL = (
    f"WITH {_q.VALID} SELECT movie_id, CAST(days AS INTEGER) AS days, count(DISTINCT user_id) AS n_users "
    f"FROM valid, (VALUES (7), (30), (365)) AS r(days) WHERE ts IS NOT NULL AND {_q.utc_day('ts')} <= DATE '2025-12-31' "
    f"AND {_q.utc_day('ts')} > DATE '2025-12-31' - CAST(days AS INTEGER) GROUP BY 1, 2"
)
