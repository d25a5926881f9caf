"""What the rating history says about a moment: means known just before a rating, and steady periods."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.calendar import utc_month_start
from ratewise.operators.running import totals_before
from ratewise.plans import sql_fragments as _q
from ratewise.plans.ratings import RATING_SCALE


def _timed(ratings: DataFrame) -> DataFrame:
    """Ratings on the half-star scale with a movie and a time, and ``halves``, the rating as a whole number."""
    valid = ratings.where(F.col("movie_id").isNotNull() & F.col("ts").isNotNull() & F.col("rating").isin(RATING_SCALE))
    return valid.select("user_id", "movie_id", "rating", "ts", (F.col("rating") * 2).cast("bigint").alias("halves"))


def ratings_with_prior_means(ratings: DataFrame) -> DataFrame:
    """Every valid rating with the count and mean of its movie's and its user's ratings of earlier seconds.

    Sums are of whole numbers, so they don't depend on the order of adding.
    """
    found = _timed(ratings).drop("rating").withColumn("n", F.lit(1))
    rows = totals_before(found, "movie_id", "ts", "n", "halves", prefix="movie_")
    rows = totals_before(rows, "user_id", "ts", "n", "halves", prefix="user_", summed=found)
    means = [F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_halves") / F.col(f"{name}_n") / 2).alias(f"{name}_avg") for name in ("movie", "user")]
    return rows.select("user_id", "movie_id", (F.col("halves") / 2).alias("rating"), "ts", "movie_n", means[0], "user_n", means[1])


_PERIODS = "array<struct<first int, last int, n bigint, halves bigint>>"
_PERIODS_TYPE = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("n", pa.int64()), ("halves", pa.int64())]))


def steady_periods(n: np.ndarray, halves: np.ndarray, squares: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """Cut a series of months into periods at the least squared error plus ``penalty`` for each.

    The months' ratings are given by count, sum and sum of squares in half stars.  Returns the first and
    last place of each period.  Among equal ways the one with fewer periods wins, then the one that cuts
    earlier.
    """
    # Around a whole number near the mean, sums stay small and exact.
    middle = round(int(halves.sum()) / int(n.sum()))
    squares = squares - 2 * middle * halves + middle * middle * n
    count, total, square = (np.concatenate(([0], np.cumsum(x))) for x in (n, halves - middle * n, squares))
    months = len(n)
    least, periods, end = np.zeros(months + 1), np.zeros(months + 1, np.int64), np.zeros(months, np.int64)
    for first in range(months - 1, -1, -1):
        sums = total[first + 1 :] - total[first]
        errors = (square[first + 1 :] - square[first]) - sums / (count[first + 1 :] - count[first]) * sums
        costs = errors / 4 + penalty + least[first + 1 :]
        equal = np.flatnonzero(costs <= costs.min() * (1 + 1e-12) + 1e-9)
        best = equal[np.argmin(periods[first + 1 + equal])]
        least[first], periods[first], end[first] = costs[best], periods[first + 1 + best] + 1, first + best
    found, first = [], 0
    while first < months:
        found.append((first, int(end[first])))
        first = found[-1][1] + 1
    return found


def rating_level_periods(ratings: DataFrame, penalty: float = 8.0) -> DataFrame:
    """Each movie's periods of steady mean rating: first and last month with a rating, count and mean.

    Ratings are summed for each month first, so a movie's series has no more rows than the calendar has months.
    """
    by_month = _timed(ratings).groupBy("movie_id", F.unix_date(utc_month_start("ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("halves").alias("halves"), F.sum(F.col("halves") * F.col("halves")).alias("squares")
    )
    series = by_month.groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("month", "n", "halves", "squares"))).alias("series"))

    @F.arrow_udf(_PERIODS)
    def cut(lists: pa.Array) -> pa.Array:
        found = []
        for months in lists:
            month, *sums = (months.values.field(i).to_numpy() for i in range(4))
            found.append([
                {"first": month[a], "last": month[b], "n": sums[0][a : b + 1].sum(), "halves": sums[1][a : b + 1].sum()}
                for a, b in steady_periods(*sums, penalty)
            ])
        return pa.array(found, _PERIODS_TYPE)

    periods = series.select("movie_id", F.explode(cut("series")).alias("p"))
    return periods.select(
        "movie_id", F.date_from_unix_date("p.first").alias("first_month"), F.date_from_unix_date("p.last").alias("last_month"),
        F.col("p.n").alias("n_ratings"), (F.col("p.halves") / F.col("p.n") / 2).alias("avg_rating"),
    )


# ---------------------------------------------------------------- SQL statements of the results
def _before(key: str, name: str) -> str:
    window = f"(PARTITION BY {key} ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return f"count(*) OVER {window} AS {name}_n, avg(rating) OVER {window} AS {name}_avg"


RATINGS_WITH_PRIOR_MEANS_SQL = (
    f"SELECT user_id, movie_id, rating, ts, {_before('movie_id', 'movie')}, {_before('user_id', 'user')} FROM movie_ratings "
    "WHERE movie_id IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)"
)
