"""Genre analyses: every rating counts once for each genre label of its movie.

Genre means are weighted by rating (a mean over (rating, label) pairs), not means of movie
means.  Ratings are first reduced to per-movie totals, then joined to the movie's labels and
re-aggregated, so the explode works on one row per movie instead of one per rating and the hot
movie costs a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.calendar import utc_year
from ratewise.operators.genres import movie_genres
from ratewise.operators.relational import (
    rating_sums,
    rollup_sums,
    sums_to_stats,
    top_k,
    top_k_per_group,
    valid_ratings,
)
from ratewise.sources.dimensions import latest_films
from ratewise.plans import sql_fragments as _q


def genre_pairs_totals(ratings: DataFrame, films: DataFrame, *extra_keys: str) -> DataFrame:
    """Totals per (genre, *extra_keys) over (rating, label) pairs.

    ``extra_keys`` are rating columns (for example a year) kept at the per-movie grain.
    """
    per_movie = rating_sums(valid_ratings(ratings), "movie_id", *extra_keys)
    labels = movie_genres(latest_films(films))
    return rollup_sums(per_movie.join(labels, "movie_id"), "genre", *extra_keys)


def genre_rating_stats(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Mean and count per genre label, ordered by genre."""
    return sums_to_stats(genre_pairs_totals(ratings, films), "genre").orderBy("genre")


def top_genres(ratings: DataFrame, films: DataFrame, k: int = 10) -> DataFrame:
    """The k genres with the highest mean, no minimum count."""
    return top_k(sums_to_stats(genre_pairs_totals(ratings, films), "genre"), "avg_rating", ["genre"], k)


def rating_share_by_genre(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Each genre's pairs and share of all (rating, label) pairs.

    The grand total is a one-row aggregate joined back as a scalar (broadcast by construction).
    """
    per_genre = genre_pairs_totals(ratings, films).select("genre", F.col("n_ratings").cast("bigint"))
    total = per_genre.agg(F.sum("n_ratings").alias("_total"))
    return per_genre.crossJoin(F.broadcast(total)).select(
        "genre", "n_ratings", (F.col("n_ratings") / F.col("_total")).alias("share")
    )


def genre_yearly_trend(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Mean and count per (genre, UTC year of the rating)."""
    timed = valid_ratings(ratings).where(F.col("ts").isNotNull()).withColumn("year", utc_year("ts"))
    totals = genre_pairs_totals(timed, films, "year")
    return sums_to_stats(totals, "genre", "year").select(
        "genre", F.col("year").cast("int"), "avg_rating", "n_ratings"
    )


def top_movies_per_genre(
    ratings: DataFrame, films: DataFrame, min_count: int = 5, k: int = 5
) -> DataFrame:
    """The k best catalog movies (at least ``min_count`` ratings) within each genre label."""
    movies = latest_films(films)
    per_movie = sums_to_stats(rating_sums(valid_ratings(ratings), "movie_id"), "movie_id").where(
        F.col("n_ratings") >= min_count
    )
    labelled = per_movie.join(movies.select("movie_id", "title"), "movie_id").join(
        movie_genres(movies), "movie_id"
    )
    return top_k_per_group(labelled, "genre", "avg_rating", ["movie_id"], k).select(
        "genre", "movie_id", "title", "avg_rating", "n_ratings"
    )


def movie_genre_pairs(films: DataFrame) -> DataFrame:
    """One row per catalog movie and distinct genre label."""
    return movie_genres(latest_films(films))


def approx_rating_quantiles(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Median and 90th percentile of the (rating, label) pairs of each genre.

    Ratings take few distinct values, so the pairs are counted per (genre, rating value) –
    per movie first, then per genre – and the quantile is read off the cumulative counts.  The
    result is exact (the nearest-rank value at ``ceil(q * n)``), which is within any tolerance
    asked of an approximate quantile, and it never materialises one row per pair.
    """
    per_value = valid_ratings(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("_n"))
    labelled = per_value.join(movie_genres(latest_films(films)), "movie_id")
    per_genre_value = labelled.groupBy("genre", "rating").agg(F.sum("_n").alias("_n"))
    # Cumulative counts per genre over distinct rating values: a handful of values per genre.
    w = Window.partitionBy("genre").orderBy("rating")
    cum = per_genre_value.select(
        "genre",
        "rating",
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_n").over(Window.partitionBy("genre")).alias("n_ratings"),
    )
    p50_rank = F.ceil(F.col("n_ratings") * F.lit(0.5))
    p90_rank = F.ceil(F.col("n_ratings") * F.lit(0.9))
    return cum.groupBy("genre").agg(
        F.min(F.when(F.col("_cum") >= p50_rank, F.col("rating"))).alias("p50"),
        F.min(F.when(F.col("_cum") >= p90_rank, F.col("rating"))).alias("p90"),
        F.first("n_ratings").cast("bigint").alias("n_ratings"),
    )


# ---------------------------------------------------------------- SQL statements of the results

_PAIRS = f"WITH {_q.VALID}, {_q.GENRE_LABELS}, pairs AS (SELECT v.*, l.genre FROM valid v JOIN labels l ON v.movie_id = l.movie_id)"

GENRE_RATING_STATS_SQL = _PAIRS + " SELECT genre, avg(rating) AS avg_rating, count(*) AS n_ratings FROM pairs GROUP BY genre"

TOP_GENRES_SQL = (
    _PAIRS + " SELECT genre, avg(rating) AS avg_rating, count(*) AS n_ratings FROM pairs GROUP BY genre "
    "ORDER BY avg_rating DESC, genre LIMIT 10"
)

RATING_SHARE_BY_GENRE_SQL = (
    _PAIRS + " SELECT genre, count(*) AS n_ratings, count(*) / sum(count(*)) OVER () AS share FROM pairs GROUP BY genre"
)

GENRE_YEARLY_TREND_SQL = (
    _PAIRS + f" SELECT genre, {_q.utc_year('ts')} AS year, avg(rating) AS avg_rating, count(*) AS n_ratings "
    "FROM pairs WHERE ts IS NOT NULL GROUP BY 1, 2"
)

MOVIE_GENRE_PAIRS_SQL = f"WITH {_q.GENRE_LABELS} SELECT movie_id, genre FROM labels"

TOP_MOVIES_PER_GENRE_SQL = (
    f"WITH {_q.VALID}, {_q.LATEST_TITLES}, {_q.GENRE_LABELS}, stats AS ("
    "SELECT v.movie_id, t.title, avg(v.rating) AS avg_rating, count(*) AS n_ratings "
    "FROM valid v JOIN titles t ON v.movie_id = t.movie_id GROUP BY v.movie_id, t.title HAVING count(*) >= 5), "
    "ranked AS (SELECT l.genre, s.*, row_number() OVER (PARTITION BY l.genre ORDER BY s.avg_rating DESC, s.movie_id) AS rn "
    "FROM stats s JOIN labels l ON s.movie_id = l.movie_id) "
    "SELECT genre, movie_id, title, avg_rating, n_ratings FROM ranked WHERE rn <= 5"
)

APPROX_RATING_QUANTILES_SQL = (
    _PAIRS + ", per_value AS (SELECT genre, rating, count(*) AS c FROM pairs GROUP BY genre, rating), "
    "cum AS (SELECT genre, rating, sum(c) OVER (PARTITION BY genre ORDER BY rating ROWS UNBOUNDED PRECEDING) AS cc, "
    "sum(c) OVER (PARTITION BY genre) AS n FROM per_value) "
    "SELECT genre, min(rating) FILTER (WHERE cc >= ceil(0.5 * n)) AS p50, "
    "min(rating) FILTER (WHERE cc >= ceil(0.9 * n)) AS p90, CAST(max(n) AS BIGINT) AS n_ratings FROM cum GROUP BY genre"
)
