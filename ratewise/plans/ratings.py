"""Per-movie, per-user and per-period rating analyses over the rating history.

Valid ratings have a movie and a rating that is neither null nor NaN; there is no range check
and repeated rows all count.  Movie titles come from the latest catalog line; a movie missing
from the catalog keeps a fallback title ``MovieID_<id>`` where the analysis keeps unknown movies.
Aggregation always runs on the fact table before any dimension join, so a join sees one row
per movie rather than one per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.calendar import utc_day, utc_month_start, utc_year
from ratewise.operators.relational import arg_max, attach_spread, rating_stats, top_k, valid_ratings
from ratewise.sources.dimensions import latest_films
from ratewise.plans import sql_fragments as _q

FALLBACK_TITLE_PREFIX = "MovieID_"


def fallback_title(title_col: str = "title", id_col: str = "movie_id"):
    return F.coalesce(F.col(title_col), F.concat(F.lit(FALLBACK_TITLE_PREFIX), F.col(id_col)))


def attach_titles(stats: DataFrame, films: DataFrame, keep_unknown: bool = True) -> DataFrame:
    """Join latest catalog titles to per-movie rows.

    ``keep_unknown`` keeps movies missing from the catalog under the fallback title (left join);
    otherwise they are dropped (inner join).  Both sides are keyed by movie, so the join sees one
    row per movie on each side.
    """
    titles = latest_films(films).select("movie_id", "title")
    if keep_unknown:
        joined = stats.join(titles, "movie_id", "left")
        return joined.withColumn("title", fallback_title())
    return stats.join(titles, "movie_id", "inner")


def movie_rating_stats(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Mean and count for every rated movie; unknown movies stay under the fallback title."""
    stats = rating_stats(valid_ratings(ratings), "movie_id")
    return attach_titles(stats, films, keep_unknown=True).select(
        "movie_id", "title", "avg_rating", "n_ratings"
    )


def best_movie(
    ratings: DataFrame, films: DataFrame, min_count: int = 5, keep_unknown: bool = True
) -> DataFrame:
    """The highest mean among movies with at least ``min_count`` ratings; ties to the smallest id."""
    stats = rating_stats(valid_ratings(ratings), "movie_id").where(F.col("n_ratings") >= min_count)
    titled = attach_titles(stats, films, keep_unknown=keep_unknown)
    return arg_max(titled, "avg_rating", ["movie_id"]).select(
        "movie_id", "title", "avg_rating", "n_ratings"
    )


def top_movies(ratings: DataFrame, films: DataFrame, min_count: int = 5, k: int = 10) -> DataFrame:
    """The k best-rated catalog movies with at least ``min_count`` ratings."""
    stats = rating_stats(valid_ratings(ratings), "movie_id").where(F.col("n_ratings") >= min_count)
    titled = attach_titles(stats, films, keep_unknown=False)
    return top_k(titled, "avg_rating", ["movie_id"], k).select(
        "movie_id", "title", "avg_rating", "n_ratings"
    )


def yearly_rating_stats(ratings: DataFrame) -> DataFrame:
    """Mean and count per UTC calendar year of ``ts``, ascending; late rows count in their own year."""
    timed = valid_ratings(ratings).where(F.col("ts").isNotNull())
    return (
        rating_stats(timed.withColumn("year", utc_year("ts")), "year")
        .select(F.col("year").cast("int"), "avg_rating", "n_ratings")
        .orderBy("year")
    )


def monthly_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per UTC month: count, mean and number of distinct raters."""
    timed = valid_ratings(ratings).where(F.col("ts").isNotNull())
    return (
        timed.withColumn("month", utc_month_start("ts"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.avg("rating").alias("avg_rating"),
            F.count_distinct("user_id").alias("n_users"),
        )
        .orderBy("month")
    )


def user_rating_profiles(ratings: DataFrame) -> DataFrame:
    """Per user: count, mean, distinct movies, first and last rating time."""
    return valid_ratings(ratings).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """How many times each rating value was given to each movie (off-grid values included)."""
    return valid_ratings(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))


def distinct_rating_rows(ratings: DataFrame) -> DataFrame:
    """The rating history without exact repeats; nulls and NaNs compare equal to themselves."""
    return ratings.distinct()


def current_user_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest rating of each movie: greatest ts, then greatest rating on a tie.

    Both steps keep numbers only, so they are hash aggregates.  Few ratings share a user and a movie, so
    they are dealt by both once, and neither step moves them again.
    """
    clean = valid_ratings(ratings).where(F.col("ts").isNotNull()).select("user_id", "movie_id", "rating", "ts").repartition("user_id", "movie_id")
    best = clean.groupBy("user_id", "movie_id", "ts").agg(F.max("rating").alias("rating"))
    latest = best.groupBy("user_id", "movie_id").agg(F.max_by("rating", "ts").alias("rating"), F.max("ts").alias("ts"))
    return latest.select("user_id", "movie_id", "rating", "ts")


def unknown_reference_counts(ratings: DataFrame, films: DataFrame, viewers: DataFrame) -> DataFrame:
    """Valid ratings, and those whose movie, user or both are missing from the catalogs.

    Ratings are first counted per (movie, user) pair.  A popular movie still has a row for each of
    its raters, so both joins deal the rows of a key over several tasks.
    """
    pairs = valid_ratings(ratings).groupBy("movie_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    movies = films.select("movie_id").distinct().withColumn("_known_movie", F.lit(True))
    users = viewers.select("user_id").distinct().withColumn("_known_user", F.lit(True))
    flagged = attach_spread(attach_spread(pairs, movies, "movie_id", "user_id"), users, "user_id", "movie_id")
    unknown_movie = F.col("_known_movie").isNull()
    unknown_user = F.col("_known_user").isNull()
    n = F.col("_n")
    return flagged.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("n_ratings"),
        F.coalesce(F.sum(F.when(unknown_movie, n)), F.lit(0)).cast("bigint").alias("unknown_movie"),
        F.coalesce(F.sum(F.when(unknown_user, n)), F.lit(0)).cast("bigint").alias("unknown_user"),
        F.coalesce(F.sum(F.when(unknown_movie & unknown_user, n)), F.lit(0)).cast("bigint").alias("unknown_both"),
    )


def rater_retention(ratings: DataFrame) -> DataFrame:
    """For users by the UTC month of their first rating: how many of them rate in each later month."""
    timed = valid_ratings(ratings).where(F.col("ts").isNotNull())
    active = timed.select("user_id", utc_month_start("ts").alias("month")).distinct()
    # A user has one row per month here, so neither window grows with the number of ratings.
    cohorts = active.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    months = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = cohorts.groupBy("cohort", months.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("n_users"))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("n_users"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_users", everyone).withColumn("share", F.col("n_users") / F.col("cohort_users"))


RELEASE_YEAR = r"\(([0-9]{4})\)$"


def release_year_stats(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Mean and count by the ``(YYYY)`` release year at the end of the latest title."""
    from ratewise.functions.text import strip_control

    per_movie = valid_ratings(ratings).groupBy("movie_id").agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_ratings")
    )
    titles = latest_films(films).select(
        "movie_id", strip_control(F.col("title")).alias("_title")
    )
    years = titles.where(F.col("_title").rlike(RELEASE_YEAR)).select(
        "movie_id", F.regexp_extract("_title", RELEASE_YEAR, 1).cast("int").alias("release_year")
    )
    return (
        per_movie.join(years, "movie_id")
        .groupBy("release_year")
        .agg(
            (F.sum("rating_sum") / F.sum("n_ratings")).alias("avg_rating"),
            F.sum("n_ratings").cast("bigint").alias("n_ratings"),
            F.count(F.lit(1)).alias("n_movies"),
        )
    )


# Checks applied to each history row, in order; the first failing one is its reason.
QUARANTINE_REASONS = ["no_movie", "no_rating", "nan_rating", "off_scale", "no_ts"]
RATING_SCALE = [x / 2 for x in range(1, 11)]  # 0.5, 1.0, ..., 5.0


def quarantine_reason():
    movie, rating = F.col("movie_id"), F.col("rating")
    return (
        F.when(movie.isNull() | (movie == ""), F.lit("no_movie"))
        .when(rating.isNull(), F.lit("no_rating"))
        .when(F.isnan(rating), F.lit("nan_rating"))
        .when(~rating.isin(RATING_SCALE), F.lit("off_scale"))
        .when(F.col("ts").isNull(), F.lit("no_ts"))
    )


def with_quarantine_reason(ratings: DataFrame) -> DataFrame:
    return ratings.withColumn("reason", quarantine_reason())


def quarantined_ratings(ratings: DataFrame) -> DataFrame:
    """History rows failing validation, unchanged, with their first failing reason."""
    return with_quarantine_reason(ratings).where(F.col("reason").isNotNull())


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """History rows passing every validation check."""
    return with_quarantine_reason(ratings).where(F.col("reason").isNull()).drop("reason")


def daily_rating_counts(ratings: DataFrame) -> DataFrame:
    """Batch form of the streaming daily counts: count and mean per UTC day."""
    timed = valid_ratings(ratings).where(F.col("ts").isNotNull())
    return rating_stats(timed.withColumn("day", utc_day("ts")), "day").select(
        "day", "n_ratings", "avg_rating"
    )


# ---------------------------------------------------------------- SQL statements of the results

_MOVIE_STATS = (
    f"WITH {_q.VALID}, {_q.LATEST_TITLES}, stats AS ("
    "SELECT v.movie_id, coalesce(t.title, 'MovieID_' || v.movie_id) AS title, "
    "avg(v.rating) AS avg_rating, count(*) AS n_ratings, t.title IS NOT NULL AS known "
    "FROM valid v LEFT JOIN titles t ON v.movie_id = t.movie_id GROUP BY v.movie_id, t.title) "
)

MOVIE_RATING_STATS_SQL = _MOVIE_STATS + "SELECT movie_id, title, avg_rating, n_ratings FROM stats"

BEST_MOVIE_SQL = (
    _MOVIE_STATS + "SELECT movie_id, title, avg_rating, n_ratings FROM stats WHERE n_ratings >= 5 "
    "ORDER BY avg_rating DESC, movie_id LIMIT 1"
)

TOP_MOVIES_SQL = (
    _MOVIE_STATS + "SELECT movie_id, title, avg_rating, n_ratings FROM stats WHERE known AND n_ratings >= 5 "
    "ORDER BY avg_rating DESC, movie_id LIMIT 10"
)

YEARLY_RATING_STATS_SQL = (
    f"WITH {_q.VALID} SELECT {_q.utc_year('ts')} AS year, avg(rating) AS avg_rating, count(*) AS n_ratings "
    "FROM valid WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1"
)

MONTHLY_RATING_TREND_SQL = (
    f"WITH {_q.VALID} SELECT date_trunc('month', {_q.utc_day('ts')}) AS month, count(*) AS n_ratings, "
    "avg(rating) AS avg_rating, count(DISTINCT user_id) AS n_users FROM valid WHERE ts IS NOT NULL GROUP BY 1"
)

USER_RATING_PROFILES_SQL = (
    f"WITH {_q.VALID} SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating, "
    "count(DISTINCT movie_id) AS n_movies, min(ts) AS first_ts, max(ts) AS last_ts FROM valid GROUP BY user_id"
)

MOVIE_RATING_HISTOGRAM_SQL = (
    f"WITH {_q.VALID} SELECT movie_id, rating, count(*) AS n FROM valid GROUP BY movie_id, rating"
)

DISTINCT_RATING_ROWS_SQL = "SELECT DISTINCT user_id, movie_id, rating, ts, src_file FROM movie_ratings"

CURRENT_USER_RATINGS_SQL = (
    f"WITH {_q.VALID} SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts "
    "FROM valid WHERE ts IS NOT NULL GROUP BY user_id, movie_id"
)

UNKNOWN_REFERENCE_COUNTS_SQL = (
    f"WITH {_q.VALID}, f AS (SELECT DISTINCT movie_id FROM films), u AS (SELECT DISTINCT user_id FROM viewers), "
    "flags AS (SELECT f.movie_id IS NULL AS um, u.user_id IS NULL AS uu FROM valid v "
    "LEFT JOIN f ON v.movie_id = f.movie_id LEFT JOIN u ON v.user_id = u.user_id) "
    "SELECT count(*) AS n_ratings, count(*) FILTER (WHERE um) AS unknown_movie, "
    "count(*) FILTER (WHERE uu) AS unknown_user, count(*) FILTER (WHERE um AND uu) AS unknown_both FROM flags"
)

RATER_RETENTION_SQL = (
    f"WITH {_q.VALID}, active AS (SELECT DISTINCT user_id, date_trunc('month', {_q.utc_day('ts')}) AS month "
    "FROM valid WHERE ts IS NOT NULL), firsts AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id), "
    "sizes AS (SELECT cohort, count(*) AS cohort_users FROM firsts GROUP BY cohort) "
    "SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS n_users, "
    "cohort_users, count(*) / cohort_users AS share "
    "FROM active JOIN firsts USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_users"
)

RELEASE_YEAR_STATS_SQL = (
    f"WITH {_q.VALID}, {_q.LATEST_TITLES}, years AS (SELECT movie_id, "
    f"CAST(regexp_extract({_q.trim_ctl('title')}, '\\(([0-9]{{4}})\\)$', 1) AS INTEGER) AS release_year "
    f"FROM titles WHERE regexp_matches({_q.trim_ctl('title')}, '\\([0-9]{{4}}\\)$')) "
    "SELECT release_year, avg(rating) AS avg_rating, count(*) AS n_ratings, count(DISTINCT v.movie_id) AS n_movies "
    "FROM valid v JOIN years y ON v.movie_id = y.movie_id GROUP BY release_year"
)

QUARANTINE_BAD_RATINGS_SQL = (
    "SELECT * FROM (SELECT user_id, movie_id, rating, ts, src_file, CASE "
    "WHEN movie_id IS NULL OR movie_id = '' THEN 'no_movie' WHEN rating IS NULL THEN 'no_rating' "
    "WHEN isnan(rating) THEN 'nan_rating' "
    "WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'off_scale' "
    "WHEN ts IS NULL THEN 'no_ts' END AS reason FROM movie_ratings) WHERE reason IS NOT NULL"
)
