"""Rating analyses by the raters' gender, age band and occupation.

The fact table is reduced to ``(movie_id, user_id)`` totals before it meets the user
dimension: a heavy rater then contributes at most one row per movie they rated, whatever the
number of their ratings, and the join on ``user_id`` stays balanced.  Per-user attributes come
from the latest non-null catalog value.  Means are computed from totals, so a pivot needs one
aggregation (conditional sums), not ``pivot()``'s two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.bands import COARSE_LABELS, coarse_age_band, fine_age_band
from ratewise.functions.text import strip_control
from ratewise.operators.genres import movie_genres
from ratewise.operators.relational import (
    rating_sums,
    rollup_sums,
    sums_to_stats,
    top_k,
    valid_ratings,
)
from ratewise.plans.ratings import attach_titles
from ratewise.sources.dimensions import latest_films, latest_viewers
from ratewise.plans import sql_fragments as _q


def movie_user_totals(ratings: DataFrame, exact: bool = False) -> DataFrame:
    """Totals per (movie, user), added up within each task before the shuffle."""
    return rating_sums(valid_ratings(ratings), "movie_id", "user_id", exact=exact)


def rated_by_attribute(
    ratings: DataFrame, viewers: DataFrame, attribute: Column, name: str, exact: bool = False
) -> DataFrame:
    """``movie_id, <name>, rating_sum, n_ratings`` for ratings whose user has the attribute.

    Users missing from the catalog, or whose latest non-null value is absent, are dropped.
    """
    users = latest_viewers(viewers).select("user_id", attribute.alias(name)).where(F.col(name).isNotNull())
    joined = movie_user_totals(ratings, exact).join(users, "user_id")
    return rollup_sums(joined, "movie_id", name)


def _segment_mean(segment_col: str, value: str) -> Column:
    hit = F.col(segment_col) == F.lit(value)
    return F.sum(F.when(hit, F.col("rating_sum"))) / F.sum(F.when(hit, F.col("n_ratings")))


def normalized_gender() -> Column:
    return F.upper(strip_control(F.col("gender")))


def movie_gender_pivot(ratings: DataFrame, viewers: DataFrame, films: DataFrame) -> DataFrame:
    """Per movie: mean rating from ``M`` and from ``F`` users (trimmed, upper-cased).

    A movie rated only by users of another gender value still gets a row, with both cells null.
    """
    seg = rated_by_attribute(ratings, viewers, normalized_gender(), "gender")
    pivot = seg.groupBy("movie_id").agg(
        _segment_mean("gender", "M").alias("male_avg"),
        _segment_mean("gender", "F").alias("female_avg"),
    )
    return attach_titles(pivot, films, keep_unknown=True).select(
        "movie_id", "title", "male_avg", "female_avg"
    )


def top_movie_gender(
    ratings: DataFrame, viewers: DataFrame, films: DataFrame, k: int = 20
) -> DataFrame:
    """The k best (movie, gender) pairs over catalog movies, gender exactly as stored."""
    seg = sums_to_stats(rated_by_attribute(ratings, viewers, F.col("gender"), "gender"), "movie_id", "gender")
    titled = attach_titles(seg, films, keep_unknown=False)
    return top_k(titled, "avg_rating", ["movie_id", "gender"], k).select(
        "movie_id", "title", "gender", "avg_rating", "n_ratings"
    )


AGE_PIVOT_COLUMNS = ["avg_0_18", "avg_18_35", "avg_35_50", "avg_50_plus"]


def movie_age_pivot(ratings: DataFrame, viewers: DataFrame, films: DataFrame) -> DataFrame:
    """Per movie: mean rating in each of the four coarse age bands (null when a band is empty)."""
    seg = rated_by_attribute(ratings, viewers, coarse_age_band(F.col("age")), "band")
    pivot = seg.groupBy("movie_id").agg(
        *[_segment_mean("band", label).alias(col) for label, col in zip(COARSE_LABELS, AGE_PIVOT_COLUMNS)]
    )
    return attach_titles(pivot, films, keep_unknown=True).select("movie_id", "title", *AGE_PIVOT_COLUMNS)


def top_movie_age(ratings: DataFrame, viewers: DataFrame, films: DataFrame, k: int = 20) -> DataFrame:
    """The k best (movie, fine age band) pairs over catalog movies."""
    seg = sums_to_stats(
        rated_by_attribute(ratings, viewers, fine_age_band(F.col("age")), "age_group"),
        "movie_id",
        "age_group",
    )
    titled = attach_titles(seg, films, keep_unknown=False)
    return top_k(titled, "avg_rating", ["movie_id", "age_group"], k).select(
        "movie_id", "title", "age_group", "avg_rating", "n_ratings"
    )


def occupation_totals(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    return rated_by_attribute(ratings, viewers, F.col("occupation_id"), "occupation_id")


def top_occupations(
    ratings: DataFrame, viewers: DataFrame, professions: DataFrame, k: int = 10
) -> DataFrame:
    """The k occupations whose members give the highest mean; ids sharing a name stay apart."""
    per_occ = sums_to_stats(rollup_sums(occupation_totals(ratings, viewers), "occupation_id"), "occupation_id")
    named = per_occ.join(professions.select("occupation_id", "occupation"), "occupation_id")
    return top_k(named, "avg_rating", ["occupation_id"], k).select(
        "occupation_id", "occupation", "avg_rating", "n_ratings"
    )


def _genre_by(seg: DataFrame, films: DataFrame, key: str) -> DataFrame:
    labels = movie_genres(latest_films(films))
    return sums_to_stats(rollup_sums(seg.join(labels, "movie_id"), "genre", key), "genre", key)


def genre_gender_stats(ratings: DataFrame, films: DataFrame, viewers: DataFrame) -> DataFrame:
    """Mean and count of (rating, label) pairs per genre for ``M`` and ``F`` raters."""
    seg = rated_by_attribute(ratings, viewers, normalized_gender(), "gender").where(
        F.col("gender").isin("M", "F")
    )
    return _genre_by(seg, films, "gender").select("genre", "gender", "avg_rating", "n_ratings")


def genre_age_band_stats(ratings: DataFrame, films: DataFrame, viewers: DataFrame) -> DataFrame:
    """Mean and count of (rating, label) pairs per genre and fine age band."""
    seg = rated_by_attribute(ratings, viewers, fine_age_band(F.col("age")), "age_group")
    return _genre_by(seg, films, "age_group").select("genre", "age_group", "avg_rating", "n_ratings")


def occupation_genre_stats(
    ratings: DataFrame, films: DataFrame, viewers: DataFrame, professions: DataFrame
) -> DataFrame:
    """Mean and count of (rating, label) pairs per occupation and genre."""
    stats = _genre_by(occupation_totals(ratings, viewers), films, "occupation_id")
    named = stats.join(professions.select("occupation_id", "occupation"), "occupation_id")
    return named.select("occupation_id", "occupation", "genre", "avg_rating", "n_ratings")


def viewer_age_bands(viewers: DataFrame) -> DataFrame:
    """Each user's latest non-null age with its coarse and fine band (null when no age)."""
    users = latest_viewers(viewers)
    return users.select(
        "user_id",
        "age",
        coarse_age_band(F.col("age")).alias("band_coarse"),
        fine_age_band(F.col("age")).alias("band_fine"),
    )


# ---------------------------------------------------------------- SQL statements of the results

_GENDER = "upper(" + _q.trim_ctl("u.gender") + ")"

MOVIE_GENDER_PIVOT_SQL = (
    f"WITH {_q.VALID}, {_q.LATEST_TITLES}, {_q.latest_user_attr('gender')} "
    "SELECT v.movie_id, coalesce(t.title, 'MovieID_' || v.movie_id) AS title, "
    f"avg(v.rating) FILTER (WHERE {_GENDER} = 'M') AS male_avg, "
    f"avg(v.rating) FILTER (WHERE {_GENDER} = 'F') AS female_avg "
    "FROM valid v JOIN user_gender u ON v.user_id = u.user_id LEFT JOIN titles t ON v.movie_id = t.movie_id "
    "GROUP BY v.movie_id, t.title"
)

TOP_MOVIE_GENDER_SQL = (
    f"WITH {_q.VALID}, {_q.LATEST_TITLES}, {_q.latest_user_attr('gender')} "
    "SELECT v.movie_id, t.title, u.gender, avg(v.rating) AS avg_rating, count(*) AS n_ratings "
    "FROM valid v JOIN user_gender u ON v.user_id = u.user_id JOIN titles t ON v.movie_id = t.movie_id "
    "GROUP BY v.movie_id, t.title, u.gender ORDER BY avg_rating DESC, v.movie_id, u.gender LIMIT 20"
)

_COARSE = _q.COARSE_BAND.format(a="u.age")
_FINE = _q.FINE_BAND.format(a="u.age")

MOVIE_AGE_PIVOT_SQL = (
    f"WITH {_q.VALID}, {_q.LATEST_TITLES}, {_q.latest_user_attr('age')} "
    "SELECT v.movie_id, coalesce(t.title, 'MovieID_' || v.movie_id) AS title, "
    f"avg(v.rating) FILTER (WHERE {_COARSE} = '0-18') AS avg_0_18, "
    f"avg(v.rating) FILTER (WHERE {_COARSE} = '18-35') AS avg_18_35, "
    f"avg(v.rating) FILTER (WHERE {_COARSE} = '35-50') AS avg_35_50, "
    f"avg(v.rating) FILTER (WHERE {_COARSE} = '50+') AS avg_50_plus "
    "FROM valid v JOIN user_age u ON v.user_id = u.user_id LEFT JOIN titles t ON v.movie_id = t.movie_id "
    "GROUP BY v.movie_id, t.title"
)

TOP_MOVIE_AGE_SQL = (
    f"WITH {_q.VALID}, {_q.LATEST_TITLES}, {_q.latest_user_attr('age')} "
    f"SELECT v.movie_id, t.title, {_FINE} AS age_group, avg(v.rating) AS avg_rating, count(*) AS n_ratings "
    "FROM valid v JOIN user_age u ON v.user_id = u.user_id JOIN titles t ON v.movie_id = t.movie_id "
    "GROUP BY 1, 2, 3 ORDER BY avg_rating DESC, movie_id, age_group LIMIT 20"
)

TOP_OCCUPATIONS_SQL = (
    f"WITH {_q.VALID}, {_q.latest_user_attr('occupation_id')} "
    "SELECT p.occupation_id, p.occupation, avg(v.rating) AS avg_rating, count(*) AS n_ratings "
    "FROM valid v JOIN user_occupation_id u ON v.user_id = u.user_id "
    "JOIN professions p ON u.occupation_id = p.occupation_id "
    "GROUP BY 1, 2 ORDER BY avg_rating DESC, p.occupation_id LIMIT 10"
)

GENRE_GENDER_STATS_SQL = (
    f"WITH {_q.VALID}, {_q.GENRE_LABELS}, {_q.latest_user_attr('gender')} "
    f"SELECT l.genre, {_GENDER} AS gender, avg(v.rating) AS avg_rating, count(*) AS n_ratings "
    "FROM valid v JOIN labels l ON v.movie_id = l.movie_id JOIN user_gender u ON v.user_id = u.user_id "
    f"WHERE {_GENDER} IN ('M', 'F') GROUP BY 1, 2"
)

GENRE_AGE_BAND_STATS_SQL = (
    f"WITH {_q.VALID}, {_q.GENRE_LABELS}, {_q.latest_user_attr('age')} "
    f"SELECT l.genre, {_FINE} AS age_group, avg(v.rating) AS avg_rating, count(*) AS n_ratings "
    "FROM valid v JOIN labels l ON v.movie_id = l.movie_id JOIN user_age u ON v.user_id = u.user_id GROUP BY 1, 2"
)

OCCUPATION_GENRE_STATS_SQL = (
    f"WITH {_q.VALID}, {_q.GENRE_LABELS}, {_q.latest_user_attr('occupation_id')} "
    "SELECT p.occupation_id, p.occupation, l.genre, avg(v.rating) AS avg_rating, count(*) AS n_ratings "
    "FROM valid v JOIN labels l ON v.movie_id = l.movie_id JOIN user_occupation_id u ON v.user_id = u.user_id "
    "JOIN professions p ON u.occupation_id = p.occupation_id GROUP BY 1, 2, 3"
)

VIEWER_AGE_BANDS_SQL = (
    "WITH users AS (SELECT DISTINCT user_id FROM viewers), "
    f"{_q.latest_user_attr('age')} "
    "SELECT users.user_id, u.age, "
    f"CASE WHEN u.age IS NULL THEN NULL ELSE {_COARSE} END AS band_coarse, "
    f"CASE WHEN u.age IS NULL THEN NULL ELSE {_FINE} END AS band_fine "
    "FROM users LEFT JOIN user_age u ON users.user_id = u.user_id"
)
