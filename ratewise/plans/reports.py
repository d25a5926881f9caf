"""Plain-text reports of rating statistics, one numbered line per row.

Means print with two decimals rounded half-up from the unrounded mean (``4.125`` prints
``4.13``), ``N/A`` for an empty cell.  Lines are ordered by ``movie_id`` (code-point order) or
by genre label, and numbered from 1 by ``number_rows``, which never sends all lines through one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.bands import COARSE_LABELS, coarse_age_band
from ratewise.functions.formatting import exact_mean_fixed2, exact_mean_fixed2_or_na, pad_right
from ratewise.operators.genres import movie_genres
from ratewise.operators.numbering import number_rows
from ratewise.operators.relational import arg_max, rating_sums, rollup_sums, valid_ratings
from ratewise.plans import sql_fragments as _q
from ratewise.plans.demographics import normalized_gender, rated_by_attribute
from ratewise.plans.ratings import attach_titles
from ratewise.sources.dimensions import latest_films

GENRE_WIDTH = 11


def _numbered(lines: DataFrame, key: str) -> DataFrame:
    return number_rows(lines, [F.col(key).asc()]).select("line_no", "line")


def movie_ratings_report(ratings: DataFrame, films: DataFrame, min_count: int = 5) -> DataFrame:
    """``<title>\\tAverageRating: <mean> (TotalRatings: <n>)`` per movie, then the best movie.

    When a movie has at least ``min_count`` ratings, an empty line and a ``[TOP RATED]`` line
    follow; the winner has the highest unrounded mean, ties to the smallest id, and movies
    missing from the catalog may win under their fallback title.
    """
    totals = rating_sums(valid_ratings(ratings), "movie_id", exact=True)
    titled = attach_titles(totals, films, keep_unknown=True).withColumn(
        "avg_rating", F.col("rating_sum") / F.col("n_ratings")
    ).withColumn("mean_text", exact_mean_fixed2("rating_micros", "n_ratings"))
    body = titled.select(
        "movie_id",
        F.concat(
            F.col("title"),
            F.lit("\tAverageRating: "),
            F.col("mean_text"),
            F.lit(" (TotalRatings: "),
            F.col("n_ratings").cast("string"),
            F.lit(")"),
        ).alias("line"),
    )
    numbered = _numbered(body, "movie_id")
    total = numbered.agg(F.count(F.lit(1)).alias("_n"))
    best = arg_max(titled.where(F.col("n_ratings") >= min_count), "avg_rating", ["movie_id"])
    top_line = F.concat(
        F.lit("[TOP RATED]\t"),
        F.col("title"),
        F.lit(" is the highest rated movie with an average rating of "),
        F.col("mean_text"),
        F.lit(f" among movies with at least {min_count} ratings."),
    )
    # At most one best row: the tail is two lines placed after the counted body.
    tail = best.crossJoin(F.broadcast(total)).select(
        F.explode(
            F.array(
                F.struct((F.col("_n") + 1).alias("line_no"), F.lit("").alias("line")),
                F.struct((F.col("_n") + 2).alias("line_no"), top_line.alias("line")),
            )
        ).alias("_l")
    ).select(F.col("_l.line_no").cast("bigint").alias("line_no"), F.col("_l.line").alias("line"))
    return numbered.unionByName(tail)


def genre_ratings_report(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """``<genre padded to 11> Avg: <mean>, Count: <n>`` per genre label, by label."""
    per_movie = rating_sums(valid_ratings(ratings), "movie_id", exact=True)
    totals = rollup_sums(per_movie.join(movie_genres(latest_films(films)), "movie_id"), "genre")
    body = totals.select(
        "genre",
        F.concat(
            pad_right("genre", GENRE_WIDTH),
            F.lit(" Avg: "),
            exact_mean_fixed2("rating_micros", "n_ratings"),
            F.lit(", Count: "),
            F.col("n_ratings").cast("string"),
        ).alias("line"),
    )
    return _numbered(body, "genre")


def _segment_text(segment_col: str, value: str) -> Column:
    hit = F.col(segment_col) == F.lit(value)
    return exact_mean_fixed2_or_na(
        F.sum(F.when(hit, F.col("rating_micros"))), F.sum(F.when(hit, F.col("n_ratings")))
    )


def gender_ratings_report(ratings: DataFrame, viewers: DataFrame, films: DataFrame) -> DataFrame:
    """``<title>\\tMale_Avg: <m>, Female_Avg: <f>`` per movie, by movie id."""
    seg = rated_by_attribute(ratings, viewers, normalized_gender(), "gender", exact=True)
    pivot = seg.groupBy("movie_id").agg(
        _segment_text("gender", "M").alias("male"), _segment_text("gender", "F").alias("female")
    )
    titled = attach_titles(pivot, films, keep_unknown=True)
    body = titled.select(
        "movie_id",
        F.concat(
            F.col("title"), F.lit("\tMale_Avg: "), F.col("male"), F.lit(", Female_Avg: "), F.col("female")
        ).alias("line"),
    )
    return _numbered(body, "movie_id")


def age_band_ratings_report(ratings: DataFrame, viewers: DataFrame, films: DataFrame) -> DataFrame:
    """``<title>\\t[0-18: <a>, 18-35: <b>, 35-50: <c>, 50+: <d>]`` per movie, by movie id."""
    seg = rated_by_attribute(ratings, viewers, coarse_age_band(F.col("age")), "band", exact=True)
    pivot = seg.groupBy("movie_id").agg(
        *[_segment_text("band", label).alias(f"b{i}") for i, label in enumerate(COARSE_LABELS)]
    )
    titled = attach_titles(pivot, films, keep_unknown=True)
    parts = [F.col("title"), F.lit("\t[")]
    for i, label in enumerate(COARSE_LABELS):
        parts += [F.lit(("" if i == 0 else ", ") + label + ": "), F.col(f"b{i}")]
    parts.append(F.lit("]"))
    return _numbered(titled.select("movie_id", F.concat(*parts).alias("line")), "movie_id")


# ---------------------------------------------------------------- SQL statements of the results

MOVIE_RATINGS_REPORT_SQL = (
    f"WITH {_q.VALID}, {_q.LATEST_TITLES}, stats AS ("
    "SELECT v.movie_id, coalesce(t.title, 'MovieID_' || v.movie_id) AS title, "
    f"avg(v.rating) AS avg_rating, count(*) AS n_ratings, {_q.MICROS_SUM} AS s "
    "FROM valid v LEFT JOIN titles t ON v.movie_id = t.movie_id GROUP BY v.movie_id, t.title), "
    "body AS (SELECT row_number() OVER (ORDER BY movie_id) AS line_no, "
    f"title || chr(9) || 'AverageRating: ' || {_q.exact_fixed2('s', 'n_ratings')} || ' (TotalRatings: ' || n_ratings || ')' AS line "
    "FROM stats), "
    "best AS (SELECT * FROM stats WHERE n_ratings >= 5 ORDER BY avg_rating DESC, movie_id LIMIT 1), "
    "n AS (SELECT count(*) AS c FROM body) "
    "SELECT line_no, line FROM body "
    "UNION ALL SELECT c + 1, '' FROM n, best "
    "UNION ALL SELECT c + 2, '[TOP RATED]' || chr(9) || title || ' is the highest rated movie with an average rating of ' "
    f"|| {_q.exact_fixed2('s', 'n_ratings')} || ' among movies with at least 5 ratings.' FROM n, best"
)

GENRE_RATINGS_REPORT_SQL = (
    f"WITH {_q.VALID}, {_q.GENRE_LABELS}, stats AS (SELECT l.genre, {_q.MICROS_SUM} AS s, count(*) AS n "
    "FROM valid v JOIN labels l ON v.movie_id = l.movie_id GROUP BY l.genre) "
    "SELECT row_number() OVER (ORDER BY genre) AS line_no, "
    "CASE WHEN length(genre) >= 11 THEN genre ELSE rpad(genre, 11, ' ') END || ' Avg: ' || "
    f"{_q.exact_fixed2('s', 'n')} || ', Count: ' || n AS line FROM stats"
)


def _segment_sql(cond: str) -> str:
    s = f"sum(CAST(round(v.rating * 1000000) AS HUGEINT)) FILTER (WHERE {cond})"
    n = f"count(*) FILTER (WHERE {cond})"
    return f"coalesce({_q.exact_fixed2(s, n)}, 'N/A')"


_GENDER = "upper(" + _q.trim_ctl("u.gender") + ")"
_COARSE = _q.COARSE_BAND.format(a="u.age")

GENDER_RATINGS_REPORT_SQL = (
    f"WITH {_q.VALID}, {_q.LATEST_TITLES}, {_q.latest_user_attr('gender')}, per_movie AS ("
    "SELECT v.movie_id, coalesce(t.title, 'MovieID_' || v.movie_id) AS title, "
    + _segment_sql(_GENDER + " = 'M'") + " AS m, " + _segment_sql(_GENDER + " = 'F'") + " AS f "
    "FROM valid v JOIN user_gender u ON v.user_id = u.user_id LEFT JOIN titles t ON v.movie_id = t.movie_id "
    "GROUP BY v.movie_id, t.title) "
    "SELECT row_number() OVER (ORDER BY movie_id) AS line_no, "
    "title || chr(9) || 'Male_Avg: ' || m || ', Female_Avg: ' || f AS line FROM per_movie"
)

AGE_BAND_RATINGS_REPORT_SQL = (
    f"WITH {_q.VALID}, {_q.LATEST_TITLES}, {_q.latest_user_attr('age')}, per_movie AS ("
    "SELECT v.movie_id, coalesce(t.title, 'MovieID_' || v.movie_id) AS title, "
    + ", ".join(_segment_sql(_COARSE + f" = '{b}'") + f" AS b{i}" for i, b in enumerate(COARSE_LABELS))
    + " FROM valid v JOIN user_age u ON v.user_id = u.user_id LEFT JOIN titles t ON v.movie_id = t.movie_id "
    "GROUP BY v.movie_id, t.title) "
    "SELECT row_number() OVER (ORDER BY movie_id) AS line_no, "
    "title || chr(9) || '[0-18: ' || b0 || ', 18-35: ' || b1 || ', 35-50: ' || b2 || ', 50+: ' || b3 || ']' AS line "
    "FROM per_movie"
)
