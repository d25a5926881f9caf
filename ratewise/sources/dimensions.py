"""Dimension builders: one row per key, the latest catalog line winning.

Catalog files repeat a key when a later line corrects an earlier one.  The latest line is the
one with the highest ``line_no``; for nullable attributes the latest *non-null* value wins, so
``max_by`` is ordered by ``line_no`` only where the attribute is present.  This is a plain hash
aggregate on the key, with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.text import strip_control


def _latest_present(attr: str, order: str = "line_no") -> Column:
    return F.max_by(F.col(attr), F.when(F.col(attr).isNotNull(), F.col(order))).alias(attr)


def latest_films(films: DataFrame) -> DataFrame:
    """``movie_id, title, genres``: title of the latest line, genres of the latest line having any."""
    return films.groupBy("movie_id").agg(
        F.max_by("title", "line_no").alias("title"),
        _latest_present("genres"),
    )


def latest_viewers(viewers: DataFrame) -> DataFrame:
    """``user_id, gender, age, occupation_id, zip_code``, each the latest non-null value."""
    return viewers.groupBy("user_id").agg(
        *[_latest_present(c) for c in ("gender", "age", "occupation_id", "zip_code")]
    )


def normalized_stopwords(stop_terms: DataFrame) -> DataFrame:
    """Lower-cased, edge-trimmed, distinct stop words; inner spaces stay, so phrases stay phrases."""
    return stop_terms.select(strip_control(F.lower("stopword")).alias("stopword")).distinct()


# ---------------------------------------------------------------- SQL statements of the results
LOAD_FILMS_SQL = (
    "SELECT movie_id, arg_max(title, line_no) AS title, "
    "arg_max(genres, line_no) FILTER (WHERE genres IS NOT NULL) AS genres FROM films GROUP BY movie_id"
)

LOAD_VIEWERS_SQL = "SELECT user_id, " + ", ".join(
    f"arg_max({c}, line_no) FILTER (WHERE {c} IS NOT NULL) AS {c}"
    for c in ("gender", "age", "occupation_id", "zip_code")
) + " FROM viewers GROUP BY user_id"

LOAD_STOP_TERMS_SQL = (
    "SELECT DISTINCT regexp_replace(lower(stopword), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS stopword "
    "FROM stop_terms"
)
