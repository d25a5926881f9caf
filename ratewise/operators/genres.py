"""Genre labels of the movie catalog.

Genres are a ``|``-separated list.  Each label is trimmed of characters up to U+0020, empty
labels are dropped and case is kept, so ``drama`` and ``Drama`` are two genres and
``(no genres listed)`` is a label like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.text import strip_control


def explode_genre_labels(movies: DataFrame, genres_col: str = "genres") -> DataFrame:
    """One row per (movie row, distinct label); the other columns are carried along."""
    labels = F.array_distinct(
        F.filter(
            F.transform(F.split(F.col(genres_col), r"\|"), strip_control),
            lambda g: g != "",
        )
    )
    return movies.withColumn("genre", F.explode(labels)).drop(genres_col)


def movie_genres(latest_movies: DataFrame) -> DataFrame:
    """``movie_id, genre``: one row per movie and distinct label of its latest genre list."""
    return explode_genre_labels(latest_movies.select("movie_id", "genres"))
