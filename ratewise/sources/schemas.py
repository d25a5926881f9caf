"""Declared schemas of every input table; tables are never read with schema inference."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L = StringType(), DoubleType(), IntegerType(), LongType()

SCHEMAS: dict[str, StructType] = {
    # Rating history: one row per rating event, dirty rows included.
    "movie_ratings": _schema(("user_id", S), ("movie_id", S), ("rating", D), ("ts", L), ("src_file", S)),
    # Raw rating feed, one row per text line.
    "rating_lines": _schema(("file", S), ("line_no", L), ("line", S)),
    # Movie catalog in file order; a repeated movie_id means a later correction.
    "films": _schema(("movie_id", S), ("title", S), ("genres", S), ("line_no", L)),
    # User catalog in file order.
    "viewers": _schema(
        ("user_id", S), ("gender", S), ("age", I), ("occupation_id", S), ("zip_code", S), ("line_no", L)
    ),
    "professions": _schema(("occupation_id", S), ("occupation", S)),
    # Labelled reviews: one row per (review, aspect, category, sentiment) label set.
    "hotel_reviews": _schema(("id", S), ("review", S), ("aspect", S), ("category", S), ("sentiment", S)),
    # Raw review feed, one row per text line.
    "review_lines": _schema(("file", S), ("line_no", L), ("line", S)),
    "stop_terms": _schema(("stopword", S)),
}

# Typed output of the rating feed parser.
PARSED_RATING = _schema(
    ("file", S), ("line_no", L), ("user_id", S), ("movie_id", S), ("rating", D), ("ts", L)
)
