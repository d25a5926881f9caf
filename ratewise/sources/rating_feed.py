"""Parsing the raw rating feed: ``user_id,movie_id,rating[,ts[,...]]`` lines in two dialects.

One dialect separates with ``", "`` and ends lines with CRLF, the other uses a bare comma.
Fields are separated by a comma plus any following white space and trimmed of characters up to
U+0020.  Trimming the whole line and splitting on a comma with the characters up to U+0020 around
it gives the same fields in one built-in ``split`` (no per-element lambda).  A line is rejected for the first reason that applies, in this order:

``blank``           nothing but characters up to U+0020
``too_few_fields``  fewer than three fields, or an empty user or movie field
``bad_rating``      the third field is not a decimal number
``non_finite``      the third field spells NaN or an infinity

The timestamp is the fourth field when it denotes a whole number (``1700000000`` or
``1700000000.0``), otherwise null; further fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.text import strip_control, strip_trailing_cr

FIELD_SEPARATOR = r"[\x00-\x20]*,[\x00-\x20]*"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
NON_FINITE = r"^(?i)[+-]?(nan|inf|infinity)$"
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"

REJECT_REASONS = ["blank", "too_few_fields", "bad_rating", "non_finite"]


def rating_line_fields(line: Column) -> Column:
    """The trimmed fields of a feed line, as an array."""
    return F.split(strip_control(strip_trailing_cr(line)), FIELD_SEPARATOR)


def _reject_reason(body: Column, fields: Column) -> Column:
    user = F.get(fields, 0)
    movie = F.get(fields, 1)
    rating = F.get(fields, 2)
    return (
        F.when(~body.rlike(r"[^\x00-\x20]"), F.lit("blank"))
        .when((F.size(fields) < 3) | (user == "") | (movie == ""), F.lit("too_few_fields"))
        .when(rating.rlike(NON_FINITE), F.lit("non_finite"))
        .when(~rating.rlike(DECIMAL_NUMBER), F.lit("bad_rating"))
    )


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` and ``reason`` (null for a kept line) to ``(file, line_no, line)`` rows."""
    fields = rating_line_fields(F.col("line"))
    return lines.select(
        "file",
        "line_no",
        "line",
        fields.alias("fields"),
    ).withColumn("reason", _reject_reason(strip_trailing_cr(F.col("line")), F.col("fields")))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Typed ratings from kept feed lines; one row per kept line, repeats included."""
    return typed_ratings(classify_rating_lines(lines))


def typed_ratings(classified: DataFrame) -> DataFrame:
    """Typed ratings from the kept rows of ``classify_rating_lines``."""
    ts_text = F.get(F.col("fields"), 3)
    return classified.where(F.col("reason").isNull()).select(
        "file",
        "line_no",
        F.get(F.col("fields"), 0).alias("user_id"),
        F.get(F.col("fields"), 1).alias("movie_id"),
        F.get(F.col("fields"), 2).try_cast("double").alias("rating"),
        F.when(
            ts_text.rlike(WHOLE_NUMBER),
            F.regexp_extract(ts_text, r"^([+-]?[0-9]+)", 1).try_cast("bigint"),
        ).alias("ts"),
    )


def rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Feed lines that ingest skips, with the first reason that applies."""
    return classify_rating_lines(lines).where(F.col("reason").isNotNull()).select(
        "file", "line_no", "line", "reason"
    )


def reject_counts(lines: DataFrame) -> DataFrame:
    """Rejected lines per (file, reason); files without rejects give no row."""
    return (
        rejected_rating_lines(lines)
        .groupBy("file", "reason")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


# ---------------------------------------------------------------- SQL statements of the results
_FIELDS = (
    "WITH lines AS (SELECT file, line_no, regexp_replace(line, '\\r$', '') AS body FROM rating_lines), "
    "split AS (SELECT *, list_transform(regexp_split_to_array(body, ',[ \\t\\n\\x0B\\f\\r]*'), "
    "lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS fields FROM lines), "
    "classified AS (SELECT *, CASE WHEN NOT regexp_matches(body, '[^\\x00-\\x20]') THEN 'blank' "
    "WHEN len(fields) < 3 OR fields[1] = '' OR fields[2] = '' THEN 'too_few_fields' "
    "WHEN regexp_full_match(fields[3], '(?i)[+-]?(nan|inf|infinity)') THEN 'non_finite' "
    "WHEN NOT regexp_full_match(fields[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN 'bad_rating' "
    "END AS reason FROM split) "
)

INGEST_RATING_LINES_SQL = _FIELDS + (
    "SELECT file, line_no, fields[1] AS user_id, fields[2] AS movie_id, CAST(fields[3] AS DOUBLE) AS rating, "
    "CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+(\\.0*)?') "
    "THEN CAST(regexp_extract(fields[4], '^[+-]?[0-9]+') AS BIGINT) END AS ts FROM classified WHERE reason IS NULL"
)

RATING_REJECT_COUNTS_SQL = _FIELDS + (
    "SELECT file, reason, count(*) AS n_lines FROM classified WHERE reason IS NOT NULL GROUP BY file, reason"
)

APPEND_RATING_BATCH_SQL = (
    "SELECT user_id, movie_id, rating, ts, src_file FROM movie_ratings UNION ALL "
    "SELECT user_id, movie_id, rating, ts, file AS src_file FROM (" + INGEST_RATING_LINES_SQL + ")"
)
