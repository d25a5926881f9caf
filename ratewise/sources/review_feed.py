"""Parsing the raw review feed: ``id;review;aspect;category;sentiment`` lines.

The review text may itself hold semicolons, so a line is matched as a whole: ASCII digits, a
semicolon, any text, then three non-empty fields free of semicolons up to the end.  Lines that
do not fit (the header, blanks, an empty label, a non-digit id, a trailing semicolon) are dropped.
Nothing is trimmed or case-folded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.text import strip_trailing_cr

# (?s) lets the text span any character, including rare line separators inside a review.
REVIEW_RECORD = r"(?s)^([0-9]+);(.*);([^;]+);([^;]+);([^;]+)$"
LABEL_ORDER = ("aspect", "category")
REVIEW_FIELDS = ["id", "review", *LABEL_ORDER, "sentiment"]


def parse_review_lines(lines: DataFrame, label_order: Sequence[str] = LABEL_ORDER) -> DataFrame:
    """Labelled review rows from ``(file, line_no, line)``; one row per kept line.

    ``label_order`` names the two labels before the sentiment as they stand in a line.
    """
    fields = ["id", "review", *label_order, "sentiment"]
    body = strip_trailing_cr(F.col("line"))
    staged = lines.select("file", "line_no", body.alias("body"))
    return staged.where(F.col("body").rlike(REVIEW_RECORD)).select(
        "file",
        "line_no",
        *[F.regexp_extract("body", REVIEW_RECORD, i + 1).alias(name) for i, name in enumerate(fields)],
    )


def rejected_review_lines(lines: DataFrame) -> DataFrame:
    """Feed lines that do not fit the record pattern, kept for inspection."""
    body = strip_trailing_cr(F.col("line"))
    return lines.where(~body.rlike(REVIEW_RECORD)).select("file", "line_no", "line")


# ---------------------------------------------------------------- SQL statements of the results
_RECORD_SQL = "'(?s)^([0-9]+);(.*);([^;]+);([^;]+);([^;]+)$'"

INGEST_REVIEW_LINES_SQL = (
    "WITH lines AS (SELECT file, line_no, regexp_replace(line, '\\r$', '') AS body FROM review_lines) "
    "SELECT file, line_no, "
    + ", ".join(f"regexp_extract(body, {_RECORD_SQL}, {i + 1}) AS {n}" for i, n in enumerate(REVIEW_FIELDS))
    + f" FROM lines WHERE regexp_matches(body, {_RECORD_SQL})"
)

APPEND_REVIEW_BATCH_SQL = (
    "SELECT id, review, aspect, category, sentiment FROM hotel_reviews UNION ALL "
    "SELECT id, review, aspect, category, sentiment FROM (" + INGEST_REVIEW_LINES_SQL + ")"
)
