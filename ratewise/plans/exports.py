"""Text exports of the review analyses, as semicolon-separated part files with no header.

Each export stores its rows once as a typed table beside the text, and both the text and the returned
lines come from there: a field with a line break or a separator stays one row for the caller.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.numbering import number_rows
from ratewise.plans.ingest import write_table
from ratewise.plans.reviews import (
    aspect_counts,
    category_counts,
    group_keywords,
    most_negative,
    most_positive,
    top_negative_words,
    top_positive_words,
    top_words,
)
from ratewise.sinks.text import delimited_line, write_delimited


def _export(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write ``rows`` as text to ``out_dir`` and return the typed table that the text was made from."""
    typed = write_table(rows, f"{out_dir}_rows")
    write_delimited(typed, out_dir)
    return typed


def _lines(typed: DataFrame) -> DataFrame:
    return typed.select(delimited_line(typed).alias("line"))


def review_token_export(tokens: DataFrame, out_dir: str) -> DataFrame:
    """Every token row as ``id;word;aspect;category;sentiment``; returns the written lines."""
    return _lines(_export(tokens.select("id", "word", "aspect", "category", "sentiment"), out_dir))


def _ranked_output(name: str, df: DataFrame, key: str, count: str) -> DataFrame:
    ordered = number_rows(df, [F.col(count).desc(), F.col(key).asc()], name="rank")
    return ordered.select(
        F.lit(name).alias("output"), "rank", delimited_line(ordered, ";", [key, count]).alias("line")
    )


def review_count_export(tokens: DataFrame, reviews: DataFrame, out_dir: str, k: int = 5) -> DataFrame:
    """Three outputs: ``top_words`` (word;freq), ``by_category`` and ``by_aspect`` (label;count)."""
    outputs = {
        "top_words": _ranked_output("top_words", top_words(tokens, k), "word", "freq"),
        "by_category": _ranked_output("by_category", category_counts(reviews), "category", "total_comments"),
        "by_aspect": _ranked_output("by_aspect", aspect_counts(reviews), "aspect", "total_comments"),
    }
    for name, out in outputs.items():
        target = os.path.join(out_dir, name)
        out.orderBy("rank").select(F.col("line").alias("value")).write.mode("overwrite").text(target)
    frames = list(outputs.values())
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def review_polarity_export(reviews: DataFrame, out_dir: str) -> DataFrame:
    """``top_negative`` and ``top_positive``: at most one ``category;count`` line each."""
    parts = []
    for name, df in (("top_negative", most_negative(reviews)), ("top_positive", most_positive(reviews))):
        parts.append(_lines(_export(df, os.path.join(out_dir, name))).select(F.lit(name).alias("output"), "line"))
    return parts[0].unionByName(parts[1])


def sentiment_words_export(tokens: DataFrame, out_dir: str, k: int = 5) -> DataFrame:
    """``positive`` and ``negative``: ``category;word;freq`` lines, at most k per category."""
    parts = []
    for name, df in (
        ("positive", top_positive_words(tokens, "category", k)),
        ("negative", top_negative_words(tokens, "category", k)),
    ):
        parts.append(_lines(_export(df, os.path.join(out_dir, name))).select(F.lit(name).alias("output"), "line"))
    return parts[0].unionByName(parts[1])


def category_keywords_export(tokens: DataFrame, out_dir: str, k: int = 5) -> DataFrame:
    """``category;word;tf;df;score`` lines; returns the fields of the written lines."""
    return _export(group_keywords(tokens, "category", k), out_dir).select("category", "word", "tf", "df", "score")
