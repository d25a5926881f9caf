"""Writing result tables as plain text.

Spark's CSV writer quotes and trims values, and ``concat_ws`` silently skips nulls, so a line is
built explicitly: every column cast to text, a null as an empty field, joined by the separator.
Writes go through Spark's file commit protocol, so a failed or retried job never leaves a
partial output behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delimited_line(df: DataFrame, sep: str = ";", columns: list[str] | None = None) -> Column:
    cols = columns or df.columns
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)


def _one_line(line: Column) -> Column:
    """Line breaks as the two characters ``\\n`` or ``\\r``, so that a record stays one line."""
    return F.replace(F.replace(line, F.lit("\n"), F.lit(r"\n")), F.lit("\r"), F.lit(r"\r"))


def write_delimited(df: DataFrame, path: str, sep: str = ";", order: list[Column] | None = None) -> None:
    """Write one line per row, fields joined by ``sep``; optional global order across part files.

    A line break within a field is written as ``\\n`` or ``\\r``.  Other characters, separators among them, are
    written as they are; ``write_archive`` is for text that must be read back exactly.
    """
    lines = df.select(_one_line(delimited_line(df, sep)).alias("value"), *([] if order is None else order))
    if order is not None:
        lines = lines.orderBy(*order)
    lines.select("value").write.mode("overwrite").text(path)


def write_report_lines(lines: DataFrame, path: str) -> None:
    """Write numbered report lines in ``line_no`` order (a range-partitioned sort, no single task)."""
    lines.orderBy("line_no").select(F.col("line").alias("value")).write.mode("overwrite").text(path)


#: How an archive writes the characters that would end a field or a line; the backslash itself comes first.
ESCAPES = {"\\": r"\\", ";": r"\s", "\n": r"\n", "\r": r"\r"}
#: A field that is null.
NULL = r"\N"


def write_archive(df: DataFrame, path: str) -> None:
    """Write text columns so that ``read_archive`` gives them back exactly: one line per row, fields joined by ``;``."""
    fields = []
    for name in df.columns:
        field = F.col(name).cast("string")
        for character, written in ESCAPES.items():
            field = F.replace(field, F.lit(character), F.lit(written))
        fields.append(F.coalesce(field, F.lit(NULL)))
    df.select(F.concat_ws(";", *fields).alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)
