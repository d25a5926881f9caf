"""Movie, user, occupation and stop-word lists as raw text files.

A line's fields are parted by a comma and any white space after it, and trimmed of characters up to
U+0020.  There is no quoting: a comma in a movie's title ends the title, and the rest opens the genres.
For each id the last line counts, also where it has empty fields; files are in the order of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.text import strip_control
from ratewise.sources.tables import read_lines, read_numbered_lines

SEPARATOR = r",[ \t\n\x0B\f\r]*"
WHOLE_AGE = r"^[+-]?[0-9]+$"


def _last_lines(spark: SparkSession, paths: str | list[str], names: list[str], most: int = -1) -> DataFrame:
    """One row for each value of the first field, with at most ``most`` fields to a line."""
    lines = read_numbered_lines(spark, paths)
    fields = F.split("line", SEPARATOR, most)
    rows = lines.select("file", "line_no", *[strip_control(F.get(fields, F.lit(i))).alias(name) for i, name in enumerate(names)])
    place = F.struct("file", "line_no")
    latest = [F.max_by(F.struct(name), place)[name].alias(name) for name in names[1:] if name != "age"]
    if "age" in names:
        # An unreadable age doesn't hide an earlier one.
        age = F.when(F.col("age").rlike(WHOLE_AGE), F.col("age").try_cast("int"))
        latest.append(F.max_by(age, F.when(age.isNotNull(), place)).alias("age"))
    return rows.where(F.col(names[0]) != "").groupBy(names[0]).agg(*latest)


def read_films(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``movie_id, title, genres`` from lines of these fields."""
    return _last_lines(spark, paths, ["movie_id", "title", "genres"], 3)


def read_viewers(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``user_id, gender, occupation_id, zip_code, age`` from lines of user, gender, age, occupation and zip code."""
    rows = _last_lines(spark, paths, ["user_id", "gender", "age", "occupation_id", "zip_code"])
    return rows.withColumn("gender", F.upper("gender"))


def read_professions(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``occupation_id, occupation`` from lines of these fields."""
    return _last_lines(spark, paths, ["occupation_id", "occupation"], 2)


def read_stop_terms(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``stopword``, one for each line as it stands."""
    return read_lines(spark, paths).select(F.col("line").alias("stopword"))
