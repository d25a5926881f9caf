"""Loading the input tables from a folder of Parquet files, with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Column pruning and filter pushdown still reach the Parquet scan, because the schema only
    fixes names and types.
    """
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def stream_source(data_dir: str, name: str) -> str:
    """The place of a table's files for a stream, be the table one file or a folder of parts.

    Written as a pattern, since a stream takes a plain path for a folder.
    """
    return os.path.join(data_dir, f"{name}.parque[t]")


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Scan text files as ``(file, line)`` rows, one per ``\\n``-terminated line.

    A trailing carriage return stays on the line (the parsers drop it), and a lone carriage
    return inside a line is not a line break.
    """
    df = spark.read.option("lineSep", "\n").text(paths)
    return df.select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``(file, line_no, line)`` for text files, with exact 1-based line numbers per file.

    A large file is read as many splits.  Rows of one split arrive in file order inside one task,
    so each row's position within its split comes from ``monotonically_increasing_id``; each
    split's first line number is the number of lines in the earlier splits of the same file, a
    running sum over one small row per split.  No task ever holds a whole file.  The id'd rows
    are checkpointed so both uses of the ids see the same scan.
    """
    raw = spark.read.option("lineSep", "\n").text(paths)
    ids = raw.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    ).checkpoint(eager=True)
    splits = ids.groupBy("_path", "_block").agg(
        F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", "_first_id", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    numbered = ids.join(offsets, ["_path", "_block"])
    return numbered.select(
        "file",
        (F.col("_offset") + F.col("_id") - F.col("_first_id") + F.lit(1)).cast("bigint").alias("line_no"),
        "line",
    )
