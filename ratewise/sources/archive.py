"""Reading back text that ``ratewise.sinks.text.write_archive`` wrote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewise.sinks.text import ESCAPES, NULL


def _plain(field: Column) -> Column:
    """A written field as it was.

    A written field holds no separator, so one stands in for each backslash while the other escapes are
    resolved; at last both characters change places.
    """
    text = F.replace(field, F.lit(ESCAPES["\\"]), F.lit(";"))
    for character in ("\n", "\r"):
        text = F.replace(text, F.lit(ESCAPES[character]), F.lit(character))
    text = F.translate(F.replace(text, F.lit(ESCAPES[";"]), F.lit("\\")), ";\\", "\\;")
    return F.when(field != NULL, text)


def read_archive(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of an archive, with the columns and types of ``schema``."""
    fields = F.split("value", ";", -1)
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(*[_plain(fields[i]).cast(field.dataType).alias(field.name) for i, field in enumerate(schema)])
