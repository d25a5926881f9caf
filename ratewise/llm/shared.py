"""Intermediate tables in the folder that all executors share, and settings for long texts."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ratewise.workspace import output_path

#: Rows and bytes that go to a Python worker at once.
TEXTS_PER_BATCH = 1000
BYTES_PER_BATCH = 16 << 20


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` once as Parquet under the shared checkpoint folder and read them from there.

    Cuts the lineage and keeps costly columns from being computed again, also when an executor is
    lost.  Every call writes to a new folder; the cluster's clean-up of its checkpoint folder
    removes it.
    """
    spark = rows.sparkSession
    path = output_path(spark, "work", uuid4().hex)
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def expect_long_texts(spark: SparkSession) -> None:
    """Send fewer rows at once to Python than Spark does by default, which suits rows of a few numbers.

    A batch of texts is held by the executor and by its worker, together with what comes of it.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)
