"""Keyed result tables maintained by a stream, one version per micro-batch.

The stream's state holds the running value of every key.  Each micro-batch writes them as a new
version of the table, in a folder named for the batch, so a batch replayed after a failure rewrites
its own version and nothing else.  Reading takes the newest finished version alone, however many
batches came before; older versions stay for readers that have begun on them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

VERSION = "batch-"


def version_writer(path: str):
    """For ``foreachBatch`` in ``complete`` mode: write the whole table as the batch's version."""

    def write(table: DataFrame, batch_id: int) -> None:
        table.write.mode("overwrite").parquet(os.path.join(path, f"{VERSION}{batch_id}"))

    return write


def current_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest finished version of the table; no rows before the first batch."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    finished = files.globStatus(hadoop.Path(folder, f"{VERSION}*/_SUCCESS")) or []
    versions = [int(status.getPath().getParent().getName().removeprefix(VERSION)) for status in finished]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(path, f"{VERSION}{max(versions)}"))


def run_until_caught_up(query_writer, checkpoint: str):
    """Process everything available now, then stop; a later run resumes from the checkpoint."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
