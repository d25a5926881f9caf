"""Tables kept in hash buckets, so that an update rewrites only the buckets that it touches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

BUCKET = "bucket"


def read_buckets(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The whole table with its column ``bucket``; no rows before the first update."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(StructType([*schema.fields]).add(BUCKET, IntegerType())).parquet(path)


def update_buckets(rows: DataFrame, path: str, key: str, merge: Callable[[DataFrame], DataFrame], n_buckets: int) -> None:
    """Merge ``rows`` into the table at ``path``.

    ``merge`` gets the new rows together with the stored ones of the same buckets and returns what is to be
    stored.  It must give the same result when rows that it has merged come again, so an update that was
    broken off can be repeated.  ``n_buckets`` must stay the same for a table; a bucket should hold some
    hundred megabytes.  Buckets that no key of ``rows`` falls into keep their files.  The session needs a
    checkpoint folder.
    """
    spark = rows.sparkSession
    bucket = F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")
    rows = rows.checkpoint()
    touched = [row[0] for row in rows.select(bucket).distinct().collect()]
    stored = read_buckets(spark, path, rows.schema).where(F.col(BUCKET).isin(touched)).drop(BUCKET)
    # Stored elsewhere first, since the merge reads the files that it replaces.
    merged = merge(stored.unionByName(rows)).withColumn(BUCKET, bucket).checkpoint()
    # Spark splits buckets that are too large for one file.
    merged.hint("rebalance", BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)
