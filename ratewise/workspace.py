"""Where jobs put their tables, reports and streaming checkpoints.

Everything a job writes lives under the folder the cluster names in ``spark.checkpoint.dir``:
a shared, fault-tolerant location that every executor can reach.  Jobs never fall back to a
machine-local temporary folder; a session without the setting is refused.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

PACKAGE_FOLDER = "ratewise"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder that all executors can reach"
        )
    ensure_checkpoint_dir(spark, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession, root: str | None = None) -> None:
    """Make ``DataFrame.checkpoint`` usable: the SparkContext follows ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root or spark.conf.get("spark.checkpoint.dir"))


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable path for a job's output under the shared root (the same on every rerun)."""
    return os.path.join(shared_root(spark), PACKAGE_FOLDER, *parts)


def input_scope(spark: SparkSession, data_dir: str) -> str:
    """A short, stable folder name for one input location, wherever the job is started.

    Outputs belong to the input they were built from, so two inputs never share or overwrite any.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    location = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return f"input-{hashlib.sha1(location.encode('utf-8')).hexdigest()[:12]}"
