"""Where jobs keep what they write, read from the Spark session.

Written tables and checkpoints live in the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh temporary folder, so tests can run on one machine; a cluster
session without it is a configuration error.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is missing in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="tapeline-checkpoints-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage that every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tapeline-runs/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used as the default range-partition count."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def materialize(df, name: str):
    """Writes ``df`` once as Parquet in a new folder of the shared checkpoint area and reads it back.

    This cuts the lineage like a checkpoint, in one job, and later readers
    scan only the columns they need.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# Folders that this process has written as intermediate tables.
_own_tables: set[str] = set()


def write_table(df, name: str, partition_by: Sequence[str] = ()) -> str:
    """Writes ``df`` once as Parquet in a new folder of the shared checkpoint area; returns its path."""
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    _own_tables.add(path)
    return path


def drop_table(spark: SparkSession, path: str) -> None:
    """Removes an intermediate table that ``write_table`` wrote in this process; any other path is an error."""
    if path not in _own_tables:
        raise ValueError(f"{path} was not written by this process")
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
    _own_tables.discard(path)
