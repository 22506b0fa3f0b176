"""A stored table: a base snapshot plus appended batches.

Each append is written by one Spark job into its own batch folder.  Spark's
commit protocol writes the ``_SUCCESS`` marker only after every task has
committed, and readers take only batches that carry it, so an append is seen
whole or not at all.  The base snapshot is never rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, jpath, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def folders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly below ``path`` by name, none where it does not exist."""
    fs, root, _ = _hadoop_fs(spark, path)
    return sorted(s.getPath().toString() for s in fs.listStatus(root) if s.isDirectory()) if fs.exists(root) else []


def land(spark: SparkSession, staged: str, target: str) -> None:
    """Moves a finished folder to ``target``, where readers then find it whole."""
    fs, path, jvm = _hadoop_fs(spark, target)
    fs.mkdirs(path.getParent())
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staged), path):
        raise OSError(f"could not land {staged}")


def committed_batches(spark: SparkSession, batches_dir: str) -> list[str]:
    """Batch folders under ``batches_dir`` whose write has committed, oldest name first."""
    fs, root, jvm = _hadoop_fs(spark, batches_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        p = status.getPath()
        if status.isDirectory() and not p.getName().startswith(("_", ".")):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                out.append(p.toString())
    return sorted(out)


class StoredTable:
    """A table read from a base snapshot and the batches appended to it.

    ``base_path`` may be None for a table that starts empty.  ``batches_dir``
    is where this store keeps its appends; it is created on the first one.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: T.StructType,
        base_path: str | None,
        batches_dir: str,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.base_path = base_path
        self.batches_dir = batches_dir.rstrip("/")

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[
                (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in self.schema.fields
            ]
        )

    def read(self) -> DataFrame:
        parts = []
        if self.base_path:
            parts.append(self._conform(self.spark.read.parquet(self.base_path)))
        batches = committed_batches(self.spark, self.batches_dir)
        if batches:
            parts.append(self._conform(self.spark.read.schema(self.schema).parquet(*batches)))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, rows: DataFrame, batch_name: str | None = None) -> str:
        """Write ``rows`` as one new batch; returns its folder.  Failure leaves no visible batch.

        With ``batch_name`` the append is idempotent: a batch of that name that
        has already committed is not written again (a replayed stream batch).
        """
        name = batch_name or f"batch-{uuid.uuid4().hex}"
        target = f"{self.batches_dir}/{name}"
        if batch_name and path_exists(self.spark, f"{target}/_SUCCESS"):
            return target
        if batch_name and path_exists(self.spark, target):
            # An earlier attempt died before committing; write beside it.
            target = f"{target}-retry-{uuid.uuid4().hex[:8]}"
        self._conform(rows).write.mode("errorifexists").parquet(target)
        return target

    def has_batch(self, batch_name: str) -> bool:
        """Whether a batch of that name has committed, at its first attempt or a later one."""
        # Listed paths carry the file system's scheme, so only the folder names are compared.
        names = [b.rsplit("/", 1)[-1] for b in committed_batches(self.spark, self.batches_dir)]
        return any(n == batch_name or n.startswith(f"{batch_name}-retry-") for n in names)

    def row_count(self) -> int:
        return self.read().count()
