"""Stream sources and exactly-once batch outputs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.sources.store import _hadoop_fs, committed_batches, land, path_exists

# Rows that are streamed at once, and the files they are spread over.  Every slice costs a few Spark jobs of its own,
# and a stop loses the work on one slice.
SLICE_ROWS = 20_000_000
SLICE_FILES = 32


def table_stream(
    spark: SparkSession, folder: str, name: str, schema: T.StructType, files_per_trigger: int = 64
) -> DataFrame:
    """A file stream of the Parquet table ``name`` of a data folder, stored as one file or as a folder of part files.

    Files are taken in arrival order, ``files_per_trigger`` per micro-batch.  A
    folder without the table is an error; files that arrive later under names
    that start with the table's name are read where the table is a single file.
    """
    fs, path, _ = _hadoop_fs(spark, f"{folder.rstrip('/')}/{name}.parquet")
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    if not fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{name}*.parquet")):
        raise FileNotFoundError(f"{folder} has no table {name}")
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def arrival_slices(table: DataFrame, arrived: str, folder: str, slice_rows: int = SLICE_ROWS) -> Iterator[DataFrame]:
    """Streams a stored table in order of its ``arrived`` column, however its rows lie in files.

    The table is written once in slices of arrival time below ``folder``.  Each
    step lands the next slice and gives the stream of all slices landed so far.
    Run a query on it until it has caught up, with the same checkpoint every
    time, before taking the next step: a micro-batch then never holds rows that
    arrived before those of an earlier one.  Rows that arrived at one instant
    share a slice.  Called again on the same folder after a stop, it goes on
    where it was; the first stream then holds the slices landed before.
    """
    spark = table.sparkSession
    staging, landed = f"{folder}/staged", f"{folder}/landed"
    if not committed_batches(spark, staging):
        slices = max(1, -(-table.count() // slice_rows))
        if slices > 1:
            table = table.repartitionByRange(slices * SLICE_FILES, F.col(arrived))
            # Whole instants only: a slice is a range of partitions, and a partition holds a range of times.
            number = F.floor(F.spark_partition_id() / SLICE_FILES)
        else:
            number = F.lit(0)
        table.withColumn("slice", number).write.partitionBy("slice").parquet(f"{staging}/{uuid.uuid4().hex}")
    fs, target, jvm = _hadoop_fs(spark, landed)
    fs.mkdirs(target)
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    waiting = [s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(committed_batches(spark, staging)[0])) if s.isDirectory()]
    waiting.sort(key=lambda path: int(path.getName().split("=")[1]))
    if fs.listStatus(target) or not waiting:
        yield reader.parquet(landed)
    for path in waiting:
        land(spark, path.toString(), f"{landed}/{path.getName().replace('=', '-')}")
        yield reader.parquet(landed)


class BatchLog:
    """Per-micro-batch outputs written at most once per batch id.

    A replayed micro-batch (after a stop between writing and committing its
    offsets) finds its committed output and writes nothing, so totals built
    from the log never count a batch twice.  Nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _name(self, batch_id) -> str:
        return f"batch-{batch_id:012d}" if isinstance(batch_id, int) else f"batch-{batch_id}"

    def has(self, batch_id) -> bool:
        prefix = f"{self.root}/{self._name(batch_id)}"
        return any(b == prefix or b.startswith(prefix + "-attempt-") for b in committed_batches(self.spark, self.root))

    def write(self, df: DataFrame, batch_id) -> bool:
        """Writes ``df`` for ``batch_id`` unless that batch already committed; True when written."""
        if self.has(batch_id):
            return False
        target = f"{self.root}/{self._name(batch_id)}"
        if path_exists(self.spark, target):
            target = f"{target}-attempt-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(target)
        return True

    def read(self, schema: T.StructType) -> DataFrame:
        """Every committed batch once (the first committed attempt of each id)."""
        chosen: dict[str, str] = {}
        for path in committed_batches(self.spark, self.root):
            key = path.rsplit("/", 1)[-1].split("-attempt-")[0]
            chosen.setdefault(key, path)
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*sorted(chosen.values()))
