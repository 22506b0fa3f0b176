"""A stored table whose rows can be changed, each change seen whole or not at all.

The table is cut into partitions, such as days.  A change rewrites only the
partitions it touches, into a new folder, and then writes a new version: the
list of rewritten partitions with their folders.  Readers take the newest
version whose write has committed, so a change that stops halfway leaves the
table as it was.  The snapshot the table starts from is never rewritten; its
rows count for every partition that no version lists.  One process at a time
may write.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.sources.store import committed_batches

PARTITION = "__partition"


class VersionedTable:
    """Rows of ``base_path`` (None for an empty start) with the changes kept under ``root``.

    ``partition`` gives the partition of a row.
    """

    def __init__(self, spark: SparkSession, schema: T.StructType, base_path: str | None, root: str, partition: Column) -> None:
        self.spark, self.schema, self.base_path, self.root = spark, schema, base_path, root.rstrip("/")
        self.partition = F.coalesce(partition.cast("string"), F.lit("none"))

    def _rewritten(self) -> dict[str, str | None]:
        """Folder of each partition that the newest version lists, None where it has become empty."""
        versions = committed_batches(self.spark, f"{self.root}/versions")
        return {r["partition"]: r["path"] for r in self.spark.read.parquet(versions[-1]).collect()} if versions else {}

    def _rows(self, rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema])

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """All rows of the newest version, or only those of the given partitions."""
        rewritten = self._rewritten()
        paths = [path for part, path in rewritten.items() if path and (partitions is None or part in partitions)]
        rows = self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
        if self.base_path:
            base = self._rows(self.spark.read.parquet(self.base_path)).where(~self.partition.isin(list(rewritten)))
            rows = rows.unionByName(base if partitions is None else base.where(self.partition.isin(list(partitions))))
        return rows

    def change(self, removed: DataFrame, added: DataFrame, keys: Sequence[str]) -> None:
        """Removes the rows whose non-null ``keys`` are in ``removed`` and adds those of ``added``, as one version.

        ``removed`` needs the keys and the columns that the partition is made
        from.  Both tables must give the same rows when read twice.
        """
        parts = removed.select(self.partition.alias("p")).unionByName(added.select(self.partition.alias("p")))
        touched = sorted(r["p"] for r in parts.distinct().collect())
        if not touched:
            return
        kept = self.read(touched).join(removed.select(*keys).distinct(), list(keys), "left_anti")
        rows = self._rows(kept).unionByName(self._rows(added)).withColumn(PARTITION, self.partition)
        folder = f"{self.root}/rows/{uuid.uuid4().hex}"
        rows.hint("rebalance", PARTITION).write.partitionBy(PARTITION).parquet(folder)
        # Partition folders are named by escaped values, so they are taken from the rows' file names, which are URLs.
        written = self.spark.read.option("basePath", folder).schema(f"{PARTITION} string").parquet(folder)
        place = F.regexp_extract(F.input_file_name(), r"^(.*)/[^/]*$", 1)
        paths = {r["part"]: unquote(r["path"]) for r in written.select(F.col(PARTITION).alias("part"), place.alias("path")).distinct().collect()}
        listed = self._rewritten() | {part: paths.get(part) for part in touched}
        number = len(committed_batches(self.spark, f"{self.root}/versions")) + 1
        version = self.spark.createDataFrame(sorted(listed.items()), "partition string, path string")
        version.coalesce(1).write.parquet(f"{self.root}/versions/v-{number:09d}-{uuid.uuid4().hex[:8]}")
