"""Query tables of any size, handed out in blocks small enough to send to every task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.session import drop_table, write_table

BLOCK_BYTES = 8 << 20
BLOCK_ROWS = 4_096


def query_blocks(queries: DataFrame, size: Column) -> Iterator[pa.Table]:
    """The rows of ``queries`` in blocks of about 4,096 rows and 8 MB at most, by each row's ``size`` in bytes.

    The rows are written once, so blocks stay the same if a task is repeated,
    and only one block is held at a time.
    """
    spark = queries.sparkSession
    path = write_table(queries.withColumn("__size", size).withColumn("__row", F.monotonically_increasing_id()), "queries")
    written = spark.read.parquet(path)
    rows, total = written.agg(F.count("*"), F.sum("__size")).first()
    blocks = max(-(-rows // BLOCK_ROWS), -(-(total or 0) // BLOCK_BYTES))
    for block in range(blocks):
        yield written.where(F.col("__row") % blocks == block).drop("__size", "__row").toArrow()
    drop_table(spark, path)
