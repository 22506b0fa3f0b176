"""CSV files read exactly: quoted commas, quotes and line breaks stay in their field, and huge files are still split.

Spark cuts text files into blocks that are read side by side.  Whether a line
begins a record or continues a quoted field depends on the number of quotes
before it.  One pass counts them per block; only blocks in which a quoted field
runs over a line end need their lines put in order and joined.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeline.session import materialize

CSV_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"}


def _join_lines(lines: DataFrame) -> DataFrame:
    """Records of blocks with fields that run over line ends; ``inside`` says whether a block begins in such a field."""
    order = Window.partitionBy("file", "block").orderBy("line")
    before = F.coalesce(F.sum("quotes").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.when((F.col("inside") + before) % 2 == 0, F.struct("block", "line"))
    lines = materialize(lines.withColumn("record", F.last(starts, ignorenulls=True).over(order)), "csv-lines")
    # The record that is open when a block begins: the last one begun in an earlier block of the file.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    open_ = lines.groupBy("file", "block").agg(F.max("record").alias("last")).select("file", "block", F.max("last").over(earlier).alias("open"))
    whole = lines.join(open_, ["file", "block"]).groupBy("file", F.coalesce("record", "open").alias("record"))
    parts = F.sort_array(F.collect_list(F.struct("block", "line", "value")))
    return whole.agg(F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("value")).select("value")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every column of CSV files with a header as text, exactly as written, empty fields null.

    Fields with commas, quotes or line breaks are quoted, and quotes in them
    doubled.  Lines end in a line feed, with or without a carriage return.  All
    files must have the same header; a missing path or header is an error.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), F.regexp_count("value", F.lit('"')).alias("quotes"),
    )
    blocks = lines.groupBy("file", "block").agg(
        F.sum("quotes").alias("total"), F.max(F.col("quotes") % 2).alias("broken"), F.min_by("value", "line").alias("first")
    )
    blocks = materialize(blocks, "csv-blocks")
    headers = [r["first"] for r in blocks.where("block = 0").select("first").distinct().limit(2).collect()]
    if len(headers) != 1 or not headers[0].strip():
        raise ValueError(f"{path} has {'several different headers' if len(headers) > 1 else 'no header'}")
    names = next(csv.reader([headers[0].rstrip("\r").removeprefix("\ufeff")]))

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("total").over(earlier), F.lit(0)) % 2
    blocks = blocks.select("file", "block", "broken", inside.alias("inside"))
    placed = lines.join(blocks, ["file", "block"])
    tangled = (F.col("broken") == 1) | (F.col("inside") == 1)
    records = placed.where(~tangled).select("value").unionByName(_join_lines(placed.where(tangled)))
    records = records.where((F.col("value") != headers[0]) & ~F.col("value").isin("", "\r"))
    record = F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    fields = F.from_csv(record, ", ".join(f"c{i} string" for i in range(len(names))), CSV_OPTIONS)
    return records.select(fields.alias("fields")).select(*[F.col(f"fields.c{i}").alias(name) for i, name in enumerate(names)])
