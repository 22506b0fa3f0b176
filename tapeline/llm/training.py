"""Labelled training rows of documents, in a sample of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(divisor: int, column: str = "doc_id") -> Column:
    """crc32 of an id's text modulo ``divisor``, by which rows are held out of training."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, max_rows: int) -> DataFrame:
    """About ``max_rows`` labelled documents (all of them if there are fewer): ``doc_id``, ``text``, ``label``, ``part``.

    Rows are chosen by a hash of their id, so the same rows are taken each
    time.  ``part`` is a second, independent hash in 0..99 for splitting the
    sample.  A repeated id takes its largest label.  The chosen ids are a
    bounded table, which is why they can be broadcast.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & usable)
    chosen = chosen.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, max_rows / max(1, chosen.count()))
    hashed = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(100)).cast("int").alias("part")
    chosen = chosen.where(hashed).select("doc_id", "label", part)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")
