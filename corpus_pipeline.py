"""Corpus pipeline: from raw documents to token ids, in stages that each write their result.

Stages filter by quality, keep one document of each near-duplicate group, cut
passages that repeat across documents, drop documents that contain benchmark
items, and encode what is left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm import contamination, passages, quality, simhash, tokens
from tapeline.llm.jobs import table, tokenizer_file
from tapeline.session import write_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not in ``ids``, which is written first so that Spark knows its size when it joins."""
    spark = docs.sparkSession
    return docs.join(spark.read.parquet(write_table(ids.select("doc_id").distinct(), "dropped-documents")), "doc_id", "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.5."""
    model = quality.fit_quality_model(docs, table(spark, sf_dir, "labels"), F.lit(True))
    return docs.where(quality.quality_score(model) >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each SimHash group; documents without an id stay."""
    groups = simhash.near_duplicates(docs)
    return without_ids(docs, groups.where("doc_id <> component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages seen in earlier documents; a document of which nothing is left goes."""
    cut = passages.remove_repeated_passages(docs, count="__cut")
    cut = cut.where("__cut = 0 or text <> ''")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("__cut") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; documents without an id cannot be named and stay."""
    return without_ids(docs, contamination.find_contamination(docs, table(spark, sf_dir, "benchmark")))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their number."""
    coded = tokens.encode_and_decode(docs, tokenizer_file())
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result, each stage reading the written result of the one before."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spark.read.parquet(write_table(stage(spark, docs, sf_dir), f"corpus-{name}"))
    return docs
