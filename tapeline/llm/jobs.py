"""Corpus jobs over a data folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm import (
    contamination,
    neighbours,
    passages,
    periodic,
    quality,
    ranking,
    shards,
    simhash,
    tokens,
    toxicity,
    urls,
    vectors,
    warc,
)
from tapeline.llm.training import id_remainder
from tapeline.session import new_run_dir

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; every third document by id hash is held out of training."""
    documents, held_out = table(spark, data_dir, "documents"), id_remainder(3) == 1
    model = quality.fit_quality_model(documents, table(spark, data_dir, "labels"), ~held_out)
    scored = quality.score_quality(documents.select("doc_id", "text"), model)
    predicted = (F.col("quality_score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), predicted)


def token_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document, to compare tokenizer versions."""
    coded = tokens.encode_and_decode(table(spark, data_dir, "documents"), tokenizer_file())
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def archive_captures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, read them back, and list the captures with their payload digests."""
    path = new_run_dir(spark, "archives")
    warc.write_captures(table(spark, data_dir, "pages"), path)
    return warc.assemble_captures(spark, path).select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        F.col("metadata.fields")["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return contamination.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; every fourth document by id hash is held out of training."""
    documents, held_out = table(spark, data_dir, "documents"), id_remainder(4) == 2
    model = toxicity.fit_toxicity_model(documents, table(spark, data_dir, "labels"), ~held_out)
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model)
    predicted = (F.col("toxicity_score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity_score").alias("score"), predicted)


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the text that is left once passages seen before are cut, and how many sentences went."""
    return passages.remove_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every page's url under the rules in ``URL_RULES``."""
    rules = spark.createDataFrame(URL_RULES, urls.RULES_SCHEMA)
    return urls.judge_urls(table(spark, data_dir, "pages"), rules)


def near_duplicate_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of embeddings within each label."""
    return vectors.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document among 16, and where it would be with a 17th shard in a region of its own."""
    placed = shards.assign_shards(table(spark, data_dir, "documents"), shards.regular_tree(16), shards.regular_tree(17))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest other embeddings of every hundredth one."""
    embeddings = table(spark, data_dir, "embeddings")
    return neighbours.nearest_vectors(embeddings, embeddings.where("vec_id % 100 = 0"))


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with most repetitions, and digests of all runs and of the text without them."""
    found = periodic.periodic_runs(documents)

    # The first of equally repetitive runs; products compare the ratios exactly.
    def better(best, run):
        return F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)

    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    nothing = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    return found.select("*", F.aggregate("runs", nothing, better).alias("top")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def ranked_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return ranking.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
