"""Allow and block rules for URLs by host and path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_PREFIX = 8
RULES_SCHEMA = "rule_host string, rule_path string, verdict string"


def url_host(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict of every page's url: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``rule_host``, ``rule_path`` and ``verdict``.  A rule fits its
    host and all its subdomains where the url's path starts with the rule's.
    The longest rule wins; of equally long ones the longer host, then ``block``.
    A url that no rule fits (null and malformed ones too) gets ``default``.

    Each page gives one row, repeated ones too.

    Each distinct host and path becomes one expression per host suffix and
    path prefix, both only in lengths that rules have.  Expressions meet
    rules on a short hash prefix and count only if the full digests agree.
    """
    rule = F.concat("rule_host", "rule_path")
    digest = F.sha2(F.concat_ws("\n", "rule_host", "rule_path"), 256)
    known = rules.where("rule_host is not null and rule_path is not null").select(
        rule.alias("rule"), F.length("rule_host").alias("host_length"), F.col("verdict").alias("rule_verdict"),
        digest.alias("rule_digest"), F.substring(digest, 1, HASH_PREFIX).alias("short"), F.length("rule_path").alias("path_length"),
        F.size(F.split("rule_host", r"\.")).alias("labels"),
    )
    # As many numbers as rules have different lengths.
    sizes = known.agg(F.collect_set("path_length").alias("paths"), F.collect_set("labels").alias("hosts")).first()

    read = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.array_compact(F.array(*[F.when(F.size(labels) >= n, F.array_join(F.slice(labels, -n, n), ".")) for n in sizes["hosts"]]))
    prefixes = F.filter(
        F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sizes["paths"]] or [F.lit(None).cast("string")]),
        lambda p: p.isNotNull(),
    )
    places = read.select("host", "path").where("host <> ''").distinct()
    parts = places.select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
    parts = parts.select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
    parts = parts.select("host", "path", F.sha2(F.concat_ws("\n", "suffix", "prefix"), 256).alias("digest"))
    fits = parts.withColumn("short", F.substring("digest", 1, HASH_PREFIX)).join(known, "short").where("digest = rule_digest")
    rank = F.struct(F.length("rule").alias("size"), "host_length", F.col("rule_verdict").alias("verdict"), "rule")
    best = fits.groupBy("host", "path").agg(F.max(rank).alias("best"))
    return read.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
