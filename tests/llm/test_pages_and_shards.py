"""Web archives, URL rules and shards on small invented rows."""

import base64
import gzip
import hashlib
import random
import re

from pyspark.sql import functions as F

from tapeline.llm.shards import assign_shards, regular_tree
from tapeline.llm.urls import RULES_SCHEMA, judge_urls
from tapeline.llm.warc import assemble_captures, parse_records, write_captures
from tapeline.session import new_run_dir

PAGES = "page_id long, url string, html string, digest string, id string"


def test_archives_give_back_every_page(spark):
    tricky = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n\x00é"
    rows = [(1, "http://a/ b\r\nX: 1", tricky), (2, None, None), (3, "u", ""), (4, "u", tricky), (5, "u", "y" * 300_000), (5, "u", "z"), (None, "u", tricky)]
    path = new_run_dir(spark, "test-archives")
    write_captures(spark.createDataFrame([(*r, "x", "x") for r in rows], PAGES), path)
    captures = assemble_captures(spark, path).collect()
    assert len(captures) == len(rows) and all(c["request"] and c["response"]["digest_ok"] for c in captures)
    got = []
    for c in captures:
        notes, answer = c["metadata"]["fields"], c["response"]
        got.append((notes.get("page-id"), answer["type"], notes.get("refers-to-page-id"), answer["payload_bytes"], answer["payload_digest"]))
        if answer["type"] == "response":
            assert base64.b32encode(hashlib.sha1(answer["payload"]).digest()).decode() == answer["payload_digest"]
    want = []
    for page, _, html in rows:
        raw = (html or "").encode()
        holder = {tricky: 4, "": 3}.get(html or "")
        revisit = holder is not None and page != holder
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        want.append((None if page is None else str(page), "revisit" if revisit else "response", str(holder) if revisit else None, len(raw), digest))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_archives_of_no_pages(spark):
    path = new_run_dir(spark, "test-archives")
    write_captures(spark.createDataFrame([], PAGES), path)
    assert assemble_captures(spark, path).count() == 0


def test_records_in_one_gzip_member_each():
    record = b"WARC/1.0\r\nWARC-Type: metadata\r\nWARC-Record-ID: <m%d>\r\nContent-Length: 4\r\n\r\nab\r\n\r\n\r\n"
    content = b"".join(gzip.compress(record % i) for i in range(3))
    assert [r["record_id"] for r in parse_records(content, ("metadata",))] == ["<m0>", "<m1>", "<m2>"]


def test_longest_rule_wins(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/", "block"), (None, "/", "block")]
    urls = {
        "http://a.Example.ORG/es/1?x": ("example.org/es/", "block"),
        "http://example.org/en/123": ("example.org/en/1", "block"),
        "http://example.org/en/2": ("org/", "allow"),
        "http://example.org": (None, "allow"),
        "http://notexample.org/es/": ("org/", "allow"),
        "x://y.com/#a://b.org/": ("com/", "block"),
        "no scheme": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h", "v") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string, rule string")
    got = judge_urls(pages, spark.createDataFrame(rules, RULES_SCHEMA)).collect()
    assert sorted((r["page_id"], r["rule"], r["verdict"]) for r in got if r["rule"]) == sorted((i, *v) for i, v in enumerate(urls.values()) if v[0] for _ in "ab")
    assert len(got) == 2 * len(urls) and {r["verdict"] for r in got if not r["rule"]} == {"allow"}
    assert judge_urls(pages, spark.createDataFrame([], RULES_SCHEMA), "block").select("verdict").distinct().collect() == [("block",)]
    assert judge_urls(pages.where("false"), spark.createDataFrame(rules, RULES_SCHEMA)).count() == 0


def test_verdicts_match_brute_force(spark):
    draw = random.Random(4)
    names, paths = ["a", "b", "co", "x.y"], ["/", "/p", "/p/q", "/r"]
    rules = [(".".join(draw.choices(names, k=draw.randint(1, 3))), draw.choice(paths), draw.choice(["allow", "block"])) for _ in range(25)]
    urls = ["s://" + ".".join(draw.choices(names, k=draw.randint(1, 5))) + draw.choice(["", "?/p", *paths]) + draw.choice(["", "q", "/q#p"]) for _ in range(300)]
    urls.append("s://" + "a." * 20_000 + "b/p")
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(pages, spark.createDataFrame(rules, RULES_SCHEMA)).collect()}
    for i, url in enumerate(urls):
        host, path = re.fullmatch("s://([^/?#]*)([^?#]*).*", url).groups()
        fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        assert got[i] == ((max(fits)[3], max(fits)[2]) if fits else (None, "allow"))


def test_shards_are_even_gapless_and_steady(spark, make_documents):
    documents = make_documents([(i, "é" * (i % 5)) for i in range(4000)] + [(None, None), (7, "x"), (7, "x")])
    placed = assign_shards(documents, regular_tree(16), regular_tree(17))
    rows = placed.collect()
    assert all(r["grown_shard"] in (r["shard"], 16) for r in rows)
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    assert len(by_shard) == 16 and all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert max(map(len, by_shard.values())) < 1.4 * 4000 / 16
    assert 0.6 / 17 < sum(r["grown_shard"] == 16 for r in rows) / 4000 < 1.4 / 17
    assert placed.where("doc_id is null").select("size").first()[0] == 1
    assert placed.where("doc_id = 4").select("size").first()[0] == 9
    assert assign_shards(documents.where("false"), regular_tree(3)).count() == 0


def test_a_heavier_shard_moves_keys_only_into_its_subtree(make_documents):
    documents = make_documents([(i, "") for i in range(3000)])
    tree = regular_tree(8)
    heavier = [(*s[:3], 3.0) if s[2] == 5 else s for s in tree]
    moved = assign_shards(documents, tree, heavier).where(F.col("shard") != F.col("grown_shard"))
    assert {r["grown_shard"] // 4 for r in moved.collect()} == {1}
