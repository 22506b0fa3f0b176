"""Nearest vectors, periodic runs and ranked search against brute force on small invented rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tapeline.llm import blocks, neighbours, words
from tapeline.llm.jobs import periodic_run_report
from tapeline.llm.neighbours import nearest_vectors
from tapeline.llm.periodic import periodic_runs
from tapeline.llm.ranking import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period) and end > start:
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("slice_bytes", [4 << 20, 2_000])
def test_periodic_runs_match_brute_force(make_documents, monkeypatch, slice_bytes):
    monkeypatch.setattr(words, "SLICE_BYTES", slice_bytes)
    draw = random.Random(1)
    texts = [None, "", " \t ", "a a a a a", "a a a a a a", "  b   b   b\n  b", "x " * 30_000]
    for _ in range(300):
        kinds = draw.choice([1, 2, 3, 50])
        parts = [str(draw.randrange(kinds + 1)) for _ in range(draw.randrange(60))]
        for _ in range(draw.randrange(3)):
            period = draw.choice([1, 2, 3, 15, 16, 17, 31, 32, 33, 40, 64, 70])
            again = [str(draw.randrange(kinds)) for _ in range(period)]
            parts += (again * 7)[: draw.randrange(3 * period, 6 * period)] + [str(draw.randrange(kinds))] * draw.randrange(4)
        texts.append(draw.choice([" ", "  ", "\n"]).join(parts))
    documents = make_documents(list(enumerate(texts)) + [(None, "a b"), (4, texts[4])])
    got = periodic_runs(documents).collect()
    assert len(got) == len(texts) + 2
    long_periods = 0
    for row in got:
        text = "a b" if row["doc_id"] is None else texts[row["doc_id"]] or ""
        split = re.findall(r"[^\x20\x09-\x0D]+", text)
        want = [(0, 30_000, 1)] if len(split) == 30_000 else _runs(split)
        assert [tuple(r) for r in row["runs"]] == want
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(split) if i not in gone)
        long_periods += sum(period >= 16 for _, _, period in want)
    assert long_periods > 50
    assert periodic_runs(make_documents([])).count() == 0


def test_the_report_names_the_most_repetitive_run(make_documents):
    text = "a b " * 4 + "c " * 6 + "d " + "e " * 6
    (row,) = periodic_run_report(make_documents([(1, text)])).collect()
    assert tuple(row)[:6] == (1, 3, 8, 6, 1, 6000)
    (row,) = periodic_run_report(make_documents([(1, None)])).collect()
    assert tuple(row)[:6] == (1, 0, None, None, None, None) and row["runs_sha256"] == row["collapsed_sha256"]


def _ranking(texts, item, k):
    def terms(text):
        return Counter(TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or "")))

    tf = [terms(t) for t in texts]
    n, total = sum(map(bool, tf)), sum(c.total() for c in tf)
    scores = []
    for i, counts in enumerate(tf):
        length = 100 - 25 + (25 * counts.total() * n) // max(1, total)
        score = 0
        for term, uses in terms(item).items():
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for c in tf) + 1)))
            score += uses * weight * ((10**9 * counts[term]) // (1000 * counts[term] + 12 * length))
        if score > 0:
            scores.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]


@pytest.mark.parametrize("block_rows", [4_096, 3])
def test_ranked_search_matches_brute_force(spark, make_documents, monkeypatch, block_rows):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(words, "SLICE_BYTES", 3_000)
    draw = random.Random(2)
    vocabulary = [f"w{i}" for i in range(60)] + ["Éa", "İx", "k9", "A B", "K"]
    texts = [None, "", "...", "w1"] + [
        draw.choice([" ", "-", "_\n"]).join(draw.choice(vocabulary[: draw.randint(2, 65)]).upper() for _ in range(draw.choice([3, 30, 300])))
        for _ in range(200)
    ]
    texts += [texts[50]] * 60 + ["w3 " * 20_000]
    items = ["w3 w3 w7 w59", "Éa, İX k9 a b K", "nowhere", "", None, texts[50], "w1 w2", "w4"]
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    got = {}
    for row in rank_documents(make_documents(list(enumerate(texts))), benchmark, k=7).collect():
        got.setdefault(row["item_id"], []).append((row["rank"], row["doc_id"], row["score"]))
    assert {i: sorted(rows) for i, rows in got.items()} == {i: want for i, item in enumerate(items) if (want := _ranking(texts, item, 7))}


def test_ranked_search_of_nothing(spark, make_documents):
    benchmark = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(make_documents([]), benchmark).count() == 0
    assert rank_documents(make_documents([(1, "a"), (None, "a")]), benchmark).select("doc_id").collect() == [(1,)]
    assert rank_documents(make_documents([(1, "a")]), benchmark.where("false")).count() == 0


@pytest.mark.parametrize("block_rows", [4_096, 5])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(3)
    sound = [(i, (draw.normal(size=24) + 3).tolist()) for i in range(600)]
    sound += [(1_000 + i, sound[7][1]) for i in range(200)] + [(2_000, [0.5, 1.0]), (2_001, [1.5, 1.0])]
    odd = [(3_000, None), (3_001, [0.0] * 24), (3_002, [float("nan")] * 24), (3_003, [None] * 24), (3_004, []), (None, sound[0][1])]
    table = spark.createDataFrame(sound + odd, "vec_id long, embedding array<double>").selectExpr("*", "'x' as code", "1 as size")
    got = {}
    for row in nearest_vectors(table, table.where("vec_id % 20 = 7 or vec_id % 1000 = 0 or vec_id > 3000"), k=5).collect():
        got.setdefault(row["query_id"], []).append((row["rank"], row["vec_id"], row["score"]))
    asked = [(i, v) for i, v in sound if i % 20 == 7 or i % 1000 == 0]
    assert sorted(got) == sorted(i for i, _ in asked)
    hits = wanted = 0
    for i, v in asked:
        near = sorted((math.dist(v, w), j) for j, w in sound if j != i and len(w) == len(v))[:5]
        rows = sorted(got[i])
        assert [r for r, _, _ in rows] == list(range(1, len(near) + 1))
        vectors = dict(sound)
        assert all(s == pytest.approx(math.dist(v, vectors[j]), abs=1e-12) for _, j, s in rows)
        hits, wanted = hits + len({j for _, j, _ in rows} & {j for _, j in near}), wanted + len(near)
    assert hits / wanted > 0.99 and [j for _, j, _ in sorted(got[7])] == [1_000, 1_001, 1_002, 1_003, 1_004]
    assert nearest_vectors(table.where("false"), table).count() == 0


def test_bounds_hold_and_leave_out_most_vectors():
    draw = np.random.default_rng(4)
    x, q = draw.normal(size=(3_000, 64)), draw.normal(size=(20, 64))
    low, high = neighbours.distance_bounds(
        *neighbours.encode(x, x.mean(axis=0)), (q - x.mean(axis=0)) @ neighbours.rotation(64), np.linalg.norm(q - x.mean(axis=0), axis=1)
    )
    true = ((x[:, None] - q[None]) ** 2).sum(axis=2)
    assert ((low <= true) & (true <= high)).mean() > 0.99
    assert (low <= np.sort(true, axis=0)[9]).mean() < 0.3
