"""Near-duplicate search, passages and benchmark leaks against brute force on small invented rows."""

import random

import numpy as np

from tapeline.llm import simhash
from tapeline.llm.components import connected_components
from tapeline.llm.contamination import find_contamination, shingle_hashes, weighted_overlap
from tapeline.llm.passages import remove_repeated_passages, sentence_bounds
from tapeline.llm.vectors import near_duplicate_vectors


def _components(n, links):
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def _prose(draw, words):
    return " ".join("".join(draw.choice("aeinorst") for _ in range(draw.randint(2, 8))) + draw.choice(["", "", "", ".", ","]) for _ in range(words))


def test_gray_index_finds_every_pair_in_reach():
    draw = np.random.default_rng(5)
    prints = draw.integers(0, 1 << 63, 300, dtype=np.uint64)
    near = prints[:200] ^ (np.uint64(1) << draw.integers(0, 64, 200, dtype=np.uint64)) ^ (np.uint64(1) << draw.integers(0, 64, 200, dtype=np.uint64))
    prints = np.unique(np.concatenate([prints, near]))
    apart = np.bitwise_count(prints[:, None] ^ prints[None, :])
    for radius in (0, 1, 2, 5):
        want = {(i, j) for i, j in zip(*np.nonzero(apart <= radius)) if i < j}
        got = {tuple(sorted(p)) for a, b in simhash.GrayIndex(prints).links(radius, chunk=7) for p in zip(a.tolist(), b.tolist())}
        assert got == want
        masks = [np.uint64(m) for m in simhash.routing_masks(radius)]
        assert all(any((prints[i] ^ prints[j]) & m == 0 for m in masks) for i, j in want)


def test_near_duplicate_documents_match_brute_force(make_documents):
    draw = random.Random(1)
    texts = [None, "", " \t", "one", "One", "one two", "a b c"]
    for _ in range(40):
        text = _prose(draw, 400)
        texts += [text, text.upper(), text + " x", text + " y z"]
    texts += ["long " * 50_000]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(make_documents(list(enumerate(texts)) + [(3, "one")])).collect()}
    prints = [simhash.fingerprint(t) & (2**64 - 1) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    want = _components(len(texts), links)
    assert [(got[i]["fingerprint"], got[i]["component_id"]) for i in range(len(texts))] == [(f"{p:016x}", c) for p, c in zip(prints, want)]
    assert sum(a != b for a, b in enumerate(want)) > 40
    assert simhash.near_duplicates(make_documents([])).count() == 0
    assert simhash.near_duplicates(make_documents([(None, "a"), (2, "a")])).select("component_id").distinct().collect() == [(2,)]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 5), (30, 1), (2, 1), (2, 1)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 140)}


def test_components_of_trees_and_chains_with_ids_in_any_order(spark):
    # The chain also stands alone, as longer ones beside it would keep the search going.
    chain = [(2, 3), (3, 4), (4, 5), (5, 1)]
    draw, links, n = random.Random(11), list(chain), 6
    for size in [5] * 30 + [9] * 30 + [40] * 5:
        ids = draw.sample(range(n, n + size), size)
        straight = draw.random() < 0.5
        links += [(ids[i], ids[i - 1 if straight else draw.randrange(i)]) for i in range(1, size)]
        n += size
    for some, end in ((chain, 6), (links, n)):
        rows = connected_components(spark.createDataFrame(some, "a long, b long")).collect()
        assert sorted(map(tuple, rows)) == list(enumerate(_components(end, some)))[1:]


def test_passages_stay_only_where_they_stand_first(make_documents):
    draw = random.Random(2)
    passage = "Tall ships left the quiet harbour at dawn, heavy with salt. Nobody on the pier waved, for the news had come late. By noon the fog took the last sail. "
    own = [_prose(draw, 60).rstrip(".,") + ". " for _ in range(6)]
    rows = [(1, own[0] + passage + own[1]), (2, own[2] + passage + own[3]), (3, own[4]), (4, None), (5, ""), (None, passage), (3, own[4])]
    out = remove_repeated_passages(make_documents(rows).withColumnRenamed("label", "spans"))
    got = {(r["doc_id"], r["text"], r["cut_sentences"] > 0) for r in out.collect()}
    assert {(1, rows[0][1], False), (3, own[4], False), (4, None, False), (5, "", False)} <= got
    (second,) = (text for i, text, cut in got if i == 2 and cut)
    assert "quiet harbour" not in second and "last sail" not in second and second.startswith(own[2].rsplit(" ", 20)[0][:200])
    assert out.count() == len(rows) and (None, "", True) in got
    assert remove_repeated_passages(make_documents([])).count() == 0


def _without_repeats(rows, sentences=2, words=24):
    """The sentences left of each text once those in any run seen before, read by id and place, are cut."""
    parts = {i: [" ".join(text[a:b].split()) for a, b in sentence_bounds(text)] for i, text in rows}
    runs = {}
    for i, split in sorted(parts.items()):
        size = [len(part.split()) for part in split]

        def enough(first, end):
            return end - first >= sentences and sum(size[first:end]) >= words

        for first in range(len(split)):
            for end in range(first + sentences, len(split) + 1):
                if enough(first, end):
                    # Longer runs from here hold this one; shorter ones from a later sentence are found there.
                    runs.setdefault(tuple(split[first:end]), []).append((i, first, end - 1))
                    break
        for end in range(len(split), 0, -1):
            first = next((f for f in range(end - sentences, -1, -1) if enough(f, end)), None)
            if first is not None and (i, first, end - 1) not in runs.get(tuple(split[first:end]), []):
                runs.setdefault(tuple(split[first:end]), []).append((i, first, end - 1))
    cut = {(i, n) for places in runs.values() for i, first, last in sorted(places)[1:] for n in range(first, last + 1)}
    return {i: [s for n, s in enumerate(split) if (i, n) not in cut] for i, split in parts.items()}


def test_repeated_passages_match_brute_force(make_documents):
    draw = random.Random(6)
    pool = [_prose(draw, draw.randint(3, 15)).strip(".,") + draw.choice([". ", "! ", "\n"]) for _ in range(60)]
    rows = []
    for i in range(120):
        text = [draw.choice(pool) if draw.random() < 0.2 else _prose(draw, 9).strip(".,") + ". " for _ in range(draw.randint(1, 25))]
        at = draw.randrange(50)
        rows.append((i, "".join(text + pool[at : at + draw.randint(0, 8)])))
    rows.append((500, "".join(pool) * 3))
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(make_documents(rows)).collect()}
    want = _without_repeats(rows)
    assert {i: " ".join(text.split()) for i, text in got.items()} == {i: " ".join(left) for i, left in want.items()}
    assert sum(len(got[i]) < len(text.rstrip()) for i, text in rows) > 30


def test_passages_match_whatever_space_separates_their_words(make_documents):
    draw = random.Random(3)
    table = "\n".join("\t".join(f"cell{row}x{i}" for i in range(9)) for row in range(7))
    prose = "Tall ships left the quiet harbour at dawn heavy with salt and rope. Nobody on the pier waved for the news had come very late. "
    long = " ".join(f"{_prose(draw, 1).strip('.,')}{i}" for i in range(26)) + " end. " + " ".join(f"item{i}" for i in range(30)) + ". "
    respaced = [prose.replace(" ", "  "), prose.replace(" the ", "\tthe\u00a0"), long.replace(" ", " \t ")]
    rows = [(1, table), (2, "Before it.\n" + table), (3, prose), (4, respaced[0]), (5, respaced[1]), (6, long), (7, respaced[2])]
    out = {r["doc_id"]: r["text"] for r in remove_repeated_passages(make_documents(rows)).collect()}
    assert out == {1: table, 2: "Before it.", 3: prose, 4: "", 5: "", 6: long, 7: ""}


def test_benchmark_leaks_match_brute_force(spark, make_documents):
    draw = random.Random(4)
    items = [_prose(draw, n) for n in (14, 20, 20, 37, 59, 3)]
    texts = [_prose(draw, 200) for _ in range(12)]
    for i, item in enumerate(items):
        words = item.split()
        texts.append(_prose(draw, 50) + " " + item.upper() + " " + _prose(draw, 30))
        words[-1] = "changed"
        texts.append(_prose(draw, 9) + " " + " ".join(words))
        texts.append(" ".join(words[: len(words) // 2]))
    for item in items[3:5]:
        for at in range(5, len(item.split()) - 5):
            words = item.split()
            words[at] = "changed"
            texts.append(_prose(draw, 5) + " " + " ".join(words) + " " + _prose(draw, 5))
    texts += [None, "", items[0]]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (0, items[0])], "item_id long, text string")
    found = find_contamination(make_documents(list(enumerate(texts)) + [(None, items[1])]), benchmark)
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in found.collect()}
    want = {(None, 1): 1.0}
    for i, text in enumerate(texts):
        hashes = shingle_hashes(text)
        for j, item in enumerate(items):
            goal = shingle_hashes(item)
            best = max((weighted_overlap(hashes[s : s + len(goal)], goal) for s in range(len(hashes) - len(goal) + 1)), default=0)
            if best >= 0.8:
                want[i, j] = best
    assert got == want and len(want) > 10
    assert find_contamination(make_documents([(1, "a")]), benchmark.where("false")).count() == 0


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(7)
    base = draw.normal(size=(60, 8))
    rows = [(i, (base[i % 60] + draw.normal(size=8) * 0.2 * (i // 60)).tolist(), i % 3 if i % 7 else None) for i in range(240)]
    rows += [(300, None, 1), (301, [0.0] * 8, 1), (302, [float("nan")] * 8, 1), (303, [None] * 8, 1), (304, [], 1), (305, [1.0, 2.0], 1)]
    rows += [(400 + i, rows[1][1], 1) for i in range(5)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "'x' as id", "1 as space")
    got = {r["vec_id"]: tuple(r)[1:] for r in near_duplicate_vectors(frame).collect()}

    def linked(a, b):
        if a[2] is None or a[2] != b[2] or any(not v or None in v or len(v) != 8 or not np.any(v) or np.isnan(v).any() for v in (a[1], b[1])):
            return False
        return np.dot(a[1], b[1]) / np.linalg.norm(a[1]) / np.linalg.norm(b[1]) >= 0.93

    links = [(i, j) for i in range(len(rows)) for j in range(i) if linked(rows[i], rows[j])]
    label = _components(len(rows), links)
    for i, row in enumerate(rows):
        count = sum(i in pair for pair in links)
        assert got[row[0]] == (count, rows[label[i]][0], label[i] == i)
    assert near_duplicate_vectors(frame.where("false")).count() == 0


def test_cover_tree_leaves_out_only_cells_beyond_reach(monkeypatch, spark):
    from tapeline.llm import vectors

    draw = np.random.default_rng(8)
    x = np.concatenate([c + draw.normal(size=(60, 4)) * 0.1 for c in draw.normal(size=(12, 4))])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    centers = x[::17]
    away = np.linalg.norm(x[:, None] - centers[None], axis=2)
    cell = away.argmin(axis=1)
    radii = np.array([away[cell == c, c].max(initial=0) for c in range(len(centers))])
    near = set(vectors.near_cells(centers, radii, 0.37))
    i, j = np.nonzero(np.linalg.norm(x[:, None] - x[None], axis=2) <= 0.37)
    assert {tuple(sorted(p)) for p in zip(cell[i].tolist(), cell[j].tolist())} <= near
    assert len(near) < len(centers) * (len(centers) + 1) / 2
