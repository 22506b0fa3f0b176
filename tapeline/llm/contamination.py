"""Benchmark passages inside documents, found by SimHash windows and confirmed exactly."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.session import write_table

WORD = re.compile(r"\w+")
SHINGLE = 5
FILTER_BITS = 1 << 27
# Of windows with a similarity of 0.8 or more, 99.9 % are within this many bits of the item.
RADIUS = 17


def shingle_hashes(text: str | None) -> np.ndarray:
    """XXH64 of each run of five words, lower-cased and without punctuation; a shorter text is one run."""
    words = [w.encode() for w in WORD.findall((text or "").lower())]
    if not words:
        return np.empty(0, dtype=np.uint64)
    runs = zip(*(words[i:] for i in range(SHINGLE))) if len(words) >= SHINGLE else [words]
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs)), dtype=np.uint64)


def window_prints(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHash of each window of ``size`` shingles: the bits set in over half of them."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    total = np.zeros((len(hashes) + 1, 64), dtype=np.int32)
    np.cumsum(bits, axis=0, out=total[1:])
    return np.packbits(2 * (total[size:] - total[:-size]) > size, axis=1, bitorder="little").view("<u8").ravel()


def block_edges(radius: int) -> list[int]:
    """Edges of blocks of the 64 bits, so many that ``radius`` differing bits leave one with two at most."""
    blocks = radius // 3 + 1
    return [round(i * 64 / blocks) for i in range(blocks + 1)]


def block_keys(prints: np.ndarray, radius: int) -> np.ndarray:
    """The bits of every block of each fingerprint, with the block's number above them."""
    edges = block_edges(radius)
    parts = [(prints >> np.uint64(lo)) & np.uint64((1 << (hi - lo)) - 1) | np.uint64(i << 40) for i, (lo, hi) in enumerate(zip(edges, edges[1:]))]
    return np.stack(parts, axis=1)


def near_block_keys(print_: int, radius: int) -> np.ndarray:
    """All keys whose block differs from the fingerprint's in two bits at most."""
    edges = block_edges(radius)
    keys = []
    for key, width in zip(block_keys(np.array([print_], dtype=np.uint64), radius)[0], np.diff(edges)):
        flips = np.append(np.uint64(1) << np.arange(width, dtype=np.uint64), np.uint64(0))
        keys.append(np.unique(key ^ flips[:, None] ^ flips))
    return np.concatenate(keys)


def weighted_overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over joint shingles of two runs, a repeated shingle counting each time."""
    left, right = Counter(a.tolist()), Counter(b.tolist())
    joint = (left | right).total()
    return (left & right).total() / joint if joint else 0.0


def least_shared(size: int, similarity: float) -> int:
    """The fewest shingles that two runs of ``size`` share if their weighted similarity reaches ``similarity``."""
    return next((n for n in range(1, size) if n / (2 * size - n) >= similarity), size)


def closest_window(hashes: np.ndarray, item: np.ndarray) -> tuple[int, float]:
    """Start and weighted similarity of the window most like the item, the first of equal ones."""
    size, spare, shared, best, start = len(item), Counter(item.tolist()), 0, -1, 0
    values = hashes.tolist()
    for at, value in enumerate(values):
        if at >= size and (gone := values[at - size]) in spare:
            spare[gone] += 1
            shared -= spare[gone] > 0
        if value in spare:
            shared += spare[value] > 0
            spare[value] -= 1
        if at >= size - 1 and shared > best:
            best, start = shared, at - size + 1
    return start, best / (2 * size - best)


def _filter_place(hashes: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Bit of a shingle in the filter, once for any item (size 0) and once for items of one size."""
    mixed = (hashes ^ (np.uint64(0x9E3779B97F4A7C15) * np.asarray(size, dtype=np.uint64))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(37)).astype(np.int64)


def _hash_items(radius: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = [shingle_hashes(t) for t in batch["text"]]
            prints = [int(window_prints(h, len(h))[0]) if len(h) else 0 for h in hashes]
            yield pd.DataFrame({
                "item_id": batch["item_id"], "size": [len(h) for h in hashes], "item_hashes": [h.tobytes() for h in hashes],
                "item_print": np.array(prints, dtype=np.uint64).view(np.int64),
                "keys": [near_block_keys(p, radius).view(np.int64).tolist() for p in prints],
                "places": [np.unique([_filter_place(h, 0), _filter_place(h, len(h))]).tolist() for h in hashes],
            })

    return run


def _passages(least: dict[int, int], known: np.ndarray):
    def hits(hashes: np.ndarray, size: int) -> np.ndarray:
        place = _filter_place(hashes, size)
        return (known[place >> 3] >> (place & 7)) & 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fewest = min(least.values(), default=1)
        for batch in batches:
            found = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                hashes = shingle_hashes(text)
                if not len(hashes) or hits(hashes, 0).sum() < fewest:
                    continue
                for size, needed in least.items():
                    if size > len(hashes):
                        continue
                    total = np.concatenate([[0], np.cumsum(hits(hashes, size), dtype=np.int64)])
                    starts = np.flatnonzero(total[size:] - total[:-size] >= needed)
                    if not len(starts):
                        continue
                    # Neighbouring windows form one passage.
                    for near in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                        part = hashes[near[0] : near[-1] + size]
                        prints = np.unique(window_prints(part, size)).view(np.int64)
                        found.append((doc, int(near[0]), size, part.tobytes(), prints.tolist()))
            yield pd.DataFrame(found, columns=["doc_id", "start", "size", "hashes", "prints"])

    return run


def find_contamination(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = RADIUS) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``start_word``, ``words``, ``similarity``.

    One row per document and item, for the most similar window (the first of
    equal ones).  A window has as many five-word shingles as the item, and
    counts if their weighted similarity reaches ``similarity``.  Null and empty
    texts on either side match nothing.  Items that repeat count once per
    ``item_id``.

    A passage is compared with an item if the SimHash of one of its windows is
    within ``radius`` bits of the item's.  The bits are cut into so many blocks
    that such fingerprints differ in at most two bits of one block.  Items give
    a key for each such change, so all of them meet in an equi-join.  A bitmap
    of fixed size (16 MB) first leaves out windows with too few shingles of
    items of their size for the similarity.
    """
    spark = documents.sparkSession
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select("item_id", "text").mapInPandas(
        _hash_items(radius), f"item_id {id_type}, size int, item_hashes binary, item_print long, keys array<long>, places array<long>"
    )
    items = items.where("size > 0").dropDuplicates(["item_id", "item_hashes"]).withColumn("item", F.xxhash64("item_id", "item_hashes"))
    items = spark.read.parquet(write_table(items, "benchmark-items"))
    least = {r["size"]: least_shared(r["size"], similarity) for r in items.select("size").distinct().collect()}

    known = np.zeros(FILTER_BITS >> 3, dtype=np.uint8)
    place = items.select(F.explode("places").alias("p")).select((F.col("p") + 1).alias("p"))
    place = place.select((F.bitmap_bucket_number("p") - 1).alias("bucket"), F.bitmap_bit_position("p").alias("at"))
    for row in place.groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("bits")).toLocalIterator():
        known[row["bucket"] * 4096 : (row["bucket"] + 1) * 4096] = np.frombuffer(row["bits"], dtype=np.uint8)

    doc_type = documents.schema["doc_id"].dataType.simpleString()
    passages = documents.where("text is not null").select("doc_id", "text").mapInPandas(
        _passages(least, known), f"doc_id {doc_type}, start int, size int, hashes binary, prints array<long>"
    )
    # Equal passages are compared once.
    passages = passages.withColumn("passage", F.sha2("hashes", 256))
    passages = spark.read.parquet(write_table(passages, "benchmark-passages"))
    distinct = passages.groupBy("size", "passage").agg(F.first("hashes").alias("hashes"), F.first("prints").alias("prints"))
    edges = block_edges(radius)
    blocks = F.array(*[
        F.shiftrightunsigned("print", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)).bitwiseOR(F.lit(i << 40))
        for i, (lo, hi) in enumerate(zip(edges, edges[1:]))
    ])
    windows = distinct.select("size", "passage", F.explode("prints").alias("print")).withColumn("key", F.explode(blocks))
    keys = items.select("item", "size", "item_print", F.explode("keys").alias("key"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius
    pairs = windows.join(keys, ["size", "key"]).where(near).select("size", "passage", "item").distinct()

    def compare(hashes: pd.Series, item: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [closest_window(np.frombuffer(a, "u8"), np.frombuffer(b, "u8")) for a, b in zip(hashes, item)], columns=["at", "similarity"]
        )

    compare.__annotations__ = {"hashes": pd.Series, "item": pd.Series, "return": pd.DataFrame}
    both = pairs.join(distinct.select("size", "passage", "hashes"), ["size", "passage"]).join(items.select("item", "item_id", "item_hashes"), "item")
    found = both.select("size", "passage", "item_id", F.pandas_udf(compare, "at int, similarity double")("hashes", "item_hashes").alias("w"))
    found = found.where(F.col("w.similarity") >= similarity)
    best = F.max(F.struct("w.similarity", (-F.col("start") - F.col("w.at")).alias("before"), "size")).alias("best")
    return passages.select("doc_id", "start", "size", "passage").join(found, ["size", "passage"]).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("start_word"),
        (F.col("best.size") + SHINGLE - 1).alias("words"), F.col("best.similarity").alias("similarity"),
    )
