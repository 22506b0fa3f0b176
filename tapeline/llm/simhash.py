"""Near-duplicate documents by SimHash fingerprints and a Gray-order index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.llm.components import connected_components, merge_labels
from tapeline.session import write_table

SEED = 42
FANOUT = 8


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer; 0 for a text without words.

    Words are runs of non-space bytes with A-Z lower-cased.  A bit is set if it
    is set in over half of the shingles' XXH64 values, repeated shingles
    counting each time.  Fewer words than a shingle count as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    pieces = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(p, SEED) for p in pieces], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in Gray-code order, where neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints in Gray order under a tree of shared bit patterns.

    Each upper node keeps the bits that all fingerprints below it agree on, as
    a mask and a pattern.  Two nodes whose agreed bits already differ in more
    than the radius cannot hold a link, so the whole pair of groups is skipped.
    """

    def __init__(self, prints: np.ndarray) -> None:
        self.order = np.argsort(gray_rank(prints), kind="stable")
        pattern = prints[self.order]
        mask = np.full(len(pattern), np.uint64(0xFFFFFFFFFFFFFFFF))
        self.levels = [(mask, pattern)]
        while len(pattern) > 1:
            starts = np.arange(0, len(pattern), FANOUT)
            shared = np.bitwise_and.reduceat(mask, starts)
            either, every = np.bitwise_or.reduceat(pattern, starts), np.bitwise_and.reduceat(pattern, starts)
            mask = shared & ~(either ^ every)
            pattern = every & mask
            self.levels.append((mask, pattern))

    def links(self, radius: int, chunk: int = 1 << 14) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of all pairs at most ``radius`` bits apart, in batches of bounded size."""
        if not len(self.order):
            return
        zero = np.zeros(1, dtype=np.int64)
        stack = [(len(self.levels) - 1, zero, zero, np.zeros(1, np.uint8), np.zeros(1, np.uint64))]
        across, down = (g.ravel() for g in np.meshgrid(np.arange(FANOUT), np.arange(FANOUT)))
        while stack:
            level, a, b, apart, seen = stack.pop()
            if level == 0:
                differ = a != b
                yield self.order[a[differ]], self.order[b[differ]]
                continue
            if len(a) > chunk:
                half = len(a) // 2
                stack += [(level, *(v[part] for v in (a, b, apart, seen))) for part in (slice(half), slice(half, None))]
                continue
            mask, pattern = self.levels[level - 1]
            a, b = ((v[:, None] * FANOUT + child).ravel() for v, child in ((a, across), (b, down)))
            apart, seen = np.repeat(apart, FANOUT**2), np.repeat(seen, FANOUT**2)
            real = (a <= b) & (b < len(mask))
            a, b, apart, seen = a[real], b[real], apart[real], seen[real]
            fresh = mask[a] & mask[b] & ~seen
            apart = apart + np.bitwise_count((pattern[a] ^ pattern[b]) & fresh)
            near = apart <= radius
            if near.any():
                stack.append((level - 1, a[near], b[near], apart[near], (seen | fresh)[near]))


def routing_masks(radius: int, blocks: int | None = None) -> list[int]:
    """Bit masks of which two fingerprints within ``radius`` bits agree on at least one.

    The 64 bits are cut into blocks; ``radius`` differing bits leave at least
    ``blocks - radius`` of them equal.
    """
    blocks = blocks or 3 * radius or 1
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(parts, max(1, blocks - radius))]


def _link_part(radius: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(b["id"].to_numpy(), b["print"].to_numpy(), b["mask_no"].to_numpy(), b["key"].to_numpy()) for b in batches]
        if not rows:
            return
        ids, prints, mask_no, key = (np.concatenate(c) for c in zip(*rows))
        for number in np.unique(mask_no):
            here = np.flatnonzero(mask_no == number)
            _, group, size = np.unique(key[here], return_inverse=True, return_counts=True)
            here = here[size[group] > 1]
            here = here[np.argsort(ids[here], kind="stable")]
            labels = np.arange(len(here))
            for a, b in GrayIndex(prints[here].view(np.uint64)).links(radius):
                labels = merge_labels(labels, a, b)
            tied = np.flatnonzero(labels != np.arange(len(here)))
            if len(tied):
                yield pd.DataFrame({"a": ids[here[tied]], "b": ids[here[labels[tied]]]})

    return run


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Fingerprint and component of every document, linking fingerprints at most ``radius`` bits apart.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id that links reach.  Null texts count as empty, and all texts
    without words share fingerprint zero.  Rows that repeat an id stay separate
    rows.  A row without an id takes the component of its fingerprint, which is
    null if no row with that fingerprint has an id.

    Equal fingerprints become one row before the search.  Each distinct one is
    sent to a few groups that share most of its bits, so a group holds a
    bounded number of fingerprints whatever the corpus looks like, and every
    pair within the radius meets in at least one of them.  A group returns a
    spanning set of its links, never all pairs.
    """
    spark = documents.sparkSession
    hashed = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, shingle)).astype("int64"), T.LongType())
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), hashed(F.col("text")).alias("print"))
    prints = spark.read.parquet(write_table(rows, "fingerprints"))
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("id"))
    distinct = spark.read.parquet(write_table(distinct, "distinct-fingerprints"))

    masks = [m - (1 << 64) if m >> 63 else m for m in routing_masks(radius)]
    routes = F.array(*[F.struct(F.lit(i).alias("mask_no"), F.col("print").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)])
    routed = distinct.where("id is not null").select("id", "print", F.inline(routes))
    links = routed.repartition("mask_no", "key").mapInPandas(_link_part(radius), "a long, b long")
    groups = connected_components(links)

    named = distinct.join(groups, "id", "left").select("print", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
