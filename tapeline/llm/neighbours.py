"""Nearest vectors by randomly rotated one-bit codes with error bounds, reranked exactly."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.llm.blocks import query_blocks
from tapeline.session import write_table

# Short vectors are rotated into more dimensions, as each bit narrows the error bound.
LEAST_BITS = 256
# The bound holds for an estimate this many deviations off.
DEVIATIONS = 3.0
ROWS_AT_ONCE = 2_048
PAIRS_AT_ONCE = 1 << 16
INDEX = "vec_id long, embedding array<double>, size int, code binary, norm double, agreement double"


@cache
def rotation(size: int) -> np.ndarray:
    """A random rotation of vectors of one length into at least as many dimensions, the same in every task."""
    bits = -(-max(size, LEAST_BITS) // 64) * 64
    return np.linalg.qr(np.random.default_rng(size).normal(size=(bits, size)))[0].T


def encode(vectors: np.ndarray, center: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors around ``center``, their lengths, and how well the signs agree with them.

    The agreement is the inner product of a vector's direction with the unit
    vector that its signs stand for.  It corrects estimates made from the signs.
    """
    turned = (vectors - center) @ rotation(vectors.shape[1])
    norm = np.linalg.norm(turned, axis=1)
    agreement = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]) / np.where(norm > 0, norm, 1)
    return np.packbits(turned > 0, axis=1), norm, np.where(norm > 0, agreement, 1)


def distance_bounds(
    code: np.ndarray, norm: np.ndarray, agreement: np.ndarray, turned: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Likely least and greatest squared distance of every coded vector to every rotated query of the given length."""
    bits = turned.shape[1]
    signs = np.unpackbits(code, axis=1).astype(np.float32) * 2 - 1
    product = (signs @ turned.T.astype(np.float32)) / np.sqrt(bits) * (norm / agreement)[:, None]
    spread = DEVIATIONS * np.sqrt(np.maximum(0, 1 - agreement**2) / (bits - 1)) / agreement * norm
    middle = norm[:, None] ** 2 + length**2 - 2 * product
    reach = 2 * spread[:, None] * length + 1e-5 * (norm[:, None] + length) ** 2
    return middle - reach, middle + reach


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of ``a`` to the same row of ``b``, in double precision."""
    return np.sqrt(((a - b) ** 2).sum(axis=1))


def _first_copies(ids: np.ndarray, vectors: np.ndarray, copies: int) -> np.ndarray:
    """Places of the vectors, of equal ones only the ``copies`` smallest ids, as no other can rank."""
    order = np.argsort(ids, kind="stable")
    rows = np.ascontiguousarray(vectors[order]).view([("", vectors.dtype)] * vectors.shape[1]).ravel()
    _, group = np.unique(rows, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    sizes = np.bincount(group)
    turn = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return order[by_group[turn < copies]]


def _index(centers: dict[int, np.ndarray]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                code, norm, agreement = encode(np.array(rows["embedding"].tolist(), dtype=np.float64), centers[size])
                yield rows.assign(code=[c.tobytes() for c in code], norm=norm, agreement=agreement)

    return run


def _sum_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for size, rows in batch.groupby("size"):
            sums[size] = sums.get(size, 0) + np.array(rows["embedding"].tolist(), dtype=np.float64).sum(axis=0)
    for size, total in sums.items():
        yield pd.DataFrame({"size": size, "at": np.arange(size), "total": total})


class Nearest:
    """The ``k`` nearest vectors of each query of one length so far, equal distances by smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, center: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.turned = (vectors - center) @ rotation(vectors.shape[1])
        self.length = np.linalg.norm(self.turned, axis=1)
        self.found = pd.DataFrame({"query": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0)})
        self.limit = np.full(len(ids), np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray, code: np.ndarray, norm: np.ndarray, agreement: np.ndarray) -> None:
        """Compare exactly the vectors whose least distance is within reach of the k-th best so far."""
        low, high = distance_bounds(code, norm, agreement, self.turned, self.length)
        limit = self.limit**2 * (1 + 1e-9)
        if len(ids) > self.k:
            # One more than k, as the query itself may be among them.
            limit = np.minimum(limit, np.partition(high, self.k, axis=0)[self.k])
        row, query = np.nonzero(~(low > limit))
        other = ids[row] != self.ids[query]
        row, query = row[other], query[other]
        parts = [self.found]
        for start in range(0, len(row), PAIRS_AT_ONCE):
            r, q = row[start : start + PAIRS_AT_ONCE], query[start : start + PAIRS_AT_ONCE]
            score = distances(vectors[r], self.vectors[q])
            near = score <= self.limit[q]
            parts.append(pd.DataFrame({"query": q[near], "vec_id": ids[r[near]], "score": score[near]}))
        found = pd.concat(parts).sort_values(["query", "score", "vec_id"])
        turn = found.groupby("query").cumcount()
        self.found = found[turn < self.k]
        last = found[turn == self.k - 1]
        self.limit[last["query"]] = last["score"]


def _search(queries: pd.DataFrame, centers: dict[int, np.ndarray], k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nearest = {
            size: Nearest(rows["vec_id"].to_numpy(), np.array(rows["embedding"].tolist(), dtype=np.float64), centers[size], k)
            for size, rows in queries.groupby("size")
        }
        for batch in batches:
            for size, rows in batch.groupby("size"):
                if size not in nearest:
                    continue
                for start in range(0, len(rows), ROWS_AT_ONCE):
                    part = rows.iloc[start : start + ROWS_AT_ONCE]
                    ids, vectors = part["vec_id"].to_numpy(), np.array(part["embedding"].tolist(), dtype=np.float64)
                    kept = _first_copies(ids, vectors, k + 1)
                    code = np.frombuffer(b"".join(part["code"]), np.uint8).reshape(len(part), -1)
                    norm, agreement = part["norm"].to_numpy(), part["agreement"].to_numpy()
                    nearest[size].add(ids[kept], vectors[kept], code[kept], norm[kept], agreement[kept])
        for best in nearest.values():
            yield pd.DataFrame({"query_id": best.ids[best.found["query"]], "vec_id": best.found["vec_id"], "score": best.found["score"]})

    return run


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors nearest to each query vector: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``.  The score is the Euclidean
    distance in double precision, equal ones rank by smaller ``vec_id``.  A row
    with the query's own id is never its neighbour.  Rows without an id, null,
    empty and zero vectors, and vectors with null or non-finite components take
    no part.  Vectors of another length than the query's are not compared.
    Repeated query rows count once.  A query with fewer than ``k`` candidates
    gets them all.

    Every vector is indexed by the signs of its random rotation, one bit each,
    and two numbers that correct what the signs estimate.  A query gets bounds
    of its distance to every vector from these, and only vectors whose bound is
    within the k-th best distance are compared exactly.  The bounds hold for
    all but about one in a thousand pairs, so nearly all true neighbours are
    found.  Queries go to the tasks in blocks of bounded size; each task returns its
    ``k`` best per query only.
    """
    spark = embeddings.sparkSession
    v = F.col("embedding")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    columns = [F.col("vec_id").cast("long").alias("vec_id"), v.cast("array<double>").alias("embedding"), F.size(v).alias("size")]
    vectors, asked = (t.where(sound & F.col("vec_id").isNotNull()).select(columns) for t in (embeddings, queries))

    sums = vectors.select("size", "embedding").mapInPandas(_sum_vectors, "size int, at int, total double")
    sums = sums.groupBy("size", "at").agg(F.sum("total").alias("total"))
    rows = vectors.groupBy("size").agg(F.count("*").alias("rows"))
    means = sums.join(rows, "size").select("size", "at", (F.col("total") / F.col("rows")).alias("mean")).toPandas()
    centers = {int(size): part.sort_values("at")["mean"].to_numpy() for size, part in means.groupby("size")}
    index = spark.read.parquet(write_table(vectors.mapInPandas(_index(centers), INDEX), "vector-codes"))

    paths = []
    for block in query_blocks(asked.distinct(), F.col("size") * 8):
        block = block.to_pandas()
        block = block[block["size"].isin(list(centers))]
        found = index.mapInPandas(_search(block, centers, k), "query_id long, vec_id long, score double")
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        paths.append(write_table(found.select("query_id", "rank", "vec_id", "score"), "nearest-vectors"))
    return spark.read.schema("query_id long, rank int, vec_id long, score double").parquet(*paths) if paths else spark.createDataFrame(
        [], "query_id long, rank int, vec_id long, score double"
    )
