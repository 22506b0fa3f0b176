"""Near-duplicate embeddings: exact pairs above a cosine by a cover tree of cells."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.components import connected_components, merge_labels
from tapeline.session import write_table

CELL_ROWS = 2_048
MAX_CENTERS = 512
ASSIGN_ROWS = 20_000


def unit_rows(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), dtype=np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def cover_levels(centers: np.ndarray) -> list[np.ndarray]:
    """Nested levels of a cover tree over unit vectors, from the root down to all of them.

    Level k covers every center within a distance of 2 / 2^k, and each level
    holds the ones above it.  The result gives the positions in each level.
    """
    levels, radius = [np.zeros(1, dtype=np.int64)], 2.0
    while len(levels[-1]) < len(centers):
        radius /= 2
        chosen = levels[-1].tolist()
        near = np.full(len(centers), np.inf)
        for c in chosen:
            near = np.minimum(near, np.linalg.norm(centers - centers[c], axis=1))
        while radius > 1e-3 and near.max() > radius:
            chosen.append(int(near.argmax()))
            near = np.minimum(near, np.linalg.norm(centers - centers[chosen[-1]], axis=1))
        levels.append(np.array(chosen) if radius > 1e-3 else np.arange(len(centers)))
    return levels


def near_cells(centers: np.ndarray, radii: np.ndarray, reach: float) -> Iterator[tuple[int, int]]:
    """Pairs of cells that may hold vectors within ``reach``, by dual traversal of the cover tree.

    Each node's covering radius bounds all vectors below it.  Two nodes whose
    centers are further apart than both radii and the reach are left out with
    everything below them.
    """
    levels = cover_levels(centers)
    nodes = [(c, radii[c], []) for c in range(len(centers))]
    for level in reversed(levels[:-1]):
        parents = {int(c): [int(c), 0.0, []] for c in level}
        places = centers[level]
        for node in nodes:
            distance = np.linalg.norm(places - centers[node[0]], axis=1)
            parent = parents[int(level[distance.argmin()])]
            parent[1] = max(parent[1], float(distance.min()) + node[1])
            parent[2].append(node)
        nodes = [tuple(p) for p in parents.values()]
    todo = [(nodes[0], nodes[0])]
    while todo:
        a, b = todo.pop()
        if np.linalg.norm(centers[a[0]] - centers[b[0]]) > a[1] + b[1] + reach + 1e-9:
            continue
        if not a[2] and not b[2]:
            yield min(a[0], b[0]), max(a[0], b[0])
        elif a is b:
            todo += [(x, y) for i, x in enumerate(a[2]) for y in a[2][i:]]
        else:
            todo += [(x, y) for x in a[2] or [a] for y in b[2] or [b]]


def _assign(key: tuple, rows: pd.DataFrame, centers: pd.DataFrame) -> pd.DataFrame:
    """Cell and distance to its center for each vector; without a center all share cell 0 of unknown extent."""
    if rows.empty:
        return pd.DataFrame({"id": [], "cell": [], "away": []})
    x, cell, away = unit_rows(rows["embedding"]), np.zeros(len(rows), np.int64), np.full(len(rows), 2.0)
    if len(centers):
        centers = centers.sort_values("cell")
        c = unit_rows(centers["embedding"])
        for start in range(0, len(x), 4096):
            similar = x[start : start + 4096] @ c.T
            cell[start : start + 4096] = centers["cell"].to_numpy()[similar.argmax(axis=1)]
            away[start : start + 4096] = np.sqrt(np.maximum(0, 2 - 2 * similar.max(axis=1)))
    return pd.DataFrame({"id": rows["id"], "cell": cell, "away": away})


def _pair_cells(reach: float):
    def run(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("cell").reset_index(drop=True)
        if cells["embedding"].isna().any():
            pairs = [(i, j) for i in range(len(cells)) for j in range(i, len(cells))]
        else:
            pairs = list(near_cells(unit_rows(cells["embedding"]), cells["radius"].to_numpy(), reach))
        number = cells["cell"].to_numpy()
        a, b = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        return pd.DataFrame({"space": cells["space"].iloc[0], "a": number[a], "b": number[b]})

    return run


def _compare(cosine: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", kind="stable")
        x, ids, weight, side = unit_rows(rows["embedding"]), rows["id"].to_numpy(), rows["copies"].to_numpy(), rows["side"].to_numpy()
        labels, linked = np.arange(len(x)), np.zeros(len(x), dtype=np.int64)
        # Side 0 is a block compared with itself; otherwise sides 1 and 2 are compared with each other.
        left, right = (np.arange(len(x)),) * 2 if side[0] == 0 else (np.flatnonzero(side == 1), np.flatnonzero(side == 2))
        for start in range(0, len(left), 1024):
            part = left[start : start + 1024]
            i, j = np.nonzero(x[part] @ x[right].T >= cosine)
            i, j = part[i], right[j]
            i, j = i[i != j], j[i != j]
            np.add.at(linked, i, weight[j])
            if side[0] != 0:
                np.add.at(linked, j, weight[i])
            labels = merge_labels(labels, i, j)
        found = np.flatnonzero(linked)
        return pd.DataFrame({"id": ids[found], "links": linked[found], "root": ids[labels[found]]})

    return run


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links of every vector to others of its label: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Two vectors link if their labels are equal and not null and their cosine in
    double precision is at least ``cosine``.  Null, empty and zero vectors,
    vectors with null or non-finite components, and vectors of different
    lengths link with nothing.  ``component_id`` is the smallest id reachable by
    links, itself included; ``kept`` marks the vectors that have it.  Repeated
    rows count as vectors of their own.

    Equal vectors are one row with a count before the search.  A bounded sample
    per label gives the centers of a cover tree, each vector joins the nearest
    center's cell, and cells are cut into blocks of bounded size.  Only blocks
    of cells that the tree can't rule out are compared, one pair per group, and
    each returns counts and a spanning set of links, never all pairs.
    """
    spark = embeddings.sparkSession
    v = F.col("embedding")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    usable = F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)) & F.col("vec_id").isNotNull()
    space = F.concat_ws("/", F.col("label").cast("string"), F.size(v).cast("string")).alias("space")
    rows = embeddings.where(usable).select(space, F.col("vec_id").alias("id"), v)
    distinct = rows.groupBy("space", "embedding").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = spark.read.parquet(write_table(distinct, "distinct-vectors"))

    sizes = distinct.groupBy("space").agg(F.count("*").alias("rows"))
    wanted = F.least(F.lit(MAX_CENTERS), F.ceil(F.col("rows") / CELL_ROWS))
    sized = distinct.join(sizes, "space").withColumn("turn", F.pmod(F.xxhash64("id"), F.lit(1 << 30)))
    centers = sized.where(F.col("turn") < wanted / F.col("rows") * (1 << 30))
    centers = centers.select("space", F.col("id").alias("cell"), "embedding", F.ceil(F.col("rows") / ASSIGN_ROWS).alias("salts"))
    centers = spark.read.parquet(write_table(centers, "cell-centers"))

    salted = sized.select("space", "id", "embedding", F.pmod(F.xxhash64("id", F.lit(1)), F.ceil(F.col("rows") / ASSIGN_ROWS)).alias("salt"))
    copied = centers.select("space", "cell", "embedding", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"))
    cells = salted.groupBy("space", "salt").cogroup(copied.groupBy("space", "salt"))
    cells = spark.read.parquet(write_table(cells.applyInPandas(_assign, "id long, cell long, away double"), "cells"))

    member = distinct.join(cells, "id")
    extent = member.groupBy("space", "cell").agg(F.max("away").alias("radius"), F.ceil(F.count("*") / (2 * CELL_ROWS)).alias("blocks"))
    extent = spark.read.parquet(write_table(extent, "cell-extents"))
    known = extent.join(centers.select("space", "cell", "embedding"), ["space", "cell"], "left")
    reach = float(np.sqrt(2 - 2 * cosine))
    near = known.groupBy("space").applyInPandas(_pair_cells(reach), "space string, a long, b long")
    counts = extent.select("space", "cell", "blocks")
    near = near.join(counts.toDF("space", "a", "a_blocks"), ["space", "a"]).join(counts.toDF("space", "b", "b_blocks"), ["space", "b"])
    near = near.withColumn("m", F.explode(F.sequence(F.lit(0), F.col("a_blocks") - 1)))
    near = near.withColumn("n", F.explode(F.sequence(F.lit(0), F.col("b_blocks") - 1))).where("a <> b or m <= n")
    same = (F.col("a") == F.col("b")) & (F.col("m") == F.col("n"))
    sides = F.when(same, F.array(F.struct(F.col("a").alias("cell"), F.col("m").alias("block"), F.lit(0).alias("side")))).otherwise(
        F.array(F.struct(F.col("a").alias("cell"), F.col("m").alias("block"), F.lit(1).alias("side")),
                F.struct(F.col("b").alias("cell"), F.col("n").alias("block"), F.lit(2).alias("side")))
    )
    meets = near.select("space", "a", "b", "m", "n", F.inline(sides))

    blocks = member.join(counts, ["space", "cell"]).withColumn("block", F.pmod(F.xxhash64("id", F.lit(2)), F.col("blocks")))
    compared = blocks.join(meets, ["space", "cell", "block"]).select("space", "a", "b", "m", "n", "side", "id", "copies", "embedding")
    found = compared.groupBy("space", "a", "b", "m", "n").applyInPandas(_compare(cosine), "id long, links long, root long")
    found = spark.read.parquet(write_table(found, "vector-links"))

    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = distinct.join(links, "id", "left").join(groups, "id", "left").select(
        "space", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    every = embeddings.select(F.when(usable, space).alias("space"), v, "vec_id")
    component = F.coalesce("component_id", "vec_id")
    return every.join(named, ["space", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.cast("long").alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
