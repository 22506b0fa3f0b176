"""Connected components of link tables, and of small link sets inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.session import drop_table, write_table


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of ``a[i]`` and ``b[i]``; a group's label is its lowest position.

    ``labels`` must hold the position of each group's lowest member.
    """
    while len(a):
        la, lb = labels[a], labels[b]
        apart = la != lb
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            jumped = labels[labels]
            if np.array_equal(jumped, labels):
                break
            labels = jumped
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked id with the smallest id it can reach: columns ``id`` and ``component_id``.

    ``links`` has two id columns ``a`` and ``b``; ids without links do not
    appear in the result.  Each round points all neighbours of an id at the
    smallest of them, once from above and once from below, until every id
    points at a root.  Minima are summed before the shuffle, so a hub with very
    many links costs no more than other ids, and each round is a written table.
    """
    spark = links.sparkSession
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    path = write_table(links.where("a is not null and b is not null and a <> b").select(high, low).distinct(), "links")
    while True:
        down = spark.read.parquet(path)
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours move to the smallest neighbour.
        down = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = write_table(down, "links")
        drop_table(spark, path)
        down = spark.read.parquet(large)
        lowest = down.groupBy("a").agg(F.min("b").alias("m"))
        # Smaller neighbours and the id itself move to the smallest neighbour.
        moved = down.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        path = write_table(moved.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct(), "links")
        drop_table(spark, large)
        down = spark.read.parquet(path)
        # Done once each id has one link, to an id that has none.
        ends = down.select(F.col("a").alias("id"), F.lit(1).alias("up")).unionByName(down.select(F.col("b").alias("id"), F.lit(0).alias("up")))
        ends = ends.groupBy("id").agg(F.sum("up").alias("links"), F.min("up").alias("least"))
        if ends.where("links > 1 or links = 1 and least = 0").isEmpty():
            break
    roots = down.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return down.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(roots)
