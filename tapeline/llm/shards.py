"""Assignment of rows to shards by a weighted hash tree of regions, racks and shards."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.session import write_table

# Shards as (region, rack, shard, weight).
Tree = list[tuple[int, int, int, float]]
ROWS_PER_RUN = 100_000


def regular_tree(shards: int, racks: int = 2, per_rack: int = 2) -> Tree:
    """Shards of weight 1 in racks of ``per_rack`` and regions of ``racks`` racks."""
    return [(s // (racks * per_rack), s // per_rack, s, 1.0) for s in range(shards)]


def _draw(key: Column, choices: dict[tuple, float], level: str) -> Column:
    """The choice with the highest weighted draw for a key.

    A draw is ln(u) / weight with u from a hash of the key and the choice, so a
    choice wins in proportion to its weight, and changing one weight moves keys
    only to or from that choice.
    """
    draws = []
    for name, weight in sorted(choices.items()):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(name[-1])), 11) + 0.5) / float(1 << 53)
        draws.append(F.struct((F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(name[-1]).alias("name")))
    return F.greatest(*draws)["name"] if len(draws) > 1 else draws[0]["name"]


def shard_of(key: Column, tree: Tree) -> Column:
    """Shard of a key: the region, then a rack in it, then a shard in that, each by a weighted draw.

    A node weighs what the shards below it weigh.  Where weights change, keys
    move only to or from the subtrees that hold the change.
    """
    if not tree or any(weight <= 0 for *_, weight in tree):
        raise ValueError("a tree needs shards, each of a weight above 0")

    def descend(prefix: tuple, level: int) -> Column:
        if level == 3:
            return F.lit(prefix[-1])
        weights: dict[tuple, float] = defaultdict(float)
        for *names, weight in tree:
            if tuple(names[:level]) == prefix:
                weights[tuple(names[: level + 1])] += weight
        chosen = _draw(key, weights, ("region", "rack", "shard")[level])
        below = {child: descend(child, level + 1) for child in sorted(weights)}
        first, *others = below.items()
        return reduce(lambda rest, child: F.when(chosen == child[0][-1], child[1]).otherwise(rest), others, first[1])

    return descend((), 0).cast("int")


def number_slots(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with a gapless ``slot`` from 0 within each value of ``group``.

    Each group is dealt by hash into runs of bounded size; runs are numbered
    on their own and moved up by the sizes of the runs before them.  ``rows``
    must give the same values each time it is read, as a written table does.
    """
    runs = max(1, rows.count() // ROWS_PER_RUN)
    dealt = rows.withColumn("run", F.pmod(F.xxhash64(*order), F.lit(runs)))
    window = "partition by {0} order by {1}"
    sizes = dealt.groupBy(group, "run").agg(F.count("*").alias("size"))
    before = F.expr(f"sum(size) over ({window.format(group, 'run')}) - size").alias("before")
    place = F.expr(f"row_number() over ({window.format(f'{group}, run', ', '.join(order))}) - 1")
    numbered = dealt.withColumn("place", place).join(sizes.select(group, "run", before), [group, "run"])
    return numbered.withColumn("slot", F.col("before") + F.col("place")).drop("run", "place", "before")


def assign_shards(documents: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Shard and slot of every document: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``, ``grown_shard``.

    Only ``doc_id`` and the tree decide the shard, null ids being one key like
    any other.  ``size`` is the text's UTF-8 bytes plus 1, null texts having
    none.  ``grown_shard`` is the shard in the tree ``grown``, null without one.
    Repeated rows get the same shard and slots of their own.
    """
    raw = F.coalesce("text", F.lit("")).cast("binary")
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("\0"))
    rows = documents.select(
        "doc_id",
        (F.octet_length(raw) + F.lit(1).cast("long")).alias("size"),
        F.crc32(raw).alias("text_crc32"),
        shard_of(key, tree).alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None).cast(T.IntegerType())).alias("grown_shard"),
    )
    rows = documents.sparkSession.read.parquet(write_table(rows, "shards"))
    numbered = number_slots(rows, "shard", ["doc_id", "text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
