"""Scans over one total order without putting the whole order in one task.

Many trade features are defined over a single global timeline: a row's
position, the previous w rows, running totals, or the number of rows in a
look-back span.  A plain ``Window.orderBy`` without a partition key would run
in one task.  The helpers here keep the work spread out:

* ``global_position``: range-partition on the order (Spark samples balanced
  boundaries, so a hot key or busy hour is split across tasks), count each
  partition, and add the exclusive running total of the counts.
* ``with_neighbors``: cut positions into blocks of a fixed row count and copy
  the few rows a frame needs from the neighbouring block, so row frames run
  per block.
* ``running_totals`` and ``running_sum_with_peak``: scan each block, then carry
  block totals forward through a table with one row per block.
* ``count_in_lookback``: the number of earlier rows within a time span, from
  running counts per slot of time, so its cost does not grow with the span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.session import materialize, shuffle_partitions

# Rows per block for block-wise frames and scans.  A block is one unit of
# work; the carry table has one row per block.
DEFAULT_BLOCK_ROWS = 1_000_000

# monotonically_increasing_id keeps the partition index above bit 33 and the
# row's index within the partition below it.
_PARTITION_SHIFT = 33


def _cols(order: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def positions(
    df: DataFrame, order: Sequence, out: str = "position", partitions: int | None = None
) -> tuple[DataFrame, int]:
    """Adds the zero-based position of each row in ``order`` (a total order); also returns the row count.

    The rows are range-partitioned on the order and sorted in each partition.
    A row's position is the number of rows in earlier partitions plus its
    index inside its partition.  The result does not depend on the partition
    count.
    """
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    order_cols = _cols(order)
    # The range sampler and the shuffle both read the input; keep it for the
    # second read instead of computing it twice.
    cached_before = df.storageLevel.useMemory or df.storageLevel.useDisk
    kept = df if cached_before else df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (
        kept.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id()
            - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT),
        )
    )
    # The partition counts and the rows must come from one range exchange:
    # two exchanges would sample their bounds separately, and after a shuffle
    # the input order (and so the sample) is not deterministic.  Writing the
    # rows once fixes each row's partition and index and cuts the lineage.
    ranged = materialize(ranged, "ordered")
    if not cached_before:
        kept.unpersist()
    # One count per range partition: a bounded list.
    counts = dict(ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("c")).collect())
    offsets, total = [], 0
    for part in range(n):
        offsets.append(total)
        total += counts.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_part") + 1)
    return ranged.select(*df.columns, (offset + F.col("_local")).alias(out)), total


def global_position(
    df: DataFrame, order: Sequence, out: str = "position", partitions: int | None = None
) -> DataFrame:
    """Adds the zero-based position of each row in ``order`` (see ``positions``)."""
    return positions(df, order, out, partitions)[0]


def auto_block_rows(spark, rows: int, lookback: int = 1) -> int:
    """Rows per block for ``rows`` rows: about two blocks per shuffle partition,
    never more than DEFAULT_BLOCK_ROWS and never fewer than the frame needs."""
    per = -(-rows // (2 * shuffle_partitions(spark))) if rows else 1
    return max(lookback, 1, min(DEFAULT_BLOCK_ROWS, per))


def block_of(position: str, block_rows: int) -> Column:
    return F.floor(F.col(position) / F.lit(block_rows))


def with_neighbors(
    df: DataFrame,
    position: str,
    before: int = 0,
    after: int = 0,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Groups rows into position blocks, each with the ``before`` rows ahead of it and
    the ``after`` rows behind it copied in.

    Adds ``_blk`` (the block) and ``_home`` (false on copies) and partitions by
    ``_blk``.  Evaluate row frames with ``Window.partitionBy("_blk").orderBy(position)``
    and then keep ``_home`` rows.
    """
    if block_rows < max(before, after, 1):
        raise ValueError("block_rows must be at least the frame size")
    p = F.col(position)
    blk = block_of(position, block_rows)
    offset = p - blk * F.lit(block_rows)
    entries = [F.struct(blk.alias("b"), F.lit(True).alias("h"))]
    if before:
        entries.append(
            F.when(offset >= block_rows - before, F.struct((blk + 1).alias("b"), F.lit(False).alias("h")))
        )
    if after:
        entries.append(
            F.when(offset < after, F.struct((blk - 1).alias("b"), F.lit(False).alias("h")))
        )
    placed = df.withColumn(
        "_nb", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull()))
    )
    return (
        placed.withColumn("_blk", F.col("_nb.b"))
        .withColumn("_home", F.col("_nb.h"))
        .drop("_nb")
        .repartition(shuffle_partitions(df.sparkSession), "_blk")
    )


def block_window(position: str, by: Sequence[str] = ()) -> Window:
    return Window.partitionBy(*by, "_blk").orderBy(position)


def _rows_of(df: DataFrame, position: str) -> int:
    """Block size for a positioned frame that has no blocks yet, from its largest position."""
    if "_blk" in df.columns:
        return DEFAULT_BLOCK_ROWS
    top = df.agg(F.max(position)).first()[0]
    return auto_block_rows(df.sparkSession, 0 if top is None else top + 1)


def _blocked(df: DataFrame, position: str, block_rows: int) -> DataFrame:
    if "_blk" in df.columns:
        return df
    return df.withColumn("_blk", block_of(position, block_rows)).repartition(
        shuffle_partitions(df.sparkSession), "_blk"
    )


def running_totals(
    df: DataFrame,
    position: str,
    values: dict[str, Column],
    by: Sequence[str] = (),
    block_rows: int | None = None,
) -> DataFrame:
    """Adds inclusive running sums of ``values`` in position order, restarting per ``by``.

    Nulls add nothing.  Rows of one ``by`` group must be contiguous in the
    position order.  Each block is summed locally, then block totals are carried
    forward through a table with one row per (group, block).
    """
    staged = _blocked(df, position, block_rows or _rows_of(df, position))
    local = Window.partitionBy(*by, "_blk").orderBy(position).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    for name, expr in values.items():
        staged = staged.withColumn(f"_loc_{name}", F.sum(F.coalesce(expr, F.lit(0))).over(local))
    totals = staged.groupBy(*by, "_blk").agg(
        *[F.sum(F.coalesce(expr, F.lit(0))).alias(f"_tot_{name}") for name, expr in values.items()]
    )
    earlier = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *by,
        "_blk",
        *[
            F.coalesce(F.sum(f"_tot_{name}").over(earlier), F.lit(0)).alias(f"_off_{name}")
            for name in values
        ],
    )
    joined = staged.join(carry, [*by, "_blk"], "left")
    out = joined
    for name in values:
        out = out.withColumn(name, F.col(f"_off_{name}") + F.col(f"_loc_{name}"))
    return out.drop(*[f"_loc_{n}" for n in values], *[f"_off_{n}" for n in values])


def running_sum_with_peak(
    df: DataFrame,
    position: str,
    value: Column,
    sum_out: str,
    peak_out: str,
    by: Sequence[str] = (),
    block_rows: int | None = None,
) -> DataFrame:
    """Adds the running sum of ``value`` and the running maximum of that sum, per ``by``."""
    staged = _blocked(df, position, block_rows or _rows_of(df, position))
    local = Window.partitionBy(*by, "_blk").orderBy(position).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    v = F.coalesce(value, F.lit(0))
    staged = staged.withColumn("_lsum", F.sum(v).over(local))
    staged = staged.withColumn("_lmax", F.max("_lsum").over(local))
    totals = staged.groupBy(*by, "_blk").agg(
        F.sum(v).alias("_tsum"), F.max("_lsum").alias("_tmax")
    )
    earlier = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *by,
        "_blk",
        "_tmax",
        F.coalesce(F.sum("_tsum").over(earlier), F.lit(0)).alias("_off"),
    ).select(
        *by,
        "_blk",
        "_off",
        F.max(F.col("_off") + F.col("_tmax")).over(earlier).alias("_carry_peak"),
    )
    joined = staged.join(carry, [*by, "_blk"], "left")
    return (
        joined.withColumn(sum_out, F.col("_off") + F.col("_lsum"))
        .withColumn(
            peak_out,
            F.greatest(F.col("_off") + F.col("_lmax"), F.col("_carry_peak")),
        )
        .drop("_lsum", "_lmax", "_off", "_carry_peak")
    )


def running_greatest(df: DataFrame, position: str, value: str, out: str, block_rows: int | None = None) -> DataFrame:
    """Adds the greatest ``value`` up to and including each row, in position order; structs compare field by field."""
    staged = _blocked(df, position, block_rows or _rows_of(df, position))
    local = Window.partitionBy("_blk").orderBy(position).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per block.
    tops = staged.groupBy("_blk").agg(F.max(value).alias("_top"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.select("_blk", F.max("_top").over(earlier).alias("_before"))
    joined = staged.withColumn("_here", F.max(value).over(local)).join(carry, "_blk")
    return joined.withColumn(out, F.greatest("_here", "_before")).drop("_here", "_before", "_blk")


def count_in_lookback(df: DataFrame, group: Sequence[str], time_us: str, tie: Sequence[str], span_us: int, out: str) -> DataFrame:
    """The number of rows of each row's group that come before it in (time, tie)
    order and whose time is at least its time minus ``span_us``.

    ``tie`` identifies a row within its group.  Returns ``group``, ``tie`` and ``out``.

    Time is cut into slots as long as the span, so a look-back reaches into one
    earlier slot only.  A row counts the rows before it in its own slot; a probe
    placed at ``time - span`` in the slot before counts the rows from there on.
    Both are one running count per group and slot, whatever the span holds.
    """
    is_row = F.col("_kind") == 1
    entries = F.array(*[
        F.struct((F.col(time_us) - F.lit(back)).alias("_key"), F.lit(kind).alias("_kind")) for back, kind in ((span_us, 0), (0, 1))
    ])
    placed = df.select(*group, *tie, F.inline(entries)).withColumn("_slot", F.floor(F.col("_key") / F.lit(span_us)))
    slot = Window.partitionBy(*group, "_slot")
    earlier = slot.orderBy("_key", "_kind", *tie).rowsBetween(Window.unboundedPreceding, -1)
    before = F.count_if(is_row).over(earlier)
    counted = placed.select(*group, *tie, F.when(is_row, before).otherwise(F.count_if(is_row).over(slot) - before).alias("_count"))
    return counted.groupBy(*group, *tie).agg(F.sum("_count").alias(out))


def next_distinct_value(
    df: DataFrame, column: str, out: str, by: Sequence[str] = (), partitions: int | None = None
) -> DataFrame:
    """Distinct non-null (by, value) pairs with the next greater value of the same group (null for the last)."""
    distinct = df.where(F.col(column).isNotNull()).select(*by, column).distinct()
    ranked, n = positions(distinct, [*by, column], "_p", partitions)
    nb = with_neighbors(ranked, "_p", after=1, block_rows=auto_block_rows(df.sparkSession, n, 1))
    w = block_window("_p", by)
    return (
        nb.withColumn(out, F.lead(column, 1).over(w))
        .where("_home")
        .select(*by, column, out)
    )


def group_rank(df: DataFrame, column: str, out: str, by: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Zero-based rank of each distinct non-null value of ``column`` within its group."""
    distinct = df.where(F.col(column).isNotNull()).select(*by, column).distinct()
    ranked = global_position(distinct, [*by, column], "_p", partitions)
    if not by:
        return ranked.withColumnRenamed("_p", out)
    starts = ranked.groupBy(*by).agg(F.min("_p").alias("_start"))
    return ranked.join(starts, list(by)).select(*by, column, (F.col("_p") - F.col("_start")).alias(out))
