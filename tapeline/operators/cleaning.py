"""Cleaning of raw trade-log lines.

The order of the steps matters and follows the trade-log cleaner's rules:
exact repeats are removed on the raw text first (so one instant written with
two offsets survives twice), then times are parsed to UTC, lines without a
time or an order key are dropped, follow-on fills are merged into bursts, and
bursts without any price are dropped last.  A burst's PnL is the sum of its
fills' PnL, 0 when none is known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.numbers import nan_to_null
from tapeline.functions.times import MICROS_PER_SECOND, parse_utc_instant_or_fail, utc_date
from tapeline.sources.tables import BURST_KEYS, TRADE_FIELDS

DEFAULT_BURST_GAP_MS = 500
# Bursts are formed within stretches of this length, or of this many gaps if that is longer, then joined across their edges.
SLOT_MICROS = 3600 * MICROS_PER_SECOND
GAPS_PER_SLOT = 100
# The trade fields that tell lines of one order apart.
FILL_VALUES = [c for c in TRADE_FIELDS if c not in BURST_KEYS]
CLEAN_TRADE_COLUMNS = [
    "timestamp",
    "direction",
    "price",
    "quantity",
    "pnl",
    "strategy_permutation",
    "simulation_id",
    "account",
    "timezone",
]


def nan_as_null(df: DataFrame, columns: Sequence[str] = ("price", "quantity", "pnl")) -> DataFrame:
    """Replaces NaN by null in the given numeric columns."""
    return df.select(*[nan_to_null(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def dedup_exact_lines(lines: DataFrame, *also: F.Column) -> DataFrame:
    """One row per group of lines equal in all eight trade fields.

    Nulls equal nulls and NaN equals NaN; text compares exactly.  Keeps the
    smallest ``line_id`` as ``keep_line_id`` and the group size as ``copies``,
    followed by any further aggregates given.
    The grouping aggregates partially before the shuffle, so a line repeated
    very many times costs no more than any other.
    """
    unique = lines.groupBy(*TRADE_FIELDS).agg(
        F.min("line_id").alias("keep_line_id"), F.count(F.lit(1)).alias("copies"), *also
    )
    return unique.select("keep_line_id", *[c for c in unique.columns if c != "keep_line_id"])


def removed_copies(deduped: DataFrame) -> F.Column:
    """Aggregate expression: lines removed by ``dedup_exact_lines``."""
    return (F.sum("copies") - F.count(F.lit(1))).cast("long")


def parse_trade_times(lines: DataFrame, out: str = "utc_time") -> DataFrame:
    """Adds the UTC instant of each line's timestamp text; unparseable text fails the job."""
    return lines.withColumn(out, parse_utc_instant_or_fail("timestamp", what="trade timestamp"))


def drop_incomplete_trades(lines: DataFrame) -> DataFrame:
    """Lines with a time, a price and a PnL; NaN counts as missing."""
    return lines.where(
        F.col("timestamp").isNotNull()
        & F.col("price").isNotNull()
        & ~F.isnan("price")
        & F.col("pnl").isNotNull()
        & ~F.isnan("pnl")
    )


def in_slots(lines: DataFrame, slot_us: int = SLOT_MICROS) -> DataFrame:
    """Adds ``_slot``, the stretch of time each line lies in; lines that can't join a burst are spread by their fields."""
    usable = F.col("time").isNotNull() & has_order_key()
    slot = F.floor(F.unix_micros("time") / F.lit(slot_us))
    return lines.withColumn("_slot", F.when(usable, slot).otherwise(F.xxhash64(*[c for c in TRADE_FIELDS if c in lines.columns])))


def is_repeat(*then: str) -> F.Column:
    """Whether a line ``in_slots`` equals an earlier one in all trade fields; of equal lines, the first by ``then`` is no repeat."""
    order = Window.partitionBy(*BURST_KEYS, "_slot").orderBy("time", *FILL_VALUES, *then)
    same = F.lag("_slot").over(order).isNotNull()
    for c in FILL_VALUES:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(order))
    return same


def own_columns(names: Sequence[str]) -> list[F.Column]:
    """The columns under new ids, with which Spark shuffles what several parts of a union read only once."""
    return [F.col(c).alias(c) for c in names]


def _merge_stretches(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], end: str, gap_us: int, aggregates: Sequence[F.Column]
) -> DataFrame:
    """Rows of equal ``keys``, aggregated over each stretch without a gap of more than ``gap_us``; ``order`` begins with their start."""
    ordered = Window.partitionBy(*keys).orderBy(*order)
    quiet = F.unix_micros(order[0]) - F.unix_micros(F.lag(end).over(ordered))
    flagged = rows.withColumn("_new", F.when(quiet <= gap_us, 0).otherwise(1))
    numbered = flagged.withColumn("_burst", F.sum("_new").over(ordered))
    return numbered.groupBy(*keys, "_burst").agg(*aggregates)


def merge_fills(fills: DataFrame, gap_ms: int, smallest: Sequence[str] = (), drop_repeats: bool = False) -> DataFrame:
    """One row per burst: per key, in time order, a fill more than the gap after the one before starts a new burst.

    ``fills`` has the burst keys and ``time``.  Returns the keys, ``start``,
    ``last`` (times of the first and last fill), ``lines``, the mean known
    ``price``, the sums of known ``quantity`` and ``pnl`` (0 if none), the
    smallest value of each column in ``smallest``, and ``repeats``.  With
    ``drop_repeats``, lines equal in all trade fields count once, and
    ``repeats`` is the number of the others.  Lines without a time or key come
    out in rows without one.

    Fills are sorted once, within stretches of time of each key, so a busy key
    is spread over many tasks, and repeats lie side by side.  Only bursts that
    reach to within the gap of a stretch's end can continue in another one;
    these few alone are shuffled again.
    """
    if gap_ms <= 0:
        raise ValueError("the burst gap must be positive")
    gap_us = gap_ms * 1000
    slot_us = max(SLOT_MICROS, GAPS_PER_SLOT * gap_us)
    slotted, once = in_slots(fills, slot_us), F.lit(True)
    if drop_repeats:
        slotted, once = slotted.withColumn("_repeat", is_repeat()), ~F.col("_repeat")
    known = {c: F.when(once, F.col(c)) for c in ("price", "quantity", "pnl")}
    parts = _merge_stretches(
        slotted, [*BURST_KEYS, "_slot"], ["time", *(FILL_VALUES if drop_repeats else [])], "time", gap_us,
        [F.min("time").alias("start"), F.max("time").alias("last"), F.count_if(once).alias("lines"),
         F.sum(known["price"]).alias("price_sum"), F.count(known["price"]).alias("prices"),
         F.sum(known["quantity"]).alias("quantity"), F.sum(known["pnl"]).alias("pnl"), F.count_if(~once).alias("repeats"),
         *[F.min(c).alias(c) for c in smallest]],
    ).drop("_slot", "_burst")
    from_start, to_last = (F.pmod(F.unix_micros(c), F.lit(slot_us)) for c in ("start", "last"))
    at_edge = F.coalesce((from_start < gap_us) | (to_last >= slot_us - gap_us), F.lit(False))
    sums = ["lines", "price_sum", "prices", "quantity", "pnl", "repeats"]
    joined = _merge_stretches(
        parts.where(at_edge), BURST_KEYS, ["start"], "last", gap_us,
        [F.min("start").alias("start"), F.max("last").alias("last"), *[F.sum(c).alias(c) for c in sums],
         *[F.min(c).alias(c) for c in smallest]],
    ).drop("_burst")
    return parts.where(~at_edge).select(*own_columns(parts.columns)).unionByName(joined).select(
        *BURST_KEYS, "start", "last", "lines", F.try_divide("price_sum", "prices").alias("price"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("quantity", "pnl")], *smallest, "repeats",
    )


def merge_bursts(lines: DataFrame, gap_ms: int = 30 * 60 * 1000) -> DataFrame:
    """Merges follow-on fills of one (account, simulation, strategy, side) into bursts.

    Input is every raw line, with no repeat removal.  Lines without a time or
    with a null key are left out.  Per burst: earliest time, line count, mean of
    known prices, sum of known quantities (0 if none) and of known PnL (0 if none).
    """
    timed = nan_as_null(parse_trade_times(lines, "time"))
    return merge_fills(usable_fills(timed), gap_ms).select(
        *BURST_KEYS, F.col("start").alias("start_time"), "lines", "price", "quantity", "pnl"
    )


def has_order_key() -> F.Column:
    cond = F.lit(True)
    for k in BURST_KEYS:
        cond = cond & F.col(k).isNotNull()
    return cond


def usable_fills(timed: DataFrame) -> DataFrame:
    """Lines that can join a burst: those with a ``time`` and all burst keys."""
    return timed.where(F.col("time").isNotNull() & has_order_key())


def clean_bursts(lines: DataFrame, gap_ms: int = DEFAULT_BURST_GAP_MS, smallest: Sequence[str] = ()) -> DataFrame:
    """Bursts of the raw lines without exact repeats (see ``merge_fills``).

    ``smallest`` names further columns of the lines whose smallest value over a
    burst's lines, repeats included, is kept.
    """
    return merge_fills(usable_fills(parse_trade_times(nan_as_null(lines), "time")), gap_ms, smallest, drop_repeats=True)


def bursts_to_trades(bursts: DataFrame, *also: str) -> DataFrame:
    """One trade per burst at its earliest time, with any further burst columns named.

    Bursts without a known price are kept here with a null price; use
    ``complete_trades`` to drop them.
    """
    trades = bursts.withColumn("timestamp", F.col("start")).withColumn("timezone", F.lit("UTC"))
    return trades.select(*CLEAN_TRADE_COLUMNS, *also)


def complete_trades(trades: DataFrame) -> DataFrame:
    """Trades with a time, a price and a PnL."""
    return trades.where(
        F.col("timestamp").isNotNull() & F.col("price").isNotNull() & F.col("pnl").isNotNull()
    )


def clean_trades(lines: DataFrame, gap_ms: int = DEFAULT_BURST_GAP_MS, account: str | None = None) -> DataFrame:
    """Raw trade lines to one clean UTC row per burst, without repeats or incomplete trades.

    ``account`` keeps only that account's trades.  Repeats and bursts never span
    accounts, so only its lines are read and cleaned.
    """
    if account is not None:
        lines = lines.where(F.col("account") == F.lit(account))
    return complete_trades(bursts_to_trades(clean_bursts(lines, gap_ms)))


def rejected_lines(lines: DataFrame, gap_ms: int = DEFAULT_BURST_GAP_MS) -> DataFrame:
    """Every line cleaning removes: ``line_id``, the eight trade fields, ``reason`` and ``burst``.

    Reasons in order: ``duplicate`` (exact repeats), ``null_time``, ``null_key``
    (a null account, simulation, strategy or side) and ``no_price`` (the lines of
    bursts without a known price).  ``burst`` is the smallest line id in the burst
    of a ``no_price`` line and is null for the other reasons.
    """
    timed = parse_trade_times(nan_as_null(lines), "time").select("line_id", *TRADE_FIELDS, "time")
    usable = F.col("time").isNotNull() & has_order_key()
    no_burst = F.lit(None).cast("long").alias("burst")
    columns = ["line_id", *TRADE_FIELDS]

    def marked(some: DataFrame) -> DataFrame:
        return in_slots(some).withColumn("_repeat", is_repeat("line_id"))

    fills, others = timed.where(usable), marked(timed.where(~usable))
    repeated = [some.where("_repeat").select(*own_columns(columns)) for some in (marked(fills), others)]
    repeats = repeated[0].unionByName(repeated[1]).select(*columns, F.lit("duplicate").alias("reason"), no_burst)
    reason = F.when(F.col("time").isNull(), "null_time").otherwise("null_key").alias("reason")
    unusable = others.where("not _repeat").select(*columns, reason, no_burst)

    # Lines of a burst without a price have none themselves, so only such lines look for their burst, hour by hour.
    bursts = merge_fills(fills, gap_ms, ["line_id"], drop_repeats=True).where(F.col("price").isNull())
    first, last = (F.floor(F.unix_micros(c) / F.lit(SLOT_MICROS)) for c in ("start", "last"))
    bursts = bursts.select(
        *BURST_KEYS, "start", "last", F.col("line_id").alias("burst"), F.explode(F.sequence(first, last)).alias("_slot")
    )
    unpriced = marked(fills.where(F.col("price").isNull())).where("not _repeat")
    unpriced = unpriced.join(bursts, [*BURST_KEYS, "_slot"]).where(F.col("time").between(F.col("start"), F.col("last")))
    unpriced = unpriced.select(*columns, F.lit("no_price").alias("reason"), "burst")
    return repeats.unionByName(unusable).unionByName(unpriced)


# Reject reasons in the order cleaning applies them.
REJECT_REASONS = ["duplicate", "null_time", "null_key", "no_price"]


def reject_counts(rejected: DataFrame) -> DataFrame:
    """Counts per reason of a ``rejected_lines`` table: lines, but bursts for ``no_price``.

    All four reasons appear, in order, with 0 where nothing was rejected.
    """
    spark = rejected.sparkSession
    per_reason = rejected.groupBy("reason").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_distinct("burst").alias("_bursts")
    )
    reasons = spark.createDataFrame(
        list(zip(REJECT_REASONS, range(len(REJECT_REASONS)))), "reason string, _order int"
    )
    count = F.when(F.col("reason") == "no_price", F.col("_bursts")).otherwise(F.col("_lines"))
    return (
        reasons.join(F.broadcast(per_reason), "reason", "left")
        .select("reason", F.coalesce(count, F.lit(0)).cast("long").alias("count"), "_order")
        .orderBy("_order")
        .drop("_order")
    )


def cleaning_rejects(lines: DataFrame, gap_ms: int = DEFAULT_BURST_GAP_MS) -> tuple[DataFrame, DataFrame]:
    """What cleaning removes: (counts per reason, rejected lines with their reason and burst).

    The counts are computed from the rejected lines; a job that keeps the lines
    should write them once and count the written table (see ``reject_counts``).
    """
    rejected = rejected_lines(lines, gap_ms)
    return reject_counts(rejected), rejected


# Upper bounds, in seconds and inclusive, of the arrival-delay bands: one
# second, one minute, one hour and one day.
ARRIVAL_BANDS = [("within_1s", 1), ("within_1m", 60), ("within_1h", 3600), ("within_1d", 86400)]


def arrival_delay_profile(lines: DataFrame) -> DataFrame:
    """How long after their fill time raw lines arrive, per UTC fill date.

    The delay is ``ingested_at`` minus the parsed fill time.  Each line falls
    in one band: ``early`` (arrived before its fill time), the inclusive bands
    of ``ARRIVAL_BANDS`` (each above the previous bound), ``later`` (over a
    day) or ``unknown`` (no fill time or no arrival time; these lines have a
    null date unless only the arrival time is missing).  Also the date's line
    count and largest delay in seconds.  One partial aggregation per date.
    """
    timed = parse_trade_times(lines, "_time")
    delay = F.unix_micros("ingested_at") - F.unix_micros("_time")
    known = F.col("_time").isNotNull() & F.col("ingested_at").isNotNull()
    band_counts = [F.count_if(known & (delay < 0)).alias("early")]
    lower = 0
    for name, seconds in ARRIVAL_BANDS:
        upper = seconds * MICROS_PER_SECOND
        low_ok = (delay >= 0) if lower == 0 else (delay > lower)
        band_counts.append(F.count_if(known & low_ok & (delay <= upper)).alias(name))
        lower = upper
    band_counts.append(F.count_if(known & (delay > lower)).alias("later"))
    band_counts.append(F.count_if(~known).alias("unknown"))
    return (
        timed.withColumn("fill_date", F.when(F.col("_time").isNotNull(), utc_date("_time")))
        .groupBy("fill_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            *band_counts,
            (F.max(F.when(known, delay)) / F.lit(float(MICROS_PER_SECOND))).alias("max_delay_seconds"),
        )
    )
