"""Streaming totals and store loads built on micro-batches.

Each micro-batch is processed with the batch operators inside
``foreachBatch`` and its output is written once per batch id, so a restart
that replays a batch adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.functions.times import utc_date
from tapeline.operators import calendar
from tapeline.operators.calendar import with_new_ids
from tapeline.sources.store import StoredTable
from tapeline.streaming.sources import BatchLog
from tapeline.streaming.trades import DEFAULT_LATENESS_US, on_time, timed_lines

DAILY_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("pnl", T.DoubleType()), T.StructField("trades", T.LongType())]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("lines", T.LongType()),
        T.StructField("quantity", T.DoubleType()),
    ]
)
TRADE_STORE_KEY = ["timestamp", "account", "simulation_id", "strategy_permutation"]
# New trades are numbered in this order.
NEW_TRADE_ORDER = [*TRADE_STORE_KEY, "direction"]


def daily_delta(bursts: DataFrame) -> DataFrame:
    return bursts.groupBy(utc_date("timestamp").alias("date")).agg(
        F.sum("pnl").alias("pnl"), F.count(F.lit(1)).alias("trades")
    )


def run_daily_pnl_stream(bursts: DataFrame, log: BatchLog, checkpoint: str) -> None:
    """Per-day PnL deltas of each micro-batch of clean bursts, written once per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(daily_delta(batch), batch_id)

    (
        bursts.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def total_daily_pnl(log: BatchLog) -> DataFrame:
    deltas = log.read(DAILY_SCHEMA)
    return deltas.groupBy("date").agg(F.sum("pnl").alias("pnl"), F.sum("trades").cast("long").alias("trades"))


def hourly_delta(lines: DataFrame, lateness_us: int = DEFAULT_LATENESS_US) -> DataFrame:
    """Fill lines and quantity per (account, UTC hour) of one micro-batch; repeats count again."""
    usable = on_time(timed_lines(lines), lateness_us).where(F.col("account").isNotNull())
    return usable.groupBy("account", F.window("time", "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity")
    )


def run_hourly_fill_stream(lines: DataFrame, log: BatchLog, checkpoint: str, lateness_us: int = DEFAULT_LATENESS_US) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(hourly_delta(batch, lateness_us), batch_id)

    (
        lines.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def total_hourly_fills(log: BatchLog) -> DataFrame:
    deltas = log.read(HOURLY_SCHEMA)
    return deltas.groupBy("account", "hour_start").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("quantity").alias("quantity")
    )


def ingest_feed_batch(feed: DataFrame, store: StoredTable, batch_name: str) -> None:
    """Inserts one batch of raw calendar records into ``store``: first per (time, name) in
    fetch order, and only keys the store does not hold yet."""
    if store.has_batch(batch_name):
        return
    normalized = calendar.normalize_calendar_feed(feed, keep_fetch_order=True)
    stored = store.read()
    fresh = calendar.calendar_insert_candidates(normalized, stored)
    max_id = stored.agg(F.max("id")).first()[0] or 0
    rows = with_new_ids(fresh, max_id, ["fetched_at", "record_id"]).withColumn("created_at", F.current_timestamp())
    store.append(rows, batch_name)


def run_calendar_stream(feed: DataFrame, store: StoredTable, checkpoint: str) -> None:
    """Ingests the feed micro-batch by micro-batch; later fetches never change an inserted event."""

    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_feed_batch(batch, store, f"stream-{batch_id:012d}")

    (
        feed.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def load_trades_batch(bursts: DataFrame, store: StoredTable, held_keys: DataFrame, batch_name: str) -> None:
    """Appends the bursts whose (time, account, simulation, strategy) is not in ``held_keys``."""
    if store.has_batch(batch_name):
        return
    fresh = bursts.join(held_keys, TRADE_STORE_KEY, "left_anti")
    max_id = store.read().agg(F.max("id")).first()[0] or 0
    rows = with_new_ids(fresh, max_id, NEW_TRADE_ORDER).withColumn("created_at", F.current_timestamp())
    store.append(rows, batch_name)


def run_trade_load_stream(bursts: DataFrame, store: StoredTable, held_keys: DataFrame, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        load_trades_batch(batch, store, held_keys, f"stream-{batch_id:012d}")

    (
        bursts.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
