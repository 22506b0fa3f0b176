"""Streaming jobs over the trade log and the calendar feed of a data folder.

Each job streams what the table holds, in order of arrival where that matters,
with ``trigger(availableNow=True)``, so it processes what has arrived and
stops; run again with the same output folder it resumes from its checkpoints.
Started in a new folder, as the jobs here do, and with the open bursts of the
drained input added, it gives final results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import utc_date
from tapeline.operators import calendar as cal_ops
from tapeline.operators import cleaning
from tapeline.plans.calendar_jobs import calendar_store
from tapeline.plans.load_jobs import NEW_TRADE_COLUMNS, trade_store
from tapeline.plans.sqlparts import CLEAN_BURSTS, CLEAN_TRADES, INSERTED_FEED
from tapeline.plans.trade_jobs import write_table
from tapeline.session import new_run_dir
from tapeline.sources.tables import (
    BURST_KEYS,
    TRADE_FILLS_SCHEMA,
    read_calendar_feed,
    read_trade_fills,
    read_trade_store,
)
from tapeline.sources.versions import VersionedTable
from tapeline.streaming import incremental, loads, trades
from tapeline.streaming.sources import SLICE_ROWS, BatchLog, arrival_slices, table_stream

TRADE_FILES = "trade_fills"


def fill_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, TRADE_FILES, TRADE_FILLS_SCHEMA)


def clean_fill_stream(spark: SparkSession, data_dir: str, out: str, slice_rows: int = SLICE_ROWS) -> None:
    """Runs the cleaning stream over the trade log, in order of arrival, into ``out``."""
    for lines in arrival_slices(read_trade_fills(spark, data_dir), "ingested_at", f"{out}/arrivals", slice_rows):
        trades.run_clean_trade_stream(spark, lines, out)


def cleaned_stream_result(
    spark: SparkSession, data_dir: str, out: str, slice_rows: int = SLICE_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Runs the cleaning stream into ``out``; returns (emitted bursts, bursts open at the end)."""
    clean_fill_stream(spark, data_dir, out, slice_rows)
    return trades.emitted_bursts(spark, out), trades.open_bursts(spark, out).drop("last_fill")


def stream_clean_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bursts of the trade-log stream, lines more than a day late left out."""
    emitted, closed = cleaned_stream_result(spark, data_dir, new_run_dir(spark, "stream_clean_trades"))
    return emitted.unionByName(closed)


def stream_open_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts that the cleaning stream still holds open at the end of the trade log."""
    out = new_run_dir(spark, "stream_open_bursts")
    clean_fill_stream(spark, data_dir, out)
    return trades.open_bursts(spark, out)


_ON_TIME_FILLS = """
(SELECT * FROM trade_fills WHERE timestamp IS NOT NULL
   AND epoch_us(ingested_at) - epoch_us(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\\d\\d:\\d\\d)$')
        THEN CAST(timestamp AS TIMESTAMPTZ) ELSE CAST(timestamp || '+00:00' AS TIMESTAMPTZ) END) <= 86400000000)
"""
STREAM_CLEAN_TRADES_SQL = CLEAN_TRADES.replace("FROM trade_fills", "FROM " + _ON_TIME_FILLS + " tf")
_STREAMED_BURSTS = (
    CLEAN_BURSTS.replace("{gap_us}", "500000")
    .replace("FROM trade_fills", "FROM " + _ON_TIME_FILLS + " tf")
    .replace("'UTC' AS timezone", "'UTC' AS timezone, max(t) AS last_fill")
)
STREAM_OPEN_BURSTS_SQL = f"""
SELECT * FROM ({_STREAMED_BURSTS}) WHERE price IS NOT NULL
  AND epoch_us(last_fill) >= (SELECT max(epoch_us(last_fill)) FROM ({_STREAMED_BURSTS})) - 86400500000
"""


def stream_daily_pnl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PnL totals maintained from the cleaned trade stream."""
    out = new_run_dir(spark, "stream_daily_pnl")
    _, closed = cleaned_stream_result(spark, data_dir, f"{out}/clean")
    log = BatchLog(spark, f"{out}/daily_deltas")
    loads.run_daily_pnl_stream(trades.emitted_burst_stream(spark, f"{out}/clean"), log, f"{out}/_checkpoints/daily")
    log.write(loads.daily_delta(closed), "close")
    return loads.total_daily_pnl(log)


STREAM_DAILY_PNL_SQL = f"""
SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS date, sum(pnl) AS pnl, count(*) AS trades
FROM ({STREAM_CLEAN_TRADES_SQL}) GROUP BY 1
"""


def stream_hourly_fill_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill lines and quantity per account and clock hour, as a tumbling-window stream."""
    out = new_run_dir(spark, "stream_hourly_fill_counts")
    log = BatchLog(spark, f"{out}/hourly_deltas")
    loads.run_hourly_fill_stream(fill_stream(spark, data_dir), log, f"{out}/_checkpoints/hourly")
    return loads.total_hourly_fills(log)


STREAM_HOURLY_FILL_COUNTS_SQL = f"""
SELECT account, to_timestamp((epoch_us(t) // 3600000000) * 3600) AS hour_start, count(*) AS lines,
       coalesce(sum(quantity), 0) AS quantity
FROM (SELECT account, quantity, CASE WHEN regexp_matches(timestamp, '(Z|[+-]\\d\\d:\\d\\d)$')
        THEN CAST(timestamp AS TIMESTAMPTZ) ELSE CAST(timestamp || '+00:00' AS TIMESTAMPTZ) END AS t
      FROM {_ON_TIME_FILLS} f WHERE account IS NOT NULL)
GROUP BY account, hour_start
"""


def stream_calendar_ingest_job(spark: SparkSession, data_dir: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Calendar feed ingested continuously into the store, first release per time and name winning."""
    out = new_run_dir(spark, "stream_calendar_ingest")
    store = calendar_store(spark, data_dir, f"{out}/calendar_store")
    for feed in arrival_slices(read_calendar_feed(spark, data_dir), "fetched_at", f"{out}/arrivals", slice_rows):
        loads.run_calendar_stream(feed, store, f"{out}/_checkpoints/calendar")
    appended = BatchLog(spark, store.batches_dir).read(store.schema)
    return appended.select(*cal_ops.EVENT_COLUMNS)


STREAM_CALENDAR_INGEST_SQL = f"""
SELECT timestamp, event_name, country, forecast, actual, previous, importance, timezone FROM ({INSERTED_FEED})
"""


def stream_load_new_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly cleaned trades appended continuously to the trade store, stored ones skipped."""
    out = new_run_dir(spark, "stream_load_new_trades")
    emitted, closed = cleaned_stream_result(spark, data_dir, f"{out}/clean")
    store = trade_store(spark, data_dir, f"{out}/trade_store")
    # The store as it was before the stream began.
    held = read_trade_store(spark, data_dir).select(*loads.TRADE_STORE_KEY).distinct()
    loads.run_trade_load_stream(trades.emitted_burst_stream(spark, f"{out}/clean"), store, held, f"{out}/_checkpoints/load")
    loads.load_trades_batch(closed, store, held, "close")
    appended = BatchLog(spark, store.batches_dir).read(store.schema)
    return appended.select(*NEW_TRADE_COLUMNS)


STREAM_LOAD_NEW_TRADES_SQL = f"""
SELECT timestamp, account, direction, quantity, price, pnl, strategy_permutation, simulation_id, timezone
FROM ({STREAM_CLEAN_TRADES_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM trade_store s WHERE s.timestamp = c.timestamp AND s.account = c.account
                  AND s.simulation_id = c.simulation_id AND s.strategy_permutation = c.strategy_permutation)
"""


def incremental_trade_load_job(spark: SparkSession, data_dir: str, window_days: int = 7) -> DataFrame:
    """Loads the trade log into the store in weekly arrival-time batches; returns what was appended."""
    out = new_run_dir(spark, "incremental_trade_load")
    store = trade_store(spark, data_dir, f"{out}/trade_store")
    held = read_trade_store(spark, data_dir).select(*loads.TRADE_STORE_KEY).distinct()
    incremental.incremental_trade_load(read_trade_fills(spark, data_dir), store, held, window_days)
    appended = BatchLog(spark, store.batches_dir).read(store.schema)
    return appended.select("id", *NEW_TRADE_COLUMNS, "created_at")


def correct_late_trades(lines: DataFrame, table: VersionedTable) -> DataFrame:
    """Brings the stream's clean trades in line with all lines, late ones included, in one change of ``table``.

    Returns the rows removed and added.  Bursts and repeats never span orders,
    so only orders (account, simulation, strategy, side) with a late line are
    cleaned again.
    """
    late = trades.too_late(trades.timed_lines(lines)).select(*BURST_KEYS).distinct()
    right = cleaning.clean_trades(lines.join(late, BURST_KEYS, "left_semi"))
    held = table.read().join(late, BURST_KEYS, "left_semi")
    keys = [*BURST_KEYS, "timestamp"]
    whole = F.struct(*cleaning.CLEAN_TRADE_COLUMNS)
    pairs = held.select(*keys, whole.alias("old")).join(right.select(*keys, whole.alias("new")), keys, "full")
    # Sums may differ in their last digits with the order of their terms.
    close = [F.abs(F.col(f"old.{c}") - F.col(f"new.{c}")) <= 1e-9 * F.greatest(F.lit(1.0), F.abs(f"new.{c}")) for c in ("price", "quantity", "pnl")]
    same = F.coalesce(close[0] & close[1] & close[2], F.lit(False))
    sides = F.array(*[F.struct(F.lit(change).alias("change"), F.col(side).alias("trade")) for change, side in (("remove", "old"), ("add", "new"))])
    changes = pairs.where(~same).select(F.inline(sides)).where("trade is not null").select("change", "trade.*")
    changes = write_table(changes, new_run_dir(lines.sparkSession, "late-corrections"))
    table.change(changes.where("change = 'remove'"), changes.where("change = 'add'"), keys)
    return changes


def streamed_trades(spark: SparkSession, data_dir: str, out: str) -> VersionedTable:
    """The clean trades of the trade-log stream as a table whose rows can change, by UTC day."""
    emitted, closed = cleaned_stream_result(spark, data_dir, out)
    write_table(emitted.unionByName(closed), f"{out}/clean")
    return VersionedTable(spark, trades.CLEAN_TRADE_SCHEMA, f"{out}/clean", f"{out}/corrections", utc_date("timestamp"))


def correct_late_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trades that the stream got wrong or lacks because lines came over a day late, and the right ones."""
    table = streamed_trades(spark, data_dir, new_run_dir(spark, "correct_late_trades"))
    return correct_late_trades(read_trade_fills(spark, data_dir), table)


_ROUNDED = "timestamp, direction, strategy_permutation, simulation_id, account, round(price, 6), round(quantity, 6), round(pnl, 6)"
CORRECT_LATE_TRADES_SQL = f"""
WITH s AS (SELECT *, row({_ROUNDED}) AS r FROM ({STREAM_CLEAN_TRADES_SQL})), c AS (SELECT *, row({_ROUNDED}) AS r FROM ({CLEAN_TRADES}))
SELECT 'remove' AS change, * EXCLUDE (r) FROM s WHERE r NOT IN (SELECT r FROM c)
UNION ALL SELECT 'add' AS change, * EXCLUDE (r) FROM c WHERE r NOT IN (SELECT r FROM s)
"""
