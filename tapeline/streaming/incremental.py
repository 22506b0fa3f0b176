"""Incremental loading of the trade log in arrival-time batches.

The log is cut into windows of arrival time, and the trades of each window are
appended to the store as one batch named after it.  A trade belongs to the
window in which the first of its fills arrived.  Fills and re-sent lines may
arrive months later, so trades are formed from the whole log, once per run;
later arrivals then complete a trade instead of making a second one.  A window
whose batch has committed is skipped, so a stopped load resumes at the first
window that did not commit.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import MICROS_PER_DAY
from tapeline.operators import cleaning
from tapeline.operators.calendar import with_new_ids
from tapeline.session import drop_table, write_table
from tapeline.sources.store import StoredTable
from tapeline.streaming.loads import NEW_TRADE_ORDER, TRADE_STORE_KEY

log = logging.getLogger(__name__)


def arrival_window(arrived: str, window_days: int) -> Column:
    """Number of the window an arrival time falls in; lines without one count as the earliest."""
    micros = F.coalesce(F.unix_micros(arrived), F.lit(0))
    return F.floor(micros / F.lit(window_days * MICROS_PER_DAY)).cast("long")


def batch_name(window: int, window_days: int) -> str:
    start = dt.datetime.fromtimestamp(window * window_days * MICROS_PER_DAY / 1e6, dt.timezone.utc)
    return f"arrival-{start:%Y%m%d}"


def incremental_trade_load(
    lines: DataFrame,
    store: StoredTable,
    held_keys: DataFrame,
    window_days: int = 7,
    gap_ms: int = cleaning.DEFAULT_BURST_GAP_MS,
    newest_is_complete: bool = True,
) -> list[str]:
    """Loads every arrival window not yet committed; returns the batch names written.

    ``held_keys`` are the keys of trades that the store got from elsewhere; they
    are not loaded again.  While the log still grows, pass
    ``newest_is_complete=False``: the newest window then waits for a later run,
    when its lines have all arrived.  A fill that arrives after its trade's
    window was loaded leaves the stored trade as it is.
    """
    found = lines.select(arrival_window("ingested_at", window_days).alias("w")).distinct().collect()
    windows = sorted(r["w"] for r in found)
    if not newest_is_complete:
        windows = windows[:-1]
    pending = [w for w in windows if not store.has_batch(batch_name(w, window_days))]
    if not pending:
        return []
    bursts = cleaning.clean_bursts(lines, gap_ms, ["ingested_at"])
    trades = cleaning.complete_trades(cleaning.bursts_to_trades(bursts, "ingested_at"))
    trades = trades.withColumn("window", arrival_window("ingested_at", window_days)).drop("ingested_at")
    fresh = trades.where(F.col("window").isin(pending)).join(held_keys, TRADE_STORE_KEY, "left_anti")
    # All windows get their ids in one pass, as if they were numbered one after another.
    max_id = store.read().agg(F.max("id")).first()[0] or 0
    numbered = with_new_ids(fresh, max_id, ["window", *NEW_TRADE_ORDER])
    path = write_table(numbered.hint("rebalance", "window"), "arrived-trades", ["window"])
    for window in pending:
        name = batch_name(window, window_days)
        arrived = lines.sparkSession.read.schema(numbered.schema).parquet(path).where(F.col("window") == window)
        store.append(arrived.drop("window").withColumn("created_at", F.current_timestamp()), name)
        log.info("loaded arrival window %s", name)
    drop_table(lines.sparkSession, path)
    return [batch_name(w, window_days) for w in pending]
