"""Jobs over the raw trade log: repeat removal, time parsing, bursts and cleaning."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import utc_date
from tapeline.operators import cleaning
from tapeline.plans.sqlparts import CLEAN_BURSTS, CLEAN_TRADES, no_nan, parse_time
from tapeline.session import new_run_dir
from tapeline.sources.tables import read_trade_csv, read_trade_fills

log = logging.getLogger(__name__)

# Burst gap of the burst-merging report: 30 minutes.
MERGE_BURSTS_GAP_MS = 30 * 60 * 1000
# The account selected by the single-account cleaning job.
DEFAULT_ACCOUNT = "acct-000001"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as Parquet at a new ``path`` and returns it read back."""
    if partition_by:
        # Adaptive rebalancing sizes the write tasks by the partition values:
        # small days are packed together and a very busy day is split.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def dedup_exact_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical trade lines with their smallest line id and size; logs lines removed."""
    deduped = cleaning.dedup_exact_lines(read_trade_fills(spark, data_dir))
    obs = Observation("dedup_exact_lines")
    observed = deduped.observe(obs, cleaning.removed_copies(deduped).alias("removed"))
    out = write_table(observed, new_run_dir(spark, "dedup_exact_lines"))
    log.info("exact repeats removed: %s", obs.get.get("removed"))
    return out


DEDUP_EXACT_LINES_SQL = """
SELECT min(line_id) AS keep_line_id, timestamp, direction, price, quantity, pnl,
       strategy_permutation, simulation_id, account, count(*) AS copies
FROM trade_fills GROUP BY timestamp, direction, price, quantity, pnl,
       strategy_permutation, simulation_id, account
"""


def parse_trade_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's UTC time; an unparseable time fails the job."""
    lines = read_trade_fills(spark, data_dir)
    return cleaning.parse_trade_times(lines).select(
        "line_id", "utc_time", F.lit("UTC").alias("timezone")
    )


PARSE_TRADE_TIMES_SQL = f"""
SELECT line_id, {parse_time('timestamp')} AS utc_time, 'UTC' AS timezone FROM trade_fills
"""


def drop_incomplete_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that have a time, a price and a PnL; logs how many were dropped."""
    lines = read_trade_fills(spark, data_dir)
    obs = Observation("drop_incomplete_trades")
    counted = lines.observe(obs, F.count(F.lit(1)).alias("lines"))
    kept = cleaning.drop_incomplete_trades(counted)
    obs_kept = Observation("drop_incomplete_trades_kept")
    kept = kept.observe(obs_kept, F.count(F.lit(1)).alias("kept"))
    out = write_table(kept, new_run_dir(spark, "drop_incomplete_trades"))
    log.info("incomplete lines dropped: %s", obs.get["lines"] - obs_kept.get["kept"])
    return out


DROP_INCOMPLETE_TRADES_SQL = """
SELECT * FROM trade_fills
WHERE timestamp IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
  AND pnl IS NOT NULL AND NOT isnan(pnl)
"""


def merge_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of follow-on fills with a 30-minute gap, over every raw line."""
    return cleaning.merge_bursts(read_trade_fills(spark, data_dir), MERGE_BURSTS_GAP_MS)


MERGE_BURSTS_SQL = f"""
WITH tt AS (
  SELECT line_id, account, simulation_id, strategy_permutation, direction,
         {parse_time('timestamp')} AS t, {no_nan('price')} AS price, quantity, {no_nan('pnl')} AS pnl
  FROM trade_fills),
uu AS (SELECT * FROM tt WHERE t IS NOT NULL AND account IS NOT NULL AND simulation_id IS NOT NULL
         AND strategy_permutation IS NOT NULL AND direction IS NOT NULL),
ss AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL
                        OR epoch_us(t) - epoch_us(lag(t) OVER w) > {MERGE_BURSTS_GAP_MS * 1000}
                      THEN 1 ELSE 0 END AS s
       FROM uu WINDOW w AS (PARTITION BY account, simulation_id, strategy_permutation, direction
                            ORDER BY t, line_id)),
bb AS (SELECT *, sum(s) OVER (PARTITION BY account, simulation_id, strategy_permutation, direction
                              ORDER BY t, line_id ROWS UNBOUNDED PRECEDING) AS burst FROM ss)
SELECT account, simulation_id, strategy_permutation, direction, min(t) AS start_time,
       count(*) AS lines, avg(price) AS price, coalesce(sum(quantity), 0) AS quantity,
       coalesce(sum(pnl), 0) AS pnl
FROM bb GROUP BY account, simulation_id, strategy_permutation, direction, burst
"""


def write_clean_trades(lines: DataFrame) -> DataFrame:
    """The clean trades of raw lines, written partitioned by UTC date and read back.

    Logs the exact repeats removed and the bursts dropped for lack of a price.
    """
    repeats_obs = Observation("clean_trades_repeats")
    burst_obs = Observation("clean_trades_bursts")
    timed = cleaning.parse_trade_times(cleaning.nan_as_null(lines), "time")
    # Lines without a time or key go along, so that their repeats are counted too.
    bursts = cleaning.merge_fills(timed, cleaning.DEFAULT_BURST_GAP_MS, drop_repeats=True)
    bursts = bursts.observe(repeats_obs, F.sum("repeats").alias("removed"))
    bursts = bursts.where(F.col("start").isNotNull() & cleaning.has_order_key())
    all_trades = cleaning.bursts_to_trades(bursts).observe(
        burst_obs,
        F.count(F.lit(1)).alias("bursts"),
        F.count_if(F.col("price").isNull()).alias("no_price"),
    )
    trades = cleaning.complete_trades(all_trades).withColumn("date", utc_date("timestamp"))
    out = write_table(trades, new_run_dir(lines.sparkSession, "clean_trades"), ["date"])
    log.info(
        "clean trades: %s repeats removed, %s bursts without price dropped",
        repeats_obs.get.get("removed"),
        burst_obs.get.get("no_price"),
    )
    return out.select(*cleaning.CLEAN_TRADE_COLUMNS)


def clean_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean trade table of a data folder's log."""
    return write_clean_trades(read_trade_fills(spark, data_dir))


def clean_trade_csv(spark: SparkSession, path: str) -> DataFrame:
    """The clean trade table of CSV logs, which need neither line numbers nor arrival times."""
    return write_clean_trades(read_trade_csv(spark, path))


CLEAN_TRADES_SQL = CLEAN_TRADES


def clean_account_trades_job(spark: SparkSession, data_dir: str, account: str = DEFAULT_ACCOUNT) -> DataFrame:
    """Clean trades of one account, written as a table."""
    trades = cleaning.clean_trades(read_trade_fills(spark, data_dir), account=account)
    return write_table(trades, new_run_dir(spark, "clean_account_trades"))


CLEAN_ACCOUNT_TRADES_SQL = (
    "SELECT * FROM (" + CLEAN_TRADES + f") WHERE account = '{DEFAULT_ACCOUNT}'"
)


def clean_trades_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of what cleaning removes, per reason; rejected lines go to a quarantine table."""
    rejected = cleaning.rejected_lines(read_trade_fills(spark, data_dir))
    run = new_run_dir(spark, "clean_trades_rejects")
    # The cleaning plan runs once: the counts come from the written quarantine.
    quarantine = write_table(rejected, f"{run}/quarantine", ["reason"])
    return cleaning.reject_counts(quarantine)


CLEAN_TRADES_REJECTS_SQL = f"""
WITH nn AS (
  SELECT line_id, timestamp, direction, {no_nan('price')} AS price, {no_nan('quantity')} AS quantity,
         {no_nan('pnl')} AS pnl, strategy_permutation, simulation_id, account FROM trade_fills),
dd AS (SELECT timestamp, direction, price, quantity, pnl, strategy_permutation, simulation_id, account,
              count(*) AS copies FROM nn GROUP BY ALL),
tt AS (SELECT *, {parse_time('timestamp')} AS t FROM dd),
bursts AS ({CLEAN_BURSTS.replace('{gap_us}', '500000')})
SELECT 'duplicate' AS reason, (SELECT sum(copies) - count(*) FROM dd)::BIGINT AS count
UNION ALL SELECT 'null_time', (SELECT count(*) FROM tt WHERE t IS NULL)
UNION ALL SELECT 'null_key', (SELECT count(*) FROM tt WHERE t IS NOT NULL AND (account IS NULL
    OR simulation_id IS NULL OR strategy_permutation IS NULL OR direction IS NULL))
UNION ALL SELECT 'no_price', (SELECT count(*) FROM bursts WHERE price IS NULL)
"""


def burst_size_profile(bursts: DataFrame) -> DataFrame:
    """Per account: bursts, fills per burst (mean and max) and the longest burst in seconds."""
    seconds = (F.unix_micros("last") - F.unix_micros("start")) / F.lit(1e6)
    return bursts.groupBy("account").agg(
        F.count(F.lit(1)).alias("bursts"),
        F.avg("lines").alias("mean_fills"),
        F.max("lines").alias("max_fills"),
        F.max(seconds).alias("max_seconds"),
    )


def burst_size_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many unique fills make up the 500 ms bursts of each account, to judge the burst gap."""
    return burst_size_profile(cleaning.clean_bursts(read_trade_fills(spark, data_dir)))


BURST_SIZE_PROFILE_SQL = (
    CLEAN_BURSTS.replace("{gap_us}", "500000")
    .split("SELECT min(t) AS timestamp")[0]
    + """
SELECT account, count(*) AS bursts, avg(fills) AS mean_fills, max(fills) AS max_fills, max(seconds) AS max_seconds
FROM (SELECT account, burst, count(*) AS fills, (epoch_us(max(t)) - epoch_us(min(t))) / 1e6 AS seconds
      FROM bb GROUP BY account, simulation_id, strategy_permutation, direction, burst)
GROUP BY account
"""
)


def arrival_delay_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per UTC fill date by how late they arrived, to choose the stream's allowed lateness."""
    return cleaning.arrival_delay_profile(read_trade_fills(spark, data_dir))


_DELAY = f"(epoch_us(ingested_at) - epoch_us({parse_time('timestamp')}))"
_KNOWN = f"({parse_time('timestamp')} IS NOT NULL AND ingested_at IS NOT NULL)"
ARRIVAL_DELAY_PROFILE_SQL = f"""
SELECT CAST(({parse_time('timestamp')}) AT TIME ZONE 'UTC' AS DATE) AS fill_date, count(*) AS lines,
       count(*) FILTER (WHERE {_KNOWN} AND {_DELAY} < 0) AS early,
       count(*) FILTER (WHERE {_KNOWN} AND {_DELAY} BETWEEN 0 AND 1000000) AS within_1s,
       count(*) FILTER (WHERE {_KNOWN} AND {_DELAY} > 1000000 AND {_DELAY} <= 60000000) AS within_1m,
       count(*) FILTER (WHERE {_KNOWN} AND {_DELAY} > 60000000 AND {_DELAY} <= 3600000000) AS within_1h,
       count(*) FILTER (WHERE {_KNOWN} AND {_DELAY} > 3600000000 AND {_DELAY} <= 86400000000) AS within_1d,
       count(*) FILTER (WHERE {_KNOWN} AND {_DELAY} > 86400000000) AS later,
       count(*) FILTER (WHERE NOT {_KNOWN}) AS unknown,
       max(CASE WHEN {_KNOWN} THEN {_DELAY} END) / 1e6 AS max_delay_seconds
FROM trade_fills GROUP BY 1
"""
