"""Risk metrics, profiles, range scans and walk-forward fold jobs over the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import utc_date
from tapeline.operators import folds as fold_ops
from tapeline.operators import metrics
from tapeline.operators.features import attach_latest_event
from tapeline.plans.sqlparts import MATCHED_TRADES, fold_rows
from tapeline.sources.store import path_exists
from tapeline.sources.tables import (
    read_calendar_store,
    read_trade_store,
    table_path,
)

# Range-scan parameters of the stored-trade and stored-calendar reports.
TRADE_SCAN_START = "2024-02-01 00:00:00"
TRADE_SCAN_END = "2024-03-01 00:00:00"
TRADE_SCAN_ACCOUNTS = ["acct-000001", "acct-000002"]
CALENDAR_SCAN_START = "2024-01-15 00:00:00"
CALENDAR_SCAN_END = "2024-03-31 23:59:59"
ROW_COUNT_TABLES = ["trade_store", "calendar_store", "no_such_table"]
STORED_TABLES = {"trade_store", "calendar_store"}


def _utc(text: str | None):
    return None if text is None else F.to_timestamp(F.lit(text.replace(" ", "T") + "Z"))


def range_scan(df: DataFrame, start: str | None, end: str | None, time_col: str = "timestamp") -> DataFrame:
    """Rows with start <= time <= end (UTC text, either bound optional)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(time_col) >= _utc(start))
    if end is not None:
        cond = cond & (F.col(time_col) <= _utc(end))
    return df.where(cond)


def trades_range_scan(
    spark: SparkSession, data_dir: str, start: str | None = TRADE_SCAN_START,
    end: str | None = TRADE_SCAN_END, accounts: list[str] | None = None,
) -> DataFrame:
    """Stored trades in [start, end] for the accounts (all when empty), in (time, id) order."""
    accounts = TRADE_SCAN_ACCOUNTS if accounts is None else accounts
    rows = range_scan(read_trade_store(spark, data_dir), start, end)
    if accounts:
        rows = rows.where(F.col("account").isin(accounts))
    return rows.orderBy("timestamp", "id")


def trades_range_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades_range_scan(spark, data_dir)


TRADES_RANGE_SCAN_SQL = f"""
SELECT * FROM trade_store
WHERE timestamp >= TIMESTAMPTZ '{TRADE_SCAN_START}+00' AND timestamp <= TIMESTAMPTZ '{TRADE_SCAN_END}+00'
  AND account IN ('acct-000001', 'acct-000002')
ORDER BY timestamp, id
"""


def calendar_range_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored calendar events in [start, end], in (time, id) order."""
    return range_scan(read_calendar_store(spark, data_dir), CALENDAR_SCAN_START, CALENDAR_SCAN_END).orderBy(
        "timestamp", "id"
    )


CALENDAR_RANGE_SCAN_SQL = f"""
SELECT * FROM calendar_store
WHERE timestamp >= TIMESTAMPTZ '{CALENDAR_SCAN_START}+00' AND timestamp <= TIMESTAMPTZ '{CALENDAR_SCAN_END}+00'
ORDER BY timestamp, id
"""


def table_row_counts(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    """Row count of each named stored table; 0 for a name that is not one."""
    parts = []
    for name in names:
        path = table_path(data_dir, name)
        if name in STORED_TABLES and path_exists(spark, path):
            counted = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
        else:
            counted = spark.createDataFrame([(0,)], "row_count long")
        parts.append(counted.select(F.lit(name).alias("table_name"), F.col("row_count").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_row_counts(spark, data_dir, ROW_COUNT_TABLES)


TABLE_ROW_COUNTS_SQL = """
SELECT 'trade_store' AS table_name, count(*) AS row_count FROM trade_store
UNION ALL SELECT 'calendar_store', count(*) FROM calendar_store
UNION ALL SELECT 'no_such_table', 0
"""


def daily_pnl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total PnL and trade count of stored trades per UTC day."""
    return metrics.daily_pnl(read_trade_store(spark, data_dir))


DAILY_PNL_SQL = """
SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS date, sum(pnl) AS pnl, count(*) AS trades
FROM trade_store GROUP BY 1
"""


def sharpe_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised Sharpe ratio of daily PnL per account."""
    return metrics.daily_ratios(read_trade_store(spark, data_dir), ["account"]).select(
        "account", "days", "sharpe_ratio"
    )


_DAILY_BY_ACCOUNT = """
daily AS (SELECT account, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS d, sum(pnl) AS p
          FROM trade_store GROUP BY 1, 2)
"""

SHARPE_RATIO_SQL = f"""
WITH {_DAILY_BY_ACCOUNT}
SELECT account, count(*) AS days,
       CASE WHEN min(p) = max(p) OR stddev_pop(p) = 0 THEN 0.0
            ELSE sqrt(252) * avg(p) / stddev_pop(p) END AS sharpe_ratio
FROM daily GROUP BY account
"""


def sortino_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised Sortino ratio of daily PnL per account."""
    return metrics.daily_ratios(read_trade_store(spark, data_dir), ["account"]).select(
        "account", "sortino_ratio"
    )


SORTINO_RATIO_SQL = f"""
WITH {_DAILY_BY_ACCOUNT}
SELECT account,
       CASE WHEN count(p) FILTER (WHERE p < 0) = 0
              OR min(p) FILTER (WHERE p < 0) = max(p) FILTER (WHERE p < 0) THEN 0.0
            ELSE sqrt(252) * avg(p) / stddev_pop(p) FILTER (WHERE p < 0) END AS sortino_ratio
FROM daily GROUP BY account
"""


def win_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of winning trades per account."""
    return read_trade_store(spark, data_dir).groupBy("account").agg(
        F.count(F.lit(1)).alias("trades"), metrics.win_rate_expr().alias("win_rate")
    )


WIN_RATE_SQL = """
SELECT account, count(*) AS trades, avg(CASE WHEN pnl > 0 THEN 1.0 ELSE 0.0 END) AS win_rate
FROM trade_store GROUP BY account
"""


def profit_factor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross profit over gross loss per account."""
    return metrics.profit_factor(read_trade_store(spark, data_dir), ["account"])


_PROFIT_FACTOR = """
CASE WHEN coalesce(abs(sum(pnl) FILTER (WHERE pnl < 0)), 0) > 0
     THEN coalesce(sum(pnl) FILTER (WHERE pnl > 0), 0) / abs(sum(pnl) FILTER (WHERE pnl < 0))
     WHEN coalesce(sum(pnl) FILTER (WHERE pnl > 0), 0) > 0 THEN 999.0 ELSE 0.0 END
"""

PROFIT_FACTOR_SQL = f"""
SELECT account, coalesce(sum(pnl) FILTER (WHERE pnl > 0), 0) AS gross_profit,
       coalesce(abs(sum(pnl) FILTER (WHERE pnl < 0)), 0) AS gross_loss,
       {_PROFIT_FACTOR} AS profit_factor
FROM trade_store GROUP BY account
"""


def max_drawdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative drawdown per account in (time, id) order."""
    return metrics.max_drawdown(read_trade_store(spark, data_dir), ["account"])


_DRAWDOWN = """
dd AS (
  SELECT account, (c - pk) / CASE WHEN pk = 0 THEN 1 ELSE pk END AS d FROM (
    SELECT account, c, max(c) OVER (PARTITION BY account ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING) AS pk
    FROM (SELECT account, timestamp, id,
                 sum(pnl) OVER (PARTITION BY account ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING) AS c
          FROM trade_store)))
"""

MAX_DRAWDOWN_SQL = f"WITH {_DRAWDOWN} SELECT account, min(d) AS max_drawdown FROM dd GROUP BY account"


def account_risk_report(trades: DataFrame) -> DataFrame:
    """One risk row per account; a very large account is one group like any other."""
    base = trades.groupBy("account").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("pnl").alias("total_pnl"),
        metrics.win_rate_expr().alias("win_rate"),
        metrics.profit_factor_from(metrics.gross_profit_expr(), metrics.gross_loss_expr()).alias("profit_factor"),
    )
    ratios = metrics.daily_ratios(trades, ["account"]).select("account", "sharpe_ratio", "sortino_ratio")
    dd = metrics.max_drawdown(trades, ["account"])
    return base.join(ratios, "account").join(dd, "account").select(
        "account", "trades", "total_pnl", "win_rate", "profit_factor", "sharpe_ratio", "sortino_ratio", "max_drawdown"
    )


def account_risk_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_risk_report(read_trade_store(spark, data_dir))


ACCOUNT_RISK_REPORT_SQL = f"""
WITH {_DAILY_BY_ACCOUNT}, {_DRAWDOWN},
r AS (SELECT account, CASE WHEN min(p) = max(p) OR stddev_pop(p) = 0 THEN 0.0
                           ELSE sqrt(252) * avg(p) / stddev_pop(p) END AS sharpe_ratio,
             CASE WHEN count(p) FILTER (WHERE p < 0) = 0
                    OR min(p) FILTER (WHERE p < 0) = max(p) FILTER (WHERE p < 0) THEN 0.0
                  ELSE sqrt(252) * avg(p) / stddev_pop(p) FILTER (WHERE p < 0) END AS sortino_ratio
      FROM daily GROUP BY account),
b AS (SELECT account, count(*) AS trades, sum(pnl) AS total_pnl,
             avg(CASE WHEN pnl > 0 THEN 1.0 ELSE 0.0 END) AS win_rate, {_PROFIT_FACTOR} AS profit_factor
      FROM trade_store GROUP BY account),
m AS (SELECT account, min(d) AS max_drawdown FROM dd GROUP BY account)
SELECT b.account, trades, total_pnl, win_rate, profit_factor, sharpe_ratio, sortino_ratio, max_drawdown
FROM b JOIN r USING (account) JOIN m USING (account)
"""


def pnl_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample sd, min, interpolated quartiles and max of per-trade PnL."""
    trades = read_trade_store(spark, data_dir)
    summary = trades.agg(
        F.count("pnl").alias("count"),
        F.avg("pnl").alias("mean"),
        F.stddev_samp("pnl").alias("sd"),
        F.min("pnl").alias("min"),
        F.max("pnl").alias("max"),
    ).first()
    q = metrics.exact_quantiles(trades, "pnl", [0.25, 0.5, 0.75], ["id"]).first()
    return spark.createDataFrame(
        [(summary["count"], summary["mean"], summary["sd"], summary["min"], q[0], q[1], q[2], summary["max"])],
        "count long, mean double, sd double, min double, q25 double, median double, q75 double, max double",
    )


PNL_DISTRIBUTION_SQL = """
SELECT count(pnl) AS count, avg(pnl) AS mean, stddev_samp(pnl) AS sd, min(pnl) AS min,
       quantile_cont(pnl, 0.25) AS q25, quantile_cont(pnl, 0.5) AS median,
       quantile_cont(pnl, 0.75) AS q75, max(pnl) AS max
FROM trade_store
"""


def strategy_breakdown(trades: DataFrame) -> DataFrame:
    return trades.groupBy("strategy_permutation").agg(
        F.count(F.lit(1)).alias("trades"), F.avg("pnl").alias("mean_pnl"), metrics.win_rate_expr().alias("win_rate")
    ).orderBy("strategy_permutation")


def strategy_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade count, mean PnL and win rate per strategy, in name order."""
    return strategy_breakdown(read_trade_store(spark, data_dir))


STRATEGY_BREAKDOWN_SQL = """
SELECT strategy_permutation, count(*) AS trades, avg(pnl) AS mean_pnl,
       avg(CASE WHEN pnl > 0 THEN 1.0 ELSE 0.0 END) AS win_rate
FROM trade_store GROUP BY strategy_permutation ORDER BY strategy_permutation
"""


def stored_folds(spark: SparkSession, data_dir: str, expanding: bool = False) -> DataFrame:
    trades = read_trade_store(spark, data_dir).select("id", "timestamp")
    return fold_ops.walk_forward_folds(trades, expanding=expanding).select("fold", "role", "id", "timestamp")


def dataset_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and coverage of the stored trades, with walk-forward test coverage."""
    trades = read_trade_store(spark, data_dir)
    oos = stored_folds(spark, data_dir).where(F.col("role") == "test").count()
    profile = trades.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(trades.columns)).alias("columns"),
        F.lit(oos).cast("long").alias("out_of_sample_rows"),
        F.count_distinct(utc_date("timestamp")).alias("distinct_days"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count_distinct("strategy_permutation").alias("distinct_strategies"),
        F.count_distinct("account").alias("distinct_accounts"),
    )
    return profile


DATASET_PROFILE_SQL = f"""
SELECT count(*) AS rows, 11 AS columns,
       (SELECT count(*) FROM ({fold_rows()}) WHERE role = 'test') AS out_of_sample_rows,
       count(DISTINCT CAST(timestamp AT TIME ZONE 'UTC' AS DATE)) AS distinct_days,
       min(timestamp) AS first_time, max(timestamp) AS last_time,
       count(DISTINCT strategy_permutation) AS distinct_strategies, count(DISTINCT account) AS distinct_accounts
FROM trade_store
"""


def approx_pnl_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate PnL quartiles per account from bounded-memory sketches, exact count, min, max."""
    q = F.percentile_approx("pnl", [0.25, 0.5, 0.75], 10_000)
    return read_trade_store(spark, data_dir).groupBy("account").agg(
        F.count(F.lit(1)).alias("trades"), F.min("pnl").alias("min"), q.alias("_q"), F.max("pnl").alias("max")
    ).select(
        "account", "trades", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max",
    )


def approx_dataset_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count and HyperLogLog estimates (1% relative sd) of distinct days, accounts, strategies."""
    return read_trade_store(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(utc_date("timestamp"), 0.01).alias("distinct_days"),
        F.approx_count_distinct("account", 0.01).alias("distinct_accounts"),
        F.approx_count_distinct("strategy_permutation", 0.01).alias("distinct_strategies"),
    )


def event_pnl_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades, mean PnL, win rate and mean surprise per attached event name."""
    enriched = attach_latest_event(read_trade_store(spark, data_dir), read_calendar_store(spark, data_dir))
    return enriched.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("trades"),
        F.avg("pnl").alias("mean_pnl"),
        metrics.win_rate_expr().alias("win_rate"),
        F.avg(F.col("actual") - F.col("forecast")).alias("mean_surprise"),
    )


EVENT_PNL_BREAKDOWN_SQL = f"""
SELECT event_name, count(*) AS trades, avg(pnl) AS mean_pnl,
       avg(CASE WHEN pnl > 0 THEN 1.0 ELSE 0.0 END) AS win_rate, avg(actual - forecast) AS mean_surprise
FROM ({MATCHED_TRADES}) GROUP BY event_name
"""


def walk_forward_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trades in sliding 30-day train / 7-day test windows."""
    return stored_folds(spark, data_dir)


WALK_FORWARD_FOLDS_SQL = fold_rows()


def walk_forward_folds_expanding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trades in expanding windows: training always starts at the first trade."""
    return stored_folds(spark, data_dir, expanding=True)


WALK_FORWARD_FOLDS_EXPANDING_SQL = fold_rows(expanding=True)


def fold_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed bounds and row counts of each side of each sliding fold."""
    return fold_ops.fold_bounds(stored_folds(spark, data_dir))


FOLD_BOUNDS_SQL = f"""
SELECT fold, min(timestamp) FILTER (WHERE role = 'train') AS train_start,
       max(timestamp) FILTER (WHERE role = 'train') AS train_end,
       count(*) FILTER (WHERE role = 'train') AS train_rows,
       min(timestamp) FILTER (WHERE role = 'test') AS test_start,
       max(timestamp) FILTER (WHERE role = 'test') AS test_end,
       count(*) FILTER (WHERE role = 'test') AS test_rows
FROM ({fold_rows()}) GROUP BY fold
"""


def time_series_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three expanding row-count splits of the global timeline."""
    trades = read_trade_store(spark, data_dir).select("id", "timestamp")
    return fold_ops.time_series_split(trades, ["timestamp", "id"]).select("split", "role", "id", "position")


TIME_SERIES_SPLIT_SQL = """
WITH p AS (SELECT id, row_number() OVER (ORDER BY timestamp, id) - 1 AS position FROM trade_store),
n AS (SELECT count(*) AS n, count(*) // 4 AS m FROM trade_store)
SELECT CAST(j AS INTEGER) AS split,
       CASE WHEN position >= n - (3 - j) * m THEN 'test' ELSE 'train' END AS role, id, position
FROM p, n, range(3) r(j) WHERE position < n - (2 - j) * m
"""


def standardize_by_fold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and quantity z-scored per sliding fold with training-row statistics."""
    trades = read_trade_store(spark, data_dir).select("id", "timestamp", "price", "quantity")
    folded = fold_ops.walk_forward_folds(trades)
    scaled = fold_ops.standardize_by_fold(folded, ["price", "quantity"])
    return scaled.select("fold", "role", "id", "price_scaled", "quantity_scaled")


STANDARDIZE_BY_FOLD_SQL = f"""
WITH f AS (SELECT f.fold, f.role, t.id, t.price, t.quantity FROM ({fold_rows()}) f JOIN trade_store t USING (id)),
s AS (SELECT fold, avg(price) AS mp, stddev_pop(price) AS sp, count(DISTINCT price) AS np,
             avg(quantity) AS mq, stddev_pop(quantity) AS sq, count(DISTINCT quantity) AS nq
      FROM f WHERE role = 'train' GROUP BY fold)
SELECT fold, role, id,
       CASE WHEN np > 2 AND sp > 0 THEN (price - mp) / sp ELSE price END AS price_scaled,
       CASE WHEN nq > 2 AND sq > 0 THEN (quantity - mq) / sq ELSE quantity END AS quantity_scaled
FROM f JOIN s USING (fold)
"""


def strategy_equity_curves(trades: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Running PnL of each strategy on its own (time, id) timeline."""
    from tapeline.operators.ordered import global_position, running_totals

    ranked = global_position(
        trades.select("id", "timestamp", "strategy_permutation", "pnl"), ["strategy_permutation", "timestamp", "id"], "_spos"
    )
    summed = running_totals(
        ranked, "_spos", {"cumulative_pnl": F.col("pnl")}, by=["strategy_permutation"],
        block_rows=block_rows,
    )
    return summed.select("strategy_permutation", "id", "timestamp", "cumulative_pnl")


def strategy_equity_curves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored trade with the running PnL of its strategy up to and including it."""
    return strategy_equity_curves(read_trade_store(spark, data_dir))


STRATEGY_EQUITY_CURVES_SQL = """
SELECT strategy_permutation, id, timestamp,
       sum(pnl) OVER (PARTITION BY strategy_permutation ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING)
         AS cumulative_pnl
FROM trade_store
"""
