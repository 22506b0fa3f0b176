"""Jobs that derive per-trade features from the trade and calendar stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators import calendar, encoding, features, folds, stability
from tapeline.operators.asof import asof_as_known
from tapeline.plans.sqlparts import MATCHED_TRADES, NORMALIZED_FEED, fold_rows
from tapeline.plans.trade_jobs import write_table
from tapeline.session import new_run_dir
from tapeline.sources.tables import read_calendar_feed, read_calendar_store, read_trade_store


def stored_trades_with_events(spark: SparkSession, data_dir: str, next_release: str | None = None) -> DataFrame:
    trades = read_trade_store(spark, data_dir)
    events = read_calendar_store(spark, data_dir)
    return features.attach_latest_event(trades, events, next_release=next_release)


def asof_latest_event_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored trade with the latest stored event released at or before it."""
    return stored_trades_with_events(spark, data_dir).select(
        "id", "timestamp", "macro_timestamp", "event_name", "country", "forecast",
        "actual", "previous", "importance", "timezone_event",
    )


ASOF_LATEST_EVENT_SQL = f"""
SELECT id, timestamp, macro_timestamp, event_name, country, forecast, actual, previous,
       importance, timezone_event FROM ({MATCHED_TRADES})
"""


KNOWN_EVENT_FIELDS = {
    "macro_timestamp": "timestamp",
    **{c: c for c in ("record_id", "fetched_at", "event_name", "country", "forecast", "actual", "previous")},
}


def point_in_time_enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored trade with the latest release as the feed had it at that moment; later fetches and revisions don't count."""
    records = calendar.normalize_calendar_feed(read_calendar_feed(spark, data_dir), keep_fetch_order=True)
    trades = read_trade_store(spark, data_dir).select("id", "timestamp")
    known = asof_as_known(trades, records, "timestamp", "timestamp", "fetched_at", "record_id", KNOWN_EVENT_FIELDS)
    surprise = known.withColumn("macro_surprise", F.col("actual") - F.col("forecast"))
    return write_table(surprise, new_run_dir(spark, "point_in_time_enrich"))


POINT_IN_TIME_ENRICH_SQL = f"""
WITH n AS ({NORMALIZED_FEED})
SELECT t.id, t.timestamp, n.timestamp AS macro_timestamp, n.record_id, n.fetched_at, n.event_name, n.country,
       n.forecast, n.actual, n.previous, n.actual - n.forecast AS macro_surprise
FROM trade_store t LEFT JOIN n ON n.timestamp <= t.timestamp AND n.fetched_at <= t.timestamp
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY n.timestamp DESC, n.fetched_at DESC, n.record_id DESC) = 1
"""


def leakage_audit_job(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    """Trades, matched, unmatched and leaking matches; strict mode fails on any leak."""
    enriched = stored_trades_with_events(spark, data_dir)
    audit = features.leakage_audit(enriched)
    if strict:
        leaks = audit.first()["leaks"]
        if leaks:
            raise ValueError(f"{leaks} trades have an attached event from their future")
    return audit


LEAKAGE_AUDIT_SQL = f"""
SELECT count(*) AS trades, count(macro_timestamp) AS matched,
       count(*) - count(macro_timestamp) AS unmatched,
       count(*) FILTER (WHERE macro_timestamp > timestamp) AS leaks
FROM ({MATCHED_TRADES})
"""


def time_order_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based position of every stored trade on the global (time, id) timeline."""
    from tapeline.operators.ordered import global_position

    trades = read_trade_store(spark, data_dir).select("id", "timestamp")
    return global_position(trades, ["timestamp", "id"], "position")


TIME_ORDER_INDEX_SQL = """
SELECT id, timestamp, row_number() OVER (ORDER BY timestamp, id) - 1 AS position FROM trade_store
"""


def time_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six UTC calendar features of each stored trade."""
    trades = read_trade_store(spark, data_dir).select("id", "timestamp")
    return features.add_time_features(trades).select("id", *features.TIME_FEATURES)


TIME_FEATURES_SQL = """
SELECT id, hour(u) AS hour, minute(u) AS minute, isodow(u) - 1 AS weekday, month(u) AS month,
       weekofyear(u) AS week_number, CASE WHEN isodow(u) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT id, timestamp AT TIME ZONE 'UTC' AS u FROM trade_store)
"""


def time_since_event_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each trade's attached event to the trade."""
    enriched = stored_trades_with_events(spark, data_dir)
    return enriched.select(
        "id", features.seconds_between("timestamp", "macro_timestamp").alias("seconds_since_event")
    )


TIME_SINCE_EVENT_SQL = f"""
SELECT id, (epoch_us(timestamp) - epoch_us(macro_timestamp)) / 1e6 AS seconds_since_event
FROM ({MATCHED_TRADES})
"""


def time_until_next_event_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds to the next matched event time, and to the next stored release."""
    enriched = stored_trades_with_events(spark, data_dir, next_release="_next_release")
    with_next = features.add_time_until_next_event(enriched, out="seconds_until_next")
    return with_next.select(
        "id",
        "seconds_until_next",
        features.seconds_between("_next_release", "timestamp").alias("seconds_until_next_release"),
    )


TIME_UNTIL_NEXT_EVENT_SQL = f"""
WITH m AS ({MATCHED_TRADES}),
e AS (SELECT DISTINCT macro_timestamp AS mt FROM m WHERE macro_timestamp IS NOT NULL),
n AS (SELECT mt, lead(mt) OVER (ORDER BY mt) AS nx FROM e),
r AS (SELECT DISTINCT timestamp AS rt FROM calendar_store)
SELECT m.id, (epoch_us(n.nx) - epoch_us(m.timestamp)) / 1e6 AS seconds_until_next,
       (epoch_us(r.rt) - epoch_us(m.timestamp)) / 1e6 AS seconds_until_next_release
FROM m LEFT JOIN n ON m.macro_timestamp = n.mt
ASOF LEFT JOIN r ON m.timestamp < r.rt
"""


def macro_surprise_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual minus forecast of each trade's attached event."""
    enriched = stored_trades_with_events(spark, data_dir)
    return enriched.select("id", (F.col("actual") - F.col("forecast")).alias("macro_surprise"))


MACRO_SURPRISE_SQL = f"SELECT id, actual - forecast AS macro_surprise FROM ({MATCHED_TRADES})"


def rolling_pnl_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling PnL mean, deviation and win rate over the previous 5, 10 and 20 trades."""
    trades = read_trade_store(spark, data_dir).select("id", "timestamp", "pnl")
    rolled = features.add_rolling_pnl(trades)
    cols = ["id"]
    for w in features.ROLLING_WINDOWS:
        cols += [f"rolling_avg_pnl_{w}", f"rolling_volatility_{w}", f"rolling_win_rate_{w}"]
    return rolled.select(*cols)


def _rolling_sql() -> str:
    parts = []
    for w in (5, 10, 20):
        frame = f"(ORDER BY timestamp, id ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)"
        parts.append(f"avg(pnl) OVER {frame} AS rolling_avg_pnl_{w}")
        parts.append(f"stddev_samp(pnl) OVER {frame} AS rolling_volatility_{w}")
        parts.append(
            f"sum(CASE WHEN pnl > 0 THEN 1.0 ELSE 0.0 END) OVER {frame} / "
            f"least(row_number() OVER (ORDER BY timestamp, id), {w}) AS rolling_win_rate_{w}"
        )
    return "SELECT id, " + ", ".join(parts) + " FROM trade_store"


ROLLING_PNL_FEATURES_SQL = _rolling_sql()


def trade_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades in the hour before each trade on the global timeline."""
    trades = read_trade_store(spark, data_dir).select("id", "timestamp")
    return features.add_trade_frequency(trades).select("id", "trade_frequency")


TRADE_FREQUENCY_SQL = """
SELECT id, (row_number() OVER (ORDER BY timestamp, id) - 1)
         - coalesce(count(*) OVER (ORDER BY epoch_us(timestamp)
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 3600000001 PRECEDING), 0)
         AS trade_frequency
FROM trade_store
"""


def hourly_trade_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous trade's position within its own clock hour."""
    trades = read_trade_store(spark, data_dir).select("id", "timestamp")
    return features.add_hourly_trade_count(trades).select("id", "hourly_trade_count")


HOURLY_TRADE_COUNT_SQL = """
SELECT id, coalesce(lag(c) OVER (ORDER BY timestamp, id), 0) AS hourly_trade_count FROM (
  SELECT id, timestamp, row_number() OVER (PARTITION BY epoch_us(timestamp) // 3600000000
                                           ORDER BY timestamp, id) - 1 AS c
  FROM trade_store)
"""


def strategy_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades of the same strategy in the 24 hours before each trade."""
    trades = read_trade_store(spark, data_dir).select("id", "timestamp", "strategy_permutation")
    return features.add_strategy_frequency(trades).select("id", "strategy_frequency")


STRATEGY_FREQUENCY_SQL = """
SELECT id, CASE WHEN strategy_permutation IS NULL THEN 0 ELSE
         (row_number() OVER (PARTITION BY strategy_permutation ORDER BY timestamp, id) - 1)
         - coalesce(count(*) OVER (PARTITION BY strategy_permutation ORDER BY epoch_us(timestamp)
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 86400000001 PRECEDING), 0)
       END AS strategy_frequency
FROM trade_store
"""


def event_type_code_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each trade's attached event name among the names present; -1 for none."""
    enriched = stored_trades_with_events(spark, data_dir)
    return features.add_event_type_code(enriched).select("id", "event_type_code")


EVENT_TYPE_CODE_SQL = f"""
WITH m AS ({MATCHED_TRADES}),
n AS (SELECT event_name, row_number() OVER (ORDER BY event_name) - 1 AS code
      FROM (SELECT DISTINCT event_name FROM m WHERE event_name IS NOT NULL))
SELECT m.id, coalesce(n.code, -1) AS event_type_code FROM m LEFT JOIN n USING (event_name)
"""


WARM_START_COLUMNS = [
    *[f"rolling_{name}_{w}" for w in features.ROLLING_WINDOWS for name in ("avg_pnl", "volatility", "win_rate")],
    "trade_frequency", "hourly_trade_count", "strategy_frequency",
]


def warm_start_test_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling and activity features of every fold's test trades, looking back into its training trades."""
    trades = read_trade_store(spark, data_dir).select("id", "timestamp", "pnl", "strategy_permutation")
    return folds.warm_start_features(trades).select("fold", "id", *WARM_START_COLUMNS)


def _of_fold(sql: str) -> str:
    """A statement over ``trade_store`` as one over the trades of each fold."""
    by_fold = sql.replace("PARTITION BY ", "PARTITION BY fold, ").replace("(ORDER BY", "(PARTITION BY fold ORDER BY")
    return by_fold.replace("SELECT id,", "SELECT fold, id,").replace("FROM trade_store", "FROM f")


WARM_START_TEST_FEATURES_SQL = f"""
WITH f AS (SELECT r.fold, r.role, t.* FROM ({fold_rows()}) r JOIN trade_store t USING (id))
SELECT fold, id, {", ".join(WARM_START_COLUMNS)}
FROM (SELECT fold, id FROM f WHERE role = 'test')
JOIN ({_of_fold(ROLLING_PNL_FEATURES_SQL)}) USING (fold, id) JOIN ({_of_fold(TRADE_FREQUENCY_SQL)}) USING (fold, id)
JOIN ({_of_fold(HOURLY_TRADE_COUNT_SQL)}) USING (fold, id)
JOIN ({_of_fold(STRATEGY_FREQUENCY_SQL)}) USING (fold, id)
"""


def feature_drift_by_fold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature's distribution moved between a fold's training and test window; fails when no fold exists."""
    table = encoding.feature_matrix(stored_trades_with_events(spark, data_dir), id_col="id")
    table = write_table(table, f"{new_run_dir(spark, 'feature_drift_by_fold')}/features")
    return stability.drift_by_fold(folds.walk_forward_folds(table), encoding.FEATURE_COLUMNS)


FEATURE_DRIFT_BY_FOLD_SQL = f"""
WITH features AS (
  SELECT m.id, price, quantity, forecast, actual, previous, hour, minute, weekday, month, week_number, is_weekend,
         seconds_since_event AS time_since_last_macro_event, seconds_until_next AS time_until_next_macro_event, macro_surprise,
         {", ".join(WARM_START_COLUMNS)}, event_type_code
  FROM ({MATCHED_TRADES}) m JOIN ({TIME_FEATURES_SQL}) USING (id) JOIN ({TIME_SINCE_EVENT_SQL}) USING (id)
  JOIN ({TIME_UNTIL_NEXT_EVENT_SQL}) USING (id) JOIN ({MACRO_SURPRISE_SQL}) USING (id)
  JOIN ({ROLLING_PNL_FEATURES_SQL}) USING (id) JOIN ({TRADE_FREQUENCY_SQL}) USING (id)
  JOIN ({HOURLY_TRADE_COUNT_SQL}) USING (id) JOIN ({STRATEGY_FREQUENCY_SQL}) USING (id) JOIN ({EVENT_TYPE_CODE_SQL}) USING (id)),
numbers AS (SELECT id, CAST(COLUMNS(* EXCLUDE (id)) AS DOUBLE) FROM features),
long AS (FROM numbers UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (id))))),
placed AS (SELECT fold, role, feature, CASE WHEN NOT isnan(number) THEN round(number, 6) END AS value
           FROM ({fold_rows()}) JOIN long USING (id)),
counts AS (SELECT fold, feature, value, count(*) FILTER (role = 'train') AS train, count(*) FILTER (role = 'test') AS test
           FROM placed GROUP BY ALL),
shares AS (
  SELECT fold, feature, sum(train) OVER upto / nullif(sum(train) OVER whole, 0) AS train_share,
         sum(test) OVER upto / nullif(sum(test) OVER whole, 0) AS test_share
  FROM counts WHERE value IS NOT NULL
  WINDOW upto AS (PARTITION BY fold, feature ORDER BY value), whole AS (PARTITION BY fold, feature))
SELECT fold, feature, coalesce(sum(train) FILTER (value IS NULL), 0) / sum(train) AS train_missing,
       coalesce(sum(test) FILTER (value IS NULL), 0) / sum(test) AS test_missing, any_value(distance) AS distance
FROM counts LEFT JOIN (SELECT fold, feature, max(abs(train_share - test_share)) AS distance FROM shares GROUP BY ALL)
  USING (fold, feature) GROUP BY ALL
"""
