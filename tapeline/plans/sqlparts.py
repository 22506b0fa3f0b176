"""SQL fragments shared by the DuckDB statements that state what jobs return.

Each statement runs over views named after the tables.  They use plain global
windows and ASOF joins, so they are independent of the distributed operators
they check.
"""

# Trade timestamp text to an instant: an offset is applied, no offset is UTC.
PARSE_TRADE_TIME = (
    "CASE WHEN {c} IS NULL THEN NULL "
    "WHEN regexp_matches({c}, '(Z|[+-]\\d\\d:\\d\\d)$') THEN CAST({c} AS TIMESTAMPTZ) "
    "ELSE CAST({c} || '+00:00' AS TIMESTAMPTZ) END"
)


def parse_time(column: str) -> str:
    return PARSE_TRADE_TIME.format(c=column)


def no_nan(column: str) -> str:
    return f"CASE WHEN isnan({column}) THEN NULL ELSE {column} END"


# One row per burst of clean_trades, before bursts without price are dropped.
CLEAN_BURSTS = f"""
WITH nn AS (
  SELECT line_id, timestamp, direction, {no_nan('price')} AS price, {no_nan('quantity')} AS quantity,
         {no_nan('pnl')} AS pnl, strategy_permutation, simulation_id, account
  FROM trade_fills),
dd AS (
  SELECT min(line_id) AS keep_line_id, timestamp, direction, price, quantity, pnl,
         strategy_permutation, simulation_id, account
  FROM nn GROUP BY ALL),
tt AS (
  SELECT *, {parse_time('timestamp')} AS t FROM dd),
uu AS (
  SELECT * FROM tt WHERE t IS NOT NULL AND account IS NOT NULL AND simulation_id IS NOT NULL
    AND strategy_permutation IS NOT NULL AND direction IS NOT NULL),
ss AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR epoch_us(t) - epoch_us(lag(t) OVER w) > {{gap_us}}
                 THEN 1 ELSE 0 END AS s
  FROM uu WINDOW w AS (PARTITION BY account, simulation_id, strategy_permutation, direction
                       ORDER BY t, keep_line_id)),
bb AS (
  SELECT *, sum(s) OVER (PARTITION BY account, simulation_id, strategy_permutation, direction
                         ORDER BY t, keep_line_id ROWS UNBOUNDED PRECEDING) AS burst
  FROM ss)
SELECT min(t) AS timestamp, direction, avg(price) AS price, coalesce(sum(quantity), 0) AS quantity,
       coalesce(sum(pnl), 0) AS pnl, strategy_permutation, simulation_id, account, 'UTC' AS timezone
FROM bb GROUP BY account, simulation_id, strategy_permutation, direction, burst
"""

CLEAN_TRADES = (
    "SELECT * FROM (" + CLEAN_BURSTS.replace("{gap_us}", "500000") + ") WHERE price IS NOT NULL"
)


def parse_calendar_time(column: str) -> str:
    """Calendar time text (date alone, date with minutes, or full time) to an instant."""
    c = column
    clock = f"regexp_extract({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T](\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,6}})?)?)', 1)"
    offset = f"regexp_extract({c}, '([+-]\\d{{2}}:\\d{{2}})$', 1)"
    return (
        f"CASE WHEN regexp_full_match({c}, "
        "'\\d{4}-\\d{2}-\\d{2}([ T]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,6})?)?)?(Z|[+-]\\d{2}:\\d{2})?') "
        f"THEN CAST(regexp_extract({c}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) || ' ' || "
        f"CASE WHEN length({clock}) = 0 THEN '00:00:00' WHEN length({clock}) = 5 THEN {clock} || ':00' "
        f"ELSE {clock} END || CASE WHEN length({offset}) = 0 THEN '+00:00' ELSE {offset} END "
        "AS TIMESTAMPTZ) END"
    )


def plain_number(column: str) -> str:
    """Text to a double where it is a plain number, else null; NaN never matches."""
    return (
        f"CASE WHEN regexp_full_match({column}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
        f"THEN CAST(regexp_replace({column}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
    )


# Keywords of the targeted release families, as a DuckDB condition on `nm`.
_KEYWORDS = [
    "cpi", "consumer price index", "consumer prices", "fomc", "fed minutes", "monetary policy",
    "non-farm payrolls", "unemployment rate", "employment", "jobless claims",
    "interest rate decision", "fed rate", "rate decision", "gdp", "gross domestic product",
]
TARGETED = "(" + " OR ".join(f"contains(lower(nm), '{k}')" for k in _KEYWORDS) + ")"

# Normalised feed records, with fetched_at kept for ordering.
NORMALIZED_FEED = f"""
SELECT record_id, fetched_at, ts AS timestamp, regexp_replace(nm, '^\\s+|\\s+$', '', 'g') AS event_name,
       coalesce(country, '') AS country, {plain_number('forecast')} AS forecast,
       {plain_number('actual')} AS actual, {plain_number('previous')} AS previous,
       coalesce(importance, 'low') AS importance, coalesce(timezone, 'UTC') AS timezone
FROM (
  SELECT *, {parse_calendar_time('tt')} AS ts FROM (
    SELECT *, CASE WHEN timestamp IS NOT NULL AND timestamp <> '' THEN timestamp
                   WHEN date IS NOT NULL AND date <> '' THEN date
                   WHEN time IS NOT NULL AND time <> '' THEN time END AS tt,
              coalesce(event_name, title, '') AS nm
    FROM calendar_feed))
WHERE ts IS NOT NULL AND {TARGETED}
"""

# Feed records the store does not hold yet: first per (timestamp, event_name).
INSERTED_FEED = f"""
SELECT n.* FROM (
  SELECT * FROM ({NORMALIZED_FEED})
  QUALIFY row_number() OVER (PARTITION BY timestamp, event_name ORDER BY fetched_at, record_id) = 1) n
WHERE NOT EXISTS (SELECT 1 FROM calendar_store s
                  WHERE s.timestamp = n.timestamp AND s.event_name = n.event_name)
"""

# The clean calendar of a table named `store_rows`.
CLEAN_STORE = """
SELECT id, timestamp, event_name, country, forecast, actual, previous, importance, 'UTC' AS timezone
FROM store_rows WHERE timestamp IS NOT NULL AND event_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY timestamp, event_name, country ORDER BY id) = 1
"""

# The store after the feed's new events are appended with ids above the stored ones.
REFRESHED_STORE = f"""
SELECT id, timestamp, event_name, country, forecast, actual, previous, importance, timezone
FROM calendar_store
UNION ALL
SELECT (SELECT max(id) FROM calendar_store) + row_number() OVER (ORDER BY fetched_at, record_id) AS id,
       timestamp, event_name, country, forecast, actual, previous, importance, timezone
FROM ({INSERTED_FEED})
"""

# Stored trades with the latest stored event at or before each (ties: highest id).
MATCHED_TRADES = """
SELECT t.*, e.timestamp AS macro_timestamp, e.event_name, e.country, e.forecast, e.actual,
       e.previous, e.importance, e.timezone AS timezone_event
FROM trade_store t ASOF LEFT JOIN (
  SELECT * FROM calendar_store QUALIFY row_number() OVER (PARTITION BY timestamp ORDER BY id DESC) = 1
) e ON t.timestamp >= e.timestamp
"""


def fold_rows(train_days: int = 30, test_days: int = 7, expanding: bool = False, source: str = "trade_store") -> str:
    """(fold, role, id, timestamp) rows of walk-forward folds over ``source``."""
    day = 86_400_000_000
    tr, te = train_days * day, test_days * day
    train_lo = "b.t0" if expanding else f"c.s - {tr}"
    return f"""
WITH b AS (SELECT min(epoch_us(timestamp)) AS t0, max(epoch_us(timestamp)) AS tl FROM {source}),
c AS (SELECT r.k, b.t0 + {tr} + r.k * {te} AS s FROM b, range(0, 100000) r(k)
      WHERE b.t0 + {tr} + r.k * {te} <= b.tl),
cand AS (
  SELECT c.k, 'train' AS role, t.id, t.timestamp FROM b, c JOIN {source} t
    ON epoch_us(t.timestamp) >= {train_lo} AND epoch_us(t.timestamp) < c.s
  UNION ALL
  SELECT c.k, 'test' AS role, t.id, t.timestamp FROM c JOIN {source} t
    ON epoch_us(t.timestamp) >= c.s AND epoch_us(t.timestamp) < c.s + {te}),
num AS (SELECT k, row_number() OVER (ORDER BY k) - 1 AS fold FROM (
          SELECT k FROM cand GROUP BY k
          HAVING count(*) FILTER (WHERE role = 'train') > 0 AND count(*) FILTER (WHERE role = 'test') > 0))
SELECT CAST(num.fold AS INTEGER) AS fold, cand.role, cand.id, cand.timestamp
FROM cand JOIN num USING (k)
"""
