"""Readers for raw trade and calendar input, and the stored tables."""

from tapeline.sources.tables import (
    CALENDAR_FEED_SCHEMA,
    CALENDAR_STORE_SCHEMA,
    TRADE_FILLS_SCHEMA,
    TRADE_STORE_SCHEMA,
    read_calendar_feed,
    read_calendar_feed_json,
    read_calendar_store,
    read_trade_csv,
    read_trade_fills,
    read_trade_store,
    table_path,
)
from tapeline.sources.store import StoredTable

__all__ = [
    "CALENDAR_FEED_SCHEMA",
    "CALENDAR_STORE_SCHEMA",
    "TRADE_FILLS_SCHEMA",
    "TRADE_STORE_SCHEMA",
    "StoredTable",
    "read_calendar_feed",
    "read_calendar_feed_json",
    "read_calendar_store",
    "read_trade_csv",
    "read_trade_fills",
    "read_trade_store",
    "table_path",
]
