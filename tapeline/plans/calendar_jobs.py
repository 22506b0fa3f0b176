"""Jobs over the calendar feed and the calendar store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import utc_date
from tapeline.operators import calendar
from tapeline.plans.sqlparts import (
    CLEAN_STORE,
    INSERTED_FEED,
    NORMALIZED_FEED,
    REFRESHED_STORE,
    TARGETED,
    plain_number,
)
from tapeline.plans.trade_jobs import write_table
from tapeline.session import new_run_dir
from tapeline.sources.store import StoredTable
from tapeline.sources.tables import (
    CALENDAR_STORE_SCHEMA,
    read_calendar_feed,
    read_calendar_store,
    table_path,
)
from tapeline.sources.versions import VersionedTable

log = logging.getLogger(__name__)


def calendar_store(spark: SparkSession, data_dir: str, batches_dir: str) -> StoredTable:
    """The calendar store of a data folder, with its appends kept under ``batches_dir``."""
    return StoredTable(
        spark, CALENDAR_STORE_SCHEMA, table_path(data_dir, "calendar_store"), batches_dir
    )


def event_keyword_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records of targeted release families, with the name used to decide."""
    return calendar.event_keyword_filter(read_calendar_feed(spark, data_dir))


EVENT_KEYWORD_FILTER_SQL = f"""
SELECT record_id, nm AS name FROM (
  SELECT record_id, coalesce(event_name, title, '') AS nm FROM calendar_feed)
WHERE {TARGETED}
"""


def parse_feed_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed record's readings as numbers, null where not a plain number."""
    return calendar.parse_feed_readings(read_calendar_feed(spark, data_dir))


PARSE_FEED_READINGS_SQL = f"""
SELECT record_id, {plain_number('forecast')} AS forecast_value,
       {plain_number('actual')} AS actual_value, {plain_number('previous')} AS previous_value
FROM calendar_feed
"""


def normalize_calendar_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, targeted feed records with defaults, repeats kept."""
    return calendar.normalize_calendar_feed(read_calendar_feed(spark, data_dir))


NORMALIZE_CALENDAR_FEED_SQL = f"""
SELECT record_id, timestamp, event_name, country, forecast, actual, previous, importance, timezone
FROM ({NORMALIZED_FEED})
"""


def dedup_calendar_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First normalised record per release time, name and country."""
    normalized = calendar.normalize_calendar_feed(read_calendar_feed(spark, data_dir), keep_fetch_order=True)
    return calendar.dedup_calendar_by_key(normalized)


DEDUP_CALENDAR_BY_KEY_SQL = f"""
SELECT record_id, timestamp, event_name, country, forecast, actual, previous, importance, timezone
FROM ({NORMALIZED_FEED})
QUALIFY row_number() OVER (PARTITION BY timestamp, event_name, country ORDER BY fetched_at, record_id) = 1
"""


def insert_feed_into_store(
    spark: SparkSession, feed: DataFrame, store: StoredTable
) -> DataFrame:
    """Normalises ``feed`` and appends its new events to ``store`` in one batch.

    Returns the appended rows (with record_id, new id and created_at), read back
    from the written batch.  An empty feed is an error; a failed write raises.
    """
    if feed.isEmpty():
        raise ValueError("the calendar feed has no records")
    stored = store.read()
    normalized = calendar.normalize_calendar_feed(feed, keep_fetch_order=True)
    new_rows = calendar.calendar_insert_candidates(normalized, stored)
    max_id = stored.agg(F.max("id")).first()[0] or 0
    with_ids = calendar.with_new_ids(new_rows, max_id, ["fetched_at", "record_id"]).withColumn(
        "created_at", F.current_timestamp()
    )
    # Fixed once, so the appended batch and the returned rows hold the same ids.
    written = with_ids.checkpoint(eager=True)
    store.append(written)
    log.info("calendar events inserted: %s", written.count())
    return written


def calendar_insert_new_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed events not yet stored, first per (time, name); appended to the store."""
    store = calendar_store(spark, data_dir, new_run_dir(spark, "calendar_store"))
    written = insert_feed_into_store(spark, read_calendar_feed(spark, data_dir), store)
    return written.select(*calendar.NORMALIZED_COLUMNS)


CALENDAR_INSERT_NEW_SQL = f"""
SELECT record_id, timestamp, event_name, country, forecast, actual, previous, importance, timezone
FROM ({INSERTED_FEED})
"""


def ingest_calendar_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest step: new targeted events appended to the calendar store."""
    store = calendar_store(spark, data_dir, new_run_dir(spark, "calendar_store"))
    written = insert_feed_into_store(spark, read_calendar_feed(spark, data_dir), store)
    return written.select(*calendar.EVENT_COLUMNS)


INGEST_CALENDAR_FEED_SQL = f"""
SELECT timestamp, event_name, country, forecast, actual, previous, importance, timezone
FROM ({INSERTED_FEED})
"""


def clean_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean calendar of the stored events, written as a table."""
    clean = calendar.clean_calendar(read_calendar_store(spark, data_dir))
    return write_table(clean, new_run_dir(spark, "clean_calendar"))


CLEAN_CALENDAR_SQL = "WITH store_rows AS (SELECT * FROM calendar_store) " + CLEAN_STORE


def refresh_calendar(spark: SparkSession, data_dir: str, store: StoredTable, out_dir: str) -> DataFrame:
    """Ingests the feed into ``store``, then writes and returns the clean calendar of the store."""
    insert_feed_into_store(spark, read_calendar_feed(spark, data_dir), store)
    clean = calendar.clean_calendar(store.read())
    return write_table(clean, out_dir)


def refresh_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole calendar job: ingest the feed, then the clean calendar of the updated store."""
    run = new_run_dir(spark, "refresh_calendar")
    store = calendar_store(spark, data_dir, f"{run}/calendar_store")
    return refresh_calendar(spark, data_dir, store, f"{run}/clean_calendar")


REFRESH_CALENDAR_SQL = f"WITH store_rows AS ({REFRESHED_STORE}) " + CLEAN_STORE


def calendar_revision_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per targeted release: fetches, first and final readings, revisions and a stale-store flag.

    Shows how often a release's actual arrives or changes after the first
    fetch, and which stored events still carry an outdated actual, since the
    store only inserts keys it does not hold yet.
    """
    normalized = calendar.normalize_calendar_feed(read_calendar_feed(spark, data_dir), keep_fetch_order=True)
    return calendar.revision_audit(normalized, read_calendar_store(spark, data_dir))


CALENDAR_REVISION_AUDIT_SQL = f"""
WITH n AS ({NORMALIZED_FEED}),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY timestamp, event_name, country ORDER BY fetched_at, record_id) AS rn_first,
            row_number() OVER (PARTITION BY timestamp, event_name, country
                               ORDER BY fetched_at DESC, record_id DESC) AS rn_last
  FROM n),
agg AS (
  SELECT timestamp, event_name, country, count(*) AS fetches, min(fetched_at) AS first_fetched_at,
         max(fetched_at) AS last_fetched_at,
         coalesce(count(DISTINCT forecast) > 1, false) AS forecast_revised,
         coalesce(count(DISTINCT actual) > 1, false) AS actual_revised
  FROM n GROUP BY timestamp, event_name, country),
st AS (
  SELECT timestamp, event_name, actual AS stored_actual FROM calendar_store
  WHERE timestamp IS NOT NULL AND event_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY timestamp, event_name ORDER BY id) = 1)
SELECT a.timestamp, a.event_name, a.country, a.fetches, a.first_fetched_at, a.last_fetched_at,
       f.forecast AS first_forecast, l.forecast AS final_forecast, a.forecast_revised,
       f.actual AS first_actual, l.actual AS final_actual, a.actual_revised, st.stored_actual,
       CASE WHEN st.timestamp IS NULL THEN NULL ELSE st.stored_actual IS DISTINCT FROM l.actual END AS stale
FROM agg a
JOIN ordered f ON f.rn_first = 1 AND f.timestamp = a.timestamp AND f.event_name = a.event_name AND f.country = a.country
JOIN ordered l ON l.rn_last = 1 AND l.timestamp = a.timestamp AND l.event_name = a.event_name AND l.country = a.country
LEFT JOIN st ON st.timestamp = a.timestamp AND st.event_name = a.event_name
"""


def versioned_calendar_store(spark: SparkSession, data_dir: str, root: str) -> VersionedTable:
    """The calendar store of a data folder as a table whose rows can change, by month of release."""
    month = F.substring(utc_date("timestamp").cast("string"), 1, 7)
    return VersionedTable(spark, CALENDAR_STORE_SCHEMA, table_path(data_dir, "calendar_store"), root, month)


def revise_calendar_store(feed: DataFrame, store: VersionedTable) -> DataFrame:
    """Inserts the feed's new releases and gives every stored one its latest fetched readings, in one change.

    Returns the new and changed events with their ``change``, written once.
    Run again, it finds nothing.
    """
    normalized = calendar.normalize_calendar_feed(feed, keep_fetch_order=True)
    stored = store.read()
    top = stored.agg(F.max("id")).first()[0] or 0
    new = calendar.with_new_ids(calendar.calendar_insert_candidates(normalized, stored), top, ["fetched_at", "record_id"])
    new = new.withColumn("created_at", F.current_timestamp()).select(*store.schema.names, F.lit("inserted").alias("change"))
    events = stored.withColumn("change", F.lit("revised")).unionByName(new)
    revised = calendar.revised_readings(events, normalized).where("changed or change = 'inserted'").drop("changed")
    revised = write_table(revised, new_run_dir(store.spark, "revised-events"))
    store.change(revised.where("change = 'revised'"), revised.drop("change"), ["id"])
    return revised


def revise_calendar_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and revised events of the calendar store after an update from the feed."""
    store = versioned_calendar_store(spark, data_dir, new_run_dir(spark, "revise_calendar_store"))
    revised = revise_calendar_store(read_calendar_feed(spark, data_dir), store)
    country = F.coalesce("country", F.lit("")).alias("country")
    return revised.select("timestamp", "event_name", country, *calendar.READINGS, "change")


REVISED_STORE = f"""
WITH latest AS (
  SELECT timestamp, event_name, country,
         last(forecast ORDER BY fetched_at, record_id) FILTER (WHERE forecast IS NOT NULL) AS f,
         last(actual ORDER BY fetched_at, record_id) FILTER (WHERE actual IS NOT NULL) AS a,
         last(previous ORDER BY fetched_at, record_id) FILTER (WHERE previous IS NOT NULL) AS p
  FROM ({NORMALIZED_FEED}) GROUP BY ALL),
events AS (
  SELECT id, timestamp, event_name, coalesce(country, '') AS country, forecast, actual, previous, importance, timezone
  FROM ({REFRESHED_STORE}))
SELECT e.id, e.timestamp, e.event_name, e.country, coalesce(f, e.forecast) AS forecast, coalesce(a, e.actual) AS actual,
       coalesce(p, e.previous) AS previous, e.importance, e.timezone,
       CASE WHEN e.id NOT IN (SELECT id FROM calendar_store) THEN 'inserted'
            WHEN coalesce(f, e.forecast) IS DISTINCT FROM e.forecast OR coalesce(a, e.actual) IS DISTINCT FROM e.actual
              OR coalesce(p, e.previous) IS DISTINCT FROM e.previous THEN 'revised' END AS change
FROM events e LEFT JOIN latest l ON l.timestamp = e.timestamp AND l.event_name = e.event_name AND l.country = e.country
"""
REVISE_CALENDAR_STORE_SQL = f"""
SELECT timestamp, event_name, country, forecast, actual, previous, change FROM ({REVISED_STORE}) WHERE change IS NOT NULL
"""
