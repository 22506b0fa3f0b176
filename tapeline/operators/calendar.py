"""Calendar feed normalisation, keyword targeting, deduplication and store inserts.

A raw record may carry its release time in ``timestamp``, ``date`` or
``time`` and its name in ``event_name`` or ``title``.  Normalising picks the
first usable time and name, keeps releases of the targeted families, strips
the name, fills defaults and reads the readings as plain numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.numbers import safe_double
from tapeline.functions.text import contains_any, strip_outer_space
from tapeline.functions.times import parse_flexible_utc_instant
from tapeline.operators.ordered import global_position

# Keywords of the targeted release families (CPI, FOMC, employment, interest
# rate decisions, GDP); a name is targeted when its lower case contains one.
TARGET_KEYWORDS = [
    "cpi",
    "consumer price index",
    "consumer prices",
    "fomc",
    "fed minutes",
    "monetary policy",
    "non-farm payrolls",
    "unemployment rate",
    "employment",
    "jobless claims",
    "interest rate decision",
    "fed rate",
    "rate decision",
    "gdp",
    "gross domestic product",
]

NORMALIZED_COLUMNS = [
    "record_id",
    "timestamp",
    "event_name",
    "country",
    "forecast",
    "actual",
    "previous",
    "importance",
    "timezone",
]
EVENT_COLUMNS = [
    "timestamp",
    "event_name",
    "country",
    "forecast",
    "actual",
    "previous",
    "importance",
    "timezone",
]


def _non_empty(c: str) -> Column:
    return F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c))


def feed_name() -> Column:
    """The record's name: event_name, else title, else the empty text."""
    return F.coalesce(F.col("event_name"), F.col("title"), F.lit(""))


def is_targeted(name: Column, keywords: Sequence[str] = TARGET_KEYWORDS) -> Column:
    return contains_any(name, keywords)


def event_keyword_filter(feed: DataFrame, keywords: Sequence[str] = TARGET_KEYWORDS) -> DataFrame:
    """Records whose name mentions a targeted family: record_id and the chosen name."""
    named = feed.select("record_id", feed_name().alias("name"))
    return named.where(is_targeted(F.col("name"), keywords))


def parse_feed_readings(feed: DataFrame) -> DataFrame:
    """Each record's readings as numbers where they are plain numbers, else null."""
    return feed.select(
        "record_id",
        safe_double("forecast").alias("forecast_value"),
        safe_double("actual").alias("actual_value"),
        safe_double("previous").alias("previous_value"),
    )


def normalize_calendar_feed(
    feed: DataFrame, keywords: Sequence[str] = TARGET_KEYWORDS, keep_fetch_order: bool = False
) -> DataFrame:
    """Typed, targeted events, one per kept record, before any deduplication.

    Time: the first non-empty of timestamp, date and time, read as ISO-8601 in
    UTC; records without a usable date are dropped.  Name: event_name, else
    title, kept if targeted, stripped of outer white space with case kept.
    Defaults: country '', importance 'low', timezone 'UTC'.  With
    ``keep_fetch_order`` the ``fetched_at`` column is kept for ordering.
    """
    time_text = F.coalesce(_non_empty("timestamp"), _non_empty("date"), _non_empty("time"))
    name = feed_name()
    typed = feed.select(
        "record_id",
        "fetched_at",
        parse_flexible_utc_instant(time_text).alias("timestamp"),
        name.alias("_name"),
        F.coalesce(F.col("country"), F.lit("")).alias("country"),
        safe_double("forecast").alias("forecast"),
        safe_double("actual").alias("actual"),
        safe_double("previous").alias("previous"),
        F.coalesce(F.col("importance"), F.lit("low")).alias("importance"),
        F.coalesce(F.col("timezone"), F.lit("UTC")).alias("timezone"),
    )
    kept = typed.where(F.col("timestamp").isNotNull() & is_targeted(F.col("_name"), keywords))
    out = kept.withColumn("event_name", strip_outer_space("_name")).drop("_name")
    cols = NORMALIZED_COLUMNS + (["fetched_at"] if keep_fetch_order else [])
    return out.select(*cols)


def first_per_key(events: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row per key by ``order``; aggregated partially, so a hot key stays cheap."""
    payload = F.struct(*[F.col(c) for c in events.columns])
    rank = F.struct(*[F.col(c) for c in order])
    return events.groupBy(*keys).agg(F.min_by(payload, rank).alias("_first")).select("_first.*")


def dedup_calendar_by_key(normalized: DataFrame) -> DataFrame:
    """First normalised record per (timestamp, event_name, country) in fetch order."""
    return first_per_key(
        normalized, ["timestamp", "event_name", "country"], ["fetched_at", "record_id"]
    ).select(*NORMALIZED_COLUMNS)


def calendar_insert_candidates(
    normalized: DataFrame, stored: DataFrame, keys: Sequence[str] = ("timestamp", "event_name")
) -> DataFrame:
    """Batch rows to insert: first per key in fetch order, and the key not yet stored.

    The store's key leaves out the country, so a second country's release of the
    same name at the same instant is not inserted.
    """
    first = first_per_key(normalized, list(keys), ["fetched_at", "record_id"])
    stored_keys = stored.select(*keys).distinct()
    return first.join(stored_keys, list(keys), "left_anti")


def with_new_ids(rows: DataFrame, max_existing_id: int, order: Sequence[str], id_col: str = "id") -> DataFrame:
    """Adds ids above ``max_existing_id``, numbered in ``order``."""
    ranked = global_position(rows, order, "_new_pos")
    return ranked.withColumn(id_col, F.lit(max_existing_id + 1) + F.col("_new_pos")).drop("_new_pos")


def clean_calendar(stored: DataFrame) -> DataFrame:
    """Complete stored events, one per (timestamp, event_name, country), lowest id kept, in UTC."""
    complete = stored.where(F.col("timestamp").isNotNull() & F.col("event_name").isNotNull())
    first = first_per_key(complete, ["timestamp", "event_name", "country"], ["id"])
    return first.select(
        "id",
        "timestamp",
        "event_name",
        "country",
        "forecast",
        "actual",
        "previous",
        "importance",
        F.lit("UTC").alias("timezone"),
    )


def revision_audit(normalized: DataFrame, stored: DataFrame) -> DataFrame:
    """How each release's readings changed between fetches, and whether the store is stale.

    ``normalized`` holds typed feed records with ``fetched_at`` (see
    ``normalize_calendar_feed(keep_fetch_order=True)``); ``stored`` the calendar
    store.  One row per release (timestamp, event_name, country): the fetch
    count and span, forecast and actual at the first and the last fetch (in
    (fetched_at, record_id) order), whether either took more than one known
    value, and the stored actual of the release's (timestamp, event_name) key
    (lowest id).  ``stale`` is true where the store holds the key with another
    actual than the last fetch, false where it agrees and null where the key
    is not stored.  Every step aggregates partially before shuffling, so a
    release fetched very often costs no more than others.
    """
    order = F.struct(F.col("fetched_at"), F.col("record_id"))
    readings = F.struct(F.col("forecast"), F.col("actual"))
    per_release = normalized.groupBy("timestamp", "event_name", "country").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min_by(readings, order).alias("_first"),
        F.max_by(readings, order).alias("_last"),
        (F.min("forecast") < F.max("forecast")).alias("forecast_revised"),
        (F.min("actual") < F.max("actual")).alias("actual_revised"),
    )
    complete = stored.where(F.col("timestamp").isNotNull() & F.col("event_name").isNotNull())
    stored_actual = first_per_key(complete, ["timestamp", "event_name"], ["id"]).select(
        "timestamp", "event_name", F.col("actual").alias("stored_actual"), F.lit(True).alias("_stored")
    )
    joined = per_release.join(stored_actual, ["timestamp", "event_name"], "left")
    final_actual = F.col("_last.actual")
    return joined.select(
        "timestamp",
        "event_name",
        "country",
        F.col("fetches").cast("long").alias("fetches"),
        "first_fetched_at",
        "last_fetched_at",
        F.col("_first.forecast").alias("first_forecast"),
        F.col("_last.forecast").alias("final_forecast"),
        F.coalesce("forecast_revised", F.lit(False)).alias("forecast_revised"),
        F.col("_first.actual").alias("first_actual"),
        final_actual.alias("final_actual"),
        F.coalesce("actual_revised", F.lit(False)).alias("actual_revised"),
        "stored_actual",
        F.when(F.col("_stored"), ~F.col("stored_actual").eqNullSafe(final_actual)).alias("stale"),
    )


READINGS = ["forecast", "actual", "previous"]


def revised_readings(events: DataFrame, normalized: DataFrame) -> DataFrame:
    """``events`` with each reading replaced by the latest fetched one of its release, and whether that ``changed`` any.

    A release's fetches are the rows of ``normalized`` with equal time, name and
    country, a null country being the empty text.  Per reading, the last fetch
    in (fetched_at, record_id) order that has one counts; without any, the event
    keeps its own.
    """
    fetch = F.struct("fetched_at", "record_id")
    latest = normalized.groupBy("timestamp", "event_name", F.coalesce("country", F.lit("")).alias("_country")).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), fetch)).alias(f"_{c}") for c in READINGS]
    )
    joined = events.withColumn("_country", F.coalesce("country", F.lit(""))).join(latest, ["timestamp", "event_name", "_country"], "left")
    new = {c: F.coalesce(f"_{c}", c) for c in READINGS}
    changed = ~F.forall(F.array(*[new[c].eqNullSafe(F.col(c)) for c in READINGS]), lambda same: same)
    return joined.select(*[new.get(c, F.col(c)).alias(c) for c in events.columns], changed.alias("changed"))
