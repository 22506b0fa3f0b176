"""Time parsing and UTC calendar parts.

All parts are computed from microseconds since the epoch, so they are UTC
whatever time zone the session uses.  Parsing turns text without an offset
into UTC by appending one, again independent of the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# ISO-8601 date and time: space or 'T' between, optional seconds and up to six
# fraction digits, then 'Z', a +hh:mm / -hh:mm offset, or nothing (UTC).
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
# The same, but a date alone (midnight) and minutes without seconds are allowed.
ISO_DATE_OPTIONAL_TIME = (
    r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?$"
)
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _with_utc_offset(text: Column) -> Column:
    return F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("+00:00")))


def parse_utc_instant(text, pattern: str = ISO_DATE_OPTIONAL_TIME) -> Column:
    """Text to a timestamp; an offset is applied, no offset means UTC, anything else is null."""
    t = _col(text)
    valid = t.rlike(pattern)
    return F.when(valid, F.try_to_timestamp(_with_utc_offset(t)))


def parse_utc_instant_or_fail(text, pattern: str = ISO_DATE_TIME, what: str = "time") -> Column:
    """As parse_utc_instant, but a non-null text that does not parse raises an error."""
    t = _col(text)
    parsed = F.when(t.rlike(pattern), _with_utc_offset(t).try_cast("timestamp"))
    # The parse is evaluated once; the error branch runs only where it gave null.
    failure = F.when(
        t.isNotNull(), F.raise_error(F.concat(F.lit(f"cannot parse {what}: "), t)).cast("timestamp")
    )
    return F.coalesce(parsed, failure)


def _micros(ts) -> Column:
    return F.unix_micros(_col(ts))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    return F.pmod(F.floor(_micros(ts) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_minute(ts) -> Column:
    return F.pmod(F.floor(_micros(ts) / MICROS_PER_MINUTE), F.lit(60)).cast("int")


def utc_weekday(ts) -> Column:
    """Monday 0 to Sunday 6; 1970-01-01 was a Thursday."""
    return F.pmod(F.floor(_micros(ts) / MICROS_PER_DAY) + 3, F.lit(7)).cast("int")


def utc_month(ts) -> Column:
    return F.month(utc_date(ts)).cast("int")


def iso_week(ts) -> Column:
    """ISO-8601 week of the year of the UTC date."""
    return F.weekofyear(utc_date(ts)).cast("int")


def utc_hour_start(ts) -> Column:
    """The timestamp truncated to its UTC clock hour."""
    return F.timestamp_micros(F.floor(_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


# Full English weekday names, Monday first.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def day_name(ts) -> Column:
    """Full English name of the UTC weekday."""
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), utc_weekday(ts) + 1)


def parse_flexible_utc_instant(text) -> Column:
    """Calendar time text to a timestamp, null where it holds no date.

    Accepts a date alone (midnight), a date with hours and minutes, or a full
    ISO-8601 time with optional fraction; an offset or 'Z' is applied and no
    offset means UTC.  The text is rebuilt in one canonical form before casting.
    """
    t = _col(text)
    valid = t.rlike(ISO_DATE_OPTIONAL_TIME)
    date = F.regexp_extract(t, r"^(\d{4}-\d{2}-\d{2})", 1)
    clock = F.regexp_extract(t, r"^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)", 1)
    clock = (
        F.when(F.length(clock) == 0, F.lit("00:00:00"))
        .when(F.length(clock) == 5, F.concat(clock, F.lit(":00")))
        .otherwise(clock)
    )
    offset = F.regexp_extract(t, r"([+-]\d{2}:\d{2})$", 1)
    offset = F.when(F.length(offset) == 0, F.lit("+00:00")).otherwise(offset)
    return F.when(valid, F.try_to_timestamp(F.concat(date, F.lit(" "), clock, offset)))
