"""Per-trade features: calendar parts, the attached release, and activity on the timeline.

Rolling and activity features are defined on the single global timeline of
trades ordered by (time, id).  They are computed with the ordered-scan
helpers, so no step puts the whole timeline into one task, and the time-span
counts cost the same whatever the span holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    iso_week,
    utc_hour,
    utc_minute,
    utc_month,
    utc_weekday,
)
from tapeline.operators.asof import asof_backward
from tapeline.operators.ordered import (
    auto_block_rows,
    block_window,
    count_in_lookback,
    group_rank,
    next_distinct_value,
    positions,
    with_neighbors,
)

ROLLING_WINDOWS = (5, 10, 20)
EVENT_FIELDS = {
    "event_name": "event_name",
    "country": "country",
    "forecast": "forecast",
    "actual": "actual",
    "previous": "previous",
    "importance": "importance",
    "timezone_event": "timezone",
}
TIME_FEATURES = ["hour", "minute", "weekday", "month", "week_number", "is_weekend"]


# Per-group tables (one row per group) up to this many rows are broadcast.
BROADCAST_GROUP_ROWS = 200_000


def attach_latest_event(
    trades: DataFrame,
    events: DataFrame,
    time_col: str = "timestamp",
    event_id: str = "id",
    next_release: str | None = None,
) -> DataFrame:
    """Adds the latest event released at or before each trade (highest id among ties).

    Adds ``macro_timestamp`` and the event's name, country, readings, importance
    and ``timezone_event``; all null when no event is that early.  With
    ``next_release`` also adds the first event time strictly after the trade.
    """
    return asof_backward(
        trades,
        events,
        time_col,
        "timestamp",
        event_id,
        EVENT_FIELDS,
        match_time_out="macro_timestamp",
        next_time_out=next_release,
    )


def seconds_between(later, earlier) -> Column:
    """Seconds from ``earlier`` to ``later`` with microsecond fraction."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(float(MICROS_PER_SECOND))


def add_time_features(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Hour, minute, weekday (Monday 0), month, ISO week and a 0/1 weekend flag, in UTC."""
    wd = utc_weekday(time_col)
    return df.select(
        "*",
        utc_hour(time_col).alias("hour"),
        utc_minute(time_col).alias("minute"),
        wd.alias("weekday"),
        utc_month(time_col).alias("month"),
        iso_week(time_col).alias("week_number"),
        F.when(wd >= 5, F.lit(1)).otherwise(F.lit(0)).alias("is_weekend"),
    )


def add_event_features(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Seconds since the attached event and the surprise (actual minus forecast)."""
    return df.withColumn(
        "time_since_last_macro_event", seconds_between(time_col, "macro_timestamp")
    ).withColumn("macro_surprise", F.col("actual") - F.col("forecast"))


def add_time_until_next_event(
    df: DataFrame, time_col: str = "timestamp", out: str = "time_until_next_macro_event", by: Sequence[str] = ()
) -> DataFrame:
    """Seconds to the next distinct attached event time found among the rows (of the group).

    Only event times that some row was matched to count; null after the last.
    """
    nexts = next_distinct_value(df, "macro_timestamp", "_next_macro", by)
    joined = df.join(nexts, [*by, "macro_timestamp"], "left")
    return joined.withColumn(out, seconds_between("_next_macro", time_col)).drop("_next_macro")


def add_timeline_features(
    df: DataFrame,
    order: Sequence[str] = ("timestamp", "id"),
    time_col: str = "timestamp",
    value: str = "pnl",
    windows: Sequence[int] = ROLLING_WINDOWS,
    by: Sequence[str] = (),
    rolling: bool = True,
    hourly: bool = True,
    block_rows: int | None = None,
    divide_by_seen: bool = False,
    shift_hourly: bool = True,
    position: str | None = None,
) -> DataFrame:
    """Rolling PnL statistics and the hourly count in one pass over the timeline of each group.

    Rolling: mean, sample deviation and win rate of ``value`` over the previous
    w rows, the row itself excluded; the win rate divides wins by
    min(i + 1, w) as the feature was defined (``divide_by_seen`` divides by the
    rows in the frame).  Hourly: the previous row's zero-based position within
    its own UTC clock hour, 0 for a group's first row (``shift_hourly=False``
    gives the row's own position).  ``position`` names a column that already
    holds the zero-based position in (by, order) order, saving one ordering pass.
    """
    if position is not None:
        ranked = df.withColumn("_tpos", F.col(position).cast("long"))
        n = ranked.count()
    else:
        ranked, n = positions(df, [*by, *order], "_tpos")
    if by:
        # One row per group: broadcast only below a checked row count, since
        # groups such as accounts grow with the data; otherwise a plain join.
        starts = ranked.groupBy(*by).agg(F.min("_tpos").alias("_gstart"))
        if starts.count() <= BROADCAST_GROUP_ROWS:
            starts = F.broadcast(starts)
        ranked = ranked.join(starts, list(by))
    else:
        ranked = ranked.withColumn("_gstart", F.lit(0))
    if hourly:
        hour = F.floor(F.unix_micros(F.col(time_col)) / F.lit(MICROS_PER_HOUR))
        ranked = ranked.withColumn("_hour", hour)
        firsts = ranked.groupBy(*by, "_hour").agg(F.min("_tpos").alias("_hfirst"))
        ranked = ranked.join(firsts, [*by, "_hour"], "left").withColumn("_c", F.col("_tpos") - F.col("_hfirst"))
    lookback = max(windows) if rolling else 1
    block_rows = block_rows or auto_block_rows(df.sparkSession, n, lookback)
    nb = with_neighbors(ranked, "_tpos", before=lookback, block_rows=block_rows)
    w0 = block_window("_tpos", by)
    i = F.col("_tpos") - F.col("_gstart")
    out = nb
    if rolling:
        win = F.when(F.col(value) > 0, F.lit(1.0)).otherwise(F.lit(0.0))
        for w in windows:
            frame = w0.rowsBetween(-w, -1)
            wins = F.sum(win).over(frame)
            seen = F.count(F.col(value)).over(frame)
            divisor = seen if divide_by_seen else F.least(i + 1, F.lit(w))
            out = out.withColumn(f"rolling_avg_{value}_{w}", F.avg(value).over(frame))
            out = out.withColumn(f"rolling_volatility_{w}", F.stddev_samp(value).over(frame))
            out = out.withColumn(f"rolling_win_rate_{w}", F.when(i > 0, wins / divisor.cast("double")))
    if hourly:
        if shift_hourly:
            prev = F.lag("_c", 1).over(w0)
            out = out.withColumn("hourly_trade_count", F.coalesce(prev, F.lit(0)).cast("long"))
        else:
            out = out.withColumn("hourly_trade_count", F.col("_c").cast("long"))
    return out.where("_home").drop("_home", "_blk", "_tpos", "_gstart", "_hour", "_hfirst", "_c")


def add_rolling_pnl(
    df: DataFrame,
    order: Sequence[str] = ("timestamp", "id"),
    value: str = "pnl",
    windows: Sequence[int] = ROLLING_WINDOWS,
    block_rows: int | None = None,
    divide_by_seen: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rolling mean, deviation and win rate over the previous w rows (see add_timeline_features)."""
    return add_timeline_features(
        df, order, order[0], value, windows, by, rolling=True, hourly=False,
        block_rows=block_rows, divide_by_seen=divide_by_seen,
    )


def add_trade_frequency(
    df: DataFrame,
    time_col: str = "timestamp",
    id_col: str = "id",
    span_us: int = MICROS_PER_HOUR,
    out: str = "trade_frequency",
    by: Sequence[str] = (),
) -> DataFrame:
    """Number of earlier rows (in (time, id) order, per ``by``) within ``span_us`` before each row.

    Same-instant earlier rows count, the row itself does not, the bound is inclusive.
    """
    narrow = df.select(id_col, *by, F.unix_micros(F.col(time_col)).alias("_us"))
    counts = count_in_lookback(narrow, list(by), "_us", [id_col], span_us, out)
    return df.join(counts, [*by, id_col], "left")


def add_strategy_frequency(
    df: DataFrame,
    time_col: str = "timestamp",
    id_col: str = "id",
    strategy: str = "strategy_permutation",
    span_us: int = 24 * MICROS_PER_HOUR,
    out: str = "strategy_frequency",
    by: Sequence[str] = (),
) -> DataFrame:
    """Earlier trades of the same strategy within 24 hours; 0 for a null strategy."""
    counted = add_trade_frequency(df, time_col, id_col, span_us, out, by=[*by, strategy])
    return counted.withColumn(
        out, F.when(F.col(strategy).isNull(), F.lit(0)).otherwise(F.col(out)).cast("long")
    )


def add_hourly_trade_count(
    df: DataFrame,
    order: Sequence[str] = ("timestamp", "id"),
    time_col: str = "timestamp",
    out: str = "hourly_trade_count",
    block_rows: int | None = None,
    shift: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """The previous row's zero-based position within its own UTC clock hour (see add_timeline_features)."""
    added = add_timeline_features(
        df, order, time_col, by=by, rolling=False, hourly=True, block_rows=block_rows, shift_hourly=shift
    )
    return added.withColumnRenamed("hourly_trade_count", out) if out != "hourly_trade_count" else added


def add_event_type_code(
    df: DataFrame, name_col: str = "event_name", out: str = "event_type_code", by: Sequence[str] = ()
) -> DataFrame:
    """Zero-based rank of the attached name among the distinct names present (per group); -1 for none."""
    if name_col not in df.columns:
        return df.withColumn(out, F.lit(-1))
    coded = group_rank(df, name_col, "_code", by)
    joined = df.join(coded, [*by, name_col], "left")
    return joined.withColumn(out, F.coalesce(F.col("_code"), F.lit(-1)).cast("int")).drop("_code")


def leakage_audit(enriched: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """One row: trades, matched, unmatched and leaks (events later than their trade)."""
    matched = F.col("macro_timestamp").isNotNull()
    return enriched.agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(matched).alias("matched"),
        F.count_if(~matched).alias("unmatched"),
        F.count_if(matched & (F.col("macro_timestamp") > F.col(time_col))).alias("leaks"),
    )


def assert_no_leaks(enriched: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """The same rows, failing at run time if any attached event is later than its trade."""
    leak = F.col("macro_timestamp") > F.col(time_col)
    # A filter is always evaluated, so the check cannot be pruned away.
    check = F.when(
        leak, F.raise_error(F.lit("an attached calendar event is later than its trade"))
    ).cast("boolean")
    return enriched.where(F.coalesce(check, F.lit(True)))
