"""Backward as-of join of trades to calendar events.

Each left row gets the right row with the greatest time not after its own;
among right rows at that instant the highest id wins.  There is no key and no
tolerance, so a match can lie far back in time.

The right side is turned into intervals: one per distinct right instant,
running to the next instant, plus one open interval before the first.  Each
left row falls in exactly one interval.  Intervals are copied into every
clock-hour bucket they overlap, which makes the lookup an equi-join on the
bucket with a range check; a left row meets only the few intervals of its own
hour.  The left side is never sorted or shuffled when the interval table is
small enough to broadcast, which is checked by counting it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import MICROS_PER_HOUR
from tapeline.session import materialize
from tapeline.operators.ordered import auto_block_rows, block_window, positions, running_greatest, with_neighbors

# Interval tables up to this many rows are broadcast to the left side.
BROADCAST_INTERVAL_ROWS = 2_000_000


def latest_per_instant(right: DataFrame, time_col: str, id_col: str, fields: Sequence[str]) -> DataFrame:
    """One row per distinct instant: the fields of its highest-id row."""
    payload = F.struct(*[F.col(c) for c in dict.fromkeys([time_col, id_col, *fields])])
    return (
        right.where(F.col(time_col).isNotNull())
        .groupBy(time_col)
        .agg(F.max_by(payload, F.col(id_col)).alias("_ev"))
    )


def release_intervals(right: DataFrame, time_col: str, id_col: str, fields: Sequence[str]) -> DataFrame:
    """Intervals [start, end) between consecutive distinct right instants, with the winning row."""
    instants = latest_per_instant(right, time_col, id_col, fields).withColumn(
        "_us", F.unix_micros(F.col(time_col))
    )
    ranked, n = positions(instants, ["_us"], "_p")
    nb = with_neighbors(ranked, "_p", after=1, block_rows=auto_block_rows(right.sparkSession, n, 1))
    w = block_window("_p")
    return (
        nb.withColumn("_end_us", F.lead("_us", 1).over(w))
        .where("_home")
        .select(F.col("_us").alias("_start_us"), "_end_us", "_ev")
    )


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    right_id: str,
    fields: dict[str, str],
    match_time_out: str | None = None,
    next_time_out: str | None = None,
    bucket_us: int = MICROS_PER_HOUR,
    broadcast_rows: int = BROADCAST_INTERVAL_ROWS,
) -> DataFrame:
    """Left rows with the fields of their latest right row at or before them.

    ``fields`` maps output names to right column names.  ``match_time_out``
    names a column for the matched right time; ``next_time_out`` one for the
    first right time strictly after the left row (the next release).  Left rows
    without a match keep all these columns null.
    """
    src_fields = list(dict.fromkeys(fields.values()))
    rt = F.unix_micros(F.col(right_time))
    bounds = right.agg(F.min(rt).alias("lo"), F.max(rt).alias("hi")).first()
    out_types = {name: right.schema[src].dataType for name, src in fields.items()}
    extra = []
    if match_time_out:
        extra.append(F.lit(None).cast("timestamp").alias(match_time_out))
    if bounds is None or bounds["lo"] is None:
        nulls = [F.lit(None).cast(t).alias(n) for n, t in out_types.items()]
        nxt = [F.lit(None).cast("timestamp").alias(next_time_out)] if next_time_out else []
        return left.select("*", *extra, *nulls, *nxt)

    first_b = bounds["lo"] // bucket_us
    last_b = bounds["hi"] // bucket_us

    def bkt(us):
        return F.floor(us / F.lit(bucket_us))

    intervals = release_intervals(right, right_time, right_id, src_fields)
    # The open interval before the first instant.
    leading = intervals.sparkSession.createDataFrame(
        [(None, int(bounds["lo"]))], "_start_us long, _end_us long"
    ).withColumn("_ev", F.lit(None).cast(intervals.schema["_ev"].dataType))
    all_iv = intervals.unionByName(leading)
    lo_b = F.when(F.col("_start_us").isNull(), F.lit(first_b)).otherwise(bkt(F.col("_start_us")))
    hi_b = F.when(F.col("_end_us").isNull(), F.lit(last_b)).when(
        F.col("_start_us").isNull(), F.lit(first_b)
    ).otherwise(bkt(F.col("_end_us") - 1))
    expanded = all_iv.withColumn(
        "_bucket", F.explode(F.sequence(lo_b.cast("long"), F.greatest(lo_b, hi_b).cast("long")))
    )
    # Materialise the small interval table once: it is counted, then joined.
    expanded = materialize(expanded, "asof-intervals")
    rows = expanded.count()
    if rows <= broadcast_rows:
        expanded = F.broadcast(expanded)

    lus = F.unix_micros(F.col(left_time))
    keyed = left.withColumn("_lus", lus).withColumn(
        "_bucket", F.least(F.greatest(bkt(F.col("_lus")), F.lit(first_b)), F.lit(last_b)).cast("long")
    )
    cond = (
        (keyed["_bucket"] == expanded["_bucket"])
        & (expanded["_start_us"].isNull() | (keyed["_lus"] >= expanded["_start_us"]))
        & (expanded["_end_us"].isNull() | (keyed["_lus"] < expanded["_end_us"]))
    )
    joined = keyed.join(expanded, cond, "left")
    cols = [keyed[c] for c in left.columns]
    if match_time_out:
        cols.append(F.col(f"_ev.{right_time}").alias(match_time_out))
    cols += [F.col(f"_ev.{src}").alias(name) for name, src in fields.items()]
    if next_time_out:
        cols.append(F.timestamp_micros(F.col("_end_us")).alias(next_time_out))
    return joined.select(*cols)


def asof_as_known(
    left: DataFrame, records: DataFrame, left_time: str, event_time: str, known_time: str, record_id: str, fields: dict[str, str]
) -> DataFrame:
    """Left rows with the latest record that had both happened and become known by then.

    A record counts from the later of its ``event_time`` and ``known_time``.
    Of those that count at a left row's time, the one with the greatest
    (event time, known time, ``record_id``) is attached; ``fields`` maps output
    names to its columns, null without such a record.  So records that become
    known later never change a row.  Records without either time never count.

    Ordered by the time from which they count, a running maximum gives the best
    record of each moment; the left rows then meet these moments as in
    ``asof_backward``.
    """
    counts_from = F.greatest(event_time, known_time)
    payload = F.struct(*dict.fromkeys([event_time, known_time, record_id, *fields.values()]))
    usable = records.where(F.col(event_time).isNotNull() & F.col(known_time).isNotNull())
    moments = usable.groupBy(counts_from.alias("_from")).agg(F.max(payload).alias("_newest"))
    ranked, n = positions(moments, ["_from"], "_p")
    best = running_greatest(ranked, "_p", "_newest", "_best", auto_block_rows(left.sparkSession, n))
    joined = asof_backward(left, best, left_time, "_from", "_p", {"_best": "_best"})
    return joined.select(*left.columns, *[F.col(f"_best.{source}").alias(name) for name, source in fields.items()])
