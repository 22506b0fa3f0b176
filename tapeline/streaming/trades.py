"""Trade lines cleaned continuously as they arrive.

Lines are timed by their fill time.  The watermark trails the latest fill
time by the allowed lateness, so a line that arrives up to that late still
meets the burst that it belongs to.  Each micro-batch cleans its lines
together with those of the bursts still open, by the same operators as a whole
log.  A burst is closed when the watermark has passed its end and it can no
longer grow.  Later lines go to a side table instead.

What a batch leaves is one folder that appears all at once: its bursts, the
lines of those still open, and its late lines.  The stream's state is thus a
table that need not fit in memory, and it stays as it is when the open bursts
are read at the end of a finite input, so the stream can go on when more lines
arrive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.functions.times import MICROS_PER_HOUR
from tapeline.operators import cleaning
from tapeline.session import drop_table, write_table
from tapeline.sources.store import folders, land, path_exists
from tapeline.sources.tables import BURST_KEYS, TRADE_FIELDS

DEFAULT_LATENESS_US = 24 * MICROS_PER_HOUR
CLEAN_TRADE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("direction", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("pnl", T.DoubleType()),
        T.StructField("strategy_permutation", T.StringType()),
        T.StructField("simulation_id", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("timezone", T.StringType()),
    ]
)


def timed_lines(lines: DataFrame) -> DataFrame:
    """Lines with NaN as null and their parsed UTC ``time``; unparseable times fail."""
    return cleaning.parse_trade_times(cleaning.nan_as_null(lines), "time")


def lateness(lateness_us: int) -> F.Column:
    return (F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("time"))) > F.lit(lateness_us)


def on_time(lines: DataFrame, lateness_us: int = DEFAULT_LATENESS_US) -> DataFrame:
    """Lines with a time that arrived at most ``lateness_us`` after it."""
    return lines.where(F.col("time").isNotNull() & ~lateness(lateness_us))


def too_late(lines: DataFrame, lateness_us: int = DEFAULT_LATENESS_US) -> DataFrame:
    return lines.where(F.col("time").isNotNull() & lateness(lateness_us))


# A burst of a micro-batch, with the time of its last fill and whether it may still grow.
BURST_SCHEMA = T.StructType([*CLEAN_TRADE_SCHEMA, T.StructField("last_fill", T.TimestampType()), T.StructField("open", T.BooleanType())])


def clean_arrivals(timed: DataFrame, before: str | None, out: str, gap_ms: int, lateness_us: int) -> None:
    """Cleans newly arrived ``timed_lines`` together with those of the bursts that the batch folder ``before`` left open.

    Writes the tables ``late``, ``bursts`` and ``lines`` (those of open bursts, each once) below ``out``.
    The watermark follows only lines that can join a burst.
    """
    spark, micros = timed.sparkSession, F.unix_micros("time")
    held = spark.read.parquet(f"{before}/lines") if before else None
    reached = held.agg(F.max(micros)).first()[0] if before else None
    # The bursts of a line before the watermark may be closed, like those of one that arrives too late.
    due = F.greatest(F.unix_micros("ingested_at"), F.lit(reached)) - lateness_us
    timed.where(micros < due).write.parquet(f"{out}/late")

    fills = cleaning.usable_fills(timed.where(micros >= due)).select("line_id", *TRADE_FIELDS, "time")
    if before:
        fills = fills.unionByName(held)
    watermark = (fills.agg(F.max(micros)).first()[0] or 0) - lateness_us
    bursts = cleaning.merge_fills(fills, gap_ms, drop_repeats=True)
    bursts = bursts.withColumn("open", F.unix_micros("last") >= watermark - gap_ms * 1000).withColumnRenamed("last", "last_fill")
    trades = cleaning.bursts_to_trades(bursts, "last_fill", "open")
    trades.where(F.col("open") | F.col("price").isNotNull()).write.parquet(f"{out}/bursts")

    # A line at or after the watermark is in an open burst; of earlier ones, a key has one open burst at most.
    begun = spark.read.parquet(f"{out}/bursts").where(F.col("open")).select(*BURST_KEYS, F.unix_micros("timestamp").alias("_start"))
    begun = begun.where(F.col("_start") < watermark)
    first = begun.agg(F.min("_start")).first()[0]
    kept = fills.where(micros >= (watermark if first is None else first))
    if first is not None:
        kept = kept.join(begun, BURST_KEYS, "left").where((micros >= watermark) | (micros >= F.col("_start")))
    unique = cleaning.dedup_exact_lines(kept, F.min("time").alias("time"))
    unique.withColumnRenamed("keep_line_id", "line_id").drop("copies").write.parquet(f"{out}/lines")


def run_clean_trade_stream(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    gap_ms: int = cleaning.DEFAULT_BURST_GAP_MS,
    lateness_us: int = DEFAULT_LATENESS_US,
) -> None:
    """Runs the cleaning stream over everything available now, then stops.

    Each micro-batch lands in ``out_dir/batches`` once, under its number, so a
    restart resumes from the saved offsets and the last batch without loss or repeats.
    """

    def clean(arrived: DataFrame, batch_id: int) -> None:
        target = f"{out_dir}/batches/{batch_id:012d}"
        if path_exists(spark, target):
            return
        earlier, staged = folders(spark, f"{out_dir}/batches"), f"{out_dir}/staged/{uuid.uuid4().hex}"
        # Written first, so that times are parsed once and each later step reads only the columns it needs.
        lines_path = write_table(timed_lines(arrived), "arrived-lines")
        clean_arrivals(spark.read.parquet(lines_path), earlier[-1] if earlier else None, staged, gap_ms, lateness_us)
        land(spark, staged, target)
        drop_table(spark, lines_path)

    (
        lines.writeStream.foreachBatch(clean)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/bursts")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def open_bursts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Bursts that the stream into ``out_dir`` holds open, as they would be if closed now, with their ``last_fill``."""
    last = folders(spark, f"{out_dir}/batches")[-1:]
    bursts = spark.read.schema(BURST_SCHEMA).parquet(f"{last[0]}/bursts") if last else spark.createDataFrame([], BURST_SCHEMA)
    return bursts.where(F.col("open") & F.col("price").isNotNull()).drop("open")


def emitted_bursts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every burst that the stream into ``out_dir`` has closed."""
    tables = [f"{batch}/bursts" for batch in folders(spark, f"{out_dir}/batches")]
    bursts = spark.read.schema(BURST_SCHEMA).parquet(*tables) if tables else spark.createDataFrame([], BURST_SCHEMA)
    return bursts.where(~F.col("open")).select(*cleaning.CLEAN_TRADE_COLUMNS)


def emitted_burst_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """The closed bursts as a stream, for jobs that go on from them."""
    bursts = spark.readStream.schema(BURST_SCHEMA).parquet(f"{out_dir}/batches/*/bursts")
    return bursts.where(~F.col("open")).select(*cleaning.CLEAN_TRADE_COLUMNS)
