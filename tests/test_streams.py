"""Streams give the same result however the table lies in files, and go on after a stop."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tapeline.plans import stream_jobs
from tapeline.session import new_run_dir
from tapeline.sources.store import folders, path_exists
from tapeline.sources.tables import read_trade_fills
from tapeline.streaming import trades
from tapeline.streaming.sources import arrival_slices, table_stream
from tests.compare import assert_same_rows


def _data(folder="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.fixture(scope="module")
def scattered(spark):
    """The tables in 130 part files each, their rows in no order."""
    folder = tempfile.mkdtemp(prefix="tapeline-parts-")
    for name in ("trade_fills", "trade_store", "calendar_feed", "calendar_store"):
        rows = spark.read.parquet(f"{_data()}/{name}.parquet")
        rows.repartition(130, rows.columns[0]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_slices_arrive_in_order_and_give_the_same_rows(spark, scattered):
    lines = read_trade_fills(spark, scattered)
    out = new_run_dir(spark, "test-slices")
    rows = lines.count()
    emitted, still_open = stream_jobs.cleaned_stream_result(spark, scattered, out, slice_rows=rows // 4 + 1)
    assert_same_rows(emitted.unionByName(still_open), stream_jobs.STREAM_CLEAN_TRADES_SQL, _data(), rel_tol=1e-7)
    assert emitted.count() > 10 * still_open.count() > 0
    landed = spark.read.option("recursiveFileLookup", True).parquet(f"{out}/arrivals/landed")
    slices = landed.groupBy(F.regexp_extract(F.input_file_name(), r"slice-(\d+)", 1).cast("int").alias("slice"))
    spans = sorted(slices.agg(F.min("ingested_at"), F.max("ingested_at")).collect())
    assert len(spans) == 4 and all(a[2] < b[1] for a, b in zip(spans, spans[1:]))
    events = stream_jobs.stream_calendar_ingest_job(spark, scattered, slice_rows=50)
    assert_same_rows(events, stream_jobs.STREAM_CALENDAR_INGEST_SQL, _data())


def test_a_stopped_stream_goes_on_without_loss_or_repeats(spark):
    out = new_run_dir(spark, "test-restart")
    lines = read_trade_fills(spark, _data())
    steps = arrival_slices(lines, "ingested_at", f"{out}/arrivals", lines.count() // 3 + 1)
    trades.run_clean_trade_stream(spark, next(steps), out)
    next(steps)
    # Stopped with the second slice landed but not read; the open bursts are looked at in between.
    assert trades.open_bursts(spark, out).count() > 0
    steps.close()
    emitted, still_open = stream_jobs.cleaned_stream_result(spark, _data(), out)
    whole = emitted.unionByName(still_open)
    assert_same_rows(whole, stream_jobs.STREAM_CLEAN_TRADES_SQL, _data(), rel_tol=1e-7)
    stream_jobs.clean_fill_stream(spark, _data(), out)
    assert trades.emitted_bursts(spark, out).count() == emitted.count()


def test_an_open_burst_grows_in_a_later_batch(spark):
    # Lines made up for the test: (arrival in milliseconds after 10:00 on March 1, fill time, account, price).
    first = [(89_990_000, "03-01 10:59:59.700", "a", 10.0), (89_990_000, "03-02 08:00:00", "b", None), (89_999_950, "03-02 10:59:59.900", "c", 5.0)]
    # Follow-on fills across the hour and the watermark, a repeat, the first price of a burst, and a line two days late.
    second = [
        (90_000_050, "03-01 11:00:00.100", "a", 20.0), (90_000_060, "03-02 10:59:59.900", "c", 5.0), (90_000_300, "03-02 11:00:00.200", "c", 7.0),
        (90_000_300, "03-02 08:00:00.300", "b", 3.0), (90_000_400, "02-28 12:00:00", "a", 1.0),
    ]
    out = new_run_dir(spark, "test-open-bursts")
    for batch in (first, second):
        lines = spark.createDataFrame(
            [(at % 1000, f"2024-{t}", "buy", p, 1.0, 1.0, "s", "m", a, 1_709_287_200_000 + at) for at, t, a, p in batch],
            "line_id long, timestamp string, direction string, price double, quantity double, pnl double, "
            "strategy_permutation string, simulation_id string, account string, at long",
        ).withColumn("ingested_at", F.timestamp_millis("at")).drop("at")
        lines.write.mode("append").parquet(f"{out}/log")
        trades.run_clean_trade_stream(spark, spark.readStream.schema(lines.schema).parquet(f"{out}/log"), out)
    # The state is a table, not a store in executors' memory.
    assert not path_exists(spark, f"{out}/_checkpoints/bursts/state")
    found = trades.emitted_bursts(spark, out).unionByName(trades.open_bursts(spark, out).drop("last_fill"))
    assert sorted((r["account"], r["price"], r["quantity"]) for r in found.collect()) == [("a", 15.0, 2.0), ("b", 3.0, 2.0), ("c", 6.0, 2.0)]
    late = spark.read.parquet(*[f"{batch}/late" for batch in folders(spark, f"{out}/batches")])
    assert [r["line_id"] for r in late.collect()] == [400]


def test_a_missing_table_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        table_stream(spark, _data(), "no_such_table", read_trade_fills(spark, _data()).schema)
