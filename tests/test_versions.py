"""Changes of stored tables: whole or not at all, and nothing left to do the second time."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.plans import calendar_jobs, stream_jobs, trade_jobs
from tapeline.session import new_run_dir
from tapeline.sources.tables import read_calendar_feed, read_trade_fills
from tapeline.sources.versions import VersionedTable
from tests.compare import assert_same_rows

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("day", T.StringType()), T.StructField("v", T.DoubleType())])


def _data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_a_change_rewrites_only_what_it_touches_and_stopping_leaves_the_table_as_it_was(spark):
    root = new_run_dir(spark, "test-versions")
    base = [(i, f"2024/{i % 4}", float(i)) for i in range(20)] + [(90, None, 0.0)]
    spark.createDataFrame(base, SCHEMA).write.parquet(f"{root}/base")
    table = VersionedTable(spark, SCHEMA, f"{root}/base", f"{root}/changes", F.col("day"))
    table.change(spark.createDataFrame([(1, "2024/1")], "id long, day string"), spark.createDataFrame([(1, "2024/2", -1.0), (91, None, 1.0)], SCHEMA), ["id"])
    want = sorted([r for r in base[:20] if r[0] != 1] + [(1, "2024/2", -1.0)])
    assert _rows(table.read().where("day is not null")) == want
    assert _rows(table.read(["none"]).select("id")) == [(90,), (91,)] and table.read(["2024/1"]).count() == 4

    broken = spark.createDataFrame([(5, "2024/1", 1.0)], SCHEMA).withColumn("v", F.when(F.col("v") > 0, F.raise_error(F.lit("stopped"))).cast("double"))
    with pytest.raises(Exception, match="stopped"):
        table.change(spark.createDataFrame([(5, "2024/1")], "id long, day string"), broken, ["id"])
    assert _rows(table.read().where("day is not null")) == want

    everything = table.read(["2024/3"])
    table.change(everything, everything.where("false"), ["id"])
    assert table.read(["2024/3"]).count() == 0 and table.read().count() == len(want) + 2 - 5


def test_revising_the_calendar_twice_changes_nothing(spark):
    store = calendar_jobs.versioned_calendar_store(spark, _data(), new_run_dir(spark, "test-revise"))
    before = {r["id"]: r["event_name"] for r in store.read().collect()}
    feed = read_calendar_feed(spark, _data())
    assert calendar_jobs.revise_calendar_store(feed, store).count() > 0
    after = store.read().cache()
    assert after.select("id").distinct().count() == after.count() and before.items() <= {r["id"]: r["event_name"] for r in after.collect()}.items()
    known = after.drop("country", "created_at")
    assert_same_rows(known, f"SELECT * EXCLUDE (country, change) FROM ({calendar_jobs.REVISED_STORE})", _data())
    assert calendar_jobs.revise_calendar_store(feed, store).count() == 0


def test_readings_come_from_the_last_fetch_that_has_them(spark):
    at = "timestamp'2024-01-05 13:30:00Z'"
    events = spark.sql(f"select 1L id, {at} timestamp, 'CPI' event_name, cast(null as string) country, 0.1D forecast, cast(null as double) actual, 9D previous")
    fetches = spark.createDataFrame([(1, None), (2, 0.3), (3, 0.4), (4, None)], "record_id long, actual double").selectExpr(
        "record_id", f"{at} + make_interval(0, 0, 0, record_id) as fetched_at", f"{at} as timestamp", "'CPI' as event_name", "'' as country",
        "cast(null as double) as forecast", "actual", "9D as previous")
    (row,) = calendar_jobs.calendar.revised_readings(events, fetches).collect()
    assert (row["forecast"], row["actual"], row["previous"], row["changed"]) == (0.1, 0.4, 9.0, True)


def test_late_lines_are_corrected_once(spark):
    table = stream_jobs.streamed_trades(spark, _data(), new_run_dir(spark, "test-late"))
    lines = read_trade_fills(spark, _data())
    assert stream_jobs.correct_late_trades(lines, table).count() > 0
    assert_same_rows(table.read(), trade_jobs.CLEAN_TRADES_SQL, _data(), rel_tol=1e-7)
    assert stream_jobs.correct_late_trades(lines, table).count() == 0
