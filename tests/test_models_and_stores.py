"""Model mechanics with small settings, store appends and stream restarts."""

import os
import uuid

import numpy as np
import pandas as pd
import pytest
from tapeline.plans import calendar_jobs
from tapeline.session import new_run_dir


def _data(folder="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def test_calendar_ingest_twice_inserts_nothing(spark):
    data = _data()
    run = new_run_dir(spark, "test-calendar")
    store = calendar_jobs.calendar_store(spark, data, run)
    feed = spark.read.parquet(f"{data}/calendar_feed.parquet")
    first = calendar_jobs.insert_feed_into_store(spark, feed, store)
    assert first.count() > 0
    assert calendar_jobs.insert_feed_into_store(spark, feed, store).count() == 0
    with pytest.raises(ValueError):
        calendar_jobs.insert_feed_into_store(spark, feed.limit(0), store)
