"""Drift, importance and luck of features and strategies, refreshed enrichment and the whole study."""

import datetime as dt
import itertools
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapeline.operators import stability


def _data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_drift_of_small_windows(spark):
    rows = [("train", 1.0, 1.0), ("train", 2.0, 2.0), ("test", 2.0, 7.0), ("test", 3.0, None), ("test", float("nan"), 7.0)]
    folded = spark.createDataFrame(rows, "role string, moved double, apart double").withColumn("fold", F.lit(0)).withColumn("never", F.lit(None))
    got = {r["feature"]: r[2:] for r in stability.drift_by_fold(folded, ["moved", "apart", "never"]).collect()}
    assert got == {"moved": (0.0, pytest.approx(1 / 3), 0.5), "apart": (0.0, pytest.approx(1 / 3), 1.0), "never": (1.0, 1.0, None)}
