"""Feature and model jobs without a statement of their result: values checked another way."""

import os
import uuid

import numpy as np
import pandas as pd
import pytest
from tapeline.plans import feature_jobs, model_jobs, report_jobs
from tests.compare import duckdb_frame


def _data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def stored_features(spark):
    return model_jobs.stored_feature_table(spark, _data()).toPandas().set_index("id").sort_index()


@pytest.mark.parametrize("statement", ["ROLLING_PNL_FEATURES", "TRADE_FREQUENCY", "HOURLY_TRADE_COUNT", "STRATEGY_FREQUENCY", "EVENT_TYPE_CODE", "MACRO_SURPRISE"])
def test_the_matrix_holds_each_features_own_values(stored_features, statement):
    want = duckdb_frame(getattr(feature_jobs, f"{statement}_SQL"), _data()).set_index("id").sort_index()
    for column in want.columns:
        got, expected = stored_features[column].to_numpy(float), pd.to_numeric(want[column]).to_numpy(float)
        assert np.allclose(got, expected, rtol=1e-7, atol=1e-9, equal_nan=True), column


def test_approximations_keep_their_error(spark):
    pnl = duckdb_frame("SELECT account, pnl FROM trade_store", _data()).groupby("account")["pnl"]
    for row in report_jobs.approx_pnl_quantiles_job(spark, _data()).collect():
        values = np.sort(pnl.get_group(row["account"]))
        assert (row["trades"], row["min"], row["max"]) == (len(values), values[0], values[-1])
        for share, value in ((0.25, row["q25"]), (0.5, row["median"]), (0.75, row["q75"])):
            low, high = np.searchsorted(values, value), np.searchsorted(values, value, side="right")
            assert low < high and low - 1 <= share * len(values) * 1.01 + 1 and high >= share * len(values) * 0.99 - 1
    exact = duckdb_frame("""SELECT count(*), count(DISTINCT CAST(timestamp AT TIME ZONE 'UTC' AS DATE)), count(DISTINCT account),
                            count(DISTINCT strategy_permutation) FROM trade_store""", _data()).iloc[0]
    (row,) = report_jobs.approx_dataset_profile_job(spark, _data()).collect()
    assert row[0] == exact.iloc[0] and all(abs(a / b - 1) <= 0.05 for a, b in zip(row[1:], exact.iloc[1:]))
